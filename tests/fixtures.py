"""A ten-row clickstream made up for the tests.

It covers mixed case, a session shared by two users, arrival order that differs from time
order, a session crossing midnight, the ``/`` URL, nulls and tied modes. The expected values
in the tests follow from the definitions, worked out by hand.
"""

from __future__ import annotations

from datetime import datetime

from clickweave.schemas import CLICKSTREAM

# event_id, user, session, time, category, url, type, device, referrer, dwell, ip, browser
TEN_ROWS = [
    (1, "u1", "s1", "2024-01-05 10:05:00", "Product", "/product/7", "CLICK", "Mobile", "google", 4.0, "10.0.0.1", "Chrome"),
    (2, "u1", "s1", "2024-01-05 10:00:00", "home", "/", "page_view", "desktop", "google", 60.0, "10.0.0.1", "Chrome"),
    (3, "u1", "s1", "2024-01-05 10:10:30", "cart", "/cart", "add_to_cart", "mobile", "email", 20.0, "10.0.0.1", "Chrome"),
    (4, "u2", "s1", "2024-01-05 10:20:00", "payment", "/payment", "purchase", "tablet", "direct", 16.0, "10.0.0.2", "Safari"),
    (5, "u1", "s2", "2024-01-06 23:59:00", "home", "/home", "page_view", "desktop", "email", 30.0, "10.0.0.1", "Edge"),
    (6, "u1", "s2", "2024-01-07 00:01:00", "category", "/category/sports", "page_view", "tablet", "direct", None, "10.0.0.1", "Edge"),
    (7, "u2", "s3", "2024-01-07 09:00:00", "product", "/product/9", "page_view", None, "direct", 10.0, "10.0.0.2", "Safari"),
    (8, "u3", "s4", "2024-01-08 10:00:00", "cart", "/cart", "remove_from_cart", "mobile", "twitter", None, "10.0.0.3", "Firefox"),
    (9, "u3", "s5", "2024-01-08 10:30:00", "checkout", "/checkout", "purchase", "mobile", "twitter", 8.0, "10.0.0.3", "Firefox"),
    (10, "u3", "s5", "2024-01-08 10:45:00", "confirmation", "/confirmation", "purchase", "desktop", "organic", 12.0, "10.0.0.3", "Firefox"),
]


def ten_row_clickstream(spark):
    received = datetime(2024, 1, 9, 0, 0, 0)
    rows = [(r[0], received, *r[1:]) for r in TEN_ROWS]
    return spark.createDataFrame(rows, CLICKSTREAM)
