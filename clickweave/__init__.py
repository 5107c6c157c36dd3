"""clickweave: web-shop clickstream analytics on Spark.

The package profiles and cleans raw click events, rolls them up into session and user
metrics, prepares model features, segments users with K-means, predicts session conversion
with a random forest and writes funnel, time-of-week, segment and model-quality reports.

Layout:

- ``schemas``     declared table schemas and the event vocabularies.
- ``functions``   column expressions (time parsing, case folding, URL parts, flags, filling).
- ``sources``     table readers, CSV export parsing, sinks and model persistence.
- ``operators``   DataFrame -> DataFrame building blocks (profiles, sessions, users,
                  features, sampling, K-means, conversion model, segments, reports).
- ``plans``       whole stages and the named jobs that read the tables of a data folder.
- ``streaming``   Structured Streaming versions of ingest, session metrics and funnels.
"""

__version__ = "0.1.0"
