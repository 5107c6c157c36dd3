"""Operators that prepare text for training language models.

Each module holds one operator with a DataFrame interface and one job that takes
``(spark, folder)`` and applies it to a table of that folder. The rest of the library does not
depend on this package.
"""
