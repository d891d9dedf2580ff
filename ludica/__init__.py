"""Game-store analytics on Spark.

Cleans raw store feeds (catalog, user libraries, review lines, stored store pages) into typed tables,
labels review sentiment, profiles the catalog, ranks items and users by genre and year, and builds
content-based and collaborative recommendations. Every job is a lazy DataFrame plan; the few steps that
need Python (literal parsing, HTML parsing, entity decoding, block matrix products) run as Arrow-batched
pandas functions.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (parsers, entity decoding, block products) are
# shipped with the task by value, so executors do not need the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
