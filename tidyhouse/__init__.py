"""Housekeeping analytics for issue trackers, wikis and code hosts on Apache Spark.

Every job is a function from DataFrames to DataFrames; the ``jobs`` module wires
them to exported tables. Nothing here calls a remote service: actions and
messages are planned as rows that can be reviewed before anything changes.
"""

from tidyhouse.settings import RunSettings

__all__ = ["RunSettings"]
