"""Order-insensitive comparison of Spark rows with DuckDB rows."""

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def diff(spark_rows, duck_rows, limit=5):
    a, b = bag(spark_rows), bag(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return only_spark, only_duck
