"""As-of lookup: for each event, the latest known fact value at or before its time.

A plain range join (``fact_time <= event_time``) pairs every event with every
earlier fact of its key, which grows quadratically for a busy key. Instead,
time is cut into buckets of ``bucket_seconds``:

1. Inside a bucket, events and facts of one key are merged in time order and
   a window carries the last non-NULL value of each column forward.
2. Across buckets, the last value of every earlier bucket comes from a small
   per-bucket table (one row per key and bucket that holds facts or events),
   carried forward with a window per key. Its size is bounded by the time
   span divided by the bucket width, not by the number of rows.

A hot key is thereby split into as many independent window partitions as it
has busy buckets. A bucket that still holds more than ``max_bucket_rows``
events is salted: its events are spread over several window partitions by a
hash, and its (few) facts are copied to each of them, so every event still
sees every fact of its bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def asof_latest(
    events: DataFrame,
    facts: DataFrame,
    by: str,
    event_time: str,
    fact_time: str,
    fact_order: str,
    values: list[str],
    bucket_seconds: int = 3600,
    max_bucket_rows: int = 2_000_000,
) -> DataFrame:
    """``events`` with each of ``values`` set to its latest non-NULL fact at or before ``event_time``.

    Facts of one key are ordered by ``(fact_time, fact_order)``; a fact at
    exactly the event's time counts. ``facts`` has ``by``, ``fact_time``,
    ``fact_order`` and the ``values`` columns, each NULL where a fact does not
    carry that value.
    """
    ev_cols = events.columns
    types = dict(facts.dtypes)
    ev = events.withColumn("_t", F.col(event_time)).withColumn("_b", _bucket(F.col(event_time), bucket_seconds))
    fa = facts.select(
        by,
        F.col(fact_time).alias("_t"),
        F.col(fact_order).alias("_o"),
        _bucket(F.col(fact_time), bucket_seconds).alias("_b"),
        *values,
    )

    # Events per key and bucket; a crowded bucket gets several salts.
    bucket_rows = ev.groupBy(by, "_b").agg(F.count(F.lit(1)).alias("_rows"))
    salts = bucket_rows.select(
        by, "_b", F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(max_bucket_rows))).cast("int").alias("_n")
    )

    def with_salts(df: DataFrame) -> DataFrame:
        return df.join(salts, [by, "_b"], "left").withColumn("_n", F.coalesce(F.col("_n"), F.lit(1)))

    # 1. Within a bucket: merge in time order, facts before events at the same instant.
    ev_side = with_salts(ev).select(
        by, "_t", "_b", F.pmod(F.xxhash64(*[F.col(c) for c in ev_cols]), F.col("_n")).cast("int").alias("_s"),
        F.lit(1).alias("_is_event"), F.lit(None).cast(types[fact_order]).alias("_o"),
        *[F.lit(None).cast(types[v]).alias(v) for v in values],
        F.struct(*[F.col(c) for c in ev_cols]).alias("_event"),
    )
    fa_side = with_salts(fa).select(
        by, "_t", "_b", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_s"),
        F.lit(0).alias("_is_event"), "_o", *values,
        F.lit(None).cast(ev_side.schema["_event"].dataType).alias("_event"),
    )
    w = Window.partitionBy(by, "_b", "_s").orderBy("_t", "_is_event", "_o").rowsBetween(Window.unboundedPreceding, 0)
    merged = ev_side.unionByName(fa_side).select(
        by, "_b", "_is_event", "_event", *[F.last(v, ignorenulls=True).over(w).alias(v) for v in values]
    )
    inside = merged.where(F.col("_is_event") == 1).drop("_is_event")

    # 2. Across buckets: last value of every earlier bucket, per key.
    per_bucket = fa.groupBy(by, "_b").agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.struct("_t", "_o"))).alias(v) for v in values]
    )
    event_buckets = bucket_rows.select(by, "_b")
    grid = event_buckets.join(per_bucket, [by, "_b"], "full")
    prior = Window.partitionBy(by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = grid.select(by, "_b", *[F.last(v, ignorenulls=True).over(prior).alias(f"_c_{v}") for v in values])

    joined = inside.join(carry, [by, "_b"], "left")
    return joined.select(
        *[F.col(f"_event.{c}").alias(c) for c in ev_cols],
        *[F.coalesce(F.col(v), F.col(f"_c_{v}")).alias(v) for v in values],
    )
