"""Mixing sources to target weights.

Every source's documents are put in a random but repeatable order and cut into
blocks of words. A source gives as many blocks as its target asks for, beginning
again once all are used. A splitting tree then halves the output shards level by
level and draws, from the multivariate hypergeometric distribution, how many
blocks of each source go to either half, so every shard holds a fair random
share and no block lands in two of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyhouse.llm.staging import stage
from tidyhouse.operators.ordinal import with_ordinal

WHITE_SPACE = " \t\n\x0b\f\r"
#: Sources up to this number are sent to every executor; more are joined by shuffling.
BROADCAST_SOURCES = 10_000


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size)``: ``share`` of all words, split by weight.

    Sources take the weights in turn, in code-point order with null last. No
    target exceeds ``most`` times its source; what is cut off goes to the others by weight.
    """
    ranked = with_ordinal(sizes.withColumn("_null", F.col("source").isNull()), ["_null", "source"], "place").drop("_null")
    weight = F.array(*[F.lit(float(w)) for w in weights])[(F.col("place") % len(weights)).cast("int")]
    ranked = ranked.withColumns({"_weight": weight, "_cap": F.col("source_size") * float(most)})
    wanted = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, free = None, F.lit(True)
    while True:
        full, rest = ranked.agg(F.sum(F.when(~free, F.col("_cap"))), F.sum(F.when(free, F.col("_weight")))).first()
        now = (wanted - (full or 0)) / rest if rest else level or 0.0
        if level is not None and now <= level:
            break
        level = now
        free = F.col("_cap") > F.lit(level) * F.col("_weight")
    return ranked.withColumn("target", F.least("_cap", F.lit(float(level)) * F.col("_weight"))).drop("_weight", "_cap")


def _drawn(n: Column, left: Column, pool: Column, chance: Column) -> Column:
    """How many of ``n`` marked blocks are among ``left`` drawn from ``pool``, at the quantile ``chance``."""
    mean = n * left / F.greatest(pool, F.lit(1.0))
    spread = 10 * F.sqrt(mean) + 10
    low = F.greatest(F.lit(0.0), left - pool + n, F.floor(mean - spread).cast("double"))
    high = F.greatest(low, F.least(n, left, F.ceil(mean + spread).cast("double")))
    steps = F.sequence(low.cast("long"), high.cast("long"))

    def next_weight(w: Column, k: Column) -> Column:
        return w * (n - k) * (left - k) / ((k + 1) * F.greatest(pool - n - left + k + 1, F.lit(1.0)))

    total = F.aggregate(
        steps,
        F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum")),
        lambda s, k: F.struct(next_weight(s["w"], k).alias("w"), (s["sum"] + s["w"]).alias("sum")),
        lambda s: s["sum"],
    )
    return F.aggregate(
        steps,
        F.struct(F.lit(1.0).alias("w"), (total * chance).alias("open"), low.alias("pick")),
        lambda s, k: F.struct(
            next_weight(s["w"], k).alias("w"),
            (s["open"] - s["w"]).alias("open"),
            F.when((s["open"] > s["w"]) & (k < high), k + 1.0).otherwise(s["pick"]).alias("pick"),
        ),
        lambda s: s["pick"],
    )


def shard_quotas(blocks: DataFrame, levels: int, seed: int) -> DataFrame:
    """``(place, ends)``: for each source of ``blocks(place, n)``, the end of every shard's run of blocks.

    One row holds the quotas of all sources, one number each.
    """
    nodes = blocks.agg(F.array_sort(F.collect_list(F.struct("place", F.col("n").cast("double").alias("n")))).alias("q"))
    nodes = nodes.select(F.lit(1).cast("long").alias("node"), "q")
    for _ in range(levels):
        pool = F.aggregate("q", F.lit(0.0), lambda s, x: s + x["n"])
        start = F.struct(
            F.floor(pool / 2).cast("double").alias("left"), pool.alias("pool"), F.array().cast("array<double>").alias("taken")
        )

        def draw(s: Column, x: Column) -> Column:
            chance = F.pmod(F.xxhash64(F.lit(seed), F.col("node"), x["place"]), F.lit(1 << 40)) / float(1 << 40)
            # One draw, kept in a list of one, so that it is not computed again for each use.
            return F.element_at(
                F.transform(
                    F.array(_drawn(x["n"], s["left"], s["pool"], chance)),
                    lambda k: F.struct(
                        (s["left"] - k).alias("left"),
                        (s["pool"] - x["n"]).alias("pool"),
                        F.concat(s["taken"], F.array(k)).alias("taken"),
                    ),
                ),
                1,
            )

        nodes = nodes.withColumn("taken", F.aggregate("q", start, draw, lambda s: s["taken"]))
        part = lambda f: F.zip_with("q", "taken", lambda x, k: F.struct(x["place"].alias("place"), f(x["n"], k).alias("n")))
        halves = F.array(
            F.struct((F.col("node") * 2).alias("node"), part(lambda n, k: k).alias("q")),
            F.struct((F.col("node") * 2 + 1).alias("node"), part(lambda n, k: n - k).alias("q")),
        )
        nodes = nodes.select(F.explode(halves).alias("h")).select("h.node", "h.q")
    quotas = nodes.select("node", F.explode("q").alias("s")).select("node", "s.place", "s.n")
    run = Window.partitionBy("place").orderBy("node")
    ends = quotas.withColumn("end", F.sum("n").over(run).cast("long"))
    return ends.groupBy("place").agg(F.array_sort(F.collect_list("end")).alias("ends"))


def _shards(place: Column, block_words: int, most: int) -> Column:
    """The shard of each time a document is taken, from its place in its source and the source's plan."""
    begins = F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda i: i * F.col("source_size") + place)
    taken = F.filter(begins, lambda at: at + F.col("size") / 2 < F.col("target"))
    return F.transform(taken, lambda at: F.size(F.filter("ends", lambda end: end <= F.floor(at / block_words))))


def word_count(text: str) -> Column:
    """The number of words in column ``text``, parted by ASCII white space.

    Every word becomes a dot: ``regexp_count`` takes longer, because it first lists all words.
    """
    dots = F.ltrim(F.regexp_replace(text, r"\S+\s*", "."), F.lit(WHITE_SPACE))
    return F.coalesce(F.length(dots), F.lit(0)).cast("long")


def mix_sources(
    documents: DataFrame,
    weights: list[float] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    most: int = 2,
    block_words: int = 100_000,
    levels: int = 4,
    seed: int = 11,
) -> DataFrame:
    """How often and where each document of ``documents(text, source, ...)`` enters the mix.

    Returns ``row`` (the document's columns), ``size`` (its words), ``source_size``,
    ``target`` (its source's, in words) and ``shards``, one entry for each time
    the document is taken. Null texts have no words; they and empty ones may be
    taken but add nothing. Whole documents are taken, so a source misses its
    target by at most half a document. Rows equal in every column count each, but are taken equally often.

    Only sizes and hashes are ordered. A source's plan names the hashes at which
    its next shard begins, and each document finds its shards there by its own hash.
    """
    size = word_count("text").alias("size")
    turn = F.xxhash64(F.lit(seed), *documents.columns).alias("turn")
    # The global order takes its rows twice, first for a sample, so the words are counted before.
    sized = stage(documents.select("source", size, turn), "word-counts").withColumn("_null", F.col("source").isNull())
    placed = stage(with_ordinal(sized, ["_null", "source", "turn"], total_of="size").drop("_null", "ordinal"), "placed")
    sizes = stage(placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("total_before").alias("first")), "sources")
    targets = stage(source_targets(sizes, list(weights), share, most), "targets")
    quotas = shard_quotas(targets.select("place", (F.floor(F.col("target") / block_words) + 1).alias("n")), levels, seed)
    plan = stage(targets.join(quotas, "place").withColumnRenamed("source", "_source").drop("place"), "mix-plan")
    few = plan.count() <= BROADCAST_SOURCES
    sent = F.broadcast if few else lambda table: table
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    shards = _shards(F.col("total_before") - F.col("first"), block_words, most).alias("shards")
    # Neighbours share their shards, so a source has a few steps for every shard.
    steps = (
        placed.join(sent(plan), same_source)
        .select("_source", "source_size", "target", "turn", shards)
        .groupBy("_source", "source_size", "target", "shards")
        .agg(F.min("turn").alias("turn"))
        .groupBy("_source", "source_size", "target")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "shards"))).alias("steps"))
    )
    rows = documents.select(F.struct("*").alias("row"), "source", size, turn)
    here = F.element_at(F.filter("steps", lambda step: step["turn"] <= F.col("turn")), -1)["shards"]
    return rows.join(sent(stage(steps, "mix-steps")), same_source).select("row", "size", "source_size", "target", here.alias("shards"))


def mixed_documents(mix: DataFrame, seed: int = 11) -> DataFrame:
    """The mix itself: each taken document once per time taken, by shard and shuffled within it."""
    drawn = mix.select("row", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64(F.lit(seed), "row", "copy")
    # A shard may hold any share of the rows, so it is cut at random into as many tasks as Spark finds fit.
    return drawn.withColumn("_order", order).repartitionByRange("shard", "_order").sortWithinPartitions("shard", "_order").select("row.*")
