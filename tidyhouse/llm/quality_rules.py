"""Text quality rules whose cutoffs keep the share of wrongly rejected good texts under a limit.

Each rule is a share in percent that is high in poor text. On labelled texts,
an exact binomial test asks, for each length band and rule, from the highest
cutoff down, whether the cutoff rejects more good texts than allowed. The last
one that passes is used. Testing in this fixed order needs no correction for the
number of cutoffs; the significance is divided by the number of bands and rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
#: Texts of up to so many words form a band; longer ones form the last.
BANDS = (50, 200, 1000)
RULES = ("symbols", "dup_lines", "repeats", "capitals")


def _removed(text: str, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _joined(array: str, step: int) -> Column:
    """Hash each entry with the one ``step`` further on."""
    rest = F.greatest(F.size(array) - step, F.lit(0))
    return F.zip_with(F.slice(array, F.lit(1), rest), F.slice(array, F.lit(step + 1), rest), lambda a, b: F.xxhash64(a, b))


def text_counts(documents: DataFrame) -> DataFrame:
    """Replace ``text`` of ``documents(text, ...)`` by counts over the whole text; a null text counts 0 everywhere.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to
    an earlier one, blank lines aside), ``n_repeat_words`` (words inside a run of
    eight words that occurs twice or more) and ``n_capitals`` (A-Z).
    """
    others = [c for c in documents.columns if c != "text"]
    rows = documents.select(*others, F.coalesce("text", F.lit("")).alias("_text"))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(WORD))
    rows = rows.select(
        *others,
        (F.length("_text") - _removed("_text", SPACES)).cast("long").alias("word_chars"),
        _removed("_text", SYMBOLS).cast("long").alias("n_symbols"),
        _removed("_text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_capitals"),
        lines.alias("_lines"),
        F.transform(F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)).alias("_runs"),
    )
    rows = rows.withColumns(
        {"n_words": F.size("_runs").cast("long"), "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")}
    )
    for step in (1, 2, 4):
        rows = rows.withColumn("_runs", _joined("_runs", step))
    # Equal runs stand side by side once sorted; then each marked start covers the words up to the next one.
    rows = rows.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_runs")) < F.size("_runs"),
            F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    n = F.size("_sorted")
    pairs = F.zip_with(
        F.slice("_sorted", F.lit(1), n - 1), F.slice("_sorted", F.lit(2), n - 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))
    )
    rows = rows.withColumn("_starts", F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))))
    covered = F.aggregate(
        "_starts",
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(-REPEAT_WINDOW).alias("last")),
        lambda s, i: F.struct((s["words"] + F.least(i - s["last"], F.lit(REPEAT_WINDOW))).cast("long").alias("words"), i.alias("last")),
        lambda s: s["words"],
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]
    return rows.withColumns({"n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"), "_n_lines": F.size("_lines")}).select(
        *others, *counts, F.col("_n_lines").alias("n_lines")
    )


def _measured(counts: DataFrame) -> DataFrame:
    """Add the length band and every rule's percentage (0 to 100) as ``measures``."""
    band = sum((F.col("n_words") > limit).cast("int") for limit in BANDS)
    share = lambda part, whole: F.least(F.floor(100 * F.col(part) / F.greatest(F.col(whole), F.lit(1))), F.lit(100)).cast("int")
    measures = {
        "symbols": share("n_symbols", "word_chars"),
        "dup_lines": share("n_dup_lines", "n_lines"),
        "repeats": share("n_repeat_words", "n_words"),
        "capitals": share("n_capitals", "word_chars"),
    }
    return counts.withColumns({"_band": band, "_measures": F.array(*[measures[r] for r in RULES])})


def _tail(k: Column, n: Column, limit: float) -> Column:
    """Chance of at most ``k`` rejections among ``n`` texts if each is rejected with probability ``limit``.

    The sum is built from its largest term down, so it neither under- nor overflows.
    """
    odds = limit / (1 - limit)
    return F.aggregate(
        F.sequence(F.lit(0).cast("long"), k),
        F.struct((n * F.log(F.lit(1 - limit))).alias("log"), F.lit(0.0).alias("sum")),
        lambda s, i: F.when(i == 0, F.struct(s["log"].alias("log"), F.lit(1.0).alias("sum"))).otherwise(
            F.struct(
                (s["log"] + F.log((n - i + 1) / i * odds)).alias("log"), (1 + s["sum"] * i / ((n - i + 1) * odds)).alias("sum")
            )
        ),
        lambda s: F.exp(s["log"]) * s["sum"],
    )


def safe_cutoffs(labelled: DataFrame, max_false_rejection: float = 0.04, significance: float = 0.05) -> DataFrame:
    """``(band, cutoffs)``: per length band, the percentage from which each rule rejects (null: never).

    ``labelled`` holds the counts of texts with ``quality`` 1 (good) or 0. Together
    the rules reject more than ``max_false_rejection`` of a band's good texts with
    probability ``significance`` at most. A band with too few good texts has no cutoff.
    """
    good = _measured(labelled.where("quality = 1")).select("_band", F.posexplode("_measures").alias("rule", "percent"))
    sizes = good.groupBy("_band", "rule", "percent").agg(F.count("*").alias("n"))
    grid = sizes.select("_band", "rule").distinct().select("_band", "rule", F.explode(F.sequence(F.lit(1), F.lit(100))).alias("percent"))
    per_rule = Window.partitionBy("_band", "rule")
    # At most 101 rows for each band and rule.
    found = (
        grid.unionByName(sizes.select("_band", "rule", "percent"))
        .distinct()
        .join(sizes, ["_band", "rule", "percent"], "left")
        .withColumn("n", F.coalesce("n", F.lit(0)))
        .withColumn("_rejected", F.sum("n").over(per_rule.orderBy(F.desc("percent"))))
        .withColumn("_all", F.sum("n").over(per_rule))
        .where("percent > 0")
    )
    tests = (len(BANDS) + 1) * len(RULES)
    limit = max_false_rejection / len(RULES)
    # Past the limit itself a cutoff can't pass, so only short sums are computed.
    hopeful = found.where(F.col("_rejected") <= limit * F.col("_all"))
    safe = hopeful.where(_tail(F.col("_rejected"), F.col("_all"), limit) <= significance / tests)
    lowest = safe.groupBy("_band", "rule").agg(F.min("percent").alias("cutoff"))
    columns = [F.min(F.when(F.col("rule") == i, F.col("cutoff"))) for i in range(len(RULES))]
    return lowest.groupBy(F.col("_band").alias("band")).agg(F.array(*columns).alias("cutoffs"))


def apply_rules(counts: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` (too short or too repetitive) and ``kept`` to the counts of texts."""
    judged = _measured(counts).join(F.broadcast(cutoffs), F.col("_band") == F.col("band"), "left")  # one row per band
    broken = F.exists(F.arrays_zip("_measures", "cutoffs"), lambda x: F.coalesce(x["_measures"] >= x["cutoffs"], F.lit(False)))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = judged.withColumn("base_failed", failed).withColumn("kept", ~failed & ~F.coalesce(broken, F.lit(False)))
    return judged.drop("_band", "_measures", "band", "cutoffs")
