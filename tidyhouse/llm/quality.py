"""Text quality: a document classifier combined with what is known of the site by hierarchical empirical Bayes.

A site's share of good text is estimated from all its documents and shrunk
toward the level above: a path toward its host, a host toward the whole corpus.
Sites with few documents therefore hardly move a document's own score.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyhouse.llm.ngram_model import NgramModel, fit, with_prediction
from tidyhouse.llm.staging import stage

#: Sites up to this number are sent to every executor; more are joined by shuffling.
BROADCAST_SITES = 100_000


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int = 6000) -> DataFrame:
    """``(text, quality)`` of about ``rows`` labelled documents, as many good as poor ones.

    ``labels(doc_id, quality)`` are drawn by a hash of the id before they meet the
    documents, so no text moves but those drawn.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").distinct()
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    share = F.lit(0.0)
    for quality, size in sizes.items():
        share = F.when(F.col("quality") == quality, rows / len(sizes) / size).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return stage(texts.select("text", "quality"), "labelled-texts")


def fit_quality(labelled: DataFrame, sample_rows: int = 3000, corpus: DataFrame | None = None) -> NgramModel | None:
    """A classifier from ``labelled(text, quality)``, where quality is 1 for good text and 0 for poor.

    ``corpus(text)`` are the documents whose frequencies weigh the features; without it, the labelled ones.
    """
    return fit(labelled.select("text", F.col("quality").cast("int").alias("label")), False, sample_rows, corpus)


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, mean: float) -> float:
    """How many documents the level above counts for, by the method of moments on ``groups(n, good)``."""
    rate = F.col("good") / F.col("n")
    found = groups.agg(
        (F.sum(F.col("n") * (rate - mean) ** 2) / F.sum("n")).alias("spread"), (F.count("*") / F.sum("n")).alias("noise")
    ).first()
    spread = (found["spread"] or 0.0) - mean * (1 - mean) * (found["noise"] or 0.0)
    return float(np.clip(mean * (1 - mean) / max(spread, 1e-6) - 1, 10.0, 1e5))


def score_quality(documents: DataFrame, model: NgramModel | None, host: str, path: str) -> DataFrame:
    """``row`` (the document's columns), ``evidence`` (the classifier's probability) and ``quality_score`` (0 to 1).

    ``host`` and ``path`` name the columns of the two site levels; a null is a
    site of its own. Null and empty texts are scored like any other, as empty.
    Without a model, or with labels of one kind only, every document scores 1.
    """
    if model is None or model.classes != [0, 1]:
        return documents.select(F.struct("*").alias("row"), F.lit(1.0).alias("evidence"), F.lit(1.0).alias("quality_score"))
    judged = stage(with_prediction(documents, model, "evidence double", lambda p: (p[:, 1].astype(np.float64),)), "evidence")
    judged = judged.withColumns({"_host": F.col(f"row.`{host}`"), "_path": F.col(f"row.`{path}`")})
    paths = stage(judged.groupBy("_host", "_path").agg(F.count("*").alias("n"), F.sum("evidence").alias("good")), "sites")
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    whole = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    if whole is None:
        return judged.select("row", "evidence", F.col("evidence").alias("quality_score"))
    k_host, k_path = _strength(hosts, whole), _strength(paths, whole)
    hosts = hosts.select(F.col("_host").alias("_h"), ((F.col("good") + k_host * whole) / (F.col("n") + k_host)).alias("above"))
    sites = paths.join(hosts, F.col("_host").eqNullSafe(F.col("_h"))).select(
        F.col("_host").alias("_h"),
        F.col("_path").alias("_p"),
        ((F.col("good") + k_path * F.col("above")) / (F.col("n") + k_path)).alias("site"),
    )
    if paths.count() <= BROADCAST_SITES:
        sites = F.broadcast(sites)
    joined = judged.join(sites, F.col("_host").eqNullSafe(F.col("_h")) & F.col("_path").eqNullSafe(F.col("_p")))
    # The classifier learned from as many good as poor texts, so its odds are evidence free of any prior; the
    # site's odds count relative to the corpus.
    odds = _logit(F.col("evidence")) + _logit(F.col("site")) - _logit(F.lit(whole))
    return joined.select("row", "evidence", (1 / (1 + F.exp(-odds))).alias("quality_score"))
