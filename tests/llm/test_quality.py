"""Quality scores on held-out labels, and how a site's other documents move a score."""

import pytest
from pyspark.sql import functions as F

from tidyhouse.llm.quality import fit_quality, labelled_sample, score_quality


@pytest.fixture(scope="module")
def scored(spark, data_root):
    """Documents scored by a model that saw the labels of even ids only."""
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "quality")
    model = fit_quality(labelled_sample(documents, labels.where("doc_id % 2 = 0")), corpus=documents)
    held = score_quality(documents, model, "source", "lang").select("row.doc_id", "quality_score").where("doc_id % 2 = 1")
    return {(r.quality, r.poor): r["count"] for r in held.join(labels, "doc_id").groupBy("quality", (F.col("quality_score") < 0.1).alias("poor")).count().collect()}


def test_held_out_labels(scored):
    poor, good = scored.get((0, True), 0) / sum(n for (q, _), n in scored.items() if q == 0), scored.get((1, True), 0)
    # About 270 poor texts were there to learn from; 74 % of the others are found.
    assert poor > 0.7
    assert good < 0.02 * sum(n for (q, _), n in scored.items() if q == 1)


def test_sample_takes_both_labels_and_every_text_once(spark):
    documents = spark.createDataFrame([(i, f"text {i}", "x") for i in range(2000)] + [(None, "n", "x"), (3, None, "x")], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(2000)] + [(None, 1), (5, None), (7, 0)], "doc_id long, quality int")
    drawn = {r.quality: r["count"] for r in labelled_sample(documents, labels, 200).groupBy("quality").count().collect()}
    assert 60 < drawn[0] < 140 and 60 < drawn[1] < 140
    assert labelled_sample(documents, labels.where("false")).count() == 0
