"""Language identification."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyhouse.llm.ngram_model import NgramModel, fit, with_prediction

UNDETERMINED = "und"


def fit_languages(labelled: DataFrame, sample_rows: int = 3000) -> NgramModel | None:
    """A language model from ``labelled(text, lang)``; rows without a text or language teach nothing."""
    return fit(labelled.select("text", F.col("lang").alias("label")), True, sample_rows)


def identify_languages(documents: DataFrame, model: NgramModel | None) -> DataFrame:
    """``row`` (the document's columns), ``lang_pred`` and ``score``, the calibrated probability of that language.

    A text that is null or holds no letter is ``und`` with score 0; so is every text when no language was learned.
    """
    if model is None:
        return documents.select(
            F.struct("*").alias("row"), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    best = lambda p: (p.argmax(axis=1).astype(np.int32), p.max(axis=1).astype(np.float64))
    found = with_prediction(documents, model, "best int, p double", best)
    lettered = F.coalesce(F.col("row.text").rlike(r"\p{L}"), F.lit(False))
    names = F.array(*[F.lit(c) for c in model.classes])
    return found.select(
        "row",
        F.when(lettered, names[F.col("best")]).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(lettered, F.col("p")).otherwise(0.0).alias("score"),
    )
