"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyhouse.llm.jobs import default_tokenizer
from tidyhouse.llm.language import UNDETERMINED, fit_languages, identify_languages
from tidyhouse.llm.mixing import mix_sources, mixed_documents
from tidyhouse.llm.near_dedup import near_duplicates
from tidyhouse.llm.packing import pack
from tidyhouse.llm.quality import fit_quality, labelled_sample, score_quality
from tidyhouse.llm.staging import read_table, stage

MIN_LANGUAGE_SCORE = 0.5
MIN_QUALITY = 0.1


def identified_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in a known language, whatever their ``lang`` says."""
    found = identify_languages(docs, fit_languages(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not clearly poor text."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = fit_quality(labelled_sample(docs, labels), corpus=docs)
    return score_quality(docs, model, "source", "lang").where(F.col("quality_score") >= MIN_QUALITY).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group; rows without an id stay, rows that repeat one become one."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    unique = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return unique.select(docs.columns).unionByName(docs.where("doc_id is null"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for, shuffled."""
    return mixed_documents(mix_sources(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, placed in training sequences."""
    return pack(docs, default_tokenizer(), with_ids=True)


STAGES = [
    ("language", identified_language),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``tables_dir``; every stage reads what the one before it wrote."""
    docs = read_table(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
