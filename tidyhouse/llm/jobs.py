"""The corpus jobs: each takes a session and the folder of ``<table>.parquet`` tables."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyhouse.llm.fill_middle import fill_in_middle, original_text
from tidyhouse.llm.language import fit_languages, identify_languages
from tidyhouse.llm.manifest import folded, inclusion_proofs, path_digest, record_digest
from tidyhouse.llm.mixing import mix_sources
from tidyhouse.llm.near_dedup import near_duplicates
from tidyhouse.llm.nearest import nearest
from tidyhouse.llm.packing import pack
from tidyhouse.llm.quality import fit_quality, labelled_sample, score_quality
from tidyhouse.llm.quality_rules import apply_rules, safe_cutoffs, text_counts
from tidyhouse.llm.simhash import similar_prints
from tidyhouse.llm.staging import read_table, stage
from tidyhouse.llm.toxicity import fit_toxicity, score_toxicity
from tidyhouse.llm.url_filter import ALLOW, BLOCK, judge_urls

URL_RULES = [
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
]


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(doc_id: str, folds: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from training."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = _fold("doc_id", 4) == 2
    model = fit_languages(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        F.col("row.doc_id").alias("doc_id"),
        F.coalesce(_fold("row.doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and its language within the source."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = fit_quality(labelled_sample(documents, labels), corpus=documents)
    return score_quality(documents.select("doc_id", "text", "source", "lang"), model, "source", "lang").select(
        F.col("row.doc_id").alias("doc_id"), "evidence", "quality_score"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3, 1, 2 in turn, takes from every document."""
    mix = mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    taken = (F.col("size") * F.size("shards")).alias("taken")
    return mix.select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", taken, "shards")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens."""
    return pack(read_table(spark, tables_dir, "documents"), default_tokenizer()).drop("ids")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be used, by their address."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).drop("url")


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that the rules use."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counts = stage(text_counts(documents), "text-counts")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    verdicts = apply_rules(counts, safe_cutoffs(counts.join(labels, "doc_id")))
    return verdicts.drop("n_capitals", "n_lines")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from training."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    held_out = _fold("doc_id", 3) == 1
    scored = score_toxicity(documents, fit_toxicity(documents.join(labels, "doc_id").where(~held_out)))
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", predicted)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof that it belongs to the corpus, and whether it holds for the text as it may have been altered.

    For every fifth document or so, the text that is checked has its capitals A-Z in lower case.
    """
    documents = read_table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = documents.select(
        "doc_id",
        "source",
        record_digest(*fields, F.col("text")).alias("leaf"),
        F.when(_fold("doc_id", 5) == 0, record_digest(*fields, small)).alias("altered"),
    )
    proofs = inclusion_proofs(leaves, F.col("leaf"), "source", "doc_id")
    root = folded(F.coalesce("row.altered", "leaf"), F.col("path")).alias("folded_root")
    return proofs.select(
        "row.doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), root
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document rearranged for filling gaps, and of the text rebuilt from that."""
    moved = fill_in_middle(read_table(spark, tables_dir, "documents"))
    restored = original_text(F.col("output"), F.col("form"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def similar_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of documents with similar ones."""
    return similar_prints(read_table(spark, tables_dir, "documents"))
