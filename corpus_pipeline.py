"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the standard text tables, and
processes the full output of the previous stage. All stages except the last return the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.llm.columns import WORD_PATTERN
from placelink.llm.decontamination import find_contamination
from placelink.llm.jobs import tokenize_and_verify
from placelink.llm.line_templates import drop_recurring_lines
from placelink.llm.quality import evaluate_quality
from placelink.llm.simhash import drop_near_duplicates
from placelink.llm.tables import read_table
from placelink.sources.scratch import materialize, release, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return evaluate_quality(docs).filter("kept").select(*DOCUMENT_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines. Modified documents get an updated ``n_chars``, or are dropped if no words remain."""
    is_modified = F.col("n_lines_dropped") > 0
    stripped_df = drop_recurring_lines(docs).filter(
        ~is_modified | F.col("text").rlike(WORD_PATTERN)
    )
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    return stripped_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID per group. Documents with no words form one group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Documents with no words are kept."""
    flagged_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs and verify the round trip. Nulls are preserved."""
    return tokenize_and_verify(docs.select(*DOCUMENT_COLUMNS))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Empty input produces an empty result.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so losing an executor
    recomputes at most part of one stage. When a stage finishes, its intermediate tables and the previous stage's
    output are released, so the directory never holds the output of more than two stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark) as retain:
            result_df = retain(
                materialize(stage(spark, docs, sf_dir), name, repetitive=True)
            )
        release(docs)
        docs = result_df
    return docs
