"""Jobs that run each corpus operator with its default settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.llm.chat import format_conversations
from placelink.llm.decontamination import find_contamination
from placelink.llm.frames import unique_column_name
from placelink.llm.language import identify_language, learn_profiles
from placelink.llm.line_templates import drop_recurring_lines
from placelink.llm.piece_model import PieceModel
from placelink.llm.pieces import decode_ids, encode_texts
from placelink.llm.pii import pseudonymize
from placelink.llm.quality import evaluate_quality
from placelink.llm.simhash import near_duplicate_groups
from placelink.llm.tables import read_table
from placelink.llm.warc import archive_pages, audit_archive
from placelink.logs import logger
from placelink.sources.scratch import create_scratch_folder

PSEUDONYM_KEY_SETTING = "spark.placelink.pseudonym.secret"
_DEMO_KEY = "public key for trial runs"


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read the files back and return the audit result for each page."""
    output_dir = output or create_scratch_folder(spark, "archive")
    archive_pages(read_table(spark, data_dir, "pages"), output_dir)
    return audit_archive(spark, output_dir)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of each document that overlap benchmark passages, with a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.concat_ws(
        ",", F.sort_array(F.col("item_ids").cast("array<string>"))
    )
    item_cols = F.size("item_ids").cast("long").alias("n_items"), F.sha2(
        item_ids_csv, 256
    ).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "nearest_lang",
        "class_distance",
        "word_distance",
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a chat transcript, in reply order and with quotes removed."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines of each document whose template recurs across documents."""
    return drop_recurring_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def tokenized_documents(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    return tokenize_and_verify(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), model_file
    )


def tokenize_and_verify(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text)."""
    model = PieceModel.load(model_file)
    hash_col = unique_column_name(docs, "_text_hash")
    encoded = encode_texts(docs.withColumn(hash_col, F.xxhash64("text")), model)
    is_lossless = F.xxhash64(decode_ids(F.col("token_ids"), model)) == F.col(hash_col)
    token_count = F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long")
    return encoded.withColumns(
        {"n_tokens": token_count, "round_trip": is_lossless}
    ).drop(hash_col)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key in ``spark.placelink.pseudonym.secret``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        logger.warning(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can reverse these pseudonyms"
        )
    return pseudonymize(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        key or _DEMO_KEY,
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on all but the 25% ``held_out`` split."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    predictions = identify_language(docs, learn_profiles(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")
