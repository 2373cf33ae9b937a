"""Line deduplication with a fixed-depth log-template tree, based on Drain (He, Zhu, Zheng and Lyu, ICWS 2017).

The tree groups lines by token count, then by leading tokens. Within a leaf, a token is variable if it looks like a
number, email address or URL, or if few documents have it at that position. A token is also variable if it is rarer,
or its position has higher cardinality, than the rest of its line; this detects word-valued fields in a leaf of any
size. Masking variable tokens gives the line's template, such as ``Posted by <*> on <*>``. Drain processes lines
sequentially, but here templates come from counts, so they are independent of row order and no large leaf is
collected into a single task.

Lines too long to recur by chance are also matched exactly, by digest, and need only appear in two documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.llm.columns import (
    WORD_PATTERN,
    let,
    split_lines,
    sequence_from_one,
    array_sum,
    extract_words,
)
from placelink.llm.frames import document_key, sift, join_document_results
from placelink.operators.frames import attach, prevent_inlining, union_all
from placelink.session import get_shuffle_partition_count
from placelink.sources.scratch import materialize, scratch_scope

WILDCARD = "<*>"

_VARIABLE_TOKEN_PATTERN = r"[0-9]|\w@\w|://"

_TOKEN_KEY = ("leaf", "position", "token")

# Leaves with more characters than this are salted into several parts for token counting.
_PART_CHARS = 1 << 20


@dataclass(frozen=True)
class TemplateTree:
    """Settings for line parsing and the minimum document count at which a template is boilerplate.

    ``min_similarity`` is the fraction of its tokens that a line must share with other lines in its leaf. A line
    below this threshold, or with no constant token, is its own template. A line with at least ``passage_tokens``
    tokens is a passage: an exact match between two documents is treated as duplication rather than coincidence.
    """

    leading_tokens: int = 2
    min_similarity: float = 0.75
    min_documents: int = 5
    passage_tokens: int = 5


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Remove lines whose template recurs across documents from ``docs`` (doc_id, text).

    Every row is returned with its updated ``text`` and ``n_lines_dropped``, replacing any column of that name.

    Documents with identical text count once, so exact duplicates are left to document deduplication. Lines shared
    by near duplicates do count as recurring. To preserve their content, the first document with a template (ordered
    by id, nulls last, then by text hash) keeps such lines if they make up most of its text. A passage in too few
    documents to be boilerplate is always kept in the first document and removed from the others.

    Blank lines, null texts and empty texts are preserved. Long texts are not truncated, duplicate rows get the
    same result, and empty input returns no rows.
    """
    is_first_document = F.col("document.text_hash") == F.col("first_document.text_hash")
    is_boilerplate = F.col("n_documents") >= tree.min_documents
    with scratch_scope(docs.sparkSession) as keep:
        drop_candidates = (
            _match_lines(docs, tree)
            .filter(is_boilerplate | ~is_first_document)
            .groupBy("document")
        )
        drop_candidates = drop_candidates.agg(
            F.collect_set(F.when(is_first_document, F.col("line_no"))).alias("owned"),
            F.collect_set(F.when(~is_first_document, F.col("line_no"))).alias(
                "borrowed"
            ),
        )
        drop_candidates = keep(materialize(drop_candidates, "drops"))

    def build_columns(result: Column) -> dict[str, Column]:
        def get_dropped_line_nos(lines: Column) -> Column:
            first_seen_chars = array_sum(
                F.transform(
                    result["owned"],
                    lambda line_no: F.length(F.element_at(lines, line_no)),
                )
            )
            is_original = 2 * first_seen_chars > F.length(F.concat_ws("\n", lines))
            return F.when(is_original, result["borrowed"]).otherwise(
                F.concat(result["borrowed"], result["owned"])
            )

        def build_cleaned_text(lines: Column) -> Column:
            retained_line_nos = F.array_except(
                sequence_from_one(F.size(lines)), get_dropped_line_nos(lines)
            )
            return F.concat_ws(
                "\n",
                F.transform(
                    retained_line_nos, lambda line_no: F.element_at(lines, line_no)
                ),
            )

        lines = split_lines(F.col("text"))
        is_unmatched = result["owned"].isNull()
        return {
            "text": F.when(is_unmatched, F.col("text")).otherwise(
                let(lines, build_cleaned_text)
            ),
            "n_lines_dropped": F.when(is_unmatched, 0)
            .otherwise(F.size(let(lines, get_dropped_line_nos)))
            .cast("long"),
        }

    return join_document_results(docs, drop_candidates, build_columns)


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each line (``document``, 1-based ``line_no``) that matches a recurring ``template``.

    Rows include the template's ``n_documents`` and ``first_document``. A line matching several recurring templates
    is returned once. A shared passage that is not boilerplate is its own template, with fewer than
    ``min_documents`` documents.
    """
    return _match_lines(docs, tree, "template")


def _match_lines(docs: DataFrame, tree: TemplateTree, *extra_cols: str) -> DataFrame:
    """Implement ``find_recurring_lines``.

    A ``template`` is as long as its line, so it is only shuffled if requested in ``extra_cols``.
    """
    lines = _parse_lines(docs, tree)
    document_count = F.count_distinct("document.text_hash").alias("n_documents")
    is_recurring = F.col("n_documents") >= F.when(F.col("verbatim"), 2).otherwise(
        tree.min_documents
    )

    # No template is in more documents than its leaf, so small leaves with no shared passage are pruned by hash alone.
    verbatim_flags = F.when(F.col("is_passage"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    hashes = lines.select(
        "document",
        "leaf",
        F.xxhash64("line").alias("line_hash"),
        verbatim_flags.alias("counted"),
    )
    hashes = hashes.withColumn("verbatim", F.explode("counted"))
    leaves = hashes.groupBy(
        "leaf", "verbatim", F.when(F.col("verbatim"), F.col("line_hash"))
    ).agg(document_count)
    leaves = materialize(
        leaves.filter(is_recurring).select("leaf").distinct(), "leaves"
    )
    # A Bloom filter false positive admits all lines of a small leaf, and the exact counts below filter them out.
    candidate_lines = materialize(
        sift(lines, leaves, "leaf").withColumn("wording", _digest("line")), "lines"
    )

    distinct_lines = candidate_lines.groupBy("wording").agg(
        *(F.first(name).alias(name) for name in ("leaf", "line", "is_passage"))
    )
    distinct_lines = materialize(
        distinct_lines.join(
            candidate_lines.groupBy("wording").agg(document_count), "wording"
        ),
        "wordings",
    )
    passages = distinct_lines.filter("is_passage AND n_documents > 1").select(
        "wording", F.col("line").alias("template")
    )
    templates = _build_candidate_templates(distinct_lines, tree).withColumn(
        "verbatim", F.lit(False)
    )
    templates = union_all([templates, passages.withColumn("verbatim", F.lit(True))])
    templates = templates.select(
        "wording",
        "choice",
        "verbatim",
        _digest("template").alias("template_id"),
        *extra_cols,
    )
    templates = materialize(templates, "templates")
    occurrences = candidate_lines.select("document", "line_no", "wording")
    doc_templates = materialize(
        occurrences.join(templates, "wording").select(
            "document", "template_id", "verbatim"
        ),
        "uses",
    )

    first_document = F.min(F.struct(F.col("document.doc_id").isNull(), "document"))[
        "document"
    ].alias("first_document")
    recurring = (
        doc_templates.groupBy("template_id", "verbatim")
        .agg(document_count, first_document)
        .filter(is_recurring)
    )
    best_match = F.min(
        F.struct("verbatim", "choice", "n_documents", "first_document", *extra_cols)
    ).alias("match")
    matches = (
        attach(templates, recurring, ["template_id", "verbatim"])
        .groupBy("wording")
        .agg(best_match)
    )
    matches = matches.select("wording", "match.*").drop("verbatim", "choice")
    return attach(occurrences, matches, ["wording"]).drop("wording")


def _parse_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each non-blank, whitespace-normalized ``line`` with its ``leaf`` (tree path hash) and ``is_passage``."""
    lines = docs.select(document_key(), "text").select(
        "document", F.posexplode(split_lines(F.col("text")))
    )
    lines = lines.filter(F.col("col").rlike(WORD_PATTERN)).withColumn(
        "tokens", prevent_inlining(extract_words(F.col("col")))
    )
    path = [
        F.size("tokens"),
        *(
            _mask_variable_token(F.get("tokens", depth))
            for depth in range(tree.leading_tokens)
        ),
    ]
    leaf = prevent_inlining(F.xxhash64(*path)).alias("leaf")
    line = F.concat_ws(" ", "tokens").alias("line")
    is_passage = (F.size("tokens") >= tree.passage_tokens).alias("is_passage")
    return lines.select(
        "document", F.expr("pos + 1 AS line_no"), leaf, line, is_passage
    )


def _build_candidate_templates(
    distinct_lines: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Build up to three ``template`` candidates for each distinct line, numbered by ``choice``.

    A token is frequent if at least ``min_documents`` documents have it at that position. In a large leaf, even the
    values of a variable field can be frequent, so the first two candidates keep only as many frequent tokens as
    ``min_similarity`` requires, plus ties. The first prefers tokens with the highest support, and the second prefers
    positions with the fewest frequent values. The last candidate keeps all frequent tokens.
    """
    frequent_tokens = (
        _count_partial_support(distinct_lines, tree)
        .groupBy(*_TOKEN_KEY)
        .agg(F.sum("support").alias("support"))
    )
    frequent_tokens = materialize(
        frequent_tokens.filter(F.col("support") >= tree.min_documents), "common"
    )
    cardinalities = frequent_tokens.groupBy("leaf", "position").agg(
        F.count("*").alias("variety")
    )
    key_hash = F.xxhash64(*_TOKEN_KEY).alias("place_hash")
    tokens = sift(
        _explode_tokens(distinct_lines).select("wording", *_TOKEN_KEY, key_hash),
        frequent_tokens.select(key_hash),
        "place_hash",
    )
    token_stats = attach(
        tokens, attach(frequent_tokens, cardinalities, ["leaf", "position"]), _TOKEN_KEY
    )
    token_stats = token_stats.groupBy("wording").agg(
        F.collect_list(F.struct("position", "support", "variety")).alias("steady")
    )

    def build_template(words: Column, constant_positions: Column) -> Column:
        variable_positions = F.array_except(
            F.sequence(F.lit(0), F.size(words) - 1), constant_positions
        )
        indexed_tokens = F.concat(
            F.transform(
                variable_positions,
                lambda i: F.struct(i.alias("at"), F.lit(WILDCARD).alias("token")),
            ),
            F.transform(
                constant_positions,
                lambda i: F.struct(i.alias("at"), words[i].alias("token")),
            ),
        )
        return let(
            F.sort_array(indexed_tokens)["token"],
            lambda masked: F.when(
                F.exists(masked, lambda token: token != WILDCARD),
                F.concat_ws(" ", masked),
            ),
        )

    def select_top_positions(
        min_constants: Column, score_fn: Callable[[Column], Column]
    ) -> Column:
        cutoff = F.element_at(
            F.sort_array(F.transform("steady", score_fn), asc=False), min_constants
        )
        return let(
            cutoff,
            lambda min_score: F.filter(
                "steady", lambda token: score_fn(token) >= min_score
            )["position"],
        )

    def build_candidates(words: Column) -> Column:
        def generalize_line(min_constants: Column) -> Column:
            by_support = select_top_positions(
                min_constants, lambda token: token["support"]
            )
            by_cardinality = select_top_positions(
                min_constants, lambda token: -token["variety"]
            )
            position_sets = F.array_distinct(
                F.array(by_support, by_cardinality, F.col("steady.position"))
            )
            templates = F.transform(
                position_sets,
                lambda positions: F.coalesce(build_template(words, positions), "line"),
            )
            return F.when(F.array_size("steady") >= min_constants, templates)

        variable_count = F.size(
            F.filter(words, lambda token: token.rlike(_VARIABLE_TOKEN_PATTERN))
        )
        return let(
            F.greatest(
                F.ceil(tree.min_similarity * F.size(words)) - variable_count, F.lit(1)
            ).cast("int"),
            generalize_line,
        )

    candidates = F.coalesce(
        let(F.split("line", " "), build_candidates), F.array("line")
    )
    return distinct_lines.join(token_stats, "wording", "left").select(
        "wording", F.posexplode(candidates).alias("choice", "template")
    )


def _count_partial_support(distinct_lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Count the ``support`` of each potentially frequent token within each salted part of its leaf.

    In larger corpora, more prose lines share a leaf by chance, and nearly all of their tokens are rare. Lines are
    therefore shuffled instead of tokens, and an unsalted leaf's rare tokens are pruned in the task that counts them.
    """
    part_counts = distinct_lines.groupBy("leaf").agg(
        F.ceil(F.sum(F.length("line")) / _PART_CHARS).alias("parts")
    )
    salt = F.pmod(F.xxhash64("wording"), "parts").alias("part")
    salted_lines = attach(
        distinct_lines, part_counts.filter("parts > 1"), ["leaf"], "left"
    ).select("leaf", salt, "line", "n_documents")
    tokens = _explode_tokens(
        salted_lines.repartition(
            get_shuffle_partition_count(distinct_lines.sparkSession), "leaf", "part"
        )
    )
    partial_support = tokens.groupBy("part", *_TOKEN_KEY).agg(
        F.sum("n_documents").alias("support")
    )
    return partial_support.filter(
        F.col("part").isNotNull() | (F.col("support") >= tree.min_documents)
    )


def _explode_tokens(lines: DataFrame) -> DataFrame:
    """Explode each ``line`` into (``position``, ``token``) rows, excluding tokens that match the variable pattern."""
    tokens = lines.select(
        "*", F.posexplode(F.split("line", " ")).alias("position", "token")
    )
    return tokens.filter(~F.col("token").rlike(_VARIABLE_TOKEN_PATTERN)).drop("line")


def _mask_variable_token(token: Column) -> Column:
    return F.when(token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(token)


def _digest(column: str) -> Column:
    """Return a 128-bit digest, since a large corpus has enough lines for 64-bit hashes to collide."""
    return F.unhex(F.md5(column))
