"""Subword segmentation using a lattice built from DataFrame joins.

Every substring up to the maximum piece length is joined to the piece table. The matches form a word's lattice
edges, and a Viterbi pass over them keeps the best path ending at each position.

For a unigram model, the best path has the highest total score. BPE scores are merge ranks, which cannot be
summed, so the path with the earlier merge is preferred instead. Both model types use the same fold and differ
only in this comparison, and both produce the same ids as SentencePiece.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.llm.columns import let
from placelink.llm.piece_model import BYTE_CODES, PieceModel
from placelink.sources.tables import literal_table

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

# Substrings of at least this length are only generated if some piece has the same prefix and length.
_PREFIX_CHARS = 4

# ``lengths`` and ``scores`` record the successive best edges into a path's end position, its own last edge first.
_PATHS_SCHEMA = "array<struct<codes: binary, score: double, lengths: array<int>, scores: array<float>>>"


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Replace each non-empty ``word`` with the ``codes`` of its best path. The other columns must form a unique key.

    The piece table is bounded by the model size, so it is broadcast. No shuffle is needed if the rows are already
    partitioned by any of the key columns.
    """
    max_piece_length = max(len(text) for text, _, _ in model.pieces)
    code_width = model.code_type.itemsize
    rows = (
        (text, (BYTE_CODES + piece_id).to_bytes(code_width), score)
        for text, piece_id, score in model.pieces
    )
    pieces = literal_table(
        words.sparkSession, rows, "piece string, code binary, score float"
    )

    # Taking a substring scans from the start of the string, so first extract a short lookahead for each position.
    lookaheads = F.regexp_extract_all(
        "word", F.lit(f"(?s)(?=(.{{1,{max_piece_length}}}))."), 1
    )
    spans = words.select("*", F.posexplode(lookaheads).alias("start", "ahead"))
    spans = spans.withColumn("stem", F.left("ahead", F.lit(_PREFIX_CHARS)))
    spans = spans.join(
        F.broadcast(_build_prefix_table(words.sparkSession, model)), "stem", "left"
    )
    spans = spans.withColumn(
        "length", F.explode(F.coalesce("lengths", F.lit(list(range(1, _PREFIX_CHARS)))))
    )
    spans = spans.filter(F.col("length") <= F.length("ahead"))
    edges = spans.withColumn("piece", F.left("ahead", "length")).join(
        F.broadcast(pieces), "piece", "left"
    )
    edges = edges.filter("code IS NOT NULL OR length = 1")

    byte_codes = F.unhex(
        F.regexp_replace(F.hex("piece"), "..", "00" * (code_width - 1) + "$0")
    )
    unknown_score = F.lit(
        min(score for _, _, score in model.pieces) - _UNKNOWN_PENALTY
    ).cast("float")
    edge = F.struct(
        (F.col("start") + F.col("length")).alias("end"),
        "length",
        F.coalesce("score", unknown_score).alias("score"),
        F.coalesce("code", byte_codes).alias("code"),
    )
    edges_by_word = edges.withColumn("edge", edge).groupBy(*words.drop("word").columns)
    edges_by_end = let(F.sort_array(F.collect_list("edge")), _group_edges_by_end)
    return edges_by_word.agg(
        _viterbi(edges_by_end, max_piece_length, model.is_bpe).alias("codes")
    )


def _build_prefix_table(spark: SparkSession, model: PieceModel) -> DataFrame:
    lengths = defaultdict(lambda: set(range(1, _PREFIX_CHARS)))
    for text, _, _ in model.pieces:
        if len(text) >= _PREFIX_CHARS:
            lengths[text[:_PREFIX_CHARS]].add(len(text))
    return literal_table(
        spark,
        zip(lengths, map(sorted, lengths.values())),
        "stem string, lengths array<int>",
    )


def _group_edges_by_end(edges: Column) -> Column:
    """Split edges sorted by (end, length) into one array per end, each starting with its single-character edge."""

    def split_groups(group_starts: Column) -> Column:
        def get_incoming_edges(first_index: Column, position: Column) -> Column:
            last_index = (
                F.coalesce(F.get(group_starts, position + 1), F.size(edges)) - 1
            )
            return F.transform(F.sequence(first_index, last_index), lambda i: edges[i])

        return F.transform(group_starts, get_incoming_edges)

    return let(
        F.filter(
            F.sequence(F.lit(0), F.size(edges) - 1), lambda i: edges[i]["length"] == 1
        ),
        split_groups,
    )


def _viterbi(edges_by_end: Column, max_piece_length: int, is_bpe: bool) -> Column:
    """Return the codes of the best path, folding over end positions with the recent best ``paths``, latest first.

    At each position, the single-character edge is the initial best and each longer edge is compared with the
    current best. Spark copies the whole accumulator at every step, so this comparison runs in an inner fold
    whose state is only ``best_edges``.
    """
    is_better = _merges_earlier if is_bpe else _scores_higher

    def extend_paths(paths: Column, incoming_edges: Column) -> Column:
        def update_best_edges(best_edges: Column, edge: Column) -> Column:
            base_case = F.when(edge["length"] == 1, F.array(edge))
            return base_case.when(
                is_better(paths, best_edges[0], edge), F.array_prepend(best_edges, edge)
            ).otherwise(best_edges)

        def prepend_best_path(best_edges: Column) -> Column:
            best_path = F.struct(
                F.concat(
                    _path_before(paths, best_edges[0])["codes"], best_edges[0]["code"]
                ).alias("codes"),
                _score_with_edge(paths, best_edges[0]).alias("score"),
                best_edges["length"].alias("lengths"),
                best_edges["score"].alias("scores"),
            )
            recent_paths = F.when(F.size(paths) <= max_piece_length, paths).otherwise(
                F.slice(paths, 1, max_piece_length)
            )
            return F.array_prepend(recent_paths, best_path)

        return F.aggregate(
            incoming_edges, incoming_edges, update_best_edges, prepend_best_path
        )

    initial_paths = F.array(
        F.struct(F.lit(b""), F.lit(0.0), F.lit([1]), F.lit([0.0]))
    ).cast(_PATHS_SCHEMA)
    return F.aggregate(
        edges_by_end, initial_paths, extend_paths, lambda paths: paths[0]["codes"]
    )


def _path_before(paths: Column, edge: Column) -> Column:
    return F.element_at(paths, edge["length"])


def _score_with_edge(paths: Column, edge: Column) -> Column:
    return _path_before(paths, edge)["score"] + edge["score"]


def _scores_higher(paths: Column, winner: Column, edge: Column) -> Column:
    """Check whether ``edge`` gives a better path score than ``winner``. Ties go to the longer last piece."""
    return _score_with_edge(paths, edge) >= _score_with_edge(paths, winner)


def _merges_earlier(paths: Column, winner: Column, edge: Column) -> Column:
    """Check whether ``edge`` merges ``winner`` with a left neighbour that is still unmerged at the edge's rank.

    The neighbour is either the last piece of the preceding path, or an earlier best edge at that position that was
    only merged into the next one at a later rank. For equal ranks, the leftmost merge is applied first.
    """
    prev_path = _path_before(paths, winner)
    left_length = edge["length"] - winner["length"]
    left_merge_score = F.get(
        prev_path["scores"],
        F.array_position(prev_path["lengths"], left_length).cast("int") - 2,
    )
    return (prev_path["lengths"][0] == left_length) | (left_merge_score < edge["score"])
