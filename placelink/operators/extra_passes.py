"""Fallback matching strategies for prospects, the external records left unmatched by the main passes.

None of them relies on the zip code, and all consider every anchor, whether or not it is already linked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelink.functions import geo
from placelink.functions.contact import MIN_FULL_PHONE
from placelink.functions.numeric import round_score
from placelink.functions.similarity import (
    may_be_similar,
    text_similarity,
    with_text_signatures,
)
from placelink.functions.text import words
from placelink.operators.blocking import block_join
from placelink.operators.candidates import anchor_side
from placelink.operators.frames import attach, prevent_inlining
from placelink.operators.link import select_best_matches
from placelink.operators.standardize import (
    filter_anchor_records,
    filter_external_records,
)
from placelink.operators.variants import variants
from placelink.sources.scratch import materialize
from placelink.specs import PAIR_KEY, RECORD_KEY

# Relaxes the exact filters below so that floating-point error cannot drop a valid candidate.
_TOLERANCE = 1e-6


def match_by_phone(
    prospects: DataFrame, records: DataFrame, max_anchors: int = 3
) -> DataFrame:
    """Link each prospect to the most similarly named anchor with the same state and phone number.

    Numbers shared by more than ``max_anchors`` anchors are treated as office or placeholder numbers and ignored.
    """
    keys = ["state", "phone"]
    phone_window = Window.partitionBy(*keys)
    # One row over the limit is enough to detect an overly common number, and Spark pushes this rank limit
    # down before the shuffle.
    eligible_anchors = (
        anchor_side(records.filter(F.col("phone") >= MIN_FULL_PHONE), keys)
        .withColumn("holder_no", F.row_number().over(phone_window.orderBy("anchor_id")))
        .filter(F.col("holder_no") <= max_anchors + 1)
        .select(
            *keys,
            "anchor_id",
            "anchor_name",
            F.max("holder_no").over(phone_window).alias("candidates"),
        )
        .filter(F.col("candidates") <= max_anchors)
    )
    pairs = attach(
        prospects.filter(F.col("phone") >= MIN_FULL_PHONE), eligible_anchors, keys
    )
    scored = pairs.withColumn("name_sim", text_similarity("name", "anchor_name"))
    best = select_best_matches(
        scored, "name_sim", then_by=["anchor_id", "phone", "candidates"]
    )
    return best.select(*PAIR_KEY, "phone", "name_sim", "candidates")


def match_by_distance(
    prospects: DataFrame,
    records: DataFrame,
    radius_m: float = 100.0,
    name_threshold: float = 0.8,
) -> DataFrame:
    """Link to the most similarly named anchor within ``radius_m``, breaking ties by distance rounded to millimetres.

    Each prospect is assigned to one cell of a 3D grid, and each anchor is replicated to the cells that its
    radius overlaps (at most eight).
    """
    place_columns = ["lat", "lon", "name"]
    is_valid = geo.is_valid_point(F.col("lat"), F.col("lon")) & (F.col("name") != "")
    deduplicated = variants(
        prospects.unionByName(filter_anchor_records(records)).filter(is_valid),
        place_columns,
    )
    coordinates = dict(zip("xyz", geo.to_cartesian_m(F.col("lat"), F.col("lon"))))
    places = materialize(deduplicated.withColumns(coordinates), "spots")

    def to_cell(metres: Column) -> Column:
        return F.floor(metres / (3 * radius_m))

    externals = with_text_signatures(filter_external_records(places), "name")
    anchors = with_text_signatures(anchor_side(places), "anchor_name")
    buffer_m = radius_m * (1 + _TOLERANCE)
    for axis in coordinates:
        coord = F.col(f"anchor_{axis}")
        externals = externals.withColumn(f"cell_{axis}", to_cell(F.col(axis)))
        anchors = anchors.withColumn(
            f"cell_{axis}",
            F.explode(F.sequence(to_cell(coord - buffer_m), to_cell(coord + buffer_m))),
        )
    candidates = (
        block_join(
            externals,
            anchors,
            ["state", "cell_x", "cell_y", "cell_z"],
            ["source", "source_id"],
            ["anchor_id"],
        )
        .filter(may_be_similar("name", "anchor_name", name_threshold))
        .withColumn(
            "distance_m",
            geo.distance_m(*map(F.col, ("lat", "lon", "anchor_lat", "anchor_lon"))),
        )
        .filter(F.col("distance_m") <= radius_m)
        .withColumns(
            {
                "name_sim": text_similarity("name", "anchor_name"),
                "nearness": F.round("distance_m", 3),
            }
        )
        .filter(F.col("name_sim") > name_threshold)
    )
    best = select_best_matches(
        candidates,
        "name_sim",
        ["state", *place_columns],
        ["nearness", "anchor_id", "distance_m"],
    )
    return attach(prospects, best, ["state", *place_columns]).select(
        *PAIR_KEY, "name_sim", "distance_m"
    )


def match_by_rare_words(
    prospects: DataFrame, records: DataFrame, min_cosine: float = 0.8
) -> DataFrame:
    """Link to the anchor in the same city whose name has the highest IDF-weighted cosine similarity.

    This is an exact prefix-filter join (Bayardo, Ma and Srikant, WWW 2007). With words ordered from
    rare to common, two names can only reach ``min_cosine`` if their first shared word is in both prefixes.
    Names are joined on prefix words only, so a common word does not cause a city-wide cross join.
    """
    tokenized = (
        prospects.unionByName(filter_anchor_records(records))
        .filter("city != ''")
        .withColumn("words", words("name"))
    )
    names = materialize(
        _with_idf_weights(variants(tokenized, ["city", "words"]), records),
        "weighted-names",
    )
    # To reach min_cosine, shared words must make up at least this fraction of each name's squared norm.
    min_overlap = min_cosine**2 - _TOLERANCE
    probes = names.withColumn("word", F.explode(_prefix_words(min_overlap)))
    keys = ["state", "city", "word"]
    shared_terms = F.filter(
        "terms", lambda term: F.array_contains("anchor_terms.word", term["word"])
    )
    cosine = round_score(
        _squared_norm(shared_terms) / F.sqrt(F.col("mass") * F.col("anchor_mass"))
    )
    candidates = (
        block_join(
            filter_external_records(probes),
            anchor_side(probes, keys),
            keys,
            ["source", "source_id"],
            ["anchor_id"],
        )
        .filter(
            F.least("mass", "anchor_mass")
            >= F.greatest("mass", "anchor_mass") * min_overlap
        )
        .filter(
            F.get(F.array_intersect("terms.word", "anchor_terms.word"), 0)
            == F.col("word")
        )
        .withColumn("cosine", prevent_inlining(cosine))
        .filter(F.col("cosine") >= min_cosine)
    )
    best = candidates.groupBy(
        "state", "city", F.sort_array("terms.word").alias("words")
    ).agg(
        F.min_by("anchor_id", F.struct(-F.col("cosine"), "anchor_id")).alias(
            "anchor_id"
        ),
        F.max("cosine").alias("cosine"),
        F.sum("anchor_copies").alias("candidates"),
    )
    matched = attach(
        prospects.withColumn("words", words("name")), best, ["state", "city", "words"]
    )
    return matched.select(*PAIR_KEY, "cosine", "candidates")


def _with_idf_weights(names: DataFrame, records: DataFrame) -> DataFrame:
    """Replace ``words`` with ``terms`` (words and squared IDF weights, rarest first) and ``mass`` (squared norm)."""
    idf = F.log(F.lit(float(records.count())) / F.count("*"))
    weights = (
        records.select(F.explode(words("name")).alias("word"))
        .groupBy("word")
        .agg((idf**2).alias("square"))
    )
    name_key = [*RECORD_KEY, "city", "copies"]
    return (
        attach(
            names.select(*name_key, F.explode("words").alias("word")), weights, ["word"]
        )
        .groupBy(*name_key)
        .agg(
            F.sort_array(F.collect_list(F.struct("square", "word")), asc=False).alias(
                "terms"
            )
        )
        .withColumn("mass", _squared_norm(F.col("terms")))
        .filter("terms[0].square > 0")
    )


def _prefix_words(min_overlap: float) -> Column:
    """Return each word that starts a suffix of ``terms`` holding at least the ``min_overlap`` fraction of ``mass``."""

    def accumulate(acc: Column, squared_weight: Column) -> Column:
        in_prefix = acc["rest"] >= F.col("mass") * min_overlap
        return F.struct(
            (acc["rest"] - squared_weight).alias("rest"),
            (acc["count"] + in_prefix.cast("int")).alias("count"),
        )

    initial = F.struct(F.col("mass").alias("rest"), F.lit(0).alias("count"))
    return F.slice(
        "terms.word", 1, F.aggregate("terms.square", initial, accumulate)["count"]
    )


def _squared_norm(terms: Column) -> Column:
    return F.aggregate(terms["square"], F.lit(0.0), lambda acc, x: acc + x)
