"""URL filtering: explicit rules first, then logistic regression on hashed character n-grams of host and path.

The model is a fixed-size weight vector embedded in the query plan, so classifying a table is a single projection.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.llm.columns import let, lower_ascii, array_sum
from placelink.llm.frames import with_struct_fields
from placelink.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_NGRAM_LENGTHS = (3, 4, 5)
_RULES_SCHEMA = "array<struct<verdict string, host string, path string>>"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# Log-odds magnitude used when the training data contains only one class.
_SATURATED_LOG_ODDS = 20.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and all its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model over hashed URL n-grams.

    The log-odds of blocking are the intercept plus the weight of each distinct bucket the URL's n-grams hash to.
    """

    intercept: float
    weights: Sequence[float] = (0.0,)

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the predicted probability that a URL should be blocked."""
        weights = F.from_json(F.lit(json.dumps(list(self.weights))), "array<double>")
        # For integer terms, this matches the bucket HashingTF assigned during training.
        buckets = F.transform(
            _hash_url_ngrams(host, path),
            lambda term: F.pmod(F.hash(term), F.lit(len(self.weights))),
        )
        log_odds = self.intercept + array_sum(
            F.transform(F.array_distinct(buckets), lambda bucket: weights[bucket])
        )
        return 1 / (1 + F.exp(-log_odds))


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 50_000,
    num_buckets: int = 1 << 16,
    reg_param: float = 0.01,
) -> UrlModel:
    """Fit a model to ``labelled_urls`` (url, blocked) with balanced class weights.

    Samples up to ``max_examples`` distinct URLs per class, taking the lowest hashes. Rows with nulls are ignored.
    With no blocked examples the model allows everything; with only blocked examples it blocks everything.
    """
    valid_urls = (
        labelled_urls.select("url", F.col("blocked").cast("boolean"))
        .dropna()
        .distinct()
    )
    allowed, blocked = (
        valid_urls.filter(F.col("blocked") == label)
        .orderBy(F.xxhash64("url"), "url")
        .limit(max_examples)
        for label in (False, True)
    )
    examples = materialize(allowed.union(blocked), "urls")
    counts = dict(examples.groupBy("blocked").count().collect())
    if len(counts) < 2:
        return UrlModel(_SATURATED_LOG_ODDS if True in counts else -_SATURATED_LOG_ODDS)

    examples = examples.select(
        _hash_url_ngrams(*split_url(F.col("url"))).alias("grams"),
        F.col("blocked").cast("double").alias("label"),
        (
            sum(counts.values())
            / F.when(F.col("blocked"), counts[True]).otherwise(counts[False])
        ).alias("weight"),
    )
    train = HashingTF(
        numFeatures=num_buckets, binary=True, inputCol="grams", outputCol="features"
    ).transform(examples)
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, weightCol="weight", maxIter=50
    )
    model = estimator.fit(train)
    return UrlModel(
        round(model.intercept, 6), model.coefficients.toArray().round(6).tolist()
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url`` by the longest matching rule, falling back to the model.

    Adds ``host``, ``path``, ``rule`` (the matched rule's host and path, or null), ``verdict`` and the model's
    ``block_probability``, replacing columns with the same names. The model blocks URLs scoring above ``threshold``.
    Block rules take precedence over allow rules of equal length. A URL that is null or lacks ``://`` has an empty
    host and path, and is scored by the intercept alone. Long URLs are not truncated, duplicate rows get identical
    results, and empty input returns no rows.
    """
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    )
    rules_array = F.from_json(
        F.lit(json.dumps([vars(rule) for rule in sorted_rules])), _RULES_SCHEMA
    )

    def classify(host: Column, path: Column) -> Column:
        def matches_rule(rule: Column) -> Column:
            in_domain = (host == rule["host"]) | host.endswith(
                F.concat(F.lit("."), rule["host"])
            )
            return in_domain & path.startswith(rule["path"])

        def build_result(rule: Column, probability: Column) -> Column:
            return F.struct(
                host.alias("host"),
                path.alias("path"),
                F.concat(rule["host"], rule["path"]).alias("rule"),
                F.coalesce(
                    rule["verdict"],
                    F.when(probability > threshold, BLOCK).otherwise(ALLOW),
                ).alias("verdict"),
                F.round(probability, 6).alias("block_probability"),
            )

        return let(
            F.get(F.filter(rules_array, matches_rule), 0),
            lambda rule: let(
                model.block_probability(host, path),
                lambda probability: build_result(rule, probability),
            ),
        )

    return with_struct_fields(
        pages,
        let(
            F.array(*split_url(F.col("url"))),
            lambda parts: classify(parts[0], parts[1]),
        ),
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the host (ASCII-lowercased) and the path (without query string or fragment)."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return let(host, lower_ascii), path


def _hash_url_ngrams(host: Column, path: Column) -> Column:
    """Hash all character n-grams, using separate namespaces for the host and the path."""

    def hash_ngrams(part: str, text: Column, length: int) -> Column:
        ngrams = F.regexp_extract_all(
            F.concat(F.lit("."), text, F.lit(".")),
            F.lit(f"(?s)(?=(.{{{length}}}))."),
            1,
        )
        return F.transform(ngrams, lambda ngram: F.hash(F.lit(part), ngram))

    parts = {"host": host, "path": F.lower(path)}
    return F.concat(
        *(
            hash_ngrams(part, text, length)
            for part, text in parts.items()
            for length in _NGRAM_LENGTHS
        )
    )
