"""Allow or block URLs by rule, falling back to a trained classifier. Uses only built-in Spark functions.

The model is a logistic regression on hashed character n-grams of the host and path. Its fixed-size weight
vector is inlined in the query plan as a literal, so inference is a single projection with no shuffle or join.
"""

import json
import operator
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    greatest,
    inline,
    lit,
    pmod,
    regexp_extract,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from starloom.llm.corpus import sample_per_label
from starloom.storage.workspace import materialize

_GRAM_SIZES = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket, followed by the bias weight."""

    weights: Sequence[float]

    def probability(self, features: Column) -> Column:
        """Return the probability that a URL with these features should be blocked."""
        # Catalyst constant-folds this into one array literal, which avoids sending each weight to the JVM separately.
        weights = from_json(lit(json.dumps(list(self.weights))), "array<double>")
        margin = aggregate(
            features, lit(0.0), lambda acc, x: acc + weights[x["bucket"]] * x["value"]
        )
        return 1 / (1 + exp(-margin))


def fit_url_model(
    labelled: DataFrame,
    buckets: int = 1 << 15,
    max_rows: int = 20_000,
    steps: int = 16,
    l2: float = 0.01,
) -> UrlModel:
    """Train on at most ``max_rows`` rows of ``labelled`` (``url``, boolean ``blocked``), up to half per class.

    Each accelerated gradient descent step runs one aggregation. Each bucket's gradient is divided by a bound
    on its curvature, so rare n-grams converge as fast as common ones and there is no learning rate to tune.

    Rows with nulls are dropped and duplicates count once. With no training rows, all weights are zero
    and the model blocks nothing.
    """
    sample = sample_per_label(
        labelled.select("url", col("blocked").cast("int").alias("label")),
        "url",
        max_rows,
    )
    feature_sum = aggregate("features.value", lit(0.0), operator.add).alias("mass")
    features_df = _with_features(_with_host_and_path(sample), buckets).select(
        "label", "weight", "features", feature_sum
    )
    # The sample size is bounded, so coalesce to one partition to avoid a shuffle at each step.
    examples = materialize(features_df, "url-examples").coalesce(1)
    weighted_value = col("weight") * col("value")
    weights = lookahead = [0.0] * (buckets + 1)
    for step in range(steps):
        error = UrlModel(lookahead).probability(col("features")) - col("label")
        terms = examples.withColumn("error", error).select(
            "error", "weight", "mass", inline("features")
        )
        bucket_stats = terms.groupBy("bucket").agg(
            F.sum(weighted_value * col("error")),
            F.sum(weighted_value * col("mass")) / 4,
        )
        new_weights = list(lookahead)
        for bucket, gradient, curvature in bucket_stats.collect():
            new_weights[bucket] -= (gradient + l2 * lookahead[bucket]) / (
                curvature + l2
            )
        lookahead = [
            new + step / (step + 3) * (new - old)
            for new, old in zip(new_weights, weights)
        ]
        weights = new_weights
    return UrlModel(weights)


def judge_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    key: str = "page_id",
) -> DataFrame:
    """Return ``key``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``score`` for each row of ``pages``.

    The host follows the first ``://`` of ``url`` and is ASCII-lowercased; the path ends before ``?`` or
    ``#``. The longest matching rule applies, with ties going to the first listed. If no rule matches, ``rule``
    is null and the URL is blocked when its score exceeds ``threshold``.

    A null URL, or one without ``://``, is scored with an empty host and path. Long URLs are not truncated.
    Duplicate rows and null keys are preserved, extra columns are ignored, and empty input produces an empty result.
    """
    host, path = col("host"), col("path")
    rule_matches = (
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    matched_rule = coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
    features_df = _with_features(
        _with_host_and_path(pages.select(col(key).alias("key"), "url")),
        len(model.weights) - 1,
    )
    scored_df = features_df.withColumns(
        {"ruling": matched_rule, "score": model.probability(col("features"))}
    )
    model_verdict = when(col("score") > threshold, "block").otherwise("allow")
    verdict = coalesce("ruling.verdict", model_verdict).alias("verdict")
    return scored_df.select(
        col("key").alias(key),
        host,
        path,
        col("ruling.name").alias("rule"),
        verdict,
        "score",
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return df.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def _with_features(df: DataFrame, buckets: int) -> DataFrame:
    """Add a ``features`` column with a (bucket, value) pair for the bias and for each host and path n-gram."""
    # Use character arrays because the cost of a substring is linear in its start offset.
    char_arrays = {
        f"{part}_chars": split(concat(lit("^"), part, lit("$")), "")
        for part in ("host", "path")
    }
    ngrams = (
        _ngram_features(name, size, buckets)
        for name in char_arrays
        for size in _GRAM_SIZES
    )
    bias = array(struct(lit(buckets).alias("bucket"), lit(0.5).alias("value")))
    return df.withColumns(char_arrays).withColumn("features", concat(bias, *ngrams))


def _ngram_features(column: str, size: int, buckets: int) -> Column:
    """Build hashed n-gram features of one size, normalised by length so long hosts or paths get no extra weight."""
    chars = col(column)
    value = 1 / sqrt(F.size(chars) * len(_GRAM_SIZES))

    def build_feature(_: Column, index: Column) -> Column:
        bucket = pmod(
            F.hash(lit(column), F.slice(chars, index + 1, size)), lit(buckets)
        )
        return struct(bucket.alias("bucket"), value.alias("value"))

    return transform(
        F.slice(chars, 1, greatest(F.size(chars) - size + 1, lit(0))), build_feature
    )
