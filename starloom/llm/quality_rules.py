"""Quality rules whose thresholds adapt to each language and source. Built-in Spark functions only.

Text statistics are computed in one scan. Quantile sketches of the statistics, built per task and merged
per language and source, give Tukey fences. These are joined back, and documents outside a fence are rejected.
This lets long words be normal in one language, or symbols in one source, without a table of exceptions.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    grouping,
    grouping_id,
    length,
    lit,
    percentile_approx,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.llm.corpus import WORD_PATTERN, extract_words
from starloom.operators.joins import lookup, without_match
from starloom.storage.workspace import materialize


@dataclass(frozen=True)
class Signal:
    """A quality signal, defined as a SQL ratio of text counts. Rejects high outliers, and optionally low ones.

    ``least_spread`` is a lower bound on the interquartile range (IQR). Without it, a group in which most
    texts have no symbols would reject every text that has one.
    """

    name: str
    ratio: str
    least_spread: float
    rejects_low: bool = False


SIGNALS = (
    Signal("word_length", "word_chars / n_words", 0.5, rejects_low=True),
    Signal("symbols", "n_symbols / n_words", 0.04),
    Signal("capitals", "n_capitals / word_chars", 0.08),
    Signal("non_letters", "n_non_letters / word_chars", 0.1),
    Signal("duplicate_lines", "n_dup_lines / n_lines", 0.15),
    Signal("repeated_words", "n_repeat_words / n_words", 0.15),
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the fixed base rules and the adaptive Tukey fences.

    Each fence lies ``reach`` times the IQR beyond a quartile. A (language, source) group with fewer than
    ``min_group`` texts falls back to its language's fences, or to the corpus's if the language is also too small.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    signals: Sequence[Signal] = SIGNALS
    reach: float = 3.0
    min_group: int = 50
    sketch_accuracy: int = 1000


_COUNTS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_lines", "n_capitals", "n_non_letters"),
)


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return counts and quality flags for each row of ``documents`` (``doc_id``, ``text``, ``lang``, ``source``).

    ``base_failed`` flags texts that are too short or too repetitive; these are excluded when computing the
    fences. For all other texts, ``outliers`` lists the signals outside a fence, and ``kept`` is true if
    there are none. A value exactly on a fence passes. Exact duplicates are weighted by the logarithm of their
    count, so that many copies of one low-quality text can't skew the fences and make clean texts outliers.

    Null or empty texts have no words and fail the base rules; long texts are never truncated. A null
    language or source forms its own group. Duplicate rows and null ids are evaluated like any other row,
    extra columns are ignored, and empty input produces an empty result.
    """
    return _apply_quality_rules(documents, rules).select(
        "doc_id", *_COUNTS, "base_failed", "kept", "outliers"
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    rejected = _apply_quality_rules(documents, rules).where(~col("kept"))
    rows = documents.select(
        "doc_id", _content_hash().alias("content"), struct("*").alias("row")
    )
    return without_match(
        rows, rejected, ["doc_id", "content"], nulls_match=True
    ).select("row.*")


def _content_hash() -> Column:
    """Hash the language, source and text to distinguish rows that share an id."""
    return xxhash64(to_json(struct("lang", "source")), "text")


def _apply_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < max(rules.min_words, 1)) | too_repetitive
    stats = materialize(
        _compute_text_stats(documents).withColumn("base_failed", base_failed),
        "text-measures",
    )
    quartiles = materialize(
        _compute_quartiles(
            _downsample_duplicates(stats.where(~col("base_failed"))), rules
        ),
        "group-quartiles",
    )
    signal_names = [signal.name for signal in rules.signals]
    outlier_flags = (
        when(~col("base_failed"), _flag_outlier(signal, rules.reach))
        for signal in rules.signals
    )
    return (
        lookup(stats, quartiles, ["lang", "source"], signal_names, nulls_match=True)
        .withColumn("outliers", array_compact(array(*outlier_flags)))
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
    )


def _compute_text_stats(documents: DataFrame) -> DataFrame:
    """Compute each text's counts using row-level expressions only."""
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = documents.select(
        *(
            "doc_id",
            "lang",
            "source",
            _content_hash().alias("content"),
            text.alias("text"),
        ),
        *(extract_words(text).alias("words"), lines.alias("lines")),
    )
    words = col("words")
    trigrams = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))),
        lambda word, index: xxhash64(word, words[index + 1], words[index + 2]),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("sorted_windows")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("unusual", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("unusual", lit(r"[^\p{L}\p{M}]")),
    }
    return (
        tokenized.withColumns(
            {
                "windows": trigrams,
                "unusual": regexp_replace("text", r"[a-z\x20\x09-\x0D]+", ""),
            }
        )
        .withColumn("sorted_windows", _sorted_if_repeated(col("windows")))
        .select(
            "doc_id",
            "lang",
            "source",
            "content",
            *(counts[name].cast("long").alias(name) for name in _COUNTS),
        )
    )


def _sorted_if_repeated(trigrams: Column) -> Column:
    """Return sorted (trigram hash, position) pairs, or null if all are distinct, so most texts skip the sort."""
    indexed = transform(
        trigrams,
        lambda trigram, index: struct(trigram.alias("window"), index.alias("place")),
    )
    return when(size(array_distinct(trigrams)) < size(trigrams), sort_array(indexed))


def _count_repeated_words(trigrams: Column) -> Column:
    """Count the words covered by duplicate trigrams. ``trigrams`` must be sorted so that duplicates are adjacent."""

    def is_duplicate(entry: Column, index: Column) -> Column:
        return entry["window"].isin(
            get(trigrams, index - 1)["window"], get(trigrams, index + 1)["window"]
        )

    spans = transform(
        F.filter(trigrams, is_duplicate),
        lambda entry: sequence(entry["place"], entry["place"] + 2),
    )
    return zeroifnull(array_size(array_distinct(flatten(spans))))


def _downsample_duplicates(stats: DataFrame) -> DataFrame:
    """Downsample ``n`` copies of a text to ``1 + floor(log2(n))`` rows. Copies are combined before the shuffle."""
    duplicate_counts = stats.groupBy(*stats.drop("doc_id").columns).count()
    return duplicate_counts.withColumn(
        "vote", explode(sequence(lit(1), length(F.bin("count"))))
    )


def _compute_quartiles(stats: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each signal's quartiles per language and source, using the finest rollup level with enough texts."""
    signal_names = [signal.name for signal in rules.signals]
    quartile_exprs = (
        percentile_approx(expr(s.ratio), [0.25, 0.75], rules.sketch_accuracy)
        for s in rules.signals
    )
    is_reliable = (count("*") >= rules.min_group) | (grouping("lang") == 1)
    summary = when(
        is_reliable, struct(*map(Column.alias, quartile_exprs, signal_names))
    )
    rollup = materialize(
        stats.rollup("lang", "source").agg(
            grouping_id().alias("level"), summary.alias("own")
        ),
        "quartiles",
    )
    language_level = rollup.where("level = 1").select(
        "lang", col("own").alias("of_language")
    )
    corpus_level = rollup.where("level = 3").select("own").scalar()
    groups = lookup(
        rollup.where("level = 0"),
        language_level,
        "lang",
        ["of_language"],
        nulls_match=True,
    )
    return groups.withColumn(
        "best", coalesce("own", "of_language", corpus_level)
    ).select("lang", "source", "best.*")


def _flag_outlier(signal: Signal, iqr_multiplier: float) -> Column:
    """Return the signal's name if its value is outside one of its fences, otherwise null."""
    value = expr(signal.ratio)
    q1 = col(signal.name)[0]
    q3 = col(signal.name)[1]
    margin = iqr_multiplier * greatest(q3 - q1, lit(signal.least_spread))
    outlier_conditions = [value > q3 + margin] + [
        value < q1 - margin
    ] * signal.rejects_low
    return when(reduce(operator.or_, outlier_conditions), signal.name)
