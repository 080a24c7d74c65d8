"""Text expressions for formatting display labels and normalizing place names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    initcap,
    length,
    lower,
    pandas_udf,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
    when,
)

NO_LABEL = "N/A"

_AFTER_UNCASED = r"(?<=[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}])"


def normalize_label(name: Column | str, default: str = NO_LABEL) -> Column:
    """Convert a code to a title-case label, e.g. ``3d_plug-in_lamps`` to ``3D Plug-In Lamps``.

    Underscores become spaces and any uncased character is a word boundary, whereas ``initcap`` alone
    splits only on spaces. Whitespace is not trimmed. Null or empty input returns ``default``.
    """
    words = split(translate(name, "_", " "), _AFTER_UNCASED)
    label = array_join(transform(words, lambda word: initcap(word)), "")
    return when(length(name) > 0, label).otherwise(default)


def normalize_name(name: Column | str) -> Column:
    """Normalize a name for matching: strip accents, lowercase, and collapse and trim whitespace.

    Spark has no built-in Unicode decomposition, so that step runs in a pandas UDF on Arrow batches.
    Apply this to distinct values rather than to every row.
    """

    @pandas_udf("string")
    def decompose(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFD")

    unaccented = lower(regexp_replace(decompose(name), r"\p{M}", ""))
    return trim(regexp_replace(unaccented, r"[ \t\r\n]+", " "))


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"
