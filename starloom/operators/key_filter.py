"""Pre-filter a large table against a relatively small key set, so that only possible matches are shuffled.

Keys are stored in a blocked Bloom filter (Putze et al., WEA 2007): a table of 64-bit words, where each key
sets four bits in one word. There are no false negatives, but the false positive rate is about 1 in 60, so
an exact join must follow. The filter size is capped: beyond 12 million keys the false positive rate rises.
Keys are hashed as strings, which is suitable for string and integer columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, isnotnull

from starloom.functions.text import quoted
from starloom.operators.joins import with_match, without_match
from starloom.storage.workspace import materialize

_KEYS_PER_WORD = 6
_MAX_WORDS = 2**21


class KeyFilter:
    """Bloom filter over ``key`` in ``table``. Reads ``table`` twice unless ``approx_count`` is given."""

    def __init__(
        self, table: DataFrame, key: Sequence[str], approx_count: int | None = None
    ):
        self.table = table
        self.key = list(key)
        self._size = min(
            (table.count() if approx_count is None else approx_count) // _KEYS_PER_WORD
            + 1,
            _MAX_WORDS,
        )
        word_idx, bitmask = self._position(self.key)
        words = table.groupBy(expr(f"{word_idx} AS _word")).agg(
            expr(f"bit_or({bitmask}) AS _bits")
        )
        self._words = broadcast(materialize(words, "key-filter"))

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return rows that pass the Bloom filter, including false positives, without a shuffle."""
        return df.join(self._words, self._passes(self.key), "left_semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return rows rejected by the Bloom filter, without a shuffle."""
        return df.join(self._words, self._passes(self.key), "left_anti")

    def flag(self, df: DataFrame, key: Sequence[str], flag_col: str) -> DataFrame:
        """Add a boolean column ``flag_col`` indicating whether each row's ``key`` passes the Bloom filter."""
        joined = df.join(self._words, self._passes(key), "left")
        return joined.withColumn(flag_col, isnotnull("_word")).drop("_word", "_bits")

    def with_match(self, df: DataFrame) -> DataFrame:
        """Return rows with an exact key match. Null keys never match."""
        return with_match(self.candidates(df), self.table, self.key)

    def without_match(self, df: DataFrame) -> DataFrame:
        """Return rows without an exact key match. ``df`` is read twice."""
        return self.ruled_out(df).union(
            without_match(self.candidates(df), self.table, self.key)
        )

    def _position(self, key: Sequence[str]) -> tuple[str, str]:
        """Return SQL expressions for a key's word index and its bitmask within that word."""
        key_hash = f"xxhash64({', '.join(f'string({quoted(name)})' for name in key)})"
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
        return f"pmod(shiftright({key_hash}, 24), {self._size})", f"({bitmask})"

    def _passes(self, key: Sequence[str]) -> Column:
        word_idx, bitmask = self._position(key)
        return expr(f"{word_idx} = _word AND ({bitmask} & ~_bits) = 0")
