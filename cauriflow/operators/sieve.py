"""Join prefiltering to avoid shuffling rows that cannot match."""

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from cauriflow.functions.columns import unique_column_name
from cauriflow.operators.joins import Measured, lookup_join
from cauriflow.sources.scratch import Scratch

MAX_WORDS = 2**20
KEYS_PER_WORD = 4
MAX_BITS_PER_KEY = 4


class KeyPrefilter:
    """Splits rows map-side into `candidates` that may match a table's keys and all `others`.

    A key set small enough to broadcast is matched exactly. Larger sets use a Bloom filter, stored
    as a table of at most `MAX_WORDS` 64-bit words. It has no false negatives, but its false
    positive rate rises as it fills. The key column must have the same type on both sides.
    """

    def __init__(self, table: Measured, key: str, scratch: Scratch):
        self.keys = table.select(key)
        self._key = key
        self._scratch = scratch
        self._size = min(table.count // KEYS_PER_WORD + 1, MAX_WORDS)

    @property
    def is_exact(self) -> bool:
        return self.keys.fits_broadcast

    def candidates(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_anti")

    def _word(self) -> Column:
        return shiftrightunsigned(xxhash64(self._key), 32) % self._size

    def _bits(self) -> Column:
        """Return a key's bitmask, sized to leave half of each word unset where possible."""
        n_bits = min(
            max(32 * self._size // (self.keys.count or 1), 1), MAX_BITS_PER_KEY
        )
        offsets = (
            shiftright(xxhash64(self._key), 6 * i).bitwiseAND(63) for i in range(n_bits)
        )
        one = lit(1).cast("long")
        masks = (
            call_function("shiftleft", one, offset.cast("int")) for offset in offsets
        )
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    @cached_property
    def _words(self) -> DataFrame:
        by_word = self.keys.rows.groupBy(self._word().alias("word"))
        return self._scratch.store(by_word.agg(bit_or(self._bits()).alias("bits")))

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self.is_exact:
            return lookup_join(df, self.keys, self._key, how)
        word_col = unique_column_name("_word", df)
        bits_col = unique_column_name("_bits", df)
        may_match = [
            col(self._key).isNotNull(),
            col(word_col) == self._word(),
            col(bits_col).bitwiseAND(self._bits()) == self._bits(),
        ]
        return df.join(broadcast(self._words.toDF(word_col, bits_col)), may_match, how)
