"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cauriflow.functions.columns import unique_column_name

HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 2_000
MAX_SALTS = 1_024
KEY_BUCKETS = 65_536


def _filter_hot_buckets(hashes_df: DataFrame) -> DataFrame:
    """Keep rows whose hash bucket is large enough to contain a hot key."""
    bucketed_df = hashes_df.withColumn("bucket", pmod("hash", lit(KEY_BUCKETS)))
    hot_buckets_df = (
        bucketed_df.groupBy("bucket").count().where(col("count") > HOT_KEY_ROWS)
    )
    return bucketed_df.join(broadcast(hot_buckets_df), "bucket", "left_semi")


class HotKeys:
    """The most frequent keys in a table, computed lazily and cached.

    Any excluded key has at most `HOT_KEY_ROWS` rows, or less than 1 / `MAX_HOT_KEYS` of all rows.
    The choice of hot keys only affects how work is distributed, never the result.
    For a pre-aggregated table, `weight` names the count column. With `mostly_unique`, rows are
    first counted by hash bucket. This costs a second scan, but finds the same hot keys without
    shuffling every distinct key.
    """

    def __init__(
        self,
        rows: DataFrame | None = None,
        *keys: str,
        weight: str | None = None,
        mostly_unique: bool = False,
    ):
        self._rows = rows
        self._keys = keys
        self._weight = weight
        self._mostly_unique = mostly_unique

    @cached_property
    def _rows_by_hash(self) -> dict[int, int]:
        if self._rows is None:
            return {}
        key_hash = xxhash64(*self._keys)
        if self._weight:
            counts_df = self._rows.select(key_hash, col(self._weight).alias("count"))
        elif self._mostly_unique:
            candidates_df = _filter_hot_buckets(
                self._rows.select(key_hash.alias("hash"))
            )
            counts_df = candidates_df.groupBy("hash").count()
        else:
            counts_df = self._rows.groupBy(key_hash).count()
        hot_counts_df = counts_df.where(col("count") > HOT_KEY_ROWS)
        return dict(hot_counts_df.orderBy(desc("count")).take(MAX_HOT_KEYS))

    @property
    def exist(self) -> bool:
        return bool(self._rows_by_hash)

    @property
    def salts(self) -> int:
        """The number of salt values per hot key."""
        return min(
            max(self._rows_by_hash.values(), default=0) // HOT_KEY_ROWS + 1, MAX_SALTS
        )

    def include(self, *keys: str) -> Column:
        """Return a hot key predicate. Column types must match those of the counted keys."""
        return xxhash64(*keys).isin(list(self._rows_by_hash))


NO_HOT_KEYS = HotKeys()


def task_salt(num_salts: int) -> Column:
    """Return a salt in [0, `num_salts`) derived from the row's partition ID.

    Unlike a row hash, it can separate identical rows. Unlike a random salt, it is stable across
    task retries.
    """
    return spark_partition_id() % num_salts


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates only their lookup rows."""
    if not hot_keys.exist:
        return rows.join(lookup_df, list(join_keys), how)
    is_hot = hot_keys.include(*join_keys)
    salt_col = unique_column_name("_salt", rows, lookup_df)
    salt_values = sequence(lit(0), when(is_hot, hot_keys.salts - 1).otherwise(0))
    salted_df = rows.withColumn(
        salt_col, when(is_hot, task_salt(hot_keys.salts)).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(salt_col, explode(salt_values))
    return salted_df.join(replicated_df, [*join_keys, salt_col], how).drop(salt_col)
