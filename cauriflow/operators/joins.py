"""Lookup joins that choose a join strategy from the measured size of the lookup table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from cauriflow.functions.columns import ColumnOrName, quoted
from cauriflow.operators.skew import HotKeys, salted_join

BROADCAST_LIMIT_BYTES = 64 * 1024**2

_ROW_OVERHEAD_BYTES = 32
_SLOT_BYTES = 8


@dataclass(frozen=True, eq=False)
class Measured:
    """A DataFrame with its row count, uncompressed size and any additional metrics."""

    rows: DataFrame
    count: int
    size_bytes: int
    metrics: Mapping[str, Any] = field(default_factory=dict)

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= BROADCAST_LIMIT_BYTES

    def bounding(self, derived_df: DataFrame) -> "Measured":
        """Wrap a derived DataFrame, reusing this row count and size as upper bounds."""
        return replace(self, rows=derived_df)

    def select(self, *columns: ColumnOrName) -> "Measured":
        return self.bounding(self.rows.select(*columns))

    def where(self, condition: Column) -> "Measured":
        return self.bounding(self.rows.where(condition))

    def renamed(self, **new_names: str) -> "Measured":
        """Select and rename the columns given as `old="new"`, dropping the rest."""
        return self.select(*(col(old).alias(new) for old, new in new_names.items()))


def _size_sql(expr: str, kind: DataType) -> str:
    """Build SQL for a value's size in bytes: a fixed-width slot plus any variable-length data."""
    if isinstance(kind, StringType | BinaryType):
        sizes = [f"coalesce(octet_length({expr}), 0)"]
    elif isinstance(kind, StructType):
        sizes = [_size_sql(f"{expr}.{quoted(f.name)}", f.dataType) for f in kind]
    elif isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        sizes = [_size_sql(f"map_entries({expr})", ArrayType(entry_type))]
    elif isinstance(kind, ArrayType):
        item_size = _size_sql("item", kind.elementType)
        sizes = [
            f"coalesce(aggregate({expr}, 0, (bytes, item) -> bytes + {item_size}), 0)"
        ]
    else:
        sizes = []
    return f"({' + '.join([str(_SLOT_BYTES), *sizes])})"


def size_in_memory(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the uncompressed size of `df` in bytes."""
    field_sizes = " + ".join(_size_sql(quoted(f.name), f.dataType) for f in df.schema)
    return F.expr(f"coalesce(sum({_ROW_OVERHEAD_BYTES} + {field_sizes}), 0)")


def measure(df: DataFrame) -> Measured:
    """Compute the row count and size of a cheap-to-read table; otherwise use `Scratch.keep`."""
    return Measured(df, *df.agg(F.count("*"), size_in_memory(df)).first())


def lookup_join(
    df: DataFrame,
    lookup: Measured,
    on: str | Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `df` to a lookup table, using a broadcast join if it fits and a salted join otherwise.

    `how` is `left`, `inner`, `left_semi` or `left_anti`. When joining the same DataFrame
    repeatedly, pass its `HotKeys` so that key frequencies are computed at most once.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if lookup.fits_broadcast:
        return df.join(broadcast(lookup.rows), keys, how)
    # Spark estimates size from the compressed files, so it might still broadcast without the hint.
    return salted_join(
        df, lookup.rows.hint("merge"), keys, how, hot or HotKeys(df, *keys)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join aggregated DataFrames using null-safe equality on the join keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
