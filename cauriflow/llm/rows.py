"""Helpers for keying rows by content and joining operator results back to them.

Operators use content digests as keys instead of ids. Null or duplicate ids therefore cannot
conflate different texts, and duplicate texts are processed only once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
)

from cauriflow.functions.columns import ColumnOrName, unique_column_name
from cauriflow.operators.joins import Measured, lookup_join
from cauriflow.operators.skew import HotKeys


def text_or_empty(text: ColumnOrName = "text") -> Column:
    return coalesce(text, lit(""))


def valid_text(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(text_or_empty(text))


def digest(value: ColumnOrName) -> Column:
    """Return SHA-256 truncated to 128 bits; collisions are negligible among trillions of values."""
    return unhex(substring(sha2(value, 256), 1, 32))


def text_digest() -> Column:
    return digest(text_or_empty())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a loop."""
    return F.transform(array(value), body)[0]


def top_n_rows(df: DataFrame, n: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the first `n` rows in sort order, merged on an executor so only `n` are fetched."""
    return df.orderBy(*order_by).limit(n).coalesce(1)


def apply_preserving_columns(
    docs: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    visible: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Apply a transform that can read or replace only `visible` columns; keep the input columns."""
    aliases = [
        name if name in visible else f"hidden_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def attach(
    df: DataFrame,
    key: Column,
    results: Measured,
    build_columns: Callable[[Column], dict[str, Column]],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add columns to `df` by left-joining `results`, which must have at most one row per `key`.

    `build_columns` receives the matching result as a struct (null if unmatched) and returns the new
    columns. These replace columns of the same name; all other columns pass through unchanged.
    Pass `hot_keys` if the keys have already been counted, to avoid an extra scan of `df`.
    """
    key_name = unique_column_name("key", df)
    result_name = unique_column_name("found", df)
    fields = [name for name in results.rows.columns if name != "key"]
    lookup = results.select(
        col("key").alias(key_name), struct(*fields).alias(result_name)
    )
    joined = lookup_join(df.withColumn(key_name, key), lookup, key_name, hot=hot_keys)
    return joined.withColumns(build_columns(col(result_name))).drop(
        key_name, result_name
    )
