"""An exact edit-distance join that only compares strings sharing a segment.

If a reference string is split into k + 1 segments, any k edits leave one segment intact and shift
it by at most k positions. A string within k edits therefore contains one of the segments near its
original offset, so an equi-join can find the candidate pairs
(Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    floor,
    greatest,
    levenshtein,
    lit,
    sequence,
    transform,
)

_PIECE_KEYS = ["_length", "_piece", "_text"]


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _piece(text_col: str, num_segments: int, shift: Column) -> Column:
    """Extract the substring at segment `_piece` of a `_length`-long string, offset by `shift`."""
    start = floor(col("_piece") * col("_length") / num_segments).cast("int")
    end = floor((col("_piece") + 1) * col("_length") / num_segments).cast("int")
    return col(text_col).substr(greatest(start + shift, lit(0)) + 1, end - start)


def edit_distance_join(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str, max_edits: int
) -> DataFrame:
    """Return distinct row pairs within `max_edits` edits, with their Levenshtein `distance`."""
    num_segments = max_edits + 1
    index = (
        right.withColumn("_length", F.length(right_col))
        .withColumn("_piece", _explode_range(0, max_edits))
        .withColumn("_text", _piece(right_col, num_segments, lit(0)))
    )
    shifts = sequence(lit(-max_edits), lit(max_edits))
    substrings = transform(shifts, lambda shift: _piece(left_col, num_segments, shift))
    length = F.length(left_col)
    probes = (
        left.withColumn(
            "_length", _explode_range(length - max_edits, length + max_edits)
        )
        .withColumn("_piece", _explode_range(0, max_edits))
        .withColumn("_text", explode(array_distinct(substrings)))
    )
    return (
        probes.join(index, _PIECE_KEYS)
        .drop(*_PIECE_KEYS)
        .withColumn("distance", levenshtein(left_col, right_col, max_edits))
        .where(col("distance") >= 0)
        .distinct()
    )
