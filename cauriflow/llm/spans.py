"""Column expressions for arrays of spans. A span has a 0-based `start` and an exclusive `end`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from cauriflow.functions.columns import ColumnOrName, as_column
from cauriflow.llm.rows import let


def span(start: ColumnOrName, end: ColumnOrName) -> Column:
    return struct(as_column(start).alias("start"), as_column(end).alias("end"))


def array_or_empty(items: Column) -> Column:
    return coalesce(items, array())


def merged_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    Starts and ends are sorted separately; a gap occurs wherever a start exceeds the previous end.
    """

    def merge(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]

        def has_gap_before(index: Column) -> Column:
            return coalesce(get(starts, index) > get(ends, index - 1), lit(True))

        merged_starts = F.filter(starts, lambda _, index: has_gap_before(index))
        merged_ends = F.filter(ends, lambda _, index: has_gap_before(index + 1))
        return zip_with(merged_starts, merged_ends, span)

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return let(struct(starts.alias("starts"), ends.alias("ends")), merge)


def covered_length(merged: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(merged, zero, lambda acc, x: acc + x["end"] - x["start"])


def complement_spans(merged: Column, length: Column) -> Column:
    """Return the gaps before, between and after the merged spans, including empty gaps."""
    starts = concat(array(lit(0)), merged["end"])
    return zip_with(starts, concat(merged["start"], array(length)), span)
