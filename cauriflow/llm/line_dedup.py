"""Remove boilerplate lines shared by many documents, such as menus, footers and cookie notices.

Batches of documents are added to a `LineRuns` index, which assigns each line to the first document
seen with it. Only hashes and line numbers are shuffled until the texts are rewritten.
"""

from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    concat_ws,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

from cauriflow.errors import SettingError
from cauriflow.llm.line_runs import LineRuns
from cauriflow.llm.rows import attach, digest, let, text_or_empty
from cauriflow.llm.spans import array_or_empty
from cauriflow.operators.joins import lookup_join
from cauriflow.sources.scratch import Scratch

MIN_LENGTH = 40
MIN_DOCUMENTS = 5

_WHITESPACE = " \t\n\x0b\x0c\r"


def _row_key() -> Column:
    return digest(
        concat_ws(":", text_or_empty(col("doc_id").cast("string")), text_or_empty())
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def hash_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Hash lines with at least `min_length` code points after trimming, for `LineRuns.add`.

    The hash ignores leading and trailing whitespace and ASCII case.
    """
    keyed = docs.select(col("doc_id").cast("long"), _row_key().alias("key"), "text")
    lines = keyed.select(
        "doc_id", "key", posexplode(_split_lines()).alias("line_number", "line")
    )
    stripped = btrim("line", lit(_WHITESPACE))
    line_hash = digest(translate(stripped, ascii_uppercase, ascii_lowercase))
    eligible_lines = lines.where(length(stripped) >= min_length)
    return eligible_lines.select(
        line_hash.alias("hash"), "doc_id", "key", "line_number"
    )


def _deduplicated_columns(found: Column) -> dict[str, Column]:
    dropped = found["dropped"]

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), dropped)
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    return {
        "text": when(dropped.isNull(), col("text")).otherwise(
            let(_split_lines(), rebuild_text)
        ),
        "n_lines": size(_split_lines()).cast("long"),
        "n_dropped": size(array_or_empty(dropped)).cast("long"),
    }


def drop_repeated_lines(
    docs: DataFrame, runs: LineRuns, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Drop duplicate lines from documents indexed in `runs`, using counts from all batches."""
    scratch = Scratch(docs.sparkSession, "line-drops")
    duplicates = runs.repeats()
    doc_counts = duplicates.select("hash", "doc_id").distinct().groupBy("hash").count()
    count_with_owner = col("count") + 1
    frequent_hashes = scratch.keep(
        doc_counts.where(count_with_owner >= min_documents).select("hash")
    )
    lines_to_drop = lookup_join(duplicates, frequent_hashes, "hash", "left_semi")
    drops_by_key = scratch.keep(
        lines_to_drop.groupBy("key").agg(collect_set("line_number").alias("dropped"))
    )
    scratch.release(frequent_hashes)
    return attach(docs, _row_key(), drops_by_key, _deduplicated_columns)


def _descending_id_ranges(lines: DataFrame, batches: int) -> list[Column]:
    """Return predicates that split lines into similarly sized batches by descending `doc_id`."""
    quantiles = [i / batches for i in range(1, batches)]
    boundaries = (
        lines.agg(percentile_approx("doc_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    lower_bound_filters = [
        col("doc_id").isNotNull() & (col("doc_id") >= boundary)
        for boundary in sorted(set(boundaries or []), reverse=True)
    ]
    return [
        ~previous & current
        for previous, current in pairwise([lit(False), *lower_bound_filters, lit(True)])
    ]


def deduplicate_lines(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = 4,
) -> DataFrame:
    """Deduplicate lines found in at least `min_documents` documents, keeping the largest `doc_id`.

    `text` is rewritten, and `n_lines` (the original count) and `n_dropped` are added or replaced.
    A new index is built from `batches` descending id ranges; the batch count does not affect the
    result.

    A null or empty text counts as one empty line and is unchanged. A text with all lines removed
    becomes empty. Rows with the same id count as one document, as do all rows with a null id, which
    rank lowest. A line repeated within a document counts once, and its occurrences are all kept or
    all dropped. Empty input returns an empty result.
    """
    if batches < 1:
        raise SettingError("batches must be positive")
    with Scratch(docs.sparkSession, "line-runs") as scratch:
        lines = scratch.store(hash_lines(docs, min_length))
        runs = LineRuns(docs.sparkSession, scratch.path("index"))
        for batch_id, batch_filter in enumerate(_descending_id_ranges(lines, batches)):
            runs.add(str(batch_id), lines.where(batch_filter))
        return drop_repeated_lines(docs, runs, min_documents)
