"""Scan a corpus for license notices.

Spark extracts blocks of lines around cue words. Blocks are deduplicated so that `license_matching`
processes each distinct block once, and the matched notices are joined back to the documents.
"""

import re
from bisect import bisect_right
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    col,
    collect_set,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from cauriflow.llm.license_matching import Catalogue, LicenseMatcher, normalize_words
from cauriflow.llm.ragged import Ragged, lengths_to_offsets
from cauriflow.llm.rows import attach, digest, let, text_digest, valid_text
from cauriflow.llm.spans import merged_spans, array_or_empty, span
from cauriflow.llm.workers import map_rows
from cauriflow.operators.joins import lookup_join
from cauriflow.sources.scratch import Scratch

# Each match contains at least one word as tokenized by the matcher, so a block is never too short.
_WORD_PATTERN = r"\p{L}\S*"

_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "lines_before": pa.int32(),
            "license": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "saving": pa.int32(),
            "differences": pa.list_(
                pa.struct({"expected": pa.string(), "found": pa.string()})
            ),
        }
    )
)


@lru_cache(maxsize=1)
def _get_worker_matcher(catalogue: Catalogue) -> LicenseMatcher:
    return LicenseMatcher(catalogue)


def _cue_pattern(cue: str) -> str:
    """Build a regex for a cue's words with any separators, or its leading words at end of line."""
    first, *rest = map(re.escape, cue.split(" "))
    return first + "".join(rf"(?:\W+{word}|\W*$)" for word in rest)


def _extract_candidate_blocks(docs: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return each candidate `block` with its text digest `key` and 1-based starting `line`.

    A line containing a cue is extended with whole lines of context, regardless of their length or
    number, to cover the maximum extent of a notice.
    """
    cue_regex = "(?i)" + "|".join(map(_cue_pattern, catalogue.cues))

    def expand_to_words(line: Column, index: Column) -> Column:
        has_cue = line.rlike(cue_regex)
        word_count = greatest(
            regexp_count(line, lit(_WORD_PATTERN)), has_cue.cast("int")
        )
        word = struct(index.alias("line"), has_cue.alias("has_cue"))
        return array_repeat(word, least(word_count, lit(catalogue.reach)))

    def find_line_spans(words: Column) -> Column:
        def context_span(word: Column, index: Column) -> Column:
            first = get(words, greatest(index - catalogue.reach, lit(0)))
            last = get(words, least(index + catalogue.reach, size(words) - 1))
            return when(word["has_cue"], span(first["line"], last["line"] + 1))

        return let(array_compact(transform(words, context_span)), merged_spans)

    def extract_blocks(lines: Column) -> Column:
        def slice_block(bounds: Column) -> Column:
            block = array_join(
                F.slice(lines, bounds["start"] + 1, bounds["end"] - bounds["start"]),
                "\n",
            )
            return struct((bounds["start"] + 1).alias("line"), block.alias("block"))

        return transform(
            let(flatten(transform(lines, expand_to_words)), find_line_spans),
            slice_block,
        )

    candidates = docs.where(col("text").rlike(cue_regex)).select(
        text_digest().alias("key"), "text"
    )
    return candidates.select(
        "key", inline(let(split(valid_text(), "\n"), extract_blocks))
    )


def _locate_notices(block: str, matcher: LicenseMatcher) -> list[tuple]:
    """Return each notice prefixed with its line offset, with word offsets relative to that line."""
    notices = matcher.notices(block)
    terminated_lines = block.split("\n")[:-1] if notices else []
    line_starts = lengths_to_offsets(
        [len(normalize_words(f"{line}\n")) for line in terminated_lines]
    ).tolist()
    located = []
    for notice in notices:
        line = bisect_right(line_starts, notice.start) - 1
        start = notice.start - line_starts[line]
        end = notice.end - line_starts[line]
        located.append((line, *notice._replace(start=start, end=end)))
    return located


def _license_columns(found: Column) -> dict[str, Column]:
    notices = array_or_empty(found["notices"])
    return {
        "notices": notices,
        "licenses": sort_array(array_distinct(notices["license"])),
    }


def scan_licenses(docs: DataFrame, catalogue: Catalogue = Catalogue()) -> DataFrame:
    """Add or replace `licenses` (sorted and distinct) and their `notices` (in document order).

    Each notice has its starting `line`, its `start` and `end` as word offsets from the start of
    that line, its `license`, the template's `saving` in bytes, and its `differences` from the
    template's wording.

    The result depends only on the full text, so duplicate rows get the same result. A null or empty
    text has no notices. Ties between templates are broken by catalogue order. Empty input returns
    an empty result.
    """

    def match_blocks(batch: Ragged) -> pa.Array:
        texts = map(bytes.decode, batch.as_binary().to_pylist())
        matcher = _get_worker_matcher(catalogue)
        return pa.array(
            [_locate_notices(text, matcher) for text in texts], _NOTICES_TYPE
        )

    spark = docs.sparkSession
    result_scratch = Scratch(spark, "licenses")
    with Scratch(spark, "license-blocks") as scratch:
        blocks = scratch.store(_extract_candidate_blocks(docs, catalogue))
        notices = map_rows(
            spark,
            match_blocks,
            col("block"),
            from_arrow_type(_NOTICES_TYPE).simpleString(),
        )
        block_key = digest("block").alias("block_key")
        scanned_blocks = (
            blocks.select("block")
            .distinct()
            .select(block_key, notices.alias("notices"))
        )
        matched_blocks = scratch.keep(scanned_blocks.where(size("notices") > 0))

        block_locations = blocks.select("key", "line", block_key)
        notice_rows = lookup_join(
            block_locations, matched_blocks, "block_key", "inner"
        ).select("*", inline("notices"))
        line = (col("line") + col("lines_before")).alias("line")
        notice = struct(line, "start", "end", "license", "saving", "differences")
        sorted_notices = sort_array(collect_set(notice))
        notices_by_text = result_scratch.keep(
            notice_rows.groupBy("key").agg(sorted_notices.alias("notices"))
        )
    return attach(docs, text_digest(), notices_by_text, _license_columns)
