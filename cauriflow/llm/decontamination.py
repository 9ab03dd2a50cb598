"""Detect benchmark contamination in documents using a prefix-filtered set join.

Each window of benchmark words is a set of positional shingles. A document span that matches the
window contains all of them, except the few invalidated by each substituted word. It must therefore
contain at least one shingle from a short prefix of the set, under any fixed ordering. Ordering by
ascending corpus frequency makes that prefix highly selective (Chaudhuri, Ganti and Kaushik, 2006;
Xiao et al., 2008). Candidates are filtered by length and position, then verified word by word.

The corpus is scanned twice, for frequencies and for matches, and its words are never shuffled.
"""

import math
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_first,
    broadcast,
    col,
    collect_set,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    translate,
    when,
    xxhash64,
    zip_with,
)

from cauriflow.errors import SettingError
from cauriflow.llm.rows import attach, text_digest, text_or_empty
from cauriflow.llm.spans import covered_length, merged_spans, array_or_empty, span
from cauriflow.operators.joins import Measured, lookup_join
from cauriflow.operators.skew import HotKeys
from cauriflow.sources.scratch import Scratch

SHINGLES_PER_BROADCAST = 4_000_000

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class MatchingConfig:
    """Match criteria: `window_words` consecutive words with at most `changed_words` substitutions.

    For short windows, substitutions are capped so that at least one shingle stays intact.
    With no substitutions, `shingle_words` affects only performance.
    """

    window_words: int = 10
    changed_words: int = 0
    shingle_words: int = 3

    def __post_init__(self):
        if min(self.window_words, self.shingle_words) < 1 or self.changed_words < 0:
            raise SettingError(f"{self} needs positive sizes and no negative changes")


def words() -> Column:
    """Split `text` into words on non-alphanumeric ASCII characters, lowercasing only A to Z."""
    normalized = translate(
        text_or_empty(),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def _explode_shingles(texts: DataFrame, widths: Column, max_width: int) -> DataFrame:
    """Explode `words` into one hashed `shingle` per `position` and `width`."""
    position = col("position")
    width = col("width")
    # An inner explode would make Spark split each text again to check for an empty array.
    positions = texts.select("*", posexplode_outer("words").alias("position", "word"))
    in_bounds = positions.withColumn("width", explode(widths)).where(
        position + width <= size("words")
    )
    word_cols = [
        when(width > index, get("words", position + index))
        for index in range(max_width)
    ]
    return in_bounds.withColumn("shingle", xxhash64(*word_cols)).drop("word")


def _build_window_shingles(benchmark: DataFrame, config: MatchingConfig) -> DataFrame:
    """Return one row per `shingle` and `offset` of each distinct `window`, with its `item_ids`."""
    items = benchmark.select("item_id", words().alias("words")).where(size("words") > 0)
    last_start = greatest(size("words") - config.window_words + 1, lit(1))
    starts = items.withColumn("start", explode(sequence(lit(1), last_start)))
    window = F.slice("words", col("start"), config.window_words)
    windows = starts.groupBy(window.alias("words")).agg(
        collect_set("item_id").alias("item_ids")
    )
    width = least(size("words"), lit(config.shingle_words))
    shingles = _explode_shingles(windows, array(width), config.shingle_words)
    return shingles.withColumnsRenamed({"words": "window", "position": "offset"})


def _filter_by_shingles(
    corpus: DataFrame, shingles: DataFrame, scratch: Scratch
) -> DataFrame:
    """Semi-join the corpus to `shingles`, scanning it once per broadcast block."""
    join_keys = scratch.keep(shingles.select("shingle").distinct())
    num_blocks = max(1, math.ceil(join_keys.count / SHINGLES_PER_BROADCAST))
    blocks = [
        join_keys.rows.where(pmod("shingle", lit(num_blocks)) == i)
        for i in range(num_blocks)
    ]
    matches = [
        corpus.join(broadcast(block), "shingle", "left_semi") for block in blocks
    ]
    return reduce(DataFrame.union, matches)


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: Measured, config: MatchingConfig
) -> DataFrame:
    """Select each window's rarest shingles: one more than `tolerance` substitutions can invalidate."""
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    max_tolerance = floor((size("window") - col("width")) / col("width"))
    ranked = lookup_join(shingles, frequencies, "shingle").withColumns(
        {
            "rank": row_number().over(rarest_first),
            "tolerance": least(lit(config.changed_words), max_tolerance),
        }
    )
    prefixes = ranked.where(col("rank") <= col("tolerance") * col("width") + 1)
    in_corpus = prefixes.where(col("count").isNotNull())
    return in_corpus.select("shingle", "offset", "window", "tolerance", "item_ids")


def _find_occurrences(
    probes: DataFrame, prefixes: Measured, hot_keys: HotKeys, reach: int
) -> DataFrame:
    """Verify candidates and return each match's text `key`, word `span` and `item_ids`."""
    context_start = greatest(col("position") - reach, lit(0))
    contexts = probes.select(
        "key",
        "shingle",
        "position",
        size("words").alias("n_words"),
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, 2 * reach + 1).alias("context"),
    )
    start = col("position") - col("offset")
    length = size("window")
    is_long_enough = length <= col("n_words")
    is_in_bounds = start.between(0, col("n_words") - length)
    candidate_words = F.slice("context", start - col("context_start") + 1, length)
    mismatches = zip_with(
        candidate_words, "window", lambda found, expected: found != expected
    )
    is_match = size(array_remove(mismatches, False)) <= col("tolerance")
    candidates = lookup_join(contexts, prefixes, "shingle", "inner", hot_keys)
    verified = candidates.where(when(is_long_enough & is_in_bounds, is_match))
    return verified.select("key", span(start, start + length).alias("span"), "item_ids")


def _contamination_columns(found: Column) -> dict[str, Column]:
    spans = array_or_empty(found["spans"])
    return {
        "hit_spans": spans,
        "n_hit": covered_length(spans),
        "item_ids": array_or_empty(found["item_ids"]),
        "contaminated": found.isNotNull(),
    }


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Flag the word spans in each document that match a benchmark window.

    `benchmark` has `item_id` and `text`; an item shorter than a window counts as one window. These
    columns are added or replaced: `n_words`, `hit_spans` (merged ranges of word positions), `n_hit`
    (the number of words they cover), `item_ids` (sorted, distinct) and `contaminated`.

    Null or empty text has no words, in both documents and items. Document IDs are not read, so
    duplicate rows get the same result. Items that share an ID are listed once; an item with a null
    ID flags words but is not listed. With an empty benchmark, no document is flagged.
    """
    result_scratch = Scratch(docs.sparkSession, "contamination")
    with Scratch(docs.sparkSession, "benchmark-index") as scratch:
        shingles = scratch.keep(
            _build_window_shingles(benchmark, config), widths=collect_set("width")
        )
        widths = lit(sorted(shingles.metrics["widths"]) or [config.shingle_words])
        texts = docs.select(text_digest().alias("key"), words().alias("words"))
        corpus = _explode_shingles(texts, widths, config.shingle_words)

        shared_shingles = _filter_by_shingles(corpus, shingles.rows, scratch)
        frequencies = scratch.keep(shared_shingles.groupBy("shingle").count())
        prefixes = scratch.keep(
            _select_prefix_shingles(shingles.rows, frequencies, config)
        )
        hot_keys = HotKeys(frequencies.rows, "shingle", weight="count")
        probes = _filter_by_shingles(corpus, prefixes.rows, scratch)
        hits = _find_occurrences(
            probes, prefixes, hot_keys, reach=config.window_words - 1
        )

        hits_by_text = hits.withColumn("item_id", explode_outer("item_ids")).groupBy(
            "key"
        )
        aggregated = hits_by_text.agg(
            collect_set("span").alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        matches = result_scratch.keep(
            aggregated.withColumn("spans", merged_spans(col("spans")))
        )
    with_word_counts = docs.withColumn("n_words", size(words()).cast("long"))
    return attach(with_word_counts, text_digest(), matches, _contamination_columns)
