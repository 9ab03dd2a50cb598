"""BPE encoding and decoding, backed by a lexicon of the corpus's frequent words.

Spark computes word counts over the whole corpus. The most frequent words are BPE-encoded once and
compiled, with their token ids, into a `Lexicon`, which all workers on an executor memory-map from
one file. Encoding looks words up in that automaton and falls back to exact BPE merging on a miss.
The token ids match the `tokenizers` library regardless of the corpus used to build the lexicon.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, length

from cauriflow.functions.columns import ColumnOrName, as_column
from cauriflow.llm.lexicon import Lexicon
from cauriflow.llm.ragged import Ragged
from cauriflow.llm.rows import valid_text
from cauriflow.llm.spans import array_or_empty
from cauriflow.llm.vocabulary import Vocabulary, default_tokenizer_path, load_vocabulary
from cauriflow.llm.workers import (
    SLICE_VALUES,
    MemoryMappedArrays,
    map_rows,
    prepare_workers,
    release_memory,
)
from cauriflow.sources.scratch import Scratch

LEXICON_WORDS = 100_000
MAX_WORD_BYTES = 64

_SLICES_PER_PARTIAL_COUNT = 16


def count_words(
    docs: DataFrame, vocabulary: MemoryMappedArrays[Vocabulary]
) -> DataFrame:
    """Return each `word` (as bytes) with its `count`. Tasks pre-aggregate before the shuffle."""

    def sum_counts(count_batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        by_word = pa.Table.from_batches(count_batches).group_by(
            "values", use_threads=False
        )
        totals = by_word.aggregate([("counts", "sum")])
        columns = {
            "word": totals["values"].cast(pa.binary()),
            "count": totals["counts_sum"],
        }
        return pa.table(columns).to_batches()

    def count_partition(batches):
        splitter = vocabulary.get().splitter
        count_batches = []
        for batch in batches:
            for texts in Ragged.from_arrow(batch["text"]).slices(SLICE_VALUES):
                slice_counts = splitter.words(texts).as_binary().value_counts()
                count_batches.append(pa.RecordBatch.from_struct_array(slice_counts))
                if len(count_batches) == _SLICES_PER_PARTIAL_COUNT:
                    yield from sum_counts(count_batches)
                    count_batches = []
        if count_batches:
            yield from sum_counts(count_batches)
        release_memory()

    prepare_workers(docs.sparkSession)
    partial_counts = docs.select(valid_text().alias("text")).mapInArrow(
        count_partition, "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Filter words by the lowest count threshold that keeps at most `limit` of them.

    The threshold comes from a histogram of the counts, because a global top-k would merge every
    task's top words in a single task.
    """
    cumulative_words = F.sum("words").over(Window.orderBy(desc("count")))
    histogram = counts.groupBy("count").agg(count("*").alias("words"))
    within_limit = histogram.withColumn("words", cumulative_words).where(
        col("words") <= limit
    )
    return counts.where(col("count") >= within_limit.agg(F.min("count")).first()[0])


def encode_texts(texts: Ragged, vocabulary: Vocabulary, lexicon: Lexicon) -> Ragged:
    """Encode a batch of texts as token ids, looking up or BPE-merging each distinct word once."""
    words = vocabulary.splitter.words(texts)
    dict_encoded = words.as_binary().dictionary_encode()
    distinct_words = Ragged.from_arrow(dict_encoded.dictionary)
    lexicon_ids = lexicon.look_up(distinct_words)
    miss_indices = np.flatnonzero(lexicon_ids.lengths == 0)
    fallback_ids = vocabulary.merge_words(distinct_words.take(miss_indices))
    ids_by_word = Ragged.from_owners(
        np.concatenate([lexicon_ids.values, fallback_ids.values]),
        np.concatenate([lexicon_ids.owners, miss_indices[fallback_ids.owners]]),
        len(distinct_words),
    )
    ordered_ids = ids_by_word.take(dict_encoded.indices.to_numpy())
    return ordered_ids.joined(np.searchsorted(words.offsets, texts.offsets))


@dataclass(frozen=True)
class Codec:
    """Builds encode and decode column expressions for any DataFrame in the same session."""

    spark: SparkSession
    vocabulary: MemoryMappedArrays[Vocabulary]
    lexicon: MemoryMappedArrays[Lexicon]

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        tokenizer_path: str | None = None,
        lexicon_words: int = LEXICON_WORDS,
    ) -> "Codec":
        """Build a codec whose lexicon holds the most frequent repeated words in `text`.

        At most `lexicon_words` words, of at most `MAX_WORD_BYTES` each, are collected to the
        driver. Words with the same count are included or excluded together. For empty input, the
        lexicon holds only the special tokens.
        """
        spark = docs.sparkSession
        vocabulary = load_vocabulary(tokenizer_path or default_tokenizer_path())
        shared_vocabulary = MemoryMappedArrays.ship(spark, vocabulary)
        is_eligible = (col("count") > 1) & (length("word") <= MAX_WORD_BYTES)
        with Scratch(spark, "word-counts") as scratch:
            counts = scratch.store(
                count_words(docs, shared_vocabulary).where(is_eligible)
            )
            top_words = (
                select_most_frequent(counts, lexicon_words)
                .toArrow()["word"]
                .combine_chunks()
            )
        token_ids = (
            vocabulary.merge_words(Ragged.from_arrow(top_words)).as_lists().to_pylist()
        )
        entries = (
            dict(zip(top_words.to_pylist(), map(tuple, token_ids)))
            | vocabulary.specials
        )
        return cls(
            spark,
            shared_vocabulary,
            MemoryMappedArrays.ship(spark, Lexicon.compile(entries)),
        )

    def encode(self, text: ColumnOrName = "text") -> Column:
        """Encode the full text as token ids, without adding special tokens.

        Null or empty text gives an empty array. A special token in the text maps to its id, and
        invalid UTF-8 is read as U+FFFD. The result depends only on the text, not on other columns
        or duplicate rows.
        """
        vocabulary = self.vocabulary
        lexicon = self.lexicon

        def encode_batch(texts: Ragged) -> pa.Array:
            return encode_texts(texts, vocabulary.get(), lexicon.get()).as_lists()

        return map_rows(self.spark, encode_batch, valid_text(text), "array<int>")

    def decode(self, token_ids: ColumnOrName) -> Column:
        """Decode token ids to text, including special tokens. A null array gives an empty string.

        Null and unknown ids are skipped, and a truncated UTF-8 character becomes U+FFFD.
        """
        vocabulary = self.vocabulary

        def decode_batch(rows: Ragged) -> pa.Array:
            byte_strings = vocabulary.get().decode(rows).as_binary().to_pylist()
            return pa.array(
                [data.decode(errors="replace") for data in byte_strings], pa.string()
            )

        return map_rows(
            self.spark, decode_batch, array_or_empty(as_column(token_ids)), "string"
        )
