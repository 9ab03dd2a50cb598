"""Test encoding, decoding and token counting against `tokenizers` on synthetic noisy text."""

import hashlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from cauriflow.errors import SettingError
from cauriflow.llm.counting_transducer import CountingTransducer
from cauriflow.llm.encoding import Codec, encode_texts
from cauriflow.llm.lexicon import Lexicon
from cauriflow.llm.queries import bpe_round_trip, document_token_counts
from cauriflow.llm.tables import read_documents
from cauriflow.llm.token_counts import StateMaps, count_slice_tokens, count_tokens
from cauriflow.llm.vocabulary import default_tokenizer_path, load_vocabulary
from tests.llm.corpus import (
    to_ragged_bytes,
    documents,
    sort_rows,
    make_edge_case_documents,
    results,
)
from tests.rows import table, collect_tuples

FRAGMENTS = [
    *"'stdm \n\t 　\x85\x1c\x00aAé1²٣.-=😀́",
    "re",
    "ll",
    " the",
    "<|endoftext|>",
]
RUNS = st.builds(
    str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 70])
)
TEXTS = st.lists(
    st.lists(RUNS | st.text(max_size=3), max_size=12).map("".join), max_size=6
)

ROWS = [
    *make_edge_case_documents(),
    (1, "It's <|endoftext|> they'll  've\n\n 2024"),
    (2, "a" * 50_001),
    (3, " " * 3_000 + "=" * 3_000),
    (4, " a" * 1024),
    (5, " a" * 1025),
]


@pytest.fixture(scope="module")
def transducer(vocabulary) -> CountingTransducer:
    return CountingTransducer(vocabulary)


def encode_with_reference_tokenizer(
    tokenizer, texts: list[str | None]
) -> list[list[int]]:
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_lexicon_shares_suffixes_and_matches_only_known_words():
    entries = {b"walks": (1, 7), b"walked": (1, 8), b"talks": (2, 7), b"talked": (2, 8)}
    lexicon = Lexicon.compile(entries)
    words = to_ragged_bytes(
        ["talked", "walk", "walks", "", "walksx", "balked", "talks"]
    )
    assert lexicon.look_up(words).as_lists().to_pylist() == [
        [2, 8],
        [],
        [1, 7],
        [],
        [],
        [],
        [2, 7],
    ]
    expected_states = ["nothing", "w or t", "a", "l", "k", "e", "s or d", "the end"]
    assert lexicon.state_count == len(expected_states)
    assert not Lexicon.compile({}).look_up(words).lengths.any()


@settings(deadline=None, database=None, max_examples=150)
@given(TEXTS)
def test_token_ids_match_reference_for_known_and_unseen_words(
    vocabulary, library_tokenizer, texts
):
    words = vocabulary.splitter.words(to_ragged_bytes(texts))
    sampled_words = [words[i] for i in range(0, len(words), 2)]
    entries = {
        word.tobytes(): tuple(vocabulary.merge_word(word))
        for word in sampled_words
        if len(word) <= 64
    }
    ids = encode_texts(
        to_ragged_bytes(texts),
        vocabulary,
        Lexicon.compile(entries | vocabulary.specials),
    )
    assert ids.as_lists().to_pylist() == encode_with_reference_tokenizer(
        library_tokenizer, texts
    )
    assert vocabulary.decode(ids).as_binary().to_pylist() == [
        text.encode() for text in texts
    ]


@settings(deadline=None, database=None, max_examples=150)
@given(TEXTS, st.integers(5, 40), st.integers(0, 8))
def test_token_counts_are_independent_of_chunking(
    vocabulary, transducer, library_tokenizer, texts, chunk_bytes, lookback
):
    if lookback == 8:
        transducer.forget()
    counts = count_slice_tokens(
        to_ragged_bytes(texts), vocabulary.splitter, transducer, chunk_bytes, lookback
    )
    assert counts.tolist() == list(
        map(len, encode_with_reference_tokenizer(library_tokenizer, texts))
    )


def test_counts_match_reference_for_random_tokens(
    vocabulary, transducer, library_tokenizer
):
    random_ids = np.random.default_rng(0).integers(0, 50_257, (100, 100))
    texts = [
        text.replace(" ", "", 60)
        for text in library_tokenizer.decode_batch(random_ids.tolist())
    ]
    counts = count_slice_tokens(to_ragged_bytes(texts), vocabulary.splitter, transducer)
    assert counts.tolist() == list(
        map(len, encode_with_reference_tokenizer(library_tokenizer, texts))
    )


def test_prefix_scan_matches_applying_maps_sequentially():
    rng = np.random.default_rng(1)
    maps = StateMaps(rng.integers(0, 3, (3, 37)), rng.integers(-2, 9, (3, 37)))
    scanned = maps.prefix_scan()
    for start_state in range(3):
        state, total = start_state, 0
        for chunk in range(37):
            state, total = maps.exits[state, chunk], total + maps.counts[state, chunk]
            assert (
                scanned.exits[start_state, chunk],
                scanned.counts[start_state, chunk],
            ) == (state, total)


def test_edge_case_rows_round_trip(spark, library_tokenizer):
    docs = documents(spark, ROWS)
    codec = Codec.for_corpus(docs, lexicon_words=500)
    round_trip_df = docs.withColumn("ids", codec.encode()).withColumn(
        "decoded", codec.decode("ids")
    )
    expected_ids = encode_with_reference_tokenizer(
        library_tokenizer, [text for _, text in ROWS]
    )
    expected = (
        (doc_id, ids, text or "") for (doc_id, text), ids in zip(ROWS, expected_ids)
    )
    assert results(round_trip_df, "doc_id", "ids", "decoded") == sort_rows(expected)


def test_codec_from_empty_corpus_handles_malformed_input(spark, library_tokenizer):
    codec = Codec.for_corpus(documents(spark, []))
    truncated_ids = encode_with_reference_tokenizer(library_tokenizer, ["a🙏"])[0][:2]
    ids_df = table(
        spark,
        "ids array<int>",
        [(truncated_ids,), (None,), ([64, None, 99_999, -5, 65],)],
    )
    assert collect_tuples(ids_df.select(codec.decode("ids"))) == [
        ("a�",),
        ("",),
        ("ab",),
    ]
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    (expected,) = encode_with_reference_tokenizer(library_tokenizer, ["a�b"])
    counts_df = count_tokens(invalid_utf8_df).select(codec.encode(), "n_tokens")
    assert collect_tuples(counts_df) == [(expected, len(expected))]


def test_count_tokens_handles_edge_case_rows(spark, library_tokenizer):
    counts_df = count_tokens(documents(spark, ROWS, "n_tokens"))
    expected_counts = map(
        len,
        encode_with_reference_tokenizer(library_tokenizer, [text for _, text in ROWS]),
    )
    assert results(
        counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == sort_rows(
        (doc_id, len((text or "").encode()), count, count > 1024)
        for (doc_id, text), count in zip(ROWS, expected_counts)
    )
    assert count_tokens(documents(spark, [])).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(SettingError):
        load_vocabulary(
            str(Path(default_tokenizer_path()).with_name("word_bpe_49k.json"))
        )


def test_jobs_match_reference_tokenizer_on_sample_data(
    spark, sample_dir, library_tokenizer
):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    doc_ids, texts = zip(
        *collect_tuples(read_documents(spark, sample_dir), "doc_id", "text")
    )
    rows = list(
        zip(doc_ids, texts, encode_with_reference_tokenizer(library_tokenizer, texts))
    )
    assert sort_rows(collect_tuples(bpe_round_trip(spark, sample_dir))) == sort_rows(
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in rows
    )
    counts_df = document_token_counts(spark, sample_dir)
    plan = counts_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert dict(collect_tuples(counts_df, "doc_id", "n_tokens")) == {
        row[0]: len(row[2]) for row in rows
    }
