"""Test suffix arrays against naive sorting, and substring removal against brute-force counts."""

import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cauriflow.llm.queries import repeated_substring_removal
from cauriflow.llm.substring_dedup import CHUNK_BYTES, remove_repeated_substrings
from cauriflow.llm.suffix_array import compute_lcp_array, build_suffix_array
from cauriflow.llm.tables import read_documents
from tests.llm.corpus import (
    documents,
    replace_words,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    results,
    positions_to_spans,
)
from tests.rows import treat_tables_as_large, collect_tuples


def brute_force(rows: list, window: int) -> list[tuple]:
    encoded_texts = [(text or "").encode() for _, text in rows]
    ngrams_by_doc = [
        [data[pos : pos + window] for pos in range(len(data) - window + 1)]
        for data in encoded_texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    expected = []
    for (doc_id, _), data, ngrams in zip(rows, encoded_texts, ngrams_by_doc):
        start_spans = positions_to_spans(
            {pos for pos, ngram in enumerate(ngrams) if counts[ngram] > 1}
        )
        removed_positions = {
            pos
            for span in start_spans
            for pos in range(span["start"], span["end"] + window - 1)
        }
        retained_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        expected.append(
            (
                doc_id,
                len(data),
                len(removed_positions),
                positions_to_spans(removed_positions),
                retained_bytes,
            )
        )
    return sort_rows(expected)


def run_substring_dedup(spark, rows: list, *args: int) -> list[tuple]:
    deduplicated_df = remove_repeated_substrings(documents(spark, rows, "kept"), *args)
    return results(
        deduplicated_df, "doc_id", "n_bytes", "n_removed", "removed_spans", "kept"
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 97, 98, 255]), max_size=60).map(bytes),
    st.integers(1, 70),
)
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(data, depth):
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [data[pos : pos + depth].ljust(depth, b"\0") for pos in suffix_array]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert compute_lcp_array(text, suffix_array, depth).tolist() == expected_lcp


def test_removal_of_200_byte_repeats_matches_brute_force(spark):
    passage = generate_text(1, 60)
    base_text = generate_text(2, 400)
    letters = "".join(random.Random(3).choices("abcdefgh", k=400))
    long_text = dict(make_edge_case_documents())[9006].encode()
    chunk_boundary_text = long_text[CHUNK_BYTES - 150 : CHUNK_BYTES + 350].decode(
        errors="ignore"
    )
    rows = [
        (1, f"{generate_text(10, 50)} {passage} {generate_text(11, 50)}"),
        (2, f"{passage}\n{generate_text(12, 50)}"),
        (3, base_text),
        (4, replace_words(base_text, 100, 110, 300)),
        (5, f"<{letters[:200]}> [{letters[200:399]}]"),
        (6, f"({letters[:200]}) {{{letters[200:399]}}}"),
        (7, f"{generate_text(13, 40)} | {generate_text(13, 40)}"),
        (8, "z" * 200),
        (9, "y" * 201),
        (10, "0123456789" * 21),
        (11, "é" + generate_text(14, 40)),
        (12, "©" + generate_text(14, 40)),
        (13, chunk_boundary_text),
        *make_edge_case_documents(),
    ]
    assert run_substring_dedup(spark, rows) == brute_force(rows, 200)


def test_recursive_search_handles_frequent_passages_duplicates_and_periodic_text(
    spark, monkeypatch
):
    treat_tables_as_large(monkeypatch)
    rng = random.Random(4)
    passage = generate_text(5, 12)
    rows = [
        (n, f"{generate_text(n, 5)}{passage[: 20 + n]}{generate_text(-n - 99, 5)}")
        for n in range(60)
    ]
    rows += [(100 + n, generate_text(100, 30)) for n in range(60)]
    rows += [(200 + n, "".join(rng.choices("ab", (9, 1), k=150))) for n in range(20)]
    rows += [(300, "-" * 5_000), (301, "=" * 40), (302, "ha" * 20), (303, "ho" * 21)]
    assert run_substring_dedup(spark, rows, 40, 4) == brute_force(rows, 40)


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, []) == []


def test_job_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    expected = brute_force(
        collect_tuples(read_documents(spark, data_dir), "doc_id", "text"), 200
    )
    assert sort_rows(collect_tuples(repeated_substring_removal(spark, data_dir))) == [
        (*fields, len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for *fields, spans, retained_bytes in expected
    ]
