"""Test benchmark decontamination against a brute-force match of every window at every position."""

import pytest

from cauriflow.llm.decontamination import MatchingConfig, find_contamination
from cauriflow.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    replace_words,
    sort_rows,
    make_edge_case_documents,
    split_words,
    generate_text,
    results,
    run_corpus_sql,
    positions_to_spans,
    add_conflicting_columns,
)
from tests.rows import table, treat_tables_as_large

QUESTION = generate_text(1, 25)
EXACTLY_TEN = generate_text(2, 10)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, EXACTLY_TEN),
    (3, "Two words"),
    (4, "école"),
    (5, "la " * 12),
    (6, "just four short words"),
    (None, generate_text(3, 11)),
    (7, None),
    (8, "?!"),
]
DOCUMENTS = [
    (1, f"{generate_text(100, 7)} {QUESTION} {generate_text(101, 7)}"),
    (2, ",\n".join(word.capitalize() for word in EXACTLY_TEN.split())),
    (3, " ".join(EXACTLY_TEN.split()[:9])),
    (4, " ".join(EXACTLY_TEN.split()[1:])),
    (5, " ".join(reversed(EXACTLY_TEN.split()))),
    (6, replace_words(QUESTION, 12)),
    (7, replace_words(EXACTLY_TEN, 0)),
    (8, replace_words(EXACTLY_TEN, 2, 6)),
    (9, "TWO_words two\x00words, two2words twö words"),
    (10, "la " * 9 + "li " + "la " * 30),
    (11, f"{generate_text(3, 11)} just four long words"),
    (12, f"{EXACTLY_TEN} {EXACTLY_TEN}"),
    *((20 + i, f"{i} {EXACTLY_TEN}") for i in range(40)),
]


def brute_force(rows: list, changed_words: int) -> list[tuple]:
    windows = [
        (item_id, words[start : start + 10])
        for item_id, text in BENCHMARK_ITEMS
        if (words := split_words(text))
        for start in range(max(len(words) - 9, 1))
    ]
    expected = []
    for doc_id, text in rows:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for item_id, window in windows:
            max_mismatches = min(changed_words, max(len(window) - 3, 0) // 3)
            for pos in range(len(words) - len(window) + 1):
                doc_window = words[pos : pos + len(window)]
                mismatches = (
                    sum(map(str.__ne__, doc_window, window))
                    if max_mismatches
                    else doc_window != window
                )
                if mismatches <= max_mismatches:
                    hit_positions.update(range(pos, pos + len(window)))
                    matched_ids.add(item_id)
        item_ids = sorted(matched_ids - {None})
        expected.append(
            (
                doc_id,
                len(words),
                positions_to_spans(hit_positions),
                len(hit_positions),
                item_ids,
                bool(hit_positions),
            )
        )
    return sort_rows(expected)


def found(
    spark, rows: list, items: list, config: MatchingConfig = MatchingConfig()
) -> list[tuple]:
    benchmark_df = add_conflicting_columns(
        table(spark, "item_id bigint, text string", items)
    )
    flagged_df = find_contamination(
        documents(spark, rows, "n_hit", "n_words"), benchmark_df, config
    )
    return results(
        flagged_df,
        "doc_id",
        "n_words",
        "hit_spans",
        "n_hit",
        "item_ids",
        "contaminated",
    )


def test_exact_matching_agrees_with_brute_force(spark):
    rows = DOCUMENTS + make_edge_case_documents()
    assert found(spark, rows, BENCHMARK_ITEMS) == brute_force(rows, 0)


@pytest.mark.parametrize("changed_words", [1, 2])
def test_fuzzy_matching_finds_windows_with_changed_words(spark, changed_words):
    expected = brute_force(DOCUMENTS, changed_words)
    assert expected != brute_force(DOCUMENTS, changed_words - 1)
    assert (
        found(
            spark,
            DOCUMENTS,
            BENCHMARK_ITEMS,
            MatchingConfig(changed_words=changed_words),
        )
        == expected
    )


def test_benchmark_too_large_to_broadcast_is_matched_in_blocks(spark, monkeypatch):
    treat_tables_as_large(monkeypatch)
    monkeypatch.setattr("cauriflow.llm.decontamination.SHINGLES_PER_BROADCAST", 15)
    assert found(spark, DOCUMENTS, BENCHMARK_ITEMS) == brute_force(DOCUMENTS, 0)


def test_empty_inputs_return_no_hits(spark):
    assert found(spark, [], BENCHMARK_ITEMS) == []
    assert found(spark, [(1, "two words")], []) == [(1, 2, [], 0, [], False)]


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(BENCHMARK_CONTAMINATION_SQL, sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, sample_dir), expected)
