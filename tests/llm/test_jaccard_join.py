"""Test the chosen-path join against brute-force pairwise Jaccard similarity."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cauriflow.errors import SettingError
from cauriflow.llm.chosen_paths import SimilarityConfig
from cauriflow.llm.hashing import hash_shingles
from cauriflow.llm.jaccard_join import assign_jaccard_classes, count_pairwise_overlaps
from cauriflow.llm.queries import near_duplicate_classes
from cauriflow.llm.tables import read_documents
from tests.llm.corpus import (
    to_ragged_bytes,
    make_similar_documents,
    documents,
    replace_words,
    sort_rows,
    make_edge_case_documents,
    split_words,
    generate_text,
    results,
    find_component_min_ids,
)
from tests.rows import treat_tables_as_large, collect_tuples

FRAGMENTS = st.sampled_from(["a ", "A,", "é", "longer", "\n", "b "])


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(text)
    return {
        tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, bool(words)))
    }


def brute_force(rows: list) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text) or {text or ""} for _, text in rows]
    adjacency = [set() for _ in rows]
    for i, shingle_set in enumerate(shingle_sets):
        for j in range(i):
            overlap = len(shingle_set & shingle_sets[j])
            if 5 * overlap >= 4 * (len(shingle_set) + len(shingle_sets[j]) - overlap):
                adjacency[i].add(j)
                adjacency[j].add(i)
    return sort_rows(
        zip(ids, find_component_min_ids(ids, adjacency), map(len, adjacency))
    )


def first_words(text: str, count: int) -> str:
    return " ".join(text.split()[:count])


@settings(deadline=None, database=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=14).map("".join), min_size=1, max_size=6))
def test_hashing_preserves_shingle_overlap_counts(texts):
    expected = [
        [len(shingles(left) & shingles(right)) for right in texts] for left in texts
    ]
    assert np.array_equal(
        count_pairwise_overlaps(hash_shingles(to_ragged_bytes(texts), 5)), expected
    )


def test_links_and_classes_match_brute_force(spark):
    text_a = generate_text(1, 104)
    text_b = generate_text(2, 104)
    chain_text = generate_text(3, 200)
    rows = [
        (1, text_a),
        (2, first_words(text_a, 84)),
        (3, text_b),
        (4, first_words(text_b, 83)),
    ]
    rows += [
        (19 - step, replace_words(chain_text, *range(10, 10 + 27 * step, 9)))
        for step in range(7)
    ]
    rows += [(20, "Two words"), (21, "two, WORDS!"), (22, "two words more")]
    rows += [
        (None, generate_text(4, 90)),
        (30, replace_words(generate_text(4, 90), 3)),
        (30, replace_words(generate_text(4, 90), 4)),
    ]
    rows += [
        (40, replace_words(dict(make_edge_case_documents())[9006], 77)),
        *make_edge_case_documents(),
    ]
    classes_df = assign_jaccard_classes(documents(spark, rows, "kept", "n_links"))
    actual = results(classes_df, "doc_id", "class_id", "n_links", "kept")
    assert [row[:3] for row in actual] == brute_force(rows)
    assert (2, 1, 1, False) in actual and (4, 4, 0, True) in actual
    assert [is_kept for doc_id, *_, is_kept in actual if doc_id == 30] == [False, True]


@pytest.mark.parametrize("bucket_sets", [2, 24])
def test_splits_large_buckets_without_double_counting_links(
    spark, monkeypatch, bucket_sets
):
    if bucket_sets > 2:
        treat_tables_as_large(monkeypatch)
        monkeypatch.setattr("cauriflow.llm.linkage.BRIDGES_PER_TASK", 0)
    monkeypatch.setattr("cauriflow.llm.chosen_paths._EXPECTED_DEPTH", 1)
    rows = [
        (n, replace_words(generate_text(1, 120), n, *[110][: n % 2])) for n in range(70)
    ]
    rows += [(100 + n, generate_text(1, 120)) for n in range(80)]
    rows += [
        (n, f"{generate_text(2, 30)} {replace_words(generate_text(n // 2, 70), n % 2)}")
        for n in range(200, 290)
    ]
    config = SimilarityConfig(bucket_sets=bucket_sets, block_sets=16)
    classes_df = assign_jaccard_classes(documents(spark, rows), config)
    assert results(classes_df, "doc_id", "class_id", "n_links") == brute_force(rows)


def test_finds_links_confined_to_large_buckets_in_skewed_data(spark):
    rows = make_similar_documents()
    actual = results(
        assign_jaccard_classes(documents(spark, rows)), "doc_id", "class_id", "n_links"
    )
    assert sum(n_links for doc_id, _, n_links in actual if doc_id >= 1000) == 10 * 9
    assert actual == brute_force(rows)


def test_non_broadcast_class_join_does_not_shuffle_text_column(
    spark, monkeypatch, capsys, tmp_path
):
    treat_tables_as_large(monkeypatch)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    documents(
        session, [(n, generate_text(n // 2, 30)) for n in range(5)]
    ).write.parquet(f"{tmp_path}/docs")
    classes_df = assign_jaccard_classes(
        session.read.parquet(f"{tmp_path}/docs")
    ).select("doc_id", "kept")
    classes_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        re.search(r"\btext#", columns) for columns in shuffle_inputs
    )
    assert sorted(collect_tuples(classes_df)) == [(n, n % 2 == 0) for n in range(5)]


def test_pairs_exactly_at_threshold_meet_target_recall(spark):
    pairs = [
        (generate_text(n, 54), first_words(generate_text(n, 54), 44))
        for n in range(1_500)
    ]
    rows = list(enumerate(text for pair in pairs for text in pair))
    classes_df = assign_jaccard_classes(
        documents(spark, rows), SimilarityConfig(recall=0.95)
    )
    link_counts = [n_links for (n_links,) in results(classes_df, "n_links")]
    assert max(link_counts) == 1 and sum(link_counts) >= 0.95 * len(rows)


def test_run_count_increases_with_path_depth_and_target_recall():
    default_config = SimilarityConfig()
    assert (
        SimilarityConfig(recall=0.9).runs_for(3)
        < default_config.runs_for(3)
        < default_config.runs_for(12)
    )
    assert SimilarityConfig(threshold=1).runs_for(12) == 1
    with pytest.raises(SettingError):
        SimilarityConfig(recall=1)


def test_empty_input_returns_no_rows(spark):
    assert assign_jaccard_classes(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    expected = brute_force(
        collect_tuples(read_documents(spark, data_dir), "doc_id", "text")
    )
    actual = collect_tuples(near_duplicate_classes(spark, data_dir))
    assert sort_rows(actual) == [(*row, row[0] == row[1]) for row in expected]
