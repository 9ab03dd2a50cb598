"""Test the grid order join against brute-force pairwise cosine similarity."""

import math

import numpy as np

from cauriflow.llm.embedding_dedup import GridConfig, embedding_classes, join_intervals
from cauriflow.llm.queries import EMBEDDING_DUPLICATES_SQL, embedding_duplicates
from cauriflow.llm.tables import CORPUS_SCHEMAS
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    sort_rows,
    results,
    run_corpus_sql,
    find_component_min_ids,
    add_conflicting_columns,
    write_corpus,
)
from tests.rows import table, treat_tables_as_large

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 4,
    [1.0, None, 0.0, 0.0],
    [math.nan] * 4,
    [math.inf, 0.0, 0.0, 0.0],
]


def generate_embeddings(count: int, dimensions: int, labels: int) -> list[tuple]:
    vectors = (
        np.random.default_rng(count).normal(size=(count, dimensions)).astype(np.float32)
    )
    return [
        (vec_id, vector.tolist(), vec_id % labels)
        for vec_id, vector in enumerate(vectors)
    ]


def brute_force(rows: list) -> list[tuple]:
    def cosine_similarity(left: list | None, right: list | None) -> float:
        if not (left and right and len(left) == len(right)) or None in left + right:
            return math.nan
        norm_product = math.hypot(*left) * math.hypot(*right)
        return (
            np.dot(left, right) / norm_product
            if 0 < norm_product < math.inf
            else math.nan
        )

    adjacency = [
        {
            j
            for j, (_, other_vector, other_label) in enumerate(rows)
            if j != i and label is not None and label == other_label
            if cosine_similarity(vector, other_vector) >= 0.93
        }
        for i, (_, vector, label) in enumerate(rows)
    ]
    ids = [row[0] for row in rows]
    component_rows = zip(
        ids, map(len, adjacency), find_component_min_ids(ids, adjacency)
    )
    return sort_rows((*row, row[0] == row[2]) for row in component_rows)


def classes(spark, rows: list, grid: GridConfig = GridConfig()) -> list[tuple]:
    embeddings_df = add_conflicting_columns(
        table(spark, CORPUS_SCHEMAS["embeddings"], rows), "kept", "family"
    )
    return results(
        embedding_classes(embeddings_df, grid),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )


def test_edge_cases_match_brute_force(spark):
    def make_unit_vector(cosine: float) -> list[float]:
        return [cosine, math.sqrt(1 - cosine**2)]

    rows = generate_embeddings(600, 4, labels=2)
    rows += [(1000 + i, vector, 0) for i, vector in enumerate(INVALID_EMBEDDINGS * 2)]
    rows += [
        (2000, rows[0][1], None),
        (2001, rows[0][1], None),
        rows[1],
        (None, rows[2][1], 0),
    ]
    rows += [
        (3000, [1.0, 0.0], 7),
        (3001, make_unit_vector(0.93001), 7),
        (3002, [3e30, 0.0, 0.0], 7),
    ]
    rows += [
        (3003, [1e-30, 0.0], 8),
        (3004, make_unit_vector(0.92999), 8),
        (None, [5.0], 9),
    ]
    assert classes(spark, rows) == brute_force(rows)


def test_finds_all_links_with_small_blocks_and_skewed_data(spark, monkeypatch):
    treat_tables_as_large(monkeypatch)
    monkeypatch.setattr("cauriflow.llm.linkage.BRIDGES_PER_TASK", 0)
    rows = generate_embeddings(400, 3, labels=3)
    rows += [(500 + i, *rows[0][1:]) for i in range(200)]
    assert classes(
        spark, rows, GridConfig(dimensions=2, fit_rows=50, block_rows=7)
    ) == brute_force(rows)


def test_distant_intervals_are_pruned():
    angles = np.linspace(0, math.pi, 8_000)
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    full_range = slice(0, len(angles))
    comparison_counts = [
        match_mask.size
        for *_, match_mask in join_intervals(
            vectors, vectors, full_range, full_range, GridConfig()
        )
    ]
    assert sum(comparison_counts) < len(angles) ** 2 / 5


def test_empty_input_returns_no_rows(spark):
    assert classes(spark, []) == []


def test_job_matches_reference_sql(spark, tmp_path):
    invalid_rows = [
        (1000 + i, vector, 0) for i, vector in enumerate(INVALID_EMBEDDINGS)
    ]
    data_dir = write_corpus(
        tmp_path, embeddings=generate_embeddings(500, 5, labels=2) + invalid_rows
    )
    expected = run_corpus_sql(EMBEDDING_DUPLICATES_SQL, data_dir)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(embedding_duplicates(spark, data_dir), expected)
