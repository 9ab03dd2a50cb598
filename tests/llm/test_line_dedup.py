"""Test line deduplication against a dict-based reference, and leveled compaction of its runs."""

from collections import defaultdict

import pytest

from cauriflow.llm.line_dedup import deduplicate_lines, drop_repeated_lines, hash_lines
from cauriflow.llm.line_runs import LineRuns
from cauriflow.llm.queries import SHARED_LINE_REMOVAL_SQL, shared_line_removal
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    results,
    run_corpus_sql,
)
from tests.rows import treat_tables_as_large

FOOTER = "Subscribe to our newsletter for more stories like this"


def brute_force(rows: list) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.strip(" \t\n\v\f\r").encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int | None, line: str) -> bool:
        ids = doc_ids_by_line[normalize(line)]
        return len(normalize(line)) < 40 or len(ids) < 5 or doc_id == max(ids - {None})

    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(expected)


@pytest.mark.parametrize("batches", [1, 4])
def test_matches_brute_force_regardless_of_batch_count(spark, monkeypatch, batches):
    if batches > 1:
        treat_tables_as_large(monkeypatch)
    rows = [(n, f"{generate_text(n, 12)}\n{FOOTER}\n") for n in range(40)]
    rows += [
        (50, f" \t{FOOTER.upper()}\r\n{FOOTER}"),
        (41, FOOTER),
        (None, f"a\n{FOOTER}"),
    ]
    rows += [(42, f" {FOOTER}"), (43, "\n".join([FOOTER, "short"] * 20_000))]
    rows += [(60 + n, "é" * 39 + "\n" + "🙏" * 40) for n in range(5)]
    rows += [
        (70 + n % 4, f"{generate_text(70, 12)}\n{generate_text(70, 12)}")
        for n in range(8)
    ]
    rows += [(80 + n, "éÉ"[n % 2] * 40) for n in range(8)]
    rows += make_edge_case_documents()
    deduplicated_df = deduplicate_lines(
        documents(spark, rows, "n_lines"), batches=batches
    )
    assert results(
        deduplicated_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == brute_force(rows)


def test_runs_are_compacted_by_level_and_persist_across_instances(spark, tmp_path):
    levels = []
    for day in range(4):
        batch_df = documents(spark, [(day, f"{FOOTER}\n{generate_text(day, 12)}")])
        runs = LineRuns(spark, f"{tmp_path}/it's here", buckets=2, fan_in=2)
        for _ in range(2):
            runs.add(f"day {day}", hash_lines(batch_df))
        levels.append([(run.level, run.batches) for run in runs.runs])
    assert levels == [[(0, 1)], [(1, 2)], [(1, 2), (0, 1)], [(2, 4)]]
    assert sorted(row.doc_id for row in runs.repeats().collect()) == [1, 2, 3]
    assert results(drop_repeated_lines(batch_df, runs, min_documents=4), "text") == [
        (generate_text(3, 12),)
    ]
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("lines_")
    ]


def test_anti_join_does_not_shuffle_existing_runs(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path))
    for day in range(2):
        runs.add(
            str(day), hash_lines(documents(spark, [(day, generate_text(day, 12))]))
        )
    unseen_df = runs.unseen(spark.range(9).selectExpr("unhex(hex(id)) AS hash"))
    plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert [
        plan.count(operator) for operator in ("SortMergeJoin", "LeftAnti", "Exchange")
    ] == [2, 2, 1]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(SHARED_LINE_REMOVAL_SQL, sample_dir)
    assert any(expected["n_dropped"].to_pylist())
    assert_same_rows(shared_line_removal(spark, sample_dir), expected)
