"""Test sharding by extendible hashing: size limit, minimal splitting, growth and output files."""

from collections import Counter

import pytest

from cauriflow.errors import SettingError
from cauriflow.llm.queries import document_shards
from cauriflow.llm.sharding import assign_shards
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    results,
)
from tests.rows import treat_tables_as_large, collect_tuples

LIMIT = 2_000
REGULAR_DOCS = [(n, generate_text(n, 5 + n % 40)) for n in range(200)]


def is_in_bucket(shard: int, bucket: int) -> bool:
    return bin(shard).startswith(bin(bucket))


def test_shards_respect_size_limit_and_only_overflowing_buckets_are_split(
    spark, monkeypatch
):
    treat_tables_as_large(monkeypatch)
    rows = (
        REGULAR_DOCS
        + make_edge_case_documents()
        + [(7, generate_text(7_000, 30))] * 100
    )
    sharding = assign_shards(documents(spark, rows, "shard_id"), LIMIT)
    sharded_rows = results(sharding.documents, "doc_id", "text", "n_bytes", "shard_id")
    assert sort_rows(row[:2] for row in sharded_rows) == sort_rows(rows)

    shard_bytes = Counter()
    row_counts = Counter(shard for *_, shard in sharded_rows)
    for _, text, n_bytes, shard in sharded_rows:
        assert n_bytes == len((text or "").encode())
        shard_bytes[shard] += n_bytes
    for shard in row_counts:
        assert shard_bytes[shard] <= LIMIT or row_counts[shard] == 1
        assert [other for other in row_counts if is_in_bucket(other, shard)] == [shard]
        assert (
            sum(
                shard_bytes[other]
                for other in row_counts
                if is_in_bucket(other, shard // 2)
            )
            > LIMIT
        )
    directory_rows = collect_tuples(
        sharding.directory, "shard_id", "shard_depth", "shard_bytes", "shard_rows"
    )
    assert sorted(directory_rows) == sorted(
        (s, s.bit_length() - 1, shard_bytes[s], row_counts[s]) for s in row_counts
    )


def test_corpus_growth_moves_documents_only_to_descendant_shards(spark):
    def get_shard_assignments(rows: list) -> dict[int, int]:
        sharding = assign_shards(documents(spark, rows), LIMIT)
        return dict(results(sharding.documents, "doc_id", "shard_id"))

    before = get_shard_assignments(REGULAR_DOCS[:180])
    after = get_shard_assignments(REGULAR_DOCS[::-1])
    assert all(is_in_bucket(after[doc_id], shard) for doc_id, shard in before.items())
    assert 0 < sum(after[doc_id] != shard for doc_id, shard in before.items()) < 90


@pytest.mark.parametrize(("limit", "shards"), [(4, 1), (3, 2)])
def test_bucket_exactly_at_size_limit_is_not_split(spark, limit, shards):
    assert (
        assign_shards(documents(spark, [(1, "é"), (2, "ab")]), limit).directory.count()
        == shards
    )


def test_each_shard_is_written_as_one_file(spark, tmp_path):
    sharding = assign_shards(documents(spark, REGULAR_DOCS), 5 * LIMIT)
    assert results(sharding.write(str(tmp_path)), "doc_id", "text") == sort_rows(
        REGULAR_DOCS
    )
    files = list(tmp_path.glob("shards/shard_id=*/*.parquet"))
    assert len(files) == spark.read.parquet(f"{tmp_path}/directory").count() > 1


def test_empty_input_produces_no_shards(spark, tmp_path):
    sharding = assign_shards(documents(spark, []), LIMIT)
    assert sharding.directory.count() == sharding.write(str(tmp_path)).count() == 0
    with pytest.raises(SettingError):
        assign_shards(sharding.documents, 0)


def test_job_returns_each_sample_document_once(spark, sample_dir):
    assert sorted(
        collect_tuples(document_shards(spark, sample_dir), "doc_id")
    ) == sorted(
        collect_tuples(spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id")
    )
