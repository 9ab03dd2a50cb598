"""Small test corpora and helpers. All texts, including the garbled ones, are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cauriflow.llm.ragged import Ragged
from cauriflow.llm.tables import CORPUS_SCHEMAS
from cauriflow.sources.parquet import table_path
from tests.rows import table

Document = tuple[int | None, str | None]

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "Found",
    "hash",
    "_salt",
    "words",
    "lines",
    "data",
    "count",
    "row",
    "a.b",
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sta",
    "vé",
    "tion",
    "ß",
    "qu",
    "an",
    "ing",
    "ö",
    "th",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds have no passage in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, prefix: str = "x") -> str:
    """Replace the word at each given position with `prefix` followed by that position."""
    return " ".join(
        f"{prefix}{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def make_similar_documents() -> list[Document]:
    """Return 400 near-duplicates (IDs from 0) and 400 loosely similar item lists (IDs from 1000).

    Only the first ten lists are near-duplicates. Every item also appears in most of the other
    lists, so any bucket where two of the ten collide is large and contains dissimilar documents.
    """

    def make_list_text(seed: int, num_items: int) -> str:
        item_ids = random.Random(seed).sample(range(100), num_items)
        return " ".join(f"item{item_id} is on the list" for item_id in item_ids)

    near_duplicates = [(n, f"{generate_text(1, 60)} x{n}") for n in range(400)]
    return near_duplicates + [
        (n, make_list_text(n, 100 if n < 1010 else 72)) for n in range(1000, 1400)
    ]


def make_edge_case_documents() -> list[Document]:
    """Return edge-case documents.

    Covers null and duplicate IDs, duplicate rows, and null, empty, wordless, non-ASCII and very
    long texts.
    """
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\r\n"),
        (9004, "?!… \x00 --"),
        (9005, "日本語のテキスト 🙏🏽 ÉCOLE école İ K"),
        (9006, generate_text(9006, 150_000)),
        (9007, generate_text(9007, 60)),
        (9007, generate_text(9007, 60)),
        (9008, generate_text(9008, 60)),
        (9008, generate_text(9009, 60)),
        (None, generate_text(9010, 60)),
        (None, generate_text(9011, 60)),
        (None, None),
        (-(2**63), "one"),
    ]


def documents(
    spark: SparkSession, rows: list[Document], *extra_columns: str
) -> DataFrame:
    """Create a documents DataFrame with constant `CONFLICTING_COLUMN_NAMES` and extra columns."""
    return add_conflicting_columns(
        table(spark, "doc_id bigint, text string", rows), *extra_columns
    )


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    constants = dict.fromkeys((*CONFLICTING_COLUMN_NAMES, *extra_columns), lit("mine"))
    return df.repartition(3).withColumns(constants)


def results(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` as sorted tuples, asserting `CONFLICTING_COLUMN_NAMES` are preserved."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def to_ragged_bytes(texts: list[str]) -> Ragged:
    return Ragged.from_arrow(pa.array(texts, pa.string()))


def split_words(text: str | None) -> list[str]:
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def positions_to_spans(positions: set[int]) -> list[dict[str, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def find_component_min_ids(
    ids: list[int | None], adjacency: list[set[int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component, or None if it has none."""
    min_ids = []
    for row_index in range(len(ids)):
        visited, frontier = set(), {row_index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - visited
        min_ids.append(
            min((ids[node] for node in visited if ids[node] is not None), default=None)
        )
    return min_ids


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus as Parquet. Omitted tables are empty; omitted trailing fields are null."""
    for name, ddl in CORPUS_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()
