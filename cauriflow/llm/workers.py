"""Utilities for running NumPy code in Spark Python workers: file distribution and batching."""

import hashlib
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, fields
from functools import cache, lru_cache
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import cauriflow
from cauriflow.llm.ragged import Ragged, bounded_ranges
from cauriflow.sources.files import write_bytes
from cauriflow.sources.scratch import Scratch

SLICE_VALUES = 1 << 20
BATCH_BYTES = 4 * 1024**2

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Arrays = TypeVar("Arrays")

_shipped_files: set[tuple[str, str]] = set()
_ship_lock = threading.Lock()


def _ship_file(
    spark: SparkSession, content: bytes, suffix: str, add_file: Callable[[str], None]
) -> str:
    """Distribute a content-addressed file to all current and future executors; return its name."""
    name = f"cauriflow-{hashlib.sha256(content).hexdigest()[:24]}{suffix}"
    cache_key = (spark.sparkContext.applicationId, name)
    with _ship_lock:
        if cache_key not in _shipped_files:
            path = Scratch(spark, "shipped").path(name)
            write_bytes(spark, path, content)
            add_file(path)
            _shipped_files.add(cache_key)
    return name


@cache
def _build_package_archive() -> bytes:
    root = Path(cauriflow.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(root.rglob("*.py")):
            archive.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured.

    Each task holds several off-heap copies of a batch, and text data fills Spark's 64 MB default.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_file(spark, _build_package_archive(), ".zip", spark.sparkContext.addPyFile)


@dataclass(frozen=True)
class MemoryMappedArrays(Generic[Arrays]):
    """Handle to a dataclass of arrays that an executor's workers memory-map from a shared file."""

    kind: type[Arrays]
    file_name: str

    @classmethod
    def ship(cls, spark: SparkSession, arrays: Arrays) -> "Mapped[Arrays]":
        columns = {field.name: getattr(arrays, field.name) for field in fields(arrays)}
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(arr)], arr)
                for name, arr in columns.items()
            }
        )
        buffer = io.BytesIO()
        with pa.ipc.new_file(buffer, batch.schema) as writer:
            writer.write_batch(batch)
        name = _ship_file(
            spark, buffer.getvalue(), ".arrow", spark.sparkContext.addFile
        )
        return cls(type(arrays), name)

    def get(self) -> Arrays:
        return _memory_map_arrays(self.kind, SparkFiles.get(self.file_name))


@lru_cache(maxsize=4)
def _memory_map_arrays(kind: type[Arrays], path: str) -> Arrays:
    batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
    return kind(**{name: batch[name].values.to_numpy() for name in batch.schema.names})


def release_memory() -> None:
    """Release unused memory from the Arrow pools, since workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_rows(
    spark: SparkSession,
    func: Callable[[Ragged], pa.Array],
    column: Column,
    result_type: str,
) -> Column:
    """Apply `func` to a non-null string or array column in slices of about `SLICE_VALUES` values.

    Working memory is proportional to the slice size or the longest row, whichever is larger.
    """
    prepare_workers(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, Ragged.from_arrow(batch).slices(SLICE_VALUES))
        release_memory()

    # The UDF is deterministic; the flag only stops Spark from re-evaluating it for each reference.
    return arrow_udf(process_batches, result_type).asNondeterministic()(column)


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], keys: list[str], slice_bytes: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rechunk sorted batches on group boundaries, yielding each slice with its group offsets."""
    pending_group = None
    for batch in filter(len, batches):
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        key_values = np.stack([batch[key].to_numpy() for key in keys])
        key_changed = (key_values[:, 1:] != key_values[:, :-1]).any(axis=0)
        starts = np.flatnonzero(np.append(True, key_changed))
        for first, stop in bounded_ranges(
            starts, slice_bytes * len(batch) // batch.nbytes
        ):
            yield batch[starts[first] : starts[stop]], starts[
                first : stop + 1
            ] - starts[first]
        pending_group = batch[starts[-1] :]
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition by integer keys and apply `func` to batches of complete groups.

    `func` receives a batch and the row offsets of its group boundaries. For millions of small
    groups this is much cheaper than `applyInArrow`. The caller must keep group sizes bounded.
    """
    prepare_workers(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in iter_group_batches(batches, keys, SLICE_VALUES):
            yield from func(batch, offsets)
        release_memory()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )
