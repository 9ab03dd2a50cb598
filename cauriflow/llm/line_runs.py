"""An index of line hashes, stored as sorted runs with LSM-style levelled compaction.

A run is a Parquet table bucketed and sorted by hash, and each hash is in at most one run. All runs
use the same bucketing, so a batch is shuffled once and then merge-joined with each run in turn
without shuffling the runs. Each batch adds a run to level 0. Every higher level holds a single run,
about `fan_in` times the size of the level below, so the number of runs grows logarithmically with
the number of batches.
"""

import uuid
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauriflow.errors import SettingError
from cauriflow.sources.files import VersionedDocument
from cauriflow.sources.parquet import empty_table

LINE_SCHEMA = "hash binary, doc_id bigint, key binary, line_number int"
RUN_SCHEMA = "hash binary, owner bigint"


@dataclass(frozen=True)
class Run:
    name: str
    level: int
    batches: int


class LineRuns:
    """A folder of sorted runs. Each batch commits atomically when the metadata record is written.

    The first batch fixes the bucket count, which defaults to the session's shuffle partitions.
    Runs replaced by compaction are not deleted, since readers may still be using them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        fan_in: int = 3,
    ):
        if fan_in < 2:
            raise SettingError("fan_in must be at least 2")
        self._spark = spark
        self._folder = folder
        self._fan_in = fan_in
        self._record = VersionedDocument(spark, f"{folder}/record")
        self._revision, state = self._record.read()
        default_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._buckets = state.get("buckets") or buckets or default_buckets
        self._repeats: dict[str, str] = state.get("repeats", {})
        self.runs = [Run(**run) for run in state.get("runs", [])]

    def add(self, batch_id: str, lines: DataFrame) -> None:
        """Index a batch of `LINE_SCHEMA` rows. This is a no-op if `batch_id` was already added.

        Each new hash is owned by the largest `doc_id` that contains it in the batch. All other
        lines in the batch are recorded as duplicates.
        """
        if batch_id in self._repeats:
            return
        owners = lines.groupBy("hash").agg(F.max("doc_id").alias("owner"))
        new_run = self._write(self.unseen(owners), level=0, batches=1)
        new_owners = self._read(new_run)
        # Including the document id in the join key avoids skew from very common lines.
        is_owned = (lines["hash"] == new_owners["hash"]) & lines["doc_id"].eqNullSafe(
            new_owners["owner"]
        )
        lines.join(new_owners, is_owned, "left_anti").write.parquet(
            self._path("repeats", new_run.name)
        )

        runs = self._compacted([*self.runs, new_run])
        repeats = self._repeats | {batch_id: new_run.name}
        state = {
            "buckets": self._buckets,
            "runs": list(map(asdict, runs)),
            "repeats": repeats,
        }
        self._revision = self._record.write(state, after=self._revision)
        self.runs, self._repeats = runs, repeats

    def unseen(self, hashes: DataFrame) -> DataFrame:
        """Return rows whose `hash` is not yet indexed. Pass distinct hashes to avoid hot keys."""
        for run in self.runs:
            hashes = hashes.join(self._read(run).hint("merge"), "hash", "left_anti")
        return hashes

    def repeats(self) -> DataFrame:
        """Return the lines from all batches that occur outside their owning document."""
        paths = [self._path("repeats", name) for name in self._repeats.values()]
        if not paths:
            return empty_table(self._spark, LINE_SCHEMA)
        return self._spark.read.schema(LINE_SCHEMA).parquet(*paths)

    def _compacted(self, runs: list[Run]) -> list[Run]:
        """Compact the full levels into the first level with enough capacity, in a single pass."""

        def count_batches_up_to(level: int) -> int:
            return sum(run.batches for run in runs if run.level <= level)

        level = 0
        while count_batches_up_to(level) >= self._fan_in ** (level + 1):
            level += 1
        if not level:
            return runs
        tables = [self._read(run) for run in runs if run.level <= level]
        merged = self._write(
            reduce(DataFrame.union, tables), level, count_batches_up_to(level)
        )
        return [*(run for run in runs if run.level > level), merged]

    def _path(self, kind: str, name: str) -> str:
        return f"{self._folder}/{kind}/{name}"

    def _write(self, hashes: DataFrame, level: int, batches: int) -> Run:
        run = Run(f"lines_{uuid.uuid4().hex}", level, batches)
        (
            hashes.repartition(self._buckets, "hash")
            .write.bucketBy(self._buckets, "hash")
            .sortBy("hash")
            .saveAsTable(run.name, format="parquet", path=self._path("runs", run.name))
        )
        self._unregister(run)
        return run

    def _read(self, run: Run) -> DataFrame:
        location = (
            self._path("runs", run.name).replace("\\", "\\\\").replace("'", "\\'")
        )
        self._spark.sql(
            f"CREATE TABLE {run.name} ({RUN_SCHEMA}) USING parquet CLUSTERED BY (hash) "
            f"SORTED BY (hash) INTO {self._buckets} BUCKETS LOCATION '{location}'"
        )
        df = self._spark.table(run.name)
        self._unregister(run)
        return df

    def _unregister(self, run: Run) -> None:
        """Drop the catalog entry, which Spark needs for bucketing metadata. The files remain."""
        self._spark.sql(f"DROP TABLE {run.name}")
