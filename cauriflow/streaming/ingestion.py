"""Taking in new data exactly once: CSV files, transaction versions and facts."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, xxhash64
from pyspark.sql.streaming import StreamingQuery

from cauriflow.errors import DrillInterruption
from cauriflow.functions.measures import has_id
from cauriflow.plans.cleaning import DERIVED_COLUMNS, clean
from cauriflow.schemas import CSV_LINES, FACTS, RAW, REGIONS, TABLE_SCHEMAS
from cauriflow.sources.csv_lines import (
    list_hidden_deliveries,
    restore_files,
    scan_text,
    number_scanned_lines,
)
from cauriflow.sources.csv_records import KNOWN_COLUMNS, hidden_file_faults, parse_lines
from cauriflow.sources.parquet import empty_table, read_raw, read_table
from cauriflow.sources.scratch import Scratch
from cauriflow.sources.table_set import Update
from cauriflow.star.build import extend_dimensions
from cauriflow.star.dimensions import checked_regions, labels_of
from cauriflow.star.model import Star, fact_partition
from cauriflow.streaming.feed import Feed, arriving_files
from cauriflow.streaming.job import ROCKSDB_STATE_CONF, StreamJob, await_all
from cauriflow.streaming.replays import replay

CLEAN_STAGE = "transactions_propres"
QUARANTINE = "quarantaine"
VERSIONS = "versions"
CSV_BYTES_PER_BATCH = 256 * 1024**3

_VERSION_COLUMNS = ("id_transaction", "date_heure", "montant_fcfa", "statut")


def start_csv_ingestion(
    job: StreamJob, deliveries: str, bytes_per_batch: int = CSV_BYTES_PER_BATCH
) -> list[StreamingQuery]:
    """Clean the CSV files not yet seen, each by its own header, and append them to the stage.

    A backlog is taken in batches of whole files, so that a failure repeats only one of them. A file
    whose name Spark cannot read is noted in the quarantine, once.
    """

    def unreported(notes: dict) -> list[str]:
        return sorted(
            set(list_hidden_deliveries(job.spark, deliveries))
            - set(notes.get("hidden", ()))
        )

    def report_hidden(update: Update) -> None:
        if paths := unreported(update.notes):
            update.append(QUARANTINE, hidden_file_faults(job.spark, paths))
            update.notes.setdefault("hidden", []).extend(paths)

    def ingest(text: DataFrame, update: Update) -> None:
        with Scratch(update.spark, "ingest-csv") as scratch:
            parsed = parse_lines(number_scanned_lines(text), scratch)
            update.append(QUARANTINE, parsed.faults)
            update.append(CLEAN_STAGE, clean(parsed.records))
        report_hidden(update)

    if unreported(job.tables.current().notes):
        with job.tables.update() as update:
            report_hidden(update)
    reader = arriving_files(job.spark).option("maxBytesPerTrigger", bytes_per_batch)
    return [job.update_tables(scan_text(reader, deliveries), CLEAN_STAGE, ingest)]


def start_deduplication(job: StreamJob, feed: Feed) -> list[StreamingQuery]:
    """Pass each version of a transaction on once, however far apart its copies arrive.

    The state holds the times of the first and last batch with each version; it is new while they
    are equal. Unlike `dropDuplicates`, an aggregate merges copies before the shuffle, so a flood of
    them does not land in one task. Rows without an id all pass and bypass the state.
    """
    arriving = feed.stream()
    first_seen = (
        clean(arriving.where(has_id()))
        .withColumn("batch_time", current_timestamp())
        .groupBy(*_VERSION_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )
    anonymous = clean(arriving.where(~has_id())).select(*_VERSION_COLUMNS)

    def pass_on(versions: DataFrame, update: Update) -> None:
        update.append(VERSIONS, versions)

    return [
        job.update_tables(
            first_seen.unionByName(anonymous), VERSIONS, pass_on, ROCKSDB_STATE_CONF
        )
    ]


def start_star_load(
    job: StreamJob,
    feed: Feed,
    regions: DataFrame,
    on_published: Callable[[int], None] | None = None,
) -> list[StreamingQuery]:
    """Append arriving transactions to the star, each batch together with its new members."""
    regions = checked_regions(regions)

    def load(clean_rows: DataFrame, update: Update) -> None:
        extend_dimensions(update, labels_of(clean_rows), regions)
        update.append(FACTS, Star(update.read).facts_for(clean_rows), fact_partition())

    needed = clean(feed.stream()).select(
        *_VERSION_COLUMNS, "operateur", "zone_expediteur", "zone_beneficiaire"
    )
    return [job.update_tables(needed, FACTS, load, on_published=on_published)]


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived CSV files in two deliveries and one idle run; return the clean stage.

    No file is taken twice, so the stage equals what one batch run over all files would give.
    """
    scratch = Scratch(spark, "incremental-ingest")
    job = StreamJob(spark, scratch.path("job"))
    deliveries = scratch.path("deliveries")
    lines = read_table(spark, data_dir, CSV_LINES)
    comes_first = xxhash64("nom_fichier") < 0
    for arriving in (comes_first, ~comes_first):
        restore_files(lines.where(arriving), deliveries)
        await_all(start_csv_ingestion(job, deliveries))
    await_all(start_csv_ingestion(job, deliveries))
    layout = clean(empty_table(spark, TABLE_SCHEMAS[RAW])).schema
    stage = job.tables.current().read_or_empty(CLEAN_STAGE, layout)
    return stage.select(*KNOWN_COLUMNS, *DERIVED_COLUMNS)


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payment feed and return each transaction version that was passed on.

    A version is an id with its time, amount and status, so a corrected delivery passes and a mere
    copy does not.
    """
    return replay(start_deduplication, read_raw(spark, data_dir)).tables.read(VERSIONS)


def _stop_after_second_batch(batch_id: int) -> None:
    if batch_id == 1:
        raise DrillInterruption(
            "stopped after publishing a batch that Spark will deliver again"
        )


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a star from the replayed feed, with one stop mid-batch as a drill; return its facts.

    Spark delivers the interrupted batch again, yet every clean row gives exactly one fact.
    """
    regions = read_table(spark, data_dir, REGIONS)

    def start_with_drill(job: StreamJob, feed: Feed) -> list[StreamingQuery]:
        try:
            await_all(start_star_load(job, feed, regions, _stop_after_second_batch))
        except StreamingQueryException as failure:
            if DrillInterruption.__name__ not in str(failure):
                raise
            return start_star_load(job, feed, regions)
        return []

    star = Star.in_tables(replay(start_with_drill, read_raw(spark, data_dir)).tables)
    return star.labelled_facts().select(
        "id_transaction",
        "montant_fcfa",
        "statut",
        "nom_operateur",
        "jour",
        "nom_zone",
        "region",
    )
