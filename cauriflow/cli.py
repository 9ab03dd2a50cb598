"""Run mobile-money ETL, warehousing and analytics jobs on Spark."""

import argparse
import json
import logging
import os
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.ml import PipelineModel

from cauriflow.errors import (
    ConcurrentRunError,
    DataError,
    RetriesExhaustedError,
    SettingError,
)
from cauriflow.jobs import JOB_PACKAGES, get_all_jobs, discover_jobs, get_job_summary
from cauriflow.models import failures, fraud
from cauriflow.plans.arrivals import stamp_arrival
from cauriflow.plans.daily_run import SOURCE_FORMATS, DailyRun
from cauriflow.plans.journal import DEFAULT_LEASE
from cauriflow.plans.loading import FLAT_TABLE, load_clean_stage
from cauriflow.plans.pseudonyms import SECRET_ENV_VAR, export_pseudonymised
from cauriflow.schemas import NOTICES, RAW, TABLE_SCHEMAS
from cauriflow.session import get_session
from cauriflow.sources.table_set import TableSet
from cauriflow.sources.warehouse import (
    ADDRESS_ENV_VAR,
    DEFAULT_CONNECTIONS,
    Warehouse,
    connect,
)
from cauriflow.star import build, maintenance, publishing, refresh
from cauriflow.star.model import Star
from cauriflow.streaming import alerts, ingestion, summaries, windows
from cauriflow.streaming.feed import Feed
from cauriflow.streaming.job import StreamJob, await_all

_WAREHOUSE_HELP = (
    "postgresql://USER:PASSWORD@HOST/DATABASE, jdbc:URL, catalog:DATABASE or parquet:FOLDER; "
    f"by default ${ADDRESS_ENV_VAR}"
)
_STAR_HELP = "folder of the stored star"
_TABLE_SET_HELP = "folder of a stored star or of a streaming job"
_INTERVAL_HELP = "keep running and look this often, such as '1 minute'"

# Each streaming job, and the option that names its second input.
_STREAMS = {
    "deduplicate": (ingestion.start_deduplication, None),
    "star-load": (ingestion.start_star_load, "regions"),
    "running-report": (summaries.start_running_report, None),
    "region-leaderboard": (summaries.start_region_leaderboard, "regions"),
    "hourly-volume": (windows.start_hourly_volume, None),
    "failure-alerts": (windows.start_failure_alerts, None),
    "sender-sessions": (windows.start_sender_sessions, None),
    "limit-alerts": (alerts.start_limit_alerts, None),
    "pending-timeouts": (alerts.start_pending_timeouts, "notices"),
}
_SCORERS = {"failure": failures.predict_failures, "fraud": fraud.score_fraud}


def list_jobs(options: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    listing = ""
    for package in JOB_PACKAGES:
        lines = (
            f"  {name:<30}{get_job_summary(job)}\n"
            for name, job in discover_jobs(package).items()
        )
        listing += f"{package}\n{''.join(lines)}"
    print(listing, end="")


def run(options: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of Parquet tables."""
    result = get_all_jobs()[options.job](get_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _connect_warehouse(options: argparse.Namespace) -> Warehouse:
    return connect(get_session(), options.warehouse, options.connections)


def daily(options: argparse.Namespace) -> None:
    """Extract, clean, load and report; start the same run again to resume it."""
    daily_run = DailyRun(
        source=options.source,
        source_format=options.source_format,
        stages=options.stages,
        report=options.report,
        warehouse=_connect_warehouse(options),
        table=options.table,
        run_time=options.run_time,
        name=options.run,
        lease=timedelta(seconds=options.lease),
        time_format=options.time_format,
        strict=options.strict,
    )
    print(json.dumps(daily_run.run(get_session()), indent=2))


def load(options: argparse.Namespace) -> None:
    """Append a clean stage to the warehouse table."""
    metrics = load_clean_stage(
        get_session(), options.stage, _connect_warehouse(options), options.table
    )
    print(json.dumps(metrics, indent=2))


def ingest(options: argparse.Namespace) -> None:
    """Clean the CSV files that have arrived since the last call."""
    job = StreamJob(get_session(), options.folder, options.interval)
    await_all(ingestion.start_csv_ingestion(job, options.source))


def deliver(options: argparse.Namespace) -> None:
    """Add a Parquet table of payments or notices to a live feed."""
    rows = get_session().read.parquet(options.rows)
    feed = Feed(rows.sparkSession, options.feed, rows.schema)
    feed.deliver(rows)
    if options.sent_until:
        feed.announce(options.sent_until.isoformat())


def stream(options: argparse.Namespace) -> None:
    """Start or resume a streaming job on the payment feed."""
    spark = get_session()
    start, needed = _STREAMS[options.job]
    inputs = [Feed(spark, options.feed, TABLE_SCHEMAS[RAW])]
    if needed and not getattr(options, needed):
        raise SettingError(f"{options.job} needs --{needed}")
    if needed == "regions":
        inputs.append(spark.read.parquet(options.regions))
    elif needed == "notices":
        inputs.append(Feed(spark, options.notices, TABLE_SCHEMAS[NOTICES]))
    await_all(start(StreamJob(spark, options.folder, options.interval), *inputs))


def build_star(options: argparse.Namespace) -> None:
    """Replace a stored star by one built from raw or clean transactions."""
    spark = get_session()
    transactions, regions = map(
        spark.read.parquet, (options.transactions, options.regions)
    )
    build.build_star(transactions, regions, TableSet(spark, options.star))


def upsert_facts(options: argparse.Namespace) -> None:
    """Merge further transactions into a stored star."""
    spark = get_session()
    regions = spark.read.parquet(options.regions) if options.regions else None
    transactions = stamp_arrival(
        spark.read.parquet(options.transactions), options.run_time
    )
    maintenance.upsert_facts(
        TableSet(spark, options.star), transactions, options.run, regions
    )


def merge_statuses(options: argparse.Namespace) -> None:
    """Apply the operators' status notices to a stored star."""
    spark = get_session()
    maintenance.merge_statuses(
        TableSet(spark, options.star), spark.read.parquet(options.notices)
    )


def refresh_star(options: argparse.Namespace) -> None:
    """Apply a run's transactions and notices to a stored star at once, and publish its reports."""
    spark = get_session()
    transactions = stamp_arrival(
        spark.read.parquet(options.transactions), options.run_time
    )
    notices = spark.read.parquet(options.notices) if options.notices else None
    tables = TableSet(spark, options.star)
    refresh.refresh_star(tables, options.run, transactions, notices, options.reports)


def load_star(options: argparse.Namespace) -> None:
    """Replace the star's four tables in the warehouse by those of a stored star."""
    warehouse = _connect_warehouse(options)
    publishing.load_star(
        Star.in_tables(TableSet(get_session(), options.star)), warehouse
    )


def _resolve_star(options: argparse.Namespace) -> Star:
    spark = get_session()
    if options.star:
        return Star.in_tables(TableSet(spark, options.star))
    return Star.in_warehouse(_connect_warehouse(options))


def sql_reports(options: argparse.Namespace) -> None:
    """Run a SQL file on a star and publish each result."""
    script = (
        options.script.read_text("utf-8")
        if options.script
        else publishing.read_standard_script()
    )
    publishing.publish_sql_reports(
        get_session(), _resolve_star(options), script, options.output
    )


def export(options: argparse.Namespace) -> None:
    """Write a star's facts with their labels, one folder per month."""
    publishing.export_snapshot(_resolve_star(options), options.output)


def pseudonymise(options: argparse.Namespace) -> None:
    """Export transactions with tokens for wallets and agents, keyed by $CAURIFLOW_EXPORT_SECRET."""
    secret = os.environ.get(SECRET_ENV_VAR, "")
    export_pseudonymised(get_session(), options.transactions, options.output, secret)


def train(options: argparse.Namespace) -> None:
    """Learn to predict failures or fraud, and save the model."""
    read = get_session().read.parquet
    if options.kind == "failure":
        failures.train_failure_model(read(options.transactions), options.model)
    elif options.cases:
        fraud.train_on_investigations(
            read(options.transactions), read(options.cases), options.model
        )
    else:
        raise SettingError("a fraud model needs --cases")


def score(options: argparse.Namespace) -> None:
    """Score transactions with a saved model."""
    transactions = get_session().read.parquet(options.transactions)
    scored = _SCORERS[options.kind](PipelineModel.load(options.model), transactions)
    scored.write.parquet(options.output)


def compact(options: argparse.Namespace) -> None:
    """Merge the small folders that appends have left in stored tables."""
    TableSet(get_session(), options.folder).compact(options.max_folders)


def superseded(options: argparse.Namespace) -> None:
    """List the folders of stored tables that the current state no longer uses."""
    for folder in TableSet(get_session(), options.folder).superseded_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cauriflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    run_time = {"type": datetime.fromisoformat, "default": datetime.now()}

    def command(action, **required: str) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        own = commands.add_parser(name, help=action.__doc__, description=action.__doc__)
        own.set_defaults(action=action)
        for option, text in required.items():
            own.add_argument(f"--{option}", required=True, help=text)
        return own

    def with_warehouse(
        own: argparse.ArgumentParser, group=None
    ) -> argparse.ArgumentParser:
        (group or own).add_argument("--warehouse", help=_WAREHOUSE_HELP)
        own.add_argument(
            "--connections",
            type=int,
            default=DEFAULT_CONNECTIONS,
            help="to a SQL database at once",
        )
        return own

    def reading_a_star(own: argparse.ArgumentParser) -> argparse.ArgumentParser:
        places = own.add_mutually_exclusive_group()
        places.add_argument("--star", help=_STAR_HELP)
        return with_warehouse(own, places)

    command(list_jobs)

    own = command(run)
    own.add_argument(
        "job", choices=get_all_jobs(), metavar="JOB", help="a name from list-jobs"
    )
    own.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder that holds TABLE.parquet"
    )
    own.add_argument("--output", help="new folder for the whole result, as Parquet")
    own.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    own = command(
        daily,
        source="delivered file or folder",
        stages="folder for the stages, the quarantine and the journal",
        report="JSON file to overwrite",
    )
    with_warehouse(own).add_argument("--table", default=FLAT_TABLE)
    own.add_argument("--source-format", choices=SOURCE_FORMATS, default="csv")
    own.add_argument(
        "--time-format", help="Spark pattern of date_heure, if it is not the usual"
    )
    own.add_argument("--run-time", **run_time, help="for the report; by default now")
    own.add_argument("--run", help="name of the run; by default the day of --run-time")
    own.add_argument(
        "--lease",
        type=float,
        default=DEFAULT_LEASE.total_seconds(),
        help="seconds for which a killed run still blocks the next",
    )
    own.add_argument(
        "--strict", action="store_true", help="stop at an unreadable line or time"
    )

    own = command(load, stage="Parquet table of clean transactions")
    with_warehouse(own).add_argument("--table", default=FLAT_TABLE)

    own = command(
        ingest, source="folder in which CSV files arrive", folder="folder of the job"
    )
    own.add_argument("--interval", help=_INTERVAL_HELP)

    own = command(deliver, rows="Parquet table to add", feed="folder of the feed")
    own.add_argument(
        "--sent-until", type=datetime.fromisoformat, help="nothing earlier will come"
    )
    own = command(stream, feed="folder of the payment feed", folder="folder of the job")
    own.add_argument("job", choices=_STREAMS)
    own.add_argument("--regions", help="Parquet lookup from zone to region")
    own.add_argument("--notices", help="folder of the notice feed")
    own.add_argument("--interval", help=_INTERVAL_HELP)

    tables = {"transactions": "Parquet table of transactions", "star": _STAR_HELP}
    command(build_star, **tables, regions="Parquet lookup from zone to region")
    own = command(
        upsert_facts, **tables, run="name under which rows without an id are set aside"
    )
    own.add_argument(
        "--regions", help="Parquet lookup that gives new zones their region"
    )
    own.add_argument(
        "--run-time", **run_time, help="arrival of a table without recu_le"
    )
    own = command(
        refresh_star, **tables, run="name under which rows without an id are set aside"
    )
    own.add_argument("--notices", help="Parquet table of notices")
    own.add_argument("--reports", help="folder for the five standard reports")
    own.add_argument(
        "--run-time", **run_time, help="arrival of a table without recu_le"
    )
    command(merge_statuses, notices="Parquet table of notices", star=_STAR_HELP)
    with_warehouse(command(load_star, star=_STAR_HELP))

    own = reading_a_star(
        command(sql_reports, output="folder for one table per statement")
    )
    own.add_argument("--script", type=Path, help="by default the five standard reports")
    reading_a_star(command(export, output="folder of the snapshot"))
    command(
        pseudonymise, transactions=tables["transactions"], output="folder of the export"
    )

    modelling = {"transactions": tables["transactions"], "model": "folder of the model"}
    own = command(train, **modelling)
    own.add_argument("kind", choices=_SCORERS)
    own.add_argument("--cases", help="Parquet table of fraud investigations")
    own = command(score, **modelling, output="new folder for the scores")
    own.add_argument("kind", choices=_SCORERS)

    own = command(compact, folder=_TABLE_SET_HELP)
    own.add_argument(
        "--max-folders", type=int, default=1, help="to tolerate in a table or month"
    )
    command(superseded, folder=_TABLE_SET_HELP)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.action(options)
    except (
        ConcurrentRunError,
        DataError,
        RetriesExhaustedError,
        SettingError,
    ) as refusal:
        raise SystemExit(f"cauriflow: {refusal}") from refusal
