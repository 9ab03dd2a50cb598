"""Event-time jobs on the payment feed: hourly volume, failure alerts and sender sessions.

A row is included if it arrives at most 48 hours after its event time. Lateness is computed from the
row's own event and arrival timestamps, so results do not depend on batch boundaries. The watermark
therefore drops no rows; it only closes windows and evicts their state.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    session_window,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from cauriflow.functions.measures import activity_aggregates, is_failure
from cauriflow.functions.numeric import percent
from cauriflow.functions.times import HOUR, as_local_time, duration, month_label
from cauriflow.operators.joins import null_safe_join
from cauriflow.plans.cleaning import clean, filter_valid_times
from cauriflow.sources.parquet import read_raw
from cauriflow.sources.scratch import Scratch
from cauriflow.sources.table_set import Update, get_partition_names
from cauriflow.streaming.feed import EVENT_TIME, Feed
from cauriflow.streaming.job import (
    ROCKSDB_STATE_CONF,
    SKIP_NO_DATA_BATCHES_CONF,
    StreamJob,
)
from cauriflow.streaming.replays import replay

MAX_LATENESS_SECONDS = 48 * HOUR
MIN_ALERT_FAILURES = 3
MIN_ALERT_PERCENT = 30

HOURLY_VOLUME = "volume_horaire"
OUT_OF_WINDOW_ROWS = "lignes_hors_delai"
FAILURE_ALERTS = "alertes_echecs"
SESSIONS = "sessions"

# Payment timestamps have second precision, so the extra millisecond only keeps a gap of exactly
# 30 minutes within the same session.
_SESSION_GAP = "30 minutes 1 millisecond"
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def is_on_time() -> Column:
    """Return a predicate rejecting clean rows that are too late, dated after arrival or undated."""
    deadline = col("date_heure") + duration(MAX_LATENESS_SECONDS)
    return coalesce(col("recu_le").between(col("date_heure"), deadline), lit(False))


def _filter_on_time_payments(feed: Feed, *required_cols: str) -> DataFrame:
    """Return a watermarked stream of clean, on-time rows with no nulls in `required_cols`."""
    payments = (
        filter_valid_times(feed.stream())
        .where(is_on_time())
        .dropna(subset=list(required_cols))
    )
    return feed.watermarked(payments, "date_heure", MAX_LATENESS_SECONDS)


def _upsert_hourly_volume(changed: DataFrame, update: Update) -> None:
    """Upsert the changed hourly aggregates, keyed by hour and sender zone."""
    month = month_label("debut")
    with Scratch(update.spark, "publish-hours") as scratch:
        changed = scratch.store(changed)
        affected_months = get_partition_names(changed, month)
        existing = update.read_or_empty(HOURLY_VOLUME, changed.schema, affected_months)
        unchanged = null_safe_join(
            existing, changed, ["debut", "zone_expediteur"], "left_anti"
        )
        update.replace_slices(
            HOURLY_VOLUME, unchanged.unionByName(changed), month, affected_months
        )


def start_hourly_volume(job: StreamJob, feed: Feed) -> list[StreamingQuery]:
    """Maintain hourly aggregates per sender zone and route out-of-window rows to a side output.

    Each hourly row is inserted on its first payment and updated as late payments arrive.
    """
    hourly_totals = (
        _filter_on_time_payments(feed)
        .groupBy(window(EVENT_TIME, "1 hour").alias("debut"), "zone_expediteur")
        .agg(*activity_aggregates())
        .withColumn("debut", as_local_time("debut.start"))
    )
    return [
        job.update_tables(
            hourly_totals,
            HOURLY_VOLUME,
            _upsert_hourly_volume,
            SKIP_NO_DATA_BATCHES_CONF,
        ),
        job.append(clean(feed.stream()).where(~is_on_time()), OUT_OF_WINDOW_ROWS),
    ]


def start_failure_alerts(job: StreamJob, feed: Feed) -> list[StreamingQuery]:
    """Emit an alert for each closed one-hour sliding window that meets the failure thresholds."""
    row_count = col("nb_lignes")
    failure_count = col("nb_echecs")
    alerts = (
        _filter_on_time_payments(feed, "operateur")
        .groupBy("operateur", window(EVENT_TIME, "60 minutes", "15 minutes"))
        .agg(count("*").alias("nb_lignes"), count_if(is_failure()).alias("nb_echecs"))
        .where(
            (failure_count >= MIN_ALERT_FAILURES)
            & (failure_count * 100 >= row_count * MIN_ALERT_PERCENT)
        )
        .select(
            "operateur",
            as_local_time("window.start").alias("debut"),
            as_local_time("window.end").alias("fin"),
            row_count,
            failure_count,
            percent(failure_count, row_count).alias("taux_echec_pct"),
        )
    )
    return [job.append(alerts, FAILURE_ALERTS)]


def start_sender_sessions(job: StreamJob, feed: Feed) -> list[StreamingQuery]:
    """Emit each sender session once no late payment can extend it or merge it with another.

    Each task merges its rows into sessions before the shuffle, so a high-volume sender's state
    partition receives a few sessions instead of every payment.
    """
    sessions = (
        _filter_on_time_payments(feed, "id_expediteur")
        .groupBy("id_expediteur", session_window(EVENT_TIME, _SESSION_GAP))
        .agg(
            F.min("date_heure").alias("debut"),
            F.max("date_heure").alias("fin"),
            *activity_aggregates()
        )
        .drop("session_window")
    )
    return [
        job.append(sessions, SESSIONS, ROCKSDB_STATE_CONF | _LOCAL_SESSION_MERGE_CONF)
    ]


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payment feed and return the hourly aggregates per sender zone.

    Rows that are undated, future-dated or more than 48 hours late go to a side output instead.
    """
    return replay(start_hourly_volume, read_raw(spark, data_dir)).tables.read(
        HOURLY_VOLUME
    )


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payment feed and return the failure rate alerts per operator.

    One-hour windows slide every 15 minutes. A window raises an alert if at least three of its
    payments, and at least 30%, failed.
    """
    payments = read_raw(spark, data_dir).drop("id_transaction", "motif")
    return replay(start_failure_alerts, payments).appended(FAILURE_ALERTS)


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payment feed and return every sender's sessions.

    A session ends after more than 30 minutes of inactivity. A volume of 0 means the session had no
    successful payments.
    """
    payments = read_raw(spark, data_dir).drop("id_transaction", "motif")
    return replay(start_sender_sessions, payments).appended(SESSIONS)
