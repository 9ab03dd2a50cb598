"""Streaming alerts for pending payment timeouts and senders exceeding the daily limit."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    unix_seconds,
    window,
    window_time,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from cauriflow.functions.measures import has_id, is_pending, total
from cauriflow.functions.times import (
    DAY,
    MINUTE,
    day_of,
    duration,
    epoch_second,
    period_number,
)
from cauriflow.operators.joins import lookup_join
from cauriflow.operators.multisets import repeat_rows
from cauriflow.operators.ordered import RunningAggregate, with_running_aggregates
from cauriflow.plans.cleaning import clean, filter_dated_successes
from cauriflow.schemas import CANCELLED, FAILURE, NOTICES, SUCCESS
from cauriflow.sources.parquet import read_raw, read_table
from cauriflow.sources.scratch import Scratch
from cauriflow.sources.table_set import Update, get_partition_names
from cauriflow.streaming.feed import EVENT_TIME, Feed
from cauriflow.streaming.job import ROCKSDB_STATE_CONF, StreamJob
from cauriflow.streaming.replays import replay
from cauriflow.streaming.windows import MAX_LATENESS_SECONDS, is_on_time

DAILY_LIMIT_FCFA = 500_000

TIMEOUTS = "attentes_expirees"
LIMIT_ALERTS = "alertes_plafond"
OPEN_DAYS = "cumuls_ouverts"

_PENDING_COLUMNS = ("id_transaction", "operateur", "montant_fcfa", "recu_le")
_SENDER_DAY = ["id_expediteur", "jour"]
_OPEN_DAYS_SCHEMA = "id_expediteur bigint, jour date, volume bigint, rows bigint"
_JOIN_STATE_FORMAT_CONF = {"spark.sql.streaming.join.stateFormatVersion": "3"}


def _day_number(timestamp_col: str) -> Column:
    return period_number(unix_seconds(timestamp_col), DAY)


def _hourly_outcomes(notices: Feed) -> DataFrame:
    """Return the first and last outcome notice times per payment and hour.

    Each row is replicated to the previous, same and next day for use as a join key. If a pending
    row's 48-hour window contains any of an hour's notices, it contains the first or the last. Each
    pending row is therefore compared with at most 72 rows, however many notices its id has.
    """
    is_outcome = col("statut").isin(SUCCESS, FAILURE, CANCELLED)
    outcomes = notices.stream().where(has_id() & is_outcome)
    day = _day_number("window.start")
    return (
        notices.watermarked(outcomes, "recu_le", 0)
        .groupBy(
            col("id_transaction").alias("settled_id"), window(EVENT_TIME, "1 hour")
        )
        .agg(F.min("recu_le").alias("first"), F.max("recu_le").alias("last"))
        .select(
            "settled_id",
            "first",
            "last",
            window_time("window").alias("hour_end"),
            sequence(day - 1, day + 1).alias("day_reached"),
        )
        .withColumn("day_reached", explode("day_reached"))
    )


def _hourly_pending(payments: Feed) -> DataFrame:
    """Return pending rows per hour, collapsing duplicates into a count to reduce join state."""
    pending = clean(payments.stream().where(is_pending() & has_id())).select(
        *_PENDING_COLUMNS
    )
    return (
        payments.watermarked(pending, "recu_le", 0)
        .groupBy(*_PENDING_COLUMNS, window(EVENT_TIME, "1 hour"))
        .agg(count("*").alias("copies"))
        .withColumns(
            {"own_hour_end": window_time("window"), "day": _day_number("window.start")}
        )
        .drop("window")
    )


def start_pending_timeouts(
    job: StreamJob, payments: Feed, notices: Feed
) -> list[StreamingQuery]:
    """Report pending rows with no outcome notice within 24 hours before or after their arrival.

    A row is emitted once both feeds have passed the hour of its deadline, so either may run ahead.
    """
    for feed in (payments, notices):
        feed.repeat_announcement()
    pending_hour_end = col("own_hour_end")
    one_day = expr("INTERVAL 24 HOURS")
    earliest = col("recu_le") - one_day
    deadline = col("recu_le") + one_day
    # Spark adds days to a timestamp in the session time zone, where DST can make a day 23 hours.
    join_interval = expr("INTERVAL 25 HOURS")
    join_conditions = [
        # A plain equality would add a not-null filter that drops the heartbeat rows too early.
        col("id_transaction").eqNullSafe(col("settled_id")),
        col("day") == col("day_reached"),
        col("hour_end").between(
            pending_hour_end - join_interval, pending_hour_end + join_interval
        ),
        col("first").between(earliest, deadline)
        | col("last").between(earliest, deadline),
    ]
    timeouts = (
        _hourly_pending(payments)
        .join(_hourly_outcomes(notices), join_conditions, "left")
        .where(col("settled_id").isNull())
        .select(*_PENDING_COLUMNS, deadline.alias("echeance"), "copies")
    )
    return [
        job.append(
            repeat_rows(timeouts, "copies"),
            TIMEOUTS,
            ROCKSDB_STATE_CONF | _JOIN_STATE_FORMAT_CONF,
        )
    ]


def _find_limit_breaches(payments: DataFrame, limit: int) -> DataFrame:
    """Find when each sender's daily running total, including prior batches, crosses the limit."""
    arrival_totals = payments.groupBy(
        *_SENDER_DAY, "volume_before", "rows_before", "recu_le"
    ).agg(F.sum("montant_fcfa").alias("amount"), count("*").alias("n"))
    minute = period_number(epoch_second("recu_le"), MINUTE)
    running_totals = with_running_aggregates(
        arrival_totals,
        _SENDER_DAY,
        ["recu_le"],
        minute,
        volume=RunningAggregate("amount"),
        count=RunningAggregate("n"),
    )
    daily_volume = col("volume_before") + col("volume")
    return running_totals.where(
        (daily_volume > limit) & (daily_volume - col("amount") <= limit)
    ).select(
        *_SENDER_DAY,
        col("recu_le").alias("alerte_le"),
        daily_volume.alias("cumul_fcfa"),
        (col("rows_before") + col("count")).alias("nb_lignes"),
    )


def _check_limits(
    payments: DataFrame, update: Update, limit: int, sender_buckets: int
) -> None:
    """Merge a batch into the open daily totals, alert on new breaches and evict expired days.

    Totals are partitioned by day and sender bucket. Only partitions with a payment in the batch
    are read and rewritten.
    """
    num_buckets = update.notes.setdefault("sender_buckets", sender_buckets)
    partition_key = concat_ws(
        "_", "jour", pmod(xxhash64("id_expediteur"), lit(num_buckets))
    )
    affected_partitions = get_partition_names(payments, partition_key)
    previous_totals = update.read_or_empty(
        OPEN_DAYS, _OPEN_DAYS_SCHEMA, affected_partitions
    )
    with Scratch(update.spark, "check-limits") as scratch:
        daily_totals = scratch.keep(
            previous_totals.unionByName(payments, allowMissingColumns=True)
            .groupBy(*_SENDER_DAY)
            .agg(
                total("volume").alias("volume_before"),
                total("rows").alias("rows_before"),
                (total("volume") + total("montant_fcfa")).alias("volume"),
                (total("rows") + count("montant_fcfa")).alias("rows"),
                F.max("recu_le").alias("latest"),
            ),
            oldest_open=day_of(F.max("latest") - duration(MAX_LATENESS_SECONDS)).cast(
                "string"
            ),
        )
        new_breaches = daily_totals.where(
            (col("volume_before") <= limit) & (col("volume") > limit)
        )
        new_breaches = new_breaches.select(*_SENDER_DAY, "volume_before", "rows_before")
        breach_payments = lookup_join(payments, new_breaches, _SENDER_DAY, "inner")
        update.append(LIMIT_ALERTS, _find_limit_breaches(breach_payments, limit))
        if oldest_open_day := daily_totals.metrics["oldest_open"]:
            existing_partitions = (
                update.folders(OPEN_DAYS) if update.has(OPEN_DAYS) else ()
            )
            expired_partitions = {
                name for name in existing_partitions if name < oldest_open_day
            }
            open_totals = daily_totals.rows.where(
                col("jour") >= oldest_open_day
            ).select(*previous_totals.columns)
            update.replace_slices(
                OPEN_DAYS,
                open_totals,
                partition_key,
                affected_partitions | expired_partitions,
            )


def start_limit_alerts(
    job: StreamJob, feed: Feed, limit: int = DAILY_LIMIT_FCFA, sender_buckets: int = 8
) -> list[StreamingQuery]:
    """Emit an alert in the batch where a sender's daily successful volume exceeds the limit.

    Totals for days that can still receive payments are stored in a table, with `sender_buckets`
    buckets per day. The bucket count is fixed on the first run. A per-key stateful function would
    instead send all of a high-volume sender's rows through a single Python worker.
    """
    payments = (
        filter_dated_successes(feed.stream())
        .where(is_on_time() & col("id_expediteur").isNotNull())
        .select(
            "id_expediteur",
            day_of("date_heure").alias("jour"),
            "recu_le",
            "montant_fcfa",
        )
    )
    check_batch = partial(_check_limits, limit=limit, sender_buckets=sender_buckets)
    return [job.update_tables(payments, LIMIT_ALERTS, check_batch)]


def stream_pending_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay payments and notices and return the pending rows with no outcome within 24 hours.

    An outcome is a notice of success, failure or cancellation. `echeance` is the deadline that the
    row missed.
    """
    archives = read_raw(spark, data_dir), read_table(spark, data_dir, NOTICES)
    return replay(start_pending_timeouts, *archives).appended(TIMEOUTS)


def stream_daily_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payment feed and return an alert for each breach of a sender's daily limit.

    Payments are attributed to their event date and accumulated in arrival order. The total and
    count are as of `alerte_le`.
    """
    return replay(start_limit_alerts, read_raw(spark, data_dir)).tables.read(
        LIMIT_ALERTS
    )
