"""Fact table maintenance: upserts, late status notices and deduplication after retried loads."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from cauriflow.functions.columns import null_if_empty
from cauriflow.functions.measures import has_id
from cauriflow.operators.joins import Measured, lookup_join, size_in_memory
from cauriflow.operators.ranking import max_row_per_key
from cauriflow.operators.sieve import KeyPrefilter
from cauriflow.operators.skew import NO_HOT_KEYS, HotKeys
from cauriflow.plans.cleaning import clean
from cauriflow.plans.metrics import record_metrics
from cauriflow.plans.versions import (
    store_rows_without_id,
    semi_join_on_id,
    without_id_in,
)
from cauriflow.schemas import FACTS, NOTICES, REGIONS, TABLE_SCHEMAS
from cauriflow.sources.parquet import empty_table, read_raw, read_table, write_table
from cauriflow.sources.scratch import Scratch
from cauriflow.sources.table_set import TableSet, Update, get_partition_names
from cauriflow.star.build import extend_dimensions
from cauriflow.star.dimensions import checked_regions, labels_of
from cauriflow.star.model import FACT_COLUMNS, STAR_TABLES, Star, fact_partition

APPLIED_NOTICES = "avis_appliques"
PENDING_NOTICES = "avis_en_attente"
APPLIED_VERSIONS = "versions_appliquees"

_VERSION_ORDER = (
    "recu_le",
    "statut",
    "montant_fcfa",
    "date_heure",
    "operateur",
    "zone_expediteur",
)
_LOCATION_COLUMNS = ("id_transaction", "id_date")
_NOTICE_COLUMNS = ("id_transaction", "emis_le", "id_avis", "statut")


def upsert_facts(
    tables: TableSet,
    transactions: DataFrame,
    run: str,
    regions: DataFrame | None = None,
) -> None:
    """Upsert transactions into a star schema: each ID's latest row replaces all facts with that ID.

    Older rows never overwrite newer ones and statuses set by notices are preserved, so runs are
    idempotent and order-independent. New dimension members and facts are published atomically.
    Only month partitions with replaced facts are rewritten. If provided, `regions` supplies the
    region for new zones.
    """
    with tables.update() as update:
        apply_deliveries(update, transactions, run, regions)


def apply_deliveries(
    update: Update,
    transactions: DataFrame,
    run: str,
    regions: DataFrame | None = None,
    notices: DataFrame | None = None,
) -> None:
    """Upsert transactions within an existing update. See `upsert_facts`.

    Passing `notices` is equivalent to calling `apply_notices` afterwards, but both steps share one
    lookup of the stored facts, and new facts are written with their statuses already updated.
    """
    empty_regions = empty_table(update.spark, TABLE_SCHEMAS[REGIONS])
    regions = empty_regions if regions is None else checked_regions(regions)
    versions = clean(transactions.where(has_id())).select(
        "id_transaction", *_VERSION_ORDER
    )
    latest_versions = _record_versions(update, _filter_newer_versions(update, versions))
    needs_upsert = latest_versions.count > 0 or not all(map(update.has, STAR_TABLES))
    if needs_upsert:
        extend_dimensions(update, labels_of(latest_versions.rows), regions)
    if notices is not None:
        apply_notices(update, notices, latest_versions if needs_upsert else None)
    elif needs_upsert:
        with Scratch(update.spark, "upsert-facts") as scratch:
            _replace_facts(update, latest_versions, None, scratch)
    store_rows_without_id(update, transactions, run)


def _filter_newer_versions(update: Update, versions: DataFrame) -> DataFrame:
    """Return the latest incoming version per ID, unless the same or a newer one is already applied.

    Versions are ordered primarily by arrival time, nulls lowest. Applied versions that arrived
    before the entire batch can therefore be skipped, and those that arrived after it only need an
    anti join on ID. Only the rest are compared in full, so an in-order batch needs no comparison.
    """
    latest_versions = max_row_per_key(versions, ["id_transaction"], _VERSION_ORDER)
    if not update.has(APPLIED_VERSIONS):
        return latest_versions
    arrival_time = col("recu_le")
    arrivals = versions.select("id_transaction", arrival_time)
    row_count, size_bytes, *arrival_bounds, timestamped_count = arrivals.agg(
        count("*"),
        size_in_memory(arrivals),
        F.min(arrival_time).cast("string"),
        F.max(arrival_time).cast("string"),
        count(arrival_time),
    ).first()
    incoming_ids = Measured(arrivals, row_count, size_bytes)
    min_arrival, max_arrival = (
        lit(bound).cast("timestamp_ntz") for bound in arrival_bounds
    )
    applied = update.read(APPLIED_VERSIONS)
    if timestamped_count == row_count:
        applied = applied.where(arrival_time >= min_arrival)
    if applied.isEmpty():
        return latest_versions
    if incoming_ids.fits_broadcast:
        applied = semi_join_on_id(applied, incoming_ids)

    is_after_batch = (
        arrival_time > max_arrival if timestamped_count else arrival_time.isNotNull()
    )
    overlapping = applied.where(arrival_time.isNull() | ~is_after_batch).withColumn(
        "applied", lit(True)
    )
    candidates = versions.unionByName(overlapping, allowMissingColumns=True)
    latest_candidates = max_row_per_key(
        candidates, ["id_transaction"], [*_VERSION_ORDER, "applied"]
    )
    unapplied = latest_candidates.where(col("applied").isNull()).drop("applied")
    superseded_ids = applied.where(is_after_batch).select("id_transaction")
    return unapplied.join(superseded_ids.hint("merge"), "id_transaction", "left_anti")


def _record_versions(update: Update, versions: DataFrame) -> Measured:
    """Append to the applied versions and return the written rows, sized by their ID column only."""
    observation = Observation()
    id_size = size_in_memory(versions.select("id_transaction"))
    observed = versions.observe(
        observation, count("*").alias("count"), id_size.alias("size_bytes")
    )
    appended = update.append(APPLIED_VERSIONS, observed)
    return Measured(appended, **observation.get)


def _union_ids(*tables: Measured | None) -> Measured:
    """Union the transaction IDs of all non-None tables, without deduplicating."""
    id_tables = [
        table.select("id_transaction") for table in tables if table is not None
    ]
    return Measured(
        reduce(DataFrame.union, (table.rows for table in id_tables)),
        sum(table.count for table in id_tables),
        sum(table.size_bytes for table in id_tables),
    )


def _hot_ids(update: Update) -> HotKeys:
    return HotKeys(update.read(FACTS), "id_transaction", mostly_unique=True)


def _locate_facts(
    update: Update, id_filter: KeyPrefilter, scratch: Scratch
) -> Measured:
    """Return the transaction IDs and date keys of stored facts whose ID is in `id_filter`."""
    locations = scratch.keep(
        id_filter.candidates(update.read(FACTS).select(*_LOCATION_COLUMNS)).distinct()
    )
    if id_filter.is_exact:
        return locations
    return scratch.keep(
        lookup_join(
            id_filter.keys.rows, locations, "id_transaction", "inner", NO_HOT_KEYS
        )
    )


def _rewrite_months(
    update: Update,
    months: set[str],
    facts: DataFrame,
    join_fn: Callable[[DataFrame, Measured, HotKeys], DataFrame],
    lookup: Measured,
    id_filter: KeyPrefilter,
) -> None:
    """Rewrite month partitions with `join_fn`, which must only affect facts matching `id_filter`.

    If the lookup is too large to broadcast, only the facts that may match it are shuffled.
    """
    hot_keys = _hot_ids(update)
    if lookup.fits_broadcast:
        joined = join_fn(facts, lookup, hot_keys)
        update.replace_slices(FACTS, joined, fact_partition(), months, rebalance=False)
    else:
        update.replace_slices(
            FACTS, id_filter.others(facts), fact_partition(), months, rebalance=False
        )
        update.append(
            FACTS,
            join_fn(id_filter.candidates(facts), lookup, hot_keys),
            fact_partition(),
        )


def _remove_facts(
    update: Update,
    latest_versions: Measured,
    deciding: Measured | None,
    id_filter: KeyPrefilter,
    scratch: Scratch,
) -> Measured:
    """Delete facts superseded by `latest_versions` and apply the `deciding` notices to the rest.

    Both steps share one lookup, so `id_filter` covers the IDs of both inputs. Returns the IDs that
    had a stored fact or appear in both inputs. The delete and the status update are separate
    writes, so no task has to hold both lookup tables in memory while sorting.
    """

    def delete_matching(
        df: DataFrame, lookup: Measured, prefilter: KeyPrefilter
    ) -> None:
        if months := get_partition_names(df, fact_partition()):
            facts = update.read(FACTS, months)
            _rewrite_months(update, months, facts, without_id_in, lookup, prefilter)

    locations = _locate_facts(update, id_filter, scratch)
    if deciding is None:
        if locations.count:
            delete_matching(locations.rows, locations, id_filter)
        return locations
    known_id_filter = KeyPrefilter(
        _union_ids(locations, deciding), "id_transaction", scratch
    )
    incoming_ids = known_id_filter.candidates(
        latest_versions.rows.select("id_transaction")
    )
    if not known_id_filter.is_exact:
        incoming_ids = semi_join_on_id(incoming_ids, known_id_filter.keys, NO_HOT_KEYS)
    replaced_ids = scratch.keep(incoming_ids)
    delete_matching(
        semi_join_on_id(locations.rows, replaced_ids, NO_HOT_KEYS),
        replaced_ids,
        known_id_filter,
    )
    _update_stored_statuses(
        update,
        semi_join_on_id(locations.rows, deciding, NO_HOT_KEYS),
        deciding,
        known_id_filter,
    )
    return _union_ids(locations, replaced_ids)


def _update_stored_statuses(
    update: Update, locations: DataFrame, deciding: Measured, id_filter: KeyPrefilter
) -> None:
    affected_months = get_partition_names(locations, fact_partition())
    facts = with_status_history(update.read(FACTS, affected_months))
    _rewrite_months(
        update, affected_months, facts, _update_statuses, deciding, id_filter
    )


def _replace_facts(
    update: Update,
    latest_versions: Measured,
    deciding: Measured | None,
    scratch: Scratch,
) -> Measured:
    """Upsert one fact per row of `latest_versions`, with status notices already applied.

    An ID from the `deciding` notices is in the result if and only if it now has a stored fact.
    """
    if not update.has(FACTS):
        update.append(
            FACTS, empty_table(update.spark, TABLE_SCHEMAS[FACTS]), fact_partition()
        )
    id_filter = KeyPrefilter(
        _union_ids(latest_versions, deciding), "id_transaction", scratch
    )
    found_ids = _remove_facts(update, latest_versions, deciding, id_filter, scratch)
    if update.has(APPLIED_NOTICES):
        current_notices = [] if deciding is None else [deciding.rows]
        deciding = _get_latest_notices(
            scratch,
            id_filter.candidates(update.read(APPLIED_NOTICES)),
            *current_notices,
        )
    incoming_facts = Star(update.read).facts_for(latest_versions.rows)
    if deciding is not None:
        incoming_facts = _update_incoming_statuses(
            with_status_history(incoming_facts), deciding, scratch
        )
    empty_facts = update.read(FACTS, slices=())
    update.append(
        FACTS,
        empty_facts.unionByName(incoming_facts, allowMissingColumns=True),
        fact_partition(),
    )
    return found_ids


def _update_incoming_statuses(
    facts: DataFrame, deciding: Measured, scratch: Scratch
) -> DataFrame:
    """Apply `_update_statuses` to facts with unique IDs, shuffling at most the candidate matches."""
    if deciding.fits_broadcast:
        return _update_statuses(facts, deciding, NO_HOT_KEYS)
    id_filter = KeyPrefilter(deciding, "id_transaction", scratch)
    return id_filter.others(facts).unionByName(
        _update_statuses(id_filter.candidates(facts), deciding, NO_HOT_KEYS)
    )


def with_status_history(facts: DataFrame) -> DataFrame:
    """Populate `ancien_statut` (the originally loaded status) and `modifie` (whether it changed).

    These columns are only stored in month partitions affected by a status notice.
    """
    if "modifie" not in facts.columns:
        return facts.withColumns(
            {"ancien_statut": col("statut"), "modifie": lit(False)}
        )
    is_modified = coalesce("modifie", lit(False))
    original_status = when(is_modified, col("ancien_statut")).otherwise(col("statut"))
    return facts.withColumns({"ancien_statut": original_status, "modifie": is_modified})


def merge_statuses(tables: TableSet, notices: DataFrame) -> None:
    """Update each stored fact's status from its most recently issued notice.

    Unmatched notices stay pending for a later run. Applied notices are recorded so that an older,
    late-arriving notice cannot overwrite a newer one.
    """
    with tables.update() as update:
        apply_notices(update, notices)


def _get_latest_notices(scratch: Scratch, *notices: DataFrame) -> Measured:
    all_notices = reduce(DataFrame.unionByName, notices)
    return scratch.keep(
        max_row_per_key(all_notices, ["id_transaction"], ["emis_le", "id_avis"])
    )


def apply_notices(
    update: Update,
    notices: DataFrame | None = None,
    latest_versions: Measured | None = None,
) -> None:
    """Merge status notices within an existing update. See `merge_statuses`.

    Pending notices are always retried. Any `latest_versions` from `apply_deliveries` are also
    upserted as facts, with their statuses already updated.
    """
    notices = (
        empty_table(update.spark, TABLE_SCHEMAS[NOTICES])
        if notices is None
        else notices
    )
    valid = notices.where(has_id() & null_if_empty("statut").isNotNull()).select(
        *_NOTICE_COLUMNS
    )
    with Scratch(update.spark, "merge-statuses") as scratch:
        latest_notices = _get_latest_notices(
            scratch, valid, update.read_or_empty(PENDING_NOTICES, valid.schema)
        )
        if update.has(APPLIED_NOTICES):
            applied_notices = semi_join_on_id(
                update.read(APPLIED_NOTICES), latest_notices, NO_HOT_KEYS
            )
            latest_notices = _get_latest_notices(
                scratch, latest_notices.rows, applied_notices
            )
        if latest_versions is None:
            id_filter = KeyPrefilter(latest_notices, "id_transaction", scratch)
            matched = _locate_facts(update, id_filter, scratch)
            _update_stored_statuses(update, matched.rows, latest_notices, id_filter)
        else:
            found_ids = _replace_facts(update, latest_versions, latest_notices, scratch)
            matched = scratch.keep(
                semi_join_on_id(found_ids.rows, latest_notices, NO_HOT_KEYS)
            )
        update.append(
            APPLIED_NOTICES, semi_join_on_id(latest_notices.rows, matched, NO_HOT_KEYS)
        )
        update.replace(
            PENDING_NOTICES, without_id_in(latest_notices.rows, matched, NO_HOT_KEYS)
        )


def _update_statuses(facts: DataFrame, deciding: Measured, hot: HotKeys) -> DataFrame:
    """Apply the latest notice per ID (`deciding`) to facts, which must have status history columns."""
    status_updates = deciding.renamed(id_transaction="id_transaction", statut="verdict")
    status = coalesce("verdict", "statut")
    return (
        lookup_join(facts, status_updates, "id_transaction", hot=hot)
        .withColumns(
            {"statut": status, "modifie": ~status.eqNullSafe(col("ancien_statut"))}
        )
        .drop("verdict")
    )


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Deduplicate identical facts, counting occurrences in `nb_copies`. Null-ID rows are all kept."""
    id_is_not_null = col("id_transaction").isNotNull()
    deduplicated = (
        facts.where(id_is_not_null)
        .groupBy(*FACT_COLUMNS)
        .agg(count("*").alias("nb_copies"))
    )
    null_id_facts = facts.where(~id_is_not_null).select(
        *FACT_COLUMNS, lit(1).alias("nb_copies")
    )
    return deduplicated.unionByName(null_id_facts)


def repair_duplicates(facts: DataFrame, output_path: str) -> DataFrame:
    """Write deduplicated facts and record the row count and FCFA volume removed."""
    duplicate_count = col("nb_copies") - 1
    metric_exprs = {
        "nb_lignes_retirees": F.sum(duplicate_count),
        "volume_retire_fcfa": F.sum(duplicate_count * col("montant_fcfa")),
    }
    write_result = write_table(deduplicate_facts(facts), output_path, **metric_exprs)
    metrics = {name: write_result.metrics[name] or 0 for name in metric_exprs}
    record_metrics(facts.sparkSession, output_path, metrics)
    return write_result.rows


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw transactions into a copy of the star schema and return its labelled facts.

    The latest version of each ID replaces all existing facts with that ID. Other facts are
    unchanged, and new operators, dates and zones are added to the dimensions.
    """
    tables = TableSet(spark, Scratch(spark, "fact-upsert").path("star"))
    Star.in_folder(spark, data_dir).copy_to(tables)
    upsert_facts(tables, read_raw(spark, data_dir), run="history")
    labelled = Star.in_tables(tables).labelled_facts()
    return labelled.select(
        "id_transaction", "montant_fcfa", "statut", "nom_operateur", "jour", "nom_zone"
    )


def status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply status notices to a copy of the fact table and return it with the original statuses.

    The most recently issued notice takes precedence, regardless of arrival order. No facts are
    inserted or deleted; `modifie` flags those whose status differs from `ancien_statut`.
    """
    tables = TableSet(spark, Scratch(spark, "status-merge").path("star"))
    with tables.update() as update:
        update.replace(FACTS, read_table(spark, data_dir, FACTS), fact_partition())
    merge_statuses(tables, read_table(spark, data_dir, NOTICES))
    return with_status_history(tables.read(FACTS))


def fact_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate facts created by retried loads and return the repaired table.

    Duplicates match on ID and every other column; `nb_copies` is the original number of
    occurrences. Facts that share an ID but differ in another column are all kept.
    """
    output_path = Scratch(spark, "duplicate-repair").path(FACTS)
    return repair_duplicates(read_table(spark, data_dir, FACTS), output_path)
