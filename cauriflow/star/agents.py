"""SCD Type 2 agent dimension, with one row per agent and validity period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from cauriflow.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    week_block,
)
from cauriflow.operators.ranking import max_row_per_key
from cauriflow.schemas import AGENT_LOG
from cauriflow.sources.parquet import read_table, write_table
from cauriflow.sources.scratch import Scratch

_STATE_COLUMNS = ("nom_zone", "categorie", "actif")


def effective_changes(change_log: DataFrame) -> DataFrame:
    """Return the most recently entered state for each agent and effective time."""
    latest = max_row_per_key(change_log, ["id_agent", "effet_le"], ["id_changement"])
    return latest.select("id_agent", "effet_le", *_STATE_COLUMNS)


def agent_versions(change_log: DataFrame) -> DataFrame:
    """Assign version numbers and contiguous validity periods to each agent's state changes."""

    def with_agent_aggregates(
        df: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        return with_running_aggregates(
            df, ["id_agent"], ["effet_le"], week_block("effet_le"), **aggregates
        )

    state = struct(*_STATE_COLUMNS)
    timestamped_state = struct("effet_le", state.alias("state"))
    state_changes = with_agent_aggregates(
        effective_changes(change_log),
        previous=RunningAggregate(timestamped_state, "before", F.max),
    ).where(~col("previous.state").eqNullSafe(state))
    versions = with_agent_aggregates(
        state_changes.drop("previous"),
        num_version=RunningAggregate(lit(1)),
        valide_au=RunningAggregate("effet_le", "after", F.min),
    )
    return versions.select(
        "id_agent",
        col("num_version").cast("int"),
        *_STATE_COLUMNS,
        col("effet_le").alias("valide_du"),
        "valide_au",
        col("valide_au").isNull().alias("est_courant"),
    )


def agent_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and return the agent dimension from the agent change log.

    A version is valid from `valide_du` (inclusive) to `valide_au` (exclusive, null if current).
    Backdated entries are ordered by effective time, and no-op changes do not create a version.
    """
    versions = agent_versions(read_table(spark, data_dir, AGENT_LOG))
    return write_table(
        versions, Scratch(spark, "agent-dimension").path("dim_agent")
    ).rows
