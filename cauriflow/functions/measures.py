"""Payment predicates and aggregates shared by staging tables, fact tables and streams."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnan, lit, when

from cauriflow.schemas import FAILURE, PENDING, SUCCESS


def has_positive_amount() -> Column:
    return col("montant_fcfa") > 0


def has_id() -> Column:
    """Return true where the transaction ID is neither null nor empty."""
    return col("id_transaction").isNotNull() & (col("id_transaction") != "")


def has_fee() -> Column:
    """Return true where a raw row's fee is neither null nor NaN."""
    return col("frais_fcfa").isNotNull() & ~isnan("frais_fcfa")


def is_success() -> Column:
    return col("statut") == SUCCESS


def is_failure() -> Column:
    return col("statut") == FAILURE


def is_pending() -> Column:
    return col("statut") == PENDING


def total(column: str, condition: Column | None = None) -> Column:
    """Sum a column over rows matching an optional condition, returning 0 instead of null."""
    value = col(column) if condition is None else when(condition, col(column))
    return coalesce(F.sum(value), lit(0))


def volume(condition: Column | None = None) -> Column:
    return total("montant_fcfa", condition)


def activity_aggregates() -> list[Column]:
    """Return aggregate expressions for row count, failure count and successful volume."""
    return [
        count("*").alias("nb_lignes"),
        count_if(is_failure()).alias("nb_echecs"),
        volume(is_success()).alias("volume_fcfa"),
    ]
