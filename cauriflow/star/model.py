"""The four star schema tables and the lookups between dimension labels and keys."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from cauriflow.concurrency import run_concurrently
from cauriflow.functions.numeric import truncated_quotient
from cauriflow.functions.times import day_of
from cauriflow.operators.joins import Measured, lookup_join, measure
from cauriflow.operators.keys import distinct_per_column
from cauriflow.operators.skew import HotKeys
from cauriflow.schemas import DATES, FACTS, OPERATORS, ZONES
from cauriflow.sources.parquet import read_table
from cauriflow.sources.table_set import TableSet
from cauriflow.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dimension:
    """A dimension's table name, primary key, foreign key in the fact table and label column."""

    table: str
    key: str
    fact_key: str
    label: str


OPERATOR = Dimension(OPERATORS, "id_operateur", "id_operateur", "nom_operateur")
DATE = Dimension(DATES, "id_date", "id_date", "jour")
ZONE = Dimension(ZONES, "id_zone", "id_zone_exp", "nom_zone")
DIMENSIONS = {dimension.fact_key: dimension for dimension in (OPERATOR, DATE, ZONE)}

STAR_TABLES = (FACTS, OPERATORS, DATES, ZONES)
FACT_KEYS = tuple(DIMENSIONS)
FACT_COLUMNS = ("id_transaction", *FACT_KEYS, "montant_fcfa", "statut")

# Foreign keys used by facts imported from another warehouse, including orphaned keys.
INHERITED_KEYS = "cles_heritees"


def fact_partition() -> Column:
    """Return the partition value: date key div 100, mod 10,000 (yyMM for yyyyMMdd keys)."""
    return pmod(truncated_quotient("id_date", 100), lit(10_000))


@dataclass(frozen=True)
class Star:
    """A star schema whose tables are loaded lazily by name through `read`."""

    read: Callable[[str], DataFrame]

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Star":
        return cls(lambda name: read_table(spark, data_dir, name))

    @classmethod
    def in_tables(cls, tables: TableSet) -> "Star":
        """Open the latest published snapshot. Subsequent updates are not visible in it."""
        return cls(tables.current().read)

    @classmethod
    def in_warehouse(cls, warehouse: Warehouse) -> "Star":
        """Read from a warehouse. Facts in a SQL database are read in parallel by date key range."""
        return cls(
            lambda name: warehouse.read(
                name, split_on="id_date" if name == FACTS else None
            )
        )

    @property
    def facts(self) -> DataFrame:
        return self.read(FACTS)

    def dimension(self, fact_key: str) -> DataFrame:
        """Return the dimension referenced by `fact_key`, with its primary key renamed to match."""
        dimension = DIMENSIONS[fact_key]
        return self.read(dimension.table).withColumnRenamed(dimension.key, fact_key)

    def _measured_dimensions(self, spark: SparkSession) -> dict[str, Measured]:
        return run_concurrently(
            spark, lambda key: measure(self.dimension(key)), FACT_KEYS
        )

    def labelled_facts(self) -> DataFrame:
        """Left join the facts to every dimension. Null or unmatched keys yield null attributes."""
        labelled = facts = self.facts
        for key, dimension in self._measured_dimensions(facts.sparkSession).items():
            labelled = lookup_join(labelled, dimension, key, hot=HotKeys(facts, key))
        return labelled

    def facts_for(self, clean_rows: DataFrame) -> DataFrame:
        """Build one fact per cleaned row. If several keys share a label, use the smallest."""
        facts = labelled = clean_rows.select(
            "id_transaction",
            "montant_fcfa",
            "statut",
            col("operateur").alias(OPERATOR.label),
            day_of("date_heure").alias(DATE.label),
            col("zone_expediteur").alias(ZONE.label),
        )
        for key, dimension in self._measured_dimensions(facts.sparkSession).items():
            label = DIMENSIONS[key].label
            min_keys = dimension.rows.groupBy(label).agg(F.min(key).alias(key))
            hot_keys = HotKeys(labelled, label)
            facts = lookup_join(
                facts, dimension.bounding(min_keys), label, hot=hot_keys
            )
        return facts.select(*FACT_COLUMNS)

    def register_views(self) -> None:
        """Register each of the four tables as a temporary view of the same name."""
        for name in STAR_TABLES:
            self.read(name).createOrReplaceTempView(name)

    def copy_to(self, tables: TableSet) -> None:
        """Copy this star schema into a table set that supports upserts.

        Foreign keys in use are also recorded. If an orphaned key were later assigned to a new
        dimension member, existing facts with that key would silently get the wrong label.
        """

        def copy_table(name: str) -> None:
            if name == FACTS:
                update.replace(name, self.facts, fact_partition())
            elif name == INHERITED_KEYS:
                update.replace(name, distinct_per_column(self.facts.select(*FACT_KEYS)))
            else:
                update.replace(name, self.read(name))

        with tables.update() as update:
            run_concurrently(tables.spark, copy_table, (*STAR_TABLES, INHERITED_KEYS))
