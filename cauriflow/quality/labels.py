"""Suggest corrections for misspelt labels, which split totals and inflate inter-city counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    first,
    lower,
    regexp_replace,
    translate,
    trim,
)

from cauriflow.functions.measures import volume
from cauriflow.operators.fuzzy import edit_distance_join
from cauriflow.operators.ranking import min_row_per_key
from cauriflow.plans.cleaning import clean
from cauriflow.schemas import REGIONS, UNKNOWN_ZONE
from cauriflow.sources.parquet import read_raw, read_table
from cauriflow.sources.scratch import Scratch

MAX_EDITS = 2
CODED_COLUMNS = ("operateur", "statut", "type_transaction")

# French accented letters and their unaccented equivalents.
_ACCENTED = "àâäçéèêëîïôöùûüÿ"
_UNACCENTED = "aaaceeeeiioouuuy"


def unknown_zone_labels(transactions: DataFrame, regions: DataFrame) -> DataFrame:
    """Count occurrences of each sender or recipient zone missing from the lookup table."""
    zone_label = explode(array("zone_expediteur", "zone_beneficiaire"))
    known_zones = regions.select(col("nom_zone").alias("libelle"))
    return (
        clean(transactions)
        .select(zone_label.alias("libelle"))
        .where(col("libelle") != UNKNOWN_ZONE)
        .groupBy("libelle")
        .agg(count("*").alias("nb_occurrences"))
        .join(known_zones, "libelle", "left_anti")
    )


def nearest_zones(
    labels: DataFrame, regions: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Fuzzy-match each trimmed, lowercased label to the closest zone within `max_edits`."""
    candidates = edit_distance_join(
        labels.select("libelle", lower(trim("libelle")).alias("label")),
        "label",
        regions.select("nom_zone", lower(trim("nom_zone")).alias("name")),
        "name",
        max_edits,
    )
    best_matches = min_row_per_key(
        candidates.select("libelle", "nom_zone", "distance"),
        ["libelle"],
        ["distance", "nom_zone"],
    )
    return labels.join(best_matches, "libelle", "left")


def _normalize_label(column: str) -> Column:
    """Trim and lowercase a label column and strip its accents, precomposed or combining."""
    without_marks = regexp_replace(lower(trim(column)), r"\p{M}", "")
    return translate(without_marks, _ACCENTED, _UNACCENTED)


def find_spelling_variants(transactions: DataFrame) -> DataFrame:
    """Find non-canonical spellings in categorical columns that have no lookup table.

    Among labels with the same normalized form, the most frequent is treated as canonical.
    """
    label_window = Window.partitionBy("colonne", _normalize_label("libelle"))
    canonical_label = first("libelle").over(
        label_window.orderBy(desc("nb_lignes"), "libelle")
    )
    return (
        clean(transactions)
        .groupBy(*CODED_COLUMNS)
        .agg(count("*").alias("rows"), volume().alias("volume"))
        .unpivot(["rows", "volume"], list(CODED_COLUMNS), "colonne", "libelle")
        .where(col("libelle").isNotNull())
        .groupBy("colonne", "libelle")
        .agg(F.sum("rows").alias("nb_lignes"), F.sum("volume").alias("volume_fcfa"))
        .withColumn("libelle_usuel", canonical_label)
        .where(col("libelle") != col("libelle_usuel"))
    )


def label_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spelling variants of operators, statuses and types, with the misattributed volume.

    Labels are variants if they differ only in case, accents or leading and trailing spaces.
    `libelle_usuel` is the most frequent spelling.
    """
    return find_spelling_variants(read_raw(spark, data_dir))


def zone_label_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known zone for each zone label missing from the lookup table.

    Matches must be within an edit distance of two, and ties are broken by zone name. Both
    `nom_zone` and `distance` are null if there is no match.
    """
    regions = read_table(spark, data_dir, REGIONS)
    unmatched_labels = unknown_zone_labels(read_raw(spark, data_dir), regions)
    return nearest_zones(
        Scratch(spark, "label-repair").store(unmatched_labels), regions
    )
