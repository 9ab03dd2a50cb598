"""Data quality reports for the providers of CSV files: header drift and malformed lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    col,
    count_if,
    lit,
    sort_array,
)

from cauriflow.schemas import CSV_LINES
from cauriflow.sources.csv_lines import lines_from_archive, get_header_lines
from cauriflow.sources.csv_records import (
    BYTE_ORDER_MARK,
    KNOWN_COLUMNS,
    header_names,
    is_blank,
    parse_lines,
)
from cauriflow.sources.parquet import read_table, write_table
from cauriflow.sources.scratch import Scratch

EXPECTED_HEADER = (
    *KNOWN_COLUMNS,
    "type_transaction",
    "id_expediteur",
    "id_beneficiaire",
    "motif",
)


def detect_header_drift(
    lines_df: DataFrame, expected: Sequence[str] = EXPECTED_HEADER
) -> DataFrame:
    """Report missing, unexpected or reordered columns, BOM and data line count for each file."""
    headers_df = header_names(
        get_header_lines(lines_df, count_if(~is_blank("ligne")).alias("filled"))
    )
    expected_cols = lit(list(expected))
    actual_cols = col("noms")
    is_reordered = array_intersect(actual_cols, expected_cols) != array_intersect(
        expected_cols, actual_cols
    )

    def format_names(names: Column) -> Column:
        return array_join(sort_array(names), ",")

    return headers_df.select(
        "nom_fichier",
        format_names(array_except(expected_cols, actual_cols)).alias(
            "colonnes_absentes"
        ),
        format_names(array_except(actual_cols, expected_cols)).alias(
            "colonnes_inconnues"
        ),
        is_reordered.alias("ordre_change"),
        col("entete").startswith(BYTE_ORDER_MARK).alias("avec_bom"),
        (col("filled") - (~is_blank("entete")).cast("long")).alias("nb_lignes"),
    )


def quarantine_lines(lines_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Overwrite `quarantine_path` with the lines that extraction would reject, and return them."""
    with Scratch(lines_df.sparkSession, "quarantine-lines") as scratch:
        return write_table(
            parse_lines(lines_from_archive(lines_df), scratch).faults, quarantine_path
        ).rows


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source file's header with the expected header.

    Data lines are not parsed, so this can detect schema drift before anything is loaded.
    """
    return detect_header_drift(read_table(spark, data_dir, CSV_LINES))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every malformed CSV line with its location and rejection reason.

    The reasons are extra fields, a non-numeric or non-integer amount, and a non-numeric fee. These
    are the same lines that extraction quarantines.
    """
    quarantine_path = Scratch(spark, "csv-quarantine").path("quarantine")
    return quarantine_lines(read_table(spark, data_dir, CSV_LINES), quarantine_path)
