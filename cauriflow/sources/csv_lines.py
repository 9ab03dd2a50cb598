"""Read delivered CSV files as text lines, tracking each line's source file and line number.

Headers vary between deliveries, and a malformed line must be reported with its line number and
original text. Spark's CSV source supports neither, so files are first read as plain text.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    sequence,
    try_url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from cauriflow.functions.columns import null_if_empty
from cauriflow.functions.numeric import truncated_quotient
from cauriflow.operators.joins import lookup_join, measure
from cauriflow.sources.files import resolve_hadoop_path

LINES_PER_RESTORED_FILE = 250_000

_RESTORED_PATH = r"/nom_fichier=([^/]+)/apres_ligne=(\d+)/[^/]+\z"
# Marker files and directories that Spark's writers create next to their output.
_MARKERS = ("_SUCCESS", "_temporary", "_spark_metadata")


@dataclass(frozen=True)
class Lines:
    """Text lines and the metadata of their file segments, joinable on the `keys` columns.

    `rows` holds each line's text (`ligne`) and sequence ID (`serial`). `stretches` has one row per
    contiguous file segment, with the file name (`nom_fichier`), the file's header (`entete`), the
    serial of the first data line (`first_data`) and the `offset` from serial to line number.
    """

    rows: DataFrame
    stretches: DataFrame
    keys: tuple[str, ...]


def scan_text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read all files under a folder as lines, each with its file path and split start offset."""
    text_df = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    value = col("value")
    without_cr = when(value.endswith("\r"), left(value, length(value) - 1))
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        without_cr.otherwise(value).alias("ligne"),
    )


def list_hidden_deliveries(spark: SparkSession, folder: str) -> list[str]:
    """List the paths under a folder that Spark skips because their name starts with `_`.

    Dotfiles are not listed: by convention they are incomplete uploads or checksums.
    """
    hidden = []
    for depth in count():
        fs, glob_path = resolve_hadoop_path(spark, folder + "/*" * depth)
        if not fs.globStatus(glob_path):
            return sorted(
                path for path in hidden if set(_MARKERS).isdisjoint(path.split("/"))
            )
        matches = fs.globStatus(
            glob_path, spark._jvm.org.apache.hadoop.fs.GlobFilter("_*")
        )
        paths = [
            status.getPath() for status in matches or () if depth or status.isFile()
        ]
        hidden += [path.toString() for path in paths if "=" not in path.getName()]


def number_scanned_lines(text_df: DataFrame) -> Lines:
    """Assign line numbers to `scan_text` output without persisting, sorting or shuffling it.

    A large file is read by many tasks. Each split is aggregated to its first line and line count,
    which determine its header and starting line number. Every scan of `text_df` must produce the
    same splits, as is the case in a micro-batch or within `steady_splits`.
    """
    lines_df = text_df.withColumn("serial", monotonically_increasing_id())
    splits_df = lines_df.groupBy("path", "split").agg(
        F.count("*").alias("lines"),
        F.min("serial").alias("first"),
        min_by("ligne", "serial").alias("first_line"),
        # collect_set forces hash aggregation; the string aggregate alone would sort every line.
        collect_set("split")[0].alias("start"),
    )
    file_window = Window.partitionBy("path").orderBy("start")
    lines_before = F.sum("lines").over(file_window) - col("lines")
    name, skipped = (
        null_if_empty(regexp_extract("path", _RESTORED_PATH, idx)) for idx in (1, 2)
    )
    segments_df = splits_df.select(
        "path",
        "split",
        coalesce(_percent_decode(_percent_decode(name)), "path").alias("nom_fichier"),
        F.first("first_line").over(file_window).alias("entete"),
        (col("first") + (lines_before == 0).cast("long")).alias("first_data"),
        (zeroifnull(skipped.cast("long")) + lines_before + 1 - col("first")).alias(
            "offset"
        ),
    )
    return Lines(lines_df, segments_df, ("path", "split"))


def _percent_decode(name: Column) -> Column:
    """Decode one layer of percent-encoding. A partition folder name has one; its URL adds one."""
    return try_url_decode(replace(name, lit("+"), lit("%2B")))


def get_header_lines(lines_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each archived file's first line (`num_entete`, `entete`) and any extra aggregates."""
    return lines_df.groupBy("nom_fichier").agg(
        F.min("num_ligne").alias("num_entete"),
        min_by("ligne", "num_ligne").alias("entete"),
        *extra_aggs,
    )


def lines_from_archive(lines_df: DataFrame) -> Lines:
    """Build `Lines` from an archive table with `nom_fichier`, `num_ligne` and `ligne` columns."""
    position_cols = {"first_data": col("num_entete") + 1, "offset": lit(0)}
    segments_df = get_header_lines(lines_df).withColumns(position_cols)
    return Lines(
        lines_df.withColumnRenamed("num_ligne", "serial"), segments_df, ("nom_fichier",)
    )


def restore_files(lines_df: DataFrame, folder: str) -> None:
    """Write archived lines back as CSV files, keeping any files already in the folder.

    A very long file is split into parts, each with a copy of the header, so that no single task
    has to write it. A part's partition path encodes the source file and the number of preceding
    data lines, so its lines are still reported with their original file name and line number.
    """

    def get_part_offset(line_col: str) -> Column:
        part = truncated_quotient(
            greatest(col(line_col) - 2, lit(0)), LINES_PER_RESTORED_FILE
        )
        return part * LINES_PER_RESTORED_FILE

    parts_df = lines_df.withColumn("apres_ligne", get_part_offset("num_ligne"))
    first = get_part_offset("num_ligne")
    last = get_part_offset("last")
    line_ranges_df = lines_df.groupBy("nom_fichier").agg(
        F.min("num_ligne").alias("num_ligne"), F.max("num_ligne").alias("last")
    )
    if not lines_df.where(col("num_ligne") > LINES_PER_RESTORED_FILE + 1).isEmpty():
        multipart_files = measure(line_ranges_df.where(last > first))
        headers_df = lookup_join(
            lines_df, multipart_files, ["nom_fichier", "num_ligne"], "inner"
        )
        offsets = sequence(
            first + LINES_PER_RESTORED_FILE, last, lit(LINES_PER_RESTORED_FILE)
        )
        part_headers_df = headers_df.withColumn("apres_ligne", explode(offsets)).drop(
            "last"
        )
        parts_df = parts_df.unionByName(part_headers_df)
    (
        parts_df.repartition("nom_fichier", "apres_ligne")
        .sortWithinPartitions("nom_fichier", "apres_ligne", "num_ligne")
        .drop("num_ligne")
        .write.partitionBy("nom_fichier", "apres_ligne")
        .mode("append")
        .text(folder)
    )
