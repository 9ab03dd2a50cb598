"""Parse numbered CSV lines into typed transactions, using each file's own header."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_csv,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    to_csv,
    transform,
    trim,
    when,
    xxhash64,
)

from cauriflow.functions.columns import alias_columns, quoted
from cauriflow.operators.joins import lookup_join
from cauriflow.sources.csv_lines import Lines
from cauriflow.sources.scratch import Scratch

# Columns present in every raw stage. Extra columns pass through as strings.
KNOWN_COLUMNS = (
    "id_transaction",
    "date_heure",
    "operateur",
    "montant_fcfa",
    "frais_fcfa",
    "zone_expediteur",
    "zone_beneficiaire",
    "id_agent",
    "statut",
)

# Placeholders that export tools write for a missing value.
MISSING_VALUE_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

BYTE_ORDER_MARK = "\ufeff"
MAX_COLUMNS = 500
UNUSABLE_HEADER = "entete_inutilisable"
HIDDEN_NAME = "nom_masque"

_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
_NONZERO_FRACTION = r"\.0*[1-9]"
_HEADER_NAME = r',("[^"]*"(?=,|\z)|[^,]*)'
_END_OF_LINE = "\ufdd0"
_DIALECT = {"quote": '"', "escape": '"'}


def is_blank(line_col: str) -> Column:
    return trim(line_col) == ""


def split_fields(lines_df: DataFrame, text: Column, max_fields: int) -> DataFrame:
    """Split each CSV line into the array `champs`, which may be null beyond `max_fields` fields.

    Lines without quotes are split on commas, which is several times faster than the CSV parser.
    The parser cannot distinguish an empty last field from a missing one, so an end-of-line sentinel
    is appended. An unclosed quote consumes the sentinel, which also yields null.
    """
    has_quotes = text.contains(_DIALECT["quote"])
    field_names = [f"c{position}" for position in range(max_fields + 1)]
    terminated = when(has_quotes, concat(text, lit(f",{_END_OF_LINE}")))
    parsed = from_csv(
        terminated, ", ".join(f"{name} string" for name in field_names), _DIALECT
    )
    parsed_array = expr(f"array({', '.join(f'champs.{name}' for name in field_names)})")
    end = array_position("champs", _END_OF_LINE).cast("int")
    fields = when(~has_quotes, split(text, ",")).when(
        end > 0, F.slice("champs", 1, end - 1)
    )
    return (
        lines_df.withColumn("champs", parsed)
        .withColumn("champs", when(has_quotes, parsed_array))
        .withColumn("champs", fields)
    )


def header_names(files_df: DataFrame) -> DataFrame:
    """Parse each file's `entete` into the column name array `noms`, without a byte-order mark."""
    header = regexp_replace("entete", rf"\A{BYTE_ORDER_MARK}", "")
    names = regexp_extract_all(concat(lit(","), header), lit(_HEADER_NAME))
    unquoted = transform(names, lambda name: regexp_replace(name, r'\A"(.*)"\z', "$1"))
    return files_df.withColumn("noms", unquoted)


def _stage_columns(df: DataFrame) -> dict[str, str]:
    """Map header names to stage column names: known columns first, then extra columns sorted.

    At most `MAX_COLUMNS` extra columns are accepted. Headers containing a known column take
    priority, then those with fewer columns, so a headerless file cannot displace a valid one.
    Spark column names are case-insensitive, so underscores are appended to a name that is empty or
    differs from another only by case.
    """
    known = lit(list(KNOWN_COLUMNS))
    priority = struct(~arrays_overlap("noms", known), size("noms"), xxhash64("noms"))
    candidates = (
        df.select(
            explode(array_except("noms", known)).alias("name"), priority.alias("claim")
        )
        .groupBy("name")
        .agg(F.min("claim").alias("claim"))
        .orderBy("claim", "name")
        .take(MAX_COLUMNS + 1)
    )
    rejected_priorities = [row.claim for row in candidates[MAX_COLUMNS:]]
    columns = {name: name for name in KNOWN_COLUMNS}
    for name in sorted(
        row.name for row in candidates if row.claim not in rejected_priorities
    ):
        used_names = {"", *(column.lower() for column in columns.values())}
        columns[name] = name
        while columns[name].lower() in used_names:
            columns[name] += "_"
    return columns


def _parse_long(text: Column) -> Column:
    return substring_index(text, ".", 1).try_cast("long")


def _reject_reason(amount: Column, fee: Column) -> Column:
    """Return the reject reason for the first check that a line fails, or null if it is valid."""
    return (
        when(col("misfit").isNotNull(), col("misfit"))
        .when(~amount.rlike(_NUMBER), "montant_illisible")
        .when(amount.rlike(_NONZERO_FRACTION), "montant_fractionnaire")
        .when(amount.isNotNull() & _parse_long(amount).isNull(), "montant_illisible")
        .when(~fee.rlike(_NUMBER), "frais_illisible")
    )


def _null_if_missing(text: Column) -> Column:
    return when(~text.isin(*MISSING_VALUE_TOKENS), text)


@dataclass(frozen=True)
class ParsedLines:
    """Parse result: each non-blank data line is in `records`, or in `faults` with its reason."""

    records: DataFrame
    faults: DataFrame


def _validate_and_cast(fields_df: DataFrame, columns: Iterable[str]) -> ParsedLines:
    """Expand the `values` array into typed `columns`, separating valid records from rejects.

    A rejected row keeps its original `line`. Validation uses only the structural error in `misfit`
    and the `amount` and `fee` strings, so computing rejects needs no other field.
    Fields are passed as one array because an expression per column makes Spark generate a method
    too long for the JVM to compile.
    """
    fields = {column: col("values")[index] for index, column in enumerate(columns)}
    amount, fee = col("amount"), col("fee")
    numeric_fields = {
        "montant_fcfa": _parse_long(amount),
        "frais_fcfa": fee.try_cast("double"),
    }
    # A one-row explode stops predicate pushdown from copying the parser into the filters below.
    validated_df = fields_df.withColumn(
        "raison", explode(array(_reject_reason(amount, fee)))
    )
    is_valid = col("raison").isNull()
    return ParsedLines(
        records=validated_df.where(is_valid).select(
            *alias_columns(fields | numeric_fields)
        ),
        faults=validated_df.where(~is_valid).select("line.*", "raison"),
    )


def parse_lines(lines: Lines, scratch: Scratch) -> ParsedLines:
    """Map fields by header name, replace missing-value tokens with null and cast amounts and fees.

    Missing columns and missing trailing fields are null. Values are not trimmed. If a file's
    columns do not fit within the stage's column limit, all its lines are rejected. Only headers are
    materialized.
    """
    width = size("noms")
    max_width = F.max(when(width <= MAX_COLUMNS + len(KNOWN_COLUMNS), width))
    headers = scratch.keep(
        header_names(lines.stretches), widest=coalesce(max_width, lit(0))
    )
    columns = _stage_columns(headers.rows)
    names = lit(list(columns))
    all_columns_mapped = size(array_except("noms", names)) == 0
    layout_cols = {
        "width": width,
        "usable": all_columns_mapped & (width <= headers.metrics["widest"]),
        "places": transform(
            names, lambda name: array_position("noms", name).cast("int") - 1
        ),
    }
    layouts = headers.bounding(
        headers.rows.withColumns(layout_cols).drop("entete", "noms")
    )
    non_blank_df = lookup_join(
        lines.rows.where(~is_blank("ligne")), layouts, lines.keys, "inner"
    )
    data_lines_df = non_blank_df.where(col("serial") >= col("first_data"))
    malformed = col("champs").isNull() | (size("champs") > col("width"))

    def get_field(index: Column) -> Column:
        return _null_if_missing(get("champs", index))

    fields_df = split_fields(
        data_lines_df, col("ligne"), headers.metrics["widest"]
    ).select(
        transform("places", get_field).alias("values"),
        get_field(col("places")[KNOWN_COLUMNS.index("montant_fcfa")]).alias("amount"),
        get_field(col("places")[KNOWN_COLUMNS.index("frais_fcfa")]).alias("fee"),
        struct("nom_fichier", expr("serial + offset AS num_ligne"), "ligne").alias(
            "line"
        ),
        when(~col("usable"), UNUSABLE_HEADER)
        .when(malformed, "champs_en_trop")
        .alias("misfit"),
    )
    return _validate_and_cast(fields_df, columns.values())


def hidden_file_faults(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one reject per path from `list_hidden_deliveries`, with null line number and text."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(paths))).alias("nom_fichier"),
        lit(None).cast("long").alias("num_ligne"),
        lit(None).cast("string").alias("ligne"),
        lit(HIDDEN_NAME).alias("raison"),
    )


def parse_multiline_files(spark: SparkSession, folder: str) -> ParsedLines:
    """Parse CSV files whose quoted fields contain line breaks into records and rejects.

    These files are not splittable and have no line numbers: each is read by one task, all must
    share the same header, and a record with the wrong number of fields fails the job.
    """
    raw_df = spark.read.csv(
        folder,
        header=True,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        recursiveFileLookup=True,
        **_DIALECT,
    )
    null_defaults = dict.fromkeys(KNOWN_COLUMNS, lit(None).cast("string"))
    source_cols = {name: col(quoted(name)) for name in raw_df.columns}
    line = struct(
        col("_metadata.file_path").alias("nom_fichier"),
        lit(None).cast("long").alias("num_ligne"),
        to_csv(struct(*source_cols.values()), _DIALECT).alias("ligne"),
    )
    fields = null_defaults | source_cols
    values = transform(array(*fields.values()), _null_if_missing)
    fields_df = raw_df.select(
        values.alias("values"),
        _null_if_missing(fields["montant_fcfa"]).alias("amount"),
        _null_if_missing(fields["frais_fcfa"]).alias("fee"),
        line.alias("line"),
        lit(None).cast("string").alias("misfit"),
    )
    return _validate_and_cast(fields_df, fields)
