"""Pseudonymised export for external analysts: tokenised wallet and agent ids, no free text."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    nullif,
    sha2,
    translate,
    unhex,
    upper,
    when,
)

from cauriflow.errors import SettingError
from cauriflow.plans.cleaning import clean
from cauriflow.schemas import NO_AGENT, RAW
from cauriflow.sources.parquet import table_path, write_table
from cauriflow.sources.scratch import Scratch

SECRET_ENV_VAR = "CAURIFLOW_EXPORT_SECRET"
SHARED_COLUMNS = (
    "id_transaction",
    "date_heure",
    "operateur",
    "montant_fcfa",
    "frais_fcfa",
    "zone_expediteur",
    "zone_beneficiaire",
    "statut",
    "type_transaction",
)

# HMAC's block size for SHA-256, and its inner and outer padding bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def hmac_token(identifier: Column, kind: str, secret: str) -> Column:
    """Return an id's HMAC-SHA-256, keyed by `kind` and `secret` and encoded as letters.

    A null id returns null. A token that happens to contain the original id is uppercased.
    """
    key = (
        hashlib.sha256(f"{kind}:{secret}".encode()).digest().ljust(_BLOCK_BYTES, b"\0")
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (_INNER_PAD, _OUTER_PAD)
    )
    id_string = identifier.cast("string")
    inner_hash = unhex(sha2(concat(inner_key, id_string.cast("binary")), 256))
    token = translate(
        sha2(concat(outer_key, inner_hash), 256), "0123456789", "ghijklmnop"
    )
    return when(token.contains(id_string), upper(token)).otherwise(token)


def export_pseudonymised(
    spark: SparkSession, stage_path: str, output_path: str, secret: str
) -> DataFrame:
    """Overwrite `output_path` with a pseudonymised export of a raw or clean stage and return it.

    Exports that use the same secret can be joined. The export does not contain the secret, but
    Spark's query plans expose keys derived from it, so protect Spark's logs like the secret itself.
    """
    if not secret.strip():
        raise SettingError(f"the export needs a secret, such as in {SECRET_ENV_VAR}")
    export_df = clean(spark.read.parquet(stage_path)).select(
        *SHARED_COLUMNS,
        hmac_token(col("id_expediteur"), "wallet", secret).alias("jeton_expediteur"),
        hmac_token(col("id_beneficiaire"), "wallet", secret).alias(
            "jeton_beneficiaire"
        ),
        hmac_token(nullif("id_agent", lit(NO_AGENT)), "agent", secret).alias(
            "jeton_agent"
        ),
    )
    return write_table(export_df, output_path).rows


def pseudonymised_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean transactions with tokenised wallet and agent ids, and return the export.

    This demonstrates the schema with a public secret. Use the `pseudonymise` command for real data.
    """
    output_path = Scratch(spark, "pseudonymised").path("export")
    return export_pseudonymised(
        spark, table_path(data_dir, RAW), output_path, "demonstration only"
    )
