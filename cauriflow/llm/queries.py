"""Jobs that run each corpus operator on a folder of tables and return metrics per input row.

Texts and token ids are reported as SHA-256 hashes so that results are easy to compare across runs.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size, sort_array, to_json

from cauriflow.llm.decontamination import find_contamination
from cauriflow.llm.embedding_dedup import embedding_classes
from cauriflow.llm.encoding import Codec
from cauriflow.llm.jaccard_join import assign_jaccard_classes
from cauriflow.llm.licenses import scan_licenses
from cauriflow.llm.line_dedup import deduplicate_lines
from cauriflow.llm.rows import text_or_empty
from cauriflow.llm.sharding import assign_shards
from cauriflow.llm.substring_dedup import remove_repeated_substrings
from cauriflow.llm.tables import read_corpus_table, read_documents
from cauriflow.llm.token_counts import count_tokens
from cauriflow.llm.toxicity import ToxicityModel, is_held_out, train_toxicity
from cauriflow.sources.scratch import Scratch

SHARD_BYTES = 32 * 1024**2


def _read_sql(job_name: str) -> str:
    return files(__package__).joinpath(f"{job_name}.sql").read_text(encoding="utf-8")


# Reference implementations of three jobs in DuckDB SQL. They are not designed to scale.
BENCHMARK_CONTAMINATION_SQL = _read_sql("benchmark_contamination")
EMBEDDING_DUPLICATES_SQL = _read_sql("embedding_duplicates")
SHARED_LINE_REMOVAL_SQL = _read_sql("shared_line_removal")


def _sha256_of_list(items: Column) -> Column:
    return sha2(array_join(items, ","), 256)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count at a Jaccard threshold of 0.8 on word 5-grams."""
    classes = assign_jaccard_classes(read_documents(spark, data_dir))
    return classes.select("doc_id", "class_id", "n_links", "kept")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    codec = Codec.for_corpus(docs)
    return docs.select("doc_id", codec.encode("text").alias("ids")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256_of_list(col("ids").cast("array<string>")).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus in shards of at most `SHARD_BYTES` and return each document's shard."""
    assignment = assign_shards(read_documents(spark, data_dir), SHARD_BYTES)
    written = assignment.write(Scratch(spark, "shards").path("corpus"))
    return written.select("doc_id", "n_bytes", *assignment.directory.columns)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, excluding the test fold."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return train_toxicity(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    scored = toxicity_model(spark, data_dir).score(read_documents(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_id_strings = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256_of_list(item_id_strings).alias("items_sha256"),
        "contaminated",
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents and summarize the remaining text."""
    deduplicated = deduplicate_lines(read_documents(spark, data_dir))
    text_hash = sha2(text_or_empty(), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", text_hash.alias("kept_sha256")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, with the notices and their template differences as JSON."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        size("notices").cast("long").alias("n_notices"),
        to_json("notices").alias("notices"),
    )


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur at least twice and summarize the remaining text."""
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component within its label (cosine threshold 0.93)."""
    classes = embedding_classes(read_corpus_table(spark, data_dir, "embeddings"))
    return classes.select("vec_id", "n_links", "component_id", "kept")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds a 1,024-token context."""
    counts = count_tokens(read_documents(spark, data_dir))
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")
