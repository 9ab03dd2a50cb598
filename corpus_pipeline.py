"""From raw documents to token ids for training, in five stages.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves its input columns.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from cauriflow.llm.decontamination import find_contamination
from cauriflow.llm.encoding import Codec
from cauriflow.llm.jaccard_join import drop_near_duplicates
from cauriflow.llm.line_dedup import deduplicate_lines
from cauriflow.llm.queries import toxicity_model
from cauriflow.llm.rows import apply_preserving_columns
from cauriflow.llm.tables import read_corpus_table, read_documents
from cauriflow.session import get_session
from cauriflow.sources.scratch import Scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`.

    Null and empty texts are scored as having no words. Duplicate rows are all kept or all dropped.
    """
    model = toxicity_model(spark, sf_dir)
    return apply_preserving_columns(
        docs, lambda df: model.score(df).where(col("predicted") == 0)
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines shared by at least five documents, except in the one with the largest id.

    All rows are kept, even if their text becomes empty. `n_chars` is recomputed where lines were
    dropped, null texts stay null, and duplicate rows count as one document.
    """

    def deduplicate_and_update_length(df: DataFrame) -> DataFrame:
        n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("n_chars"))
        return deduplicate_lines(df).withColumn("n_chars", n_chars)

    return apply_preserving_columns(
        docs, deduplicate_and_update_length, visible=("doc_id", "text", "n_chars")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id from each cluster of exact and near duplicates.

    Null and empty texts form one cluster, and repeated rows count as exact duplicates.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are never contaminated. Duplicate rows are all kept or all dropped.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark).where(~col("contaminated"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids` and `n_tokens` per row. Null and empty texts have no tokens."""
    encoded = docs.select(
        "doc_id", Codec.for_corpus(docs).encode("text").alias("token_ids")
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. An empty corpus gives an empty result.

    Each stage's output is written as Parquet to the cluster's checkpoint directory and read back.
    It is deleted once the next stage's output has been written.
    """
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_documents(spark, sf_dir)
    previous_checkpoint = None
    *filter_stages, encode_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        checkpoint = scratch.keep(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            scratch.release(previous_checkpoint)
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    encoded = scratch.store(encode_stage(spark, docs, sf_dir))
    scratch.release(previous_checkpoint)
    return encoded


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the token ids")
    options = parser.parse_args()
    run(get_session("corpus-pipeline"), options.data).write.parquet(options.output)
