"""Size-bounded sharding by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the documents whose hashes share a prefix. Starting from the empty prefix, buckets
over the byte limit are split on the next bit and all other buckets are unchanged. As a result, when
a corpus grows, only documents in overflowing shards are reassigned.

A bucket's id is a 1 bit followed by its prefix: 1 is the root, and n splits into 2n and 2n+1.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cauriflow.errors import SettingError
from cauriflow.functions.columns import unique_column_name
from cauriflow.llm.rows import attach, text_or_empty
from cauriflow.operators.joins import Measured, lookup_join
from cauriflow.sources.parquet import read_with_schema_of
from cauriflow.sources.scratch import Scratch

CONTENT_BITS = 40
COPY_BITS = 22
HASH_BITS = CONTENT_BITS + COPY_BITS
BITS_PER_PASS = 10


@dataclass(frozen=True)
class ShardAssignment:
    """Documents with their assigned shards, and a directory with one row per non-empty shard.

    Both have `shard_id`, `shard_depth` (the hash prefix length), `shard_bytes` and `shard_rows`.
    """

    documents: DataFrame
    directory: DataFrame

    def write(self, folder: str) -> DataFrame:
        """Write the directory and one Parquet file per shard to a new folder; read shards back."""
        self.directory.write.parquet(f"{folder}/directory")
        sorted_docs = self.documents.repartition("shard_id").sortWithinPartitions(
            "shard_id", _content_hash()
        )
        sorted_docs.write.partitionBy("shard_id").parquet(f"{folder}/shards")
        return read_with_schema_of(self.documents, f"{folder}/shards")


def _content_hash() -> Column:
    """Hash the id and text, with a leading 1 bit and zeroed low bits for salting duplicates."""
    content = shiftrightunsigned(xxhash64("doc_id", "text"), 64 - CONTENT_BITS)
    return shiftleft(content, COPY_BITS) + (1 << HASH_BITS)


def _ancestor(bucket: Column, levels_up: Column | int) -> Column:
    return call_function("shiftright", bucket, lit(levels_up))


def _overflows(n_bytes: Column, n_rows: Column, max_bytes: int) -> Column:
    return (n_bytes > max_bytes) & (n_rows > 1)


def _aggregate_sizes_by_hash(docs: DataFrame, hash_name: str) -> DataFrame:
    return docs.groupBy(col(hash_name).alias("hash")).agg(
        F.sum("n_bytes").alias("shard_bytes"), count("*").alias("shard_rows")
    )


def _hash_documents(
    docs: DataFrame, hash_name: str, max_bytes: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the hashed documents and the byte and row counts per hash.

    Duplicate rows that together overflow a shard are salted in the low bits. Only these rows are
    materialized, so that a task retry cannot assign them different salts.
    """
    hashed = docs.withColumn(hash_name, _content_hash())
    overflows = _overflows(col("shard_bytes"), col("shard_rows"), max_bytes)
    hash_sizes = scratch.keep(
        _aggregate_sizes_by_hash(hashed, hash_name), overflowing=count_if(overflows)
    )
    if not hash_sizes.metrics["overflowing"]:
        return hashed, hash_sizes.rows
    oversized_hashes = scratch.keep(
        hash_sizes.rows.where(overflows).select(col("hash").alias(hash_name))
    )
    salt = pmod(xxhash64(monotonically_increasing_id()), lit(1 << COPY_BITS))
    salted = lookup_join(hashed, oversized_hashes, hash_name, "left_semi")
    salted = scratch.store(salted.withColumn(hash_name, col(hash_name) + salt))
    unsalted = lookup_join(hashed, oversized_hashes, hash_name, "left_anti")
    all_sizes = hash_sizes.rows.where(~overflows).unionByName(
        _aggregate_sizes_by_hash(salted, hash_name)
    )
    return unsalted.unionByName(salted), all_sizes


def _find_child_buckets(
    hash_sizes: DataFrame, depths: range, max_bytes: int
) -> DataFrame:
    """Return the buckets at `depths` whose parent overflows, rolled up from the deepest level."""
    totals = [F.sum(name).alias(name) for name in ("shard_bytes", "shard_rows")]
    finest = hash_sizes.groupBy(
        _ancestor(col("hash"), HASH_BITS - depths[-1]).alias("finest")
    )
    levels = finest.agg(*totals).withColumn("shard_depth", explode(lit(list(depths))))
    bucket = _ancestor(col("finest"), depths[-1] - col("shard_depth"))
    buckets = levels.groupBy(bucket.alias("shard_id"), "shard_depth").agg(*totals)
    siblings = Window.partitionBy(_ancestor(col("shard_id"), 1))
    parent_overflows = _overflows(
        F.sum("shard_bytes").over(siblings),
        F.sum("shard_rows").over(siblings),
        max_bytes,
    )
    flagged = buckets.withColumn(
        "reached", parent_overflows | (col("shard_depth") == 0)
    )
    return flagged.where("reached").drop("reached")


def _split_oversized_buckets(
    hash_sizes: DataFrame, max_bytes: int, scratch: Scratch
) -> DataFrame:
    """Build the directory, splitting oversized buckets by up to `BITS_PER_PASS` levels per pass."""
    overflows = _overflows(col("shard_bytes"), col("shard_rows"), max_bytes)
    should_split = overflows & (col("shard_depth") < HASH_BITS)
    passes: list[Measured] = []
    pending = hash_sizes
    for start_depth in range(0, HASH_BITS + 1, BITS_PER_PASS):
        depths = range(start_depth, min(start_depth + BITS_PER_PASS, HASH_BITS + 1))
        needs_next_pass = should_split & (col("shard_depth") == depths[-1])
        buckets = _find_child_buckets(pending, depths, max_bytes)
        passes.append(scratch.keep(buckets, open=count_if(needs_next_pass)))
        if not passes[-1].metrics["open"]:
            break
        assigned = hash_sizes.withColumn(
            "shard_id", _ancestor(col("hash"), HASH_BITS - depths[-1])
        )
        pending = lookup_join(
            assigned, passes[-1].where(needs_next_pass), "shard_id", "left_semi"
        )
    return scratch.read_together(passes).where(~should_split)


def assign_shards(docs: DataFrame, max_bytes: int) -> ShardAssignment:
    """Assign each row to a shard that holds at most `max_bytes` of UTF-8 text.

    Adds `n_bytes` and the directory columns to the documents, replacing columns of the same name.
    Assignments depend only on the corpus contents, not on row order or partitioning.

    A null text has 0 bytes, and a null id is hashed like any other. A text over the limit gets its
    own shard. Duplicate rows all count toward the size and share a shard unless they overflow it.
    Empty input produces no shards.
    """
    if max_bytes < 1:
        raise SettingError("max_bytes must be positive")
    scratch = Scratch(docs.sparkSession, "sharding")
    hash_name = unique_column_name("hash", docs)
    sized = docs.withColumn("n_bytes", octet_length(text_or_empty()).cast("long"))
    hashed, hash_sizes = _hash_documents(sized, hash_name, max_bytes, scratch)
    directory = _split_oversized_buckets(hash_sizes, max_bytes, scratch)

    # Index slots by the shortest prefix in use, so one deep bucket does not double the slot count.
    slot_depth = directory.agg(F.min("shard_depth")).first()[0] or 0
    slot = _ancestor(col("shard_id"), col("shard_depth") - slot_depth)
    slots = directory.groupBy(slot.alias("key")).agg(
        collect_list(struct(*directory.columns)).alias("shards")
    )

    def bucket_at_depth(depth: Column | int) -> Column:
        return _ancestor(col(hash_name), HASH_BITS - depth)

    def resolve_shard(slot_entry: Column) -> dict[str, Column]:
        matching = F.filter(
            slot_entry["shards"],
            lambda shard: shard["shard_id"] == bucket_at_depth(shard["shard_depth"]),
        )
        return {name: matching[0][name] for name in directory.columns}

    assigned = attach(
        hashed, bucket_at_depth(slot_depth), scratch.keep(slots), resolve_shard
    )
    return ShardAssignment(assigned.drop(hash_name), directory)
