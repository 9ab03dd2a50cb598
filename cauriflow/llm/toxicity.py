"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are the hashes of its words and their stems. Spark counts terms in the labelled
documents and selects the most discriminative and the most frequent as dedicated features. All
other terms are hashed into slots with shared latent factors, since they may still matter in
feature interactions, such as a group name co-occurring with an insult. The model is trained on a
bounded sample and then scores the corpus in one scan without a shuffle.
"""

import json
import tempfile
from dataclasses import asdict, dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    crc32,
    desc,
    explode,
    expr,
    lit,
    log,
    xxhash64,
)

from cauriflow.llm.factorization import FactorizationMachine, OptimizerConfig
from cauriflow.llm.hashing import Words, mix64
from cauriflow.llm.ragged import Ragged, lengths_to_offsets
from cauriflow.llm.rows import top_n_rows, valid_text
from cauriflow.llm.workers import map_rows
from cauriflow.operators.joins import Measured, lookup_join
from cauriflow.sources.files import read_text, write_text
from cauriflow.sources.scratch import Scratch

FOLDS = 5
STEM_BYTES = (5, 6, 7)
FETCH_BYTES = 2 * 1024**2


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, feature selection and optimizer settings.

    Training uses at most `max_rows` labelled documents, sampled by a hash of the ID. The features
    are up to `telling_terms` terms whose G statistic against the label is at least `min_evidence`
    (by default p < 0.001), plus the top `common_terms` terms by document frequency. All other
    terms are hashed into `slots` extra features, which have latent factors but no linear weight.
    """

    max_rows: int = 30_000
    telling_terms: int = 4_096
    min_evidence: float = 10.83
    common_terms: int = 128
    fitting: OptimizerConfig = OptimizerConfig()
    slots: int = 16_384


def is_held_out() -> Column:
    """Return whether a row is in the test fold: the CRC-32 of its ID is divisible by `FOLDS`."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))


def _extract_terms(texts: Ragged) -> tuple[np.ndarray, pa.Array]:
    """Return the row index and hash of every term occurrence."""
    words = Words.of(
        Ragged.from_arrow(pc.utf8_lower(texts.as_binary().view(pa.large_string())))
    )
    word_rows = np.repeat(np.arange(len(texts)), np.diff(words.boundaries))
    row_ids, hashes = [word_rows], [words.hashes()]
    for length in STEM_BYTES:
        eligible_words = np.flatnonzero(words.lengths >= length)
        row_ids.append(word_rows[eligible_words])
        hashes.append(mix64(words.prefixes(length)[eligible_words]))
    return np.concatenate(row_ids), pa.array(np.concatenate(hashes).view(np.int64))


def _deduplicate_per_row(
    row_ids: np.ndarray, values: np.ndarray, num_rows: int
) -> Ragged:
    pairs = np.sort(row_ids << 32 | values)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return Ragged(
        pairs.astype(np.int32), np.searchsorted(pairs >> 32, np.arange(num_rows + 1))
    )


def _distinct_terms(texts: Ragged) -> pa.Array:
    row_ids, hashes = _extract_terms(texts)
    encoded = hashes.dictionary_encode()
    term_ids = _deduplicate_per_row(row_ids, encoded.indices.to_numpy(), len(texts))
    return Ragged(
        encoded.dictionary.to_numpy()[term_ids.values], term_ids.offsets
    ).as_lists()


def _extract_features(texts: Ragged, terms: np.ndarray, slots: int) -> Ragged:
    """Return each text's feature IDs: indices into `terms`, then hash slots for other terms."""
    row_ids, hashes = _extract_terms(texts)
    feature_ids = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    if slots:
        feature_ids = np.where(
            feature_ids >= 0, feature_ids, len(terms) + hashes.to_numpy() % slots
        )
    valid_indices = np.flatnonzero(feature_ids >= 0)
    return _deduplicate_per_row(
        row_ids[valid_indices], feature_ids[valid_indices], len(texts)
    )


def _pack_features(
    texts: Ragged, terms: np.ndarray, slots: int, kind: np.dtype
) -> pa.Array:
    features = _extract_features(texts, terms, slots)
    return (
        Ragged(features.values.astype(kind), features.offsets)
        .as_binary()
        .cast(pa.binary())
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Selected term hashes and a factorization machine over those terms and the hash slots."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace `score` (toxicity probability) and `predicted` (1 if `score` >= 0.5).

        The score depends only on the full text, so duplicate rows get the same score. Null or empty
        text has no terms and is scored on the bias alone. Empty input returns an empty DataFrame.
        """
        slots = len(self.machine.weights) - len(self.terms)

        def predict(texts: Ragged) -> pa.Array:
            return pa.array(
                self.machine.predict(_extract_features(texts, self.terms, slots))
            )

        score = map_rows(docs.sparkSession, predict, valid_text(), "double")
        scored = docs.withColumn("score", score)
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        arrays = asdict(self.machine) | {"terms": self.terms}
        write_text(
            spark,
            path,
            json.dumps({name: array.tolist() for name, array in arrays.items()}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        params = json.loads(read_text(spark, path))
        terms = np.array(params.pop("terms"), np.int64)
        return cls(
            terms,
            FactorizationMachine(**{name: np.array(params[name]) for name in params}),
        )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, scratch: Scratch
) -> Measured:
    """Sample labelled document IDs and return their texts with a 0/1 `toxic` label."""
    valid_labels = labels.where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = scratch.keep(top_n_rows(matched_labels, max_rows, xxhash64("doc_id")))
    examples = lookup_join(docs.select("doc_id", "text"), sample, "doc_id", "inner")
    return scratch.keep(examples, toxic=count_if(col("toxic") == 1))


def _select_terms(
    examples: Measured, config: TrainingConfig, scratch: Scratch
) -> np.ndarray:
    terms = map_rows(
        examples.rows.sparkSession, _distinct_terms, valid_text(), "array<long>"
    )
    occurrences = examples.rows.select("toxic", terms.alias("terms")).select(
        "toxic", explode("terms").alias("term")
    )
    all_counts = occurrences.groupBy("term").agg(
        count("*").alias("texts"), F.sum("toxic").alias("toxic")
    )
    counts = scratch.store(all_counts.where(col("texts") > 1))

    def g_component(observed: Column, prior: float) -> Column:
        return coalesce(observed * log(observed / (col("texts") * prior)), lit(0))

    prior = (examples.metrics["toxic"] + 1) / (examples.count + 2)
    g_statistic = 2 * (
        g_component(col("toxic"), prior) + g_component(expr("texts - toxic"), 1 - prior)
    )
    significant = counts.where(g_statistic >= config.min_evidence)
    discriminative = top_n_rows(
        significant, config.telling_terms, g_statistic.desc(), "term"
    )
    frequent = top_n_rows(counts, config.common_terms, desc("texts"), "term")
    return np.unique(discriminative.union(frequent).toArrow()["term"].to_numpy())


def _spool_features(
    featurized: Measured, max_rows: int, kind: np.dtype
) -> tuple[Ragged, np.ndarray]:
    """Return the features and labels of the first `max_rows` rows by sampling hash (`lot`).

    Rows are fetched about `FETCH_BYTES` at a time into a temporary file, which is memory-mapped.
    Training therefore needs memory for one batch of texts rather than the whole sample.
    """
    num_partitions = featurized.size_bytes // FETCH_BYTES + 1
    sorted_rows = featurized.rows.repartitionByRange(
        num_partitions, "lot"
    ).sortWithinPartitions("lot")
    lengths, labels = [], []
    with tempfile.TemporaryFile() as spool:
        for row in islice(sorted_rows.toLocalIterator(), max_rows):
            lengths.append(spool.write(row.features) // kind.itemsize)
            labels.append(row.toxic)
        spool.flush()
        values = np.asarray(np.memmap(spool, kind, "r") if any(lengths) else [], kind)
    return Ragged(values, lengths_to_offsets(lengths)), np.array(labels, np.int32)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` label of 0 or 1.

    Labels with a null ID, a null value or no matching document are ignored. Conflicting labels
    resolve to toxic, and documents are deduplicated. With no valid labels, every score is 1/3.
    """
    spark = docs.sparkSession
    with Scratch(spark, "toxicity") as scratch:
        examples = _sample_training_examples(docs, labels, config.max_rows, scratch)
        terms = _select_terms(examples, config, scratch)
        dtype = np.min_scalar_type(len(terms) + config.slots)
        featurize = partial(_pack_features, terms=terms, slots=config.slots, kind=dtype)
        features = map_rows(spark, featurize, valid_text(), "binary")
        sample_hash = xxhash64("doc_id", "text")
        featurized = examples.rows.select(
            sample_hash.alias("lot"), "toxic", features.alias("features")
        )
        feature_rows, targets = _spool_features(
            scratch.keep(featurized.distinct()), config.max_rows, dtype
        )
    model = FactorizationMachine.fit(
        feature_rows, targets, len(terms), config.fitting, config.slots
    )
    return ToxicityModel(terms, model)
