"""Tests for the factorization machine and the toxicity model. All insults are synthetic."""

import random
import tracemalloc
import zlib
from dataclasses import astuple

import numpy as np
import pytest

from cauriflow.llm.factorization import FactorizationMachine, OptimizerConfig
from cauriflow.llm.queries import toxicity_scores
from cauriflow.llm.ragged import Ragged
from cauriflow.llm.tables import read_corpus_table
from cauriflow.llm.toxicity import ToxicityModel, TrainingConfig, train_toxicity
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    results,
    add_conflicting_columns,
    write_corpus,
)
from tests.rows import table, treat_tables_as_large, collect_tuples


def make_labels_df(spark, rows: list):
    return add_conflicting_columns(
        table(spark, "doc_id bigint, toxic int", rows), "text"
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    machine = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=4), rng.normal(size=(2, 4))
    )
    rows = Ragged.from_rows([[0, 1, 3], [], [2], [1, 2]], np.int32)
    labels = np.array([1, 0, 0, 1])

    def log_loss(parameters: tuple) -> float:
        probabilities = FactorizationMachine(*parameters).predict(rows)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for param_index, gradient in enumerate(machine.gradients(rows, labels)):
        for index in np.ndindex(gradient.shape):
            perturbed = astuple(machine)
            perturbed[param_index][index] += 1e-6
            numerical_gradient = (
                log_loss(perturbed) - log_loss(astuple(machine))
            ) / 1e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_learns_word_interactions_that_are_not_linearly_separable(spark):
    """Each word occurs equally in both classes, so only the word pair predicts the label."""
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(900):
        adjective = rng.randrange(2)
        noun = rng.randrange(2)
        text = f"{('grimy', 'Smashed')[adjective]} {generate_text(doc_id, 10)} {('zorbs', 'dishes')[noun]}"
        rows.append((doc_id, text))
        labels.append((doc_id, int(adjective == noun)))
    docs = documents(spark, rows)
    model = train_toxicity(
        docs, make_labels_df(spark, labels[:700]), TrainingConfig(max_rows=500)
    )
    predicted = dict(results(model.score(docs), "doc_id", "predicted"))
    assert sum(predicted[doc_id] == toxic for doc_id, toxic in labels[700:]) >= 196


def test_learns_interaction_with_rare_group_word_that_is_not_predictive_alone(spark):
    """The toxic rate is 25% with or without the group word, and 200 words are more frequent."""
    rng, rows, labels = random.Random(2), [], []
    for doc_id in range(4_000):
        has_group = doc_id % 25 == 0
        has_adjective = doc_id % 4 == 0
        has_insult = rng.random() < 0.25 and not has_group
        words = [f"w{word_id}" for word_id in rng.sample(range(200), 30)]
        words += (
            ["grimy"] * has_adjective
            + ["zorbs"] * has_group
            + ["blockhead"] * has_insult
        )
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(has_insult or (has_group and has_adjective))))
    docs = documents(spark, rows)
    model = train_toxicity(docs, make_labels_df(spark, labels[:3_000]))
    predicted = dict(results(model.score(docs), "doc_id", "predicted"))
    is_correct = [predicted[doc_id] == toxic for doc_id, toxic in labels[3_000:]]
    assert sum(is_correct[::25]) >= 38
    assert sum(is_correct) >= 990


def test_edge_case_scores_are_valid_and_unchanged_after_reload(
    spark, tmp_path, monkeypatch
):
    treat_tables_as_large(monkeypatch)
    rows = [
        (n, f"{generate_text(n, 15)} {'Blockhead' * (n % 4 == 0)}") for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    labels += [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (777, 1),
        (9001, 0),
        (9007, 0),
        (9007, 0),
    ]
    rows += [rows[1]] * 100 + [
        (500, f"{generate_text(500, 30)} " * 3_000 + "BLOCKHEAD!"),
        *make_edge_case_documents(),
    ]
    docs = documents(spark, rows, "score", "toxic")
    model = train_toxicity(docs, make_labels_df(spark, labels))
    scored = results(model.score(docs), "doc_id", "score", "predicted")
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score, _ in scored)
    assert {doc_id for doc_id, _, toxic in scored if toxic} == {*range(0, 200, 4), 500}
    model.save(spark, f"{tmp_path}/model.json")
    loaded = ToxicityModel.load(spark, f"{tmp_path}/model.json")
    assert results(loaded.score(docs), "doc_id", "score", "predicted") == scored


def test_batched_sample_fetch_bounds_memory_without_changing_model(spark, monkeypatch):
    """The texts have 3 million features in total, or 6 MB even at two bytes per feature."""
    rng = random.Random(3)
    words = [f"{word_id:04d}words" for word_id in range(3_000)]
    docs = documents(
        spark, [(n, " ".join(rng.sample(words, 1_500))) for n in range(1_000)]
    )
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(1_000)])
    config = TrainingConfig(fitting=OptimizerConfig(steps=5, batch_rows=4), slots=4_096)
    expected = train_toxicity(docs, labels_df, config).machine

    monkeypatch.setattr("cauriflow.llm.toxicity.FETCH_BYTES", 256 * 1024, raising=False)
    tracemalloc.start()
    try:
        actual = train_toxicity(docs, labels_df, config).machine
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4_000_000
    assert all(map(np.array_equal, astuple(actual), astuple(expected)))


def test_predicts_non_toxic_when_trained_without_labels(spark):
    docs = documents(spark, [(1, "some words")])
    model = train_toxicity(docs, make_labels_df(spark, []))
    assert results(model.score(docs), "score", "predicted") == [
        (pytest.approx(1 / 3), 0)
    ]
    assert model.score(documents(spark, [])).collect() == []


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = {n for n in range(200) if zlib.crc32(str(n).encode()) % 5 == 0}
    data_dir = write_corpus(
        tmp_path,
        documents=[(n, "blockhead" if n in held_out else "friend") for n in range(200)],
        labels=[(n, 1, int(n in held_out)) for n in range(200)],
    )
    scored = collect_tuples(
        toxicity_scores(spark, data_dir), "doc_id", "held_out", "predicted"
    )
    assert sorted(scored) == [(n, n in held_out, 0) for n in range(200)]


def test_held_out_recall_and_precision_meet_thresholds(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored_df = toxicity_scores(spark, data_dir).where("held_out")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    outcomes = collect_tuples(scored_df.join(labels_df, "doc_id"), "toxic", "predicted")
    tp, fn, fp = (outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) >= 0.8 and tp / (tp + fp) >= 0.95
