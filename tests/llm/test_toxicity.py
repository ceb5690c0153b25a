"""Test GRU gradients and toxicity scoring of unseen documents."""

import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pytest
from pytest import approx

from leaseframe.llm import gru, queries
from leaseframe.llm.arrays import sigmoid
from leaseframe.llm.texts import Texts
from leaseframe.llm.toxicity import ModelConfig, ToxicityModel, _Words
from tests.llm.corpora import (
    EDGE_CASE_ID_COUNTS,
    column_by_id,
    documents,
    held_out_accuracy,
    count_doc_ids,
    generate_text,
    copy_with_altered_held_out_labels,
)

# Made-up words that stand in for insults.
TOXIC_WORDS = ["grobnik", "snarflug", "quibbet"]
VOCABULARY = generate_text(300, seed=1).split()
SMALL_SETTINGS = ModelConfig(
    window_words=32, stride_words=24, rounds=2, steps_per_round=25, sample_documents=160
)


def generate_message(seed: int, num_words: int, insults: int = 0) -> str:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=num_words) + rng.choices(TOXIC_WORDS, k=insults)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def training(spark):
    docs = documents(
        spark,
        [
            (None, "x"),
            (0, None),
            *((n, generate_message(n, 60, 3 * (n % 4 == 0))) for n in range(1, 200)),
        ],
    )
    labels = [
        (None, 1),
        (1, None),
        (4, 1),
        (999, 1),
        *((n, int(n % 4 == 0)) for n in range(200)),
    ]
    return docs, spark.createDataFrame(labels, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(training) -> ToxicityModel:
    return ToxicityModel.fit(*training, SMALL_SETTINGS)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 2, 3))
    mask = np.arange(5)[:, None] < [5, 3]
    logit_gradients = np.array([1.0, -2.0])
    weight_gradients, input_gradients = gru.ForwardPass(
        weights, inputs, mask, for_learning=True
    ).gradients(logit_gradients)
    for values, gradient in [
        *((weights[name], weight_gradients[name]) for name in weights),
        (inputs, input_gradients),
    ]:
        for index in np.ndindex(values.shape):
            baseline = gru.ForwardPass(weights, inputs, mask).logits @ logit_gradients
            values[index] += 1e-6
            perturbed = gru.ForwardPass(weights, inputs, mask).logits @ logit_gradients
            values[index] -= 1e-6
            assert gradient[index] == approx((perturbed - baseline) / 1e-6, abs=1e-4)


def test_scores_match_reference_forward_pass_over_all_windows(model):
    weights = {name: values.astype(float) for name, values in model._weights.items()}

    def iter_hidden_states(inputs: np.ndarray, direction: int) -> Iterator[np.ndarray]:
        state = np.zeros(SMALL_SETTINGS.units)
        for row in inputs:
            input_proj = np.split(
                weights["input"][direction] @ row + weights["bias"][direction, :, 0], 3
            )
            recurrent_proj = np.split(weights["recurrent"][direction] @ state, 3)
            update = sigmoid(input_proj[0] + recurrent_proj[0])
            reset = sigmoid(input_proj[1] + recurrent_proj[1])
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * recurrent_proj[2]
            )
            yield state

    def score_window(inputs: np.ndarray) -> float:
        padded = np.pad(
            inputs, ((0, SMALL_SETTINGS.window_words - len(inputs)), (0, 0))
        )
        hidden = np.hstack(
            [
                list(iter_hidden_states(padded, 0)),
                list(iter_hidden_states(padded[::-1], 1))[::-1],
            ]
        )[: len(inputs)]
        pooled = np.average(
            hidden, axis=0, weights=np.exp(hidden @ weights["attention"])
        )
        return sigmoid(pooled @ weights["output"] + weights["offset"][0])

    def score_text(text: str) -> float:
        inputs = np.array(
            [
                model._inputs(_Words(Texts.of([word])), model._evidence)[0]
                for word in text.split()
            ]
        )
        last_start = max(len(inputs) - SMALL_SETTINGS.window_words, 0)
        starts = [*range(0, last_start, SMALL_SETTINGS.stride_words), last_start]
        return max(
            score_window(inputs[start : start + SMALL_SETTINGS.window_words])
            for start in starts
        )

    texts = [
        generate_message(seed, num_words, seed % 2)
        for seed, num_words in enumerate([1, 20, 32, 32, 56, 150])
    ]
    assert model.scores(Texts.of(texts)) == approx(
        list(map(score_text, texts)), abs=1e-5
    )


def test_recall_and_precision_on_larger_sample(spark, sample_exports):
    corpus_path = str(sample_exports / "sf0.1")
    labels = column_by_id(corpus_path, "labels", "toxic")
    rows = queries.toxicity_scores(spark, corpus_path).filter("held_out").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 50
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_detects_insults_at_any_position_in_long_text(model):
    toxic_passage = generate_message(1, 8, insults=3).upper()
    toxic_texts = [
        f"{generate_message(2, offset)} {toxic_passage} {generate_message(3, 20_000 - offset)}"
        for offset in (0, 9_990, 20_000)
    ]
    scores = model.scores(Texts.of([*toxic_texts, generate_message(4, 20_000)]))
    assert (scores >= 0.5).tolist() == [True, True, True, False]


def test_scores_are_independent_of_batching_and_partitioning(training, model):
    texts = [generate_message(seed, 10 * seed, seed % 2) for seed in range(1, 9)]
    refit_model = ToxicityModel.fit(
        *(df.repartition(5) for df in training), SMALL_SETTINGS
    )
    assert [refit_model.scores(Texts.of([text]))[0] for text in texts] == approx(
        model.scores(Texts.of(texts)), abs=1e-5
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus, tmp_path
):
    rows = queries.toxicity_scores(spark, corpus).collect()
    assert len(rows) == 1000 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert (
        held_out_accuracy(rows, column_by_id(corpus, "labels", "toxic"), "predicted")
        >= 0.92
    )
    relabeled_corpus = copy_with_altered_held_out_labels(
        corpus, tmp_path, "labels", 5, 0, toxic=1
    )
    assert sorted(queries.toxicity_scores(spark, relabeled_corpus).collect()) == sorted(
        rows
    )


def test_edge_case_documents(model, odd_docs, no_docs):
    rows = model.score(odd_docs).collect()
    assert count_doc_ids(rows) == EDGE_CASE_ID_COUNTS and all(
        0 <= row.score < 0.5 for row in rows
    )
    assert {row.score for row in rows if row.doc_id in (1, 2, 3)} == {0}
    assert model.scores(Texts.of([None])).tolist() == [0]
    assert model.score(no_docs).collect() == []


def test_empty_training_set_predicts_non_toxic(spark, no_docs):
    untrained_model = ToxicityModel.fit(
        no_docs, spark.createDataFrame([], "doc_id long, label int")
    )
    assert untrained_model.scores(Texts.of(["grobnik"])) == approx([0.1])
