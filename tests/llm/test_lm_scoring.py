"""Test the context-mixing model's probabilities, and the unigram baseline against pure-Python counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from leaseframe.llm import context_mixing, queries
from leaseframe.llm.context_mixing import END, ContextMixer
from leaseframe.llm.lm_scoring import LanguageModel
from leaseframe.llm.texts import Texts
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

TRAINING_ROWS = [
    (None, None),
    *((seed, generate_text(200, seed % 49)) for seed in range(50)),
]


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b" end "]


def compute_baseline_score(text: str | None, counts: Counter, total: int) -> tuple:
    doc_tokens = tokens(text)
    smoothed_total = total + 0.1 * (len(counts) + 1)
    score = sum(
        math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens
    )
    return len(doc_tokens), sum(token in counts for token in doc_tokens), score


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return LanguageModel.fit(
        documents(spark, TRAINING_ROWS), counter_slots=1 << 20, frequent_words=100
    )


@pytest.fixture(scope="module")
def mixer(model) -> ContextMixer:
    return model.mixer.value


@pytest.mark.parametrize("length", [0, 3, 1024])
def test_next_byte_probabilities_sum_to_one(mixer, length):
    history = generate_text(200, seed=99).encode()[:length]
    bits = mixer.bits(
        Texts.of([history, *(history + bytes([byte]) for byte in range(256))])
    )
    assert (2.0 ** (bits[0] - bits[1:])).sum() == approx(1, abs=1e-3)


def test_score_matches_bit_by_bit_reference(spark, model, mixer):
    text = f"{generate_text(100, seed=3).upper()}\n\n{generate_text(250, seed=97)}"
    stream = (
        bytes([END] * 5)
        + b"".join(word + b" " for word in tokens(text)[:-1])
        + bytes([END])
    )
    gated_weights, calibration = np.split(
        mixer.parameters.astype(float), [7 * (7**3 + 255)]
    )
    gated_weights = gated_weights.reshape(7, -1)
    calibration = calibration.reshape(255, 26)
    weights = np.array([1.0, 0, 0, 0])
    gradients = []
    score = 0.0
    for position in range(len(stream) - 5):
        if position and position % 1024 == 0:
            weights = weights + 0.3 * np.mean(gradients, axis=0)
            gradients = []
        ngram = np.array([int.from_bytes(stream[position : position + 6], "little")])
        _, nodes, bits, slots = mixer.predictors.code.decisions(
            ngram, len(mixer.predictors.counters)
        )
        for node, bit, (zeros, ones) in zip(
            nodes, bits, mixer.predictors.counters[slots].transpose(1, 2, 0)
        ):
            logits = np.append(np.log((ones + 0.2) / (zeros + 0.2)), 1)
            confidence = [
                (zeros + ones >= min_count).sum() for min_count in (1, 4, 32)
            ] @ np.array([49, 7, 1])
            mixed_logit = np.clip(
                logits[:6].mean()
                + logits
                @ (gated_weights[:, confidence] + gated_weights[:, 7**3 + node]),
                -12,
                12,
            )
            inputs = np.array(
                [
                    mixed_logit
                    + np.interp(mixed_logit, np.arange(-12, 14), calibration[node]),
                    *logits[[0, 2, 4]],
                ]
            )
            prob_one = 1 / (1 + math.exp(-weights @ inputs))
            score += math.log10(prob_one if bit else 1 - prob_one)
            gradients.append((bit - prob_one) * inputs)
    model.release()
    assert model.score(documents(spark, [(1, text)])).first().score == approx(
        score, rel=1e-4
    )


def test_learned_weights_outperform_uniform_weights_on_unseen_text(mixer):
    unseen_texts = Texts.of([generate_text(500, seed=98)])
    assert mixer.bits(unseen_texts) < 0.98 * ContextMixer(
        mixer.predictors, np.zeros_like(mixer.parameters)
    ).bits(unseen_texts)


def test_mixer_adapts_within_a_document_and_resets_between_documents(mixer):
    out_of_domain_text = b"quixotic jewelry " * 512
    first_bits, doubled_bits, repeat_bits = mixer.bits(
        Texts.of([out_of_domain_text, out_of_domain_text * 2, out_of_domain_text])
    )
    assert doubled_bits - first_bits < 0.95 * first_bits and repeat_bits == approx(
        first_bits
    )
    assert mixer.bits(Texts.of([out_of_domain_text * 2]), bytes_at_once=1024) == approx(
        doubled_bits
    )


def test_query_matches_python_reference(spark, corpus, sample_texts):
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id, text in sample_texts.items()
        if doc_id not in held_out_ids
        for token in tokens(text)
    )
    rows = queries.language_model_scores(spark, corpus).collect()
    total = counts.total()
    assert len(rows) == 1000
    for row in rows:
        assert (row.held_out, row.train_tokens) == (row.doc_id in held_out_ids, total)
        expected = compute_baseline_score(sample_texts[row.doc_id], counts, total)
        assert (row.n_tokens, row.n_known, row.base_score) == approx(
            expected, rel=1e-10
        )
    bits = sum(-row.score / math.log10(2) for row in rows if row.held_out)
    compressed = zlib.compress(
        " ".join(sample_texts[doc_id] for doc_id in held_out_ids).encode().lower(), 9
    )
    assert bits < 0.8 * 8 * len(compressed)


def test_handles_edge_case_documents(model, odd_docs, no_docs):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    expected_rows = [
        (doc_id, *compute_baseline_score(text, counts, counts.total()))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    rows = model.score(odd_docs).collect()
    actual, expected = (
        Counter((*row[:3], round(row[3], 3)) for row in table)
        for table in (rows, expected_rows)
    )
    assert actual == expected
    assert all(-math.inf < row.score < 0 < row.bits_per_byte for row in rows)
    assert model.score(no_docs).collect() == []


def test_model_fit_on_empty_corpus_scores_eight_bits_per_byte(spark, no_docs):
    row = (
        LanguageModel.fit(no_docs, counter_slots=1024)
        .score(documents(spark, [(1, "Two  words")]))
        .first()
    )
    assert (row.n_tokens, row.n_known, row.n_bytes, row.bits_per_byte) == (3, 0, 11, 8)


def test_full_cache_does_not_change_results(mixer, monkeypatch):
    texts = Texts.of([generate_text(600, seed) for seed in range(3)])
    expected = mixer.bits(texts)
    monkeypatch.setattr(context_mixing, "_CACHE_ROWS", 100)
    assert ContextMixer(mixer.predictors, mixer.parameters).bits(
        texts, bytes_at_once=2048
    ) == approx(expected)
