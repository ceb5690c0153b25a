"""Test language identification against a reference out-of-place distance and on held-out documents."""

from collections import Counter

import regex
from pytest import approx

from leaseframe.llm import queries
from leaseframe.llm.language_id import LanguageProfiles
from leaseframe.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_ID_COUNTS,
    to_multiset,
    column_by_id,
    documents,
    held_out_accuracy,
    count_doc_ids,
    copy_with_altered_held_out_labels,
)

TRAINING_ROWS = [
    ("de", "Über den Wolken muss die Freiheit wohl größer sein."),
    ("en", "The weather is fine, and the other things are too."),
    ("en", "With this and that."),
    ("ru", "Сегодня хорошая погода."),
    (None, "zzz zzz"),
    ("en", None),
]


def build_ngram_profile(text: str, size: int) -> list[str]:
    counts = Counter()
    for word in regex.findall(r"[\p{L}\p{M}]+", text.lower()):
        padded = f"\1{word}\1"
        counts.update(f"\0{letter}\0" for letter in word)
        counts.update(
            padded[start : start + 2] + "\0" for start in range(len(word) + 1)
        )
        counts.update(padded[start : start + 3] for start in range(len(word)))
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def test_distances_match_reference_out_of_place_distance(spark):
    profiles = LanguageProfiles.fit(
        spark.createDataFrame(TRAINING_ROWS, "lang string, text string"), size=40
    )
    texts = [
        "the other weather",
        "Größer, ÜBER die Wolken!",
        "погода 42",
        "".join(map(chr, range(0x4E00, 0x5600))),
    ]
    distances, _ = profiles.distances(Texts.of(texts), 25)
    assert profiles.languages == ["de", "en", "ru"]
    for lang_index, language in enumerate(profiles.languages):
        lang_profile = build_ngram_profile(
            " ".join(text or "" for lang, text in TRAINING_ROWS if lang == language), 40
        )
        for doc_index, doc_profile in enumerate(
            build_ngram_profile(text, 25) for text in texts
        ):
            rank_diffs = [
                abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else 40
                for rank, ngram in enumerate(doc_profile)
            ]
            assert distances[doc_index, lang_index] == approx(
                sum(rank_diffs) / 40 / len(doc_profile)
            )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus, tmp_path
):
    rows = queries.document_languages(spark, corpus).collect()
    assert len(rows) == 1000 and all(0 <= row.score <= 1 for row in rows)
    assert (
        held_out_accuracy(rows, column_by_id(corpus, "documents", "lang"), "lang_pred")
        >= 0.97
    )
    altered_corpus = copy_with_altered_held_out_labels(
        corpus, tmp_path, "documents", 3, 1, lang="xx"
    )
    assert sorted(
        queries.document_languages(spark, altered_corpus).collect()
    ) == sorted(rows)


def test_handles_edge_case_documents_and_tied_languages(spark, odd_docs, no_docs):
    train_df = spark.createDataFrame(
        [("b", "same text"), ("a", "same text")], "lang string, text string"
    )
    tied_profiles = LanguageProfiles.fit(train_df)
    rows = tied_profiles.identify(odd_docs).collect()
    assert count_doc_ids(rows) == EDGE_CASE_ID_COUNTS and {
        row.score for row in rows
    } == {0}
    assert count_doc_ids(row for row in rows if row.lang_pred == "und") == Counter(
        [1, 2, 3, 6, None]
    )
    assert {row.lang_pred for row in rows} == {"a", "und"}
    assert tied_profiles.identify(no_docs).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    empty_profiles = LanguageProfiles.fit(
        spark.createDataFrame([], "lang string, text string")
    )
    assert to_multiset(empty_profiles.identify(documents(spark, [(1, "words")]))) == {
        (1, "und", 0.0, 1.0): 1
    }
