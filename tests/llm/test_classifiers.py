"""Tests for the quality classifier and language identification: held-out accuracy and edge cases."""

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tabstat.frames import TooManyValuesError, create_local_dataframe
from tabstat.llm.jobs import document_languages, quality_scores
from tabstat.llm.language import (
    LanguageModel,
    LanguageSettings,
    fit_language_model,
    ngram_counts,
)
from tabstat.llm.quality import (
    TrainingSettings,
    fit_quality_model,
    update_ftrl_state,
    ngram_features,
)
from tabstat.llm.tables import read_corpus_table
from tests.llm import brute_force
from tests.llm.made_up import (
    make_documents_df,
    preserves_extra_columns,
    prose,
    make_spam,
)
from tests.support import to_pandas

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.mark.parametrize(
    "features", [ngram_counts, lambda texts: ngram_features(texts, 3)]
)
def test_features_are_independent_of_other_texts_in_batch(features):
    texts = ["", "ab", "ab", "", " c d d!", "é\n", ""]
    unbatched = [row for text in texts for row in features(pa.array([text]))]
    for (columns, values), (expected_columns, expected_values) in zip(
        features(pa.array(texts)), unbatched, strict=True
    ):
        assert np.array_equal(columns, expected_columns) and np.array_equal(
            values, expected_values
        )


def test_character_ngrams_ignore_case_and_non_letters():
    normalized = " abab é "
    expected = Counter(
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    )
    del expected[" "]
    assert sorted(ngram_counts(pa.array(["aBAb, 42 É!"])).values) == sorted(
        expected.values()
    )


def test_character_ngrams_drop_identifiers_and_keep_surrounding_text():
    # The email address is synthetic.
    actual, expected = (
        ngram_counts(pa.array([text]))
        for text in ("ab x9z q@example.org 第3章", "ab 第 章")
    )
    assert np.array_equal(actual.columns, expected.columns) and np.array_equal(
        actual.values, expected.values
    )


@given(
    st.lists(st.text("abÉ ,\n章", max_size=30), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_character_ngrams_are_independent_of_chunk_size(texts, chunk_size):
    actual = [dict(zip(*row)) for row in ngram_counts(pa.array(texts), chunk_size)]
    assert actual == list(map(brute_force.character_ngrams, texts))


@pytest.mark.parametrize("chunk", [1, 5, 1000])
def test_word_features_are_independent_of_chunk_size(monkeypatch, chunk):
    monkeypatch.setattr("tabstat.llm.quality._CHUNK_BYTES", chunk)
    texts = ["", "a a a, überlangeswort!?\n\n", make_spam(3), ""]
    for text, row in zip(texts, ngram_features(pa.array(texts), 2), strict=True):
        assert dict(zip(*row)) == pytest.approx(
            brute_force.word_features(text), rel=1e-5
        )


def test_quality_scores_match_reference_ftrl(spark):
    rows = [
        (
            doc_id,
            prose(doc_id, 30) if doc_id % 3 else make_spam(doc_id),
            int(doc_id % 3 > 0),
        )
        for doc_id in range(60)
    ]
    docs = create_local_dataframe(spark, rows, "doc_id bigint, text string, good int")
    settings = TrainingSettings()
    hashed_rows = docs.selectExpr("xxhash64(doc_id, 1)", "text", "good").collect()
    examples = [
        (brute_force.word_features(text), label)
        for _, text, label in sorted(hashed_rows)
    ]
    reference_score = brute_force.train_ftrl(
        examples * settings.passes * settings.epochs_per_pass, settings
    )
    test_df = make_documents_df(
        spark,
        [
            (doc_id, prose(-doc_id, 30) + make_spam(doc_id)[: 20 * doc_id])
            for doc_id in range(20)
        ],
    )
    for row in fit_quality_model(docs, docs, "good").transform(test_df).collect():
        assert row.score == pytest.approx(
            reference_score(brute_force.word_features(row.text)), abs=1e-4
        )


def test_language_sampling_ignores_duplicates_and_scores_match_cosine_similarity(spark):
    rows = [
        (doc_id, prose(doc_id, 30, lang), lang)
        for lang in ("de", "es")
        for doc_id in range(400)
    ]
    duplicates_df = spark.range(1_000_000).selectExpr("id", f"'{rows[-1][1]}'", "'es'")
    digits_only_df = spark.range(50_000).selectExpr("id", "string(id)", "'de'")
    settings = LanguageSettings(examples_per_language=100, centroids_per_language=1)
    model = fit_language_model(
        create_local_dataframe(spark, rows, LABELLED_SCHEMA)
        .union(duplicates_df)
        .union(digits_only_df),
        settings,
    )

    sorted_rows = sorted(
        rows, key=lambda row: xxhash.xxh64_intdigest(row[1].encode(), 42) ^ 2**63
    )
    examples = {
        label: [text for _, text, lang in sorted_rows if lang == label][:100]
        for label in ("de", "es")
    }
    reference_predict = brute_force.train_centroids(examples)
    test_df = make_documents_df(
        spark,
        [
            (doc_id, prose(-doc_id, 5 * doc_id, lang))
            for lang in ("de", "es", "en")
            for doc_id in (1, 9)
        ],
    )
    for row in model.transform(test_df).collect():
        assert (row.score, row.lang_pred) == pytest.approx(
            reference_predict(row.text), abs=1e-5
        )


def test_too_many_languages_raises_and_ties_resolve_to_first_language(spark):
    docs = make_documents_df(
        spark,
        [(doc_id, prose(doc_id), f"label {doc_id}") for doc_id in range(3)],
        LABELLED_SCHEMA,
    )
    with pytest.raises(TooManyValuesError, match="more than 2 languages"):
        fit_language_model(docs, LanguageSettings(max_languages=2))
    tied_model = LanguageModel(
        np.ones(2**16, np.float32), np.full((2**16, 2), 2**-8, np.float32), ("aa", "bb")
    )
    assert {row.lang_pred for row in tied_model.transform(docs).collect()} == {"aa"}


def test_two_ftrl_updates_match_hand_computed_state():
    state = np.zeros((2, 2))
    example = ((np.array([1]), np.array([1.0])), 1)
    update_ftrl_state(
        state, [example, example], TrainingSettings(alpha=1, beta=1, l1=0.2, l2=0)
    )
    weight = (0.5 - 0.2) / (1 + 0.5)
    gradient = 1 / (1 + math.exp(-weight)) - 1
    n = 0.25 + gradient**2
    np.testing.assert_allclose(
        state, [[0, -0.5 + gradient - (math.sqrt(n) - 0.5) * weight], [0, n]]
    )


def test_quality_model_scores_unseen_and_edge_case_texts(spark):
    rows = [
        (doc_id, prose(doc_id) if doc_id % 5 else make_spam(doc_id))
        for doc_id in range(2600)
    ]
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(2600)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (-1, 0),
    ]
    docs = make_documents_df(spark, [*rows, rows[0], (None, None), (7, None)])
    model = fit_quality_model(
        docs, create_local_dataframe(spark, labels, "doc_id bigint, good int"), "good"
    )

    unseen = [(1, prose(-seed)) for seed in range(1, 40)] + [
        (0, make_spam(-seed)) for seed in range(1, 40)
    ]
    unseen += [(0, prose(1) + make_spam(1) * 2000), (None, None), (None, "")]
    scored = model.transform(
        make_documents_df(spark, unseen, "good int, text string")
    ).collect()
    assert len(scored) == len(unseen) and preserves_extra_columns(scored)
    assert all(
        row.good in (None, row.score >= 0.3) and 0 <= row.score <= 1 for row in scored
    )
    assert len({row.score for row in scored if not row.text}) == 1
    assert np.count_nonzero(model.weights) < len(model.weights) / 100


def test_models_handle_empty_training_set(spark):
    docs = make_documents_df(
        spark, [(1, "word", None), (2, None, None)], LABELLED_SCHEMA
    )
    quality_model = fit_quality_model(
        docs, create_local_dataframe(spark, [], "doc_id bigint, good int"), "good"
    )
    assert [row.score for row in quality_model.transform(docs).collect()] == [0.5, 0.5]
    language_model = fit_language_model(docs)
    predictions = {
        row.doc_id: row[-3:] for row in language_model.transform(docs).collect()
    }
    assert predictions == {1: ("und", 0, False), 2: ("und", 0, True)}
    assert (
        language_model.transform(docs.limit(0)).collect()
        == quality_model.transform(docs.limit(0)).collect()
        == []
    )


def test_language_model_tolerates_label_noise_and_rejects_unknown_languages(spark):
    known_langs = ["en", "de", "es"]
    rows = [
        (
            doc_id,
            prose(doc_id, 20 + doc_id % 200, known_langs[doc_id % 3]),
            known_langs[doc_id % 3],
        )
        for doc_id in range(600)
    ]
    rows += [(doc_id, prose(doc_id, 100, "en"), "de") for doc_id in range(600, 630)]
    rows += [rows[0]] * 100 + [
        (None, None, "en"),
        (1, "123", "xx"),
        (2, prose(2, 50, "ru"), None),
    ]
    model = fit_language_model(
        make_documents_df(spark, rows, LABELLED_SCHEMA),
        LanguageSettings(examples_per_language=150),
    )
    assert set(model.languages) == set(known_langs) and len(model.languages) > len(
        known_langs
    )

    cases = [
        (prose(-seed, n_words, lang), lang, False)
        for lang in known_langs
        for seed in (1, 2, 3)
        for n_words in (4, 100)
    ]
    cases += [(prose(0, 30, "en") + prose(0, 100_000, "es"), "es", False)]
    cases += [(text, "und", True) for text in (None, "", "12 + 3 ...")]
    cases += [(prose(1, 100, "ru"), None, True), ("qxv vvq xqq jjx " * 30, None, True)]
    # A synthetic hex digest that is longer than the sentence it is appended to.
    digest = hashlib.sha512(b"made up").hexdigest()
    cases += [
        (f"{prose(5, 6, lang)} {digest}", lang, False) for lang in known_langs
    ] + [(digest, None, True)]
    predictions = model.transform(
        make_documents_df(spark, cases, "text string, lang string, foreign boolean")
    ).collect()
    assert len(predictions) == len(cases) and preserves_extra_columns(predictions)
    for row in predictions:
        assert (
            row.lang_pred in ([row.lang] if row.lang else known_langs)
            and row.rejected == row.foreign
        )


def test_document_languages_held_out_accuracy(spark, corpus_dir):
    docs = read_corpus_table(spark, corpus_dir, "documents")
    actual = to_pandas(document_languages(spark, corpus_dir).join(docs, "doc_id"))
    assert list(actual.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in actual.doc_id
    ]
    assert (actual.lang == actual.lang_pred)[
        actual.held_out
    ].mean() >= 0.98 and not actual.rejected.any()


def test_quality_scores_held_out_accuracy(spark, corpus_dir):
    actual = to_pandas(
        quality_scores(spark, corpus_dir).join(
            read_corpus_table(spark, corpus_dir, "labels"), "doc_id"
        )
    )
    assert list(actual.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in actual.doc_id
    ]
    assert (actual.quality == actual.predicted)[actual.held_out].mean() >= 0.9
    assert (actual.predicted == (actual.score >= 0.3)).all() and set(
        actual.predicted
    ) == {0, 1}
