"""Tests for SentencePiece encoding against the reference library and exhaustive segmentation, and for round trips."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tabstat.frames import create_local_dataframe
from tabstat.llm.arrays import lengths_to_offsets
from tabstat.llm.jobs import SENTENCEPIECE_MODEL, piece_encodings, get_vocabulary_path
from tabstat.llm.pieces import PieceCodec, PieceDecoder, PieceEncoder
from tabstat.llm.tables import read_corpus_table
from tabstat.llm.viterbi import INSIDE, UNKNOWN, PieceLattice
from tests.llm.made_up import make_documents_df, preserves_extra_columns, prose

# A synthetic unigram vocabulary in which the longest match is not always optimal.
SCORES = {
    "a": -2.0,
    "b": -2.3,
    "ab": -3.1,
    "ba": -2.9,
    "aba": -7.7,
    "bab": -3.3,
    "abab": -6.5,
}
UNIGRAMS = dict(enumerate(SCORES.items()))


@pytest.fixture(scope="module")
def model():
    model_proto = Path(get_vocabulary_path(SENTENCEPIECE_MODEL)).read_bytes()
    return (
        SentencePieceProcessor(model_proto=model_proto),
        PieceEncoder(model_proto),
        PieceDecoder(model_proto),
    )


def best_score(word):
    if not word or word[0] == "?":
        return best_score(word[1:]) if word else 0
    return max(
        score + best_score(word[len(piece) :])
        for piece, score in UNIGRAMS.values()
        if word.startswith(piece)
    )


@given(st.lists(st.text("ab?", max_size=9), max_size=8))
def test_unigram_segmentation_is_optimal(words):
    offsets = lengths_to_offsets(list(map(len, words)))
    piece_ids = PieceLattice(UNIGRAMS, by_merges=False).segment(
        np.array(list(map(ord, "".join(words)))), offsets
    )
    for word, path in zip(words, np.split(piece_ids, offsets[1:-1])):
        pieces = [
            ("?", 0) if piece_id == UNKNOWN else UNIGRAMS[piece_id]
            for piece_id in path
            if piece_id != INSIDE
        ]
        assert "".join(piece for piece, _ in pieces) == word
        assert sum(score for _, score in pieces) == pytest.approx(best_score(word))


@settings(max_examples=150)
@given(
    st.lists(
        st.text()
        | st.text("aeinrst .-=\n▁é語", max_size=200)
        | st.text(" a", max_size=60),
        min_size=1,
    )
)
def test_bpe_ids_match_sentencepiece(model, texts):
    reference, encoder, decoder = model
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert decoder.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_encodes_very_long_word_without_truncation(model):
    reference, encoder, _ = model
    word = "".join(prose(1, 20_000).split())[:50_000]
    assert len(word) == 50_000 and encoder.encode(
        pa.array([word])
    ).to_pylist() == reference.encode([word])


def test_round_trip_handles_edge_cases(spark, model):
    texts = [
        None,
        "",
        " ",
        " " * 47 + "x\t\r\n",
        "<s> 🦊 ﬁ\x00",
        "a" * 3000,
        prose(0, 50_000, "ru"),
        "twice",
        "twice",
    ]
    codec = PieceCodec(spark, get_vocabulary_path(SENTENCEPIECE_MODEL))
    docs = make_documents_df(spark, [(None, text) for text in texts])
    actual = (
        docs.withColumn("ids", codec.encode("text"))
        .withColumn("again", codec.decode("ids"))
        .collect()
    )
    assert len(actual) == len(texts) and preserves_extra_columns(actual)
    assert all(
        row.ids == model[0].encode(row.text or "") and row.again == (row.text or "")
        for row in actual
    )
    assert docs.limit(0).select(codec.encode("text")).collect() == []

    word_id, lead_byte_id = model[0].piece_to_id(["▁word", "<0xE2>"])
    cases = [
        (None, ""),
        ([1, word_id, word_id, 2], "word word"),
        ([None, -1, 10**6], " ⁇ " * 3),
        ([lead_byte_id], "�"),
    ]
    decoded = (
        create_local_dataframe(spark, cases, "ids array<int>, text string")
        .select("text", codec.decode("ids"))
        .collect()
    )
    assert all(expected == text for expected, text in decoded)


def test_piece_encodings_match_sentencepiece_on_corpus(spark, corpus_dir, model):
    docs = read_corpus_table(spark, corpus_dir, "documents")
    actual = piece_encodings(spark, corpus_dir).join(docs, "doc_id").collect()
    assert len(actual) == docs.count() and all(row.round_trip for row in actual)
    assert all(
        row.ids == model[0].encode(row.text) and row.n_tokens == len(row.ids)
        for row in actual
    )
