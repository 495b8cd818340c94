"""Encode text to SentencePiece token IDs and decode token IDs back to text.

The ``sentencepiece`` library loads the model file and applies its normalisation rules. Segmentation uses the batched
Viterbi search in ``viterbi``, which each worker runs once per distinct word.
"""

from itertools import pairwise
from pathlib import Path
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tabstat.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    slice_by_size,
)
from tabstat.llm.tasks import SLICE_BYTES, broadcast_with_worker_cache, make_text_udf
from tabstat.llm.viterbi import INSIDE, UNKNOWN, PieceLattice
from tabstat.llm.word_cache import LOOKUP_BYTES, WordCache

SPACE_MARK = "▁"


class PieceCodec:
    """Column functions for the unigram or BPE model at ``model_path``, which is read only on the driver."""

    def __init__(self, spark: SparkSession, model_path: str):
        model = Path(model_path).read_bytes()
        self._encoder = broadcast_with_worker_cache(spark, PieceEncoder, model)
        self._decoder = broadcast_with_worker_cache(spark, PieceDecoder, model)

    def encode(self, text: str | Column) -> Column:
        """Encode a text column to arrays of token IDs. A null or empty text gives an empty array.

        An out-of-vocabulary character falls back to its UTF-8 bytes, or to one unknown ID if the model has no byte
        pieces. Words are never truncated. The search takes one step per character, so a 50,000-character word takes
        seconds.
        """
        get_encoder = self._encoder
        return make_text_udf(
            lambda texts: get_encoder().encode(texts), "array<int>", LOOKUP_BYTES
        )(text)

    def decode(self, ids: str | Column) -> Column:
        """Decode arrays of token IDs to the normalised input text, replacing ``SPACE_MARK`` with a space.

        A null array decodes to an empty string. Control IDs are skipped, null and out-of-vocabulary IDs are treated as
        the unknown ID, and invalid UTF-8 is replaced with U+FFFD.
        """
        get_decoder = self._decoder

        @F.arrow_udf("string")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for row_slice in slice_by_size(
                    id_lists.value_lengths().to_numpy(), SLICE_BYTES
                ):
                    yield get_decoder().decode(id_lists[row_slice])

        return decode_udf(F.coalesce(ids, F.array()))


def _parse_byte_piece(piece: str) -> int:
    return int(piece.removeprefix("<0x").removesuffix(">"), 16)


class PieceEncoder:
    """Encodes batches of texts within a task."""

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        pieces = {}
        self._fallback = np.where(
            np.arange(256) >> 6 == 2, INSIDE, processor.unk_id()
        ).astype(np.int32)
        for token_id in range(len(processor)):
            if processor.is_byte(token_id):
                self._fallback[_parse_byte_piece(processor.id_to_piece(token_id))] = (
                    token_id
                )
            elif not (
                processor.is_control(token_id)
                or processor.is_unknown(token_id)
                or processor.is_unused(token_id)
            ):
                pieces[token_id] = (
                    processor.id_to_piece(token_id),
                    processor.get_score(token_id),
                )
        # BPE scores are integer merge ranks, while unigram scores are log probabilities.
        self._lattice = PieceLattice(
            pieces, by_merges=all(score.is_integer() for _, score in pieces.values())
        )
        self._cache = WordCache(self._encode_words)

        # A byte pair that occurs in no piece is a word boundary, unless the second byte is a UTF-8 continuation byte.
        self._ends_word = np.tile(np.arange(256) >> 6 != 2, 256)
        byte_pairs = {
            left << 8 | right
            for piece, _ in pieces.values()
            for left, right in pairwise(piece.encode())
        }
        self._ends_word[list(byte_pairs)] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        data, offsets = to_bytes_and_offsets(
            pa.array(map(self._processor.normalize, texts.to_pylist()), pa.string())
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._ends_word[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, offsets = self._cache.encode_texts(
            to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
        )
        return pa.ListArray.from_arrays(offsets, ids)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_bytes_and_offsets(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        is_lead_byte = data >> 6 != 2
        char_offsets = lengths_to_offsets(is_lead_byte)
        ids_by_byte = self._lattice.segment(code_points, char_offsets[offsets])[
            char_offsets[1:] - 1
        ]
        ids = np.where(
            ids_by_byte == UNKNOWN,
            self._fallback[data],
            np.where(is_lead_byte, ids_by_byte, INSIDE),
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(ids != INSIDE)[offsets], ids[ids != INSIDE]
        )


class PieceDecoder:
    """Decodes batches of token ID lists within a task."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(len(processor))))

        def token_to_bytes(token_id: int) -> bytes:
            if processor.is_byte(token_id):
                return bytes([_parse_byte_piece(pieces[token_id])])
            if processor.is_control(token_id) or processor.is_unknown(token_id):
                return processor.decode([token_id]).encode()
            return pieces[token_id].replace(SPACE_MARK, " ").encode()

        self._unknown = processor.unk_id()
        self._spellings = pa.array(map(token_to_bytes, range(len(pieces))), pa.binary())
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARK)
        self._added_space = np.array(
            [adds_dummy_prefix and piece.startswith(SPACE_MARK) for piece in pieces]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to a string."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        data, token_offsets = to_bytes_and_offsets(self._spellings.take(ids))
        text_offsets = token_offsets[
            lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ]
        first_nonempty_ids = np.append(ids, self._unknown)[
            np.searchsorted(token_offsets, text_offsets[:-1], "right") - 1
        ]
        starts = text_offsets[:-1] + self._added_space[first_nonempty_ids]
        content = data.tobytes()
        texts = [
            content[start:end].decode(errors="replace")
            for start, end in zip(starts, text_offsets[1:])
        ]
        return pa.array(texts, pa.string())
