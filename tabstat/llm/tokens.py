"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Callable
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tabstat.llm.arrays import to_binary_array, lengths_to_offsets
from tabstat.llm.tasks import SLICE_BYTES, broadcast_with_worker_cache, make_text_udf
from tabstat.llm.word_cache import LOOKUP_BYTES, WordCache

# Ids are stored as little-endian uint32, the format that training data loaders memory-map.
ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 512
_WORD_SEPARATOR = " \x00 "


def make_tokenizer_udf(
    spark: SparkSession, path: str, eos_id: int, drops_whitespace: bool = False
) -> Callable[[str | Column], Column]:
    """Return a UDF that encodes a full text as token ids followed by ``eos_id``, packed as binary ``ID_TYPE`` values.

    The tokenizer adds no special tokens of its own, and a null or empty text encodes to just ``eos_id``. Only the
    driver reads ``path``. Set ``drops_whitespace`` if a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded once, which gives the same ids several times faster.
    """
    get_encoder = broadcast_with_worker_cache(
        spark, _Encoder, Path(path).read_text(encoding="utf-8")
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = (
            get_encoder().by_words(texts)
            if drops_whitespace
            else get_encoder().whole(texts.to_pylist())
        )
        return to_binary_array(
            np.insert(ids, offsets[1:], eos_id).astype(ID_TYPE),
            offsets + np.arange(len(offsets)),
        )

    return make_text_udf(
        encode, "binary", LOOKUP_BYTES if drops_whitespace else SLICE_BYTES
    )


class _Encoder:
    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism because each Spark task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider, _ = self.whole([_WORD_SEPARATOR])
        self._cache = WordCache(self._encode_words)

    def whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(
            list(map(len, ids))
        )

    def by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        return self._cache.encode_texts(words.values, words.offsets.to_numpy())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            [
                self._encode_together(chunk)
                for chunk in batched(words.to_pylist(), _WORDS_PER_CALL)
            ]
        )

    def _encode_together(self, words: tuple[str, ...]) -> pa.ListArray:
        """Encode words as one delimited string, which halves the cost.

        Falls back to encoding each word separately if the separators can't be recovered from the ids.
        """
        ids, _ = self.whole([_WORD_SEPARATOR.join(["", *words, ""])])
        separator_indices = np.flatnonzero(np.isin(ids, self._divider))
        if len(separator_indices) == len(words) + 1:
            ids = np.delete(ids, separator_indices)
            offsets = separator_indices - np.arange(len(separator_indices))
        else:
            ids, offsets = self.whole(list(words))
        return pa.ListArray.from_arrays(offsets, ids)
