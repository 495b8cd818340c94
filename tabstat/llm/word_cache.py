"""Cache token ids so each distinct word is encoded once. About 90% of words in running text are recent repeats."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_BYTES = 24 * 2**20

# Each lookup scans the whole cache, so batch this much text to amortize the cost.
LOOKUP_BYTES = 4 * 2**20


class WordCache:
    """Caches the output of ``encode`` per word, up to ``CACHE_BYTES``. Entries are never evicted."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode_texts(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets into them, given its ``offsets`` into ``words``."""
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        dict_indices = pc.index_in(self._words, value_set=dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[dict_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dict_indices.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = dict_encoded.dictionary.take(misses)
        token_ids = (
            pa.concat_arrays([self._ids, self._encode(new_words)])
            if len(misses)
            else self._ids
        )
        if self._words.nbytes + new_words.nbytes + token_ids.nbytes <= CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                token_ids,
            )

        ids_by_word = token_ids.take(cache_indices).take(dict_encoded.indices)
        return ids_by_word.values.to_numpy(), ids_by_word.offsets.to_numpy()[offsets]
