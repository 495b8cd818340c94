"""A quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

Updates use FTRL-Proximal (McMahan et al. 2013). Shards of the examples are trained in parallel and their states are
averaged after each pass (McDonald et al. 2010). Scoring a text takes one sparse dot product.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstat.frames import aggregate, derive
from tabstat.functions.expressions import quote
from tabstat.llm.arrays import HASH_MULTIPLIER, to_bytes_and_offsets
from tabstat.llm.sparse import SparseRows
from tabstat.llm.tasks import SLICE_BYTES, make_text_udf, slice_text_batch
from tabstat.scratch import materialize, release

FEATURE_BITS = 18
EXAMPLES_PER_SHARD = 2048

_CHUNK_BYTES = 2 * SLICE_BYTES

# Reserved feature indices that no n-gram hashes to: the intercept, consecutive duplicate words, and repeated n-grams.
_INTERCEPT, _STUTTER, _REPEATED, _RESERVED = range(4)

_SPACE, _WORD, _SYMBOL, _LINE_BREAK = range(4)
_BYTE_KINDS = np.array(
    [_WORD if byte > 127 or chr(byte).isalnum() else _SYMBOL for byte in range(256)],
    np.uint8,
)
_BYTE_KINDS[list(b" \t\v\f\r")] = _SPACE
_BYTE_KINDS[ord("\n")] = _LINE_BREAK


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. At most ``max_examples`` labelled documents are sampled, by lowest id hash."""

    max_examples: int = 16_384
    ngram_length: int = 2
    alpha: float = 8.0
    beta: float = 0.1
    l1: float = 0.3
    l2: float = 0.001
    passes: int = 2
    epochs_per_pass: int = 3


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of each token (a word, a run of symbols or a line break)."""
    data, offsets = to_bytes_and_offsets(texts)
    kinds = _BYTE_KINDS[data]
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = kinds[1:] != kinds[:-1]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start[:-1])
    hashes = np.zeros(len(starts), np.uint64)
    # Compute a polynomial hash of each token's bytes. Each chunk adds its terms to the tokens that overlap it.
    size = max(min(len(data), _CHUNK_BYTES), 1)
    powers, inverse_powers = (
        np.cumprod(np.full(size, np.uint64(pow(int(HASH_MULTIPLIER), sign, 2**64))))
        for sign in (1, -1)
    )
    for start in range(0, len(data), size):
        chunk = data[start : start + size]
        tokens = slice(
            np.searchsorted(starts, start, "right") - 1,
            np.searchsorted(starts, start + size),
        )
        positions = np.maximum(starts[tokens] - start, 0)
        terms = (
            np.add.reduceat(chunk * powers[: len(chunk)], positions)
            * inverse_powers[positions]
            * HASH_MULTIPLIER
        )
        terms[:1] *= np.uint64(
            pow(int(HASH_MULTIPLIER), int(start - starts[tokens.start]), 2**64)
        )
        hashes[tokens] += terms
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint64),
        np.diff(np.searchsorted(starts, offsets)),
    )
    non_space = kinds[starts] != _SPACE
    return (hashes ^ (hashes >> 32))[non_space], rows[non_space]


def ngram_features(texts: pa.Array, ngram_length: int) -> SparseRows:
    """Return L2-normalized vectors of the square roots of n-gram counts, with the intercept feature set to 1."""
    tokens, rows = _hash_tokens(texts)
    coords = [np.arange(len(texts), dtype=np.uint64) << FEATURE_BITS | _INTERCEPT]
    hashes = np.zeros(len(tokens) + 1, np.uint64)
    for offset in range(ngram_length):
        hashes = (hashes[:-1] + tokens[offset:]) * HASH_MULTIPLIER
        columns = np.maximum(hashes >> (64 - FEATURE_BITS), _RESERVED)
        coords.append(
            (rows[offset:] << FEATURE_BITS | columns)[
                rows[offset:] == rows[: len(hashes)]
            ]
        )

    # Add explicit repetition features: spam repeats different n-grams in each text, so n-gram weights can't capture it.
    coords.append(
        rows[1:][(tokens[1:] == tokens[:-1]) & (rows[1:] == rows[:-1])] << FEATURE_BITS
        | _STUTTER
    )
    ngrams = np.sort(
        (rows[ngram_length - 1 :] << 40 | hashes >> 24)[
            rows[ngram_length - 1 :] == rows[: len(hashes)]
        ]
    )
    coords.append(
        ngrams[1:][ngrams[1:] == ngrams[:-1]] >> 40 << FEATURE_BITS | _REPEATED
    )

    counts = SparseRows.count(np.concatenate(coords), len(texts), FEATURE_BITS)
    features = counts.normalized(np.sqrt(counts.values))
    features.values[features.offsets[:-1]] = 1
    return features


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_ftrl_weights(
    z: np.ndarray, sqrt_n: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    """Return the weights that minimise the cumulative regularised loss. They are exactly zero where ``|z| <= l1``."""
    thresholded_z = z - np.minimum(np.maximum(z, -settings.l1), settings.l1)
    return -thresholded_z / ((settings.beta + sqrt_n) / settings.alpha + settings.l2)


def update_ftrl_state(
    state: np.ndarray, examples: Iterable[tuple], settings: TrainingSettings
) -> None:
    """Update the ``z`` and ``n`` rows of ``state`` in place, one ``((columns, values), label)`` example at a time."""
    all_z, all_n = state
    for (columns, values), label in examples:
        z, n = all_z.take(columns), all_n.take(columns)
        sqrt_n = np.sqrt(n)
        weights = _compute_ftrl_weights(z, sqrt_n, settings)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        n += gradient * gradient
        all_z.put(
            columns, z + gradient - (np.sqrt(n) - sqrt_n) / settings.alpha * weights
        )
        all_n.put(columns, n)


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight for each of ``2**FEATURE_BITS`` hashed features."""

    weights: np.ndarray
    ngram_length: int

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1 given the full text. Empty texts use only the intercept."""

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(ngram_features(texts, self.ngram_length).dot(self.weights))
            )

        return docs.withColumn("score", make_text_udf(score_texts, "double")("text"))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    settings: TrainingSettings = TrainingSettings(),
) -> QualityModel:
    """Fit a classifier for the 0/1 column ``label_col`` of ``labels``, joined to ``docs`` on ``doc_id``.

    Null ids and labels are ignored. Each id yields one example, with the mean of its labels and the first of its texts
    in sorted order. If there are no examples, every text scores 0.5.
    """
    valid_labels = labels.filter(f"{quote(label_col)} IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    mean_labels = aggregate(valid_labels, ["doc_id"], label=f"avg({quote(label_col)})")
    sample = materialize(
        mean_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_examples)
    )
    num_shards = math.ceil(sample.count() / EXAMPLES_PER_SHARD)
    state = np.zeros((2, 2**FEATURE_BITS), np.float32)
    if num_shards:
        texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        examples = materialize(
            aggregate(texts, ["doc_id", "label"], text="min(coalesce(text, ''))")
        )
        sharded = derive(
            examples, turn="xxhash64(doc_id, 1)", shard=f"int(pmod(turn, {num_shards}))"
        )
        for _ in range(settings.passes):
            state = _train_shards(
                sharded.repartitionById(num_shards, "shard"), state, settings
            )
        release(examples)
    release(sample)
    return QualityModel(
        _compute_ftrl_weights(state[0], np.sqrt(state[1]), settings),
        settings.ngram_length,
    )


def _train_shards(
    examples: DataFrame, init_state: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        texts = shard["text"].combine_chunks()
        features = [
            row
            for part in slice_text_batch(texts)
            for row in ngram_features(texts[part], settings.ngram_length)
        ]
        state = init_state.copy()
        for _ in range(settings.epochs_per_pass):
            update_ftrl_state(
                state, zip(features, shard["label"].to_pylist()), settings
            )
        return pa.table({"shard": shard["shard"][:1], "state": [state.tobytes()]})

    results = sorted(
        examples.groupBy("shard")
        .applyInArrow(train_shard, "shard int, state binary")
        .collect()
    )
    return sum(np.frombuffer(row.state, init_state.dtype) for row in results).reshape(
        init_state.shape
    ) / len(results)
