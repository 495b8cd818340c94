"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as a unit vector of TF-IDF weights over hashed character n-grams. Spherical k-means fits a few
centroids per language to cover its scripts and registers. A text is assigned the language of the centroid with the
highest cosine similarity, and is rejected if it scores far below that language's training texts of similar size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstat.frames import (
    aggregate,
    collect_bounded,
    typed_literal,
    select_columns,
    get_shuffle_partitions,
)
from tabstat.llm.arrays import lengths_to_offsets
from tabstat.llm.sparse import SparseRows
from tabstat.llm.tables import pack_row_struct
from tabstat.llm.tasks import SLICE_BYTES, make_text_udf, slice_text_batch
from tabstat.operators.ordering import top_n_per_group
from tabstat.scratch import materialize, release

UNDETERMINED = "und"
FEATURE_BITS = 16
NGRAM_LENGTH = 3

# A secondary centroid is considered mislabelled above this cosine similarity to another language's primary centroid.
_SAME_LANGUAGE_THRESHOLD = 0.8

# Keys, hashes and email addresses have no language. Matches ASCII only, so scripts without spaces are unaffected.
_IDENTIFIER_PATTERN = r"[!-~]*[0-9@][!-~]*"

# Extra texts sampled on top of twice the target count, so that a small sample doesn't fall short by chance.
_SAMPLE_MARGIN = 50

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER = regex.compile(r"\p{L}")
_LETTER_OR_MARK = regex.compile(r"[\p{L}\p{M}]")
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, rejected: boolean, centroid: bigint, size: double>"


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for the language identification model.

    ``examples_per_language`` caps the number of distinct training texts; those with the lowest hashes are used. The
    rejection threshold is ``rejection_share`` times the 10th-percentile cosine similarity of examples with the same
    language and size.

    ``max_languages`` caps the size of the model, which is sent to every task and takes 256 kB per centroid. Fitting
    fails if there are more labels, because dropping languages would cause their texts to be rejected.
    """

    examples_per_language: int = 1000
    centroids_per_language: int = 4
    iterations: int = 8
    rejection_share: float = 0.5
    max_languages: int = 256


def _iter_code_point_chunks(
    texts: pa.Array, chunk: int
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield chunks of (lowercase code points, row index of each code point, overlap), with a zero between words.

    The overlap is the number of leading code points repeated from the end of the previous chunk.
    """
    padded = [
        f" {text} "
        for text in pc.replace_substring_regex(
            texts, _IDENTIFIER_PATTERN, " "
        ).to_pylist()
    ]
    joined = "".join(padded)
    offsets = lengths_to_offsets(list(map(len, padded)))
    letters = rows = np.empty(0, np.uint32)
    for start in range(0, len(joined), chunk):
        code_points = np.frombuffer(
            joined[start : start + chunk].encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        alphabet = np.flatnonzero(np.bincount(code_points))
        case_map = np.zeros(alphabet[-1] + 1, np.uint32)
        case_map[alphabet] = [
            ord(char.lower()[0]) if _LETTER_OR_MARK.match(char) else 0
            for char in map(chr, alphabet)
        ]
        chunk_rows = np.repeat(
            np.arange(len(texts), dtype=np.uint32),
            np.diff(offsets.clip(start, start + chunk)),
        )
        letters = np.concatenate([letters[1 - NGRAM_LENGTH :], case_map[code_points]])
        rows = np.concatenate([rows[1 - NGRAM_LENGTH :], chunk_rows])
        overlap = len(letters) - len(code_points)
        keep_mask = np.ones(len(letters), bool)
        keep_mask[1:] = (letters[1:] > 0) | (letters[:-1] > 0) | (rows[1:] != rows[:-1])
        letters = letters[keep_mask]
        rows = rows[keep_mask]
        yield letters, rows, overlap


def ngram_counts(texts: pa.Array, chunk: int = 2 * SLICE_BYTES) -> SparseRows:
    """Count the hashed character n-grams of length 1 to ``NGRAM_LENGTH`` in a slice of texts.

    Only ``chunk`` characters are expanded to code points at a time, regardless of text length.
    """

    def iter_ngram_keys(
        letters: np.ndarray, rows: np.ndarray, overlap: int
    ) -> Iterator[np.ndarray]:
        hashes = np.ones(len(letters) + 1, np.uint32)
        rows = rows << FEATURE_BITS
        for offset in range(NGRAM_LENGTH):
            hashes = (hashes[:-1] + letters[offset:]) * _HASH_MULTIPLIER
            keys = rows[offset:] | hashes >> (32 - FEATURE_BITS)
            np.putmask(
                keys,
                rows[offset:] != rows[:-offset] if offset else letters == 0,
                sentinel_key,
            )
            yield keys[max(overlap - offset, 0) :]

    sentinel_key = np.uint32(len(texts) << FEATURE_BITS)
    key_chunks = (
        np.concatenate(list(iter_ngram_keys(*encoded)))
        for encoded in _iter_code_point_chunks(texts, chunk)
    )
    return reduce(
        add, (SparseRows.count(keys, len(texts), FEATURE_BITS) for keys in key_chunks)
    )


def _compute_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    counts = ngram_counts(texts)
    return counts.normalized((1 + np.log(counts.values)) * idf[counts.columns])


def _compute_cosine_similarities(
    vectors: SparseRows, centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [values @ centroids.take(columns, axis=0) for columns, values in vectors],
        np.float64,
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Column ``i`` of ``centroids`` belongs to ``languages[i]``.

    ``floors`` maps each language to text sizes and the rejection threshold at each size. A text's size is the base-2
    logarithm of its distinct n-gram count.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    floors: dict[str, np.ndarray] = field(default_factory=dict)

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred``, its cosine similarity ``score`` and a ``rejected`` flag.

        Ties go to the first language in sorted order. A text that is null or has no letters is labelled 'und', scores 0
        and is rejected. A model trained on no examples labels all other texts 'und' too, but doesn't reject them.

        ASCII tokens containing a digit or '@' are ignored. A text with no other letters scores 0 and is rejected.
        """
        predictions = docs.select(
            pack_row_struct(docs, "lang_pred", "score", "rejected"),
            self.verdict("text"),
        )
        return predictions.select(
            "row.*", "verdict.lang_pred", "verdict.score", "verdict.rejected"
        )

    def verdict(self, text_col: str) -> Column:
        """Return a struct of the three prediction columns, the nearest ``centroid`` index and the text's ``size``."""
        return make_text_udf(self._judge, _PREDICTION_SCHEMA)(text_col).alias("verdict")

    def _judge(self, texts: pa.Array) -> pa.Array:
        vectors = _compute_tfidf_vectors(texts, self.idf)
        has_letter = np.array(
            [_LETTER.search(text) is not None for text in texts.to_pylist()]
        )
        similarities = _compute_cosine_similarities(vectors, self.centroids)
        nearest = similarities.argmax(axis=1)
        scores = similarities.max(axis=1).clip(0, 1) * has_letter
        languages = np.where(
            has_letter, np.array(self.languages)[nearest], UNDETERMINED
        )
        sizes = np.log2(np.maximum(vectors.sizes, 1))
        rejected = ~has_letter
        for language in self.floors.keys() & set(languages):
            in_language = languages == language
            rejected[in_language] |= scores[in_language] <= np.interp(
                sizes[in_language], *self.floors[language]
            )
        prediction = {
            "lang_pred": languages,
            "score": scores,
            "rejected": rejected,
            "centroid": nearest,
            "size": sizes,
        }
        return pa.record_batch(prediction).to_struct_array()


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring duplicates and rows with no label or no letters."""
    examples = _sample_per_language(
        docs, settings.examples_per_language, settings.max_languages
    )
    idf = np.ones(2**FEATURE_BITS, np.float32)
    num_examples = examples.count()
    model = LanguageModel(idf, np.zeros((len(idf), 1), np.float32), (UNDETERMINED,))
    if num_examples:
        model = _drop_mislabelled_centroids(
            _fit_centroids(examples, _compute_idf(examples, num_examples), settings)
        )
        model = replace(
            model,
            floors=_fit_rejection_thresholds(model, examples, settings.rejection_share),
        )
    release(examples)
    return model


def _sample_per_language(docs: DataFrame, limit: int, max_languages: int) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language.

    A hash threshold first downsamples each language to about twice the limit to keep the shuffle small. The hash
    depends only on the text and the threshold uses a distinct count, so duplicates cannot displace other texts.
    """
    labelled = docs.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    hashed = select_columns(
        labelled, ["lang", "text"], draw="xxhash64(text) / pow(2, 64) + 0.5"
    )
    counts = collect_bounded(
        aggregate(hashed, ["lang"], size="approx_count_distinct(draw)"),
        max_languages,
        "languages",
    )
    fractions = {
        language: (2 * limit + _SAMPLE_MARGIN) / count for language, count in counts
    }
    candidates = hashed.filter(
        F.col("draw") <= typed_literal(fractions, "map<string, double>")[F.col("lang")]
    )
    sample = top_n_per_group(
        aggregate(candidates, ["lang", "text"], draw="min(draw)"),
        limit,
        ["draw", "text"],
        ["lang"],
    )
    return materialize(sample.repartition(max(len(counts), 1) * 2, "lang", "rank"))


def _compute_idf(examples: DataFrame, num_examples: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(2**FEATURE_BITS, np.int64)
        for batch in batches:
            for rows in slice_text_batch(batch["text"]):
                doc_counts += np.bincount(
                    ngram_counts(batch["text"][rows]).columns, minlength=len(doc_counts)
                )
        yield pa.record_batch(
            {"ngram": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_counts = examples.select("text").mapInArrow(
        count_doc_frequencies, "ngram bigint, texts bigint"
    )
    counts = aggregate(partial_counts, ["ngram"], texts="sum(texts)").toArrow()
    doc_frequencies = np.bincount(
        counts["ngram"].to_numpy(), counts["texts"].to_numpy(), 2**FEATURE_BITS
    )
    return (1 + np.log((1 + num_examples) / (1 + doc_frequencies))).astype(np.float32)


def spherical_kmeans(batches: list[SparseRows], k: int, iterations: int) -> np.ndarray:
    """Return up to ``k`` unit centroids as columns, largest cluster first. Rows are initially assigned round-robin."""
    labels = np.arange(sum(map(len, batches))) % k
    sizes, columns, values = (
        np.concatenate(part)
        for part in zip(*((b.sizes, b.columns, b.values) for b in batches))
    )
    for _ in range(iterations):
        sums = np.bincount(
            columns * k + np.repeat(labels, sizes), values, k << FEATURE_BITS
        )
        sums = sums.reshape(-1, k).astype(np.float32)
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=0), 1e-30)
        labels = np.concatenate(
            [
                _compute_cosine_similarities(vectors, centroids).argmax(axis=1)
                for vectors in batches
            ]
        )
    nonempty_clusters, counts = np.unique(labels, return_counts=True)
    return centroids[:, nonempty_clusters[np.argsort(-counts, kind="stable")]]


def _fit_centroids(
    examples: DataFrame, idf: np.ndarray, settings: LanguageSettings
) -> LanguageModel:
    def cluster_language(group: pa.Table) -> pa.Table:
        texts = group.sort_by("rank")["text"].combine_chunks()
        vectors = [
            _compute_tfidf_vectors(texts[rows], idf) for rows in slice_text_batch(texts)
        ]
        centroids = spherical_kmeans(
            vectors, settings.centroids_per_language, settings.iterations
        )
        return pa.table({"lang": group["lang"][:1], "centroids": [centroids.tobytes()]})

    num_partitions = min(get_shuffle_partitions(examples), settings.max_languages)
    by_language = examples.repartition(num_partitions, "lang").groupBy("lang")
    fitted = sorted(
        by_language.applyInArrow(
            cluster_language, "lang string, centroids binary"
        ).collect()
    )
    centroids = [
        np.frombuffer(row.centroids, np.float32).reshape(len(idf), -1) for row in fitted
    ]
    languages = tuple(
        row.lang
        for row, language_centroids in zip(fitted, centroids)
        for _ in language_centroids.T
    )
    return LanguageModel(idf, np.hstack(centroids), languages)


def _drop_mislabelled_centroids(model: LanguageModel) -> LanguageModel:
    """Drop secondary centroids that closely match another language's primary centroid.

    Mislabelled texts form their own clusters, which would cause texts in their true language to be misclassified.
    """
    languages, primary_ids = np.unique(model.languages, return_index=True)
    similarities = model.centroids.T @ model.centroids[:, primary_ids]
    is_mislabelled = (languages[similarities.argmax(axis=1)] != model.languages) & (
        similarities.max(axis=1) > _SAME_LANGUAGE_THRESHOLD
    )
    valid_ids = np.union1d(primary_ids, np.flatnonzero(~is_mislabelled))
    return replace(
        model,
        centroids=model.centroids.take(valid_ids, 1),
        languages=tuple(model.languages[i] for i in valid_ids),
    )


def _fit_rejection_thresholds(
    model: LanguageModel, examples: DataFrame, factor: float
) -> dict[str, np.ndarray]:
    """Compute rejection thresholds per language and text size, as ``factor`` times the 10th-percentile score.

    Short texts have low cosine similarity in any language, so excerpts of the examples are used to calibrate each size.
    """
    excerpts = "transform(array(4, 16, 64, 256), n -> substring(text, int(length(text) / 2), n))"
    texts = select_columns(
        examples, ["lang"], text=f"explode(array_append({excerpts}, text))"
    )
    scored = texts.select("lang", model.verdict("text")).selectExpr(
        "lang", "verdict.*", "round(verdict.size) AS band"
    )
    percentiles = aggregate(
        scored.filter("lang = lang_pred"),
        ["lang", "band"],
        cosine="percentile(score, 0.1)",
    )
    thresholds: dict[str, list] = {}
    for language, size_bucket, similarity in sorted(percentiles.collect()):
        thresholds.setdefault(language, []).append((size_bucket, factor * similarity))
    return {language: np.array(points).T for language, points in thresholds.items()}
