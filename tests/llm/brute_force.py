"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
import string
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import xxhash

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def weighted_simhash(term_weights: dict[str, int]) -> int:
    """Return the unsigned SimHash fingerprint of the weighted terms."""
    hashes = np.array(
        [xxhash.xxh64_intdigest(term.encode(), 42) for term in term_weights], np.uint64
    )
    signs = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int) * 2 - 1
    return sum(
        1 << int(bit)
        for bit in np.flatnonzero(
            np.array(list(term_weights.values()), int) @ signs > 0
        )
    )


def word_simhash(text: str | None) -> int:
    """Return the SimHash of the words, each weighted by its length (capped at 12) times its count (capped at 3)."""
    counts = Counter(re.findall(r"[^\W_]+", (text or "").lower()))
    return weighted_simhash(
        {word: min(len(word), 12) * min(count, 3) for word, count in counts.items()}
    )


def shingle_simhash(text: str | None) -> int:
    """Return the SimHash of the three-word shingles, each weighted by its count."""
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))
    starts = range(max(len(words) - 2, 1) if words else 0)
    return weighted_simhash(
        Counter(" ".join(words[start : start + 3]) for start in starts)
    )


def find_pairs_within_radius(
    fingerprints: Iterable[int], radius: int
) -> set[tuple[int, int]]:
    """Return all (smaller, larger) pairs of distinct fingerprints within Hamming distance ``radius``."""
    values = sorted(set(fingerprints))
    bits = np.array([value % 2**64 for value in values], np.uint64)
    return {
        (values[i], values[j])
        for j in range(len(values))
        for i in np.flatnonzero(np.bitwise_count(bits[:j] ^ bits[j]) <= radius)
    }


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def find_repeated_spans(
    texts: Sequence[str | None], length: int
) -> list[list[tuple[int, int]]]:
    """For each text in order, return the maximal byte spans covered by previously seen ``length``-byte substrings."""
    seen, spans = set(), []
    for data in ((text or "").encode() for text in texts):
        doc_spans = []
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                doc_spans.append(
                    (
                        (
                            doc_spans.pop()[0]
                            if doc_spans and doc_spans[-1][1] >= start
                            else start
                        ),
                        start + length,
                    )
                )
            seen.add(data[start : start + length])
        spans.append(doc_spans)
    return spans


def remove_spans(text: str | None, spans: Sequence[tuple[int, int]]) -> bytes:
    """Return the UTF-8 encoded text with the given byte spans removed."""
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def nearest(
    vectors: dict[int, np.ndarray], query_id: int, k: int
) -> list[tuple[float, int]]:
    """Return (distance, id) for the query vector's k nearest neighbours, excluding itself."""
    candidates = (
        (float(np.linalg.norm(vector - vectors[query_id])), vector_id)
        for vector_id, vector in vectors.items()
        if vector_id != query_id
    )
    return sorted(candidates)[:k]


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_periodic_runs(
    words: Sequence, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every periodic run by checking each period at each position."""
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i + period - start >= max(min_words, min_repeats * period):
                    period_by_span.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(
    words: Sequence[str], runs: Iterable[tuple[int, int, int]]
) -> list[str]:
    """Drop every word that falls inside a run after that run's first period."""
    drop_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in drop_indices]


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the text."""
    return hashlib.sha256(text.encode()).hexdigest()


def summarize_runs(words: Sequence[str]) -> tuple:
    """Return the run count, stats for the most repetitive run, and digests of the runs and the collapsed text."""
    runs = find_periodic_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    return (
        len(runs),
        *top_run_stats,
        sha256(serialized_runs),
        sha256(" ".join(collapse_runs(words, runs))),
    )


def group_conversations(rows: Iterable[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Group (id, turn, role, text) rows into an ordered list of (role, text) turns per conversation."""
    normalized_rows = [
        (conversation_id, turn is not None, turn or 0, role or "", text or "")
        for conversation_id, turn, role, text in rows
    ]
    conversations = {}
    for conversation_id, _, _, role, text in sorted(
        row for row in normalized_rows if row[0] is not None
    ):
        conversations.setdefault(conversation_id, []).append((role, text))
    return conversations


def build_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Build the prefix trie one conversation at a time and return its nodes as sorted rows."""
    nodes = {}
    for conversation_id, turns in sorted(conversations.items()):
        parent = None
        for depth, turn in enumerate([("", ""), *turns]):
            new_node = SimpleNamespace(
                depth=depth,
                parent=parent,
                chars=len(turn[1]),
                members=[],
                ends=[],
                below=[],
            )
            parent = nodes.setdefault((id(parent), turn), new_node)
            parent.members.append(conversation_id)
        parent.ends.append(str(conversation_id))
    rows = []
    for node in reversed(nodes.values()):
        leaf_count = sum(leaf_count for leaf_count, _ in node.below) or 1
        saved_chars = (len(node.members) - 1) * node.chars + sum(
            saved_chars for _, saved_chars in node.below
        )
        if node.parent:
            node.parent.below.append((leaf_count, saved_chars))
        id_fields = node.members[0], node.depth, node.parent and node.parent.members[0]
        rows.append(
            (
                *id_fields,
                len(node.members),
                len(node.below),
                leaf_count,
                saved_chars,
                sha256(",".join(node.ends)),
            )
        )
    return sorted(rows)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_high_confidence_pii(text: str | None) -> list[tuple[str, int, int]]:
    """Return (type, start, end) for regex-matched emails, IPv4 addresses, cards and international phone numbers."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, _: max(map(float, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda _, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def _multiplicative_hash(
    values: Iterable[int], seed: int, multiplier: int, bits: int
) -> int:
    return reduce(lambda acc, value: (acc + value) * multiplier % 2**bits, values, seed)


def _l2_normalize(vector: dict) -> dict:
    norm = math.hypot(*vector.values())
    return {key: value / norm for key, value in vector.items()}


def character_ngrams(text: str) -> Counter:
    """Count hashed lowercase character n-grams (n = 1 to 3), collapsing each run of non-letters into one separator."""
    normalized = re.sub(r"[\W\d_]+", "\0", f" {text.lower()} ")
    ngrams = (
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    )
    return Counter(
        _multiplicative_hash(map(ord, ngram), 1, 0x9E3779B1, 32) >> 16
        for ngram in ngrams
        if ngram != "\0"
    )


def train_centroids(
    texts_by_language: dict[str, list[str]],
) -> Callable[[str], tuple[float, str]]:
    """Fit a TF-IDF centroid per language and return a function giving a text's best (cosine similarity, language)."""
    texts = [
        text for language_texts in texts_by_language.values() for text in language_texts
    ]
    doc_frequencies = Counter(
        ngram for text in texts for ngram in character_ngrams(text)
    )

    def vectorize(text: str) -> Counter:
        idf = {
            ngram: 1 + math.log((1 + len(texts)) / (1 + doc_frequencies[ngram]))
            for ngram in character_ngrams(text)
        }
        return Counter(
            _l2_normalize(
                {
                    ngram: (1 + math.log(n)) * idf[ngram]
                    for ngram, n in character_ngrams(text).items()
                }
            )
        )

    def cosine_similarity(text: str, centroid: dict) -> float:
        return sum(
            value * centroid.get(ngram, 0) for ngram, value in vectorize(text).items()
        )

    centroids = {
        language: _l2_normalize(sum(map(vectorize, language_texts), Counter()))
        for language, language_texts in texts_by_language.items()
    }
    return lambda text: max(
        (cosine_similarity(text, centroid), language)
        for language, centroid in centroids.items()
    )


def word_features(text: str) -> dict[int, float]:
    """Return the intercept and L2-normalized square-root counts of the text's features.

    The features are hashed unigrams and bigrams, consecutive duplicate tokens and repeated bigrams.
    """
    multiplier, tokens = 0x9E3779B97F4A7C15, []
    for token in re.findall(
        rb"[A-Za-z0-9\x80-\xff]+|\n+|[^A-Za-z0-9\x80-\xff\s]+", text.encode()
    ):
        token_hash = _multiplicative_hash(reversed(token), 0, multiplier, 64)
        tokens.append(token_hash ^ token_hash >> 32)
    bigrams = list(pairwise(tokens))
    counts = Counter(
        max(_multiplicative_hash(ngram, 0, multiplier, 64) >> 46, 3)
        for ngram in [*zip(tokens), *bigrams]
    )
    counts += Counter(
        {0: 1, 1: sum(a == b for a, b in bigrams), 2: len(bigrams) - len(set(bigrams))}
    )
    return _l2_normalize({feature: math.sqrt(n) for feature, n in counts.items()}) | {
        0: 1
    }


def train_ftrl(examples: Iterable[tuple[dict, int]], params) -> Callable[[dict], float]:
    """Apply one FTRL-Proximal update (McMahan et al. 2013) per example and return the scoring function."""
    z, n = Counter(), Counter()

    def compute_weight(i: int) -> float:
        thresholded = math.copysign(max(abs(z[i]) - params.l1, 0), z[i])
        return -thresholded / (
            (params.beta + math.sqrt(n[i])) / params.alpha + params.l2
        )

    def score(features: dict) -> float:
        return 1 / (
            1
            + math.exp(-sum(compute_weight(i) * value for i, value in features.items()))
        )

    for features, label in examples:
        error = score(features) - label
        for i, gradient in ((i, error * value) for i, value in features.items()):
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / params.alpha * compute_weight(i)
            n[i] += gradient**2
    return score
