"""Detect consecutively repeated word sequences, as found in spam, broken templates and looping generated text.

A dictionary of basic factors (Karp, Miller and Rosenberg 1972) assigns IDs to the word n-grams (factors) of length 1,
2, 4, ..., so that equal factors share an ID. Consider a run with minimal period q, and the power of two L with
q <= L < 2q. A factor of length L covers a full period, so within the run its next occurrence is exactly q words later.
Its occurrences within 2L thus form an arithmetic progression whose step is a candidate period. Candidates at adjacent
positions are merged, so each run is reported once and at its maximal length.

A factor that is unique in its text cannot be part of a longer repeated factor and is pruned, so the search ends after
a few rounds on ordinary prose. Texts are processed in vectorized batches, with no shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstat.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    find_run_offsets,
)
from tabstat.llm.tables import pack_row_struct
from tabstat.llm.tasks import make_text_udf

MIN_WORDS = 6
MIN_REPEATS = 4

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def with_periodic_runs(
    docs_df: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add each text's periodic ``runs`` and a ``collapsed`` text that keeps only the first period of each run.

    Words are split on ASCII whitespace and indexed from 0. A run has a ``start``, a ``length`` and a minimal
    ``period``, all measured in words. It spans at least ``min_words`` words and ``min_repeats`` periods, and cannot be
    extended in either direction. Runs may overlap or nest, and are sorted by start, then period. Removing a word also
    removes the whitespace before it; all other formatting is preserved.

    A null or empty text has no runs and collapses to an empty string. Rows are processed independently and without
    truncation, so duplicate rows get identical results and empty input gives empty output. A task needs about 100
    bytes per word of the longest text.
    """
    if min_repeats < 3:
        raise ValueError("A run needs at least three repeats.")
    runs_udf = make_text_udf(
        partial(_find_and_collapse_runs, min_words=min_words, min_repeats=min_repeats),
        _RESULT_SCHEMA,
    )
    runs_df = docs_df.select(
        pack_row_struct(docs_df, "runs", "collapsed"),
        "text",
        runs_udf("text").alias("found"),
    )
    return runs_df.select(
        "row.*",
        "found.runs",
        F.coalesce("found.collapsed", "text", F.lit("")).alias("collapsed"),
    )


def basic_factors(symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each power-of-two length that has repeats, with each factor's distance to its next occurrence (or 0)."""
    positions = np.arange(len(symbols))
    keys = symbols
    length = 1
    while True:
        order = np.argsort(keys, kind="stable")
        positions = positions[order]
        group_offsets = find_run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        if len(group_sizes) == len(positions):
            return
        distances = np.zeros(len(symbols), np.int32)
        distances[positions[:-1]] = np.diff(positions)
        distances[positions[group_offsets[1:] - 1]] = 0
        yield length, distances

        factor_ids = np.zeros(len(symbols), np.int64)
        factor_ids[positions] = np.repeat(
            np.arange(1, len(group_sizes) + 1) * (group_sizes > 1), group_sizes
        )
        positions = np.flatnonzero(
            (factor_ids[:-length] > 0) & (factor_ids[length:] > 0)
        )
        keys = factor_ids[positions] << 32 | factor_ids[positions + length]
        length = 2 * length


def find_runs(symbols: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Return the periodic runs of an integer sequence as a ``(3, n)`` array of starts, lengths and periods."""
    # A run of r periods contains at least r - 1 occurrences of a factor shorter than two periods.
    num_successors = min(min_repeats - 2, 2)
    candidates = [np.empty((3, 0), np.int64)]
    for factor_length, distances in basic_factors(symbols):
        positions = np.flatnonzero(
            (distances > factor_length // 2) & (distances <= factor_length)
        )
        positions = positions[
            distances[positions + (num_successors - 1) * distances[positions]]
            == distances[positions]
        ]
        periods = distances[positions]
        run_offsets = find_run_offsets(
            (positions - np.arange(len(positions))) << 32 | periods
        )
        first_indices = run_offsets[:-1]
        run_lengths = (
            np.diff(run_offsets)
            - 1
            + num_successors * periods[first_indices]
            + factor_length
        )
        candidates.append(
            np.array([positions[first_indices], run_lengths, periods[first_indices]])
        )
    runs = np.hstack(candidates)
    runs = runs[:, runs[1] >= np.maximum(min_words, min_repeats * runs[2])]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _find_and_collapse_runs(
    texts: pa.Array, min_words: int, min_repeats: int
) -> pa.Array:
    """Find and collapse the runs in a batch of texts. ``collapsed`` is null for texts without runs."""
    data, offsets = to_bytes_and_offsets(texts)
    word_ids, word_ends = _words(data, offsets)
    word_offsets = np.searchsorted(word_ends, offsets, "right")
    text_indices = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    # Include the text index in each symbol so that runs cannot cross text boundaries.
    starts, lengths, periods = find_runs(
        text_indices << 32 | word_ids, min_words, min_repeats
    )

    run_offsets = np.searchsorted(starts, word_offsets)
    runs = pa.StructArray.from_arrays(
        [starts - word_offsets[text_indices[starts]], lengths, periods], _RUN_FIELDS
    )
    collapsed = _remove_byte_ranges(
        data, offsets, word_ends[starts + periods - 1], word_ends[starts + lengths - 1]
    )
    changed_indices = pa.array(np.arange(len(texts)), mask=np.diff(run_offsets) == 0)
    columns = {
        "runs": pa.ListArray.from_arrays(run_offsets, runs),
        "collapsed": collapsed.take(changed_indices).cast(pa.string()),
    }
    return pa.record_batch(columns).to_struct_array()


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return each word's dictionary-encoded ID and end byte offset."""
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return (
        to_binary_array(data[in_word], lengths_to_offsets(ends - starts))
        .dictionary_encode()
        .indices.to_numpy(),
        ends,
    )


def _remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given byte ranges removed. Ranges may overlap."""
    boundaries = np.unique(np.concatenate([offsets, starts, ends]))
    num_started, num_ended = (
        np.searchsorted(np.sort(positions), boundaries[:-1], "right")
        for positions in (starts, ends)
    )
    keep_mask = num_started == num_ended
    lengths = np.diff(boundaries)
    return to_binary_array(
        data[np.repeat(keep_mask, lengths)],
        lengths_to_offsets(lengths * keep_mask)[np.searchsorted(boundaries, offsets)],
    )
