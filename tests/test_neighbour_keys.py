"""Tests that keys break ties between neighbours and that long keys are excluded from the search."""

import numpy as np
from tabstat.plans.preferences import resampling
from tests.support import record_results, write_tables


def test_edited_nearest_neighbours_excludes_slugs_from_search(
    spark, monkeypatch, tmp_path
):
    schemas = record_results(
        monkeypatch,
        resampling,
        "edit_by_neighbours",
        lambda df: df.schema.simpleString(),
    )
    # All four rows have identical features, so each positive row has the negative row for "a" among its neighbours.
    tied_rows = [(1, "b", 1), (1, "b", 0), (1, "a", 1), (1, "a", 0)]
    distant_rows = [(2, slug, 1) for slug in "cdefg"] + [(2, None, 1), (None, "h", 1)]
    opinions = [
        dict(zip(("id_lector", "id_libro", "label"), row))
        for row in 2 * (tied_rows + distant_rows)
    ]
    actual = resampling.opinion_edited_neighbours(
        spark, write_tables(tmp_path, opinions=opinions)
    ).collect()
    assert len(actual) == len(tied_rows + distant_rows)
    assert {row[:3]: row.kept for row in actual} == {
        row: row[2] == 0 for row in tied_rows
    } | dict.fromkeys(distant_rows, True)
    assert "string" not in schemas[0]
