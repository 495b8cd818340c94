"""Tests for joining opinions to readers and books. All test data is synthetic."""

from pyspark.sql import functions as F

from tabstat.plans.preferences.inputs import load_all_opinions, enrich_opinions
from tests.support import collect_sorted_rows, write_tables


def test_enrich_opinions_evaluates_input_once(cluster, tmp_path):
    input_dir = write_tables(
        tmp_path,
        opinions=[
            {"id_lector": reader_id, "id_libro": "a", "label": 1}
            for reader_id in (1, 2)
        ],
        opinions_to_predict=[{"id_lector": 1, "id_libro": "b"}],
        books=[{"line_no": 1, "id_libro": "a", "titulo": "A"}],
        readers=[{"id_lector": 1}],
        genre_recodes=[{"spelling": "x", "genre": "y"}],
    )
    row_counter = cluster.sparkContext.accumulator(0)
    count_rows_udf = F.udf(
        lambda: row_counter.add(1) or True, "boolean"
    ).asNondeterministic()
    enriched_df = enrich_opinions(
        cluster,
        input_dir,
        load_all_opinions(cluster, input_dir).filter(count_rows_udf()),
        ["title"],
    )
    assert collect_sorted_rows(enriched_df.select("id_libro", "title")) == [
        ("a", "a"),
        ("b", None),
    ]
    assert row_counter.value == 3
