"""Tests for streaming job restarts, with duplicate and late-arriving rows in later batches."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tabstat.sources.keyed_table import KeyedTable
from tabstat.streaming import jobs
from tests.support import collect_sorted_rows, write_rows, write_tables


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "arrivals").mkdir()
    return {
        "output_dir": str(tmp_path / "out"),
        "arrivals_dir": str(tmp_path / "arrivals"),
        "files_per_batch": 1,
    }


@pytest.fixture
def arrive(tmp_path):
    def write_next_file(table, *rows):
        write_rows(
            tmp_path / "arrivals" / f"{len(list(tmp_path.glob('arrivals/*')))}.parquet",
            table,
            rows,
        )

    return write_next_file


def test_district_price_stats_deduplicate_listings(spark, tmp_path, folders, arrive):
    def make_listing(id, price, l3="north"):
        return {
            "id": id,
            "l3": l3,
            "surface_total": 12.0,
            "surface_covered": 8.0,
            "price": price,
        }

    input_dir = write_tables(
        tmp_path / "in", neighbourhoods=[{"barrio": "north", "comuna": 3}]
    )
    assert jobs.stream_district_price_stats(spark, input_dir, **folders).count() == 0
    arrive(
        "ph_listings",
        make_listing(1, 100.0),
        make_listing(2, None),
        make_listing(3, 5.0, "North"),
    )
    assert collect_sorted_rows(
        jobs.stream_district_price_stats(spark, input_dir, **folders)
    ) == [(3, 1, 10, 10, 10, None, None)]
    arrive(
        "ph_listings",
        make_listing(1, 100.0),
        make_listing(4, 200.0),
        make_listing(4, 200.0),
    )
    arrive("ph_listings", make_listing(5, 300.0))
    assert collect_sorted_rows(
        jobs.stream_district_price_stats(spark, input_dir, **folders)
    ) == [(3, 3, 10, 30, 20, 100, 10)]


def test_monthly_counts_include_late_rows_and_deduplicate_reposts(
    spark, folders, arrive
):
    july = datetime(2021, 7, 31, 23, 59)
    june = datetime(2022, 6, 1)
    arrive(
        "listings",
        {"id": 1, "created_on": july},
        {"id": 2, "created_on": june, "property_type": "PH"},
        {"id": 3},
    )
    jobs.stream_monthly_listing_counts(spark, **folders)
    arrive(
        "listings",
        {"id": 4, "created_on": july},
        {"id": 5, "created_on": july, "price": 9.0},
    )
    expected = [(date(2021, 7, 1), "unknown", 2, 1), (date(2022, 6, 1), "PH", 1, 0)]
    assert (
        collect_sorted_rows(jobs.stream_monthly_listing_counts(spark, **folders))
        == expected
    )


def test_genre_affinity_recovers_from_failure_between_upsert_and_checkpoint(
    spark, tmp_path, folders, arrive, monkeypatch
):
    def write_opinions(*rows):
        arrive(
            "opinions",
            *(dict(zip(("id_lector", "id_libro", "label"), row)) for row in rows),
        )

    def merge_then_fail(table, changes, combine, original_merge=KeyedTable.merge):
        original_merge(table, changes, combine)
        raise InterruptedError

    book_genres = [("x", "poesia"), ("x", "later line"), ("y", "Ensayo")]
    books = [
        {"line_no": i, "id_libro": slug, "genero": genre}
        for i, (slug, genre) in enumerate(book_genres)
    ]
    input_dir = write_tables(
        tmp_path / "in",
        books=books,
        genre_recodes=[{"spelling": "poesia", "genre": "Poesía"}],
    )
    write_opinions((1, "x", 1), (1, "x", 1), (2, "unknown", 1), (3, "y", 0))
    jobs.stream_reader_genre_affinity(spark, input_dir, **folders)

    write_opinions((1, "y", 0), (1, "unknown", 1), (2, "x", 0), (3, "y", 0))
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(KeyedTable, "merge", merge_then_fail)
        jobs.stream_reader_genre_affinity(spark, input_dir, **folders)
    assert collect_sorted_rows(
        jobs.stream_reader_genre_affinity(spark, input_dir, **folders)
    ) == [
        (1, "Ensayo", 0, 1, 4, -0.25),
        (1, "Poesía", 2, 0, 4, 1),
        (2, "Poesía", 0, 1, 2, -0.5),
        (3, "Ensayo", 0, 2, 2, -2),
    ]


def test_price_scoring_scores_each_listing_once_with_saved_model(
    spark, tmp_path, folders, arrive
):
    common_fields = {
        "currency": "USD",
        "operation_type": "Venta",
        "l2": "Capital Federal",
    }
    sales = [
        {**common_fields, "l3": l3, "surface_total": area, "price": area * price_per_m2}
        for l3, price_per_m2 in (("dear", 3000), ("unlisted", 1630))
        for area in (30.0, 50.0, 90.0)
    ]
    prices = [{"barrio": "dear", "precio_m2": 3000}]
    input_dir = write_tables(
        tmp_path / "in", listings=sales, neighbourhood_prices=prices
    )
    arrive(
        "listings_to_price",
        {"id": 1, "l3": "dear", "surface_covered": 10.0},
        {"id": 2, "surface_total": 0.0},
    )
    jobs.stream_price_scoring(spark, input_dir, **folders)

    arrive("listings_to_price", {"id": 3, "surface_total": 100.0})
    input_dir_without_sales = write_tables(
        tmp_path / "later", neighbourhood_prices=prices
    )
    actual = collect_sorted_rows(
        jobs.stream_price_scoring(spark, input_dir_without_sales, **folders)
    )
    assert actual == [
        (1, pytest.approx(30_000)),
        (2, None),
        (3, pytest.approx(163_000)),
    ]
