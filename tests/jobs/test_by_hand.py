"""Job tests with hand-computed expected results, on small synthetic inputs that are sensitive to step order."""

import pytest
from tabstat.plans.preferences.preparation import books_clean, opinions_enriched
from tabstat.plans.preferences.ratings import rating_roc_curve
from tests.support import collect_sorted_rows, to_pandas, write_tables

SALE = {
    "ad_type": "Propiedad",
    "currency": "USD",
    "l2": "Capital Federal",
    "operation_type": "Venta",
}
HOUSE = (True, False, False)
GARAGE = (False, True, False)
FLAT = (False, False, True)
OTHER = (False, False, False)

FIRST_EDITION = ("él", "ana", "sur ", "Novela", 6, [3] + [None] * 9, 2000, 0)
SECOND_EDITION = ("él", "ana", None, "Novela", 5, [None] * 10, 2010, 9)
PLACEHOLDER_BOOK = (
    None,
    "autor_desconocido",
    None,
    "generolit_desconocido",
    3,
    [None] * 10,
    2005,
    4,
)


def table(column_names: str, *rows: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(column_names.split(), row)) for row in rows]


def assert_close(actual_df, expected):
    assert collect_sorted_rows(actual_df) == [pytest.approx(row) for row in expected]


@pytest.fixture
def workbook(tmp_path):
    listings = table(
        "id l3 lat lon rooms surface_total surface_covered price luminoso terraza",
        (1, "A", -59, -36, 1, 50, 40, 100, 1),
        (1, "A", -59, -36, 1, 50, 40, 100, 1),
        (2, "A", -59, -36, 1, 50, 40, 100),
        (3, "A", -58, -35, 2, 100, 90, 200, None, 1),
        (4, "B", -57, -34, 3, 150, 140, 300, 0),
        (5, "a", -50, -40, 9, 900, 900, 900, 1),
    )
    return write_tables(
        tmp_path,
        ph_listings=listings,
        neighbourhoods=table("barrio comuna", ("A", 1), ("B", 2)),
    )


@pytest.fixture
def adverts(tmp_path):
    column_names = "id l3 property_type lat lon surface_total surface_covered price"
    listings = table(
        column_names,
        (1, "A", "Departamento", -58.0, -34.0, 100, 50, 100_000),
        (2, "A", "Departamento", -58.0, -34.0, 100, 50, 100_000),
        (3, "A", "Departamento", -58.4, -34.4, 2000, 50, 100_000),
        (4, "A", "Departamento", None, None, 40, 80, 160_000),
        (5, "B", "Casa", None, None, None, 20, 100_000),
        (6, "C", "Cochera", -59.0, -35.0, 30, None, 30_000),
        (7, "D", "Casa", -70.0, -40.0, 50, 50, 50_000),
        (8, "A", "Departamento", -58.2, -34.2, 10, 10, 200_000),
        **SALE,
    )
    unpriced_listings = table(
        column_names,
        (11, "A", "Casa", -58.5, -34.5, 30, 60),
        (12, "B"),
        (13, "C", "Departamento", -58.9, -34.9),
        (14,),
        (15, "C", "Cochera", -58.7, -34.7, 12),
    )
    patches = table(
        "patch_no id l3 surface_covered",
        (1, 12, "C"),
        (2, 12, "A"),
        (3, 12, None, 25),
        (4, 13, "D"),
    )
    prices = table("barrio precio_m2", ("A", 2100), ("b", 1), ("C", 5100))
    return write_tables(
        tmp_path,
        listings=listings,
        listings_to_price=unpriced_listings,
        listing_patches=patches,
        neighbourhood_prices=prices,
    )


@pytest.fixture
def catalogue(tmp_path):
    books = table(
        "line_no id_libro anio_edicion rating_value titulo autor genero editorial cant_votos_1 cant_votos_2",
        (1, "a", "2000", "8,5", None, "Otro", None, "SUR ", "3", "x"),
        (2, "a-2", "2010.0", "5", "ÉL", "Ana", "novela"),
        (3, "a", "1900", "10", "Later line"),
        (4, "b", "s/f", " 3 "),
    )
    return write_tables(
        tmp_path,
        books=books,
        genre_recodes=table("spelling genre", ("novela", "Novela"), ("Novela", "Otra")),
        readers=table(
            "id_lector nacimiento genero",
            (1, 1910, "femenino"),
            (2, 1980),
            (3, 1991),
            (4,),
        ),
        opinions=table(
            "id_lector id_libro label",
            (1, "a", 1),
            (1, "a", 0),
            (2, "a", 1),
            (9, "z", 1),
        ),
        opinions_to_predict=table("id_lector id_libro", (1, "b"), (9, "a")),
    )


def test_roc_curve_has_one_point_per_numeric_rating(spark, tmp_path):
    book_rows = [
        (1, "a", "7"),
        (2, "b", " 7.0 "),
        (3, "c", "9"),
        (4, "d", "8,5"),
        (5, "a", "1"),
    ]
    opinions = table(
        "id_libro label", *zip("aabcccde", [1, 0, 0, 1, 1, 0, 1, 1]), id_lector=1
    )
    tables_dir = write_tables(
        tmp_path,
        books=table("line_no id_libro rating_value", *book_rows),
        opinions=opinions,
    )
    assert_close(
        rating_roc_curve(spark, tables_dir),
        [(7, 0.7, 3, 3, 1, 1, 1 / 2), (9, 0.9, 2, 1, 2 / 3, 1 / 3, 1 / 3)],
    )


def test_books_are_imputed_from_all_rows_and_second_editions(spark, catalogue):
    assert collect_sorted_rows(books_clean(spark, catalogue)) == [
        ("a", *FIRST_EDITION),
        ("a-2", *SECOND_EDITION),
        ("b", *PLACEHOLDER_BOOK),
    ]


def test_keeps_opinions_with_unmatched_reader_or_book(spark, catalogue):
    assert collect_sorted_rows(opinions_enriched(spark, catalogue)) == [
        ("test", 1, "b", None, "femenino", 1985.5, *PLACEHOLDER_BOOK),
        ("test", 9, "a", None, None, None, *FIRST_EDITION),
        ("train", 1, "a", 0, "femenino", 1985.5, *FIRST_EDITION),
        ("train", 1, "a", 1, "femenino", 1985.5, *FIRST_EDITION),
        ("train", 9, "z", 1, *[None] * 10),
    ]
