"""Small, fully synthetic input tables with a known signal and a wide range of edge cases.

The data includes nulls, duplicates, zeros and orphaned foreign keys. It is also skewed: a third of the properties
are copies with different ids, one book has a third of the opinions, and one opinion is duplicated 100 times.
"""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np

from tabstat.sources.tables import KEYWORDS, VOTE_COLUMNS
from tests.support import write_tables

# Each neighbourhood's district and price per square metre.
NEIGHBOURHOODS = {
    "Añil": (5, 1700),
    "Brezo": (10, 1400),
    "Cardo": (10, 1500),
    "Dalia": (11, 1650),
    "Encina": (14, 2100),
}
GENRES = ("Poesía", "poesia", "Novela, negra", "Ensayo", "ensayo", "Viajes.")


def build_tables(output_dir: Path) -> str:
    """Write all input tables and return their directory."""
    rng = np.random.default_rng(7)
    properties = _inject_nulls(rng, [_make_property(rng, i) for i in range(420)])
    duplicate_property = _make_property(rng, 0) | {
        "l3": "Dalia",
        "lon": -34.6,
        "surface_total": 90.0,
        "surface_covered": 70.0,
    }
    properties += [
        duplicate_property | {"id": i} for i in range(1000, 1210)
    ] + properties[:15]
    listings = _inject_nulls(rng, [_make_advert(rng, i) for i in range(500)])
    books, quality_by_book = _make_books(rng)
    opinions, unlabelled_opinions = _make_opinions(rng, quality_by_book)
    readers = [
        {
            "id_lector": i,
            "genero": ("femenino", "masculino")[i % 2],
            "nacimiento": 1950 + i % 50 if i % 9 else 1910,
        }
        for i in range(110)
    ]
    return write_tables(
        output_dir,
        ph_listings=properties,
        listings=listings
        + [listing | {"id": -listing["id"] - 1} for listing in listings[:40]],
        listings_to_price=_inject_nulls(
            rng, [_make_advert(rng, i) | {"price": None} for i in range(120)]
        ),
        listing_patches=[
            {"patch_no": 1, "id": 3, "l3": "Cardo", "surface_covered": 63.0},
            {"patch_no": 2, "id": 3, "l3": "Encina", "property_type": "Casa"},
            {"patch_no": 3, "id": 4},
            {"patch_no": 4, "id": 99_999, "l3": "Añil"},
        ],
        neighbourhoods=[
            {
                "barrio": name,
                "barrio_corregido": name,
                "comuna": comuna,
                "zona": "Norte",
            }
            for name, (comuna, _) in (NEIGHBOURHOODS | {"Deshabitado": (1, 0)}).items()
        ],
        neighbourhood_prices=[
            {"barrio": name, "precio_m2": price}
            for name, (_, price) in list(NEIGHBOURHOODS.items())[1:]
        ],
        opinions=opinions,
        opinions_to_predict=unlabelled_opinions,
        readers=_inject_nulls(rng, readers),
        books=_inject_nulls(rng, books),
        genre_recodes=[
            {"spelling": "poesia", "genre": "Poesía"},
            {"spelling": "Poesía", "genre": "Verso"},
        ],
    )


def _inject_nulls(rng: np.random.Generator, rows: list[dict]) -> list[dict]:
    key_columns = ("id", "id_lector", "id_libro", "line_no")
    return [
        {
            name: value
            for name, value in row.items()
            if name in key_columns or rng.random() > 0.03
        }
        for row in rows
    ]


def _make_property(rng: np.random.Generator, listing_id: int) -> dict:
    neighbourhood = str(
        rng.choice([*NEIGHBOURHOODS, "BREZO "], p=[0.06, 0.2, 0.15, 0.2, 0.35, 0.04])
    )
    area = float(
        np.rint(rng.lognormal(4.4, 0.45) * (5 if listing_id % 70 == 69 else 1))
    )
    rooms = max(int(area / 28 + rng.normal()), 1)
    return {
        "id": listing_id,
        "l3": neighbourhood,
        "lat": rng.normal(-58.45, 0.05),
        "lon": rng.normal(-34.6, 0.05) if listing_id % 83 else 0.0,
        "rooms": rooms,
        "bedrooms": max(rooms - int(rng.integers(0, 3)), 0),
        "bathrooms": int(rng.integers(1, 4)),
        "surface_total": {11: 0.0, 12: area * 1000}.get(listing_id % 100, area),
        "surface_covered": float(np.rint(area * rng.uniform(0.6, 1.05))),
        "price": float(
            np.rint(
                area
                * NEIGHBOURHOODS.get(neighbourhood, (0, 1600))[1]
                * rng.lognormal(0, 0.2)
                / 1000
            )
            * 1000
        ),
        **{keyword: int(rng.random() < 0.3) for keyword in KEYWORDS},
    }


def _make_advert(rng: np.random.Generator, listing_id: int) -> dict:
    return _make_property(rng, listing_id) | {
        "ad_type": "Propiedad",
        "created_on": datetime(2021, 7, 1) + timedelta(hours=17 * listing_id),
        "l2": "Capital Federal" if listing_id % 17 else "Costa",
        "currency": "USD" if listing_id % 19 else "usd",
        "operation_type": "Venta" if listing_id % 23 else "Alquiler",
        "property_type": ("Departamento", "Casa", "Departamento", "Cochera", "PH")[
            listing_id % 5
        ],
        "description": ("", "Muy LUMINOSO,\ncon galería", "x" * 20_000 + " terrazas")[
            listing_id % 3
        ],
    }


def _make_books(rng: np.random.Generator) -> tuple[list[dict], dict[str, float]]:
    quality_by_book = {
        f"libro-{i // 2}x{'-2' * (i % 2)}": rng.normal() for i in range(160)
    }
    rows = [
        {
            "id_libro": slug,
            "titulo": f"Título {i // 2}" if i % 14 else None,
            "autor": (str.upper if i % 5 else str)(f"Autora Ñ{rng.integers(45)}"),
            "genero": GENRES[rng.integers(len(GENRES))],
            "editorial": f"Casa {rng.integers(25)}",
            "anio_edicion": {0: "s/f", 1: " 2004.0", 2: "19??"}.get(
                i % 20, str(rng.integers(1990, 2020))
            ),
            "rating_value": f"{np.clip(6 + 1.5 * quality, 1, 10):.1f}".replace(
                ".", "." if i % 25 != 3 else ","
            ),
            **{
                name: str(rng.poisson(np.exp(quality * (rating - 5) / 5)))
                for rating, name in enumerate(VOTE_COLUMNS)
            },
        }
        for i, (slug, quality) in enumerate(quality_by_book.items())
    ]
    rows += [row | {"autor": "Segunda línea", "rating_value": "1"} for row in rows[:8]]
    return [row | {"line_no": i} for i, row in enumerate(rows)], quality_by_book | {
        "sin-ficha": 0.0
    }


def _make_opinions(
    rng: np.random.Generator, quality_by_book: dict[str, float]
) -> tuple[list[dict], list[dict]]:
    def sample_pair(min_reader_id: int) -> tuple[int, str]:
        reader_id = (
            30
            if rng.random() < 0.1
            else int(rng.integers(min_reader_id, min_reader_id + 110))
        )
        return reader_id, (
            "libro-1x"
            if rng.random() < 1 / 3
            else str(rng.choice(list(quality_by_book)))
        )

    labelled = [
        {
            "id_lector": reader_id,
            "id_libro": book_id,
            "label": int(0.5 + 2 * quality_by_book[book_id] + rng.normal() > 0),
        }
        for reader_id, book_id in (sample_pair(0) for _ in range(2400))
    ]
    unlabelled = [
        {"id_lector": reader_id, "id_libro": book_id}
        for reader_id, book_id in sorted({sample_pair(10) for _ in range(400)})
    ]
    return labelled + [labelled[5]] * 100, unlabelled
