"""Schemas and readers for the input tables, which are stored in one directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

# Keywords whose presence in a listing's text is recorded in the workbooks as 0/1 indicator columns.
KEYWORDS = (
    "luminoso",
    "reciclado",
    "expensas",
    "espectacular",
    "quincho",
    "terraza",
    "escalera",
    "galeria",
)

# Book catalogue columns holding the vote count for each rating from 1 to 10.
VOTE_COLUMNS = tuple(f"cant_votos_{rating}" for rating in range(1, 11))

FILES_PER_BATCH = 1000

_LISTING_SCHEMA = """id bigint, ad_type string, created_on timestamp_ntz, l1 string, l2 string, l3 string,
    lat double, lon double, rooms int, bedrooms int, bathrooms int, surface_total double, surface_covered double,
    currency string, property_type string, operation_type string, title string, description string, price double"""

SCHEMAS = {
    "listings": _LISTING_SCHEMA,
    "listings_to_price": _LISTING_SCHEMA,
    "ph_listings": f"""id bigint, l3 string, lat double, lon double, rooms int, bedrooms int, bathrooms int,
        surface_total double, surface_covered double, price double, {", ".join(f"{word} int" for word in KEYWORDS)}""",
    "listing_files": "file_id bigint, file_name string, content binary",
    "listing_patches": "patch_no bigint, id bigint, l3 string, property_type string, surface_covered double",
    "neighbourhoods": "barrio string, barrio_corregido string, comuna int, zona string",
    "neighbourhood_prices": "barrio string, precio_m2 int",
    "opinions": "id_lector bigint, id_libro string, label int",
    "opinions_to_predict": "id_lector bigint, id_libro string",
    "readers": "id_lector bigint, nombre string, genero string, vive_en string, nacimiento int",
    "books": f"""line_no bigint, id_libro string, titulo string, autor string, genero string, editorial string,
        anio_edicion string, rating_value string, best_rating string, worst_rating string, rating_count string,
        {", ".join(f"{name} string" for name in VOTE_COLUMNS)}""",
    "genre_recodes": "spelling string, genre string",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` using the schema of table ``name``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
