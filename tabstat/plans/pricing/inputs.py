"""Shared listing filters, valid value ranges and reference data for the pricing jobs."""

from pyspark.sql import DataFrame, SparkSession

from tabstat.frames import select_columns
from tabstat.sources.tables import read_table

# Column values that identify USD sales and the target city.
USD_SALES_FILTER = {"currency": ["USD"], "operation_type": ["Venta"]}
CITY_FILTER = {"l2": ["Capital Federal"]}

# Exclusive bounds for plausible areas and prices.
AREA_LIMITS = (5, 1400)
PRICE_LIMITS = (1, 30_000_000)

# Fallback price per square metre for neighbourhoods with no list price.
DEFAULT_LIST_PRICE = 1630

PATCHED_COLUMNS = ("l3", "property_type", "surface_covered")
FOLDS = 10
SEED = 42


def between_exclusive(expr: str, bounds: tuple[int, int]) -> str:
    """Build a SQL predicate that checks whether ``expr`` lies strictly between the ``bounds``."""
    return f"{expr} > {bounds[0]} AND {expr} < {bounds[1]}"


def build_plausibility_filter(area_column: str) -> str:
    """Build a SQL predicate that range-checks area and price to exclude placeholders and data entry errors."""
    return f"{between_exclusive(area_column, AREA_LIMITS)} AND {between_exclusive('price', PRICE_LIMITS)}"


def read_list_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the external list prices per square metre, keyed by neighbourhood (``l3``)."""
    prices = read_table(spark, input_dir, "neighbourhood_prices")
    return select_columns(prices, [], l3="barrio", list_price_m2="double(precio_m2)")
