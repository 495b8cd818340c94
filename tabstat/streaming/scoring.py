"""Streaming price prediction for listings, using a saved log-log regression on area and neighbourhood list price."""

from pyspark.sql import DataFrame

from tabstat.frames import derive, select_columns
from tabstat.models.linear import fit_linear, load_prediction, save_coefficients
from tabstat.operators.cleaning import filter_allowed_values
from tabstat.plans.pricing.inputs import (
    CITY_FILTER,
    DEFAULT_LIST_PRICE,
    USD_SALES_FILTER,
    build_plausibility_filter,
)
from tabstat.streaming.runner import run_available_now, read_stream_output

PREDICTORS = ("log_area", "log_list_price")


def _with_predictors(listings: DataFrame, list_prices: DataFrame) -> DataFrame:
    return derive(
        listings.join(list_prices, "l3", "left"),
        area="coalesce(surface_total, surface_covered)",
        log_area="ln(area)",
        log_list_price=f"ln(coalesce(list_price_m2, {DEFAULT_LIST_PRICE}))",
    )


def score_listing_stream(
    listing_stream: DataFrame,
    training_listings: DataFrame,
    list_prices: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Append each incoming listing's predicted price exactly once (null without a positive area or a fitted model).

    The first run fits the model on the city's USD sales in ``training_listings``. Later runs reuse the saved model,
    so a listing's prediction does not depend on when it arrives.
    """
    spark = listing_stream.sparkSession
    model_path = f"{output_dir}/model.json"
    if load_prediction(spark, model_path) is None:
        sales_df = _with_predictors(
            filter_allowed_values(training_listings, USD_SALES_FILTER | CITY_FILTER),
            list_prices,
        ).filter(build_plausibility_filter("area"))
        save_coefficients(
            spark,
            fit_linear(
                derive(sales_df, log_price="ln(price)"), "log_price", PREDICTORS
            ),
            model_path,
        )
    predictions_df = select_columns(
        _with_predictors(listing_stream, list_prices),
        ["id"],
        price=f"exp({load_prediction(spark, model_path)})",
    )
    run_available_now(
        predictions_df.writeStream.format("parquet").option(
            "path", f"{output_dir}/prices"
        ),
        output_dir,
    )
    return read_stream_output(predictions_df, f"{output_dir}/prices")
