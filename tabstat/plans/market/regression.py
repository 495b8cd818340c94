"""Linear regression of listing price on area and neighbourhood list price."""

from pyspark.sql import DataFrame, SparkSession

from tabstat.frames import (
    derive,
    run_in_parallel,
    create_local_dataframe,
    select_columns,
)
from tabstat.functions.distributions import with_normal_quantile
from tabstat.functions.expressions import text
from tabstat.models.linear import (
    SUMMARY_SCHEMA,
    LinearModel,
    coefficient_table,
    fit_linear,
    fit_lines,
    with_diagnostics,
)
from tabstat.operators.evaluation import regression_metrics
from tabstat.operators.joins import join_lookup
from tabstat.operators.moments import Moments, moments
from tabstat.operators.normality import shapiro_wilk
from tabstat.operators.ordering import with_positions
from tabstat.operators.reshaping import union_tagged
from tabstat.operators.sampling import with_split
from tabstat.operators.summaries import qq_points
from tabstat.plans.market.inputs import (
    VALID_AREA_FILTER,
    SEED,
    load_distinct_listings,
    load_enriched_listings,
)
from tabstat.scratch import materialize
from tabstat.sources.outputs import OutputStore
from tabstat.sources.tables import read_table

PREDICTORS = ("surface_total", "precio_m2")
TRAIN_SHARE = 0.8

# Candidate models: (target, predictors).
MODELS = {
    "simple": ("price", ("surface_total",)),
    "multiple": ("price", ("surface_total", "list_price_m2")),
    "log_simple": ("log_price", ("log_surface_total",)),
    "log_multiple": ("log_price", ("log_surface_total", "log_list_price_m2")),
}

_VARIABLES = ("price", "surface_total", "list_price_m2")
_LOG_TRANSFORMS = {f"log_{name}": f"ln({name})" for name in _VARIABLES}


def _load_priced_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    listings = load_distinct_listings(
        spark, input_dir, ["l3", "surface_total", "price"]
    )
    return listings.filter(f"price IS NOT NULL AND {VALID_AREA_FILTER}")


def _load_listings_with_list_price(spark: SparkSession, input_dir: str) -> DataFrame:
    prices = read_table(spark, input_dir, "neighbourhood_prices").withColumnRenamed(
        "barrio", "l3"
    )
    return join_lookup(_load_priced_listings(spark, input_dir), prices, ["l3"], "inner")


def neighbourhood_price_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a simple linear regression of price on total area per neighbourhood, with inferential statistics."""
    return fit_lines(
        _load_priced_listings(spark, input_dir), "price", "surface_total", ["l3"]
    )


def price_ols_coefficients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regress price on total area and list price; return coefficients, intervals, importance and collinearity."""
    return coefficient_table(
        spark,
        fit_linear(
            _load_listings_with_list_price(spark, input_dir), "price", PREDICTORS
        ),
    )


def price_ols_diagnostics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each listing's fitted price, residuals, leverage and confidence band, and flag outliers."""
    listings = _load_listings_with_list_price(spark, input_dir)
    return _diagnostics(listings, fit_linear(listings, "price", PREDICTORS))


def _diagnostics(listings: DataFrame, model: LinearModel | None) -> DataFrame:
    return select_columns(
        with_diagnostics(listings, model),
        [
            "id",
            "fitted",
            "residual",
            "leverage",
            "standardized",
            "outlier",
            "band_low",
            "band_high",
        ],
        partial_area="partial_residuals[0]",
        partial_list_price="get(partial_residuals, 1)",
    )


def price_residual_qq_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute normal Q-Q points of the standardized residuals, to check the regression's normality assumption."""
    listings = _load_listings_with_list_price(spark, input_dir)
    return qq_points(
        with_diagnostics(listings, fit_linear(listings, "price", PREDICTORS)),
        "standardized",
        "id",
    )


def _split_listings(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    """Return the training and test sets shared by all ``MODELS``."""
    positive = load_enriched_listings(spark, input_dir).filter(
        " AND ".join(f"{name} > 0" for name in _VARIABLES)
    )
    listings = materialize(
        with_split(
            select_columns(positive, ["id", *_VARIABLES]), TRAIN_SHARE, ["id"], SEED
        )
    )
    return [
        derive(listings, **_LOG_TRANSFORMS).filter(f"subset = '{name}'")
        for name in ("train", "test")
    ]


def _fit_models(train_moments: Moments) -> dict[str, LinearModel | None]:
    return {
        name: LinearModel.from_moments(train_moments, *terms)
        for name, terms in MODELS.items()
    }


def price_model_residuals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute residuals, leverage, confidence bands and Q-Q points per training row for all four price models.

    Values are on each model's own scale. Models with no unique fit or no residual variance produce no rows.
    """
    train, _ = _split_listings(spark, input_dir)
    models = _fit_models(moments(train, [*_VARIABLES, *_LOG_TRANSFORMS]))
    diagnostics = {
        name: _diagnostics(train, model if model and model.sigma > 0 else None)
        for name, model in models.items()
    }
    ranked = with_positions(
        union_tagged(diagnostics, "model"), ["residual", "id"], ["model"]
    )
    points = with_normal_quantile(
        ranked, "(position - 0.5D) / group_size", "theoretical"
    )
    return select_columns(
        points, ["model", *diagnostics["simple"].columns, "theoretical"]
    )


def price_regression_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit four linear price models on 80% of the cleaned listings and compare them on the held-out rows.

    Fit statistics are on each model's own scale. Test errors are in dollars for all four, so log-scale
    predictions are exponentiated first. Also writes the coefficients and residual normality tests.
    """
    outputs, (train, test) = OutputStore(spark, output_dir), _split_listings(
        spark, input_dir
    )
    train_moments, n_test = run_in_parallel(
        spark, [lambda: moments(train, [*_VARIABLES, *_LOG_TRANSFORMS]), test.count]
    )
    models = _fit_models(train_moments)
    null_summary = [None] * len(SUMMARY_SCHEMA.split(","))
    fit_stats = create_local_dataframe(
        spark,
        [
            (
                name,
                train_moments.n,
                n_test,
                *(model.summary() if model else null_summary),
            )
            for name, model in models.items()
        ],
        f"model string, n_train bigint, n_test bigint, {SUMMARY_SCHEMA}",
    )
    test_metrics = regression_metrics(
        _score_per_model(test, models), "price", "dollars", ["model"]
    )
    comparison = fit_stats.join(
        select_columns(test_metrics, ["model", "rmse", "mae"], test_r2="r2"),
        "model",
        "left",
    )
    coefficients = union_tagged(
        {name: coefficient_table(spark, model) for name, model in models.items()},
        "model",
    )
    residuals = _score_per_model(train, models)
    report, *_ = run_in_parallel(
        spark,
        [
            lambda: outputs.table("model_comparison", comparison),
            lambda: outputs.table("coefficients", coefficients),
            lambda: outputs.table(
                "residual_normality", shapiro_wilk(residuals, "residual", ["model"])
            ),
        ],
    )
    return report


def _score_per_model(
    listings: DataFrame, models: dict[str, LinearModel | None]
) -> DataFrame:
    """Return one row per listing and model, with the residual on the model's scale and the prediction in dollars."""
    entries = []
    for name, model in models.items():
        target = MODELS[name][0]
        fitted = model.prediction if model else "double(NULL)"
        entries.append(
            f"{text(name)}, {target} - {fitted}, {fitted if target == 'price' else f'exp({fitted})'}"
        )
    return listings.selectExpr(
        "price",
        f"stack({len(entries)}, {', '.join(entries)}) AS (model, residual, dollars)",
    )
