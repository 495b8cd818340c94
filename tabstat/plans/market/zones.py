"""Classify listings into the districts of their zone by unit price and price."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.frames import aggregate, create_local_dataframe, select_columns
from tabstat.functions.expressions import all_not_null
from tabstat.models.discriminant import Discriminant
from tabstat.operators.comparisons import box_m
from tabstat.operators.joins import join_lookup
from tabstat.operators.moments import Moments, is_singular, moments_by_segment
from tabstat.operators.sampling import with_split
from tabstat.plans.market.classification import PREDICTORS, REPORT_TRAIN_SHARE
from tabstat.plans.market.inputs import SEED, load_enriched_listings
from tabstat.scratch import materialize
from tabstat.sources.outputs import OutputStore

_TRAIN_FILTER = "subset = 'train'"
_IS_LINEAR = {"lda": True, "qda": False}


def _usable_districts(train: DataFrame) -> dict[str, dict[int, Moments]]:
    """Return the moments of districts with an invertible covariance matrix, for each zone that has at least two."""
    zones = {}
    for (zone,), districts in moments_by_segment(
        train, PREDICTORS, "comuna", ["zona"]
    ).items():
        candidates = {
            name: stats
            for name, stats in districts.items()
            if stats.n > len(PREDICTORS)
        }
        usable = {
            name: stats
            for name, stats in candidates.items()
            if not is_singular(stats.covariance)
        }
        if len(usable) > 1:
            zones[zone] = usable
    return zones


def _predict_district(zones: dict[str, dict[int, Moments]], linear: bool) -> Column:
    def add_zone_branch(fallback: Column, zone: str) -> Column:
        return F.when(
            F.col("zona") == zone, Discriminant(zones[zone], linear).predicted
        ).otherwise(fallback)

    return reduce(add_zone_branch, zones, F.lit(None).cast("int"))


def zone_discriminant_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run Box's M test for equal district covariances in each zone, and predict the district with LDA and QDA.

    Accuracy is measured on the test set of one stratified split. Districts with too few or collinear training rows
    are excluded. Also writes each district's prior and means, and a confusion matrix per model and subset.
    """
    outputs = OutputStore(spark, output_dir)
    required = ["zona", "comuna", *PREDICTORS]
    complete = select_columns(
        load_enriched_listings(spark, input_dir), ["id", *required]
    ).filter(all_not_null(required))
    listings = materialize(
        with_split(
            complete, REPORT_TRAIN_SHARE, ["id"], SEED, strata=["zona", "comuna"]
        )
    )
    zones = _usable_districts(listings.filter(_TRAIN_FILTER))
    parameters = [
        (zone, name, prior, *stats.mean)
        for zone, districts in zones.items()
        for (name, stats), prior in zip(
            districts.items(), Discriminant(districts, linear=True).priors
        )
    ]
    mean_fields = ", ".join(f"mean_{name} double" for name in PREDICTORS)
    districts = create_local_dataframe(
        spark, parameters, f"zona string, comuna int, prior double, {mean_fields}"
    )

    usable = join_lookup(listings, districts, ["zona", "comuna"], "left_semi")
    scored = usable.withColumns(
        {name: _predict_district(zones, linear) for name, linear in _IS_LINEAR.items()}
    )
    predictions = scored.unpivot(
        ["zona", "subset", "comuna"], list(_IS_LINEAR), "model", "predicted"
    )
    tables = outputs.tables(
        confusion=aggregate(predictions, predictions.columns, n="count(*)"),
        districts=districts,
    )
    correct_count_template = (
        "sum(IF(subset = 'test' AND model = '{}' AND predicted = comuna, n, 0))"
    )
    summary = aggregate(
        tables["confusion"],
        ["zona"],
        districts="int(count(DISTINCT comuna))",
        n_train=f"sum(IF(model = 'lda' AND {_TRAIN_FILTER}, n, 0))",
        n_test=f"sum(IF(model = 'lda' AND NOT {_TRAIN_FILTER}, n, 0))",
        **{name: correct_count_template.format(name) for name in _IS_LINEAR},
    )
    return select_columns(
        summary.join(
            box_m(usable.filter(_TRAIN_FILTER), PREDICTORS, "comuna", ["zona"]), "zona"
        ),
        ["zona", "districts", "n_train", "n_test", "m", "statistic", "df", "p_value"],
        **{f"{name}_accuracy": f"try_divide({name}, n_test)" for name in _IS_LINEAR},
    )
