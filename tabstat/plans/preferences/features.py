"""Feature engineering for the preference model. All encoders are fitted on training rows only.

A training row's own label leaks into its counts and profiles, so scores on rows used to fit the encoders are
optimistic. Fitting with folds avoids this target leakage by producing out-of-fold features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabstat.frames import (
    derive,
    run_in_parallel,
    create_local_dataframe,
    select_columns,
)
from tabstat.functions.expressions import column_list
from tabstat.models.profile_components import (
    ComponentsByFit,
    ProfileComponents,
    fit_components_by_fit,
    fit_profile_components,
)
from tabstat.operators.encoding import CountKey, LabelCounts, OneHot
from tabstat.operators.folds import replicate_per_fit
from tabstat.operators.profiles import Measure, Profile
from tabstat.operators.reshaping import level_column_names, numeric_columns
from tabstat.plans.preferences.inputs import (
    BOOK,
    BOOK_COLUMNS,
    LABEL,
    READER,
    READER_COLUMNS,
    load_all_opinions,
    count_opinions_per_pair,
    enrich_opinions,
    expand_training_rows,
)
from tabstat.scratch import check_broadcastable, materialize
from tabstat.sources.outputs import OutputStore
from tabstat.sources.tables import VOTE_COLUMNS

TOP_TITLES = 1500
TOP_AUTHORS = 500

# Grouping keys for the label counts. For high-cardinality keys, zero means no data and is imputed with the mean.
COUNT_KEYS = {
    "genre": CountKey(["genre"]),
    "title": CountKey(["title"], zero_as_mean=True),
    "author": CountKey(["author"], zero_as_mean=True),
    "reader_genre": CountKey([READER, "genre"]),
    "reader_author": CountKey([READER, "author"], zero_as_mean=True),
    "reader_publisher": CountKey([READER, "publisher"], zero_as_mean=True),
    "reader_year": CountKey([READER, "year_bin"]),
}

# Affinity profiles reduced with PCA: (category column, maximum number of levels, number of components).
COMPRESSED_PROFILES = {
    "title": ("title", TOP_TITLES, 2),
    "author": ("author", TOP_AUTHORS, 1),
    "publisher": ("publisher", None, 1),
    "year": ("year_bin", None, 1),
}
COMPONENT_COLUMNS = [
    f"{name}_pc{i + 1}"
    for name, (*_, count) in COMPRESSED_PROFILES.items()
    for i in range(count)
]

_PAIR_KEYS = ["subset", READER, BOOK]
_NON_FEATURE_COLUMNS = (READER, LABEL, "year", "year_bin", "copy", "fold", "fit")

_Components = dict[str, ProfileComponents | ComponentsByFit]


def _fit_one_hot_encoders(train: DataFrame) -> list[OneHot]:
    return [OneHot.fit(train, "gender", drop_first=True), OneHot.fit(train, "genre")]


def _fit_genre_profile(train: DataFrame, folds: int = 0) -> Profile:
    return Profile.fit(train, READER, "genre", LABEL, Measure.AFFINITY, folds=folds)


def _fit_components(
    train: DataFrame, names: Sequence[str], folds: int = 0
) -> _Components:
    def fit(name: str) -> ProfileComponents | ComponentsByFit:
        category, max_levels, n_components = COMPRESSED_PROFILES[name]
        profile = Profile.fit(
            train, READER, category, LABEL, Measure.AFFINITY, max_levels, folds
        )
        return (
            fit_components_by_fit(profile, n_components)
            if folds
            else fit_profile_components(profile, n_components)
        )

    return dict(
        zip(
            names,
            run_in_parallel(train.sparkSession, [partial(fit, name) for name in names]),
        )
    )


def _with_components(readers: DataFrame, components: _Components) -> DataFrame:
    for name, model in components.items():
        readers = model.transform(readers, f"{name}_pc", COMPRESSED_PROFILES[name][2])
    return readers


@dataclass(frozen=True)
class PreferenceFeatures:
    """Fitted encoders that produce the same feature columns, in the same order, for any enriched opinions."""

    counts: LabelCounts
    flags: Sequence[OneHot]
    genres: Profile
    components: _Components

    @classmethod
    def fit(cls, train: DataFrame, folds: int = 0) -> "PreferenceFeatures":
        """Fit on materialized, labelled rows from ``enrich_opinions``; with ``folds``, hold out each ``fold`` in turn.

        The one-hot encoders do not use the label and share one column layout across all folds.
        """
        fit_tasks = [
            partial(LabelCounts.fit, train, COUNT_KEYS, LABEL, folds),
            partial(_fit_one_hot_encoders, train),
            partial(_fit_genre_profile, train, folds),
            partial(_fit_components, train, list(COMPRESSED_PROFILES), folds),
        ]
        return cls(*run_in_parallel(train.sparkSession, fit_tasks))

    @property
    def affinity_names(self) -> list[str]:
        """Names of the reader's genre affinity columns, in the same order as the one-hot genre columns."""
        return level_column_names("genre", self.flags[1].levels)

    @property
    def own_affinity(self) -> str:
        """SQL expression for the reader's affinity for an encoded opinion's genre, or 0 if it is missing."""
        terms = (
            f"nvl({affinity}, 0) * {flag}"
            for affinity, flag in zip(self.affinity_names, self.flags[1].names)
        )
        return f"aggregate(array({', '.join(['0D', *terms])}), 0D, (total, term) -> total + term)"

    def with_learnt_columns(
        self, opinions: DataFrame, unseen: float | None
    ) -> DataFrame:
        """Add counts, affinities and components to materialized opinions, replicated per ``fit`` when using folds.

        Affinities default to ``unseen`` for readers with no training rows.
        """
        folds = self.counts.folds
        readers = replicate_per_fit(opinions.select(READER).distinct(), folds)
        profiles = _with_components(
            self.genres.with_columns(readers, self.flags[1].levels, unseen),
            self.components,
        )
        profiles, _ = check_broadcastable(profiles)
        return self.counts.transform(
            replicate_per_fit(opinions, folds), READER, [(profiles, self.genres.owner)]
        )

    def transform(self, opinions: DataFrame) -> tuple[DataFrame, list[str]]:
        """Encode materialized opinions, drop the raw text columns, and return the result with the feature names."""
        encoded = self.with_learnt_columns(opinions, unseen=0.0)
        for encoder in self.flags:
            encoded = encoder.transform(encoded)
        encoded = derive(
            encoded,
            **{f"votes_{i + 1}": f"votes[{i}]" for i in range(len(VOTE_COLUMNS))},
        )
        encoded = encoded.drop(
            "title", "author", "publisher", "genre", "gender", "votes"
        )
        return encoded, numeric_columns(encoded, _NON_FEATURE_COLUMNS)


def _materialize_opinions(
    spark: SparkSession, input_dir: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Materialize the opinions enriched with ``columns``; return all rows and the training subset."""
    enriched = enrich_opinions(
        spark, input_dir, load_all_opinions(spark, input_dir), columns
    )
    opinions = materialize(
        select_columns(enriched, ["subset", READER, LABEL, *columns])
    )
    return opinions, opinions.filter("subset = 'train'")


def _materialize_pairs(
    spark: SparkSession, input_dir: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return materialized reader-book pairs and training rows. Aggregates before enriching, while rows are narrow."""
    pairs = materialize(
        enrich_opinions(
            spark,
            input_dir,
            count_opinions_per_pair(load_all_opinions(spark, input_dir)),
            columns,
        )
    )
    return pairs, expand_training_rows(pairs)


def export_profile(
    profile: Profile, readers: DataFrame, name: str, outputs: OutputStore
) -> DataFrame:
    """Write a profile in wide format with its level-to-column mapping, and return it in long format."""
    levels = profile.levels()
    mapping = zip(levels, level_column_names(profile.category, levels))
    outputs.tables(
        wide=profile.with_columns(readers, levels),
        wide_columns=create_local_dataframe(
            outputs.spark, mapping, f"{profile.category} string, column string"
        ),
    )
    return profile.with_rows(readers, levels, name)


def preference_label_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode each reader-book pair as fourteen like and dislike counts, grouped by book attributes and reader."""
    pairs, train = _materialize_pairs(
        spark, input_dir, ["title", "author", "publisher", "genre", "year_bin"]
    )
    counts = LabelCounts.fit(train, COUNT_KEYS, LABEL)
    return select_columns(counts.transform(pairs, READER), [*_PAIR_KEYS, *counts.names])


def preference_dummies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode gender and genre using the levels seen in training, and write the index-to-level mapping."""
    opinions, train = _materialize_opinions(spark, input_dir, [BOOK, "gender", "genre"])
    encoded = opinions.drop(LABEL).distinct()
    mapping = []
    for encoder in _fit_one_hot_encoders(train):
        encoded = encoder.transform_to_array(encoded, f"{encoder.column}_flags").drop(
            encoder.column
        )
        mapping += [
            (f"{encoder.column}_flags", index, level)
            for index, level in enumerate(encoder.levels)
        ]
    OutputStore(spark, output_dir).table(
        "levels",
        create_local_dataframe(spark, mapping, "flags string, index int, level string"),
    )
    return encoded


def reader_genre_affinity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each reader's signed affinity for each genre, and also write the profile in wide format."""
    opinions, train = _materialize_opinions(spark, input_dir, ["genre"])
    return export_profile(
        _fit_genre_profile(train),
        opinions.select(READER).distinct(),
        "affinity",
        OutputStore(spark, output_dir),
    )


def reader_affinity_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reduce each reader's publisher and year-decile affinities to one principal component each."""
    opinions, train = _materialize_opinions(spark, input_dir, ["publisher", "year_bin"])
    return _with_components(
        opinions.select(READER).distinct(),
        _fit_components(train, ["publisher", "year"]),
    )


def reader_top_affinity_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reduce each reader's affinities for the most-rated titles and authors to three principal components."""
    opinions, train = _materialize_opinions(spark, input_dir, ["title", "author"])
    return _with_components(
        opinions.select(READER).distinct(), _fit_components(train, ["title", "author"])
    )


def preference_feature_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all preference model features, using one schema for the labelled pairs and the pairs to predict.

    Related features are packed into arrays; the ``feature_names`` table maps each array index to its feature name.
    """
    pairs, train = _materialize_pairs(
        spark, input_dir, [*READER_COLUMNS, *BOOK_COLUMNS]
    )
    encoders = PreferenceFeatures.fit(train)
    gender_encoder, genre_encoder = encoders.flags
    encoded = encoders.with_learnt_columns(pairs, unseen=None)

    array_specs = {
        "label_counts": (encoders.counts.names, "bigint"),
        "gender_flags": (gender_encoder.names, "int"),
        "genre_flags": (genre_encoder.names, "int"),
        "genre_affinities": (encoders.affinity_names, "double"),
    }
    packed = derive(
        genre_encoder.transform(gender_encoder.transform(encoded)),
        **{
            name: f"cast(array({column_list(cols)}) AS array<{dtype}>)"
            for name, (cols, dtype) in array_specs.items()
        },
        own_affinity=encoders.own_affinity,
    )
    passthrough_columns = [
        *_PAIR_KEYS,
        "likes",
        "dislikes",
        "birth_year",
        "rating",
        "votes",
    ]
    feature_groups = {"votes": VOTE_COLUMNS} | {
        name: cols for name, (cols, _) in array_specs.items()
    }
    mapping = [
        (name, index, feature)
        for name, cols in feature_groups.items()
        for index, feature in enumerate(cols)
    ]
    return OutputStore(spark, output_dir).tables(
        features=select_columns(
            packed,
            [*passthrough_columns, *array_specs, "own_affinity", *COMPONENT_COLUMNS],
        ),
        feature_names=create_local_dataframe(
            spark, mapping, "column string, index int, feature string"
        ),
    )["features"]
