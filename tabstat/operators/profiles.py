"""Preference profiles: how each entity, such as a reader, rates each level of a category, such as an author.

A profile is a sparse matrix stored in long format, with one row per entity and rated level. It is only pivoted
to wide format for low-cardinality categories.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstat.frames import aggregate, derive, select_columns
from tabstat.functions.expressions import all_not_null, column_list, quote
from tabstat.operators.encoding import label_counts
from tabstat.operators.folds import fit_key_columns
from tabstat.operators.joins import join_lookup, join_lookups_by_entity
from tabstat.operators.reshaping import (
    level_array,
    level_column_names,
    collect_levels,
    pivot_wide,
    with_level_index,
)
from tabstat.operators.summaries import top_levels
from tabstat.scratch import check_broadcastable, materialize


class Measure(Enum):
    """The formula that scores an entity's ratings of one level. ``activity`` is the entity's total rating count.

    SHARE is the fraction of positive ratings. AFFINITY is the number of positive minus negative ratings, weighted
    by the level's share of the entity's activity; it is signed and not bounded by 1.
    """

    SHARE = "positives / (positives + negatives)"
    AFFINITY = "double(positives - negatives) * (positives + negatives) / activity"


@dataclass(frozen=True)
class Profile:
    """A fitted profile: rating ``counts`` per profiled level, and one ``activity`` row per entity with any rating.

    With ``folds``, every entity has one profile per ``fit``, and the rows to be encoded must specify their ``fit``.
    """

    entity: str
    category: str
    measure: Measure
    counts: DataFrame
    activity: DataFrame
    top: int | None
    folds: int

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        entity: str,
        category: str,
        label: str,
        measure: Measure,
        top: int | None = None,
        folds: int = 0,
    ) -> "Profile":
        """Fit a profile on all non-null levels, or on the ``top`` most rated, which also adds their ``rank``.

        Activity always includes the ratings of null and dropped levels.
        """
        ratings = train.filter(all_not_null([entity, label]))
        fit_keys = fit_key_columns(folds)
        counts = materialize(label_counts(ratings, [entity, category], label, folds))
        activity = aggregate(
            counts, [*fit_keys, entity], activity="sum(positives + negatives)"
        )
        if top is not None:
            top_levels_df = materialize(
                top_levels(
                    counts, category, top, "positives + negatives", fit_keys
                ).drop("frequency")
            )
            counts = join_lookup(counts, top_levels_df, [*fit_keys, category], "inner")
        return cls(
            entity,
            category,
            measure,
            counts.filter(all_not_null([category])),
            activity,
            top,
            folds,
        )

    @property
    def owner(self) -> list[str]:
        """The key columns that identify one entity's profile."""
        return [*fit_key_columns(self.folds), self.entity]

    @cached_property
    def weighted_cells(self) -> DataFrame:
        """One row per entity and rated level, with its ``value`` and the entity's ``activity``."""
        return derive(
            join_lookup(self.counts, self.activity, self.owner, "inner"),
            value=self.measure.value,
        )

    @property
    def cells(self) -> DataFrame:
        """One row per entity and rated level, with its ``value``. SHARE skips the join with ``activity``."""
        return (
            derive(self.counts, value=self.measure.value)
            if self.measure is Measure.SHARE
            else self.weighted_cells
        )

    def levels(self) -> list:
        """Collect the sorted levels of a low-cardinality category."""
        return collect_levels(self.counts, self.category)

    def with_own_value(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the profile value for each row's entity and level; null if the entity never rated that level."""
        keys = [*self.owner, self.category]
        measure_inputs = {"positives": "_positives", "negatives": "_negatives"}
        lookups = [
            (
                select_columns(
                    self.counts, keys, _positives="positives", _negatives="negatives"
                ),
                keys,
            )
        ]
        if self.measure is Measure.AFFINITY:
            measure_inputs["activity"] = "_activity"
            lookups.append(
                (
                    check_broadcastable(
                        select_columns(self.activity, self.owner, _activity="activity")
                    )[0],
                    self.owner,
                )
            )
        joined = select_columns(
            join_lookups_by_entity(df, self.entity, lookups),
            [],
            _row=f"struct({column_list(df.columns)})",
            **measure_inputs,
        )
        return joined.selectExpr(
            "_row.*", f"{self.measure.value} AS {quote(output_column)}"
        )

    def with_columns(
        self, df: DataFrame, levels: Sequence, unseen_value: float | None = None
    ) -> DataFrame:
        """Add one column per level: 0 if the entity never rated it, and ``unseen_value`` for an unknown entity."""
        wide_df = pivot_wide(
            self._with_idle_entities(), self.owner, self.category, "value", levels, "0D"
        )
        level_columns = level_column_names(self.category, levels)
        joined = select_columns(
            join_lookup(df, wide_df, self.owner), [*df.columns, *level_columns]
        )
        return (
            joined
            if unseen_value is None
            else joined.fillna(unseen_value, level_columns)
        )

    def with_rows(
        self, df: DataFrame, levels: Sequence, output_column: str
    ) -> DataFrame:
        """Return the long-format equivalent of ``with_columns``, repeating each row of ``df`` once per level."""
        indexed_cells = with_level_index(
            self._with_idle_entities(), self.category, levels
        )
        value_map_expr = (
            "map_from_entries(collect_list(IF(_slot >= 0, struct(_slot, value), NULL)))"
        )
        joined = join_lookup(
            df, aggregate(indexed_cells, self.owner, _values=value_map_expr), self.owner
        )
        exploded_levels = F.posexplode(
            level_array(self.counts, self.category, levels)
        ).alias("_slot", self.category)
        value_expr = "nvl2(_values, coalesce(try_element_at(_values, _slot), 0), NULL)"
        return select_columns(
            joined.select("*", exploded_levels),
            [*df.columns, self.category],
            **{output_column: value_expr},
        )

    def _with_idle_entities(self) -> DataFrame:
        """Return ``cells`` plus a placeholder row per entity, to retain entities that rated only null or dropped levels."""
        return self.cells.unionByName(
            select_columns(self.activity, self.owner), allowMissingColumns=True
        )
