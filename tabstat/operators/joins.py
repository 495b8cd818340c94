"""Skew-tolerant joins for data in which a single key has a large share of the rows."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tabstat.frames import (
    aggregate,
    derive,
    select_columns,
    get_shuffle_partitions,
    get_column_type,
)
from tabstat.functions.expressions import all_not_null, column_list, quote
from tabstat.scratch import check_broadcastable, is_broadcastable_by_estimate

# Keys above this fraction of the rows are salted. Milder skew is left to adaptive query execution (AQE).
HOT_KEY_SHARE = 0.001

# Salt values are hash-partitioned, so several are needed per task to balance the load.
_SALTS_PER_TASK = 16

# Approximate number of wide fact rows, plus their unioned lookup rows, that a task can sort without spilling.
FACTS_PER_TASK = 250_000


def join_lookup(
    facts: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup_df``, a lookup table with few rows per join key.

    A lookup within the session's broadcast threshold is broadcast, so the facts aren't shuffled. Otherwise both
    sides are shuffled, with hot keys salted across all tasks. Without join keys, ``lookup_df`` must have at most
    one row and becomes a scalar subquery. ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'.

    Detecting hot keys requires a scan of the facts. If they are expensive to compute, pass a cheaper DataFrame
    with the same hot keys as ``skewed_like``; it does not affect the result.
    """
    return join_lookups(facts, [(lookup_df, on)], how, skewed_like)


def join_lookups(
    facts: DataFrame,
    lookups: Iterable[tuple[DataFrame, Sequence[str]]],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Apply ``join_lookup`` for several lookup tables whose join keys are all columns of ``facts``."""
    join_specs = [
        (*check_broadcastable(lookup_df), tuple(on)) if on else (lookup_df, True, ())
        for lookup_df, on in lookups
    ]
    hot_keys = _find_hot_keys(
        facts if skewed_like is None else skewed_like,
        {on for _, can_broadcast, on in join_specs if not can_broadcast},
    )
    for lookup_df, can_broadcast, on in join_specs:
        if not on:
            scalar_subquery = lookup_df.selectExpr("struct(*)").scalar()
            facts = facts.withColumn("_single", scalar_subquery).selectExpr(
                "* EXCEPT (_single)", "_single.*"
            )
        elif can_broadcast:
            facts = facts.join(F.broadcast(lookup_df), list(on), how)
        else:
            facts = _salted_join(facts, lookup_df, on, how, hot_keys[on])
    return facts


def join_lookups_by_entity(
    facts: DataFrame, entity: str, lookups: Iterable[tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Left-join materialized facts to any number of lookups with unique keys, shuffling the facts at most twice.

    Lookups whose keys exclude ``entity`` describe the fact's item. They are joined to the distinct items, then back to the
    facts. Lookups whose keys include ``entity`` are co-partitioned by it. Both partition counts scale with the fact count.
    """
    broadcast_lookups = []
    item_lookups = []
    entity_lookups = []
    for lookup_df, on in lookups:
        (
            broadcast_lookups
            if is_broadcastable_by_estimate(lookup_df)
            else entity_lookups if entity in on else item_lookups
        ).append((lookup_df, list(on)))
    if not item_lookups and not entity_lookups:
        return join_lookups(facts, broadcast_lookups)
    num_partitions = max(
        get_shuffle_partitions(facts), math.ceil(facts.count() / FACTS_PER_TASK)
    )
    joined = (
        _join_item_lookups(facts, item_lookups, num_partitions)
        if item_lookups
        else facts
    )
    if entity_lookups:
        joined = _join_copartitioned_lookups(
            joined, facts, entity, entity_lookups, num_partitions
        )
    return join_lookups(joined, broadcast_lookups)


def _join_item_lookups(
    facts: DataFrame,
    lookups: Sequence[tuple[DataFrame, list[str]]],
    num_partitions: int,
) -> DataFrame:
    item_columns = sorted({name for _, on in lookups for name in on})
    # Struct equality is null-safe for the fields inside. A leading hash column speeds up the sort.
    key_exprs = {
        "_item_hash": f"hash({column_list(item_columns)})",
        "_item": f"struct({column_list(item_columns)})",
    }
    items = join_lookups(
        select_columns(facts, item_columns).distinct(), lookups, skewed_like=facts
    )
    keyed_facts, (lookup_df, can_broadcast) = derive(facts, **key_exprs).drop(
        *item_columns
    ), check_broadcastable(derive(items, **key_exprs).drop(*item_columns))
    if can_broadcast:
        joined = keyed_facts.join(F.broadcast(lookup_df), list(key_exprs), "left")
    else:
        joined = _salted_join(
            keyed_facts,
            lookup_df,
            list(key_exprs),
            "left",
            _find_hot_keys(keyed_facts, {tuple(key_exprs)})[tuple(key_exprs)],
            num_partitions,
        )
    return select_columns(
        joined.select("*", "_item.*"),
        [*facts.columns, *lookup_df.drop(*key_exprs).columns],
    )


def _join_copartitioned_lookups(
    joined: DataFrame,
    facts: DataFrame,
    entity: str,
    lookups: Sequence[tuple[DataFrame, list[str]]],
    num_partitions: int,
) -> DataFrame:
    """Join lookups co-partitioned by entity and salt, replicating a hot entity's rows only to the salts that need them.

    Joining on additional columns would shuffle again, so those lookups are unioned with the facts and resolved by a window.
    """
    is_hot = _key_hash_predicate(
        [quote(entity)], _find_hot_keys(facts, {(entity,)})[entity,]
    )
    partition_keys = [entity, "_salt"]
    salt = f"IF({is_hot}, int(pmod(xxhash64({column_list(facts.columns)}), {_SALTS_PER_TASK * num_partitions})), 0)"
    combined = derive(joined, _salt=salt)
    window_lookup_keys = {}
    direct_lookups = []
    for lookup_df, on in lookups:
        lookup_df = derive(
            lookup_df,
            **{
                entity: f"try_cast({quote(entity)} AS {get_column_type(facts, entity)})"
            },
        )
        hot_lookup = (
            select_columns(facts.where(is_hot), on, _salt=salt)
            .distinct()
            .join(lookup_df.where(is_hot), on)
        )
        salted_lookup = derive(
            lookup_df.where(f"{all_not_null(on)} AND ({is_hot}) IS NOT TRUE"), _salt="0"
        ).unionByName(hot_lookup)
        if on == [entity]:
            direct_lookups.append(salted_lookup)
        else:
            window_lookup_keys[name := f"_entry{len(window_lookup_keys)}"] = on
            packed_lookup = select_columns(
                salted_lookup,
                [*on, "_salt"],
                **{name: f"struct({column_list(lookup_df.drop(*on).columns)})"},
            )
            combined = combined.unionByName(packed_lookup, allowMissingColumns=True)
    combined = combined.repartition(num_partitions, *map(quote, partition_keys))
    for name, on in window_lookup_keys.items():
        # Leading with the entity keeps rows nearly sorted between windows, and the joins below need no extra sort.
        resolved = f"first({name}, true) OVER (PARTITION BY {column_list(dict.fromkeys([*partition_keys, *on]))})"
        combined = (
            derive(combined, _is_fact=f"{name} IS NULL", **{name: resolved})
            .where("_is_fact")
            .drop("_is_fact")
        )
    resolved = combined.select(
        *map(quote, joined.columns),
        "_salt",
        *(f"{name}.*" for name in window_lookup_keys),
    )
    for salted_lookup in direct_lookups:
        resolved = resolved.join(salted_lookup, partition_keys, "left")
    return resolved.drop("_salt")


def _key_hash_predicate(keys: Sequence[str], hashes: Sequence[int]) -> str:
    return f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{value}L' for value in hashes) or 'NULL'})"


def _find_hot_keys(
    facts: DataFrame, keys: set[tuple[str, ...]]
) -> dict[tuple[str, ...], list[int]]:
    """Return up to ``1 / HOT_KEY_SHARE`` hashes per join key: all values above that share, plus possible false positives."""
    if not keys:
        return {}
    hashes = select_columns(
        facts,
        [],
        **{f"key{i}": f"xxhash64({column_list(on)})" for i, on in enumerate(keys)},
    )
    return dict(zip(keys, hashes.freqItems(hashes.columns, HOT_KEY_SHARE).collect()[0]))


def _salted_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    hot_hashes: Sequence[int],
    min_tasks: int = 1,
) -> DataFrame:
    def build_hot_key_predicate(side: DataFrame) -> str:
        # Equal keys have equal hashes only if they have the same type.
        casts = {
            key: f"try_cast({quote(key)} AS {get_column_type(facts, key)})"
            for key in on
        }
        keys = [
            (
                quote(key)
                if get_column_type(side, key) == get_column_type(facts, key)
                else casts[key]
            )
            for key in on
        ]
        return _key_hash_predicate(keys, hot_hashes)

    # Salting by source partition ID distributes even duplicate rows and is deterministic across task retries.
    num_salts = max(get_shuffle_partitions(facts), min_tasks)
    salted_facts = derive(
        facts,
        _salt=f"IF({build_hot_key_predicate(facts)}, spark_partition_id() % {num_salts}, 0)",
    )
    replicated_lookup = derive(
        lookup_df,
        _salt=f"explode(sequence(0, IF({build_hot_key_predicate(lookup_df)}, {num_salts - 1}, 0)))",
    )
    if num_salts > get_shuffle_partitions(facts):
        salted_facts, replicated_lookup = (
            side.repartition(num_salts, *map(quote, on), "_salt")
            for side in (salted_facts, replicated_lookup)
        )
    return salted_facts.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], /, **expressions: str
) -> DataFrame:
    """Add group-level aggregates to every row. Unlike a window, this never moves a whole group into one task."""
    return join_lookup(df, aggregate(df, by, **expressions), by)


def key_overlap(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every key in either table with its row counts ``n_left`` and ``n_right``.

    Filter the result to get the intersection or either difference of the key sets.
    """
    tagged = select_columns(left, keys, _left="true").unionByName(
        select_columns(right, keys, _left="false")
    )
    return aggregate(
        tagged, keys, n_left="count_if(_left)", n_right="count_if(NOT _left)"
    )


def salt_large_groups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    row_key: str,
    slice_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a join or cogroup in which a key may have any number of rows in ``left``.

    Both sides get a salt column ``_slice``. Each key's left rows are hashed on ``row_key`` into slices of about
    ``slice_rows`` rows, and its right rows are replicated to each slice. Unmatched right rows are dropped.
    """
    slice_counts = aggregate(left, keys, _slices=f"int(ceil(count(*) / {slice_rows}))")
    left = derive(
        join_lookup(left, slice_counts, keys, "inner"),
        _slice=f"int(pmod(xxhash64({row_key}), _slices))",
    )
    right = derive(
        join_lookup(right, slice_counts, keys, "inner"),
        _slice="explode(sequence(0, _slices - 1))",
    )
    return left.drop("_slices"), right.drop("_slices")


def cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str], min_tasks: int = 1
) -> PandasCogroupedOps:
    """Cogroup for compute-intensive work. The explicit repartition stops Spark from coalescing small partitions."""
    num_partitions = max(get_shuffle_partitions(left), min_tasks)
    left_groups, right_groups = (
        side.repartition(num_partitions, *keys).groupBy(*keys) for side in (left, right)
    )
    return left_groups.cogroup(right_groups)
