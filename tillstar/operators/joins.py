"""Skew-resistant many-to-one joins, using broadcasts and hot key salting."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.frames import coalesce_to_cores, get_shuffle_partitions
from tillstar.operators.sizing import size_up

JoinKey = str | tuple[str, ...]

# Keys with at least this fraction of the rows are salted. Milder skew is left to AQE.
HOT_KEY_FRACTION = 0.005
# Large enough to detect every hot key, small enough for one task to merge thousands of sketches.
_SKETCH_COUNTERS = 1000


def _key_columns(key: JoinKey) -> tuple[str, ...]:
    return (key,) if isinstance(key, str) else key


def _key_hash(df: DataFrame, key: JoinKey) -> Column:
    # An int and a bigint hash differently, so cast both join sides to the key types of df.
    return xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in _key_columns(key))
    )


def _find_hot_key_hashes(
    df: DataFrame, keys: Sequence[JoinKey]
) -> dict[JoinKey, list[int]]:
    """Find up to ``1 / HOT_KEY_FRACTION`` hot value hashes per join key in a single pass."""
    if not keys:
        return {}
    sketch_args = lit(int(1 / HOT_KEY_FRACTION)), lit(_SKETCH_COUNTERS)
    sketches = [
        call_function("approx_top_k", _key_hash(df, key), *sketch_args) for key in keys
    ]
    row_count, *top_values = (
        coalesce_to_cores(df).agg(F.count(lit(1)), *sketches).first()
    )
    return {
        key: [value for value, count in counts if count >= HOT_KEY_FRACTION * row_count]
        for key, counts in zip(keys, top_values)
    }


def left_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key_cols: Sequence[str],
    match_nulls: bool = False,
) -> DataFrame:
    """Left join on identically named columns, using null-safe equality if ``match_nulls`` is set."""
    if not match_nulls:
        return left_df.join(right_df, list(key_cols), "left")
    aliases = {name: f"_found_{name}" for name in key_cols}
    condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: JoinKey,
    hot_hashes: list[int],
    spread_by: JoinKey,
    match_nulls: bool,
) -> DataFrame:
    """Left join with hot keys salted across all partitions, replicating only their lookup rows.
    The salt is a deterministic hash, so a retried task sends its rows to the same partitions.
    """
    num_salts = when(
        _key_hash(df, key).isin(hot_hashes), get_shuffle_partitions(df.sparkSession)
    )
    num_salts = num_salts.otherwise(1).cast("long")
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(*_key_columns(spread_by)), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return left_join(
        salted_df, replicated_df, [*_key_columns(key), "_salt"], match_nulls
    ).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookups: Mapping[JoinKey, DataFrame],
    spread_by: JoinKey,
    match_nulls: bool = False,
    small_first: bool = False,
) -> DataFrame:
    """Left join ``df`` to each lookup table. Unmatched rows get nulls in the added columns.

    ``lookups`` maps each join key of ``df`` to a table that is unique on that key.

    Only small tables are broadcast. For the others, one extra pass over the key columns detects
    hot keys, which are salted by the ``spread_by`` columns. Small tables are joined last to keep
    their columns out of the shuffles; set ``small_first`` when their join keys are wider than
    the columns they add.
    """
    sizing_jobs = {
        key: partial(size_up, lookup_df) for key, lookup_df in lookups.items()
    }
    sized_tables = run_concurrently(df.sparkSession, sizing_jobs)
    hot_hashes = _find_hot_key_hashes(
        df, [key for key in sized_tables if not sized_tables[key].is_small]
    )

    joined_df = df
    for key in sorted(
        sized_tables, key=lambda key: sized_tables[key].is_small, reverse=small_first
    ):
        lookup_df = sized_tables[key].for_join()
        if hot_hashes.get(key):
            joined_df = _salted_join(
                joined_df, lookup_df, key, hot_hashes[key], spread_by, match_nulls
            )
        else:
            joined_df = left_join(joined_df, lookup_df, _key_columns(key), match_nulls)
    added_cols = [
        name
        for key in lookups
        for name in lookups[key].columns
        if name not in _key_columns(key)
    ]
    return joined_df.selectExpr(*df.columns, *added_cols)


def salted_key_hash(df: DataFrame, key: JoinKey, spread_by: JoinKey) -> Column:
    """Return a hash of ``key``, or of the ``spread_by`` columns for rows with a hot key."""
    key_hash = _key_hash(df, key)
    is_hot = key_hash.isin(_find_hot_key_hashes(df, [key])[key])
    return when(is_hot, xxhash64(*_key_columns(spread_by))).otherwise(key_hash)


def partitioned_lookup_join(
    df: DataFrame, lookups: Mapping[JoinKey, DataFrame], part: Column, part_count: int
) -> DataFrame:
    """Join several wide tables like ``lookup_join``, shuffling ``df`` only once, before the joins.

    ``part`` is each row's partition ID in ``[0, part_count)`` and must depend only on the row's
    values. Each partition receives one copy of the rows it needs from a large table, however many
    rows match them, so hot keys cause no skew. ``df`` is read more than once, so it should be
    stored or staged.
    """
    sizing_jobs = {
        key: partial(size_up, lookup_df) for key, lookup_df in lookups.items()
    }
    sized_tables = run_concurrently(df.sparkSession, sizing_jobs)

    # With a single partition, Spark would add another shuffle before the join.
    num_partitions = max(part_count, 2)
    tagged_df = df.withColumn("_part", part.cast("int"))
    joined_df = tagged_df.repartitionById(num_partitions, "_part")
    for key in sorted(sized_tables, key=lambda key: sized_tables[key].is_small):
        lookup_df, key_cols = sized_tables[key].for_join(), list(_key_columns(key))
        if sized_tables[key].is_small:
            joined_df = left_join(joined_df, lookup_df, key_cols)
        else:
            matched_df = (
                tagged_df.select("_part", *key_cols)
                .distinct()
                .join(lookup_df, key_cols)
            )
            copartitioned_df = matched_df.repartitionById(num_partitions, "_part").hint(
                "merge"
            )
            joined_df = left_join(joined_df, copartitioned_df, ["_part", *key_cols])
    added_cols = [
        name
        for key in lookups
        for name in lookups[key].columns
        if name not in _key_columns(key)
    ]
    return joined_df.selectExpr(*df.columns, *added_cols)


def with_group_totals(
    df: DataFrame, group_by: JoinKey, spread_by: JoinKey, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without sending a whole group to one task.

    Null keys form their own group. ``df`` is read more than once, so it should be stored or staged.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    totals_df = df.groupBy(*_key_columns(group_by)).agg(*agg_exprs)
    return lookup_join(df, {group_by: totals_df}, spread_by, match_nulls=True)
