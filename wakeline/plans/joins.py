"""A salted equi-join that spreads hot keys over many tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.plans.lineage import materialize_to_parquet
from wakeline.plans.sizing import (
    MAX_SLICES,
    is_small_input,
    get_min_slice_rows,
    get_shuffle_partitions,
)

_SAMPLES_PER_GROUP = 32


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    partners: int = 1,
) -> DataFrame:
    """Join on `keys`, salting the hot keys in `rows` and replicating the matching rows of `other`.

    The result equals that of a regular join. `how` must not preserve unmatched rows of `other`. `partners` is
    the estimated number of matches in `other` per hot-key row; higher values give smaller salt groups.
    `rows` is read twice, so it should be cheap to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be of type {how}")
    spark, keys = rows.sparkSession, list(keys)
    if is_small_input(rows) and is_small_input(other):
        return rows.join(other, keys, how)
    hot_keys = _find_hot_keys(rows, keys, max(1, get_min_slice_rows(spark) // partners))
    collected_keys = hot_keys.drop("count").limit(MAX_SLICES + 1).toArrow()
    if collected_keys.num_rows == 0:
        return rows.join(other, keys, how)
    if collected_keys.num_rows <= MAX_SLICES:
        return _join_with_broadcast_fanouts(
            rows, other, keys, how, spark.createDataFrame(collected_keys)
        )

    # Too many hot keys to broadcast, so each side looks up its fan-outs with a join. Each row has at most one match,
    # so only keys above a 1 / MAX_SLICES share need salting, and there are always fewer than MAX_SLICES of those.
    hot_keys = materialize_to_parquet(hot_keys)
    hottest_keys = hot_keys.where(
        F.col("count") > hot_keys.agg(F.sum("count")).first()[0] / MAX_SLICES
    ).drop("count")
    fanouts = hot_keys.select(*keys, F.col("_fanout").alias("_found"))
    sides = (
        _join_with_broadcast_fanouts(side, fanouts, keys, "left", hottest_keys)
        for side in (rows, other)
    )
    return _join_fanned_out(
        *(side.withColumnRenamed("_found", "_fanout") for side in sides), keys, how
    )


def _find_hot_keys(rows: DataFrame, keys: list[str], rows_per_group: int) -> DataFrame:
    """Return keys estimated to need more than two salt groups, with their sampled `count` and salt `_fanout`."""
    samples_per_group = min(_SAMPLES_PER_GROUP, rows_per_group)
    num_groups = F.ceil(F.col("count") / samples_per_group)
    hot_keys = (
        rows.sample(fraction=samples_per_group / rows_per_group, seed=0)
        .groupBy(*keys)
        .count()
        .where(num_groups > 2)
    )
    return hot_keys.withColumn(
        "_fanout",
        F.least(num_groups, F.lit(4 * get_shuffle_partitions(rows.sparkSession))),
    )


def _join_with_broadcast_fanouts(
    rows: DataFrame, other: DataFrame, keys: list[str], how: str, fanouts: DataFrame
) -> DataFrame:
    return _join_fanned_out(
        *(side.join(F.broadcast(fanouts), keys, "left") for side in (rows, other)),
        keys,
        how,
    )


def _join_fanned_out(
    rows: DataFrame, other: DataFrame, keys: list[str], how: str
) -> DataFrame:
    fanout = F.coalesce("_fanout", F.lit(1).cast("bigint"))
    # Derive the salt from a row hash so that partitioning is deterministic across task retries.
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), fanout))
    replicated = other.withColumn("_salt", F.explode(F.sequence(F.lit(0), fanout - 1)))
    return (
        salted.drop("_fanout")
        .join(replicated.drop("_fanout"), [*keys, "_salt"], how)
        .drop("_salt")
    )
