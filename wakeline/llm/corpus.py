"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.plans.joins import salted_join
from wakeline.plans.lineage import materialize_to_parquet

# Join key for documents. The hash distinguishes different texts that share an id.
DOC_KEY = ["doc_id", "text_hash"]

BROADCAST_ROWS_SETTING = "spark.wakeline.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_STRONG_COMPRESSION = {"spark.sql.parquet.compression.codec": "zstd"}


def text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `DOC_KEY`, `text` and any `extra_cols`, dropping null ids and treating null text as empty."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        text_hash().alias("text_hash"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
        *extra_cols,
    )


def materialize(df: DataFrame, *, compact: bool = False) -> DataFrame:
    """Write an intermediate result to shared storage and clean up the shuffle files that are no longer needed.

    `compact` uses slower but stronger compression, intended for tables about as large as the corpus.
    """
    conf = df.sparkSession.conf
    overrides = _SHUFFLE_CLEANUP | (_STRONG_COMPRESSION if compact else {})
    original_values = {name: conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            conf.set(name, value)
        return materialize_to_parquet(df)
    finally:
        for name, value in original_values.items():
            conf.set(name, value)


def is_broadcastable(df: DataFrame, weight: Column | None = None) -> bool:
    """Return whether a materialized table is small enough to broadcast. A row with an array counts as `weight` rows."""
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    return (
        df.count() if weight is None else df.agg(F.sum(weight)).first()[0] or 0
    ) <= max_rows


def broadcast_if_small(df: DataFrame, weight: Column | None = None) -> DataFrame:
    return F.broadcast(df) if is_broadcastable(df, weight) else df


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    weight: Column | None = None,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a materialized `lookup_df`: by broadcast if small, otherwise salted."""
    if is_broadcastable(lookup_df, weight):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the unmodified rows of `docs` that have an id and whose `DOC_KEY` is not in `excluded_docs`."""
    excluded_keys = broadcast_if_small(materialize(excluded_docs.select(*DOC_KEY)))
    join_condition = (docs["doc_id"] == excluded_keys["doc_id"]) & (
        text_hash() == excluded_keys["text_hash"]
    )
    return docs.where(F.col("doc_id").isNotNull()).join(
        excluded_keys, join_condition, "left_anti"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside an array function it would be evaluated per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]
