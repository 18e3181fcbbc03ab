"""Window functions over keys of any size.

A plain window sorts each key in one task, which fails when one vessel id or feed holds a third of a table.
`Ordered` cuts such keys into slices at sampled points of their order and runs the window within each slice.
What a slice needs from the rest of its key, such as the row before it or the sum so far, is worked out on a
table with one row per slice and broadcast back. The cuts never change a result, and a table without hot keys
gets exactly the plain window plan.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.plans.lineage import computed_once, materialize_to_parquet
from wakeline.plans.sizing import (
    estimate_input_bytes,
    is_small_input,
    get_min_slice_rows,
    get_max_slices,
    slice_rows,
)

# Numbers the slices of a hot key in their order, from 1 at least. It is 0 for all other keys.
SLICE = "_slice"

_SAMPLES_PER_SLICE = 64
_MAX_SAMPLE_ROWS = 2_000_000
_ESTIMATED_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class WindowFrames:
    """The window frames of one partitioning and order."""

    keys: Sequence[str]
    order: Sequence[str]

    @property
    def whole(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    @property
    def ascending(self) -> WindowSpec:
        return self.whole.orderBy(*self.order)

    def so_far(self, *, backward: bool, inclusive: bool) -> WindowSpec:
        # Frames that reach to the end of a partition take quadratic time, so looking ahead sorts backward.
        spec = (
            self.whole.orderBy(*map(F.desc, self.order)) if backward else self.ascending
        )
        return spec.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


@dataclass(frozen=True)
class Scan:
    """A window function in a form that can be applied slice by slice.

    `window` is the function itself. It runs over the rows of a slice, and again over the slices of a key,
    each reduced by `summarize`, with `inclusive` off. `combine` merges the two results.
    """

    value: Column
    window: Callable[[Column, WindowFrames, bool], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool = True


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _last_value(value: Column, position: Column) -> Column:
    return F.max_by(value, F.when(value.isNotNull(), position))


def _first_value(value: Column, position: Column) -> Column:
    return F.min_by(value, F.when(value.isNotNull(), position))


def _last_ignoring_nulls(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _null_safe_add(a: Column, b: Column) -> Column:
    return F.coalesce(a + b, a, b)


def _running_aggregate(aggregate: Callable[[Column], Column], backward: bool = False):
    return lambda value, frames, inclusive: aggregate(value).over(
        frames.so_far(backward=backward, inclusive=inclusive)
    )


def previous(value: Column | str) -> Scan:
    """`value` of the row before, or null on a key's first row. Wrap a nullable value in a struct."""
    return Scan(
        _column(value),
        lambda v, frames, _: F.lag(v).over(frames.ascending),
        _last_value,
        F.coalesce,
    )


def following(value: Column | str) -> Scan:
    """`value` of the row after, or null on a key's last row. Wrap a nullable value in a struct."""
    return Scan(
        _column(value),
        lambda v, frames, _: F.lead(v).over(frames.ascending),
        _first_value,
        F.coalesce,
    )


def forward_fill(value: Column | str, *, inclusive: bool = True) -> Scan:
    """The nearest non-null `value` at or before the row."""
    return Scan(
        _column(value),
        _running_aggregate(_last_ignoring_nulls),
        _last_value,
        F.coalesce,
        inclusive,
    )


def backward_fill(value: Column | str) -> Scan:
    """The nearest non-null `value` at or after the row."""
    return Scan(
        _column(value),
        _running_aggregate(_last_ignoring_nulls, backward=True),
        _first_value,
        F.coalesce,
    )


def running_sum(value: Column | str, *, backward: bool = False) -> Scan:
    return Scan(
        _column(value),
        _running_aggregate(F.sum, backward),
        lambda v, _: F.sum(v),
        _null_safe_add,
    )


def running_count(
    condition: Column | str | None = None, *, backward: bool = False
) -> Scan:
    """How many rows so far meet `condition`; without one, the row's number."""
    counted = F.lit(1) if condition is None else _column(condition).cast("int")
    return running_sum(counted, backward=backward)


def running_min(value: Column | str, *, backward: bool = False) -> Scan:
    return Scan(
        _column(value),
        _running_aggregate(F.min, backward),
        lambda v, _: F.min(v),
        F.least,
    )


def running_max(value: Column | str, *, inclusive: bool = True) -> Scan:
    return Scan(
        _column(value),
        _running_aggregate(F.max),
        lambda v, _: F.max(v),
        F.greatest,
        inclusive,
    )


@dataclass(frozen=True)
class SliceBoundaries:
    """Where the hot keys of a table are cut: a sorted array of `count` (key hash, order) structs.

    There are about `MAX_SLICES` at most. The array is a subquery, as a literal would swell every printed plan.
    """

    hot_hashes: tuple[int, ...] = ()
    count: int = 0
    points: Column | None = None


@dataclass(frozen=True)
class Ordered:
    """A DataFrame whose rows form one sequence per key. The order columns must not be null."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: SliceBoundaries
    has_hot_copy: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        like: DataFrame | None = None,
        coarseness: int = 1,
        largest_key: int | None = None,
    ) -> "Ordered":
        """Order `rows` within `keys`; without keys, the whole table is one sequence.

        Finding hot keys samples the table. If `rows` is costly to compute, pass as `like` a cheap
        frame whose key and order columns are distributed about the same. `coarseness` multiplies the smallest
        slice, for work in which every cut is costly. A known bound on the rows of the `largest_key` may spare the
        search.
        """
        like = rows if like is None else like
        is_bounded = largest_key is not None and largest_key < 2 * get_min_slice_rows(
            rows.sparkSession
        )
        needs_no_cuts = keys and coarseness and (is_bounded or is_small_input(like))
        cuts = (
            SliceBoundaries()
            if needs_no_cuts
            else _choose_slice_boundaries(like, keys, order, coarseness)
        )
        return cls(rows, tuple(keys), tuple(order), cuts).with_rows(rows)

    @property
    def is_sliced(self) -> bool:
        return bool(self.cuts.hot_hashes)

    @property
    def is_hot(self) -> Column:
        """Whether the row's key is one of those that are cut."""
        # By the slice number, Spark sees that only the copy need be read. Elsewhere it would inline the search for it.
        return (
            F.col(SLICE) > 0
            if self.has_hot_copy or not self.is_sliced
            else self._has_hot_key
        )

    @property
    def slice_keys(self) -> tuple[str, ...]:
        """The columns that name the rows which one task handles in order."""
        return (*self.keys, SLICE) if self.is_sliced else self.keys

    def with_rows(self, rows: DataFrame) -> "Ordered":
        """Other rows with the same key and order columns, cut at the same points."""
        if not self.is_sliced:
            return replace(self, rows=rows.withColumn(SLICE, F.lit(0)))
        point = F.struct(
            F.expr(_key_hash_sql(self.keys)).alias("_key_hash"), *self.order
        )
        rows = rows.withColumns(
            {"_point": F.when(self._has_hot_key, point), SLICE: F.lit(0)}
        )
        # A binary search for the number of cuts at or before the row, one projection per step.
        for power in reversed(range(self.cuts.count.bit_length())):
            further = F.col(SLICE) + 2**power
            reached = F.col("_point") >= F.get(self.cuts.points, further - 1)
            rows = rows.withColumn(
                SLICE, F.when(reached, further).otherwise(F.col(SLICE))
            )
        number = F.when(F.col("_point").isNotNull(), F.col(SLICE) + 1).otherwise(0)
        return replace(
            self, rows=rows.withColumn(SLICE, number).drop("_point"), has_hot_copy=False
        )

    def with_hot_rows_stored(self) -> "Ordered":
        """The same rows, with those of hot keys read from a copy.

        Every scan summarizes the hot rows anew. With the copy, a chain of scans reads the table itself just once more.
        """
        if not self.is_sliced:
            return self
        cold = self.rows.where(~self._has_hot_key).withColumn(SLICE, F.lit(0))
        return replace(
            self,
            rows=cold.union(materialize_to_parquet(self.rows.where(self._has_hot_key))),
            has_hot_copy=True,
        )

    def transform(self, change: Callable[[DataFrame], DataFrame]) -> "Ordered":
        """Apply a change that keeps the key, order and slice columns as they are."""
        return replace(self, rows=change(self.rows))

    def where(self, condition: Column | str) -> "Ordered":
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **columns: Column) -> "Ordered":
        return replace(self, rows=self.rows.withColumns(columns))

    def then_by(self, *order: str) -> "Ordered":
        """Break ties in the order with further columns, as is needed after exploding rows."""
        return replace(self, order=(*self.order, *order))

    def scan(self, **scans: Scan) -> "Ordered":
        """Add one column per scan. Successive scans share a single shuffle and sort."""
        frames = WindowFrames(self.slice_keys, self.order)
        rows = self.rows.withColumns(
            {
                name: scan.window(scan.value, frames, scan.inclusive)
                for name, scan in scans.items()
            }
        )
        if not self.is_sliced:
            return replace(self, rows=rows)
        carried = self._carried_into_slices(scans)
        same_slice = [
            F.col(name).eqNullSafe(F.col(f"_of.{name}")) for name in self.slice_keys
        ]
        rows = rows.join(F.broadcast(carried), same_slice, "left").withColumns(
            {
                name: scan.combine(F.col(name), F.col(f"_carried.{name}"))
                for name, scan in scans.items()
            }
        )
        return replace(self, rows=rows.drop("_of", "_carried"))

    @property
    def _has_hot_key(self) -> Column:
        hashes = ", ".join(f"{value}L" for value in self.cuts.hot_hashes)
        return F.expr(f"{_key_hash_sql(self.keys)} IN ({hashes})")

    def _carried_into_slices(self, scans: dict[str, Scan]) -> DataFrame:
        """What each slice of a hot key inherits from the others. There are at most two rows per cut."""
        position = F.struct(*self.order)
        summarized = [
            scan.summarize(scan.value, position).alias(name)
            for name, scan in scans.items()
        ]
        # Without keys, Spark would warn of an unpartitioned window over this small table; the hash stands in.
        key_hash = F.max(F.expr(_key_hash_sql(self.keys))).alias("_key_hash")
        summaries = (
            self.rows.where(self.is_hot)
            .groupBy(*self.slice_keys)
            .agg(key_hash, *summarized)
        )
        frames = WindowFrames(self.keys or ["_key_hash"], [SLICE])
        inherited = [
            scan.window(F.col(name), frames, False).alias(name)
            for name, scan in scans.items()
        ]
        return computed_once(
            summaries.select(
                F.struct(*self.slice_keys).alias("_of"),
                F.struct(*inherited).alias("_carried"),
            )
        )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})" if keys else "0L"


def _choose_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], coarseness: int
) -> SliceBoundaries:
    """Cut every key that would fill two slices or more, judging by a sample of `_MAX_SAMPLE` rows at most.

    The sampling rate is guessed from the size of the input. Only if that guess proves far off are the rows counted.
    """
    spark = rows.sparkSession
    points = rows.select(F.expr(_key_hash_sql(keys)).alias("_key_hash"), *order)
    wanted = min(_SAMPLES_PER_SLICE * get_max_slices(spark), _MAX_SAMPLE_ROWS // 4)

    def draw(assumed_rows: int) -> tuple[pa.Table, int]:
        fraction = wanted / max(assumed_rows, wanted)
        sample = (
            points.sample(fraction=fraction, seed=0).limit(_MAX_SAMPLE_ROWS).toArrow()
        )
        # A whole table in one sequence is cut however small it is, so that no window ever runs unpartitioned.
        size = slice_rows(
            spark,
            sample.num_rows * max(assumed_rows, wanted) // wanted,
            coarseness if keys else 0,
        )
        return sample, max(1, round(size * fraction))

    guess = estimate_input_bytes(rows) // _ESTIMATED_BYTES_PER_ROW
    sample, stride = draw(guess)
    is_too_thin = (
        guess > wanted
        and 2 * sample.num_rows < wanted
        and 2 * stride < _SAMPLES_PER_SLICE
    )
    if is_too_thin or sample.num_rows == _MAX_SAMPLE_ROWS:
        total = rows.count()
        if total < 2 * slice_rows(spark, total, coarseness if keys else 0):
            return SliceBoundaries()
        sample, stride = draw(total)
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    hashes, starts, counts = np.unique(
        sample["_key_hash"].to_numpy(), return_index=True, return_counts=True
    )
    is_hot = counts >= 2 * stride
    if not is_hot.any():
        return SliceBoundaries()

    chosen = [
        np.arange(start, start + count, stride)[1:]
        for start, count in zip(starts[is_hot], counts[is_hot])
    ]
    cuts = sample.take(np.concatenate(chosen)).to_struct_array().combine_chunks()
    one_row = pa.table({"points": pa.ListArray.from_arrays([0, len(cuts)], cuts)})
    return SliceBoundaries(
        tuple(hashes[is_hot].tolist()),
        len(cuts),
        spark.createDataFrame(one_row).scalar(),
    )
