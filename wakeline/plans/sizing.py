"""Partition and slice sizing based on the Spark session configuration."""

from pyspark.sql import DataFrame, SparkSession

MIN_SLICE_ROWS_SETTING = "spark.wakeline.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000

# Caps the hot key metadata that is collected or broadcast, regardless of data size.
MAX_SLICES = 65_536

_MIN_BYTES_PER_ROW = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum rows per hot key slice, below which the overhead of slicing outweighs the benefit."""
    return max(
        1, int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    )


def get_max_slices(spark: SparkSession) -> int:
    """Return the maximum slices per table: a few per shuffle partition, so that hash partitioning balances the load."""
    return min(4 * get_shuffle_partitions(spark), MAX_SLICES)


def slice_rows(spark: SparkSession, total_rows: int, coarseness: int = 1) -> int:
    return max(
        1,
        coarseness * get_min_slice_rows(spark),
        -(-total_rows // get_max_slices(spark)),
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total input size of `df` from plan statistics, which are exact for files and estimated otherwise."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def is_small_input(df: DataFrame) -> bool:
    """Return whether the inputs of `df` are too small to fill a slice, so hot key detection can be skipped."""
    return estimate_input_bytes(df) < _MIN_BYTES_PER_ROW * get_min_slice_rows(
        df.sparkSession
    )
