"""Settings that prevent Spark from launching one task per small file.

A file stream re-lists the files of each micro-batch, by default with one task per file, and each task returns several
kilobytes to the driver. These settings are temporary, do not affect results and never override user-set values.
"""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from wakeline.sources.folder import Folder

LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_THRESHOLD_SETTING = "spark.sql.sources.parallelPartitionDiscovery.threshold"
OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"

# Up to the threshold, driver-side listing is about as fast as a Spark job on these file systems, unlike object stores.
_FAST_LISTING_SCHEMES = ("file", "hdfs", "viewfs")
_PARALLEL_LISTING_THRESHOLD = 2048
_OPEN_COST_BYTES = 256 * 1024

# Jobs may run concurrently in one session, so settings are reference-counted and unset when the last job ends.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_REF_COUNTS_LOCK = threading.Lock()


@contextmanager
def grouped_listing(spark: SparkSession) -> Iterator[None]:
    """Limit file listing to one task per core, regardless of the number of paths."""
    with _use_default_settings(
        spark, {LISTING_PARALLELISM_SETTING: spark.sparkContext.defaultParallelism}
    ):
        yield


@contextmanager
def many_small_files(spark: SparkSession, folder: str) -> Iterator[None]:
    """List and read many files in `folder` per task. On fast file systems, list small path sets on the driver."""
    settings = {OPEN_COST_SETTING: _OPEN_COST_BYTES}
    if urlsplit(Folder(spark, folder).uri).scheme in _FAST_LISTING_SCHEMES:
        settings[LISTING_THRESHOLD_SETTING] = _PARALLEL_LISTING_THRESHOLD
    with grouped_listing(spark), _use_default_settings(spark, settings):
        yield


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, int]
) -> Iterator[None]:
    with _REF_COUNTS_LOCK:
        managed_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, str(settings[key]))
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _REF_COUNTS_LOCK:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)
