"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.folder import Folder, OwnedFolder

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not Folder(spark, current_dir).uri.startswith(
            f"{Folder(spark, configured_dir).uri}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wakeline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create an empty folder in shared storage that is removed when the `scratch_scope` or the application ends."""
    root = Folder(spark, get_checkpoint_root(spark))
    tracked_folders = _scoped_folders.get()
    if tracked_folders is None:
        return root.temporary_child(f"{prefix}-{uuid.uuid4().hex}")
    tracked_folders.append(root.owned_child(prefix))
    return tracked_folders[-1].create()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders this thread created in the scope, so streaming jobs don't accumulate them."""
    tracked_folders = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def computed_once(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a reused DataFrame to avoid recomputation and truncate its lineage."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, truncating its lineage and giving Spark accurate size statistics.

    Use this instead of `computed_once` in loops: a checkpoint inherits its plan's size estimate, which each
    self-join squares.
    """
    path = create_scratch_folder(df.sparkSession, "table").child("rows").path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
