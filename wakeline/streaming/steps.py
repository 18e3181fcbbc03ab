"""Stateful micro-batch processing in committed steps, with recovery after restarts."""

import json
import math
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.plans.lineage import scratch_scope
from wakeline.sources.folder import Folder, OwnedFolder
from wakeline.sources.listing import grouped_listing

_MANIFEST_FILE = "manifest.json"
_JOB_ID_FILE = "job-id"
# PySpark initializes its callbacks on first use, which is not thread-safe when jobs start concurrently.
_CALLBACK_SETUP_LOCK = threading.Lock()


@dataclass(frozen=True)
class RunOptions:
    """Trigger and batching options for a streaming job.

    If `every` is set, the job triggers a batch at that interval until stopped. Otherwise, it processes the available
    input and returns. In that mode, `end_of_input` also flushes pending state, such as open sessions.
    `batch_limit` is the maximum batch size, in files for a folder source or records for Kafka.

    By default, output from a topic waits indefinitely for its slowest partition. With `idle_batches`, a partition
    with no fixes for that many batches stops blocking output, and its subsequent records may be late.
    """

    every: timedelta | None = timedelta(seconds=1)
    end_of_input: bool = False
    batch_limit: int | None = None
    idle_batches: int | None = None

    def __post_init__(self) -> None:
        if self.end_of_input and self.every is not None:
            raise ValueError("a job that runs until it is stopped has no end of input")
        if self.batch_limit is not None and self.batch_limit < 1:
            raise ValueError(
                f"the batch limit must be at least 1, not {self.batch_limit}"
            )
        if self.idle_batches is not None and self.idle_batches < 1:
            raise ValueError(
                f"a partition is idle after 1 batch at the earliest, not after {self.idle_batches}"
            )


LIVE = RunOptions()
CATCH_UP = RunOptions(every=None)
FINISH = RunOptions(every=None, end_of_input=True)


def run_batches(
    stream: DataFrame,
    work_folder: str,
    process_batch: Callable[[DataFrame, int], None],
    options: RunOptions,
    output_mode: str = "append",
) -> None:
    """Call `process_batch` with each micro-batch and its ID. A failed batch is replayed on restart."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{work_folder}/_checkpoint"
    )
    with _CALLBACK_SETUP_LOCK:
        writer = writer.foreachBatch(process_batch_with_cleanup)
    if options.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{options.every // timedelta(milliseconds=1)} milliseconds"
        )
    with grouped_listing(stream.sparkSession):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


class BatchState:
    """One batch's view of the job state: small JSON `values` and named state tables of any size.

    Changes are applied atomically when the step is committed. `number` and `delivery` are stable across
    retries, so sinks can use them as idempotency keys.
    """

    def __init__(
        self, state_store: "_Memory", number: int, manifest: dict, pool: Executor
    ) -> None:
        self.number = number
        self.is_final = number % 2 == 1
        self.delivery = f"{number:010d}-{state_store.job_id}"
        self.values: dict = manifest["values"]
        self._tables: dict = manifest["tables"]
        self._memory, self._pool = state_store, pool
        self._writes: list[tuple[str | None, Future]] = []

    def recall(
        self, name: str, since: float = -math.inf, before: float = math.inf
    ) -> DataFrame | None:
        """Read the parts of a state table with `since <= until < before`, or return None if there are none."""
        self.wait(name)
        table = self._tables.get(name, {"parts": {}})
        folder = self._memory.folder
        paths = [
            folder.path_of(part)
            for part, until in table["parts"].items()
            if since <= until < before
        ]
        return (
            folder.spark.read.schema(StructType.fromJson(table["schema"])).parquet(
                *paths
            )
            if paths
            else None
        )

    def with_recalled(self, name: str, df: DataFrame) -> DataFrame:
        """Union `df` with a state table, filling missing columns on either side with nulls."""
        state_df = self.recall(name)
        return (
            df
            if state_df is None
            else df.unionByName(state_df, allowMissingColumns=True)
        )

    def remember(self, name: str, df: DataFrame) -> None:
        """Overwrite a state table."""
        self._tables.pop(name, None)
        self.add(name, df, until=0)

    def carry_over(self, name: str, df: DataFrame) -> None:
        """Overwrite a state table of pending rows, or drop it if this is the final step."""
        self._tables.pop(name, None)
        if not self.is_final:
            self.add(name, df, until=0)

    def add(self, name: str, df: DataFrame, until: int) -> None:
        """Append a part to a state table without rewriting existing parts. `until` is its upper time bound."""
        part = self._memory.new_part(name)
        table = self._tables.setdefault(
            name, {"schema": df.schema.jsonValue(), "parts": {}}
        )
        table["parts"][part.name] = until
        self.alongside(lambda: df.write.parquet(part.path), name)

    def add_parts(self, name: str, df: DataFrame, until: Column, order: str) -> None:
        """Append one part per value of the low-cardinality `until` in a single write, sorting files by `order`."""
        staging_folder = self._memory.new_part(name)
        # Add the partition column after sorting so that it does not consume sort memory.
        sorted_df = df.sortWithinPartitions(until, order).withColumn("until", until)
        sorted_df.write.partitionBy("until").parquet(staging_folder.path)
        table = self._tables.setdefault(
            name, {"schema": df.schema.jsonValue(), "parts": {}}
        )
        for partition_name in staging_folder.names("until="):
            part = self._memory.new_part(name)
            staging_folder.move(partition_name, self._memory.folder, part.name)
            table["parts"][part.name] = int(partition_name.removeprefix("until="))

    def forget(self, name: str, before: int) -> None:
        """Evict the parts of a state table whose `until` is earlier than `before`."""
        if table := self._tables.get(name):
            table["parts"] = {
                part: until for part, until in table["parts"].items() if until >= before
            }

    def alongside(
        self, write_fn: Callable[[], object], name: str | None = None
    ) -> None:
        """Submit an asynchronous write. The step is committed only if the write succeeds."""
        self._writes.append(
            (
                name,
                self._pool.submit(
                    inheritable_thread_target(self._memory.folder.spark)(write_fn)
                ),
            )
        )

    def wait(self, name: str | None = None) -> None:
        """Wait for pending writes to the named table, or for all writes if `name` is None."""
        for table_name, future in self._writes:
            if name in (None, table_name):
                future.result()


class _Memory:
    """File-based state store holding a job's state tables and one manifest per committed step."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder.create()
        if not folder.child(_JOB_ID_FILE).exists():
            folder.write_note(_JOB_ID_FILE, uuid.uuid4().hex)
        self.job_id = folder.read_note(_JOB_ID_FILE)
        self._made: list[OwnedFolder] = []
        self.last_step = -1
        self._manifest = json.dumps({"values": {}, "tables": {}})
        for name in reversed(folder.names("step-")):
            if folder.child(name).child(_MANIFEST_FILE).exists():
                self.last_step = int(name.split("-")[1])
                self._manifest = folder.child(name).read_note(_MANIFEST_FILE)
                break

    def new_part(self, table_name: str) -> Folder:
        self._made.append(self.folder.owned_child(table_name))
        return self._made[-1]

    def is_finishing(self) -> bool:
        """Return whether a final step started but did not commit. It may have written output, so it must be rerun."""
        return self.folder.child(f"finishing-{self.last_step + 1}").exists()

    def run_final(self, advance: Callable[[BatchState], None]) -> None:
        if not self.is_finishing():
            self.folder.write_note(f"finishing-{self.last_step + 1}", "")
        self.run(self.last_step + 1, advance)

    def run(self, number: int, advance: Callable[[BatchState], None]) -> None:
        """Run and commit a step unless already committed, then delete obsolete state files created by this run."""
        if number <= self.last_step:
            return
        manifest = json.loads(self._manifest)
        with ThreadPoolExecutor() as pool:
            state = BatchState(self, number, manifest, pool)
            advance(state)
            state.wait()
        commit_folder = self.folder.owned_child(f"step-{number:010d}")
        commit_folder.write_note(_MANIFEST_FILE, json.dumps(manifest))
        self.last_step, self._manifest = number, json.dumps(manifest)

        referenced_parts = {
            part for table in manifest["tables"].values() for part in table["parts"]
        }
        for folder in self._made:
            if folder.name not in referenced_parts:
                folder.remove()
        self._made = [
            commit_folder,
            *(folder for folder in self._made if folder.name in referenced_parts),
        ]


def run_steps(
    stream: DataFrame,
    work_folder: str,
    advance: Callable[[BatchState, DataFrame], None],
    options: RunOptions,
) -> None:
    """Call `advance` once per micro-batch, and once more with an empty DataFrame at the end of the input.

    Micro-batches use even step numbers. The odd number after each is reserved for a final step, so a finished job
    can still be resumed.
    """
    spark = stream.sparkSession
    state_store = _Memory(Folder(spark, work_folder).child("_state"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_store.run(2 * batch_id, lambda state: advance(state, batch_df))

    def run_final_step() -> None:
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in stream.schema
        )
        state_store.run_final(
            lambda state: advance(state, spark.range(1).select(*null_columns).limit(0))
        )

    if state_store.is_finishing():
        run_final_step()
    run_batches(stream, work_folder, process_batch, options)
    if options.end_of_input and state_store.last_step % 2 == 0:
        run_final_step()
