"""Exactly-once streaming writes to a store, from live input or replayed historical data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxledger.functions.dates import timestamp_ntz_literal
from rxledger.functions.joins import union_by_name
from rxledger.session import (
    run_in_parallel,
    choose_partition_count,
    new_scratch_path,
    shuffle_partitions,
)
from rxledger.sources.files import Folder
from rxledger.sources.store import Commit, Store
from rxledger.sources.tables import Tables

# The streaming checkpoint is inside the store, so that the two are retained or lost together.
STREAM_FOLDER = "_stream"


@dataclass(frozen=True)
class LiveJob:
    """A streaming job that updates the `result` table from inbox files of the `arriving` tables.

    `stream` builds one streaming DataFrame from those tables and `merge` writes each micro-batch.
    The batch ID is committed with the writes, so a batch replayed after a restart is skipped.
    """

    result: str
    arriving: Sequence[str]
    stream: Callable[[Tables], DataFrame]
    merge: Callable[[DataFrame, Commit], object]

    def start(
        self,
        inbox: str,
        store: Store,
        every_seconds: int | None = None,
        max_files: int | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Without `every_seconds`, process the available files and stop.

        Every micro-batch processes every state partition, so `partitions` can be set below the
        session's shuffle partition count. The count is fixed when the query first starts.
        """
        interval = f"{every_seconds} seconds"
        trigger = (
            {"processingTime": interval} if every_seconds else {"availableNow": True}
        )
        writer = (
            self.stream(Tables.from_inbox(store.spark, inbox, max_files))
            .writeStream.outputMode("update")
            .option("checkpointLocation", store.folder.path(STREAM_FOLDER))
            .foreachBatch(partial(self._commit_batch, store.folder.root))
            .trigger(**trigger)
        )
        with shuffle_partitions(store.spark, partitions):
            return writer.start()

    def run(self, inbox: str, store: Store, **options: int | None) -> DataFrame:
        """Call `start` with `options`, await termination and return the result table."""
        self.start(inbox, store, **options).awaitTermination()
        return Store(store.spark, store.folder.root).read(self.result)

    def replay(self, history: Tables, store: Store, instalments: int) -> DataFrame:
        """Replay historical tables in `loaded_at` order, split into `instalments` separate runs.

        This shows what the job would have reported, and requires a `store` with no checkpoint.
        """
        if instalments < 1:
            raise ValueError("a replay needs at least one instalment")
        if store.folder.has(STREAM_FOLDER):
            raise FileExistsError(f"a stream has already run into {store.folder.root}")
        tables = history.checked(*self.arriving)
        times = union_by_name(df.select("loaded_at") for df in tables.values())
        start, end, n_rows = times.agg(
            F.min("loaded_at"), F.max("loaded_at"), F.count("*")
        ).first()
        predicates = _split_time_range(
            start or datetime.min, end or datetime.min, instalments
        )
        partitions = choose_partition_count(store.spark, n_rows)

        staging = Folder(store.spark, new_scratch_path(store.spark, "replay"))
        write_tasks = (
            partial(
                df.filter(predicate).write.parquet,
                staging.path(f"pending/{name}/{index}"),
            )
            for index, predicate in enumerate(predicates)
            for name, df in tables.items()
        )
        run_in_parallel(store.spark, *write_tasks)
        for index in range(instalments):
            for name in tables:
                staging.move(f"pending/{name}/{index}", f"inbox/{name}/{index}")
            result = self.run(staging.path("inbox"), store, partitions=partitions)
        return result

    def _commit_batch(self, root: str, batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, root)
        if batch_id <= store.progress.get("batch_id", -1):
            # Already committed, but Spark must still evaluate the batch to update its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit(batch_id=batch_id) as commit:
            self.merge(batch_df, commit)


def _split_time_range(start: datetime, end: datetime, n_intervals: int) -> list[Column]:
    """Return `loaded_at` predicates for equal intervals from `start` to `end`.

    The last interval has no upper bound.
    """
    boundaries = [
        start + (end - start) * index / n_intervals for index in range(n_intervals)
    ]
    lower_bounds = [
        F.col("loaded_at") >= timestamp_ntz_literal(ts) for ts in boundaries
    ]
    return [
        lower & ~upper
        for lower, upper in zip(lower_bounds, [*lower_bounds[1:], F.lit(False)])
    ]
