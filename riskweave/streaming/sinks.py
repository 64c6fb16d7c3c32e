"""Exactly-once streaming sinks backed by plain Parquet directories."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from riskweave.operators.skew import semi_join_keys
from riskweave.session import SHUFFLE_SETTING, setting, shuffle_partitions
from riskweave.sources.files import (
    list_child_names,
    get_fs_and_path,
    read_text_file,
    write_text_file,
)
from riskweave.sources.lookup import ADDRESS, BUCKET, LookupTable
from riskweave.sources.scratch import scratch_scope
from riskweave.sources.tables import FolderTable, empty_dataframe

BATCHES_PER_SNAPSHOT = 32

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_CHANGELOG_CHECKPOINTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which a batch's rows replace all earlier rows with the same key.

    Each micro-batch writes only its own rows to a separate directory, so its cost is independent
    of table size and replays are idempotent. The current rows are periodically compacted into a
    snapshot optimized for key lookups, and readers start from the latest snapshot. After
    compaction, superseded directories are deleted, but only if this instance wrote them.
    """

    spark: SparkSession
    folder: str
    columns: str
    keys: Sequence[str]
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert the rows of one micro-batch."""
        batch_table = self._new_part("batch", batch_id)
        batch_table.replace(self._stamped(rows, batch_id))
        batch_table.set_mark("complete")
        if (batch_id + 1) % self.batches_per_snapshot == 0:
            snapshot = self._new_part("snapshot", batch_id)
            current_df = self._stamped(self._current(batch_id + 1, batch_id), batch_id)
            snapshot.set_mark(
                str(LookupTable.save(current_df, self.keys[0], snapshot.name).buckets)
            )
            for path in self._written.intersection(self.superseded()):
                fs, hadoop_path = get_fs_and_path(self.spark, path)
                fs.delete(hadoop_path, True)
                self._written.remove(path)

    def read(
        self, before_batch: float = float("inf"), of: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as of the start of batch ``before_batch``.

        ``of`` is an optional single-column DataFrame of values to filter the first key column by.
        """
        return self._current(before_batch, before_batch, of)

    def superseded(self) -> list[str]:
        """List the paths superseded by the second-latest snapshot; no read or replay needs them."""
        dir_names = list_child_names(self.spark, self.folder)
        latest_snapshots = [
            *islice(self._complete(dir_names, "snapshot", -1, float("inf")), 2)
        ]
        if len(latest_snapshots) < 2:
            return []
        snapshot_id, retained_snapshot = latest_snapshots[-1]
        old_paths = (
            f"{self.folder}/{name}"
            for name in dir_names
            if int(name.split("-")[1]) <= snapshot_id
        )
        return [path for path in old_paths if path != retained_snapshot.name]

    def _new_part(self, kind: str, batch_id: int) -> FolderTable:
        table = FolderTable(self.spark, f"{self.folder}/{kind}-{batch_id}")
        self._written.add(table.name)
        return table

    def _stamped(self, rows: DataFrame, batch_id: int) -> DataFrame:
        return rows.withColumn("batch_id", F.lit(batch_id)).to(self._schema())

    def _complete(
        self, dir_names: Sequence[str], kind: str, after_id: int, before_id: float
    ) -> Iterator[tuple[int, FolderTable]]:
        """Yield the committed batches or snapshots strictly between two batch IDs, newest first."""
        batch_ids = (
            int(name.split("-")[1]) for name in dir_names if name.startswith(f"{kind}-")
        )
        for batch_id in sorted(
            (n for n in batch_ids if after_id < n < before_id), reverse=True
        ):
            if (
                table := FolderTable(self.spark, f"{self.folder}/{kind}-{batch_id}")
            ).mark():
                yield batch_id, table

    def _current(
        self, before_batch: float, before_snapshot: float, of: DataFrame | None = None
    ) -> DataFrame:
        dir_names = list_child_names(self.spark, self.folder)
        schema = self._schema()
        snapshot_id, snapshot = next(
            self._complete(dir_names, "snapshot", -1, before_snapshot), (-1, None)
        )
        batch_paths = [
            table.name
            for _, table in self._complete(
                dir_names, "batch", snapshot_id, before_batch
            )
        ]
        dfs = (
            [self.spark.read.schema(schema).parquet(*batch_paths)]
            if batch_paths
            else []
        )
        if snapshot:
            snapshot_df = snapshot.read(
                self._schema().add(ADDRESS, "long").add(BUCKET, "integer")
            )
            if of is not None:
                snapshot_df = LookupTable(
                    snapshot_df, self.keys[0], int(snapshot.mark())
                ).around(of)
            dfs.append(snapshot_df.drop(ADDRESS, BUCKET))
        if not dfs:
            return empty_dataframe(self.spark, schema).drop("batch_id")
        df = reduce(DataFrame.unionByName, dfs)
        if of is not None:
            df = semi_join_keys(df, self.keys[0], of)
        if len(batch_paths) + bool(snapshot) > 1:
            recency_rank = F.rank().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("batch_id"))
            )
            df = df.withColumn("age", recency_rank).where("age = 1").drop("age")
        return df.drop("batch_id")

    def _schema(self) -> StructType:
        return StructType.fromDDL(f"{self.columns}, batch_id long").toNullable()


@dataclass(frozen=True)
class StreamTarget:
    """The shared directory in which streaming queries store their tables and checkpoints.

    With a trigger ``interval`` such as ``1 minute``, queries run until stopped. Without one, they
    process all available data and terminate; the next run resumes from the checkpoint.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def upsert_table(
        self, name: str, schema_ddl: str, keys: Sequence[str]
    ) -> UpsertTable:
        """Return the named upsert table in this target."""
        return UpsertTable(self.spark, f"{self.folder}/{name}", schema_ddl, keys)

    def remembered(self, name: str, initial_value: int) -> int:
        """Return a persisted integer setting, storing ``initial_value`` on first use.

        The value never changes afterwards, because streaming state depends on it.
        """
        path = f"{self.folder}/{name}"
        if not read_text_file(self.spark, path):
            write_text_file(self.spark, path, str(initial_value))
        return int(read_text_file(self.spark, path))

    def each_batch(
        self, name: str, updates: DataFrame, write_fn: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch's new or updated rows to ``write_fn``.

        A batch may be replayed, so ``write_fn`` must be idempotent.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Stateful queries disable adaptive query execution. The streaming plan is already
            # fixed at this point, and the downstream joins need AQE to handle skewed keys.
            spark = batch_df.sparkSession
            with setting(spark, "spark.sql.adaptive.enabled", "true"), scratch_scope(
                spark
            ):
                write_fn(batch_df, batch_id)

        return self._start(
            name, updates.writeStream.outputMode("update").foreachBatch(write_batch)
        )

    def append(self, name: str, rows: DataFrame, *partition_by: str) -> StreamingQuery:
        """Start appending rows to a table whose commit log hides the files of failed batches."""
        writer = rows.writeStream.format("parquet").option(
            "path", f"{self.folder}/{name}"
        )
        return self._start(name, writer.partitionBy(*partition_by))

    def appended(self, name: str, schema: StructType) -> DataFrame:
        """Read the committed rows of a table written by ``append``."""
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger)
        with (
            setting(self.spark, _STATE_STORE, _ROCKSDB),
            setting(self.spark, _CHANGELOG_CHECKPOINTING, "true"),
            setting(self.spark, SHUFFLE_SETTING, str(shuffle_partitions(self.spark))),
        ):
            return writer.start(checkpointLocation=f"{self.folder}/{name}_progress")


@dataclass(frozen=True)
class RunningJob:
    """A streaming job's started queries, and a function to read its output at any time."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the queries to terminate and read the result. If one fails, all are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries; restarting the job resumes them from their checkpoints."""
        for query in self.queries:
            query.stop()
