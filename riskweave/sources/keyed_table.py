"""Restartable upserts and deletes on a plain partitioned table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweave.session import shuffle_partitions
from riskweave.sources.lookup import BUCKET, bucket_of
from riskweave.sources.tables import Target

_READY = "ready"


class KeyedTable:
    """A table that is unique on ``keys``, partitioned by a hash of the first key column.

    A merge rewrites only the affected buckets. Their new contents are written to a staging table
    first, so if the job stops while committing them, the next read completes the commit.
    """

    def __init__(self, target: Target, name: str, columns: str, keys: Sequence[str]):
        self._table = target.table(name)
        self._staging = target.table(f"{name}_staging")
        self._schema = StructType.fromDDL(f"{columns}, {BUCKET} int")
        self._keys = list(keys)

    def create_once(self, build_df: Callable[[], DataFrame]) -> bool:
        """Initialize the table from ``build_df``, or return False if it is already initialized."""
        if self._table.mark():
            return False
        if self._staging.mark():
            self._staging.set_mark("")
        num_buckets = shuffle_partitions(self._table.spark)
        self._table.replace(
            self._with_bucket(build_df(), num_buckets).repartition(BUCKET), BUCKET
        )
        self._table.set_mark(str(num_buckets))
        return True

    def read(self) -> DataFrame:
        """Commit any staged changes and return the current rows."""
        self._swap_in_staged()
        return self._table.read(self._schema).drop(BUCKET)

    def merge(self, upserts: DataFrame, deletes: DataFrame | None = None) -> None:
        """Idempotently apply ``upserts`` and delete the keys in ``deletes``."""
        self._swap_in_staged()
        changes = upserts.withColumn("deleted", F.lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self._keys, F.lit(True).alias("deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = self._with_bucket(changes, int(self._table.mark()))
        affected_buckets = [
            row[BUCKET] for row in changes.select(BUCKET).distinct().collect()
        ]
        if not affected_buckets:
            return
        current = self._table.read(self._schema).where(
            F.col(BUCKET).isin(affected_buckets)
        )
        join_cond = [current[key].eqNullSafe(changes[key]) for key in self._keys]
        retained = current.join(changes, join_cond, "left_anti").withColumn(
            "deleted", F.lit(False)
        )
        self._staging.replace(retained.unionByName(changes))
        self._staging.set_mark(_READY)
        self._swap_in_staged()

    def _swap_in_staged(self) -> None:
        if self._staging.mark() != _READY:
            return
        staged = self._staging.read()
        active_rows = staged.where("NOT deleted").drop("deleted")
        self._table.replace_partitions(active_rows.repartition(BUCKET), BUCKET)
        empty_buckets = (
            staged.groupBy(BUCKET)
            .agg(F.bool_and("deleted").alias("empty"))
            .where("empty")
        )
        for row in empty_buckets.collect():
            self._table.empty_partition(self._schema, BUCKET, str(row[BUCKET]))
        self._staging.set_mark("")

    def _with_bucket(self, df: DataFrame, num_buckets: int) -> DataFrame:
        return df.withColumn(BUCKET, bucket_of(self._keys[0], num_buckets))
