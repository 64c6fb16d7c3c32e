"""Tables laid out for key lookups without a full table scan.

Each key hashes to a 64-bit *address* whose upper 32 bits are its bucket. Rows are sorted by address
and written in small pages. A lookup filters on the requested addresses, and Parquet's page index
skips all other pages. Buckets cover disjoint ranges, so a key matches pages only in its own bucket.
"""

from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.session import PUSHED_LIST_SETTING, shuffle_partitions
from riskweave.sources.scratch import scratch_path
from riskweave.sources.tables import FolderTable

BUCKET = "bucket"
ADDRESS = "key_address"
PAGE_ROWS = 512

# Max IN lists per filter. Spark pushes a list's values down to Parquet only up to a length limit.
PUSHED_LISTS = 128


def bucket_of(key: str, num_buckets: int) -> Column:
    """Return the hash bucket of each row's ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")


def _with_bucket_and_address(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    bucket = bucket_of(key, num_buckets)
    address = F.shiftleft(bucket.cast("long"), 32) + F.shiftrightunsigned(
        F.xxhash64(key), 32
    )
    return df.withColumns({ADDRESS: address, BUCKET: bucket})


@dataclass(frozen=True)
class LookupTable:
    """Stored ``rows`` in ``buckets`` partitions, with each ``key``'s ``ADDRESS`` and ``BUCKET``."""

    rows: DataFrame
    key: str
    buckets: int

    @classmethod
    def save(
        cls,
        df: DataFrame,
        key: str,
        path: str | None = None,
        page_rows: int = PAGE_ROWS,
    ) -> "LookupTable":
        """Write ``df`` to ``path`` or a scratch path, with one bucket per shuffle partition."""
        spark = df.sparkSession
        num_buckets = shuffle_partitions(spark)
        # Rebalancing, unlike repartitioning, lets several tasks write a skewed bucket.
        bucketed = _with_bucket_and_address(df, key, num_buckets).hint(
            "rebalance", BUCKET
        )
        # With dictionary encoding, reading one page would require loading the whole dictionary.
        options = {
            "parquet.page.row.count.limit": page_rows,
            "parquet.enable.dictionary": False,
        }
        table = FolderTable(spark, path or scratch_path(spark))
        saved_df = table.replace(
            bucketed.sortWithinPartitions(BUCKET, ADDRESS), BUCKET, **options
        )
        return cls(saved_df, key, num_buckets)

    def around(self, lookup_keys: DataFrame) -> DataFrame:
        """Return all rows for the one-column ``lookup_keys``, and possibly others in their buckets.

        Falls back to scanning whole buckets if there are too many keys for one filter. Rows saved
        without an address are also pruned by bucket only.
        """
        in_threshold = max(int(self.rows.sparkSession.conf.get(PUSHED_LIST_SETTING)), 1)
        keys = _with_bucket_and_address(
            lookup_keys.toDF(self.key).dropna(), self.key, self.buckets
        ).drop(self.key)
        df, key_rows = self.rows, keys.distinct().take(PUSHED_LISTS * in_threshold + 1)
        if len(key_rows) <= PUSHED_LISTS * in_threshold:
            in_lists = batched(
                (f"{address}L" for address, _ in sorted(key_rows)), in_threshold
            )
            predicates = (
                f"{ADDRESS} IN ({', '.join(in_list)})" for in_list in in_lists
            )
            df = df.where(" OR ".join([f"{ADDRESS} IS NULL", *predicates]))
        else:
            key_rows = keys.select(BUCKET).distinct().collect()
        return df.where(F.col(BUCKET).isin({row[BUCKET] for row in key_rows})).drop(
            BUCKET, ADDRESS
        )
