"""Tables that take small batches of changes without being written again.

Rows lie in buckets, each a folder of Parquet files, and a manifest names the
folder of every bucket.  A batch of changes reads and rewrites only the buckets that
it touches; the next manifest keeps the folders of all others.  A manifest
becomes visible all at once, so readers see a batch whole or not at all, and a
batch that is applied again after a failure is recognised by its number.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cfspark.sources.versioned import committed_versions, file_system, publish_version, version_number

_MANIFEST = "bucket long, folder string, bucketing string"


@dataclass(frozen=True)
class BucketedTable:
    """A table under ``root``.  ``bucketing`` is the SQL expression of a row's
    bucket, a whole number; it stays the same for the life of the table.  Only
    to read the whole table it is not needed."""

    root: str
    schema: StructType
    bucketing: str = None

    def version(self, spark: SparkSession) -> int:
        """Number of the last batch applied, -1 for none."""
        versions = committed_versions(spark, f"{self.root}/manifest")
        return version_number(versions[-1]) if versions else -1

    def folders(self, spark: SparkSession) -> dict[int, str]:
        """The folder of every bucket that has rows."""
        versions = committed_versions(spark, f"{self.root}/manifest")
        if not versions:
            return {}
        rows = spark.read.schema(_MANIFEST).parquet(versions[-1]).collect()
        other = {row.bucketing for row in rows} - {self.bucketing}
        if other and self.bucketing:
            raise ValueError(f"{self.root} is bucketed by {other.pop()}, not by {self.bucketing}")
        return {row.bucket: row.folder for row in rows}

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets in which ``rows`` belong."""
        return [row[0] for row in rows.select(F.expr(self.bucketing)).distinct().collect()]

    def read(self, spark: SparkSession, buckets: list[int] = None) -> DataFrame:
        """All rows, or those of some buckets."""
        folders = self.folders(spark)
        paths = [path for bucket, path in folders.items() if buckets is None or bucket in set(buckets)]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def rewrite(self, spark: SparkSession, number: int, buckets: list[int], change: Callable[[DataFrame], DataFrame]) -> None:
        """Apply batch ``number``: replace the rows of ``buckets`` by what ``change`` makes of them.

        ``change`` must keep every row in its bucket and may add rows of these
        buckets.  A batch that was applied already changes nothing.  The table
        takes one writer at a time.
        """
        if number <= self.version(spark):
            return
        folders = self.folders(spark)
        if buckets:
            target = f"{self.root}/buckets/{number:015d}-{uuid.uuid4().hex[:8]}"
            rows = change(self.read(spark, buckets)).select(*self.schema.names, F.expr(self.bucketing).alias("_bucket"))
            rows.repartition("_bucket").write.partitionBy("_bucket").parquet(target)
            for bucket in buckets:
                folders.pop(bucket, None)
            fs, path = file_system(spark, target)
            for status in fs.listStatus(path):
                name = status.getPath().getName()
                if name.startswith("_bucket="):
                    folders[int(name.removeprefix("_bucket="))] = status.getPath().toString()
        entries = [(bucket, folder, self.bucketing) for bucket, folder in sorted(folders.items())]
        publish_version(spark.createDataFrame(entries, _MANIFEST).coalesce(1), f"{self.root}/manifest", number)
