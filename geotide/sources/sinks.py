"""Sinks: topic-layout tables and per-batch tables with idempotent writes.

A *topic table* stores messages the way a message broker carries them: binary
``key`` and ``value`` plus ``record_ts``. Longs are 8-byte big-endian and text
is UTF-8.

A ``BatchTable`` keeps what one micro-batch produced under
``<path>/batch_id=<n>``. Every write replaces exactly that folder, so when a
stream replays a batch after a failure the table ends up as if the batch had run
once. Readers see the union of all batches, or one batch's snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from geotide.functions.codec import bytes_to_long, long_to_bytes, text_to_bytes


def long_records(df: DataFrame, key: str, value: str) -> DataFrame:
    """Topic layout with a long key and a long value (both 8-byte big-endian)."""
    return df.select(
        long_to_bytes(key).alias("key"), long_to_bytes(value).alias("value"), "record_ts"
    )


def text_key_records(df: DataFrame, key: str, value: str) -> DataFrame:
    """Topic layout with a UTF-8 text key and a long value."""
    return df.select(
        text_to_bytes(key).alias("key"), long_to_bytes(value).alias("value"), "record_ts"
    )


def decode_long_records(records: DataFrame, key_name: str, value_name: str) -> DataFrame:
    """Records with a long key and a long value read back as two LONG columns."""
    return records.select(
        bytes_to_long("key").alias(key_name), bytes_to_long("value").alias(value_name)
    )


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty table that the optimizer knows to be empty, so that it leaves out joins and unions with it."""
    return spark.createDataFrame([], schema).where(F.lit(False))


@dataclass(frozen=True)
class BatchTable:
    """A parquet table written one micro-batch at a time.

    ``partition_fields`` name typed columns that further partition each batch
    folder (for example the record day of landed messages), so readers filtering
    on them skip whole folders. They are not part of ``schema`` and appear as
    extra columns when the whole table is read.
    """

    path: str
    schema: StructType
    partition_fields: tuple[StructField, ...] = ()

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    @property
    def partition_names(self) -> list[str]:
        return [f.name for f in self.partition_fields]

    def write(self, df: DataFrame, batch_id: int) -> None:
        names = self.partition_names
        writer = df.select(*self.schema.fieldNames(), *names).write.mode("overwrite")
        if names:
            writer = writer.partitionBy(*names)
        writer.parquet(self.batch_path(batch_id))

    def batches(self, spark: SparkSession) -> list[int]:
        """The batches that were written in full, in order; found by name, no folder is opened."""
        marks = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch_id=*/_SUCCESS")
        found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
        return sorted(int(mark.getPath().getParent().getName().removeprefix("batch_id=")) for mark in found)

    def newest(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The last batch that was written in full (``before`` another)."""
        return max((i for i in self.batches(spark) if before is None or i < before), default=None)

    def read_newest(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The rows of the newest batch; empty if there is none."""
        last = self.newest(spark, before)
        return self.read_batch(spark, -1 if last is None else last)

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows one batch wrote; empty before the first batch."""
        if batch_id < 0:
            return no_rows(spark, self.schema)
        return spark.read.schema(self.schema).parquet(self.batch_path(batch_id))

    def read_all(self, spark: SparkSession) -> DataFrame:
        """All batches together, with their ``batch_id``; empty if nothing was written."""
        full = StructType(
            [*self.schema.fields, StructField("batch_id", LongType()), *self.partition_fields]
        )
        try:
            return spark.read.schema(full).option("basePath", self.path).parquet(
                f"{self.path}/batch_id=*"
            )
        except Exception as err:  # no batch folder yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return no_rows(spark, full)
            raise
