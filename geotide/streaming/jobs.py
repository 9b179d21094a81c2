"""Incremental jobs over the position stream, with exactly-once outputs.

Every job is a Structured Streaming query whose micro-batches are handled by
``foreachBatch`` with the same DataFrame operators the batch queries use. The
per-partition stream time, redelivery filter and running totals carry over from
one micro-batch to the next through small state tables (``progress``), and each
output is a ``BatchTable``: batch *n* writes exactly ``batch_id=n`` and a replay
after a failure rewrites the same folder from the same input and the same
state of batch *n-1*. Together with the stream checkpoint, a stop and restart at
any point neither loses nor repeats output rows.

The jobs read their input with a declared schema from the first file (or the
earliest offset) and run with ``availableNow`` triggers, so each ``run`` call
takes in everything that has arrived and stops; calling it again resumes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from geotide.functions.time import (
    DAY_MS,
    HALF_HOUR_MS,
    MINUTE_MS,
    QUARTER_GRACE_MS,
    QUARTER_MS,
    SLIDING_GRACE_MS,
    floor_to,
    last_30_minutes_start,
    ms_to_timestamp,
    previous_quarter_start,
    quarter_start,
    window_label,
)
from geotide.operators import hemisphere as hemi
from geotide.operators import lookups as lk
from geotide.operators import windows as win
from geotide.functions.codec import bytes_to_long, bytes_to_text
from geotide.operators.messages import NORTH, PAYLOAD_FIELDS, RAW_COLUMNS, SOUTH, hemisphere_of, messages, with_latitude
from geotide.operators.positions import POSITION_COLUMNS, latest_positions, message_positions
from geotide.operators.topics import decode_count_records, latest_published
from geotide.sources.sinks import BatchTable, decode_long_records, long_records, text_key_records
from geotide.sources.tables import GEO_MESSAGES_SCHEMA, HEMISPHERE_TOPIC, POSITION_ARCHIVE_SCHEMA, QUARTER_TOPIC
from geotide.streaming import progress as prog

_long = LongType()

PER_ID_SCHEMA = StructType(
    [
        StructField("id", _long),
        StructField("window_start_ms", _long),
        StructField("window_end_ms", _long),
        StructField("count", _long),
    ]
)
MINUTE_SCHEMA = StructType(
    [
        StructField("id", _long),
        StructField("minute_ms", _long),
        StructField("first_window_ms", _long),
        StructField("count", _long),
    ]
)
RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("record_ts", TimestampType()),
    ]
)
# A hemisphere's running total rises with every change, so it also serves as the change's offset.
CHANGELOG_SCHEMA = StructType([*RECORD_SCHEMA.fields, StructField("msg_offset", LongType())])
QUARTER_STATE_SCHEMA = StructType(
    [
        StructField("window_start_ms", _long),
        StructField("count", _long),
    ]
)
HEMISPHERE_STATE_SCHEMA = StructType(
    [StructField("hemisphere", StringType()), StructField("count", _long)]
)
LABEL_STATE_SCHEMA = StructType(
    [
        StructField("window_start_ms", _long),
        StructField("count", _long),
        StructField("last_record_ms", _long),
        StructField("hold_since_ms", _long),
    ]
)
BASIS_SCHEMA = StructType([StructField("totals_batch", _long)])
BOOKMARK_SCHEMA = StructType([StructField("bookmark_ms", _long)])
POSITION_SCHEMA = StructType(
    [
        StructField("id", _long),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("event_time", TimestampType()),
    ]
)
TALLY_SCHEMA = StructType(
    [StructField("northern", _long), StructField("southern", _long), StructField("other", _long)]
)
COUNT_RECORDS_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", _long),
        StructField("record_ts", TimestampType()),
        StructField("key_text", StringType()),
        StructField("key_long", _long),
        StructField("count", _long),
    ]
)
TOPIC_PROGRESS_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("msg_partition", IntegerType()),
        StructField("max_offset", _long),
    ]
)

TOPIC_TAKEN_SCHEMA = StructType([StructField("topic", StringType()), *prog.TAKEN_SCHEMA.fields])

HOLD_MS = QUARTER_MS
#: How long a long-lived run waits for a silent topic partition before it closes a quarter, in record time.
PATIENCE_MS = 4 * QUARTER_MS
#: Batches whose state is kept; older state that the same job object wrote is removed.
KEPT_STATES = 10

# Landed messages are also partitioned by the UTC day of their record time,
# per-id window counts by the UTC day their window starts.
BY_RECORD_DATE = (StructField("record_date", DateType()),)
BY_WINDOW_DAY = (StructField("window_day", DateType()),)


def _day(ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(ms / DAY_MS).cast("int"))


def with_window_day(df: DataFrame, start: str = "window_start_ms") -> DataFrame:
    """Adds ``window_day``, the UTC day of a window's or minute's ``start``."""
    return df.withColumn("window_day", _day(F.col(start)))


def with_record_date(df: DataFrame) -> DataFrame:
    """Adds ``record_date``, the UTC day of ``record_ms``, independent of the session time zone."""
    return df.withColumn("record_date", F.date_from_unix_date(F.floor(F.col("record_ms") / DAY_MS).cast("int")))


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> None:
    """Run ``handle`` over every micro-batch of what has arrived, then stop."""
    query = (
        stream.writeStream.queryName(f"{name}-{uuid.uuid4().hex[:8]}")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def start_continuous(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
    processing_time: str,
) -> StreamingQuery:
    """Start ``handle`` on a fixed processing-time trigger and return the running query."""
    return (
        stream.writeStream.queryName(f"{name}-{uuid.uuid4().hex[:8]}")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=processing_time)
        .start()
    )


class _PositionJob:
    """Common wiring: folders, progress and the redelivery filter."""

    name = "position_job"
    _admitted: DataFrame | None = None

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._states: dict[str, list[int]] = {}
        self.progress = self.table("progress", prog.PROGRESS_SCHEMA)
        self.taken = self.table("taken_offsets", prog.TAKEN_SCHEMA)

    def table(
        self, name: str, schema: StructType, partition_fields: tuple[StructField, ...] = ()
    ) -> BatchTable:
        return BatchTable(f"{self.root}/tables/{name}", schema, partition_fields)

    def save(self, table: BatchTable, state: DataFrame, batch_id: int, kept: int | None = KEPT_STATES) -> None:
        """Write a batch's state and remove states that this object wrote long before."""
        table.write(state, batch_id)
        written = self._states.setdefault(table.path, [])
        if batch_id not in written:
            written.append(batch_id)
        if kept is not None:
            self.release(state.sparkSession, table, kept)

    def release(self, spark: SparkSession, table: BatchTable, kept: int = 0) -> None:
        """Remove the batches that this object saved in ``table``, but for the last ``kept``."""
        written = self._states.get(table.path, [])
        while len(written) > kept:
            old = spark._jvm.org.apache.hadoop.fs.Path(table.batch_path(written.pop(0)))
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoints/{self.name}"

    def take_in(self, batch: DataFrame, batch_id: int, *, decode: bool, keep_value: bool = False):
        """(previous progress, fresh messages of this batch, persisted)."""
        spark = batch.sparkSession
        previous = self.progress.read_batch(spark, batch_id - 1)
        msgs = messages(batch, decode=decode, keep_value=keep_value)
        earlier = self.taken.read_all(spark).where(F.col("batch_id") < batch_id).drop("batch_id")
        admitted = prog.admit(msgs, previous, earlier).persist(StorageLevel.MEMORY_AND_DISK)
        self._admitted = admitted
        self.taken.write(prog.taken_offsets(admitted), batch_id)
        return previous, admitted

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def step(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch, then release its messages."""
        try:
            self.handle(batch, batch_id)
        finally:
            if self._admitted is not None:
                self._admitted.unpersist()

    def run(self, stream: DataFrame) -> None:
        """Take in everything that has arrived, then stop."""
        run_available(stream, self.step, self.checkpoint, self.name)

    def start(self, stream: DataFrame, processing_time: str = "1 minute") -> StreamingQuery:
        """Run as a long-lived query, one micro-batch per ``processing_time``; the caller stops it."""
        return start_continuous(stream, self.step, self.checkpoint, self.name, processing_time)


PENDING_SCHEMA = StructType(
    [
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", _long),
        StructField("key", _long),
        StructField("valid", BooleanType()),
        StructField("record_ms", _long),
    ]
)


#: Adds messages with a key, and valid ones, to an output's batch; both have their ``stream_ms``.
Count = Callable[[DataFrame, DataFrame, int], None]
CountedOutput = tuple[BatchTable, Count]


class _LatenessJob(_PositionJob):
    """A job that judges lateness, which depends on all messages with smaller offsets.

    Micro-batches only set their messages aside. They are counted together when a run has
    read its input, or after every batch of a long-lived run, so files may bring offsets in
    any order. What stays behind are the stream times, against which messages that arrive in
    a later run are judged; counts of earlier runs aren't taken back.

    With ``keep_messages`` from the first run on, the decoded messages stay too, and an output
    that is added later counts from the first one. Otherwise it starts with those that are new.
    """

    decode = True

    def __init__(self, root: str, keep_messages: bool = False):
        super().__init__(root)
        self.keep_messages = keep_messages
        self.pending = self.table("uncounted_messages", PENDING_SCHEMA)
        self.times = self.table("stream_times", prog.TIMES_SCHEMA)
        self.begun = self.table("counts_begun", BASIS_SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        previous, fresh = self.take_in(batch, batch_id, decode=self.decode)
        self.set_aside(previous, fresh, batch_id)

    def set_aside(self, previous: DataFrame, fresh: DataFrame, batch_id: int) -> None:
        rows = fresh if self.decode else fresh.withColumn("valid", F.lit(None).cast("boolean"))
        self.save(self.pending, rows, batch_id, kept=None)
        self.save(self.progress, prog.advance(previous, fresh), batch_id)

    def outputs(self) -> list[CountedOutput]:
        """What the job counts. Each output's progress is the newest batch of its own table."""
        raise NotImplementedError

    def _behind(self, spark: SparkSession, upto: int) -> dict[int, list[Count]]:
        """The outputs that lack messages up to batch ``upto``, by the last batch that they have."""
        last = self.times.newest(spark)
        last = -1 if last is None else last
        kept = self.pending.batches(spark)
        behind = {last: []} if last < upto else {}
        for table, count in self.outputs():
            done = table.newest(spark)
            if done is None:  # a new output: from the first message on if all are still there
                done = -1 if kept == list(range(len(kept))) and len(kept) > upto else last
            if done < upto:
                behind.setdefault(done, []).append(count)
        return behind

    def count_pending(self, spark: SparkSession, upto: int) -> None:
        """Count the messages set aside up to batch ``upto``, once for each output.

        The batch is noted down first: if a run stops in between, the next one counts the same
        messages again into the same batch, for the outputs that had not finished it.
        """
        behind = self._behind(spark, upto)
        if not behind:
            return
        self.begun.write(spark.createDataFrame([(upto,)], BASIS_SCHEMA), upto)
        batch = F.col("batch_id")
        counted = {}
        for done, counts in behind.items():
            rows = self.pending.read_all(spark).where((batch > done) & (batch <= upto)).drop("batch_id")
            timed = prog.with_stream_times(rows, self.times.read_batch(spark, done)).persist(StorageLevel.MEMORY_AND_DISK)
            new = timed.where(F.col("record_ms").isNotNull())
            keyed = new.where(F.col("key").isNotNull()).withColumnRenamed("keyed_stream_ms", "stream_ms")
            valid = new.where(F.col("valid")).withColumnRenamed("valid_stream_ms", "stream_ms")
            for count in counts:
                count(keyed, valid, upto)
            counted[done] = timed
        last = self.times.newest(spark)
        if last is None or last < upto:
            self.save(self.times, prog.stream_times(counted[-1 if last is None else last]), upto)
        for timed in counted.values():
            timed.unpersist()
        if not self.keep_messages:
            self.release(spark, self.pending)

    def _complete(self, spark: SparkSession) -> None:
        """Finish a count that a stopped run had begun."""
        begun = self.begun.newest(spark)
        if begun is not None:
            self.count_pending(spark, begun)

    def close(self, spark: SparkSession, batch_id: int, until: Column) -> None:
        """Publish what is final once all quarters that end at or before ``until`` are complete."""

    def step_and_close(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch of a long-lived run, which can't know what the next one brings."""
        spark = batch.sparkSession
        self.step(batch, batch_id)
        self.count_pending(spark, batch_id)
        self.close(spark, batch_id, prog.passed_time(self.progress.read_batch(spark, batch_id), PATIENCE_MS))

    def run(self, stream: DataFrame) -> None:
        """Take in everything that has arrived, then count it, publish what is final and stop.

        Results don't depend on how the input was split into batches; an interrupted run
        leaves them to the one that resumes it.
        """
        spark = stream.sparkSession
        self._complete(spark)
        super().run(stream)
        last = self.progress.newest(spark)
        if last is not None:
            self.count_pending(spark, last)
            self.close(spark, last, prog.latest_time(self.progress.read_batch(spark, last)))

    def start(self, stream: DataFrame, processing_time: str = "1 minute") -> StreamingQuery:
        """Run as a long-lived query, one micro-batch per ``processing_time``; the caller stops it.

        A quarter is final when every topic partition seen so far has passed its end, or the
        largest record time has by ``PATIENCE_MS``.
        """
        self._complete(stream.sparkSession)
        return start_continuous(stream, self.step_and_close, self.checkpoint, self.name, processing_time)


class ClosedQuarterPublisher:
    """Keeps running totals per quarter and publishes each one once, when it is closed.

    Messages that arrive after that still count in the running total.
    """

    def __init__(self, job: _PositionJob):
        self.job = job
        self.state = job.table("quarter_totals_state", QUARTER_STATE_SCHEMA)
        self.published = job.table("quarter_totals_topic", RECORD_SCHEMA)

    @property
    def output(self) -> CountedOutput:
        return self.state, self.count

    def count(self, keyed: DataFrame, valid: DataFrame, batch_id: int) -> None:
        previous = self.state.read_newest(valid.sparkSession, batch_id)
        merged = previous.unionByName(win.count_tumbling(valid, grace_ms=0)).groupBy("window_start_ms")
        self.job.save(self.state, merged.agg(F.sum("count").cast("long").alias("count")), batch_id)

    def close(self, spark: SparkSession, batch_id: int, until: Column) -> None:
        """Publish the quarters that end at or before ``until`` and that no earlier batch published."""
        earlier = self.published.read_all(spark).where(F.col("batch_id") < batch_id)
        done = earlier.select(bytes_to_long("key").alias("window_start_ms"))
        ended = self.state.read_batch(spark, batch_id).where(F.col("window_start_ms") + F.lit(QUARTER_MS) <= until)
        due = ended.join(done, "window_start_ms", "left_anti").withColumn("record_ts", ms_to_timestamp(until))
        due = due.persist(StorageLevel.MEMORY_AND_DISK)
        if not due.isEmpty():
            self.published.write(long_records(due, "window_start_ms", "count"), batch_id)
        due.unpersist()

    def totals(self, spark: SparkSession) -> DataFrame:
        """The running total of every quarter, closed or not."""
        return self.state.read_newest(spark)

    def result(self, spark: SparkSession) -> DataFrame:
        return decode_long_records(self.published.read_all(spark), "window_start_ms", "count")


class DeployedPositionJob(_LatenessJob):
    """One read of the position stream fans out to three outputs and those that you add.

    (1) per-id quarter counts with the default grace, (2) per-id minute counts, from which
    30-minute windows that slide every minute are summed up when they are read, (3) closed
    quarter totals of valid messages with zero grace, published once each as 8-byte
    big-endian key and value. The per-id tables hold per-batch increments; reading sums them.

    ``added`` names further per-id window counts: each function gets the messages with a key
    and returns ``id, window_start_ms, window_end_ms, count``, as the operators in
    ``geotide.operators.windows`` do.
    """

    name = "deployed_position_job"

    def __init__(
        self, root: str, added: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None, keep_messages: bool = False
    ):
        super().__init__(root, keep_messages)
        self.quarter_by_id = self.table("quarter_counts_by_id", PER_ID_SCHEMA, BY_WINDOW_DAY)
        self.minutes_by_id = self.table("minute_counts_by_id", MINUTE_SCHEMA, BY_WINDOW_DAY)
        self.closed = ClosedQuarterPublisher(self)
        self.added = {
            name: (self.table(f"added/{quote(name, safe='')}", PER_ID_SCHEMA, BY_WINDOW_DAY), counts)
            for name, counts in (added or {}).items()
        }

    def outputs(self) -> list[CountedOutput]:
        def increments(table: BatchTable, counts: Callable[[DataFrame], DataFrame]) -> CountedOutput:
            start = table.schema.fieldNames()[1]
            return table, lambda keyed, valid, batch_id: table.write(with_window_day(counts(keyed), start), batch_id)

        return [
            increments(self.quarter_by_id, lambda keyed: win.count_by_id_tumbling(keyed, grace_ms=QUARTER_GRACE_MS)),
            increments(self.minutes_by_id, lambda keyed: win.count_by_id_minute(keyed, grace_ms=SLIDING_GRACE_MS)),
            self.closed.output,
            *(increments(table, counts) for table, counts in self.added.values()),
        ]

    def close(self, spark: SparkSession, batch_id: int, until: Column) -> None:
        self.closed.close(spark, batch_id, until)

    def _compacted(self, table: BatchTable) -> BatchTable:
        return BatchTable(f"{table.path}_compacted", table.schema, BY_WINDOW_DAY)

    def per_id_counts(
        self,
        spark: SparkSession,
        table: BatchTable,
        since_ms: Column | None = None,
        until: int | None = None,
        days: DataFrame | None = None,
    ) -> DataFrame:
        """Current per-id counts: the latest compaction plus the increments after it.

        With ``since_ms``, only windows starting after it are read, and with ``days`` only
        those of the days in its column ``window_day``; the partitions of other days are
        skipped without being opened. With ``until``, batches after that one are left out.
        """
        *keys, count = table.schema.fieldNames()
        compacted = self._compacted(table).read_all(spark)
        upto = compacted.agg(F.max("batch_id")).scalar()
        base = compacted.where(F.col("batch_id") == upto)
        later = table.read_all(spark).where(F.col("batch_id") > F.coalesce(upto, F.lit(-1)))
        if until is not None:
            later = later.where(F.col("batch_id") <= until)
        parts = [part.select(*keys, count, "window_day") for part in (base, later)]
        if days is not None:
            parts = [part.join(days, "window_day", "left_semi") for part in parts]
        rows = parts[0].unionByName(parts[1])
        if since_ms is not None:
            rows = rows.where((F.col("window_day") >= _day(since_ms)) & (F.col(keys[1]) > since_ms))
        return rows.groupBy(*keys).agg(F.sum(count).cast("long").alias(count))

    def compact(self, spark: SparkSession) -> None:
        """Fold the increments so far into one snapshot per table, so reads stay short.

        The snapshot is written under the last batch id it covers; increments are
        left in place for the operator's own retention.
        """
        for table in (self.quarter_by_id, self.minutes_by_id, *(table for table, _ in self.added.values())):
            last = table.newest(spark)
            if last is not None:
                snapshot = self.per_id_counts(spark, table, until=last)
                self._compacted(table).write(with_window_day(snapshot, table.schema.fieldNames()[1]), last)

    def recent_quarter_counts(self, spark: SparkSession, retention_ms: int = DAY_MS) -> DataFrame:
        """Per-id quarter counts of windows starting after T - ``retention_ms``.

        T is the largest record time taken in; older day partitions are not read.
        """
        t = self.progress.read_newest(spark).agg(F.max("max_record_ms")).scalar()
        return self.per_id_counts(spark, self.quarter_by_id, since_ms=t - F.lit(retention_ms))

    def quarter_counts_by_id(self, spark: SparkSession) -> DataFrame:
        return self.per_id_counts(spark, self.quarter_by_id)

    def sliding_counts_by_id(self, spark: SparkSession) -> DataFrame:
        return win.sliding_from_minutes(self.per_id_counts(spark, self.minutes_by_id))

    def added_counts(self, spark: SparkSession, name: str) -> DataFrame:
        """The current counts of an output that was added under this name."""
        return self.per_id_counts(spark, self.added[name][0])

    def quarter_counts_by_id_at(self, spark: SparkSession, questions: DataFrame) -> DataFrame:
        """Answers ``quarter_by_id`` questions from the stored counts, reading only the days they ask for."""
        asked = lk.asked_windows(questions, "quarter_by_id", quarter_start)
        days = with_window_day(asked).select("window_day").distinct()
        return lk.per_id_at(questions, self.per_id_counts(spark, self.quarter_by_id, days=days), "quarter_by_id", quarter_start)

    def last_30_minutes_at(self, spark: SparkSession, questions: DataFrame) -> DataFrame:
        """Answers ``last_30_minutes`` questions from the stored minutes, reading only the days they ask for."""
        asked = lk.asked_windows(questions, "last_30_minutes", last_30_minutes_start)
        last_minute = F.col("window_start_ms") + F.lit(HALF_HOUR_MS - MINUTE_MS)
        covered = F.explode(F.array(_day(F.col("window_start_ms")), _day(last_minute)))
        minutes = self.per_id_counts(spark, self.minutes_by_id, days=asked.select(covered.alias("window_day")).distinct())
        return lk.last_30_minutes_at(questions, minutes)

    def quarter_count_at(self, spark: SparkSession, questions: DataFrame) -> DataFrame:
        """Answers ``quarter_total`` questions from the running totals; null where a quarter has no messages."""
        return lk.quarter_total_at(questions, self.closed.totals(spark))

    def result(self, spark: SparkSession) -> DataFrame:
        return self.closed.result(spark)


class ClosedQuarterJob(_LatenessJob):
    """Publishes one final total per closed quarter, exactly once across restarts."""

    name = "publish_closed_quarter_totals"

    def __init__(self, root: str):
        super().__init__(root)
        self.closed = ClosedQuarterPublisher(self)

    def outputs(self) -> list[CountedOutput]:
        return [self.closed.output]

    def close(self, spark: SparkSession, batch_id: int, until: Column) -> None:
        self.closed.close(spark, batch_id, until)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.closed.result(spark)


class ExportSinceJob(_LatenessJob):
    """Each run publishes the quarters that closed since the saved bookmark, then moves it.

    The bookmark is saved first. A run that was stopped between the two is completed by
    the next one, which publishes the same quarters again into the same batch.
    """

    name = "export_quarters_since"

    def __init__(self, root: str, initial_bookmark_ms: int = 0):
        super().__init__(root)
        self.initial = initial_bookmark_ms
        self.closed = ClosedQuarterPublisher(self)
        self.bookmark = self.table("bookmark", BOOKMARK_SCHEMA)
        self.published = self.closed.published

    def outputs(self) -> list[CountedOutput]:
        return [self.closed.output]

    def run(self, stream: DataFrame) -> None:
        spark = stream.sparkSession
        last = self.bookmark.newest(spark)
        if last is not None and self.published.newest(spark) != last:
            self.export(spark, last)
        super().run(stream)

    def _bookmark(self, spark: SparkSession, before: int | None = None) -> Column:
        return F.coalesce(self.bookmark.read_newest(spark, before).agg(F.max("bookmark_ms")).scalar(), F.lit(self.initial).cast("long"))

    def close(self, spark: SparkSession, batch_id: int, until: Column) -> None:
        begin = self._bookmark(spark, batch_id)
        self.bookmark.write(spark.range(1).select(F.greatest(quarter_start(until), begin).alias("bookmark_ms")), batch_id)
        self.export(spark, batch_id)

    def export(self, spark: SparkSession, batch_id: int) -> None:
        """Publish the quarters between the bookmark of this batch and the one before."""
        begin, end = self._bookmark(spark, batch_id), self._bookmark(spark, batch_id + 1)
        start = F.col("window_start_ms")
        due = self.closed.state.read_batch(spark, batch_id).where((start >= begin) & (start < end))
        self.published.write(long_records(due.withColumn("record_ts", ms_to_timestamp(end)), "window_start_ms", "count"), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.closed.result(spark)


class HemisphereRoutingJob(_PositionJob):
    """Writes northern and southern messages, unchanged, to two outputs."""

    name = "hemisphere_routing_job"

    def __init__(self, root: str):
        super().__init__(root)
        self.north = self.table("northern_hemisphere", GEO_MESSAGES_SCHEMA)
        self.south = self.table("southern_hemisphere", GEO_MESSAGES_SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        previous, fresh = self.take_in(batch, batch_id, decode=True, keep_value=True)
        routed = with_latitude(fresh).withColumn("hemisphere", hemisphere_of(F.col("lat0")))
        self.north.write(routed.where(F.col("hemisphere") == NORTH), batch_id)
        self.south.write(routed.where(F.col("hemisphere") == SOUTH), batch_id)
        self.save(self.progress, prog.advance(previous, fresh), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        north = self.north.read_all(spark).select(F.lit(NORTH).alias("hemisphere"), *RAW_COLUMNS)
        south = self.south.read_all(spark).select(F.lit(SOUTH).alias("hemisphere"), *RAW_COLUMNS)
        return north.unionByName(south)


class HemispherePublisher:
    """Keeps the running count per hemisphere and publishes every change of it."""

    def __init__(self, job: _PositionJob):
        self.job = job
        self.totals = job.table("hemisphere_totals", HEMISPHERE_STATE_SCHEMA)
        self.changelog = job.table("hemisphere_changelog_topic", CHANGELOG_SCHEMA)

    def step(self, previous: DataFrame, fresh: DataFrame, batch_id: int) -> None:
        spark = fresh.sparkSession
        before = self.totals.read_batch(spark, batch_id - 1)
        seed = F.broadcast(before.select("hemisphere", F.col("count").alias("seed_count")))
        changes = hemi.hemisphere_changelog(fresh, seed=seed)
        # All changes of a batch carry the largest record time so far: a late message's own
        # time would make an older total look like the latest one.
        latest = prog.latest_time(prog.advance(previous, fresh))
        records = text_key_records(changes.withColumn("record_ts", ms_to_timestamp(latest)), "hemisphere", "count")
        self.changelog.write(records.withColumn("msg_offset", bytes_to_long("value")), batch_id)
        after = (
            before.unionByName(hemi.hemisphere_totals(fresh))
            .groupBy("hemisphere")
            .agg(F.sum("count").cast("long").alias("count"))
        )
        self.job.save(self.totals, after, batch_id)


class HemisphereStatsJob(_PositionJob):
    """Running count per hemisphere, published as a changelog of every change."""

    name = "hemisphere_stats_job"

    def __init__(self, root: str):
        super().__init__(root)
        self.publisher = HemispherePublisher(self)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        previous, fresh = self.take_in(batch, batch_id, decode=True)
        self.publisher.step(previous, fresh, batch_id)
        self.save(self.progress, prog.advance(previous, fresh), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.publisher.totals.read_newest(spark)

    def published_changes(self, spark: SparkSession) -> DataFrame:
        records = self.publisher.changelog.read_all(spark)
        return records.select(
            bytes_to_text("key").alias("hemisphere"),
            bytes_to_long("value").alias("count"),
            "record_ts",
            "msg_offset",
            "batch_id",
        )


class CountTopicsJob(_LatenessJob):
    """Publishes both count topics from one read: every change of a hemisphere's total, and each closed quarter once.

    ``records`` has what a message broker gets. A key always goes to the same partition of its
    topic: each hemisphere has its own, in which its running total is also the offset, and
    quarters are numbered by their place in time. Records of a batch that is run again are the same.
    """

    name = "publish_count_topics_job"

    def __init__(self, root: str):
        super().__init__(root)
        self.hemispheres = HemispherePublisher(self)
        self.closed = ClosedQuarterPublisher(self)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        previous, fresh = self.take_in(batch, batch_id, decode=True)
        self.hemispheres.step(previous, fresh, batch_id)
        self.set_aside(previous, fresh, batch_id)

    def outputs(self) -> list[CountedOutput]:
        return [self.closed.output]

    def close(self, spark: SparkSession, batch_id: int, until: Column) -> None:
        self.closed.close(spark, batch_id, until)

    def records(self, spark: SparkSession, since_batch: int = 0) -> DataFrame:
        """The published records from a batch on, in the layout of the count topics."""
        changes = self.hemispheres.changelog.read_all(spark).select(
            F.lit(HEMISPHERE_TOPIC).alias("topic"),
            (bytes_to_text("key") == SOUTH).cast("int").alias("msg_partition"),
            "msg_offset", "key", "value", "record_ts", "batch_id",
        )
        quarters = self.closed.published.read_all(spark).select(
            F.lit(QUARTER_TOPIC).alias("topic"),
            F.lit(0).alias("msg_partition"),
            F.floor(bytes_to_long("key") / QUARTER_MS).alias("msg_offset"),
            "key", "value", "record_ts", "batch_id",
        )
        return changes.unionByName(quarters).where(F.col("batch_id") >= since_batch).drop("batch_id")

    def result(self, spark: SparkSession) -> DataFrame:
        """The latest published count per topic and key, as a consumer reads it."""
        return latest_published(self.records(spark)).select("topic", "key", "count")


ARCHIVE_BY_DAY = (StructField("event_day", DateType()),)


class ArchiveJob(_PositionJob):
    """Adds the stream's positions to an archive, each distinct report once.

    The archive is stored by UTC day of the event and starts from known ``history``. A batch
    is compared with the archive's reports of its own days only, and just the new ones are
    written. Messages without a key or with an unreadable payload go to a rejects table.
    """

    name = "archive_stream_job"

    def __init__(self, root: str, history: DataFrame):
        super().__init__(root)
        self.history = history.select(*POSITION_ARCHIVE_SCHEMA.fieldNames())
        self.imported = self.table("imported_archive", POSITION_ARCHIVE_SCHEMA, ARCHIVE_BY_DAY)
        self.added = self.table("added_positions", POSITION_ARCHIVE_SCHEMA, ARCHIVE_BY_DAY)
        self.rejects = self.table("rejects", GEO_MESSAGES_SCHEMA, BY_RECORD_DATE)

    @staticmethod
    def _by_day(reports: DataFrame) -> DataFrame:
        """Distinct reports with their day. All NaN are equal, and so are both zeros."""
        columns = POSITION_ARCHIVE_SCHEMA.fieldNames()
        day = F.date_from_unix_date(F.floor(F.unix_millis("event_time") / DAY_MS).cast("int"))
        return reports.select(*columns).dropDuplicates(columns).withColumn("event_day", day)

    def _import_history(self, spark: SparkSession) -> None:
        if self.imported.newest(spark) is None:
            self.imported.write(self._by_day(self.history), 0)

    def _archived(self, spark: SparkSession) -> DataFrame:
        return self.imported.read_all(spark).drop("batch_id").unionByName(self.added.read_all(spark), allowMissingColumns=True)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self._import_history(spark)
        previous, fresh = self.take_in(batch, batch_id, decode=True, keep_value=True)
        usable = F.col("valid") & F.col("key").isNotNull()
        reports = fresh.where(usable).select(F.col("key").alias("id"), "ts_ms", "latitude", "longitude", F.col("record_ts").alias("event_time"))
        found = self._by_day(reports).persist(StorageLevel.MEMORY_AND_DISK)
        days = [r[0] for r in found.select("event_day").distinct().collect()]  # a few: those that the batch touches
        earlier = F.coalesce(F.col("batch_id") < batch_id, F.lit(True))
        known = self._archived(spark).where(F.col("event_day").isin(days) & earlier)
        columns = [*POSITION_ARCHIVE_SCHEMA.fieldNames(), "event_day"]
        self.added.write(found.join(known.select(*columns), columns, "left_anti"), batch_id)
        found.unpersist()
        self.rejects.write(with_record_date(fresh).where(~usable), batch_id)
        self.save(self.progress, prog.advance(previous, fresh), batch_id)

    def run(self, stream: DataFrame) -> None:
        """Take in everything that has arrived, then stop."""
        self._import_history(stream.sparkSession)
        super().run(stream)

    def result(self, spark: SparkSession) -> DataFrame:
        """The archive so far; filters on ``event_day`` skip the other days' files."""
        return self._archived(spark).drop("batch_id")


class LabelledQuarterJob(_PositionJob):
    """Counts valid messages per payload-time quarter label, published after a 15-minute hold.

    A label's first update after a release starts its hold; once the record time
    seen reaches hold start + 15 minutes the label's current count is published,
    keyed by the label text. Later messages of the label start a new hold and are
    published again as corrections.
    """

    name = "labelled_quarter_counts_job"

    def __init__(self, root: str, hold_ms: int = HOLD_MS):
        super().__init__(root)
        self.hold_ms = hold_ms
        self.state = self.table("label_state", LABEL_STATE_SCHEMA)
        self.published = self.table("label_counts_topic", RECORD_SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous, fresh = self.take_in(batch, batch_id, decode=True)
        delta = (
            fresh.where(F.col("valid"))
            .groupBy(floor_to("ts_ms", QUARTER_MS).alias("window_start_ms"))
            .agg(
                F.count(F.lit(1)).alias("d_count"),
                F.min("record_ms").alias("d_first"),
                F.max("record_ms").alias("d_last"),
            )
        )
        before = self.state.read_batch(spark, batch_id - 1)
        merged = before.join(delta, "window_start_ms", "full_outer").select(
            "window_start_ms",
            (F.coalesce("count", F.lit(0)) + F.coalesce("d_count", F.lit(0))).cast("long").alias("count"),
            F.greatest("last_record_ms", "d_last").alias("last_record_ms"),
            F.coalesce("hold_since_ms", "d_first").alias("hold_since_ms"),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        progress = prog.advance(previous, fresh).persist(StorageLevel.MEMORY_AND_DISK)
        t = prog.latest_time(progress)
        release = (F.col("hold_since_ms") + F.lit(self.hold_ms)) <= t
        due = merged.where(release).select(
            window_label("window_start_ms").alias("window_label"), "count", ms_to_timestamp(t).alias("record_ts")
        )
        self.published.write(text_key_records(due, "window_label", "count"), batch_id)
        self.save(
            self.state, merged.withColumn("hold_since_ms", F.when(~release, F.col("hold_since_ms"))), batch_id
        )
        self.save(self.progress, progress, batch_id)
        for df in (progress, merged):
            df.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        state = self.state.read_newest(spark)
        t = self.progress.read_newest(spark).agg(F.max("max_record_ms")).scalar()
        settled = state.where(F.col("last_record_ms") + F.lit(self.hold_ms) <= t)
        return settled.select(window_label("window_start_ms").alias("window_label"), "count")

    def published_counts(self, spark: SparkSession) -> DataFrame:
        records = self.published.read_all(spark)
        return records.select(
            bytes_to_text("key").alias("window_label"),
            bytes_to_long("value").alias("count"),
            "batch_id",
        )


class RolledUpQuarterJob(_LatenessJob):
    """Per-id zero-grace quarter counts rolled up into totals, published at ticks.

    The position stream keeps the per-id increments and the running total per
    quarter. A second stream of ticks publishes, for each tick t, the quarter
    starting at floor(t) - 15 minutes if it has data; each quarter once.
    """

    name = "rolled_up_quarter_job"
    decode = False

    def __init__(self, root: str):
        super().__init__(root)
        self.per_id = self.table("quarter_counts_by_id", PER_ID_SCHEMA)
        self.totals = self.table("quarter_totals_state", QUARTER_STATE_SCHEMA)
        self.tick_state = self.table("tick_published", QUARTER_STATE_SCHEMA)
        self.tick_basis = self.table("tick_basis", BASIS_SCHEMA)
        self.published = self.table("quarter_totals_topic", RECORD_SCHEMA)

    def outputs(self) -> list[CountedOutput]:
        return [(self.totals, self.count)]

    def count(self, keyed: DataFrame, valid: DataFrame, batch_id: int) -> None:
        spark = keyed.sparkSession
        per_id = win.count_by_id_tumbling(keyed, grace_ms=0).persist(StorageLevel.MEMORY_AND_DISK)
        self.per_id.write(per_id, batch_id)
        totals = (
            self.totals.read_newest(spark, batch_id)
            .unionByName(win.roll_up(per_id))
            .groupBy("window_start_ms")
            .agg(F.sum("count").cast("long").alias("count"))
        )
        self.save(self.totals, totals, batch_id)
        per_id.unpersist()

    def handle_ticks(self, ticks: DataFrame, batch_id: int) -> None:
        spark = ticks.sparkSession
        quarters = (
            ticks.where((F.col("kind") == "tick") & F.col("at_ts").isNotNull())
            .groupBy(previous_quarter_start(F.unix_millis("at_ts")).alias("window_start_ms"))
            .agg(F.max("at_ts").alias("record_ts"))
        )
        done = self.tick_state.read_batch(spark, batch_id - 1)
        # A batch of ticks that is run again must see the totals it saw the first time.
        if self.tick_basis.newest(spark) != batch_id:
            newest = self.totals.newest(spark)
            self.tick_basis.write(spark.createDataFrame([(-1 if newest is None else newest,)], BASIS_SCHEMA), batch_id)
        totals = self.totals.read_batch(spark, self.tick_basis.read_batch(spark, batch_id).first()[0])
        due = quarters.join(done.select("window_start_ms"), "window_start_ms", "left_anti").join(
            totals, "window_start_ms"
        ).persist(StorageLevel.MEMORY_AND_DISK)
        self.published.write(
            long_records(due, "window_start_ms", "count"),
            batch_id,
        )
        self.tick_state.write(
            done.unionByName(due.select("window_start_ms", "count")),
            batch_id,
        )
        due.unpersist()

    def run_ticks(self, ticks: DataFrame) -> None:
        run_available(ticks, self.handle_ticks, f"{self.checkpoint}_ticks", f"{self.name}_ticks")

    def result(self, spark: SparkSession) -> DataFrame:
        return decode_long_records(self.published.read_all(spark), "window_start_ms", "count")


class LandingJob(_PositionJob):
    """Lands the raw position topic: each message once, exactly as read."""

    name = "read_geo_stream"

    def __init__(self, root: str):
        super().__init__(root)
        self.landed = self.table("geo_messages", GEO_MESSAGES_SCHEMA, BY_RECORD_DATE)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        previous, fresh = self.take_in(batch, batch_id, decode=False, keep_value=True)
        self.landed.write(with_record_date(fresh), batch_id)
        self.save(self.progress, prog.advance(previous, fresh), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.landed.read_all(spark).select(*RAW_COLUMNS)


DECODED_SCHEMA = StructType(
    [
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", _long),
        StructField("key", _long),
        StructField("record_ts", TimestampType()),
        StructField("id", _long),
        StructField("ts_ms", _long),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
)


class QuarantineJob(_PositionJob):
    """Splits the stream into decoded positions and a rejects table of unreadable messages.

    Rejects keep the message exactly as it arrived; valid messages go on as typed
    positions. Neither output stops on a bad message.
    """

    name = "quarantine_malformed"

    def __init__(self, root: str):
        super().__init__(root)
        self.rejects = self.table("rejects", GEO_MESSAGES_SCHEMA, BY_RECORD_DATE)
        self.decoded = self.table("positions", DECODED_SCHEMA, BY_RECORD_DATE)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        previous, fresh = self.take_in(batch, batch_id, decode=True, keep_value=True)
        dated = with_record_date(fresh)
        self.rejects.write(dated.where(~F.col("valid")), batch_id)
        self.decoded.write(dated.where(F.col("valid")), batch_id)
        self.save(self.progress, prog.advance(previous, fresh), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.rejects.read_all(spark).select(*RAW_COLUMNS)


class ObservedRoutingJob(_PositionJob):
    """Passes messages through unchanged and reports north/south/other counts per batch."""

    name = "observe_hemispheres"

    def __init__(self, root: str):
        super().__init__(root)
        self.passed = self.table("messages", GEO_MESSAGES_SCHEMA)
        self.metrics = self.table("hemisphere_metrics", TALLY_SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous, fresh = self.take_in(batch, batch_id, decode=True, keep_value=True)
        lat = F.col("lat0")
        seen = Observation(f"hemispheres_{batch_id}")
        watched = with_latitude(fresh).observe(
            seen,
            F.count_if(lat > 0).alias("northern"),
            F.count_if(lat < 0).alias("southern"),
            F.count_if(~((lat > 0) | (lat < 0))).alias("other"),
        )
        self.passed.write(watched, batch_id)
        tally = seen.get
        row = (int(tally.get("northern") or 0), int(tally.get("southern") or 0), int(tally.get("other") or 0))
        self.metrics.write(spark.createDataFrame([row], TALLY_SCHEMA), batch_id)
        self.save(self.progress, prog.advance(previous, fresh), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        m = self.metrics.read_all(spark)
        return m.agg(
            F.coalesce(F.sum("northern"), F.lit(0)).cast("long").alias("northern"),
            F.coalesce(F.sum("southern"), F.lit(0)).cast("long").alias("southern"),
            F.coalesce(F.sum("other"), F.lit(0)).cast("long").alias("other"),
        )


@dataclass(frozen=True)
class Output:
    """A user's transformation of source messages.

    ``transform`` gets the new messages of a batch, unchanged, and its rows are appended.
    With ``combine`` the output is a running result instead: ``combine`` gets the earlier
    result together with the new rows and returns the result that replaces it.
    With ``decoded`` the messages also have their payload fields, which are decoded once for
    all such outputs.
    """

    transform: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame] | None = None
    decoded: bool = False

    def rows(self, msgs: DataFrame) -> DataFrame:
        return self.transform(msgs.select(*RAW_COLUMNS, *(PAYLOAD_FIELDS if self.decoded else [])))


class CustomOutputsJob(_PositionJob):
    """Feeds one read of the position stream to any number of named transformations.

    Each output has its own table, whose newest batch is its progress: a batch that is run
    again after a stop skips the outputs that had finished it. An output that is added
    later starts with the messages that arrive from then on.
    """

    name = "custom_outputs_job"

    def __init__(self, root: str, outputs: Mapping[str, Output]):
        super().__init__(root)
        self.outputs = dict(outputs)

    def output_table(self, spark: SparkSession, name: str) -> BatchTable:
        empty = messages(spark.createDataFrame([], GEO_MESSAGES_SCHEMA), decode=True, keep_value=True)
        rows = self.outputs[name].rows(empty)
        return self.table(f"outputs/{quote(name, safe='')}", rows.schema)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decode = any(output.decoded for output in self.outputs.values())
        previous, fresh = self.take_in(batch, batch_id, decode=decode, keep_value=True)
        for name, output in self.outputs.items():
            table = self.output_table(spark, name)
            if table.newest(spark) == batch_id:
                continue
            rows = output.rows(fresh)
            if output.combine:
                self.save(table, output.combine(table.read_newest(spark, batch_id).unionByName(rows)), batch_id)
            else:
                table.write(rows, batch_id)
        self.save(self.progress, prog.advance(previous, fresh), batch_id)

    def read_output(self, spark: SparkSession, name: str) -> DataFrame:
        """The rows of one output so far."""
        table = self.output_table(spark, name)
        return table.read_newest(spark) if self.outputs[name].combine else table.read_all(spark).drop("batch_id")

    def result(self, spark: SparkSession) -> DataFrame:
        """Each output's name and number of rows."""
        sizes = [
            self.read_output(spark, name).agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("rows"))
            for name in self.outputs
        ]
        return reduce(DataFrame.unionByName, sizes, spark.createDataFrame([], "output string, rows long"))


class CurrentPositionsJob(_PositionJob):
    """Keeps the latest position of every emitter, starting from known ``history``.

    The positions stay readable while the stream runs; late messages never replace newer ones.
    """

    name = "current_positions_job"

    def __init__(self, root: str, history: DataFrame):
        super().__init__(root)
        self.history = history.select(*POSITION_COLUMNS)
        self.positions = self.table("positions", POSITION_SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        previous, fresh = self.take_in(batch, batch_id, decode=True, keep_value=True)
        before = self.positions.read_batch(batch.sparkSession, batch_id - 1) if batch_id else self.history
        self.save(self.positions, latest_positions(before.unionByName(message_positions(fresh))), batch_id)
        self.save(self.progress, prog.advance(previous, fresh), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        if self.positions.newest(spark) is None:
            return latest_positions(self.history)
        return self.positions.read_newest(spark)


class CountTopicLandingJob:
    """Reads the published count topics and lands each record once, decoded."""

    name = "read_count_stream"

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.progress = BatchTable(f"{self.root}/tables/progress", TOPIC_PROGRESS_SCHEMA)
        self.landed = BatchTable(f"{self.root}/tables/count_records", COUNT_RECORDS_SCHEMA)
        self.taken = BatchTable(f"{self.root}/tables/taken_offsets", TOPIC_TAKEN_SCHEMA)

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoints/{self.name}"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = self.progress.read_batch(spark, batch_id - 1)
        decoded = decode_count_records(batch)
        keys = ("topic", "msg_partition")
        earlier = self.taken.read_all(spark).where(F.col("batch_id") < batch_id).drop("batch_id")
        fresh = prog.admit(decoded, previous, earlier, keys).persist(StorageLevel.MEMORY_AND_DISK)
        self.landed.write(fresh, batch_id)
        self.taken.write(prog.taken_offsets(fresh, keys), batch_id)
        advanced = (
            previous.unionByName(fresh.groupBy(*keys).agg(F.max("msg_offset").alias("max_offset")))
            .groupBy(*keys)
            .agg(F.max("max_offset").alias("max_offset"))
        )
        self.progress.write(advanced, batch_id)
        fresh.unpersist()

    def run(self, stream: DataFrame) -> None:
        """Take in everything that has arrived, then stop."""
        run_available(stream, self.handle, self.checkpoint, self.name)

    def start(self, stream: DataFrame, processing_time: str = "1 minute") -> StreamingQuery:
        """Run as a long-lived query, one micro-batch per ``processing_time``; the caller stops it."""
        return start_continuous(stream, self.handle, self.checkpoint, self.name, processing_time)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.landed.read_all(spark).select(*COUNT_RECORDS_SCHEMA.fieldNames())


__all__ = [
    "ArchiveJob",
    "ClosedQuarterJob",
    "CountTopicLandingJob",
    "CountTopicsJob",
    "CurrentPositionsJob",
    "CustomOutputsJob",
    "DeployedPositionJob",
    "ExportSinceJob",
    "HemisphereRoutingJob",
    "HemisphereStatsJob",
    "LabelledQuarterJob",
    "LandingJob",
    "ObservedRoutingJob",
    "Output",
    "QuarantineJob",
    "RolledUpQuarterJob",
    "run_available",
    "start_continuous",
]
