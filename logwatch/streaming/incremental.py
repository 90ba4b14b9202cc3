"""Incremental jobs over a stream with state kept as versioned tables.

Each micro-batch runs a *step*: ``(batch, state) -> (output, new_state)``, where
all three are ordinary DataFrames.  The step runs as distributed Spark work,
never per key in Python, so a hot key is spread like any other data.

Layout under the job's folder (which lives under ``spark.checkpoint.dir``)::

    checkpoint/            Spark's source offsets and commit log
    state/batch=<id>/      state after micro-batch <id>
    out/batch=<id>/        rows emitted by micro-batch <id>
    arrived/batch=<id>/    rows of the micro-batch that wait for the end of input (only with ``arrival``)
    waiting/batch=<id>/    rows that had their turn with the micro-batch or still wait after it (with ``hold_seconds`` too)

A step judges rows in the order they arrived, but files can bring them in another one.
With ``arrival`` set, rows wait until every row that arrived earlier must have come:
``hold_seconds`` behind the newest arrival, or, without a limit, to the end of input.
The output is then the same however the input was cut into batches.

Both writes overwrite their batch folder, so when Spark replays a batch after a
failure (it reuses the batch id), the batch is written again with the same
content: output is exactly once per batch id, and a restart resumes from the
last committed batch.  Every batch reads its state from files, which also cuts
the lineage.  The last two versions of the state and of ``waiting`` stay; a run removes the
older ones it wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logwatch.session import materialize, remove_folder

Step = Callable[[DataFrame, DataFrame, int], "tuple[DataFrame, DataFrame]"]
WAITS = "_waits"  # marks stored rows whose turn has not come


@dataclass
class IncrementalJob:
    """A stateful step plus where it keeps its files."""

    work_dir: str
    state_schema: T.StructType
    out_schema: T.StructType
    step: Step
    # Called once at end of input with the last state; returns final output rows.
    finish: Callable[[DataFrame], DataFrame] | None = None
    # Called with each batch's written output and batch id (for example to publish
    # alerts); it must overwrite per batch id so that a replayed batch publishes the same rows.
    publish: Callable[[DataFrame, int], None] | None = None
    # Arrival time of rows that may come in another order, and how far behind the newest one
    # the others may be (None: as far as the whole input).
    arrival: str | None = None
    hold_seconds: float | None = None
    _versions: list[int] = field(default_factory=list, init=False, repr=False)

    @property
    def checkpoint(self) -> str:
        return f"{self.work_dir}/checkpoint"

    def _state_path(self, batch_id: int) -> str:
        return f"{self.work_dir}/state/batch={batch_id}"

    def _out_path(self, batch_id: int) -> str:
        return f"{self.work_dir}/out/batch={batch_id}"

    def state_at(self, spark: SparkSession, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return spark.createDataFrame([], self.state_schema)
        return spark.read.schema(self.state_schema).parquet(self._state_path(batch_id))

    def last_batch(self, spark: SparkSession) -> int:
        """Highest batch id with a written state, or -1."""
        try:
            files = spark.read.format("binaryFile").load(f"{self.work_dir}/state")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1  # no state folder yet
        last = files.agg(F.max("batch").alias("b")).first().b
        return -1 if last is None else int(last)

    def _arrived(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        return (spark.read.schema(T.StructType(schema.fields + [T.StructField("batch", T.LongType())]))
                .parquet(f"{self.work_dir}/arrived"))

    def _waiting_path(self, batch_id: int) -> str:
        return f"{self.work_dir}/waiting/batch={batch_id}"

    def _turn(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows whose turn comes with a batch, those that came too late for theirs included; the others are kept.

        With a limit a batch reads what waited after the one before it and nothing older.  The newest
        row itself always waits or is in the batch, so the limit needs no other record.
        """
        spark, at = batch.sparkSession, F.col(self.arrival)
        if self.hold_seconds is None:
            batch.write.mode("overwrite").parquet(f"{self.work_dir}/arrived/batch={batch_id}")
            return spark.createDataFrame([], batch.schema)
        pool = (batch.unionByName(self._rest(spark, batch_id - 1)) if batch_id else batch).persist()
        try:
            newest = pool.agg(F.max(F.unix_micros(at)).alias("m")).first().m
            released = F.timestamp_micros(F.lit(newest).cast("long") - int(self.hold_seconds * 1_000_000))
            (pool.withColumn(WAITS, F.coalesce(at > released, F.lit(False)))
             .write.mode("overwrite").parquet(self._waiting_path(batch_id)))
        finally:
            pool.unpersist()
        return spark.read.parquet(self._waiting_path(batch_id)).where(~F.col(WAITS)).drop(WAITS)

    def _rest(self, spark: SparkSession, last: int) -> DataFrame:
        """Rows that still wait after a batch."""
        if self.hold_seconds is not None:
            return spark.read.parquet(self._waiting_path(last)).where(WAITS).drop(WAITS)
        schema = spark.read.parquet(f"{self.work_dir}/arrived/batch={last}").schema
        return self._arrived(spark, schema).where(F.col("batch") <= last).drop("batch")

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = self._turn(batch, batch_id) if self.arrival else batch.persist()
        try:
            prev = self.state_at(spark, batch_id - 1)
            if rows.isEmpty():
                # A batch without rows (Spark runs one after a watermark moves) changes
                # nothing: carry the state forward and emit nothing.
                out, new_state = spark.createDataFrame([], self.out_schema), prev
            else:
                out, new_state = self.step(rows, prev, batch_id)
            out.select(*self.out_schema.fieldNames()).write.mode("overwrite").parquet(self._out_path(batch_id))
            (new_state.select(*self.state_schema.fieldNames())
             .write.mode("overwrite").parquet(self._state_path(batch_id)))
            self._publish(spark, batch_id)
        finally:
            if not self.arrival:
                batch.unpersist()
        self._versions.append(batch_id)
        while self._versions[0] < batch_id - 1:  # a replay of this batch needs the one before it
            old = self._versions.pop(0)
            remove_folder(spark, self._state_path(old))
            if self.arrival and self.hold_seconds is not None:
                remove_folder(spark, self._waiting_path(old))

    def start(self, stream: DataFrame, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        writer = (stream.writeStream.foreachBatch(self._run_batch)
                  .option("checkpointLocation", self.checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def close(self, spark: SparkSession) -> None:
        """End of input: emit what the last state still holds, as one more batch.

        The flush takes the next batch id and leaves the state as it was.  If the stream is
        started again later, Spark reuses that id for its next micro-batch, which rewrites the
        flush's output; rows it had flushed come out again once they are final, so the table
        of outputs holds each of them once.
        """
        last = self.last_batch(spark)
        waiting = self.arrival is not None and last >= 0
        if self.finish is None and not waiting:
            return
        final_id, state = last + 1, self.state_at(spark, last)
        parts = []
        if waiting:
            out, state = self.step(self._rest(spark, last), state, final_id)
            parts.append(out)
            state = materialize(state.select(*self.state_schema.fieldNames()),
                                f"{self.work_dir}/closing/batch={final_id}")
        if self.finish is not None:
            parts.append(self.finish(state))
        for mode, part in zip(("overwrite", "append"), parts):
            part.select(*self.out_schema.fieldNames()).write.mode(mode).parquet(self._out_path(final_id))
        self._publish(spark, final_id)

    def _publish(self, spark: SparkSession, batch_id: int) -> None:
        if self.publish is not None:
            self.publish(spark.read.schema(self.out_schema).parquet(self._out_path(batch_id)), batch_id)

    def output(self, spark: SparkSession) -> DataFrame:
        """All rows emitted so far (without the batch column)."""
        schema = T.StructType(self.out_schema.fields + [T.StructField("batch", T.LongType())])
        if self.last_batch(spark) < 0:
            return spark.createDataFrame([], self.out_schema)
        return spark.read.schema(schema).parquet(f"{self.work_dir}/out").drop("batch")

    def current_state(self, spark: SparkSession) -> DataFrame:
        return self.state_at(spark, self.last_batch(spark))


def run_to_end(job: IncrementalJob, stream: DataFrame, timeout_s: float | None = None,
               arrival: str | None = None) -> DataFrame:
    """Run a job over all input available now, close it, and return its output.

    ``arrival`` names the arrival time of a recorded table, whose files may come in any order.
    """
    job.arrival = arrival or job.arrival
    spark = stream.sparkSession
    q = job.start(stream, available_now=True)
    q.awaitTermination(timeout_s)
    if q.isActive:
        q.stop()
        raise TimeoutError("stream did not finish in time")
    if q.exception() is not None:
        raise q.exception()
    job.close(spark)
    return job.output(spark)


def drain(stream_writer_query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query and surface its error, if any."""
    stream_writer_query.awaitTermination(timeout_s)
    if stream_writer_query.isActive:
        stream_writer_query.stop()
        raise TimeoutError("stream did not finish in time")
    if stream_writer_query.exception() is not None:
        raise stream_writer_query.exception()
