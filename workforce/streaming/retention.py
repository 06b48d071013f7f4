"""Streams into the warehouse, and monthly exit counts kept current.

``stream_warehouse_load`` turns staging rows arriving as files in a folder into all
that a batch load makes of them; ``stream_retention_events`` only appends their
hire and exit events. Each micro-batch is committed to the warehouse as a load of its
own, with a negative load id, so reports count streamed rows like stored ones and ids
never meet those of batch loads.

``stream_monthly_exits`` keeps exit counts per month current while events
arrive. Late and back-dated events must still count, so there is no
watermark: the state is one count per calendar month that has exits, which
stays small however many events stream through.

All write every micro-batch into a new folder and record it once it is complete. A batch
that is replayed after a stop is skipped if it was recorded and written anew if it
wasn't, so every row counts once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from workforce import schemas
from workforce.functions import DEFAULT_AS_OF, is_exit_event, month_start
from workforce.operators.joins import many_rows
from workforce.plans import loads, quality
from workforce.plans.warehouse import REJECTS, Warehouse, commit, planned_tables, write_attempt
from workforce.schemas import DIM_EMPLOYEE, DIM_TIME, PERFORMANCE_FACT, RETENTION_FACT, STAGING
from workforce.session import scratch_path
from workforce.sources.records import add_record, read_records

_BATCHES = "batch_id bigint, attempt string"
COUNTS = "counts"

#: Makes the tables of one micro-batch: (warehouse before it, its rows, name of the stream, load id).
Step = Callable[[Warehouse, DataFrame, str, int], dict[str, DataFrame]]


# --------------------------------------------------------------------------
# Loads


def _committing(warehouse: Warehouse, stream: str, as_of, step: Step) -> Callable[[DataFrame, int], None]:
    """Commit what ``step`` makes of each micro-batch, unless the batch is committed already."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        source = f"{stream}#{batch_id}"
        if not warehouse.commits().where(F.col("source") == source).isEmpty():
            return
        load_id = min(warehouse.commits().agg(F.min("load_id")).first()[0] or 0, 0) - 1
        tables = step(warehouse.frozen(), batch, stream, load_id)
        commit(warehouse, load_id, as_of, write_attempt(warehouse.root, load_id, uuid.uuid4().hex[:12], tables), source)

    return load_batch


def start_warehouse_stream(
    warehouse: Warehouse, source: str, checkpoint: str, step: Step, as_of=DEFAULT_AS_OF,
    files_per_batch: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Start a stream from staging files in ``source`` into the warehouse.

    ``checkpoint`` names the stream: started again with it, the stream goes on where it
    stopped. With ``processing_time`` (for example ``"5 minutes"``) the query keeps
    running and picks up new files as they arrive; without it, it processes
    the files present now and stops.
    """
    extracts = _limited(warehouse.spark.readStream.schema(schemas.schema_of(STAGING)), files_per_batch).parquet(source)
    writer = extracts.writeStream.foreachBatch(_committing(warehouse, checkpoint, as_of, step)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def retention_events(as_of=DEFAULT_AS_OF) -> Step:
    """Append one hire or exit event for each row; those without an employee number are rejected."""

    def step(_: Warehouse, batch: DataFrame, stream: str, load_id: int) -> dict[str, DataFrame]:
        reasons = F.array(F.lit("null_key")).alias("reasons")
        return {
            RETENTION_FACT: loads.load_retention_fact(batch.where("EmployeeNumber is not null"), as_of, load_id),
            REJECTS: batch.where("EmployeeNumber is null").select("*", reasons),
        }

    return step


def whole_load(as_of=DEFAULT_AS_OF) -> Step:
    """Load each row as a batch load does. Of rows that share an employee number, one is loaded in the stream's life."""

    def step(now: Warehouse, batch: DataFrame, stream: str, load_id: int) -> dict[str, DataFrame]:
        # Stored first, so that the row numbers stay the same in all tables made from them.
        rows = scratch_path(now.spark, "arrived")
        batch.withColumn("row", F.monotonically_increasing_id()).write.parquet(rows)
        rows = now.spark.read.parquet(rows)
        loaded = now.loaded(STAGING, stream).select(F.col("EmployeeNumber").alias("loaded_number")).distinct()
        sound = rows.where(F.size(quality.broken_rules(F.lit(False))) == 0)
        firsts = sound.groupBy("EmployeeNumber").agg(F.min("row").alias("row"))
        firsts = firsts.join(many_rows(loaded), F.col("EmployeeNumber") == F.col("loaded_number"), "left_anti").select("row", F.lit(True).alias("first"))
        others = quality.broken_rules(F.lit(False))
        reasons = F.when(F.col("first").isNotNull(), F.array().cast("array<string>")).when(F.size(others) > 0, others).otherwise(F.array(F.lit("duplicate_key")))
        path = scratch_path(now.spark, "judged")
        rows.join(many_rows(firsts), "row", "left").withColumn("reasons", reasons).drop("row", "first").write.parquet(path)
        judged = now.spark.read.parquet(path)
        accepted = judged.where("size(reasons) = 0").drop("reasons")
        return planned_tables(accepted, now.tables(), as_of, load_id) | {STAGING: accepted, REJECTS: judged.where("size(reasons) > 0")}

    return step


def stream_retention_events(
    warehouse: Warehouse, source: str, checkpoint: str, as_of=DEFAULT_AS_OF, files_per_batch: int | None = None
) -> DataFrame:
    """Append the events of every staging file in ``source`` to the retention fact.

    Runs until the files present now are processed, then returns employee_id,
    event_date and event_type of all events that this stream has loaded.
    """
    start_warehouse_stream(warehouse, source, checkpoint, retention_events(as_of), as_of, files_per_batch).awaitTermination()
    return warehouse.loaded(RETENTION_FACT, checkpoint).select("employee_id", "event_date", "event_type")


def stream_warehouse_load(
    warehouse: Warehouse, source: str, checkpoint: str, as_of=DEFAULT_AS_OF, files_per_batch: int | None = None
) -> DataFrame:
    """Load every staging file in ``source`` into the dimensions and facts.

    Runs until the files present now are processed, then returns table_name and row_count
    of the dimensions and facts, stored rows included, and of the stream's rejected rows.
    """
    start_warehouse_stream(warehouse, source, checkpoint, whole_load(as_of), as_of, files_per_batch).awaitTermination()
    rejected = warehouse.loaded(REJECTS, checkpoint).agg(F.count("*").alias("row_count")).select(F.lit("rejected").alias("table_name"), "row_count")
    stored = warehouse.row_counts().where(F.col("table_name").isin(DIM_EMPLOYEE, DIM_TIME, PERFORMANCE_FACT, RETENTION_FACT))
    return stored.unionByName(rejected)


# --------------------------------------------------------------------------
# Monthly exits


def _records_path(sink: str) -> str:
    return f"{sink.rstrip('/')}/_batches.parquet"


def _once(sink: str, write: Callable[[DataFrame, int, str], None]) -> Callable[[DataFrame, int], None]:
    """Let ``write`` put each micro-batch into a new folder, unless the batch is recorded already."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not read_records(spark, _records_path(sink), _BATCHES).where(F.col("batch_id") == batch_id).isEmpty():
            return
        attempt = uuid.uuid4().hex[:12]
        write(batch, batch_id, f"batch_id={batch_id}/attempt={attempt}")
        add_record(spark, _records_path(sink), _BATCHES, (batch_id, attempt))

    return write_batch


def _limited(reader: DataStreamReader, files_per_batch: int | None) -> DataStreamReader:
    return reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader


def monthly_exit_counts(events: DataFrame) -> DataFrame:
    """Exit rows per calendar month of event_date (streaming or batch)."""
    return events.where(is_exit_event()).groupBy(month_start("event_date").alias("month")).agg(
        F.count(F.lit(1)).alias("exits")
    )


def stream_monthly_exits(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep exits per month current over retention event files arriving in ``source``.

    Returns the newest complete table: month, exits, sorted by month.
    """
    events = _limited(spark.readStream.schema(schemas.schema_of(RETENTION_FACT)), files_per_batch).parquet(source)

    def write(batch: DataFrame, batch_id: int, folder: str) -> None:
        batch.write.parquet(f"{sink.rstrip('/')}/{COUNTS}/{folder}")

    query = (
        monthly_exit_counts(events)
        .writeStream.outputMode("complete")
        .foreachBatch(_once(sink, write))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_monthly_exits(spark, sink)


def latest_monthly_exits(spark: SparkSession, sink: str) -> DataFrame:
    """The newest table the monthly-exits stream wrote; only that folder is read."""
    newest = read_records(spark, _records_path(sink), _BATCHES).orderBy(F.desc("batch_id")).first()
    schema = "month date, exits bigint"
    if newest is None:
        return spark.createDataFrame([], schema)
    folder = f"{sink.rstrip('/')}/{COUNTS}/batch_id={newest.batch_id}/attempt={newest.attempt}"
    return spark.read.schema(schema).parquet(folder).orderBy(F.col("month").asc_nulls_last())
