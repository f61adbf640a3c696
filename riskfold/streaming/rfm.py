"""Keep per-customer recency / frequency / monetary current from a stream.

A streaming aggregation keeps, per customer (the NULL customer included, as
its rows move the snapshot), the latest event time, the transaction count and
the value sum in the state store.  Each micro-batch emits only the customers
it changed ("update" mode); ``foreachBatch`` writes them under the batch id,
overwriting on a replay, so a restart never counts a row twice.  Every few
batches the latest rows are saved as a snapshot, so a reader needs only the
newest one and the updates after it, however long the stream has run.  Recency is computed at read
time against the snapshot (latest time over all rows + 24 hours), so the
snapshot moves as later times arrive and late rows count like any other.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.operators.customers import recency_days
from riskfold.sources.transactions import TRANSACTION_SCHEMA, clean_amount, validate_columns, with_event_time
from riskfold.streaming.source import stream_source

#: Size of the files that a micro-batch of a stored table takes.  Every batch runs the same number of
#: state tasks, so one for each small file would cost more than its rows.
BATCH_BYTES = 1 << 30
#: Micro-batches between two snapshots of the state.
SNAPSHOT_EVERY = 20


def rfm_state_updates(transactions: DataFrame) -> DataFrame:
    """Streaming aggregate: ``CustomerId, last_time, frequency, monetary``."""
    tx = with_event_time(transactions)
    return tx.groupBy("CustomerId").agg(
        F.max("event_time").alias("last_time"),
        F.count("TransactionId").alias("frequency"),
        F.coalesce(F.sum(clean_amount(tx, "Value")), F.lit(0)).alias("monetary"),
    )


def _latest_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Latest row per customer: the newest snapshot with the updates after it."""
    updates = spark.read.parquet(f"{state_dir}/updates")
    try:
        snapshots = spark.read.parquet(f"{state_dir}/snapshots")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = updates
    else:
        newest = snapshots.agg(F.max("batch_id")).first()[0]
        # Both filters are on the folders' names, so older files are not read.
        rows = snapshots.where(F.col("batch_id") == newest).unionByName(updates.where(F.col("batch_id") > newest))
    latest = Window.partitionBy("CustomerId").orderBy(F.desc("batch_id"))
    return rows.withColumn("_r", F.row_number().over(latest)).where("_r = 1").drop("_r")


def current_rfm(state_dir: str, spark: SparkSession) -> DataFrame:
    """Recency, frequency and monetary value per customer from the state in ``state_dir``."""
    state = _latest_state(spark, state_dir)
    snap = state.agg((F.max("last_time") + F.expr("INTERVAL 24 HOURS")).alias("_snapshot"))
    return (
        state.crossJoin(F.broadcast(snap))  # one row
        .where(F.col("CustomerId").isNotNull())
        .select(
            "CustomerId",
            recency_days(F.col("_snapshot"), F.col("last_time")).alias("recency"),
            F.col("frequency").cast("bigint"),
            F.col("monetary").cast("bigint"),
        )
    )


def start_rfm_stream(
    spark: SparkSession,
    source: str,
    state_dir: str,
    checkpoint: str,
    *,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
):
    """Start the stream; without ``max_files_per_trigger`` a batch takes ``BATCH_BYTES`` of files."""
    by_files = max_files_per_trigger is not None
    stream = (
        spark.readStream.schema(TRANSACTION_SCHEMA)
        .option(*("maxFilesPerTrigger", max_files_per_trigger) if by_files else ("maxBytesPerTrigger", BATCH_BYTES))
        .option("pathGlobFilter", file_glob)
        .parquet(source)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The folder name carries the batch id; a replay overwrites it.
        batch.write.mode("overwrite").parquet(f"{state_dir}/updates/batch_id={batch_id}")
        if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            state = _latest_state(batch.sparkSession, state_dir).drop("batch_id")
            state.write.mode("overwrite").parquet(f"{state_dir}/snapshots/batch_id={batch_id}")

    writer = (
        rfm_state_updates(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_rfm_stream(
    spark: SparkSession, source: str, out_dir: str, file_glob: str = "*.parquet"
) -> DataFrame:
    """Stream the transaction files of folder ``source`` to completion and
    return the current RFM table."""
    # A stream gives columns that its files lack as NULL, so their schema is checked before.
    validate_columns(spark.read.option("pathGlobFilter", file_glob).parquet(source))
    state, checkpoint = f"{out_dir}/state", f"{out_dir}/checkpoint"
    start_rfm_stream(
        spark, source, state, checkpoint, file_glob=file_glob, max_files_per_trigger=None
    ).awaitTermination()
    return current_rfm(state, spark)


def run_incremental_rfm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction table through the incremental RFM job."""
    from riskfold.plans.tables import transaction_log
    from riskfold.session import output_path

    transaction_log(spark, data_dir)  # pins the UTC session
    folder, names = stream_source(spark, data_dir, "transaction_log.parquet")
    return run_rfm_stream(spark, folder, output_path(spark, "rfm_stream"), file_glob=names)
