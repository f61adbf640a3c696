"""Score scoring requests continuously as they arrive.

The model is loaded once, before the stream starts.  Scoring is stateless,
so each micro-batch is a map over its rows.  Scores go to a Parquet file
sink whose commit log, together with the query checkpoint, makes every
request land exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.plans.scoring import load_model, score_requests

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, body string"


def start_request_stream(
    spark: SparkSession,
    source: str,
    model_path: str,
    sink: str,
    checkpoint: str,
    *,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Start the scoring stream; returns the ``StreamingQuery``."""
    model = load_model(model_path)
    requests = (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("pathGlobFilter", file_glob)
        .parquet(source)
    )
    scores = score_requests(model, requests)
    writer = (
        scores.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)


def run_request_stream(
    spark: SparkSession, source: str, model_path: str, out_dir: str, file_glob: str = "*.parquet"
) -> DataFrame:
    """Stream every request file in folder ``source`` through the model and
    return the sink table."""
    sink, checkpoint = f"{out_dir}/scores", f"{out_dir}/checkpoint"
    query = start_request_stream(spark, source, model_path, sink, checkpoint, file_glob=file_glob)
    query.awaitTermination()
    return spark.read.parquet(sink)
