"""Upload jobs: CSV lines to typed transactions, a quarantine and reports on the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.plans.modeling import build_modeling_table
from riskfold.plans.tables import upload_lines
from riskfold.session import output_path
from riskfold.sources.csv_table import write_and_reload
from riskfold.sources.uploads import infer_columns, parse_records, typed_cells, upload_transactions


def ingest_uploads(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse uploads once and write them under ``out_dir``; return the typed transactions.

    ``out_dir/status=loaded`` holds the transactions and
    ``out_dir/status=quarantined`` the malformed lines, with upload_id, line_no
    and reason.
    """
    records = parse_records(lines)
    status = F.when(F.col("reason").isNull(), "loaded").otherwise("quarantined")
    records.withColumn("status", status).write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    stored = lines.sparkSession.read.schema(records.schema.add("status", "string")).parquet(out_dir)
    return stored.where("status = 'loaded'").drop("reason", "status")


def run_ingest_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_uploads(upload_lines(spark, data_dir), output_path(spark, "uploads"))


def run_modeling_table_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled modeling table of the transactions in all uploads, written as CSV and read back."""
    table = build_modeling_table(upload_transactions(upload_lines(spark, data_dir)))
    return write_and_reload(table, output_path(spark, "modeling_table_from_csv"), replace=True)


def scan_csv_files(lines: DataFrame, out_dir: str) -> DataFrame:
    """Columns and types of files of unknown layout, as written.

    Writes ``columns`` (one row per file and column) and ``rows`` (every sound
    line with its values typed as inferred) under ``out_dir``.
    """
    spark = lines.sparkSession
    infer_columns(lines).write.mode("errorifexists").parquet(f"{out_dir}/columns")
    columns = spark.read.parquet(f"{out_dir}/columns")
    typed_cells(lines, columns).write.mode("errorifexists").parquet(f"{out_dir}/rows")
    return columns


def run_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema found in every upload."""
    return scan_csv_files(upload_lines(spark, data_dir), output_path(spark, "csv_scan"))


def upload_quality(lines: DataFrame) -> DataFrame:
    """Per upload: lines, loaded rows, skipped empty lines and quarantined
    lines by reason, so merchants with malformed files can be followed up."""
    reason = F.col("reason")
    per_line = lines.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if((F.col("line_no") > 1) & (F.col("line") == "")).alias("empty_lines"),
    )
    parsed = parse_records(lines).groupBy("upload_id").agg(
        F.count_if(reason.isNull()).alias("loaded"),
        F.count("reason").alias("quarantined"),
        F.count_if(reason == "unclosed quote").alias("unclosed_quote"),
        F.count_if(reason == "field count differs from header").alias("field_count_mismatch"),
        F.count_if(reason == "upload has no header line").alias("no_header"),
    )
    counts = ["loaded", "empty_lines", "quarantined", "unclosed_quote", "field_count_mismatch", "no_header"]
    return per_line.join(parsed, "upload_id", "left").select(
        "upload_id", "lines", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]
    )


def run_upload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded and quarantined line counts of every upload."""
    return upload_quality(upload_lines(spark, data_dir))
