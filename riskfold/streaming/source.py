"""Where a stream finds the files of a table."""

from __future__ import annotations

from pyspark.sql import SparkSession


def stream_source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """Folder and file name pattern that stream ``table``.

    A table that is a folder of part files is streamed from that folder; one
    that is a single file, which no stream takes as its path, from the folder
    around it.
    """
    path = f"{data_dir.rstrip('/')}/{table}"
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{table}"):
        return data_dir, table
    return path, "*.parquet"
