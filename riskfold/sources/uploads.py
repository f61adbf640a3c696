"""Merchant CSV uploads, stored one row per line, parsed into transactions.

Line 1 of each upload is its header; fields map to columns by header name,
so files with another column order or without some columns load correctly.
Empty lines are skipped; a line with an unclosed quote or a field count that
differs from its header's is quarantined with a reason instead of loaded.
Missing-value tokens become NULL in any column and numeric columns are cast
only from decimal text (anything else becomes NULL, never an error).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.sources.transactions import REQUIRED_COLUMNS, TRANSACTION_SCHEMA, read_decimal

# Field texts read as missing, in any column.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Header rows (one per upload, a few hundred bytes each) broadcast at most.
MAX_BROADCAST_HEADERS = 200_000

# Stand in for commas that separate fields of a quoted line, and for the mark itself where the text holds it.
_MARK, _SEPARATOR = "\u0001a", "\u0001b"

def header_names(line: Column) -> Column:
    """Header names: split at commas, byte-order mark and blanks removed."""
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    return F.transform(F.split(no_bom, ","), lambda n: F.trim(n))


def split_fields(line: Column) -> Column:
    """CSV fields of one line (quotes balanced): quoted fields unquoted, ``""`` -> ``"``.

    The line is cut at its quotes, so every second part lies outside them and
    only commas there separate fields.  Work grows with the line's length.
    """
    parts = F.split(F.replace(line, F.lit("\u0001"), F.lit(_MARK)), '"', -1)
    marked = F.transform(
        parts, lambda part, i: F.when(i % 2 == 0, F.replace(part, F.lit(","), F.lit(_SEPARATOR))).otherwise(part)
    )
    raw = F.split(F.array_join(marked, '"'), _SEPARATOR, -1)
    return F.transform(raw, lambda field: F.replace(_unquoted(field), F.lit(_MARK), F.lit("\u0001")))


def _unquoted(field: Column) -> Column:
    quoted = F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"')) & (F.length(field) > 1)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def upload_headers(lines: DataFrame) -> DataFrame:
    """upload_id and the header's column names of every upload."""
    first = lines.where(F.col("line_no") == 1).dropDuplicates(["upload_id"])
    return first.select("upload_id", header_names(F.col("line")).alias("names"))


def parse_lines(
    lines: DataFrame, headers: DataFrame, *, max_broadcast_headers: int = MAX_BROADCAST_HEADERS
) -> DataFrame:
    """One row per data line that isn't empty: upload_id, line_no, fields and reason.

    ``headers`` has upload_id, names and whatever the caller needs beside each
    line; its columns are kept.  ``reason`` says why a line is malformed and is
    NULL for a sound one.
    """
    body = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    quotes = F.length(F.col("line")) - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    # Most lines hold no quote: a plain split serves them, and only quoted
    # lines take the quote-aware split.
    fields = F.when(quotes == 0, F.split(F.col("line"), ",", -1)).when(quotes % 2 == 0, split_fields(F.col("line")))
    # One header row per upload.  A single upload may hold a large share of
    # all lines, so the lines should not be shuffled by upload: the headers
    # are broadcast when their counted number is within a fixed bound, and
    # only beyond it joined by key (adaptive execution splits skewed keys).
    if headers.count() <= max_broadcast_headers:
        headers = F.broadcast(headers)
    parsed = body.join(headers, "upload_id", "left").select(
        "upload_id", "line_no", *headers.columns[1:], fields.alias("fields")
    )
    reason = (
        F.when(F.col("names").isNull(), F.lit("upload has no header line"))
        .when(F.col("fields").isNull(), F.lit("unclosed quote"))
        .when(F.size("fields") != F.size("names"), F.lit("field count differs from header"))
    )
    return parsed.withColumn("reason", reason)


def present(text: Column) -> Column:
    """``text``, or NULL where it says that the value is missing."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def _typed(text: Column, dtype: T.DataType) -> Column:
    clean = present(text)
    if isinstance(dtype, T.StringType):
        return clean
    return read_decimal(clean, dtype)


def parse_records(
    lines: DataFrame,
    schema: T.StructType = TRANSACTION_SCHEMA,
    *,
    max_broadcast_headers: int = MAX_BROADCAST_HEADERS,
) -> DataFrame:
    """One row per data line that isn't empty: upload_id, line_no, reason, then
    the columns of ``schema``, typed.  Malformed lines have a reason and NULL
    in these columns."""
    # Where each column sits in the upload's header (0 when absent): worked
    # out once per upload rather than once per line.
    places = [F.array_position("names", f.name).cast("int").alias(f"_pos_{i}") for i, f in enumerate(schema.fields)]
    headers = upload_headers(lines).select("upload_id", "names", *places)
    parsed = parse_lines(lines, headers, max_broadcast_headers=max_broadcast_headers)
    columns = []
    for i, f in enumerate(schema.fields):
        place = F.col(f"_pos_{i}")
        text = F.when(F.col("reason").isNull() & (place > 0), F.try_element_at("fields", place))
        columns.append(_typed(text, f.dataType).alias(f.name))
    return parsed.select("upload_id", "line_no", "reason", *columns)


def parse_uploads(
    lines: DataFrame,
    schema: T.StructType = TRANSACTION_SCHEMA,
    *,
    max_broadcast_headers: int = MAX_BROADCAST_HEADERS,
) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)``: typed transaction rows keyed by ``upload_id,
    line_no``, and malformed lines with ``upload_id, line_no, reason``."""
    records = parse_records(lines, schema, max_broadcast_headers=max_broadcast_headers)
    quarantine = records.where(F.col("reason").isNotNull()).select("upload_id", "line_no", "reason")
    return records.where(F.col("reason").isNull()).drop("reason"), quarantine


def require_header_columns(lines: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> None:
    """Fail with an error that lists every needed column that some upload's header lacks."""
    needed = F.array(*[F.lit(name) for name in required])
    lacking = upload_headers(lines).select(F.explode(F.array_except(needed, "names")).alias("name")).distinct()
    absent = sorted(row["name"] for row in lacking.collect())  # a few names at most
    if absent:
        raise ValueError("an upload has no column " + ", ".join(absent))


def upload_transactions(lines: DataFrame) -> DataFrame:
    """Sound records of all uploads as one transaction table.

    Files without transaction ids count a record by its amount: it gets an id
    made of its place when it has one.
    """
    require_header_columns(lines)
    records = parse_records(lines)
    without_ids = upload_headers(lines).where(~F.array_contains("names", "TransactionId")).select("upload_id", F.lit(True).alias("_numbered"))
    if without_ids.count() <= MAX_BROADCAST_HEADERS:
        without_ids = F.broadcast(without_ids)
    place = F.when(F.col("Amount").isNotNull(), F.concat_ws(":", "upload_id", F.col("line_no").cast("string")))
    named = F.when(F.col("_numbered"), place).otherwise(F.col("TransactionId"))
    return (
        records.where(F.col("reason").isNull())
        .join(without_ids, "upload_id", "left")
        .withColumn("TransactionId", named)
        .select(*[f.name for f in TRANSACTION_SCHEMA.fields])
    )


WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def infer_columns(lines: DataFrame) -> DataFrame:
    """Columns found in files of unknown layout, one row per upload and header field.

    Returns upload_id, position (from 1), column_name, data_type, non_null and
    nulls, counted over all sound lines.  A column is ``bigint`` when all its
    values are whole numbers of 64 bits, ``double`` when all are numbers or it
    has no value, else ``string``.
    """
    headers = upload_headers(lines)
    sound = parse_lines(lines, headers).where(F.col("reason").isNull())
    values = sound.select("upload_id", F.posexplode("fields").alias("place", "text")).withColumn("text", present(F.col("text")))
    whole = F.when(F.col("text").rlike(WHOLE_NUMBER), F.col("text")).try_cast("bigint").isNotNull()
    counts = values.groupBy("upload_id", "place").agg(
        F.count("text").alias("non_null"),
        F.count_if(F.col("text").isNull()).alias("nulls"),
        F.count_if(whole).alias("whole"),
        F.count_if(F.col("text").rlike(NUMBER)).alias("numbers"),
    )
    columns = headers.select("upload_id", F.posexplode("names").alias("place", "column_name"))
    found = F.coalesce("non_null", F.lit(0))
    data_type = (
        F.when((found > 0) & (F.col("whole") == found), "bigint")
        .when((found == 0) | (F.col("numbers") == found), "double")
        .otherwise("string")
    )
    return columns.join(counts, ["upload_id", "place"], "left").select(
        "upload_id",
        (F.col("place") + 1).alias("position"),
        "column_name",
        data_type.alias("data_type"),
        found.alias("non_null"),
        F.coalesce("nulls", F.lit(0)).alias("nulls"),
    )


def typed_cells(lines: DataFrame, columns: DataFrame) -> DataFrame:
    """Sound lines with their values typed as ``infer_columns`` found them.

    Returns upload_id, line_no, names and cells.  Files differ in their
    columns, so the cells are VARIANT values, each of its column's own type.
    """
    in_order = F.sort_array(F.collect_list(F.struct("position", "column_name", "data_type")))
    layouts = columns.groupBy("upload_id").agg(in_order.alias("layout"))
    headers = layouts.select("upload_id", F.col("layout.column_name").alias("names"), F.col("layout.data_type").alias("types"))
    sound = parse_lines(lines, headers).where(F.col("reason").isNull())

    def typed(text: Column, data_type: Column) -> Column:
        value = present(text)
        return (
            F.when(data_type == "bigint", value.try_cast("bigint").cast("variant"))
            .when(data_type == "double", value.try_cast("double").cast("variant"))
            .otherwise(value.cast("variant"))
        )

    return sound.select("upload_id", "line_no", "names", F.zip_with("fields", "types", typed).alias("cells"))
