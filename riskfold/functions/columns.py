"""Schema-driven column roles (no job is launched)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskfold.sources.transactions import ID_COLUMNS

_NUMERIC = (T.NumericType, T.BooleanType)


def column_role(dtype: T.DataType) -> str:
    if isinstance(dtype, _NUMERIC):
        return "numeric"
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return "categorical"
    return "other"


def numeric_columns(df: DataFrame, *, include_boolean: bool = True) -> list[str]:
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.BooleanType) and not include_boolean:
            continue
        if column_role(f.dataType) == "numeric":
            out.append(f.name)
    return out


def categorical_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if column_role(f.dataType) == "categorical"]


def profiled_categorical_columns(df: DataFrame) -> list[str]:
    """String columns other than the identifier columns."""
    return [c for c in categorical_columns(df) if c not in ID_COLUMNS]


def profiled_numeric_columns(df: DataFrame) -> list[str]:
    """Numeric columns, booleans excluded."""
    return numeric_columns(df, include_boolean=False)


def column_type_split(df: DataFrame) -> DataFrame:
    """One row per column: position, Spark type name, role and profiling flag."""
    rows = []
    for i, f in enumerate(df.schema.fields, start=1):
        role = column_role(f.dataType)
        profiled = (role == "numeric" and not isinstance(f.dataType, T.BooleanType)) or (
            role == "categorical" and f.name not in ID_COLUMNS
        )
        rows.append((i, f.name, f.dataType.simpleString(), role, profiled))
    spark = SparkSession.getActiveSession() or df.sparkSession
    schema = "position int, column_name string, data_type string, role string, profiled boolean"
    return spark.createDataFrame(rows, schema)
