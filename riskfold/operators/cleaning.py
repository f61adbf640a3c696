"""Clean transaction values: one spelling per value and no lost customers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.sources.transactions import nan_to_null


def _spelled(name: str, letters: str, become: str) -> Column:
    """Text without blanks around it and with ``letters`` replaced; NULL if nothing is left."""
    return F.nullif(F.translate(F.trim(name), letters, become), F.lit(""))


def clean_values() -> dict[str, Column]:
    """Columns that are written in several ways, each with its clean value.

    Only the letters A to Z change case: ids and codes in other scripts have no
    rule that holds for all of them.
    """
    return {
        "CustomerId": _spelled("CustomerId", ascii_lowercase, ascii_uppercase),
        "CurrencyCode": _spelled("CurrencyCode", ascii_lowercase, ascii_uppercase),
        "ProductCategory": _spelled("ProductCategory", ascii_uppercase, ascii_lowercase),
        "Amount": nan_to_null("Amount"),
    }


def recover_customers(tx: DataFrame) -> DataFrame:
    """``tx`` with the customer of the account where a row names none.

    An account counts only if its other rows agree on one customer.  Just the
    rows without a customer are joined, so the bulk of the table isn't shuffled.
    """
    named = tx.where("CustomerId is not null")
    owners = (
        named.select("AccountId", F.col("CustomerId").alias("owner"))
        .distinct()
        .groupBy("AccountId")
        .agg(F.count("*").alias("owners"), F.min("owner").alias("owner"))
        .where("owners = 1")
    )
    lost = tx.where("CustomerId is null").join(owners, "AccountId", "left").withColumn("CustomerId", F.col("owner"))
    return named.unionByName(lost.select(tx.columns))


def changed_values(tx: DataFrame, before: str) -> DataFrame:
    """Log of the values that differ from those kept in the struct ``before``.

    One row per changed value: TransactionId, column, old_value and new_value as text.
    """
    values = [
        F.struct(
            F.lit(name).alias("column"),
            F.col(f"{before}.{name}").cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in tx.schema[before].dataType.names
    ]
    changed = F.filter(F.array(*values), lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return tx.select("TransactionId", F.inline(changed))
