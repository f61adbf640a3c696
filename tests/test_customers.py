import pytest
from pyspark.sql import functions as F

from payments import by_key, dirty, payments
from riskfold.operators import customers as cust


def test_aggregates_show_each_habit(spark):
    got = by_key(cust.customer_aggregates(payments(spark)))
    assert (got["regular"]["total_amount"], got["regular"]["avg_amount"], got["regular"]["transaction_count"]) == (150, 30, 5)
    assert got["regular"]["std_amount"] == pytest.approx(250**0.5)
    assert (got["refunded"]["total_amount"], got["refunded"]["total_value"]) == (0, 160)
    assert got["lapsed"]["std_amount"] == got["newcomer"]["std_amount"] == 0.0
    assert len(got) == 4


def test_rfm_default_and_fixed_snapshot(spark):
    got = by_key(cust.rfm(payments(spark)))
    assert {k: v["recency"] for k, v in got.items()} == {"regular": 7, "refunded": 20, "lapsed": 147, "newcomer": 1}
    assert got["refunded"]["frequency"] == 2 and got["refunded"]["monetary"] == 160
    fixed = by_key(cust.rfm(payments(spark), snapshot="2024-06-30T00:00:00"))
    assert {k: v["recency"] for k, v in fixed.items()} == {"regular": 26, "refunded": 39, "lapsed": 166, "newcomer": 20}


def test_rfm_negative_recency_is_floored(spark):
    df = spark.createDataFrame(
        [("A", "X", 1.0, 1, "2024-04-01T01:00:00Z"), ("B", "Y", 1.0, 1, "2024-03-31T13:00:00Z")],
        "TransactionId string, CustomerId string, Amount double, Value long, TransactionStartTime string",
    )
    got = by_key(cust.rfm(df, snapshot="2024-04-01T00:00:00"))
    assert got["X"]["recency"] == -1 and got["Y"]["recency"] == 0


def test_dirty_rows(spark):
    df = dirty(spark)
    aggs = by_key(cust.customer_aggregates(df))
    assert set(aggs) == {"K1", "K2"}
    assert aggs["K1"]["total_amount"] == -20 and aggs["K1"]["avg_amount"] == -10
    assert aggs["K1"]["transaction_count"] == 1
    assert aggs["K1"]["std_amount"] == pytest.approx(28.284271, rel=1e-6)
    assert aggs["K2"]["total_amount"] == 0 and aggs["K2"]["avg_amount"] is None
    assert aggs["K2"]["std_amount"] == 0 and aggs["K2"]["total_value"] == 0
    r = by_key(cust.rfm(df))
    assert r["K1"]["recency"] == 5 and r["K1"]["monetary"] == 40
    assert r["K2"]["recency"] is None and r["K2"]["frequency"] == 1
    modes = by_key(cust.customer_modes(df))
    assert modes["K1"]["most_common_ChannelId"] == "android"
    assert modes["K2"]["most_common_ChannelId"] is None


def test_nan_amount_counts_as_missing(spark):
    df = spark.createDataFrame(
        [("A", "X", float("nan"), 1, "2024-01-01"), ("B", "X", 4.0, 3, "2024-01-02")],
        "TransactionId string, CustomerId string, Amount double, Value long, TransactionStartTime string",
    )
    got = by_key(cust.customer_aggregates(df))["X"]
    assert got["total_amount"] == 4.0 and got["avg_amount"] == 4.0 and got["std_amount"] == 0.0
    assert got["transaction_count"] == 2


def test_modes_ties_go_to_smallest_and_types_kept(spark):
    df = spark.createDataFrame(
        [("1", "X", "b", 2), ("2", "X", "a", 1), ("3", "X", "b", 1), ("4", "X", "a", 2), ("5", "X", None, None)],
        "TransactionId string, CustomerId string, ChannelId string, PricingStrategy long",
    )
    got = cust.customer_modes(df).first()
    assert got.most_common_ChannelId == "a" and got.most_common_PricingStrategy == 1
    assert dict(cust.customer_modes(df).dtypes)["most_common_PricingStrategy"] == "bigint"


def test_modeling_columns_come_from_one_aggregation(spark):
    fixed = cust.customer_table(payments(spark), snapshot="2024-06-30T00:00:00")
    assert fixed._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    # With the default snapshot the grouped table is saved once and read back.
    default = cust.customer_table(payments(spark))
    assert default._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 1


def test_zero_fill_and_join(spark):
    df = dirty(spark)
    filled = by_key(cust.rfm_zero_fill(cust.rfm(df)))
    assert filled["K2"]["recency"] == 0.0
    joined = cust.join_customer_modes(cust.customer_aggregates(df), cust.customer_modes(df))
    assert joined.count() == 2
    assert joined.where(F.col("CustomerId") == "K1").first().most_common_ChannelId == "android"
