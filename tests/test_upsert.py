import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from payments import by_key
from riskfold.operators.customers import customer_aggregates
from riskfold.plans.profile_history import PROFILED, delivery_profiles, profile_history
from riskfold.plans.upsert import aggregates_as_of, aggregates_history, delivery_statistics
from riskfold.sources import delivery_store
from riskfold.sources.delivery_store import DeliveryStore


def assert_same_customers(got, want):
    got, want = by_key(got), by_key(want)
    assert set(got) == set(want)
    for key, row in want.items():
        assert got[key] == {c: pytest.approx(v, rel=1e-9, abs=1e-6) if isinstance(v, float) else v for c, v in row.items()}


@pytest.fixture(scope="module")
def tx(spark, data_root):
    """The small transaction table dealt into eight deliveries."""
    table = spark.read.parquet(f"{data_root}/odd/transaction_log.parquet").limit(6000)
    return table.withColumn("BatchId", F.concat(F.lit("B"), F.pmod(F.hash("TransactionId"), F.lit(8)).cast("string"))).persist()


def test_aggregates_as_of_any_delivery(spark, tx, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    assert store.add(tx, delivery_statistics)
    assert_same_customers(aggregates_as_of(store), customer_aggregates(tx))
    assert_same_customers(aggregates_as_of(store, "B3"), customer_aggregates(tx.where("BatchId <= 'B3'")))
    history = aggregates_history(store.summaries())
    touched = tx.where("CustomerId is not null").select("BatchId", "CustomerId").distinct()
    assert sorted(history.select("BatchId", "CustomerId").collect()) == sorted(touched.collect())


def test_additions_write_their_own_deliveries_only(spark, tx, tmp_path, monkeypatch):
    monkeypatch.setattr(delivery_store, "MOST_ADDITIONS", 3)
    store = DeliveryStore(spark, str(tmp_path))
    for last in ("B2", "B0", "B4", "B5", "B7"):  # B0 is known by then
        seen = tx.where(F.col("BatchId") <= last)
        assert store.add(seen, delivery_statistics) == (last != "B0")
        assert len(store._additions()) <= 3
    assert store.add(tx, delivery_statistics) is False
    assert store.summaries().count() == tx.where("CustomerId is not null").select("BatchId", "CustomerId").distinct().count()
    assert_same_customers(aggregates_as_of(store), customer_aggregates(tx))


def test_a_stopped_addition_is_not_seen(spark, tx, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    store.add(tx.where("BatchId = 'B1'"), delivery_statistics)

    def stops(rows):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        store.add(tx, stops)
    assert [r[0] for r in store.summaries().select("BatchId").distinct().collect()] == ["B1"]
    assert store.add(tx, delivery_statistics)
    assert_same_customers(aggregates_as_of(store), customer_aggregates(tx))


def test_equal_amounts_have_no_spread(spark):
    rows = [(f"B{i}", "C", 0.1 + 1e6, 1, "T") for i in range(7)]
    tx = spark.createDataFrame(rows, "BatchId string, CustomerId string, Amount double, Value long, TransactionId string")
    assert all(r.std_amount < 1e-6 for r in aggregates_history(delivery_statistics(tx)).collect())


def test_profiles_summarise_all_rows_so_far(spark, tx, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    store.add(tx.where("BatchId < 'B4'"), delivery_profiles)
    store.add(tx, delivery_profiles)
    table = tx.select("BatchId", *PROFILED).toPandas()
    got = profile_history(store.summaries()).collect()
    assert len(got) == 8 * len(PROFILED)
    for r in got:
        values = np.sort(pd.to_numeric(table[table.BatchId <= r.BatchId][r.column_name]).dropna().to_numpy(float))
        assert (r["count"], r.min, r.max) == (len(values), values[0], values[-1])
        assert (r.mean, r.std) == (pytest.approx(values.mean()), pytest.approx(values.std(ddof=1)))
        for value, q in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)):
            low, high = np.searchsorted(values, value, "left"), np.searchsorted(values, value, "right") - 1
            place, slack = q * (len(values) - 1), 1 + 0.001 * len(values)
            assert low <= high and low - slack <= place <= high + slack


def test_profile_of_nothing(spark):
    rows = [("B1", math.nan, None), ("B1", None, None), ("B2", 5.0, None)]
    got = profile_history(delivery_profiles(spark.createDataFrame(rows, "BatchId string, Amount double, Value long"))).collect()
    found = {(r.BatchId, r.column_name): tuple(r)[2:] for r in got}
    assert found["B1", "Amount"] == found["B2", "Value"] == (0, None, None, None, None, None, None, None)
    assert found["B2", "Amount"] == (1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0)
