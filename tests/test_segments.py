import pytest
from pyspark.sql import functions as F

from payments import by_key, payments
from riskfold.operators import customers as cust
from riskfold.operators import segments as seg


def test_kmeans_flags_only_the_lapsed_customer(spark):
    rfm = cust.rfm(payments(spark))
    labelled = seg.high_risk_label(seg.rfm_kmeans(rfm))
    got = by_key(labelled)
    assert {k: v["is_high_risk"] for k, v in got.items()} == {"regular": 0, "refunded": 0, "lapsed": 1, "newcomer": 0}
    # Clusters are numbered by mean recency, the stalest first.
    assert {k: v["risk_cluster"] for k, v in got.items()} == {"lapsed": 0, "refunded": 1, "newcomer": 1, "regular": 2}


def test_kmeans_needs_k_customers(spark):
    rfm = cust.rfm(payments(spark)).where(F.col("CustomerId").isin("regular", "lapsed"))
    with pytest.raises(ValueError, match="at least 3"):
        seg.rfm_kmeans(rfm)


def test_kmeans_points_nearest_own_centroid(spark):
    # Three planted groups of ten customers with two distinct points in one group.
    rows = []
    for i in range(10):
        rows.append((f"a{i}", 300 + (i % 2), 1, 10))
        rows.append((f"b{i}", 5, 50 + (i % 2), 5000))
        rows.append((f"c{i}", 100, 10, 1000 + i))
    rfm = spark.createDataFrame(rows, "CustomerId string, recency long, frequency long, monetary long")
    out = by_key(seg.rfm_kmeans(rfm))
    groups = {p: {out[f"{p}{i}"]["risk_cluster"] for i in range(10)} for p in "abc"}
    assert all(len(g) == 1 for g in groups.values())
    assert len(set().union(*groups.values())) == 3
    assert out["a0"]["risk_cluster"] == 0


def test_average_rank_ties_and_nulls(spark):
    prof = spark.createDataFrame(
        [(0, 10.0, 1.0, 5.0), (1, 10.0, 2.0, None), (2, 3.0, 2.0, 7.0)],
        "risk_cluster int, recency double, frequency double, monetary double",
    )
    got = {r.risk_cluster: r.asDict() for r in seg.cluster_risk_rank(prof).collect()}
    assert got[0]["recency_rank"] == 2.5 and got[1]["recency_rank"] == 2.5 and got[2]["recency_rank"] == 1.0
    assert got[0]["frequency_rank"] == 3.0 and got[1]["frequency_rank"] == 1.5
    assert got[1]["monetary_rank"] is None and got[1]["risk_score"] is None
    assert got[0]["monetary_rank"] == 2.0 and got[2]["monetary_rank"] == 1.0
    assert got[0]["risk_score"] == 7.5


def test_high_risk_tie_goes_to_lowest_cluster(spark):
    rows = [("a", 10, 1, 1, 0), ("b", 10, 1, 1, 1), ("c", 1, 9, 9, 2)]
    df = spark.createDataFrame(rows, "CustomerId string, recency long, frequency long, monetary long, risk_cluster int")
    got = by_key(seg.high_risk_label(df))
    assert [got[k]["is_high_risk"] for k in "abc"] == [1, 0, 0]


def test_labels_join_every_customer_once(spark):
    aggregates = cust.customer_aggregates(payments(spark))
    labels = [("regular", 7, 5, 150, 2, 0), ("lapsed", 147, 1, 25, 0, 1), ("Refunded", 1, 1, 1, 1, 0)]
    columns = "CustomerId string, recency long, frequency long, monetary long, risk_cluster int, is_high_risk int"
    joined = seg.join_customer_labels(aggregates, spark.createDataFrame(labels, columns))
    assert joined.columns == [*aggregates.columns, "frequency", "monetary", "recency", "risk_cluster", "is_high_risk"]
    got = by_key(joined)
    assert set(got) == {"regular", "refunded", "lapsed", "newcomer"} and joined.count() == 4
    assert (got["lapsed"]["is_high_risk"], got["lapsed"]["total_amount"]) == (1, 25)
    assert got["refunded"]["is_high_risk"] is None


def test_class_balance(spark):
    df = spark.createDataFrame([("a", 1), ("b", 0), ("c", 0)], "CustomerId string, is_high_risk int")
    got = {r.is_high_risk: r for r in seg.class_balance(df).collect()}
    assert got[0].customers == 2 and got[1].customers == 1
    assert got[0].n_classes == 2 and got[0].stratifiable is False
