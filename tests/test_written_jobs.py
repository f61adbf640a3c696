import pytest
from pyspark.sql import functions as F

from riskfold.plans import customers, modeling, profiles


def test_csv_export_reads_back_the_same_rows(spark, tiny_dir):
    exported = modeling.run_customer_table_csv_export(spark, tiny_dir)
    direct = customers.run_join_customer_modes(spark, tiny_dir)
    assert [(f.name, f.dataType) for f in exported.schema] == [(f.name, f.dataType) for f in direct.schema]
    assert sorted(exported.collect()) == sorted(direct.collect())


def test_profile_report_sections_match_the_profiles(spark, tiny_dir, tmp_path):
    tx = spark.read.parquet(f"{tiny_dir}/transaction_log.parquet")
    out = str(tmp_path / "report")
    index = {r.section: r for r in profiles.eda_profile_report(tx, out).collect()}
    assert set(index) == {
        "overview", "describe", "missing", "histograms", "top_categories",
        "correlations", "outliers", "rfm_profile", "rfm_histograms",
    }
    missing = spark.read.parquet(f"{out}/missing").collect()
    assert sorted(missing) == sorted(profiles.run_missing_report(spark, tiny_dir).collect())
    assert index["histograms"].rows == 5 * 50 and index["rfm_histograms"].rows == 3 * 50
    assert index["correlations"].rows == 25


def test_fraud_by_segment_accounts_for_every_customer(spark):
    from payments import payments

    tx = payments(spark).withColumn("FraudResult", (F.col("TransactionId").isin("lapsed-1", "regular-2")).cast("long"))
    labelled = spark.createDataFrame(
        [("regular", 1, 0), ("refunded", 1, 0), ("lapsed", 0, 1), ("newcomer", 2, 0)],
        "CustomerId string, risk_cluster int, is_high_risk int",
    )
    rows = {r.risk_cluster: r for r in modeling.fraud_by_segment(tx, labelled).collect()}
    assert (rows[0].customers, rows[0].transactions, rows[0].fraud_transactions, rows[0].fraud_rate) == (1, 1, 1, 1.0)
    assert (rows[1].customers, rows[1].transactions, rows[1].fraud_transactions) == (2, 7, 1)
    assert rows[1].fraud_rate == pytest.approx(1 / 7) and rows[2].fraud_transactions == 0 and rows[0].is_high_risk == 1
