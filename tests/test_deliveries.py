from riskfold.plans.deliveries import latest_records, run_deduplicated_transactions, write_clean_transactions
from riskfold.plans.tables import transaction_log

SCHEMA = "TransactionId string, BatchId string, CustomerId string, Amount double, Value long"


def test_the_latest_delivery_stays_whole(spark):
    rows = [
        ("T1", "B1", "C1", 90.0, 90),
        ("T1", "B2", None, None, 7),
        ("T2", "B5", "C2", 1.0, 5),
        ("T2", "B5", "C2", float("nan"), 1),
        ("T2", "B5", "C2", 8.0, 9),
        ("T3", "B1", "C3", 4.0, 4),
        ("T3", "B1", "C3", 4.0, 4),
        ("t3", "B1", None, 4.0, None),
    ]
    got = latest_records(spark.createDataFrame(rows, SCHEMA))
    found = {r["TransactionId"]: tuple(r)[1:] for r in got.collect()}
    assert got.count() == 4
    assert found["T1"] == ("B2", None, None, 7)
    assert found["T2"][0::3] == ("B5", 1) and found["T2"][2] != found["T2"][2]
    assert found["T3"] == ("B1", "C3", 4.0, 4) and found["t3"] == ("B1", None, 4.0, None)


def test_a_second_pass_changes_nothing(spark, tiny_dir):
    once = run_deduplicated_transactions(spark, tiny_dir)
    assert once.count() == once.select("TransactionId").distinct().count()
    again = latest_records(once)
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


def test_cleaning_unifies_spellings_and_recovers_customers(spark, tmp_path):
    rows = [
        ("T1", "B1", "A1", " cu7 ", "kes", "Airtime ", 5.0),
        ("T2", "B1", "A1", None, "KES", " ", float("nan")),
        ("T3", "B1", "A2", "CU8", None, "é TV", 1.0),
        ("T4", "B1", "A2", "CU9", None, None, 1.0),
        ("T5", "B1", "A2", "  ", None, None, 1.0),
        ("T6", "B1", None, None, None, None, None),
    ]
    schema = "TransactionId string, BatchId string, AccountId string, CustomerId string, CurrencyCode string, "
    tx = spark.createDataFrame(rows, schema + "ProductCategory string, Amount double")
    got = write_clean_transactions(tx, f"{tmp_path}/once")
    assert got.columns == tx.columns
    assert {r["TransactionId"]: tuple(r)[3:] for r in got.collect()} == {
        "T1": ("CU7", "KES", "airtime", 5.0),
        "T2": ("CU7", "KES", None, None),
        "T3": ("CU8", None, "é tv", 1.0),
        "T4": ("CU9", None, None, 1.0),
        "T5": (None, None, None, 1.0),
        "T6": (None, None, None, None),
    }
    changes = spark.read.parquet(f"{tmp_path}/once/changes")
    assert sorted(map(tuple, changes.collect()), key=str) == sorted(
        [
            ("T1", "CustomerId", " cu7 ", "CU7"),
            ("T1", "CurrencyCode", "kes", "KES"),
            ("T1", "ProductCategory", "Airtime ", "airtime"),
            ("T2", "CustomerId", None, "CU7"),
            ("T2", "ProductCategory", " ", None),
            ("T2", "Amount", "NaN", None),
            ("T3", "ProductCategory", "é TV", "é tv"),
            ("T5", "CustomerId", "  ", None),
        ],
        key=str,
    )


def test_cleaning_clean_transactions_changes_nothing(spark, tiny_dir, tmp_path):
    once = write_clean_transactions(transaction_log(spark, tiny_dir), f"{tmp_path}/once")
    again = write_clean_transactions(once, f"{tmp_path}/again")
    assert once.count() == again.count() and once.exceptAll(again).count() == 0
    assert spark.read.parquet(f"{tmp_path}/again/changes").count() == 0
