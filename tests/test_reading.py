import pytest
from pyspark.sql import functions as F

from payments import by_key
from riskfold.functions.columns import column_type_split
from riskfold.plans.customers import run_rfm, run_validated_transactions
from riskfold.plans.tables import transaction_log
from riskfold.sources.delivery_store import DeliveryStore
from riskfold.streaming.rfm import run_incremental_rfm_stream


def test_missing_column_fails_by_name(spark, tiny_dir, tmp_path):
    transaction_log(spark, tiny_dir).drop("Value").write.parquet(f"{tmp_path}/transaction_log.parquet")
    with pytest.raises(ValueError, match="Value"):
        run_validated_transactions(spark, str(tmp_path))


def test_extra_column_is_read_and_listed(spark, tiny_dir, tmp_path):
    table = transaction_log(spark, tiny_dir).withColumn("Note", F.lit("x")).withColumn("Value", F.col("Value").cast("int"))
    table.write.parquet(f"{tmp_path}/transaction_log.parquet")
    got = transaction_log(spark, str(tmp_path))
    assert dict(got.dtypes)["Value"] == "bigint"
    assert column_type_split(got).where("column_name = 'Note'").count() == 1


def test_stream_reads_a_table_of_part_files(spark, tiny_dir, tmp_path):
    transaction_log(spark, tiny_dir).repartition(3).write.parquet(f"{tmp_path}/transaction_log.parquet")
    assert by_key(run_incremental_rfm_stream(spark, str(tmp_path))) == by_key(run_rfm(spark, tiny_dir))


def test_only_a_missing_log_counts_as_empty(spark, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    with pytest.raises(LookupError):
        store.summaries()
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="part-0"):
        store.summaries()
