import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from riskfold.operators.customers import rfm
from riskfold.streaming.rfm import current_rfm, run_rfm_stream, start_rfm_stream

PROB_SQL = (
    "SELECT *, CASE WHEN recency IS NULL OR frequency IS NULL THEN NULL "
    "ELSE 1D / (1D + exp(-(recency / 60D - frequency / 20D))) END AS probability FROM __THIS__"
)


def _split_copy(src: str, folder: str, name: str) -> None:
    """Copy a table into ``folder`` as two files (first half, second half)."""
    table = pq.read_table(src)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{folder}/{name}-1.parquet")
    return table.slice(half), f"{folder}/{name}-2.parquet"


def test_rfm_stream_matches_batch_across_restart(spark, tiny_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{work}/in"
    shutil.os.makedirs(src)
    rest, second = _split_copy(f"{tiny_dir}/transaction_log.parquet", src, "tx")
    state, ckpt = f"{work}/state", f"{work}/ckpt"
    start_rfm_stream(spark, src, state, ckpt).awaitTermination()
    pq.write_table(rest, second)
    start_rfm_stream(spark, src, state, ckpt).awaitTermination()
    # A third start with nothing new changes nothing.
    start_rfm_stream(spark, src, state, ckpt).awaitTermination()
    got = sorted(current_rfm(state, spark).collect())
    want = sorted(rfm(spark.read.parquet(f"{tiny_dir}/transaction_log.parquet")).collect())
    assert got == want


def test_rfm_state_is_read_from_the_newest_snapshot(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr("riskfold.streaming.rfm.SNAPSHOT_EVERY", 3)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.os.makedirs(f"{work}/in")
    table = pq.read_table(f"{tiny_dir}/transaction_log.parquet")
    step = table.num_rows // 7
    for i in range(8):
        pq.write_table(table.slice(i * step, step), f"{work}/in/tx-{i}.parquet")
        if i in (3, 7):  # stopped and started again in between
            start_rfm_stream(spark, f"{work}/in", f"{work}/state", f"{work}/ckpt").awaitTermination()
    current = current_rfm(f"{work}/state", spark)
    assert sorted(current.collect()) == sorted(rfm(spark.read.parquet(f"{tiny_dir}/transaction_log.parquet")).collect())
    read = {path.split("/state/")[1].rsplit("/", 1)[0] for path in current.inputFiles()}
    assert "snapshots/batch_id=5" in read
    # Without what the snapshot covers the state is the same.
    for batch in range(6):
        shutil.rmtree(f"{work}/state/updates/batch_id={batch}")
    assert sorted(current_rfm(f"{work}/state", spark).collect()) == sorted(current.collect())


def test_stream_without_a_needed_column_fails_by_name(spark, tiny_dir, tmp_path):
    table = pq.read_table(f"{tiny_dir}/transaction_log.parquet").drop_columns(["Value"])
    shutil.os.makedirs(tmp_path / "in")
    pq.write_table(table, tmp_path / "in" / "tx.parquet")
    with pytest.raises(ValueError, match="Value"):
        run_rfm_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_small_files_of_a_table_share_a_micro_batch(spark, tiny_dir, tmp_path):
    shutil.os.makedirs(tmp_path / "in")
    table = pq.read_table(f"{tiny_dir}/transaction_log.parquet")
    step = table.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(table.slice(i * step, step), tmp_path / "in" / f"tx-{i}.parquet")
    got = run_rfm_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(got.collect()) == sorted(rfm(spark.read.parquet(f"{tiny_dir}/transaction_log.parquet")).collect())
    assert [p.name for p in (tmp_path / "out/state/updates").glob("batch_id=*")] == ["batch_id=0"]
