import zlib
from collections import defaultdict

from riskfold.llm.sharding import SLOTS, assign_slots, read_slot_map, rebalance, shard_documents
from riskfold.session import output_path
from tests.llm.rows import ODD_TEXTS, frame, prose


def test_shards_have_equal_bytes_and_gapless_places(spark):
    texts = ODD_TEXTS[:6] + [prose(i, 20 + i % 40) for i in range(2000)]
    path = output_path(spark, "slot_map_test")
    rows = shard_documents(frame(spark, texts), path, shards=6).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    loads, places = defaultdict(int), defaultdict(list)
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
        loads[r["shard"]] += r["size"]
        places[r["shard"]].append(r["slot"])
    assert max(loads.values()) - min(loads.values()) < 0.01 * sum(loads.values()) / 6
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert read_slot_map(spark, path, 1).count() == SLOTS


def test_a_new_shard_only_moves_slots_into_itself():
    sizes = {slot: (100 + slot % 37, 1) for slot in range(SLOTS)}
    before = assign_slots(sizes, 8)
    after = rebalance(before, sizes, 9)
    moved = [slot for slot in before if before[slot] != after[slot]]
    assert {after[slot] for slot in moved} == {8}
    assert abs(len(moved) - SLOTS / 9) < 0.02 * SLOTS
    loads = [sum(sizes[s][0] for s, shard in after.items() if shard == k) for k in range(9)]
    assert max(loads) < 1.01 * sum(loads) / 9


def test_fewer_shards_and_one_huge_slot():
    sizes = {0: (10**9, 5), 1: (3, 1), 2: (4, 1)}
    after = rebalance(assign_slots(sizes, 4), sizes, 2)
    assert set(after.values()) <= {0, 1}
    assert after[1] == after[2] != after[0]


def test_missing_ids_spread_and_empty_table(spark):
    docs = spark.createDataFrame([(None, str(i)) for i in range(400)], "doc_id long, text string")
    rows = shard_documents(docs, output_path(spark, "slot_map_test")).collect()
    assert len({r["virtual_slot"] for r in rows}) > 300
    assert shard_documents(frame(spark, []), output_path(spark, "slot_map_test")).count() == 0


def test_a_later_run_edits_the_stored_map(spark):
    path = output_path(spark, "slot_map_test")
    texts = [prose(i, 20 + i % 40) for i in range(1500)]
    first = {r["doc_id"]: r["shard"] for r in shard_documents(frame(spark, texts[:1200]), path, shards=4).collect()}
    second = {r["doc_id"]: r for r in shard_documents(frame(spark, texts), path, shards=5).collect()}
    versions = [{r.virtual_slot: r.shard for r in read_slot_map(spark, path, v).collect()} for v in (1, 2)]
    moved = [slot for slot, shard in versions[0].items() if versions[1][slot] != shard]
    assert len(versions[0]) == len(versions[1]) == SLOTS and 0 < len(moved) < 0.4 * SLOTS
    assert all(second[i]["shard"] == shard or second[i]["virtual_slot"] in moved for i, shard in first.items())
    loads = [sum(r["size"] for r in second.values() if r["shard"] == shard) for shard in range(5)]
    assert max(loads) < 1.05 * sum(loads) / 5
