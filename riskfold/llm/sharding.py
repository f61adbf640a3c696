"""Sharding a corpus by fixed virtual slots.

Records hash into a fixed number of slots.  Only slots are assigned to shards,
by the bytes they hold, and the assignment is a small versioned table: when
shards are added or slots grow apart, the table is edited and only the moved
slots' records change their shard.
"""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.documents import read_documents
from riskfold.session import output_path

SLOTS = 8192
SHARDS = 24
#: Stored size of a record besides its text, in bytes.
RECORD_BYTES = 8
#: Rebalancing moves slots until no shard exceeds the mean by more than this part.
TOLERANCE = 0.005

MAP_SCHEMA = "version int, virtual_slot int, shard int, bytes long, rows long"


def hash_records(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, size, text_crc32 and virtual_slot of every row.

    A null text has no bytes.  The slot hashes the id; rows without one hash
    their text instead, so they do not all meet in one slot.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.when(F.col(id_col).isNotNull(), F.xxhash64(F.col(id_col))).otherwise(F.xxhash64(text))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(key, F.lit(SLOTS)).cast("int").alias("virtual_slot"),
    )


def slot_sizes(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot that has any: at most ``SLOTS`` entries."""
    sizes = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    return {r["virtual_slot"]: (r["bytes"], r["rows"]) for r in sizes.collect()}


def assign_slots(sizes: dict[int, tuple[int, int]], shards: int = SHARDS) -> dict[int, int]:
    """A first slot-to-shard map: large slots first, each to the smallest shard."""
    loads = [(0, 0, shard) for shard in range(shards)]
    shard_of = {}
    for slot in sorted(range(SLOTS), key=lambda s: (-sizes.get(s, (0, 0))[0], s)):
        size, held, shard = heapq.heappop(loads)
        shard_of[slot] = shard
        heapq.heappush(loads, (size + sizes.get(slot, (0, 0))[0], held + 1, shard))
    return shard_of


def rebalance(
    shard_of: dict[int, int], sizes: dict[int, tuple[int, int]], shards: int, tolerance: float = TOLERANCE
) -> dict[int, int]:
    """An edited map for ``shards`` shards and new sizes that moves few slots.

    Slots of shards that no longer exist move first.  Then the fullest shard
    gives its largest slot that still narrows the gap to the emptiest shard,
    until none exceeds the mean by more than ``tolerance`` or no move helps.
    """
    edited = dict(shard_of)
    size = {slot: sizes.get(slot, (0, 0))[0] for slot in edited}
    loads = [0] * shards
    held: list[set[int]] = [set() for _ in range(shards)]
    homeless = []
    for slot, shard in edited.items():
        if shard < shards:
            loads[shard] += size[slot]
            held[shard].add(slot)
        else:
            homeless.append(slot)

    def place(slot: int, shard: int) -> None:
        edited[slot] = shard
        loads[shard] += size[slot]
        held[shard].add(slot)

    for slot in sorted(homeless, key=lambda s: (-size[s], s)):
        place(slot, loads.index(min(loads)))
    limit = sum(loads) / shards * (1 + tolerance)
    while max(loads) > limit:
        fullest, emptiest = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[fullest] - loads[emptiest]
        movable = [slot for slot in held[fullest] if 0 < size[slot] < gap]
        if not movable:
            break
        slot = max(movable, key=lambda s: (min(size[s], gap - size[s]), -s))
        held[fullest].remove(slot)
        loads[fullest] -= size[slot]
        place(slot, emptiest)
    return edited


def store_slot_map(
    spark: SparkSession, path: str, version: int, shard_of: dict[int, int], sizes: dict[int, tuple[int, int]]
) -> None:
    """Add one version of the slot-to-shard map to the table at ``path``.

    Versions are folders that are never overwritten; storing one twice fails.
    """
    rows = [(version, slot, shard, *sizes.get(slot, (0, 0))) for slot, shard in sorted(shard_of.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("error").parquet(f"{path}/version={version}")


def read_slot_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """The stored slot-to-shard map of one version: ``SLOTS`` rows."""
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/version={version}")


def latest_version(spark: SparkSession, path: str) -> int:
    """Number of the newest map stored at ``path``, 0 where there is none."""
    try:
        return spark.read.schema(MAP_SCHEMA).parquet(path).agg(F.max("version")).first()[0] or 0
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def place_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Shard of every record and its place in the shard, gapless from 0.

    Records are numbered within their virtual slot, so no task sorts a whole
    shard; the slots' offsets come from the row counts in the map.
    """
    offsets = slot_map.selectExpr(
        "virtual_slot",
        "shard",
        "sum(rows) over (partition by shard order by virtual_slot) - rows as slot_start",
    )
    numbered = records.selectExpr(
        "*", "row_number() over (partition by virtual_slot order by doc_id, text_crc32) - 1 as place"
    )
    return numbered.join(F.broadcast(offsets), "virtual_slot").withColumn(
        "slot", (F.col("slot_start") + F.col("place")).cast("long")
    )


def shard_documents(docs: DataFrame, map_path: str, shards: int = SHARDS) -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` shards of nearly equal bytes.

    Returns doc_id, size, text_crc32, law (``bytes``), shard, slot (the place in
    the shard), grown_shard (null: adding a shard edits the map instead) and
    virtual_slot.

    The map is stored under ``map_path``.  Where an earlier run left one, the
    newest is edited and stored as the next version: only the slots that must
    move for even shards, or for another number of them, change their shard.

    Null texts have size 8.  Repeated rows share a virtual slot and take a
    place each.  An empty table gives an empty result and an even map.
    """
    spark = docs.sparkSession
    records = hash_records(docs)
    sizes = slot_sizes(records)
    version = latest_version(spark, map_path)
    if version:
        before = {row["virtual_slot"]: row["shard"] for row in read_slot_map(spark, map_path, version).collect()}
        shard_of = rebalance(before, sizes, shards)
    else:
        shard_of = assign_slots(sizes, shards)
    store_slot_map(spark, map_path, version + 1, shard_of, sizes)
    return place_records(records, read_slot_map(spark, map_path, version + 1)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def run_shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table in 24 shards of nearly equal bytes."""
    return shard_documents(read_documents(spark, data_dir), output_path(spark, "slot_map"))
