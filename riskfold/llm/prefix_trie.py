"""Shared beginnings of conversations: a trie of turns, as one row per node.

Conversations that begin with the same turns need these turns only once in a
training batch.  The turns of a conversation become columns of content ids, and
one ROLLUP over the columns aggregates all beginnings together.  Conversations
longer than the columns go on in further rows, keyed by the node where the row
before ended, so that the number of jobs doesn't depend on their length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.llm.documents import saved

#: Turns of one conversation in a row.
WIDTH = 8
TURNS = [f"turn_{i}" for i in range(1, WIDTH + 1)]
#: Bits of a conversation's id that its chunk leaves out: a chunk lists at most 256 ids.
CHUNK_BITS = 8
#: A node is its depth and two fingerprints of the turns that lead to it.
NODE = ["depth", "path_a", "path_b"]


def number_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, place (from 1) and turn of every row that has a conv_id.

    ``turn`` is a content id: a hash of role and text with the text's length.
    Rows are in the order of their turn, null first; ties are in the order of
    the content ids, which depends on role and text alone.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.struct(F.xxhash64(role, text).alias("hash"), F.length(text).alias("chars"))
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("at"), content.alias("turn")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("at").asc_nulls_first(), "turn")
    return rows.select("conv_id", F.row_number().over(order).alias("place"), "turn")


def share_openings(numbered: DataFrame, family: int = 100, longest: int = 5) -> DataFrame:
    """Rebuilt conversations: each takes its first turns from the head of its family.

    Conversation c takes h turns of c - c % ``family``, where h = crc32(c) %
    (``longest`` + 1), then its own turns after the first h.  Returns conv_id,
    place and turn like ``number_turns``, and one row of place 0 and no turn for
    every conversation, so that one without turns is not lost.
    """
    taken = F.crc32(F.col("conv_id").cast("string")) % (longest + 1)
    head = F.col("conv_id") - F.col("conv_id") % family
    starts = numbered.where("place = 1").select("conv_id", head.alias("head"), taken.alias("taken"))
    openings = numbered.where(F.col("place") <= longest).select(F.col("conv_id").alias("head"), "place", "turn")
    shared = starts.join(openings, "head").where("place <= taken").select("conv_id", "place", "turn")
    own = numbered.where(F.col("place") > taken)
    nothing = starts.select("conv_id", F.lit(0).alias("place"), F.lit(None).cast(numbered.schema["turn"].dataType).alias("turn"))
    rows = shared.unionByName(own).unionByName(nothing)
    order = Window.partitionBy("conv_id").orderBy("place")
    return rows.select("conv_id", (F.row_number().over(order) - 1).alias("place"), "turn")


def _marks(turn: Column, place: Column) -> list[Column]:
    """Two hashes of a turn at its place; their XOR over a path tells the path."""
    return [F.when(turn.isNotNull(), F.xxhash64(F.lit(seed), place, turn)).otherwise(0) for seed in (1, 2)]


def turn_columns(turns: DataFrame) -> DataFrame:
    """``WIDTH`` turns of a conversation in a row: conv_id, block, path_a, path_b, length, turn columns.

    The paths are those of the node where the row before ended; ``length`` is
    the conversation's number of turns.
    """
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    place = F.col("place")
    marked = turns.select(
        "conv_id",
        "turn",
        (F.greatest(place - 1, F.lit(0)) / WIDTH).cast("int").alias("block"),
        F.when(place > 0, (place - 1) % WIDTH).alias("column"),
        *[F.coalesce(F.bit_xor(m).over(before), F.lit(0)).alias(p) for m, p in zip(_marks(F.col("turn"), place), NODE[1:])],
        F.max("place").over(whole).alias("length"),
    )
    first = F.col("column") == 0
    return marked.groupBy("conv_id", "block").agg(
        # A conversation without turns has no first column: its row starts at the root.
        *[F.coalesce(F.max(F.when(first, F.col(p))), F.lit(0)).alias(p) for p in NODE[1:]],
        F.first("length").alias("length"),
        *[F.max(F.when(F.col("column") == i, F.col("turn"))).alias(name) for i, name in enumerate(TURNS)],
    )


def _node(above: int = 0) -> list[Column]:
    """The node that a row's turn columns lead to; its parent with ``above`` 1."""
    filled = reduce(lambda x, y: x + y, [F.col(name).isNotNull().cast("int") for name in TURNS])
    start = F.col("block") * WIDTH
    marks = [_marks(F.when(filled - above >= i, F.col(name)), start + i) for i, name in enumerate(TURNS, 1)]
    paths = [reduce(lambda x, y: x.bitwiseXOR(y), m, F.col(p)) for m, p in zip(zip(*marks), NODE[1:])]
    return [(start + filled - above).alias("depth"), *[path.alias(p) for path, p in zip(paths, NODE[1:])]]


def roll_up(rows: DataFrame, measures: str) -> DataFrame:
    """SQL ``measures`` over the conversations below each node, beside the node's turn columns.

    The last turn column that isn't null is the node's own turn.
    """
    rolled = rows.sparkSession.sql(
        f"""
        select block, {", ".join([*NODE[1:], *TURNS])}, {measures}, {WIDTH} - bit_count(grouping_id()) as level
        from {{rows}} group by block, {", ".join(NODE[1:])}, rollup({", ".join(TURNS)})
        """,
        rows=rows,
    )
    # Without its last turn a group is of conversations that ended before; without any, it is the node of the row before.
    last = F.coalesce(*[F.when(F.col("level") == i, F.col(name).isNotNull()) for i, name in enumerate(TURNS, 1)])
    return rolled.where(F.coalesce(last, F.col("block") == 0))


def _hashed_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One SHA-256 per node over its chunks of ids, which come in order; only one hash is held."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for *now, ids in batch[[*NODE, "ids"]].itertuples(index=False):
            if now == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = now, hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def ends(rows: DataFrame) -> DataFrame:
    """ends_sha256 of every node at which a conversation ends.

    It hashes the comma-joined ids in ascending order.  Ids are joined in
    chunks first, so no list or text grows with the number of conversations.
    """
    last = rows.where(F.greatest("length", F.lit(1)) <= (F.col("block") + 1) * WIDTH)
    chunks = (
        last.select(*_node(), "conv_id")
        .groupBy(*NODE, F.shiftright("conv_id", CHUNK_BITS).alias("chunk"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )
    in_order = chunks.repartition(*NODE).sortWithinPartitions(*NODE, "chunk")
    return in_order.mapInPandas(_hashed_ends, "depth int, path_a long, path_b long, ends_sha256 string")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with parent_conv_id (null for the root).

    Parents of a thousandth of all nodes or more, a thousand at most, are
    broadcast, so that their children don't meet in one task.
    """
    least = nodes.count() / 1000
    parents = nodes.where("n_children > 0").select(
        *[F.col(c).alias(f"parent_{c}") for c in (*NODE, "conv_id")], (F.col("n_children") >= least).alias("wide")
    )
    keys = [f"parent_{c}" for c in NODE]
    wide = F.broadcast(parents.where("wide"))
    found = nodes.join(wide, keys, "left")
    near = found.where("wide is not null or depth = 0")
    far = found.where("wide is null and depth > 0").drop("parent_conv_id", "wide")
    return near.unionByName(far.join(parents.where("not wide"), keys))


def prefix_nodes(turns: DataFrame) -> DataFrame:
    """The trie of conversations given as conv_id, place and turn, with a row of place 0 for each.

    Returns the columns that ``conversation_trie`` describes.

    Every node belongs to its smallest conversation, which then owns all nodes
    on its way from there on.  Sums over a subtree are therefore sums over the
    conversations below a node of what they own, less what the node's owner
    owns above it: a second ROLLUP, however deep the trie is.
    """
    rows = saved(turn_columns(turns), "turn_columns")
    chars = F.coalesce(*[F.col(f"{name}.chars") for name in reversed(TURNS)], F.lit(0))
    rolled = roll_up(rows, "min(conv_id) as conv_id, count(*) as n_convs")
    above = [c.alias(f"parent_{name}") for c, name in zip(_node(above=1), NODE)]
    found = saved(rolled.select(*_node(), *above, "conv_id", "n_convs", chars.alias("chars")), "trie_nodes")
    children = found.where("depth > 0").groupBy(*[F.col(f"parent_{c}").alias(c) for c in NODE]).agg(F.count("*").alias("n_children"))
    nodes = found.join(children, NODE, "left").withColumns(
        {
            "n_children": F.coalesce("n_children", F.lit(0)),
            "leaf": F.when(F.col("n_children").isNull(), 1).otherwise(0),
            "saved": (F.col("n_convs") - 1) * F.col("chars"),
        }
    )
    nodes = saved(_with_parents(saved(nodes, "trie_nodes")).join(ends(rows), NODE, "left"), "trie_nodes")
    owned = nodes.groupBy("conv_id").agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved"))
    below = roll_up(
        rows.join(owned, "conv_id", "left"),
        "min(conv_id) as conv_id, coalesce(sum(leaves), 0) as leaves_below, coalesce(sum(saved), 0) as saved_below",
    ).select(_node()[0], "conv_id", "leaves_below", "saved_below")
    higher = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    return nodes.join(below, ["depth", "conv_id"]).select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        (F.col("leaves_below") - F.coalesce(F.sum("leaf").over(higher), F.lit(0))).alias("n_leaves"),
        (F.col("saved_below") - F.coalesce(F.sum("saved").over(higher), F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie of the rebuilt conversations (see ``share_openings``), one row per node.

    conv_id (the smallest conversation through the node), depth, parent_conv_id
    (null for the root), n_convs, n_children, n_leaves and saved_tokens of its
    subtree (characters of turns that are shared), and ends_sha256 of the ids of
    the conversations that end at it.

    Null roles and texts are empty.  Rows without a conv_id are left out.
    Repeated rows are turns of their own, next to each other.  Other columns
    are ignored.  An empty table has no nodes.
    """
    return prefix_nodes(share_openings(number_turns(conversations)))


def run_conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trie of the whole conversations table."""
    return conversation_trie(spark.read.parquet(f"{data_dir}/conversations.parquet"))
