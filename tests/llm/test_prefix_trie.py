import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from riskfold.llm import prefix_trie
from riskfold.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, place int, path_a string"


def conversations(seed=1):
    """Made-up chats: few different turns, so that many beginnings are shared; one is long."""
    draw = random.Random(seed)
    rows = []
    for conv in [*range(0, 60), *range(105, 130), 200, 207, 311]:
        for turn in range(draw.randint(1, 7) if conv not in (7, 200, 207) else 45):
            text = draw.choice(["hi", "yes", "no 😀", "", None]) if conv not in (200, 207) else f"long {turn}"
            rows.append((conv, turn if turn else None, draw.choice(["user", None]) if turn % 2 else "user", text, 3, "x"))
    return rows


def rebuilt(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((-1 if turn is None else turn, role or "", text or ""))
    own = {c: [t[1:] for t in sorted(ts)] for c, ts in turns.items()}
    out = {}
    for c, ts in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        out[c] = own.get(c - c % 100, [])[:h] + ts[h:]
    return out


def expected(rows):
    members = defaultdict(set)
    whole = rebuilt(rows)
    for c, turns in whole.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        stack, found = [path], []
        while stack:
            found.append(stack.pop())
            stack += children[found[-1]]
        return found

    result = {}
    for path, convs in members.items():
        subtree = below(path)
        ends = sorted(c for c in convs if len(whole[c]) == len(path))
        result[min(convs), len(path)] = (
            min(members[path[:-1]]) if path else None,
            len(convs),
            len(children[path]),
            sum(not children[p] for p in subtree),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in subtree if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return result


def result(spark, rows):
    return {tuple(r)[:2]: tuple(r)[2:] for r in conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()}


@pytest.mark.parametrize("chunk_bits", [8, 1])
def test_nodes_match_a_trie_in_memory(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(prefix_trie, "CHUNK_BITS", chunk_bits)
    rows = conversations(chunk_bits)
    random.Random(2).shuffle(rows)
    rows.append((None, 0, "user", "lost", 1, ""))
    assert result(spark, rows) == expected(rows)


def test_conversation_left_without_turns_is_a_member_of_the_root(spark):
    lone = next(c for c in range(101, 200) if zlib.crc32(str(c).encode()) % 6 > 0)
    rows = [(lone, 0, "user", "only turn", 1, "")]
    assert result(spark, rows) == expected(rows)
    assert list(result(spark, rows)) == [(lone, 0)]


def test_repeated_rows_are_turns_and_an_empty_table_has_no_nodes(spark):
    rows = [(0, 0, "user", "a", 1, "")] * 9
    assert result(spark, rows) == expected(rows)
    assert result(spark, []) == {}
