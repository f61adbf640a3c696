"""SentencePiece BPE encoding and decoding by suffix-array matching.

The words of a batch are cut where no piece of the vocabulary goes on; the parts
that are new to a worker are concatenated and indexed by a suffix array.  A
binary search finds the range of occurrences of every vocabulary piece; these
edges, sorted by where they end, are then relaxed.  A piece may follow another only if merging the two from single characters leaves
them apart, which makes the one path that remains the merge order's own result.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskfold.llm.documents import read_documents

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Words that a worker remembers with their pieces, and characters indexed at once.
CACHED_WORDS, INDEXED_CHARS = 800_000, 600_000
#: Documents encoded at once, which bounds the lists of ids in memory.
BLOCK = 500
NEVER = np.int64(1 << 40)


@dataclass
class PieceTable:
    """A BPE vocabulary as arrays by piece id; ``unknown`` stands for any other character."""

    pieces: list[str]  # empty for control and byte pieces
    surfaces: list[bytes]
    bytes_from: int  # id of the piece of byte 0
    born: np.ndarray  # merge order, -1 for single characters
    left: np.ndarray
    right: np.ndarray
    usable: np.ndarray
    pairs: np.ndarray  # sorted keys left * size + right of all pairs that merge
    merged: np.ndarray  # merge order of each pair
    spaces: dict[int, int]  # pieces of spaces only, by their length

    @property
    def unknown(self) -> int:
        return len(self.pieces)


def merge_word(word: str, order: dict[str, int]) -> tuple[str, str]:
    """The last two parts that byte-pair merging joins to ``word``; empty if it never does."""
    parts = list(word)
    while len(parts) > 2:
        best = min(range(len(parts) - 1), key=lambda i: order.get(parts[i] + parts[i + 1], NEVER))
        if parts[best] + parts[best + 1] not in order:
            return "", ""
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return parts[0], parts[1]


def read_pieces(model: bytes) -> PieceTable:
    """The piece table of a serialised SentencePiece BPE model with byte fallback."""
    library = SentencePieceProcessor(model_proto=model)
    size = library.get_piece_size()
    special = [library.is_byte(i) or library.is_control(i) or library.is_unknown(i) for i in range(size)]
    pieces = ["" if special[i] else library.id_to_piece(i) for i in range(size)]
    number = {piece: i for i, piece in enumerate(pieces) if piece}
    bytes_from = library.piece_to_id("<0x00>")
    surfaces = [piece.replace(SPACE, " ").encode() for piece in pieces]
    surfaces[bytes_from : bytes_from + 256] = [bytes([b]) for b in range(256)]
    runs = {len(piece): i for piece, i in number.items() if piece and not piece.strip(SPACE)}
    words = [i for piece, i in number.items() if len(piece) > 1 and piece.strip(SPACE)]
    words.sort(key=lambda i: -library.get_score(i))
    order = {pieces[i]: rank for rank, i in enumerate(words)}
    born, usable = np.full(size + 1, -1, np.int64), np.zeros(size + 1, bool)
    left, right = np.arange(size + 1), np.arange(size + 1)
    usable[[i for piece, i in number.items() if len(piece) == 1]] = True
    merges = {}
    for piece, rank in order.items():
        i = number[piece]
        one, other = merge_word(piece, order)
        if one in number and other in number:
            born[i], left[i], right[i], usable[i] = rank, number[one], number[other], True
        for cut in range(1, len(piece)):
            if piece[:cut] in number and piece[cut:] in number:
                merges[number[piece[:cut]] * (size + 1) + number[piece[cut:]]] = rank
    pairs = np.array(sorted(merges), np.int64)
    merged = np.array([merges[key] for key in pairs.tolist()], np.int64)
    return PieceTable(pieces, surfaces, bytes_from, born, left, right, usable, pairs, merged, runs)


def stay_apart(table: PieceTable, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether no merge ever crosses the border between two neighbouring pieces.

    Steps back through the merges that made both pieces: at each time, the two
    parts at the border would have merged if their own merge came first.
    """
    one, other = one.copy(), other.copy()
    one_ends, other_ends = np.full(len(one), NEVER), np.full(len(one), NEVER)
    apart, open_ = np.ones(len(one), bool), np.arange(len(one))
    while len(open_):
        x, y = one[open_], other[open_]
        key = x * (table.unknown + 1) + y
        at = np.minimum(np.searchsorted(table.pairs, key), len(table.pairs) - 1)
        merge = np.where(table.pairs[at] == key, table.merged[at], NEVER)
        crossed = (merge < one_ends[open_]) & (merge <= other_ends[open_]) & (merge < NEVER)
        apart[open_[crossed]] = False
        going = ~crossed & (np.maximum(table.born[x], table.born[y]) >= 0)
        open_, x, y = open_[going], x[going], y[going]
        first = table.born[x] > table.born[y]
        one_ends[open_[first]], one[open_[first]] = table.born[x[first]], table.right[x[first]]
        other_ends[open_[~first]], other[open_[~first]] = table.born[y[~first]], table.left[y[~first]]
    return apart


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text``, in order of their first ``depth`` symbols."""
    seen = np.zeros(text.max() + 1, np.int64)
    seen[text] = 1
    rank = np.cumsum(seen)[text]
    # The first key holds as many symbols as fit into 63 bits.
    bits = int(rank.max()).bit_length()
    step = 63 // bits
    padded, key = np.concatenate([rank, np.zeros(step, np.int64)]), np.zeros_like(rank)
    for at in range(step):
        key = key << bits | padded[at : at + len(text)]
    while True:
        order = np.argsort(key)
        if step >= depth:
            return order
        ranked = key[order]
        rank[order] = np.cumsum(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        following = np.zeros_like(rank)
        following[:-step] = rank[step:]
        key = rank << 32 | following
        step *= 2


class PieceIndex:
    """Vocabulary pieces as rows of symbols, ready to be searched in a suffix array."""

    def __init__(self, table: PieceTable):
        self.ids = np.flatnonzero(table.usable)
        pieces = [table.pieces[i] for i in self.ids]
        self.lengths = np.array([len(piece) for piece in pieces])
        self.symbols = np.zeros((len(pieces), self.lengths.max()), np.int64)
        for row, piece in enumerate(pieces):
            self.symbols[row, : len(piece)] = [ord(c) for c in piece]
        neighbours = {(ord(a) << 32) + ord(b) for piece in table.pieces for a, b in zip(piece, piece[1:])}
        self.neighbours = np.array(sorted(neighbours), np.int64)

    def cut(self, words: list[str]) -> Iterator[tuple[str, ...]]:
        """Parts of each word, cut between characters that are neighbours in no piece, so no merge joins them."""
        text = "".join(words)
        symbols = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        key = symbols[:-1] << 32 | symbols[1:]
        near = self.neighbours[np.minimum(np.searchsorted(self.neighbours, key), len(self.neighbours) - 1)] == key
        ends = np.cumsum([len(word) for word in words])
        borders = np.union1d(np.flatnonzero(~near) + 1, np.append(ends, 0))
        parts = [text[low:high] for low, high in zip(borders.tolist(), borders[1:].tolist())]
        first = 0
        for last in np.searchsorted(borders, ends).tolist():
            yield tuple(parts[first:last])
            first = last

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and row number of every occurrence of every piece in ``text``."""
        depth = self.symbols.shape[1]
        order = suffix_array(text, depth)
        padded = np.concatenate([text, np.zeros(depth, text.dtype)])
        low, high = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), len(text), np.int64)
        for at in range(depth):
            rows = np.flatnonzero((self.lengths > at) & (low < high))
            wanted = self.symbols[rows, at]
            column = padded[order + at]
            start = _bisect(column, low[rows], high[rows], wanted)
            high[rows] = _bisect(column, start, high[rows], wanted + 1)
            low[rows] = start
        found = high - low
        row = np.repeat(np.arange(len(found)), found)
        within = np.arange(len(row)) - np.repeat(np.cumsum(found) - found, found)
        return order[low[row] + within], row


def _bisect(column: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """First place in each range of ``column``, sorted within it, that is not below ``wanted``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        below = open_ & (column[np.minimum(middle, len(column) - 1)] < wanted)
        low = np.where(below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def split_words(words: list[str], table: PieceTable, index: PieceIndex) -> list[bytes]:
    """Piece ids of each word, 32 bits each; characters outside the vocabulary are given as bytes."""
    lengths = np.array([len(word) for word in words])
    starts = np.cumsum(lengths + 1) - lengths - 1
    text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    start, row = index.occurrences(text)
    piece, length = index.ids[row], index.lengths[row]
    known = np.zeros(len(text), bool)
    known[start[length == 1]] = True
    inside = np.ones(len(text), bool)
    inside[starts + lengths] = False
    other = np.flatnonzero(~known & inside)
    start = np.concatenate([start, other])
    piece = np.concatenate([piece, np.full(len(other), table.unknown)])
    end = start + np.concatenate([length, np.ones(len(other), np.int64)])
    word_start = np.repeat(starts, lengths + 1)
    edges = np.argsort(end - word_start[start], kind="stable")
    start, piece, end = start[edges], piece[edges], end[edges]
    steps = np.flatnonzero(np.diff(end - word_start[start], prepend=0, append=-1))
    last = np.full(len(text) + 1, -1)
    came = np.zeros(len(text) + 1, np.int64)
    for low, high in zip(steps, steps[1:]):
        begin, token = start[low:high], piece[low:high]
        before = last[begin]
        fits = begin == word_start[begin]
        check = np.flatnonzero(~fits & (before >= 0))
        fits[check] = stay_apart(table, before[check], token[check])
        last[end[low:high][fits]], came[end[low:high][fits]] = token[fits], begin[fits]
    # Back from the end of every word at once.  Words lie one after the other, so their paths are in order too.
    path, at = np.zeros(len(text) + 1, bool), starts + lengths
    while len(at):
        path[at] = True
        at = came[at]
        at = at[at > word_start[at]]
    ends = np.flatnonzero(path)
    ids = last[ends]
    odd = ids == table.unknown
    symbols = text[ends[odd] - 1]
    sizes = np.ones(len(ids), np.int64)
    sizes[odd] += (symbols > 0x7F).astype(np.int64) + (symbols > 0x7FF) + (symbols > 0xFFFF)
    raw = "".join(map(chr, symbols.tolist())).encode("utf-8", "surrogatepass")
    ids = np.repeat(ids, sizes).astype(np.int32)
    ids[np.repeat(odd, sizes)] = np.frombuffer(raw, np.uint8).astype(np.int32) + table.bytes_from
    packed = ids.tobytes()
    borders = np.append(0, np.cumsum(sizes))[np.searchsorted(ends, np.append(starts, len(text)), "right")] * ids.itemsize
    return [packed[low:high] for low, high in zip(borders.tolist(), borders[1:].tolist())]


class PieceEncoder:
    """Encodes texts to piece ids and decodes them, remembering words it has split."""

    def __init__(self, table: PieceTable):
        self.table, self.index = table, PieceIndex(table)
        # Packed ids take a tenth of the memory of numbers, and no time from the garbage collector.
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.space = self._packed(table.spaces[1])

    @staticmethod
    def _packed(*ids: int) -> bytes:
        return np.array(ids, np.int32).tobytes()

    def learn(self, words: set[str]) -> None:
        """Split the words that are new, a bounded number of characters at once."""
        if len(self.words) > CACHED_WORDS:
            self.words, self.parts = {}, {}
        block, size = [], 0
        for word in words - self.words.keys():
            block.append(SPACE + word)
            size += len(word) + 2
            if size > INDEXED_CHARS:
                self._split(block)
                block, size = [], 0
        if block:
            self._split(block)

    def _split(self, block: list[str]) -> None:
        cut = list(self.index.cut(block))
        new = list(set(chain.from_iterable(cut)) - self.parts.keys())
        if new:
            self.parts.update(zip(new, split_words(new, self.table, self.index)))
        for word, parts in zip(block, cut):
            self.words[word[1:]] = b"".join(map(self.parts.__getitem__, parts))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text, as the library gives them without added pieces."""
        split = [text.replace(SPACE, " ").split(" ") if text else [] for text in texts]
        self.learn(set(chain.from_iterable(split)) - {""})
        known = self.words.__getitem__
        packed = (self._spaced(words) if "" in words else b"".join(map(known, words)) for words in split)
        return [np.frombuffer(ids, np.int32) for ids in packed]

    def _spaced(self, words: list[str]) -> bytes:
        """Pieces of words with several spaces between them, which join from the left."""
        ids, spaces = [], 0
        for word in words:
            spaces += 1
            if word:
                pieces = self.words[word]
                if spaces > 1:
                    joins = pieces.startswith(self.space)
                    ids.append(self._run(spaces if joins else spaces - 1))
                    pieces = pieces[len(self.space) :] if joins else pieces
                ids.append(pieces)
                spaces = 0
        return b"".join([*ids, self._run(spaces)])

    def _run(self, spaces: int) -> bytes:
        """Pieces of a run of spaces: always the leftmost pair that is a piece joins."""
        sizes = self.table.spaces
        whole, rest = divmod(spaces, max(sizes))
        parts, at = [1] * rest, 0
        while at < len(parts) - 1:
            if parts[at] + parts[at + 1] in sizes:
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                at = 0
            else:
                at += 1
        return self._packed(*[sizes[max(sizes)]] * whole, *[sizes[n] for n in parts])

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space that encoding puts first."""
        text = b"".join(map(self.table.surfaces.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


_WORKER: dict[str, PieceEncoder] = {}


def _worker_encoder(run: str, table) -> PieceEncoder:
    if run not in _WORKER:
        _WORKER.clear()
        _WORKER[run] = PieceEncoder(table.value)
    return _WORKER[run]


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Whole texts as piece ids: doc_id, piece_ids, n_pieces and decoded.

    ``decoded`` is the text read back from the ids; it equals the text but for
    U+2581, which stands for a space.  A null text gives null ids and text, an
    empty one no ids.  Repeated rows are encoded alike; an empty table gives an
    empty result.
    """
    with open(model_path, "rb") as file:
        table = docs.sparkSession.sparkContext.broadcast(read_pieces(file.read()))
    run = uuid.uuid4().hex

    @F.pandas_udf("piece_ids array<int>, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _worker_encoder(run, table)
        for texts in (batch[at : at + BLOCK] for batch in batches for at in range(0, len(batch), BLOCK)):
            ids = encoder.encode(texts.fillna("").tolist())
            read = [None if text is None else encoder.decode(one) for text, one in zip(texts, ids)]
            arrays = [None if text is None else one for text, one in zip(texts, ids)]
            yield pd.DataFrame({"piece_ids": pd.Series(arrays, dtype=object), "decoded": pd.Series(read, dtype=object)})

    found = docs.select(F.col(id_col).alias("doc_id"), encode(F.col(text_col)).alias("found"))
    return found.select("doc_id", "found.piece_ids", F.size("found.piece_ids").alias("n_pieces"), "found.decoded")


def run_encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of the documents table, and the texts read back from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_documents(read_documents(spark, data_dir), os.path.join(folder, MODEL))
