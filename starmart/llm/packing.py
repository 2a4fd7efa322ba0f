"""Packs tokenised documents into fixed-length training sequences.

The number of sequences depends only on how many pieces there are of each length,
and there are at most ``capacity`` lengths. So the packing is planned on that
histogram: Martello and Toth's dominance criterion fixes sets of pieces that no
other choice can beat, and best-fit decreasing places what is left. Spark then
gives every piece its place by its rank among the pieces of its length; no piece
passes through the driver, and no task needs all pieces of one length.
"""

from __future__ import annotations

import base64
import zlib
from array import array
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import tokenizer_file, written

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "part int, place_in_part long")
CACHED_WORDS = 100_000


END_OF_TEXT = "<|endoftext|>"  # its id follows those of the vocabulary

#: How the vocabulary's tokenizer splits a text before it merges bytes
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordIds(dict):
    """Token ids, as little-endian bytes, of a space and the word that follows it.

    Byte-level BPE never joins characters across a space, so a word has the same ids
    wherever it stands. The cache starts anew when it is full.
    """

    def __init__(self, encode: Callable[[str], list[int]], end_of_text: int):
        super().__init__()
        self.encode, self.end_of_text = encode, array("I", [end_of_text]).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.encode(" " + word)).tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def document(self, text: str) -> bytes:
        """Ids of a whole text. The tokenizer's own mark for a text's end is one token where a
        text has it. Runs of spaces form tokens of their own, so texts that have them are
        encoded in one go."""
        if END_OF_TEXT in text:
            return self.end_of_text.join(map(self.document, text.split(END_OF_TEXT)))
        if "  " in text:
            return array("I", self.encode(text)).tobytes()
        first, *rest = text.split(" ")
        return array("I", self.encode(first)).tobytes() + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)  # kept while a worker process lives
def load_word_ids(vocabulary: str) -> WordIds:
    """``vocabulary``: a file's lines, each a token in base 64 and its id, which is its rank."""
    import tiktoken
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, vocabulary.splitlines())}
    return WordIds(tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary,
                   len(ranks))


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of each piece; only the first may be shorter than the capacity."""
    first = n_tokens % capacity or capacity
    return [(0, first)] + [(at, capacity) for at in range(first, n_tokens, capacity)]


def tokenised_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """A row for each piece of each document, with its rank among the pieces of its
    length in this partition."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = load_word_ids(shared.value), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        end = np.array([end_id], "<u4").tobytes()
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place_in_part"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = words.document(text.as_py() or "") + end
                for k, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                    rows.append((doc_id, k, start, length, crc, part, seen[length]))
                    seen[length] += 1
            columns = zip(*rows, strict=True) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


class Lengths:
    """How many pieces of each length are still to be placed."""

    def __init__(self, counts: dict[int, int]):
        self.count = {k: n for k, n in counts.items() if n > 0}
        self.sorted = sorted(self.count)

    def take(self, length: int, n: int) -> None:
        self.count[length] -= n
        if not self.count[length]:
            del self.count[length]
            self.sorted.pop(bisect_left(self.sorted, length))

    def largest_up_to(self, room: int) -> int | None:
        at = bisect_right(self.sorted, room)
        return self.sorted[at - 1] if at else None

    def smallest(self, n: int) -> list[int]:
        """The n smallest pieces' lengths."""
        found: list[int] = []
        for length in self.sorted:
            found += [length] * min(self.count[length], n - len(found))
            if len(found) == n:
                break
        return found


def dominating_set(left: Lengths, room: int) -> tuple[int, ...] | None:
    """What to put beside a piece so that no other choice for its sequence is better.

    A set dominates another if the other's pieces can be dealt into groups that each
    fit in the place of one of its own pieces. ``room`` is what the piece leaves;
    ``left`` doesn't count that piece. None if no such set is evident.
    """
    partner = left.largest_up_to(room)
    if partner is None:
        return ()
    small = left.smallest(3)
    if partner == room or len(small) < 2 or small[0] + small[1] > room:
        return (partner,)  # a perfect fit, or there is room for one piece only
    if len(small) == 3 and sum(small) <= room:
        return None
    # Room for two at most. With the largest that fits and the largest beside it:
    left.take(partner, 1)
    second = left.largest_up_to(room - partner)
    larger = None
    if second is not None:
        at = bisect_right(left.sorted, second)
        larger = left.sorted[at] if at < len(left.sorted) else None
    put_back(left, partner, 1)
    if second is not None and (larger is None or 2 * larger > room):
        return (partner, second)  # any other pair has a piece no longer than the second
    return None


def put_back(left: Lengths, length: int, n: int) -> None:
    if length not in left.count:
        insort(left.sorted, length)
        left.count[length] = 0
    left.count[length] += n


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Fills sequences with ``counts`` pieces of each length.

    Returns (how many sequences, [(length, how many)]) for each kind of sequence. Work
    and result depend on the number of lengths, not on the number of pieces.
    """
    left, plan, found = Lengths(counts), [], True
    while found:  # each set that is fixed can make another one evident
        found = False
        for length in sorted(left.count, reverse=True):
            while length in left.count:
                left.take(length, 1)
                chosen = dominating_set(left, capacity - length)
                put_back(left, length, 1)
                if chosen is None:
                    break
                kind: dict[int, int] = defaultdict(int)
                for one in (length, *chosen):
                    kind[one] += 1
                # The same set stays dominant while its lengths last: fewer pieces are
                # left to form a better one.
                times = min(left.count[one] // n for one, n in kind.items())
                for one, n in kind.items():
                    left.take(one, n * times)
                plan.append((times, sorted(kind.items(), reverse=True)))
                found = True
    return plan + best_fit(sorted(left.count.items(), reverse=True), capacity)


def best_fit(items: list[tuple[int, int]], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Best-fit decreasing for (length, count), longest first, on kinds of sequences."""
    open_kinds: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)
    rooms: list[int] = []

    def keep(room: int, n: int, kind: list[tuple[int, int]]) -> None:
        if n:
            if not open_kinds[room]:
                insort(rooms, room)
            open_kinds[room].append((n, kind))

    for length, n in items:
        while n:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            if at < len(rooms):
                bins, kind = open_kinds[room].pop()
                if not open_kinds[room]:
                    rooms.pop(at)
            else:
                bins, kind = -(-n // (capacity // length)), []
            # A sequence that takes one piece is the best fit for the next one, too.
            each = room // length
            full = min(bins, n // each)
            keep(room - each * length, full, [*kind, (length, each)])
            n -= full * each
            bins -= full
            if n and bins:
                keep(room - n * length, 1, [*kind, (length, n)])
                n, bins = 0, bins - 1
            if kind:
                keep(room, bins, kind)
    return [x for room in rooms for x in open_kinds[room]]


def places(plan: list[tuple[int, list[tuple[int, int]]]]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, in runs of ranks.

    A run holds the pieces of ranks ``first`` on: ``each`` of them lie side by side in
    every sequence from ``sequence`` on, beginning at ``offset``.
    """
    runs, ranks, sequence = [], defaultdict(int), 0
    for times, kind in plan:
        offset = 0
        for length, each in kind:
            runs.append((length, ranks[length], each, sequence, offset))
            ranks[length] += times * each
            offset += length * each
        sequence += times
    table = np.array(sorted(runs), "i8").reshape(-1, 5)
    return dict(zip(("length", "first", "each", "sequence", "offset"), table.T, strict=True))


def pack_documents(docs: DataFrame, capacity: int = 2048, end_id: int = 0,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Cuts documents into pieces of at most ``capacity`` tokens and packs these.

    Each document is its ids in the public vocabulary ``byte_bpe_50k`` and then
    ``end_id``; a null text is empty, so it still takes one token. Only documents above
    the capacity are cut. Repeated rows are packed like any others. Columns other than
    doc_id and text are ignored; an empty table gives no pieces.

    Returns doc_id, piece, start, length, ids_crc32 and the piece's sequence_id and offset.
    """
    with open(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir), encoding="utf-8") as file:
        vocabulary = file.read()
    pieces = written(tokenised_pieces(docs, vocabulary, capacity, end_id), "token-pieces")

    in_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = in_part.select("length", "part", F.coalesce(F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in in_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = docs.sparkSession.sparkContext.broadcast(places(plan_sequences(counts, capacity)))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = runs.value
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            # The last run of this length that begins at or before the rank
            scale = max(int(run["first"].max(initial=0)), int(rank.max(initial=0))) + 1
            at = np.searchsorted(run["length"] * scale + run["first"], length * scale + rank, "right") - 1
            nth = rank - run["first"][at]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(run["sequence"][at] + nth // run["each"][at], pa.int64()),
                 pa.array(run["offset"][at] + nth % run["each"][at] * length, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return (pieces.join(before, ["length", "part"])
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("before") + F.col("place_in_part")).alias("rank"))
            .mapInArrow(placed, "doc_id long, piece int, start long, length long, "
                                "ids_crc32 long, sequence_id long, offset long"))
