"""The trie of branching conversations against one built from whole texts in plain Python. All turns
are made up for the tests."""

import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from starmart.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_trie(rows, base, head):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(found)] for c, found in turns.items()}
    rebuilt = {c: tuple(turns.get(base(c), [])[:head(c)] + own[head(c):]) for c, own in turns.items()}
    members = defaultdict(list)
    for conv, sequence in rebuilt.items():
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(conv)
    saved = {s: (len(found) - 1) * len(s[-1][1].encode()) if s else 0 for s, found in members.items()}
    children = defaultdict(list)
    for sequence in members:
        if sequence:
            children[sequence[:-1]].append(sequence)
    result = set()
    for sequence, found in members.items():
        below = [s for s in members if s[:len(sequence)] == sequence]
        ends = ",".join(map(str, sorted(c for c in found if rebuilt[c] == sequence)))
        result.add((min(found), len(sequence), min(members[sequence[:-1]]) if sequence else None, len(found),
                    len(children[sequence]), sum(not children[s] for s in below), sum(saved[s] for s in below),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return result


def found(trie):
    return [tuple(r) for r in trie.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                          "saved_tokens", "ends_sha256").collect()]


def test_equals_a_trie_of_whole_texts(spark):
    random.seed(3)
    rows = []
    for conv in [*range(60), 5_000, 9_007_199_254_740_993]:
        for turn in range(random.randint(1, 7)):
            rows.append((conv, random.choice([turn, turn, None]), random.choice(["user", "user", None, ""]),
                         random.choice(["hello", "héllo wörld", "", None, "bye"])))
    rows += rows[:9]  # repeated rows
    base, head = lambda c: c - c % 5, lambda c: zlib.crc32(str(c).encode()) % 9
    conv_id = F.col("conv_id")
    turns = spark.createDataFrame([(*r, "x") for r in rows] + [(None, 1, "user", "lost", "x")], SCHEMA).repartition(5)
    result = found(conversation_trie(turns, conv_id - conv_id % 5, F.crc32(conv_id.cast("string").cast("binary")) % 9))
    expected = plain_trie(rows, base, head)
    assert len(result) == len(expected) and set(result) == expected
    plain = found(conversation_trie(turns))
    assert set(plain) == plain_trie(rows, lambda c: c, lambda c: 0)


def test_missing_bases_and_copies(spark):
    """Conversation 7 branches off one that doesn't exist and keeps nothing of its own."""
    rows = [(7, 0, "user", "a"), (8, 0, "user", "b"), *((c, t, "user", f"turn {t}") for c in range(100, 400) for t in range(3))]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    result = found(conversation_trie(turns, F.when(F.col("conv_id") == 7, 1).otherwise(F.col("conv_id")),
                                     F.when(F.col("conv_id") == 7, 3).otherwise(0)))
    assert set(result) == plain_trie(rows, lambda c: 1 if c == 7 else c, lambda c: 3 if c == 7 else 0)


def test_empty_table(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
