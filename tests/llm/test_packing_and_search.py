"""Packing against the tokenizer itself and the least number of sequences; search by
inner product against all pairs."""

import os
import random
import zlib
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.nearest import nearest_vectors
from starmart.llm.packing import best_fit, pack_documents, plan_sequences


def test_pieces_hold_the_tokenizers_ids_without_gaps(spark, small_dir):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    extra = [(-1, "a  b   c\n\n d \n e\t\tf <|endoftext|> it's  "), (-2, " lead"), (-5, "<|endoftext|>"), (-6, "x <|endoftext|><|endoftext|> y  <|endoftext|"), (-3, None), (-4, "  x 　 y")]
    docs = docs.unionByName(spark.createDataFrame(extra, docs.schema))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    sequences, starts = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs).collect():
        ids = np.array([*tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 0], "<u4")
        assert zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) == r["ids_crc32"], r["doc_id"]
        starts[r["doc_id"]].append((r["start"], r["length"], len(ids)))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert starts.keys() == texts.keys()
    for found in [*starts.values(), *sequences.values()]:
        at = 0
        for place in sorted(found):
            assert place[0] == at
            at += place[1]
    assert all(sum(n for _, n in s) <= 2048 for s in sequences.values())


def used(plan, capacity):
    counts = defaultdict(int)
    for times, kind in plan:
        assert sum(length * n for length, n in kind) <= capacity and times > 0
        for length, n in kind:
            counts[length] += times * n
    return dict(counts)


def fewest(counts, capacity):
    """The least number of sequences, by trying all ways."""
    sizes = sorted((s for s, n in counts.items() for _ in range(n)), reverse=True)
    best = [len(sizes)]

    def place(k, rooms):
        if len(rooms) >= best[0]:
            return
        if k == len(sizes):
            best[0] = len(rooms)
            return
        for room in {r for r in rooms if r >= sizes[k]}:
            at = rooms.index(room)
            place(k + 1, [*rooms[:at], room - sizes[k], *rooms[at + 1:]])
        place(k + 1, [*rooms, capacity - sizes[k]])
    place(0, [])
    return best[0]


def test_plans_use_every_piece_and_few_sequences():
    draw = random.Random(5)
    more = 0
    for _ in range(300):
        counts = defaultdict(int)
        for _ in range(draw.randrange(1, 10)):
            counts[draw.randrange(1, 21)] += 1
        plan = plan_sequences(dict(counts), 20)
        assert used(plan, 20) == counts
        more += sum(t for t, _ in plan) - fewest(counts, 20)
    assert more <= 3


def test_fixed_sets_never_cost_a_sequence():
    """Whatever the dominance criterion fixes leaves room for a best solution."""
    for sizes in combinations_with_replacement((3, 5, 7, 8, 10, 12), 5):
        counts = {s: sizes.count(s) for s in sizes}
        plan = plan_sequences(counts, 20)
        assert used(plan, 20) == counts
        assert sum(t for t, _ in plan) == fewest(counts, 20)


def test_plans_of_many_pieces_stay_small():
    draw = random.Random(6)
    counts = {n: draw.randrange(1, 10**7) for n in range(1, 2049)}
    plan = plan_sequences(counts, 2048)
    assert used(plan, 2048) == counts
    assert len(plan) < 20_000
    total = sum(n * c for n, c in counts.items())
    assert sum(t for t, _ in plan) <= 1.01 * total / 2048
    assert used(best_fit(sorted(counts.items(), reverse=True), 2048), 2048) == counts


@pytest.mark.parametrize("clustered", [False, True])
def test_search_matches_all_pairs(spark, clustered):
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(900, 6)) * (0.1 if clustered else 1) + (draw.normal(size=(9, 6))[np.arange(900) % 9] if clustered else 0)
    vectors[300:500] = vectors[300]  # many equal vectors, so many ties
    rows = [(int(i), v.tolist()) for i, v in zip(draw.permutation(900), vectors)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(docs, F.col("vec_id") % 20 == 0, k=7, query_block=20, block=250).collect()
    ints = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows}
    want = []
    for q in range(0, 900, 20):
        best = sorted((-int(ints[q] @ v), i) for i, v in ints.items() if i != q)[:7]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == want
