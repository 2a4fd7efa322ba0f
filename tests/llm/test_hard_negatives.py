"""Hard negatives against a search through all pairs, and matrix products against numpy."""

import numpy as np
from pyspark.sql import functions as F

from starmart.llm.hard_negatives import mine_hard_negatives, strassen

SCHEMA = "vec_id long, label int, embedding array<float>, row string, lot string"


def test_products_of_all_shapes_are_exact():
    random = np.random.default_rng(1)
    for shape in [(1, 1, 1), (33, 64, 35), (65, 65, 65), (130, 37, 71), (40, 0, 50), (0, 40, 50), (257, 64, 300)]:
        for size in (256, 2 ** 29):  # small enough for floating point, and too large
            a = random.integers(-size, size, shape[:2])
            b = random.integers(-size, size, shape[1:])
            assert (strassen(a, b) == a @ b).all(), shape


def all_pairs(rows, anchors, k=5):
    usable = [(i, label, [int(np.floor(256 * float(x))) for x in v]) for i, label, v in rows
              if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    result = []
    for at, (anchor, label, vector) in enumerate(usable):
        if not anchors(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, lab) for n, (i, lab, v) in enumerate(usable) if n != at)
        for positive, pid, _ in [s for s in scored if s[2] == label][:k]:
            fitting = [s for s in scored if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive]
            result += [(anchor, pid, rank, i, -positive, -s) for rank, (s, i, _) in enumerate(fitting[:k], 1)]
    return sorted(result)


def test_equals_a_search_through_all_pairs(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(4, 12))
    rows = []
    for i in range(600):
        group = int(random.integers(4))
        label = int(random.choice([group, 0, 0]))  # one label has most of the rows
        rows.append((i, label, np.float32(centres[group] + random.normal(size=12) / 3).tolist()))
    rows += [(i, 1, [0.5] * 12) for i in range(600, 640)]  # equal scores
    rows += [(640, None, [1.0] * 12), (641, 1, None), (650, 1, [None] * 12), (660, 2, [float("nan")] * 12), (670, 3, [1.0, 1.0])]
    table = spark.createDataFrame([(i, label, v, "x", "x") for i, label, v in rows], SCHEMA).repartition(4)
    expected = all_pairs(rows, lambda i: i % 10 == 0)
    assert len(expected) > 500
    for tile in (8192, 50):
        found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, tile=tile)
        assert sorted(tuple(r) for r in found.collect()) == expected


def test_nothing_to_find(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    rows = [(0, 1, [1.0], "x", "x"), (1, 2, [1.0], "x", "x")]
    assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect() == []
