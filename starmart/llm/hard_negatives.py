"""Hard negatives for contrastive training, from exact products of integer matrices.

Anchors and candidates are dealt into tiles, and each pair of tiles is one task's work: a
matrix of inner products by Strassen's recursion, from which every anchor keeps its best few.
These short lists merge into the anchor's own. A first pass finds the positives, among rows of
the anchor's label only. Their scores open the windows in which a second pass, over all rows,
looks for negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import written

SMALLEST_SIDE = 32  # matrices with a shorter side are multiplied directly
AT_ONCE = 256  # anchors whose scores are held in memory together
TILE = 8192  # rows


def direct_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b for int64 matrices. Floating point does it where no sum can exceed its exact range."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2 ** 53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b for int64 matrices, by seven products of quarters; odd sides are padded with zeros."""
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= SMALLEST_SIDE:
        return direct_product(a, b)
    a, b = np.pad(a, ((0, n % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, m % 2)))
    top, middle, left = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:top, :middle], a[:top, middle:], a[top:, :middle], a[top:, middle:]
    b11, b12, b21, b22 = b[:middle, :left], b[:middle, left:], b[middle:, :left], b[middle:, left:]
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:n, :m]


def best_of_rows(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the k best allowed scores of each row; equal scores go to the smaller id."""
    if scores.shape[1] > k:  # nothing below a row's k-th score can be among them
        masked = np.where(allowed, scores, np.iinfo(np.int64).min)
        allowed = allowed & (scores >= np.partition(masked, -k, axis=1)[:, [-k]])
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    return np.array([np.pad(v, (0, width - len(v))) for v in vectors], np.int64).reshape(len(vectors), width)


def dealt(anchors: DataFrame, rows: DataFrame, tile: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with the columns ``lot, across, down``, so that every anchor meets every row of
    its ``lot`` once, in tiles of about ``tile`` rows. Large lots are split along both sides."""
    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("lot").agg(F.ceil(F.count("*") / tile).cast("int").alias(name))

    sizes = parts(anchors, "n_across").join(parts(rows, "n_down"), "lot")
    place = lambda n: F.pmod(F.xxhash64("row"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    return (anchors.join(sizes, "lot").select("*", place("n_across").alias("across"), every("n_down").alias("down")),
            rows.join(sizes, "lot").select("*", every("n_across").alias("across"), place("n_down").alias("down")))


def search(anchors: DataFrame, rows: DataFrame, tile: int, schema: str,
           pick: Callable[[pd.DataFrame, pd.DataFrame, np.ndarray], Iterator[pd.DataFrame]]) -> DataFrame:
    """What ``pick`` takes from the scores of some anchors with some rows of the same lot."""
    def compare(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(given):
            width = max(asked["vector"].map(len).max(), given["vector"].map(len).max())
            right = matrix(given["vector"], width).T
            for at in range(0, len(asked), AT_ONCE):
                some = asked.iloc[at:at + AT_ONCE]
                found += pick(some, given, strassen(matrix(some["vector"], width), right))
        return pd.concat(found) if found else pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")])

    asked, given = dealt(anchors, rows, tile)
    asked = asked.toDF(*asked.columns)  # columns of its own, where both sides come from one table
    key = ["lot", "across", "down"]
    return asked.groupBy(*key).cogroup(given.groupBy(*key)).applyInPandas(compare, schema)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, steps: int = 256, tile: int = TILE) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the ``negatives``
    best rows of other labels that score ``least_percent`` of the positive at least, and at
    most as much as the positive.

    A score is the inner product of two vectors whose components x became floor(steps * x). It
    has to fit 64 bits. ``is_anchor`` is a condition on vec_id. Rows without an id or a label,
    and vectors that are null or hold null or non-finite components, take no part; shorter
    vectors count as ending in zeros, and repeated ids are rows of their own. Ties go to the
    smaller id. Anchors without a positive or a fitting negative give no rows.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = written(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), F.monotonically_increasing_id().alias("row"),
        F.transform(x, lambda v: F.floor(v * steps).cast("long")).alias("vector")), "vectors")
    lots = max(1, rows.count() // tile)
    anchors = rows.where(is_anchor)

    def take_positives(asked: pd.DataFrame, given: pd.DataFrame, scores: np.ndarray) -> Iterator[pd.DataFrame]:
        allowed = ((asked["label"].to_numpy()[:, None] == given["label"].to_numpy())
                   & (asked["row"].to_numpy()[:, None] != given["row"].to_numpy()))
        a, b = best_of_rows(scores, allowed, given["vec_id"].to_numpy(), positives)
        yield pd.DataFrame({"anchor": asked["row"].to_numpy()[a], "id": given["vec_id"].to_numpy()[b],
                            "place": given["row"].to_numpy()[b], "score": scores[a, b]})

    same_label = F.pmod(F.xxhash64("label"), F.lit(lots)).alias("lot")
    ranked = Window.partitionBy("anchor").orderBy(F.desc("score"), "id", "place")
    found = (search(anchors.select("*", same_label), rows.select("*", same_label), tile,
                    "anchor long, id long, place long, score long", take_positives)
             .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= positives))
    windows = written(found.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("found"))
                      .select(F.col("anchor").alias("row"), F.col("found.id").alias("positive"),
                              F.col("found.score").alias("limit")), "positives")

    def take_negatives(asked: pd.DataFrame, given: pd.DataFrame, scores: np.ndarray) -> Iterator[pd.DataFrame]:
        other = asked["label"].to_numpy()[:, None] != given["label"].to_numpy()
        for k in range(positives):
            limit = np.array([v[k] if k < len(v) else -1 for v in asked["limit"]], np.int64)[:, None]
            allowed = other & (scores <= limit) & (100 * scores >= least_percent * limit)
            a, b = best_of_rows(scores, allowed, given["vec_id"].to_numpy(), negatives)
            yield pd.DataFrame({"anchor": asked["row"].to_numpy()[a], "nth": k, "id": given["vec_id"].to_numpy()[b],
                                "place": given["row"].to_numpy()[b], "score": scores[a, b]})

    everything = F.lit(0).alias("lot")
    ranked = Window.partitionBy("anchor", "nth").orderBy(F.desc("score"), "id", "place")
    return (search(anchors.join(windows, "row").select("*", everything), rows.select("*", everything), tile,
                   "anchor long, nth int, id long, place long, score long", take_negatives)
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= negatives)
            .join(windows.withColumnRenamed("row", "anchor"), "anchor")
            .join(anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
            .select("anchor_id", F.col("positive")[F.col("nth")].alias("positive_id"), "rank",
                    F.col("id").alias("negative_id"), F.col("limit")[F.col("nth")].alias("positive_score"),
                    F.col("score").alias("negative_score")))
