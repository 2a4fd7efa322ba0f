"""Exact duplicate texts, with frequent texts taken out before the shuffle.

A text copied millions of times would send all its rows to one task. The
Misra-Gries summary behind ``freqItems`` names every digest that can hold more
than a given share of the rows; their winners are found by a partial aggregate,
broadcast, and applied where the rows lie. Only the other digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import written

WHITE_SPACE = (" ", "\t", "\n", "\x0b", "\f", "\r")


def without_white_space(text: Column) -> Column:
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def exact_duplicates(docs: DataFrame, frequent_share: float = 0.001) -> DataFrame:
    """One row per input row: which document stays for its text, and how many share it.

    Texts are equal if they are identical without ASCII white space; a null text
    counts as empty. The row with the longest original text stays, then the one with
    the smallest doc_id (null ids last). Rows that repeat both id and text are all
    marked as kept. An empty table gives an empty result; other columns are ignored.

    ``frequent_share`` bounds the broadcast: at most ``1 / frequent_share`` digests.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = written(docs.select(
        F.col("doc_id"), F.length(text).alias("text_length"),
        F.sha2(without_white_space(text), 256).alias("text_sha256")), "text-digests")

    # longest text first, then the smallest id; min() of it is the row that stays
    order = F.struct((-F.col("text_length")).alias("neg_length"),
                     F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"))
    frequent = digests.stat.freqItems(["text_sha256"], frequent_share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256"))
    winners = written(
        digests.join(F.broadcast(frequent), "text_sha256", "left_semi")
        .groupBy("text_sha256").agg(F.min(order).alias("winner"), F.count("*").alias("group_size")),
        "frequent-texts")
    heavy = digests.join(F.broadcast(winners), "text_sha256")

    same_text = Window.partitionBy("text_sha256")
    light = digests.join(F.broadcast(winners), "text_sha256", "left_anti").select(
        "*", F.min(order).over(same_text).alias("winner"),
        F.count("*").over(same_text).alias("group_size"))

    return heavy.unionByName(light).select(
        "doc_id", F.col("winner.id").alias("keep_id"), "group_size",
        (F.col("doc_id").eqNullSafe(F.col("winner.id"))
         & (F.col("text_length") == -F.col("winner.neg_length"))).alias("kept"),
        "text_sha256")


EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS text_length,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
), judged AS (
    SELECT *, first_value(doc_id) OVER w AS keep_id, first_value(text_length) OVER w AS keep_length,
           count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM digests
    WINDOW w AS (PARTITION BY text_sha256 ORDER BY text_length DESC, doc_id NULLS LAST)
)
SELECT doc_id, keep_id, group_size,
       doc_id IS NOT DISTINCT FROM keep_id AND text_length = keep_length AS kept, text_sha256
FROM judged
"""
