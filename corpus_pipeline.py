"""Prepares a text corpus for training, from raw documents to packed sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step
before it left, and the input folder; all but the last return the columns of the input.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import read_table, written
from starmart.llm.language import UNDETERMINED, identify_language
from starmart.llm.line_dedup import remove_repeated_lines
from starmart.llm.mixing import mix_sources
from starmart.llm.near_dedup import near_duplicates
from starmart.llm.packing import pack_documents

LEAST_CERTAIN = 0.5  # probability of a document's language, below which it goes
BATCH_BYTES = "4m"  # of texts that a Python worker takes at a time

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Python workers outlive a stage and keep the memory of their largest batch, so that of every
    stage would add up. This bounds it for long texts, too."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, sf_dir)
    return run_stage


@in_small_batches
def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no known language and corrects the others' ``lang``."""
    judged = identify_language(docs)
    return judged.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_CERTAIN)).withColumn(
        "lang", F.col("lang_pred")).select(*docs.columns)


@in_small_batches
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that repeat an earlier one; documents left with nothing by that go."""
    cleaned = remove_repeated_lines(docs)
    return cleaned.where((F.col("lines_removed") == 0) | (F.trim(F.translate("text", "\n\t\r", "   ")) != "")).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


@in_small_batches
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.doc_id), "left_semi")


@in_small_batches
def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples documents so that sources, languages and topics get their target shares."""
    drawn = mix_sources(docs).where("sampled").select("doc_id").distinct()
    return docs.join(drawn, docs.doc_id.eqNullSafe(drawn.doc_id), "left_semi")


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_identified),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("mixture", draw_mixture),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; each one's result is written and reread."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
