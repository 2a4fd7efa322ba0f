"""One job per operator over a folder of tables. Each takes the session and the folder and
returns a DataFrame over all rows and whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import read_table
from starmart.llm.exact_dedup import exact_duplicates
from starmart.llm.language import identify_language
from starmart.llm.licenses import find_licenses
from starmart.llm.line_dedup import remove_repeated_lines
from starmart.llm.main_text import extract_main_text
from starmart.llm.mixing import mix_sources
from starmart.llm.near_dedup import near_duplicates
from starmart.llm.nearest import nearest_vectors
from starmart.llm.packing import pack_documents
from starmart.llm.pseudonyms import pseudonymise
from starmart.llm.toxicity import score_toxicity

DEMO_KEY = "not secret: replace it by your own"


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probabilities that bring sources, languages and topics to their target shares."""
    return mix_sources(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 % alike."""
    return near_duplicates(read_table(spark, folder, "documents"), width=4)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced by pseudonyms of the same format."""
    return pseudonymise(read_table(spark, folder, "documents"), DEMO_KEY)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licences that its text contains."""
    return find_licenses(read_table(spark, folder, "documents")).select("doc_id", F.explode_outer("licenses").alias("found")
                                                                        ).select("doc_id", "found.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return identify_language(docs, usable=~held_out).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, white space aside."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches by inner product for every twentieth embedding."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one but for one edit."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a third of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~held_out).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        F.col("toxic").alias("predicted"))
