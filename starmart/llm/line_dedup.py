"""Removes lines that repeat an earlier line, exactly or but for one edit.

Two lines within one edit become equal when the edited character is deleted, so every
line emits its deletion variants as hashes, equal variants are joined, and the edit
distance confirms what they found. A line of 300 characters has as many variants, so
they are only made where they can meet. Lines are cut into four segments; one edit
leaves all but one of them alone. A line whose other three segments belong to no other
line needs no variants, and the rest need them for the segment in question only.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import packed_row, unpacked, written
from starmart.llm.near_dedup import identified

SEGMENTS = 4


def signed_hash(text: str) -> int:
    value = xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass"))
    return value - (1 << 64) if value >> 63 else value


def surroundings(line: str) -> Iterator[tuple[int, int, int]]:
    """(hash of all but one segment, the segment's begin and end), eight for a line.

    Lines one edit apart differ in length by one at most. Segments are laid out by the
    shorter one's length: first as if this line were the shorter (or both are equal),
    then as if it were the longer one.
    """
    size = len(line)
    for longer in (0, 1):
        shared = size - longer
        for k in range(SEGMENTS):
            begin, after = k * shared // SEGMENTS, shared - (k + 1) * shared // SEGMENTS
            yield signed_hash(f"{shared} {k} {line[:begin]}\n{line[size - after:]}"), begin, size - after


def deletion_variants(line: str, wanted: set[int]) -> Iterator[tuple[int, bool]]:
    """(hash, is it the longer line's) of the variants within the segments in ``wanted``.

    Lines of equal length meet if the same place is deleted in both. A line meets a
    longer one in its own text, which the longer one has as a variant.
    """
    for k, (key, begin, end) in enumerate(surroundings(line)):
        if key not in wanted:
            continue
        middle = line[begin:end]
        if k < SEGMENTS:
            yield signed_hash(f"{key} {middle}"), False
            for i in range(len(middle)):
                yield signed_hash(f"{key} {i} {middle[:i]}\n{middle[i + 1:]}"), False
        else:
            for variant in {middle[:i] + middle[i + 1:] for i in range(len(middle))}:
                yield signed_hash(f"{key} {variant}"), True


def line_places(docs: DataFrame, min_chars: int) -> DataFrame:
    """doc_id, text_hash, line_no, line_id (a 128-bit hash) and keys of every line that isn't
    blank. Lines under ``min_chars`` have no keys, so they only meet their exact repeats."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_hash", "text")),
                                               strict=True):
                for n, line in enumerate((text or "").split("\n")):
                    if line and not line.isspace():
                        rows.append((doc_id, text_hash, n, xxhash.xxh3_128_digest(line.encode("utf-8", "surrogatepass")),
                                     [key for key, _, _ in surroundings(line)] if len(line) >= min_chars else []))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["doc_id", "text_hash", "line_no", "line_id", "keys"])

    return identified(docs).mapInArrow(
        places, "doc_id long, text_hash long, line_no int, line_id binary, keys array<long>")


def candidate_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """node, line, keys: text and shared keys of the lines that have all but one segment in
    common with another line."""
    # Dealt out as they are: partial minima and maxima would take more room than the rows
    keys = lines.select("node", F.explode("keys").alias("key")).repartition("key")
    shared = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    found = keys.join(shared, "key", "left_semi").groupBy("node").agg(F.collect_set("key").alias("keys"))
    wanted = (found.join(lines.select("node", "place"), "node")
              .groupBy(F.col("place.doc_id").alias("in_doc"), F.col("place.text_hash").alias("in_text"))
              .agg(F.collect_list(F.struct("node", "place.line_no", "keys")).alias("wanted")))
    d = identified(docs)
    return (d.join(wanted, (d.text_hash == wanted.in_text) & d.doc_id.eqNullSafe(wanted.in_doc))
            .select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
            .select("w.node", F.col("lines")[F.col("w.line_no")].alias("line"), "w.keys")
            .dropDuplicates(["node"]))  # rows may repeat


def near_repeats(candidates: DataFrame) -> DataFrame:
    """The nodes of ``candidates`` that are one edit away from an earlier one."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                found = [(variant, longer, node) for node, line, keys in zip(
                    *(batch[c][at:at + 500].to_pylist() for c in ("node", "line", "keys")), strict=True)
                    for variant, longer in deletion_variants(line, set(keys))]
                columns = list(zip(*found, strict=True)) or [[]] * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.bool_(), pa.int64()), strict=True)],
                    ["variant", "longer", "node"])

    variants = candidates.mapInArrow(emit, "variant long, longer boolean, node long")
    alike = Window.partitionBy("variant")
    # Lines of one length that meet in a variant are all one edit apart, so the earliest
    # speaks for all. A longer line is compared with the line that is its variant.
    met = variants.select("node", "longer", F.min(F.when(~F.col("longer"), F.col("node"))).over(alike).alias("plain"),
                          F.min(F.when(F.col("longer"), F.col("node"))).over(alike).alias("long"))
    pairs = met.select("node", F.when(F.col("longer"), F.col("plain")).otherwise(
        F.coalesce("long", "plain")).alias("earlier")).where("earlier < node").distinct()
    text = candidates.select("node", "line")
    return (pairs.join(text, "node").join(text.select(F.col("node").alias("earlier"), F.col("line").alias("other")), "earlier")
            .where(F.levenshtein("line", "other", 1) >= 0).select("node").distinct())


def remove_repeated_lines(docs: DataFrame, min_chars: int = 16) -> DataFrame:
    """Takes out of each text the lines that equal an earlier line or are one edit from one.

    Earlier means in a document with a smaller doc_id (null ids come last), or further up in
    the same one. A line goes if any earlier line is that close, even one that goes itself.
    Edits insert, delete or replace one character. Lines under ``min_chars`` characters go only
    if they equal an earlier one, as in so short a text one edit makes another word. Blank
    lines always stay.

    Returns the input's rows and columns with the new ``text`` and, in ``lines_removed``, how
    many lines it lost. Null texts stay null and empty ones empty; rows that repeat both id
    and text are one document and get the same text. An input column named lines_removed
    is replaced.
    """
    places = written(line_places(docs, min_chars), "line-places")
    # Numbered in the order of their first places, so that a smaller node is an earlier line
    lines = written(
        places.groupBy("line_id").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "line_no")).alias("place"),
            F.count("*").alias("times"), F.first("keys").alias("keys"))
        .orderBy("place").withColumn("node", F.monotonically_increasing_id()), "lines")
    candidates = written(candidate_lines(docs, lines), "line-candidates")
    gone = near_repeats(candidates).withColumn("gone", F.lit(True))
    changed = (lines.drop("keys").join(gone, "node", "left").where("gone or times > 1")
               .select("line_id", "place", "gone"))
    removed = (places.drop("keys").join(changed, "line_id")
               .where(F.col("gone").isNotNull() | ~F.struct(
                   F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "line_no").eqNullSafe(F.col("place")))
               .groupBy(F.col("doc_id").alias("in_doc"), F.col("text_hash").alias("in_text"))
               .agg(F.collect_set("line_no").alias("removed")))

    joined = docs.select(packed_row(docs)).join(
        removed, (F.xxhash64(F.col("row.text").cast("string")) == F.col("in_text"))
        & F.col("row.doc_id").cast("long").eqNullSafe(F.col("in_doc")), "left")
    left = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("removed", i)), "\n")
    made = F.struct(F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(left).alias("text"),
                    F.coalesce(F.size("removed"), F.lit(0)).alias("lines_removed"))
    return unpacked(joined.select("row", made.alias("made")), docs.columns, ["text", "lines_removed"])
