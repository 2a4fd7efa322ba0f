"""A prefix trie over conversations that branch off from others.

A branch is the first turns of its base and then its own. Its text is never put together.
Every turn has a digest, and the fingerprint of a sequence is an element of a monoid: the
product of two sequences' fingerprints is that of one after the other. So a branch's prefixes
get theirs from running products over the stored turns of its base and of itself.

Prefixes with equal fingerprints form a node of the trie. Each member refers to the stored turn
that it ends with, and a node counts only if these turns and the nodes above them are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import written

PRIME = (1 << 61) - 1
LANES = ("a", "b")  # two fingerprints side by side make chance collisions rarer
SALTS = 16
RANGE_BITS = 10  # ids that differ only in these last bits are joined together


def product(head: Column, scale: Column, tail: Column) -> Column:
    """head + scale * tail, modulo the prime; decimals hold what 64 bits can't."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.pmod(wide(head) + wide(scale) * wide(tail), F.lit(PRIME).cast("decimal(38,0)")).cast("long")


def stored_turns(turns: DataFrame, bases: tuple[int, int]) -> DataFrame:
    """conv_id, position (from 1), n_bytes, both parts of the turn's digest, and for each lane the
    running fingerprint up to this turn and before it.

    The fingerprint of turns t1 ... tn is the sum of ti * base ** i, modulo a prime. One task
    reads a conversation in order and holds a single row of it.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat_ws("", F.length(role), F.lit(":"), role, text), 256)
    part = lambda at: F.conv(F.substring(digest, at, 15), 16, 10).cast("long")
    ordered = (turns.where(F.col("conv_id").isNotNull())
               .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
                       part(1).alias("digest_a"), part(16).alias("digest_b"), F.octet_length(text).cast("long").alias("n_bytes"))
               .repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
               .select("conv_id", "n_bytes", "digest_a", "digest_b"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, position, value, power = None, 0, [0, 0], [1, 1]
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False, name=None):
                if row[0] != conv:
                    conv, position, value, power = row[0], 0, [0, 0], [1, 1]
                position += 1
                power = [p * base % PRIME for p, base in zip(power, bases, strict=True)]
                before, value = value, [(v + p * d) % PRIME for v, p, d in zip(value, power, row[2:], strict=True)]
                rows.append((*row, position, *value, *before))
            yield pd.DataFrame(rows, columns=[*batch.columns, "position", "value_a", "value_b", "before_a", "before_b"])

    return written(ordered.mapInPandas(run, "conv_id long, n_bytes long, digest_a long, digest_b long, position long, "
                                            "value_a long, value_b long, before_a long, before_b long"), "turns")


def branches(turns: DataFrame, base: Column, head: Column, bases: tuple[int, int]) -> DataFrame:
    """One row per conversation: its base, how many turns it takes from there (``taken``) and leaves
    out of its own (``head``), its length, and what its own running fingerprints need to become
    those of the branch: ``offset + scale * (own - skipped)``."""
    convs = turns.groupBy("conv_id").agg(F.max("position").alias("n_turns")).select(
        "conv_id", "n_turns", base.cast("long").alias("base"), F.greatest(F.lit(0), head).cast("long").alias("head"))
    sizes = convs.select(F.col("conv_id").alias("base"), F.col("n_turns").alias("n_base"))
    convs = convs.join(sizes, "base", "left").withColumn("taken", F.least("head", F.coalesce("n_base", F.lit(0))))

    def value_at(conv: str, position: Column, name: str) -> DataFrame:
        return turns.select(F.col("conv_id").alias(conv), F.col("position").alias(position),
                            *(F.col(f"value_{lane}").alias(f"{name}_{lane}") for lane in LANES))

    convs = (convs.join(value_at("base", "taken", "offset"), ["base", "taken"], "left")
             .join(value_at("conv_id", "head", "skipped"), ["conv_id", "head"], "left"))

    @F.pandas_udf("scale_a long, scale_b long")
    def scales(shift: pd.Series) -> pd.DataFrame:  # a shorter base moves the own turns forward
        return pd.DataFrame({f"scale_{lane}": [pow(base, -int(k), PRIME) for k in shift]
                             for lane, base in zip(LANES, bases, strict=True)})

    return written(convs.withColumn("scales", scales(F.col("head") - F.col("taken"))).select(
        "conv_id", "base", "head", "taken", "scales.*",
        (F.col("taken") + F.greatest(F.lit(0), F.col("n_turns") - F.col("head"))).alias("length"),
        *(F.coalesce(f"{name}_{lane}", F.lit(0)).alias(f"{name}_{lane}") for name in ("offset", "skipped") for lane in LANES)),
        "branches")


def prefixes(turns: DataFrame, convs: DataFrame) -> DataFrame:
    """member, depth, fingerprint and that of the prefix above, and the stored turn at the end, for
    every prefix of every branch, the empty one included."""
    columns = ["conv_id AS member", "length", "depth", "ref_conv", "ref_position", "n_bytes", "digest_a", "digest_b"]
    both = [f"{name}_{lane}" for name in ("value", "before") for lane in LANES]
    root = convs.selectExpr("conv_id AS member", "length", "0L AS depth", "NULL AS ref_conv", "NULL AS ref_position",
                            "0L AS n_bytes", "0L AS digest_a", "0L AS digest_b", *(f"0L AS {c}" for c in both))
    stored = turns.withColumnsRenamed({"conv_id": "ref_conv", "position": "ref_position"})
    heads = (convs.where("taken > 0").join(stored, (F.col("base") == F.col("ref_conv")) & (F.col("ref_position") <= F.col("taken")))
             .withColumn("depth", F.col("ref_position")).selectExpr(*columns, *both))
    tails = (convs.join(stored, (F.col("conv_id") == F.col("ref_conv")) & (F.col("ref_position") > F.col("head")))
             .withColumn("depth", F.col("taken") + F.col("ref_position") - F.col("head")))
    for lane in LANES:
        for name in ("value", "before"):
            own = F.pmod(F.col(f"{name}_{lane}") - F.col(f"skipped_{lane}"), F.lit(PRIME))
            tails = tails.withColumn(f"{name}_{lane}", product(F.col(f"offset_{lane}"), F.col(f"scale_{lane}"), own))
    return written(root.unionByName(heads).unionByName(tails.selectExpr(*columns, *both)), "prefixes")


def hashed_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ids, ascending and joined by commas. Ids are joined in ranges that hold
    a bounded number of them; one pass then hashes a node's ranges in order, one at a time."""
    ranges = ends.groupBy("node", F.shiftright("member", RANGE_BITS).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("member")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for current, ids in zip(batch["node"], batch["ids"], strict=True):
                if current != node:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = current, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if state:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    return (ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
            .mapInPandas(run, "node string, ends_sha256 string"))


def with_parents(nodes: DataFrame) -> DataFrame:
    """Adds parent_conv_id and n_children. The children of one node are dealt over several keys."""
    salt = F.pmod(F.xxhash64("node"), F.lit(SALTS)).alias("salt")
    children = nodes.where("depth > 0").select("*", salt)
    families = children.groupBy("above", "salt").agg(F.count("*").alias("n"))
    parents = families.join(nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id")), "above")
    counts = families.groupBy(F.col("above").alias("node")).agg(F.sum("n").alias("n_children"))
    return (nodes.select("*", salt).join(parents.drop("n"), ["above", "salt"], "left").drop("salt")
            .join(counts, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))


def fingerprint_bases(spark: SparkSession, attempt: int) -> tuple[int, int]:
    numbers = hashlib.sha256(f"bases {attempt}".encode()).digest()
    return int.from_bytes(numbers[:7]) + 2, int.from_bytes(numbers[7:14]) + 2


def conversation_trie(turns: DataFrame, base: Column | None = None, head: Column | None = None) -> DataFrame:
    """The trie of all prefixes of branching conversations.

    Conversations are ordered by turn (null first, then by role and text); a null role or text
    counts as empty, rows without a conv_id take no part. ``base`` and ``head`` are functions of
    conv_id: a conversation takes over the first ``head`` turns of ``base`` (all if it has
    fewer, none if there is no such conversation) and goes on with its own after its first
    ``head``. Left out, every conversation stands as it is. Other columns are ignored.

    One row per different sequence of turns that a branch starts with, from the empty one on
    (an empty table has none). conv_id is the smallest of its n_convs members; parent_conv_id
    that of the sequence without the last turn; n_children and n_leaves count the next turns and
    the ends below; n_bytes is the size of the last text, saved_tokens the bytes that sharing
    saves from here on; ends_sha256 hashes the ids of the members that end here; ref_conv and
    ref_position say where the last turn is stored.
    """
    for attempt in count():
        bases = fingerprint_bases(turns.sparkSession, attempt)
        stored = stored_turns(turns, bases)
        convs = branches(stored, F.col("conv_id") if base is None else base, F.lit(0) if head is None else head, bases)
        name = lambda depth, kind: F.concat_ws(":", depth, f"{kind}_a", f"{kind}_b")
        rows = prefixes(stored, convs).select("*", name(F.col("depth"), "value").alias("node"),
                                              name(F.col("depth") - 1, "before").alias("above"))
        # All members must end with equal turns, below the same node
        nodes = written(rows.groupBy("node", "above", "depth").agg(
            F.min("member").alias("conv_id"), F.count("*").alias("n_convs"), F.min("n_bytes").alias("n_bytes"),
            F.min(F.struct("ref_conv", "ref_position")).alias("ref"),
            ((F.min("digest_a") == F.max("digest_a")) & (F.min("digest_b") == F.max("digest_b"))).alias("equal")), "nodes")
        if nodes.where("NOT equal").isEmpty() and nodes.groupBy("node").count().where("count > 1").isEmpty():
            break
    nodes = written(with_parents(nodes), "linked-nodes")

    # What a node saves counts for all above it. These are the nodes that its smallest member passes
    # through, so each conversation sums up what it stands for, and each node its members' sums.
    saved = (F.col("n_convs") - 1) * F.col("n_bytes")
    leaf = (F.col("n_children") == 0).cast("long")
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    own = nodes.select("node", "conv_id", F.sum(saved).over(below).alias("own_saved"), F.sum(leaf).over(below).alias("own_leaves"))
    totals = nodes.groupBy(F.col("conv_id").alias("member")).agg(
        F.sum(saved).alias("saved"), F.sum(leaf).alias("leaves"), F.min("depth").alias("first"))
    joined = (rows.select("node", "member", "depth").join(totals, "member").where("depth < first").groupBy("node")
              .agg(F.sum("saved").alias("joined_saved"), F.sum("leaves").alias("joined_leaves")))
    ends = hashed_ids(rows.where("depth = length").select("node", "member"))
    total = lambda c: F.col(f"own_{c}") + F.coalesce(f"joined_{c}", F.lit(0))
    return (nodes.join(own.drop("conv_id"), "node").join(joined, "node", "left").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", total("leaves").alias("n_leaves"), "n_bytes",
        total("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        "ref.ref_conv", "ref.ref_position"))
