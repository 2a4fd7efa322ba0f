"""Near-duplicate documents by MinHash, banding and verification.

1. Each text becomes its set of word shingles, as 64-bit hashes, and minima of that
   set under many universal hash functions. Texts with equal sets form one class.
2. The minima are cut into bands; classes that agree on a band share a bucket.
3. In each bucket every class is compared with two of its members, not with all, and
   the links that hold on the full sets are joined to components.
4. Only buckets that still hold several components can hide a link. There, classes
   outside the bucket's main component are held against those of other components by
   two short sketches, and only pairs that these can't rule out are compared in full.

So a group of n near copies costs about n full comparisons, and no link between
components goes untested.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import written
from starmart.llm.components import connected_components

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio, made odd
CACHED_WORDS = 100_000
SKETCH_WORDS = 4
PARITY_BITS = 10  # a parity sketch has 2**10 bits


class WordHashes(dict):
    """64-bit hashes of words; the cache starts anew when it is full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


WORD_HASHES = WordHashes()  # lives as long as its worker process


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words in a text.

    ASCII letters are lower-cased and words end at ASCII white space. A text of fewer
    words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))
    span = min(width, len(values))
    mixed = np.full(len(values) - span + 1, span, np.uint64)
    for k in range(span):  # depends on the words' order
        mixed = (mixed ^ values[k:len(values) - span + 1 + k]) * MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def hash_family(n: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """n universal hash functions ``a * x + b`` on 32-bit words, with odd a."""
    draw = np.random.default_rng(seed).integers(0, 1 << 32, (2, n, 1), np.uint32)
    return draw[0] | np.uint32(1), draw[1]


def minima(shingles: np.ndarray, family: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    a, b = family
    low = np.full(len(a), 0xFFFFFFFF, np.uint32)
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(keys), 1024):
        values = a * keys[at:at + 1024]
        values += b
        np.minimum(low, values.min(axis=1), out=low)
    return low


def mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MULTIPLIER
    return values ^ (values >> np.uint64(29))


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of 1024 cells that shingles fall into: whether their number is odd.

    A cell differs between two sets only if one of them has a shingle there that the other
    lacks. So the differing cells never outnumber the shingles that only one set has.
    """
    cells = (shingles >> np.uint64(64 - PARITY_BITS)).astype(np.int64)
    return np.packbits((np.bincount(cells, minlength=1 << PARITY_BITS) & 1).astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """For every row: doc_id, text_hash, n_shingles, set_id (equal for equal sets; null if
    empty), the keys of its bands, a sketch of 256 bits, more of which agree the more
    alike two sets are, and the set's parities."""
    family = hash_family(bands * rows)
    numbers = np.arange(1, bands + 1, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, set_ids, keys, sketches, parity = [], [], [], [], []
            for text in batch["text"]:
                found = shingle_hashes(text.as_py(), width)
                sizes.append(len(found))
                if not len(found):
                    set_ids.append(None), keys.append([]), sketches.append([]), parity.append([])
                    continue
                set_ids.append(xxhash.xxh3_128_digest(found.tobytes()))
                low = minima(found, family).astype(np.uint64)
                key = numbers
                for column in low.reshape(bands, rows).T:
                    key = mix64(key * np.uint64(rows + 1) + column)
                keys.append(key.view(np.int64))
                bits = (mix64(low + MULTIPLIER) >> np.uint64(63))[:64 * SKETCH_WORDS]
                sketches.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
                parity.append(parities(found))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(set_ids, pa.binary()),
                 *(pa.array(column, pa.list_(pa.int64())) for column in (keys, sketches, parity))],
                ["doc_id", "text_hash", "n_shingles", "set_id", "bands", "sketch", "parities"])

    return identified(docs).mapInArrow(
        sign, "doc_id long, text_hash long, n_shingles long, set_id binary, bands array<long>, sketch array<long>, "
              "parities array<long>")


def identified(docs: DataFrame) -> DataFrame:
    """Ids can repeat with other texts; id and hash together name a text."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.xxhash64(F.col("text").cast("string")).alias("text_hash"))


def texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """node, text: one text for each class in ``nodes`` (node, doc_id, text_hash)."""
    n = nodes.select("node", F.col("doc_id").alias("node_doc"), F.col("text_hash").alias("node_hash"))
    d = identified(docs)
    return (d.join(n, (d.text_hash == n.node_hash) & d.doc_id.eqNullSafe(n.node_doc))
            .groupBy("node").agg(F.first("text").alias("text")))


def verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are at least ``percent`` alike."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, None
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(batch["a"].to_pylist(), batch["text_a"], batch["text_b"], strict=True):
                if a != last:  # rows come in the order of a or b, so one side often repeats
                    last, left = a, shingle_hashes(text_a.as_py(), width)
                right = shingle_hashes(text_b.as_py(), width)
                common = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    text_of = lambda end: texts.select(F.col("node").alias(end), F.col("text").alias(f"text_{end}"))
    return pairs.join(text_of("b"), "b").join(text_of("a"), "a").select(
        "a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def differing_bits(column: str, words: int) -> Column:
    return sum((F.bit_count(F.col(f"x.{column}")[k].bitwiseXOR(F.col(f"y.{column}")[k])) for k in range(words)), F.lit(0))


def could_be_alike(percent: int) -> Column:
    """What two sets that are ``percent`` alike satisfy.

    Sizes and parities: always. They rule out nearly all other pairs of up to about a
    thousand shingles. The sketches, for longer sets: all but certainly. A bit differs with
    probability (1 - similarity) / 2; the limit lies seven standard deviations above the mean.
    """
    n, p = 64 * SKETCH_WORDS, (1 - percent / 100) / 2
    return ((100 * F.least("x.n_shingles", "y.n_shingles") >= percent * F.greatest("x.n_shingles", "y.n_shingles"))
            & (differing_bits("sketch", SKETCH_WORDS) <= n * p + 7 * (n * p * (1 - p)) ** 0.5)
            & ((100 + percent) * differing_bits("parities", (1 << PARITY_BITS) // 64)
               <= (100 - percent) * (F.col("x.n_shingles") + F.col("y.n_shingles"))))


def hidden_pairs(buckets: DataFrame, classes: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs (a > b) that share a bucket, lie in different components and could be alike.

    Members of a bucket's largest component aren't compared with each other, so this
    stays small where a bucket holds one large group.
    """
    found = (buckets.select("band", "node").join(components, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    largest = (found.groupBy("band", "component").count().groupBy("band")
               .agg(F.max_by("component", "count").alias("largest"), F.count("*").alias("components"))
               .where("components > 1").drop("components"))
    members = written(found.join(largest, "band").join(classes.select("node", "n_shingles", "sketch", "parities"), "node"),
                      "open-buckets")
    return (members.where("component != largest").alias("x").join(
        members.alias("y"),
        (F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component"))
        & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.node") > F.col("y.node")))
        & could_be_alike(percent))
        .select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct())


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    bands: int = 48, rows: int = 6) -> DataFrame:
    """Groups documents whose sets of ``width``-word shingles are ``percent`` alike, directly
    or through others.

    Returns for every row: doc_id, n_shingles (distinct shingles), component_id (the
    smallest doc_id of its group) and kept (it is that one). Texts that are null or
    without words have no shingles and are linked with nothing; shorter ones than
    ``width`` words count as one shingle. Rows that repeat an id get one answer for each
    row, by its own text. Other columns are ignored; an empty table gives an empty result.

    Two sets that are 80 % alike miss each other in all of 48 bands of 6 minima with a
    probability below one in a million.
    """
    signed = written(signatures(docs, width, bands, rows), "signatures")
    classes = written(
        signed.where("set_id is not null").groupBy("set_id")
        .agg(F.min("doc_id").alias("lowest_doc"), F.min(F.struct("doc_id", "text_hash")).alias("sample"),
             F.first("n_shingles").alias("n_shingles"),
             *(F.first(name).alias(name) for name in ("bands", "sketch", "parities")))
        .withColumn("node", F.monotonically_increasing_id()), "text-classes")

    members = classes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(
        F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("size")).where("size > 1")
    in_buckets = written(members.join(shared, "band"), "buckets")

    # Compared with the lowest and the highest node of each bucket
    first_pairs = written(
        in_buckets.where("node != low").select(F.col("low").alias("a"), F.col("node").alias("b"))
        .unionByName(in_buckets.where("node != low and node != high")
                     .select(F.col("high").alias("a"), F.col("node").alias("b"))).distinct(), "pairs")
    nodes = in_buckets.select("node").distinct().join(classes, "node").select("node", "sample.*")
    texts = written(texts_of(docs, nodes), "candidate-texts")
    links = written(verified(first_pairs, texts, width, percent), "links")
    components = connected_components(links)

    tested = first_pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    hidden = written(
        hidden_pairs(in_buckets.where("size > 2"), classes, components, percent)
        .join(tested, ["a", "b"], "left_anti"), "pairs")
    if not hidden.isEmpty():
        components = connected_components(links.unionByName(verified(hidden, texts, width, percent)))

    labels = classes.select("node", "set_id", "lowest_doc").join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    lowest = labels.groupBy("component").agg(F.min("lowest_doc").alias("component_id"))
    groups = labels.join(lowest, "component").select("set_id", "component_id")
    return signed.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
