"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text. Each window of
a text, a word between spaces, is compressed with both. What the toxic dictionary makes
shorter by a calibrated number of bytes speaks for toxicity, and the number of different
windows that do so gives the text's score.

Zstandard finds no match below three bytes, and a match costs about three. So every byte of
a window is first spelt as four that look random: then each match pays, and a compressed
length tells how many pieces of the dictionary a word is made of.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import unit_hash, with_fields, written

WORD = re.compile(r"\w+")
# How to cut what isn't one word: two characters of scripts that don't part words, 40 of others
PART = re.compile(r"[\u3040-\u9fff]{1,2}|[^\u3040-\u9fff]{1,40}")
NOISE = hashlib.shake_128(b"letters").digest(4 * 256)
SPELLING = [NOISE[4 * k:4 * k + 4] for k in range(256)]
WHOLE = 20  # bytes that a word takes at most if the dictionary holds it in one piece
MOST_GAIN = 24  # bytes; larger gains count as this one
MOST_HITS = 7  # windows; more count as this many
CACHED_WINDOWS = 100_000


def windows_of(text: str | None) -> set[str]:
    words = set(WORD.findall((text or "").lower()))
    odd = {w for w in words if len(w) > 40 or w > "\u3040"}
    return words - odd | {part for w in odd for part in PART.findall(w)}


def spelt(window: str) -> bytes:
    return b"".join([SPELLING[byte] for byte in f" {window} ".encode("utf-8", "surrogatepass")])


def dictionary(windows: Iterable[str], size: int = 1 << 19) -> bytes:
    """Content of a dictionary from ``windows``, commonest first. They end up last, where
    references to them are shortest; what exceeds ``size`` falls off at the rare end."""
    return b"".join(spelt(w) for w in reversed(list(windows)))[-size:]


class CompressionDistance:
    """How many bytes shorter a window gets with the toxic dictionary than with the ordinary one;
    0 for words that the toxic dictionary doesn't hold in one piece."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.ordinary, self.toxic = self.compressor(ordinary), self.compressor(toxic)
        self.known: dict[str, int] = {}

    @staticmethod
    def compressor(content: bytes) -> zstandard.ZstdCompressor:
        content = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=19)  # lower levels overlook short matches
        return zstandard.ZstdCompressor(level=19, dict_data=content, write_content_size=False,
                                        write_checksum=False, write_dict_id=False)

    def gain(self, window: str) -> int:
        found = self.known.get(window)
        if found is None:
            if len(self.known) >= CACHED_WINDOWS:
                self.known.clear()
            letters = spelt(window)
            toxic = len(self.toxic.compress(letters))
            found = self.known[window] = len(self.ordinary.compress(letters)) - toxic if toxic <= WHOLE else 0
        return found


@dataclass
class ToxicityModel:
    """Both dictionaries, the least gain that counts, and the probability by number of hits."""

    ordinary: bytes
    toxic: bytes
    least_gain: int
    chances: list[float]


def sample_labelled(docs: DataFrame, labels: DataFrame, usable: Column, per_label: int) -> DataFrame:
    """text, toxic and weight of about ``per_label`` texts of each label, chosen by a hash of the
    id. Only their ids and labels are broadcast. ``weight`` is how many texts each stands for."""
    known = labels.where(usable & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    weight = F.when(F.col("toxic") == 1, max(1.0, counts.get(1, 0) / per_label)).otherwise(
        max(1.0, counts.get(0, 0) / per_label))
    chosen = known.withColumn("weight", weight).where(unit_hash("doc_id") * F.col("weight") < 1)
    return written(docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
                   .withColumn("calibrates", unit_hash("doc_id", seed=1) < 0.25), "labelled-texts")


def frequent_windows(texts: DataFrame, most: tuple[int, int] = (60_000, 4_000)) -> tuple[list[str], list[str]]:
    """The commonest windows of ordinary texts, and the commonest of those that mark toxic ones:
    three of them at least have it, at five times the rate of ordinary texts or more."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [Counter(), Counter()]
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                found[toxic].update(windows_of(text))
            yield pd.DataFrame([(w, found[0][w], found[1][w]) for w in found[0] | found[1]],
                               columns=["window", "ordinary", "toxic"])

    sizes = texts.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    counts = written(texts.mapInPandas(count, "window string, ordinary long, toxic long").groupBy("window").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).where("ordinary + toxic > 1"), "windows")
    marks = (F.col("toxic") >= 3) & (F.col("toxic") * sizes[0] >= 5 * F.col("ordinary") * sizes[1])
    return tuple([r["window"] for r in rows.orderBy(F.desc(by), "window").limit(n).collect()] for rows, by, n in
                 ((counts.where("ordinary > 0"), "ordinary", most[0]), (counts.where(marks), "toxic", most[1])))


def calibrate(texts: DataFrame, ordinary: bytes, toxic: bytes) -> ToxicityModel:
    """Finds the least gain whose hits tell the labels of ``texts`` best, by their likelihood."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        distance, seen = CompressionDistance(ordinary, toxic), Counter()
        for batch in batches:
            for text, label, weight in zip(batch["text"], batch["toxic"], batch["weight"], strict=True):
                gains = np.clip([distance.gain(w) for w in windows_of(text)] or [0], 0, MOST_GAIN)
                hits = np.bincount(gains, minlength=MOST_GAIN + 1)[::-1].cumsum()[::-1]
                for gain in range(1, MOST_GAIN + 1):
                    seen[gain, min(int(hits[gain]), MOST_HITS), label] += weight
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["gain", "hits", "toxic", "weight"])

    seen = np.zeros((MOST_GAIN + 1, MOST_HITS + 1, 2))
    for r in (texts.mapInPandas(count, "gain int, hits int, toxic int, weight double").groupBy("gain", "hits", "toxic")
              .agg(F.sum("weight").alias("weight")).collect()):
        seen[r["gain"], r["hits"], r["toxic"]] = r["weight"]
    chance = (seen[..., 1] + 0.5) / (seen.sum(axis=2) + 1)
    likelihood = (seen[..., 1] * np.log(chance) + seen[..., 0] * np.log(1 - chance)).sum(axis=1)
    best = 1 + int(likelihood[1:].argmax())
    return ToxicityModel(ordinary, toxic, best, np.maximum.accumulate(chance[best]).tolist())


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, threshold: float = 0.7,
                   per_label: int = 20_000) -> DataFrame:
    """Adds to every row its toxicity, from its whole text alone.

    ``labels`` holds doc_id and toxic (0 or 1). The model learns from about ``per_label`` texts
    of each label, whose ids satisfy ``usable`` (all, if left out): three quarters of them make
    the dictionaries, the others calibrate the score. Repeated labels of one id count as toxic
    if any is; those with a null id or label, or without a text, teach nothing.

    Adds toxicity (0 to 1, the probability of the label), toxic (1 from ``threshold`` on, else
    0) and toxic_words, the different words that speak for it, in alphabetical order. A null or
    empty text has none and gets the lowest score; if no toxic text was labelled, all get 0.
    All columns stay; input columns of those names are replaced.
    """
    texts = sample_labelled(docs, labels, F.lit(True) if usable is None else usable, per_label)
    ordinary, toxic = frequent_windows(texts.where("NOT calibrates"))
    model = calibrate(texts.where("calibrates"), dictionary(ordinary), dictionary(toxic)) if ordinary and toxic else None

    @F.pandas_udf("toxicity double, toxic int, toxic_words array<string>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        distance = model and CompressionDistance(model.ordinary, model.toxic)
        for batch in batches:
            words = [sorted(w for w in windows_of(text) if distance.gain(w) >= model.least_gain) if model else []
                     for text in batch]
            score = [model.chances[min(len(w), MOST_HITS)] if model else 0.0 for w in words]
            yield pd.DataFrame({"toxicity": score, "toxic": [int(s >= threshold) for s in score], "toxic_words": words})

    return with_fields(docs, judge.asNondeterministic()(F.col("text").cast("string")), ["toxicity", "toxic", "toxic_words"])
