"""Mixes sources to target weights by iterative proportional fitting.

Documents fall into cells of one source, language and topic each. The cells' token weights
are scaled to each target marginal in turn until all hold at once (raking), without asking
any cell for more than it holds. Each document is then drawn with the probability that its
cell's new weight and the token budget ask for.

Topics come from the text: hashed word counts, freed of their language's average, are
grouped by spherical k-means.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import unit_hash, written

OTHER = "(other)"
FEATURES = 512
UNIT = 1 << 30  # vectors are added in parts of this size
DIMENSIONS = ("source", "lang", "topic")


class WordFeatures(dict):
    """A feature number for each word; starts anew when it is full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 100_000:
            self.clear()
        value = self[word] = zlib.crc32(word) % FEATURES
        return value


WORD_FEATURES = WordFeatures()  # lives as long as its worker process


def word_counts(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.bincount(np.fromiter(map(WORD_FEATURES.__getitem__, words), int, len(words)), minlength=FEATURES)


@dataclass
class TopicModel:
    """Damped word counts, relative to each language's average, and the topics' centres."""

    weight: np.ndarray
    average: dict[str, np.ndarray] = field(default_factory=dict)
    centres: np.ndarray | None = None

    def points(self, langs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        vectors = np.log1p(counts) * self.weight
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
        for lang in set(langs) & self.average.keys():
            vectors[langs == lang] -= self.average[lang]
        return vectors

    def topics_of(self, points: np.ndarray) -> np.ndarray:
        return (points @ self.centres.T).argmax(axis=1)


def counted(docs: DataFrame) -> DataFrame:
    """doc_id, source, lang, n_tokens (words) and counts (of each feature, as 32-bit numbers)."""

    @F.pandas_udf("n_tokens long, counts binary")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for at in range(0, len(texts), 500):  # in lots, so that few counts are held at a time
                counts = [word_counts(t) for t in texts.iloc[at:at + 500]]
                yield pd.DataFrame({"n_tokens": [int(c.sum()) for c in counts],
                                    "counts": [c.astype("<u4").tobytes() for c in counts]})

    return docs.select("doc_id", F.col("source").cast("string"), F.col("lang").cast("string"),
                       count(F.col("text").cast("string")).alias("made")).select("doc_id", "source", "lang", "made.*")


def blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Languages and counts of a thousand rows at a time."""
    for at in range(0, len(batch), 1000):
        part = batch.slice(at, 1000)
        yield (np.array(part["lang_cell"].to_pylist(), object),
               np.frombuffer(b"".join(part["counts"].to_pylist()), "<u4").reshape(-1, FEATURES))


def feature_sums(rows: DataFrame, judge: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
                 ) -> dict[str, np.ndarray]:
    """Adds up the vectors of all rows by label; ``judge`` gives both for languages and counts.
    The last number of each sum is that of its rows.

    Vectors are added as whole numbers, so the sums are the same in whatever order rows come.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for langs, counts in blocks(batch):
                labels, vectors = judge(langs, counts)
                whole = np.rint(vectors * UNIT).astype(np.int64)
                for label in set(labels):
                    chosen = whole[labels == label]
                    sums[label] = sums.get(label, 0) + np.append(chosen.sum(axis=0), len(chosen))
        for label, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([str(label)] * len(total)), pa.array(range(len(total)), pa.int32()),
                                              pa.array(total)], ["label", "feature", "total"])

    found = rows.select("lang_cell", "counts").mapInArrow(partial, "label string, feature int, total long").groupBy(
        "label", "feature").agg(F.sum("total").alias("total")).toArrow()
    sums = defaultdict(lambda: np.zeros(FEATURES + 1))
    for label, feature, total in zip(*(found[c].to_pylist() for c in ("label", "feature", "total")), strict=True):
        sums[label][feature] = total / UNIT if feature < FEATURES else total
    return dict(sums)


def first_centres(rows: DataFrame, model: TopicModel, topics: int) -> np.ndarray:
    """The points of a few different documents, chosen by hash."""
    mark = F.xxhash64("counts")
    chosen = [r[0] for r in rows.select(mark.alias("mark")).distinct().orderBy("mark").limit(topics).collect()]
    found = rows.where(mark.isin(chosen)).groupBy(mark.alias("mark")).agg(
        F.min(F.struct("lang_cell", "counts")).alias("row")).orderBy("mark").select("row.*").collect()
    points = [model.points(np.array([r[0]], object), np.frombuffer(r[1], "<u4").reshape(1, -1))[0] for r in found]
    return np.array([points[k % len(points)] for k in range(topics)])


def learn_topics(rows: DataFrame, topics: int, rounds: int = 15) -> TopicModel:
    """Spherical k-means. Document frequencies, averages and centres are sums over all rows."""
    seen = feature_sums(rows, lambda langs, counts: (np.full(len(langs), "all"), counts > 0)).get("all")
    if seen is None:
        return TopicModel(np.zeros(FEATURES), centres=np.zeros((topics, FEATURES)))
    model = TopicModel(np.log((1 + seen[-1]) / (1 + seen[:-1])))  # rare words say more
    model.average = {lang: total[:-1] / total[-1] for lang, total in feature_sums(
        rows, lambda langs, counts: (langs, model.points(langs, counts))).items()}
    model.centres = first_centres(rows, model, topics)
    for _ in range(rounds):
        def nearest(langs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            points = model.points(langs, counts)
            return model.topics_of(points), points

        before = model.centres.copy()
        for k, total in feature_sums(rows, nearest).items():
            model.centres[int(k)] = total[:-1] / max(np.linalg.norm(total[:-1]), 1e-12)
        if (before == model.centres).all():
            break
    return model


def with_topics(rows: DataFrame, topics: int) -> DataFrame:
    """doc_id, source, lang, topic and n_tokens of every row of ``counted`` documents, whose
    languages are told apart by ``lang_cell``."""
    model = rows.sparkSession.sparkContext.broadcast(learn_topics(rows, topics))

    @F.pandas_udf("string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for langs, counts in batches:
            batch = pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(counts, pa.binary())],
                                               ["lang_cell", "counts"])
            yield pd.Series([f"topic{k}" for part in blocks(batch)
                             for k in model.value.topics_of(model.value.points(*part))], dtype=object)

    return rows.select("doc_id", "source", "lang", judge("lang_cell", "counts").alias("topic"), "n_tokens")


def cell_value(rows: DataFrame, name: str, most_values: int) -> Column:
    """The column ``name`` with all but its heaviest values made one."""
    heaviest = rows.where(F.col(name).isNotNull()).groupBy(name).agg(F.sum("n_tokens").alias("n")).where(
        "n > 0").orderBy(F.desc("n"), name).limit(most_values).collect()
    named = [r[0] for r in heaviest]
    return F.when(F.col(name).isin(named), F.col(name)).otherwise(OTHER) if named else F.lit(OTHER)


def tempered_targets(weights: Mapping[str, float], power: float) -> dict[str, float]:
    """Shares in proportion to ``weight ** power``: below 1, small groups gain."""
    raised = {k: w ** power for k, w in weights.items() if w > 0}
    return {k: w / sum(raised.values()) for k, w in raised.items()}


def scales(weight: np.ndarray, most: np.ndarray, index: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each group in ``index``, the factor by which its weights, each held at ``most``, add
    up to ``wanted``. A group that holds no more than that gets the factor that fills it."""
    full, factor = np.zeros(len(weight), bool), np.zeros(len(wanted))
    while True:
        open_weight = np.bincount(index, np.where(full, 0.0, weight), len(wanted))
        missing = wanted - np.bincount(index, np.where(full, most, 0.0), len(wanted))
        # It only grows, so what is full stays full
        factor = np.maximum(factor, np.divide(missing, open_weight, out=np.zeros(len(wanted)), where=open_weight > 0))
        more = ~full & (weight * factor[index] >= most)
        if not more.any():
            return factor
        full |= more


def rake(cells: Mapping[tuple, float], targets: list[Mapping[str, float]], budget: float = 0.0,
         tolerance: float = 1e-9, rounds: int = 1000) -> dict[tuple, float]:
    """Scales the cells' weights until their share in each dimension is its target.

    Values of a dimension that have a target but no cell are left out, and the others'
    targets grow in proportion. Weights sum to 1.

    With a ``budget``, the weights are shares of it, and no cell gives more than it holds.
    What a value or a cell can't give is asked of the others in proportion. The weights sum
    to less than 1 only if all cells with a target together hold less than the budget.
    """
    wanted = [k for k, w in cells.items() if w > 0 and all(t.get(v, 0.0) > 0 for v, t in zip(k, targets, strict=True))]
    if not wanted:
        return {}
    held = np.array([cells[k] for k in wanted], float)
    most = held / budget if budget else np.full(len(held), np.inf)
    weight = held / held.sum()
    sides = []
    for d, target in enumerate(targets):
        number = {v: n for n, v in enumerate(sorted({k[d] for k in wanted}))}
        index = np.array([number[k[d]] for k in wanted])
        share = np.array([target[v] for v in number], float)
        room = np.bincount(index, most)
        share *= scales(share, room, np.zeros(len(share), int), np.array([min(1.0, room.sum())]))
        sides.append((index, np.minimum(share, room)))
    for _ in range(rounds):
        worst = 0.0
        for index, share in sides:
            now = np.bincount(index, np.minimum(weight, most), len(share))
            worst = max(worst, np.abs(now - share).max())
            weight = np.clip(weight * scales(weight, most, index, share)[index], 1e-200, 1e200)
        if worst < tolerance:
            break
    return dict(zip(wanted, np.minimum(weight, most).tolist(), strict=True))


def mix_sources(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, power: float = 0.7,
                topics: int = 8, most_values: int = 1000, seed: int = 7,
                budget: float = 0.4) -> DataFrame:
    """Draws documents so that tokens follow target shares by source, language and topic.

    ``targets`` maps "source", "lang" and "topic" to shares; a dimension without targets
    gets its own token shares raised to ``power``. Only the ``most_values`` heaviest values
    of a dimension have cells of their own; all others form one value, "(other)", and share
    its weight, as do nulls. So the table of cells has a bound, whatever the input.

    ``budget`` is the share of all tokens to draw. No document is drawn twice: a cell that is
    asked for more than it holds gives all its documents, and the others make up for it. So a
    rare value falls short of its target instead of shrinking the whole mixture. A larger
    budget leaves less room to raise small values.

    Returns for every row: doc_id, source, lang, topic, n_tokens (words), weight (the factor
    its cell's share of the tokens gets), probability and sampled. The draw hashes doc_id and
    seed: it is the same in every run, and rows that repeat an id share it. Texts without words have no tokens, and go with
    their cell; null ids are drawn alike.
    """
    targets = dict(targets or {})
    counts = written(counted(docs), "word-counts")
    value = {d: cell_value(counts, d, most_values) for d in ("source", "lang")}
    rows = written(with_topics(counts.withColumn("lang_cell", value["lang"]), topics), "topics")
    value["topic"] = cell_value(rows, "topic", most_values)
    cells = {tuple(r[:3]): float(r[3]) for r in rows.groupBy(*(value[d].alias(f"{d}_cell") for d in DIMENSIONS))
             .agg(F.sum("n_tokens")).collect()}
    sides = []
    for k, d in enumerate(DIMENSIONS):
        tokens: Counter = Counter()
        for cell, n in cells.items():
            tokens[cell[k]] += n
        sides.append(targets.get(d) or tempered_targets(tokens, power))
    total = sum(cells.values())
    weights = {cell: w * total / cells[cell] for cell, w in rake(cells, sides, budget * total).items()}
    table = docs.sparkSession.createDataFrame(
        [(*cell, weights.get(cell, 0.0)) for cell in cells],
        "source_cell string, lang_cell string, topic_cell string, weight double")
    judged = rows.join(F.broadcast(table), [value[d] == F.col(f"{d}_cell") for d in DIMENSIONS])
    probability = F.least(F.col("weight") * F.lit(float(budget)), F.lit(1.0))
    return judged.select("doc_id", *DIMENSIONS, "n_tokens", "weight", probability.alias("probability"),
                         (unit_hash(F.col("doc_id"), seed=seed) < probability).alias("sampled"))
