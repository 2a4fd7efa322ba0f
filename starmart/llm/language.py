"""Language identification by unigram pieces, summed over all segmentations.

Words are cut into pieces of a fixed public vocabulary. Each language has its own
probabilities of these pieces, and a word's probability is the sum over every way to cut
it, which a forward pass computes. The probabilities are learned by expectation
maximisation with the same forward pass and its mirror image, for all languages at once.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import tokenizer_file, unit_hash, with_fields

WORD = re.compile(r"[^\W\d_]+")
WORD_START = "▁"  # marks a word's first piece in the vocabulary
STRIDE = 24  # characters after which probabilities are rescaled, so that none underflows
LOT_CELLS = 125_000  # words times characters that are scored at a time
CACHED_WORDS = 100_000
UNDETERMINED = "und"


def words_of(text: str | None) -> list[str]:
    """Lower-case words of letters, in Unicode's composed form."""
    return WORD.findall(unicodedata.normalize("NFC", text or "").lower())


def extended(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Hashes of strings that are one character longer."""
    return (hashes ^ characters.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)


class Pieces:
    """The vocabulary's lower-case pieces of letters, as a sorted table of string hashes.

    The table also has what only begins a piece (number -1), so that a search can stop early.
    Number ``count - 1`` stands for characters that are no piece.
    """

    def __init__(self, pieces: list[str]):
        usable = sorted({p for p in pieces if p.removeprefix(WORD_START).isalpha() and p == p.lower()} | {WORD_START})
        self.count = len(usable) + 1
        number = {p[:k]: -1 for p in usable for k in range(1, len(p))} | {p: k for k, p in enumerate(usable)}
        hashes = np.zeros(len(number), np.uint64)
        strings, size = np.array(list(number)), np.array([len(p) for p in number])
        letters = strings.view(np.uint32).reshape(len(number), -1)
        for k in range(letters.shape[1]):
            hashes = np.where(k < size, extended(hashes, letters[:, k]), hashes)
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], np.array(list(number.values()))[order]

    def __len__(self) -> int:
        return self.count

    def spans(self, words: list[str]) -> np.ndarray:
        """Rows (word, begin, end, piece) for every piece at every place of every word."""
        size = np.array([len(w) for w in words], int)
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        word = np.repeat(np.arange(len(words)), size)
        begin = np.arange(len(letters)) - np.repeat(np.cumsum(size) - size, size)
        at, left = np.arange(len(letters)), size[word] - begin
        hashes, length, found = np.zeros(len(letters), np.uint64), 0, []
        while len(at):
            hashes = extended(hashes, letters[at + length])
            length += 1
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            known = self.hashes[place] == hashes
            piece = np.where(known, self.numbers[place], -1)
            if length == 1:
                piece = np.where(piece < 0, self.count - 1, piece)
            whole = piece >= 0
            found.append(np.stack([word[at], begin[at], begin[at] + length, piece], axis=1)[whole].astype(np.int32))
            more = known & (left[at] > length)
            at, hashes = at[more], hashes[more]
        return np.concatenate(found) if found else np.empty((0, 4), int)


def by_length(words: Iterable[str]) -> list[str]:
    return sorted(words, key=lambda w: (len(w), w))


def lots(words: list[str], cells: int = LOT_CELLS) -> Iterator[list[str]]:
    """Parts of a list sorted by length whose tables have at most ``cells`` places, one word at least."""
    begin = 0
    for k, word in enumerate(words):
        if k > begin and (k + 1 - begin) * (len(word) + 1) > cells:
            yield words[begin:k]
            begin = k
    if words:
        yield words[begin:]


def forward(spans: np.ndarray, size: np.ndarray, chance: np.ndarray, ends: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``table[word, k]``: the summed probability of all ways to cut the first k characters,
    for each language. With ``ends``, of the characters from k on. ``size``: the words' lengths.

    Values of long words would underflow, so those of each ``STRIDE`` places have a unit of
    their own: the second result holds its logarithm for (word, stride, language).
    """
    n_words, longest = len(size), int(size.max(initial=0))
    table = np.zeros((n_words, longest + 1, chance.shape[1]))
    unit = np.zeros((n_words, longest // STRIDE + 1, chance.shape[1]))
    table[np.arange(n_words), size if ends else 0] = 1
    source, target = (2, 1) if ends else (1, 2)
    order = np.argsort(spans[:, target], kind="stable")
    bounds = np.searchsorted(spans[order, target], np.arange(longest + 2))
    for at in range(longest - 1, -1, -1) if ends else range(1, longest + 1):
        stride, before = at // STRIDE, at + 1 if ends else at - 1
        if before // STRIDE != stride:
            last = table[:, before]
            reached = (last > 0) & (before <= size)[:, None]
            unit[:, stride] = np.where(reached, unit[:, before // STRIDE] + np.log(np.where(reached, last, 1)), 0)
        here = spans[order[bounds[at]:bounds[at + 1]]]
        if len(here):
            value = table[here[:, 0], here[:, source]] * chance[here[:, 3]]
            if longest >= STRIDE:
                value *= np.exp(unit[here[:, 0], here[:, source] // STRIDE] - unit[here[:, 0], stride])
            for language in range(chance.shape[1]):
                table[:, at, language] += np.bincount(here[:, 0], value[:, language], n_words)
    return table, unit


def log_total(table: np.ndarray, unit: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Log-probability of whole words, from the forward table."""
    word = np.arange(len(size))
    return np.log(table[word, size]) + unit[word, size // STRIDE]


class LanguageModel:
    """Piece probabilities of each language, and the scores of words seen so far.

    The scores stay while a worker process keeps the model, and start anew at
    ``CACHED_WORDS`` words.
    """

    def __init__(self, languages: list[str], pieces: Pieces, chance: np.ndarray):
        self.languages, self.pieces, self.chance = languages, pieces, chance  # chance: piece x language
        self.row: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        marked = [WORD_START + w for w in words]
        size = np.array([len(w) for w in marked], int)
        return log_total(*forward(self.pieces.spans(marked), size, self.chance), size)

    def learn(self, words: set[str]) -> None:
        """Scores the words not seen yet."""
        new = by_length(words - self.row.keys())
        if len(self.row) + len(new) > CACHED_WORDS:
            self.row, self.scores, new = {}, self.scores[:0], by_length(words)
        parts = [self.word_scores(some) for some in lots(new)]
        self.row.update(zip(new, range(len(self.row), len(self.row) + len(new)), strict=True))
        self.scores = np.concatenate([self.scores, *parts])

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its probability."""
        found = [words_of(t) for t in texts]
        self.learn(set().union(*found))
        labels, certain = [], []
        for words in found:
            if not self.languages or not any(c.isalpha() for w in words for c in w):
                labels.append(UNDETERMINED), certain.append(0.0)
                continue
            total = self.scores[np.fromiter(map(self.row.__getitem__, words), int, len(words))].sum(axis=0)
            best = int(total.argmax())
            labels.append(self.languages[best]), certain.append(float(1 / np.exp(total - total[best]).sum()))
        return labels, certain


def train(samples: list[tuple[str, str]], pieces: Pieces, rounds: int = 4) -> LanguageModel:
    """Learns piece probabilities from (language, text) pairs by expectation maximisation."""
    languages = sorted({lang for lang, _ in samples})
    if not languages:
        return LanguageModel([], pieces, np.empty((len(pieces), 0)))
    counts = [Counter() for _ in languages]
    for lang, text in samples:
        counts[languages.index(lang)].update(WORD_START + w for w in words_of(text))
    prepared = []
    for some in lots(by_length(set().union(*counts))):  # in lots, so that memory stays small
        prepared.append((pieces.spans(some), np.array([len(w) for w in some], int),
                         np.array([[c[w] for c in counts] for w in some], float)))
    chance = np.full((len(pieces), len(languages)), 1 / len(pieces))
    for _ in range(rounds):
        expected = np.full(chance.shape, 0.01)  # no piece is impossible
        for spans, size, times in prepared:
            (before, unit), (after, end_unit) = forward(spans, size, chance), forward(spans, size, chance, ends=True)
            word, begin, end, piece = spans.T
            scale = unit[word, begin // STRIDE] + end_unit[word, end // STRIDE] - log_total(before, unit, size)[word]
            used = before[word, begin] * chance[piece] * after[word, end] * np.exp(scale) * times[word]
            for language in range(len(languages)):
                expected[:, language] += np.bincount(spans[:, 3], used[:, language], len(pieces))
        chance = expected / expected.sum(axis=0)
    return LanguageModel(languages, pieces, chance)


def labelled_sample(docs: DataFrame, usable: Column, per_language: int) -> list[tuple[str, str]]:
    """About ``per_language`` (lang, text) pairs for each language, chosen by a hash of the row."""
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return []
    share = F.create_map(*(F.lit(x) for r in counts for x in (r["lang"], min(1.0, per_language / r["count"]))))
    return [tuple(r) for r in labelled.where(unit_hash(F.col("doc_id"), F.length("text")) < share[F.col("lang")])
            .select("lang", "text").collect()]


def identify_language(docs: DataFrame, usable: Column | None = None, per_language: int = 200,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to every row, from its whole text alone.

    The model learns from about ``per_language`` texts of each language in ``lang``, taken
    from the rows that satisfy ``usable`` (all, if left out). ``score`` is the probability of
    the predicted language, given that the text is in one of those learned and that they are
    equally frequent. A null text, or one without letters, gets ``und`` and 0, as does every
    text if no row has a language. All columns stay; input columns of those names are replaced.
    """
    import sentencepiece
    processor = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    pieces = Pieces([processor.id_to_piece(k) for k in range(processor.get_piece_size())])
    model = docs.sparkSession.sparkContext.broadcast(
        train(labelled_sample(docs, F.lit(True) if usable is None else usable, per_language), pieces))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            labels, certain = [], []
            for at in range(0, len(texts), 500):
                some = model.value.predict(texts.iloc[at:at + 500].tolist())
                labels += some[0]
                certain += some[1]
            yield pd.DataFrame({"lang_pred": labels, "score": certain})

    return with_fields(docs, predict.asNondeterministic()(F.col("text").cast("string")), ["lang_pred", "score"])
