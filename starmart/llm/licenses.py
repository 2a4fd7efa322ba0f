"""Finds licence texts in documents by patience alignment.

Words that occur once in the document's passage and once in the licence anchor the two to
each other; the longest increasing run of anchors is kept, and the gaps between them are
aligned in the same way. The share of the licence's words that are matched is its coverage,
which tolerates changed names, inserted words and broken lines.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import with_fields
from starmart.llm.license_texts import TEMPLATES

WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
FOUND = "license string, coverage double, first_char int, last_char int"


def telling(words: Sequence[str]) -> Counter:
    """The words that tell kinds and versions of a licence apart."""
    return Counter(w for before, w in zip(["", *words], words, strict=False)
                   if w in ("lesser", "affero") or before == "version" and w[0].isdigit())


def increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of ``pairs``, sorted by their first numbers, whose second ones rise:
    patience sorting with links to the pile before."""
    tops: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for k, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        if pile == len(tops):
            tops.append(b), last.append(k)
        else:
            tops[pile], last[pile] = b, k
        before[k] = last[pile - 1] if pile else -1
    run, k = [], last[-1] if last else -1
    while k >= 0:
        run.append(pairs[k])
        k = before[k]
    return run[::-1]


def align(a: Sequence[str], b: Sequence[str]) -> list[tuple[int, int]]:
    """Positions of equal words in ``a`` and ``b``, rising in both."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        once_a, once_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: k for k, w in enumerate(b[b0:b1], b0) if once_b[w] == 1}
        anchors = increasing([(k, place[w]) for k, w in enumerate(a[a0:a1], a0) if once_a[w] == 1 and w in place])
        if not anchors:
            continue
        for (left_a, left_b), (right_a, right_b) in zip([(a0 - 1, b0 - 1), *anchors], [*anchors, (a1, b1)], strict=True):
            gaps.append((left_a + 1, right_a, left_b + 1, right_b))
        found += anchors
    return sorted(found)


@dataclass(frozen=True)
class Template:
    name: str
    words: tuple[str, ...]
    counts: Counter

    @classmethod
    def of(cls, name: str, text: str) -> Template:
        words = tuple(WORD.findall(text.lower()))
        return cls(name, words, Counter(words))


class LicenseScanner:
    def __init__(self, templates: Sequence[tuple[str, str]], least: float):
        self.templates = [Template.of(*t) for t in templates]
        self.least = least
        self.vocabulary = frozenset(w for t in self.templates for w in t.words)

    def passages(self, words: list[str], template: Template) -> Iterator[tuple[int, int]]:
        """Stretches of ``words`` that could cover enough of the template.

        A licence that is matched lies in a window of twice its length that holds enough of
        its words. Windows that satisfy this and overlap make one stretch.
        """
        size, need = 2 * len(template.words), self.least * len(template.words)
        have: Counter = Counter()
        common, begin, end = 0, None, 0
        for k, word in enumerate(words):
            if word in template.counts:
                have[word] += 1
                common += have[word] <= template.counts[word]
            if k >= size and (gone := words[k - size]) in template.counts:
                common -= have[gone] <= template.counts[gone]
                have[gone] -= 1
            if common >= need:
                first = max(0, k - size + 1)
                if begin is not None and first > end:
                    yield begin, end
                    begin = None
                begin, end = first if begin is None else begin, k + 1
        if begin is not None:
            yield begin, end

    def copies(self, words: list[str], template: Template) -> Iterator[list[tuple[int, int]]]:
        """The aligned words of each copy of the template in a stretch.

        Beside a second copy, no word occurs only once, so nothing anchors the first. If the
        whole stretch doesn't align, or only over more than one length, it is aligned in
        overlapping windows of little more than one length, and then of two.
        """
        size, need = len(template.words), self.least * len(template.words)
        begin = 0
        while len(words) - begin >= need:
            best = align(words[begin:], template.words)
            if len(best) < need or best[-1][0] - best[0][0] >= 1.5 * size:
                best = self.first_window(words[begin:], template) or best
            if len(best) < need:
                return
            yield [(begin + a, b) for a, b in best]
            begin += best[-1][0] + 1

    def first_window(self, words: list[str], template: Template) -> list[tuple[int, int]]:
        """The alignment of the first window that matches enough, or of a better one right after it."""
        size, need = len(template.words), self.least * len(template.words)
        for length in (size + size // 4 + 1, 2 * size):
            best: list[tuple[int, int]] = []
            for at in range(0, len(words), max(1, size // 8)):
                window = words[at:at + length]
                have = Counter(w for w in window if w in template.counts)
                enough = sum(min(n, template.counts[w]) for w, n in have.items()) >= max(need, len(best) + 1)
                pairs = align(window, template.words) if enough else []
                if len(pairs) >= need and len(pairs) > len(best):
                    best = [(at + a, b) for a, b in pairs]
                elif best:
                    return best
            if best:
                return best
        return []

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(licence, coverage, first and last character) of each licence text in ``text``. Of
        overlapping ones, the one that matches most words stays; a kind or version that only the
        text or only the licence names counts as ten words against it."""
        matches = [m for m in WORD.finditer((text or "").lower())]
        words = [m[0] for m in matches]
        present = Counter(w for w in words if w in self.vocabulary)
        found = []
        for template in self.templates:
            need = self.least * len(template.words)
            if sum(min(n, present[w]) for w, n in template.counts.items()) < need:
                continue
            for begin, end in self.passages(words, template):
                for pairs in self.copies(words[begin:end], template):
                    first, last = begin + pairs[0][0], begin + pairs[-1][0]
                    here, there = telling(words[first:last + 1]), telling(template.words)
                    wrong = ((here - there) + (there - here)).total()
                    found.append((len(pairs) - 10 * wrong, len(pairs) / len(template.words), template.name, first, last))
        kept: list[tuple] = []
        for one in sorted(found, key=lambda x: (-x[0], -x[1], x[2], x[3])):
            if all(one[4] < other[3] or one[3] > other[4] for other in kept):
                kept.append(one)
        return [(name, coverage, matches[first].start(), matches[last].end())
                for _, coverage, name, first, last in sorted(kept, key=lambda x: x[3])]


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Lists the licence texts and notices in the whole of every ``text``.

    ``least`` is the share of a licence's words that must be matched in order. Returns all
    input columns and ``licenses``, an array of (license, coverage, first_char, last_char) in
    the order of the text; it is empty for null or empty texts and for those without a
    licence. Repeated rows get the same answer. An input column named licenses is replaced.
    """

    @F.pandas_udf(f"array<struct<{FOUND.replace(' ', ':').replace(',:', ',')}>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = LicenseScanner(templates, least)
        names = [x.split()[0] for x in FOUND.split(", ")]
        for texts in batches:
            yield pd.Series([[dict(zip(names, x, strict=True)) for x in scanner.scan(t)] for t in texts], dtype=object)

    return with_fields(docs, F.struct(scan.asNondeterministic()(F.col("text").cast("string")).alias("licenses")), ["licenses"])
