"""Extracts the main text of web pages with a linear-chain conditional random field.

A page is a chain of leaf blocks: runs of text that no block element interrupts. Each block
is described by the tags and class names above it and by its text; the model also weighs how
article and other blocks follow one another, and Viterbi's algorithm finds the best labels
for the whole chain.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import with_fields
from starmart.llm.page_samples import labelled_pages

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|iframe|object)\b.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?/][^>]*(?:>|\Z)|<[a-z][^<>]*\Z|([^<]+|<)", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements within a line of text; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base col embed hr img input link meta param source track wbr br".split())
#: Elements that a new one of the same group ends, unless a container lies between.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
        "th": ("td", "th"), "option": ("option",)}
CONTAINERS = frozenset("ul ol dl table".split())
#: What a head may hold, besides elements that are skipped anyway; all else ends it.
IN_HEAD = frozenset("title meta link base basefont bgsound".split())
NOT_SHOWN = frozenset(("head", "title"))


@dataclass
class Block:
    text: str
    above: tuple[str, ...]  # features of the elements around it
    linked: float  # share of its characters in links
    main: bool  # in an element that is marked as main text, for training


def leaf_blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order; character references are decoded and white space is
    single. Unclosed and stray tags are treated as browsers do in common cases."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...], bool]] = []
    parts: list[str] = []
    linked, in_link = 0, False

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not any(tag in NOT_SHOWN for tag, _, _ in stack):
            above = {x for _, names, _ in stack for x in names}
            if stack:
                above.add(f"parent {stack[-1][0]}")
            blocks.append(Block(text, tuple(sorted(above)), min(1.0, linked / len(text)), any(m for _, _, m in stack)))
        parts.clear()
        linked = 0

    for match in TOKEN.finditer(page or ""):
        _, closing, tag, attributes, text = match.groups()
        if stack and stack[-1][0] == "head" and (text.strip() if text is not None else tag and tag.lower() not in IN_HEAD | {"head"}):
            end_block()
            stack.pop()
        if text is not None:
            parts.append(text)
            linked += len(text.strip()) * in_link
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                parts.append(" ")
            continue
        end_block()
        if closing:
            if any(t == tag for t, _, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if stack and stack[-1][0] == "p":
            stack.pop()
        ended = ENDS.get(tag, ())
        inner = next((k for k in reversed(range(len(stack))) if stack[k][0] in ended or stack[k][0] in CONTAINERS), None)
        if inner is not None and stack[inner][0] in ended:
            del stack[inner:]
        if tag not in EMPTY and not attributes.endswith("/"):
            named = " ".join(x for found in NAMES.findall(attributes) for x in found).lower() if attributes else ""
            stack.append((tag, (f"in {tag}", *(f"named {w}" for w in re.findall(r"[a-z]+", named))), "data-main" in attributes))
    end_block()
    return blocks


def text_features(block: Block, first: bool, last: bool) -> Iterator[str]:
    size = len(block.text)
    yield f"size {size.bit_length()}"
    yield f"linked {round(4 * block.linked)}"
    yield "sentence" if block.text[-1] in ".!?:\"'”»" else "no sentence"
    if "©" in block.text or "copyright" in block.text[:200].lower():
        yield "copyright"
    if first:
        yield "first"
    if last:
        yield "last"


def described(blocks: list[Block]) -> list[list[str]]:
    return [["any", *b.above, *text_features(b, k == 0, k == len(blocks) - 1)] for k, b in enumerate(blocks)]


@dataclass
class ChainModel:
    """Label 1 is main text. ``weight`` holds each feature's score for label 1 against 0,
    ``step[i, j]`` that of label j after label i."""

    weight: dict[str, float]
    step: np.ndarray

    def labels(self, blocks: list[Block]) -> list[bool]:
        """The best labels for the whole chain, by Viterbi's algorithm."""
        get, ((a, b), (c, d)) = self.weight.get, self.step.tolist()
        off, on, back = 0.0, 0.0, []
        for k, features in enumerate(described(blocks)):
            score = sum(get(x, 0.0) for x in features)
            if k:
                back.append((off + a < on + c, off + b < on + d))
                off, on = max(off + a, on + c), max(off + b, on + d)
            on += score
        label = on > off
        found = [label]
        for step in reversed(back):
            label = step[label]
            found.append(label)
        return found[::-1] if blocks else []

    def main_text(self, page: str | None) -> str:
        blocks = leaf_blocks(page)
        return "\n".join(b.text for b, main in zip(blocks, self.labels(blocks), strict=True) if main)


def train(pages: list[str], rounds: int = 300, penalty: float = 1e-3, rate: float = 0.1) -> ChainModel:
    """Fits the model to pages whose main text lies in elements marked ``data-main``, by
    gradient steps on the chains' log-likelihood."""
    chains = [b for b in map(leaf_blocks, pages) if b]
    named = [described(b) for b in chains]
    number = {x: k for k, x in enumerate(sorted({x for chain in named for f in chain for x in f}))}
    longest = max(map(len, chains))
    present = np.zeros((len(chains), longest, len(number)), np.float32)
    truth, real = np.zeros((len(chains), longest), int), np.zeros((len(chains), longest), bool)
    for c, chain in enumerate(named):
        for k, features in enumerate(chain):
            present[c, k, [number[x] for x in features]] = 1
            truth[c, k], real[c, k] = chains[c][k].main, True
    flat, follows = present.reshape(-1, len(number)), real[:, 1:]
    pair = np.zeros((len(chains), longest - 1, 2, 2))
    np.put_along_axis(pair.reshape(len(chains), longest - 1, 4), (2 * truth[:, :-1] + truth[:, 1:])[..., None], 1, 2)
    seen = (pair * follows[..., None, None]).sum((0, 1))

    values = np.zeros(len(number) + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for n in range(1, rounds + 1):
        step = values[-4:].reshape(2, 2)
        score = np.zeros((len(chains), longest, 2))
        score[..., 1] = (flat @ values[:-4].astype(np.float32)).reshape(truth.shape)
        ahead, behind = score.copy(), np.zeros_like(score)
        for k in range(1, longest):
            ahead[:, k] += np.logaddexp(ahead[:, k - 1, 0, None] + step[0], ahead[:, k - 1, 1, None] + step[1])
        for k in reversed(range(longest - 1)):
            later = (score + behind)[:, k + 1]
            new = np.logaddexp(step[:, 0] + later[:, :1], step[:, 1] + later[:, 1:])
            behind[:, k] = np.where(real[:, k + 1, None], new, 0)
        both = ahead + behind
        total = np.logaddexp(both[:, :1, 0], both[:, :1, 1])
        chance = np.where(real, np.exp(both[..., 1] - total), 0)
        pairs = np.exp(ahead[:, :-1, :, None] + step + (score + behind)[:, 1:, None, :] - total[..., None, None])
        expected = (pairs * follows[..., None, None]).sum((0, 1))
        gradient = np.concatenate([(truth * real - chance).reshape(-1).astype(np.float32) @ flat, (seen - expected).ravel()])
        gradient = gradient / len(chains) - penalty * values
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        values += rate * mean / (1 - 0.9 ** n) / (np.sqrt(square / (1 - 0.999 ** n)) + 1e-8)
    return ChainModel(dict(zip(number, values[:-4].tolist(), strict=True)), values[-4:].reshape(2, 2))


def extract_main_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """The main text of every page's whole ``html``, with its length in characters.

    ``labelled`` are pages to learn from, whose main text lies in elements with the attribute
    ``data-main``; generated ones of many layouts are used if it is left out. Blocks of the
    article are joined by line ends. A null or empty page, or one without an article, has an
    empty text. All other columns stay, and repeated rows get the same answer; input columns
    named text or n_chars are replaced.
    """
    model = pages.sparkSession.sparkContext.broadcast(train(labelled or labelled_pages()))

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in batches:
            yield some.map(model.value.main_text, na_action=None)

    found = with_fields(pages, F.struct(extract.asNondeterministic()(F.col("html").cast("string")).alias("text")), ["text"])
    return found.withColumn("n_chars", F.length("text").cast("long"))
