"""Duplicate texts and lines against SQL and brute-force versions."""

import itertools
import random

import duckdb
import pytest

from starmart.llm.components import connected_components
from starmart.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates
from starmart.llm.line_dedup import remove_repeated_lines
from starmart.llm.near_dedup import near_duplicates

SCHEMA = "doc_id long, text string"


def components_by_hand(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


@pytest.mark.parametrize("share", [0.001, 0.2])
def test_exact_duplicates_match_sql(spark, small_dir, share):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{small_dir}/documents.parquet'")
    assert sorted(map(tuple, exact_duplicates(docs, share).collect())) == sorted(con.sql(EXACT_DUPLICATES_SQL).fetchall())


def test_frequent_texts_take_the_other_way_to_the_same_result(spark):
    draw = random.Random(1)
    rows = [(k, " " * draw.randrange(3) + draw.choice(["hot"] * 5 + [f"t{draw.randrange(40)}"])) for k in range(500)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    assert sorted(map(tuple, exact_duplicates(docs, 0.1).collect())) == sorted(map(tuple, exact_duplicates(docs, 1.0).collect()))


def test_components_match_union_find(spark):
    draw = random.Random(2)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(k, k + 1) for k in range(400, 460)]
    edges += [(500, k) for k in range(501, 560)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert found == components_by_hand(linked, edges)


def shingles(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def near_by_hand(rows, width):
    sets = {i: shingles(t, width) for i, t in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = components_by_hand(sets, links)
    return sorted((i, len(s), found[i], found[i] == i) for i, s in sets.items())


def test_near_duplicates_match_all_pairs(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted(map(tuple, near_duplicates(docs, width=4).collect())) == near_by_hand(rows, 4)


def test_chains_of_near_copies_stay_whole(spark):
    """Many copies around the limit: most aren't alike with the text that stands for their bucket."""
    draw = random.Random(3)
    base = [f"w{draw.randrange(5000)}" for _ in range(120)]
    rows = []
    for k in range(150):
        words = list(base)
        for _ in range(draw.randrange(1, 6)):
            words[draw.randrange(120)] = f"x{draw.randrange(5000)}"
        if k % 3 == 0:  # a walk away from the base
            base = words
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, near_duplicates(docs, width=4).collect())) == near_by_hand(rows, 4)


def one_edit(a, b):
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def lines_by_hand(rows, least=16):
    seen, result = [], []
    for doc_id, text in sorted(rows):
        left = []
        for line in text.split("\n"):
            counts = line and not line.isspace()
            near = [other for other in seen if min(len(line), len(other)) >= least]
            if not (counts and (line in seen or any(one_edit(line, other) for other in near))):
                left.append(line)
            if counts:
                seen.append(line)
        result.append((doc_id, "\n".join(left), text.count("\n") + 1 - len(left)))
    return result


def test_repeated_lines_match_all_pairs(spark):
    draw = random.Random(4)
    lines = ["".join(draw.choices("ab é", k=draw.choice([3, 15, 16, 17, 18, 40]))) for _ in range(60)]
    for _ in range(400):
        line = list(draw.choice(lines))
        at, kind = draw.randrange(len(line)), draw.randrange(3)
        line[at:at + (kind != 0)] = "" if kind == 1 else draw.choice("abc")
        lines.append("".join(line))
    rows = [(k, "\n".join(draw.choices(lines, k=draw.randrange(1, 9)))) for k in range(120)]
    found = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, found.collect())) == lines_by_hand(rows)


def test_short_lines_go_if_they_are_the_same(spark):
    rows = [(1, "Menu\n\n你好。\nHome"), (2, "Menu\n\n你好。\nHose\n "), (3, "Hose")]
    found = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect())) == [(1, rows[0][1], 0), (2, "\nHose\n ", 2), (3, "", 1)]


def test_repeated_lines_of_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    assert sorted(map(tuple, remove_repeated_lines(docs).collect())) == lines_by_hand([tuple(r) for r in docs.collect()])
