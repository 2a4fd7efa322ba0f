"""Language identification, main text, licences, pseudonyms and mixtures."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.language import WORD_START, LanguageModel, Pieces, identify_language
from starmart.llm.language import train as train_language
from starmart.llm.license_texts import BSD_CONDITIONS, BSD_DISCLAIMER, GNU_LICENSES, GNU_NOTICE, GNU_PLACES, MIT, TEMPLATES
from starmart.llm.licenses import LicenseScanner, align, increasing
from starmart.llm.main_text import leaf_blocks, train
from starmart.llm.mixing import counted, learn_topics, mix_sources, rake, word_counts
from starmart.llm.page_samples import labelled_pages
from starmart.llm.pseudonyms import Feistel, Pseudonymiser, luhn_digit, pseudonymise


def test_languages_of_texts_held_out(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    found = identify_language(docs, usable=F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0 and lang is not null")
    right, total = found.select(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.97 * total


def every_cut(word):
    """All ways to cut a word, by trying each first piece."""
    return [[]] if not word else [[word[:k], *rest] for k in range(1, len(word) + 1) for rest in every_cut(word[k:])]


def test_word_scores_sum_over_all_segmentations():
    known = [WORD_START, "a", "b", "ab", "ba", "aba", WORD_START + "a", WORD_START + "ab"]
    pieces = Pieces(known)
    number = {p: k for k, p in enumerate(sorted(known))}
    chance = np.random.default_rng(1).dirichlet(np.ones(len(pieces)), 2).T
    model = LanguageModel(["x", "y"], pieces, chance)
    for word in ("a", "ab", "abab", "babaabcab"):
        cuts = [c for c in every_cut(WORD_START + word) if all(p in number or len(p) == 1 for p in c)]
        expected = sum(np.prod([chance[number.get(p, len(pieces) - 1)] for p in cut], axis=0) for cut in cuts)
        assert model.word_scores([word])[0] == pytest.approx(np.log(expected))


def test_long_words_are_summed_whole():
    pieces = Pieces([WORD_START, "a", "b", "ab", "aba"])
    chance = np.random.default_rng(2).dirichlet(np.ones(len(pieces)), 2).T * [1e-9, 1]
    model = LanguageModel(["x", "y"], pieces, chance)
    number = {p: k for k, p in enumerate(sorted([WORD_START, "a", "b", "ab", "aba"]))}
    words = ["ab" * 500, "a" * 23, "b" * 24, "aba" * 16, "a"]
    for word, found in zip(words, model.word_scores(words)):
        logs = [np.log(chance[number[WORD_START]])]  # the same sum in logarithms, one place at a time
        for k in range(1, len(word) + 1):
            logs.append(np.logaddexp.reduce([logs[k - len(p)] + np.log(chance[number[p]])
                                             for p in ("a", "b", "ab", "aba") if word[:k].endswith(p)]))
        assert found == pytest.approx(logs[-1])
    trained = train_language([("x", "ab" * 400 + " aab"), ("y", "a" * 800 + " aab")], pieces)
    assert np.isfinite(trained.chance).all() and trained.predict(["ab" * 300, "aa" * 300])[0] == ["x", "y"]


def test_head_ends_at_what_it_cannot_hold():
    for start in ("<h1>Big</h1>", "<p>Big</p>", "<section>Big</section>", "<b>Big</b>", "Big"):
        page = f"<html><head><title>T</title><meta name=a>\n<style>x</style> {start}<p>More text</p>"
        assert [b.text for b in leaf_blocks(page)] == ["Big", "More text"]


def test_main_text_of_pages_held_out():
    model = train(labelled_pages(300))
    labels = [(b.main, found) for page in labelled_pages(200, seed=9)
              for blocks in [leaf_blocks(page)] for b, found in zip(blocks, model.labels(blocks), strict=True)]
    assert sum(a == b for a, b in labels) >= 0.99 * len(labels)


def test_blocks_of_careless_markup():
    page = ("<title>T</title><p>One<b>two</b><br>three<p>four &lt;&eacute;&#33;</p><ul><li>a<li>b</ul>"
            "<script>if (a<b) '</p>'</script><!-- no --><div class='x y'>five</div")
    assert [b.text for b in leaf_blocks(page)] == ["Onetwo three", "four <é!", "a", "b", "five"]


def test_licences_in_changed_texts():
    scanner = LicenseScanner(TEMPLATES, 0.8)
    changed = MIT.replace("Software", "Program").replace("\n", "\n * ")
    text = f"intro words {changed} middle {BSD_CONDITIONS + BSD_DISCLAIMER} end. Released under the MIT License."
    assert [x[0] for x in scanner.scan(text)] == ["MIT", "BSD-2-Clause", "MIT"]
    assert scanner.scan("The software is free and the licence is under review.") == []
    assert scanner.scan(None) == scanner.scan("") == []
    twice = "Licensed under CC BY 4.0. " + "word " * 3 + "Licensed under CC BY 4.0."
    assert [x[0] for x in scanner.scan(twice)] == ["CC-BY-4.0"] * 2


def test_copies_of_a_licence_between_other_words():
    scanner = LicenseScanner(TEMPLATES, 0.8)
    for between in ("", "Package two, copyright its authors.", "other words " * 60):
        text = f"Notices for the software. Package one: {MIT} {between} {MIT} {between} {MIT} End of the notices."
        found = scanner.scan(text)
        assert [x[0] for x in found] == ["MIT"] * 3
        assert all(x[1] > 0.95 for x in found)


def test_versions_of_gnu_notices():
    scanner = LicenseScanner(TEMPLATES, 0.8)
    for name, kind, version in GNU_LICENSES:
        for place in ("write to the Free Software Foundation, Inc., 59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
                      *GNU_PLACES):
            text = GNU_NOTICE.format(kind=kind, version=version, place=place)
            for notice in (text, text.replace("program", "library"), f"Some words before. {text} And some after."):
                assert [x[0] for x in scanner.scan(notice)] == [name]
        both = GNU_NOTICE.format(kind="General", version="2", place=GNU_PLACES[1]) + "\nint main;\n" + text
        assert [x[0] for x in scanner.scan(both)] == ["GPL-2.0", name]


def test_alignment():
    assert increasing([(0, 3), (1, 1), (2, 2), (3, 0), (4, 4)]) == [(1, 1), (2, 2), (4, 4)]
    a, b = "x a b the c d the e".split(), "a b the q d the e y".split()
    pairs = align(a, b)
    assert all(a[i] == b[j] for i, j in pairs)
    assert [a[i] for i, _ in pairs] == "a b the d the e".split()


def test_feistel_permutes_every_range():
    network = Feistel("key")
    for size in (1, 2, 7, 100, 1000):
        values = [network.permute(v, size, "test") for v in range(size)]
        assert sorted(values) == list(range(size))
        assert [network.permute(v, size, "test", back=True) for v in values] == list(range(size))


#: Made up for the test: no person's data.
PERSONAL = ("Mail jo.doe+x@mail.example.com or JO@EXAMPLE.COM, call +1 (017) 555-0113 or 555-010-0199, card 4111 1111 1111 1111, "
            "account 9807915762804490, 192.168.1.20, born 1999-12-31 or 25/12/1999 or 12/25/1999, SSN 078-05-1120, "
            'IBAN GB82 WEST 1234 5698 7654 32, token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"')


def test_pseudonyms_keep_format_and_come_back(spark):
    text, counts = Pseudonymiser("k").replace(PERSONAL)
    assert counts == {"email": 2, "phone": 2, "number": 2, "ip": 1, "date": 3, "ssn": 1, "iban": 1, "secret": 1}
    form = lambda t: re.sub(r"[A-Z]", "A", re.sub(r"[a-z]", "a", re.sub(r"\d+(?=\.\d|,)|\d", "9", t)))
    assert len(form(text).split()) == len(form(PERSONAL).split())
    card = re.search(r"card ([\d ]+),", text)[1].replace(" ", "")
    assert luhn_digit(card[:-1]) == card[-1] and card != "4111111111111111"
    assert not any(w in text for w in re.findall(r"\S*\d{3}\S*", PERSONAL))
    rows = [(1, PERSONAL), (2, "In 2021 we sold 1,200 units at 3.50 each, version 10.2.1 of 300.1.1.1.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    new = pseudonymise(docs, "k")
    assert {r["doc_id"]: r["text"] for r in new.collect()} == {1: text, 2: rows[1][1]}
    assert sorted(map(tuple, pseudonymise(new, "k", restore=True).select("doc_id", "text").collect())) == rows


def test_secrets_in_texts_without_digits():
    for name in ("token", "secret", "password", "api_key", "API-KEY", "access_key", "accessKey"):
        text = f"{name} = AbCdEfGhIjKlMnOpQrSt"  # made up for the test
        new, counts = Pseudonymiser("k").replace(text)
        assert counts == {"secret": 1} and "AbCdEfGh" not in new
        assert Pseudonymiser("k").replace(new, back=True)[0] == text


def test_rake_meets_every_target():
    cells = {("a", "x"): 10.0, ("a", "y"): 40.0, ("b", "x"): 30.0, ("b", "y"): 5.0, ("c", "y"): 0.0}
    fitted = rake(cells, [{"a": 0.3, "b": 0.7}, {"x": 0.5, "y": 0.5}])
    for d, target in enumerate(({"a": 0.3, "b": 0.7}, {"x": 0.5, "y": 0.5})):
        for value, share in target.items():
            assert sum(w for k, w in fitted.items() if k[d] == value) == pytest.approx(share, abs=1e-8)


def test_rare_cells_leave_the_budget_alone():
    cells = {("hot", "x"): 700_000.0, ("b", "x"): 200_000.0, ("b", "y"): 99_999.0, ("rare", "y"): 1.0}
    sides = [{"hot": 0.5, "b": 0.4, "rare": 0.1}, {"x": 0.8, "y": 0.2}]
    drawn = {k: w * 400_000 for k, w in rake(cells, sides, 400_000).items()}
    assert sum(drawn.values()) == pytest.approx(400_000)
    assert all(n <= cells[k] * (1 + 1e-9) for k, n in drawn.items())
    assert drawn["rare", "y"] == pytest.approx(1)
    assert drawn["hot", "x"] == pytest.approx(399_999 * 5 / 9, rel=1e-6)
    assert drawn["b", "y"] + drawn["rare", "y"] == pytest.approx(80_000)
    assert rake(cells, sides, 2_000_000) == pytest.approx({k: n / 2_000_000 for k, n in cells.items()})


def test_mixture_keeps_its_budget_beside_a_tiny_source(spark):
    rows = [(k, "one two three four five six seven eight nine ten " * 10, "en", "hot" if k % 3 else "other") for k in range(3000)]
    docs = spark.createDataFrame([*rows, (3000, "tiny", "la", "rare")], "doc_id long, text string, lang string, source string")
    found = mix_sources(docs).agg(F.sum(F.col("probability") * F.col("n_tokens")) / F.sum("n_tokens")).first()[0]
    assert found == pytest.approx(0.4, abs=1e-6)


def test_topics_know_every_language_and_all_rows(spark):
    rows = [(k, f"the {k % 7} of {k % 11} and {k}", "en", "web") for k in range(9000)] + [(9000, "arma virumque cano", "la", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    models = [learn_topics(counted(d).withColumn("lang_cell", F.col("lang")), 3, rounds=2)
              for d in (docs, docs.repartition(5))]
    assert set(models[0].average) == {"en", "la"}
    seen = sum((word_counts(r[1]) > 0).astype(int) for r in rows)
    assert models[0].weight == pytest.approx(np.log((1 + len(rows)) / (1 + seen)))
    assert (models[0].centres == models[1].centres).all()


def test_mixture_expects_the_target_shares(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    target = {"en": 0.4, "de": 0.3, "fr": 0.2, "es": 0.1}
    rows = mix_sources(docs, {"lang": target}).collect()
    tokens: Counter = Counter()
    for r in rows:
        tokens[r["lang"]] += r["probability"] * r["n_tokens"]
    for lang, share in target.items():
        assert tokens[lang] / tokens.total() == pytest.approx(share, abs=1e-6)
    assert max(r["probability"] for r in rows) == pytest.approx(1)
    assert sum(r["sampled"] for r in rows) == pytest.approx(sum(r["probability"] for r in rows), rel=0.15)
