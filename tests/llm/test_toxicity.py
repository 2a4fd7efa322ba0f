"""Toxicity on texts with planted insults, all made up for the tests, and on held-out labels."""

import random

from pyspark.sql import functions as F

from starmart.llm.toxicity import CompressionDistance, dictionary, score_toxicity, windows_of

INSULTS = ("blockhead", "nincompoop", "dimwit", "twerp", "scoundrel")


def invented_word():
    return "".join(random.choice(("ka", "to", "mi", "re", "su", "lon", "ver")) for _ in range(random.randint(1, 4)))


def test_planted_insults_are_found_in_unseen_texts(spark):
    random.seed(5)
    common = [invented_word() for _ in range(300)]
    docs, labels = [], []
    for i in range(900):
        words = [random.choice(common) if random.random() < 0.8 else invented_word() for _ in range(random.randint(20, 120))]
        toxic = i % 5 == 0
        for word in random.sample(INSULTS, 3) if toxic else ():
            words.insert(random.randrange(len(words)), word)
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(toxic)))
    docs += [(900, None, "x"), (901, "", "x"), (902, "x" * 300_000 + " 漢字" * 1000, "x"), (None, "twerp", "x"), (1, "again", "x")]
    labels += [(None, 1), (3, None), (2, 0), (2, 0)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, toxic string").repartition(4)
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    result = score_toxicity(docs, labels, F.col("doc_id") % 3 != 1).collect()
    assert len(result) == 905
    unseen = [r for r in result if r["doc_id"] is not None and r["doc_id"] < 900 and r["doc_id"] % 3 == 1 and r["text"] != "again"]
    caught = [r for r in unseen if r["toxic"]]
    assert sum(r["doc_id"] % 5 == 0 for r in caught) >= 0.95 * sum(r["doc_id"] % 5 == 0 for r in unseen)
    assert sum(r["doc_id"] % 5 != 0 for r in caught) <= 0.02 * len(unseen)
    lowest = min(r["toxicity"] for r in result)
    assert all(r["toxicity"] == lowest and r["toxic_words"] == [] for r in result if not r["text"])
    assert set(INSULTS) & set(caught[0]["toxic_words"])


def test_without_labels_every_score_is_zero(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 0)], [(1, 1)]):
        found = score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
        assert [(r["toxicity"], r["toxic"], r["toxic_words"]) for r in found] == [(0.0, 0, [])] * 2
    assert score_toxicity(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, toxic int")).collect() == []


def test_words_of_a_dictionary_get_shorter():
    distance = CompressionDistance(dictionary(["house", "garden", "water"]), dictionary(["dimwit", "twerp"]))
    assert distance.gain("dimwit") > 5 and distance.gain("twerp") > 5
    assert distance.gain("house") <= 0 and distance.gain("elephant") <= 0
    assert windows_of("A dog,\na DOG 漢字仮") == {"a", "dog", "漢字", "仮"} and windows_of(None) == set()
