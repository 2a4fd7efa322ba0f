"""Every operator on null values, empty and very long texts, repeated rows and ids, columns
with clashing names, and empty tables. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm.exact_dedup import exact_duplicates
from starmart.llm.language import identify_language
from starmart.llm.licenses import find_licenses
from starmart.llm.line_dedup import remove_repeated_lines
from starmart.llm.main_text import extract_main_text
from starmart.llm.mixing import mix_sources
from starmart.llm.near_dedup import near_duplicates
from starmart.llm.nearest import nearest_vectors
from starmart.llm.packing import pack_documents
from starmart.llm.pseudonyms import pseudonymise

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{k % 977} and{k % 7}" for k in range(30_000))
ROWS = [
    (1, "the quick brown fox jumps over the lazy dog again and again", "en", "a", 60),
    (1, "the quick brown fox jumps over the lazy dog again and again", "en", "a", 60),
    (2, "the quick brown fox jumps over the lazy dog again and again", None, None, None),
    (2, "der schnelle braune Fuchs springt über den faulen Hund", "de", "b", 55),
    (None, "der schnelle braune Fuchs springt über den faulen Hund", "de", None, None),
    (None, None, None, None, None),
    (3, None, "en", "a", None),
    (4, "", "en", "a", 0),
    (5, " \n\t \n", "en", "b", 5),
    (6, "12345 !!! 678", None, "b", 13),
    (7, LONG, "en", "a", len(LONG)),
    (8, LONG + " end", "en", "a", len(LONG)),
    (9, "one", "en", "c", 3),
    (10, "H₂O", None, "c", 3),
]
#: Names that the operators could use for columns of their own
CLASHING = ("row", "node", "found", "new", "part", "rank", "kept", "score", "weight", "text_hash", "band", "line",
            "topic", "replaced", "licenses", "lang_pred", "lines_removed", "n_tokens", "block", "in_doc", "removed")

OPERATORS = {
    "exact": exact_duplicates, "near": near_duplicates, "lines": remove_repeated_lines, "pack": pack_documents,
    "language": identify_language, "mix": mix_sources, "licenses": find_licenses,
    "pseudonyms": lambda docs: pseudonymise(docs, "key"),
}


@pytest.fixture(scope="module")
def odd(spark):
    docs = spark.createDataFrame(ROWS, DOCUMENTS).repartition(3)
    for name in CLASHING:
        docs = docs.withColumn(name, F.lit("x"))
    return docs


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_all_get_an_answer(odd, name):
    rows = OPERATORS[name](odd).collect()
    if name == "pack":
        assert sum(r["start"] == 0 for r in rows) == len(ROWS)
    else:
        assert len(rows) == len(ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_an_empty_result(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], DOCUMENTS)).collect() == []


def test_defined_answers(odd):
    near = {(r["doc_id"], r["n_shingles"]): (r["component_id"], r["kept"]) for r in near_duplicates(odd).collect()}
    assert near[3, 0] == (3, True) and near[4, 0] == (4, True) and near[5, 0] == (5, True)
    assert near[9, 1] == (9, True)
    assert near[2, 8] == (1, False)
    assert [v for (i, n), v in near.items() if i == 8] == [(7, False)]
    languages = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_language(odd).collect()}
    assert all(languages[k] == ("und", 0.0) for k in (3, 4, 5, 6)) and languages[10][0] in ("de", "en")
    texts = {r["doc_id"]: r["text"] for r in remove_repeated_lines(odd).collect()}
    assert texts[3] is None and texts[4] == "" and texts[5] == " \n\t \n"


def test_vectors(spark):
    schema = "vec_id long, embedding array<float>, row string, score string"
    rows = [(0, [1.0, 0.0], "x", "x"), (1, [1.0, 0.0], "x", "x"), (1, [1.0, 0.0], "x", "x"), (2, None, "x", "x"),
            (3, [float("nan"), 1.0], "x", "x"), (4, [None, 1.0], "x", "x"), (5, [0.5], "x", "x"), (None, [1.0, 1.0], "x", "x")]
    found = nearest_vectors(spark.createDataFrame(rows, schema), F.col("vec_id") % 20 == 0, k=3).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found) == [
        (0, 1, 1, 4096), (0, 2, 1, 4096), (0, 3, 5, 2048)]
    assert nearest_vectors(spark.createDataFrame([], schema), F.lit(True)).collect() == []


def test_pages(spark):
    page = "<html><body><nav><a href='/'>Home</a></nav><article><p>A story about a dog &amp; its\n\n owner.</article>"
    rows = [(1, "u", page, "x"), (1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "< <p", "x"),
            (5, "u", "<article><p>" + "Long text. " * 50_000, "x")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    texts = {r["page_id"]: (r["text"], r["n_chars"]) for r in found}
    assert len(found) == len(rows)
    assert texts[1] == ("A story about a dog & its owner.", 32)
    assert texts[2] == texts[3] == ("", 0)
    assert texts[5][1] == 11 * 50_000 - 1
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_main_text(empty).collect() == []


def test_every_stage_takes_odd_and_empty_documents(spark, odd):
    for docs in (odd.select("doc_id", "text", "lang", "source", "n_chars"), spark.createDataFrame([], DOCUMENTS)):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, "")
            if name != corpus_pipeline.STAGES[-1][0]:
                assert result.dtypes == docs.dtypes
                assert result.count() <= len(ROWS)
            else:
                assert result.where("start = 0").count() == docs.count()
