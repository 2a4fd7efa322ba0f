import datetime as dt
import decimal

from pyspark.sql import functions as F

from starmart.functions.dates import parse_text_timestamp
from starmart.functions.geo import standardize_country
from starmart.functions.numbers import clean_decimal, clean_whole
from starmart.operators.remediation import company_slug


def test_text_dates(spark):
    rows = [("2021-03-04",), ("2021-03-04 10:11:12.345",), ("2021-02-30",), ("",), (None,),
            ("2021-3-4",), ("2021-03-04 10:11:12",), ("2021-03-04T10:11:12.345",),
            ("2021-03-04 23:59:60.000",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(parse_text_timestamp("s")).collect()]
    assert got == [dt.datetime(2021, 3, 4), dt.datetime(2021, 3, 4, 10, 11, 12, 345000),
                   None, None, None, None, None, None, None]


def test_clean_numbers(spark):
    df = spark.createDataFrame([("$1,234.5",), ("NULL",), ("abc",), (" 5.36% ",), ("",),
                                ("12.5",), (None,)], "s string")
    got = df.select(clean_decimal("s").cast("double"), clean_whole("s")).collect()
    assert [r[0] for r in got] == [1234.5, None, None, 5.36, None, 12.5, None]
    assert [r[1] for r in got] == [None, None, None, None, None, None, None]
    whole = spark.createDataFrame([("1,234",)], "s string").select(clean_whole("s")).first()[0]
    assert whole == 1234


def test_country_standardize(spark):
    df = spark.createDataFrame([("UK",), ("USA",), ("Ireland",), ("usa",), ("U.K.",),
                                ("Germany ",), (None,)], "c string")
    got = [r[0] for r in df.select(standardize_country("c")).collect()]
    assert got == ["United Kingdom", "United States", "Republic of Ireland", "usa", "U.K.",
                   "Germany ", None]


def test_company_slug(spark):
    df = spark.createDataFrame([("A & B Co.", 1), (None, 7), ("Über Große Handelsgesellschaft", 3)],
                               "name string, id long")
    got = [r[0] for r in df.select(company_slug(F.col("name"), F.col("id"))).collect()]
    assert got == ["aandbco", "supplier7", "übergroßehandel"]


def test_amount_is_exact(spark):
    from starmart.functions.money import line_amount
    df = spark.createDataFrame([(18.0, 12, 0.15), (0.1, 3, 0.0)], "p double, q long, d double")
    got = [r[0] for r in df.select(line_amount(F.col("p"), F.col("q"), F.col("d"))).collect()]
    assert got == [decimal.Decimal("183.600000"), decimal.Decimal("0.300000")]
