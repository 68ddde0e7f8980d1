import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from surplus_analytics.functions import clean_contact, parse_claim_time, parse_expiry

# Made-up contact texts in the shapes the raw tables use (555 numbers are fictional).
CONTACTS = [
    ("+1-202-555-0101", "+12025550101"),
    ("(202)555-0102x345", "2025550102x345"),
    ("001.202.555.0103", "0012025550103"),
    ("202 555 0104 ext. 9", "2025550104x9"),
    ("202-555-0105 X9", "20255501059"),
    ("fax 555+0106", "x555+0106"),
    ("none", ""),
    ("", ""),
    (None, None),
]


def test_clean_contact_cases(spark):
    df = spark.createDataFrame(CONTACTS, "raw STRING, expected STRING")
    got = df.select("expected", clean_contact("raw").alias("got")).collect()
    assert all(r.got == r.expected for r in got)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=30)), min_size=1, max_size=20))
def test_clean_contact_is_idempotent_and_never_nulls_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw STRING")
    once = df.select("raw", clean_contact("raw").alias("c"))
    rows = once.select("raw", "c", clean_contact("c").alias("cc")).collect()
    for r in rows:
        assert r.c == r.cc
        assert (r.raw is None) == (r.c is None)
        if r.c is not None:
            assert all(ch in "0123456789x+" for ch in r.c)


EXPIRY = [
    ("3/17/2024", dt.date(2024, 3, 17)),
    ("2024-03-17", dt.date(2024, 3, 17)),
    ("03/07/2024", dt.date(2024, 3, 7)),
    (" 2024-05-06 ", dt.date(2024, 5, 6)),
    ("2024-02-30", None),
    ("31/12/2024", None),
    ("soon", None),
    ("TBD", None),
    ("", None),
    (None, None),
]


def test_parse_expiry_cases(spark):
    df = spark.createDataFrame(EXPIRY, "raw STRING, expected DATE")
    assert all(r.got == r.expected for r in df.select("expected", parse_expiry("raw").alias("got")).collect())


CLAIM_TIMES = [
    ("3/5/2024 5:26", dt.datetime(2024, 3, 5, 5, 26)),
    ("2024-03-05 05:26:00", dt.datetime(2024, 3, 5, 5, 26)),
    ("2024-03-17", dt.datetime(2024, 3, 17)),
    ("03/17/2024", dt.datetime(2024, 3, 17)),
    (" 2024-03-17 23:59:59 ", dt.datetime(2024, 3, 17, 23, 59, 59)),
    ("2024-02-30 10:00:00", None),
    ("2024-03-05 25:00:00", None),
    ("17/3/2024", None),
    ("soon", None),
    ("yesterday", None),
    ("", None),
    (None, None),
]


def test_parse_claim_time_cases(spark):
    df = spark.createDataFrame(CLAIM_TIMES, "raw STRING, expected TIMESTAMP_NTZ")
    out = df.select("expected", parse_claim_time("raw").alias("got"))
    assert dict(out.dtypes)["got"] == "timestamp_ntz"
    assert all(r.got == r.expected for r in out.collect())


def test_parse_claim_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 2024-03-10 02:30 does not exist in New York (clocks jump); a zone-less time keeps it.
        row = spark.range(1).select(parse_claim_time(F.lit("2024-03-10 02:30:00")).alias("t")).first()
        assert row.t == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_text_that_ends_in_a_newline_is_no_date_or_time(spark):
    df = spark.createDataFrame([("2024-03-17\n",), ("3/17/2024\n",), ("2024-03-17 10:00:00\n",)], "x STRING")
    assert df.where(parse_expiry("x").isNotNull() | parse_claim_time("x").isNotNull()).isEmpty()
