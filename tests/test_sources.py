import csv
import random
import tempfile

from pyspark.sql import functions as F

from edge_fixture import edge_tables
from surplus_analytics import schema as S
from surplus_analytics.operators.cleaning import clean_table
from surplus_analytics.sources.catalog import ensure_database, seed_if_empty
from surplus_analytics.sources.csv_io import (
    EMPTY_MARKER,
    INFERRED_TYPES,
    MISSING_TOKENS,
    READ_OPTIONS,
    fitting_types,
    load_typed_csv,
    profile_text_columns,
    read_csv_text,
    read_raw_csv,
    write_clean_csv,
)
from surplus_analytics.sources.snapshots import SnapshotStore


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_clean_csv_round_trip(spark):
    t = edge_tables(spark)
    folder = tempfile.mkdtemp(prefix="csv-")
    for name, df in t.items():
        clean = clean_table(name, df)
        write_clean_csv(clean, f"{folder}/{name}")
        back = load_typed_csv(spark, name, f"{folder}/{name}")
        assert back.schema == S.TYPED_SCHEMAS[name]
        assert sorted_rows(back) == sorted_rows(clean)


def test_csv_keeps_quotes_spaces_and_empty_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up provider rows with awkward text.
    rows = [(1, 'Say "hi"', " padded ", "line\nbreak", "", "")]
    df = spark.createDataFrame(rows, S.RAW_SCHEMAS[S.PROVIDERS])
    write_clean_csv(df, f"{folder}/p")
    back = load_typed_csv(spark, S.PROVIDERS, f"{folder}/p")
    assert sorted_rows(back) == sorted_rows(df)


def test_csv_times_take_no_needless_digits(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    times = ["2024-05-01 10:00:00", "2024-05-01 10:00:00.5", "2024-03-31 02:30:00.000001", "0001-01-01 00:00:00.12"]
    df = spark.createDataFrame([(n, n, n, "Pending", time) for n, time in enumerate(times)], S.RAW_SCHEMAS[S.CLAIMS])
    df = df.withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
    write_clean_csv(df, f"{folder}/c")
    lines = [r.value for r in spark.read.text(f"{folder}/c").collect() if not r.value.startswith("claim_id")]
    assert sorted(lines) == [f"{n},{n},{n},Pending,{time}" for n, time in enumerate(times)]
    assert sorted_rows(load_typed_csv(spark, S.CLAIMS, f"{folder}/c")) == sorted_rows(df)


def test_raw_csv_types_fit_every_field(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    # A made-up raw export: capitalised headers, missing values in several spellings, phone numbers.
    with open(f"{folder}/x.csv", "w") as fh:
        fh.write("Id,Name,Contact,Half,Open,Mixed,Big,Empty,Day\r\n"
                 '1,A,0012025550101,0.5,true,1,99999999999999999999,,2024-01-02\r\n'
                 '-2,NA,12025550102,-1e3,FALSE,x,1,n/a,""\r\n\r\n'
                 '+3,"C, ""D""\r\nE ",nan,7,None,true,#N/A,"",2024-01-03')
    df = read_raw_csv(spark, f"{folder}/x.csv")
    assert dict(df.dtypes) == {"id": "bigint", "name": "string", "contact": "string", "half": "double", "open": "boolean",
                               "mixed": "string", "big": "double", "empty": "string", "day": "string"}
    assert {r[0]: tuple(r)[1:] for r in df.collect()} == {
        1: ("A", "0012025550101", 0.5, True, "1", 1e20, None, "2024-01-02"),
        -2: (None, "12025550102", -1000.0, False, "x", 1.0, None, None),
        3: ('C, "D"\r\nE ', None, 7.0, None, "true", None, None, "2024-01-03")}


def test_shortcuts_find_the_types_that_the_patterns_find(spark):
    # Made-up fields, among them some that only look like a number at first.
    fields = ["12", "007", "+3", "-4", "-", "+-1", "1.", ".5", ".", "1.5.2", "1e5", "-2E-3", "1e", "12a", "12\n", "1 2", " 1", "2024-01-02",
              "9" * 18, "9" * 19, "0" * 20 + "1", "-9223372036854775808", "-9223372036854775809", "true", "FALSE", "t", "trues", "Falafel",
              "tRuE", "\u0661\u0662", "\u00e9", ":", "/", None]
    df = spark.createDataFrame([(f,) for f in fields], "field string")
    like = {kind: F.col("field").rlike(pattern) for kind, pattern in INFERRED_TYPES.items()}
    like["bigint"] &= F.col("field").try_cast("bigint").isNotNull()
    expected = sum(F.when(fits, 1 << n).otherwise(0) for n, fits in enumerate(like.values()))
    for field, found, wanted in df.select("field", fitting_types("field"), expected).collect():
        assert found == (None if field is None else wanted), field


def test_a_file_without_rows_has_text_columns(spark):
    profiles = profile_text_columns(spark.createDataFrame([], "a string, contact string"))
    assert [(p.name, p.data_type, p.filled, p.missing) for p in profiles] == [("a", "string", 0, 0), ("contact", "string", 0, 0)]


def test_a_large_csv_is_read_by_many_tasks(spark):
    rng = random.Random(4)
    folder = tempfile.mkdtemp(prefix="large-")
    # Made-up fields; some records are longer than a split, and some lines look like the end of one.
    piece = lambda: rng.choice(["a", '"', ",", "\n", '\n"', "\n1,2\n", " é ", "x" * 40])
    rows = [(str(n), "".join(piece() for _ in range(rng.choice([0, 1, 5, 9, 9, 300 if n % 50 == 0 else 3]))), "z") for n in range(2000)]
    for name in ("one", "two"):
        with open(f"{folder}/{name}.csv", "w", newline="") as fh:
            writer = csv.writer(fh, lineterminator="\n")
            writer.writerows([("k", "text", "z"), *rows])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        lines = spark.read.text(folder, lineSep="\n")
        assert lines.rdd.getNumPartitions() > 20
        found = read_csv_text(spark, folder)
        whole = spark.read.options(**READ_OPTIONS).csv(folder)
        assert sorted_rows(found.fillna("")) == sorted_rows(whole.replace(EMPTY_MARKER, "").fillna(""))
        assert found.count() == 4000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_seed_loads_each_table_once(spark):
    t = edge_tables(spark)
    database = "seed_test_db"
    ensure_database(spark, database, tempfile.mkdtemp(prefix="seed-"))
    sources = dict(t.items())
    first = dict((r.table_name, r.rows_loaded) for r in seed_if_empty(spark, sources, database).collect())
    assert first == {"providers": 4, "receivers": 3, "food_listings": 6, "claims": 6}
    second = dict((r.table_name, r.rows_loaded) for r in seed_if_empty(spark, sources, database).collect())
    assert second == {"providers": 0, "receivers": 0, "food_listings": 0, "claims": 0}
    assert spark.table(f"{database}.claims").count() == 6
    assert spark.table(f"{database}.providers").columns == S.columns_of(S.PROVIDERS)


def test_seeding_goes_on_after_a_stop_and_fills_an_empty_table(spark, monkeypatch):
    t = edge_tables(spark)
    database = "stopped_seed_db"
    ensure_database(spark, database, tempfile.mkdtemp(prefix="seed-"))
    catalog = type(spark.catalog)
    with monkeypatch.context() as m:
        m.setattr(catalog, "createTable", lambda *a, **k: 1 / 0)  # stops after the rows were written
        try:
            seed_if_empty(spark, {"claims": t.claims}, database)
        except ZeroDivisionError:
            pass
    t.receivers.limit(0).write.saveAsTable(f"{database}.receivers")
    sources = {"claims": t.claims, "receivers": t.receivers}
    first = dict(map(tuple, seed_if_empty(spark, sources, database).collect()))
    assert first == {"claims": 6, "receivers": 3}
    assert dict(map(tuple, seed_if_empty(spark, sources, database).collect())) == {"claims": 0, "receivers": 0}


def test_seed_job_reports_nothing_on_its_second_run(spark, odd_dir):
    from surplus_analytics.plans.loading import seed_tables_if_empty

    first, second = (dict(map(tuple, seed_tables_if_empty(spark, odd_dir, "seed_job_db").collect())) for _ in range(2))
    assert min(first.values()) > 0 and set(second.values()) == {0}


def test_snapshot_store_publishes_only_committed_versions(spark):
    t = edge_tables(spark)
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="snap-"), base=dict(t.items()))
    assert store.version() == 0
    assert store.read(S.PROVIDERS).count() == 4
    v1 = store.commit({S.PROVIDERS: t.providers.where(F.col("provider_id") < 3)})
    assert v1 == 1 and store.read(S.PROVIDERS).count() == 2
    # A version that is written but never committed stays invisible.
    stage = store.begin()
    stage.write(S.PROVIDERS, t.providers.limit(1))
    assert store.version() == 1 and store.read(S.PROVIDERS).count() == 2
    store.commit({S.CLAIMS: t.claims.limit(2)})
    assert store.read(S.PROVIDERS).count() == 2 and store.read(S.CLAIMS).count() == 2


def test_clean_csv_exchange_keeps_every_value(spark, odd_dir):
    from surplus_analytics.plans.loading import exchange_clean_csv, load_typed_tables
    from surplus_analytics.sources.tables import read_table

    run_dir = tempfile.mkdtemp(prefix="exchange-")
    for version in (1, 2):  # the second export replaces the first
        report = exchange_clean_csv(spark, odd_dir, run_dir)
        exports = SnapshotStore(spark, f"{run_dir}/csv")
        assert exports.version() == version
    for name in S.CORE_TABLES:
        assert exports.path_of(name).endswith(S.CLEAN_CSV_NAMES[name])
        expected = clean_table(name, read_table(spark, odd_dir, name))
        got = load_typed_csv(spark, name, exports.path_of(name))
        assert got.schema == S.TYPED_SCHEMAS[name]
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    columns = ["table_name", "duplicates_removed", "rows_rejected", "rows_loaded"]
    assert sorted_rows(report.select(columns)) == sorted_rows(load_typed_tables(spark, odd_dir).select(columns))


def test_ingest_reports_types_and_missing_fields(spark, small_dir):
    from surplus_analytics.plans.loading import ingest_raw_csv
    from surplus_analytics.sources.tables import read_tables

    folder, run_dir = tempfile.mkdtemp(prefix="raw-exports-"), tempfile.mkdtemp(prefix="ingested-")
    t = dict(read_tables(spark, small_dir).items())
    for name, df in t.items():
        # Raw exports carry capitalised headers; reading lower-cases them.
        write_clean_csv(df.toDF(*[c.capitalize() for c in df.columns]), f"{folder}/{S.RAW_CSV_NAMES[name]}")
    report = {(r.table_name, r.position): r for r in ingest_raw_csv(spark, folder, run_dir).collect()}
    missing = ["", *MISSING_TOKENS]
    for name, df in t.items():
        stored = SnapshotStore(spark, run_dir).read(name)
        expected = df.select(*[
            F.when(~F.col(c).cast("string").isin(missing), F.col(c)).alias(c) for c in df.columns])
        assert stored.dtypes == expected.dtypes
        assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()
        filled = expected.agg(*[F.count(c) for c in df.columns]).first()
        for n, (c, kind) in enumerate(df.dtypes):
            r = report[name, n + 1]
            assert (r.column_name, r.data_type, r.filled_values, r.missing_values) == (c, kind, filled[n], df.count() - filled[n])
