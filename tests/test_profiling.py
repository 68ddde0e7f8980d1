from pyspark.sql import functions as F

from edge_fixture import edge_tables
from surplus_analytics.operators import profiling as P
from surplus_analytics.plans import quality


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_approximate_distinct_counts_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/odd"
    exact = by_key(quality.distinct_counts(spark, data_dir), "table_name", "column_name")
    approx = by_key(quality.distinct_counts_approx(spark, data_dir), "table_name", "column_name")
    assert exact.keys() == approx.keys()
    for k, row in exact.items():
        e, a = row.distinct_count, approx[k].distinct_count
        assert abs(a - e) <= 0.05 * e, (k, e, a)


def test_approximate_quartiles_within_one_percent_of_rank(spark, data_root):
    data_dir = f"{data_root}/odd"
    exact = by_key(quality.describe_columns(spark, data_dir), "table_name", "column_name")
    approx = by_key(quality.describe_columns_approx(spark, data_dir), "table_name", "column_name")
    assert exact.keys() == approx.keys()
    tables = {
        name: spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("providers", "receivers", "food_listings", "claims")
    }
    for (table, column), row in exact.items():
        a = approx[(table, column)]
        for field in ("count", "unique", "top", "freq", "min", "max"):
            assert row[field] == a[field], (table, column, field)
        if row.p50 is None:
            continue
        values = tables[table].where(F.col(column).isNotNull())
        n = row["count"]
        for p, field in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            lo = values.where(F.col(column) < a[field]).count()
            hi = values.where(F.col(column) <= a[field]).count()
            target = p * (n - 1)
            # Some rank held by the approximate value lies within 1% of the count of the exact rank.
            assert lo - 0.01 * n <= target <= hi - 1 + 0.01 * n, (table, column, field)


def test_describe_text_mode_ties_go_to_smallest(spark):
    t = edge_tables(spark)
    out = by_key(P.describe_columns({"providers": t.providers}), "column_name")
    assert out[("name",)].top == "Corner Market" and out[("name",)].freq == 2
    assert out[("city",)].top == "Ashford" and out[("city",)]["count"] == 3
    assert out[("address",)].unique == 3 and out[("address",)].freq == 1 and out[("address",)].top == "1 Elm St"
    ids = out[("provider_id",)]
    assert (ids.p25, ids.p50, ids.p75) == (1.75, 2.5, 3.25)
    assert ids.unique is None and ids.top is None


def test_all_null_column_has_zero_count(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id BIGINT, note STRING")
    out = by_key(P.describe_columns({"t": df}), "column_name")
    assert out[("note",)]["count"] == 0 and out[("note",)].unique is None and out[("note",)].top is None
    nulls = by_key(P.null_counts({"t": df}), "column_name")
    assert nulls[("note",)].null_count == 2 and nulls[("id",)].null_count == 0


def test_duplicate_count_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (2, "a"), (2, "a"), (2, "a")], "k BIGINT, v STRING")
    assert P.duplicate_count({"t": df}).first().duplicate_rows == 3


def test_exact_quantiles_match_interpolation(spark):
    from surplus_analytics.operators.quantiles import exact_quantiles

    # Made-up values: heavy repeats, negative numbers, fractions, very large numbers and nulls.
    columns = {
        "repeats": [7] * 3000 + list(range(2000)),
        "negative": [(-1) ** n * n * n for n in range(4000)] + [None] * 1000,
        "fractions": [1 / (n + 1) for n in range(4999)] + [-2.5],
        "large": [n * 10**14 - 2**62 for n in range(5000)],
        "one": [None] * 4999 + [3],
        "none": [None] * 5000,
    }
    types = {"fractions": "DOUBLE"}
    df = spark.createDataFrame(
        list(zip(*columns.values())), ", ".join(f"{c} {types.get(c, 'BIGINT')}" for c in columns)).repartition(4)
    got = exact_quantiles(df, list(columns), (0.25, 0.5, 0.75))

    def interpolate(values, p):
        ordered = sorted(v for v in values if v is not None)
        if not ordered:
            return None
        h = (len(ordered) - 1) * p
        lo = int(h)
        hi = min(lo + 1, len(ordered) - 1)
        return ordered[lo] + (h - lo) * (float(ordered[hi]) - float(ordered[lo]))

    assert got == {c: [interpolate(v, p) for p in (0.25, 0.5, 0.75)] for c, v in columns.items()}


def test_describe_handles_all_null_numbers_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "a"), (None, None)], "q BIGINT, s STRING")
    out = by_key(P.describe_columns({"t": df}), "column_name")
    assert out[("q",)]["count"] == 0 and out[("q",)].p50 is None and out[("q",)].mean is None
    empty = by_key(P.describe_columns({"t": df.limit(0)}), "column_name")
    assert empty[("q",)]["count"] == 0 and empty[("s",)]["count"] == 0
