"""Change batches against a one-row-at-a-time simulator, plus the laws they must keep."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute_force as B
from surplus_analytics import schema as S
from surplus_analytics.operators import changes as M
from surplus_analytics.operators import integrity as V
from surplus_analytics.plans import maintenance
from surplus_analytics.sources.tables import read_allowed_values, read_table, read_tables


def arrow(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet")


def spark_records(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_apply_provider_changes_matches_sequential(spark, data_dir):
    expected = B.providers_after(
        arrow(data_dir, S.PROVIDERS), arrow(data_dir, S.PROVIDER_CHANGES), arrow(data_dir, S.ALLOWED_VALUES)
    )[0]
    cols = S.columns_of(S.PROVIDERS)
    got = spark_records(maintenance.apply_provider_changes(spark, data_dir))
    assert B.as_sorted_tuples(got, cols) == B.as_sorted_tuples(expected, cols)


def test_apply_listing_changes_matches_sequential(spark, data_dir):
    expected = B.listings_after(
        arrow(data_dir, S.FOOD_LISTINGS),
        arrow(data_dir, S.PROVIDERS),
        arrow(data_dir, S.LISTING_CHANGES),
        arrow(data_dir, S.ALLOWED_VALUES),
    )[0]
    cols = S.columns_of(S.FOOD_LISTINGS)
    got = spark_records(maintenance.apply_listing_changes(spark, data_dir))
    assert B.as_sorted_tuples(got, cols) == B.as_sorted_tuples(expected, cols)


def test_apply_claim_changes_matches_sequential(spark, data_dir):
    expected = B.claims_after(
        arrow(data_dir, S.CLAIMS),
        arrow(data_dir, S.FOOD_LISTINGS),
        arrow(data_dir, S.RECEIVERS),
        arrow(data_dir, S.CLAIM_CHANGES),
        arrow(data_dir, S.ALLOWED_VALUES),
    )[0]
    cols = S.columns_of(S.CLAIMS)
    got = spark_records(maintenance.apply_claim_changes(spark, data_dir))
    assert B.as_sorted_tuples(got, cols) == B.as_sorted_tuples(expected, cols)


def test_rejected_rows_carry_reasons(spark, data_dir):
    t = read_tables(spark, data_dir)
    result = M.apply_listing_changes(
        t, read_table(spark, data_dir, S.LISTING_CHANGES), read_allowed_values(spark, data_dir)
    )
    rejected = result.rejected
    assert rejected.where(F.col("reason").isNull()).count() == 0
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    allowed = {"null_key", "bad_id", "bad_domain", "unknown_reference", "bad_quantity", "key_exists"}
    assert all(set(r.split(",")) <= allowed for r in reasons)


def test_upsert_providers_twice_equals_once(spark, data_dir):
    t = read_tables(spark, data_dir)
    batch = read_table(spark, data_dir, S.PROVIDER_CHANGES)
    allowed = read_allowed_values(spark, data_dir)
    once = M.upsert_providers(t, batch, allowed).tables[S.PROVIDERS]
    twice = M.upsert_providers(t.replace(providers=once), batch, allowed).tables[S.PROVIDERS]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_cascades_leave_no_orphans(spark, data_dir):
    t = read_tables(spark, data_dir)
    before = {(r.table_name, r.key_value, r.column_name, r.value) for r in V.foreign_key_violations(t).collect()}
    deleted = M.delete_providers(t, read_table(spark, data_dir, S.PROVIDER_CHANGES), "cascade").tables
    after_t = t.replace(**deleted)
    after = {(r.table_name, r.key_value, r.column_name, r.value) for r in V.foreign_key_violations(after_t).collect()}
    # A cascade may remove orphans but never creates one.
    assert after <= before
    gone = read_table(spark, data_dir, S.PROVIDER_CHANGES).where("op = 'delete' AND provider_id IS NOT NULL")
    assert deleted[S.FOOD_LISTINGS].join(gone.select("provider_id"), "provider_id", "left_semi").count() == 0


def test_restrict_refuses_referenced_providers(spark, data_dir):
    t = read_tables(spark, data_dir)
    batch = read_table(spark, data_dir, S.PROVIDER_CHANGES)
    outcomes = M.delete_outcomes(t, batch)
    refused = outcomes.where("outcome = 'refused'").select("provider_id")
    kept = M.delete_providers(t, batch, "restrict").tables[S.PROVIDERS]
    assert kept.join(refused, "provider_id", "left_semi").count() == refused.count()
    assert set(outcomes.columns) == {"provider_id", "outcome"}


def test_insert_rejects_existing_and_repeated_ids(spark):
    # Made-up rows: provider 1 exists, provider 9 is inserted twice in one batch.
    from edge_fixture import edge_tables

    t = edge_tables(spark)
    batch = spark.createDataFrame(
        [
            (1, "insert", 1, "Dup", "Bakery", None, None, None),
            (2, "insert", 9, "New", "Bakery", None, None, "Cove"),
            (3, "insert", 9, "Again", "Bakery", None, None, "Cove"),
            (4, "insert", 10, "Odd type", "Food Truck", None, None, None),
            (5, "insert", None, "No id", None, None, None, None),
        ],
        S.RAW_SCHEMAS[S.PROVIDER_CHANGES],
    )
    allowed = read_allowed_values_default(spark)
    result = M.insert_providers(t, batch, allowed)
    ids = sorted(r.provider_id for r in result.tables[S.PROVIDERS].collect())
    assert ids == [1, 2, 3, 4, 9]
    reasons = {r.seq: r.reason for r in result.rejected.collect()}
    assert reasons == {1: "key_exists", 3: "key_exists", 4: "bad_domain", 5: "null_key"}


def read_allowed_values_default(spark):
    from surplus_analytics.sources.tables import allowed_values_frame

    return allowed_values_frame(spark)


def test_delete_then_insert_exists(spark):
    from edge_fixture import edge_tables

    t = edge_tables(spark)
    batch = spark.createDataFrame(
        [
            (1, "delete", 3, None, None, None, None, None),
            (2, "insert", 3, "Bistro Two", "Restaurant", None, None, "Dale"),
            (3, "set_city", 3, None, None, None, None, None),
            (4, "set_city", 77, None, None, None, None, "Nowhere"),
        ],
        S.RAW_SCHEMAS[S.PROVIDER_CHANGES],
    )
    result = M.apply_provider_changes(t, batch, read_allowed_values_default(spark))
    rows = {r.provider_id: r for r in result.tables[S.PROVIDERS].collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[3].name == "Bistro Two" and rows[3].city is None
    # The delete cascaded into provider 3's listings and their claims (none here).
    assert sorted(r.food_id for r in result.tables[S.FOOD_LISTINGS].collect()) == [1, 2, 3, 6]


def test_existence_scan_is_the_same_for_any_block_size(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    ops = st.sampled_from(["insert", "upsert", "delete", "set_city"])

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.tuples(st.integers(1, 3), ops), min_size=1, max_size=30))
    def check(rows):
        # Made-up batches: a few keys, ops in seq order 1..n.
        data = [(seq, op, key) for seq, (key, op) in enumerate(rows, start=1)]
        df = spark.createDataFrame(data, "seq BIGINT, op STRING, provider_id BIGINT")
        small = {r.seq: r._exists_before for r in M.with_existence(df, "provider_id", block=2).collect()}
        large = {r.seq: r._exists_before for r in M.with_existence(df, "provider_id", block=10**9).collect()}
        expected, last = {}, {}
        for seq, op, key in data:
            expected[seq] = last.get(key)
            if op in ("insert", "upsert"):
                last[key] = True
            elif op == "delete":
                last[key] = False
        assert small == expected and large == expected

    check()


def test_rerunning_a_batch_on_the_same_snapshot_gives_the_same_tables(spark, odd_dir):
    import tempfile

    from surplus_analytics.sources.snapshots import SnapshotStore

    t = read_tables(spark, odd_dir)
    batch = read_table(spark, odd_dir, S.LISTING_CHANGES)
    allowed = read_allowed_values(spark, odd_dir)
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="rerun-"), base=dict(t.items()))
    first = store.commit(M.apply_listing_changes(t, batch, allowed).tables)
    once = {n: store.read(n) for n in (S.FOOD_LISTINGS, S.CLAIMS)}
    second = store.commit(M.apply_listing_changes(t, batch, allowed).tables)
    assert (first, second) == (1, 2)
    for n, df in once.items():
        again = store.read(n)
        assert df.exceptAll(again).isEmpty() and again.exceptAll(df).isEmpty()
