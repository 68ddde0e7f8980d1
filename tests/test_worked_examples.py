"""Results worked out by hand on tables with orphans, repeated rows, nulls and ties.

All rows are made up. Lot 1 is stored twice and claimed three times, one claim being a repeat; lot 3
names provider 9, claim 3 lot 7 and claim 5 receiver 8, none of which exist.
"""

import tempfile
from datetime import date, datetime

import pytest

from surplus_analytics import schema as S
from surplus_analytics.operators import analyses as A
from surplus_analytics.operators import integrity as V
from surplus_analytics.operators import reports as R
from surplus_analytics.operators.cleaning import clean_table
from surplus_analytics.operators.loading import checked_rows
from surplus_analytics.plans import loading, maintenance
from surplus_analytics.plans.loading import load_cleaned, rejected_rows
from surplus_analytics.sources.snapshots import SnapshotStore, Stage
from surplus_analytics.sources.tables import Tables, allowed_values_frame

AS_OF = "2024-06-02"
RICE = (1, "Rice", 10, "2024-06-01", 1, "Bakery", "Ash", "Vegan", "Lunch")
FIRST_CLAIM = (1, 1, 1, "Completed", "2024-05-01 10:00:00")
ROWS = {
    S.PROVIDERS: [(1, "A", "Bakery", "1 Elm St", "Ash", "1"), (2, "B", "Caterer", None, "Brook", None)],
    S.RECEIVERS: [(1, "R1", "NGO", "Ash", None), (2, "R2", "Shelter", "Dale", "2")],
    S.FOOD_LISTINGS: [
        RICE,
        RICE,
        (2, "Fish", None, "06/02/2024", 1, "Bakery", "Ash", "Vegan", "Dinner"),
        (3, "Soup", 5, "2024-05-30", 9, "Caterer", None, "Other", "Lunch"),
        (4, "Bread", 8, "soon", 2, "Caterer", "Brook", None, "Dinner"),
        (5, "Cake", 8, "2024-05-29", None, "Caterer", "Brook", "Other", "Snacks"),
    ],
    S.CLAIMS: [
        FIRST_CLAIM,
        FIRST_CLAIM,
        (2, 1, 2, "Completed", "5/2/2024 9:30"),
        (3, 7, 1, "Pending", "2024-05-03"),
        (4, None, 1, None, "soon"),
        (5, 4, 8, "Lost", None),
    ],
}


@pytest.fixture(scope="module")
def t(spark):
    return Tables(*(spark.createDataFrame(ROWS[n], S.RAW_SCHEMAS[n]) for n in S.CORE_TABLES))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_rankings_count_every_pair(t):
    lots = [(1, "Rice", 6), (4, "Bread", 1), (2, "Fish", 0), (3, "Soup", 0), (5, "Cake", 0)]
    assert rows(A.claims_per_food_item(t)) == lots
    assert rows(A.claims_per_food_item(t, limit=2)) == lots[:2]
    assert rows(A.successful_claims_by_provider(t)) == [(1, "A", 6)]
    assert rows(A.quantity_by_provider(t)) == [(1, "A", 20), (2, "B", 8)]
    assert rows(A.top_ten_providers(t)) == [(1, "A", 20), (2, "B", 8)]
    assert rows(A.claims_by_meal_type(t)) == [("Lunch", 6), ("Dinner", 1)]
    assert rows(A.claims_by_meal_type(t, limit=1)) == [("Lunch", 6)]
    assert rows(A.top_receiver_by_claims(t, limit=1)) == [(1, "R1", 4)]
    assert rows(A.avg_quantity_per_receiver(t)) == [(1, "R1", 10.0), (2, "R2", 10.0)]


def test_city_and_provider_reports(t):
    assert sorted(rows(R.city_supply_demand(t))) == [
        ("Ash", 1, 1, 3, 20, 6, 6), ("Brook", 1, 0, 2, 16, 1, 0), ("Dale", 0, 1, 0, None, 0, 0)]
    assert sorted(rows(R.provider_scorecard(t, AS_OF))) == [(1, "A", 3, 20, 6, 6, None), (2, "B", 1, 8, 1, 0, None)]
    assert sorted(rows(R.fulfilment_rate_by_provider_type(t))) == [("Bakery", 6, 6, 100.0), ("Caterer", 1, 0, 0.0)]
    assert rows(R.waste_by_location(t, AS_OF)) == [("Brook", 1, 8), (None, 1, 5)]


def test_claim_reports(t):
    first, second = datetime(2024, 5, 1, 10), datetime(2024, 5, 2, 9, 30)
    assert sorted(rows(R.receiver_claim_summary(t))) == [
        (1, "R1", 4, 1, 2, 0, 1, first, datetime(2024, 5, 3)), (2, "R2", 1, 0, 1, 0, 0, second, second)]
    assert sorted(rows(R.daily_claims_by_status(t))) == [
        (date(2024, 5, 1), "Completed", 2), (date(2024, 5, 2), "Completed", 1), (date(2024, 5, 3), "Pending", 1)]
    assert rows(R.over_claimed_listings(t)) == [(1, 2)]


def test_expiry_reports(t):
    assert rows(R.expiring_soon_unclaimed(t, AS_OF)) == [(2, "Fish", None, date(2024, 6, 2), "Ash", 1, "1")]
    assert sorted(rows(R.monthly_supply_by_food_type(t))) == [
        (date(2024, 5, 1), "Other", 2, 13), (date(2024, 6, 1), "Vegan", 3, 20)]


def test_integrity_checks(spark, t):
    assert sorted(rows(V.primary_key_violations(t))) == [("claims", 1, 2), ("food_listings", 1, 2)]
    assert sorted(rows(V.foreign_key_violations(t))) == [
        ("claims", 3, "food_id", 7), ("claims", 5, "receiver_id", 8), ("food_listings", 3, "provider_id", 9)]
    assert rows(V.domain_violations(t, allowed_values_frame(spark))) == [("claims", 5, "status", "Lost")]


def test_change_rows_that_break_rules(spark, t):
    batch = lambda name, *own: spark.createDataFrame(list(own), S.RAW_SCHEMAS[name])
    found = V.change_batch_rejections(
        t,
        batch(S.PROVIDER_CHANGES, (1, "insert", None, "N", "Bakery", None, None, None),
              (2, "upsert", 0, "N", "Food Truck", None, None, None), (3, "delete", 77, None, None, None, None, None)),
        batch(S.LISTING_CHANGES, (1, "set_quantity", 1, None, -1, None, None, None, None, None, None),
              (2, "insert", 9, "Pie", 1, None, None, "Bakery", None, "Vegan", "Lunch")),
        batch(S.CLAIM_CHANGES, (1, "upsert", 6, 99, 1, "Pending", None), (2, "upsert", 6, None, 1, "Pending", None)),
        batch(S.RECEIVER_DELETIONS, (1, 0), (2, 2)),
        allowed_values_frame(spark),
    )
    assert sorted(rows(found)) == [
        ("claim_changes", 1, "unknown_reference"), ("listing_changes", 1, "bad_quantity"),
        ("listing_changes", 2, "unknown_reference"), ("provider_changes", 1, "null_key"),
        ("provider_changes", 2, "bad_domain"), ("provider_changes", 2, "bad_id"), ("receiver_deletions", 1, "bad_id")]


def test_typed_load_keeps_sound_rows_and_quarantines_the_rest(spark, t):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="typed-"))
    report = load_cleaned(spark, {n: clean_table(n, df) for n, df in t.items()}, store)
    assert sorted(rows(report)) == [
        ("claims", 6, 1, 2, 3), ("food_listings", 6, 1, 1, 4), ("providers", 2, 0, 0, 2), ("receivers", 2, 0, 0, 2)]
    assert sorted(r.food_id for r in store.read(S.FOOD_LISTINGS).collect()) == [1, 2, 4, 5]
    assert store.read(S.CLAIMS).schema == S.TYPED_SCHEMAS[S.CLAIMS]
    assert sorted((r.claim_id, r.rule) for r in rejected_rows(store, S.CLAIMS).collect()) == [
        (3, "unknown_food_id"), (5, "unknown_receiver_id")]


def test_typed_load_checks_only_rows_whose_ids_are_at_fault(spark, t, monkeypatch):
    checked = {}

    def counted(df, table, parents):
        checked[table] = df.count()
        return checked_rows(df, table, parents)

    monkeypatch.setattr(loading, "checked_rows", counted)
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="typed-"))
    load_cleaned(spark, {n: clean_table(n, df) for n, df in t.items()}, store)
    # Two equal rows in each of the larger tables, and those with an unknown reference.
    assert checked == {S.PROVIDERS: 0, S.RECEIVERS: 0, S.FOOD_LISTINGS: 3, S.CLAIMS: 4}


def test_typed_load_shuffles_rows_once(t, capsys):
    cleaned = {n: clean_table(n, df) for n, df in t.items()}
    checked_rows(cleaned[S.CLAIMS], S.CLAIMS, cleaned).explain("formatted")
    assert capsys.readouterr().out.count("Arguments: hashpartitioning") == 1


def test_all_changes_write_each_table_once(spark, t, tmp_path, monkeypatch):
    for name, schema in S.RAW_SCHEMAS.items():
        df = t.get(name) if name in S.CORE_TABLES else spark.createDataFrame([], schema)
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    written, write = [], Stage.write
    monkeypatch.setattr(Stage, "write", lambda stage, name, df: written.append(name.split("/")[-1]) or write(stage, name, df))
    report = maintenance.apply_all_changes(spark, str(tmp_path))
    assert sorted(written) == sorted(S.CORE_TABLES)
    assert all(r.rows_before == r.rows_after for r in report.collect())
