"""Donor engagement, rescued food, who gets which lot, and lots at risk. All rows are made up."""

from collections import Counter
from datetime import date

import pytest

from edge_fixture import edge_tables
from surplus_analytics import schema as S
from surplus_analytics.operators import cleaning as C
from surplus_analytics.operators import redistribution as D
from surplus_analytics.operators import reports as R
from surplus_analytics.plans import loading, maintenance
from surplus_analytics.sources.tables import allowed_values_frame, read_allowed_values, read_tables


def lot(food_id, provider_id, expiry, quantity=5, location="Ash", food_type="Vegan"):
    return food_id, "Rice", quantity, expiry, provider_id, "Bakery", location, food_type, "Lunch"


def tables(spark, listings, claims=(), **others):
    rows = {S.FOOD_LISTINGS: listings, S.CLAIMS: list(claims), **others}
    return edge_tables(spark).replace(**{n: spark.createDataFrame(r, S.RAW_SCHEMAS[n]) for n, r in rows.items()})


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_retention_looks_one_calendar_month_back(spark):
    t = tables(spark, [
        lot(1, 1, "2023-12-20"), lot(2, 2, "12/31/2023"), lot(2, 2, "12/31/2023"), lot(3, 1, "2024-01-05"),
        lot(4, 3, "2024-01-06"), lot(5, 99, "2024-01-07"), lot(6, None, "2024-01-08"), lot(7, 1, "2024-03-01"), lot(8, 2, "soon")])
    assert rows(R.provider_retention(t)) == [
        (date(2023, 12, 1), 2, 0, None), (date(2024, 1, 1), 2, 1, 50.0), (date(2024, 3, 1), 1, 0, None)]


def test_rescued_quantity_counts_a_lot_once(spark):
    listings = [lot(1, 1, "2024-05-01", 10), lot(2, 1, "5/2/2024", 20), lot(3, 1, "2024-05-03", -1),
                lot(4, 1, None, 7), lot(5, 1, "2024-06-01", None)]
    claims = [(1, 1, 1, "Completed", None), (2, 1, 1, "Completed", None), (3, 2, 1, "Pending", None), (4, 9, 1, "Completed", None)]
    assert rows(R.rescued_quantity_by_month(tables(spark, listings, claims))) == [
        (None, 7, 0, 7, 0.0), (date(2024, 5, 1), 29, 10, -1, 34.48), (date(2024, 6, 1), 0, 0, 0, None)]


def test_lots_are_shared_evenly_within_a_city(spark):
    receivers = [(n, "R", "NGO", " ASH " if n % 2 else "ash", None) for n in range(1, 8)] + [(8, "R", "NGO", "Brook", None)]
    listings = [lot(n, 1, "2024-07-01", location="Ash ") for n in range(1, 41)]
    listings += [lot(1, 1, "2024-07-02", location="Brook"), lot(50, 1, "2024-07-02", location="brook")]
    closed = [lot(60, 1, "2024-06-30"), lot(61, 1, "soon"), lot(62, 1, "2024-08-01", 0), lot(63, 1, "2024-08-01", location="Dale"),
              lot(64, 1, "2024-08-01", location=None), lot(65, 1, "2024-08-01")]
    t = tables(spark, listings + closed, [(1, 65, 1, "Cancelled", None)], receivers=receivers)
    plan = D.redistribution_plan(t, "2024-07-01").collect()
    assert sorted(r.food_id for r in plan) == [*range(1, 41), 50]
    shares = Counter(r.receiver_id for r in plan if r.city == "ash")
    assert set(shares) == set(range(1, 8)) and max(shares.values()) - min(shares.values()) <= 1
    assert [(r.food_id, r.receiver_id) for r in plan if r.city == "brook"] == [(50, 8)]


def test_risk_follows_the_past_of_alike_lots(spark):
    past = [lot(n, 1, "2024-05-01", food_type="Vegan" if n % 2 else None) for n in range(1, 401)]
    claims = [(n, n, 1, "Pending", None) for n in range(1, 401) if n % 2 or n % 8 == 0]
    t = tables(spark, [*past, lot(500, 1, "2024-09-01"), lot(501, 1, "2024-09-01", food_type=None), lot(502, 1, "soon")], claims)
    risk = {r.food_id: r.risk for r in D.waste_risk(t, "2024-07-01").collect()}
    assert len(risk) == 402 and risk[500] == risk[1] < 0.06 and risk[501] == risk[2] > 0.7
    wasted = {n: n not in {c[1] for c in claims} for n in range(1, 401)}
    share = sum(wasted.values()) / 400
    assert abs(sum(risk[n] for n in wasted) / 400 - share) < 0.02
    assert sum((risk[n] - w) ** 2 for n, w in wasted.items()) < 400 * share * (1 - share)
    assert {r.risk for r in D.waste_risk(t, "2024-01-01").collect()} == {None}


def test_categories_take_their_allowed_spelling(spark):
    listings = [lot(n, 1, None, food_type=v) for n, v in enumerate([" vegan", "VEGAN", "Vegan", "Veg", None, "Veg"])]
    df, allowed = tables(spark, listings).food_listings, allowed_values_frame(spark)
    fixed = C.standardised(df, S.FOOD_LISTINGS, allowed)
    assert [r.food_type for r in fixed.orderBy("food_id").collect()] == ["Vegan", "Vegan", "Vegan", "Veg", None, "Veg"]
    assert fixed.schema == df.schema and fixed.drop("food_type").exceptAll(df.drop("food_type")).isEmpty()
    assert rows(C.off_list_values(df, S.FOOD_LISTINGS, allowed)) == [
        ("food_listings", "food_type", " vegan", "Vegan", 1), ("food_listings", "food_type", "VEGAN", "Vegan", 1),
        ("food_listings", "food_type", "Veg", None, 2)]


def test_standardising_twice_changes_nothing_more(spark, odd_dir):
    allowed = read_allowed_values(spark, odd_dir)
    assert loading.standardise_categories(spark, odd_dir).where("standard_value is not null").count() > 0
    for name, df in read_tables(spark, odd_dir).items():
        if name != S.RECEIVERS:
            again = C.off_list_values(C.standardised(df, name, allowed), name, allowed)
            assert again.where("standard_value is not null").isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_batches_in_one_run(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    report = {r.table_name: r for r in maintenance.apply_all_changes(spark, data_dir).collect()}
    for name, df in read_tables(spark, data_dir).items():
        assert report[name].rows_before == df.count()
    providers = maintenance.apply_provider_changes(spark, data_dir)
    assert report[S.PROVIDERS].rows_after == providers.count()
    assert report[S.PROVIDERS].changes_rejected > 0 and report[S.RECEIVERS].changes_rejected == 0
    assert report[S.RECEIVERS].rows_after < report[S.RECEIVERS].rows_before
