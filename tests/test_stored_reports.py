"""Stored reports after changes equal the reports worked out afresh. Rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F
from surplus_analytics import schema as S
from surplus_analytics.operators import analyses as A
from surplus_analytics.plans import maintenance
from surplus_analytics.sources.tables import read_allowed_values, read_table, read_tables

# Per report: the columns holding the group's id and name, and its measure.
COLUMNS = {
    A.providers_per_city: (None, "city", "provider_count"),
    A.receivers_per_city: (None, "city", "receiver_count"),
    A.quantity_by_provider_type: (None, "provider_type", "total_quantity"),
    A.top_receiver_by_claims: ("receiver_id", "name", "total_claims"),
    A.total_listed: (None, None, "total_listed"),
    A.listings_per_city: (None, "city", "listings_count"),
    A.food_type_counts: (None, "food_type", "count_type"),
    A.claims_per_food_item: ("food_id", "food_name", "claims_count"),
    A.successful_claims_by_provider: ("provider_id", "name", "successful_claims"),
    A.claim_status_percentages: (None, "status", "percentage"),
    A.avg_quantity_per_receiver: ("receiver_id", "name", "avg_quantity"),
    A.claims_by_meal_type: (None, "meal_type", "claims_count"),
    A.quantity_by_provider: ("provider_id", "name", "total_donated"),
    A.unclaimed_listings: ("food_id", "food_name", "quantity"),
}


def afresh(t):
    found = {}
    for report, (group_id, name, measure) in COLUMNS.items():
        df = report(t)
        if report is A.unclaimed_listings:
            df = df.groupBy("food_id", "food_name").agg(F.sum("quantity").alias("quantity"))
        for row in df.collect():
            key = report.__name__, row[group_id] if group_id else None, row[name] if name else None
            assert key not in found
            found[key] = None if row[measure] is None else float(row[measure])
    return found


def held(df, value="value"):
    rows = df.collect()
    found = {(r.report, r.group_id, r.group_name): r[value] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_after_all_batches(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    before, allowed = read_tables(spark, data_dir), read_allowed_values(spark, data_dir)
    after = before
    for name, apply in maintenance._steps(allowed).values():
        after = after.replace(**apply(after, read_table(spark, data_dir, name)).tables)
    report = maintenance.update_reports(spark, data_dir).collect()
    old, new = afresh(before), afresh(after)
    assert {(r.report, r.group_id, r.group_name) for r in report} == old.keys() | new.keys()
    assert len(report) == len(old.keys() | new.keys())
    for r in report:
        key = r.report, r.group_id, r.group_name
        assert (r.value_before, r.value_after) == (old.get(key), new.get(key)), key
