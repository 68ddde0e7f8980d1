"""Hand-worked answers on the edge fixture, in the order each operator sorts."""

import pytest

from edge_fixture import AS_OF, edge_tables
from surplus_analytics import schema as S
from surplus_analytics.operators import analyses as A
from surplus_analytics.operators import changes as M
from surplus_analytics.operators import search as L


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_providers_per_city_null_group_last(t):
    assert rows(A.providers_per_city(t)) == [("Ashford", 2), ("Brook", 1), (None, 1)]


def test_receivers_per_city(t):
    assert rows(A.receivers_per_city(t)) == [("Dale", 2), ("Ashford", 1)]


def test_quantity_by_provider_type(t):
    assert rows(A.quantity_by_provider_type(t)) == [("Supermarket", 20), ("Grocery Store", 15), ("Restaurant", 7)]
    assert rows(A.quantity_by_provider_type(t, limit=1)) == [("Supermarket", 20)]


def test_top_receiver_tie_goes_to_lower_id(t):
    assert rows(A.top_receiver_by_claims(t)) == [(1, "Aid One", 3)]


def test_total_available_dated_and_undated(t):
    assert rows(A.total_available(t, AS_OF)) == [(25,)]
    assert rows(A.total_available(t, None)) == [(42,)]


def test_listings_per_city(t):
    assert rows(A.listings_per_city(t)) == [("Ashford", 4), ("Brook", 1), ("Cove", 1)]


def test_food_type_counts(t):
    assert rows(A.food_type_counts(t)) == [("Vegan", 3), ("Vegetarian", 2), ("Non-Vegetarian", 1)]


def test_claims_per_food_item_shows_zero(t):
    assert rows(A.claims_per_food_item(t)) == [
        (1, "Rice", 3), (3, "Fish", 2), (2, "Rice", 1), (4, "Soup", 0), (5, "Bread", 0), (6, "Fruit", 0)
    ]


def test_successful_claims_by_provider(t):
    assert rows(A.successful_claims_by_provider(t)) == [(2, "Corner Market", 2), (1, "Corner Market", 1)]


def test_claim_status_percentages(t):
    assert sorted(rows(A.claim_status_percentages(t))) == [
        ("Cancelled", 16.67), ("Completed", 50.0), ("Pending", 33.33)
    ]


def test_avg_quantity_per_receiver(t):
    assert rows(A.avg_quantity_per_receiver(t)) == [(2, "Hall", 16.67), (1, "Aid One", 8.33)]


def test_claims_by_meal_type_tie_by_name(t):
    assert rows(A.claims_by_meal_type(t)) == [("Dinner", 3), ("Lunch", 3)]


def test_quantity_by_provider(t):
    assert rows(A.quantity_by_provider(t)) == [(2, "Corner Market", 20), (1, "Corner Market", 15), (3, "Bistro", 7)]


def test_expired_unclaimed_counts_cancelled_claims_as_claims(t):
    assert [r[0] for r in rows(A.expired_unclaimed(t, AS_OF))] == [4]
    assert sorted(r[0] for r in rows(A.unclaimed_listings(t))) == [4, 5, 6]


def test_city_options_need_both_sides(t):
    assert rows(L.city_options(t)) == [("Ashford",), ("Brook",), ("Cove",)]


def test_search_order_nulls_first_then_quantity(t):
    assert [r[0] for r in rows(L.filtered_listings(t))] == [5, 4, 1, 2, 6, 3]
    assert len(rows(L.contacts_in_view(t))) == 3


def test_search_filters_and_unexpired(t):
    assert [r[0] for r in rows(L.filtered_listings(t, city="Ashford", meal_type="Lunch"))] == [4, 1]
    assert [r[0] for r in rows(L.filtered_listings(t, as_of=AS_OF))] == [2, 6, 3]
    assert [r[0] for r in rows(L.filtered_listings(t, provider="Corner Market", food_type="Vegan"))] == [1, 2, 6]


def test_delete_provider_cascade_and_restrict(spark, t):
    batch = spark.createDataFrame(
        [(1, "delete", 1, None, None, None, None, None)], S.RAW_SCHEMAS[S.PROVIDER_CHANGES]
    )
    result = M.delete_providers(t, batch, "cascade").tables
    assert sorted(r[0] for r in rows(result[S.FOOD_LISTINGS])) == [3, 4, 5, 6]
    assert sorted(r[0] for r in rows(result[S.CLAIMS])) == [4, 5]
    outcomes = rows(M.delete_outcomes(t, batch))
    assert outcomes == [(1, "refused")]
    restricted = M.delete_providers(t, batch, "restrict").tables[S.PROVIDERS]
    assert sorted(r[0] for r in rows(restricted)) == [1, 2, 3, 4]


def test_empty_tables_give_empty_or_null_results(spark):
    empty = edge_tables(spark)
    empty = empty.replace(**{n: df.limit(0) for n, df in empty.items()})
    assert rows(A.total_available(empty, AS_OF)) == [(None,)]
    assert rows(A.claims_per_food_item(empty)) == []
    assert rows(A.claim_status_percentages(empty)) == []
    assert rows(A.provider_type_share(empty)) == []
