"""A tiny hand-checked bundle: ties, nulls, shared provider names and an expiry on the
report date. All rows are made up for the tests."""

from surplus_analytics import schema as S
from surplus_analytics.sources.tables import Tables

AS_OF = "2025-03-20"

PROVIDERS = [
    (1, "Corner Market", "Grocery Store", "1 Elm St", "Ashford", "+12025550101"),
    (2, "Corner Market", "Supermarket", "2 Oak St", "Brook", "0012025550102"),
    (3, "Bistro", "Restaurant", "3 Ash St", "Ashford", "2025550103x7"),
    (4, "Idle Bakery", "Bakery", None, None, None),
]
RECEIVERS = [
    (1, "Aid One", "NGO", "Ashford", "2025550111"),
    (2, "Hall", "Community Center", "Dale", "2025550112"),
    (3, "Sam", "Individual", "Dale", None),
]
LISTINGS = [
    (1, "Rice", 10, "2025-03-19", 1, "Grocery Store", "Ashford", "Vegan", "Lunch"),
    (2, "Rice", 5, "2025-03-20", 1, "Grocery Store", "Ashford", "Vegan", "Dinner"),
    (3, "Fish", 20, "2025-03-21", 2, "Supermarket", "Cove", "Non-Vegetarian", "Dinner"),
    (4, "Soup", 7, "2025-03-18", 3, "Restaurant", "Ashford", "Vegetarian", "Lunch"),
    (5, "Bread", 0, None, 3, "Restaurant", "Ashford", "Vegetarian", "Breakfast"),
    (6, "Fruit", None, "2025-03-20", 2, "Supermarket", "Brook", "Vegan", "Snacks"),
]
CLAIMS = [
    (1, 1, 1, "Completed", "2025-03-15 08:00:00"),
    (2, 1, 1, "Pending", "2025-03-15 09:00:00"),
    (3, 2, 1, "Cancelled", "2025-03-16 10:30:00"),
    (4, 3, 2, "Completed", "2025-03-17 00:00:00"),
    (5, 3, 2, "Completed", "2025-03-17 23:59:59"),
    (6, 1, 2, "Pending", None),
]


def edge_tables(spark) -> Tables:
    return Tables(
        spark.createDataFrame(PROVIDERS, S.RAW_SCHEMAS[S.PROVIDERS]),
        spark.createDataFrame(RECEIVERS, S.RAW_SCHEMAS[S.RECEIVERS]),
        spark.createDataFrame(LISTINGS, S.RAW_SCHEMAS[S.FOOD_LISTINGS]),
        spark.createDataFrame(CLAIMS, S.RAW_SCHEMAS[S.CLAIMS]),
    )
