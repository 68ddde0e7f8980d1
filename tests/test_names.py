"""Spellings of cities and providers. All slips are planted by the tests."""

import random

from edge_fixture import edge_tables
from pyspark.sql import functions as F

from surplus_analytics import schema as S
from surplus_analytics.operators.names import unify_names
from surplus_analytics.sources.tables import read_tables


def provider(number, name, city=None):
    return number, name, "Bakery", None, city, None


def mapped(df, kind):
    return {r.spelling: r.main_spelling for r in df.where(F.col("kind") == kind).collect()}


def test_each_kind_of_slip(spark):
    names = ["Maple Deli"] * 40 + [" maple  DELI", "Maple Dli", "Maplee Deli", "Maple Doli", "Maple Dlei"]
    names += ["Depot 12"] * 40 + ["Depot 13", "Fenton"] + ["Penton"] * 40 + ["Rose"] * 40 + ["Rosa", None, " ", "x" * 3000]
    t = edge_tables(spark).replace(providers=spark.createDataFrame(
        [provider(n, name) for n, name in enumerate(names)], S.RAW_SCHEMAS[S.PROVIDERS]))
    expected = {name: name for name in names if name and name.strip()}
    expected |= {name: "Maple Deli" for name in names[40:45]}
    assert mapped(unify_names(t), "provider") == expected


def test_a_slip_of_a_slip_leads_to_the_real_name(spark):
    names = ["Harvest Table"] * 60 + ["Harvst Table"] * 6 + ["Harvst Tabl"]
    t = edge_tables(spark).replace(providers=spark.createDataFrame(
        [provider(n, name) for n, name in enumerate(names)], S.RAW_SCHEMAS[S.PROVIDERS]))
    assert set(mapped(unify_names(t), "provider").values()) == {"Harvest Table"}


def test_planted_slips_are_found_and_real_cities_stay_apart(spark, data_root):
    t = read_tables(spark, f"{data_root}/sf0.01")
    tidy = lambda text: " ".join(text.split()).lower()
    plain = mapped(unify_names(t), "city")
    assert all(tidy(a) == tidy(b) for a, b in plain.items())

    rng, rows, truth = random.Random(5), [], {}
    counts = t.food_listings.where("location is not null").groupBy(F.initcap(F.trim("location"))).count().collect()
    for city, count in counts:
        if count >= 20:
            at = rng.randrange(1, len(city) - 1)
            slip = rng.choice([city[:at] + city[at + 1:], city[:at] + "q" + city[at:], city[:at] + "q" + city[at + 1:]])
            truth[slip] = city
            rows.append(provider(-len(rows), None, slip))
    planted = t.replace(providers=t.providers.union(spark.createDataFrame(rows, S.RAW_SCHEMAS[S.PROVIDERS])))
    found = mapped(unify_names(planted), "city")
    right = sum(tidy(found[slip]) == tidy(city) for slip, city in truth.items())
    changed = [a for a, b in found.items() if tidy(a) != tidy(b)]
    assert right >= 0.95 * len(truth) and len(truth) > 100
    assert sum(a in truth for a in changed) >= 0.99 * len(changed)
