import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from surplus_analytics.plans import workflows
from surplus_analytics.sources.tables import read_tables


def test_script_runs_every_step_and_leaves_providers_as_loaded(spark, odd_dir):
    rows = workflows.run_script_queries(spark, odd_dir).collect()
    steps = {}
    for r in rows:
        steps.setdefault(r.step, {})[r.name] = r.rows
    assert set(steps) == {"load", "sample_edits", "row_counts", "query"}
    assert len(steps["query"]) == 15
    assert steps["sample_edits"] == {"inserted_provider": 1}
    # The sample edits insert, rename and delete one provider: the loaded tables are unchanged.
    assert steps["row_counts"] == steps["load"]


def test_dashboard_refresh_writes_every_view(spark, odd_dir):
    rows = {r.name: r.rows for r in workflows.dashboard_refresh(spark, odd_dir).collect()}
    assert len(rows) == 24
    t = read_tables(spark, odd_dir)
    assert rows["claims_per_food_item"] == t.food_listings.select("food_id", "food_name").distinct().count()
    assert rows["top_ten_providers"] == 10 and rows["top_receiver_by_claims"] == 1


def test_parameterised_query_binds_values(spark, odd_dir):
    from surplus_analytics.operators.adhoc import run_query

    t = read_tables(spark, odd_dir)
    df = run_query(spark, t, "SELECT count(*) AS n FROM food_listings WHERE food_type = :ft", {"ft": "Vegan"})
    assert df.first().n == t.food_listings.where(F.col("food_type") == "Vegan").count()
    with_end = "SELECT food_id FROM food_listings ORDER BY food_id DESC -- newest first\n;"
    ids = [r.food_id for r in run_query(spark, t, with_end).collect()]
    assert ids == sorted(ids, reverse=True)


def test_statements_that_write_are_refused(spark, odd_dir):
    from surplus_analytics.operators.adhoc import run_query

    t = read_tables(spark, odd_dir)
    spark.sql("CREATE TABLE IF NOT EXISTS adhoc_target (n BIGINT) USING parquet")
    for statement in (
        "DROP TABLE food_listings",
        "INSERT INTO adhoc_target VALUES (1)",
        "WITH x AS (SELECT 1L AS n) INSERT INTO adhoc_target SELECT n FROM x",
        "FROM food_listings INSERT INTO adhoc_target SELECT food_id",
        "SELECT 1) ; INSERT INTO adhoc_target VALUES (1",
    ):
        with pytest.raises(ParseException):
            run_query(spark, t, statement)
    assert spark.table("adhoc_target").isEmpty()
    spark.sql("DROP TABLE adhoc_target")


def test_shared_claim_counts_give_the_same_reports(spark, odd_dir):
    from surplus_analytics.operators import analyses as A
    from surplus_analytics.operators import reports as R

    t = read_tables(spark, odd_dir)
    shared = t.with_claims_by_food(A.claim_counts_by_food(t).checkpoint())
    for report in (
        A.claims_per_food_item,
        A.successful_claims_by_provider,
        A.claims_by_meal_type,
        A.unclaimed_listings,
        R.city_supply_demand,
        R.fulfilment_rate_by_provider_type,
    ):
        plain, reused = report(t), report(shared)
        assert plain.exceptAll(reused).isEmpty() and reused.exceptAll(plain).isEmpty(), report.__name__


def test_command_line_lists_and_runs_jobs(spark, small_dir, capsys):
    from surplus_analytics.__main__ import available_jobs, main

    jobs = available_jobs()
    assert {"providers_per_city", "apply_listing_changes", "stream_distinct_claims", "dashboard_refresh"} <= set(jobs)
    assert main(["list"]) == 0
    assert main(["total_listed", small_dir, "--show", "1"]) == 0
    assert "total_listed" in capsys.readouterr().out
    assert main(["provider_contacts_in_city", small_dir, "--set", "city=Nowhere"]) == 0
    assert "+----+-------+" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["total_listed", small_dir, "--set", "as_of=today"])


def test_dated_reports_can_use_the_current_date(spark):
    from datetime import date, timedelta

    from edge_fixture import LISTINGS, edge_tables
    from surplus_analytics import schema as S
    from surplus_analytics.operators import analyses as A

    day = lambda n: (date.today() + timedelta(days=n)).isoformat()
    rows = [(*LISTINGS[0][:3], day(n), *LISTINGS[0][4:]) for n in (-2, 2)]
    t = edge_tables(spark).replace(food_listings=spark.createDataFrame(rows, S.RAW_SCHEMAS[S.FOOD_LISTINGS]))
    assert A.total_available(t).first()[0] == 10
    assert A.expired_unclaimed(t.replace(claims=t.claims.limit(0))).count() == 1
