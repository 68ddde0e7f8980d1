"""Physical plans stay native and shuffle-aware: no Python UDFs, no Cartesian products,
top-k without a full sort, filters pushed into the Parquet scans."""

import contextlib
import io

import pytest

from surplus_analytics.operators import analyses as A
from surplus_analytics.operators import search as L
from surplus_analytics.plans import quality, reporting
from surplus_analytics.sources.tables import read_tables

REPORTS = [
    name
    for name in dir(reporting)
    if not name.startswith("_") and callable(getattr(reporting, name)) and name not in {
        "read_tables", "busiest_provider_city",
    } and getattr(reporting, name).__module__ == reporting.__name__
]


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_have_no_python_udf_or_cartesian_product(spark, small_dir, name):
    text = plan_text(getattr(reporting, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


@pytest.mark.parametrize("name", ["describe_columns", "null_counts", "distinct_counts", "duplicate_count"])
def test_profiles_have_no_python_udf(spark, small_dir, name):
    text = plan_text(getattr(quality, name)(spark, small_dir))
    assert "EvalPython" not in text and "CartesianProduct" not in text


def test_top_k_does_not_sort_everything(spark, small_dir):
    t = read_tables(spark, small_dir)
    text = plan_text(A.claims_per_food_item(t, limit=10))
    assert "TakeOrderedAndProject" in text


def test_search_filters_reach_the_scan(spark, small_dir):
    t = read_tables(spark, small_dir)
    text = plan_text(L.filtered_listings(t, city="Ashford", food_type="Vegan", provider="Corner Market"))
    assert "EqualTo(location,Ashford)" in text and "EqualTo(food_type,Vegan)" in text
    assert "EqualTo(name,Corner Market)" in text


def test_scans_read_only_needed_columns(spark, small_dir):
    t = read_tables(spark, small_dir)
    text = plan_text(A.food_type_counts(t))
    assert "ReadSchema: struct<food_type:string>" in text


def test_claims_are_aggregated_before_joining(spark, small_dir):
    t = read_tables(spark, small_dir)
    plan = plan_text(A.successful_claims_by_provider(t))
    # The completed-claims filter reaches the claims scan, which reads two columns only.
    assert "EqualTo(status,Completed)" in plan
    assert "ReadSchema: struct<food_id:bigint,status:string>" in plan
    assert "partial_count(1)" in plan
