"""Physical plans: no Python outside report decoding, no all-pairs joins,
filters and column lists reaching the Parquet scans."""

import contextlib
import io

import pytest

from paths import folder
from vitalspark.operators import analytics as an
from vitalspark.plans import catalog
from vitalspark.tables import Tables

# Queries that write files when called; their plans are checked through the
# operators they are built from.
WRITERS = {"refresh_nutrition", "refresh_activity", "refresh_body", "refresh_labs", "refresh_tables",
           "upsert_nutrition_daily", "upsert_activity_daily", "upsert_body_daily", "stage_snapshot",
           "health_export", "rebuild_nutrition_history", "report_pages_scan"}
QUERIES = sorted(n for n in dir(catalog) if not n.startswith("_") and callable(getattr(catalog, n))
                 and getattr(getattr(catalog, n), "__module__", "") == catalog.__name__
                 and n not in WRITERS and n != "output_folder")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_is_native_and_has_no_all_pairs_join(spark, name):
    text = plan(getattr(catalog, name)(spark, folder("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_date_range_reaches_the_scans(spark):
    t = Tables(spark, folder("sf0.001"))
    rows = an.daily_in_range(an.daily_health(t.nutrition_store, t.activity_store, t.body_store),
                             "2025-06-01", "2025-06-30")
    text = plan(rows)
    assert text.count("PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-06-01)") == 3


def test_scans_read_only_needed_columns(spark):
    text = plan(catalog.calorie_anomalies(spark, folder("sf0.001")))
    assert "ReadSchema: struct<subject_id:bigint,calories:int>" in text


def test_daily_view_shuffles_once(spark):
    text = plan(catalog.daily_health(spark, folder("sf0.001")))
    assert text.count("Exchange (") == 1 and "SortMergeJoin" not in text


@pytest.mark.parametrize("name", ["latest_abnormal", "daily_preview"])
def test_top_k_is_cut_before_the_shuffle(spark, name):
    text = plan(getattr(catalog, name)(spark, folder("sf0.001")))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("name", ["nutrition_daily", "activity_daily", "activity_by_type", "body_latest_per_day"])
@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_only_daily_sums_are_shuffled(spark, name, threshold):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        tree = plan(getattr(catalog, name)(spark, folder("sf0.001"))).split("\n\n")[0].splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    scan = next(i for i, line in enumerate(tree) if "Scan parquet" in line)
    above = tree[max(i for i in range(scan) if "Exchange" in tree[i]):scan]
    assert any("Aggregate" in line for line in above)
    # A small list of newest files filters the rows before they are summed.
    assert any("BroadcastHashJoin" in line for line in above) == (threshold != "-1")
