"""Laws of the loads and the daily view, on generated small tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paths import folder
from vitalspark.operators import analytics as an
from vitalspark.operators import loads
from vitalspark.plans import catalog
from vitalspark.tables import Tables

KEYS = st.tuples(st.integers(1, 3), st.integers(1, 6))
ROWS = st.dictionaries(KEYS, st.one_of(st.none(), st.integers(0, 3000)), max_size=12)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def table(spark, rows, col="calories"):
    data = [(s, dt.date(2026, 1, d), v) for (s, d), v in rows.items()]
    return spark.createDataFrame(data, f"subject_id bigint, date date, {col} int")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@SLOW
@given(store=ROWS, batch=ROWS)
def test_loading_twice_equals_loading_once(spark, store, batch):
    s, b = table(spark, store), table(spark, batch)
    once = loads.upsert(s, b)
    assert rows_of(loads.upsert(once, b)) == rows_of(once)


@SLOW
@given(store=ROWS, batch=ROWS)
def test_inserted_plus_updated_is_the_batch(spark, store, batch):
    s, b = table(spark, store), table(spark, batch)
    counts = loads.upsert_counts(s, b, "t").collect()
    assert sum(r["inserted"] + r["updated"] for r in counts) == len(batch)
    assert sum(r["inserted"] for r in counts) == len(set(batch) - set(store))


@SLOW
@given(n=ROWS, a=ROWS, b=ROWS)
def test_daily_view_keys_are_the_union_of_its_inputs(spark, n, a, b):
    from vitalspark.schemas import BODY_MEASURES, NUTRIENTS
    nut = table(spark, n)
    for c in (*NUTRIENTS, "meal_count"):
        nut = nut.withColumn(c, F.lit(None).cast("double"))
    act = table(spark, a, "calories_burned")
    for c in ("distance", "steps", "activity_count"):
        act = act.withColumn(c, F.lit(None).cast("int"))
    body = table(spark, b, "bmr_kcal")
    for c in BODY_MEASURES:
        if c != "bmr_kcal":
            body = body.withColumn(c, F.lit(None).cast("double"))
    out = an.daily_health(nut, act, body)
    keys = {(r["subject_id"], r["date"].day) for r in out.collect()}
    assert keys == set(n) | set(a) | set(b)
    assert out.count() == len(keys)


def test_partitioning_does_not_change_results(spark):
    t = Tables(spark, folder("sf0.001"))
    base = rows_of(an.daily_health(t.nutrition_store, t.activity_store, t.body_store))
    spread = an.daily_health(t.nutrition_store.repartition(7), t.activity_store.repartition(3),
                             t.body_store.repartition(5, "date"))
    assert rows_of(spread) == base


def test_a_subjects_rows_do_not_depend_on_other_subjects(spark):
    t = Tables(spark, folder("sf0.001"))
    every = catalog.nutrition_daily(spark, folder("sf0.001"))
    subject = every.select("subject_id").first()[0]
    alone = catalog.daily.nutrition_daily(t.export_files.where(F.col("subject_id") == subject),
                                          t.meal_log.where(F.col("subject_id") == subject))
    assert rows_of(alone) == rows_of(every.where(F.col("subject_id") == subject))
