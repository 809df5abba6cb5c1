"""The physical plans have the shape the library is designed for."""

from aerowx.plans import enrichment, reports, stations
from tests.conftest import data_dir


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_python_and_no_pairwise_join(spark):
    plan = executed(enrichment.enrich_flights(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan
    assert "BroadcastHashJoin" in plan
    assert "city" in plan and "_band_bucket" in plan


def test_flagship_reads_only_needed_columns(spark):
    df = enrichment.enrich_flights(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Lines are read with at most their number (used to spread them over cores) and text.
    assert ("ReadSchema: struct<value:string>" in plan) or ("ReadSchema: struct<line_no:bigint,value:string>" in plan)
    assert "ReadSchema: struct<value:binary>" in plan


def test_labelling_small_site_lists_needs_no_join(spark):
    plan = executed(stations.nearest_station(spark, data_dir("sf0.001")))
    assert "Join" not in plan


def test_hourly_weather_aggregates_map_side(spark):
    plan = executed(reports.city_weather_hourly(spark, data_dir("sf0.001")))
    assert plan.count("HashAggregate") >= 2
