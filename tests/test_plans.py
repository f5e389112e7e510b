"""Plan shape: no Python evaluation, filters in the scans, pruned columns, one scan per profile."""

from __future__ import annotations

import re

import pytest

from panenlake.plans import gold, profiles, regional, silver, weather
from tests.conftest import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize(
    "query",
    [
        regional.productivity_by_region, regional.rank_districts_by_yield, gold.gold_from_forecasts,
        weather.weather_yield_regression, weather.weather_yield_correlation, regional.late_reports,
        regional.current_plot_harvest, profiles.null_profile,
    ],
)
def test_no_python_in_plan(spark, sf01, query):
    text = plan_text(query(spark, sf01))
    assert not any(node in text for node in PYTHON_NODES)


def test_landing_filters_reach_the_scan(spark, sf01):
    from panenlake.sources import landing as parse
    from panenlake.sources.tables import landing_lines

    text = plan_text(parse.land_long(landing_lines(spark, sf01)))
    assert "StringContains(file_path,/harvest_)" in text


def test_forecast_revisions_reads_only_needed_columns(spark, sf01):
    text = plan_text(gold.forecast_revisions(spark, sf01))
    assert "ReadSchema: struct<forecast_id:bigint,report_id:bigint,estimate_ton:double,issued_at:timestamp>" in text


def test_heavy_hitters_prune_to_two_columns(spark, sf01):
    text = plan_text(regional.heavy_hitter_districts(spark, sf01))
    assert "ReadSchema: struct<report_id:bigint,kabupaten_kota:string>" in text


@pytest.mark.parametrize("query", [profiles.null_profile, profiles.describe_columns, silver.cleaning_funnel])
def test_profiles_scan_once(spark, sf01, query):
    scans = re.findall(r"^\(\d+\) Scan parquet", plan_text(query(spark, sf01)), flags=re.MULTILINE)
    assert len(scans) == 1


def test_grouping_has_partial_aggregation(spark, sf01):
    text = plan_text(regional.production_by_region(spark, sf01))
    assert text.count("HashAggregate") >= 2


def test_inventory_uses_no_python(spark, sf01):
    from panenlake.sources import landing as parse
    from panenlake.sources.tables import landing_lines

    text = plan_text(parse.file_inventory(landing_lines(spark, sf01)))
    assert not any(node in text for node in PYTHON_NODES)
