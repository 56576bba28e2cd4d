"""Physical plans of the reports: no Python evaluation, and facts never reach a single task unaggregated."""

import pytest

from starmart import jobs

REPORTS = [
    "daily_confirmed", "top_confirmed", "deaths_by_country", "deaths_share", "top_fatality_rate",
    "top_recovered", "country_list", "country_profile", "country_card", "country_profiles_all",
    "country_cards_all", "global_kpis", "bound_country_query", "country_summary",
    "fatality_rate_all_countries", "recovery_rate_by_country", "countries_above_floor",
    "country_confirmed_share", "province_totals", "country_daily_series", "running_confirmed_by_country",
    "totals_by_month", "totals_by_quarter", "top_countries_by_quarter", "clean_feed", "quarantine_feed_rows",
    "feed_quality_by_file", "feed_country_totals", "reconcile_all_measures", "star_integrity_check",
    "orphan_facts", "approx_confirmed_quantiles_by_country", "approx_heavy_countries",
    "forecast_confirmed_by_country",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def nodes(text):
    out = []
    for line in text.splitlines():
        if not line.strip():
            continue
        stripped = line.lstrip(" :|")
        indent = len(line) - len(stripped)
        out.append((indent, stripped.lstrip("+- ").strip()))
    return out


def unaggregated_paths_to_facts(text):
    """Single-partition exchanges with a path down to the fact scan that has no aggregate on it."""
    items = nodes(text)
    bad = []
    for i, (indent, name) in enumerate(items):
        if not name.startswith("Exchange SinglePartition"):
            continue
        stack = [(indent, False)]
        for depth, child in items[i + 1:]:
            if depth <= indent:
                break
            while stack and stack[-1][0] >= depth:
                stack.pop()
            aggregated = (stack[-1][1] if stack else False) or "Aggregate" in child or "TakeOrdered" in child
            if "observation_fact" in child and "Scan" in child and not aggregated:
                bad.append(name)
            stack.append((depth, aggregated))
    return bad


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", REPORTS)
def test_plan_is_jvm_only_and_pre_aggregated(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    text = plan_text(df)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert python_node not in text
    assert unaggregated_paths_to_facts(text) == []


def test_checker_flags_a_global_window_over_facts(spark, folder):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    facts = jobs.star(spark, folder).observation_fact
    bad = facts.withColumn("n", F.row_number().over(Window.orderBy("confirmed")))
    assert unaggregated_paths_to_facts(plan_text(bad)) != []


def test_profile_filter_reaches_the_dimension_scan(spark, folder):
    text = jobs.country_profile(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(country_region), EqualTo(country_region,Valdoria)" in text
