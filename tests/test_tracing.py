"""Facts of one country: the id ranges that hold its places, and a scan that skips other countries."""

import tempfile

from starmart import schema as S
from starmart.operators.star import Star
from starmart.plans.tracing import country_facts, id_ranges
from starmart.sources.warehouse import Warehouse


def ranges(spark, ids, most=16):
    return id_ranges(spark.createDataFrame([(i,) for i in ids], "location_id long"), most=most)


def test_ranges_hold_every_id_and_are_cut_at_the_widest_gaps(spark):
    assert ranges(spark, []) == ranges(spark, [None]) == []
    assert ranges(spark, [5, None, 5]) == [(5, 5)]
    assert ranges(spark, [7, 1, 2, 3, 8, 100]) == [(1, 3), (7, 8), (100, 100)]
    assert ranges(spark, [7, 1, 2, 3, 8, 100], most=2) == [(1, 8), (100, 100)]
    assert ranges(spark, [-(2 ** 63), 0, 2 ** 63 - 1], most=2) == [(-(2 ** 63), -(2 ** 63)), (0, 2 ** 63 - 1)] \
        or ranges(spark, [-(2 ** 63), 0, 2 ** 63 - 1], most=2) == [(-(2 ** 63), 0), (2 ** 63 - 1, 2 ** 63 - 1)]


def rows_scanned(df, column):
    """Rows that the scans of files with this column hand on, once the result has been computed."""
    def scans(plan):
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return scans(plan.executedPlan())
        if name.endswith("QueryStageExec"):
            return scans(plan.plan())
        if name == "FileSourceScanExec":
            return [plan] if column in plan.schema().simpleString() else []
        children = plan.children()
        return [s for i in range(children.size()) for s in scans(children.apply(i))]
    return sum(s.metrics().apply("numOutputRows").value() for s in scans(df._jdf.queryExecution().executedPlan()))


def test_facts_of_other_countries_are_not_read(spark):
    places = spark.range(1, 201).selectExpr("id AS location_id", "concat('p', id) AS province_state",
                                            "concat('c', (id - 1) div 10) AS country_region")
    dates = spark.sql("SELECT 1L AS date_id, DATE '2020-03-01' AS full_date, 1 AS day, 3 AS month, 2020 AS year, 1 AS quarter")
    facts = spark.range(40_000).selectExpr(
        "id % 200 + 1 AS location_id", "1L AS date_id", *[f"CAST(id AS DECIMAL(18,4)) AS {m}" for m in S.FACT_MEASURES])
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="traced-"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # these few rows would fit one file
    try:
        wh.adopt(Star(places, dates, facts))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    found = country_facts(wh, "c3")
    assert len(found.collect()) == 2_000
    assert 2_000 <= rows_scanned(found, "confirmed") <= 12_000
    assert country_facts(wh, "nowhere").count() == 0
