"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds one Parquet table per name: ``feed_rows`` (raw feed lines,
every field as text), ``feed_files`` (the delivery manifest) and the star as
earlier loads left it (``location_dim``, ``date_dim``, ``observation_fact``).
Jobs that write (loads, exports, stored copies) keep their output below the
shared folder named by ``spark.checkpoint.dir``, in a new folder per run, and
never write into the input folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.operators import approx, clean as C, dimensions as D, forecast as FC
from starmart.operators.star import Star, read_star
from starmart.plans import corrections as K, export as X, feed_reports as FR, integrity as I, load as L, reports as R, tracing as T
from starmart.session import lasting_folder, run_folder
from starmart.sources.staging import read_staged_feed, write_staged_feed
from starmart.sources.warehouse import Warehouse, publish_star

# Parameters the jobs use unless a caller passes others.
DEFAULT_COUNTRY = "Valdoria"
DEFAULT_POSITION = 1


def feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed lines, every field as text."""
    return spark.read.parquet(f"{folder}/feed_rows.parquet")


def feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery manifest: one row per delivery of a feed file."""
    return spark.read.parquet(f"{folder}/feed_files.parquet")


def star(spark: SparkSession, folder: str) -> Star:
    """The star as earlier loads left it."""
    return read_star(spark, folder)


def clean(spark: SparkSession, folder: str, notes: bool = True) -> DataFrame:
    """The feed's staged rows, with their notes or without."""
    return C.clean_feed(feed_rows(spark, folder), notes=notes)


# Cleaning and feed accounting.
def clean_feed(spark, folder):
    """Raw feed lines as staged rows (copies once, bad dates dropped, bad files rejected)."""
    return clean(spark, folder)


def valid_row_count(spark, folder):
    """Number of feed lines that survive cleaning."""
    return C.valid_row_count(feed_rows(spark, folder))


def parse_observation_dates(spark, folder):
    """Each distinct raw date text with the calendar day the load uses."""
    return C.parse_observation_dates(feed_rows(spark, folder))


def quarantine_feed_rows(spark, folder):
    """Every line the load leaves out, with the reason, written as its own table."""
    path = f"{run_folder(spark, 'quarantine')}/quarantine"
    C.quarantine_feed_rows(feed_rows(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def measure_parse_failures(spark, folder):
    """Measure texts that are neither numbers nor missing-value tokens."""
    return C.measure_parse_failures(feed_rows(spark, folder))


def feed_quality_by_file(spark, folder):
    """Per delivered file: lines kept and dropped by reason, and rejection."""
    return C.feed_quality_by_file(feed_rows(spark, folder), feed_files(spark, folder))


def write_staged_csv(spark, folder):
    """The clean feed written as staged header CSV and read back."""
    path = f"{run_folder(spark, 'staged')}/staged"
    write_staged_feed(clean(spark, folder), path)
    return read_staged_feed(spark, path)


# Feed previews and delivery audits.
def feed_daily_confirmed(spark, folder):
    """Clean rows and confirmed total per observed day, to preview a batch before loading."""
    return FR.feed_daily_confirmed(clean(spark, folder, notes=False))


def feed_country_totals(spark, folder):
    """Clean rows and measure sums per exact country of the feed, before loading."""
    return FR.feed_country_totals(clean(spark, folder, notes=False))


def redelivered_files(spark, folder):
    """Files delivered more than once, with first and last delivery times."""
    return FR.redelivered_files(feed_files(spark, folder))


def feed_manifest_check(spark, folder):
    """Files listed without data lines, and files with lines but missing from the manifest."""
    return FR.feed_manifest_check(feed_rows(spark, folder), feed_files(spark, folder))


def repeated_feed_lines(spark, folder):
    """Groups of lines in one file that repeat the same content under different line numbers."""
    return FR.repeated_feed_lines(feed_rows(spark, folder))


def late_feed_rows(spark, folder):
    """Clean lines observing a day more than seven days before their file's nominal date."""
    return FR.late_feed_rows(clean(spark, folder, notes=False), feed_files(spark, folder))


# Reports over the star.
def daily_confirmed(spark, folder):
    """Worldwide confirmed per observed day, for the trend chart."""
    return R.daily_confirmed(star(spark, folder))


def top_confirmed(spark, folder):
    """The ten countries with the most confirmed cases."""
    return R.top_confirmed(star(spark, folder))


def deaths_by_country(spark, folder):
    """Every country's deaths, highest first, ranked."""
    return R.deaths_by_country(star(spark, folder))


def deaths_share(spark, folder):
    """Top five countries by deaths plus a remainder slice, with shares, for the donut chart."""
    return R.deaths_share(star(spark, folder))


def top_fatality_rate(spark, folder):
    """Ten highest deaths per 100 confirmed among countries above 50,000 confirmed."""
    return R.top_fatality_rate(star(spark, folder))


def top_recovered(spark, folder):
    """The ten countries with the most recoveries."""
    return R.top_recovered(star(spark, folder))


def country_list(spark, folder):
    """Sorted, numbered list of the countries of the location dimension."""
    return R.country_list(star(spark, folder))


def member_at_position(spark, folder, position: int = DEFAULT_POSITION):
    """The country at a 1-based position of the country list; none out of range."""
    return R.member_at_position(star(spark, folder), position)


def country_profile(spark, folder, country: str = DEFAULT_COUNTRY):
    """One country's totals and recovery rate."""
    return R.country_profile(star(spark, folder), country)


def country_card(spark, folder, position: int = DEFAULT_POSITION):
    """The display text of the profile at a country list position."""
    return R.country_card(star(spark, folder), position)


def country_profiles_all(spark, folder):
    """The profile of every country with facts, for a batch export."""
    return R.country_profiles_all(star(spark, folder))


def country_cards_all(spark, folder):
    """Display cards for every list position whose country has facts."""
    return R.country_cards_all(star(spark, folder))


def global_kpis(spark, folder):
    """Worldwide totals over every fact, for the headline tiles."""
    return R.global_kpis(star(spark, folder))


def bound_country_query(spark, folder, country: str = DEFAULT_COUNTRY):
    """A country's sums from SQL over the star, the country passed as a bound parameter."""
    return R.bound_country_query(spark, star(spark, folder), country)


def query_star(spark, folder, statement: str = R.MONTHS_ABOVE_FLOOR, args: dict | None = None):
    """Any SQL statement over the star with bound parameters; by default a country's months above a floor."""
    return R.query_star(spark, star(spark, folder), statement, args or {
        "from_day": dt.date(2020, 3, 15), "to_day": dt.date(2020, 5, 10), "left_out": "Côte d'Ambrelle", "floor": 1000.5})


def current_country_totals(spark, folder):
    """Each country's latest totals, reading the measures as running totals."""
    return R.current_country_totals(star(spark, folder))


def country_summary(spark, folder):
    """One row per country: totals, both rates, both ranks and its share of deaths."""
    return R.country_summary(star(spark, folder))


def fatality_rate_all_countries(spark, folder):
    """Deaths per 100 confirmed for every country, no floor and no limit."""
    return R.fatality_rate_all_countries(star(spark, folder))


def recovery_rate_by_country(spark, folder):
    """Recoveries per 100 confirmed for every country, 0 unless confirmed is positive."""
    return R.recovery_rate_by_country(star(spark, folder))


def countries_above_floor(spark, folder):
    """Countries whose confirmed total is strictly above 50,000."""
    return R.countries_above_floor(star(spark, folder))


def country_confirmed_share(spark, folder):
    """Each country's share of all confirmed cases."""
    return R.country_confirmed_share(star(spark, folder))


def province_totals(spark, folder):
    """Totals per province within each country."""
    return R.province_totals(star(spark, folder))


def country_daily_series(spark, folder):
    """Per country and day totals, the series behind per-country trend charts."""
    return R.country_daily_series(star(spark, folder))


def running_confirmed_by_country(spark, folder):
    """Cumulative confirmed per country over its observed days."""
    return R.running_confirmed_by_country(star(spark, folder))


def totals_by_month(spark, folder):
    """Worldwide totals per calendar month."""
    return R.totals_by_month(star(spark, folder))


def totals_by_quarter(spark, folder):
    """Worldwide totals per calendar quarter."""
    return R.totals_by_quarter(star(spark, folder))


def top_countries_by_quarter(spark, folder):
    """The three countries with the most confirmed in each quarter."""
    return R.top_countries_by_quarter(star(spark, folder))


def country_weekly_confirmed(spark, folder):
    """Each country's confirmed per calendar week, with the week before and the change."""
    return R.country_weekly_confirmed(star(spark, folder))


def province_confirmed_share(spark, folder):
    """Each province's share of its country's confirmed total."""
    return R.province_confirmed_share(star(spark, folder))


# Approximate statistics and the forecast.
def approx_distinct_locations_by_country(spark, folder):
    """Estimated number of distinct provinces per country of the feed."""
    return approx.approx_distinct_locations_by_country(clean(spark, folder, notes=False))


def approx_confirmed_quantiles_by_country(spark, folder):
    """Approximate median and 90th percentile of per-fact confirmed per country."""
    return approx.approx_confirmed_quantiles_by_country(star(spark, folder))


def approx_heavy_countries(spark, folder):
    """Countries sending at least 1% of the clean lines, with estimated counts, in one pass."""
    return approx.approx_heavy_countries(clean(spark, folder, notes=False))


def forecast_confirmed_by_country(spark, folder):
    """Each country's daily confirmed for the next seven days."""
    return FC.forecast_confirmed_by_country(star(spark, folder))


def backtest_forecast(spark, folder, horizon: int = 14):
    """The forecast of the last days, made without them, beside what was observed."""
    return FC.backtest_forecast(star(spark, folder), horizon)


def nowcast_daily_confirmed(spark, folder, max_delay: int = 31):
    """Reported and finally expected confirmed of each day, late lines considered."""
    return FR.nowcast_daily_confirmed(clean(spark, folder, notes=False), feed_files(spark, folder), max_delay)


# Integrity and reconciliation.
def reconcile_totals(spark, folder):
    """Confirmed total of the clean feed against the fact table as given."""
    return I.reconcile(clean(spark, folder, notes=False), star(spark, folder).observation_fact, ["confirmed"])


def reconcile_all_measures(spark, folder):
    """Each measure's clean feed total against the fact table as given."""
    return I.reconcile(clean(spark, folder, notes=False), star(spark, folder).observation_fact)


def star_integrity_check(spark, folder):
    """Counts of orphan facts, duplicate members, negative measures and repeated facts."""
    return I.star_integrity_check(star(spark, folder))


def orphan_facts(spark, folder):
    """Fact keys without a dimension member, with their facts and confirmed."""
    return I.orphan_facts(star(spark, folder))


def duplicate_fact_rows(spark, folder):
    """Fact rows stored more than once, with the number of copies."""
    return I.duplicate_fact_rows(star(spark, folder))


# Dimension maintenance and loads.
def new_location_members(spark, folder):
    """Place pairs of the clean feed the location dimension lacks."""
    new = D.new_members(D.place_candidates(clean(spark, folder, notes=False)), star(spark, folder).location_dim, D.LOCATION)
    return new.select("province_state", "country_region")


def new_date_members(spark, folder):
    """Dates of the clean feed the date dimension lacks, with calendar parts."""
    new = D.new_members(D.date_candidates(clean(spark, folder, notes=False)), star(spark, folder).date_dim, D.DATE)
    return D.date_parts(new)


def fact_key_lookup(spark, folder):
    """Each clean row's surrogate keys in the current dimensions, null on a miss."""
    s = star(spark, folder)
    return D.lookup_keys(clean(spark, folder, notes=False), s.location_dim, s.date_dim).select(
        "source_file", "line_number", "location_id", "date_id")


def _loaded_warehouse(spark, folder, job: str) -> Warehouse:
    wh = Warehouse(spark, run_folder(spark, job), base=star(spark, folder))
    L.load_feed(wh, feed_rows(spark, folder))
    return wh


def etl_feed_to_star(spark, folder):
    """Whole load of the feed into the star; one row per appended fact."""
    return L.loaded_rows(_loaded_warehouse(spark, folder, "etl"))


def location_dim_after_load(spark, folder):
    """The location dimension after a load of the feed into the star."""
    return _loaded_warehouse(spark, folder, "etl").table("location_dim")


def date_dim_after_load(spark, folder):
    """The date dimension after a load of the feed into the star."""
    return _loaded_warehouse(spark, folder, "etl").table("date_dim")


def _star_summary(s: Star) -> DataFrame:
    facts = (s.observation_fact.join(s.location_dim, "location_id", "left")
             .join(s.date_dim.select("date_id", "full_date"), "date_id", "left"))
    keys = ["province_state", "country_region", "full_date"]
    return facts.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("fact_rows"),
                                    *[F.sum(m).cast(S.SUM_TYPE).alias(m) for m in S.MEASURES])


def load_star_batch(spark, folder):
    """Facts old and new summarised by place and date after a load."""
    return _star_summary(_loaded_warehouse(spark, folder, "etl").star())


def daily_confirmed_after_load(spark, folder):
    """The daily trend as it reads once the feed is loaded."""
    return R.daily_confirmed(_loaded_warehouse(spark, folder, "etl").star())


def top_confirmed_after_load(spark, folder):
    """The top-ten ranking as it reads once the feed is loaded."""
    return R.top_confirmed(_loaded_warehouse(spark, folder, "etl").star())


def reconcile_after_load(spark, folder):
    """Each measure's clean-feed total against what the load added to the facts."""
    base = star(spark, folder)
    wh = _loaded_warehouse(spark, folder, "etl")
    return I.reconcile(clean(spark, folder, notes=False), wh.table("observation_fact"), baseline=base.observation_fact)


def _initial(spark, folder) -> Warehouse:
    wh = L.fresh_warehouse(spark, run_folder(spark, "initial"))
    L.load_feed(wh, feed_rows(spark, folder))
    return wh


def initial_load(spark, folder):
    """The feed loaded into an empty star, summarised by place and date."""
    return _star_summary(_initial(spark, folder).star())


def reconcile_initial_load(spark, folder):
    """Clean feed totals against a warehouse freshly loaded from that feed."""
    return I.reconcile(clean(spark, folder, notes=False), _initial(spark, folder).table("observation_fact"))


def resume_interrupted_load(spark, folder, files_per_wave: int = 4):
    """A file-by-file load stopped after its first group and restarted; one row per file."""
    wh = Warehouse(spark, run_folder(spark, "resume"), base=star(spark, folder))
    feed, files = feed_rows(spark, folder), feed_files(spark, folder)
    L.load_in_waves(wh, feed, files, files_per_wave=files_per_wave, stop_after=1)
    L.load_in_waves(wh, feed, files, files_per_wave=files_per_wave)
    return wh.file_ledger().select("source_file", "status", "facts_appended")


def replay_daily_loads(spark, folder):
    """The feed loaded day by day in delivery order; members with the day that added them."""
    wh = Warehouse(spark, run_folder(spark, "replay"), base=star(spark, folder))
    return L.replay_daily_loads(wh, feed_rows(spark, folder), feed_files(spark, folder))


def load_audit_by_day(spark, folder):
    """What each daily load of the feed added: facts, new members and rejected files."""
    wh = Warehouse(spark, run_folder(spark, "replay"), base=star(spark, folder))
    L.replay_daily_loads(wh, feed_rows(spark, folder), feed_files(spark, folder))
    return L.load_audit(wh)


def compact_stored_star(spark, folder):
    """The star after daily loads whose many small batches were merged, summarised by place and date."""
    wh = Warehouse(spark, run_folder(spark, "compact"), base=star(spark, folder))
    L.replay_daily_loads(wh, feed_rows(spark, folder), feed_files(spark, folder))
    wh.compact()
    return _star_summary(wh.star())


def reload_days(spark, folder, from_day: str = "2020-05-01", to_day: str = "2020-06-15"):
    """The star after a span of days was loaded anew from the feed, summarised by place and date."""
    wh = Warehouse(spark, run_folder(spark, "reload"))
    return _star_summary(K.reload_days(wh, star(spark, folder), clean(spark, folder, notes=False), from_day, to_day))


def withdraw_files(spark, folder, prefix: str = "northgate/"):
    """The star after a load whose files with a name that begins with ``prefix`` were taken back."""
    wh = _loaded_warehouse(spark, folder, "withdrawn")
    K.withdraw_files(wh, wh.file_ledger().where(F.col("source_file").startswith(prefix)))
    return _star_summary(wh.star())


def merge_place_variants(spark, folder):
    """Location members after merging those that differ in case, outer spaces or Unicode form alone."""
    wh = Warehouse(spark, run_folder(spark, "merged_places"))
    wh.adopt(star(spark, folder))
    return K.merge_place_variants(wh)


def maintain_report_sums(spark, folder, from_day: str = "2020-05-01", to_day: str = "2020-06-15"):
    """The stored sums by country and day after daily loads, a corrected span, merged places and a repeated load.

    The dashboard and the worldwide totals are then saved from the sums alone.
    """
    wh = Warehouse(spark, run_folder(spark, "report_sums"))
    wh.adopt(star(spark, folder))
    feed, files = feed_rows(spark, folder), feed_files(spark, folder)
    L.replay_daily_loads(wh, feed, files)
    K.reload_days(wh, wh.star(), clean(spark, folder, notes=False), from_day, to_day)
    K.merge_place_variants(wh)
    L.replay_daily_loads(wh, feed, files)
    X.export_reports(wh.star(), X.ReportStore(spark, wh.path("reports")))
    return R.stored_country_days(wh.star())


def refresh_dashboard(spark, folder):
    """Load the feed into the lasting warehouse of these tables, check it, and save the reports on it."""
    root = lasting_folder(spark, "warehouse", folder)
    L.refresh_warehouse(Warehouse(spark, root), star(spark, folder), feed_rows(spark, folder))
    store = X.ReportStore(spark, lasting_folder(spark, "refreshed_dashboard", folder))
    return X.save_dashboard(Warehouse(spark, root).star(), store)


def trace_country_facts(spark, folder, country: str = DEFAULT_COUNTRY):
    """Every fact of one country with the file and line that brought it, from the lasting warehouse of these tables."""
    wh = Warehouse(spark, lasting_folder(spark, "warehouse", folder))
    L.refresh_warehouse(wh, star(spark, folder), feed_rows(spark, folder))
    return T.country_facts(wh, country)


# Stored copies and exports.
def warehouse_roundtrip(spark, folder):
    """The star stored as committed Parquet tables and read back; the facts as read."""
    s = star(spark, folder)
    wh = publish_star(spark, s, run_folder(spark, "stored_star"), "initial")
    return wh.table("observation_fact")


def dashboard_reports(spark, folder):
    """The batch dashboard: each report saved as its own table, all rows in one long table."""
    store = X.ReportStore(spark, lasting_folder(spark, "dashboard", folder))
    return X.save_dashboard(star(spark, folder), store)


def web_page_snapshot(spark, folder, country: str = DEFAULT_COUNTRY):
    """The web page data for one country: totals, four chart reports and the profile."""
    return X.web_page_snapshot(star(spark, folder), country)


def export_reports(spark, folder):
    """Save every dashboard and web page report as its own table; rows saved per report."""
    store = X.ReportStore(spark, lasting_folder(spark, "exports", folder))
    return X.export_reports(star(spark, folder), store)
