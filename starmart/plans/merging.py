"""Merge separately loaded stars, each with keys of its own, into one stored star.

Places and dates are matched by name and day, never by id. Members that the stored
star lacks get ids above every id that its members or facts use, and are
published before the merged facts. A marker for each merged star comes with the
facts, so a merge that was stopped, or is run again, adds no star twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.operators.dimensions import (
    DATE,
    DATE_ORDER,
    LOCATION,
    LOCATION_ORDER,
    Dimension,
    assign_keys,
    date_parts,
    new_members,
)
from starmart.operators.star import Star, facts_by, resum
from starmart.session import new_run_id
from starmart.sources.warehouse import DIMENSIONS, Warehouse

MERGED = "merged"  # marks a star, by its name, whose facts are in
OWN = ""  # origin of the members that the stored star had before


def _union(stars: dict[str, Star], table: str) -> DataFrame:
    columns = S.STAR_SCHEMAS[table].fieldNames()
    return reduce(DataFrame.unionAll, [star.table(table).select(F.lit(name).alias("star"), *columns)
                                       for name, star in stars.items()])


def _translation(members: DataFrame, table: DataFrame, dim: Dimension) -> DataFrame:
    """(star, old id, id in the stored star) of every member of the merged stars."""
    names = list(dim.lookup)
    kept = table.groupBy(*names).agg(F.min(dim.key).alias(f"_{dim.key}"))
    return members.join(kept, names).select("star", dim.key, f"_{dim.key}")


def merge_stars(wh: Warehouse, stars: dict[str, Star]) -> None:
    """Add the facts and members of ``stars``, by name, to the warehouse; names merged before are skipped.

    Members with exactly the same province and country, or day, become one. A
    fact without a member in its own star keeps none: that id becomes null.
    The order of the stars has no effect on anything but new ids.
    """
    stars = {name: star for name, star in stars.items() if name not in wh.committed_ids(MERGED)}
    if not stars:
        return
    load_id, own = new_run_id(), wh.star()
    used = own.pair_sums if own.pair_sums is not None else own.observation_fact
    places, dates = _union(stars, "location_dim"), _union(stars, "date_dim")

    def keyed(new: DataFrame, table: DataFrame, dim: Dimension, order) -> DataFrame:
        return assign_keys(new, table.select(dim.key).unionAll(used.select(dim.key)), dim, order)

    wh.write("location_dim", keyed(new_members(places, own.location_dim, LOCATION), own.location_dim, LOCATION, LOCATION_ORDER), load_id)
    wh.write("date_dim", keyed(date_parts(new_members(dates, own.date_dim, DATE)), own.date_dim, DATE, DATE_ORDER), load_id)
    added = wh.batch("location_dim", load_id)
    to_place = _translation(places, own.location_dim.unionByName(added), LOCATION)
    before = own.location_dim.join(wh.batches("member_origins"), "location_id", "left_anti")
    wh.write("member_origins", before.select("location_id", F.lit(OWN).alias("star")).unionAll(
        to_place.select("_location_id", "star")), load_id)
    wh.commit(load_id, DIMENSIONS)

    to_date = _translation(dates, wh.table("date_dim"), DATE)
    facts = (_union(stars, "observation_fact")
             .join(to_place, ["star", "location_id"], "left").join(to_date, ["star", "date_id"], "left")
             .select(F.col("_location_id").alias("location_id"), F.col("_date_id").alias("date_id"), *S.FACT_MEASURES))
    wh.replace_facts(facts, [], load_id, more=[(name, MERGED, None, None) for name in stars])


def merged_members(wh: Warehouse) -> DataFrame:
    """Every location member with the number of merged stars that held it, the stored one included, and its facts."""
    star = wh.star()
    sums = (resum(star.pair_sums, ["location_id"]) if star.pair_sums is not None
            else facts_by(star.observation_fact, ["location_id"]))
    held = wh.batches("member_origins").groupBy("location_id").agg(F.count_distinct("star").alias("held_by"))
    return (star.location_dim.join(held, "location_id", "left").join(sums, "location_id", "left")
            .select("location_id", "province_state", "country_region", F.coalesce("held_by", F.lit(1)).cast("long").alias("held_by"),
                    F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
                    *[F.coalesce(m, F.lit(0)).cast(S.SUM_TYPE).alias(m) for m in S.MEASURES]))
