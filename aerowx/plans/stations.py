"""Jobs over the station table and the positions' nearest station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerowx.functions import callsign
from aerowx.operators import sites as st
from aerowx.plans import inputs
from aerowx.sources.tables import read_table


def station_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site list positions are matched against: stations with usable airport points."""
    return inputs.sites(spark, tables_dir)


def station_point_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from each station's airport point to its weather city point."""
    return st.station_point_offset(read_table(spark, tables_dir, inputs.STATIONS))


def site_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from every position to each of the three leading sites."""
    leading = st.leading_sites(inputs.sites(spark, tables_dir), 3)
    return st.site_distances(inputs.raw_positions(spark, tables_dir), leading)


def nearest_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each position labelled with its nearest station, that station's city and the distance."""
    pos = inputs.positions(spark, tables_dir)
    return pos.select("line_no", "ac_index", "flight", "lat", "lon", "station_id", "city", "distance_km")


def pairwise_site_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions labelled among the three leading sites by the legacy pairwise rule."""
    labelled = st.pairwise_site_label(inputs.raw_positions(spark, tables_dir), inputs.sites(spark, tables_dir))
    return labelled.select("line_no", "ac_index", "station_id", "city")


def shared_city_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities served by two or more stations, with the sorted station ids."""
    stations = read_table(spark, tables_dir, inputs.STATIONS)
    grouped = stations.groupBy("city").agg(
        F.count(F.lit(1)).alias("stations"), F.array_sort(F.collect_list("station_id")).alias("station_ids")
    )
    return grouped.filter(F.col("stations") >= 2)


def silent_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose city never received a reading with a usable time."""
    heard = inputs.readings(spark, tables_dir).filter(F.col("weather_time").isNotNull()).select("city").distinct()
    stations = read_table(spark, tables_dir, inputs.STATIONS).select("station_id", "city")
    return stations.join(heard, "city", "left_anti").select("station_id", "city")


def station_traffic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, positions whose nearest station it is and their distinct callsigns."""
    pos = inputs.positions(spark, tables_dir).filter(F.col("station_id").isNotNull())
    counts = pos.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("positions"), F.count_distinct(callsign(F.col("flight"))).alias("flights")
    )
    stations = read_table(spark, tables_dir, inputs.STATIONS).select("station_id", "city")
    return stations.join(counts, "station_id", "left").select(
        "station_id", "city",
        F.coalesce("positions", F.lit(0)).cast("bigint").alias("positions"),
        F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
    )


def top_busy_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stations with the most positions nearest to them, ranked."""
    top = station_traffic_counts(spark, tables_dir).orderBy(F.desc("positions"), "station_id").limit(10)
    rank = F.row_number().over(Window.orderBy(F.desc("positions"), "station_id"))
    return top.select(rank.cast("int").alias("rank"), "station_id", "city", "positions")
