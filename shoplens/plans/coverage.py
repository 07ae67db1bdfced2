"""Where buyers live and how far they are from sellers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import EARTH_RADIUS_KM, haversine_km
from shoplens.plans.features import HAVERSINE_SQL
from shoplens.plans.tables import catalog
from shoplens.session import checkpoint_dir
from shoplens.sources.clean import CLEAN_TABLES_SQL

NEARBY_KM = 100.0
AXES = ("x", "y", "z")


def _within(places: DataFrame, sellers: DataFrame, radius_km: float, nearby_km: float) -> DataFrame:
    """Per place, ``km`` to the nearest seller and the number ``nearby``, for places with a seller within ``radius_km``.

    Positions are points on a ball cut into cubes as wide as the radius, so
    only neighbouring cubes are compared, at the poles and the date line too.
    """
    width = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2) * (1 + 1e-9)

    def cubes(rows: DataFrame) -> DataFrame:
        lat, lng = F.radians("lat"), F.radians("lng")
        point = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
        return rows.withColumns({axis: F.floor(value / width) for axis, value in point.items()})

    around = cubes(places)
    for axis in AXES:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    there = cubes(sellers).select(*AXES, F.col("lat").alias("seller_lat"), F.col("lng").alias("seller_lng"), "sellers")
    km = haversine_km(*[F.col(c) for c in ("lat", "lng", "seller_lat", "seller_lng")])
    return (around.join(there, [*AXES]).withColumn("km", km).where(F.col("km") <= radius_km)
            .groupBy("zip_code_prefix").agg(F.min("km").alias("km"), F.sum(F.when(F.col("km") <= nearby_km, F.col("sellers"))).alias("nearby")))


def seller_coverage_map(spark: SparkSession, base: str, nearby_km: float = NEARBY_KM) -> DataFrame:
    """Orders, distance to the nearest seller and sellers nearby for every zip prefix with a position.

    The nearest seller is looked for within ``nearby_km`` first, and then, for
    places without one, within twice the distance, up to the other side of the earth.
    Sellers of one prefix share its position and count as one point with a weight.
    """
    t = catalog(spark, base)
    places = t.geolocation.select(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
                                  F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng")).dropna()
    sellers = (t.sellers.groupBy(F.col("seller_zip_code_prefix").alias("zip_code_prefix")).agg(F.count("*").alias("sellers"))
               .join(places, "zip_code_prefix"))
    checkpoint_dir(spark)
    found = _within(places, sellers, nearby_km, nearby_km).checkpoint()
    radius = nearby_km
    while radius < math.pi * EARTH_RADIUS_KM:
        open_places = places.join(found, "zip_code_prefix", "left_anti")
        if open_places.isEmpty() or sellers.isEmpty():
            break
        radius *= 2
        found = found.unionByName(_within(open_places, sellers, radius, nearby_km)).checkpoint()
    orders = (t.orders.select("customer_id").join(t.customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix")), "customer_id")
              .groupBy("zip_code_prefix").agg(F.count("*").alias("orders")))
    return (places.join(orders, "zip_code_prefix", "left").join(found, "zip_code_prefix", "left")
            .select("zip_code_prefix", F.coalesce("orders", F.lit(0)).alias("orders"), F.col("km").alias("nearest_seller_km"),
                    F.coalesce("nearby", F.lit(0)).alias("sellers_nearby")))


# Reference SQL (DuckDB) over the raw extracts.
SELLER_COVERAGE_MAP_SQL = CLEAN_TABLES_SQL + """,
places AS (SELECT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng FROM geo
           WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL),
points AS (SELECT lat AS seller_lat, lng AS seller_lng FROM sells JOIN places ON zip = seller_zip_code_prefix),
bought AS (SELECT customer_zip_code_prefix AS zip, count(*) AS orders FROM orders JOIN customers USING (customer_id) GROUP BY 1),
far AS (SELECT zip, """ + HAVERSINE_SQL.format(lat1="lat", lng1="lng", lat2="seller_lat", lng2="seller_lng") + """ AS km
        FROM places LEFT JOIN points ON true)
SELECT zip AS zip_code_prefix, coalesce(any_value(orders), 0) AS orders, min(km) AS nearest_seller_km,
  count(*) FILTER (km <= 100) AS sellers_nearby
FROM far LEFT JOIN bought USING (zip) GROUP BY zip"""
