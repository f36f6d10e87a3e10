"""Origin–destination flows: degrees, geocoding, pair counts and rankings.

Counting is always an aggregation with map-side combine, so a hub code that
carries a large share of all routes is reduced inside each task before the
shuffle.  Lookups of airport attributes are equi-joins; AQE turns them into
broadcast joins when the airport side is small at run time and otherwise
keeps a sort-merge join whose skewed partitions it splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atlasframe.session import checkpoint_dir


def node_degrees(routes: DataFrame, src: str = "src_iata", dst: str = "dst_iata") -> DataFrame:
    """Departures and arrivals per code in one aggregation: each route is one row per end."""
    ends = routes.select(F.explode(F.array(
        F.struct(F.col(src).alias("code"), F.lit(True).alias("out")),
        F.struct(F.col(dst).alias("code"), F.lit(False).alias("out")),
    )).alias("e")).select("e.*")
    return ends.groupBy("code").agg(F.count_if(F.col("out")).alias("departures"),
                                    F.count_if(~F.col("out")).alias("arrivals"))


def attach_degrees(airports: DataFrame, degrees: DataFrame, code: str = "iata") -> DataFrame:
    """Airports ⟕ degree counts; airports with no route get 0; total = departures + arrivals."""
    joined = airports.join(degrees, airports[code] == degrees["code"], "left").drop("code")
    dep = F.coalesce(F.col("departures"), F.lit(0)).cast("bigint")
    arr = F.coalesce(F.col("arrivals"), F.lit(0)).cast("bigint")
    return (joined.withColumn("departures", dep).withColumn("arrivals", arr)
            .withColumn("total_routes", F.col("departures") + F.col("arrivals")))


def airport_lookup(airports: DataFrame, code: str = "iata", key: str = "airport_id") -> DataFrame:
    """One row per code, taken from the airport with the smallest id when a code repeats."""
    picked = F.min_by(F.struct("lat", "lon", "country"), F.col(key))
    return airports.groupBy(code).agg(picked.alias("a")).select(
        F.col(code).alias("code"), F.col("a.lat").alias("lat"), F.col("a.lon").alias("lon"),
        F.col("a.country").alias("country"))


def repeated_codes(airports: DataFrame, code: str = "iata", key: str = "airport_id") -> DataFrame:
    """Codes shared by more than one airport: how many, the id the lookup keeps and the largest id.

    The state per code is a count and two ids, however many airports share it.
    """
    return (airports.groupBy(code).agg(F.count(F.lit(1)).alias("n_airports"), F.min(key).alias("kept_airport_id"),
                                       F.max(key).alias("max_airport_id"))
            .filter(F.col("n_airports") > 1))


#: Rows up to which a code lookup is broadcast to every task instead of shuffled with the routes.
BROADCAST_LOOKUP_MAX_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_LOOKUP_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else stored once.

    The count is one cheap job over the lookup.  Beyond the bound the join is a
    shuffle join; AQE can split a hub's partition only if both sides are shuffled
    for the join itself, which a stored table is and an aggregation on the join key is not.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def geocode_edges(routes: DataFrame, lookup: DataFrame, src: str = "src_iata", dst: str = "dst_iata") -> DataFrame:
    """Add lat, lon and country of both endpoints; drop routes with an unknown endpoint.

    A hub code can carry a large share of all routes, so a shuffle join on the
    code would put that share in one task; the lookup has one row per code
    and is broadcast after a size check, which keeps the routes where they are.
    """
    lookup = sized_broadcast(lookup)
    s = lookup.select(F.col("code").alias("_s"), F.col("lat").alias("src_lat"),
                      F.col("lon").alias("src_lon"), F.col("country").alias("src_country"))
    d = lookup.select(F.col("code").alias("_d"), F.col("lat").alias("dst_lat"),
                      F.col("lon").alias("dst_lon"), F.col("country").alias("dst_country"))
    return (routes.join(s, routes[src] == s["_s"]).drop("_s")
            .join(d, F.col(dst) == d["_d"]).drop("_d"))


def mean_center(airports: DataFrame, by: str = "country") -> DataFrame:
    """Unweighted planar mean of lat and lon per group; null groups left out."""
    return (airports.filter(F.col(by).isNotNull()).groupBy(by)
            .agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
                 F.count(F.lit(1)).alias("n_airports")))


def international(routes: DataFrame) -> DataFrame:
    a, b = F.col("src_country"), F.col("dst_country")
    return routes.filter(a.isNotNull() & b.isNotNull() & (a != b))


def unordered_pair_counts(routes: DataFrame, a: str, b: str, names: tuple[str, str],
                          count: str = "num_routes") -> DataFrame:
    """Count per unordered pair: the smaller value in plain string order comes first."""
    lo, hi = F.least(F.col(a), F.col(b)), F.greatest(F.col(a), F.col(b))
    return (routes.groupBy(lo.alias(names[0]), hi.alias(names[1]))
            .agg(F.count(F.lit(1)).alias(count)))


def country_flows(geocoded: DataFrame, centers: DataFrame) -> DataFrame:
    """International routes per unordered country pair with both countries' mean centres."""
    pairs = unordered_pair_counts(international(geocoded), "src_country", "dst_country",
                                  ("country_a", "country_b"))
    ca = centers.select(F.col("country").alias("country_a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"))
    cb = centers.select(F.col("country").alias("country_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"))
    return (pairs.join(ca, "country_a").join(cb, "country_b")
            .select("country_a", "country_b", "num_routes", "lat_a", "lon_a", "lat_b", "lon_b"))


def ranked_top(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1…k.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k rows),
    so only k rows per task reach the final merge; the rank window then runs
    over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_flows(flows: DataFrame, n: int = 40) -> DataFrame:
    order = [F.col("num_routes").desc(), F.col("country_a"), F.col("country_b")]
    return ranked_top(flows, n, order).select("rank", "country_a", "country_b", "num_routes",
                                              "lat_a", "lon_a", "lat_b", "lon_b")


def top_inflow_outflow(flows: DataFrame, k: int = 5) -> DataFrame:
    """Routes summed by the second (inflow) and first (outflow) country of the sorted pairs; top k each.

    The pairs are alphabetically ordered, so these sides say nothing about
    direction; see :func:`directed_traffic` for true direction.
    """
    sides = []
    for side, column in (("inflow", "country_b"), ("outflow", "country_a")):
        totals = flows.groupBy(F.col(column).alias("country")).agg(F.sum("num_routes").alias("routes"))
        ranked = ranked_top(totals, k, [F.col("routes").desc(), F.col("country")])
        sides.append(ranked.select(F.lit(side).alias("side"), F.col("rank").cast("int"), "country",
                                   F.col("routes").cast("bigint")))
    return sides[0].unionByName(sides[1])


def directed_traffic(geocoded: DataFrame) -> DataFrame:
    """True inbound and outbound international routes per country, one aggregation over both ends."""
    ends = international(geocoded).select(F.explode(F.array(
        F.struct(F.col("src_country").alias("country"), F.lit(True).alias("out")),
        F.struct(F.col("dst_country").alias("country"), F.lit(False).alias("out")),
    )).alias("e")).select("e.*")
    counts = ends.groupBy("country").agg(F.count_if(~F.col("out")).alias("inbound"),
                                         F.count_if(F.col("out")).alias("outbound"))
    return counts.select("country", F.col("inbound").cast("bigint"), F.col("outbound").cast("bigint"),
                         (F.col("inbound") - F.col("outbound")).cast("bigint").alias("net"))


def top_airports(airports: DataFrame, k: int = 300) -> DataFrame:
    order = [F.col("total_routes").desc(), F.col("airport_id")]
    return ranked_top(airports, k, order).select("rank", "airport_id", "iata", "name", "country",
                                                 "lat", "lon", "total_routes")


def rollup_to_regions(airports: DataFrame, regions: DataFrame, by: str = "country",
                      region_name: str = "country_name") -> DataFrame:
    """Sum of airport routes per country name, left-joined to the polygons by exact name."""
    totals = airports.filter(F.col(by).isNotNull()).groupBy(by).agg(
        F.sum("total_routes").cast("bigint").alias("total_routes"))
    return (regions.join(totals, regions[region_name] == totals[by], "left")
            .select("feature_id", region_name, "total_routes"))
