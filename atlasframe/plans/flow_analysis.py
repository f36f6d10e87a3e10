"""Flow and airport jobs: country flows, rankings, the flow network and symbol layers.

Every job reads the raw airport and route tables from ``tables_dir`` and
builds on the cleaning steps of :mod:`atlasframe.plans.preprocess`.  Route
counting is a map-side-combined aggregation; the top-k cuts plan as
distributed top-k sorts; the flow graph is cut to the busiest pairs before
any centrality runs, so graph work is bounded by that cut, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasframe.functions.projections import projector
from atlasframe.operators import flows, network, scale, shortest_paths
from atlasframe.operators.connected import connected_parts
from atlasframe.plans import preprocess
from atlasframe.plans.workspace import output_dir
from atlasframe.session import written_once
from atlasframe.sources.files import write_report_csv

#: Pairs drawn on the flow map, and edges of the centrality graph.
MAP_FLOWS = 40
GRAPH_FLOWS = 100
#: Countries listed in the network summary, and per side of the in/out ranking.
SUMMARY_COUNTRIES = 20
SIDE_COUNTRIES = 5


def _robinson(df: DataFrame, lon: str, lat: str, x: str, y: str) -> DataFrame:
    px, py = projector("robinson")(F.col(lon), F.col(lat))
    return df.withColumn(x, px).withColumn(y, py)


def centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.mean_center(preprocess.airports(spark, tables_dir))


def country_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """International route counts per unordered country pair, busiest first."""
    out = flows.country_flows(preprocess.geocoded_routes(spark, tables_dir), centers(spark, tables_dir))
    return out.select("country_a", "country_b", F.col("num_routes").cast("bigint"),
                      "lat_a", "lon_a", "lat_b", "lon_b").orderBy(
        F.col("num_routes").desc(), "country_a", "country_b")


def node_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route counts per unordered airport code pair, domestic and self pairs included."""
    pairs = flows.unordered_pair_counts(preprocess.geocoded_routes(spark, tables_dir), "src_iata", "dst_iata",
                                        ("code_a", "code_b"))
    return pairs.select("code_a", "code_b", F.col("num_routes").cast("bigint"))


def airline_hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hub of every airline, the share of its routes that touch it, and how many separate networks it flies.

    Routes count once for each row and those back to the same airport not at all.  Of airports with equally many
    routes the first by code is the hub.
    """
    routes = preprocess.geocoded_routes(spark, tables_dir).where("airline is not null and src_iata <> dst_iata")
    pairs = written_once(routes.groupBy("airline", "src_iata", "dst_iata").agg(F.count("*").alias("routes")))
    ends = pairs.select("airline", "routes", F.explode(F.array("src_iata", "dst_iata")).alias("code"))
    airports = ends.groupBy("airline", "code").agg(F.sum("routes").alias("routes"))
    hubs = airports.groupBy("airline").agg((F.sum("routes") / 2).cast("bigint").alias("n_routes"), F.count("*").alias("n_airports"),
                                           F.min(F.struct((-F.col("routes")).alias("fewer"), "code")).alias("hub"))
    # an airport of an airline by one text: how long the airline's code is, that code and the airport's
    stops = pairs.select(*(F.concat(F.length("airline"), F.lit(" "), "airline", end).alias(end) for end in ("src_iata", "dst_iata")))
    airline = F.expr("substr(node, instr(node, ' ') + 1, int(substring_index(node, ' ', 1)))")
    networks = (connected_parts(stops, "src_iata", "dst_iata").where("node = part")
                .groupBy(airline.alias("airline")).agg(F.count("*").alias("n_networks")))
    return hubs.join(networks, "airline").select("airline", "n_routes", "n_airports", F.col("hub.code").alias("hub"),
                                                 (-F.col("hub.fewer") / F.col("n_routes")).alias("hub_share"), "n_networks")


def top_inflow_outflow(spark: SparkSession, tables_dir: str, k: int = SIDE_COUNTRIES) -> DataFrame:
    """Top countries by the second and first country of alphabetically ordered pairs (not direction)."""
    return flows.top_inflow_outflow(country_flows(spark, tables_dir), k)


def directed_country_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbound and outbound international routes per country by true route direction."""
    return flows.directed_traffic(preprocess.geocoded_routes(spark, tables_dir))


def top_flows(spark: SparkSession, tables_dir: str, n: int = MAP_FLOWS) -> DataFrame:
    """The ``n`` busiest country pairs with their centres, ranked; ties by country names."""
    return flows.top_flows(country_flows(spark, tables_dir), n).withColumn("rank", F.col("rank").cast("int"))


def flow_layer(spark: SparkSession, tables_dir: str, n: int = MAP_FLOWS) -> DataFrame:
    """Top flows with Robinson endpoints and drawn width ``0.5 + 7.5·t`` over the cut."""
    top = top_flows(spark, tables_dir, n)
    top = _robinson(_robinson(top, "lon_a", "lat_a", "x_a", "y_a"), "lon_b", "lat_b", "x_b", "y_b")
    lo, hi = scale.min_max(top, "num_routes")
    width = scale.normalized(F.col("num_routes"), lo, hi) * 7.5 + 0.5
    return top.select("rank", "country_a", "country_b", "num_routes", "x_a", "y_a", "x_b", "y_b",
                      width.alias("width"))


def flow_width(spark: SparkSession, tables_dir: str, min_lw: float = 0.3, max_lw: float = 6.0) -> DataFrame:
    """Line width per country pair, linear in its route count between ``min_lw`` and ``max_lw``."""
    pairs = country_flows(spark, tables_dir)
    lo, hi = scale.min_max(pairs, "num_routes")
    return pairs.select("country_a", "country_b", "num_routes",
                        scale.flow_width(F.col("num_routes"), lo, hi, min_lw, max_lw).alias("width"))


def top_airports(spark: SparkSession, tables_dir: str, k: int = 300) -> DataFrame:
    """The ``k`` clean airports with most routes, ranked; ties by airport id."""
    top = flows.top_airports(preprocess.airports_with_degrees(spark, tables_dir), k)
    return top.withColumn("rank", F.col("rank").cast("int"))


def rollup_routes_to_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport routes summed per country name and attached to the country polygons."""
    return flows.rollup_to_regions(preprocess.airports_with_degrees(spark, tables_dir),
                                   preprocess.world_countries(spark, tables_dir))


def mean_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean position and number of clean airports per country."""
    return centers(spark, tables_dir).select("country", "lat", "lon", F.col("n_airports").cast("bigint"))


def scale_symbols(spark: SparkSession, tables_dir: str, lo: float = 10, hi: float = 2000,
                  method: str = "area") -> DataFrame:
    """Proportional symbol size per clean airport from its total routes, by area or by radius."""
    airports = preprocess.airports_with_degrees(spark, tables_dir).select("airport_id", "total_routes")
    return scale.scale_symbols(airports, "total_routes", lo, hi, method)


def scale_by_max(spark: SparkSession, tables_dir: str, a: float = 3, b: float = 25) -> DataFrame:
    """Marker radius per clean airport: an offset plus a share of the largest total."""
    airports = preprocess.airports_with_degrees(spark, tables_dir).select("airport_id", "total_routes")
    return scale.scale_by_max(airports, "total_routes", a, b).select("airport_id", "radius")


def _sized_top(spark: SparkSession, tables_dir: str, k: int, lo: float, hi: float) -> DataFrame:
    """Top k airports with Robinson x, y and a size scaled within the cut (bounds after the cut)."""
    top = _robinson(top_airports(spark, tables_dir, k), "lon", "lat", "x", "y").transform(written_once)
    vmin, vmax = scale.min_max(top, "total_routes")
    t = scale.normalized(F.col("total_routes").cast("double"), vmin, vmax)
    return top.withColumn("size", scale.size_from_t(t, lo, hi))


def symbol_layer(spark: SparkSession, tables_dir: str, k: int = 300) -> DataFrame:
    """The top airports in Robinson with sizes scaled within the cut and a tooltip."""
    sized = _sized_top(spark, tables_dir, k, 5, 1500)
    tooltip = F.concat(F.col("name"), F.lit(" ("), F.col("iata"), F.lit("): "),
                       F.format_number(F.col("total_routes"), 0), F.lit(" routes"))
    return sized.select("rank", "airport_id", "x", "y", "size", tooltip.alias("tooltip"))


def urban_services_layer(spark: SparkSession, tables_dir: str, k: int = 500) -> DataFrame:
    """The 500 busiest airports in Robinson with sizes, for the urban services map."""
    return _sized_top(spark, tables_dir, k, 5, 1200).select("rank", "airport_id", "country", "x", "y", "size")


def legend_sizes(spark: SparkSession, tables_dir: str, values: Sequence[float] = (100, 500, 1000),
                 k: int = 300) -> DataFrame:
    """Sizes of legend values under the symbol layer's own bounds (its top ``k`` airports)."""
    vmin, vmax = scale.min_max(top_airports(spark, tables_dir, k), "total_routes")
    return scale.legend_sizes(spark, values, vmin, vmax, 5, 1500)


#: Airport pairs drawn on the dashboard's route map.
DASHBOARD_PAIRS = 30


def airport_flow_layer(spark: SparkSession, tables_dir: str, n: int = DASHBOARD_PAIRS) -> DataFrame:
    """The busiest airport pairs with both endpoints, a width by share of the maximum, and a tooltip.

    Pairs are unordered code pairs of geocoded routes (domestic and self
    pairs included), cut to the ``n`` busiest (ties by codes); endpoints come
    from the clean airport of each code (smallest id for a shared code);
    ``width = 0.5 + 4·num_routes / max`` over the cut, as the dashboard draws
    its route lines.
    """
    pairs = node_pair_flows(spark, tables_dir)
    top = flows.ranked_top(pairs, n, [F.col("num_routes").desc(), F.col("code_a"), F.col("code_b")])
    lookup = flows.airport_lookup(preprocess.airports(spark, tables_dir))
    a = lookup.select(F.col("code").alias("code_a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"))
    b = lookup.select(F.col("code").alias("code_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"))
    placed = b.join(F.broadcast(a.join(F.broadcast(top), "code_a")), "code_b")  # the cut pairs are few, the airports may not be
    _, hi = scale.min_max(top, "num_routes")
    width = F.lit(0.5) + F.col("num_routes") / float(hi) * 4 if hi else F.lit(0.5)
    tooltip = F.format_string("%s - %s: %d routes", F.col("code_a"), F.col("code_b"), F.col("num_routes"))
    return placed.select(F.col("rank").cast("int"), "code_a", "code_b", "num_routes", "lat_a", "lon_a",
                         "lat_b", "lon_b", width.alias("width"), tooltip.alias("tooltip"))


# ---------------------------------------------------------------------------
# Network
# ---------------------------------------------------------------------------


def flow_graph(spark: SparkSession, tables_dir: str, n: int = GRAPH_FLOWS) -> DataFrame:
    """Undirected graph of the busiest country pairs as edges listed in both directions."""
    return network.flow_graph(top_flows(spark, tables_dir, n))


def weighted_degree(spark: SparkSession, tables_dir: str, n: int = GRAPH_FLOWS) -> DataFrame:
    """Sum of incident edge weights per country of the flow graph."""
    return network.weighted_degree(flow_graph(spark, tables_dir, n))


def betweenness(spark: SparkSession, tables_dir: str, length: str = "weight", n: int = GRAPH_FLOWS) -> DataFrame:
    """Normalised shortest-path betweenness per country; route counts are edge lengths by default."""
    return network.betweenness(flow_graph(spark, tables_dir, n), length)


def airport_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole route network between airport codes, weighted by route count."""
    pairs = node_pair_flows(spark, tables_dir).filter(F.col("code_a") != F.col("code_b"))
    return network.flow_graph(pairs, "code_a", "code_b")


def betweenness_inverse_weights(spark: SparkSession, tables_dir: str, top_n: int | None = None) -> DataFrame:
    """Which countries connect the route network, with route counts read as edge lengths and as their inverses.

    ``by_inverse`` takes busy links as short.  All country pairs count unless ``top_n`` cuts them.
    """
    pairs = country_flows(spark, tables_dir) if top_n is None else top_flows(spark, tables_dir, top_n)
    graph = written_once(network.flow_graph(pairs))
    by_count = network.betweenness(graph).withColumnRenamed("betweenness", "by_count")
    by_inverse = network.betweenness(graph, "inverse", exact=True).withColumnRenamed("betweenness", "by_inverse")
    return by_count.join(by_inverse, "country")


def sampled_betweenness(spark: SparkSession, tables_dir: str, fraction: float = 0.2, seed: int = 42,
                        length: str = "inverse") -> DataFrame:
    """Estimated betweenness of every airport of the whole route graph from sampled sources.

    Shortest paths start at a share of the airports, and the sums are scaled up to all.
    Busy links are short here (``length = 'inverse'``), which suits routing questions.
    Each code is drawn by a number hashed from the code and ``seed``, so the sample does
    not depend on how rows are partitioned.
    """
    edges = airport_graph(spark, tables_dir).transform(written_once)
    draw = F.xxhash64(F.col("src"), F.lit(seed)).cast("double") / 2.0 ** 64 + 0.5
    sources = edges.where(draw < fraction).select("src").distinct()
    return shortest_paths.estimated_betweenness(edges, sources, length).withColumnRenamed("node", "code")


def eigenvector_centrality(spark: SparkSession, tables_dir: str, n: int = GRAPH_FLOWS) -> DataFrame:
    """Eigenvector centrality of the weighted flow graph by power iteration with (A + I)."""
    return network.eigenvector_centrality(flow_graph(spark, tables_dir, n))


def network_summary(spark: SparkSession, tables_dir: str, top: int = SUMMARY_COUNTRIES,
                    n: int = GRAPH_FLOWS) -> DataFrame:
    """The countries with the highest weighted degree with their three centralities."""
    graph = flow_graph(spark, tables_dir, n).transform(written_once)
    joined = (network.weighted_degree(graph)
              .join(network.betweenness(graph), "country", "left")
              .join(network.eigenvector_centrality(graph), "country", "left"))
    ranked = flows.ranked_top(joined, top, [F.col("weighted_degree").desc(), F.col("country")])
    return ranked.select(F.col("rank").cast("int"), "country", "weighted_degree", "betweenness", "eigenvector")


def flow_network_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole flow analysis written as CSV report tables; returns one row per report written."""
    root = f"{out_dir or output_dir(spark)}/flow_report"
    reports = {
        "country_flows": country_flows(spark, tables_dir),
        "flow_layer": flow_layer(spark, tables_dir),
        "network_summary": network_summary(spark, tables_dir),
        "top_inflow_outflow": top_inflow_outflow(spark, tables_dir),
        "directed_country_traffic": directed_country_traffic(spark, tables_dir),
    }
    rows = []
    for name, df in reports.items():
        path = f"{root}/{name}"
        write_report_csv(df, path)
        rows.append((name, path, spark.read.option("header", "true").csv(path).count()))
    return spark.createDataFrame(rows, "report string, path string, rows bigint")


# ---------------------------------------------------------------------------
# The same results stated as SQL (DuckDB dialect, raw tables registered as views by name).
# ---------------------------------------------------------------------------

_FLOWS_CTE = f"""{preprocess.CLEAN_AIRPORTS_CTE},
centers AS (
    SELECT country, avg(lat) AS lat, avg(lon) AS lon, count(*) AS n_airports
    FROM clean_airports WHERE country IS NOT NULL GROUP BY country
),
pairs AS (
    SELECT least(src_country, dst_country) AS country_a, greatest(src_country, dst_country) AS country_b,
           count(*) AS num_routes
    FROM geocoded
    WHERE src_country IS NOT NULL AND dst_country IS NOT NULL AND src_country <> dst_country
    GROUP BY 1, 2
),
country_flows AS (
    SELECT p.country_a, p.country_b, CAST(p.num_routes AS BIGINT) AS num_routes,
           ca.lat AS lat_a, ca.lon AS lon_a, cb.lat AS lat_b, cb.lon AS lon_b
    FROM pairs p JOIN centers ca ON ca.country = p.country_a JOIN centers cb ON cb.country = p.country_b
)"""

MEAN_CENTER_SQL = f"WITH {_FLOWS_CTE}\nSELECT country, lat, lon, CAST(n_airports AS BIGINT) AS n_airports FROM centers"

COUNTRY_FLOWS_SQL = f"""WITH {_FLOWS_CTE}
SELECT * FROM country_flows ORDER BY num_routes DESC, country_a, country_b"""

NODE_PAIR_FLOWS_SQL = f"""WITH {preprocess.CLEAN_AIRPORTS_CTE}
SELECT least(src_iata, dst_iata) AS code_a, greatest(src_iata, dst_iata) AS code_b,
       CAST(count(*) AS BIGINT) AS num_routes
FROM geocoded GROUP BY 1, 2"""

DIRECTED_COUNTRY_TRAFFIC_SQL = f"""WITH {preprocess.CLEAN_AIRPORTS_CTE},
intl AS (SELECT src_country, dst_country FROM geocoded
         WHERE src_country IS NOT NULL AND dst_country IS NOT NULL AND src_country <> dst_country),
outb AS (SELECT src_country AS country, count(*) AS n FROM intl GROUP BY 1),
inb AS (SELECT dst_country AS country, count(*) AS n FROM intl GROUP BY 1)
SELECT coalesce(i.country, o.country) AS country, CAST(coalesce(i.n, 0) AS BIGINT) AS inbound,
       CAST(coalesce(o.n, 0) AS BIGINT) AS outbound, CAST(coalesce(i.n, 0) - coalesce(o.n, 0) AS BIGINT) AS net
FROM inb i FULL OUTER JOIN outb o ON i.country = o.country"""

TOP_INFLOW_OUTFLOW_SQL = f"""WITH {_FLOWS_CTE},
sides AS (
    SELECT 'inflow' AS side, country_b AS country, sum(num_routes) AS routes FROM country_flows GROUP BY 2
    UNION ALL
    SELECT 'outflow' AS side, country_a AS country, sum(num_routes) AS routes FROM country_flows GROUP BY 2
),
ranked AS (
    SELECT side, CAST(row_number() OVER (PARTITION BY side ORDER BY routes DESC, country) AS INTEGER) AS rank,
           country, CAST(routes AS BIGINT) AS routes
    FROM sides
)
SELECT * FROM ranked WHERE rank <= {SIDE_COUNTRIES}"""

TOP_FLOWS_SQL = f"""WITH {_FLOWS_CTE}
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY num_routes DESC, country_a, country_b) AS INTEGER) AS rank, *
    FROM country_flows)
WHERE rank <= {MAP_FLOWS} ORDER BY rank"""

FLOW_WIDTH_SQL = f"""WITH {_FLOWS_CTE},
bounds AS (SELECT min(num_routes) AS vmin, max(num_routes) AS vmax FROM country_flows)
SELECT country_a, country_b, num_routes,
       CASE WHEN vmax = vmin THEN 0.3 ELSE 0.3 + (num_routes - vmin) / (vmax - vmin) * (6.0 - 0.3) END AS width
FROM country_flows, bounds"""

TOP_AIRPORTS_SQL = f"""WITH {preprocess.CLEAN_AIRPORTS_CTE}
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_routes DESC, airport_id) AS INTEGER) AS rank,
           airport_id, iata, name, country, lat, lon, total_routes
    FROM airport_degrees)
WHERE rank <= 300 ORDER BY rank"""

SCALE_SYMBOLS_SQL = f"""WITH {preprocess.CLEAN_AIRPORTS_CTE},
v AS (SELECT airport_id, total_routes, greatest(coalesce(CAST(total_routes AS DOUBLE), 0), 0) AS v
      FROM airport_degrees),
b AS (SELECT min(v) AS lo_v, max(v) AS hi_v FROM v)
SELECT airport_id, total_routes, 10 + (v - lo_v) / (hi_v - lo_v + 1e-9) * (2000 - 10) AS size FROM v, b"""

SCALE_BY_MAX_SQL = f"""WITH {preprocess.CLEAN_AIRPORTS_CTE},
m AS (SELECT max(total_routes) AS mx FROM airport_degrees)
SELECT airport_id, CASE WHEN mx = 0 THEN 3.0 ELSE 3 + 25 * total_routes / mx END AS radius
FROM airport_degrees, m"""

ROLLUP_ROUTES_TO_COUNTRIES_SQL = f"""WITH {preprocess.CLEAN_AIRPORTS_CTE},
per_country AS (SELECT country, sum(total_routes) AS routes FROM airport_degrees GROUP BY country),
world AS ({preprocess.CLEAN_WORLD_COUNTRIES_SQL})
SELECT w.feature_id, w.country_name, CAST(p.routes AS BIGINT) AS total_routes
FROM world w LEFT JOIN per_country p ON p.country = w.country_name"""

LEGEND_SIZES_SQL = f"""WITH {preprocess.CLEAN_AIRPORTS_CTE},
top AS (SELECT total_routes FROM airport_degrees ORDER BY total_routes DESC, airport_id LIMIT 300),
b AS (SELECT min(total_routes) AS lo_v, max(total_routes) AS hi_v FROM top),
vals AS (SELECT CAST(unnest([100, 500, 1000]) AS DOUBLE) AS value)
SELECT value, 5 + (value - lo_v) / (hi_v - lo_v + 1e-9) * (1500 - 5) AS size FROM vals, b"""


def _sized_top_sql(k: int, hi: int) -> str:
    x, y = preprocess.robinson_sql("lon", "lat")
    return f"""WITH {preprocess.CLEAN_AIRPORTS_CTE},
top AS (
    SELECT * FROM (
        SELECT CAST(row_number() OVER (ORDER BY total_routes DESC, airport_id) AS INTEGER) AS rank, *
        FROM airport_degrees)
    WHERE rank <= {k}
),
b AS (SELECT min(total_routes) AS lo_v, max(total_routes) AS hi_v FROM top),
sized AS (
    SELECT top.*, {x} AS x, {y} AS y, 5 + (total_routes - lo_v) / (hi_v - lo_v + 1e-9) * ({hi} - 5) AS size
    FROM top, b
)"""


SYMBOL_LAYER_SQL = _sized_top_sql(300, 1500) + """
SELECT rank, airport_id, x, y, size, name || ' (' || iata || '): ' || format('{:,}', total_routes) || ' routes' AS tooltip
FROM sized"""

URBAN_SERVICES_LAYER_SQL = _sized_top_sql(500, 1200) + "\nSELECT rank, airport_id, country, x, y, size FROM sized"

_XA, _YA = preprocess.robinson_sql("lon_a", "lat_a")
_XB, _YB = preprocess.robinson_sql("lon_b", "lat_b")

FLOW_LAYER_SQL = f"""WITH {_FLOWS_CTE},
top AS (
    SELECT * FROM (
        SELECT CAST(row_number() OVER (ORDER BY num_routes DESC, country_a, country_b) AS INTEGER) AS rank, *
        FROM country_flows)
    WHERE rank <= {MAP_FLOWS}
),
b AS (SELECT min(num_routes) AS lo_v, max(num_routes) AS hi_v FROM top)
SELECT rank, country_a, country_b, num_routes, {_XA} AS x_a, {_YA} AS y_a, {_XB} AS x_b, {_YB} AS y_b,
       0.5 + 7.5 * (num_routes - lo_v) / (hi_v - lo_v + 1e-9) AS width
FROM top, b"""

STREAMING_COUNTRY_FLOWS_SQL = f"""WITH {_FLOWS_CTE}
SELECT country_a, country_b, num_routes FROM country_flows"""

_GRAPH_CTE = f"""{_FLOWS_CTE},
top AS (SELECT * FROM country_flows ORDER BY num_routes DESC, country_a, country_b LIMIT {GRAPH_FLOWS}),
graph AS (
    SELECT country_a AS src, country_b AS dst, CAST(num_routes AS DOUBLE) AS weight FROM top
    UNION ALL
    SELECT country_b AS src, country_a AS dst, CAST(num_routes AS DOUBLE) AS weight FROM top
)"""

FLOW_GRAPH_SQL = f"WITH {_GRAPH_CTE}\nSELECT src, dst, weight FROM graph"

WEIGHTED_DEGREE_SQL = f"WITH {_GRAPH_CTE}\nSELECT src AS country, sum(weight) AS weighted_degree FROM graph GROUP BY src"

EIGENVECTOR_CENTRALITY_SQL = f"""WITH RECURSIVE {_GRAPH_CTE},
idx AS (SELECT node, CAST(row_number() OVER (ORDER BY node) AS INTEGER) AS i FROM (SELECT DISTINCT src AS node FROM graph)),
edges AS (
    SELECT list({{'s': a.i, 'd': b.i, 'w': g.weight}}) AS es
    FROM graph g JOIN idx a ON a.node = g.src JOIN idx b ON b.node = g.dst
),
size AS (SELECT CAST(count(*) AS INTEGER) AS n FROM idx),
power(it, x, change) AS (
    SELECT 0, list_transform(range(1, n + 1), lambda i: 1.0 / n), 1e300 FROM size
    UNION ALL
    SELECT it + 1, nx, list_sum(list_transform(range(1, len(nx) + 1), lambda i: abs(nx[i] - x[i])))
    FROM (
        SELECT it, x, list_transform(y, lambda v: v / sqrt(list_sum(list_transform(y, lambda u: u * u)))) AS nx
        FROM (
            SELECT it, x, list_transform(range(1, len(x) + 1), lambda i: x[i] + coalesce(list_sum(
                list_transform(list_filter(es, lambda e: e.d = i), lambda e: e.w * x[e.s])), 0)) AS y
            FROM power, edges, size
            WHERE change >= n * 1e-6 AND it < 500
        )
    )
)
SELECT node AS country, (SELECT x FROM power ORDER BY it DESC LIMIT 1)[i] AS eigenvector FROM idx"""

AIRPORT_FLOW_LAYER_SQL = f"""WITH {preprocess.CLEAN_AIRPORTS_CTE},
pairs AS (
    SELECT least(src_iata, dst_iata) AS code_a, greatest(src_iata, dst_iata) AS code_b,
           CAST(count(*) AS BIGINT) AS num_routes
    FROM geocoded GROUP BY 1, 2
),
top AS (
    SELECT * FROM (
        SELECT CAST(row_number() OVER (ORDER BY num_routes DESC, code_a, code_b) AS INTEGER) AS rank, *
        FROM pairs)
    WHERE rank <= {DASHBOARD_PAIRS}
),
m AS (SELECT max(num_routes) AS mx FROM top)
SELECT rank, code_a, code_b, num_routes, a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b,
       0.5 + num_routes / mx * 4 AS width,
       code_a || ' - ' || code_b || ': ' || CAST(num_routes AS VARCHAR) || ' routes' AS tooltip
FROM top JOIN airport_lookup a ON a.iata = code_a JOIN airport_lookup b ON b.iata = code_b, m"""

#: Betweenness of the flow graph in SQL: shortest distances by Floyd-Warshall over matrices held as lists,
#: shortest-path counts σ by relaxing along the shortest-path DAG, then Σ σ(s,v)σ(v,t)/σ(s,t) over pairs.
BETWEENNESS_SQL = f"""WITH RECURSIVE {_GRAPH_CTE},
idx AS (SELECT node, CAST(row_number() OVER (ORDER BY node) AS INTEGER) AS i FROM (SELECT DISTINCT src AS node FROM graph)),
size AS (SELECT CAST(count(*) AS INTEGER) AS n FROM idx),
out_edges AS (
    SELECT a.i AS s, list({{'t': b.i, 'w': g.weight}}) AS es
    FROM graph g JOIN idx a ON a.node = g.src JOIN idx b ON b.node = g.dst GROUP BY a.i
),
wm AS (
    SELECT list(r ORDER BY s) AS m FROM (
        SELECT s, list_transform(range(1, n + 1), lambda j: coalesce(list_filter(es, lambda e: e.t = j)[1].w,
               CASE WHEN j = s THEN 0.0 ELSE CAST('inf' AS DOUBLE) END)) AS r
        FROM out_edges, size)
),
fw(k, d) AS (
    SELECT 0, m FROM wm
    UNION ALL
    SELECT k + 1, list_transform(range(1, n + 1), lambda i: list_transform(range(1, n + 1), lambda j:
               least(d[i][j], d[i][k + 1] + d[k + 1][j])))
    FROM fw, size WHERE k < n
),
dist AS (SELECT d FROM fw ORDER BY k DESC LIMIT 1),
paths(it, c) AS (
    SELECT 0, list_transform(range(1, n + 1), lambda s: list_transform(range(1, n + 1), lambda t:
               CASE WHEN s = t THEN 1.0 ELSE 0.0 END)) FROM size
    UNION ALL
    SELECT it + 1, list_transform(range(1, n + 1), lambda s: list_transform(range(1, n + 1), lambda t:
               CASE WHEN s = t THEN 1.0 ELSE coalesce(list_sum(list_transform(list_filter(range(1, n + 1),
                   lambda v: v <> t AND m[v][t] < CAST('inf' AS DOUBLE) AND d[s][v] + m[v][t] = d[s][t]),
                   lambda v: c[s][v])), 0.0) END))
    FROM paths, dist, wm, size WHERE it < n
),
sigma AS (SELECT c FROM paths ORDER BY it DESC LIMIT 1),
scores AS (
    SELECT v, list_sum(list_transform(range(1, n + 1), lambda s: coalesce(list_sum(list_transform(
               list_filter(range(1, n + 1), lambda t: s < t AND s <> v AND t <> v
                   AND d[s][t] < CAST('inf' AS DOUBLE) AND d[s][v] + d[v][t] = d[s][t]),
               lambda t: c[s][v] * c[v][t] / c[s][t])), 0.0))) AS raw
    FROM range(1, (SELECT n FROM size) + 1) r(v), dist, sigma, size
)
SELECT node AS country,
       CASE WHEN n >= 3 THEN coalesce(raw, 0.0) * 2.0 / ((n - 1) * (n - 2)) ELSE 0.0 END AS betweenness
FROM idx JOIN scores ON scores.v = idx.i, size"""

NETWORK_SUMMARY_SQL = f"""WITH degree AS ({WEIGHTED_DEGREE_SQL}),
btw AS ({BETWEENNESS_SQL}),
eig AS ({EIGENVECTOR_CENTRALITY_SQL})
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY d.weighted_degree DESC, d.country) AS INTEGER) AS rank, d.country,
           d.weighted_degree, b.betweenness, e.eigenvector
    FROM degree d LEFT JOIN btw b USING (country) LEFT JOIN eig e USING (country))
WHERE rank <= {SUMMARY_COUNTRIES}"""
