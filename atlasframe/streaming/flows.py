"""Country-pair route counts kept current while route records arrive as a stream.

Routes are read as a file stream with the declared schema, joined to the
static airport lookup (a stream–static join, the lookup being the small
side), reduced to international unordered country pairs and counted in a
stateful streaming aggregation.  Offsets and the aggregation state live in
the checkpoint folder, so a stopped query resumes exactly where it stopped:
no route is lost or counted twice.  Each micro-batch replaces the output
table with the complete, current counts, which makes the write idempotent
when a batch is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasframe.operators import clean, flows
from atlasframe.plans import preprocess
from atlasframe.plans.workspace import output_dir
from atlasframe.sources.tables import AIR_ROUTES, table_path


def route_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Route records as a file stream with the declared schema.

    ``path`` is a folder that route files land in, or a single Parquet file;
    a single file is watched through its folder with a name filter, since a
    file stream source always lists a folder.  All new files make one micro-batch
    unless ``files_per_trigger`` sets a limit.
    """
    reader = spark.readStream.schema(AIR_ROUTES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if path.rstrip("/").endswith(".parquet") and not _is_dir(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def pair_counts(routes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Streaming (or batch) international pair counts from raw routes and the airport lookup."""
    geocoded = flows.geocode_edges(clean.clean_routes(routes), lookup)
    return flows.unordered_pair_counts(flows.international(geocoded), "src_country", "dst_country",
                                       ("country_a", "country_b"))


def start_country_flows(spark: SparkSession, routes_path: str, airports_tables_dir: str, table_path_out: str,
                        checkpoint: str, available_now: bool = True):
    """Start the streaming query; returns the ``StreamingQuery``.

    ``available_now`` processes everything present and stops; otherwise the
    query keeps running and picks up new route files as they land.
    """
    lookup = flows.airport_lookup(preprocess.airports(spark, airports_tables_dir))
    counts = pair_counts(route_stream(spark, routes_path), lookup)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("country_a", "country_b", F.col("num_routes").cast("bigint")) \
            .write.mode("overwrite").parquet(table_path_out)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).queryName("country_flows"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def streaming_country_flows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consume the route table as a stream until it is exhausted and return the stored counts.

    The stream's progress lies beside its table, so a run into another folder counts everything afresh.
    """
    routes_path = table_path(tables_dir, "air_routes")
    key = preprocess.run_key(routes_path)
    out = f"{out_dir or output_dir(spark)}/streaming_country_flows/{key}"
    checkpoint = f"{out}-progress"
    query = start_country_flows(spark, routes_path, tables_dir, out, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(out)
