"""Exactly-once incremental loading of newly arrived trip files.

A Structured Streaming file source watches the landing folder and records in
its checkpoint which files each batch took.  Every file is read by its own
schema, since types drift between months, and becomes a delivery of its own
in the trip table that batch loads share, under the name that a batch load
gives it.  A batch that is repeated after a stop replaces its deliveries, so
no row is lost or doubled.
``trigger(availableNow=True)`` processes everything that has arrived and then
stops, so the job can run on a schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hackney.plans.feeds import load_trips
from hackney.sources.storage import read_parts

# Files that one batch takes; more files make more batches.
FILES_PER_BATCH = 100


def load_new_trip_files(spark: SparkSession, landing: str, out: str, checkpoint: str, service: str = "yellow",
                        max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Load every trip file that arrived in ``landing`` since the last run,
    exactly once, into the service's table below ``out``; returns the table."""
    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary").option(
        "pathGlobFilter", "*.parquet").option("maxFilesPerTrigger", max_files_per_trigger)

    def load(arrived: DataFrame, _batch: int) -> None:
        paths = [path for (path,) in arrived.collect()]
        if paths:
            load_trips(spark, paths, service, out, profile=False)

    # Only the paths are read here, never the files' content.
    query = (reader.load(landing).select("path").writeStream.foreachBatch(load)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_parts(spark, f"{out}/tables/{service}_trips")
