"""Continuous fleet labeling: readouts arrive as files and are labeled as they land.

The stream is joined to the static specification and outcome tables with the
same left joins and censored-RUL rule as the batch labeled table, so once every
readout has arrived the sink holds exactly the batch result. The joins are
stateless (stream-static), so late readouts need no watermark and nothing is
dropped for lateness. The Parquet file sink and its checkpoint give
exactly-once output: a restart resumes from the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wearline.operators.labels import fleet_labeled

OUTPUT = ["readout_id", "spec_rank", "vehicle_id", "time_step", "RUL", "label_state"]


def labeled_stream(arrivals: DataFrame, specs: DataFrame, tte: DataFrame) -> DataFrame:
    """The labeled-row columns of each arriving readout (a streaming DataFrame)."""
    return fleet_labeled(arrivals, specs, tte).select(*OUTPUT)


def start_fleet_labels(spark: SparkSession, arrivals_path: str, specs: DataFrame, tte: DataFrame,
                       sink_path: str, checkpoint_path: str, files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start labeling the readout files under ``arrivals_path`` into a Parquet table.

    The readout schema is taken from the files already there (Parquet footers
    only). With ``available_now`` the query drains what has arrived and stops;
    otherwise it keeps running on a processing-time trigger.
    """
    schema = spark.read.parquet(arrivals_path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = labeled_stream(reader.parquet(arrivals_path), specs, tte)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path).option("path", sink_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_fleet_labels(spark: SparkSession, sink_path: str) -> DataFrame:
    """The labeled rows committed so far (the file sink's log lists only committed files)."""
    return spark.read.parquet(sink_path).select(*OUTPUT)
