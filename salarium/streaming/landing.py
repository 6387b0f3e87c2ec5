"""Land payroll files as they are delivered.

Employers deliver their files over months (most in the first quarter, a few
much later). Instead of re-landing every file on each refresh, a streaming
query watches the delivery folder and appends only files it has not seen to
the bronze table. The Parquet sink and the checkpoint (both in shared storage)
make each file land exactly once, also when a run is stopped or an executor is
lost part-way: a restart resumes from the checkpoint.

Run it on a schedule with the ``availableNow`` trigger (process what has
arrived, then stop), or continuously with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salarium.sources.csv import (
    RAW_COLUMNS,
    csv_lines_reader,
    delivery_catalogue,
    header_width,
    map_to_columns,
)


def land_new_deliveries(
    spark: SparkSession,
    csv_dir: str,
    source_files: DataFrame,
    bronze_dir: str,
    checkpoint_dir: str,
    columns: Sequence[str] = RAW_COLUMNS,
    available_now: bool = True,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a query appending newly delivered CSV files to the bronze folder.

    `source_files` is the file catalogue (file_id, file_name, header) joined
    to each micro-batch; a file must be catalogued before it lands, since its
    header decides which field is which. Returns the started query; with
    `available_now` it stops by itself once every delivered file is landed.
    """
    catalogue = delivery_catalogue(source_files)
    width = header_width(catalogue)
    reader = csv_lines_reader(spark.readStream, width)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    landed = map_to_columns(reader.csv(csv_dir), catalogue, width, columns)
    writer = (
        landed.writeStream.format("parquet")
        .option("path", bronze_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
