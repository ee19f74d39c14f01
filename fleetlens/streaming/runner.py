"""Starting, finishing and resuming checkpointed streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetlens import schemas

#: Default trigger interval of the monitoring streams.
DEFAULT_INTERVAL = "5 seconds"
#: Probe files that one micro-batch takes at most, so that a backlog is worked off in parts.
DEFAULT_FILES = 1000


def probe_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = DEFAULT_FILES) -> DataFrame:
    """The probe files in the folder ``path`` as a stream; ``path`` may be a pattern.

    Without a number of files, a micro-batch takes all that are there.
    """
    files = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    return spark.readStream.schema(schemas.PROBES).options(**files).parquet(path)


def start(writer: DataStreamWriter, checkpoint: str, interval: str | None = DEFAULT_INTERVAL) -> StreamingQuery:
    """Start a query that goes on from ``checkpoint``, a micro-batch every ``interval``.

    Without an interval it takes what is there and then ends.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; sink errors are raised."""
    query = start(writer, checkpoint, None)
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if (error := query.exception()) is not None:
        raise error
