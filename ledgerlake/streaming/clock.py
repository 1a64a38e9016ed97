"""Work that is due on the clock, whether or not messages arrive."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def run_on_clock(spark: SparkSession, work: Callable[[datetime], object], checkpoint: str, every: str = "2 minutes") -> StreamingQuery:
    """Call ``work`` with the current UTC time at every interval, until the query is stopped.

    The calls are micro-batches of one query, so two never run at once. After a
    pause or a long run only the next call follows; missed ones are not made up.
    A call that fails stops the query, and a restart calls again.
    """

    def on_tick(ticks: DataFrame, batch_id: int) -> None:
        work(datetime.now(timezone.utc).replace(tzinfo=None))

    seconds = spark.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load()
    return (
        seconds.writeStream.foreachBatch(on_tick)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
        .start()
    )
