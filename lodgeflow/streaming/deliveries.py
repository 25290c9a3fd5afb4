"""A streaming source of delivery numbers, one micro-batch per delivery.

Structured Streaming tracks which deliveries were processed in its checkpoint; the rows of
a delivery are then read by ordinary Spark jobs inside ``foreachBatch``.  Only delivery
numbers (one small row per batch) pass through this source, never the delivered rows.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.types import IntegerType, StructField, StructType

# The source runs in Python workers, which need not have this package installed; its
# classes travel with the query, pickled by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCE_NAME = "lodgeflow_deliveries"
SCHEMA = StructType([StructField("delivery_no", IntegerType(), False)])


class _DeliveryReader(SimpleDataSourceStreamReader):
    """Offsets are positions in the sorted delivery list; each read advances by one."""

    def __init__(self, deliveries: list[int]):
        self.deliveries = deliveries

    def initialOffset(self) -> dict:
        return {"position": 0}

    def read(self, start: dict):
        i = start["position"]
        if i >= len(self.deliveries):
            return iter([]), start
        return iter([(self.deliveries[i],)]), {"position": i + 1}

    def readBetweenOffsets(self, start: dict, end: dict):
        return iter([(d,) for d in self.deliveries[start["position"]:end["position"]]])

    def commit(self, end: dict) -> None:
        pass


class DeliveryFeed(DataSource):
    """Options: ``deliveries``, the delivery numbers to emit, comma-separated, in load order."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        return SCHEMA

    def simpleStreamReader(self, schema):
        text = self.options.get("deliveries", "")
        return _DeliveryReader([int(x) for x in text.split(",") if x])


def delivery_numbers(df: DataFrame, column: str = "delivery_no") -> list[int]:
    """Sorted distinct delivery numbers of a table (one value per delivery)."""
    return [r[0] for r in df.select(column).distinct().orderBy(column).collect()]


def run_per_delivery(spark: SparkSession, deliveries: list[int], checkpoint: str,
                     handle: Callable[[int, int], None], name: str | None = None) -> None:
    """Stream ``deliveries`` one per micro-batch into ``handle(delivery_no, batch_id)``.

    Progress is kept in ``checkpoint``: a restarted stream resumes after the last committed
    batch, and a batch that was running when the stream stopped is replayed with the same
    delivery, so ``handle`` must be idempotent for a given delivery.
    """
    spark.dataSource.register(DeliveryFeed)

    def each(batch: DataFrame, batch_id: int) -> None:
        for d in sorted(r.delivery_no for r in batch.collect()):
            handle(d, batch_id)

    stream = (
        spark.readStream.format(SOURCE_NAME).option("deliveries", ",".join(map(str, deliveries))).load()
        .writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    )
    if name:
        stream = stream.queryName(name)
    query = stream.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
