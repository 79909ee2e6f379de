"""An outbox folder for digests, from which a mailer or a queue takes them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedrift.sources.summary_store import read_stored

MESSAGE_SCHEMA = "subject string, message string, affected bigint"


@dataclass(frozen=True)
class Outbox:
    """A publisher that appends every digest to the Parquet folder ``location`` with the time it was sent."""

    spark: SparkSession
    location: str

    def __call__(self, subject: str, message: str, affected: int) -> None:
        self.put(self.spark.createDataFrame([(subject, message, affected)], MESSAGE_SCHEMA))

    def put(self, digests: DataFrame) -> None:
        """Append many digests in one write."""
        sent = digests.select("subject", "message", "affected").withColumn("sent_at", F.current_timestamp())
        sent.write.mode("append").parquet(self.location)


def outbox(spark: SparkSession, location: str) -> Outbox:
    return Outbox(spark, location)


def read_outbox(spark: SparkSession, location: str) -> DataFrame:
    """All digests sent to ``location``; empty before the first one."""
    return read_stored(spark, location, f"{MESSAGE_SCHEMA}, sent_at timestamp")
