"""Publishing encounter rows as JSON messages, incrementally.

The rows are read as a stream of table files and written with a durable
checkpoint: the checkpoint is the cursor of what was published, and the
file sink's commit log makes each run's output appear exactly once, so a
run that stops half-way is resumed without gaps or repeats.  Progress is
counted in source files: each run publishes the files that no earlier run
published.  With a Kafka connector on the class path the same query writes
to a topic instead of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carelane.sources.messages import encode_encounters

MESSAGE_SCHEMA = T.StructType([
    T.StructField("encounter_id", T.LongType()),
    T.StructField("value", T.StringType()),
])


def run_publisher(rows: DataFrame, target: str, checkpoint: str, kafka: dict | None = None,
                  available_now: bool = True):
    """Publish ``rows`` (a streaming DataFrame of encounters) to a folder or, with ``kafka``, a topic.

    ``kafka`` holds ``bootstrap_servers`` and ``topic``; messages are keyless
    and sent with ``acks=all`` and retries.
    """
    messages = encode_encounters(rows)
    if kafka:
        writer = (messages.selectExpr("CAST(value AS BINARY) AS value").writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", kafka["bootstrap_servers"])
                  .option("topic", kafka["topic"])
                  .option("kafka.acks", "all")
                  .option("kafka.retries", "5"))
    else:
        writer = messages.writeStream.format("json").option("path", target)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """The messages committed to a folder so far (the sink's commit log hides partial output)."""
    return spark.read.schema(MESSAGE_SCHEMA).json(target)
