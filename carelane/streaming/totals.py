"""Running totals of the scored table, kept by a stateful streaming aggregation.

The scored table is read as a stream of appended files.  One global
aggregation keeps the counts and the latest stamp in the state store, which
the checkpoint makes durable, so a restarted query continues from its last
committed batch without counting rows twice.  After every micro-batch the
complete totals are written to a ``batch_id`` partition of the totals
table; the newest partition holds the current totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOTALS_SCHEMA = T.StructType([
    T.StructField("rows", T.LongType()),
    T.StructField("readmitted", T.LongType()),
    T.StructField("not_readmitted", T.LongType()),
    T.StructField("unscored", T.LongType()),
    T.StructField("latest", T.TimestampType()),
])


def totals(scored: DataFrame) -> DataFrame:
    """The totals as one global aggregation (streaming or batch)."""
    p = F.col("prediction")
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(p == 1).alias("readmitted"),
        F.count_if(p == 0).alias("not_readmitted"),
        F.count_if(p == -1).alias("unscored"),
        F.max("timestamp").alias("latest"),
    )


def _publish(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(target))
    return write


def run_totals_stream(scored_stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    query = (totals(scored_stream).writeStream.outputMode("complete")
             .foreachBatch(_publish(target))
             .option("checkpointLocation", checkpoint))
    if available_now:
        query = query.trigger(availableNow=True)
    started = query.start()
    if available_now:
        started.awaitTermination()
    return started


def current_totals(spark: SparkSession, target: str) -> DataFrame:
    """The totals of the newest published batch; zeros before any batch."""
    from carelane.session import path_exists
    if not path_exists(spark, target):
        return spark.createDataFrame([(0, 0, 0, 0, None)], TOTALS_SCHEMA)
    published = spark.read.parquet(target)
    newest = published.agg(F.max("batch_id")).scalar()
    return published.filter(F.col("batch_id") == newest).select(*TOTALS_SCHEMA.fieldNames())
