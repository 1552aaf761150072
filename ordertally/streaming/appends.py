"""Rows of a stream kept by Spark's Parquet file sink, from which current results are derived when read.

The sink logs the files of each finished micro-batch, so stops and restarts
neither lose nor repeat rows.  Every row carries the time of its micro-batch,
which a replayed batch takes over from the checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

#: Column that tells later batches from earlier ones.
BATCH = "_batch"


def start_append(rows: DataFrame, path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Append the rows of a stream to the table at ``path``."""
    writer = (rows.withColumn(BATCH, F.unix_micros(F.current_timestamp())).writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append one batch outside a stream.  A table takes batches either from a stream or from here, not from both."""
    rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows appended so far, with their ``BATCH``; none before the first batch."""
    full = StructType([*schema.fields, StructField(BATCH, LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)
