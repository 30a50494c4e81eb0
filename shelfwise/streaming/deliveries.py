"""Taking in raw material records from files that keep arriving.

Deliveries repeat: a file may come again under another name, and a record again in
another file.  The stream remembers a digest of every record text that it has taken in,
and its progress and results are published together, so a record is there once, however
often it arrives and wherever the job was stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from shelfwise import schemas
from shelfwise.operators.changes import accept_records

TAKEN_IN = StructType([StructField("status", StringType()), StructField("raw", StringType()), *schemas.MATERIAL.fields])


def take_in(spark: SparkSession, deliveries: str, out: str, separator: str = "\n", files_per_batch: int = 1000,
            available_now: bool = True) -> StreamingQuery:
    """Start or resume a stream that takes in the record files under ``deliveries``.

    Each distinct record text becomes one row under ``out`` (see ``accept_records``):
    its catalog columns, or its text with the reason why it was set aside.  Files must
    be complete when they appear.  By default the stream ends once it has read what is
    there; started again with the same ``out``, it goes on with what is new.

    The digests grow with the distinct records.  For very many, let Spark keep them on
    disk: ``spark.sql.streaming.stateStore.providerClass`` can name its RocksDB store.
    """
    texts = (spark.readStream.option("lineSep", separator).option("maxFilesPerTrigger", files_per_batch).text(deliveries)
             .withColumn("digest", F.sha2("value", 256)).dropDuplicates(["digest"]))
    writer = accept_records(texts).writeStream.format("parquet").option("path", f"{out}/records").option(
        "checkpointLocation", f"{out}/progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_taken_in(spark: SparkSession, out: str) -> DataFrame:
    """Every record taken in so far, once."""
    return spark.read.schema(TAKEN_IN).parquet(f"{out}/records")
