"""Stream sources of order-event records.

The jobs read records with the columns sequence_number, shard_id,
partition_key, arrival_time and data.  Any Spark streaming source can supply
them; ``message_records`` maps the columns of a key/value message-bus source
(key, value, partition, offset, timestamp, as the Kafka source delivers
them).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def message_records(messages: DataFrame) -> DataFrame:
    """Order-event records from key/value messages.

    The offset within a partition becomes the sequence number and the
    partition the shard; the message key is the restaurant.
    """
    return messages.select(
        F.col("offset").cast("long").alias("sequence_number"),
        F.concat(F.lit("partition-"), F.col("partition").cast("string")).alias("shard_id"),
        F.col("key").cast("string").alias("partition_key"),
        F.col("timestamp").cast("timestamp_ntz").alias("arrival_time"),
        F.coalesce(F.col("value").cast("string"), F.lit("")).alias("data"),
    )


def read_message_stream(spark: SparkSession, fmt: str, options: dict) -> DataFrame:
    """Subscribe to a message-bus stream from its earliest record and map it
    to order-event records (the connector must be on the classpath)."""
    reader = spark.readStream.format(fmt).options(**{"startingOffsets": "earliest", **options})
    return message_records(reader.load())
