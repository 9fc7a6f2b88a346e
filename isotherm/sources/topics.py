"""Message logs: a Kafka topic, or a folder that emulates one.

Both publish the binary `payload` column as messages without a key; an optional `partition_no` column
selects the log partition. Both return messages with the schema of the archived log.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    format_string,
    monotonically_increasing_id,
    spark_partition_id,
    unix_millis,
)

from isotherm.runtime import files
from isotherm.sources.archive import get_max_batch_bytes

# Producer batching for bulk replays: wait up to 100 ms to fill a 32 KB batch.
_PRODUCER_DEFAULTS = {"kafka.linger.ms": "100", "kafka.batch.size": "32768"}

# A new consumer starts from the earliest offset and skips offsets deleted by retention.
_CONSUMER_DEFAULTS = {"startingOffsets": "earliest", "failOnDataLoss": "false"}

# The Kafka producer's default request size limit, and the per-record overhead that counts towards it.
_DEFAULT_REQUEST_BYTES = 1_048_576
_RECORD_OVERHEAD_BYTES = 89

_MESSAGES_PER_CORE_AND_BATCH = 1_000_000
_FOLDER_SCHEMA = "partition_no int, offset_no bigint, sent_at timestamp, payload binary"


def tls_options(truststore: str, password: str | None = None) -> dict[str, str]:
    """Return Kafka TLS options that verify broker certificates against the given truststore."""
    options = {
        "kafka.security.protocol": "SSL",
        "kafka.ssl.truststore.location": truststore,
    }
    return (
        options
        if password is None
        else {**options, "kafka.ssl.truststore.password": password}
    )


def _with_message_id(messages: DataFrame) -> DataFrame:
    """Derive `message_id` from the send time, partition and offset, since a log has no id across partitions."""
    id_string = format_string(
        "%d%06d%019d", unix_millis("sent_at"), "partition_no", "offset_no"
    )
    return messages.select(id_string.cast("decimal(38, 0)").alias("message_id"), "*")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the schema of the archived message log."""
    column_map = {
        "partition": "partition_no",
        "offset": "offset_no",
        "timestamp": "sent_at",
        "value": "payload",
    }
    return _with_message_id(records.select(*column_map).withColumnsRenamed(column_map))


def to_kafka_records(messages: DataFrame) -> DataFrame:
    column_map = {"payload": "value", "partition_no": "partition"}
    return messages.select(
        *(
            col(src).alias(dst)
            for src, dst in column_map.items()
            if src in messages.columns
        )
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. `options` are passed to Spark's Kafka connector, which must be on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def max_message_bytes(self) -> int:
        """The maximum payload size allowed by the producer's `max.request.size`."""
        return (
            int(self.options.get("kafka.max.request.size", _DEFAULT_REQUEST_BYTES))
            - _RECORD_OVERHEAD_BYTES
        )

    def consumer_options(self) -> dict[str, str]:
        max_offsets = (
            _MESSAGES_PER_CORE_AND_BATCH * self.spark.sparkContext.defaultParallelism
        )
        return {
            **_CONSUMER_DEFAULTS,
            "maxOffsetsPerTrigger": str(max_offsets),
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
        }

    def producer_options(self) -> dict[str, str]:
        return {
            **_PRODUCER_DEFAULTS,
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        }

    def publish(self, messages: DataFrame) -> None:
        """Publish the messages with at-least-once delivery: a retried task resends its messages."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.producer_options()
        ).save()

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self.consumer_options())
            .load()
        )


@dataclass(frozen=True)
class FolderTopic:
    """A folder of Parquet files that is appended to and streamed like a topic. Its offsets are not contiguous.

    It accepts messages of any size, unless the caller sets `max_message_bytes`.
    """

    spark: SparkSession
    path: str
    max_message_bytes: int | None = None

    def publish(self, messages: DataFrame) -> None:
        """Append the messages. Concurrent publishers are not supported."""
        partition = (
            col("partition_no")
            if "partition_no" in messages.columns
            else spark_partition_id()
        )
        records = messages.select(
            partition.alias("partition_no"),
            monotonically_increasing_id().alias("offset_no"),
            current_timestamp().alias("sent_at"),
            "payload",
        )
        # As with a broker, consumers see messages as each task commits, without waiting for the whole job.
        records.write.option("mapreduce.fileoutputcommitter.algorithm.version", 2).mode(
            "append"
        ).parquet(self.path)

    def read(self) -> DataFrame:
        return _with_message_id(
            self.spark.read.schema(_FOLDER_SCHEMA).parquet(self.path)
        )

    def stream(self) -> DataFrame:
        files.make_folder(self.spark, self.path)
        reader = self.spark.readStream.schema(_FOLDER_SCHEMA).option(
            "maxBytesPerTrigger", get_max_batch_bytes(self.spark)
        )
        return _with_message_id(reader.parquet(self.path))


Topic = KafkaTopic | FolderTopic
