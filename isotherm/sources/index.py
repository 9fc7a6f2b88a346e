"""The serving index: prediction documents keyed by a string id, stored in a folder or in Elasticsearch."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_substr

from isotherm.schema import PREDICTION_SCHEMA, READING_KEY_SCHEMA
from isotherm.sources.keyed_table import KeyedTable


def _create_document_table(
    spark: SparkSession,
    path: str,
    extra_columns: Sequence[str],
    partition_regex: str,
    version: str | None = None,
) -> KeyedTable:
    schema = ", ".join(["doc_id string", PREDICTION_SCHEMA, *extra_columns])
    return KeyedTable(
        spark,
        path,
        schema,
        ["doc_id"],
        regexp_substr("doc_id", lit(partition_regex)),
        version,
    )


def folder_index(
    spark: SparkSession, path: str, *extra_columns: str, version: str | None = None
) -> KeyedTable:
    """Return an index with one document per minute, stored as a Parquet table partitioned by month.

    A partition holds at most 44,640 documents, regardless of the number of readings. Extra columns are DDL strings,
    such as `"row_id bigint"`. If `version` names one of them, upserts keep the row with its highest value.
    """
    return _create_document_table(spark, path, extra_columns, r"^\d{4}-\d{2}", version)


def folder_index_per_measurement(spark: SparkSession, path: str) -> KeyedTable:
    """Return an index whose ids also include the device and epoch. It is much larger, so it is partitioned by hour."""
    return _create_document_table(
        spark, path, [READING_KEY_SCHEMA], r"^\d{4}-\d{2}-\d{2}T\d{2}"
    )


@dataclass(frozen=True)
class SearchIndex:
    """An Elasticsearch index. `options` are passed to its Spark connector, which must be on the classpath."""

    nodes: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def writer_options(self) -> dict[str, str]:
        return {
            **self.options,
            "es.nodes": self.nodes,
            "es.mapping.id": "doc_id",
            "es.write.operation": "index",
        }

    def upsert(self, documents: DataFrame) -> None:
        writer = documents.write.format("org.elasticsearch.spark.sql").options(
            **self.writer_options()
        )
        writer.mode("append").save(self.name)


Index = KeyedTable | SearchIndex
