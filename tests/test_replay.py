"""Tests for publishing readings and for the folder and Kafka topics."""

import gzip
import json
import uuid
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from isotherm.jobs.replay import publish, publish_in_shards, replay, replay_by_header
from isotherm.operators.decoding import decode
from isotherm.operators.ordering import (
    BLOCK_COLUMN,
    compute_block_boundaries,
    with_block,
)
from isotherm.operators.records import find_numeric_fields
from isotherm.runtime.frames import create_small_df
from isotherm.schema import READING_FIELDS
from isotherm.sources.csv_files import CsvFiles
from isotherm.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    tls_options,
    to_kafka_records,
)
from tests.building import (
    utc_timestamp,
    make_messages_df,
    make_reading,
    make_readings_df,
    values,
    write_csv,
)


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"))


def test_replay_publishes_unvalidated_records_with_inferred_types(
    spark, topic, tmp_path
):
    csv_files = CsvFiles(
        spark,
        write_csv(
            tmp_path / "a.csv", ['" x ",  17 , 1.5,ERR,2.5E+15', ",18,NaN,3", ""]
        ),
    )
    report = replay(csv_files, topic)
    assert (report.rows_loaded, report.messages_sent) == (2, 2)
    assert report.rows_per_second > 0
    assert [json.loads(payload) for payload in values(topic.read(), "payload")] == [
        dict(zip(READING_FIELDS, [" x ", 17, 1.5, "ERR", 2.5e15])),
        dict(zip(READING_FIELDS, [None, 18, None, "3", None])),
    ]


def test_folder_topic_has_no_default_message_size_limit(spark, topic):
    report = publish(
        make_readings_df(
            spark, [make_reading(), make_reading(timestamp_utc="x" * 2_000_000)]
        ),
        topic,
    )
    assert (report.rows_loaded, report.messages_sent, topic.read().count()) == (2, 2, 2)


def test_oversized_message_is_logged_and_skipped(spark, topic, caplog):
    readings_df = make_readings_df(
        spark, [make_reading(), make_reading(timestamp_utc="x" * 500)]
    )
    report = publish(readings_df, replace(topic, max_message_bytes=400))
    assert (report.rows_loaded, report.messages_sent, topic.read().count()) == (2, 1, 1)
    assert 'not sent: {"reading_id":1,"reason":"too_large"' in caplog.text


def test_replay_by_header_uses_per_file_schema_and_preserves_precision(
    spark, topic, tmp_path
):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a.csv").write_text(
        f'id,temp_c,"site, name"\r\n {2**63 - 1} ,+.50," a ""b"" [c] "\r\n', "utf-8-sig"
    )
    (folder / "b b.csv").write_text("code,temp_c,id\n7,-007.,1e3\n\nx7,NaN\n")
    (folder / "empty.csv").touch()
    assert replay_by_header(CsvFiles(spark, str(folder)), topic).messages_sent == 3
    assert [json.loads(payload) for payload in values(topic.read(), "payload")] == [
        {"code": "7", "temp_c": -7, "id": 1000},
        {"code": "x7", "temp_c": None, "id": None},
        {"id": 2**63 - 1, "temp_c": 0.5, "site, name": ' a "b" [c] '},
    ]


def test_replay_by_header_reads_edge_case_files_and_keeps_empty_and_duplicate_records(
    spark, topic, tmp_path
):
    # All files are synthetic, including the corrupt one.
    contents = {
        "late header.csv": b"\n \t\r\n\xef\xbb\xbfid,site\n1,\n1,\n,\n",
        "100%20 +[é]#.csv": b"site,id\nhall,2",
        "packed.csv.gz": gzip.compress(b"\xef\xbb\xbfid,site\n3,7\n"),
        "damaged.csv": b"id,\xff\n4,5\n",
        "header only.csv": b"other",
        "blank.csv": b"\n\n",
        "_hidden.csv": b"id\ntext\n",
    }
    (tmp_path / "exports").mkdir()
    for name, content in contents.items():
        (tmp_path / "exports" / name).write_bytes(content)
    replay_by_header(CsvFiles(spark, str(tmp_path / "exports")), topic)
    assert [json.loads(payload) for payload in values(topic.read(), "payload")] == [
        {"id": 1, "site": None},
        {"id": 1, "site": None},
        {"id": 3, "site": "7"},
        {"id": 4, "\ufffd": 5},
        {"id": None, "site": None},
        {"site": "hall", "id": 2},
    ]


def test_replay_by_header_loads_no_rows_from_empty_folder(spark, topic, tmp_path):
    (tmp_path / "exports").mkdir()
    assert (
        replay_by_header(CsvFiles(spark, str(tmp_path / "exports")), topic).rows_loaded
        == 0
    )


def test_reading_headers_runs_no_jobs_and_type_inference_shares_one_scan(
    spark, tmp_path
):
    def count_spark_jobs(func) -> int:
        job_group = uuid.uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            func()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    for name in "abc":
        (tmp_path / f"{name}.csv").write_text(f"id,{name}\n1,x\n")
    csv_files = CsvFiles(spark, str(tmp_path))
    assert count_spark_jobs(csv_files.read_by_header) == 0
    one_layout = CsvFiles(spark, str(tmp_path / "a.csv")).read_by_header()
    three_layouts = csv_files.read_by_header()
    assert (
        count_spark_jobs(lambda: find_numeric_fields(three_layouts))
        == count_spark_jobs(lambda: find_numeric_fields(one_layout))
        > 0
    )


def test_missing_input_sends_nothing(spark, topic, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        replay(CsvFiles(spark, str(tmp_path / "missing.csv")), topic)
    assert not (tmp_path / "topic").exists()


@pytest.mark.parametrize("max_rows", [0, 2])
def test_max_rows_limits_replay_to_first_records(spark, topic, tmp_path, max_rows):
    csv_files = CsvFiles(
        spark, write_csv(tmp_path / "a.csv", [make_reading(0, n) for n in range(5)])
    )
    assert replay(csv_files, topic, max_rows=max_rows).messages_sent == max_rows
    assert values(decode(topic.read()), "temp_c") == list(range(max_rows))


def test_readings_are_sharded_round_robin(spark, topic):
    report_df = publish_in_shards(
        make_readings_df(spark, [make_reading(0, n) for n in range(7)]), topic, shards=3
    )
    assert values(report_df.drop("rows_per_second")) == [
        (0, 3, 0, 6),
        (1, 2, 1, 4),
        (2, 2, 2, 5),
    ]
    assert values(decode(topic.read()), "temp_c", "partition_no") == [
        (n, n % 3) for n in range(7)
    ]


def test_folder_topic_message_ids_increase_monotonically(spark, topic):
    for start in (0, 3):
        publish(
            make_readings_df(spark, [make_reading(0, start + n) for n in range(3)]),
            topic,
        )
    assert [
        temp_c for _, temp_c in values(decode(topic.read()), "message_id", "temp_c")
    ] == list(range(6))


def test_large_ids_from_single_publish_split_into_balanced_ordered_blocks(spark, topic):
    topic.publish(
        spark.range(0, 12_000, 1, 2).selectExpr("CAST('x' AS binary) AS payload")
    )
    messages = topic.read()
    blocks_df = with_block(
        messages, "message_id", compute_block_boundaries(messages, "message_id", 16)
    )
    blocks = [block for _, block in values(blocks_df, "message_id", BLOCK_COLUMN)]
    assert blocks == sorted(blocks)
    assert all(500 < blocks.count(block) < 1_000 for block in range(16))


def test_kafka_records_get_unique_ids_in_send_order(spark):
    positions = [
        (utc_timestamp(0), 9, 2**62),
        (utc_timestamp(1), 0, 10),
        (utc_timestamp(1), 1, 0),
        (utc_timestamp(1), 1, 1),
    ]
    records_df = create_small_df(
        spark,
        [(None, str(n).encode(), *position) for n, position in enumerate(positions)],
        "key binary, value binary, timestamp timestamp, partition int, offset bigint",
    )
    ids, payloads = zip(
        *values(from_kafka_records(records_df), "message_id", "payload")
    )
    assert len(set(ids)) == 4
    assert payloads == (b"0", b"1", b"2", b"3")


def test_kafka_messages_have_no_key(spark):
    messages = make_messages_df(spark, ["a"])
    assert to_kafka_records(messages).columns == ["value", "partition"]
    assert to_kafka_records(messages.select("payload")).columns == ["value"]


def test_kafka_options_use_tls_and_earliest_offsets_and_tolerate_data_loss(spark):
    # The broker and password are dummy values.
    options = tls_options("/etc/trust.jks", "made-up") | {
        "maxOffsetsPerTrigger": "5",
        "kafka.linger.ms": "1",
    }
    topic = KafkaTopic(spark, "example.invalid:9093", "readings", options)
    common_options = {
        "kafka.bootstrap.servers": "example.invalid:9093",
        "kafka.security.protocol": "SSL",
        **options,
    }
    consumer_options = {
        "subscribe": "readings",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert topic.consumer_options() == common_options | consumer_options
    assert topic.producer_options() == common_options | {
        "topic": "readings",
        "kafka.batch.size": "32768",
    }
    assert "made-up" not in repr(topic)
