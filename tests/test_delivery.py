"""Tests for message size limits and dead-letter redelivery. The payloads are synthetic."""

from dataclasses import replace

from isotherm.jobs.delivery import MessageForwarder
from isotherm.sources.topics import FolderTopic, KafkaTopic
from tests.building import make_messages_df, values

PAYLOADS = [b"", b"1234", b"1234", "ééé".encode(), b"\xff" * 9, None]


def test_redelivery_resends_only_dead_letters(spark, tmp_path, caplog):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    forwarder = MessageForwarder(spark, str(tmp_path))
    reports = [
        forwarder.deliver(
            make_messages_df(spark, PAYLOADS), replace(topic, max_message_bytes=4)
        ),
        forwarder.redeliver(replace(topic, max_message_bytes=6)),
        forwarder.redeliver(topic, run=3),
    ]
    assert [(report.messages_sent, report.messages_refused) for report in reports] == [
        (3, 2),
        (1, 1),
        (1, 0),
    ]
    assert values(topic.read(), "payload") == PAYLOADS[:-1]
    assert values(forwarder.dead_letters.read(), "refused_in_run", "payload") == [
        (1, PAYLOADS[3]),
        (1, PAYLOADS[4]),
        (2, PAYLOADS[4]),
    ]
    assert values(forwarder.deliveries.read(), "sent_in_run", "failure") == [
        *[(1, None)] * 3,
        (2, "too_large"),
        (3, "too_large"),
    ]
    assert (
        '{"message_id":3,"partition_no":0,"offset_no":3},"reason":"too_large"'
        in caplog.text
    )


def test_kafka_message_size_limit_is_derived_from_max_request_size(spark):
    topic = KafkaTopic(spark, "example.invalid:9093", "readings")
    assert 1_000_000 < topic.max_message_bytes < 2**20
    assert (
        4_999_000
        < replace(
            topic, options={"kafka.max.request.size": "5000000"}
        ).max_message_bytes
        < 5_000_000
    )
