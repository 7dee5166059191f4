"""Kafka source options (the connector itself is not exercised here)."""

from stockpulse.sources.topics import KafkaTopic


def test_stream_reads_from_the_earliest_offset():
    opts = KafkaTopic("broker:9092", "stock_operation").reader_options(streaming=True)
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "stock_operation",
                    "startingOffsets": "earliest"}


def test_bounded_replay_reads_to_the_latest_offset_and_accepts_overrides():
    topic = KafkaTopic("b:1", "stock_call", options={"kafka.security.protocol": "SSL"})
    opts = topic.reader_options(streaming=False)
    assert opts["startingOffsets"] == "earliest" and opts["endingOffsets"] == "latest"
    assert opts["kafka.security.protocol"] == "SSL"
