"""Plan which offsets of a topic a bounded read takes, partition by partition.

Positions are plain dictionaries, partition to offset: the next offset to read,
or the offset after the last one. A plan is made from positions alone, before
any record is read, so a broker only sends what the run needs.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

#: How Spark's Kafka source writes "from the first record" and "up to the last one".
EARLIEST, LATEST = -2, -1


def planned_ends(start: dict[int, int], following: dict[int, int], n: int) -> dict[int, int]:
    """Per partition, where a read of about ``n`` records ends.

    ``following`` holds the offset after each partition's last record; a
    partition without a ``start`` is new and begins at 0. All partitions end
    at one common offset, or at their own last record if that is earlier, so
    the range holds the first records in order of offset, then partition. It is
    the shortest such range with ``n`` offsets, or everything. Offsets that no
    record has (gaps) count, so it may hold fewer records than ``n``.
    """
    begin = {p: start.get(p, 0) for p in following}
    size = lambda bound: sum(max(min(end, bound) - begin[p], 0) for p, end in following.items())
    low, high = min(begin.values(), default=0), max(following.values(), default=0)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if size(middle) >= n else (middle + 1, high)
    return {p: max(min(end, low), begin[p]) for p, end in following.items()}


def source_options(topic: str, start: dict[int, int] | None = None, end: dict[int, int] | None = None) -> dict[str, str]:
    """Options of Spark's Kafka source for a batch read between positions.

    The source wants every partition in both positions. Those that one of them
    lacks are read from their first or up to their last record.
    """
    if start is None and end is None:
        return {"subscribe": topic, "startingOffsets": "earliest", "endingOffsets": "latest"}
    partitions = sorted({*(start or {}), *(end or {})})
    offsets = lambda known, default: json.dumps({topic: {str(p): (known or {}).get(p, default) for p in partitions}})
    return {
        "assign": json.dumps({topic: partitions}),
        "startingOffsets": offsets(start, EARLIEST),
        "endingOffsets": offsets(end, LATEST),
    }


def broker_positions(spark: SparkSession, options: dict, topic: str) -> dict[int, int]:
    """The offset after each partition's last committed record, asked from the broker; no record is read.

    Uses the Kafka client that comes with Spark's Kafka connector.
    """
    jvm = spark.sparkContext._jvm
    settings = jvm.java.util.Properties()
    for name, value in options.items():
        if name.startswith("kafka."):
            settings.put(name.removeprefix("kafka."), value)
    for side in ("key", "value"):
        settings.put(f"{side}.deserializer", "org.apache.kafka.common.serialization.ByteArrayDeserializer")
    settings.put("isolation.level", "read_committed")
    consumer = jvm.org.apache.kafka.clients.consumer.KafkaConsumer(settings)
    try:
        partitions = jvm.java.util.ArrayList()
        for info in consumer.partitionsFor(topic):
            partitions.add(jvm.org.apache.kafka.common.TopicPartition(topic, info.partition()))
        return {p.partition(): int(o) for p, o in consumer.endOffsets(partitions).items()}
    finally:
        consumer.close()
