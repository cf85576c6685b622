"""Read the revenue topic as a stream, from Kafka or from captured files."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


@dataclass
class TopicSource:
    """Where revenue messages come from.

    ``format="kafka"`` reads a live topic (``options`` carries
    ``kafka.bootstrap.servers`` and ``subscribe``).  Any file format reads
    messages captured with the topic's columns (topic, partition, offset,
    timestamp, value) from ``path``, with the declared message schema.
    """

    format: str = "kafka"
    path: str | None = None
    options: dict = field(default_factory=dict)


def captured_topic(base_dir: str, table: str = "revenue_feed") -> TopicSource:
    """A Parquet capture of the topic stored as ``<base_dir>/<table>.parquet``."""
    return TopicSource("parquet", base_dir, {"pathGlobFilter": f"{table}.parquet"})


def read_topic_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """A streaming DataFrame of messages with the declared message schema."""
    if source.format == "kafka":
        raw = spark.readStream.format("kafka").options(**source.options).load()
    else:
        raw = (spark.readStream.format(source.format).schema(schemas.FEED)
               .options(**source.options).load(source.path))
    return raw.select(*[F.col(f.name).cast(f.dataType) for f in schemas.FEED.fields])
