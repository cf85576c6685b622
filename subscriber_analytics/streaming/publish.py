"""Publish revenue one week at a time, and deliver weeks incrementally with a saved cursor."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rows import row_json
from ..operators.filters import revenue_week_slice
from ..schemas import FINAL_WEEK, FIRST_WEEK
from ..sources import fs
from ..sources.tables import replace_week


@dataclass
class TopicSink:
    """Where published messages go: a Kafka topic, or a folder of text files (one message per line)."""

    format: str = "kafka"
    path: str | None = None
    options: dict = field(default_factory=dict)


def week_messages(revenue: DataFrame, week: int) -> DataFrame:
    """One keyless message per fact of ``week``: a JSON object with nulls kept as JSON null."""
    facts = revenue_week_slice(revenue, week).select("msisdn", "week_number", "revenue_usd")
    return facts.select(row_json(facts, keep_nulls=True).alias("value"))


class WeekLog:
    """An append-only log of committed weeks; its position is the largest week recorded.

    Each commit creates one empty marker file named after the week, an
    atomic operation on every file system, so a crash never leaves the log
    half written and reading the position needs no Spark job.
    """

    PREFIX, SUFFIX = "week-", ".done"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def weeks(self) -> list[int]:
        names = fs.file_names(self.spark, self.path)
        return sorted(int(n[len(self.PREFIX):-len(self.SUFFIX)]) for n in names
                      if n.startswith(self.PREFIX) and n.endswith(self.SUFFIX))

    def last(self) -> int | None:
        weeks = self.weeks()
        return weeks[-1] if weeks else None

    def record(self, week: int) -> None:
        fs.create_marker(self.spark, f"{self.path}/{self.PREFIX}{week:06d}{self.SUFFIX}")


def publish_week(revenue: DataFrame, week: int, sink: TopicSink, log: WeekLog) -> None:
    """Publish one week; the week is logged as published only after the write commits.

    The text-folder sink replaces the week's folder, so a rerun after a
    failure does not duplicate messages.  Kafka delivery is at-least-once.
    """
    messages = week_messages(revenue, week)
    if sink.format == "kafka":
        messages.write.format("kafka").options(**sink.options).save()
    else:
        messages.write.mode("overwrite").format(sink.format).options(**sink.options).save(
            f"{sink.path.rstrip('/')}/week_number={week}")
    log.record(week)


def deliver_next_week(revenue: DataFrame, out_path: str, log: WeekLog, first_week: int = FIRST_WEEK,
                      last_week: int = FINAL_WEEK) -> int | None:
    """Deliver the next undelivered week to ``out_path``; ``None`` once ``last_week`` is done.

    Delivery replaces the week's partition, and the cursor moves only after
    it commits, so a run that stops midway is simply repeated in full.
    """
    done = log.last()
    week = first_week if done is None else done + 1
    if week > last_week:
        return None
    rows = revenue_week_slice(revenue, week).select(
        F.lit(week - first_week + 1).alias("step"), "msisdn", "week_number", "revenue_usd")
    replace_week(rows, out_path, week)
    log.record(week)
    return week
