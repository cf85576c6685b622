"""Jobs that keep the stored tables right over time: corrections, erasure, and the weekly reporting cycle.

All of them can stop at any point and simply be run again.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.feed import feed_decode
from ..operators.filters import closed_weeks
from ..operators.history import HISTORY, next_history
from ..operators.master import enrich_facts, subscriber_dimensions
from ..operators.membership import likely_members
from ..operators.skew import left_join_unique
from ..session import new_work_dir
from ..sources import documents, fs, tables
from ..sources.changes import Snapshots, WeeklyTable
from ..streaming import publish
from ..streaming.enrich import store_dimension_table
from .inputs import Extracts
from .views import register_report_views

MONEY_SUM = schemas.MONEY_SUM.simpleString()


def restate_weeks(master: WeeklyTable, corrected: DataFrame, weeks: list[int], dims: DataFrame | list[DataFrame]) -> DataFrame:
    """Make ``corrected`` the only revenue of ``weeks``, all of them in one change, and compare each week before and after.

    A week without corrected facts becomes empty.  Other weeks are neither read
    nor written.
    """
    def totals(name: str) -> DataFrame:
        return master.rows().groupBy("week_number").agg(F.count("*").alias(f"rows_{name}"),
                                                        F.sum(F.col("revenue_usd").cast(MONEY_SUM)).cast(MONEY_SUM).alias(f"revenue_{name}"))
    before = totals("before")
    master.change(enrich_facts(corrected.where(F.col("week_number").isin(weeks)), dims), replaced=weeks)
    count = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    return before.join(totals("after"), "week_number", "full").select(
        "week_number", F.col("week_number").isin(weeks).alias("restated"), count("rows_before"), count("rows_after"), "revenue_before", "revenue_after")


class SubscriberHistory:
    """The stored versions of all subscribers' clean CRM attributes, at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.stored = spark, Snapshots(spark, path)

    def rows(self) -> DataFrame:
        path = self.stored.current()
        return self.spark.createDataFrame([], HISTORY) if path is None else tables.read_stored(self.spark, path, HISTORY)

    def apply(self, crm: DataFrame, week: int) -> None:
        """Bring a clean extract into force from ``week`` on; one that changes nothing can be applied again.

        Extracts must come in the order of their weeks.
        """
        history = self.rows()
        newest = history.agg(F.max(F.greatest("valid_from", F.col("valid_to") + 1))).first()[0]
        if newest is not None and week < newest:
            raise ValueError(f"the history already holds an extract of week {newest}, later than week {week}")
        self.stored.replace(lambda path: tables.store_table(next_history(history, crm, week), path))


def refresh_collection(spark: SparkSession, stored: Snapshots, clean: DataFrame) -> dict[str, int]:
    """Bring a document collection to the rows of ``clean``, one for each MSISDN, and say what that changed.

    Documents match by MSISDN, null matching null.  The new documents replace the
    old ones in one step, so readers find one state or the other.
    """
    read = lambda: documents.document_scan(spark, stored.current(), clean.schema)
    old = spark.createDataFrame([], clean.schema) if stored.current() is None else read()
    sides = [t.select("MSISDN", F.struct(*clean.columns).alias("document")).alias(name) for t, name in ((old, "old"), (clean, "new"))]
    both = sides[0].join(sides[1], F.col("old.MSISDN").eqNullSafe(F.col("new.MSISDN")), "full")
    was, now = F.col("old.document"), F.col("new.document")
    counts = both.agg(F.count_if(was.isNull()).alias("inserted"), F.count_if(was.isNotNull() & now.isNotNull() & (was != now)).alias("replaced"),
                      F.count_if(now.isNull()).alias("deleted"), F.count_if(was.eqNullSafe(now)).alias("unchanged")).first().asDict()
    if stored.current() is None or counts["inserted"] + counts["replaced"] + counts["deleted"]:
        stored.replace(lambda path: documents.document_sink(clean, path))
    return counts | {"documents": read().count()}


class Erasure:
    """Erase subscribers from stored tables on request.

    ``work`` is a folder of its own for each list of requests.  It holds the
    requests, a clean copy of each table and marks of the steps that are done, so
    :meth:`run` finishes the same requests after a failure.  A table is replaced
    only once its clean copy is complete.  In the end the requests themselves are
    emptied, as they are the last place that names the subscribers.
    """

    TABLES = {"crm_raw": schemas.CRM_RAW, "device_raw": schemas.DEVICE_RAW, "revenue_raw": schemas.REVENUE, "master_table": schemas.MASTER}
    #: Tables of which the subscribers' rows go; elsewhere rows stay as revenue of nobody.
    DELETED = ("crm_raw", "device_raw")

    def __init__(self, spark: SparkSession, work: str):
        self.spark, self.work = spark, work.rstrip("/")

    def _done(self, step: str) -> bool:
        return fs.exists(self.spark, f"{self.work}/done/{step}")

    def _mark(self, step: str) -> None:
        fs.create_marker(self.spark, f"{self.work}/done/{step}")

    def request(self, msisdns: DataFrame) -> None:
        """Save the subscribers to erase: the non-null values of column ``msisdn``."""
        if not self._done("requests"):
            msisdns.select("msisdn").where("msisdn is not null").distinct().write.mode("overwrite").parquet(f"{self.work}/requests")
            self._mark("requests")

    def _requests(self) -> DataFrame:
        return self.spark.read.schema("msisdn string").parquet(f"{self.work}/requests")

    def _counts(self, name: str, rows: DataFrame) -> None:
        """Save the number of rows, and of those that name a subscriber to erase."""
        likely, _ = likely_members(rows.select("msisdn"), self._requests(), "msisdn")
        held = likely.groupBy("msisdn").agg(F.count("*").alias("held")).join(self._requests(), "msisdn")
        counts = rows.agg(F.count("*").alias("rows")).crossJoin(held.agg(F.coalesce(F.sum("held"), F.lit(0)).alias("held")))
        counts.write.mode("overwrite").parquet(f"{self.work}/{name}")

    def run(self, stored: dict[str, str]) -> DataFrame:
        """Erase from the stored ``{name: path}``, names as in ``TABLES``; the master table is partitioned by week.

        Reports for each table its rows and those that name a subscriber, before and after.
        """
        for name, path in stored.items():
            partitions = ["week_number"] if name == "master_table" else None
            read = lambda folder: tables.read_stored(self.spark, folder, self.TABLES[name])
            if not self._done(f"{name}-copied"):
                self._counts(f"{name}-before", read(path))
                tables.store_table(self._clean(name, read(path), partitions), f"{self.work}/{name}", partition_by=partitions, gathered=True)
                self._mark(f"{name}-copied")
            if not self._done(f"{name}-replaced"):
                tables.store_table(read(f"{self.work}/{name}"), path, partition_by=partitions, gathered=True)
                self._mark(f"{name}-replaced")
            if not self._done(f"{name}-counted"):
                self._counts(f"{name}-after", read(path))
                self._mark(f"{name}-counted")
        self.spark.createDataFrame([], "msisdn string").write.mode("overwrite").parquet(f"{self.work}/requests")
        return self._report(list(stored))

    def _clean(self, name: str, table: DataFrame, partitions: list[str] | None) -> DataFrame:
        """``table`` without the subscribers; only rows that may be theirs are moved, the rest stays in place."""
        likely, others = likely_members(table, self._requests(), "msisdn")
        flagged = left_join_unique(likely, self._requests().withColumn("erased", F.lit(True)), "msisdn")
        erased = F.coalesce("erased", F.lit(False))
        if name in self.DELETED:
            return others.unionByName(flagged.where(~erased).select(table.columns))
        nobody = {c: F.lit(schemas.NO_MATCH) for c in schemas.MASTER_STRING_ATTRIBUTES} | {"msisdn": F.lit(None), "year_of_birth": F.lit(None)}
        cleaned = flagged.select(*[F.when(erased, nobody[c]).otherwise(F.col(c)).alias(c) if c in nobody else F.col(c) for c in table.columns])
        return others.unionByName(cleaned.hint("rebalance", *partitions) if partitions else cleaned)

    def _report(self, names: list[str]) -> DataFrame:
        rows = None
        for name in names:
            before, after = (self.spark.read.parquet(f"{self.work}/{name}-{when}") for when in ("before", "after"))
            row = before.select(F.lit(name).alias("table_name"), F.col("rows").alias("rows_before"), after.select("rows").scalar().alias("rows_after"),
                                F.col("held").alias("affected_rows"), after.select("held").scalar().alias("remaining_rows"))
            rows = row if rows is None else rows.unionByName(row)
        return rows


class ReportingCycle:
    """Bring one week after another from the revenue extract through the topic into the master table and the reports.

    A week's rows and the note that it is stored appear as one change, so a
    restart neither loses nor doubles them.  A week is logged once the reports show
    it; steps that a stop left open are done again from what is stored.
    """

    def __init__(self, spark: SparkSession, root: str, revenue: DataFrame, dims: DataFrame):
        self.spark, self.root, self.revenue, self.dims = spark, root.rstrip("/"), revenue, dims
        self.master = WeeklyTable(spark, f"{root}/master", schemas.MASTER)
        self.published = publish.WeekLog(spark, f"{root}/published")

    def _messages(self, week: int) -> DataFrame:
        """A published week as topic messages; only the value matters here."""
        values = self.spark.read.text(f"{self.root}/messages/week_number={week}").select("value")
        return values.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.FEED if f.name != "value"], "value")

    def store(self, week: int) -> None:
        """Publish a week and append what its messages say to the master table.

        The decoded facts are stored first, since the join reads them several times.
        """
        if week not in self.published.weeks():
            publish.publish_week(self.revenue, week, publish.TopicSink("text", f"{self.root}/messages"), self.published)
        if self.master.notes.get("week", week - 1) < week:
            facts = f"{self.root}/facts/{week:06d}"
            tables.store_table(feed_decode(self._messages(week)).select(*schemas.REVENUE.names), facts)
            self.master.change(enrich_facts(tables.read_stored(self.spark, facts, schemas.REVENUE), self.dims), replaced=[week], notes={"week": week})

    def report(self, week: int) -> None:
        """Refresh the report views, so that they show the week, and log the run."""
        master = self.master.rows()
        register_report_views(master)
        revenue = self.spark.table("WEEKLY_REVENUE_BRAND_NAME").agg(F.sum("Total Revenue")).first()[0]
        rows, stored = master.agg(F.count("*"), F.count_if(F.col("week_number") == week)).first()
        run = {"week_number": week, "published": self._messages(week).count(), "stored": stored, "master_rows": rows,
               "last_closed_week": closed_weeks(master).agg(F.max("week_number")).first()[0], "closed_revenue": None if revenue is None else str(revenue)}
        fs.write_text(self.spark, f"{self.root}/runs/{week:06d}.json", json.dumps(run))

    def run(self, first_week: int = schemas.FIRST_WEEK, last_week: int = schemas.FINAL_WEEK) -> DataFrame:
        """Run all weeks that are not logged yet, and return the log."""
        for week in range(first_week, last_week + 1):
            if not fs.exists(self.spark, f"{self.root}/runs/{week:06d}.json"):
                self.store(week)
                self.report(week)
        columns = "week_number int, published bigint, stored bigint, master_rows bigint, last_closed_week int, closed_revenue"
        runs = self.spark.read.schema(f"{columns} string").json(f"{self.root}/runs")
        return runs.withColumn("closed_revenue", F.col("closed_revenue").cast(MONEY_SUM)).orderBy("week_number")


def weekly_reporting_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the weekly cycle from revenue extract to reports for every week, and return its log."""
    x, root = Extracts(spark, base_dir), new_work_dir(spark, "cycle")
    tables.store_table(x.revenue, f"{root}/revenue", partition_by=["week_number"])
    dims = store_dimension_table(subscriber_dimensions(x.crm_clean, x.device_clean), f"{root}/dimensions", "cycle_dimensions_" + root.rsplit("-", 1)[-1])
    revenue = tables.read_stored(spark, f"{root}/revenue", schemas.REVENUE)
    return ReportingCycle(spark, root, revenue, spark.table(dims)).run()
