"""The warehouse layers built from one folder of raw tables.

``Layers`` wires the operators the way the jobs chain them: raw -> cleaned
detail (logs, routed facts, dimensions) -> derived detail (visits, bounces,
wide facts) -> 10-second summaries.  Each layer is built once per ``Layers``
object, so a query that uses a layer twice hands Spark the same plan twice
and the shared shuffles are reused.  Only ``share`` runs jobs before an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.timecols import MS_PER_DAY, day_start
from tidemart.operators import changes, dimensions, facts, keywords, logs, orders, reports, stats, visits
from tidemart.session import shared_dir
from tidemart.sources.tables import DIM_COLUMNS, RawTables


class Layers:
    def __init__(self, spark: SparkSession, base_dir: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.raw = RawTables(spark, base_dir)
        self._over = tables or {}
        self._served: set[str] = set()
        self._day: Column | None = None

    def of_day(self, day) -> Layers:
        """Keep to what reports of one UTC day read: its logs (and those that can follow a visit start) and orders.

        The new flag is still repaired from the logs of all days.  Summaries of other days are not complete then.
        """
        self._day = day_start(reports.report_day(day))
        return self

    def use(self, layer: str, df: DataFrame) -> None:
        """Serve ``layer`` from ``df`` (e.g. the stored table) instead of building it."""
        if not isinstance(getattr(type(self), layer, None), cached_property):
            raise AttributeError(layer)
        self.__dict__[layer] = df
        self._served.add(layer)

    def share(self, *names: str) -> None:
        """Checkpoint what a summary reads several times: the parse behind ``logs``, or ``routed`` (changes).

        A visitor summary reads the page logs for views, visits, visit starts
        and bounces; an order summary reads the routed feed for fact streams
        and dimensions.  One reliable checkpoint in the shared folder replaces
        that many re-parses and cuts the lineage, so a lost executor does not
        replay the parse.  Repairing the new flag reads its input three times, so logs
        are kept as parsed, and repaired by what needs the flag; only the logs of a
        single day, which are few, are kept repaired.  Name only what the query reads: each runs as a job
        of its own at once.  Layers served from stored tables, or shared
        before, are left as they are.  Spark deletes the files once nothing
        refers to them (``spark.cleaner.referenceTracking.cleanCheckpoints``).
        """
        shared_dir(self.spark)
        for name in names:
            if name == "logs" and name not in self._served and self._day is None:
                self.__dict__.pop(name, None)  # built anew, from the checkpoint
                name = "parsed_logs"
            if name not in self._served:
                self.use(name, getattr(self, name).checkpoint(eager=True))

    def table(self, name: str) -> DataFrame:
        """A raw table, or the frame given in its place."""
        return self._over[name] if name in self._over else getattr(self.raw, name)

    # -- clickstream ---------------------------------------------------------
    @cached_property
    def parsed_logs(self) -> DataFrame:
        text = F.when(F.col("reason").isNotNull(), F.col("line"))  # only rejects need it
        return logs.parse_lines(self.table("app_log")).withColumn("line", text)

    @cached_property
    def logs(self) -> DataFrame:
        found = logs.repair_new_flag(self.parsed_logs).drop("recv_time")
        if self._day is None:
            return found
        start = F.unix_millis(self._day)
        return found.where((F.col("ts") >= start) & (F.col("ts") < start + MS_PER_DAY + visits.BOUNCE_TIMEOUT_MS))

    @cached_property
    def clean_logs(self) -> DataFrame:
        return logs.clean_logs(self.logs)

    @cached_property
    def start_logs(self) -> DataFrame:
        return logs.start_logs(self.logs)

    @cached_property
    def pages_full(self) -> DataFrame:
        return logs.page_logs(self.logs)

    @cached_property
    def page_logs(self) -> DataFrame:
        return self.pages_full.select(*logs.PAGE_COLUMNS)

    @cached_property
    def display_logs(self) -> DataFrame:
        return logs.display_logs(self.pages_full)

    @cached_property
    def session_entries(self) -> DataFrame:
        return logs.session_entries(self.page_logs)

    @cached_property
    def unique_visits(self) -> DataFrame:
        return visits.unique_visits(self.page_logs)

    @cached_property
    def bounces(self) -> DataFrame:
        return visits.bounces(self.page_logs)

    # -- change feed ---------------------------------------------------------
    @cached_property
    def parsed_changes(self) -> DataFrame:
        return changes.parse_changes(self.table("db_changes"))

    @cached_property
    def valid_changes(self) -> DataFrame:
        return changes.valid_changes(self.parsed_changes)

    @cached_property
    def routed(self) -> DataFrame:
        return changes.route_changes(self.valid_changes, self.table("table_process")).select(*changes.ROUTED_COLUMNS)

    @cached_property
    def snapshot(self) -> DataFrame:
        dims = {name: self.table(name) for name in DIM_COLUMNS}
        return dimensions.apply_changes(dimensions.base_rows(dims), dimensions.dim_changes(self.routed))

    @cached_property
    def lookup_snapshot(self) -> DataFrame:
        """The snapshot as lookups read it: built per table, so one table's lookup reads only that table."""
        if "snapshot" in self._served:
            return self.snapshot
        dims = {name: self.table(name) for name in DIM_COLUMNS}
        return dimensions.snapshot_by_table(dims, dimensions.dim_changes(self.routed))

    def fact(self, name: str) -> DataFrame:
        return getattr(facts, name)(self.routed)

    @cached_property
    def orders(self) -> DataFrame:
        return facts.typed_orders(self.routed)

    @cached_property
    def order_lines(self) -> DataFrame:
        return facts.typed_order_lines(self.routed)

    @cached_property
    def payments(self) -> DataFrame:
        return facts.typed_payments(self.routed)

    @cached_property
    def order_wide(self) -> DataFrame:
        return orders.order_wide(self.orders, self.order_lines)

    @cached_property
    def payment_wide(self) -> DataFrame:
        return orders.payment_wide(self.payments, self.order_wide)

    # -- summaries -----------------------------------------------------------
    @cached_property
    def visitor_stats(self) -> DataFrame:
        self.share("logs")
        return stats.visitor_stats(self.page_logs, self.unique_visits, self.bounces)

    @cached_property
    def product_stats(self) -> DataFrame:
        self.share("logs", "routed")
        events = stats.product_events(
            self.display_logs, self.page_logs, facts.typed_carts(self.routed), self.order_wide,
            self.payment_wide, facts.typed_refunds(self.routed), facts.typed_comments(self.routed))
        measured = stats.product_measures(events)
        return dimensions.enrich_products(measured, self.lookup_snapshot).select(*stats.PRODUCT_COLUMNS)

    def _reported_orders(self) -> DataFrame:
        if self._day is None:
            return self.order_wide
        made = F.col("create_time")
        return self.order_wide.where((made >= self._day) & (made < self._day + F.expr("INTERVAL 1 DAY")))

    @cached_property
    def product_sales(self) -> DataFrame:
        """The order measures of ``product_stats`` with names, without reading the clickstream."""
        self.share("routed")
        return dimensions.enrich_products(stats.product_sales(self._reported_orders()), self.lookup_snapshot)

    @cached_property
    def province_stats(self) -> DataFrame:
        self.share("routed")
        measured = stats.province_measures(self._reported_orders())
        return dimensions.enrich_provinces(measured, self.lookup_snapshot).select(*stats.PROVINCE_COLUMNS)

    @cached_property
    def page_stats(self) -> DataFrame:
        return stats.page_stats(self.page_logs)

    @cached_property
    def search_keyword_stats(self) -> DataFrame:
        return keywords.search_keyword_stats(self.page_logs)

    @cached_property
    def product_keyword_stats(self) -> DataFrame:
        return keywords.product_keyword_stats(self.product_stats)

    @cached_property
    def keyword_stats(self) -> DataFrame:
        self.share("logs", "routed")
        return keywords.keyword_stats(self.search_keyword_stats, self.product_keyword_stats)
