"""Scheduled report runs: every report of a group, each written as its own dated output.

A report is the catalogue's table ``<group>/<date>/<report>``.  A rerun publishes a
new version, which replaces the one before for readers of ``current_report``; a
failed rerun leaves the last good report in place, and other dates are never touched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.periods import DEFAULT_AS_OF, DEFAULT_AS_OF_TS, as_date
from ledgerloom.plans import budget, inventory, order_reports, production, receivables, sales
from ledgerloom.session import job_folder
from ledgerloom.sources.catalogue import Catalogue

REPORT_GROUPS: dict[str, tuple[Callable[..., DataFrame], ...]] = {
    "morning": (receivables.receivables_aging_summary_job, receivables.receivables_aging_detail_job,
                inventory.stock_summary_job, inventory.stock_by_entity_job),
    "afternoon": (budget.backlog_summary_job, budget.backlog_drilldown_job, budget.regional_backlog_job,
                  order_reports.new_orders_report_job),
    "weekly": (sales.volume_summary_job, sales.volume_by_customer_job, production.production_cost_report_job,
               production.production_volume_report_job, order_reports.order_audit_report_job),
}
# Reports on the hours before a point in time; they run as of noon.
TIMED_REPORTS = (order_reports.new_orders_report_job, order_reports.order_audit_report_job)


def report_name(group: str, as_of, report: str) -> str:
    return f"{group}/{as_date(as_of).isoformat()}/{report}"


def write_reports(spark: SparkSession, root: str, target: str, report_group: str = "morning",
                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write each report of the group below ``target`` and list its rows; an unknown group has none."""
    noon = dt.datetime.combine(as_date(as_of), DEFAULT_AS_OF_TS.time())
    catalogue, written = Catalogue(spark, target), []
    for job in REPORT_GROUPS.get(report_group, ()):
        report = job.__name__.removesuffix("_job")
        rows = job(spark, root, as_of_ts=noon) if job in TIMED_REPORTS else job(spark, root, as_of=as_of)
        if "row_order" in rows.columns:
            rows = rows.orderBy("row_order")
        counted = catalogue.publish(report_name(report_group, as_of, report), rows, keep=1)
        written.append((report_group, report, counted["rows"]))
    return spark.createDataFrame(written, "report_group string, report string, rows bigint")


def current_report(spark: SparkSession, target: str, report_group: str, as_of, report: str) -> DataFrame:
    """The report as its newest run wrote it, in the order of its rows."""
    rows = Catalogue(spark, target).read(report_name(report_group, as_of, report))
    return rows.orderBy("row_order") if "row_order" in rows.columns else rows


def scheduled_reports_job(spark: SparkSession, root: str, report_group: str = "morning",
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    return write_reports(spark, root, job_folder(spark, root, "scheduled_reports"), report_group, as_of)
