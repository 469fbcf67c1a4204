"""Scheduled refreshes: rebuild every table of a domain in dependency order.

Each step publishes a new version of its table, so a failed or repeated run never harms
the tables of an earlier one, and a run restarted from any step (or from the start) ends in
the same state.  Steps that do not need each other's tables run side by side, so their tasks
share the cluster.  Invoice and order lines are valued once, by two steps of their own; the
steps after them read what they wrote.  The result lists each table with its row count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import FIRST_EXCEPTION, Future, ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.periods import DEFAULT_AS_OF, DEFAULT_AS_OF_TS, as_date
from ledgerloom.plans import (budget, cube, dimensions, inventory, ledger, order_reports, parties,
                              production, promises, rate_table, receivables, revenue_bridge, sales, segments)
from ledgerloom.session import job_folder
from ledgerloom.sources.catalogue import Catalogue
from ledgerloom.sources.snapshots import full_load, newest_export
from ledgerloom.sources.tables import ErpTables

# A step builds its table from the input root and from tables written by
# earlier steps of the same run, read through ``written(name)``.
Step = tuple[str, Callable[[SparkSession, str, Callable[[str], DataFrame]], DataFrame]]


# Tables for later steps alone; the result doesn't list them.
INTERNAL = ("valued_invoice_lines", "valued_order_lines")

# Steps that run at once.  One step alone seldom fills a cluster: it plans, waits for its last tasks and commits files.
PARALLEL_STEPS = 4


def refreshed_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The current version of a table that a refresh wrote below ``target``."""
    return Catalogue(spark, target).read(name)


def run_steps(spark: SparkSession, root: str, target: str, steps: Sequence[Step],
              start_at: str | None = None) -> DataFrame:
    """Publish each step's table below ``target``; ``start_at`` resumes at a step.

    Steps start in their order, a few at a time, and wait for the tables they read.  A load that may be refused
    ends before any other step starts.  When a step fails, those that run end and no more start, so all
    steps before it are complete.
    """
    names = [n for n, _ in steps]
    if start_at is not None and start_at not in names:
        raise ValueError(f"unknown step {start_at!r}")
    kept, catalogue = names[:names.index(start_at)] if start_at else [], Catalogue(spark, target)
    # What a load must bring to replace the table before.
    loads = {"load_receivable_snapshot": full_load(5), "load_cube_facts": {"accept": cube.some_facts}}
    started: dict[str, Future] = {}

    def written(name: str) -> DataFrame:
        started[name].result()
        return catalogue.read(name)

    def run(name: str, build) -> int:
        if name in kept:
            return catalogue.read(name).count()
        return catalogue.publish(name, build(spark, root, written), **loads.get(name, {}))["rows"]

    pool = ThreadPoolExecutor(PARALLEL_STEPS)
    try:
        for name, build in steps:
            started[name] = pool.submit(inheritable_thread_target(spark)(run), name, build)
            if name in loads:
                started[name].result()
        wait(started.values(), return_when=FIRST_EXCEPTION)
    finally:
        pool.shutdown(cancel_futures=True)
    results = [(name, step.result()) for name, step in started.items()]
    return spark.createDataFrame([r for r in results if r[0] not in INTERNAL], "table_name string, rows bigint")


def _raw(fn, **kw):
    """A step computed from the input tables alone."""
    return lambda spark, root, written: fn(spark, root, **kw)


def daily_steps(as_of=DEFAULT_AS_OF) -> list[Step]:
    noon = dt.datetime.combine(as_date(as_of), DEFAULT_AS_OF_TS.time())

    def t(spark, root):
        return ErpTables(spark, root)

    def lines(spark, root, written):
        """The input tables with invoice and order lines as the first steps valued them."""
        return ErpTables(spark, root, invoice_lines=written("valued_invoice_lines"), order_lines=written("valued_order_lines"))

    def valued(job, **kw):
        return lambda s, r, w: job.over_tables(lines(s, r, w), **kw)

    return [
        ("load_receivable_snapshot", lambda s, r, w: newest_export(t(s, r).receivable_export)),
        ("conform_receivables", lambda s, r, w: receivables.conform_receivables(w("load_receivable_snapshot"))),
        ("receivable_load_audit", lambda s, r, w: receivables.receivable_load_audit(w("load_receivable_snapshot"))),
        ("receivable_history", lambda s, r, w: receivables.receivable_history(t(s, r).receivable_export)),
        ("receivable_schema_drift",
         lambda s, r, w: receivables.receivable_schema_drift(w("load_receivable_snapshot"))),
        ("monthly_rates", lambda s, r, w: rate_table.monthly_rates(t(s, r).rates)),
        ("customer_dimension", _raw(dimensions.customer_dimension_job)),
        ("product_dimension", _raw(dimensions.product_dimension_job)),
        ("master_key_conflicts", _raw(dimensions.master_key_conflicts_job)),
        ("monthly_budget", _raw(budget.monthly_budget_job)),
        ("budget_orphans", _raw(budget.budget_orphans_job)),
        ("valued_invoice_lines", lambda s, r, w: sales.invoice_fact(
            t(s, r).invoice_lines, t(s, r).product_packages, t(s, r).customer_master, t(s, r).rates)),
        ("valued_order_lines", lambda s, r, w: sales.order_fact(
            t(s, r).order_lines, t(s, r).product_packages, t(s, r).customer_master, t(s, r).rates, open_only=False)),
        ("invoiced_sales", valued(sales.invoiced_sales_job)),
        ("line_profit", valued(sales.line_profit_job)),
        ("open_orders", valued(sales.open_orders_job)),
        ("sales_and_orders", valued(sales.sales_and_orders_job, as_of=as_of)),
        ("segmented_sales", lambda s, r, w: segments.segmented_sales(
            sales.actuals(*lines(s, r, w).sales_tables(), as_of), t(s, r).customer_master, segments.blocked_orders(s))),
        ("revenue_bridge", lambda s, r, w: revenue_bridge.revenue_bridge(sales.restated_sales(
            w("valued_invoice_lines"), t(s, r).product_packages, t(s, r).customer_master, t(s, r).rates), as_of)),
        ("constant_currency_sales", valued(sales.constant_currency_sales_job)),
        ("invoice_fx_gaps", valued(sales.invoice_fx_gaps_job)),
        ("new_orders_24h", valued(sales.new_orders_24h_job, as_of_ts=noon)),
        ("order_audit_7d", valued(sales.order_audit_7d_job, as_of_ts=noon)),
        ("rolling_sales_kpis", valued(sales.rolling_sales_kpis_job, as_of=as_of)),
        ("group_kpis", valued(sales.group_kpis_job, as_of=as_of)),
        ("customer_product_kpis", valued(sales.customer_product_kpis_job, as_of=as_of)),
        ("volume_summary", valued(sales.volume_summary_job, as_of=as_of)),
        ("volume_matrix", valued(sales.volume_matrix_job, as_of=as_of)),
        ("volume_by_customer", valued(sales.volume_by_customer_job, as_of=as_of)),
        ("sales_backlog", lambda s, r, w: budget.backlog(*lines(s, r, w).sales_tables(), t(s, r).budget_lines, as_of)),
        ("backlog_periods",
         lambda s, r, w: budget.backlog_periods(*lines(s, r, w).sales_tables(), t(s, r).budget_lines, as_of)),
        ("backlog_by_rep_and_division", lambda s, r, w: budget.backlog_by_rep_and_division(
            w("backlog_periods"), t(s, r).customer_master, t(s, r).product_packages)),
        ("backlog_summary", lambda s, r, w: budget.backlog_summary(w("sales_backlog"))),
        ("backlog_drilldown", lambda s, r, w: budget.backlog_drilldown(w("sales_backlog"), t(s, r).customer_master)),
        ("regional_backlog", lambda s, r, w: budget.regional_backlog(w("sales_backlog"))),
        ("new_orders_report", lambda s, r, w: order_reports.new_orders_report(w("new_orders_24h"))),
        ("open_orders_report", lambda s, r, w: order_reports.open_orders_report(w("open_orders"))),
        ("order_audit_report", lambda s, r, w: order_reports.order_audit_report(w("order_audit_7d"))),
        ("open_receivables", lambda s, r, w: receivables.open_receivables(
            w("conform_receivables"), t(s, r).invoice_lines, t(s, r).customer_master, t(s, r).rates, as_of)),
        ("receivables_aging_summary", lambda s, r, w: receivables.receivables_aging_summary(w("open_receivables"))),
        ("receivables_aging_detail", lambda s, r, w: receivables.receivables_aging_detail(w("open_receivables"))),
        ("receivable_rates_used", _raw(receivables.receivable_rates_used_job)),
        ("general_ledger", _raw(ledger.general_ledger_job, as_of=as_of)),
        ("trial_balance", _raw(ledger.trial_balance_job, fiscal_year=as_date(as_of).year)),
        ("unbalanced_journals", _raw(ledger.unbalanced_journals_job)),
        ("company_profit", lambda s, r, w: parties.company_profit(w("general_ledger"), parties.default_companies(s))),
        ("inventory_valuation", _raw(inventory.inventory_valuation_job, as_of=as_of)),
        ("inventory_movement", _raw(inventory.inventory_movement_job, as_of=as_of)),
        ("stock_with_velocity", lambda s, r, w: inventory.velocity_rows(lines(s, r, w), as_of)
         .select(*inventory.VELOCITY_COLUMNS)),
        ("stock_promises", lambda s, r, w: promises.stock_promises(w("inventory_valuation"), w("open_orders"), as_of)),
        ("stock_by_category", lambda s, r, w: inventory.stock_by_category_report(w("inventory_valuation"))),
        ("stock_summary", lambda s, r, w: inventory.stock_summary(inventory.velocity_rows(lines(s, r, w), as_of))),
        ("stock_by_entity", lambda s, r, w: inventory.stock_by_entity(
            inventory.stock_rows(t(s, r), as_of), inventory.velocity_rows(lines(s, r, w), as_of))),
        ("stock_by_warehouse", lambda s, r, w: inventory.stock_by_warehouse(w("inventory_valuation"))),
        ("inventory_implied_fx", lambda s, r, w: inventory.inventory_implied_fx(w("inventory_valuation"))),
        ("movement_report", lambda s, r, w: inventory.movement_report(w("inventory_movement"),
                                                                      t(s, r).product_packages)),
        ("production_opex", lambda s, r, w: production.production_opex(w("general_ledger"), as_of)),
        ("production_volume_cost", _raw(production.production_volume_cost_job, as_of=as_of)),
        ("production_cost_report", lambda s, r, w: production.production_cost_report(w("production_opex"))),
        ("production_volume_report",
         lambda s, r, w: production.production_volume_report(w("production_volume_cost"), as_of)),
    ]


def _rates(spark: SparkSession, root: str) -> DataFrame:
    return ErpTables(spark, root).rates


CUBE_STEPS: list[Step] = [
    ("load_cube_facts", lambda s, r, w: cube.conform_cube_facts(ErpTables(s, r).cube_facts)),
    ("latest_cube_members", _raw(cube.latest_cube_members_job)),
    ("account_hierarchy", lambda s, r, w: cube.flatten_hierarchy_of(w("latest_cube_members"), "Account")),
    ("entity_hierarchy", lambda s, r, w: cube.flatten_hierarchy_of(w("latest_cube_members"), "Entity")),
    ("account_dimension", lambda s, r, w: cube.account_dimension_from(w("account_hierarchy"))),
    ("entity_dimension", lambda s, r, w: cube.entity_dimension_from(w("entity_hierarchy"))),
    ("entity_segments", lambda s, r, w: cube.entity_segments_from(w("entity_dimension"))),
    ("facts_usd", lambda s, r, w: cube.facts_usd(w("load_cube_facts"), _rates(s, r)).select(*cube.FACTS_USD_COLUMNS,
                                                                                             "account_name",
                                                                                             "source_file")),
    ("balance_sheet", lambda s, r, w: cube.balance_sheet_from(w("facts_usd"), w("account_dimension"))),
    ("income_statement", lambda s, r, w: cube.income_statement_from(w("facts_usd"), w("account_dimension"))),
    ("income_statement_detail",
     lambda s, r, w: cube.income_statement_detail_from(w("facts_usd"), w("account_dimension"))),
    ("cube_missing_rates", lambda s, r, w: cube.cube_missing_rates(w("facts_usd"))),
    ("balance_sheet_check", lambda s, r, w: cube.balance_sheet_check(w("balance_sheet"))),
]


def daily_refresh(spark: SparkSession, root: str, target: str, as_of=DEFAULT_AS_OF,
                  start_at: str | None = None) -> DataFrame:
    """Land, stage and rebuild every ERP table and report table."""
    return run_steps(spark, root, target, daily_steps(as_of), start_at)


def monthly_cube_refresh(spark: SparkSession, root: str, target: str, start_at: str | None = None) -> DataFrame:
    """Load the cube, rebuild its trees, USD facts and statements.

    Fails before writing anything when no fact file arrived.
    """
    if ErpTables(spark, root).cube_facts.isEmpty():
        raise cube.EmptyLoad("no cube fact file arrived")
    return run_steps(spark, root, target, CUBE_STEPS, start_at)


def daily_refresh_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return daily_refresh(spark, root, job_folder(spark, root, "daily_refresh"), as_of)


def monthly_cube_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_cube_refresh(spark, root, job_folder(spark, root, "monthly_cube_refresh"))
