"""Invariants over the test tables: totals survive, allocations add up, reloads repeat."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import budget, cube, inventory, sales
from ledgerloom.sources.tables import ErpTables
from ledgerloom.streaming.cube_stream import cube_facts_stream_load


def _sum(df, c):
    return df.agg(F.sum(c)).first()[0] or 0.0


def test_backlog_keeps_actuals_and_budget(spark, sf_dir):
    t = ErpTables(spark, sf_dir)
    rows = budget.sales_backlog_job(spark, sf_dir)
    act = sales.sales_and_orders_job(spark, sf_dir).filter(F.year("period_date") == 2026)
    bud = budget.monthly_budget(t.budget_lines).filter(F.year("month_date") == 2026)
    assert _sum(rows, "actual_cy") == pytest.approx(_sum(act, "revenue_usd"), rel=1e-9)
    assert _sum(rows, "budget_cy") == pytest.approx(float(_sum(bud, "revenue_usd")), rel=1e-9)
    summary = budget.backlog_summary(rows).filter("level = 'total'").first()
    assert summary["actual_cy"] == pytest.approx(_sum(rows, "actual_cy"), rel=1e-9)


def test_monthly_budget_keeps_every_line(spark, sf_dir):
    t = ErpTables(spark, sf_dir)
    wide = t.budget_lines
    total = wide.select(sum(F.coalesce(F.col(f"rev_{m}"), F.lit(0)) for m in range(1, 13)).alias("r"))
    long = budget.monthly_budget(wide)
    assert long.count() == 12 * wide.count()
    assert float(_sum(long, "revenue_usd")) == pytest.approx(float(_sum(total, "r")))


def test_velocity_allocations_add_up(spark, sf_dir):
    v = inventory.stock_with_velocity_job(spark, sf_dir)
    keys = ["source_database", "product_key", "packaging_code"]
    t = ErpTables(spark, sf_dir)
    act = sales.actuals(t.invoice_lines, t.order_lines, t.product_packages, t.customer_master, t.rates)
    as_of = dt.date(2026, 12, 15)
    sold = (act.filter((F.col("period_date") >= F.lit(as_of - dt.timedelta(days=365)))
                       & (F.col("period_date") < F.lit(as_of)))
            .groupBy(*keys).agg(F.sum("qty_kg").alias("s")))
    per = v.groupBy(*keys).agg(F.sum("lot_sales_12m").alias("a")).join(sold, keys, "left").collect()
    for r in per:
        want = r["s"] if r["s"] is not None and r["s"] > 0 else 0.0
        assert r["a"] == pytest.approx(want, rel=1e-9, abs=1e-6)


def test_movement_types_sum_to_net(spark, sf_dir):
    rows = inventory.inventory_movement_job(spark, sf_dir).collect()
    for r in rows:
        parts = r["production_kg"] + r["purchase_kg"] + r["sales_kg"] + r["transfer_kg"] + r["other_kg"]
        assert parts == pytest.approx(r["net_kg"])


def test_income_statement_periods_sum_to_latest_ytd(spark, sf_dir):
    rows = cube.income_statement_job(spark, sf_dir)
    key = ["entity_id", "account_id", "scenario_name"]
    agg = rows.groupBy(*key).agg(F.sum("period_usd").alias("p"),
                                 F.max_by("ytd_usd", "period_key").alias("last")).collect()
    for r in agg:
        assert r["p"] == pytest.approx(r["last"], rel=1e-9, abs=1e-6)


def test_stream_load_restart_neither_drops_nor_repeats(spark, sf_dir):
    src = os.path.join(sf_dir, "cube_facts*.parquet")
    base = tempfile.mkdtemp(prefix="cube-stream-")
    first = cube_facts_stream_load(spark, src, f"{base}/table", f"{base}/ckpt")
    again = cube_facts_stream_load(spark, src, f"{base}/table", f"{base}/ckpt")
    batch = cube.conform_cube_facts(ErpTables(spark, sf_dir).cube_facts)
    assert first.count() == again.count() == batch.count()
    assert again.exceptAll(batch).count() == 0 and batch.exceptAll(again).count() == 0


def test_cube_refresh_matches_the_queries_and_reruns_identically(spark, sf_dir):
    from ledgerloom.plans import refresh
    target = tempfile.mkdtemp(prefix="cube-refresh-")
    first = {r["table_name"]: r["rows"] for r in refresh.monthly_cube_refresh(spark, sf_dir, target).collect()}
    assert first["income_statement"] == cube.income_statement_job(spark, sf_dir).count()
    assert first["balance_sheet"] == cube.balance_sheet_job(spark, sf_dir).count()
    again = {r["table_name"]: r["rows"]
             for r in refresh.monthly_cube_refresh(spark, sf_dir, target, start_at="facts_usd").collect()}
    assert again == first
    assert refresh.refreshed_table(spark, target, "balance_sheet").count() == first["balance_sheet"]
