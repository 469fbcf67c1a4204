"""The daily refresh for another date, stopped in the middle and resumed; steps that run side by side."""

from __future__ import annotations

import datetime as dt
import threading

import pytest

from ledgerloom.plans import budget, ledger, refresh, sales
from ledgerloom.sources.catalogue import Catalogue


def test_daily_refresh_resumes_where_it_stopped(spark, odd_dir, tmp_path, monkeypatch):
    day, target = dt.date(2026, 9, 30), str(tmp_path)
    real = ledger.general_ledger_job

    def broken(*args, **kwargs):
        raise RuntimeError("stopped by the test")
    monkeypatch.setattr(ledger, "general_ledger_job", broken)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        refresh.daily_refresh(spark, odd_dir, target, day)
    monkeypatch.setattr(ledger, "general_ledger_job", real)
    listed = {r.table_name: r.rows for r in refresh.daily_refresh(spark, odd_dir, target, day, start_at="general_ledger").collect()}

    assert set(listed) == {name for name, _ in refresh.daily_steps(day)} - set(refresh.INTERNAL)
    alone = {"invoiced_sales": sales.invoiced_sales_job(spark, odd_dir), "line_profit": sales.line_profit_job(spark, odd_dir),
             "open_orders": sales.open_orders_job(spark, odd_dir), "order_audit_7d": sales.order_audit_7d_job(spark, odd_dir, as_of_ts=dt.datetime(2026, 9, 30, 12)),
             "customer_product_kpis": sales.customer_product_kpis_job(spark, odd_dir, as_of=day), "sales_backlog": budget.sales_backlog_job(spark, odd_dir, day),
             "trial_balance": ledger.trial_balance_job(spark, odd_dir, 2026)}
    for name, table in alone.items():
        written = Catalogue(spark, target).read(name)
        assert written.columns == table.columns
        assert listed[name] == written.count() == table.count() > 0 or name == "order_audit_7d"


def test_steps_that_need_no_common_table_run_side_by_side(spark, tmp_path):
    both = threading.Barrier(2, timeout=60)

    def meets(session, root, written):
        both.wait()
        return session.range(3)
    steps = [("left", meets), ("right", meets), ("joined", lambda s, r, w: w("left").join(w("right"), "id").filter("id > 0"))]

    listed = refresh.run_steps(spark, "", str(tmp_path), steps).collect()
    assert [tuple(r) for r in listed] == [("left", 3), ("right", 3), ("joined", 2)]


def test_a_failed_step_leaves_those_before_it_complete(spark, tmp_path):
    def broken(session, root, written):
        raise RuntimeError("stopped by the test")
    steps = [("first", lambda s, r, w: s.range(5)), ("second", broken), ("third", lambda s, r, w: w("second"))]

    with pytest.raises(RuntimeError, match="stopped by the test"):
        refresh.run_steps(spark, "", str(tmp_path), steps)
    assert Catalogue(spark, str(tmp_path)).read("first").count() == 5
    steps[1] = ("second", lambda s, r, w: w("first").limit(2))
    assert [tuple(r) for r in refresh.run_steps(spark, "", str(tmp_path), steps, "second").collect()] == [("first", 5), ("second", 2), ("third", 2)]
