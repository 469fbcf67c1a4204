"""Supplier balances, fiscal months and profit per dry kg on a few made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from ledgerloom.plans.fiscal import fiscal_calendar, fiscal_month_sales, with_fiscal_period
from ledgerloom.plans.suppliers import supplier_balances, supplier_dimension

MASTERS = "source_database string, supplier_key string, supplier_code string, supplier_name string, country string"
VOUCHERS = ("voucher_num long, source_database string, supplier_key string, voucher_type string, invoice_date date, due_date date, amount decimal(18,2),"
            " open_amount decimal(18,2), ent_currency_conversion_rate decimal(18,8), inv_status string, closed boolean")


def test_current_name_of_a_supplier(spark):
    masters = spark.createDataFrame([("S", "1", None, "Ada (old)", "CL"), ("S", "1", "b", "Bea", "US"), ("S", "2", None, "Cy (OLD) ", None),
                                     ("T", "1", None, "Dee", None)], MASTERS)
    assert {(r.source_database, r.supplier_key, r.supplier_name) for r in supplier_dimension(masters).collect()} == \
        {("S", "1", "Bea"), ("S", "2", "Cy (OLD) "), ("T", "1", "Dee")}


def test_balances_and_spend_classes(spark):
    now, last_year, old, due = dt.date(2026, 6, 1), dt.date(2025, 6, 1), dt.date(2020, 1, 1), dt.date(2026, 12, 1)

    def voucher(number, key, amount, kind="IN", day=now, left=0, status="APPROVED"):
        return number, "NORTHMILL", key, kind, day, due, amount, left, None, status, left == 0
    vouchers = spark.createDataFrame([
        voucher(1, "a", 900), voucher(1, "a", 900), voucher(2, "a", 100, "DM"), voucher(3, "b", 150, left=50), voucher(4, "c", 50),
        voucher(5, "c", 70, day=last_year), voucher(6, "c", 999, status=" voided"), voucher(7, "d", 10, "PP", left=10),
        voucher(8, "e", 5, day=old, left=5), voucher(9, "f", 5, day=old)], VOUCHERS.replace("decimal(18,2)", "int").replace("decimal(18,8)", "double"))
    rates = spark.createDataFrame([], "rate_set string, source_currency string, period int, rate double")
    masters = spark.createDataFrame([("NORTHMILL", "a", None, "Ada", "CL")], MASTERS)
    got = {r.supplier_key: (r.supplier_name, r.purchases_usd, r.purchases_before_usd, r.share, r.spend_class, r.open_usd, r.late_usd)
           for r in supplier_balances(vouchers, rates, masters).collect()}
    assert got == {"a": ("Ada", 800, 0, 0.8, "A", 0, 0), "b": (None, 150, 0, 0.15, "B", 50, 50), "c": (None, 50, 70, 0.05, "C", 0, 0),
                   "d": (None, 0, 0, 0, "C", 10, 10), "e": (None, 0, 0, 0, "C", 5, 5)}


def test_fiscal_years_are_gapless(spark):
    months = sorted(tuple(r) for r in fiscal_calendar(spark, (2019, 2027)).collect())
    assert months[0] == (2019, 1, dt.date(2018, 12, 31), dt.date(2019, 1, 27)) and len(months) == 9 * 12
    assert all(b[2] - a[3] == dt.timedelta(1) for a, b in zip(months, months[1:]))
    weeks = {(year, month): ((end - start).days + 1) / 7 for year, month, start, end in months}
    assert [weeks[2021, m] for m in range(1, 13)] == [4, 4, 5] * 4 and weeks[2020, 12] == 6


def test_periods_of_days(spark):
    days = [("N", dt.date(2018, 12, 31)), ("SOUTHPORT", dt.date(2018, 12, 31)), ("N", dt.date(1990, 5, 9)), ("N", None), (None, dt.date(2019, 1, 28))]
    rows = with_fiscal_period(spark.createDataFrame(days, "source_database string, day date"), "day", fiscal_calendar(spark, (2019, 2020)))
    got = {(r.source_database, r.day): (r.fiscal_year, r.fiscal_month, r.fiscal_quarter, r.fiscal_half) for r in rows.collect()}
    assert list(got[k] for k in days) == [(2019, 1, 1, 1), (2018, 12, 4, 2), (1990, 5, 2, 1), (None,) * 4, (2019, 2, 1, 1)]


def test_months_of_different_length_compare_by_day(spark):
    sales = spark.createDataFrame([("N", dt.date(2020, 12, 30), 1.0, 42.0), ("N", dt.date(2021, 12, 30), 1.0, 70.0)],
                                  "source_database string, invoice_date date, qty_kg double, revenue_usd double")
    got = {r.fiscal_year: (r.days, r.revenue_per_day, r.change) for r in fiscal_month_sales(sales, fiscal_calendar(spark)).collect()}
    assert got == {2020: (42, 1.0, None), 2021: (35, 2.0, 1.0)}
