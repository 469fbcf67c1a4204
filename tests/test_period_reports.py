"""Trial balance, line profit, customer volumes and backlog periods: by hand and by their laws."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import budget, ledger, sales


def test_trial_balance_by_hand(spark):
    lines = spark.createDataFrame(
        [("OTHER", "A", "AS", 2024, 13, "DR", "10.00"), ("OTHER", "A", "AS", 2025, 1, " cr", "4.00"),
         ("OTHER", "A", "AS", 2026, 2, "dr", "1.50"), ("OTHER", "A", "AS", 2026, 2, "X", "9.00"),
         ("OTHER", "A", None, 2026, 13, "CR", "0.50"), ("OTHER", "A", "AS", 2027, 1, "DR", "7.00"),
         ("OTHER", "B", "EX", 2025, 3, "DR", "5.00"), ("OTHER", "B%", "EX", 2026, 3, "DR", "5.00"),
         ("OTHER", None, "AS", 2026, 3, "DR", "5.00"), ("OTHER", "C", "AS", 2026, 14, "DR", "5.00"),
         ("OTHER", "D", "LI", 2026, 3, "DR", None)],
        "source_database string, gl_acct string, account_type string, posting_year int, posting_period int,"
        " credit_debit string, amount string").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    rows = {r["account"]: r for r in ledger.trial_balance(lines).collect()}
    assert set(rows) == {"A", "B", "D"}
    a = rows["A"]
    assert (a["per_0"], a["per_2"], a["per_13"], a["closing"]) == tuple(map(Decimal, ("6.00", "1.50", "-0.50", "7.00")))
    assert rows["B"]["closing"] == rows["D"]["closing"] == 0


def test_profit_is_revenue_less_cost(spark, odd_dir):
    def total(df, value):
        return df.agg(F.sum(value), F.count(value)).first()

    profit = sales.line_profit_job(spark, odd_dir)
    sold = sales.invoiced_sales_job(spark, odd_dir)
    assert profit.count() == sold.count()
    keys = ["source_database", "invoice_num", "line_no"]
    weighed = profit.filter("cost_kg_usd <> 0")
    want = total(sold.join(weighed.select(*keys).distinct(), keys, "left_semi").filter("cogs_usd <> 0"),
                 F.col("revenue_usd") - F.col("cogs_usd"))
    got = total(weighed, F.col("profit_usd"))
    assert got[1] == want[1] > 0 and got[0] == pytest.approx(want[0])


def test_customer_volumes_add_up_to_the_matrix(spark, odd_dir):
    rows = sales.volume_by_customer_job(spark, odd_dir).orderBy("row_order").collect()
    assert [r["row_order"] for r in rows] == list(range(1, len(rows) + 1))
    matrix = sales.volume_matrix_job(spark, odd_dir).agg(F.sum("total_kg"), F.sum("month_10")).first()
    for level in ("customer", "product", "source"):
        part = [r for r in rows if r["level"] == level]
        assert sum(r["total_kg"] for r in part) == pytest.approx(matrix[0])
        assert sum(r["month_10"] for r in part) == pytest.approx(matrix[1])
    for before, row in zip(rows, rows[1:]):
        if row["level"] == "customer":
            assert (before["product_key"], before["packaging_code"]) == (row["product_key"], row["packaging_code"])
            assert before["level"] == "product" or before["total_kg"] >= row["total_kg"]
        if before["level"] == "source":
            assert before["source_database"] < row["source_database"]


@pytest.mark.parametrize("as_of", ["2026-12-15", "2026-05-31"])
def test_backlog_periods_agree_with_the_yearly_backlog(spark, odd_dir, as_of):
    periods = budget.backlog_periods_job(spark, odd_dir, as_of)
    got = periods.agg(*[F.sum(c) for c in ("cy_year", "py_year", "bgt_year", "trend_0", "trend_1")]).first()
    want = budget.sales_backlog_job(spark, odd_dir, as_of).agg(
        *[F.sum(c) for c in ("actual_cy", "actual_py", "budget_cy", "actual_cy", "actual_py")]).first()
    assert list(got) == pytest.approx(list(want))
    if as_of.startswith("2026-12"):
        assert periods.filter("cy_ytd <> cy_year or py_ytd <> py_year or bgt_ytd <> bgt_year").isEmpty()


def test_both_dimensions_have_the_same_total(spark, odd_dir):
    rows = budget.backlog_by_rep_and_division_job(spark, odd_dir).orderBy("dimension", "row_order").collect()
    totals = [r for r in rows if r["level"] == "total"]
    assert len(totals) == 2 and totals[0]["cy_year"] == pytest.approx(totals[1]["cy_year"])
    for total in totals:
        part = [r for r in rows if r["dimension"] == total["dimension"]]
        assert part[-1] == total and part[-2]["label"] == "NEW BUSINESS"
        assert [r["var_budget"] for r in part[:-2]] == sorted(r["var_budget"] for r in part[:-2])
