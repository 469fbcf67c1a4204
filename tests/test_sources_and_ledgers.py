"""CSV export readers, payables, discounts, HR and pricing on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import discounts, payables, pricing


def _write(path, lines, sep=","):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(sep.join(line) for line in lines) + "\n")


def test_payables_sign_buckets_and_summary(spark):
    rates = spark.createDataFrame([("erp_spot", "EUR", "USD", 202611, "2026M11", 0.9),
                                   ("erp_spot", "EUR", "USD", 202612, "2026M12", 0.8)],
                                  "rate_set string, source_currency string, destination_currency string, period int,"
                                  " time_period string, rate double")
    v = spark.createDataFrame(
        [("SOUTHPORT", "1", "IN", dt.date(2027, 1, 20), 100.0, 80.0, 1.0, "O", False),
         ("SOUTHPORT", "1", "DM", dt.date(2026, 12, 10), 10.0, 10.0, 1.0, "O", False),
         ("NORTHMILL", "2", "IN", dt.date(2026, 12, 15), 50.0, 50.0, 1.0, "O", False),
         ("NORTHMILL", "2", "IN", dt.date(2026, 1, 1), 50.0, 50.0, 1.0, "V", False),
         ("NORTHMILL", "2", "IN", dt.date(2026, 1, 1), 50.0, 50.0, 1.0, "O", None)],
        "source_database string, supplier_key string, voucher_type string, due_date date, amount double,"
        " open_amount double, ent_currency_conversion_rate double, inv_status string, closed boolean")
    items = payables.open_payables(v.withColumn("amount", F.col("amount").cast("decimal(38,2)"))
                                   .withColumn("open_amount", F.col("open_amount").cast("decimal(38,2)")), rates)
    got = sorted((r["source_database"], r["open_group"], r["open_usd"]) for r in items.collect())
    assert got == [("NORTHMILL", "Due 0 to 30 D", 50.0), ("SOUTHPORT", "Due > 30 D", 100.0),
                   ("SOUTHPORT", "PD 1 to 30 D", -12.5)]
    summary = {r["level"] + str(r["source_database"]): r for r in payables.payables_aging_summary(items).collect()}
    assert summary["totalNone"]["total_usd"] == pytest.approx(137.5)


def test_discounts_matrix_and_detail(spark):
    receipts = spark.createDataFrame(
        [("NORTHMILL", "C1", "R1", dt.date(2026, 12, 3), "202612", 5.0),
         ("NORTHMILL", "C1", "R2", dt.date(2026, 11, 3), "202611", 0.0),
         ("NORTHMILL", "C2", "R3", dt.date(2026, 11, 3), "202611", 2.0),
         ("NORTHMILL", "C2", "R4", dt.date(2026, 10, 3), "202610", -2.0)],
        "source_database string, cust_key string, ref_num string, payment_date date, year_period string,"
        " discount_amt double")
    customers = spark.createDataFrame([("C1", "NORTHMILL", "S", "c1", "Cust One", None, None, None, None, None,
                                        None, " N30 ")],
                                      "cust_key string, source_database string, system_id string, cust_code string,"
                                      " cust_name string, group_id string, cust_division string,"
                                      " customer_class string, industry_code string, country string,"
                                      " sales_agent string, default_terms string")
    taken = discounts.discounts_taken(receipts, customers)
    assert taken.count() == 3
    matrix = discounts.discount_matrix(taken.unionByName(taken.filter("ref_num = 'R1'").withColumns({
        "source_database": F.lit("SOUTHPORT"), "year_period": F.lit(" ")}))).orderBy("row_order")
    assert matrix.columns[7:-1] == ["p_202612", "p_202611", "p_202610", "p_none"]
    assert [tuple(r)[:3] + tuple(r)[4:8] + (r["p_none"],) for r in matrix.collect()] == [
        ("customer", "NORTHMILL", "C1", "N30", 1, 5.0, 5.0, 0.0), ("source", "NORTHMILL", None, None, 1, 5.0, 5.0, 0.0),
        ("customer", "SOUTHPORT", "C1", "N30", 1, 5.0, 0.0, 5.0), ("source", "SOUTHPORT", None, None, 1, 5.0, 0.0, 5.0),
        ("total", None, None, None, 2, 10.0, 5.0, 5.0)]
    detail = discounts.discount_detail(taken).orderBy("row_order").collect()
    assert [r["ref_num"] for r in detail] == ["R1", "R3", "R4", None]


def test_price_book_and_team_focus(spark):
    prices = spark.createDataFrame(
        [("NORTHMILL", "k1 ", "P1", "EUR", dt.date(2026, 1, 1), None, 10.0, "E", 9.2),
         ("NORTHMILL", "K1", "P1", "XYZ", dt.date(2026, 1, 1), dt.date(2027, 1, 1), 1.0, "KG", 3.0),
         ("NORTHMILL", "K1", "P1", "XYZ", dt.date(2026, 1, 1), dt.date(2027, 1, 1), 1.0, "KG", 3.0),
         ("NORTHMILL", None, "P9", "USD", dt.date(2026, 1, 1), dt.date(2026, 12, 15), 0.0, "E", 3.0),
         ("NORTHMILL", "K1", "P1", "USD", dt.date(2026, 1, 1), dt.date(2026, 1, 31), 1.0, "KG", 3.0)],
        "source_database string, cust_id string, product_code string, currency string,"
        " from_date date, to_date date, sale_measure double, sale_um string, breaks_price_1 double")
    customers = spark.createDataFrame([("NORTHMILL", "K1", "One")],
                                      "source_database string, cust_code string, cust_name string")
    products = spark.createDataFrame([("NORTHMILL", " p1", "Root"), ("NORTHMILL", "P1", "Root, milled")],
                                     "source_database string, product_code string, product_name string")
    book = sorted((r["currency"], r["cust_name"], r["product_name"], r["price_per_kg"], r["price_per_kg_usd"])
                  for r in pricing.price_book(prices, customers, products).collect())
    assert book == [("EUR", "One", "Root", pytest.approx(0.92), pytest.approx(1.0)), ("USD", None, None, None, None),
                    ("XYZ", "One", "Root", 3.0, 3.0)]
    teams = spark.createDataFrame([(' "Acme"\t', "East ", "Core"), ("acme", "east", "core"), ("acme", "west", "x")],
                                  "customer_group string, team string, focus string")
    assert pricing.team_focus(teams).count() == 2
