"""Sales facts: invoiced sales, open orders, their union and derived views.

Invoice and order lines are valued in kg, local currency and USD.  Lines
are inner-joined to their product package and customer (lines without
either drop out).  The per-source FX
rules are arguments with the house policy as default.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.fx import INVOICE_FX, ORDER_FX, latest_rates, monthly_rates
from ledgerloom.functions.periods import (DEFAULT_AS_OF, DEFAULT_AS_OF_TS, as_date, as_timestamp,
                                          month_end, month_start, shift_months, shift_years,
                                          snap_to_period)
from ledgerloom.functions.text import parse_packed_time, upper_trim
from ledgerloom.functions.units import UNIT_FACTORS, price_per_kg, sales_kg, unit_factor
from ledgerloom.operators.joins import splittable_join
from ledgerloom.operators.ordering import number_rows
from ledgerloom.plans.dimensions import customer_dimension, customer_records, product_records
from ledgerloom.sources.tables import ErpTables

# Sources whose order cost is the package's standard cost; others use average cost.
STANDARD_COST_SOURCES = ("NORTHMILL", "SOUTHPORT")

PRODUCT_COLUMNS = ("source_database", "product_key", "packaging_code", "product_code", "product_class",
                   "product_segment", "dry_pct", "pack_measure", "pack_unit", "standard_cost",
                   "average_cost")


def _products(products: DataFrame) -> DataFrame:
    return product_records(products.select(*PRODUCT_COLUMNS))


def _customer_keys(customers: DataFrame) -> DataFrame:
    """Known customer keys; a semi join on them never multiplies lines."""
    return customers.select("cust_key")


def _customer_country(customers: DataFrame) -> DataFrame:
    """Country of each key's record with the smallest cust_name (then smallest country)."""
    return (customers.groupBy("cust_key")
            .agg(F.min_by("country", F.struct("cust_name", "country")).alias("cust_country")))


def _invoice_usd(local: str, policy: Mapping[str, tuple[str, str | None]]) -> Column:
    """USD amount of the local amount column ``local`` under the per-source invoice policy."""
    cur = "upper(trim(invoice_currency))"
    own = "CAST(invoice_rate AS DOUBLE)"
    cases = []
    for source, (rule, ccy) in policy.items():
        if rule == "own_multiply":
            val = f"{local} * {own}"
        elif rule == "own_divide":
            val = f"try_divide({local}, {own})"
        elif rule == "monthly_unless_usd":
            val = f"CASE WHEN coalesce({cur} = 'USD', false) THEN {local} ELSE try_divide({local}, _month_rate) END"
        elif rule == "monthly_if_local":
            val = f"CASE WHEN coalesce({cur} = '{ccy}', false) THEN try_divide({local}, _month_rate) ELSE {local} END"
        elif rule == "one":
            val = local
        else:
            raise ValueError(f"unknown invoice FX rule {rule!r}")
        cases.append(f"WHEN source_database = '{source}' THEN {val}")
    return F.expr(f"CASE {' '.join(cases)} ELSE {local} END")


def _invoice_rate_currency(policy) -> Column:
    src = F.col("source_database")
    out = None
    for source, (rule, ccy) in policy.items():
        if rule.startswith("monthly"):
            out = F.when(src == source, F.lit(ccy)) if out is None else out.when(src == source, F.lit(ccy))
    return out if out is not None else F.lit(None).cast("string")


def invoice_fact(invoices: DataFrame, products: DataFrame, customers: DataFrame, rates: DataFrame,
                 fx_policy=INVOICE_FX, factors=UNIT_FACTORS) -> DataFrame:
    """Valid invoice lines valued in kg, local currency and USD (all columns kept).

    Lines that this function valued before, and were written since, are returned as they are.
    """
    if "revenue_usd" in invoices.columns:
        return invoices
    lines = invoices.filter((F.col("cancelled") == F.lit(False)) & (F.col("year_period") >= "200801"))
    joined = (splittable_join(lines, _products(products), ["source_database", "product_key", "packaging_code"])
              .join(_customer_keys(customers), ["cust_key"], "left_semi"))
    rate = monthly_rates(rates, "erp_average").select(
        F.col("currency").alias("_rate_ccy"), F.col("period").alias("_rate_period"),
        F.col("rate").alias("_month_rate"))
    joined = (joined.withColumn("_rate_ccy_key", _invoice_rate_currency(fx_policy))
              .withColumn("_period_key", F.col("year_period").try_cast("int")))
    joined = joined.join(rate, (joined["_rate_ccy_key"] == rate["_rate_ccy"])
                         & (joined["_period_key"] == rate["_rate_period"]), "left")
    k = sales_kg("quantity_shipped", "qty_um", "pack_measure", "pack_unit", factors)
    ppk = price_per_kg("gross_price", "price_um", "pack_measure", "pack_unit", factors)
    valued = (joined
              .withColumn("_kg", k)
              .withColumn("price_per_kg", ppk)
              .withColumn("qty_kg", F.when(upper_trim("cm_dm_type") == "P", F.lit(0.0))
                          .otherwise(F.col("_kg")))
              .withColumn("revenue_local", F.col("_kg") * F.col("price_per_kg"))
              .withColumn("cogs_local", F.col("cogs").cast("double")))
    return (valued
            .withColumn("revenue_usd", _invoice_usd("revenue_local", fx_policy))
            .withColumn("cogs_usd", _invoice_usd("cogs_local", fx_policy))
            .withColumn("country", F.col("shipto_country")))


INVOICED_SALES_COLUMNS = ("source_database", "invoice_num", "line_no", "cust_key", "product_key", "ref_type",
                          "invoice_date", "year_period", "country", "qty_kg", "price_per_kg",
                          "revenue_local", "cogs_local", "revenue_usd", "cogs_usd")


def invoiced_sales(invoices, products, customers, rates, fx_policy=INVOICE_FX) -> DataFrame:
    """The sales fact: every valid invoice line valued in kg, local and USD."""
    return invoice_fact(invoices, products, customers, rates, fx_policy).select(*INVOICED_SALES_COLUMNS)


def line_profit(invoices, products, customers, rates, fx_policy=INVOICE_FX) -> DataFrame:
    """Cost, price and profit per kg and per invoice line, in local currency and USD.

    A credit memo's profit per kg is negative; its line profit needs no sign of
    its own, since its weight is negative.  Cost per kg is 0 without a cost or
    a weight.
    """
    memo_sign = F.when(F.upper("ref_type") == "CM", F.lit(-1.0)).otherwise(F.lit(1.0))
    fact = (invoice_fact(invoices, products, customers, rates, fx_policy)
            .withColumn("price_kg_local", F.col("price_per_kg"))
            .withColumn("cost_kg_local", F.coalesce(F.try_divide("cogs_local", "_kg"), F.lit(0.0)))
            .withColumn("price_kg_usd", _invoice_usd("price_kg_local", fx_policy))
            .withColumn("cost_kg_usd", _invoice_usd("cost_kg_local", fx_policy)))
    profits = []
    for unit in ("local", "usd"):
        margin = F.col(f"price_kg_{unit}") - F.col(f"cost_kg_{unit}")
        profits += [f"price_kg_{unit}", f"cost_kg_{unit}", (margin * memo_sign).alias(f"profit_kg_{unit}"),
                    (margin * F.col("_kg")).alias(f"profit_{unit}")]
    return fact.select("source_database", "invoice_num", "line_no", "ref_type", *profits)


def _order_rate(policy, latest: str) -> Column:
    src = F.col("source_database")
    cur = upper_trim("order_currency")
    is_usd = F.coalesce(cur == "USD", F.lit(False))
    out = None
    for source, (rule, _ccy) in policy.items():
        if rule == "one":
            val = F.lit(1.0)
        elif rule == "none":
            val = F.lit(None).cast("double")
        elif rule == "usd_else_none":
            val = F.when(is_usd, F.lit(1.0))
        elif rule == "usd_else_latest":
            val = F.when(is_usd, F.lit(1.0)).otherwise(F.col(latest))
        else:
            raise ValueError(f"unknown order FX rule {rule!r}")
        out = F.when(src == source, val) if out is None else out.when(src == source, val)
    return out


def _order_rate_currency(policy) -> Column:
    src = F.col("source_database")
    out = None
    for source, (rule, ccy) in policy.items():
        if ccy:
            out = F.when(src == source, F.lit(ccy)) if out is None else out.when(src == source, F.lit(ccy))
    return out if out is not None else F.lit(None).cast("string")


def order_fact(orders: DataFrame, products: DataFrame, customers: DataFrame, rates: DataFrame,
               open_only: bool = True, fx_policy=ORDER_FX, factors=UNIT_FACTORS,
               standard_cost_sources: Sequence[str] = STANDARD_COST_SOURCES) -> DataFrame:
    """Order lines valued on their open quantity (all columns kept).

    ``open_only`` keeps open and partly shipped lines ordered after 2007;
    without it every uncancelled, unclosed line of any status stays.  Lines that were
    valued and written before are only filtered.
    """
    cond = (F.col("cancelled") == F.lit(False)) & (F.col("closed") == F.lit(False))
    if open_only:
        cond = cond & upper_trim("order_status").isin("O", "P") & (F.year("order_date") > 2007)
    lines = orders.filter(cond)
    if "open_revenue_usd" in orders.columns:
        return lines
    joined = splittable_join(lines, _products(products), ["source_database", "product_key", "packaging_code"])
    joined = splittable_join(joined, _customer_country(customers), "cust_key")
    latest = latest_rates(rates, "erp_average").select(
        F.col("currency").alias("_rate_ccy"), F.col("rate").alias("_latest_rate"))
    joined = joined.withColumn("_rate_ccy_key", _order_rate_currency(fx_policy))
    joined = joined.join(latest, joined["_rate_ccy_key"] == latest["_rate_ccy"], "left")
    # The quantity unit tells packs from weights; weights are entered in the price's unit.
    open_kg = sales_kg("quantity_open", "qty_um", "pack_measure", "pack_unit", factors, weighed_in="price_um")
    ppk = price_per_kg("gross_price", "price_um", "pack_measure", "pack_unit", factors)
    cost = F.when(F.col("source_database").isin(*standard_cost_sources), F.col("standard_cost")) \
        .otherwise(F.col("average_cost")).cast("double")
    rate = _order_rate(fx_policy, "_latest_rate")
    return (joined
            .withColumn("open_kg", open_kg)
            .withColumn("price_per_kg", ppk)
            .withColumn("open_revenue_local", F.col("open_kg") * F.col("price_per_kg"))
            .withColumn("cost_local", F.col("open_kg") * cost * unit_factor("price_um", factors))
            .withColumn("_usd_rate", rate)
            .withColumn("open_revenue_usd", F.try_divide(F.col("open_revenue_local"), F.col("_usd_rate")))
            .withColumn("cost_usd", F.try_divide(F.col("cost_local"), F.col("_usd_rate")))
            .withColumn("country", F.col("cust_country")))


OPEN_ORDERS_COLUMNS = ("source_database", "order_num", "line_no", "cust_key", "product_key", "order_date",
                       "ship_date", "country", "open_kg", "price_per_kg", "open_revenue_local", "cost_local",
                       "open_revenue_usd", "cost_usd")


def open_orders(orders, products, customers, rates, fx_policy=ORDER_FX) -> DataFrame:
    """The backlog fact: open and partly shipped lines on their open quantity."""
    return order_fact(orders, products, customers, rates, True, fx_policy).select(*OPEN_ORDERS_COLUMNS)


def new_orders(orders, products, customers, rates, as_of_ts=DEFAULT_AS_OF_TS,
               hours: int = 24) -> DataFrame:
    """Open order lines whose order was entered in the last ``hours`` hours."""
    since = as_timestamp(as_of_ts) - dt.timedelta(hours=hours)
    fact = order_fact(orders, products, customers, rates, True)
    created = parse_packed_time("created_date_time")
    return (fact.withColumn("created_at", created)
            .filter(F.col("created_at") >= F.lit(since).cast("timestamp_ntz"))
            .select("source_database", "order_num", "line_no", "cust_key", "product_key", "created_by",
                    "created_at", "ship_date", "open_kg", "open_revenue_usd"))


def order_audit(orders, products, customers, rates, as_of_ts=DEFAULT_AS_OF_TS, days: int = 7) -> DataFrame:
    """Order lines of any status entered in the last ``days`` days."""
    since = as_timestamp(as_of_ts) - dt.timedelta(days=days)
    fact = order_fact(orders, products, customers, rates, False)
    return (fact.withColumn("created_at", parse_packed_time("created_date_time"))
            .filter(F.col("created_at") >= F.lit(since).cast("timestamp_ntz"))
            .select("source_database", "order_num", "line_no", upper_trim("order_status").alias("order_status"),
                    "created_by", "created_at", "open_kg", "open_revenue_local", "open_revenue_usd"))


def actuals(invoices, orders, products, customers, rates, as_of=DEFAULT_AS_OF, since: dt.date | None = None) -> DataFrame:
    """Invoiced sales and open orders as one actuals table from five years back, or from ``since`` on.

    Invoices are dated inside their posting month; orders by ship date.
    Besides the published columns it carries the package, product code and class
    and the order number for the views built on it.
    """
    since = since or dt.date(as_date(as_of).year - 5, 1, 1)
    # A line is dated in its posting month or by its invoice, so one of the two is recent; both tests reach the scan.
    invoices = invoices.filter((F.col("year_period") >= since.strftime("%Y%m")) | (F.col("invoice_date") >= F.lit(since)))
    orders = orders.filter(F.col("ship_date") >= F.lit(since))
    inv = invoice_fact(invoices, products, customers, rates).select(
        F.lit("invoice").alias("doc_kind"), "source_database",
        F.col("invoice_num").alias("doc_num"), "line_no", "cust_key", "product_key", "packaging_code",
        "product_code", "product_class", "product_segment", "order_num",
        snap_to_period("invoice_date", "year_period").alias("period_date"),
        F.col("invoice_date").alias("doc_date"),
        "qty_kg", "revenue_usd", F.col("cogs_usd").alias("cost_usd"))
    ords = order_fact(orders, products, customers, rates, True).select(
        F.lit("order").alias("doc_kind"), "source_database",
        F.col("order_num").alias("doc_num"), "line_no", "cust_key", "product_key", "packaging_code",
        "product_code", "product_class", "product_segment", "order_num",
        F.col("ship_date").alias("period_date"),
        F.col("order_date").alias("doc_date"),
        F.col("open_kg").alias("qty_kg"), F.col("open_revenue_usd").alias("revenue_usd"), "cost_usd")
    both = inv.unionByName(ords)
    return both.filter(F.col("period_date") >= F.lit(since))


SALES_AND_ORDERS_COLUMNS = ("doc_kind", "source_database", "doc_num", "line_no", "cust_key", "product_key",
                            "product_segment", "period_date", "qty_kg", "revenue_usd", "cost_usd")


def sales_and_orders(invoices, orders, products, customers, rates, as_of=DEFAULT_AS_OF) -> DataFrame:
    return actuals(invoices, orders, products, customers, rates, as_of).select(*SALES_AND_ORDERS_COLUMNS)


# Fixed budget rates, local currency per USD.
BUDGET_RATES: Mapping[str, float] = {"EUR": 0.92, "RMB": 7.1, "CLP": 900.0}


CONSTANT_CURRENCY_COLUMNS = ("source_database", "invoice_num", "line_no", "invoice_currency", "revenue_usd", "revenue_py_rate",
                             "revenue_budget_rate", "cost_py_rate", "cost_budget_rate", "py_rate", "budget_rate")


def constant_currency_sales(invoices, products, customers, rates,
                            budget_rates: Mapping[str, float] = BUDGET_RATES) -> DataFrame:
    """Invoiced revenue and cost restated at last year's rate and at budget rates."""
    return restated_sales(invoices, products, customers, rates, budget_rates).select(*CONSTANT_CURRENCY_COLUMNS)


def restated_sales(invoices, products, customers, rates, budget_rates: Mapping[str, float] = BUDGET_RATES) -> DataFrame:
    """Restated sales with the customer, product, month and weight of each line.

    Currencies with a budget rate are restated; others pass through at
    their translated USD amounts.
    """
    fact = invoice_fact(invoices, products, customers, rates)
    cur = upper_trim("invoice_currency")
    fact = fact.withColumn("_cur", cur).withColumn(
        "_py_period", (F.col("year_period").try_cast("int") - F.lit(100)))
    py = monthly_rates(rates, "erp_average").select(
        F.col("currency").alias("_py_ccy"), F.col("period").alias("_py_rate_period"),
        F.col("rate").alias("_py_rate_raw"))
    fact = fact.join(py, (fact["_cur"] == py["_py_ccy"]) & (fact["_py_period"] == py["_py_rate_period"]), "left")
    restated = F.col("_cur").isin(*budget_rates.keys())
    budget = None
    for ccy, value in budget_rates.items():
        budget = (F.when(F.col("_cur") == ccy, F.lit(float(value))) if budget is None
                  else budget.when(F.col("_cur") == ccy, F.lit(float(value))))
    py_rate = F.when(F.col("_py_rate_raw") != 0, F.col("_py_rate_raw"))
    return fact.select(
        "source_database", "invoice_num", "line_no", F.col("_cur").alias("invoice_currency"), "revenue_usd",
        F.when(restated, F.try_divide(F.col("revenue_local"), py_rate)).otherwise(F.col("revenue_usd"))
        .alias("revenue_py_rate"),
        F.when(restated, F.try_divide(F.col("revenue_local"), budget)).otherwise(F.col("revenue_usd"))
        .alias("revenue_budget_rate"),
        F.when(restated, F.try_divide(F.col("cogs_local"), py_rate)).otherwise(F.col("cogs_usd"))
        .alias("cost_py_rate"),
        F.when(restated, F.try_divide(F.col("cogs_local"), budget)).otherwise(F.col("cogs_usd"))
        .alias("cost_budget_rate"),
        F.when(restated, py_rate).alias("py_rate"),
        F.when(restated, budget).alias("budget_rate"), "cust_key", "product_key", "year_period", "qty_kg",
    )


def invoice_fx_gaps(invoices, products, customers, rates) -> DataFrame:
    """Invoiced revenue that could not be translated because a rate is missing."""
    fact = invoice_fact(invoices, products, customers, rates)
    return (fact.filter(F.col("revenue_usd").isNull() & F.col("revenue_local").isNotNull())
            .groupBy("source_database", upper_trim("invoice_currency").alias("invoice_currency"), "year_period")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue_local").alias("revenue_local")))


def _window_sum(value: str, cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0.0))


def rolling_sales_kpis(invoices, orders, products, customers, rates, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer group: invoiced revenue YTD, last 12 months and MTD against last year."""
    as_of = as_date(as_of)
    jan1 = dt.date(as_of.year, 1, 1)
    py_jan1 = dt.date(as_of.year - 1, 1, 1)
    py_as_of = shift_years(as_of, -1)
    l12 = shift_months(as_of, -12)
    l24 = shift_months(as_of, -24)
    mtd = month_start(as_of)
    earliest = min(jan1, py_jan1, l12, l24, mtd)
    pd_ = F.col("period_date")
    rows = (actuals(invoices, orders, products, customers, rates, since=earliest)
            .filter((F.col("doc_kind") == "invoice") & (pd_ >= F.lit(earliest)) & (pd_ < F.lit(as_of))))
    groups = customer_dimension(customers).select("cust_key", "group_name")
    rows = rows.join(groups, ["cust_key"], "left").withColumn(
        "group_name", F.coalesce(F.col("group_name"), F.lit("Unassigned")))

    def between(lo, hi):
        return (pd_ >= F.lit(lo)) & (pd_ < F.lit(hi))

    agg = rows.groupBy("group_name").agg(
        _window_sum("revenue_usd", between(jan1, as_of)).alias("revenue_cy_ytd"),
        _window_sum("revenue_usd", between(py_jan1, py_as_of)).alias("revenue_py_ytd"),
        _window_sum("revenue_usd", between(l12, as_of)).alias("revenue_l12m"),
        _window_sum("revenue_usd", between(l24, l12)).alias("revenue_l12m_py"),
        _window_sum("revenue_usd", between(mtd, as_of)).alias("revenue_mtd"),
        _window_sum("cost_usd", between(l12, as_of)).alias("_cost_l12m"),
        F.max(F.when(between(jan1, as_of) | between(py_jan1, py_as_of) | between(l12, as_of)
                     | between(l24, l12) | between(mtd, as_of), F.lit(1))).alias("_any"),
    )
    return (agg.filter(F.col("_any") == 1)
            .withColumn("margin_l12m", F.when(F.col("revenue_l12m") == 0, F.lit(0.0))
                        .otherwise((F.col("revenue_l12m") - F.col("_cost_l12m")) / F.col("revenue_l12m")))
            .drop("_cost_l12m", "_any"))


def volume_summary(invoices, orders, products, customers, rates, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per product package: invoiced kg over 12 months, its monthly mean, open kg and total."""
    as_of = as_date(as_of)
    m = month_start(as_of)
    lo = shift_months(m, -11)
    hi = month_end(as_of)
    open_lo = shift_months(m, -12)
    pd_ = F.col("period_date")
    is_act = (F.col("doc_kind") == "invoice") & (pd_ >= F.lit(lo)) & (pd_ <= F.lit(hi))
    is_open = (F.col("doc_kind") == "order") & (pd_ >= F.lit(open_lo))
    rows = actuals(invoices, orders, products, customers, rates, since=open_lo).filter(is_act | is_open)
    agg = rows.groupBy("source_database", "product_key", "packaging_code").agg(
        _window_sum("qty_kg", is_act).alias("actual_kg"),
        _window_sum("qty_kg", is_open).alias("open_kg"))
    return agg.select("source_database", "product_key", "packaging_code", "actual_kg",
                      (F.col("actual_kg") / F.lit(12.0)).alias("avg_month_kg"), "open_kg",
                      (F.col("actual_kg") + F.col("open_kg")).alias("total_kg"))


MONTH_COLUMNS = tuple(f"month_{i:02d}" for i in range(1, 13))


def _monthly_kg(invoices, orders, products, customers, rates, as_of, kind: str, keys: Sequence[str]) -> DataFrame:
    """Kg per key for each of the last twelve months, and their total."""
    as_of = as_date(as_of)
    doc_kind = {"actual": "invoice", "open": "order"}[kind]
    months = [shift_months(month_start(as_of), -11 + i) for i in range(12)]
    lo, hi = months[0], month_end(as_of)
    pd_ = F.col("period_date")
    rows = (actuals(invoices, orders, products, customers, rates, since=lo)
            .filter((F.col("doc_kind") == doc_kind) & (pd_ >= F.lit(lo)) & (pd_ <= F.lit(hi))))
    month_key = F.col("_month")
    rows = rows.withColumn("_month", F.trunc(pd_, "month"))
    aggs = [_window_sum("qty_kg", month_key == F.lit(mo)).alias(f"month_{i + 1:02d}")
            for i, mo in enumerate(months)]
    return rows.groupBy(*keys).agg(*aggs).withColumn("total_kg", sum(map(F.col, MONTH_COLUMNS), F.lit(0.0)))


def volume_matrix(invoices, orders, products, customers, rates, as_of=DEFAULT_AS_OF,
                  kind: str = "actual") -> DataFrame:
    """Kg by product and month over the last twelve months, with a row total."""
    return _monthly_kg(invoices, orders, products, customers, rates, as_of, kind, ["source_database", "product_key"])


def volume_by_customer(invoices, orders, products, customers, rates, as_of=DEFAULT_AS_OF,
                       kind: str = "actual") -> DataFrame:
    """Monthly kg by product, then customer, with product subtotals and a total per source."""
    keys = ["source_database", "product_key", "packaging_code", "cust_key"]
    volumes = _monthly_kg(invoices, orders, products, customers, rates, as_of, kind, keys)
    sums = [F.sum(c).alias(c) for c in (*MONTH_COLUMNS, "total_kg")]
    level = (F.when(F.grouping("product_key") == 1, F.lit("source"))
             .when(F.grouping("cust_key") == 1, F.lit("product")).otherwise(F.lit("customer")))
    rows = volumes.groupingSets([keys, keys[:3], keys[:1]], *keys).agg(level.alias("level"), *sums)
    order = [F.col("source_database").asc_nulls_last(), F.col("level") == "source",
             F.col("packaging_code").asc_nulls_last(), F.col("product_key"), F.col("level") == "customer",
             F.col("total_kg").desc(), F.col("cust_key")]
    return number_rows(rows, order).select("level", *keys, *MONTH_COLUMNS, "total_kg", "row_order")


def _job(fn):
    def run(spark: SparkSession, root: str, **kw) -> DataFrame:
        t = ErpTables(spark, root)
        return fn(t, **kw)
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    run.over_tables = fn
    return run


@_job
def invoiced_sales_job(t: ErpTables, **kw):
    """Sales fact over the tables below a root folder."""
    return invoiced_sales(t.invoice_lines, t.product_packages, t.customer_master, t.rates, **kw)


@_job
def open_orders_job(t: ErpTables, **kw):
    """Backlog fact over the tables below a root folder."""
    return open_orders(t.order_lines, t.product_packages, t.customer_master, t.rates, **kw)


@_job
def sales_and_orders_job(t: ErpTables, **kw):
    return sales_and_orders(t.invoice_lines, t.order_lines, t.product_packages, t.customer_master, t.rates, **kw)


@_job
def constant_currency_sales_job(t: ErpTables, **kw):
    return constant_currency_sales(t.invoice_lines, t.product_packages, t.customer_master, t.rates, **kw)


@_job
def invoice_fx_gaps_job(t: ErpTables, **kw):
    return invoice_fx_gaps(t.invoice_lines, t.product_packages, t.customer_master, t.rates)


@_job
def new_orders_24h_job(t: ErpTables, **kw):
    return new_orders(t.order_lines, t.product_packages, t.customer_master, t.rates, **kw)


@_job
def order_audit_7d_job(t: ErpTables, **kw):
    return order_audit(t.order_lines, t.product_packages, t.customer_master, t.rates, **kw)


@_job
def rolling_sales_kpis_job(t: ErpTables, **kw):
    return rolling_sales_kpis(t.invoice_lines, t.order_lines, t.product_packages, t.customer_master,
                              t.rates, **kw)


@_job
def volume_summary_job(t: ErpTables, **kw):
    return volume_summary(t.invoice_lines, t.order_lines, t.product_packages, t.customer_master, t.rates, **kw)


@_job
def line_profit_job(t: ErpTables, **kw):
    return line_profit(t.invoice_lines, t.product_packages, t.customer_master, t.rates, **kw)


@_job
def volume_by_customer_job(t: ErpTables, **kw):
    return volume_by_customer(t.invoice_lines, t.order_lines, t.product_packages, t.customer_master, t.rates, **kw)


@_job
def volume_matrix_job(t: ErpTables, **kw):
    return volume_matrix(t.invoice_lines, t.order_lines, t.product_packages, t.customer_master, t.rates, **kw)


# Base windows of the KPI tables: name -> (start, end) as half-open date ranges,
# derived from the reporting date.  Comparison windows are differences of two.
def kpi_windows(as_of: dt.date) -> dict[str, tuple[dt.date, dt.date]]:
    jan1 = dt.date(as_of.year, 1, 1)
    m0 = month_start(as_of)
    return {
        "cy": (jan1, as_of),
        "py1": (dt.date(as_of.year - 1, 1, 1), jan1),
        "py2": (dt.date(as_of.year - 2, 1, 1), dt.date(as_of.year - 1, 1, 1)),
        "py3": (dt.date(as_of.year - 3, 1, 1), dt.date(as_of.year - 2, 1, 1)),
        "l12m": (shift_months(as_of, -12), as_of),
        "l12m_ya": (shift_months(as_of, -24), shift_months(as_of, -12)),
        "l365": (as_of - dt.timedelta(days=365), as_of),
        "l365_ya": (as_of - dt.timedelta(days=730), as_of - dt.timedelta(days=365)),
        "l3m": (shift_months(m0, -3), m0),
        "mtd": (m0, as_of),
    }


# The rolling windows are compared with the whole previous calendar year.
KPI_COMPARISONS = {"l12m_vs_py": ("l12m", "py1"), "l365_vs_py": ("l365", "py1")}


def _kpis(rows: DataFrame, keys: Sequence[str], as_of: dt.date) -> DataFrame:
    """104 measures: revenue, kg, profit and margin over 13 windows on two date bases.

    ``period`` dates by posting period (invoices) or ship date (orders);
    ``doc`` dates by invoice or order date.  Base sums come out of one
    aggregation; comparisons and margins are derived from them afterwards.
    The measures are generated as SQL text, one parsed expression each.
    """
    wins = kpi_windows(as_of)
    sources = (("revenue", "revenue_usd"), ("kg", "qty_kg"), ("cost", "cost_usd"))
    aggs = []
    for basis in ("period", "doc"):
        d = f"_{basis}_date"
        for name, (lo, hi) in wins.items():
            cond = f"{d} >= DATE'{lo}' AND {d} < DATE'{hi}' AND doc_kind = 'invoice'"
            aggs += [f"coalesce(sum(CASE WHEN {cond} THEN {c} END), 0D) AS _{m}_{name}_{basis}" for m, c in sources]
        cond = f"doc_kind = 'order' AND {d} >= DATE'{as_of}'"
        aggs += [f"coalesce(sum(CASE WHEN {cond} THEN {c} END), 0D) AS _{m}_backlog_{basis}" for m, c in sources]
    base = rows.groupBy(*keys).agg(*[F.expr(a) for a in aggs])

    def margin(name, basis):
        r, c = f"_revenue_{name}_{basis}", f"_cost_{name}_{basis}"
        return f"(CASE WHEN {r} = 0 THEN 0D ELSE ({r} - {c}) / {r} END)"

    out = [f"`{k}`" for k in keys]
    for basis in ("period", "doc"):
        for name in list(wins) + ["backlog"] + list(KPI_COMPARISONS):
            if name in KPI_COMPARISONS:
                a, b = KPI_COMPARISONS[name]
                rev = f"_revenue_{a}_{basis} - _revenue_{b}_{basis}"
                kg = f"_kg_{a}_{basis} - _kg_{b}_{basis}"
                prof = (f"(_revenue_{a}_{basis} - _cost_{a}_{basis}) - "
                        f"(_revenue_{b}_{basis} - _cost_{b}_{basis})")
                marg = f"{margin(a, basis)} - {margin(b, basis)}"
            else:
                rev = f"_revenue_{name}_{basis}"
                kg = f"_kg_{name}_{basis}"
                prof = f"_revenue_{name}_{basis} - _cost_{name}_{basis}"
                marg = margin(name, basis)
            out += [f"{rev} AS revenue_{name}_{basis}", f"{kg} AS kg_{name}_{basis}",
                    f"{prof} AS profit_{name}_{basis}", f"{marg} AS margin_{name}_{basis}"]
    return base.selectExpr(*out)


def _kpi_rows(invoices, orders, products, customers, rates, as_of) -> DataFrame:
    rows = actuals(invoices, orders, products, customers, rates, as_date(as_of))
    dim = customer_dimension(customers).select("cust_key", "group_name", "division", "sales_agent")
    return (splittable_join(rows, dim, "cust_key", "left")
            .withColumn("_period_date", F.col("period_date"))
            .withColumn("_doc_date", F.col("doc_date"))
            .withColumn("team", F.coalesce(F.col("division"), F.lit("Unassigned")))
            .withColumn("group_name", F.coalesce(F.col("group_name"), F.lit("Unassigned")))
            .withColumn("rep", F.coalesce(F.col("sales_agent"), F.lit("Unassigned")))
            .withColumn("unified_product", F.coalesce(upper_trim("product_code"), F.lit("Unassigned")))
            .withColumn("product_segment", F.coalesce(F.col("product_segment"), F.lit("Unassigned"))))


def group_kpis(invoices, orders, products, customers, rates, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per team (customer division) and customer group: the 104 window measures."""
    rows = _kpi_rows(invoices, orders, products, customers, rates, as_of)
    return _kpis(rows, ["team", "group_name"], as_date(as_of))


def customer_product_kpis(invoices, orders, products, customers, rates, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 104 window measures per team, rep, group, customer, unified product and segment."""
    rows = _kpi_rows(invoices, orders, products, customers, rates, as_of)
    return _kpis(rows, ["team", "rep", "group_name", "cust_key", "unified_product", "product_segment"],
                 as_date(as_of))


@_job
def group_kpis_job(t: ErpTables, **kw):
    return group_kpis(t.invoice_lines, t.order_lines, t.product_packages, t.customer_master, t.rates, **kw)


@_job
def customer_product_kpis_job(t: ErpTables, **kw):
    return customer_product_kpis(t.invoice_lines, t.order_lines, t.product_packages, t.customer_master, t.rates,
                                 **kw)


# Reference SQL (DuckDB) for the tests: an independent statement of each table.

def factor_sql(expr: str) -> str:
    """DuckDB CASE for the unit factor table."""
    whens = " ".join(f"when '{k}' then {float(v)}" for k, v in UNIT_FACTORS.items())
    return f"(case upper(trim({expr})) {whens} end)"


_PRODUCTS_SQL = """
p as (select * from (select *, row_number() over (partition by source_database, product_key, packaging_code
                                          order by product_name) as rn from product_packages) where rn = 1),
c as (select cust_key, country from (select *, row_number() over (partition by cust_key order by cust_name)
                                     as rn from customer_master) where rn = 1)"""

# Valid invoice lines with every value the invoice tables need.
INVOICE_VALUED_SQL = f"""
with {_PRODUCTS_SQL},
r as (select source_currency as cur, period, max(rate) as rate from rates where rate_set = 'erp_average'
      group by all),
b as (
  select i.*, p.pack_measure::double as pm, {factor_sql('p.pack_unit')} as fpu, p.product_code,
         p.product_class, p.product_segment, p.dry_pct, {factor_sql('i.qty_um')} as fq, {factor_sql('i.price_um')} as fp,
         upper(trim(i.invoice_currency)) as cur
  from invoice_lines i join p using (source_database, product_key, packaging_code) join c using (cust_key)
  where i.cancelled = false and i.year_period >= '200801'
),
k as (
  select b.*,
    case when qty_um is null or upper(trim(qty_um)) in ('', 'E') then quantity_shipped::double * pm / fpu
         else quantity_shipped::double / fq end as kg,
    case when upper(trim(price_um)) = 'E' then gross_price::double / nullif(pm, 0) * fpu
         else gross_price::double * fp end as ppk,
    (select rate from r where r.cur = 'EUR' and r.period = try_cast(b.year_period as int)) as eur,
    (select rate from r where r.cur = 'RMB' and r.period = try_cast(b.year_period as int)) as rmb
  from b
),
v as (select k.*, kg * ppk as rev, cogs::double as cg from k)
select v.*,
  case when upper(trim(cm_dm_type)) = 'P' then 0.0 else kg end as qty_kg,
  case source_database when 'NORTHMILL' then rev * invoice_rate::double
       when 'WESTFORD' then rev / nullif(invoice_rate::double, 0)
       when 'SOUTHPORT' then case when cur = 'USD' then rev else rev / nullif(eur, 0) end
       when 'EASTGATE' then case when cur = 'RMB' then rev / nullif(rmb, 0) else rev end
       else rev end as revenue_usd,
  case source_database when 'NORTHMILL' then cg * invoice_rate::double
       when 'WESTFORD' then cg / nullif(invoice_rate::double, 0)
       when 'SOUTHPORT' then case when cur = 'USD' then cg else cg / nullif(eur, 0) end
       when 'EASTGATE' then case when cur = 'RMB' then cg / nullif(rmb, 0) else cg end
       else cg end as cogs_usd
from v
"""

INVOICED_SALES_SQL = f"""
select source_database, invoice_num, line_no, cust_key, product_key, ref_type, invoice_date, year_period,
  shipto_country as country, qty_kg, ppk as price_per_kg, rev as revenue_local, cg as cogs_local, revenue_usd,
  cogs_usd
from ({INVOICE_VALUED_SQL})
"""


def _order_valued_sql(open_only: bool) -> str:
    status = ("and upper(trim(o.order_status)) in ('O', 'P') and year(o.order_date) > 2007" if open_only else "")
    return f"""
with {_PRODUCTS_SQL},
r as (select source_currency as cur, arg_max(rate, period * 1e9 + rate) as rate
      from rates where rate_set = 'erp_average' group by all),
b as (
  select o.*, c.country, p.pack_measure::double as pm, {factor_sql('p.pack_unit')} as fpu, p.product_code,
         p.product_class, p.product_segment, {factor_sql('o.price_um')} as fp, upper(trim(o.order_currency)) as cur,
         case when o.source_database in ('NORTHMILL', 'SOUTHPORT') then p.standard_cost
              else p.average_cost end::double as unit_cost
  from order_lines o join p using (source_database, product_key, packaging_code) join c using (cust_key)
  where o.cancelled = false and o.closed = false {status}
),
k as (
  select b.*,
    case when qty_um is null or upper(trim(qty_um)) in ('', 'E') then quantity_open::double * pm / fpu
         else quantity_open::double / fp end as kg,
    case when upper(trim(price_um)) = 'E' then gross_price::double / nullif(pm, 0) * fpu
         else gross_price::double * fp end as ppk,
    case source_database when 'WESTFORD' then 1.0 when 'HIGHCLIFF' then null
         else case when cur = 'USD' then 1.0
                   when source_database = 'SOUTHPORT' then (select rate from r where r.cur = 'EUR')
                   when source_database = 'EASTGATE' then (select rate from r where r.cur = 'RMB')
                   else null end end as usd_rate
  from b
)
select k.*, kg as open_kg, ppk as price_per_kg, kg * ppk as open_revenue_local, kg * unit_cost * fp as cost_local,
  kg * ppk / nullif(usd_rate, 0) as open_revenue_usd, kg * unit_cost * fp / nullif(usd_rate, 0) as cost_usd,
  try_strptime(trim(created_date_time), '%Y%m%d%H:%M:%S') as created_at
from k
"""


ORDER_VALUED_SQL = _order_valued_sql(True)

OPEN_ORDERS_SQL = f"""
select source_database, order_num, line_no, cust_key, product_key, order_date, ship_date, country, open_kg,
  price_per_kg, open_revenue_local, cost_local, open_revenue_usd, cost_usd
from ({ORDER_VALUED_SQL})
"""

NEW_ORDERS_24H_SQL = f"""
select source_database, order_num, line_no, cust_key, product_key, created_by, created_at, ship_date, open_kg,
  open_revenue_usd
from ({ORDER_VALUED_SQL}) where created_at >= timestamp '2026-12-14 12:00:00'
"""

ORDER_AUDIT_7D_SQL = f"""
select source_database, order_num, line_no, upper(trim(order_status)) as order_status, created_by, created_at,
  open_kg, open_revenue_local, open_revenue_usd
from ({_order_valued_sql(False)}) where created_at >= timestamp '2026-12-08 12:00:00'
"""

ACTUALS_SQL = f"""
select * from (
  select 'invoice' as doc_kind, source_database, invoice_num as doc_num, line_no, cust_key, product_key,
    packaging_code, product_code, product_class, product_segment, order_num,
    case when substr(year_period, 5, 2)::int > month(invoice_date)
           then make_date(substr(year_period, 1, 4)::int, substr(year_period, 5, 2)::int, 1)
         when substr(year_period, 5, 2)::int < month(invoice_date)
           then last_day(make_date(substr(year_period, 1, 4)::int, substr(year_period, 5, 2)::int, 1))
         else invoice_date end as period_date,
    qty_kg, revenue_usd, cogs_usd as cost_usd
  from ({INVOICE_VALUED_SQL})
  union all
  select 'order', source_database, order_num, line_no, cust_key, product_key, packaging_code, product_code,
    product_class, product_segment, order_num, ship_date, open_kg, open_revenue_usd, cost_usd
  from ({ORDER_VALUED_SQL})
) where period_date is not null and year(period_date) >= 2021
"""

SALES_AND_ORDERS_SQL = f"""
select doc_kind, source_database, doc_num, line_no, cust_key, product_key, product_segment, period_date, qty_kg,
  revenue_usd, cost_usd
from ({ACTUALS_SQL})
"""

CONSTANT_CURRENCY_SALES_SQL = f"""
with v as ({INVOICE_VALUED_SQL}),
r as (select source_currency as cur, period, max(rate) as rate from rates where rate_set = 'erp_average'
      group by all),
x as (
  select v.*, nullif((select rate from r where r.cur = v.cur and r.period = try_cast(v.year_period as int) - 100), 0)
         as pyr, (select rate from (values ('EUR', 0.92), ('RMB', 7.1), ('CLP', 900.0)) t(k, rate) where k = v.cur)
         as br
  from v
)
select source_database, invoice_num, line_no, cur as invoice_currency, revenue_usd,
  case when br is not null then rev / pyr else revenue_usd end as revenue_py_rate,
  case when br is not null then rev / br else revenue_usd end as revenue_budget_rate,
  case when br is not null then cg / pyr else cogs_usd end as cost_py_rate,
  case when br is not null then cg / br else cogs_usd end as cost_budget_rate,
  case when br is not null then pyr end as py_rate, br as budget_rate
from x
"""

INVOICE_FX_GAPS_SQL = f"""
select source_database, cur as invoice_currency, year_period, count(*) as lines, sum(rev) as revenue_local
from ({INVOICE_VALUED_SQL}) where revenue_usd is null and rev is not null group by all
"""

ROLLING_SALES_KPIS_SQL = f"""
with a as (select * from ({ACTUALS_SQL}) where doc_kind = 'invoice'),
g as (select cust_key, coalesce(nullif(trim(group_id), ''), cust_name) as group_name
      from (select *, row_number() over (partition by cust_key order by cust_name) as rn from customer_master)
      where rn = 1),
x as (select coalesce(g.group_name, 'Unassigned') as group_name, a.* from a left join g using (cust_key)),
w as (
  select group_name,
    coalesce(sum(revenue_usd) filter (where period_date >= date '2026-01-01' and period_date < date '2026-12-15'), 0)
      as revenue_cy_ytd,
    coalesce(sum(revenue_usd) filter (where period_date >= date '2025-01-01' and period_date < date '2025-12-15'), 0)
      as revenue_py_ytd,
    coalesce(sum(revenue_usd) filter (where period_date >= date '2025-12-15' and period_date < date '2026-12-15'), 0)
      as revenue_l12m,
    coalesce(sum(revenue_usd) filter (where period_date >= date '2024-12-15' and period_date < date '2025-12-15'), 0)
      as revenue_l12m_py,
    coalesce(sum(revenue_usd) filter (where period_date >= date '2026-12-01' and period_date < date '2026-12-15'), 0)
      as revenue_mtd,
    coalesce(sum(cost_usd) filter (where period_date >= date '2025-12-15' and period_date < date '2026-12-15'), 0)
      as cost_l12m
  from x where period_date >= date '2024-12-15' and period_date < date '2026-12-15'
  group by group_name
)
select group_name, revenue_cy_ytd, revenue_py_ytd, revenue_l12m, revenue_l12m_py, revenue_mtd,
  case when revenue_l12m = 0 then 0.0 else (revenue_l12m - cost_l12m) / revenue_l12m end as margin_l12m
from w
"""

VOLUME_SUMMARY_SQL = f"""
with a as ({ACTUALS_SQL}),
s as (
  select source_database, product_key, packaging_code,
    coalesce(sum(qty_kg) filter (where doc_kind = 'invoice' and period_date between date '2026-01-01'
                                 and date '2026-12-31'), 0) as actual_kg,
    coalesce(sum(qty_kg) filter (where doc_kind = 'order' and period_date >= date '2025-12-01'), 0) as open_kg
  from a
  where (doc_kind = 'invoice' and period_date between date '2026-01-01' and date '2026-12-31')
     or (doc_kind = 'order' and period_date >= date '2025-12-01')
  group by all
)
select source_database, product_key, packaging_code, actual_kg, actual_kg / 12 as avg_month_kg, open_kg,
  actual_kg + open_kg as total_kg
from s
"""

VOLUME_MATRIX_SQL = f"""
with a as (select * from ({ACTUALS_SQL}) where doc_kind = 'invoice'
           and period_date between date '2026-01-01' and date '2026-12-31'),
m as (
  select source_database, product_key,
  {", ".join(f"coalesce(sum(qty_kg) filter (where month(period_date) = {i}), 0) as month_{i:02d}"
             for i in range(1, 13))}
  from a group by all
)
select *, {" + ".join(f"month_{i:02d}" for i in range(1, 13))} as total_kg from m
"""
