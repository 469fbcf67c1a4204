"""Budget and backlog: monthly budget, orphans, backlog against budget and PY.

The backlog compares actuals (invoices plus open orders) with the monthly
budget per source, customer and product.  It is one union of the two fact
streams followed by one aggregation, so each key is aggregated map-side
before any shuffle, and a hot customer never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.periods import DEFAULT_AS_OF, as_date, month_start, shift_months
from ledgerloom.functions.text import clean_text, norm_code
from ledgerloom.operators.ordering import number_rows, number_small
from ledgerloom.operators.joins import splittable_join
from ledgerloom.plans.dimensions import customer_dimension, customer_records, product_records
from ledgerloom.plans.sales import actuals
from ledgerloom.sources.tables import ErpTables

MONTHS = range(1, 13)


def _budget_keys(budget: DataFrame) -> DataFrame:
    src = F.regexp_replace(F.upper(F.col("database")), " ", "")
    return (budget.withColumn("source_database", src)
            .withColumn("cust_code", norm_code("cust_code"))
            .withColumn("product_code", norm_code("product_code")))


def monthly_budget(budget: DataFrame) -> DataFrame:
    """The wide budget as one row per budget line and month, NULL months kept."""
    b = _budget_keys(budget)
    months = F.array(*[F.struct(F.lit(m).alias("month"), F.col(f"qty_{m}").alias("qty_kg"),
                                F.col(f"rev_{m}").alias("revenue_usd")) for m in MONTHS])
    return (b.select("budget_line_id", "source_database", "cust_code", "product_code", "year", "price",
                     F.inline(months))
            .select("budget_line_id", "month", "source_database", "cust_code", "product_code",
                    F.concat(F.col("source_database"), F.lit("-"), F.col("cust_code")).alias("customer_id"),
                    F.concat(F.col("source_database"), F.lit("-"), F.col("product_code")).alias("product_id"),
                    F.make_date(F.col("year"), F.col("month"), F.lit(1)).alias("month_date"),
                    "price", "qty_kg", "revenue_usd"))


def budget_orphans(budget: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Budget lines and revenue with no customer or product master record."""
    b = _budget_keys(budget).withColumn(
        "_line_rev", sum((F.coalesce(F.col(f"rev_{m}"), F.lit(0)) for m in MONTHS), F.lit(0))
        .cast("decimal(38,2)"))
    cust_keys = customers.select("source_database", norm_code("cust_code").alias("cust_code")) \
        .filter(F.col("cust_code").isNotNull()).distinct()
    prod_keys = products.select("source_database", norm_code("product_code").alias("product_code")) \
        .filter(F.col("product_code").isNotNull()).distinct()
    cust_orphans = b.join(cust_keys, ["source_database", "cust_code"], "left_anti") \
        .select("source_database", F.lit("customer").alias("kind"), "_line_rev")
    prod_orphans = b.join(prod_keys, ["source_database", "product_code"], "left_anti") \
        .select("source_database", F.lit("product").alias("kind"), "_line_rev")
    return (cust_orphans.unionByName(prod_orphans)
            .groupBy("source_database", "kind")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("_line_rev").cast("decimal(38,2)").alias("revenue_usd")))


def _dated_revenue(invoices, orders, products, customers, rates, budget, as_of: dt.date,
                   actual_years: range, budget_years: range) -> DataFrame:
    """Actual and budgeted revenue by date, under the backlog's customer and product ids."""
    cust = customer_records(customers).select("cust_key", F.col("cust_code").alias("_cust_code"))
    act = (actuals(invoices, orders, products, customers, rates, as_of)
           .filter(F.year("period_date").isin(*actual_years))
           .transform(lambda rows: splittable_join(rows, cust, "cust_key", "left"))
           .select("source_database",
                   F.concat(F.col("source_database"), F.lit("-"), norm_code("_cust_code")).alias("customer_id"),
                   F.concat(F.col("source_database"), F.lit("-"), norm_code("product_code")).alias("product_id"),
                   F.col("period_date").alias("_date"), F.lit(True).alias("_actual"),
                   F.col("revenue_usd").alias("_rev")))
    bud = (monthly_budget(budget).filter(F.year("month_date").isin(*budget_years))
           .select("source_database", "customer_id", "product_id", F.col("month_date").alias("_date"),
                   F.lit(False).alias("_actual"), F.col("revenue_usd").cast("double").alias("_rev")))
    return act.unionByName(bud)


def backlog(invoices, orders, products, customers, rates, budget, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Actual sales plus open orders against budget and prior year.

    One row per (source, customer_id, product_id) with actuals or budget in
    the current or prior year; budget keys without sales are flagged.
    """
    as_of = as_date(as_of)
    cy, py = as_of.year, as_of.year - 1
    years = range(py, cy + 1)
    both = _dated_revenue(invoices, orders, products, customers, rates, budget, as_of, years, years) \
        .withColumn("_year", F.year("_date"))

    def total(is_actual, year):
        return F.coalesce(F.sum(F.when((F.col("_actual") == F.lit(is_actual)) & (F.col("_year") == year),
                                       F.col("_rev"))), F.lit(0.0))

    agg = both.groupBy("source_database", "customer_id", "product_id").agg(
        total(True, cy).alias("actual_cy"), total(True, py).alias("actual_py"),
        total(False, cy).alias("budget_cy"),
        (~F.max(F.col("_actual"))).alias("budget_only"))
    cust_ids = (customer_records(customers)
                .select(F.concat(F.col("source_database"), F.lit("-"), norm_code("cust_code")).alias("customer_id"))
                .filter(F.col("customer_id").isNotNull()).distinct().withColumn("has_customer", F.lit(True)))
    prod_ids = (product_records(products)
                .select(F.concat(F.col("source_database"), F.lit("-"), norm_code("product_code")).alias("product_id"))
                .filter(F.col("product_id").isNotNull()).distinct().withColumn("has_product", F.lit(True)))
    out = (agg.join(cust_ids, ["customer_id"], "left").join(prod_ids, ["product_id"], "left")
           .withColumn("has_customer", F.coalesce("has_customer", F.lit(False)))
           .withColumn("has_product", F.coalesce("has_product", F.lit(False)))
           .withColumn("budget_remaining", F.when(F.col("budget_cy") != 0,
                                                  (F.col("budget_cy") - F.col("actual_cy")) / F.col("budget_cy"))))
    return out.select("source_database", "customer_id", "product_id", "actual_cy", "actual_py", "budget_cy",
                      "budget_remaining", "budget_only", "has_customer", "has_product")


PERIODS = ("month", "ytd", "qtr", "next_month", "year")
TREND_COLUMNS = tuple(f"trend_{n}" for n in range(4, -1, -1))
PERIOD_COLUMNS = tuple(f"{kind}_{name}" for kind in ("cy", "py", "bgt") for name in PERIODS)
UNASSIGNED_LABEL = "NEW BUSINESS"


def backlog_periods(invoices, orders, products, customers, rates, budget, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Actual, prior-year and budget sales per key for five periods, with a five-year trend.

    The periods are ``as_of``'s month, its year to date in whole months, its
    quarter, the month after it and its whole year.
    """
    as_of = as_date(as_of)
    cy, m = as_of.year, as_of.month
    following = shift_months(month_start(as_of), 1)
    quarter = m - (m - 1) % 3
    # First and last month of each period, as months since year 0.
    spans = {"month": (cy * 12 + m, cy * 12 + m), "ytd": (cy * 12 + 1, cy * 12 + m),
             "qtr": (cy * 12 + quarter, cy * 12 + quarter + 2),
             "next_month": (following.year * 12 + following.month,) * 2, "year": (cy * 12 + 1, cy * 12 + 12)}
    rows = _dated_revenue(invoices, orders, products, customers, rates, budget, as_of,
                          range(cy - 4, following.year + 1), range(cy, following.year + 1)) \
        .withColumn("_month", F.year("_date") * 12 + F.month("_date"))

    def total(actual: bool, first: int, last: int):
        chosen = (F.col("_actual") == F.lit(actual)) & F.col("_month").between(first, last)
        return F.coalesce(F.sum(F.when(chosen, F.col("_rev"))), F.lit(0.0))

    sums = [total(kind != "bgt", *(month - 12 * (kind == "py") for month in spans[name])).alias(f"{kind}_{name}")
            for kind in ("cy", "py", "bgt") for name in PERIODS]
    trend = [F.nullif(total(True, (cy - n) * 12 + 1, (cy - n) * 12 + 12), F.lit(0.0)).alias(f"trend_{n}")
             for n in range(4, -1, -1)]
    return rows.groupBy("source_database", "customer_id", "product_id").agg(*sums, *trend)


def backlog_by_rep_and_division(periods: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Backlog periods by sales rep and by product division, furthest under budget first.

    Keys without a rep or division count as new business, which follows the
    named labels; each dimension ends with its total.
    """
    reps = (customer_dimension(customers).filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.min_by("sales_agent", F.struct(F.isnull("cust_name"), "cust_name", "cust_key")).alias("_rep")))
    code = F.concat(F.col("source_database"), F.lit("-"), norm_code("product_code"))
    divisions = (products.withColumn("product_id", code).filter(F.col("product_id").isNotNull()).groupBy("product_id")
                 .agg(F.min_by("product_division", F.struct(F.isnull("product_name"), "product_name", "product_key",
                                                            "product_division")).alias("_division")))
    rows = splittable_join(splittable_join(periods, reps, "customer_id", "left"), divisions, "product_id", "left")
    labels = [F.struct(F.lit(name).alias("dimension"), F.coalesce(label, F.lit(UNASSIGNED_LABEL)).alias("label"))
              for name, label in (("sales_rep", clean_text("_rep")), ("product_division", norm_code("_division")))]
    measures = (*PERIOD_COLUMNS, *TREND_COLUMNS)
    per_label = (rows.select(F.inline(F.array(*labels)), *measures).groupBy("dimension", "label")
                 .agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in measures]))
    out = (per_label.groupingSets([["dimension", "label"], ["dimension"]], "dimension", "label")
           .agg(F.when(F.grouping("label") == 1, F.lit("total")).otherwise(F.lit("value")).alias("level"),
                *[F.sum(c).alias(c) for c in PERIOD_COLUMNS],
                *[F.nullif(F.sum(c), F.lit(0.0)).alias(c) for c in TREND_COLUMNS])
           .withColumn("var_budget", F.col("cy_year") - F.col("bgt_year")))
    # A few hundred reps and divisions at most.
    place = Window.partitionBy("dimension").orderBy(F.col("level") == "total", F.col("label") == UNASSIGNED_LABEL,
                                                    "var_budget", "label")
    return out.select("dimension", "level", "label", *measures, "var_budget",
                      F.row_number().over(place).cast("int").alias("row_order"))


def backlog_summary(rows: DataFrame, order: str = "name") -> DataFrame:
    """Actual, budget and prior year with variances per source and a grand total."""
    sums = [F.sum("actual_cy").alias("actual_cy"), F.sum("actual_py").alias("actual_py"),
            F.sum("budget_cy").alias("budget_cy")]
    per_source = rows.groupBy("source_database").agg(*sums).withColumn("level", F.lit("source"))
    total = rows.agg(*sums).withColumn("level", F.lit("total")) \
        .withColumn("source_database", F.lit(None).cast("string"))
    out = per_source.unionByName(total)
    out = (out.withColumn("var_budget", F.col("actual_cy") - F.col("budget_cy"))
              .withColumn("var_py", F.col("actual_cy") - F.col("actual_py"))
              .withColumn("budget_remaining", F.when(F.col("budget_cy") != 0,
                                                     (F.col("budget_cy") - F.col("actual_cy")) / F.col("budget_cy"))))
    is_total = (F.col("level") == "total").cast("int")
    if order == "variance":
        keys = [is_total, F.col("var_budget").asc(), F.col("source_database").asc()]
    elif order == "name":
        keys = [is_total, F.col("source_database").asc()]
    else:
        raise ValueError("order must be 'name' or 'variance'")
    # At most one row per source plus the total.
    out = number_small(out, keys)
    return out.select("level", "source_database", "actual_cy", "actual_py", "budget_cy", "var_budget", "var_py",
                      "budget_remaining", "row_order")


def backlog_drilldown(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Backlog drilled from customer group to customer to product, with subtotals.

    Group rows name the sales rep of the group's largest customer.
    """
    dim = customer_dimension(customers).filter(F.col("customer_id").isNotNull())
    by_id = (dim.groupBy("customer_id")
             .agg(F.min_by(F.struct("group_name", "sales_agent"), F.col("cust_key")).alias("d"))
             .select("customer_id", F.col("d.group_name").alias("group_name"),
                     F.col("d.sales_agent").alias("sales_agent")))
    r = (rows.join(by_id, ["customer_id"], "left")
         .withColumn("group_name", F.coalesce(F.col("group_name"), F.lit("Unassigned"))))
    # Every level and sort key below reads these two; without the checkpoints each would build the backlog again.
    prod = (r.groupBy("group_name", "customer_id", "product_id")
            .agg(F.sum("actual_cy").alias("actual_cy"), F.sum("budget_cy").alias("budget_cy"),
                 F.max("sales_agent").alias("sales_agent"))).checkpoint()
    cust = (prod.groupBy("group_name", "customer_id")
            .agg(F.sum("actual_cy").alias("actual_cy"), F.sum("budget_cy").alias("budget_cy"),
                 F.max("sales_agent").alias("sales_agent"))).checkpoint()
    grp = (cust.groupBy("group_name")
           .agg(F.sum("actual_cy").alias("actual_cy"), F.sum("budget_cy").alias("budget_cy"),
                F.min_by(F.col("sales_agent"),
                         F.struct((-F.col("actual_cy")).alias("a"), F.col("customer_id").alias("c"))).alias("rep")))
    tot = grp.agg(F.sum("actual_cy").alias("actual_cy"), F.sum("budget_cy").alias("budget_cy"))
    g_sort = grp.select("group_name", F.col("actual_cy").alias("_g_act"))
    c_sort = cust.select("group_name", "customer_id", F.col("actual_cy").alias("_c_act"))
    null_s = F.lit(None).cast("string")
    levels = [
        prod.select(F.lit("product").alias("level"), "group_name", "customer_id", "product_id", "actual_cy",
                    "budget_cy", null_s.alias("rep"), F.lit(1).alias("_c_flag"), F.lit(1).alias("_p_flag"),
                    F.col("actual_cy").alias("_p_act")),
        cust.select(F.lit("customer").alias("level"), "group_name", "customer_id", null_s.alias("product_id"),
                    "actual_cy", "budget_cy", null_s.alias("rep"), F.lit(1).alias("_c_flag"),
                    F.lit(0).alias("_p_flag"), F.lit(None).cast("double").alias("_p_act")),
        grp.select(F.lit("group").alias("level"), "group_name", null_s.alias("customer_id"),
                   null_s.alias("product_id"), "actual_cy", "budget_cy", "rep", F.lit(0).alias("_c_flag"),
                   F.lit(0).alias("_p_flag"), F.lit(None).cast("double").alias("_p_act")),
    ]
    body = levels[0].unionByName(levels[1]).unionByName(levels[2])
    c_keys = c_sort.select(F.col("group_name").alias("_cg"), F.col("customer_id").alias("_cc"), "_c_act")
    body = body.join(g_sort, ["group_name"], "left")
    body = (body.join(c_keys, (body["group_name"] == c_keys["_cg"]) & body["customer_id"].eqNullSafe(c_keys["_cc"])
                      & (body["_c_flag"] == 1), "left")
            .drop("_cg", "_cc"))
    total = tot.select(F.lit("total").alias("level"), null_s.alias("group_name"), null_s.alias("customer_id"),
                       null_s.alias("product_id"), "actual_cy", "budget_cy", null_s.alias("rep"),
                       F.lit(0).alias("_c_flag"), F.lit(0).alias("_p_flag"),
                       F.lit(None).cast("double").alias("_p_act"), F.lit(None).cast("double").alias("_g_act"),
                       F.lit(None).cast("double").alias("_c_act"))
    allrows = body.unionByName(total)
    order = [
        (F.col("level") == "total").cast("int"),
        (F.col("group_name") == "Unassigned").cast("int"),
        F.col("_g_act").desc_nulls_last(), F.col("group_name").asc_nulls_last(),
        F.col("_c_flag"), F.col("_c_act").desc_nulls_last(), F.col("customer_id").asc_nulls_last(),
        F.col("_p_flag"), F.col("_p_act").desc_nulls_last(), F.col("product_id").asc_nulls_last(),
    ]
    out = number_rows(allrows, order)
    return out.select("level", "group_name", "customer_id", "product_id", "actual_cy", "budget_cy", "rep",
                      "row_order")


def regional_backlog(rows: DataFrame, sources: Sequence[str] = ("EASTGATE",)) -> DataFrame:
    """The backlog summary over a chosen subset of sources only."""
    return backlog_summary(rows.filter(F.col("source_database").isin(*sources)), "name")


def _backlog_rows(t: ErpTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    return backlog(t.invoice_lines, t.order_lines, t.product_packages, t.customer_master, t.rates,
                   t.budget_lines, as_of)


def monthly_budget_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_budget(ErpTables(spark, root).budget_lines)


def budget_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    t = ErpTables(spark, root)
    return budget_orphans(t.budget_lines, t.customer_master, t.product_packages)


def backlog_periods_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = ErpTables(spark, root)
    return backlog_periods(t.invoice_lines, t.order_lines, t.product_packages, t.customer_master, t.rates,
                           t.budget_lines, as_of)


def backlog_by_rep_and_division_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = ErpTables(spark, root)
    return backlog_by_rep_and_division(backlog_periods_job(spark, root, as_of), t.customer_master, t.product_packages)


def sales_backlog_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _backlog_rows(ErpTables(spark, root), as_of)


def backlog_summary_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, order: str = "name") -> DataFrame:
    return backlog_summary(_backlog_rows(ErpTables(spark, root), as_of), order)


def backlog_drilldown_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = ErpTables(spark, root)
    return backlog_drilldown(_backlog_rows(t, as_of), t.customer_master)


def regional_backlog_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                         sources: Sequence[str] = ("EASTGATE",)) -> DataFrame:
    return regional_backlog(_backlog_rows(ErpTables(spark, root), as_of), sources)


MONTHLY_BUDGET_SQL = """
with b as (
  select *, replace(upper(database), ' ', '') as src, nullif(upper(trim(cust_code)), '') as cc,
         nullif(upper(trim(product_code)), '') as pc from budget_lines
), m as (select unnest(range(1, 13)) as month)
select budget_line_id, month, src as source_database, cc as cust_code, pc as product_code,
       src || '-' || cc as customer_id, src || '-' || pc as product_id,
       make_date(year, month, 1) as month_date, price,
       case month when 1 then qty_1 when 2 then qty_2 when 3 then qty_3 when 4 then qty_4 when 5 then qty_5
         when 6 then qty_6 when 7 then qty_7 when 8 then qty_8 when 9 then qty_9 when 10 then qty_10
         when 11 then qty_11 else qty_12 end as qty_kg,
       case month when 1 then rev_1 when 2 then rev_2 when 3 then rev_3 when 4 then rev_4 when 5 then rev_5
         when 6 then rev_6 when 7 then rev_7 when 8 then rev_8 when 9 then rev_9 when 10 then rev_10
         when 11 then rev_11 else rev_12 end as revenue_usd
from b cross join m
"""

BUDGET_ORPHANS_SQL = """
with b as (
  select replace(upper(database), ' ', '') as src, nullif(upper(trim(cust_code)), '') as cc,
         nullif(upper(trim(product_code)), '') as pc,
         coalesce(rev_1,0)+coalesce(rev_2,0)+coalesce(rev_3,0)+coalesce(rev_4,0)+coalesce(rev_5,0)
         +coalesce(rev_6,0)+coalesce(rev_7,0)+coalesce(rev_8,0)+coalesce(rev_9,0)+coalesce(rev_10,0)
         +coalesce(rev_11,0)+coalesce(rev_12,0) as rev
  from budget_lines
), o as (
  select src, 'customer' as kind, rev from b where not exists (
    select 1 from customer_master c where c.source_database = b.src and upper(trim(c.cust_code)) = b.cc)
  union all
  select src, 'product', rev from b where not exists (
    select 1 from product_packages p where p.source_database = b.src and upper(trim(p.product_code)) = b.pc)
)
select src as source_database, kind, count(*) as lines, sum(rev)::decimal(38,2) as revenue_usd
from o group by all
"""


def _backlog_sql() -> str:
    from ledgerloom.plans.sales import INVOICED_SALES_SQL, OPEN_ORDERS_SQL
    return f"""
with inv as ({INVOICED_SALES_SQL}), ord as ({OPEN_ORDERS_SQL}),
pp as (select source_database, product_key, min(product_code) as product_code from product_packages group by all),
cc as (select cust_key, cust_code, source_database as cust_source from (select *, row_number() over (partition by cust_key order by cust_name,
         source_database, system_id, cust_code, group_id, cust_division, customer_class, industry_code, country,
         sales_agent, default_terms) as rn from customer_master) where rn = 1),
lines as (
  select source_database, cust_key, product_key, revenue_usd,
    case when substr(year_period, 5, 2)::int > month(invoice_date)
           then make_date(substr(year_period, 1, 4)::int, substr(year_period, 5, 2)::int, 1)
         when substr(year_period, 5, 2)::int < month(invoice_date)
           then last_day(make_date(substr(year_period, 1, 4)::int, substr(year_period, 5, 2)::int, 1))
         else invoice_date end as period_date
  from inv
  union all
  select source_database, cust_key, product_key, open_revenue_usd, ship_date from ord
),
act as (
  select l.source_database, l.source_database || '-' || nullif(upper(trim(cc.cust_code)), '') as customer_id,
         l.source_database || '-' || nullif(upper(trim(pp.product_code)), '') as product_id,
         year(period_date) as yr, true as is_act, revenue_usd as rev
  from lines l left join cc using (cust_key) left join pp using (source_database, product_key)
  where period_date is not null and year(period_date) in (2025, 2026)
),
bud as (
  select source_database, customer_id, product_id, year(month_date) as yr, false as is_act, revenue_usd::double as rev
  from ({MONTHLY_BUDGET_SQL}) where year(month_date) in (2025, 2026)
),
a as (
  select source_database, customer_id, product_id,
    coalesce(sum(rev) filter (where is_act and yr = 2026), 0) as actual_cy,
    coalesce(sum(rev) filter (where is_act and yr = 2025), 0) as actual_py,
    coalesce(sum(rev) filter (where not is_act and yr = 2026), 0) as budget_cy,
    not bool_or(is_act) as budget_only
  from (select * from act union all select * from bud) group by all
),
cid as (select distinct cust_source || '-' || nullif(upper(trim(cust_code)), '') as id from cc),
pid as (select distinct source_database || '-' || nullif(upper(trim(product_code)), '') as id from product_packages)
select source_database, customer_id, product_id, actual_cy, actual_py, budget_cy,
  case when budget_cy <> 0 then (budget_cy - actual_cy) / budget_cy end as budget_remaining, budget_only,
  customer_id in (select id from cid where id is not null) is true as has_customer,
  product_id in (select id from pid where id is not null) is true as has_product
from a
"""


SALES_BACKLOG_SQL = _backlog_sql()


def _summary_sql(where: str = "") -> str:
    return f"""
with b as (select * from ({SALES_BACKLOG_SQL}) {where}),
g as (
  select 'source' as level, source_database, sum(actual_cy) as actual_cy, sum(actual_py) as actual_py,
         sum(budget_cy) as budget_cy from b group by source_database
  union all
  select 'total', null, sum(actual_cy), sum(actual_py), sum(budget_cy) from b
)
select level, source_database, actual_cy, actual_py, budget_cy, actual_cy - budget_cy as var_budget,
  actual_cy - actual_py as var_py,
  case when budget_cy <> 0 then (budget_cy - actual_cy) / budget_cy end as budget_remaining,
  (row_number() over (order by level = 'total', source_database))::int as row_order
from g
"""


BACKLOG_SUMMARY_SQL = _summary_sql()

REGIONAL_BACKLOG_SQL = _summary_sql("where source_database in ('EASTGATE')")


def _drilldown_sql() -> str:
    from ledgerloom.plans.dimensions import CUSTOMER_DIMENSION_SQL
    return f"""
with b as ({SALES_BACKLOG_SQL}),
cd as ({CUSTOMER_DIMENSION_SQL}),
d as (select customer_id, arg_min({{'g': group_name, 'a': sales_agent}}, cust_key) as s from cd
      where customer_id is not null group by customer_id),
x as (select b.*, coalesce(d.s.g, 'Unassigned') as group_name, d.s.a as sales_agent
      from b left join d using (customer_id)),
prod as (select group_name, customer_id, product_id, sum(actual_cy) as a, sum(budget_cy) as bu,
                max(sales_agent) as ag from x group by all),
cust as (select group_name, customer_id, sum(a) as a, sum(bu) as bu, max(ag) as ag from prod group by all),
grp as (select group_name, sum(a) as a, sum(bu) as bu, first(ag order by a desc, customer_id) as rep
        from cust group by all),
rows as (
  select 'product' as level, p.group_name, p.customer_id, p.product_id, p.a, p.bu, null as rep,
         g.a as ga, 1 as cf, c.a as ca, 1 as pf, p.a as pa
  from prod p join grp g using (group_name)
  join cust c on c.group_name = p.group_name and c.customer_id is not distinct from p.customer_id
  union all
  select 'customer', c.group_name, c.customer_id, null, c.a, c.bu, null, g.a, 1, c.a, 0, null
  from cust c join grp g using (group_name)
  union all
  select 'group', group_name, null, null, a, bu, rep, a, 0, null, 0, null from grp
  union all
  select 'total', null, null, null, sum(a), sum(bu), null, null, 0, null, 0, null from grp
)
select level, group_name, customer_id, product_id, a as actual_cy, bu as budget_cy, rep,
  (row_number() over (order by level = 'total', group_name = 'Unassigned', ga desc nulls last,
     group_name nulls last, cf, ca desc nulls last, customer_id nulls last, pf, pa desc nulls last,
     product_id nulls last))::int as row_order
from rows
"""


BACKLOG_DRILLDOWN_SQL = _drilldown_sql()
