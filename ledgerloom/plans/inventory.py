"""Stock: lot valuation, movements, velocity and the stock report tables.

Report levels (category, package, facility, lot; per source and for all
sources) are computed with GROUPING SETS: one scan, one Expand and one
aggregation with map-side partials, instead of one job per level.
``grouping_id`` separates subtotal rows from real NULL keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.fx import SOURCE_CURRENCY, map_values, monthly_rates
from ledgerloom.functions.periods import DEFAULT_AS_OF, as_date, year_period_key
from ledgerloom.functions.rules import STOCK_BUCKETS, bucket, classify
from ledgerloom.functions.text import upper_trim
from ledgerloom.functions.units import UNIT_FACTORS, dry_kg, stock_kg
from ledgerloom.operators.joins import splittable_join
from ledgerloom.plans.dimensions import product_records
from ledgerloom.plans.sales import actuals
from ledgerloom.sources.tables import ErpTables

# Stock movement type by trimmed upper-cased module id; anything else is "other".
MOVEMENT_TYPES = ((("M/G",), "production"), (("P/O",), "purchase"), (("O/E",), "sales"),
                  (("I/C",), "transfer"))
PLACEHOLDER_FACILITY = "ZZZ"
ALL_SOURCES = "All"


def inventory_fact(lots: DataFrame, products: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF,
                   factors=UNIT_FACTORS, currencies=SOURCE_CURRENCY) -> DataFrame:
    """On-hand stock per lot and facility: kg, dry kg, age and three cost bases."""
    as_of = as_date(as_of)
    rows = lots.filter((F.col("active") == F.lit(True)) & (F.col("facility") != PLACEHOLDER_FACILITY))
    prods = product_records(products.select("source_database", "product_key", "packaging_code", "product_class",
                                            "dry_pct", "pack_measure", "pack_unit", "average_cost"))
    rows = splittable_join(rows, prods, ["source_database", "product_key", "packaging_code"])
    fx = monthly_rates(rates, "erp_average").filter(F.col("period") == year_period_key(as_of)).select(
        F.col("currency").alias("_ccy"), F.col("rate").alias("_rate"))
    rows = rows.withColumn("_ccy_key", map_values(F.col("source_database"), currencies))
    rows = rows.join(fx, rows["_ccy_key"] == fx["_ccy"], "left")
    usd_rate = F.when(F.col("_ccy_key") == "USD", F.lit(1.0)).otherwise(F.col("_rate"))
    kg = stock_kg("inv_amount", "unit_of_meas", "pack_measure", "pack_unit", factors)
    inv = F.col("inv_amount").cast("double")
    out = (rows.withColumn("kg", kg)
           .withColumn("dkg", dry_kg(F.col("kg"), F.col("dry_pct")))
           .withColumn("age_days", F.datediff(F.lit(as_of), F.col("created_date")))
           .withColumn("age_bucket", bucket("age_days", STOCK_BUCKETS, null_label=">180"))
           .withColumn("category", upper_trim("product_class"))
           .withColumn("value_lot", inv * F.col("lot_average_cost").cast("double"))
           .withColumn("value_pool", inv * F.col("whs_average_cost").cast("double"))
           .withColumn("value_pkg", inv * F.col("average_cost").cast("double"))
           .withColumn("_usd_rate", usd_rate))
    for base in ("lot", "pool", "pkg"):
        out = out.withColumn(f"value_{base}_usd", F.try_divide(F.col(f"value_{base}"), F.col("_usd_rate")))
    return out


INVENTORY_COLUMNS = ("source_database", "lot_code", "facility", "product_key", "packaging_code", "category", "kg",
                     "dkg", "age_days", "age_bucket", "created_date", "expiration_date", "value_lot", "value_pool",
                     "value_pkg", "value_lot_usd", "value_pool_usd", "value_pkg_usd")


def inventory_valuation(lots, products, rates, as_of=DEFAULT_AS_OF) -> DataFrame:
    return inventory_fact(lots, products, rates, as_of).select(*INVENTORY_COLUMNS)


def inventory_movement(moves: DataFrame, products: DataFrame, as_of=DEFAULT_AS_OF,
                       factors=UNIT_FACTORS) -> DataFrame:
    """Year-to-date kg moved per source and package, by movement type and net."""
    year = as_date(as_of).year
    rows = moves.filter((F.col("posting_year") == year) & (F.col("inv_mult") != 0))
    prods = product_records(products.select("source_database", "product_key", "packaging_code", "dry_pct",
                                            "pack_measure", "pack_unit"))
    rows = splittable_join(rows, prods, ["source_database", "product_key", "packaging_code"], "left")
    qty = F.col("amount") * F.col("inv_mult")
    rows = (rows.withColumn("_kg", stock_kg(qty, "unit_of_meas", "pack_measure", "pack_unit", factors))
            .withColumn("_type", classify(upper_trim("module_id"), MOVEMENT_TYPES, "other")))

    def kind(t):
        return F.coalesce(F.sum(F.when(F.col("_type") == t, F.col("_kg"))), F.lit(0.0))

    agg = rows.groupBy("source_database", "product_key", "packaging_code").agg(
        kind("production").alias("production_kg"),
        F.coalesce(F.sum(F.when(F.col("_type") == "production",
                                dry_kg(F.col("_kg"), F.col("dry_pct"), zero_is_dry=True, null_is_dry=True))),
                   F.lit(0.0)).alias("production_dkg"),
        kind("purchase").alias("purchase_kg"), kind("sales").alias("sales_kg"),
        kind("transfer").alias("transfer_kg"), kind("other").alias("other_kg"))
    net = (F.col("production_kg") + F.col("purchase_kg") + F.col("sales_kg") + F.col("transfer_kg")
           + F.col("other_kg"))
    return agg.withColumn("net_kg", net).select(
        "source_database", "product_key", "packaging_code", "production_kg", "production_dkg", "purchase_kg",
        "sales_kg", "transfer_kg", "other_kg", "net_kg")


def velocity_fact(stock: DataFrame, sales: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lots in stock with their share of the package's last-year sales.

    ``stock`` is the inventory fact, ``sales`` the actuals table.  The pool
    of each package is aggregated and joined back instead of a window, so
    a package holding most of the stock does not pile into one task.
    """
    as_of = as_date(as_of)
    since = as_of - dt.timedelta(days=365)
    keys = ["source_database", "product_key", "packaging_code"]
    lots = stock.filter(F.col("kg") > 0)
    sold = (sales.filter((F.col("period_date") >= F.lit(since)) & (F.col("period_date") < F.lit(as_of)))
            .groupBy(*keys).agg(F.sum("qty_kg").alias("_sales_12m")))
    pool = lots.groupBy(*keys).agg(F.sum("kg").alias("_pool_kg"))
    out = splittable_join(lots, pool.join(sold, keys, "left"), keys)
    share = F.when(F.col("_sales_12m") > 0, F.col("_sales_12m") * F.col("kg") / F.col("_pool_kg")).otherwise(F.lit(0.0))
    return (out.withColumn("lot_sales_12m", share)
            .withColumn("months_on_hand", F.when(F.col("lot_sales_12m") > 0,
                                                 F.col("kg") / (F.col("lot_sales_12m") / F.lit(12.0)))))


def stock_with_velocity(stock, sales, as_of=DEFAULT_AS_OF) -> DataFrame:
    return velocity_fact(stock, sales, as_of).select(
        "source_database", "lot_code", "facility", "product_key", "packaging_code", "kg", "lot_sales_12m",
        "months_on_hand")


def _with_all_sources(df: DataFrame) -> DataFrame:
    """Each row twice: under its own source and under ``All``."""
    return df.withColumn("source_database", F.explode(F.array(F.col("source_database"), F.lit(ALL_SOURCES))))


def _sum_or_null(c: str) -> Column:
    return F.sum(F.col(c))


def stock_by_category(stock: DataFrame, with_dates: bool = False, lot_sales: bool = False) -> DataFrame:
    """Stock kg and USD by category, package, facility and lot, per source and for all."""
    df = _with_all_sources(stock)
    levels = [["source_database", "category"],
              ["source_database", "category", "packaging_code"],
              ["source_database", "category", "packaging_code", "facility"],
              ["source_database", "category", "packaging_code", "facility", "lot_code"]]
    aggs = [F.sum("kg").alias("kg"), _sum_or_null("value_pkg_usd").alias("_pkg"),
            _sum_or_null("value_pool_usd").alias("_pool"), _sum_or_null("value_lot_usd").alias("_lot"),
            F.grouping_id().alias("_gid")]
    if with_dates:
        aggs += [F.min("created_date").alias("created_date"), F.min("expiration_date").alias("expiration_date")]
    if lot_sales:
        aggs += [F.sum("lot_sales_12m").alias("_lot_sales")]
    out = df.groupingSets(levels, "source_database", "category", "packaging_code", "facility", "lot_code").agg(*aggs)
    level = (F.when(F.col("_gid") == 7, F.lit("category")).when(F.col("_gid") == 3, F.lit("package"))
             .when(F.col("_gid") == 1, F.lit("facility")).otherwise(F.lit("lot")))
    value = (F.when(F.col("_gid").isin(7, 3), F.col("_pkg")).when(F.col("_gid") == 1, F.col("_pool"))
             .otherwise(F.col("_lot")))
    return out.withColumn("level", level).withColumn("value_usd", value)


def stock_by_category_report(stock: DataFrame) -> DataFrame:
    return stock_by_category(stock).select("level", "source_database", "category", "packaging_code", "facility",
                                           "lot_code", "kg", "value_usd")


def stock_summary(velocity: DataFrame) -> DataFrame:
    """Kg, dry kg, USD, cost per dry kg and months on hand by category and package."""
    df = _with_all_sources(velocity)
    out = (df.groupingSets([["source_database", "category"], ["source_database", "category", "packaging_code"]],
                           "source_database", "category", "packaging_code")
           .agg(F.sum("kg").alias("kg"), F.sum("dkg").alias("dkg"), F.sum("value_pkg_usd").alias("value_usd"),
                F.sum("lot_sales_12m").alias("sales_12m"), F.grouping_id().alias("_gid")))
    is_pkg = F.col("_gid") == 0
    return out.select(
        F.when(is_pkg, F.lit("package")).otherwise(F.lit("category")).alias("level"),
        "source_database", "category", "packaging_code", "kg", "dkg", "value_usd", "sales_12m",
        F.when(is_pkg & (F.col("dkg") > 0), F.col("value_usd") / F.col("dkg")).alias("cost_per_dkg"),
        F.when(is_pkg & (F.col("sales_12m") > 0), F.col("kg") / (F.col("sales_12m") / F.lit(12.0)))
        .alias("months_on_hand"))


def stock_by_entity(stock: DataFrame, velocity: DataFrame) -> DataFrame:
    """Per source: stock levels with lot dates and months on hand at lot level.

    ``velocity`` holds the stock rows with positive kg and their allocated
    sales; the remaining stock rows join them with no sales.
    """
    rest = (stock.filter(~F.coalesce(F.col("kg") > 0, F.lit(False)))
            .withColumn("lot_sales_12m", F.lit(None).cast("double")))
    rows = velocity.unionByName(rest, allowMissingColumns=True)
    out = stock_by_category(rows, with_dates=True, lot_sales=True).filter(
        F.col("source_database") != ALL_SOURCES)
    is_lot = F.col("level") == "lot"
    return out.select(
        "level", "source_database", "category", "packaging_code", "facility", "lot_code", "kg", "value_usd",
        F.when(is_lot, F.col("created_date")).alias("created_date"),
        F.when(is_lot, F.col("expiration_date")).alias("expiration_date"),
        F.when(is_lot & (F.col("_lot_sales") > 0), F.col("kg") / (F.col("_lot_sales") / F.lit(12.0)))
        .alias("months_on_hand"))


def stock_by_warehouse(stock: DataFrame) -> DataFrame:
    """Stock by facility, package and lot over all sources, with a total."""
    out = (stock.groupingSets([[], ["facility"], ["facility", "packaging_code"],
                               ["facility", "packaging_code", "lot_code"]], "facility", "packaging_code", "lot_code")
           .agg(F.sum("kg").alias("kg"), F.sum("value_pool_usd").alias("_pool"),
                F.sum("value_lot_usd").alias("_lot"), F.grouping_id("facility", "packaging_code", "lot_code")
                .alias("_gid")))
    level = (F.when(F.col("_gid") == 7, F.lit("total")).when(F.col("_gid") == 3, F.lit("facility"))
             .when(F.col("_gid") == 1, F.lit("package")).otherwise(F.lit("lot")))
    return out.select(level.alias("level"), "facility", "packaging_code", "lot_code", "kg",
                      F.when(F.col("_gid") == 0, F.col("_lot")).otherwise(F.col("_pool")).alias("value_usd"))


def inventory_implied_fx(stock: DataFrame) -> DataFrame:
    """Implied exchange rate per source: local stock value over its USD value."""
    both = F.col("value_pkg").isNotNull() & F.col("value_pkg_usd").isNotNull()
    out = stock.groupBy("source_database").agg(
        F.sum(F.when(both, F.col("value_pkg"))).alias("value_local"),
        F.sum(F.when(both, F.col("value_pkg_usd"))).alias("value_usd"))
    return out.withColumn("implied_rate", F.when(F.col("value_usd") != 0, F.col("value_local") / F.col("value_usd")))


MOVEMENT_MEASURES = ("production_kg", "production_dkg", "purchase_kg", "sales_kg", "transfer_kg", "other_kg",
                     "net_kg")


def movement_report(movement: DataFrame, products: DataFrame, product_class: str | None = None) -> DataFrame:
    """Year-to-date movement by class and package with subtotals."""
    cls = (product_records(products.select("source_database", "product_key", "packaging_code", "product_class"))
           .select("source_database", "product_key", "packaging_code", upper_trim("product_class").alias("category")))
    df = movement.join(cls, ["source_database", "product_key", "packaging_code"], "left")
    if product_class is not None:
        df = (df.filter(F.col("category") == product_class.strip().upper())
              .withColumn("source_database", F.lit(ALL_SOURCES)))
    sets = [["source_database", "category", "packaging_code"], ["source_database", "category"],
            ["source_database"], []]
    out = (df.groupingSets(sets, "source_database", "category", "packaging_code")
           .agg(*[F.sum(m).alias(m) for m in MOVEMENT_MEASURES],
                F.grouping_id("source_database", "category", "packaging_code").alias("_gid")))
    level = (F.when(F.col("_gid") == 0, F.lit("package")).when(F.col("_gid") == 1, F.lit("category"))
             .when(F.col("_gid") == 3, F.lit("source")).otherwise(F.lit("total")))
    return out.select(level.alias("level"), "source_database", "category", "packaging_code", *MOVEMENT_MEASURES)


VELOCITY_COLUMNS = ("source_database", "lot_code", "facility", "product_key", "packaging_code", "kg", "lot_sales_12m",
                    "months_on_hand")


def stock_rows(t: ErpTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    return inventory_fact(t.stock_lots, t.product_packages, t.rates, as_of)


def velocity_rows(t: ErpTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    sales = actuals(t.invoice_lines, t.order_lines, t.product_packages, t.customer_master, t.rates, as_of)
    return velocity_fact(stock_rows(t, as_of), sales, as_of)


def inventory_valuation_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return stock_rows(ErpTables(spark, root), as_of).select(*INVENTORY_COLUMNS)


def inventory_movement_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = ErpTables(spark, root)
    return inventory_movement(t.stock_moves, t.product_packages, as_of)


def stock_with_velocity_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return velocity_rows(ErpTables(spark, root), as_of).select(*VELOCITY_COLUMNS)


def stock_by_category_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return stock_by_category_report(stock_rows(ErpTables(spark, root), as_of))


def stock_summary_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return stock_summary(velocity_rows(ErpTables(spark, root), as_of))


def stock_by_entity_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = ErpTables(spark, root)
    return stock_by_entity(stock_rows(t, as_of), velocity_rows(t, as_of))


def stock_by_warehouse_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return stock_by_warehouse(stock_rows(ErpTables(spark, root), as_of))


def inventory_implied_fx_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return inventory_implied_fx(stock_rows(ErpTables(spark, root), as_of))


def movement_report_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                        product_class: str | None = None) -> DataFrame:
    t = ErpTables(spark, root)
    return movement_report(inventory_movement(t.stock_moves, t.product_packages, as_of), t.product_packages,
                           product_class)


def _factor_sql(expr: str) -> str:
    """DuckDB CASE over the unit factor table, used by the reference SQL below."""
    whens = " ".join(f"when '{k}' then {float(v)}" for k, v in UNIT_FACTORS.items())
    return f"(case upper(trim({expr})) {whens} end)"


INVENTORY_VALUATION_SQL = f"""
with p as (select * from (select *, row_number() over (partition by source_database, product_key, packaging_code
                                                        order by product_name) as rn from product_packages)
           where rn = 1),
r as (select source_currency as cur, max(rate) as rate from rates where rate_set = 'erp_average' and period = 202612
      group by all),
b as (
  select l.*, p.product_class, p.dry_pct::double as dry, p.pack_measure::double as pm, p.average_cost,
         {_factor_sql('p.pack_unit')} as fpu, {_factor_sql('l.unit_of_meas')} as fu,
         case l.source_database when 'NORTHMILL' then 'USD' when 'WESTFORD' then 'USD' when 'SOUTHPORT' then 'EUR'
              when 'EASTGATE' then 'RMB' when 'HIGHCLIFF' then 'CLP' end as cur
  from stock_lots l join p using (source_database, product_key, packaging_code)
  where l.active = true and l.facility <> 'ZZZ'
), k as (
  select b.*,
    case when upper(trim(unit_of_meas)) = 'E' then
           case when fpu is null or pm is null or pm = 0 then null else inv_amount::double * pm / fpu end
         else inv_amount::double / coalesce(fu, 1.0) end as kg,
    case when cur = 'USD' then 1.0 else (select rate from r where r.cur = b.cur) end as usd_rate,
    date '2026-12-15' - created_date as age
  from b
)
select source_database, lot_code, facility, product_key, packaging_code, upper(trim(product_class)) as category,
  kg, case when dry = 0 then kg else kg * dry / 100 end as dkg, age::int as age_days,
  case when age <= 30 then '0-30' when age <= 90 then '31-90' when age <= 180 then '91-180' else '>180' end
    as age_bucket,
  created_date, expiration_date,
  inv_amount::double * lot_average_cost::double as value_lot, inv_amount::double * whs_average_cost::double as value_pool,
  inv_amount::double * average_cost::double as value_pkg,
  inv_amount::double * lot_average_cost::double / nullif(usd_rate, 0) as value_lot_usd,
  inv_amount::double * whs_average_cost::double / nullif(usd_rate, 0) as value_pool_usd,
  inv_amount::double * average_cost::double / nullif(usd_rate, 0) as value_pkg_usd
from k
"""

INVENTORY_MOVEMENT_SQL = f"""
with p as (select * from (select *, row_number() over (partition by source_database, product_key, packaging_code
                                                        order by product_name) as rn from product_packages)
           where rn = 1),
b as (
  select m.*, p.dry_pct::double as dry, p.pack_measure::double as pm, {_factor_sql('p.pack_unit')} as fpu,
         {_factor_sql('m.unit_of_meas')} as fu, (m.amount * m.inv_mult)::double as q,
         case upper(trim(m.module_id)) when 'M/G' then 'production' when 'P/O' then 'purchase'
              when 'O/E' then 'sales' when 'I/C' then 'transfer' else 'other' end as kind
  from stock_moves m left join p using (source_database, product_key, packaging_code)
  where m.posting_year = 2026 and m.inv_mult <> 0
), k as (
  select b.*, case when upper(trim(unit_of_meas)) = 'E' then
           case when fpu is null or pm is null or pm = 0 then null else q * pm / fpu end
         else q / coalesce(fu, 1.0) end as kg
  from b
), a as (
  select source_database, product_key, packaging_code,
    coalesce(sum(kg) filter (where kind = 'production'), 0) as production_kg,
    coalesce(sum(case when dry is null or dry = 0 then kg else kg * dry / 100 end)
             filter (where kind = 'production'), 0) as production_dkg,
    coalesce(sum(kg) filter (where kind = 'purchase'), 0) as purchase_kg,
    coalesce(sum(kg) filter (where kind = 'sales'), 0) as sales_kg,
    coalesce(sum(kg) filter (where kind = 'transfer'), 0) as transfer_kg,
    coalesce(sum(kg) filter (where kind = 'other'), 0) as other_kg
  from k group by all
)
select *, production_kg + purchase_kg + sales_kg + transfer_kg + other_kg as net_kg from a
"""


def _velocity_sql() -> str:
    from ledgerloom.plans.sales import ACTUALS_SQL
    return f"""
with v as (select * from ({INVENTORY_VALUATION_SQL}) where kg > 0),
s as (select source_database, product_key, packaging_code, sum(qty_kg) as s12 from ({ACTUALS_SQL})
      where period_date >= date '2025-12-15' and period_date < date '2026-12-15' group by all),
p as (select source_database, product_key, packaging_code, sum(kg) as pool from v group by all),
x as (
  select v.*, case when s.s12 > 0 then s.s12 * v.kg / p.pool else 0.0 end as lot_sales_12m
  from v join p using (source_database, product_key, packaging_code)
  left join s using (source_database, product_key, packaging_code)
)
select *, case when lot_sales_12m > 0 then kg / (lot_sales_12m / 12) end as months_on_hand from x
"""


VELOCITY_SQL = _velocity_sql()

STOCK_WITH_VELOCITY_SQL = f"""
select source_database, lot_code, facility, product_key, packaging_code, kg, lot_sales_12m, months_on_hand
from ({VELOCITY_SQL})
"""

_LEVELS_SQL = """
case grouping(packaging_code, facility, lot_code) when 7 then 'category' when 3 then 'package'
     when 1 then 'facility' else 'lot' end"""


def _by_category_sql(rows: str, extra: str = "") -> str:
    return f"""
with r as ({rows}),
d as (select * from r union all select * replace ('All' as source_database) from r)
select {_LEVELS_SQL} as level, source_database, category, packaging_code, facility, lot_code, sum(kg) as kg,
  case grouping(packaging_code, facility, lot_code) when 7 then sum(value_pkg_usd) when 3 then sum(value_pkg_usd)
       when 1 then sum(value_pool_usd) else sum(value_lot_usd) end as value_usd {extra}
from d
group by grouping sets ((source_database, category), (source_database, category, packaging_code),
  (source_database, category, packaging_code, facility), (source_database, category, packaging_code, facility,
  lot_code))
"""


STOCK_BY_CATEGORY_SQL = _by_category_sql(f"select * from ({INVENTORY_VALUATION_SQL})")

STOCK_BY_ENTITY_SQL = f"""
select level, source_database, category, packaging_code, facility, lot_code, kg, value_usd,
  case when level = 'lot' then cd end as created_date, case when level = 'lot' then ed end as expiration_date,
  case when level = 'lot' and ls > 0 then kg / (ls / 12) end as months_on_hand
from ({_by_category_sql(
    f"select {', '.join(INVENTORY_COLUMNS)}, lot_sales_12m from ({VELOCITY_SQL}) union all "
    f"select {', '.join(INVENTORY_COLUMNS)}, null::double from ({INVENTORY_VALUATION_SQL}) "
    f"where not coalesce(kg > 0, false)",
    ", min(created_date) as cd, min(expiration_date) as ed, sum(lot_sales_12m) as ls")})
where source_database <> 'All'
"""

STOCK_SUMMARY_SQL = f"""
with d as (select * from ({VELOCITY_SQL}) union all select * replace ('All' as source_database) from ({VELOCITY_SQL})),
g as (
  select case when grouping(packaging_code) = 0 then 'package' else 'category' end as level, source_database,
    category, packaging_code, sum(kg) as kg, sum(dkg) as dkg, sum(value_pkg_usd) as value_usd,
    sum(lot_sales_12m) as sales_12m
  from d group by grouping sets ((source_database, category), (source_database, category, packaging_code))
)
select *, case when level = 'package' and dkg > 0 then value_usd / dkg end as cost_per_dkg,
  case when level = 'package' and sales_12m > 0 then kg / (sales_12m / 12) end as months_on_hand
from g
"""

STOCK_BY_WAREHOUSE_SQL = f"""
select case grouping(facility, packaging_code, lot_code) when 7 then 'total' when 3 then 'facility'
            when 1 then 'package' else 'lot' end as level, facility, packaging_code, lot_code, sum(kg) as kg,
  case when grouping(facility, packaging_code, lot_code) = 0 then sum(value_lot_usd) else sum(value_pool_usd) end
    as value_usd
from ({INVENTORY_VALUATION_SQL})
group by grouping sets ((), (facility), (facility, packaging_code), (facility, packaging_code, lot_code))
"""

INVENTORY_IMPLIED_FX_SQL = f"""
select source_database,
  sum(value_pkg) filter (where value_pkg is not null and value_pkg_usd is not null) as value_local,
  sum(value_pkg_usd) filter (where value_pkg is not null and value_pkg_usd is not null) as value_usd,
  case when sum(value_pkg_usd) filter (where value_pkg is not null and value_pkg_usd is not null) <> 0 then
    sum(value_pkg) filter (where value_pkg is not null and value_pkg_usd is not null)
    / sum(value_pkg_usd) filter (where value_pkg is not null and value_pkg_usd is not null) end as implied_rate
from ({INVENTORY_VALUATION_SQL}) group by source_database
"""

MOVEMENT_REPORT_SQL = f"""
with m as ({INVENTORY_MOVEMENT_SQL}),
c as (select distinct source_database, product_key, packaging_code, upper(trim(product_class)) as category
      from product_packages),
x as (select m.*, c.category from m left join c using (source_database, product_key, packaging_code))
select case grouping(source_database, category, packaging_code) when 0 then 'package' when 1 then 'category'
            when 3 then 'source' else 'total' end as level, source_database, category, packaging_code,
  sum(production_kg) as production_kg, sum(production_dkg) as production_dkg, sum(purchase_kg) as purchase_kg,
  sum(sales_kg) as sales_kg, sum(transfer_kg) as transfer_kg, sum(other_kg) as other_kg, sum(net_kg) as net_kg
from x
group by grouping sets ((source_database, category, packaging_code), (source_database, category),
  (source_database), ())
"""
