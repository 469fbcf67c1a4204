"""Production: cost of the production accounts and produced volumes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.periods import DEFAULT_AS_OF, as_date, shift_months, year_period_key
from ledgerloom.functions.rules import signed_ledger_amount
from ledgerloom.functions.text import upper_trim
from ledgerloom.functions.units import UNIT_FACTORS, dry_kg, stock_kg
from ledgerloom.operators.joins import splittable_join
from ledgerloom.operators.ordering import number_rows
from ledgerloom.plans.dimensions import product_records
from ledgerloom.plans.ledger import general_ledger
from ledgerloom.sources.tables import ErpTables

# Production accounts by the start of the third account segment:
# (prefix, process, category, type).  The first matching prefix wins.
PROCESS_ACCOUNTS: Sequence[tuple[str, str, str, str]] = (
    ("5", "Batch", "Direct material", "Variable"),
    ("6", "Batch", "Overhead", "Variable"),
    ("7", "Batch", "Overhead", "Fixed"),
)


def _match(segment: Column, rules, field: int) -> Column:
    out = None
    for rule in rules:
        cond = segment.startswith(rule[0])
        out = F.when(cond, F.lit(rule[field])) if out is None else out.when(cond, F.lit(rule[field]))
    return out


def production_opex(ledger: DataFrame, as_of=DEFAULT_AS_OF, process_accounts=PROCESS_ACCOUNTS) -> DataFrame:
    """Production cost in USD: month, quarter and YTD against last year, plus months."""
    as_of = as_date(as_of)
    y, m = as_of.year, as_of.month
    q = (m - 1) // 3 + 1
    q_months = [3 * (q - 1) + i for i in (1, 2, 3)]
    seg = F.get(F.split(F.col("account"), "-"), F.lit(2))
    rows = (ledger.withColumn("_seg", seg)
            .withColumn("process", _match(F.col("_seg"), process_accounts, 1))
            .withColumn("category", _match(F.col("_seg"), process_accounts, 2))
            .withColumn("type", _match(F.col("_seg"), process_accounts, 3))
            .filter(F.col("process").isNotNull()))
    yr, per, amt = F.col("posting_year"), F.col("posting_period"), F.col("amount_usd")

    def s(cond):
        return F.sum(F.when(cond, amt))

    aggs = [s((yr == y) & (per == m)).alias("month_cy"), s((yr == y - 1) & (per == m)).alias("month_py"),
            s((yr == y) & per.isin(*q_months)).alias("qtd_cy"), s((yr == y - 1) & per.isin(*q_months)).alias("qtd_py"),
            s((yr == y) & (per >= 1) & (per <= m)).alias("ytd_cy"),
            s((yr == y - 1) & (per >= 1) & (per <= m)).alias("ytd_py")]
    aggs += [s((yr == y) & (per == i)).alias(f"m{i:02d}_usd") for i in range(1, 13)]
    out = rows.groupBy("source_database", "process", "category", "type", "account").agg(*aggs)
    return out.select(
        "source_database", "process", "category", "type", "account",
        "month_cy", "month_py", (F.col("month_cy") - F.col("month_py")).alias("var_month"),
        "qtd_cy", "qtd_py", (F.col("qtd_cy") - F.col("qtd_py")).alias("var_qtd"),
        "ytd_cy", "ytd_py", (F.col("ytd_cy") - F.col("ytd_py")).alias("var_ytd"),
        *[f"m{i:02d}_usd" for i in range(1, 13)])


def journal_variances(lines: DataFrame) -> DataFrame:
    """Signed total of every journal: debits plus, credits minus."""
    return (lines.groupBy("source_database", "journal_number")
            .agg(F.sum(signed_ledger_amount("amount", "credit_debit").cast("double")).alias("_variance")))


def production_volume_cost(moves: DataFrame, lines: DataFrame, products: DataFrame, as_of=DEFAULT_AS_OF,
                           months: int = 18, factors=UNIT_FACTORS) -> DataFrame:
    """Production receipts per package and month: kg, dry kg, variance and costs."""
    as_of = as_date(as_of)
    lo = str(year_period_key(shift_months(as_of, -(months - 1))))
    hi = str(year_period_key(as_of))
    rec = moves.filter((F.trim(F.col("module_id")) == "M/G") & (F.col("year_period") >= lo)
                       & (F.col("year_period") <= hi))
    prods = product_records(products.select("source_database", "product_key", "packaging_code", "dry_pct",
                                            "pack_measure", "pack_unit"))
    rec = splittable_join(rec, prods, ["source_database", "product_key", "packaging_code"], "left")
    keys = rec.select("source_database", "journal_number").distinct()
    var = journal_variances(lines.join(keys, ["source_database", "journal_number"], "left_semi"))
    rec = (rec.join(var, ["source_database", "journal_number"], "left")
           .withColumn("_var", F.coalesce(F.col("_variance"), F.lit(0.0)))
           .withColumn("_kg", stock_kg("amount", "unit_of_meas", "pack_measure", "pack_unit", factors))
           .withColumn("_dkg", dry_kg(F.col("_kg"), F.col("dry_pct"))))
    avg, std = F.col("average_cost").cast("double"), F.col("standard_cost").cast("double")
    k = F.col("_kg")
    agg = rec.groupBy("source_database", "product_key", "packaging_code", "year_period").agg(
        F.sum(k).alias("kg"), F.sum("_dkg").alias("dkg"), F.sum("_var").alias("variance"),
        F.sum(F.when(avg.isNotNull() & k.isNotNull(), avg * k)).alias("_avg_num"),
        F.sum(F.when(avg.isNotNull() & k.isNotNull(), k)).alias("_avg_den"),
        F.sum(F.when(std.isNotNull() & k.isNotNull(), std * k)).alias("_std_num"),
        F.sum(F.when(std.isNotNull() & k.isNotNull(), k)).alias("_std_den"))
    return agg.select(
        "source_database", "product_key", "packaging_code", "year_period", "kg", "dkg", "variance",
        F.try_divide(F.col("_avg_num"), F.when(F.col("_avg_den") != 0, F.col("_avg_den"))).alias("avg_cost"),
        F.try_divide(F.col("_std_num"), F.when(F.col("_std_den") != 0, F.col("_std_den"))).alias("std_cost"),
        F.try_divide(F.col("variance"), F.when(F.col("kg") != 0, F.col("kg"))).alias("variance_per_kg"),
        F.try_divide(F.col("variance"), F.when(F.col("dkg") != 0, F.col("dkg"))).alias("variance_per_dkg"))


def production_cost_report(opex: DataFrame, process: str | None = None) -> DataFrame:
    """Cost sheet: accounts under type under category, largest YTD first, with totals."""
    df = opex if process is None else opex.filter(F.col("process") == process)
    measures = ("month_cy", "month_py", "ytd_cy", "ytd_py")
    out = (df.groupingSets([["category", "type", "account"], ["category", "type"], ["category"], []],
                           "category", "type", "account")
           .agg(*[F.sum(m).alias(m) for m in measures], F.grouping_id("category", "type", "account").alias("_gid")))
    level = (F.when(F.col("_gid") == 0, F.lit("account")).when(F.col("_gid") == 1, F.lit("type"))
             .when(F.col("_gid") == 3, F.lit("category")).otherwise(F.lit("total")))
    out = out.withColumn("level", level)
    types = out.filter(F.col("level") == "type").select(
        F.col("category").alias("_tc"), F.col("type").alias("_tt"), F.col("ytd_cy").alias("_type_ytd"))
    out = out.join(types, (out["category"].eqNullSafe(types["_tc"])) & (out["type"].eqNullSafe(types["_tt"]))
                   & out["level"].isin("type", "account"), "left")
    order = [(F.col("level") == "total").cast("int"), F.col("category").asc_nulls_last(),
             (F.col("level") == "category").cast("int"), F.col("_type_ytd").desc_nulls_last(),
             F.col("type").asc_nulls_last(), (F.col("level") == "account").cast("int"),
             F.col("ytd_cy").desc_nulls_last(), F.col("account").asc_nulls_last()]
    out = number_rows(out, order)
    return out.select("level", "category", "type", "account", *measures, "row_order")


def production_volume_report(volume: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Produced kg and dry kg per source, this year against last, and by month."""
    as_of = as_date(as_of)
    y, m = as_of.year, as_of.month
    yr = F.substring("year_period", 1, 4).try_cast("int")
    mo = F.substring("year_period", 5, 2).try_cast("int")
    df = volume.withColumn("_y", yr).withColumn("_m", mo)
    df = df.withColumn("source_database", F.explode(F.array(F.col("source_database"), F.lit("All"))))

    def s(c, cond):
        return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0.0))

    in_cy = (F.col("_y") == y) & (F.col("_m") <= m)
    in_py = (F.col("_y") == y - 1) & (F.col("_m") <= m)
    aggs = [s("kg", in_cy).alias("kg_cy"), s("kg", in_py).alias("kg_py"), s("dkg", in_cy).alias("dkg_cy"),
            s("dkg", in_py).alias("dkg_py")]
    aggs += [s("kg", (F.col("_y") == y) & (F.col("_m") == i)).alias(f"kg_m{i:02d}") for i in range(1, 13)]
    return df.groupBy("source_database").agg(*aggs)


def _opex(t: ErpTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    return production_opex(general_ledger(t.journal_lines, t.rates, as_of), as_of)


def _volume(t: ErpTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    return production_volume_cost(t.stock_moves, t.journal_lines, t.product_packages, as_of)


def production_opex_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _opex(ErpTables(spark, root), as_of)


def production_volume_cost_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _volume(ErpTables(spark, root), as_of)


def production_cost_report_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                               process: str | None = None) -> DataFrame:
    return production_cost_report(_opex(ErpTables(spark, root), as_of), process)


def production_volume_report_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return production_volume_report(_volume(ErpTables(spark, root), as_of), as_of)


def _opex_sql() -> str:
    from ledgerloom.plans.ledger import GENERAL_LEDGER_SQL
    periods = ", ".join(f"sum(amount_usd) filter (where posting_year = 2026 and posting_period = {i}) as m{i:02d}_usd"
                        for i in range(1, 13))
    return f"""
with g as (
  select *, split_part(account, '-', 3) as seg from ({GENERAL_LEDGER_SQL})
),
x as (
  select g.*, 'Batch' as process,
    case when seg like '5%' then 'Direct material' when seg like '6%' then 'Overhead'
         when seg like '7%' then 'Overhead' end as category,
    case when seg like '5%' then 'Variable' when seg like '6%' then 'Variable'
         when seg like '7%' then 'Fixed' end as type
  from g where seg like '5%' or seg like '6%' or seg like '7%'
),
a as (
  select source_database, process, category, type, account,
    sum(amount_usd) filter (where posting_year = 2026 and posting_period = 12) as month_cy,
    sum(amount_usd) filter (where posting_year = 2025 and posting_period = 12) as month_py,
    sum(amount_usd) filter (where posting_year = 2026 and posting_period between 10 and 12) as qtd_cy,
    sum(amount_usd) filter (where posting_year = 2025 and posting_period between 10 and 12) as qtd_py,
    sum(amount_usd) filter (where posting_year = 2026 and posting_period between 1 and 12) as ytd_cy,
    sum(amount_usd) filter (where posting_year = 2025 and posting_period between 1 and 12) as ytd_py,
    {periods}
  from x group by all
)
select source_database, process, category, type, account, month_cy, month_py, month_cy - month_py as var_month,
  qtd_cy, qtd_py, qtd_cy - qtd_py as var_qtd, ytd_cy, ytd_py, ytd_cy - ytd_py as var_ytd,
  {", ".join(f"m{i:02d}_usd" for i in range(1, 13))}
from a
"""


PRODUCTION_OPEX_SQL = _opex_sql()


def _volume_cost_sql() -> str:
    from ledgerloom.plans.inventory import _factor_sql
    return f"""
with p as (select * from (select *, row_number() over (partition by source_database, product_key, packaging_code
                                                        order by product_name) as rn from product_packages)
           where rn = 1),
j as (select source_database, journal_number,
        sum(case upper(trim(credit_debit)) when 'DR' then amount when 'CR' then -amount end)::double as v
      from journal_lines group by all),
r as (
  select m.*, coalesce(j.v, 0) as var, p.dry_pct::double as dry, p.pack_measure::double as pm,
         {_factor_sql('p.pack_unit')} as fpu, {_factor_sql('m.unit_of_meas')} as fu
  from stock_moves m left join p using (source_database, product_key, packaging_code)
  left join j using (source_database, journal_number)
  where trim(m.module_id) = 'M/G' and m.year_period between '202507' and '202612'
),
k as (
  select r.*, case when upper(trim(unit_of_meas)) = 'E' then
                case when fpu is null or pm is null or pm = 0 then null else amount::double * pm / fpu end
              else amount::double / coalesce(fu, 1.0) end as kg
  from r
),
d as (select k.*, case when dry = 0 then kg else kg * dry / 100 end as dkg from k),
a as (
  select source_database, product_key, packaging_code, year_period, sum(kg) as kg, sum(dkg) as dkg,
    sum(var) as variance,
    sum(average_cost::double * kg) filter (where average_cost is not null and kg is not null) as an,
    sum(kg) filter (where average_cost is not null and kg is not null) as ad,
    sum(standard_cost::double * kg) filter (where standard_cost is not null and kg is not null) as sn,
    sum(kg) filter (where standard_cost is not null and kg is not null) as sd
  from d group by all
)
select source_database, product_key, packaging_code, year_period, kg, dkg, variance,
  an / nullif(ad, 0) as avg_cost, sn / nullif(sd, 0) as std_cost, variance / nullif(kg, 0) as variance_per_kg,
  variance / nullif(dkg, 0) as variance_per_dkg
from a
"""


PRODUCTION_VOLUME_COST_SQL = _volume_cost_sql()

PRODUCTION_COST_REPORT_SQL = f"""
with o as ({PRODUCTION_OPEX_SQL}),
g as (
  select case grouping(category, type, account) when 0 then 'account' when 1 then 'type' when 3 then 'category'
              else 'total' end as level, category, type, account, sum(month_cy) as month_cy,
    sum(month_py) as month_py, sum(ytd_cy) as ytd_cy, sum(ytd_py) as ytd_py
  from o group by grouping sets ((category, type, account), (category, type), (category), ())
),
t as (select category, type, ytd_cy as type_ytd from g where level = 'type')
select g.level, g.category, g.type, g.account, g.month_cy, g.month_py, g.ytd_cy, g.ytd_py,
  (row_number() over (order by g.level = 'total', g.category nulls last, g.level = 'category',
     t.type_ytd desc nulls last, g.type nulls last, g.level = 'account', g.ytd_cy desc nulls last,
     g.account nulls last))::int as row_order
from g left join t on g.level in ('type', 'account') and t.category is not distinct from g.category
  and t.type is not distinct from g.type
"""

PRODUCTION_VOLUME_REPORT_SQL = f"""
with v as ({PRODUCTION_VOLUME_COST_SQL}),
d as (select *, substr(year_period, 1, 4)::int as y, substr(year_period, 5, 2)::int as m from v),
e as (select * from d union all select * replace ('All' as source_database) from d)
select source_database,
  coalesce(sum(kg) filter (where y = 2026 and m <= 12), 0) as kg_cy,
  coalesce(sum(kg) filter (where y = 2025 and m <= 12), 0) as kg_py,
  coalesce(sum(dkg) filter (where y = 2026 and m <= 12), 0) as dkg_cy,
  coalesce(sum(dkg) filter (where y = 2025 and m <= 12), 0) as dkg_py,
  {", ".join(f"coalesce(sum(kg) filter (where y = 2026 and m = {i}), 0) as kg_m{i:02d}" for i in range(1, 13))}
from e group by source_database
"""
