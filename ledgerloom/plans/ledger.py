"""General ledger: readable, signed and translated journal lines; balance checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.fx import RATE_TABLE_MAX_ROWS, SOURCE_CURRENCY, map_values
from ledgerloom.functions.periods import DEFAULT_AS_OF, as_date, shift_months
from ledgerloom.functions.rules import counterparty, signed_ledger_amount
from ledgerloom.functions.text import upper_trim
from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.sources.tables import ErpTables

# Width of the third account segment per source; segments are 2-2-n-4 digits.
ACCOUNT_LAYOUT: Mapping[str, int] = {
    "NORTHMILL": 8, "WESTFORD": 8,
    "SOUTHPORT": 5, "HIGHCLIFF": 5,
    "EASTGATE": 4,
}

# Balance-sheet account types translate at the spot rate; all others at the average rate.
SPOT_ACCOUNT_TYPES = ("AS", "LI", "EQ")


def split_account(acct: str | Column, source: str | Column, layout: Mapping[str, int] = ACCOUNT_LAYOUT) -> Column:
    """Cut a run-together account into dashed segments of widths 2, 2, n and 4."""
    a = F.col(acct) if isinstance(acct, str) else acct
    s = F.col(source) if isinstance(source, str) else source
    out = None
    for src, n in layout.items():
        val = F.concat_ws("-", F.substring(a, 1, 2), F.substring(a, 3, 2), F.substring(a, 5, n),
                          F.substring(a, 5 + n, 4))
        out = F.when(s == src, val) if out is None else out.when(s == src, val)
    return out.otherwise(a)


LEDGER_COLUMNS = ("source_database", "journal_number", "seq_number", "origin", "account", "account_type", "posting_year",
                  "posting_period", "signed_amount", "rate", "amount_usd", "counterparty")


def general_ledger(lines: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF, months: int = 12,
                   layout=ACCOUNT_LAYOUT, currencies=SOURCE_CURRENCY) -> DataFrame:
    """Journal lines of the last ``months`` months, signed and translated to USD."""
    return ledger_lines(lines, rates, as_of, months, layout, currencies).select(*LEDGER_COLUMNS)


def ledger_lines(lines: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF, months: int = 12,
                 layout=ACCOUNT_LAYOUT, currencies=SOURCE_CURRENCY) -> DataFrame:
    """The rows of the general ledger with the remark of their journal."""
    since = shift_months(as_date(as_of), -months)
    rows = lines.filter((F.col("posting_date") >= F.lit(since)) & F.col("gl_acct").isNotNull()
                        & ~F.col("gl_acct").contains("%")
                        & (F.col("account_type").isNull() | (F.col("account_type") != "ST")))
    ccy = map_values(F.col("source_database"), currencies)
    rate_set = F.when(F.col("account_type").isin(*SPOT_ACCOUNT_TYPES), F.lit("erp_spot")).otherwise(F.lit("erp_average"))
    fx = bounded_broadcast(rates.filter(F.col("rate_set").isin("erp_spot", "erp_average"))
                           .groupBy(F.col("rate_set").alias("_set"), F.col("source_currency").alias("_ccy"),
                                    F.col("period").alias("_period")).agg(F.max("rate").alias("_rate")), RATE_TABLE_MAX_ROWS)
    rows = (rows.withColumn("_ccy_key", ccy).withColumn("_set_key", rate_set)
            .withColumn("_period_key", F.col("posting_year") * 100 + F.col("posting_period")))
    rows = rows.join(fx, (rows["_set_key"] == fx["_set"]) & (rows["_ccy_key"] == fx["_ccy"])
                     & (rows["_period_key"] == fx["_period"]), "left")
    rate = F.when(F.col("_ccy_key") == "USD", F.lit(1.0)).otherwise(F.col("_rate"))
    signed = signed_ledger_amount("amount", "credit_debit").cast("decimal(19,2)")
    return rows.select(
        "source_database", "journal_number", "seq_number", "origin",
        split_account("gl_acct", "source_database", layout).alias("account"),
        "account_type", "posting_year", "posting_period",
        signed.alias("signed_amount"),
        rate.alias("rate"),
        F.try_divide(signed.cast("double"), rate).alias("amount_usd"),
        counterparty("remark").alias("counterparty"), "remark",
    )


def trial_balance(lines: DataFrame, fiscal_year: int = 2026, layout=ACCOUNT_LAYOUT) -> DataFrame:
    """Opening balance, thirteen periods and closing balance per source and account.

    The opening balance (``per_0``) carries balance-sheet lines of all earlier
    years forward; income and expense start each year at zero.  An account
    without lines in ``fiscal_year`` still has its row.
    """
    side = upper_trim("credit_debit")
    zero = F.lit(0).cast("decimal(38,2)")
    rows = (lines.filter((F.col("posting_year") <= fiscal_year) & F.col("posting_period").between(1, 13)
                         & F.col("gl_acct").isNotNull() & ~F.col("gl_acct").contains("%"))
            .withColumn("account", split_account("gl_acct", "source_database", layout))
            .withColumn("_value", F.when(side == "DR", F.col("amount")).when(side == "CR", -F.col("amount"))))
    this_year = F.col("posting_year") == fiscal_year
    carried = ~this_year & F.col("account_type").isin(*SPOT_ACCOUNT_TYPES)

    def total(rule: Column) -> Column:
        return F.coalesce(F.sum(F.when(rule, F.col("_value"))), zero).cast("decimal(38,2)")

    return rows.groupBy("source_database", "account").agg(
        total(carried).alias("per_0"),
        *[total(this_year & (F.col("posting_period") == p)).alias(f"per_{p}") for p in range(1, 14)],
        total(carried | this_year).alias("closing"))


def unbalanced_journals(lines: DataFrame) -> DataFrame:
    """Journals whose debits and credits differ, or with unreadable sides."""
    side = upper_trim("credit_debit")
    zero = F.lit(0).cast("decimal(38,2)")
    agg = lines.groupBy("source_database", "journal_number").agg(
        F.coalesce(F.sum(F.when(side == "DR", F.col("amount"))), zero).cast("decimal(38,2)").alias("debit"),
        F.coalesce(F.sum(F.when(side == "CR", F.col("amount"))), zero).cast("decimal(38,2)").alias("credit"),
        F.count(F.when(~F.coalesce(side.isin("DR", "CR"), F.lit(False)) | F.col("amount").isNull(), F.lit(1)))
        .alias("unknown_lines"))
    return (agg.withColumn("difference", (F.col("debit") - F.col("credit")).cast("decimal(38,2)"))
            .filter((F.col("debit") != F.col("credit")) | (F.col("unknown_lines") > 0))
            .select("source_database", "journal_number", "debit", "credit", "difference", "unknown_lines"))


def general_ledger_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = ErpTables(spark, root)
    return general_ledger(t.journal_lines, t.rates, as_of)


def trial_balance_job(spark: SparkSession, root: str, fiscal_year: int = 2026) -> DataFrame:
    return trial_balance(ErpTables(spark, root).journal_lines, fiscal_year)


def unbalanced_journals_job(spark: SparkSession, root: str) -> DataFrame:
    return unbalanced_journals(ErpTables(spark, root).journal_lines)


GENERAL_LEDGER_SQL = """
with r as (select rate_set, source_currency as cur, period, max(rate) as rate from rates group by all),
l as (
  select j.*, case source_database when 'NORTHMILL' then 'USD' when 'WESTFORD' then 'USD'
                when 'SOUTHPORT' then 'EUR' when 'EASTGATE' then 'RMB' when 'HIGHCLIFF' then 'CLP' end as cur,
         case when account_type in ('AS', 'LI', 'EQ') then 'erp_spot' else 'erp_average' end as rs,
         case source_database when 'NORTHMILL' then 8 when 'WESTFORD' then 8 when 'SOUTHPORT' then 5
                when 'HIGHCLIFF' then 5 when 'EASTGATE' then 4 end as n,
         case upper(trim(credit_debit)) when 'DR' then amount when 'CR' then -amount end::decimal(19,2) as sa
  from journal_lines j
  where posting_date >= date '2025-12-15' and gl_acct is not null and gl_acct not like '%\\%%' escape '\\'
    and (account_type is null or account_type <> 'ST')
), x as (
  select l.*, case when l.cur = 'USD' then 1.0 else r.rate end as rt
  from l left join r on r.rate_set = l.rs and r.cur = l.cur and r.period = l.posting_year * 100 + l.posting_period
)
select source_database, journal_number, seq_number, origin,
  case when n is null then gl_acct else substr(gl_acct, 1, 2) || '-' || substr(gl_acct, 3, 2) || '-' ||
       substr(gl_acct, 5, n) || '-' || substr(gl_acct, 5 + n, 4) end as account,
  account_type, posting_year, posting_period, sa as signed_amount, rt as rate, sa::double / nullif(rt, 0) as amount_usd,
  case when lower(remark) like '%customer:%' or lower(remark) like '%vendor:%' then
    case when strpos(remark, 'Customer: ') > 0 and (strpos(remark, 'Vendor: ') = 0
                or strpos(remark, 'Customer: ') <= strpos(remark, 'Vendor: '))
         then trim(substr(remark, strpos(remark, 'Customer: ') + 10))
         when strpos(remark, 'Vendor: ') > 0 then trim(substr(remark, strpos(remark, 'Vendor: ') + 8))
         else '' end end as counterparty
from x
"""

UNBALANCED_JOURNALS_SQL = """
select source_database, journal_number,
  coalesce(sum(case when upper(trim(credit_debit)) = 'DR' then amount end), 0)::decimal(38,2) as debit,
  coalesce(sum(case when upper(trim(credit_debit)) = 'CR' then amount end), 0)::decimal(38,2) as credit,
  (coalesce(sum(case when upper(trim(credit_debit)) = 'DR' then amount end), 0)
   - coalesce(sum(case when upper(trim(credit_debit)) = 'CR' then amount end), 0))::decimal(38,2) as difference,
  count(*) filter (where coalesce(upper(trim(credit_debit)) in ('DR', 'CR'), false) = false or amount is null)
    as unknown_lines
from journal_lines group by all
having debit <> credit or unknown_lines > 0
"""
