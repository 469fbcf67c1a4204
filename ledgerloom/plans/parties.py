"""Ledger lines tied to the customers, suppliers and companies behind them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.fx import SOURCE_CURRENCY
from ledgerloom.functions.periods import DEFAULT_AS_OF
from ledgerloom.functions.rules import first_pattern
from ledgerloom.functions.text import upper_trim
from ledgerloom.operators.lookups import longest_prefix, name_lookup
from ledgerloom.plans.ledger import GENERAL_LEDGER_SQL, general_ledger, ledger_lines
from ledgerloom.sources.catalogue import published
from ledgerloom.sources.tables import ErpTables, landed_feed

# How journal remarks name a customer or supplier, and which of the two; the first pattern that fits counts.
PARTY_PATTERNS = (
    (r"(?is)customer:(.*)\z", "customer"),
    (r"(?is)vendor:(.*) voucher [0-9]+\z", "supplier"),
    (r"(?is)vendor:(.*)\z", "supplier"),
)


def ledger_parties(lines: DataFrame, rates: DataFrame, customers: DataFrame, suppliers: DataFrame, as_of=DEFAULT_AS_OF,
                   patterns: Sequence[tuple[str, str]] = PARTY_PATTERNS) -> DataFrame:
    """Every line of the general ledger with the customer or supplier its remark names.

    A name is looked up among the masters of the line's own source; case, white space and
    punctuation don't matter.  ``status`` tells why a line has no ``party_key``: its remark names
    nobody (unnamed), no master has the name (unknown), or several do (ambiguous).
    """
    rows = ledger_lines(lines, rates, as_of).withColumn("_party", first_pattern("remark", patterns)) \
        .select("source_database", "journal_number", "seq_number", F.col("_party.kind").alias("party_type"),
                F.col("_party.name").alias("party_name"), "amount_usd")
    masters = (customers.select("source_database", F.lit("customer").alias("party_type"), F.col("cust_key").alias("master_key"),
                                F.col("cust_name").alias("master_name"))
               .unionByName(suppliers.select("source_database", F.lit("supplier").alias("party_type"),
                                             F.col("supplier_key").alias("master_key"), F.col("supplier_name").alias("master_name"))))
    tied = name_lookup(rows, masters, ["source_database", "party_type"], "party_name")
    status = (F.when(F.col("party_name").isNull(), "unnamed").when(F.col("masters") == 0, "unknown")
              .when(F.col("masters") == 1, "matched").otherwise("ambiguous"))
    return tied.select("source_database", "journal_number", "seq_number", "party_type", "party_name",
                       F.col("master_key").alias("party_key"), status.alias("status"), "amount_usd")


# Legal companies of a source by the beginning of the account: (prefix, suffix of the company's name).
COMPANY_PREFIXES = (("", ""), ("10", "-TRADING"), ("10-05", "-LABS"), ("30-0", "-WORKS"), ("30-02", "-EXPORT"))
EAST_SOURCES = ("EASTGATE", "WESTFORD")
COMPANIES = "source_database string, prefix string, company string, region string"


def default_companies(spark: SparkSession) -> DataFrame:
    rows = [(s, prefix, s + suffix, "EAST" if s in EAST_SOURCES else "WEST")
            for s in SOURCE_CURRENCY for prefix, suffix in COMPANY_PREFIXES]
    return spark.createDataFrame(rows, COMPANIES)


def company_profit(ledger: DataFrame, companies: DataFrame) -> DataFrame:
    """Monthly income, expense and profit in USD of every legal company.

    ``companies`` has (source_database, prefix, company, region); the longest prefix with which
    an account begins tells its company.  ``unconverted`` counts lines without a USD amount.
    """
    kind = upper_trim("account_type")
    period = ("posting_year", "posting_period")
    # Summed by account first, so only one row per account and month is looked up.
    accounts = (ledger.filter(kind.isin("IC", "EX")).groupBy("source_database", "account", *period)
                .agg(F.sum(F.when(kind == "IC", F.col("amount_usd"))).alias("income"),
                     F.sum(F.when(kind == "EX", F.col("amount_usd"))).alias("expense"),
                     F.count(F.when(F.col("amount_usd").isNull(), 1)).alias("unconverted")))
    totals = (longest_prefix(accounts, companies, "source_database", "account", ["company", "region"])
              .groupBy("source_database", "company", "region", *period)
              .agg((F.lit(0.0) - F.coalesce(F.sum("income"), F.lit(0.0))).alias("income_usd"),
                   F.coalesce(F.sum("expense"), F.lit(0.0)).alias("expense_usd"), F.sum("unconverted").alias("unconverted")))
    return totals.select("source_database", "company", "region", *period, "income_usd", "expense_usd",
                         (F.col("income_usd") - F.col("expense_usd")).alias("profit_usd"), "unconverted")


def ledger_parties_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, patterns=PARTY_PATTERNS) -> DataFrame:
    t = ErpTables(spark, root)
    parties = ledger_parties(t.journal_lines, t.rates, t.customer_master, landed_feed(spark, root, "supplier_master"), as_of, patterns)
    return published(spark, root, "ledger_parties", parties)


def company_profit_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, companies: DataFrame | None = None) -> DataFrame:
    t = ErpTables(spark, root)
    profit = company_profit(general_ledger(t.journal_lines, t.rates, as_of), companies or default_companies(spark))
    return published(spark, root, "company_profit", profit)


LEDGER_PARTIES_SQL = r"""
with r as (select rate_set, source_currency as cur, period, max(rate) as rate from rates group by all),
l as (
  select j.*, case source_database when 'NORTHMILL' then 'USD' when 'WESTFORD' then 'USD' when 'SOUTHPORT' then 'EUR'
                when 'EASTGATE' then 'RMB' when 'HIGHCLIFF' then 'CLP' end as cur,
    case when strpos(lower(remark), 'customer:') > 0 then 'customer'
         when strpos(lower(remark), 'vendor:') > 0 then 'supplier' end as kind,
    case when strpos(lower(remark), 'customer:') > 0 then substr(remark, strpos(lower(remark), 'customer:') + 9)
         when strpos(lower(remark), 'vendor:') > 0
           then regexp_replace(substr(remark, strpos(lower(remark), 'vendor:') + 7), '(?i) voucher [0-9]+$', '') end as said
  from journal_lines j
  where posting_date >= date '2025-12-15' and gl_acct is not null and strpos(gl_acct, '%') = 0
    and coalesce(account_type, '') <> 'ST'
),
n as (
  select kind, source_database, lower(regexp_replace(name, '[^\p{L}\p{M}\p{N}]', '', 'g')) as k, min(key) as a, max(key) as b
  from (select 'customer' as kind, source_database, cust_key as key, cust_name as name from customer_master
        union all select 'supplier', supplier_master.source_database, supplier_master.supplier_key, supplier_master.supplier_name
        from landed_records where supplier_master is not null)
  group by all
)
select l.source_database, journal_number, seq_number, case when trim(said) <> '' then l.kind end as party_type,
  nullif(trim(said), '') as party_name, case when a = b then a end as party_key,
  case when coalesce(trim(said), '') = '' then 'unnamed' when a is null then 'unknown' when a = b then 'matched'
       else 'ambiguous' end as status,
  case upper(trim(credit_debit)) when 'DR' then amount when 'CR' then -amount end::double
    / nullif(case when l.cur = 'USD' then 1.0 else r.rate end, 0) as amount_usd
from l
left join r on r.cur = l.cur and r.period = posting_year * 100 + posting_period
  and r.rate_set = case when account_type in ('AS', 'LI', 'EQ') then 'erp_spot' else 'erp_average' end
left join n on n.kind = l.kind and n.source_database = l.source_database and n.k <> ''
  and n.k = lower(regexp_replace(said, '[^\p{L}\p{M}\p{N}]', '', 'g'))
"""

COMPANY_PROFIT_SQL = f"""
with p as (
  select s as source_database, prefix, s || suffix as company,
         case when s in ('EASTGATE', 'WESTFORD') then 'EAST' else 'WEST' end as region
  from (values ('NORTHMILL'), ('SOUTHPORT'), ('EASTGATE'), ('WESTFORD'), ('HIGHCLIFF')) t(s),
       (values ('', ''), ('10', '-TRADING'), ('10-05', '-LABS'), ('30-0', '-WORKS'), ('30-02', '-EXPORT')) u(prefix, suffix)
),
g as (select row_number() over () as line, * from ({GENERAL_LEDGER_SQL}) where upper(trim(account_type)) in ('IC', 'EX')),
m as (
  select g.*, company, region
  from g left join p on p.source_database = g.source_database and starts_with(account, prefix)
  qualify row_number() over (partition by line order by length(prefix) desc) = 1
),
s as (
  select source_database, company, region, posting_year, posting_period,
    0 - coalesce(sum(amount_usd) filter (where upper(trim(account_type)) = 'IC'), 0) as income_usd,
    coalesce(sum(amount_usd) filter (where upper(trim(account_type)) = 'EX'), 0) as expense_usd,
    count(*) filter (where amount_usd is null) as unconverted
  from m group by all
)
select source_database, company, region, posting_year, posting_period, income_usd, expense_usd,
  income_usd - expense_usd as profit_usd, unconverted from s
"""
