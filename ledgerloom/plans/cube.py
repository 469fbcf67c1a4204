"""Consolidation cube: staged facts, dimension trees, USD facts and statements.

Cube facts are year-to-date amounts stored at every entity level.  The
dimension tables (members, accounts, entities) and the rate table are
bounded by the chart of accounts and the entity list, not by fact volume,
so they are broadcast; the facts are never shuffled for a lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.fx import cube_rates
from ledgerloom.functions.periods import cube_period_key
from ledgerloom.functions.text import clean_text, parse_time_strict
from ledgerloom.operators.hierarchy import flatten_hierarchy
from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.sources.catalogue import Catalogue, job_tables, published
from ledgerloom.sources.tables import ErpTables

ACCOUNT_LEVELS = 14
ENTITY_LEVELS = 12
DIMENSION_MAX_ROWS = 2_000_000

STAGED_FACT_COLUMNS = ("entity_id", "entity_name", "scenario_id", "scenario_name", "time_period", "period_key",
                       "account_id", "account_name", "flow_name", "data_type_name", "origin", "ic", "district_id",
                       "cost_center_id", "currency", "amount", "update_time", "source_file")


class EmptyLoad(RuntimeError):
    """No fact file arrived; nothing is written."""


def conform_cube_facts(facts: DataFrame) -> DataFrame:
    """Typed cube facts: partner cleaned, update time parsed strictly, period key added."""
    return facts.select(
        "entity_id", "entity_name", "scenario_id", "scenario_name", "time_period",
        cube_period_key("time_period").alias("period_key"),
        "account_id", "account_name", "flow_name", "data_type_name", "origin",
        clean_text("ic", none_word=True).alias("ic"),
        "district_id", "cost_center_id", "currency", "amount",
        parse_time_strict("update_time", "M/d/yyyy h:mm:ss a").alias("update_time"),
        "source_file",
    )


def some_facts(counted: Row) -> None:
    if not counted["rows"]:
        raise EmptyLoad("no cube fact file arrived")


def load_cube_facts(facts: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Publish the accumulated fact files, typed, as the current staged table and return it.

    Its row counts by source file are the table ``cube_fact_counts``.  Without any fact the load fails, and the
    tables before stay current.
    """
    catalogue.publish("load_cube_facts", conform_cube_facts(facts), accept=some_facts)
    staged = catalogue.read("load_cube_facts")
    catalogue.publish("cube_fact_counts", fact_counts_by_file(staged))
    return staged


def fact_counts_by_file(staged: DataFrame) -> DataFrame:
    return staged.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))


def latest_cube_members(members: DataFrame) -> DataFrame:
    """Edges of the latest load only (all dimensions together, ties kept)."""
    latest = members.agg(F.max("ingested_at").alias("ingested_at"))
    return members.join(F.broadcast(latest), ["ingested_at"], "left_semi").select(*members.columns)


def _edges(members: DataFrame, dimension: str) -> DataFrame:
    return latest_cube_members(members).filter(F.col("dimension_type") == dimension)


def _edges_bounded(edges: DataFrame) -> bool:
    """Whether the edge table is small enough to broadcast it and what derives from it."""
    return edges.limit(DIMENSION_MAX_ROWS + 1).count() <= DIMENSION_MAX_ROWS


def _tree(members: DataFrame, dimension: str, levels: int) -> DataFrame:
    return flatten_hierarchy_of(latest_cube_members(members), dimension, levels)


def flatten_hierarchy_of(latest: DataFrame, dimension: str, levels: int | None = None) -> DataFrame:
    """Paths of one dimension from edges that are already the latest load."""
    if levels is None:
        levels = ACCOUNT_LEVELS if dimension == "Account" else ENTITY_LEVELS
    edges = latest.filter(F.col("dimension_type") == dimension)
    return flatten_hierarchy(F.broadcast(edges) if _edges_bounded(edges) else edges, levels)


def account_hierarchy(members: DataFrame) -> DataFrame:
    """Account tree: one row per root-to-member path, 14 level columns."""
    return _tree(members, "Account", ACCOUNT_LEVELS)


def entity_hierarchy(members: DataFrame) -> DataFrame:
    """Entity tree: one row per root-to-member path, 12 level columns."""
    return _tree(members, "Entity", ENTITY_LEVELS)


def account_dimension(members: DataFrame) -> DataFrame:
    """Account paths with statement type (level 2) and section (level 3)."""
    return account_dimension_from(account_hierarchy(members))


def account_dimension_from(tree: DataFrame) -> DataFrame:
    return tree.select(
        "id_path", F.col("member_id").alias("account_id"), F.col("member_name").alias("account_code"),
        F.col("level_2_name").alias("statement_type"), F.col("level_3_name").alias("section"), "depth", "is_leaf")


def entity_dimension(members: DataFrame) -> DataFrame:
    """Entity paths with consolidation view (level 1) and segment (level 2)."""
    return entity_dimension_from(entity_hierarchy(members))


def entity_dimension_from(tree: DataFrame) -> DataFrame:
    return tree.select(
        "id_path", F.col("member_id").alias("entity_id"), F.col("member_name").alias("entity_name"),
        F.col("level_1_name").alias("view"), F.col("level_2_name").alias("segment"), "depth", "is_leaf")


def entity_segments(members: DataFrame, view: str = "Total_Mgmt") -> DataFrame:
    """Segment of each entity within one view; the smallest path wins."""
    return entity_segments_from(entity_dimension(members), view)


def entity_segments_from(dim: DataFrame, view: str = "Total_Mgmt") -> DataFrame:
    dim = dim.filter(F.col("view") == view)
    return (dim.groupBy("entity_id")
            .agg(F.min_by(F.struct("segment", "entity_name", "depth"), F.col("id_path")).alias("s"))
            .select("entity_id", F.col("s.entity_name").alias("entity_name"), F.col("s.segment").alias("segment"),
                    F.col("s.depth").alias("depth")))


def facts_usd(staged: DataFrame, rates: DataFrame, rate_set: str = "cube_average_fcst") -> DataFrame:
    """Every staged fact in USD (rates are USD per local), flagging missing rates."""
    fx = cube_rates(rates, rate_set).select(F.col("currency").alias("_ccy"), F.col("time_period").alias("_tp"),
                                            F.col("rate").alias("_rate"))
    joined = staged.join(fx, (staged["currency"] == fx["_ccy"]) & (staged["time_period"] == fx["_tp"]), "left")
    is_usd = F.col("currency") == "USD"
    return joined.select(
        "entity_id", "scenario_name", "account_id", "time_period", "period_key", "flow_name", "data_type_name",
        "origin", "ic", "district_id", "cost_center_id", "currency", "amount",
        F.when(is_usd, F.col("amount")).otherwise(F.col("amount") * F.col("_rate")).alias("amount_usd"),
        (~is_usd & F.col("_rate").isNull()).alias("fx_conversion_missing"),
        "account_name", "source_file", "entity_name",
    )


def closing_facts(usd: DataFrame) -> DataFrame:
    """Closing-balance facts with a USD amount, cash-flow layer excluded."""
    return usd.filter((F.col("flow_name") == "EndBalLoad") & (F.col("data_type_name") != "CFStmt_Calc")
                      & F.col("amount_usd").isNotNull())


def _leaf_accounts(members: DataFrame, statement_type: str) -> DataFrame:
    """Leaf accounts of one statement, once per account.

    There is at most one row per member, so the edge count bounds the
    table; it is broadcast when the edges are.
    """
    edges = _edges(members, "Account")
    small = _edges_bounded(edges)
    tree = flatten_hierarchy(F.broadcast(edges) if small else edges, ACCOUNT_LEVELS)
    acc = (tree.select(F.col("member_id").alias("account_id"), F.col("member_name").alias("account_code"),
                       F.col("level_2_name").alias("statement_type"), F.col("level_3_name").alias("section"),
                       "is_leaf", "id_path")
           .filter((F.col("statement_type") == statement_type) & F.col("is_leaf"))
           .groupBy("account_id")
           .agg(F.min_by(F.struct("section", "account_code"), F.col("id_path")).alias("a"))
           .select("account_id", F.col("a.section").alias("section"), F.col("a.account_code").alias("account_code")))
    return F.broadcast(acc) if small else acc


def leaf_accounts_from(dim: DataFrame, statement_type: str) -> DataFrame:
    """Leaf accounts of one statement from a written account dimension, once per account."""
    acc = (dim.filter((F.col("statement_type") == statement_type) & F.col("is_leaf"))
           .groupBy("account_id")
           .agg(F.min_by(F.struct("section", "account_code"), F.col("id_path")).alias("a"))
           .select("account_id", F.col("a.section").alias("section"), F.col("a.account_code").alias("account_code")))
    return bounded_broadcast(acc, DIMENSION_MAX_ROWS)


def balance_sheet_from(usd: DataFrame, account_dim: DataFrame) -> DataFrame:
    return _balances(usd, leaf_accounts_from(account_dim, "BalanceSheet"))


def income_statement_from(usd: DataFrame, account_dim: DataFrame) -> DataFrame:
    return _income(usd, leaf_accounts_from(account_dim, "IncomeStatement"))


def income_statement_detail_from(usd: DataFrame, account_dim: DataFrame) -> DataFrame:
    return _income_detail(usd, leaf_accounts_from(account_dim, "IncomeStatement"))


def balance_sheet(usd: DataFrame, members: DataFrame) -> DataFrame:
    """USD closing balance per entity, leaf balance-sheet account, scenario and period."""
    return _balances(usd, _leaf_accounts(members, "BalanceSheet"))


def intercompany_differences(usd: DataFrame, members: DataFrame) -> DataFrame:
    """Balances between two companies of the group that don't cancel out.

    Each pair of companies has a row per scenario and period: what the first reports with the second, and the reverse.
    Credits are negative, so the two should add up to nothing.
    """
    own, partner = F.col("entity_name"), F.col("ic")
    rows = (closing_facts(usd).join(_leaf_accounts(members, "BalanceSheet"), ["account_id"]).filter(partner != own)
            .withColumns({"company_a": F.least(own, partner), "company_b": F.greatest(own, partner)}))
    by_a = own == F.col("company_a")
    sums = rows.groupBy("company_a", "company_b", "scenario_name", "time_period").agg(
        F.coalesce(F.sum(F.when(by_a, F.col("amount_usd"))), F.lit(0.0)).alias("a_usd"),
        F.coalesce(F.sum(F.when(~by_a, F.col("amount_usd"))), F.lit(0.0)).alias("b_usd"),
        (F.max(by_a) & F.max(~by_a)).alias("both"))
    difference = F.col("a_usd") + F.col("b_usd")
    return sums.select("company_a", "company_b", "scenario_name", "time_period", "a_usd", "b_usd", difference.alias("difference_usd"),
                       F.when(~F.col("both"), "one_sided").when(F.abs(difference) < 0.01, "matched").otherwise("different").alias("status"))


def _balances(usd: DataFrame, acc: DataFrame) -> DataFrame:
    return (closing_facts(usd).join(acc, ["account_id"])
            .groupBy("entity_id", "account_id", "scenario_name", "time_period")
            .agg(F.max("section").alias("section"), F.sum("amount_usd").alias("balance_usd")))


def _statement_sign(code: str) -> F.Column:
    return F.when(F.col(code).startswith("4"), F.lit(1.0)).otherwise(F.lit(-1.0))


def income_statement(usd: DataFrame, members: DataFrame) -> DataFrame:
    """Signed YTD and period income-statement activity in USD.

    The period amount subtracts the previous loaded period's YTD of the
    same entity, account and scenario; it does not reset in January.
    """
    return _income(usd, _leaf_accounts(members, "IncomeStatement"))


def _income(usd: DataFrame, acc: DataFrame) -> DataFrame:
    ytd = (closing_facts(usd).join(acc, ["account_id"])
           .groupBy("entity_id", "account_id", "scenario_name", "time_period", "period_key")
           .agg(F.max("account_code").alias("account_code"), F.sum("amount_usd").alias("_sum"))
           .withColumn("ytd_usd", _statement_sign("account_code") * F.col("_sum")))
    # Windows run over aggregated series: at most one row per period and key.
    w = Window.partitionBy("entity_id", "account_id", "scenario_name").orderBy("period_key")
    return ytd.select("entity_id", "account_id", "scenario_name", "time_period", "period_key", "ytd_usd",
                      (F.col("ytd_usd") - F.coalesce(F.lag("ytd_usd").over(w), F.lit(0.0))).alias("period_usd"))


def income_statement_detail(usd: DataFrame, members: DataFrame) -> DataFrame:
    """Signed YTD income-statement facts in USD, one row per fact."""
    return _income_detail(usd, _leaf_accounts(members, "IncomeStatement"))


def _income_detail(usd: DataFrame, acc: DataFrame) -> DataFrame:
    return (closing_facts(usd).join(acc, ["account_id"])
            .select("entity_id", "scenario_name", "account_id", "account_code", "time_period", "origin", "ic",
                    "district_id", "cost_center_id", "data_type_name",
                    (_statement_sign("account_code") * F.col("amount_usd")).alias("ytd_usd"), "source_file"))


def cube_missing_rates(usd: DataFrame) -> DataFrame:
    """Currency and period pairs whose facts cannot be translated."""
    return (usd.filter(F.col("fx_conversion_missing"))
            .groupBy("currency", "time_period")
            .agg(F.count(F.lit(1)).alias("facts"), F.countDistinct("entity_id").alias("entities")))


def balance_sheet_check(balances: DataFrame) -> DataFrame:
    """Assets against liabilities plus equity per entity, scenario and period."""
    def part(section):
        return F.coalesce(F.sum(F.when(F.col("section") == section, F.col("balance_usd"))), F.lit(0.0))
    out = balances.groupBy("entity_id", "scenario_name", "time_period").agg(
        part("Assets").alias("assets"), part("Liabilities").alias("liabilities"), part("Equity").alias("equity"))
    imbalance = F.col("assets") + F.col("liabilities") + F.col("equity")
    return out.withColumn("imbalance", imbalance).withColumn("balanced", F.abs(F.col("imbalance")) < 0.01)


FACTS_USD_COLUMNS = ("entity_id", "scenario_name", "account_id", "time_period", "period_key", "flow_name",
                     "data_type_name", "origin", "ic", "district_id", "cost_center_id", "currency", "amount",
                     "amount_usd", "fx_conversion_missing")


def _usd(t: ErpTables) -> DataFrame:
    return facts_usd(conform_cube_facts(t.cube_facts), t.rates)


def load_cube_facts_job(spark: SparkSession, root: str) -> DataFrame:
    return load_cube_facts(ErpTables(spark, root).cube_facts, job_tables(spark, root))


def latest_cube_members_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_cube_members(ErpTables(spark, root).cube_members)


def account_hierarchy_job(spark: SparkSession, root: str) -> DataFrame:
    return account_hierarchy(ErpTables(spark, root).cube_members)


def entity_hierarchy_job(spark: SparkSession, root: str) -> DataFrame:
    return entity_hierarchy(ErpTables(spark, root).cube_members)


def account_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return account_dimension(ErpTables(spark, root).cube_members)


def entity_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return entity_dimension(ErpTables(spark, root).cube_members)


def entity_segments_job(spark: SparkSession, root: str, view: str = "Total_Mgmt") -> DataFrame:
    return entity_segments(ErpTables(spark, root).cube_members, view)


def facts_usd_job(spark: SparkSession, root: str) -> DataFrame:
    return _usd(ErpTables(spark, root)).select(*FACTS_USD_COLUMNS)


def balance_sheet_job(spark: SparkSession, root: str) -> DataFrame:
    t = ErpTables(spark, root)
    return balance_sheet(_usd(t), t.cube_members)


def income_statement_job(spark: SparkSession, root: str) -> DataFrame:
    t = ErpTables(spark, root)
    return income_statement(_usd(t), t.cube_members)


def income_statement_detail_job(spark: SparkSession, root: str) -> DataFrame:
    t = ErpTables(spark, root)
    return income_statement_detail(_usd(t), t.cube_members)


def cube_missing_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return cube_missing_rates(_usd(ErpTables(spark, root)))


def intercompany_differences_job(spark: SparkSession, root: str) -> DataFrame:
    t = ErpTables(spark, root)
    rows = facts_usd(conform_cube_facts(t.cube_facts), t.rates)
    return published(spark, root, "intercompany_differences", intercompany_differences(rows, t.cube_members))


def balance_sheet_check_job(spark: SparkSession, root: str) -> DataFrame:
    t = ErpTables(spark, root)
    return balance_sheet_check(balance_sheet(_usd(t), t.cube_members))


LATEST_CUBE_MEMBERS_SQL = """
select * from cube_members where ingested_at = (select max(ingested_at) from cube_members)
"""

# Reference SQL (DuckDB) for the tests.

_FACTS_BASE_SQL = """
with r as (select source_currency as cur, time_period, max(rate) as rate from rates
           where rate_set = 'cube_average_fcst' group by all)
select f.entity_id, f.scenario_name, f.account_id, f.time_period,
  (split_part(f.time_period, 'M', 1)::int * 100 + split_part(f.time_period, 'M', 2)::int)::int as period_key,
  f.flow_name, f.data_type_name, f.origin,
  case when trim(f.ic) in ('', 'None') then null else trim(f.ic) end as ic,
  f.district_id, f.cost_center_id, f.currency, f.amount,
  case when f.currency = 'USD' then f.amount else f.amount * r.rate end as amount_usd,
  (f.currency <> 'USD' and r.rate is null) as fx_conversion_missing,
  f.source_file
from cube_facts f left join r on r.cur = f.currency and r.time_period = f.time_period
"""

FACTS_USD_SQL = f"""
select {", ".join(FACTS_USD_COLUMNS)} from ({_FACTS_BASE_SQL})
"""

LOAD_CUBE_FACTS_SQL = """
select entity_id, entity_name, scenario_id, scenario_name, time_period,
  (split_part(time_period, 'M', 1)::int * 100 + split_part(time_period, 'M', 2)::int)::int as period_key,
  account_id, account_name, flow_name, data_type_name, origin,
  case when trim(ic) in ('', 'None') then null else trim(ic) end as ic, district_id, cost_center_id, currency,
  amount, strptime(update_time, '%m/%d/%Y %I:%M:%S %p') as update_time, source_file
from cube_facts
"""


def _hierarchy_sql(dimension: str, levels: int) -> str:
    cols = ", ".join(f"ids[{i}] as level_{i}_id, names[{i}] as level_{i}_name" for i in range(1, levels + 1))
    return f"""
with recursive e as (
  select * from cube_members
  where ingested_at = (select max(ingested_at) from cube_members) and dimension_type = '{dimension}'
),
walk(member_id, member_name, ids, names, sorts, depth) as (
  select child_id, child_name, [child_id], [child_name], [sibling_sort_order], 1 from e where parent_id = -2
  union all
  select e.child_id, e.child_name, list_append(w.ids, e.child_id), list_append(w.names, e.child_name),
         list_append(w.sorts, e.sibling_sort_order), w.depth + 1
  from walk w join e on e.parent_id = w.member_id
  where not list_contains(w.ids, e.child_id)
)
select member_id, member_name, depth::int as depth, array_to_string(ids::varchar[], '>') as id_path,
  array_to_string(names, ' > ') as name_path,
  array_to_string(list_transform(sorts, lambda x: lpad(x::varchar, 20, '0')), '~') as sort_path,
  member_id not in (select parent_id from e) as is_leaf, {cols}
from walk
"""


ACCOUNT_HIERARCHY_SQL = _hierarchy_sql("Account", ACCOUNT_LEVELS)
ENTITY_HIERARCHY_SQL = _hierarchy_sql("Entity", ENTITY_LEVELS)

ACCOUNT_DIMENSION_SQL = f"""
select id_path, member_id as account_id, member_name as account_code, level_2_name as statement_type,
  level_3_name as section, depth, is_leaf
from ({ACCOUNT_HIERARCHY_SQL})
"""

ENTITY_DIMENSION_SQL = f"""
select id_path, member_id as entity_id, member_name as entity_name, level_1_name as view, level_2_name as segment,
  depth, is_leaf
from ({ENTITY_HIERARCHY_SQL})
"""

ENTITY_SEGMENTS_SQL = f"""
select entity_id, s.n as entity_name, s.s as segment, s.d as depth from (
  select entity_id, arg_min({{'s': segment, 'n': entity_name, 'd': depth}}, id_path) as s
  from ({ENTITY_DIMENSION_SQL}) where view = 'Total_Mgmt' group by entity_id)
"""


def _statement_accounts_sql(statement_type: str) -> str:
    return f"""
select account_id, a.s as section, a.c as account_code from (
  select account_id, arg_min({{'s': section, 'c': account_code}}, id_path) as a
  from ({ACCOUNT_DIMENSION_SQL}) where statement_type = '{statement_type}' and is_leaf group by account_id)
"""


_CLOSING_SQL = f"""
select * from ({_FACTS_BASE_SQL})
where flow_name = 'EndBalLoad' and data_type_name <> 'CFStmt_Calc' and amount_usd is not null
"""

BALANCE_SHEET_SQL = f"""
select f.entity_id, f.account_id, f.scenario_name, f.time_period, max(a.section) as section,
  sum(f.amount_usd) as balance_usd
from ({_CLOSING_SQL}) f join ({_statement_accounts_sql('BalanceSheet')}) a using (account_id)
group by f.entity_id, f.account_id, f.scenario_name, f.time_period
"""

INCOME_STATEMENT_SQL = f"""
with y as (
  select f.entity_id, f.account_id, f.scenario_name, f.time_period, f.period_key,
    case when max(a.account_code) like '4%' then 1.0 else -1.0 end * sum(f.amount_usd) as ytd_usd
  from ({_CLOSING_SQL}) f join ({_statement_accounts_sql('IncomeStatement')}) a using (account_id)
  group by all
)
select *, ytd_usd - coalesce(lag(ytd_usd) over (partition by entity_id, account_id, scenario_name
                                               order by period_key), 0) as period_usd
from y
"""

INCOME_STATEMENT_DETAIL_SQL = f"""
select f.entity_id, f.scenario_name, f.account_id, a.account_code, f.time_period, f.origin, f.ic, f.district_id,
  f.cost_center_id, f.data_type_name,
  case when a.account_code like '4%' then 1.0 else -1.0 end * f.amount_usd as ytd_usd, f.source_file
from ({_CLOSING_SQL}) f join ({_statement_accounts_sql('IncomeStatement')}) a using (account_id)
"""

CUBE_MISSING_RATES_SQL = f"""
select currency, time_period, count(*) as facts, count(distinct entity_id) as entities
from ({_FACTS_BASE_SQL}) where fx_conversion_missing group by all
"""

BALANCE_SHEET_CHECK_SQL = f"""
with b as ({BALANCE_SHEET_SQL}),
s as (
  select entity_id, scenario_name, time_period,
    coalesce(sum(balance_usd) filter (where section = 'Assets'), 0) as assets,
    coalesce(sum(balance_usd) filter (where section = 'Liabilities'), 0) as liabilities,
    coalesce(sum(balance_usd) filter (where section = 'Equity'), 0) as equity
  from b group by all
)
select *, assets + liabilities + equity as imbalance, abs(assets + liabilities + equity) < 0.01 as balanced from s
"""

INTERCOMPANY_DIFFERENCES_SQL = f"""
with f as (
  select least(c.entity_name, trim(c.ic)) as company_a, greatest(c.entity_name, trim(c.ic)) as company_b, c.entity_name, c.scenario_name,
    c.time_period, case when c.currency = 'USD' then c.amount else c.amount * r.rate end as usd
  from cube_facts c join ({_statement_accounts_sql('BalanceSheet')}) a using (account_id)
  left join (select source_currency, time_period, max(rate) as rate from rates where rate_set = 'cube_average_fcst' group by all) r
    on r.source_currency = c.currency and r.time_period = c.time_period
  where flow_name = 'EndBalLoad' and data_type_name <> 'CFStmt_Calc' and trim(ic) not in ('', 'None') and trim(ic) <> entity_name
),
s as (
  select company_a, company_b, scenario_name, time_period, coalesce(sum(usd) filter (where entity_name = company_a), 0) as a_usd,
    coalesce(sum(usd) filter (where entity_name = company_b), 0) as b_usd, count(distinct entity_name) as sides
  from f where usd is not null group by all
)
select company_a, company_b, scenario_name, time_period, a_usd, b_usd, a_usd + b_usd as difference_usd,
  case when sides = 1 then 'one_sided' when abs(a_usd + b_usd) < 0.01 then 'matched' else 'different' end as status
from s
"""
