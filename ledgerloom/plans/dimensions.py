"""Customer and product dimensions, and checks of their keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import clean_text, norm_code, upper_trim
from ledgerloom.functions.units import UNIT_FACTORS, kg_per_pack
from ledgerloom.operators.dedupe import first_per_key
from ledgerloom.sources.tables import ErpTables

CUSTOMER_COLUMNS = ("cust_key", "source_database", "system_id", "cust_code", "cust_name", "group_id",
                    "cust_division", "customer_class", "industry_code", "country", "sales_agent",
                    "default_terms")

PLUG_CODE = "UNASSIGNED"
PLUG_NAME = "Unassigned"


def customer_records(customers: DataFrame) -> DataFrame:
    """One customer_master row per cust_key: the smallest cust_name wins.

    The remaining columns complete the order, so the pick is total.
    """
    order = [F.col("cust_name").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in CUSTOMER_COLUMNS if c not in ("cust_key", "cust_name")]
    return first_per_key(customers, ["cust_key"], order)


def customer_dimension(customers: DataFrame) -> DataFrame:
    """One record per customer key, with group fallback and plug customers.

    Every source also gets a plug customer, ``UNASSIGNED-<source>``, that
    budget lines without a known customer can be tied to.
    """
    rec = customer_records(customers)
    code = norm_code("cust_code")
    dim = rec.select(
        "cust_key", "source_database",
        code.alias("cust_code"),
        F.concat(F.col("source_database"), F.lit("-"), code).alias("customer_id"),
        "cust_name",
        F.coalesce(clean_text("group_id"), F.col("cust_name")).alias("group_name"),
        upper_trim("cust_division").alias("division"),
        "sales_agent",
    )
    plugs = (customers.select("source_database").distinct()
             .select(F.concat(F.lit(PLUG_CODE + "-"), F.col("source_database")).alias("cust_key"),
                     "source_database",
                     F.lit(PLUG_CODE).alias("cust_code"),
                     F.concat(F.col("source_database"), F.lit("-" + PLUG_CODE)).alias("customer_id"),
                     F.lit(PLUG_NAME).alias("cust_name"),
                     F.lit(PLUG_NAME).alias("group_name"),
                     F.lit(None).cast("string").alias("division"),
                     F.lit(None).cast("string").alias("sales_agent")))
    return dim.unionByName(plugs)


def product_records(products: DataFrame) -> DataFrame:
    """One product_packages row per (source, product, package); copies are identical."""
    return products.dropDuplicates(["source_database", "product_key", "packaging_code"])


def product_dimension(products: DataFrame, factors=UNIT_FACTORS) -> DataFrame:
    """One product-package record with normalised unit, kg per pack and dry share."""
    rec = products.dropDuplicates(["product_key", "packaging_code"])
    unit = clean_text(F.upper(F.col("pack_unit")))
    return rec.select(
        "product_key", "packaging_code", "source_database",
        upper_trim("product_code").alias("product_code"),
        "product_class", "product_segment",
        unit.alias("pack_unit"),
        "pack_measure",
        kg_per_pack(F.col("pack_measure"), unit, factors).alias("kg_per_pack"),
        (F.col("dry_pct").cast("double") / F.lit(100.0)).alias("dry_share"),
    )


def master_key_conflicts(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Master keys that hold two or more distinct records.

    Lookups join on these keys as if they were unique; a key listed here
    would multiply the rows it is joined to.
    """
    cust = (customers.distinct()
            .groupBy("cust_key")
            .agg(F.min("source_database").alias("source_database"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("versions") >= 2)
            .select(F.lit("customer").alias("master"), F.col("cust_key").alias("key_value"),
                    "source_database", "versions"))
    prod = (products.distinct()
            .groupBy("product_key", "packaging_code")
            .agg(F.min("source_database").alias("source_database"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("versions") >= 2)
            .select(F.lit("product").alias("master"),
                    F.concat_ws("|", F.coalesce("product_key", F.lit("")),
                                F.coalesce("packaging_code", F.lit(""))).alias("key_value"),
                    "source_database", "versions"))
    return cust.unionByName(prod)


def customer_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_dimension(ErpTables(spark, root).customer_master)


def product_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return product_dimension(ErpTables(spark, root).product_packages)


def master_key_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    t = ErpTables(spark, root)
    return master_key_conflicts(t.customer_master, t.product_packages)


CUSTOMER_DIMENSION_SQL = """
with ranked as (
  select *, row_number() over (partition by cust_key order by cust_name, source_database, system_id,
      cust_code, group_id, cust_division, customer_class, industry_code, country, sales_agent,
      default_terms) as rn
  from customer_master
)
select cust_key, source_database,
       nullif(upper(trim(cust_code)), '') as cust_code,
       source_database || '-' || nullif(upper(trim(cust_code)), '') as customer_id,
       cust_name,
       coalesce(nullif(trim(group_id), ''), cust_name) as group_name,
       upper(trim(cust_division)) as division,
       sales_agent
from ranked where rn = 1
union all
select 'UNASSIGNED-' || source_database, source_database, 'UNASSIGNED', source_database || '-UNASSIGNED',
       'Unassigned', 'Unassigned', null, null
from (select distinct source_database from customer_master)
"""

MASTER_KEY_CONFLICTS_SQL = """
select 'customer' as master, cust_key as key_value, min(source_database) as source_database,
       count(*) as versions
from (select distinct * from customer_master) group by cust_key having count(*) >= 2
union all
select 'product', coalesce(product_key, '') || '|' || coalesce(packaging_code, ''), min(source_database),
       count(*)
from (select distinct * from product_packages) group by product_key, packaging_code having count(*) >= 2
"""

PRODUCT_DIMENSION_SQL = """
select product_key, packaging_code, source_database, upper(trim(product_code)) as product_code, product_class,
  product_segment, nullif(upper(trim(pack_unit)), '') as pack_unit, pack_measure,
  pack_measure::double / (case upper(trim(pack_unit)) when 'K' then 1.0 when 'KG' then 1.0 when 'LB' then 2.2046
    when 'G' then 1000.0 when 'MT' then 0.001 when 'MTON' then 0.001 when 'GAL' then 0.477085 when 'E' then 1.0 end)
    as kg_per_pack,
  dry_pct::double / 100 as dry_share
from (select *, row_number() over (partition by product_key, packaging_code order by product_name) as rn
      from product_packages) where rn = 1
"""
