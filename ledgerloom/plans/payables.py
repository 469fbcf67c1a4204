"""Payables: signed open supplier vouchers, aged by days to due, and their summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.conform import Field
from ledgerloom.functions.fx import SOURCE_CURRENCY, latest_rates, map_values
from ledgerloom.functions.periods import DEFAULT_AS_OF, as_date
from ledgerloom.sources.tables import ErpTables

# Days to due (due date minus reporting date): (lower bound inclusive, label);
# the first matching bucket wins.  Negative days are late.
AP_BUCKETS = ((31, "Due > 30 D"), (0, "Due 0 to 30 D"), (-30, "PD 1 to 30 D"), (-60, "PD 31 to 60 D"),
              (-90, "PD 61 to 90 D"), (None, "PD > 90 D"))
DEBIT_TYPES = ("DM",)

# Timestamps in the ERP exports carry a seven-digit fraction.
ERP_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSSS"

# Staging spec of the supplier voucher export (raw headers on the right).
VOUCHER_SPEC = (
    Field("source_database", kind="keep"),
    Field("voucher_type", "Voucher-Type"),
    Field("supplier_key", "Supplier-Key", "decimal", (18, 0)),
    Field("due_date", "Due-Date", "day", ERP_TIMESTAMP),
    Field("amount", "Amount", "decimal", (38, 2)),
    Field("open_amount", "Open-Amount", "decimal", (38, 2)),
    Field("ap_gl_acct_ptr", "AP-GL-Acct-Ptr"),
    Field("entered_currency", "Entered-Currency"),
    Field("ent_currency_conversion_rate", "Ent-Currency-Conversion-Rate", "decimal", (18, 8)),
    Field("posting_year", "Posting-Year", "decimal", (18, 0)),
    Field("inv_status", "Inv-Status"),
    Field("closed", "Closed", "bool"),
    Field("year_period", "Year-Period"),
)
VOID_STATUSES = ("V", "VOIDED")


def _ap_bucket(days) -> F.Column:
    out = None
    for bound, label in AP_BUCKETS:
        cond = days.isNotNull() if bound is None else (days >= bound)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def not_voided() -> Column:
    return ~F.coalesce(F.upper(F.trim("inv_status")).isin(*VOID_STATUSES), F.lit(False))


def valued_vouchers(vouchers: DataFrame, rates: DataFrame, currencies=SOURCE_CURRENCY) -> DataFrame:
    """Vouchers with ``amount`` and ``open`` in local currency and USD (``amount_local`` to ``open_usd``); debit memos negative."""
    is_debit = F.upper(F.trim("voucher_type")).isin(*DEBIT_TYPES)
    rate = F.coalesce(F.col("ent_currency_conversion_rate"), F.lit(1))

    def local(amount: str) -> Column:
        # The sign comes last: one more factor would cost the product decimals.
        value = F.col(amount) * rate
        return F.when(is_debit, -value).otherwise(value)

    spot = latest_rates(rates, "erp_spot").select(F.col("currency").alias("_ccy"), F.col("rate").alias("_spot"))
    rows = vouchers.withColumn("_ccy_key", map_values(F.col("source_database"), currencies))
    rows = rows.join(spot, rows["_ccy_key"] == spot["_ccy"], "left")
    usd_rate = F.when((F.col("_ccy_key") == "USD") | F.col("_spot").isNull(), F.lit(1.0)).otherwise(F.col("_spot"))
    return rows.withColumns({
        "amount_local": local("amount").cast("decimal(38,2)"), "open_local": local("open_amount").cast("decimal(38,2)"),
        "amount_usd": F.try_divide(local("amount").cast("double"), usd_rate),
        "open_usd": F.try_divide(local("open_amount").cast("double"), usd_rate)}).drop("_ccy_key", "_ccy", "_spot")


def open_payables(vouchers: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF,
                  currencies=SOURCE_CURRENCY) -> DataFrame:
    """Open vouchers: non-zero, not closed (NULL fails) and not voided; debit memos negative."""
    rows = vouchers.filter((F.col("open_amount") != 0) & (F.col("closed") == F.lit(False)) & not_voided())
    days = F.datediff(F.col("due_date"), F.lit(as_date(as_of)))
    return valued_vouchers(rows, rates, currencies).select(
        "source_database", "supplier_key", "voucher_type", "due_date", "amount_local", "open_local", "open_usd",
        days.alias("days_to_due"), _ap_bucket(days).alias("open_group"))


def payables_aging_summary(items: DataFrame) -> DataFrame:
    """USD payables per source by days-to-due bucket, with totals and share late.

    Items without a due date have a column of their own and count as not late.
    """
    names = [("due_over_30", AP_BUCKETS[0][1]), ("due_0_30", AP_BUCKETS[1][1]), ("pd_1_30", AP_BUCKETS[2][1]),
             ("pd_31_60", AP_BUCKETS[3][1]), ("pd_61_90", AP_BUCKETS[4][1]), ("pd_over_90", AP_BUCKETS[5][1]),
             ("no_due_date", None)]
    sums = [F.coalesce(F.sum(F.when(F.col("open_group").eqNullSafe(F.lit(label)), F.col("open_usd"))), F.lit(0.0))
            .alias(n) for n, label in names]
    per_source = items.groupBy("source_database").agg(*sums).withColumn("level", F.lit("source"))
    total = per_source.agg(*[F.coalesce(F.sum(n), F.lit(0.0)).alias(n) for n, _ in names]) \
        .withColumn("level", F.lit("total")).withColumn("source_database", F.lit(None).cast("string"))
    out = per_source.unionByName(total)
    out = out.withColumn("total_usd", sum((F.col(n) for n, _ in names), F.lit(0.0)))
    late = F.col("pd_1_30") + F.col("pd_31_60") + F.col("pd_61_90") + F.col("pd_over_90")
    return out.withColumn("late_share", F.when(F.col("total_usd") != 0, late / F.col("total_usd"))).select(
        "level", "source_database", *[n for n, _ in names], "total_usd", "late_share")


def supplier_vouchers(t: ErpTables) -> DataFrame:
    return t.table("payable_vouchers").withColumnRenamed("rate", "ent_currency_conversion_rate")


def open_payables_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = ErpTables(spark, root)
    return open_payables(supplier_vouchers(t), t.rates, as_of)


def payables_aging_summary_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return payables_aging_summary(open_payables_job(spark, root, as_of))
