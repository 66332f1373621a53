"""Trade histories around sales: calendar-year listings and prior purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklots.operators.current import matchable_trades
from sparklots.operators.reports import write_csv_by_account
from sparklots.plans.common import HISTORY_YEAR, current, table
from sparklots.session import run_dir

LISTING_COLUMNS = [
    "account_id", "code", "trade_date", "calendar_year", "year_diff", "side", "quantity",
    "unit_price", "trade_value", "brokerage_incl_gst", "gst", "contract_note", "total_value",
]


def history_listing(trades: DataFrame, calendar_year: int) -> DataFrame:
    """Sales of ``calendar_year`` plus earlier-year trades of the same keys.

    The earlier trades are a semi join against the keys that sold in the year,
    so each trade appears once however many sales share its key.
    """
    year = F.year("trade_date")
    is_sale = F.col("side") == "Sell"
    rows = matchable_trades(trades)
    year_sales = rows.filter(is_sale & (year == calendar_year))
    keys = year_sales.select("account_id", "code").distinct()
    earlier = rows.filter(year < calendar_year).join(keys, ["account_id", "code"], "left_semi")
    sign = F.when(is_sale, F.lit(-1)).otherwise(F.lit(1))
    signed_value = (F.col("trade_value") * sign).cast("decimal(17,5)")
    return year_sales.unionByName(earlier).select(
        "account_id",
        "code",
        "trade_date",
        year.cast("int").alias("calendar_year"),
        (F.lit(calendar_year) - year).cast("int").alias("year_diff"),
        "side",
        (F.col("quantity") * sign).cast("long").alias("quantity"),
        "unit_price",
        signed_value.alias("trade_value"),
        "brokerage_incl_gst",
        "gst",
        "contract_note",
        (signed_value + F.col("brokerage_incl_gst")).cast("decimal(18,5)").alias("total_value"),
    )


def age_buckets(listing: DataFrame) -> DataFrame:
    """Signed quantity and value per account, security, side and years back."""
    return listing.groupBy("account_id", "code", "side", "year_diff").agg(
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum(F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(38,5)").alias("signed_value"),
    )


_LISTING_CSV_DDL = (
    "account_id bigint, index bigint, code string, trade_date date, calendar_year int, year_diff int, side string, "
    "quantity bigint, unit_price decimal(16,5), trade_value decimal(17,5), "
    "brokerage_incl_gst decimal(16,4), gst decimal(16,4), contract_note bigint, "
    "total_value decimal(18,5)"
)
_BUCKETS_CSV_DDL = (
    "account_id bigint, index bigint, code string, side string, year_diff int, quantity bigint, "
    "signed_value decimal(38,5)"
)


def sale_history_listing(spark: SparkSession, root: str, calendar_year: int = HISTORY_YEAR) -> DataFrame:
    """A calendar year's sales with all earlier-year trades of their keys, as CSV."""
    listing = history_listing(current(spark, root), calendar_year)
    out = run_dir(spark, "sale_history_listing") + "/listing"
    write_csv_by_account(listing, out, [F.col("code"), F.col("trade_date"), F.col("contract_note")])
    return spark.read.schema(_LISTING_CSV_DDL).option("header", True).csv(out).select(*LISTING_COLUMNS)


def sale_history_age_buckets(spark: SparkSession, root: str, calendar_year: int = HISTORY_YEAR) -> DataFrame:
    """The sale history bucketed by security, side and years back, as CSV."""
    buckets = age_buckets(history_listing(current(spark, root), calendar_year))
    out = run_dir(spark, "sale_history_age_buckets") + "/buckets"
    write_csv_by_account(buckets, out, [F.col("code"), F.col("side"), F.col("year_diff")])
    return spark.read.schema(_BUCKETS_CSV_DDL).option("header", True).csv(out).select(
        "account_id", "code", "side", "year_diff", "quantity", "signed_value"
    )


def sales_with_prior_buys(trades: DataFrame) -> DataFrame:
    """Every sale row, plus each buy row that a strictly later sale of its key could draw on.

    The theta self-join reduces to a semi join against the latest sale date
    per key, an aggregate with one row per key.
    """
    sells = trades.filter(F.col("side") == "Sell")
    last_sale = sells.groupBy("account_id", "code").agg(F.max("trade_date").alias("_last_sale"))
    prior_buys = (
        trades.filter(F.col("side") == "Buy")
        .join(last_sale, ["account_id", "code"])
        .filter(F.col("trade_date") < F.col("_last_sale"))
        .drop("_last_sale")
    )
    columns = ["trade_id", "account_id", "code", "trade_date", "side", "quantity", "total_value"]
    return sells.select(*columns).unionByName(prior_buys.select(*columns))


def account_sales_with_prior_buys(spark: SparkSession, root: str) -> DataFrame:
    """For every account, its sales and the purchases some later sale could draw on."""
    return sales_with_prior_buys(table(spark, root, "trades"))
