"""Yearly profit-and-loss reports.

``annual_profit_loss_report`` is the flagship: all-history HIFO matching,
allocations persisted by tax year, then the report year's sale lines, lot
lines and per-security totals. The other reports vary one input: a grand
total per account, lot lines from the stored ledger, corrected rules, or the
older single-year matcher that takes the dearest sale first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklots.functions.dates import window_tax_years
from sparklots.operators.current import buys, matchable_trades
from sparklots.operators.ledger import clean_ledger
from sparklots.operators.pricing import lot_details_from_links, price_allocations
from sparklots.operators.reports import (
    LOT,
    lot_lines,
    profit_loss_lines,
    profit_loss_report,
    sale_lines,
    write_csv_by_account,
)
from sparklots.plans.common import (
    REPORT_YEAR,
    allocation_details_by_sale_price,
    current,
    sale_rows_as_trades,
    stored_match,
    table,
)
from sparklots.rules import DEFAULT_RULES, STRICT_RULES, Rules
from sparklots.schemas import ALLOCATION_COLUMNS
from sparklots.session import run_dir


def report_lines(spark: SparkSession, root: str, year: int, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sale and lot lines of ``year`` from all-history matching under ``rules``.

    Both come from the stored matching, pruned to the tax years the report
    window touches; the trade store is deduplicated once, by the matching.
    """
    details, sales = stored_match(spark, root, rules, job="profit_loss_report")
    years = window_tax_years(year, rules)
    details = details.filter(F.col("tax_year").isin(years))
    sale_rows = sale_rows_as_trades(sales.filter(F.col("tax_year").isin(years)))
    lots = lot_lines(price_allocations(details, rules), year, rules)
    return profit_loss_lines(sale_lines(sale_rows, year, rules), lots)


def profit_loss_report_for(spark: SparkSession, root: str, year: int = REPORT_YEAR,
                           rules: Rules = DEFAULT_RULES, with_grand_total: bool = False,
                           output: str | None = None) -> DataFrame:
    """The report of ``year``; written as CSV per account when ``output`` is given."""
    report = profit_loss_report(report_lines(spark, root, year, rules), with_grand_total)
    if output:
        write_csv_by_account(report, output)
    return report


def annual_profit_loss_report(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    """Yearly report: sale lines, lot lines and per-security totals, exported as CSV."""
    output = run_dir(spark, "annual_profit_loss_report") + "/report"
    profit_loss_report_for(spark, root, year, DEFAULT_RULES, False, output)
    return read_report_csv(spark, output)


def annual_grand_total_report(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    """Yearly report plus one grand-total line per account, exported as CSV."""
    output = run_dir(spark, "annual_grand_total_report") + "/report"
    profit_loss_report_for(spark, root, year, DEFAULT_RULES, True, output)
    return with_grand_total_types(read_report_csv(spark, output))


def profit_loss_report_strict_rules(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    """Yearly report with the exact tax year, strictly older lots and GST counted once."""
    return profit_loss_report_for(spark, root, year, STRICT_RULES)


def ledger_profit_loss_report(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    """Yearly report whose lot lines come from the stored ledger instead of rematching."""
    report = ledger_report(current(spark, root), table(spark, root, "lot_ledger"), year)
    out = run_dir(spark, "ledger_profit_loss_report") + "/report"
    write_csv_by_account(report, out)
    return read_report_csv(spark, out)


def ledger_report(trades: DataFrame, ledger: DataFrame, year: int, rules: Rules = DEFAULT_RULES,
                  with_grand_total: bool = False) -> DataFrame:
    """The report of ``year`` from current trades and the links of a stored ledger.

    Only the links of reported sales are cleaned and priced. The sale and lot lines
    are written once, as each kind of totals and the report itself read them.
    """
    spark, path = trades.sparkSession, run_dir(trades.sparkSession, "report_lines")
    trades = matchable_trades(trades)
    sale_rows = sale_lines(trades, year, rules)
    reported = sale_rows.select("account_id", "sell_note")
    links = clean_ledger(ledger.join(reported, ["account_id", "sell_note"], "left_semi")).select(*ALLOCATION_COLUMNS)
    details = lot_details_from_links(links, buys(trades))
    lines = profit_loss_lines(sale_rows, lot_lines(price_allocations(details, rules), None, rules))
    lines.write.mode("error").parquet(path)
    return profit_loss_report(spark.read.schema(lines.schema).parquet(path), with_grand_total)


def with_grand_total_types(report: DataFrame) -> DataFrame:
    """A report with grand-total lines keeps gains and their totals to five places."""
    return report.withColumn("total_gain", F.col("total_gain").cast("decimal(38,5)"))


REPORT_CSV_DDL = (
    "account_id bigint, index bigint, code string, trade_date date, line_type string, line_order int, net_qty bigint, "
    "sell_qty bigint, buy_qty bigint, unit_price decimal(16,5), amount decimal(38,5), "
    "contract_note bigint, sell_note bigint, days_held int, gain decimal(38,5), "
    "expenses decimal(38,6), taxable_gain decimal(38,6), total_expenses decimal(38,6), "
    "total_gain decimal(38,6), total_taxable_gain decimal(38,6)"
)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read back a report written by :func:`write_csv_by_account`."""
    from sparklots.schemas import REPORT_COLUMNS

    df = spark.read.schema(REPORT_CSV_DDL).option("header", True).csv(path)
    return df.select(*REPORT_COLUMNS)


# ---------------------------------------------------------------------------
# The older single-year report: dearest sale first, one signed quantity.
# ---------------------------------------------------------------------------

PRICE_ORDER_COLUMNS = [
    "account_id", "code", "trade_date", "line_type", "quantity", "unit_price", "amount",
    "contract_note", "sell_note", "days_held", "gain", "expenses", "taxable_gain",
]


def price_order_lines(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    rules = DEFAULT_RULES
    trades = matchable_trades(current(spark, root))
    sale_rows = sale_lines(trades, year, rules).select(
        "account_id", "code", "trade_date", "line_type", F.col("sell_qty").alias("quantity"),
        "unit_price", "amount", "contract_note", "sell_note", "days_held", "gain", "expenses",
        "taxable_gain",
    )
    details = allocation_details_by_sale_price(spark, root, year, rules)
    lots = price_allocations(details, rules).select(
        "account_id", "code", F.col("buy_date").alias("trade_date"), F.lit(LOT).alias("line_type"),
        "quantity", F.col("buy_price").alias("unit_price"), F.col("cost").alias("amount"),
        F.col("buy_note").alias("contract_note"), "sell_note", "days_held", "gain", "expenses",
        "taxable_gain",
    )
    return sale_rows.unionByName(lots)


PRICE_ORDER_CSV_DDL = (
    "account_id bigint, index bigint, code string, trade_date date, line_type string, quantity bigint, "
    "unit_price decimal(16,5), amount decimal(38,5), contract_note bigint, sell_note bigint, "
    "days_held int, gain decimal(38,5), expenses decimal(38,6), taxable_gain decimal(38,6)"
)


def annual_price_order_report(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    """Single-year report of the dearest-sale-first matcher, exported as CSV."""
    lines = price_order_lines(spark, root, year)
    out = run_dir(spark, "annual_price_order_report") + "/report"
    order = [F.col("code").asc(), F.col("trade_date").desc(), F.col("sell_note").asc(),
             F.col("contract_note").asc()]
    write_csv_by_account(lines, out, order)
    df = spark.read.schema(PRICE_ORDER_CSV_DDL).option("header", True).csv(out)
    return df.select(*PRICE_ORDER_COLUMNS)


def side_summary(lines: DataFrame) -> DataFrame:
    """Sums per account, security and side; a sum over nothing but NULLs is 0."""
    def total(name: str, dtype: str):
        return F.coalesce(F.sum(name), F.lit(0).cast(dtype)).cast(dtype).alias(name)

    return lines.groupBy("account_id", "code", "line_type").agg(
        total("quantity", "bigint"),
        total("amount", "decimal(38,5)"),
        total("gain", "decimal(38,5)"),
        total("expenses", "decimal(38,6)"),
        total("taxable_gain", "decimal(38,6)"),
    )


def annual_side_summary(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    """Per account, security and side summary of the single-year report, as CSV."""
    summary = side_summary(price_order_lines(spark, root, year))
    out = run_dir(spark, "annual_side_summary") + "/summary"
    summary.write.mode("error").options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(out)
    return spark.read.schema(
        "account_id bigint, code string, line_type string, quantity bigint, amount decimal(38,5), "
        "gain decimal(38,5), expenses decimal(38,6), taxable_gain decimal(38,6)"
    ).option("header", True).csv(out)


__all__ = [
    "annual_grand_total_report",
    "annual_price_order_report",
    "annual_profit_loss_report",
    "annual_side_summary",
    "ledger_profit_loss_report",
    "profit_loss_report_for",
    "profit_loss_report_strict_rules",
]
