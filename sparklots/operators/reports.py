"""Assembly of the yearly profit-and-loss report.

A report for tax year ``Y`` has, per account:

* one sale line per sale of the report window (``line_order`` 0),
* one lot line per allocation of those sales (``line_order`` 1),
* one totals line per security (``line_order`` 3),
* optionally one grand-total line per account (``line_order`` 4, ``code`` NULL).

Totals are computed from the sale and lot lines only, so a grand total never
counts a security total a second time.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sparklots.functions.dates import in_window
from sparklots.functions.money import fee_of
from sparklots.operators.current import sales
from sparklots.rules import DEFAULT_RULES, Rules
from sparklots.schemas import REPORT_COLUMNS
from sparklots.session import run_dir

SALE, LOT, TOTALS, GRAND = "Sell", "Buy", "Totals", "Grand Totals"


def _zero(dtype: str) -> Column:
    return F.lit(Decimal(0) if dtype.startswith("decimal") else 0).cast(dtype)


def _typed(df: DataFrame) -> DataFrame:
    types = {
        "account_id": "bigint", "code": "string", "trade_date": "date", "line_type": "string",
        "line_order": "int", "net_qty": "bigint", "sell_qty": "bigint", "buy_qty": "bigint",
        "unit_price": "decimal(16,5)", "amount": "decimal(38,5)", "contract_note": "bigint",
        "sell_note": "bigint", "days_held": "int", "gain": "decimal(38,5)",
        "expenses": "decimal(38,6)", "taxable_gain": "decimal(38,6)",
        "total_expenses": "decimal(38,6)", "total_gain": "decimal(38,6)",
        "total_taxable_gain": "decimal(38,6)",
    }
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in REPORT_COLUMNS])


def sale_lines(current: DataFrame, year: int, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One line per sale of the report window: negative quantity and amount, its whole fee."""
    rows = sales(current).filter(in_window(F.col("trade_date"), year, rules))
    return _typed(
        rows.select(
            "account_id",
            "code",
            "trade_date",
            F.lit(SALE).alias("line_type"),
            F.lit(0).alias("line_order"),
            _zero("bigint").alias("net_qty"),
            (-F.col("quantity")).alias("sell_qty"),
            _zero("bigint").alias("buy_qty"),
            "unit_price",
            (-(F.col("quantity").cast("decimal(20,0)") * F.col("unit_price"))).alias("amount"),
            "contract_note",
            F.col("contract_note").alias("sell_note"),
            _zero("int").alias("days_held"),
            _zero("decimal(38,5)").alias("gain"),
            fee_of(F.col("brokerage_incl_gst"), F.col("gst"), rules).alias("expenses"),
            _zero("decimal(38,6)").alias("taxable_gain"),
            _zero("decimal(38,6)").alias("total_expenses"),
            _zero("decimal(38,6)").alias("total_gain"),
            _zero("decimal(38,6)").alias("total_taxable_gain"),
        )
    )


def lot_lines(priced: DataFrame, year: int | None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One line per priced allocation of a sale in the report window of ``year``.

    With ``year=None`` every row becomes a line (the caller already kept the
    allocations of reported sales).
    """
    rows = priced if year is None else priced.filter(in_window(F.col("sell_date"), year, rules))
    return _typed(
        rows.select(
            "account_id",
            "code",
            F.col("buy_date").alias("trade_date"),
            F.lit(LOT).alias("line_type"),
            F.lit(1).alias("line_order"),
            _zero("bigint").alias("net_qty"),
            _zero("bigint").alias("sell_qty"),
            F.col("quantity").alias("buy_qty"),
            F.col("buy_price").alias("unit_price"),
            F.col("cost").alias("amount"),
            F.col("buy_note").alias("contract_note"),
            "sell_note",
            "days_held",
            "gain",
            "expenses",
            "taxable_gain",
            _zero("decimal(38,6)").alias("total_expenses"),
            _zero("decimal(38,6)").alias("total_gain"),
            _zero("decimal(38,6)").alias("total_taxable_gain"),
        )
    )


def profit_loss_lines(sale_rows: DataFrame, lot_rows: DataFrame) -> DataFrame:
    """Sale lines and lot lines, union all (two equal allocations both survive)."""
    return sale_rows.unionByName(lot_rows)


def _summary(lines: DataFrame, keys: list[str], code: Column, line_type: str, line_order: int,
             grand: bool) -> DataFrame:
    sell_qty = F.sum("sell_qty")
    buy_qty = F.sum("buy_qty")
    expenses = F.sum("expenses")
    gain = F.sum("gain")
    taxable_gain = F.sum("taxable_gain")
    zero6 = _zero("decimal(38,6)")
    agg = lines.groupBy(*keys).agg(
        F.min("trade_date").alias("trade_date"),
        sell_qty.alias("sell_qty"),
        buy_qty.alias("buy_qty"),
        expenses.alias("_expenses"),
        gain.alias("_gain"),
        taxable_gain.alias("_taxable_gain"),
    )
    return _typed(
        agg.select(
            "account_id",
            code.alias("code"),
            "trade_date",
            F.lit(line_type).alias("line_type"),
            F.lit(line_order).alias("line_order"),
            (F.col("sell_qty") + F.col("buy_qty")).alias("net_qty"),
            "sell_qty",
            "buy_qty",
            _zero("decimal(16,5)").alias("unit_price"),
            _zero("decimal(38,5)").alias("amount"),
            _zero("bigint").alias("contract_note"),
            F.lit(None).cast("bigint").alias("sell_note"),
            _zero("int").alias("days_held"),
            (F.col("_gain") if grand else _zero("decimal(38,5)")).alias("gain"),
            (F.col("_expenses") if grand else zero6).alias("expenses"),
            (F.coalesce("_taxable_gain", zero6) if grand else zero6).alias("taxable_gain"),
            F.col("_expenses").alias("total_expenses"),
            F.col("_gain").alias("total_gain"),
            F.coalesce("_taxable_gain", zero6).alias("total_taxable_gain"),
        )
    )


def security_totals(lines: DataFrame) -> DataFrame:
    """One totals line per ``(account_id, code)`` of the sale and lot lines."""
    return _summary(lines, ["account_id", "code"], F.col("code"), TOTALS, 3, grand=False)


def grand_totals(lines: DataFrame) -> DataFrame:
    """One grand-total line per account, summing its sale and lot lines only."""
    return _summary(lines, ["account_id"], F.lit(None).cast("string"), GRAND, 4, grand=True)


def profit_loss_report(lines: DataFrame, with_grand_total: bool = False) -> DataFrame:
    report = lines.unionByName(security_totals(lines))
    if with_grand_total:
        report = report.unionByName(grand_totals(lines))
    return report


def report_order() -> list[Column]:
    """Code (grand totals last), line order, date descending, then the notes."""
    return [
        F.col("code").asc_nulls_last(),
        F.col("line_order").asc(),
        F.col("trade_date").desc(),
        F.col("sell_note").asc_nulls_last(),
        F.col("contract_note").asc(),
    ]


def _numbered_by_account(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append ``index``, each row's place among its account's rows in this task."""
    last, seen = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        runs = pc.run_end_encode(batch.column("account_id"))
        ends, accounts = runs.run_ends.to_numpy(), runs.values
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        if accounts[0].as_py() == last:
            starts[0] = -seen
        index = np.arange(batch.num_rows) - np.repeat(starts, np.diff(ends, prepend=0))
        last, seen = accounts[-1].as_py(), int(index[-1]) + 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(index)], [*batch.schema.names, "index"])


def number_rows(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``index``, the 0-based place of a row among its account's rows in ``order``.

    Rows are put in order across all tasks, so an account of any size is numbered
    by as many tasks as its rows fill. Each task numbers what it has. Only an
    account that goes on from one task to the next needs the number of its
    earlier rows added, and there are fewer of these than tasks.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, "numbered_rows")
    ordered = (
        df.repartitionByRange("account_id", *order)
        .sortWithinPartitions("account_id", *order)
        .withColumn("_task", F.spark_partition_id())
    )
    schema = StructType([*ordered.schema.fields, StructField("index", LongType())])
    # Written once: another run could draw the limits between tasks elsewhere.
    ordered.mapInArrow(_numbered_by_account, schema).write.parquet(path)
    numbered = spark.read.schema(schema).parquet(path)
    rows = F.max("index") + 1
    earlier = Window.partitionBy("account_id").orderBy("_task")
    continued = (
        numbered.groupBy("account_id", "_task").agg(rows.alias("_rows"))
        .withColumn("_before", F.sum("_rows").over(earlier) - F.col("_rows"))
        .filter(F.col("_before") > 0)
        .drop("_rows")
    )
    index = F.col("index") + F.coalesce("_before", F.lit(0))
    return (
        numbered.join(F.broadcast(continued), ["account_id", "_task"], "left")
        .withColumn("index", index)
        .drop("_task", "_before")
    )


def write_csv_by_account(df: DataFrame, path: str, order: list[Column] | None = None) -> None:
    """Write CSV with a header, ISO dates and a 0-based index within each account.

    There is no file per account, which would mean millions of small files on a
    large platform. A very large account may fill several files; ``index`` gives
    the order of its rows.
    """
    indexed = number_rows(df, order or report_order())
    columns = ["account_id", "index"] + [c for c in df.columns if c != "account_id"]
    (
        indexed.select(*columns)
        .write.mode("error")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)  # codes are kept exactly
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
