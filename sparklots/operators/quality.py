"""Data-quality checks: constraints, orphans, repeated notes and ledger audits.

Each check returns the offending rows or groups with the reason, so a data
team can fix the store instead of discovering a wrong report later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED = [
    "code", "trade_date", "side", "quantity", "unit_price", "trade_value",
    "brokerage_incl_gst", "contract_note", "source_file", "load_date",
]
MAX_CODE_LENGTH = 25
MAX_SOURCE_FILE_LENGTH = 2000


def violations(trades: DataFrame) -> DataFrame:
    """Rows breaking at least one constraint, with the names of all it breaks."""
    checks: list[Column] = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in REQUIRED]
    checks += [
        F.when(F.char_length("code") > MAX_CODE_LENGTH, F.lit("code_length")),
        F.when(~F.col("side").isin("Buy", "Sell"), F.lit("side_value")),
        F.when(F.col("quantity") < 0, F.lit("negative_quantity")),
        F.when(F.col("unit_price") < 0, F.lit("negative_unit_price")),
        F.when(F.col("trade_value") < 0, F.lit("negative_trade_value")),
        F.when(F.char_length("source_file") > MAX_SOURCE_FILE_LENGTH, F.lit("source_file_length")),
    ]
    return (
        trades.select("trade_id", "account_id", "contract_note", F.array_compact(F.array(*checks)).alias("reasons"))
        .filter(F.size("reasons") > 0)
    )


def _orphans(child: DataFrame, relation: str, child_cols: list[str], parent: DataFrame,
             parent_cols: list[str], missing: Column) -> DataFrame:
    keyed = child.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(child_cols)])
    keyed = keyed.filter(reduce(lambda a, b: a & b, [F.col(f"_k{i}").isNotNull() for i in range(len(child_cols))]))
    parents = parent.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(parent_cols)])
    lost = keyed.join(parents, [f"_k{i}" for i in range(len(child_cols))], "left_anti")
    return lost.groupBy(missing.alias("missing")).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit(relation).alias("relation"), "missing", "row_count"
    )


def orphan_rows(trades: DataFrame, accounts: DataFrame, securities: DataFrame, load_audit: DataFrame,
                ledger: DataFrame) -> DataFrame:
    """References without a parent, one row per relation and missing value."""
    as_text = F.col("_k0").cast("string")
    pair = F.concat_ws("|", F.col("_k0").cast("string"), F.col("_k1").cast("string"))
    sells = trades.filter(F.col("side") == "Sell")
    buys = trades.filter(F.col("side") == "Buy")
    parts = [
        _orphans(trades, "trades.account_id", ["account_id"], accounts, ["account_id"], as_text),
        _orphans(trades, "trades.code", ["code"], securities, ["code"], as_text),
        _orphans(trades, "trades.load_id", ["load_id"], load_audit, ["load_id"], as_text),
        _orphans(load_audit, "load_audit.account_id", ["account_id"], accounts, ["account_id"], as_text),
        _orphans(ledger, "lot_ledger.account_id", ["account_id"], accounts, ["account_id"], as_text),
        _orphans(ledger, "lot_ledger.sell_note", ["account_id", "sell_note"], sells,
                 ["account_id", "contract_note"], pair),
        _orphans(ledger, "lot_ledger.buy_note", ["account_id", "buy_note"], buys,
                 ["account_id", "contract_note"], pair),
    ]
    return reduce(DataFrame.unionByName, parts)


VERSION_COLUMNS = [
    "code", "trade_date", "side", "quantity", "unit_price", "trade_value",
    "brokerage_incl_gst", "gst", "total_value",
]


def duplicate_notes(trades: DataFrame) -> DataFrame:
    """Notes stored more than once per account, and how many distinct versions they have.

    A struct of the value columns is counted distinct; grouping compares NULL
    fields as equal, so two copies with a NULL ``gst`` are one version.
    """
    return (
        trades.groupBy("account_id", "contract_note")
        .agg(
            F.count(F.lit(1)).cast("long").alias("row_count"),
            F.countDistinct(F.struct(*VERSION_COLUMNS)).cast("long").alias("versions"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
            F.array_sort(F.collect_list("trade_id")).alias("trade_ids"),
        )
        .filter(F.col("row_count") > 1)
    )


def _problem(df: DataFrame, name: str, sell_note: Column, buy_note: Column) -> DataFrame:
    return df.select(
        F.lit(name).alias("problem"), "account_id",
        sell_note.cast("long").alias("sell_note"), buy_note.cast("long").alias("buy_note"),
        F.col("row_count").cast("long"),
    )


def ledger_problems(ledger: DataFrame, current: DataFrame) -> DataFrame:
    """Every kind of inconsistency between the stored ledger and the current trades."""
    null = F.lit(None)
    link = ["account_id", "sell_note", "buy_note"]
    copies = (
        ledger.groupBy("account_id", "sell_note", "buy_note", "run_id").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .groupBy(*link).agg(F.sum("n").alias("row_count"))
    )
    rematched = (
        ledger.groupBy("account_id", "sell_note")
        .agg(F.countDistinct("run_id").alias("runs"), F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("runs") > 1)
    )
    sells = current.filter(F.col("side") == "Sell").select(
        "account_id", F.col("contract_note").alias("sell_note"), F.col("unit_price").alias("_sale_price"),
    )
    buys = current.filter(F.col("side") == "Buy").select(
        "account_id", F.col("contract_note").alias("buy_note"), F.col("trade_date").alias("_buy_date"),
        F.col("quantity").alias("_buy_quantity"),
    )
    per_sale = ledger.groupBy("account_id", "sell_note").agg(F.count(F.lit(1)).alias("row_count"))
    unknown_sale = per_sale.join(sells, ["account_id", "sell_note"], "left_anti")
    price_mismatch = (
        ledger.join(sells, ["account_id", "sell_note"])
        .filter(F.col("sell_price") != F.col("_sale_price"))
        .groupBy("account_id", "sell_note").agg(F.count(F.lit(1)).alias("row_count"))
    )
    per_lot = ledger.groupBy("account_id", "buy_note").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("quantity").alias("_used")
    )
    unknown_buy = per_lot.join(buys, ["account_id", "buy_note"], "left_anti")
    over_used = per_lot.join(buys, ["account_id", "buy_note"]).filter(F.col("_used") > F.col("_buy_quantity"))
    after_sale = (
        ledger.join(buys, ["account_id", "buy_note"])
        .filter(F.col("_buy_date") > F.col("sell_date"))
        .groupBy(*link).agg(F.count(F.lit(1)).alias("row_count"))
    )
    parts = [
        _problem(copies, "repeated_row", F.col("sell_note"), F.col("buy_note")),
        _problem(rematched, "rematched_sale", F.col("sell_note"), null),
        _problem(unknown_sale, "unknown_sale", F.col("sell_note"), null),
        _problem(unknown_buy, "unknown_buy", null, F.col("buy_note")),
        _problem(after_sale, "buy_after_sale", F.col("sell_note"), F.col("buy_note")),
        _problem(over_used, "over_allocated_lot", null, F.col("buy_note")),
        _problem(price_mismatch, "sell_price_mismatch", F.col("sell_note"), null),
    ]
    return reduce(DataFrame.unionByName, parts)
