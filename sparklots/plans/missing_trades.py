"""Jobs on trades that the store lacks: adding them from cash statements, and finding purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklots.operators import lots as lot_ops
from sparklots.operators import missing_purchases
from sparklots.operators.current import current_trades, matchable_trades
from sparklots.operators.price_bands import heavy_keys
from sparklots.plans.common import LOAD_DATE, current, stored_match, table
from sparklots.plans.loading import load_broker_exports
from sparklots.plans.outcomes import compare_versions, totals_by_key
from sparklots.schemas import LOAD_AUDIT, TRADES
from sparklots.session import run_dir
from sparklots.sources import exports, statements
from sparklots.sources.run_store import RunStore

MEASURES = {"sold": "bigint", "unmatched": "bigint", "gain": "decimal(38,5)", "taxable_gain": "decimal(38,6)"}


def statement_only_trades(parsed: DataFrame, trades: DataFrame) -> DataFrame:
    """Contracts of parsed statement lines whose account and note no stored trade has, each once."""
    contracts = statements.statement_trades(parsed).filter(F.col("quantity") > 0)
    return statements.first_per_note(contracts).join(trades, ["account_id", "contract_note"], "left_anti")


def _as_trades(contracts: DataFrame, files: DataFrame, first_id: int, load_date) -> DataFrame:
    """Statement contracts in the trade store's columns.

    A statement shows the cash that moved; what it exceeds the shares' value by
    (for a sale: falls short of it) is brokerage.
    """
    value = (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(16,5)")
    fee = F.when(F.col("side") == "Buy", F.col("trade_value") - value).otherwise(value - F.col("trade_value"))
    rows = contracts.join(files.select("file_name", "load_id"), "file_name").withColumns({
        "trade_id": F.lit(first_id) + F.monotonically_increasing_id(),
        "company": F.lit(None).cast("string"),
        "brokerage_incl_gst": F.coalesce(F.greatest(fee, F.lit(0)), F.lit(0)),
        "gst": F.lit(0),
        "total_value": F.col("trade_value"),
        "trade_value": value,
        "source_file": F.col("file_name"),
        "load_date": F.lit(load_date),
    })
    return rows.select(*[F.col(field.name).cast(field.dataType) for field in TRADES.fields])


def store_statement_trades(store: RunStore, lines: DataFrame, load_date) -> tuple[DataFrame, DataFrame]:
    """Add to ``store`` the trades that only the statements in ``lines`` have.

    Returns the trades stored before and those added. They become visible as one
    run, together with an audit row for each file and the malformed contract
    lines (table ``statement_rejects``: file_name, line_no, account_id, reason).
    A stopped run leaves nothing, and one with nothing to add stores nothing.
    """
    spark, work = store.spark, run_dir(store.spark, "statement_trades")
    trades, audits = store.read("trades", TRADES), store.read("load_audit", LOAD_AUDIT)
    statements.parse_statement_lines(lines).write.parquet(f"{work}/parsed")
    parsed = spark.read.parquet(f"{work}/parsed")
    statement_only_trades(parsed, trades).write.parquet(f"{work}/contracts")
    contracts = spark.read.parquet(f"{work}/contracts")
    last_trade, last_load = trades.agg(F.max("trade_id"), F.max("load_id")).first()
    last_audit = audits.agg(F.max("load_id")).first()[0]
    exports.number_files(contracts, max(last_load or 0, last_audit or 0) + 1).write.parquet(f"{work}/files")
    files = spark.read.parquet(f"{work}/files")
    _as_trades(contracts, files, (last_trade or 0) + 1, load_date).write.parquet(f"{work}/added")
    added = spark.read.schema(TRADES).parquet(f"{work}/added")
    rejects = statements.statement_rejects(parsed)
    known = store.read("statement_rejects", rejects.schema)
    rejects.join(known, ["file_name", "line_no"], "left_anti").select(*rejects.columns).write.parquet(f"{work}/rejects")
    rejects = spark.read.schema(rejects.schema).parquet(f"{work}/rejects")
    if not added.isEmpty() or not rejects.isEmpty():
        run = store.new_run()
        added.write.parquet(f"{run}/trades")
        rejects.write.parquet(f"{run}/statement_rejects")
        read = parsed.groupBy("file_name").agg(F.count("*").alias("rows_read"))
        added.groupBy("load_id", F.col("source_file").alias("file_name")).agg(
            F.min("account_id").alias("account_id"), F.count("*").alias("rows_inserted")
        ).join(read, "file_name").select(
            "load_id", "account_id", F.col("file_name").alias("source_file"), "rows_read", "rows_inserted",
            F.lit(load_date).cast("date").alias("load_date"), F.current_timestamp().alias("loaded_at"),
        ).write.parquet(f"{run}/load_audit")
        store.publish(run)
    return trades, added


def years_changed_by(trades: DataFrame, added: DataFrame) -> DataFrame:
    """Tax years of accounts whose totals differ once ``added`` trades join the stored ``trades``.

    Only accounts with an added trade are matched, and of these only the
    securities with one a second time: others cannot change.
    """
    keys = added.select("account_id", "code").distinct()
    accounts = keys.select("account_id").distinct()
    stored = current_trades(trades.join(accounts, ["account_id"], "left_semi"))
    extended = stored.unionByName(added).join(keys, ["account_id", "code"], "left_semi")
    heavy = heavy_keys(trades)
    before, changed = (totals_by_key(version, "add_statement_trades", heavy) for version in (stored, extended))
    after = before.join(keys, ["account_id", "code"], "left_anti").unionByName(changed)
    compared = compare_versions({"before": before, "after": after}, MEASURES)
    differs = [F.col(f"{name}_before") != F.col(f"{name}_after") for name in MEASURES]
    return compared.filter(differs[0] | differs[1] | differs[2] | differs[3])


def add_statement_trades(spark: SparkSession, root: str, load_date: str = LOAD_DATE,
                         store: str | None = None) -> DataFrame:
    """Add trades known only from cash statements, and list the tax years that change.

    ``store`` is the folder that keeps what runs add to the tables under ``root``;
    without one, the run gets a folder of its own.
    """
    runs = RunStore(spark, store or run_dir(spark, "statement_store"), root)
    return years_changed_by(*store_statement_trades(runs, table(spark, root, "statement_lines"), load_date))


def find_missing_purchases(spark: SparkSession, root: str) -> DataFrame:
    """For holdings that sold more than they bought, where the missing purchases may be."""
    trades = table(spark, root, "trades")
    details, sales = stored_match(spark, root, job="find_missing_purchases")
    parsed = statements.parse_statement_lines(table(spark, root, "statement_lines"))
    return missing_purchases.find_missing_purchases(
        lot_ops.oversold_from_summaries(sales),
        current(spark, root),
        trades,
        load_broker_exports(spark, root),
        statement_only_trades(parsed, trades),
        lot_ops.open_lots(matchable_trades(current(spark, root)), details),
    )
