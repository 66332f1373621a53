"""The yearly job on one lasting store: load files, match the year's sales, report.

Everything a run adds (accepted trades, quarantined lines, newly registered
codes, load audits and ledger links) becomes visible at once when the run is
complete. A run that is stopped leaves the store as it was, so starting it again
gives the store of one clean run; a run that finds nothing new adds nothing; and
the next year's run starts from the trades and the ledger that earlier runs left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklots.functions.dates import in_window, report_window
from sparklots.operators.current import BUY, current_trades, matchable_trades
from sparklots.operators.ledger import clean_ledger, with_ledger_use
from sparklots.operators.price_bands import heavy_keys
from sparklots.operators.reports import write_csv_by_account
from sparklots.plans.common import INCREMENTAL_YEAR, LOAD_DATE, table
from sparklots.plans.ledger_runs import append_run, year_links
from sparklots.plans.loading import LoadStore, load_exports
from sparklots.plans.reports import ledger_report, read_report_csv, with_grand_total_types
from sparklots.rules import DEFAULT_RULES
from sparklots.schemas import LOAD_AUDIT, LOT_LEDGER, SECURITIES, TRADES
from sparklots.session import run_dir
from sparklots.sources.run_store import RunStore

# What matching and the report read of a trade.
_MATCHED_COLUMNS = [
    "account_id", "code", "trade_date", "side", "quantity", "unit_price",
    "brokerage_incl_gst", "gst", "contract_note",
    "ledger_used", "ledger_linked",
]


def extend_store(store: RunStore, lines: DataFrame, year: int, load_date) -> DataFrame:
    """Add one run to ``store``: load the files in ``lines`` and match sales up to 1 July ``year``.

    Returns the current trades that the report of ``year`` reads: all purchases and
    the year's sales, together with sales that had no links. They are written once,
    with their use by the ledger, as matching and report read them several times.
    """
    spark = store.spark
    work = run_dir(spark, "tax_run")
    run = store.new_run()
    loads = LoadStore(spark, run)
    trades, ledger = store.read("trades", TRADES), store.read("lot_ledger", LOT_LEDGER)
    loaded = load_exports(
        spark, lines, trades, store.read("load_audit", LOAD_AUDIT), store.read("securities", SECURITIES),
        load_date, loads,
    )
    extended = current_trades(trades.unionByName(loaded.select(*trades.columns)))
    # The ledger's use joins the trades where their notes have been brought together already.
    known = matchable_trades(with_ledger_use(extended, clean_ledger(ledger)))
    of_the_year = in_window(F.col("trade_date"), year, DEFAULT_RULES)
    needed = (F.col("side") == BUY) | F.col("ledger_linked").isNull() | of_the_year
    known.filter(needed).select(*_MATCHED_COLUMNS).write.mode("error").parquet(f"{work}/current")
    current = spark.read.parquet(f"{work}/current")

    last_day = report_window(year, DEFAULT_RULES)[1]
    run_id = (ledger.agg(F.max("run_id")).first()[0] or 0) + 1
    links = year_links(current, None, year, last_day=last_day, heavy=heavy_keys(current))
    append_run(links, f"{run}/lot_ledger", run_id)
    linked = not spark.read.schema(LOT_LEDGER).parquet(f"{run}/lot_ledger").isEmpty()
    if linked or not loads.audits().isEmpty():
        store.publish(run)
    else:
        store.discard(run)
    return current


def run_tax_year(spark: SparkSession, root: str, year: int = INCREMENTAL_YEAR, load_date: str = LOAD_DATE,
                 store: str | None = None) -> DataFrame:
    """Load the waiting export files, match the year's sales and report the year.

    ``root`` holds the tables the store starts from and the waiting
    ``export_lines``. ``store`` is the folder that keeps what runs add; give the
    same one every year. Without one, the run gets a folder of its own. The
    report is also written as CSV.
    """
    runs = RunStore(spark, store or run_dir(spark, "tax_store"), root)
    current = extend_store(runs, table(spark, root, "export_lines"), year, load_date)
    report = ledger_report(current, runs.read("lot_ledger", LOT_LEDGER), year, with_grand_total=True)
    out = run_dir(spark, "run_tax_year") + "/report"
    write_csv_by_account(report, out)
    return with_grand_total_types(read_report_csv(spark, out))
