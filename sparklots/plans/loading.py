"""Loading broker exports and cash statements into the trade store.

A load commits in a fixed order, each step through a staged folder rename:
quarantined lines, accepted trades, newly registered codes, and last the
audit rows. Readers of the committed store take only audited loads, so a load
stopped midway is invisible, and a rerun refuses every line already loaded.
Every attempt has folders and ids of its own, so none depends on what an
earlier one, idle or stopped, has left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklots.operators.dimensions import new_securities
from sparklots.plans.common import LOAD_DATE, table
from sparklots.schemas import SECURITIES, TRADES, TRADE_COLUMNS
from sparklots.session import run_dir
from sparklots.sources import exports, statements
from sparklots.sources.store import commit_folder
from sparklots.sources.tables import path_exists

AUDIT_DDL = (
    "load_id bigint, account_id bigint, source_file string, rows_read bigint, rows_inserted bigint, "
    "rows_rejected bigint, load_date date"
)
QUARANTINE_DDL = "file_name string, line_no int, account_id bigint, reason string, line string"


class LoadStore:
    """Folders a loader appends to: trades, quarantine, registered codes, audits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def read(self, name: str, schema) -> DataFrame:
        path = self.folder(name)
        if not path_exists(self.spark, path):
            # Without a limit of 0, Spark does not know that it is empty and shuffles what it is joined with.
            return self.spark.createDataFrame([], schema).limit(0)
        df = self.spark.read.schema(schema).parquet(path)
        return df.select(*self.spark.createDataFrame([], schema).columns)

    def audits(self) -> DataFrame:
        return self.read("load_audit", AUDIT_DDL)

    def committed_trades(self) -> DataFrame:
        """Loaded trades of loads that committed their audit row."""
        loaded = self.read("trades", TRADES)
        return loaded.join(self.audits().select("load_id"), ["load_id"], "left_semi").select(*TRADE_COLUMNS)


def load_exports(spark: SparkSession, lines: DataFrame, trades: DataFrame, audit: DataFrame,
                 securities: DataFrame, load_date, store: LoadStore) -> DataFrame:
    """Load waiting export files into ``store``; returns the trades accepted.

    ``trades`` and ``audit`` are the committed store before the load; the
    store's own audited loads count as stored too.
    """
    stored = trades.select(*TRADE_COLUMNS).unionByName(store.committed_trades())
    audits = audit.select("load_id", "source_file").unionByName(store.audits().select("load_id", "source_file"))
    # Files already audited were loaded by an earlier run.
    waiting = lines.join(audits.select(F.col("source_file").alias("file_name")).distinct(), ["file_name"], "left_anti")
    # Ids lie above every id on disk, also those of loads that were never audited.
    on_disk = stored.select("trade_id", "load_id").unionByName(store.read("trades", TRADES).select("trade_id", "load_id"))
    ids = on_disk.agg(F.max("trade_id"), F.max("load_id")).first()
    last_audit = audits.agg(F.max("load_id")).first()[0]
    base_trade = (ids[0] or 0) + 1
    base_load = max(ids[1] or 0, last_audit or 0) + 1
    batch = f"batch={base_load}-{uuid.uuid4().hex}"  # each attempt writes folders of its own

    work = run_dir(spark, "load_exports")
    # The parsed lines feed two branches of the classification; parse them once.
    exports.parse_export_lines(waiting).write.mode("error").parquet(work + "/parsed")
    parsed = spark.read.parquet(work + "/parsed")
    exports.classify_lines(parsed, stored).write.mode("error").parquet(work + "/classified")
    classified = spark.read.parquet(work + "/classified")
    file_ids = exports.number_files(waiting, base_load)
    file_ids.write.mode("error").parquet(work + "/files")
    file_ids = spark.read.parquet(work + "/files")

    rejected = _not_stored(exports.rejected_lines(classified), store.read("quarantine", QUARANTINE_DDL))
    commit_folder(spark, rejected, f"{store.folder('quarantine')}/{batch}")
    accepted = exports.accepted_trades(classified, file_ids, base_trade, load_date)
    commit_folder(spark, accepted, f"{store.folder('trades')}/{batch}")
    loaded = spark.read.schema(TRADES).parquet(f"{store.folder('trades')}/{batch}")
    known = securities.select("code").unionByName(store.read("securities", SECURITIES).select("code"))
    commit_folder(spark, new_securities(loaded, known, load_date), f"{store.folder('securities')}/{batch}")
    audits = exports.file_audit(classified, file_ids, load_date).withColumn("loaded_at", F.current_timestamp())
    commit_folder(spark, audits, f"{store.folder('load_audit')}/{batch}")
    return loaded


def _not_stored(rejects: DataFrame, stored: DataFrame) -> DataFrame:
    """``rejects`` without the lines that an earlier attempt has put aside."""
    line = [c for c in ("file_name", "line_no", "line") if c in rejects.columns]
    return rejects.join(stored.select(*line).distinct(), line, "left_anti").select(*rejects.columns)


def _store_for(spark: SparkSession, job: str) -> LoadStore:
    return LoadStore(spark, run_dir(spark, job))


def _load(spark: SparkSession, root: str, load_date: str, job: str) -> tuple[LoadStore, DataFrame]:
    store = _store_for(spark, job)
    loaded = load_exports(
        spark,
        table(spark, root, "export_lines"),
        table(spark, root, "trades"),
        table(spark, root, "load_audit"),
        table(spark, root, "securities"),
        load_date,
        store,
    )
    return store, loaded


def load_broker_exports(spark: SparkSession, root: str, load_date: str = LOAD_DATE) -> DataFrame:
    """Type, validate and append waiting broker exports without repeating a note."""
    return _load(spark, root, load_date, "load_broker_exports")[1]


def reject_export_lines(spark: SparkSession, root: str, load_date: str = LOAD_DATE) -> DataFrame:
    """Every export line that cannot be loaded, with the first reason that applies."""
    store, _ = _load(spark, root, load_date, "reject_export_lines")
    return store.read("quarantine", QUARANTINE_DDL)


def export_load_audit(spark: SparkSession, root: str, load_date: str = LOAD_DATE) -> DataFrame:
    """One audit row per loaded export file, committed after its trades."""
    store, _ = _load(spark, root, load_date, "export_load_audit")
    return store.audits()


# ---------------------------------------------------------------------------
# Cash statements.
# ---------------------------------------------------------------------------

STATEMENT_TRADES_DDL = (
    "file_name string, line_no int, account_id bigint, trade_date date, contract_note bigint, "
    "side string, quantity bigint, code string, unit_price decimal(16,5), trade_value decimal(16,5)"
)


def load_statements(spark: SparkSession, lines: DataFrame, store: LoadStore) -> DataFrame:
    """Parse statement lines; quarantine rejects; append new contracts to the store.

    A contract already in the statement-trades store (same account and note)
    is not appended again. Returns every accepted contract line of ``lines``.
    """
    work = run_dir(spark, "load_statements") + "/parsed"
    statements.parse_statement_lines(lines).write.mode("error").parquet(work)
    parsed = spark.read.parquet(work)
    existing = store.read("statement_trades", STATEMENT_TRADES_DDL)
    # Each attempt writes folders of its own; what is stored already is left out.
    batch = f"batch={uuid.uuid4().hex}"
    rejects = statements.statement_rejects(parsed)
    put_aside = store.read("statement_rejects", rejects.schema)
    commit_folder(spark, _not_stored(rejects, put_aside), f"{store.folder('statement_rejects')}/{batch}")
    accepted = statements.statement_trades(parsed)
    first_per_note = statements.first_per_note(accepted)
    new = first_per_note.join(existing.select("account_id", "contract_note"), ["account_id", "contract_note"],
                              "left_anti")
    commit_folder(spark, new, f"{store.folder('statement_trades')}/{batch}")
    return accepted


def parse_cash_statements(spark: SparkSession, root: str) -> DataFrame:
    """Share trades extracted from cash-statement contract lines."""
    store = _store_for(spark, "parse_cash_statements")
    return load_statements(spark, table(spark, root, "statement_lines"), store)


def statement_trade_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Statement contracts against the stored trades: missing, mismatched or matching."""
    from sparklots.operators.current import current_trades

    parsed = statements.statement_trades(statements.parse_statement_lines(table(spark, root, "statement_lines")))
    return statements.reconcile(statements.first_per_note(parsed), current_trades(table(spark, root, "trades")))


__all__ = [
    "LoadStore",
    "export_load_audit",
    "load_broker_exports",
    "load_exports",
    "parse_cash_statements",
    "reject_export_lines",
    "statement_trade_reconciliation",
]
