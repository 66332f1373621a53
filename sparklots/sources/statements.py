"""Cash-account statements: extract share trades from contract lines.

Statement lines are positional CSV: ``date (dd/MM/yyyy), reference, details,
debit, credit`` and sometimes a balance. A reference ``C<note>`` marks a
contract whose details read ``B|S quantity code @ price``; the debit is the
cash paid for a buy and the credit the cash received for a sale. Other
references (deposits, withdrawals, dividends, interest) are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATEMENT_DATE = "dd/MM/yyyy"
SIDE_LETTERS = {"B": "Buy", "S": "Sell"}
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHOLE = r"^[+-]?[0-9]+$"

COLUMNS = [
    "file_name", "line_no", "account_id", "trade_date", "contract_note", "side", "quantity",
    "code", "unit_price", "trade_value",
]


def parse_statement_lines(lines: DataFrame) -> DataFrame:
    """Typed contract lines of statements, with ``reason`` set on malformed ones.

    Lines repeating a ``(file_name, line_no)`` count once; when their text
    differs, the smallest text is kept, so the choice never depends on the
    partitioning. Fields are trimmed; details split on runs of white space.
    """
    rows = (
        lines.groupBy("file_name", "line_no")
        .agg(F.min(F.struct("line", "account_id")).alias("_first"))
        .select("file_name", "line_no", "_first.line", "_first.account_id")
        .withColumn("_f", F.split("line", ","))
    )
    field = [F.trim(F.get(F.col("_f"), i)) for i in range(5)]
    rows = rows.select(
        "file_name", "line_no", "account_id",
        field[0].alias("_date"), field[1].alias("_ref"), field[2].alias("_details"),
        field[3].alias("_debit"), field[4].alias("_credit"),
    ).filter(F.col("_ref").startswith("C"))
    tokens = F.split(F.coalesce(F.col("_details"), F.lit("")), r"\s+")
    tokens = F.filter(tokens, lambda t: F.length(t) > 0)
    rows = rows.withColumn("_tok", tokens)
    letter = F.get(F.col("_tok"), 0)
    side = F.when(letter == "B", F.lit(SIDE_LETTERS["B"])).when(letter == "S", F.lit(SIDE_LETTERS["S"]))
    quantity_text = F.get(F.col("_tok"), 1)
    price_text = F.get(F.col("_tok"), 4)
    note_text = F.substring(F.col("_ref"), 2, 2147483647)
    quantity = F.when(quantity_text.rlike(WHOLE), quantity_text.try_cast("long"))
    price = F.when(price_text.rlike(NUMBER), price_text.try_cast("decimal(16,5)"))
    note = F.when(note_text.rlike(WHOLE), note_text.try_cast("long"))
    trade_date = F.when(
        F.col("_date").rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(F.col("_date"), STATEMENT_DATE)
    )
    cash_text = F.when(side == "Buy", F.col("_debit")).otherwise(F.col("_credit"))
    cash = F.when(cash_text.rlike(NUMBER), cash_text.try_cast("decimal(16,5)"))
    typed = rows.select(
        "file_name", "line_no", "account_id",
        trade_date.alias("trade_date"),
        note.alias("contract_note"),
        side.alias("side"),
        quantity.alias("quantity"),
        F.get(F.col("_tok"), 2).alias("code"),
        price.alias("unit_price"),
        F.coalesce(cash, (quantity.cast("decimal(20,0)") * price).cast("decimal(16,5)")).alias("trade_value"),
        F.size("_tok").alias("_ntok"),
    )
    reason = (
        F.when(F.col("trade_date").isNull(), F.lit("bad_date"))
        .when(F.col("side").isNull(), F.lit("bad_side"))
        .when(F.col("_ntok") < 5, F.lit("too_few_tokens"))
        .when(F.col("quantity").isNull() | F.col("unit_price").isNull() | F.col("contract_note").isNull(),
              F.lit("bad_number"))
    )
    return typed.withColumn("reason", reason).drop("_ntok")


def statement_trades(parsed: DataFrame) -> DataFrame:
    """Accepted contract lines in the statement-trades columns."""
    return parsed.filter(F.col("reason").isNull()).select(*COLUMNS)


def statement_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "account_id", "reason")


def first_per_note(rows: DataFrame) -> DataFrame:
    """One row per ``(account_id, contract_note)``: the lowest file name, then line.

    The minimum of a struct led by ``(file_name, line_no)`` picks the whole row
    in one grouped aggregation.
    """
    rest = [c for c in COLUMNS if c not in ("account_id", "contract_note", "file_name", "line_no")]
    picked = rows.groupBy("account_id", "contract_note").agg(
        F.min(F.struct("file_name", "line_no", *rest)).alias("_row")
    )
    return picked.select(
        "account_id", "contract_note", *[F.col(f"_row.{c}").alias(c) for c in ["file_name", "line_no", *rest]]
    ).select(*COLUMNS)


def reconcile(statement_rows: DataFrame, current: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Status of every statement contract against the current trades."""
    trades = current.select(
        "account_id", "contract_note",
        F.col("side").alias("_side"), F.col("code").alias("_code"), F.col("quantity").alias("_quantity"),
        F.col("unit_price").alias("_price"), F.col("total_value").alias("_total"),
        F.lit(True).alias("_found"),
    )
    joined = statement_rows.join(trades, ["account_id", "contract_note"], "left")
    differs = (
        (F.col("side") != F.col("_side"))
        | (F.col("code") != F.col("_code"))
        | (F.col("quantity") != F.col("_quantity"))
        | (F.col("unit_price") != F.col("_price"))
        | (F.abs(F.col("_total") - F.col("trade_value")) > F.lit(tolerance).cast("decimal(10,5)"))
    )
    status = (
        F.when(F.col("_found").isNull(), F.lit("missing_trade"))
        .when(F.coalesce(differs, F.lit(True)), F.lit("mismatch"))
        .otherwise(F.lit("match"))
    )
    return joined.select(
        "account_id", "contract_note", "file_name", "line_no", status.alias("status"),
        F.col("trade_value").alias("statement_value"), F.col("_total").alias("trade_value"),
    )
