"""Broker export files: parse, validate and type their lines, as Spark expressions.

The files arrive as rows of ``export_lines`` (``file_name, line_no,
account_id, line``). Each file starts with the 11-field header
``Code,Company,Date,Type,Quantity,Unit Price ($),Trade Value ($),
Brokerage+GST ($),GST ($),Contract Note,Total Value ($)`` and comes in one of
two dialects: every field quoted with ``dd/MM/yyyy`` dates, or unquoted with
``d-M-yyyy`` dates. Sales carry negative quantity and values.

Splitting, unquoting, validation and typing are all built-in column
expressions, so a billion lines parse inside whole-stage code generation
without a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklots.functions.dates import parse_date, parse_day_first

EXPORT_FIELDS = [
    "code", "company", "date", "side", "quantity", "unit_price", "trade_value",
    "brokerage_incl_gst", "gst", "contract_note", "total_value",
]
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Reasons a line is refused, in the order they are tested.
REASONS = [
    "field_count", "empty_code", "bad_date", "bad_side", "bad_quantity", "bad_number",
    "already_loaded", "repeated_note",
]


def split_fields(line: Column) -> Column:
    """The fields of a CSV line, still quoted; a comma inside double quotes does not separate.

    The line is cut at its quotes. Counted from the end, every other piece lies
    outside them, and only commas there become line feeds, which no line contains.
    The work grows with the length of the line, however many quotes it has.
    """
    pieces = F.transform(
        F.reverse(F.split(line, '"')),
        lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit("\n"))).otherwise(piece),
    )
    return F.split(F.array_join(F.reverse(pieces), '"'), "\n")


def unquote(field: Column) -> Column:
    """A CSV field without its enclosing double quotes, doubled quotes undone."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 2147483647), r'"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def _number(text: Column, dtype: str) -> Column:
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast(dtype))


def parse_export_lines(lines: DataFrame, date_format: str | None = None) -> DataFrame:
    """Typed fields and the first failing format check of every data line.

    Dates are day-first unless ``date_format`` names another form (see
    :func:`~sparklots.functions.dates.parse_date`).

    Keeps ``file_name, line_no, account_id, line``; drops line 1 of each file
    (the header) and empty lines; identical repeated lines count once.
    Adds the typed trade columns and ``format_error`` (NULL when the line is
    well formed).
    """
    rows = (
        lines.dropDuplicates(["file_name", "line_no", "account_id", "line"])
        .filter((F.col("line_no") != 1) & (F.length("line") > 0))
        .withColumn("_fields", split_fields(F.col("line")))
    )
    field = {name: unquote(F.get(F.col("_fields"), i)) for i, name in enumerate(EXPORT_FIELDS)}
    rows = rows.select(
        "file_name", "line_no", "account_id", "line",
        F.size("_fields").alias("_n"),
        *[field[name].alias(f"_{name}") for name in EXPORT_FIELDS],
    )
    trade_date = parse_date(F.col("_date"), date_format) if date_format else parse_day_first(F.col("_date"))
    quantity = F.when(F.col("_quantity").rlike(WHOLE_NUMBER), F.col("_quantity").try_cast("long"))
    typed = rows.select(
        "file_name", "line_no", "account_id", "line", "_n", "_code", "_side",
        F.col("_code").alias("code"),
        F.col("_company").alias("company"),
        trade_date.alias("trade_date"),
        F.col("_side").alias("side"),
        quantity.alias("quantity"),
        _number(F.col("_unit_price"), "decimal(16,5)").alias("unit_price"),
        _number(F.col("_trade_value"), "decimal(16,5)").alias("trade_value"),
        _number(F.col("_brokerage_incl_gst"), "decimal(16,4)").alias("brokerage_incl_gst"),
        _number(F.col("_gst"), "decimal(16,4)").alias("gst"),
        F.when(F.col("_contract_note").rlike(WHOLE_NUMBER), F.col("_contract_note").try_cast("long")).alias(
            "contract_note"
        ),
        _number(F.col("_total_value"), "decimal(16,5)").alias("total_value"),
    )
    numbers_ok = (
        F.col("unit_price").isNotNull() & F.col("trade_value").isNotNull()
        & F.col("brokerage_incl_gst").isNotNull() & F.col("gst").isNotNull()
        & F.col("contract_note").isNotNull() & F.col("total_value").isNotNull()
    )
    error = (
        F.when(F.col("_n") != len(EXPORT_FIELDS), F.lit("field_count"))
        .when(F.coalesce(F.length("_code"), F.lit(0)) == 0, F.lit("empty_code"))
        .when(F.col("trade_date").isNull(), F.lit("bad_date"))
        .when(~F.col("_side").isin("Buy", "Sell"), F.lit("bad_side"))
        .when(F.col("quantity").isNull() | (F.col("quantity") == 0), F.lit("bad_quantity"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    return typed.withColumn("format_error", error).drop("_n", "_code", "_side")


def classify_lines(parsed: DataFrame, stored_trades: DataFrame) -> DataFrame:
    """Add ``reason``: the first check a line fails, NULL for lines to load.

    A well-formed line is refused when its ``(account_id, contract_note)`` is
    already stored, or when an earlier well-formed line (by file name, then
    line number) carries the same note. The lines are brought together by note
    once, for both checks.
    """
    note = ["account_id", "contract_note"]
    # Only the waiting lines' notes matter; the rest of the store is dropped before anything is grouped.
    stored = (
        stored_trades.select(*note).join(parsed.select(*note), note, "left_semi")
        .distinct().withColumn("_stored", F.lit(True))
    )
    well_formed_first = Window.partitionBy(*note).orderBy(
        F.col("format_error").isNotNull(), "file_name", "line_no", "line"
    )
    flagged = parsed.join(stored, note, "left").withColumn("_place", F.rank().over(well_formed_first))
    repeated = (F.col("_place") > 1) & F.col("account_id").isNotNull()
    reason = (
        F.when(F.col("format_error").isNotNull(), F.col("format_error"))
        .when(F.col("_stored").isNotNull(), F.lit("already_loaded"))
        .when(repeated, F.lit("repeated_note"))
    )
    return flagged.withColumn("reason", reason).drop("_stored", "_place")


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The quarantine: every refused line with its reason and raw text."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "account_id", "reason", "line"
    )


def normalize_signs(df: DataFrame, whole_dollars: bool = False) -> DataFrame:
    """Quantity, trade value and total value made positive; the side keeps the direction.

    ``whole_dollars=True`` also truncates both values to whole dollars, as some
    older loads stored them.
    """
    def value(name: str) -> Column:
        positive = F.abs(F.col(name))
        if whole_dollars:
            positive = F.floor(positive)
        return positive.cast("decimal(16,5)").alias(name)

    others = [c for c in df.columns if c not in ("quantity", "trade_value", "total_value")]
    out = df.select(*others, F.abs("quantity").cast("long").alias("quantity"), value("trade_value"),
                    value("total_value"))
    return out.select(*df.columns)


def accepted_trades(classified: DataFrame, file_ids: DataFrame, base_trade_id: int, load_date) -> DataFrame:
    """Accepted lines in the trade store's columns, with new trade and load ids.

    ``file_ids`` maps ``file_name`` to ``file_index`` (0, 1, ...). A line's
    trade id is ``base_trade_id + file_index * 2**33 + position``, its position
    among the file's accepted lines: unique while a file has fewer than 8
    billion lines, and the same on every rerun.
    """
    ids = file_ids.select("file_name", "file_index", "load_id")
    in_file = Window.partitionBy("file_name").orderBy("line_no", "line")
    rows = (
        normalize_signs(classified.filter(F.col("reason").isNull()))
        .join(ids, ["file_name"])
        .withColumn("_position", F.row_number().over(in_file))
    )
    return rows.select(
        (F.lit(base_trade_id) + F.col("file_index") * F.lit(1 << 33) + F.col("_position")).cast("long").alias(
            "trade_id"
        ),
        "account_id",
        "code",
        "company",
        "trade_date",
        "side",
        "quantity",
        "unit_price",
        "trade_value",
        "brokerage_incl_gst",
        "gst",
        "contract_note",
        "total_value",
        F.col("file_name").alias("source_file"),
        F.col("load_id").cast("long"),
        F.lit(load_date).cast("date").alias("load_date"),
    )


def file_audit(classified: DataFrame, file_ids: DataFrame, load_date) -> DataFrame:
    """One audit row per file: lines read, rows inserted and rows refused."""
    per_file = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("rows_read"),
        F.count(F.when(F.col("reason").isNull(), 1)).cast("long").alias("rows_inserted"),
    )
    return file_ids.join(per_file, ["file_name"], "left").select(
        F.col("load_id").cast("long"),
        F.col("account_id").cast("long"),
        F.col("file_name").alias("source_file"),
        F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce("rows_inserted", F.lit(0)).cast("long").alias("rows_inserted"),
        (F.coalesce("rows_read", F.lit(0)) - F.coalesce("rows_inserted", F.lit(0))).cast("long").alias(
            "rows_rejected"
        ),
        F.lit(load_date).cast("date").alias("load_date"),
    )


def number_files(lines: DataFrame, base_load_id: int) -> DataFrame:
    """``file_name, account_id, file_index, load_id`` for every file, in name order.

    The distinct file list is numbered with ``zipWithIndex`` over a sorted,
    range-partitioned RDD: order-preserving and distributed, and only file
    names (one row per file, not per line) pass through it.
    """
    spark = lines.sparkSession
    files = lines.groupBy("file_name").agg(F.min("account_id").alias("account_id")).orderBy("file_name")
    numbered = files.rdd.zipWithIndex().map(lambda pair: (pair[0][0], pair[0][1], pair[1]))
    df = spark.createDataFrame(numbered, "file_name string, account_id bigint, file_index bigint")
    return df.withColumn("load_id", (F.lit(base_load_id) + F.col("file_index")).cast("long"))


def read_line_files(spark, paths, account_id: int, report_unreadable: bool = False) -> DataFrame:
    """Text files as ``file_name, line_no, account_id, line`` rows, one per line.

    Each file is read whole (broker exports and statements are small files) and
    split into numbered lines with ``posexplode``, so line numbers follow the
    file and not the order in which Spark happens to read its splits. CRLF and
    a missing final newline are both accepted; the empty piece after a final
    newline is not a line.

    A file that cannot be read ends the job, unless ``report_unreadable`` is set:
    then it has one row without line number and line, and the others are read.
    """
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name")
    reader = spark.read.option("ignoreCorruptFiles", report_unreadable)
    files = reader.text(paths, wholetext=True).select(name, F.col("value"))
    pieces = files.select(
        "file_name",
        F.posexplode(F.split(F.regexp_replace("value", r"\r\n?", "\n"), "\n")).alias("_pos", "line"),
        F.size(F.split(F.regexp_replace("value", r"\r\n?", "\n"), "\n")).alias("_n"),
        F.col("value").endswith("\n").alias("_trailing"),
    )
    kept = pieces.filter(~(F.col("_trailing") & (F.col("_pos") == F.col("_n") - 1)))
    lines = kept.select("file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")
    if report_unreadable:
        # Without its content, a binary file is only listed and not opened.
        listed = spark.read.format("binaryFile").load(paths).select(name)
        unread = listed.join(files.select("file_name"), ["file_name"], "left_anti")
        lines = lines.unionByName(unread.select(
            "file_name", F.lit(None).cast("int").alias("line_no"), F.lit(None).cast("string").alias("line")
        ))
    return lines.select("file_name", "line_no", F.lit(account_id).cast("long").alias("account_id"), "line")


def read_securities_listing(spark, path: str) -> DataFrame:
    """An exchange listing CSV as the security dimension.

    The listing has a header and six fields; the first five are kept (code,
    company, listing date, industry group, market cap), and the rows are
    stamped with the load date and the listing's file name.
    """
    schema = "code string, company string, listing_date string, industry_group string, market_cap string, _extra string"
    raw = spark.read.schema(schema).option("header", True).csv(path)
    return raw.select(
        "code",
        "company",
        F.coalesce(*[F.try_to_date("listing_date", fmt) for fmt in ("yyyy-MM-dd", "d/M/yyyy")]).alias("listing_date"),
        "industry_group",
        F.col("market_cap").try_cast("long").alias("market_cap"),
        F.current_date().alias("load_date"),
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("source_file"),
    )
