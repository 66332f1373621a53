"""Holdings at month ends, valued at the last traded prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklots.operators.current import buys, matchable_trades


def month_number(date: Column) -> Column:
    """Months counted without a break, so that the next month is one more."""
    return (F.year(date) * 12 + F.month(date) - 1).cast("int")


def month_end(number: Column) -> Column:
    return F.last_day(F.make_date(F.floor(number / 12).cast("int"), number % 12 + 1, F.lit(1)))


def _until_next(df: DataFrame, keys: list[str], last_month: int) -> DataFrame:
    """Add ``until``: the last month before the key's next row."""
    following = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    return df.withColumn("until", F.coalesce(following - 1, F.lit(last_month)))


def monthly_prices(trades: DataFrame, last_month: int) -> DataFrame:
    """One row per code with its price at every month end from ``first_month`` on.

    A month without trades keeps the price before it. The list has an entry per
    month, however many trades there are.
    """
    last_trade = F.max(F.struct("trade_date", "contract_note", "trade_id", "unit_price"))
    prices = trades.groupBy("code", month_number(F.col("trade_date")).alias("month")).agg(last_trade.alias("last"))
    filled = _until_next(prices, ["code"], last_month).select(
        "code", F.explode(F.sequence("month", "until")).alias("month"), F.col("last.unit_price").alias("price")
    )
    return filled.groupBy("code").agg(
        F.min("month").alias("first_month"),
        F.transform(F.sort_array(F.collect_list(F.struct("month", "price"))), lambda m: m["price"]).alias("prices"),
    )


def month_end_portfolios(current: DataFrame, allocations: DataFrame) -> DataFrame:
    """Per account and month end: securities held, their cost, market value and unrealised gain.

    A purchase adds shares and cost in its month, and an allocation takes them out
    in the month of the sale. Summed up by account, code and month, the running
    sums of these changes are the positions; only those with shares are repeated
    for the months until they change.
    """
    trades = matchable_trades(current).filter(F.col("quantity") > 0)
    last_month = trades.agg(F.max(month_number(F.col("trade_date")))).first()[0] or 0

    def changes(rows: DataFrame, date: str, quantity: Column, price: str) -> DataFrame:
        return rows.select(
            "account_id", "code", month_number(F.col(date)).alias("month"), quantity.alias("shares"),
            (quantity.cast("decimal(20,0)") * F.col(price)).cast("decimal(38,5)").alias("cost"),
        )

    bought = changes(buys(trades), "trade_date", F.col("quantity"), "unit_price")
    sold = changes(allocations, "sell_date", -F.col("quantity"), "buy_price")
    key = ["account_id", "code"]
    so_far = Window.partitionBy(*key).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    positions = (
        bought.unionByName(sold)
        .groupBy(*key, "month").agg(F.sum("shares").alias("shares"), F.sum("cost").alias("cost"))
        .withColumns({name: F.sum(name).over(so_far) for name in ("shares", "cost")})
    )
    held = _until_next(positions, key, last_month).filter(F.col("shares") > 0)
    # The months are spread out only where an account's rows are together: the sums of
    # all accounts and months would otherwise be begun in every task.
    first = F.col("month") - F.col("first_month") + 1
    tasks = int(current.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    valued = (
        held.join(monthly_prices(trades, last_month), ["code"])
        .select(
            "account_id", "month", "shares", "cost",
            F.slice("prices", first, F.col("until") - F.col("month") + 1).alias("prices"),
        )
        .repartition(tasks, "account_id")
        .select("account_id", "month", "shares", "cost", F.posexplode("prices").alias("later", "price"))
        .withColumn("month", F.col("month") + F.col("later"))
    )
    value = (F.col("shares").cast("decimal(20,0)") * F.col("price")).cast("decimal(38,5)")
    totals = valued.groupBy("account_id", "month").agg(
        F.count("*").cast("long").alias("securities"),
        F.sum("cost").cast("decimal(38,5)").alias("cost"),
        F.sum(value).cast("decimal(38,5)").alias("market_value"),
    )
    return totals.select(
        "account_id", month_end(F.col("month")).alias("month_end"), "securities", "cost", "market_value",
        (F.col("market_value") - F.col("cost")).cast("decimal(38,5)").alias("unrealised_gain"),
    )
