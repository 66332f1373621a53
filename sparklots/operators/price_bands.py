"""Splitting a very busy account and security into bands of lots that are matched side by side.

Sales take the dearest lots first, so the dearest band is served as if the others
did not exist, and what it leaves unmet is all that the next band sees. How much
that is needs no matching. Up to any sale, the shares that the first bands could
not supply are the most that demand has ever exceeded their supply by: a running
maximum of sums. So each band's part of every sale follows from sums by day,
and bands go to different tasks with the parts of the sales that fall to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparklots.session import run_dir

KEY = ["account_id", "code"]
#: Trades of one account and security that one task matches, and lots in a band.
MOST_TRADES = 1_000_000


def heavy_keys(trades: DataFrame, most: int = MOST_TRADES) -> DataFrame | None:
    """Keys with more than ``most`` stored trades; None without any.

    There are fewer of them than the store has times ``most`` trades.
    """
    if trades.count() <= most:
        return None
    path = run_dir(trades.sparkSession, "heavy_keys")
    # Only an account with that many trades can have such a key, so the others are not counted by security.
    busy = trades.groupBy("account_id").count().filter(F.col("count") > most).select("account_id")
    keys = trades.join(F.broadcast(busy), ["account_id"], "left_semi").groupBy(*KEY).count()
    keys.filter(F.col("count") > most).select(*KEY).write.parquet(path)
    keys = trades.sparkSession.read.parquet(path)
    return None if keys.isEmpty() else keys


def lots_by_band(lots: DataFrame, most: int, path: str) -> DataFrame:
    """Lots with their ``band``, 1 for a key's dearest; written once, as bands depend on samples."""
    priority = [F.col("price_u").desc(), F.col("day").desc(), F.col("contract_note").desc()]
    slices = lots.count() // most + 1
    lots.repartitionByRange(slices, *KEY, *priority).withColumn("_slice", F.spark_partition_id()).write.parquet(path)
    lots = lots.sparkSession.read.parquet(path)
    first = lots.groupBy(*KEY).agg(F.min("_slice").alias("_first"))
    return lots.join(first, KEY).withColumn("band", (F.col("_slice") - F.col("_first") + 1).cast("int")).drop(
        "_slice", "_first"
    )


def _supply_by_day(sales: DataFrame, lots: DataFrame, same_day: bool) -> DataFrame:
    """Per key and day with sales: the demand before it, and for each band what there is to take.

    ``bands`` lists, for the first, the first two, ... bands together, their supply
    up to that day and the demand that they had left unmet before it. All windows
    hold one row per day or band of a key, not its trades.
    """
    by_day = Window.partitionBy(*KEY).orderBy("day")
    days = sales.groupBy(*KEY, "day").agg(F.sum("quantity").alias("sold")).withColumn(
        "demand", F.sum("sold").over(by_day)
    )
    arrives = F.col("day") if same_day else F.col("day") + 1
    supply = lots.groupBy(*KEY, "band", arrives.alias("day")).agg(F.sum("opening").alias("supply"))
    wanted = days.join(lots.select(*KEY, "band").distinct(), KEY).withColumn("supply", F.lit(0).cast("long"))
    band_days = Window.partitionBy(*KEY, "band").orderBy("day")
    dearer = Window.partitionBy(*KEY, "day").orderBy("band")
    before = band_days.rowsBetween(Window.unboundedPreceding, -1)
    together = (
        wanted.unionByName(supply, allowMissingColumns=True)
        .withColumn("supply", F.sum("supply").over(band_days))  # rows of the same day count together
        .filter(F.col("demand").isNotNull())
        .withColumn("supply", F.sum("supply").over(dearer))
        .withColumn("unmet", F.greatest(F.max(F.col("demand") - F.col("supply")).over(before), F.lit(0)))
    )
    return together.groupBy(*KEY, "day").agg(
        F.first(F.col("demand") - F.col("sold")).alias("sold_before"),
        F.sort_array(F.collect_list(F.struct("band", "supply", "unmet"))).alias("bands"),
    )


def split_heavy_keys(rows: DataFrame, keys: DataFrame, same_day: bool,
                     most: int = MOST_TRADES) -> tuple[DataFrame, DataFrame]:
    """Rows of a matching sweep with heavy keys cut into bands, and the matched shares of their sales.

    The first table holds the rows of other keys as they are, the lots of ``keys``
    with their band, and each of their sales once for every band that supplies it,
    with the quantity it takes there. The second has one row per sale of ``keys``
    with ``matched``.
    """
    spark, path = rows.sparkSession, run_dir(rows.sparkSession, "price_bands")
    # Written once, both parts: what the rows come from is not worked out again for each.
    parted = rows.join(keys.select(*KEY, F.lit(1).alias("_heavy")), KEY, "left").fillna(0, ["_heavy"])
    parted.select(*rows.columns, "_heavy").write.partitionBy("_heavy").parquet(f"{path}/rows")
    stored = spark.read.schema(parted.select(*rows.columns, "_heavy").schema).parquet(f"{path}/rows")
    heavy, others = (stored.filter(F.col("_heavy") == part).select(*rows.columns) for part in (1, 0))
    sales = heavy.filter(~F.col("is_buy"))
    lots = lots_by_band(heavy.filter(F.col("is_buy") & (F.col("opening") > 0)), most, f"{path}/lots")

    in_day = Window.partitionBy(*KEY, "day").orderBy("price_u", "contract_note")
    after = F.col("sold_before") + F.col("_sold_today")

    def unmet(band, demand):
        return F.greatest(band["unmet"], demand - band["supply"])

    left = F.transform("bands", lambda band: unmet(band, after) - unmet(band, after - F.col("quantity")))
    (
        sales.withColumn("_sold_today", F.sum("quantity").over(in_day))
        .join(_supply_by_day(sales, lots, same_day), [*KEY, "day"], "left")
        # What each of the sale's bands, and those before it, cannot supply.
        .withColumn("_left", F.coalesce(left, F.array().cast("array<bigint>")))
        .drop("bands", "sold_before", "_sold_today")
        .write.parquet(f"{path}/sales")
    )
    sales = spark.read.parquet(f"{path}/sales")
    wanted = F.concat(F.array("quantity"), F.col("_left"))
    taken = F.transform("_left", lambda rest, i: F.get(wanted, i) - rest)
    pieces = sales.select("*", F.posexplode(taken).alias("_i", "_taken")).filter(F.col("_taken") > 0)
    pieces = pieces.withColumns({"quantity": F.col("_taken"), "band": F.col("_i") + 1})
    matched = F.col("quantity") - F.coalesce(F.try_element_at("_left", F.lit(-1)), F.col("quantity"))
    split = (
        others.unionByName(lots.select(*rows.columns))
        .unionByName(pieces.select(*rows.columns))
    )
    return split, sales.withColumn("matched", matched).drop("_left")
