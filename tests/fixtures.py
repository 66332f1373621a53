"""Small invented trade tables for the tests, written as a table folder.

Every row is made up for the tests; none is a real trade.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from sparklots.schemas import TRADES

# One account; code, trade date, side, quantity, price, brokerage, GST, note.
WORKED_EXAMPLE = """
AAA,2020-03-02,Buy,100,5,11,1,101
AAA,2020-09-01,Buy,100,9,11,1,102
AAA,2021-02-01,Sell,60,10,11,1,103
AAA,2021-08-02,Buy,50,7,11,1,104
AAA,2021-12-01,Sell,120,8,22,2,105
AAA,2022-01-10,Buy,10,20,11,1,106
BBB,2021-01-04,Buy,10,1,11,1,201
BBB,2021-01-05,Buy,10,1,11,1,202
BBB,2022-01-04,Sell,25,3,11,1,203
CCC,2022-03-01,Buy,10,2,11,1,301
CCC,2022-03-01,Sell,10,2,11,1,302
DDD,2021-05-03,Buy,30,4,11,1,401
DDD,2021-06-30,Sell,10,5,11,1,402
DDD,2022-07-01,Sell,10,5,11,1,403
DDD,2022-07-02,Sell,10,5,11,1,404
EEE,2021-10-01,Buy,10,1,11,1,501
EEE,2021-10-01,Buy,10,1,11,1,502
EEE,2021-11-01,Sell,4,2,11,1,503
EEE,2021-11-01,Sell,4,2,11,1,504
FFF,2022-02-01,Sell,7,1,11,1,601
GGG,2021-07-05,Buy,10,1,11,1,701
GGG,2021-07-06,Buy,10,2,11,1,702
GGG,2021-08-02,Sell,10,3,11,1,703
GGG,2021-09-01,Sell,10,4,11,1,704
"""


def trade_row(trade_id, account_id, code, date, side, quantity, price, fee="11", gst="1", note=None,
              load_id=1, load_date="2023-01-01", company=None, source_file="made-up.csv"):
    price = Decimal(str(price))
    value = (Decimal(quantity) * price).quantize(Decimal("0.00001"))
    fee = Decimal(str(fee))
    gst_value = None if gst is None else Decimal(str(gst))
    total = value + fee if side == "Buy" else value - fee
    return (
        trade_id, account_id, code, company or f"{code} LTD", dt.date.fromisoformat(date), side, quantity,
        price, value, fee, gst_value, note if note is not None else trade_id, total, source_file, load_id,
        dt.date.fromisoformat(load_date),
    )


def worked_example_rows(account_id: int = 1):
    rows = []
    for i, line in enumerate(WORKED_EXAMPLE.strip().splitlines()):
        code, date, side, qty, price, fee, gst, note = line.split(",")
        rows.append(trade_row(1000 + i, account_id, code, date, side, int(qty), price, fee, gst, int(note)))
    return rows


def write_tables(spark, **tables) -> str:
    """Write ``name=DataFrame or rows`` as ``{root}/{name}.parquet`` folders; returns root."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        df = rows if hasattr(rows, "write") else spark.createDataFrame(rows, TRADES)
        df.write.parquet(f"{root}/{name}.parquet")
    return root
