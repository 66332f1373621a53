"""DuckDB SQL stating what the jobs return, used to check them on small data.

Each constant is the SQL of one job, over views named like the stored tables
(``trades``, ``lot_ledger``, ``load_audit``, ``accounts``, ``securities``,
``statement_lines``). The parameters are the jobs' defaults: report year
2022, calendar year 2022, positions on 2022-06-30, the incremental year 2024,
account 20000017 and load date 2027-01-01.

Allocations are computed in closed form with window functions instead of a
loop: per key, sales ``j`` in date order and lots ``k`` in priority order,

* ``D(j)``   quantity of sales 1..j,
* ``E(k,i)`` quantity of lots 1..k eligible for sale i,
* ``U(k,j) = max(0, max over i <= j of D(i) - E(k,i))``, the demand lots 1..k
  cannot serve,
* ``C(k,j) = U(k-1,j) - U(k,j)``, what lot k gave to sales 1..j, and
* ``alloc(k,j) = C(k,j) - C(k,j-1)``.

It needs sales x lots rows per key, which is why it checks the matcher on
small data and is not the engine.
"""

from __future__ import annotations

# Current trades: the last-loaded row of every (account_id, contract_note).
CURRENT = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, contract_note
                                 ORDER BY load_date DESC, trade_id DESC) AS rn
    FROM trades
  ) WHERE rn = 1
)"""


def _allocations(eligible: str = "b.buy_date <= s.sell_date", sales_filter: str = "TRUE",
                 lot_quantity: str = "quantity", lot_filter: str = "TRUE") -> str:
    """CTEs ``s``, ``b`` and ``alloc`` of the closed-form matcher over ``cur``."""
    return f"""
s AS (
  SELECT account_id, code, contract_note AS sell_note, trade_date AS sell_date,
         unit_price AS sell_price, trade_id AS sell_trade_id,
         row_number() OVER w AS j,
         sum(quantity) OVER (w ROWS UNBOUNDED PRECEDING) AS d
  FROM cur WHERE side = 'Sell' AND quantity > 0 AND ({sales_filter})
  WINDOW w AS (PARTITION BY account_id, code ORDER BY trade_date, unit_price, contract_note)
),
b AS (
  SELECT account_id, code, contract_note AS buy_note, trade_date AS buy_date, {lot_quantity} AS lot_qty,
         row_number() OVER (PARTITION BY account_id, code
                            ORDER BY unit_price DESC, trade_date DESC, contract_note DESC) AS k
  FROM cur WHERE side = 'Buy' AND quantity > 0 AND ({lot_filter})
),
p AS (
  SELECT s.account_id, s.code, s.j, s.d, s.sell_note, s.sell_date, s.sell_price, b.k, b.buy_note,
         sum(CASE WHEN {eligible} AND b.buy_note <> s.sell_note THEN b.lot_qty ELSE 0 END)
           OVER (PARTITION BY s.account_id, s.code, s.j ORDER BY b.k ROWS UNBOUNDED PRECEDING) AS e
  FROM s JOIN b ON s.account_id = b.account_id AND s.code = b.code
),
u AS (
  SELECT *, greatest(0, max(d - e) OVER (PARTITION BY account_id, code, k ORDER BY j
                                         ROWS UNBOUNDED PRECEDING)) AS u
  FROM p
),
c AS (
  SELECT *, coalesce(lag(u) OVER (PARTITION BY account_id, code, j ORDER BY k), d) - u AS c FROM u
),
a AS (
  SELECT *, c - coalesce(lag(c) OVER (PARTITION BY account_id, code, k ORDER BY j), 0) AS alloc FROM c
),
alloc AS (
  SELECT account_id, code, CAST(alloc AS BIGINT) AS quantity, buy_note, sell_note, sell_date,
         sell_price, CAST(year(sell_date + INTERVAL 6 MONTH) AS INTEGER) AS tax_year
  FROM a WHERE alloc > 0
)"""


def _priced(add_gst: bool = True) -> str:
    """CTEs ``lots`` and ``priced``: allocations joined to their purchase."""
    fee = "brokerage_incl_gst + coalesce(gst, 0)" if add_gst else "brokerage_incl_gst"
    return f"""
lots AS (
  SELECT account_id, contract_note AS buy_note, trade_date AS buy_date, unit_price AS buy_price,
         quantity AS buy_quantity, trade_id AS buy_trade_id,
         CAST(round(({fee}) * 10000) AS HUGEINT) AS fee_units
  FROM cur WHERE side = 'Buy'
),
priced AS (
  SELECT a.account_id, a.code, a.sell_note, a.buy_note, a.quantity, a.sell_date, l.buy_date,
         a.sell_price, l.buy_price,
         CAST(a.sell_date - l.buy_date AS INTEGER) AS days_held,
         CAST(a.quantity * l.buy_price AS DECIMAL(38,5)) AS cost,
         CAST(a.quantity * (a.sell_price - l.buy_price) AS DECIMAL(38,5)) AS gain,
         CAST((2 * a.quantity * l.fee_units * 100 + l.buy_quantity) // (2 * l.buy_quantity) AS DECIMAL(38,0))
           * CAST(0.000001 AS DECIMAL(7,6)) AS expenses,
         CASE WHEN a.sell_price > l.buy_price AND a.sell_date - l.buy_date >= 365
                THEN CAST(a.quantity * (a.sell_price - l.buy_price) * CAST(0.5 AS DECIMAL(2,1)) AS DECIMAL(38,6))
              WHEN a.sell_price <> l.buy_price
                THEN CAST(a.quantity * (a.sell_price - l.buy_price) AS DECIMAL(38,6)) END AS taxable_gain,
         a.tax_year, l.buy_trade_id
  FROM alloc a JOIN lots l ON a.account_id = l.account_id AND a.buy_note = l.buy_note
)"""


ALLOCATION_SELECT = "SELECT account_id, code, quantity, buy_note, sell_note, sell_date, sell_price, tax_year FROM alloc"

MATCH_LOTS = f"WITH {CURRENT},{_allocations()}\n{ALLOCATION_SELECT}"

# Building the ledger year by year, streaming, or refreshing touched keys all
# end equal to all-history matching.
ROLLING_YEARLY_MATCH = MATCH_LOTS
STREAM_LOT_MATCHING = MATCH_LOTS
REMATCH_BACKDATED_KEYS = MATCH_LOTS

PRICED_ALLOCATIONS = f"""WITH {CURRENT},{_allocations()},{_priced()}
SELECT account_id, code, sell_note, buy_note, quantity, sell_date, buy_date, sell_price, buy_price,
       days_held, cost, gain, expenses, taxable_gain, tax_year
FROM priced"""


def _report(first: str, last: str, grand: bool, eligible: str = "b.buy_date <= s.sell_date",
            add_gst: bool = True, lines_from: str | None = None) -> str:
    fee = "brokerage_incl_gst + coalesce(gst, 0)" if add_gst else "brokerage_incl_gst"
    window = f"BETWEEN DATE '{first}' AND DATE '{last}'"
    lot_source = lines_from or f"SELECT * FROM priced WHERE sell_date {window}"
    grand_part = """
UNION ALL
SELECT account_id, NULL, min(trade_date), 'Grand Totals', 4, sum(sell_qty) + sum(buy_qty), sum(sell_qty),
       sum(buy_qty), 0, 0, 0, NULL, 0, sum(gain), sum(expenses), coalesce(sum(taxable_gain), 0),
       sum(expenses), sum(gain), coalesce(sum(taxable_gain), 0)
FROM lines GROUP BY account_id""" if grand else ""
    return f"""WITH {CURRENT},{_allocations(eligible)},{_priced(add_gst)},
sale_lines AS (
  SELECT account_id, code, trade_date, 'Sell' AS line_type, 0 AS line_order, 0 AS net_qty,
         -quantity AS sell_qty, 0 AS buy_qty, unit_price, CAST(-quantity * unit_price AS DECIMAL(38,5)) AS amount,
         contract_note, contract_note AS sell_note, 0 AS days_held, CAST(0 AS DECIMAL(38,5)) AS gain,
         CAST({fee} AS DECIMAL(38,6)) AS expenses, CAST(0 AS DECIMAL(38,6)) AS taxable_gain
  FROM cur WHERE side = 'Sell' AND trade_date {window}
),
lot_lines AS (
  SELECT account_id, code, buy_date AS trade_date, 'Buy', 1, 0, 0, quantity, buy_price, cost,
         buy_note, sell_note, days_held, gain, expenses, taxable_gain
  FROM ({lot_source})
),
lines AS (SELECT * FROM sale_lines UNION ALL SELECT * FROM lot_lines),
report AS (
SELECT *, CAST(0 AS DECIMAL(38,6)) AS total_expenses, CAST(0 AS DECIMAL(38,6)) AS total_gain,
       CAST(0 AS DECIMAL(38,6)) AS total_taxable_gain FROM lines
UNION ALL
SELECT account_id, code, min(trade_date), 'Totals', 3, sum(sell_qty) + sum(buy_qty), sum(sell_qty),
       sum(buy_qty), 0, 0, 0, NULL, 0, 0, 0, 0, sum(expenses), sum(gain), coalesce(sum(taxable_gain), 0)
FROM lines GROUP BY account_id, code{grand_part}
)
SELECT CAST(account_id AS BIGINT) AS account_id, code, trade_date, line_type,
       CAST(line_order AS INTEGER) AS line_order, CAST(net_qty AS BIGINT) AS net_qty,
       CAST(sell_qty AS BIGINT) AS sell_qty, CAST(buy_qty AS BIGINT) AS buy_qty,
       CAST(unit_price AS DECIMAL(16,5)) AS unit_price, CAST(amount AS DECIMAL(38,5)) AS amount,
       CAST(contract_note AS BIGINT) AS contract_note, CAST(sell_note AS BIGINT) AS sell_note,
       CAST(days_held AS INTEGER) AS days_held, CAST(gain AS DECIMAL(38,5)) AS gain,
       CAST(expenses AS DECIMAL(38,6)) AS expenses, CAST(taxable_gain AS DECIMAL(38,6)) AS taxable_gain,
       CAST(total_expenses AS DECIMAL(38,6)) AS total_expenses, CAST(total_gain AS DECIMAL(38,6)) AS total_gain,
       CAST(total_taxable_gain AS DECIMAL(38,6)) AS total_taxable_gain
FROM report"""


ANNUAL_PROFIT_LOSS_REPORT = _report("2021-06-30", "2022-07-01", grand=False)
ANNUAL_GRAND_TOTAL_REPORT = _report("2021-06-30", "2022-07-01", grand=True)
PROFIT_LOSS_REPORT_STRICT_RULES = _report(
    "2021-07-01", "2022-06-30", grand=False, eligible="b.buy_date < s.sell_date", add_gst=False
)

# Ledger cleaning: copies once; a sale linked under several runs keeps its first run.
_CLEAN_LEDGER = """
clean AS (
  SELECT DISTINCT ON (account_id, sell_note, buy_note, run_id) *
  FROM (
    SELECT *, min(run_id) OVER (PARTITION BY account_id, sell_note) AS first_run FROM lot_ledger
  ) WHERE run_id = first_run
)"""

LEDGER_PROFIT_LOSS_REPORT = _report(
    "2021-06-30", "2022-07-01", grand=False,
    lines_from="""
    SELECT l.account_id, l.code, l.sell_note, l.buy_note, l.quantity, l.sell_date, lots.buy_date,
           l.sell_price, lots.buy_price,
           CAST(l.sell_date - lots.buy_date AS INTEGER) AS days_held,
           CAST(l.quantity * lots.buy_price AS DECIMAL(38,5)) AS cost,
           CAST(l.quantity * (l.sell_price - lots.buy_price) AS DECIMAL(38,5)) AS gain,
           CAST((2 * l.quantity * lots.fee_units * 100 + lots.buy_quantity) // (2 * lots.buy_quantity)
                AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS expenses,
           CASE WHEN l.sell_price > lots.buy_price AND l.sell_date - lots.buy_date >= 365
                  THEN CAST(l.quantity * (l.sell_price - lots.buy_price) * CAST(0.5 AS DECIMAL(2,1)) AS DECIMAL(38,6))
                WHEN l.sell_price <> lots.buy_price
                  THEN CAST(l.quantity * (l.sell_price - lots.buy_price) AS DECIMAL(38,6)) END AS taxable_gain
    FROM clean l
    JOIN lots ON l.account_id = lots.account_id AND l.buy_note = lots.buy_note
    WHERE (l.account_id, l.sell_note) IN (SELECT (account_id, sell_note) FROM sale_lines)""",
).replace("WITH ", "WITH " + _CLEAN_LEDGER.strip() + ",", 1)

OPEN_LOTS = f"""WITH {CURRENT},{_allocations()},
used AS (SELECT account_id, buy_note, sum(quantity) AS used FROM alloc GROUP BY ALL)
SELECT c.account_id, c.code, c.contract_note AS buy_note, c.trade_date AS buy_date, c.unit_price AS buy_price,
       c.quantity, CAST(c.quantity - coalesce(u.used, 0) AS BIGINT) AS remaining
FROM cur c LEFT JOIN used u ON c.account_id = u.account_id AND c.contract_note = u.buy_note
WHERE c.side = 'Buy' AND c.quantity - coalesce(u.used, 0) > 0"""

OVERSOLD_SALES = f"""WITH {CURRENT},{_allocations()},
matched AS (SELECT account_id, sell_note, sum(quantity) AS matched FROM alloc GROUP BY ALL)
SELECT c.account_id, c.code, c.contract_note AS sell_note, c.trade_date AS sell_date, c.quantity,
       CAST(coalesce(m.matched, 0) AS BIGINT) AS matched,
       CAST(c.quantity - coalesce(m.matched, 0) AS BIGINT) AS unmatched,
       CAST(year(c.trade_date + INTERVAL 6 MONTH) AS INTEGER) AS tax_year
FROM cur c LEFT JOIN matched m ON c.account_id = m.account_id AND c.contract_note = m.sell_note
WHERE c.side = 'Sell' AND c.quantity > 0 AND c.quantity - coalesce(m.matched, 0) > 0"""

MATCH_REGISTER = f"""WITH {CURRENT},{_allocations()},{_priced()}
SELECT p.account_id, p.code, s.trade_id AS sell_trade_id, p.buy_trade_id, p.sell_date, p.buy_date, p.quantity,
       p.sell_price, p.buy_price,
       CAST(p.quantity * p.sell_price AS DECIMAL(38,5)) AS sell_value,
       CAST(p.quantity * p.buy_price AS DECIMAL(38,5)) AS buy_value,
       CAST(p.quantity * p.sell_price - p.quantity * p.buy_price AS DECIMAL(38,5)) AS profit,
       p.taxable_gain AS taxable_amount
FROM priced p JOIN cur s ON s.account_id = p.account_id AND s.contract_note = p.sell_note"""

YEAR_END_OPEN_LOTS = f"""WITH {CURRENT},{_allocations()},
years AS (
  SELECT unnest(range(min(year(trade_date + INTERVAL 6 MONTH)), max(year(trade_date + INTERVAL 6 MONTH)) + 1))
         AS tax_year FROM cur
),
buys AS (SELECT * FROM cur WHERE side = 'Buy')
SELECT CAST(y.tax_year AS INTEGER) AS tax_year, b.account_id, b.code, b.contract_note AS buy_note,
       b.trade_date AS buy_date, b.unit_price AS buy_price, b.quantity,
       CAST(b.quantity - coalesce(sum(a.quantity), 0) AS BIGINT) AS remaining,
       CAST((b.quantity - coalesce(sum(a.quantity), 0)) * b.unit_price AS DECIMAL(38,5)) AS remaining_cost
FROM years y
JOIN buys b ON year(b.trade_date + INTERVAL 6 MONTH) <= y.tax_year
LEFT JOIN alloc a ON a.account_id = b.account_id AND a.buy_note = b.contract_note AND a.tax_year <= y.tax_year
GROUP BY y.tax_year, b.account_id, b.code, b.contract_note, b.trade_date, b.unit_price, b.quantity
HAVING b.quantity - coalesce(sum(a.quantity), 0) > 0"""

HOLDINGS_AS_OF = f"""WITH {CURRENT},{_allocations()},
t AS (SELECT * FROM cur WHERE side IN ('Buy', 'Sell') AND trade_date <= DATE '2022-06-30'),
pos AS (
  SELECT account_id, code,
         sum(CASE WHEN side = 'Buy' THEN quantity ELSE 0 END) AS bought,
         sum(CASE WHEN side = 'Sell' THEN quantity ELSE 0 END) AS sold,
         coalesce(sum(CASE WHEN side = 'Buy' THEN quantity * unit_price END), 0) AS cost
  FROM t GROUP BY ALL
),
taken AS (
  SELECT a.account_id, a.code, sum(a.quantity) AS taken, sum(a.quantity * b.unit_price) AS taken_cost
  FROM alloc a JOIN cur b ON b.account_id = a.account_id AND b.contract_note = a.buy_note
  WHERE a.sell_date <= DATE '2022-06-30' GROUP BY ALL
)
SELECT p.account_id, p.code, CAST(p.bought AS BIGINT) AS bought, CAST(p.sold AS BIGINT) AS sold,
       CAST(p.bought - coalesce(t.taken, 0) AS BIGINT) AS open_quantity,
       CAST(p.cost - coalesce(t.taken_cost, 0) AS DECIMAL(38,5)) AS open_cost,
       CAST(p.sold - coalesce(t.taken, 0) AS BIGINT) AS uncovered
FROM pos p LEFT JOIN taken t ON p.account_id = t.account_id AND p.code = t.code"""


def _yearly_totals(keys: str, extra: str = "") -> str:
    return f"""WITH {CURRENT},{_allocations()},{_priced()},
sales AS (
  SELECT {keys.replace('tax_year', 'CAST(year(trade_date + INTERVAL 6 MONTH) AS INTEGER) AS tax_year')},
         count(*) AS sales, sum(quantity) AS sold, sum(brokerage_incl_gst + coalesce(gst, 0)) AS fees
  FROM cur WHERE side = 'Sell' GROUP BY ALL
),
alloc_totals AS (
  SELECT {keys}, sum(quantity) AS matched, sum(expenses) AS lot_fees, sum(gain) AS gain,
         sum(taxable_gain) AS taxable_gain{extra}
  FROM priced GROUP BY ALL
)
SELECT {', '.join('s.' + k.strip() for k in keys.split(','))}, CAST(s.sales AS BIGINT) AS sales,
       CAST(s.sold AS BIGINT) AS sold, CAST(coalesce(l.matched, 0) AS BIGINT) AS matched,
       CAST(s.sold - coalesce(l.matched, 0) AS BIGINT) AS unmatched,
       CAST(s.fees + coalesce(l.lot_fees, 0) AS DECIMAL(38,6)) AS expenses,
       CAST(coalesce(l.gain, 0) AS DECIMAL(38,5)) AS gain,
       CAST(coalesce(l.taxable_gain, 0) AS DECIMAL(38,6)) AS taxable_gain{', l.first_buy_date' if extra else ''}
FROM sales s LEFT JOIN alloc_totals l USING ({keys})"""


ACCOUNT_YEAR_TOTALS = _yearly_totals("account_id, tax_year")
CODE_YEAR_TOTALS = _yearly_totals("account_id, code, tax_year", ", min(buy_date) AS first_buy_date")

SECURITY_YEAR_GAINS = f"""WITH {CURRENT},{_allocations()},{_priced()},
sold AS (
  SELECT code, CAST(year(trade_date + INTERVAL 6 MONTH) AS INTEGER) AS tax_year,
         count(DISTINCT account_id) AS accounts, count(*) AS sales, sum(quantity) AS sold
  FROM cur WHERE side = 'Sell' GROUP BY ALL
),
gains AS (SELECT code, tax_year, sum(gain) AS gain, sum(taxable_gain) AS taxable_gain FROM priced GROUP BY ALL)
SELECT s.code, s.tax_year, CAST(s.accounts AS BIGINT) AS accounts, CAST(s.sales AS BIGINT) AS sales,
       CAST(s.sold AS BIGINT) AS sold, CAST(coalesce(g.gain, 0) AS DECIMAL(38,5)) AS gain,
       CAST(coalesce(g.taxable_gain, 0) AS DECIMAL(38,6)) AS taxable_gain
FROM sold s LEFT JOIN gains g USING (code, tax_year)"""

LONG_SHORT_TERM_SPLIT = f"""WITH {CURRENT},{_allocations()},{_priced()},
split AS (
  SELECT account_id, tax_year,
         coalesce(sum(CASE WHEN gain > 0 AND days_held < 365 THEN gain END), 0) AS short_term_gain,
         coalesce(sum(CASE WHEN gain > 0 AND days_held >= 365 THEN gain END), 0) AS long_term_gain,
         coalesce(sum(CASE WHEN gain < 0 THEN gain END), 0) AS losses
  FROM priced GROUP BY ALL
)
SELECT account_id, tax_year, CAST(short_term_gain AS DECIMAL(38,5)) AS short_term_gain,
       CAST(long_term_gain AS DECIMAL(38,5)) AS long_term_gain, CAST(losses AS DECIMAL(38,5)) AS losses,
       CAST(short_term_gain + long_term_gain * CAST(0.5 AS DECIMAL(2,1)) + losses AS DECIMAL(38,6)) AS taxable_gain
FROM split"""

FEE_SUMMARY = f"""WITH {CURRENT}
SELECT account_id, CAST(year(trade_date + INTERVAL 6 MONTH) AS INTEGER) AS tax_year,
       CAST(count(*) AS BIGINT) AS trades,
       CAST(count(*) FILTER (WHERE side = 'Buy') AS BIGINT) AS buys,
       CAST(count(*) FILTER (WHERE side = 'Sell') AS BIGINT) AS sales,
       CAST(sum(brokerage_incl_gst) AS DECIMAL(26,4)) AS brokerage,
       CAST(coalesce(sum(gst), 0) AS DECIMAL(26,4)) AS gst,
       CAST(coalesce(sum(trade_value) FILTER (WHERE side = 'Buy'), 0) AS DECIMAL(26,5)) AS bought_value,
       CAST(coalesce(sum(trade_value) FILTER (WHERE side = 'Sell'), 0) AS DECIMAL(26,5)) AS sold_value
FROM cur WHERE side IN ('Buy', 'Sell') GROUP BY ALL"""

CANDIDATE_LOTS = f"""WITH {CURRENT}
SELECT s.account_id, s.code, s.contract_note AS sell_note, b.contract_note AS buy_note,
       s.trade_date AS sell_date, b.trade_date AS buy_date, s.unit_price AS sell_price,
       b.unit_price AS buy_price, s.quantity AS sell_quantity, b.quantity AS buy_quantity
FROM cur s JOIN cur b ON s.account_id = b.account_id AND s.code = b.code
WHERE s.side = 'Sell' AND b.side = 'Buy' AND s.trade_date BETWEEN DATE '2021-06-30' AND DATE '2022-07-01'
  AND b.trade_date <= s.trade_date AND b.contract_note <> s.contract_note"""

CANDIDATE_UNIT_GAIN = f"""WITH cand AS ({CANDIDATE_LOTS})
SELECT account_id, code, sell_note, buy_note, CAST(sell_date - buy_date AS INTEGER) AS days_held,
       CAST(sell_price - buy_price AS DECIMAL(17,5)) AS unit_gain,
       CAST(CASE WHEN sell_price > buy_price AND sell_date - buy_date >= 365 THEN (sell_price - buy_price) * 0.5
                 WHEN sell_price <> buy_price THEN sell_price - buy_price END AS DECIMAL(18,6)) AS unit_taxable_gain
FROM cand"""

CONSUMED_PER_LOT = """
SELECT account_id, code, buy_note, CAST(sum(quantity) AS BIGINT) AS consumed,
       CAST(count(DISTINCT sell_note) AS BIGINT) AS sales, max(sell_date) AS last_sell_date
FROM lot_ledger GROUP BY ALL"""

_TRADE_COLUMNS = (
    "trade_id, account_id, code, company, trade_date, side, quantity, unit_price, trade_value, "
    "brokerage_incl_gst, gst, contract_note, total_value, source_file, load_id, load_date"
)

DEDUPE_TRADE_STORE = f"WITH {CURRENT}\nSELECT {_TRADE_COLUMNS} FROM cur"
REPLACE_TRADES = f"SELECT {_TRADE_COLUMNS} FROM trades"
AUDITED_TRADES = f"SELECT {_TRADE_COLUMNS} FROM trades WHERE load_id IN (SELECT load_id FROM load_audit)"
ACCOUNT_TRADES = f"SELECT {_TRADE_COLUMNS} FROM trades WHERE account_id = 20000017"
PREVIEW_TRADES = f"SELECT {_TRADE_COLUMNS} FROM trades ORDER BY account_id, contract_note, trade_id LIMIT 10"

ROLLBACK_INTERRUPTED_LOADS = """
SELECT load_id, min(account_id) AS account_id, min(source_file) AS source_file,
       CAST(count(*) AS BIGINT) AS row_count, min(trade_date) AS first_trade_date,
       max(trade_date) AS last_trade_date
FROM trades WHERE load_id NOT IN (SELECT load_id FROM load_audit) GROUP BY load_id"""

LOAD_AUDIT_RECONCILIATION = """
WITH stored AS (SELECT load_id, count(*) AS n, min(account_id) AS acct FROM trades GROUP BY load_id),
both_sides AS (
  SELECT coalesce(s.load_id, a.load_id) AS load_id, coalesce(a.account_id, s.acct) AS account_id,
         a.rows_inserted AS audited_rows, coalesce(s.n, 0) AS stored_rows
  FROM stored s FULL OUTER JOIN load_audit a ON s.load_id = a.load_id
)
SELECT load_id, account_id, audited_rows, CAST(stored_rows AS BIGINT) AS stored_rows,
       CASE WHEN audited_rows IS NULL THEN 'no_audit' WHEN stored_rows = 0 THEN 'no_rows'
            ELSE 'count_mismatch' END AS status
FROM both_sides WHERE audited_rows IS DISTINCT FROM stored_rows"""

VALIDATE_TRADES = """
SELECT trade_id, account_id, contract_note, reasons FROM (
  SELECT trade_id, account_id, contract_note, list_filter([
    CASE WHEN code IS NULL THEN 'null_code' END,
    CASE WHEN trade_date IS NULL THEN 'null_trade_date' END,
    CASE WHEN side IS NULL THEN 'null_side' END,
    CASE WHEN quantity IS NULL THEN 'null_quantity' END,
    CASE WHEN unit_price IS NULL THEN 'null_unit_price' END,
    CASE WHEN trade_value IS NULL THEN 'null_trade_value' END,
    CASE WHEN brokerage_incl_gst IS NULL THEN 'null_brokerage_incl_gst' END,
    CASE WHEN contract_note IS NULL THEN 'null_contract_note' END,
    CASE WHEN source_file IS NULL THEN 'null_source_file' END,
    CASE WHEN load_date IS NULL THEN 'null_load_date' END,
    CASE WHEN length(code) > 25 THEN 'code_length' END,
    CASE WHEN side IS NULL OR side NOT IN ('Buy', 'Sell') THEN 'side_value' END,
    CASE WHEN quantity < 0 THEN 'negative_quantity' END,
    CASE WHEN unit_price < 0 THEN 'negative_unit_price' END,
    CASE WHEN trade_value < 0 THEN 'negative_trade_value' END,
    CASE WHEN length(source_file) > 2000 THEN 'source_file_length' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM trades
) WHERE len(reasons) > 0"""

DUPLICATE_CONTRACT_NOTES = """
SELECT account_id, contract_note, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (code, trade_date, side, quantity, unit_price, trade_value, brokerage_incl_gst, gst,
                            total_value)) AS BIGINT) AS versions,
       min(load_date) AS first_load_date, max(load_date) AS last_load_date,
       list_sort(list(trade_id)) AS trade_ids
FROM trades GROUP BY account_id, contract_note HAVING count(*) > 1"""

ORPHAN_ROWS = """
SELECT 'trades.account_id' AS relation, CAST(account_id AS VARCHAR) AS missing, CAST(count(*) AS BIGINT) AS row_count
FROM trades WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'trades.code', code, count(*) FROM trades
WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM securities WHERE code IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'trades.load_id', CAST(load_id AS VARCHAR), count(*) FROM trades
WHERE load_id IS NOT NULL AND load_id NOT IN (SELECT load_id FROM load_audit WHERE load_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'load_audit.account_id', CAST(account_id AS VARCHAR), count(*) FROM load_audit
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'lot_ledger.account_id', CAST(account_id AS VARCHAR), count(*) FROM lot_ledger
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'lot_ledger.sell_note', CAST(account_id AS VARCHAR) || '|' || CAST(sell_note AS VARCHAR), count(*)
FROM lot_ledger l WHERE NOT EXISTS (
  SELECT 1 FROM trades t WHERE t.account_id = l.account_id AND t.contract_note = l.sell_note AND t.side = 'Sell')
GROUP BY 2
UNION ALL
SELECT 'lot_ledger.buy_note', CAST(account_id AS VARCHAR) || '|' || CAST(buy_note AS VARCHAR), count(*)
FROM lot_ledger l WHERE NOT EXISTS (
  SELECT 1 FROM trades t WHERE t.account_id = l.account_id AND t.contract_note = l.buy_note AND t.side = 'Buy')
GROUP BY 2"""

SECURITY_NAME_HISTORY = """
SELECT t.code, t.company, CAST(count(*) AS BIGINT) AS row_count, min(t.trade_date) AS first_date,
       max(t.trade_date) AS last_date,
       EXISTS (SELECT 1 FROM securities s WHERE s.code = t.code AND s.company = t.company) AS listed
FROM trades t WHERE t.company IS NOT NULL GROUP BY t.code, t.company"""

REGISTER_SECURITIES = """
SELECT code, arg_min(company, (trade_date, contract_note, trade_id)) FILTER (WHERE company IS NOT NULL) AS company,
       DATE '1980-01-01' AS listing_date, 'Unknown' AS industry_group, CAST(0 AS BIGINT) AS market_cap,
       DATE '2027-01-01' AS load_date, 'ByUser' AS source_file
FROM trades WHERE code NOT IN (SELECT code FROM securities WHERE code IS NOT NULL) GROUP BY code"""

LOAD_SECURITY_LISTING = f"""
SELECT code, company, listing_date, industry_group, market_cap, load_date, source_file FROM securities
UNION ALL
{REGISTER_SECURITIES}"""

REGISTER_ACCOUNT_HOLDERS = """
SELECT account_id, name, postcode, country, email, dob FROM accounts
UNION ALL
SELECT DISTINCT account_id, NULL, NULL, NULL, NULL, CAST(NULL AS DATE) FROM (
  SELECT account_id FROM trades UNION ALL SELECT account_id FROM load_audit
  UNION ALL SELECT account_id FROM lot_ledger UNION ALL SELECT account_id FROM export_lines
  UNION ALL SELECT account_id FROM statement_lines
) WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)"""

SALE_HISTORY_LISTING = f"""WITH {CURRENT},
t AS (SELECT * FROM cur WHERE side IN ('Buy', 'Sell')),
sales AS (SELECT * FROM t WHERE side = 'Sell' AND year(trade_date) = 2022),
rows AS (
  SELECT * FROM sales
  UNION ALL
  SELECT * FROM t WHERE year(trade_date) < 2022
    AND (account_id, code) IN (SELECT (account_id, code) FROM sales)
)
SELECT account_id, code, trade_date, CAST(year(trade_date) AS INTEGER) AS calendar_year,
       CAST(2022 - year(trade_date) AS INTEGER) AS year_diff, side,
       CAST(CASE WHEN side = 'Sell' THEN -quantity ELSE quantity END AS BIGINT) AS quantity, unit_price,
       CAST(CASE WHEN side = 'Sell' THEN -trade_value ELSE trade_value END AS DECIMAL(17,5)) AS trade_value,
       brokerage_incl_gst, gst, contract_note,
       CAST(CASE WHEN side = 'Sell' THEN -trade_value ELSE trade_value END + brokerage_incl_gst AS DECIMAL(18,5))
         AS total_value
FROM rows"""

SALE_HISTORY_AGE_BUCKETS = f"""WITH listing AS ({SALE_HISTORY_LISTING})
SELECT account_id, code, side, year_diff, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,5)) AS signed_value
FROM listing GROUP BY ALL"""

ACCOUNT_SALES_WITH_PRIOR_BUYS = """
SELECT trade_id, account_id, code, trade_date, side, quantity, total_value FROM trades WHERE side = 'Sell'
UNION ALL
SELECT b.trade_id, b.account_id, b.code, b.trade_date, b.side, b.quantity, b.total_value FROM trades b
WHERE b.side = 'Buy' AND EXISTS (
  SELECT 1 FROM trades s WHERE s.side = 'Sell' AND s.account_id = b.account_id AND s.code = b.code
    AND s.trade_date > b.trade_date)"""

LEDGER_CONSISTENCY_CHECK = f"""WITH {CURRENT},
sells AS (SELECT account_id, contract_note, unit_price, trade_date FROM cur WHERE side = 'Sell'),
buys AS (SELECT account_id, contract_note, quantity, trade_date FROM cur WHERE side = 'Buy')
SELECT 'repeated_row' AS problem, account_id, sell_note, buy_note, CAST(sum(n) AS BIGINT) AS row_count
FROM (SELECT account_id, sell_note, buy_note, run_id, count(*) AS n FROM lot_ledger GROUP BY ALL HAVING count(*) > 1)
GROUP BY account_id, sell_note, buy_note
UNION ALL
SELECT 'rematched_sale', account_id, sell_note, NULL, count(*) FROM lot_ledger
GROUP BY account_id, sell_note HAVING count(DISTINCT run_id) > 1
UNION ALL
SELECT 'unknown_sale', l.account_id, l.sell_note, NULL, count(*) FROM lot_ledger l
WHERE NOT EXISTS (SELECT 1 FROM sells s WHERE s.account_id = l.account_id AND s.contract_note = l.sell_note)
GROUP BY l.account_id, l.sell_note
UNION ALL
SELECT 'unknown_buy', l.account_id, NULL, l.buy_note, count(*) FROM lot_ledger l
WHERE NOT EXISTS (SELECT 1 FROM buys b WHERE b.account_id = l.account_id AND b.contract_note = l.buy_note)
GROUP BY l.account_id, l.buy_note
UNION ALL
SELECT 'buy_after_sale', l.account_id, l.sell_note, l.buy_note, count(*) FROM lot_ledger l
JOIN buys b ON b.account_id = l.account_id AND b.contract_note = l.buy_note
WHERE b.trade_date > l.sell_date GROUP BY l.account_id, l.sell_note, l.buy_note
UNION ALL
SELECT 'over_allocated_lot', l.account_id, NULL, l.buy_note, count(*) FROM lot_ledger l
JOIN buys b ON b.account_id = l.account_id AND b.contract_note = l.buy_note
GROUP BY l.account_id, l.buy_note, b.quantity HAVING sum(l.quantity) > b.quantity
UNION ALL
SELECT 'sell_price_mismatch', l.account_id, l.sell_note, NULL, count(*) FROM lot_ledger l
JOIN sells s ON s.account_id = l.account_id AND s.contract_note = l.sell_note
WHERE l.sell_price <> s.unit_price GROUP BY l.account_id, l.sell_note"""

INCREMENTAL_YEAR_MATCH = f"""WITH {CURRENT},{_CLEAN_LEDGER},
used AS (SELECT account_id, buy_note, sum(quantity) AS used FROM clean GROUP BY ALL),
linked AS (SELECT DISTINCT account_id, sell_note FROM clean),
cur_open AS (
  SELECT c.*, greatest(c.quantity - coalesce(u.used, 0), 0) AS opening
  FROM cur c LEFT JOIN used u ON c.side = 'Buy' AND u.account_id = c.account_id AND u.buy_note = c.contract_note
),{_allocations(
    sales_filter="trade_date <= DATE '2024-06-30' AND (account_id, contract_note) NOT IN "
                 "(SELECT (account_id, sell_note) FROM linked)",
    lot_quantity="opening",
    lot_filter="trade_date <= DATE '2024-06-30'",
).replace("FROM cur WHERE side", "FROM cur_open WHERE side")}
{ALLOCATION_SELECT}"""

STREAM_OPEN_POSITIONS = f"""WITH {CURRENT}
SELECT account_id, code, CAST(sum(CASE WHEN side = 'Buy' THEN quantity ELSE 0 END) AS BIGINT) AS bought,
       CAST(sum(CASE WHEN side = 'Sell' THEN quantity ELSE 0 END) AS BIGINT) AS sold,
       CAST(sum(CASE WHEN side = 'Buy' THEN quantity ELSE -quantity END) AS BIGINT) AS net,
       max(trade_date) AS last_trade_date
FROM cur WHERE side IN ('Buy', 'Sell') GROUP BY ALL"""

_STATEMENT_PARSED = """
parsed AS (
  SELECT file_name, line_no, account_id, f,
         trim(f[1]) AS d, trim(f[2]) AS ref, trim(f[3]) AS details, trim(f[4]) AS debit, trim(f[5]) AS credit
  FROM (SELECT file_name, line_no, arg_min(account_id, line) AS account_id,
               string_split(min(line), ',') AS f
        FROM statement_lines GROUP BY file_name, line_no)
),
contracts AS (
  SELECT *, list_filter(string_split_regex(coalesce(details, ''), '\\s+'), lambda t: length(t) > 0) AS tok
  FROM parsed WHERE starts_with(ref, 'C')
),
typed AS (
  SELECT file_name, line_no, account_id,
         CASE WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE) END
           AS trade_date,
         CASE WHEN regexp_full_match(substr(ref, 2), '[+-]?[0-9]+') THEN TRY_CAST(substr(ref, 2) AS BIGINT) END
           AS contract_note,
         CASE tok[1] WHEN 'B' THEN 'Buy' WHEN 'S' THEN 'Sell' END AS side,
         CASE WHEN regexp_full_match(tok[2], '[+-]?[0-9]+') THEN TRY_CAST(tok[2] AS BIGINT) END AS quantity,
         tok[3] AS code,
         CASE WHEN regexp_full_match(tok[5], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN TRY_CAST(tok[5] AS DECIMAL(16,5)) END AS unit_price,
         CASE WHEN tok[1] = 'B' THEN debit ELSE credit END AS cash, len(tok) AS ntok
  FROM contracts
),
accepted AS (
  SELECT file_name, line_no, account_id, trade_date, contract_note, side, quantity, code, unit_price,
         coalesce(CASE WHEN regexp_full_match(cash, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                       THEN TRY_CAST(cash AS DECIMAL(16,5)) END,
                  CAST(quantity * unit_price AS DECIMAL(16,5))) AS trade_value
  FROM typed
  WHERE trade_date IS NOT NULL AND side IS NOT NULL AND ntok >= 5 AND quantity IS NOT NULL
    AND unit_price IS NOT NULL AND contract_note IS NOT NULL
)"""

PARSE_CASH_STATEMENTS = f"WITH {_STATEMENT_PARSED.strip()}\nSELECT * FROM accepted"

STATEMENT_TRADE_RECONCILIATION = f"""WITH {CURRENT},{_STATEMENT_PARSED},
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, contract_note ORDER BY file_name, line_no) AS rn
    FROM accepted
  ) WHERE rn = 1
)
SELECT f.account_id, f.contract_note, f.file_name, f.line_no,
       CASE WHEN c.contract_note IS NULL THEN 'missing_trade'
            WHEN c.side <> f.side OR c.code <> f.code OR c.quantity <> f.quantity OR c.unit_price <> f.unit_price
                 OR abs(c.total_value - f.trade_value) > 0.01 THEN 'mismatch'
            ELSE 'match' END AS status,
       f.trade_value AS statement_value, c.total_value AS trade_value
FROM firsts f LEFT JOIN cur c ON c.account_id = f.account_id AND c.contract_note = f.contract_note"""

OPEN_LOT_DISCOUNT_CALENDAR = f"""WITH {CURRENT},{_allocations()},
used AS (SELECT account_id, buy_note, sum(quantity) AS used FROM alloc WHERE sell_date <= DATE '2022-06-30' GROUP BY ALL),
marks AS (
  SELECT code, arg_max(unit_price, (trade_date, trade_id)) AS mark_price FROM cur
  WHERE side IN ('Buy', 'Sell') AND trade_date <= DATE '2022-06-30' GROUP BY code
),
open_now AS (
  SELECT c.account_id, c.code, c.contract_note AS buy_note, c.trade_date AS buy_date, c.unit_price AS buy_price,
         c.quantity - coalesce(u.used, 0) AS remaining
  FROM cur c LEFT JOIN used u ON u.account_id = c.account_id AND u.buy_note = c.contract_note
  WHERE c.side = 'Buy' AND c.trade_date <= DATE '2022-06-30' AND c.quantity - coalesce(u.used, 0) > 0
)
SELECT o.account_id, o.code, o.buy_note, o.buy_date, o.buy_price, CAST(o.remaining AS BIGINT) AS remaining,
       CAST(o.buy_date + INTERVAL 365 DAY AS DATE) AS discount_date,
       CAST(greatest(CAST(o.buy_date + INTERVAL 365 DAY AS DATE) - DATE '2022-06-30', 0) AS INTEGER) AS days_to_discount,
       m.mark_price,
       CAST(o.remaining * (m.mark_price - o.buy_price) AS DECIMAL(38,5)) AS unrealised_gain
FROM open_now o LEFT JOIN marks m ON m.code = o.code"""

# Broker export lines: quote-aware field split, validation in the order of the
# reasons, refusal of stored or repeated notes, and the ids a load gives.
_EXPORT_LINES = """
waiting AS (
  SELECT DISTINCT file_name, line_no, account_id, line FROM export_lines
  WHERE file_name NOT IN (SELECT source_file FROM load_audit WHERE source_file IS NOT NULL)
),
files AS (
  SELECT file_name, min(account_id) AS account_id,
         row_number() OVER (ORDER BY file_name) - 1 AS file_index
  FROM waiting GROUP BY file_name
),
base AS (
  SELECT (SELECT max(trade_id) FROM trades) + 1 AS base_trade,
         greatest((SELECT max(load_id) FROM trades), (SELECT max(load_id) FROM load_audit)) + 1 AS base_load
),
split AS (
  SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw
  FROM waiting WHERE line_no <> 1 AND length(line) > 0
),
fields AS (
  SELECT file_name, line_no, account_id, line, len(raw) AS n,
         list_transform(raw, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                            THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM split
),
typed AS (
  SELECT file_name, line_no, account_id, line, n, f[1] AS code, f[2] AS company, f[4] AS side,
         CASE WHEN regexp_full_match(f[3], '[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}')
              THEN CAST(coalesce(try_strptime(f[3], '%d/%m/%Y'), try_strptime(f[3], '%d-%m-%Y')) AS DATE)
         END AS trade_date,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS quantity,
         CASE WHEN regexp_full_match(f[6], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(f[6] AS DECIMAL(16,5)) END AS unit_price,
         CASE WHEN regexp_full_match(f[7], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(f[7] AS DECIMAL(16,5)) END AS trade_value,
         CASE WHEN regexp_full_match(f[8], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(f[8] AS DECIMAL(16,4)) END AS brokerage_incl_gst,
         CASE WHEN regexp_full_match(f[9], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(f[9] AS DECIMAL(16,4)) END AS gst,
         CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS BIGINT) END AS contract_note,
         CASE WHEN regexp_full_match(f[11], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(f[11] AS DECIMAL(16,5)) END AS total_value
  FROM fields
),
checked AS (
  SELECT *,
         CASE WHEN n <> 11 THEN 'field_count'
              WHEN coalesce(length(code), 0) = 0 THEN 'empty_code'
              WHEN trade_date IS NULL THEN 'bad_date'
              WHEN side IS NULL OR side NOT IN ('Buy', 'Sell') THEN 'bad_side'
              WHEN quantity IS NULL OR quantity = 0 THEN 'bad_quantity'
              WHEN unit_price IS NULL OR trade_value IS NULL OR brokerage_incl_gst IS NULL OR gst IS NULL
                   OR contract_note IS NULL OR total_value IS NULL THEN 'bad_number'
         END AS format_error
  FROM typed
),
firsts AS (
  SELECT account_id, contract_note, min((file_name, line_no)) AS first_line
  FROM checked WHERE format_error IS NULL GROUP BY ALL
),
classified AS (
  SELECT c.*,
         CASE WHEN c.format_error IS NOT NULL THEN c.format_error
              WHEN EXISTS (SELECT 1 FROM trades t WHERE t.account_id = c.account_id
                                                    AND t.contract_note = c.contract_note) THEN 'already_loaded'
              WHEN (c.file_name, c.line_no) <> (SELECT first_line FROM firsts x
                                                WHERE x.account_id = c.account_id
                                                  AND x.contract_note = c.contract_note) THEN 'repeated_note'
         END AS reason
  FROM checked c
),
accepted AS (
  SELECT (SELECT base_trade FROM base) + fl.file_index * 8589934592
           + row_number() OVER (PARTITION BY c.file_name ORDER BY c.line_no, c.line) AS trade_id,
         c.account_id, c.code, c.company, c.trade_date, c.side, abs(c.quantity) AS quantity, c.unit_price,
         abs(c.trade_value) AS trade_value, c.brokerage_incl_gst, c.gst, c.contract_note,
         abs(c.total_value) AS total_value, c.file_name AS source_file,
         (SELECT base_load FROM base) + fl.file_index AS load_id, DATE '2027-01-01' AS load_date
  FROM classified c JOIN files fl ON fl.file_name = c.file_name
  WHERE c.reason IS NULL
)"""

LOAD_BROKER_EXPORTS = f"""WITH {_EXPORT_LINES.strip()}
SELECT CAST(trade_id AS BIGINT) AS trade_id, account_id, code, company, trade_date, side,
       CAST(quantity AS BIGINT) AS quantity, unit_price, CAST(trade_value AS DECIMAL(16,5)) AS trade_value,
       brokerage_incl_gst, gst, contract_note, CAST(total_value AS DECIMAL(16,5)) AS total_value,
       source_file, CAST(load_id AS BIGINT) AS load_id, load_date
FROM accepted"""

REJECT_EXPORT_LINES = f"""WITH {_EXPORT_LINES.strip()}
SELECT file_name, line_no, account_id, reason, line FROM classified WHERE reason IS NOT NULL"""

EXPORT_LOAD_AUDIT = f"""WITH {_EXPORT_LINES.strip()},
counts AS (
  SELECT file_name, count(*) AS rows_read, count(*) FILTER (WHERE reason IS NULL) AS rows_inserted
  FROM classified GROUP BY file_name
)
SELECT CAST((SELECT base_load FROM base) + f.file_index AS BIGINT) AS load_id, f.account_id,
       f.file_name AS source_file, CAST(coalesce(c.rows_read, 0) AS BIGINT) AS rows_read,
       CAST(coalesce(c.rows_inserted, 0) AS BIGINT) AS rows_inserted,
       CAST(coalesce(c.rows_read, 0) - coalesce(c.rows_inserted, 0) AS BIGINT) AS rows_rejected,
       DATE '2027-01-01' AS load_date
FROM files f LEFT JOIN counts c ON c.file_name = f.file_name"""

# Query name -> SQL.
BY_QUERY = {
    "stream_lot_matching": STREAM_LOT_MATCHING,
    "annual_profit_loss_report": ANNUAL_PROFIT_LOSS_REPORT,
    "annual_grand_total_report": ANNUAL_GRAND_TOTAL_REPORT,
    "profit_loss_report_strict_rules": PROFIT_LOSS_REPORT_STRICT_RULES,
    "ledger_profit_loss_report": LEDGER_PROFIT_LOSS_REPORT,
    "dedupe_trade_store": DEDUPE_TRADE_STORE,
    "replace_trades": REPLACE_TRADES,
    "audited_trades": AUDITED_TRADES,
    "account_trades": ACCOUNT_TRADES,
    "preview_trades": PREVIEW_TRADES,
    "rollback_interrupted_loads": ROLLBACK_INTERRUPTED_LOADS,
    "load_audit_reconciliation": LOAD_AUDIT_RECONCILIATION,
    "validate_trades": VALIDATE_TRADES,
    "duplicate_contract_notes": DUPLICATE_CONTRACT_NOTES,
    "orphan_rows": ORPHAN_ROWS,
    "security_name_history": SECURITY_NAME_HISTORY,
    "register_securities": REGISTER_SECURITIES,
    "load_security_listing": LOAD_SECURITY_LISTING,
    "register_account_holders": REGISTER_ACCOUNT_HOLDERS,
    "sale_history_listing": SALE_HISTORY_LISTING,
    "sale_history_age_buckets": SALE_HISTORY_AGE_BUCKETS,
    "account_sales_with_prior_buys": ACCOUNT_SALES_WITH_PRIOR_BUYS,
    "ledger_consistency_check": LEDGER_CONSISTENCY_CHECK,
    "stream_open_positions": STREAM_OPEN_POSITIONS,
    "parse_cash_statements": PARSE_CASH_STATEMENTS,
    "statement_trade_reconciliation": STATEMENT_TRADE_RECONCILIATION,
    "load_broker_exports": LOAD_BROKER_EXPORTS,
    "reject_export_lines": REJECT_EXPORT_LINES,
    "export_load_audit": EXPORT_LOAD_AUDIT,
}
