"""The reports restated as DuckDB SQL; see ``expense_sql``."""

from __future__ import annotations

from starledger.jobs.expense_sql import EXPENSE_ROWS_CTE, STRIP, _WS, f
from starledger.jobs.inventory_sql import INVENTORY_ROWS_CTE, SURROGATE_KEYS_SQL
from starledger.jobs.sources_sql import STATUS_CTE, expense, inventory

STOCK_MOVEMENT_SQL = f"""
WITH kept AS (SELECT * FROM {inventory("kept")}),
snaps AS (SELECT DISTINCT run_id, Branch_ID, InventoryDate FROM kept),
pairs AS (SELECT *, lag(run_id) OVER (PARTITION BY Branch_ID ORDER BY InventoryDate, run_id) AS before FROM snaps),
listed AS (
  SELECT p.run_id, p.Branch_ID, p.InventoryDate, p.before, k.Description, k.Cost FROM pairs p JOIN kept k
    ON k.Branch_ID = p.Branch_ID AND k.run_id IN (p.run_id, p.before) WHERE p.before IS NOT NULL GROUP BY ALL
)
SELECT l.run_id, l.Branch_ID, l.Description AS Product_Name, l.Cost AS Unit_Price, l.InventoryDate AS Date_ID,
       o.QtyOutStock AS Previous_Level, n.QtyOutStock AS Stock_Level,
       coalesce(n.QtyOutStock, 0) - coalesce(o.QtyOutStock, 0) AS Change
FROM listed l
LEFT JOIN kept n ON (n.run_id, n.Branch_ID, n.Description, n.Cost) = (l.run_id, l.Branch_ID, l.Description, l.Cost)
LEFT JOIN kept o ON (o.run_id, o.Branch_ID, o.Description, o.Cost) = (l.before, l.Branch_ID, l.Description, l.Cost)
"""

STOCK_VALUE_SQL = f"""
SELECT run_id, Branch_ID, any_value(InventoryDate) AS Date_ID, count(*) AS products,
       count(*) FILTER (WHERE QtyOutStock = 0) AS out_of_stock, sum(Cost * QtyOutStock) AS Stock_Value
FROM {inventory("kept")} GROUP BY run_id, Branch_ID
"""

PRICE_HISTORY_SQL = f"""
SELECT Description AS Product_Name, Cost AS Unit_Price, min(InventoryDate) AS first_date,
       max(InventoryDate) AS last_date, count(DISTINCT Branch_ID) AS branches
FROM {inventory("kept")} GROUP BY Description, Cost
"""

BRANCH_FRESHNESS_SQL = "WITH " + STATUS_CTE + """,
placed AS (SELECT *, row_number() OVER (PARTITION BY Branch_ID, kind ORDER BY fetched_at DESC, src_id DESC) AS place FROM status)
SELECT Branch_ID, kind, arg_min(fetched_at, place) FILTER (WHERE status = 'ok') AS last_read_at,
       coalesce(min(place) FILTER (WHERE status = 'ok') - 1, count(*)) AS failed_since,
       arg_min(status, place) AS latest_status
FROM placed GROUP BY Branch_ID, kind
"""

LOAD_RUN_REPORT_SQL = "WITH " + STATUS_CTE + f""",
facts AS (
  SELECT run_id, 'expense' AS kind, count(*) AS n FROM {expense("kept")} GROUP BY run_id
  UNION ALL SELECT run_id, 'inventory', count(*) FROM {inventory("kept")} GROUP BY run_id
),
runs AS (
  SELECT run_id, kind, count(*) AS files,
         coalesce(list({{'src_id': src_id, 'status': status}} ORDER BY src_id) FILTER (WHERE status <> 'ok'), []) AS skipped
  FROM status GROUP BY run_id, kind
)
SELECT r.run_id, r.kind,
       CASE WHEN len(skipped) = files THEN 'nothing_read' WHEN coalesce(n, 0) = 0 THEN 'no_facts' ELSE 'loaded' END AS outcome,
       files, skipped, coalesce(n, 0) AS facts
FROM runs r LEFT JOIN facts f ON f.run_id = r.run_id AND f.kind = r.kind
"""

# Which shared member gets which new ID is open; this is the order used here.
REPAIR_MEMBER_IDS_SQL = """
WITH members AS (
  SELECT DISTINCT 'expense_type' AS dimension, Expense_Name AS Member_Name, NULL::DOUBLE AS Unit_Price, Expense_Type_ID AS old_id
  FROM stored_expense_types
  UNION ALL SELECT DISTINCT 'product', Product_Name, Unit_Price, Product_ID FROM stored_products
),
marked AS (SELECT *, count(*) OVER (PARTITION BY dimension, old_id) > 1 AS shared, max(old_id) OVER (PARTITION BY dimension) AS largest FROM members)
SELECT dimension, Member_Name, Unit_Price, old_id, shared,
       CASE WHEN shared THEN largest + row_number() OVER (PARTITION BY dimension, shared ORDER BY old_id, Member_Name, Unit_Price)
            ELSE old_id END AS new_id
FROM marked
"""

# The same cleaning, over the last readable fetch of each file taken as one run.
EXPENSE_REFRESH_SQL = "WITH current_files AS (" + """
  SELECT * REPLACE (1 AS run_id) FROM source_files WHERE kind = 'expense' AND http_status = 200 AND sheets IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY uri, Branch_ID ORDER BY fetched_at DESC, src_id DESC) = 1
), """ + EXPENSE_ROWS_CTE.replace("source_files", "current_files") + """
SELECT src_id, row_no, Branch_ID, TransactionDate::DATE AS Date_ID, Type AS Expense_Name, Payment AS Amount_Spent FROM kept
"""

DOUBLE_PAYMENTS_SQL = f"""
SELECT Branch_ID, Date_ID, Expense_Name, Amount_Spent, count(*) AS payments, count(DISTINCT src_id) AS files,
       list({{'src_id': src_id, 'row_no': row_no}} ORDER BY src_id, row_no) AS entries
FROM ({EXPENSE_REFRESH_SQL}) GROUP BY ALL HAVING count(*) > 1
"""

_SPELLING = "lower(regexp_replace({v}, '[' || " + _WS + " || ']+', ' ', 'g'))"

UNITE_PRODUCT_SPELLINGS_SQL = f"""
WITH products AS (SELECT *, {f(_SPELLING, "Product_Name")} AS spelling FROM ({SURROGATE_KEYS_SQL})),
united AS (
  SELECT spelling, Unit_Price, min(Product_ID) AS Product_ID, arg_min(Product_Name, Product_ID) AS Product_Name
  FROM products GROUP BY spelling, Unit_Price
),
listed AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, Branch_ID, {f(_SPELLING, "Description")}, Cost ORDER BY src_id, row_no) AS turn
  FROM {inventory("kept")}
)
SELECT run_id, Branch_ID, Product_ID, InventoryDate AS Date_ID, Product_Name, QtyOutStock AS Stock_Level
FROM listed JOIN united ON spelling = {f(_SPELLING, "Description")} AND Unit_Price = Cost WHERE turn = 1
"""


def _respelt(kind: str, names: tuple[str, ...]) -> str:
    """Sheet rows of ``kind`` whose misspelt headers are replaced, and the files that have some."""
    required = "[" + ", ".join(f"'{n}'" for n in names) + "]"
    alike = f"h IS NOT NULL AND NOT list_contains({required}, h) AND lower({f(STRIP, 'h')}) = lower(n)"
    return f"""
{kind}_gaps AS (
  SELECT src_id, cells, n, len(list_filter(cells, lambda h: {alike})) AS near
  FROM {kind}_rows, unnest({required}) AS r(n)
  WHERE sheet_no = 0 AND row_no = 0 AND NOT coalesce(list_contains(cells, n), false)
),
{kind}_misnamed AS (SELECT src_id, list(n) AS gaps FROM {kind}_gaps GROUP BY src_id HAVING bool_and(near = 1)),
{kind}_respelt AS (
  SELECT r.src_id, sheet_no, row_no,
         CASE WHEN sheet_no = 0 AND row_no = 0 AND gaps IS NOT NULL THEN list_transform(cells, lambda h:
           coalesce(list_filter(gaps, lambda n: {alike})[1], h)) ELSE cells END AS cells
  FROM {kind}_rows r LEFT JOIN {kind}_misnamed m ON r.src_id = m.src_id
)"""


RECOVER_MISNAMED_FILES_SQL = f"""
WITH {_respelt("expense", ("TransactionDate", "Type", "Payment"))}, {_respelt("inventory", ("Description", "Cost", "QtyOutStock"))},
expenses AS (WITH {EXPENSE_ROWS_CTE.replace("expense_rows", "expense_respelt")} SELECT * FROM kept),
stock AS (WITH {INVENTORY_ROWS_CTE.replace("inventory_rows", "inventory_respelt")} SELECT * FROM kept)
SELECT src_id, row_no, run_id, 'expense' AS kind, Branch_ID, TransactionDate::DATE AS Date_ID, Type AS Member_Name,
       NULL::DOUBLE AS Unit_Price, Payment AS Amount_Spent, NULL::BIGINT AS Stock_Level
FROM expenses WHERE src_id IN (SELECT src_id FROM expense_misnamed)
UNION ALL
SELECT src_id, row_no, run_id, 'inventory', Branch_ID, InventoryDate, Description, Cost, NULL, QtyOutStock
FROM stock WHERE src_id IN (SELECT src_id FROM inventory_misnamed)
"""
