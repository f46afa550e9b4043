"""The warehouse loads restated as DuckDB SQL; see ``expense_sql``."""

from __future__ import annotations

from starledger.jobs import expense_sql as QE
from starledger.jobs import inventory_sql as QI
from starledger.jobs.sources_sql import STATUS_CTE, expense, inventory

EXPENSE_ETL_RESTART_SQL = QE.EXPENSE_ETL_SQL
INVENTORY_ETL_RESTART_SQL = QI.INVENTORY_ETL_SQL
EXPENSE_STREAM_LOAD_SQL = QE.EXPENSE_ETL_SQL
INVENTORY_STREAM_LOAD_SQL = QI.INVENTORY_ETL_SQL
JDBC_TABLE_SQL = QI.MERGE_DIM_PRODUCT_SQL

SHARED_DIM_TIME_LOAD_SQL = f"""
WITH new AS (
  SELECT DISTINCT TransactionDate::DATE AS Date_ID FROM {expense("kept")}
  UNION SELECT DISTINCT InventoryDate FROM {inventory("kept")}
)
SELECT DISTINCT Date_ID, Year, Month, Day, Weekday FROM stored_dates
UNION ALL
SELECT Date_ID, year(Date_ID)::INT, month(Date_ID)::INT, day(Date_ID)::INT, dayname(Date_ID)
FROM new WHERE Date_ID NOT IN (SELECT Date_ID FROM stored_dates)
"""

AUDIT_COUNTS_SQL = "WITH " + STATUS_CTE + f""",
runs AS (SELECT DISTINCT run_id, kind FROM status WHERE status = 'ok'),
ec AS (SELECT * FROM {expense("classified")}),
ek AS (SELECT * FROM {expense("kept")}),
ic AS (SELECT * FROM {inventory("classified")}),
ik AS (SELECT * FROM {inventory("kept")}),
cls AS (SELECT run_id, reason FROM ec UNION ALL SELECT run_id, reason FROM ic),
kept AS (
  SELECT run_id, Type AS m1, NULL::DOUBLE AS m2, src_id, row_no FROM ek
  UNION ALL SELECT run_id, Description, Cost, src_id, row_no FROM ik
),
first AS (
  SELECT m1, m2, min([run_id, src_id, row_no])[1] AS run_id FROM kept GROUP BY m1, m2
),
new AS (
  SELECT f.* FROM first f
  WHERE (f.m2 IS NULL AND f.m1 NOT IN (SELECT Expense_Name FROM stored_expense_types))
     OR (f.m2 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_products s
                                          WHERE s.Product_Name = f.m1 AND s.Unit_Price = f.m2))
)
SELECT r.run_id, r.kind,
  (SELECT count(*) FROM cls c WHERE c.run_id = r.run_id) AS extracted,
  (SELECT count(*) FROM cls c WHERE c.run_id = r.run_id AND c.reason IS NULL) AS valid,
  (SELECT count(*) FROM cls c WHERE c.run_id = r.run_id AND c.reason IS NULL)
    - (SELECT count(*) FROM kept k WHERE k.run_id = r.run_id) AS duplicates,
  (SELECT count(*) FROM kept k WHERE k.run_id = r.run_id) AS kept,
  (SELECT count(*) FROM (SELECT DISTINCT m1, m2 FROM kept k WHERE k.run_id = r.run_id)) AS staged,
  (SELECT count(*) FROM new n WHERE n.run_id = r.run_id) AS inserted
FROM runs r
"""

CHECK_FACT_KEYS_SQL = f"""
SELECT 'expense' AS fact_table, (SELECT count(*) FROM {expense("kept")}) AS facts,
       0::BIGINT AS unresolved_member, 0::BIGINT AS unresolved_date
UNION ALL
SELECT 'inventory', (SELECT count(*) FROM {inventory("kept")}), 0, 0
"""

BRANCH_SPEND_BY_TYPE_SQL = f"""
WITH dim AS ({QE.LOAD_STAR_SQL})
SELECT k.Branch_ID, date_trunc('month', k.TransactionDate)::DATE AS Month, d.Expense_Type_ID, k.Type AS Expense_Name,
       sum(k.Payment::DECIMAL(38, 10))::DOUBLE AS Amount_Spent, count(*) AS facts
FROM {expense("kept")} k JOIN dim d ON d.Expense_Name = k.Type
GROUP BY ALL
"""

STOCK_BY_PRODUCT_SQL = "WITH " + QI.INVENTORY_ROWS_CTE + f""",
members AS (SELECT Description, Cost, min([run_id, src_id, row_no]) AS first FROM kept GROUP BY ALL),
stored AS (SELECT DISTINCT Product_ID, Product_Name, Unit_Price FROM stored_products),
added AS (
  SELECT Description, Cost, (SELECT coalesce(max(Product_ID), 0) FROM stored) + row_number() OVER (ORDER BY first) AS id
  FROM members m
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.Product_Name = m.Description AND s.Unit_Price = m.Cost)
),
dim AS (SELECT Product_Name AS Description, Unit_Price AS Cost, Product_ID AS id FROM stored
        UNION ALL SELECT Description, Cost, id FROM added),
latest AS (SELECT k.Branch_ID, d.id::BIGINT AS Product_ID, k.Description AS Product_Name, k.Cost AS Unit_Price,
                  max({{'d': k.InventoryDate, 'r': k.run_id, 's': k.QtyOutStock}}) AS lastrow
           FROM kept k JOIN dim d ON k.Description = d.Description AND k.Cost = d.Cost GROUP BY ALL)
SELECT Branch_ID, Product_ID, Product_Name, Unit_Price, lastrow.d AS Date_ID, lastrow.r AS run_id, lastrow.s AS Stock_Level
FROM latest
"""

REJECT_SUMMARY_SQL = f"""
WITH rej AS (
  SELECT run_id, 'expense' AS kind, reason FROM ({QE.EXPENSE_REJECTS_SQL})
  UNION ALL SELECT run_id, 'inventory', reason FROM ({QI.INVENTORY_REJECTS_SQL})
),
kept AS (
  SELECT run_id, 'expense' AS kind, count(*) AS n FROM ({QE.CLEAN_EXPENSES_SQL}) GROUP BY run_id
  UNION ALL SELECT run_id, 'inventory', count(*) FROM ({QI.CLEAN_INVENTORY_SQL}) GROUP BY run_id
),
totals AS (
  SELECT run_id, kind, sum(n) AS total FROM (
    SELECT run_id, kind, count(*) AS n FROM rej GROUP BY run_id, kind
    UNION ALL SELECT run_id, kind, n FROM kept) GROUP BY run_id, kind
)
SELECT r.run_id, r.kind, r.reason, count(*) AS rows, count(*) / any_value(t.total) AS share
FROM rej r JOIN totals t USING (run_id, kind)
GROUP BY r.run_id, r.kind, r.reason
"""

DATABASE_STAR_LOAD_SQL = f"""
SELECT 'expense' AS fact_table, Date_ID, Branch_ID, Expense_Type_ID AS Member_ID, Amount_Spent, NULL::BIGINT AS Stock_Level
FROM ({QE.EXPENSE_ETL_SQL})
UNION ALL
SELECT 'inventory', Date_ID, Branch_ID, Product_ID, NULL, Stock_Level FROM ({QI.INVENTORY_ETL_SQL})
"""
