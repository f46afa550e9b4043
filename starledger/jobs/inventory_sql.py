"""The inventory jobs restated as DuckDB SQL; see ``expense_sql``."""

from __future__ import annotations

from starledger.jobs.expense_sql import PARSE_NUM, STRIP, _TOKENS, f

# Files whose header has all three read columns, their data rows, cleaning
# and keep-first de-duplication per run, branch, name and cost.
INVENTORY_ROWS_CTE = f"""
hdr AS (
  SELECT src_id, any_value(cells) AS header FROM inventory_rows
  WHERE sheet_no = 0 AND row_no = 0 GROUP BY src_id
),
snap AS (
  SELECT run_id, min(fetched_at)::DATE AS InventoryDate FROM source_files
  WHERE http_status = 200 AND sheets IS NOT NULL GROUP BY run_id
),
files AS (
  SELECT f.src_id, f.run_id, f.Branch_ID, h.header, s.InventoryDate
  FROM source_files f JOIN hdr h USING (src_id) LEFT JOIN snap s USING (run_id)
  WHERE f.kind = 'inventory' AND f.http_status = 200 AND f.sheets IS NOT NULL
    AND list_contains(h.header, 'Description') AND list_contains(h.header, 'Cost')
    AND list_contains(h.header, 'QtyOutStock')
),
raw AS (
  SELECT src_id, row_no, any_value(cells) AS cells FROM inventory_rows
  WHERE sheet_no = 0 AND row_no >= 1 GROUP BY src_id, row_no
),
data AS (
  SELECT fl.run_id, r.src_id, r.row_no, fl.Branch_ID, fl.InventoryDate, fl.header,
         list_transform(r.cells, lambda c: CASE WHEN c IN ({_TOKENS}) OR c = '' THEN NULL ELSE c END) AS cells
  FROM raw r JOIN files fl USING (src_id)
),
named AS (
  SELECT *,
    cells[list_position(header, 'Description')] AS d_raw,
    cells[list_position(header, 'Cost')] AS c_raw,
    cells[list_position(header, 'QtyOutStock')] AS q_raw,
    list_bool_and(list_transform(cells, lambda c: c IS NULL)) AS blank
  FROM data
),
cleaned AS (
  SELECT run_id, src_id, row_no, Branch_ID, InventoryDate, blank,
    d_raw IS NULL OR c_raw IS NULL OR q_raw IS NULL AS missing,
    {f(STRIP, "d_raw")} AS Description,
    coalesce({f(PARSE_NUM, "c_raw")}, 0.0) AS Cost,
    coalesce(CASE WHEN abs(trunc(coalesce({f(PARSE_NUM, "q_raw")}, 0.0))) < 9.2233720368547758e18
                  THEN trunc(coalesce({f(PARSE_NUM, "q_raw")}, 0.0))::BIGINT END, 0) AS QtyOutStock
  FROM named
),
classified AS (
  SELECT *, CASE WHEN blank THEN 'blank' WHEN missing THEN 'missing_required'
                 WHEN NOT (Cost > 0) THEN 'non_positive_cost'
                 WHEN QtyOutStock < 0 THEN 'negative_quantity' END AS reason
  FROM cleaned
),
kept AS (
  SELECT run_id, first[1]::BIGINT AS src_id, first[2]::BIGINT AS row_no, Branch_ID, InventoryDate,
         Description, Cost, first[3]::BIGINT AS QtyOutStock
  FROM (
    SELECT run_id, Branch_ID, Description, Cost, any_value(InventoryDate) AS InventoryDate,
           min([src_id, row_no, QtyOutStock]) AS first
    FROM classified WHERE reason IS NULL
    GROUP BY run_id, Branch_ID, Description, Cost
  )
)
"""

CLEAN_INVENTORY_SQL = "WITH " + INVENTORY_ROWS_CTE + """
SELECT run_id, src_id, row_no, Branch_ID, InventoryDate, Description, Cost, QtyOutStock FROM kept
"""

DIM_PRODUCT_SQL = "WITH " + INVENTORY_ROWS_CTE + """,
members AS (SELECT run_id, Description, Cost, min([src_id, row_no]) AS first FROM kept GROUP BY ALL)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY first)::BIGINT AS Product_ID,
       Description AS Product_Name, Cost AS Unit_Price
FROM members
"""

FACT_INVENTORY_SQL = "WITH " + INVENTORY_ROWS_CTE + """,
members AS (SELECT run_id, Description, Cost, min([src_id, row_no]) AS first FROM kept GROUP BY ALL),
dim AS (SELECT run_id, Description, Cost, row_number() OVER (PARTITION BY run_id ORDER BY first)::BIGINT AS id
        FROM members)
SELECT k.run_id, k.InventoryDate AS Date_ID, k.Branch_ID, d.id AS Product_ID, k.QtyOutStock AS Stock_Level
FROM kept k JOIN dim d ON k.run_id = d.run_id AND k.Description = d.Description AND k.Cost = d.Cost
"""

SURROGATE_KEYS_SQL = "WITH " + INVENTORY_ROWS_CTE + """,
members AS (SELECT Description, Cost, min([run_id, src_id, row_no]) AS first FROM kept GROUP BY ALL)
SELECT row_number() OVER (ORDER BY first)::BIGINT AS Product_ID, Description AS Product_Name, Cost AS Unit_Price
FROM members
"""

INVENTORY_ETL_SQL = "WITH " + INVENTORY_ROWS_CTE + """,
members AS (SELECT Description, Cost, min([run_id, src_id, row_no]) AS first FROM kept GROUP BY ALL),
stored AS (SELECT DISTINCT Product_ID, Product_Name, Unit_Price FROM stored_products),
added AS (
  SELECT Description, Cost, (SELECT coalesce(max(Product_ID), 0) FROM stored) + row_number() OVER (ORDER BY first) AS id
  FROM members m
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.Product_Name = m.Description AND s.Unit_Price = m.Cost)
),
dim AS (SELECT Product_Name AS Description, Unit_Price AS Cost, Product_ID AS id FROM stored
        UNION ALL SELECT Description, Cost, id FROM added)
SELECT k.InventoryDate AS Date_ID, k.Branch_ID, d.id::BIGINT AS Product_ID, k.QtyOutStock AS Stock_Level
FROM kept k JOIN dim d ON k.Description = d.Description AND k.Cost = d.Cost
"""

INVENTORY_REJECTS_SQL = "WITH " + INVENTORY_ROWS_CTE + """,
rejected_files AS (
  SELECT f.src_id, f.run_id FROM source_files f LEFT JOIN hdr h USING (src_id)
  WHERE f.kind = 'inventory' AND f.http_status = 200 AND f.sheets IS NOT NULL
    AND NOT coalesce(list_contains(h.header, 'Description') AND list_contains(h.header, 'Cost')
                     AND list_contains(h.header, 'QtyOutStock'), false)
)
SELECT run_id, src_id, row_no, reason FROM classified WHERE reason IS NOT NULL
UNION ALL
SELECT c.run_id, c.src_id, c.row_no, 'duplicate' FROM classified c
WHERE c.reason IS NULL AND NOT EXISTS (SELECT 1 FROM kept k WHERE k.src_id = c.src_id AND k.row_no = c.row_no)
UNION ALL
SELECT rf.run_id, r.src_id, r.row_no, 'file_rejected' FROM raw r JOIN rejected_files rf USING (src_id)
"""

_W = "WITH " + INVENTORY_ROWS_CTE

DEDUP_KEEP_FIRST_SQL = _W + "SELECT run_id, src_id, row_no, Branch_ID, Description, Cost, QtyOutStock FROM kept"

DISTINCT_TUPLES_SQL = _W + """
SELECT run_id, Description, Cost, first[1] AS first_src_id, first[2] AS first_row_no
FROM (SELECT run_id, Description, Cost, min([src_id, row_no]) AS first FROM kept GROUP BY ALL)
"""

_STORED = "(SELECT DISTINCT Product_ID, Product_Name, Unit_Price FROM stored_products)"

LOOKUP_KEY_COMPOSITE_SQL = _W + f"""
SELECT k.src_id, k.row_no, k.Description, k.Cost, s.Product_ID
FROM kept k LEFT JOIN {_STORED} s ON k.Description = s.Product_Name AND k.Cost = s.Unit_Price
"""

ANTI_JOIN_COMPOSITE_SQL = _W + f"""
SELECT DISTINCT Description AS Product_Name, Cost AS Unit_Price FROM kept k
WHERE NOT EXISTS (SELECT 1 FROM {_STORED} s WHERE s.Product_Name = k.Description AND s.Unit_Price = k.Cost)
"""

SELECT_COLUMNS_SQL = _W + """
SELECT InventoryDate AS Date_ID, Branch_ID, Description AS Product_Name, Cost AS Unit_Price,
       QtyOutStock AS Stock_Level
FROM kept
"""

FILTER_NON_NEGATIVE_SQL = _W + """
SELECT src_id, row_no, QtyOutStock FROM cleaned WHERE NOT missing AND QtyOutStock >= 0
"""

STAMP_SNAPSHOT_DATE_SQL = _W + "SELECT src_id, row_no, InventoryDate FROM data"

TRUNCATE_TO_INT_SQL = _W + f"""
SELECT value, coalesce(CASE WHEN abs(trunc(coalesce({f(PARSE_NUM, "value")}, 0.0))) < 9.2233720368547758e18
                            THEN trunc(coalesce({f(PARSE_NUM, "value")}, 0.0))::BIGINT END, 0) AS quantity
FROM (SELECT DISTINCT q_raw AS value FROM named WHERE q_raw IS NOT NULL)
"""

MERGE_DIM_PRODUCT_SQL = _W + f""",
members AS (SELECT Description, Cost, min([run_id, src_id, row_no]) AS first FROM kept GROUP BY ALL)
SELECT Product_ID, Product_Name, Unit_Price FROM {_STORED}
UNION ALL
SELECT ((SELECT coalesce(max(Product_ID), 0) FROM stored_products) + row_number() OVER (ORDER BY first))::BIGINT,
       Description, Cost
FROM members m
WHERE NOT EXISTS (SELECT 1 FROM {_STORED} s WHERE s.Product_Name = m.Description AND s.Unit_Price = m.Cost)
"""

INSERT_MISSING_COMPOSITE_SQL = _W + f""",
staged AS (
  SELECT row_number() OVER (ORDER BY first)::BIGINT AS Product_ID, Description AS Product_Name, Cost AS Unit_Price
  FROM (SELECT Description, Cost, min([run_id, src_id, row_no]) AS first FROM kept GROUP BY ALL)
)
SELECT Product_ID, Product_Name, Unit_Price FROM {_STORED}
UNION ALL
SELECT * FROM staged t
WHERE NOT EXISTS (SELECT 1 FROM {_STORED} s WHERE s.Product_Name = t.Product_Name AND s.Unit_Price = t.Unit_Price)
"""

INITIAL_INVENTORY_LOAD_SQL = _W + """,
dim AS (SELECT Description, Cost, row_number() OVER (ORDER BY first)::BIGINT AS id
        FROM (SELECT Description, Cost, min([run_id, src_id, row_no]) AS first FROM kept GROUP BY ALL))
SELECT k.InventoryDate AS Date_ID, k.Branch_ID, d.id AS Product_ID, k.QtyOutStock AS Stock_Level
FROM kept k JOIN dim d ON k.Description = d.Description AND k.Cost = d.Cost
"""
