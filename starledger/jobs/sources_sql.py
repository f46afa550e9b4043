"""The source reports and the steps that span both kinds, restated as DuckDB
SQL; see ``expense_sql``."""

from __future__ import annotations

from starledger.jobs.expense_sql import EXPENSE_ROWS_CTE, PARSE_NUM, STRIP, f
from starledger.jobs.inventory_sql import INVENTORY_ROWS_CTE

_E = "(WITH " + EXPENSE_ROWS_CTE + " SELECT * FROM {what})"
_I = "(WITH " + INVENTORY_ROWS_CTE + " SELECT * FROM {what})"


def expense(what: str) -> str:
    return _E.replace("{what}", what)


def inventory(what: str) -> str:
    return _I.replace("{what}", what)


STATUS_CTE = """
heads AS (
  SELECT 'expense' AS kind, src_id, any_value(cells) AS header FROM expense_rows
  WHERE sheet_no = 0 AND row_no = 0 GROUP BY src_id
  UNION ALL
  SELECT 'inventory', src_id, any_value(cells) FROM inventory_rows
  WHERE sheet_no = 0 AND row_no = 0 GROUP BY src_id
),
counts AS (
  SELECT 'expense' AS kind, src_id, count(DISTINCT row_no) AS n FROM expense_rows
  WHERE sheet_no = 0 AND row_no >= 1 GROUP BY src_id
  UNION ALL
  SELECT 'inventory', src_id, count(DISTINCT row_no) FROM inventory_rows
  WHERE sheet_no = 0 AND row_no >= 1 GROUP BY src_id
),
status AS (
  SELECT f.*, h.header, c.n,
    CASE WHEN f.http_status = 404 THEN 'not_found'
         WHEN f.http_status <> 200 THEN 'fetch_failed'
         WHEN f.sheets IS NULL THEN 'not_workbook'
         WHEN f.kind = 'inventory' AND NOT coalesce(list_contains(h.header, 'Description')
              AND list_contains(h.header, 'Cost') AND list_contains(h.header, 'QtyOutStock'), false)
         THEN 'missing_columns'
         ELSE 'ok' END AS status
  FROM source_files f
  LEFT JOIN heads h ON h.src_id = f.src_id AND h.kind = f.kind
  LEFT JOIN counts c ON c.src_id = f.src_id AND c.kind = f.kind
)
"""

SKIP_BAD_SOURCES_SQL = "WITH " + STATUS_CTE + """
SELECT src_id, kind, Branch_ID, status, (CASE WHEN status = 'ok' THEN coalesce(n, 0) ELSE 0 END)::BIGINT AS data_rows
FROM status
"""

GUARD_NO_SOURCES_SQL = "WITH " + STATUS_CTE + """
SELECT run_id, any_value(kind) AS kind, count(*) AS files, count(*) FILTER (WHERE status = 'ok') AS files_read,
       count(*) FILTER (WHERE status = 'ok') > 0 AS proceeds
FROM status GROUP BY run_id
"""

CHECK_HEADERS_SQL = "WITH " + STATUS_CTE + f""",
req AS (
  SELECT src_id, kind, coalesce(header, []::VARCHAR[]) AS header,
         CASE WHEN kind = 'expense' THEN ['TransactionDate', 'Type', 'Payment']
              ELSE ['Description', 'Cost', 'QtyOutStock'] END AS required
  FROM status WHERE http_status = 200 AND sheets IS NOT NULL
)
SELECT src_id, kind, len(header)::INT AS n_columns,
  list_filter(required, lambda r: NOT list_contains(header, r)) AS missing,
  list_filter(header, lambda h: h IS NOT NULL AND NOT list_contains(required, h)
              AND list_contains(list_transform(required, lambda r: lower(r)), lower({f(STRIP, "h")}))) AS near_miss,
  len(list_distinct(list_transform(list_filter(header, lambda h: h IS NOT NULL), lambda h: lower(h))))
    < len(list_filter(header, lambda h: h IS NOT NULL)) AS case_clash
FROM req
"""

TAG_BRANCH_SQL = f"""
SELECT src_id, row_no, 'expense' AS kind, Branch_ID FROM {expense("data")}
UNION ALL
SELECT src_id, row_no, 'inventory', Branch_ID FROM {inventory("data")}
"""

DROP_MISSING_REQUIRED_SQL = f"""
SELECT src_id, row_no, 'expense' AS kind FROM {expense("named")}
WHERE Type_raw IS NOT NULL AND TransactionDate_raw IS NOT NULL AND Payment_raw IS NOT NULL
UNION ALL
SELECT src_id, row_no, 'inventory' FROM {inventory("named")}
WHERE d_raw IS NOT NULL AND c_raw IS NOT NULL AND q_raw IS NOT NULL
"""

STRIP_TEXT_SQL = f"""
SELECT value, {f(STRIP, "value")} AS stripped FROM (
  SELECT unnest(cells) AS value FROM {expense("data")}
  UNION SELECT unnest(cells) FROM {inventory("data")}
) WHERE value IS NOT NULL
"""

PARSE_NUMBER_SQL = f"""
SELECT value, {f(PARSE_NUM, "value")} AS parsed FROM (
  SELECT Payment_raw AS value FROM {expense("named")}
  UNION SELECT c_raw FROM {inventory("named")}
) WHERE value IS NOT NULL
"""

UNION_BY_NAME_SQL = f"""
WITH d AS {expense("data")},
h AS (SELECT DISTINCT unnest(header) AS name FROM (SELECT DISTINCT src_id, header FROM d))
SELECT d.src_id, d.row_no, h.name AS header,
       CASE WHEN list_position(d.header, h.name) > 0 THEN d.cells[list_position(d.header, h.name)] END AS value
FROM d CROSS JOIN h WHERE h.name IS NOT NULL
"""
