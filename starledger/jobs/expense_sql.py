"""The expense jobs restated as DuckDB SQL.

Each constant states, independently of the Spark code, what a job returns when
the input tables are registered as views under their own names. The tests run
both and compare them row for row.
"""

from __future__ import annotations

from starledger.functions.text import MISSING_TOKENS, STRIP_CHARS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_WS = " || ".join(f"chr({ord(c)})" for c in STRIP_CHARS)
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"

# Title case: runs of cased letters start upper, continue lower.
TITLE = (
    "array_to_string(list_transform(regexp_extract_all({v}, '[" + _CASED + "]+|[^" + _CASED + "]+'), "
    "lambda p: CASE WHEN regexp_full_match(p[1], '[" + _CASED + "]') THEN upper(p[1]) || lower(p[2:]) "
    "ELSE p END), '')"
)
STRIP = "trim({v}, " + _WS + ")"

ISO_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
ISO_D = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
US_D = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"

PARSE_TS = (
    "CASE WHEN regexp_full_match({v}, '" + ISO_TS + "') AND substr({v}, 1, 4)::INT >= 1 "
    "AND substr({v}, 12, 2)::INT < 24 AND substr({v}, 15, 2)::INT < 60 AND substr({v}, 18, 2)::INT < 60 "
    "THEN try_cast({v} AS TIMESTAMP) "
    "WHEN regexp_full_match({v}, '" + ISO_D + "') AND substr({v}, 1, 4)::INT >= 1 "
    "THEN try_cast({v} AS DATE)::TIMESTAMP "
    "WHEN regexp_full_match({v}, '" + US_D + "') AND split_part({v}, '/', 3)::INT >= 1 "
    "THEN try_cast(split_part({v}, '/', 3) || '-' || lpad(split_part({v}, '/', 1), 2, '0') || '-' "
    "|| lpad(split_part({v}, '/', 2), 2, '0') AS DATE)::TIMESTAMP END"
)
NUMBER = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"
PARSE_NUM = (
    "(CASE WHEN regexp_full_match({v}, '" + NUMBER + "') "
    "AND isfinite(try_cast(trim({v}, ' ' || chr(9)) AS DOUBLE)) "
    "THEN try_cast(trim({v}, ' ' || chr(9)) AS DOUBLE) END)"
)


def f(template: str, v: str) -> str:
    return template.replace("{v}", v)


_NAMED = ("Type", "TransactionDate", "Payment", "Particulars", "TransactedBy")

# Readable expense files with their header, and their data rows with missing
# tokens nulled and the named cells looked up by header position.
EXPENSE_ROWS_CTE = f"""
hdr AS (
  SELECT src_id, any_value(cells) AS header FROM expense_rows
  WHERE sheet_no = 0 AND row_no = 0 GROUP BY src_id
),
files AS (
  SELECT f.src_id, f.run_id, f.Branch_ID, h.header
  FROM source_files f LEFT JOIN hdr h USING (src_id)
  WHERE f.kind = 'expense' AND f.http_status = 200 AND f.sheets IS NOT NULL
),
raw AS (
  SELECT src_id, row_no, any_value(cells) AS cells FROM expense_rows
  WHERE sheet_no = 0 AND row_no >= 1 GROUP BY src_id, row_no
),
data AS (
  SELECT fl.run_id, r.src_id, r.row_no, fl.Branch_ID, fl.header,
         list_transform(r.cells, lambda c: CASE WHEN c IN ({_TOKENS}) OR c = '' THEN NULL ELSE c END) AS cells
  FROM raw r JOIN files fl USING (src_id)
),
named AS (
  SELECT *,
    {", ".join(f"CASE WHEN coalesce(list_position(header, '{n}'), 0) > 0 THEN cells[list_position(header, '{n}')] END AS {n}_raw" for n in _NAMED)},
    list_sort(list_filter(list_transform(
      list_filter(
        list_transform(coalesce(header, []::VARCHAR[]), lambda h, i: {{
          'name': CASE WHEN h IS NULL OR h = '' THEN 'Unnamed: ' || (i - 1)::VARCHAR
                       WHEN len(list_filter(header[1:i - 1], lambda x: x = h)) > 0
                       THEN h || '.' || len(list_filter(header[1:i - 1], lambda x: x = h))::VARCHAR
                       ELSE h END,
          'pos': i}}),
        lambda c: c.name NOT IN ('Type', 'TransactionDate', 'Payment', 'Particulars', 'TransactedBy', 'Branch_ID')),
      lambda c: {{'name': c.name, 'value': cells[c.pos]}}),
      lambda p: p.value IS NOT NULL)) AS extras,
    list_bool_and(list_transform(cells, lambda c: c IS NULL)) AS blank
  FROM data
),
cleaned AS (
  SELECT run_id, src_id, row_no, Branch_ID, extras, blank,
    Type_raw IS NULL OR TransactionDate_raw IS NULL OR Payment_raw IS NULL AS missing,
    {f(TITLE, f(STRIP, "Type_raw"))} AS Type,
    {f(STRIP, "Particulars_raw")} AS Particulars,
    {f(TITLE, f(STRIP, "TransactedBy_raw"))} AS TransactedBy,
    {f(PARSE_TS, "TransactionDate_raw")} AS TransactionDate,
    coalesce({f(PARSE_NUM, "Payment_raw")}, 0.0) AS Payment
  FROM named
),
classified AS (
  SELECT *, CASE WHEN blank THEN 'blank' WHEN missing THEN 'missing_required'
                 WHEN TransactionDate IS NULL THEN 'bad_date'
                 WHEN NOT (Payment > 0) THEN 'non_positive_payment' END AS reason
  FROM cleaned
),
kept AS (
  SELECT run_id, first[1] AS src_id, first[2] AS row_no, Branch_ID, Type, TransactionDate, Payment,
         Particulars, TransactedBy
  FROM (
    SELECT run_id, Branch_ID, Type, TransactionDate, Payment, Particulars, TransactedBy, extras,
           min([src_id, row_no]) AS first
    FROM classified WHERE reason IS NULL
    GROUP BY run_id, Branch_ID, Type, TransactionDate, Payment, Particulars, TransactedBy, extras
  )
)
"""

CLEAN_EXPENSES_SQL = "WITH " + EXPENSE_ROWS_CTE + """
SELECT run_id, src_id, row_no, Branch_ID, Type, TransactionDate, Payment, Particulars, TransactedBy FROM kept
"""

EXPENSE_REJECTS_SQL = "WITH " + EXPENSE_ROWS_CTE + """
SELECT run_id, src_id, row_no, reason FROM classified WHERE reason IS NOT NULL
UNION ALL
SELECT c.run_id, c.src_id, c.row_no, 'duplicate' FROM classified c
WHERE c.reason IS NULL AND NOT EXISTS (SELECT 1 FROM kept k WHERE k.src_id = c.src_id AND k.row_no = c.row_no)
"""

DIM_EXPENSE_TYPE_SQL = "WITH " + EXPENSE_ROWS_CTE + """,
members AS (SELECT run_id, Type, min([src_id, row_no]) AS first FROM kept GROUP BY run_id, Type)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY first)::BIGINT AS Expense_Type_ID,
       Type AS Expense_Name
FROM members
"""

FACT_EXPENSE_SQL = "WITH " + EXPENSE_ROWS_CTE + """,
members AS (SELECT run_id, Type, min([src_id, row_no]) AS first FROM kept GROUP BY run_id, Type),
dim AS (SELECT run_id, Type, row_number() OVER (PARTITION BY run_id ORDER BY first)::BIGINT AS id FROM members)
SELECT k.run_id, k.TransactionDate::DATE AS Date_ID, k.Branch_ID, d.id AS Expense_Type_ID, k.Payment AS Amount_Spent
FROM kept k JOIN dim d ON k.run_id = d.run_id AND k.Type = d.Type
"""

DIM_TIME_SQL = "WITH " + EXPENSE_ROWS_CTE + """
SELECT Date_ID, year(Date_ID)::INT AS Year, month(Date_ID)::INT AS Month, day(Date_ID)::INT AS Day,
       dayname(Date_ID) AS Weekday
FROM (SELECT DISTINCT TransactionDate::DATE AS Date_ID FROM kept)
"""

PARSE_TIMESTAMP_SQL = "WITH " + EXPENSE_ROWS_CTE + f"""
SELECT value, {f(PARSE_TS, "value")} AS parsed
FROM (SELECT DISTINCT TransactionDate_raw AS value FROM named WHERE TransactionDate_raw IS NOT NULL)
"""

TITLE_CASE_SQL = "WITH " + EXPENSE_ROWS_CTE + f""",
vals AS (
  SELECT {f(STRIP, "Type_raw")} AS value FROM named WHERE Type_raw IS NOT NULL
  UNION SELECT {f(STRIP, "TransactedBy_raw")} FROM named WHERE TransactedBy_raw IS NOT NULL
)
SELECT value, {f(TITLE, "value")} AS titled FROM vals
"""

EXPENSE_ETL_SQL = "WITH " + EXPENSE_ROWS_CTE + """,
members AS (SELECT Type, min([run_id, src_id, row_no]) AS first FROM kept GROUP BY Type),
added AS (
  SELECT Type, (SELECT max(Expense_Type_ID) FROM stored_expense_types)
               + row_number() OVER (ORDER BY first) AS id
  FROM members m WHERE NOT EXISTS (SELECT 1 FROM stored_expense_types s WHERE s.Expense_Name = m.Type)
),
dim AS (
  SELECT DISTINCT Expense_Name AS Type, Expense_Type_ID AS id FROM stored_expense_types
  UNION ALL SELECT Type, id FROM added
)
SELECT k.TransactionDate::DATE AS Date_ID, k.Branch_ID, d.id::BIGINT AS Expense_Type_ID, k.Payment AS Amount_Spent
FROM kept k JOIN dim d ON k.Type = d.Type
"""

_W = "WITH " + EXPENSE_ROWS_CTE

DEDUP_ROWS_SQL = _W + "SELECT run_id, src_id, row_no FROM kept"

DISTINCT_VALUES_SQL = _W + """
SELECT run_id, Type, first[1] AS first_src_id, first[2] AS first_row_no
FROM (SELECT run_id, Type, min([src_id, row_no]) AS first FROM kept GROUP BY run_id, Type)
"""

LOOKUP_KEY_SQL = _W + """
SELECT k.src_id, k.row_no, k.Type, s.Expense_Type_ID
FROM kept k LEFT JOIN (SELECT DISTINCT Expense_Type_ID, Expense_Name FROM stored_expense_types) s
  ON k.Type = s.Expense_Name
"""

ANTI_JOIN_SQL = _W + """
SELECT 'type' AS what, Type AS member FROM (SELECT DISTINCT Type FROM kept)
WHERE Type NOT IN (SELECT Expense_Name FROM stored_expense_types)
UNION ALL
SELECT 'date', strftime(d, '%Y-%m-%d') FROM (SELECT DISTINCT TransactionDate::DATE AS d FROM kept)
WHERE d NOT IN (SELECT Date_ID FROM stored_dates)
"""

RENAME_COLUMNS_SQL = _W + """
SELECT run_id, src_id, row_no, Branch_ID, Type AS Expense_Name, TransactionDate::DATE AS Date_ID,
       Payment AS Amount_Spent
FROM kept
"""

DROP_EMPTY_ROWS_SQL = _W + "SELECT src_id, row_no FROM named WHERE NOT blank"

CLEAN_OPTIONAL_COLUMNS_SQL = _W + f"""
SELECT src_id, row_no, {f(STRIP, "Particulars_raw")} AS Particulars,
       {f(TITLE, f(STRIP, "TransactedBy_raw"))} AS TransactedBy
FROM named
"""

_REQUIRED = "Type_raw IS NOT NULL AND TransactionDate_raw IS NOT NULL AND Payment_raw IS NOT NULL"

DROP_INVALID_DATES_SQL = _W + f"""
SELECT src_id, row_no, TransactionDate FROM (
  SELECT src_id, row_no, {f(PARSE_TS, "TransactionDate_raw")} AS TransactionDate FROM named WHERE {_REQUIRED})
WHERE TransactionDate IS NOT NULL
"""

TIMESTAMP_TO_DATE_SQL = _W + f"""
SELECT src_id, row_no, TransactionDate::DATE AS Date_ID FROM (
  SELECT src_id, row_no, {f(PARSE_TS, "TransactionDate_raw")} AS TransactionDate FROM named WHERE {_REQUIRED})
WHERE TransactionDate IS NOT NULL
"""

_PARSED_DATES = _W + f""",
parsed AS (SELECT DISTINCT ({f(PARSE_TS, "TransactionDate_raw")})::DATE AS Date_ID FROM named WHERE {_REQUIRED})
"""

DATE_PARTS_SQL = _PARSED_DATES + """
SELECT Date_ID, year(Date_ID)::INT AS Year, month(Date_ID)::INT AS Month, day(Date_ID)::INT AS Day
FROM parsed WHERE Date_ID IS NOT NULL
"""

WEEKDAY_NAME_SQL = _PARSED_DATES + "SELECT Date_ID, dayname(Date_ID) AS Weekday FROM parsed WHERE Date_ID IS NOT NULL"

DATE_TO_TIMESTAMP_SQL = _W + """
SELECT DISTINCT TransactionDate::DATE AS Date_ID, TransactionDate::DATE::TIMESTAMP AS Date_TS FROM kept
"""

FILL_ZERO_SQL = _W + f"""
SELECT src_id, row_no, coalesce({f(PARSE_NUM, "Payment_raw")}, 0.0) AS Payment FROM named WHERE {_REQUIRED}
"""

FILTER_POSITIVE_SQL = _W + f"""
SELECT src_id, row_no, Payment FROM (
  SELECT src_id, row_no, coalesce({f(PARSE_NUM, "Payment_raw")}, 0.0) AS Payment FROM named WHERE {_REQUIRED})
WHERE Payment > 0
"""

_STORED_TYPES = "(SELECT DISTINCT Expense_Type_ID, Expense_Name FROM stored_expense_types)"

LOAD_STAR_SQL = _W + f""",
members AS (SELECT Type, min([run_id, src_id, row_no]) AS first FROM kept GROUP BY Type)
SELECT Expense_Type_ID, Expense_Name FROM {_STORED_TYPES}
UNION ALL
SELECT ((SELECT coalesce(max(Expense_Type_ID), 0) FROM stored_expense_types)
        + row_number() OVER (ORDER BY first))::BIGINT, Type
FROM members WHERE Type NOT IN (SELECT Expense_Name FROM stored_expense_types)
"""

INITIAL_EXPENSE_LOAD_SQL = _W + """
SELECT row_number() OVER (ORDER BY first)::BIGINT AS Expense_Type_ID, Type AS Expense_Name
FROM (SELECT Type, min([run_id, src_id, row_no]) AS first FROM kept GROUP BY Type)
"""

INSERT_MISSING_SQL = _W + f""",
staged AS (
  SELECT row_number() OVER (ORDER BY first)::BIGINT AS Expense_Type_ID, Type AS Expense_Name
  FROM (SELECT Type, min([run_id, src_id, row_no]) AS first FROM kept GROUP BY Type)
)
SELECT Expense_Type_ID, Expense_Name FROM {_STORED_TYPES}
UNION ALL
SELECT * FROM staged WHERE Expense_Name NOT IN (SELECT Expense_Name FROM stored_expense_types)
"""

OVERWRITE_TABLE_SQL = _W + """,
members AS (SELECT run_id, Type, min([src_id, row_no]) AS first FROM kept GROUP BY run_id, Type),
dims AS (SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY first)::BIGINT AS Expense_Type_ID,
                Type AS Expense_Name FROM members)
SELECT Expense_Type_ID, Expense_Name FROM dims WHERE run_id = (SELECT max(run_id) FROM files)
"""

APPEND_FACTS_SQL = FACT_EXPENSE_SQL

EXPENSE_RELOAD_TWICE_SQL = f"SELECT * FROM ({EXPENSE_ETL_SQL}) UNION ALL SELECT * FROM ({EXPENSE_ETL_SQL})"
