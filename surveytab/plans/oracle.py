"""Reference SQL (DuckDB dialect) stating the results of jobs that SQL can express.

Each statement runs over the study tables registered as views under their
table names (responses, codebook_rows, banner_rows, question_texts). The
statements are written against the study's declared response layout below and
state results independently of the Spark plans; tests compare the two.
"""

from __future__ import annotations

# The declared response layout: non-system columns in order, with their kind
# ("int", "double" or "text").
RESPONSE_QUESTIONS: tuple[tuple[str, str], ...] = (
    ("wave", "int"), ("outlet_id", "int"), ("gender", "int"), ("region", "int"), ("segment", "text"),
    ("age", "int"), ("income", "int"), ("aware", "int"), ("sat", "int"), ("ease", "int"),
    ("value_rating", "int"), ("nps", "int"), ("nps_dk", "int"), ("likely", "double"), ("visits", "int"),
    ("member", "text"), ("brand", "text"), ("channel", "text"), ("q12_r1", "int"), ("q12_r2", "int"),
    ("comment", "text"),
)
BANNER_QUESTION_LIST = ("sat", "nps", "aware", "region", "brand", "member")
ALL_COLUMNS = ("record", "uuid", "source", "date") + tuple(q for q, _ in RESPONSE_QUESTIONS)

_NUMBER_RE = r"'^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$'"
_DK = "(88, 98, 99, -1)"


def _stub(col: str, kind: str) -> str:
    c = f'"{col}"'
    if kind == "int":
        return f"CAST({c} AS VARCHAR)"
    if kind == "double":
        return (f"CASE WHEN isnan({c}) THEN NULL WHEN {c} = floor({c}) THEN CAST(CAST({c} AS BIGINT) AS VARCHAR) "
                f"ELSE CAST({c} AS VARCHAR) END")
    return c


def _num(col: str, kind: str) -> str:
    c = f'"{col}"'
    if kind == "int":
        return f"CAST({c} AS DOUBLE)"
    if kind == "double":
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
    return (f"CASE WHEN regexp_matches({c}, {_NUMBER_RE}) "
            f"THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")


def _long(columns: tuple[tuple[str, str], ...]) -> str:
    parts = []
    for i, (q, kind) in enumerate(columns, start=1):
        parts.append(f"SELECT record, {i} AS col_no, '{q}' AS question, {kind != 'text'} AS is_num, "
                     f"{_stub(q, kind)} AS stub, {_num(q, kind)} AS num FROM responses")
    return "\nUNION ALL\n".join(parts)


# Long answers of every non-system column: (record, col_no, question, is_num, stub, num).
LONG_CTE = f"long AS (\n{_long(RESPONSE_QUESTIONS)}\n)"

# The codebook filled down, coded, de-duplicated (later row wins).
CODEBOOK_CTES = r"""
filled AS (
  SELECT row_no,
         last_value(variable IGNORE NULLS) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS variable,
         code, label
  FROM codebook_rows
),
ffill AS (SELECT row_no, variable, code, label FROM filled WHERE variable IS NOT NULL),
coded AS (
  SELECT variable,
         CASE WHEN regexp_matches(code, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN
           CASE WHEN TRY_CAST(regexp_replace(code, '^\s+|\s+$', '', 'g') AS DOUBLE)
                     = floor(TRY_CAST(regexp_replace(code, '^\s+|\s+$', '', 'g') AS DOUBLE))
                THEN CAST(CAST(TRY_CAST(regexp_replace(code, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) AS VARCHAR)
                ELSE CAST(TRY_CAST(regexp_replace(code, '^\s+|\s+$', '', 'g') AS DOUBLE) AS VARCHAR) END
         ELSE code END AS code,
         label, row_no
  FROM ffill WHERE code IS NOT NULL
),
lastwins AS (
  SELECT variable, code, label, row_no FROM (
    SELECT *, row_number() OVER (PARTITION BY variable, code ORDER BY row_no DESC) AS rn FROM coded
  ) WHERE rn = 1
),
labels AS (SELECT variable, code, label FROM lastwins WHERE label IS NOT NULL AND label <> '')
"""


def _clean(expr: str) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    for phrase in ("please select one", "select one", "tick one", "choose one"):
        t = (f"(CASE WHEN contains(lower({t}), '{phrase}') "
             f"THEN regexp_replace({t}, '(?s)^(.*?){phrase}', '\\1') ELSE {t} END)")
    t = f"regexp_replace({t}, '^[ :;,\\-]+|[ :;,\\-]+$', '', 'g')"
    return f"(CASE WHEN {expr} IS NULL OR regexp_replace({expr}, '\\s', '', 'g') = '' THEN '' ELSE {t} END)"


CLEAN_TITLES_SQL = f"SELECT variable, {_clean('text')} AS title FROM question_texts"

QUESTION_TITLES_SQL = f"""
WITH qs AS (SELECT * FROM (VALUES {", ".join(f"('{q}')" for q, _ in RESPONSE_QUESTIONS)}) t(question))
SELECT qs.question,
       {_clean("CASE WHEN t.variable IS NOT NULL THEN t.text ELSE qs.question END")} AS title
FROM qs LEFT JOIN question_texts t ON t.variable = qs.question
"""

TABULATED_VARIABLES_SQL = (
    "SELECT * FROM (VALUES "
    + ", ".join(f"({i}, '{q}')" for i, (q, _) in enumerate(RESPONSE_QUESTIONS, start=1))
    + ") t(col_no, question)")

DATASET_SHAPE_SQL = f"SELECT count(*) AS n_rows, {len(ALL_COLUMNS)} AS n_columns FROM responses"

DETECT_RATINGS_SQL = f"""
WITH {LONG_CTE}
SELECT question, count(DISTINCT stub) AS n_distinct,
       bool_and(is_num) AND count(DISTINCT stub) BETWEEN 3 AND 11 AS is_rating
FROM long GROUP BY question
"""

# Valid answers of detected ratings and their metrics.
RATING_CTES = f"""{LONG_CTE},
ratings AS (
  SELECT question FROM long WHERE is_num GROUP BY question HAVING count(DISTINCT num) BETWEEN 3 AND 11
),
ans AS (
  SELECT record, question, num FROM long
  WHERE question IN (SELECT question FROM ratings) AND num IS NOT NULL AND num NOT IN {_DK}
),
stats AS (
  SELECT question, count(*) AS base, avg(num) AS mean, stddev_pop(num) AS sd,
         CAST(trunc(min(num)) AS BIGINT) AS lo, CAST(trunc(max(num)) AS BIGINT) AS hi
  FROM ans GROUP BY question
),
boxes AS (
  SELECT a.question,
         count(*) FILTER (WHERE a.num >= s.hi - 1) AS top,
         count(*) FILTER (WHERE a.num <= s.lo + 1) AS bottom,
         count(*) FILTER (WHERE a.num BETWEEN 9 AND 10) AS prom,
         count(*) FILTER (WHERE a.num BETWEEN 0 AND 6) AS detr
  FROM ans a JOIN stats s USING (question) GROUP BY a.question
),
metrics AS (
  SELECT r.question, s.base,
         round_even(s.mean * 100, 0) / 100 AS mean,
         round_even(s.sd * 100, 0) / 100 AS sd,
         s.lo, s.hi,
         round_even(CAST(b.top AS DOUBLE) / s.base * 100 * 10, 0) / 10 AS top2_pct,
         round_even(CAST(b.bottom AS DOUBLE) / s.base * 100 * 10, 0) / 10 AS bottom2_pct,
         CASE WHEN s.lo = 0 AND s.hi = 10
              THEN round_even(CAST(b.prom - b.detr AS DOUBLE) / s.base * 100 * 10, 0) / 10 END AS nps
  FROM ratings r LEFT JOIN stats s USING (question) LEFT JOIN boxes b USING (question)
)"""

def grouped_rating_sql(group_expr: str, group_name: str, long_cte: str, where: str = "TRUE",
                       groups: str = "SELECT DISTINCT g FROM long WHERE {where}") -> str:
    """Rating metrics per (group, question): ratings detected over the whole table, metrics per group.

    ``long_cte`` defines ``long`` with a column ``g`` holding the group; rows
    failing ``where`` count for detection but form no group.
    """
    return f"""WITH {long_cte},
ratings AS (
  SELECT question FROM long WHERE is_num GROUP BY question HAVING count(DISTINCT num) BETWEEN 3 AND 11
),
groups AS ({groups.format(where=where)}),
pairs AS (SELECT g, question FROM groups CROSS JOIN ratings),
ans AS (
  SELECT g, question, num FROM long
  WHERE {where} AND question IN (SELECT question FROM ratings) AND num IS NOT NULL AND num NOT IN {_DK}
),
stats AS (
  SELECT g, question, count(*) AS base, avg(num) AS mean, stddev_pop(num) AS sd,
         CAST(trunc(min(num)) AS BIGINT) AS lo, CAST(trunc(max(num)) AS BIGINT) AS hi
  FROM ans GROUP BY g, question
),
boxes AS (
  SELECT a.g, a.question,
         count(*) FILTER (WHERE a.num >= s.hi - 1) AS top,
         count(*) FILTER (WHERE a.num <= s.lo + 1) AS bottom,
         count(*) FILTER (WHERE a.num BETWEEN 9 AND 10) AS prom,
         count(*) FILTER (WHERE a.num BETWEEN 0 AND 6) AS detr
  FROM ans a JOIN stats s ON a.g IS NOT DISTINCT FROM s.g AND a.question = s.question
  GROUP BY a.g, a.question
)
SELECT {group_expr} AS {group_name}, p.question, s.base,
       round_even(s.mean * 100, 0) / 100 AS mean,
       round_even(s.sd * 100, 0) / 100 AS sd,
       round_even(CAST(b.top AS DOUBLE) / s.base * 100 * 10, 0) / 10 AS top2_pct,
       round_even(CAST(b.bottom AS DOUBLE) / s.base * 100 * 10, 0) / 10 AS bottom2_pct,
       CASE WHEN s.lo = 0 AND s.hi = 10
            THEN round_even(CAST(b.prom - b.detr AS DOUBLE) / s.base * 100 * 10, 0) / 10 END AS nps
FROM pairs p
LEFT JOIN stats s ON p.g IS NOT DISTINCT FROM s.g AND p.question = s.question
LEFT JOIN boxes b ON p.g IS NOT DISTINCT FROM b.g AND p.question = b.question"""


RATING_SUMMARY_BY_WAVE_SQL = grouped_rating_sql(
    "CAST(p.g AS INTEGER)", "wave",
    "long AS (" + _long(tuple(x for x in RESPONSE_QUESTIONS if x[0] != "wave"))
    .replace("SELECT record,", "SELECT wave AS g, record,") + ")")

OUTLET_RATING_SUMMARY_SQL = grouped_rating_sql(
    "p.g", "outlet_id",
    "long AS (" + _long(tuple(x for x in RESPONSE_QUESTIONS if x[0] in ("sat", "nps")))
    .replace("SELECT record,", "SELECT outlet_id AS g, record,") + ")",
    where="g IS NOT NULL")

RATING_MOMENTS_SQL = f"WITH {RATING_CTES}\nSELECT question, base, mean, sd FROM metrics"
SCALE_BOUNDS_SQL = f"WITH {RATING_CTES}\nSELECT question, lo, hi FROM metrics"
TOP2_BOX_SQL = f"WITH {RATING_CTES}\nSELECT question, top2_pct FROM metrics"
BOTTOM2_BOX_SQL = f"WITH {RATING_CTES}\nSELECT question, bottom2_pct FROM metrics"
NPS_SCORE_SQL = f"WITH {RATING_CTES}\nSELECT question, nps FROM metrics"
RATING_ANSWERS_SQL = f"WITH {RATING_CTES}\nSELECT record, question, num FROM ans"

RATING_SUMMARY_SQL = f"""
WITH {RATING_CTES},
titles AS ({QUESTION_TITLES_SQL}),
cols AS ({TABULATED_VARIABLES_SQL})
SELECT c.col_no, m.question, t.title, m.base, m.mean, m.sd, m.top2_pct, m.bottom2_pct, m.nps
FROM metrics m JOIN titles t USING (question) JOIN cols c USING (question)
"""

DK_SHARE_SQL = f"""
WITH {LONG_CTE}
SELECT question, count(*) AS n_rows,
       count(*) FILTER (WHERE stub IS NULL) AS n_null,
       count(*) FILTER (WHERE num IN {_DK}) AS n_dk,
       100.0 * count(*) FILTER (WHERE num IN {_DK}) / count(*) AS dk_pct
FROM long GROUP BY question
"""

WAVE_LONG_CTE = ("long AS (" + _long(tuple(x for x in RESPONSE_QUESTIONS if x[0] != "wave"))
                 .replace("SELECT record,", "SELECT wave, record,") + ")")

FREQUENCY_BY_WAVE_SQL = f"""
WITH {WAVE_LONG_CTE},
kept AS (SELECT wave, question, stub FROM long WHERE num IS NULL OR num NOT IN {_DK}),
counts AS (SELECT wave, question, stub, count(*) AS n FROM kept GROUP BY wave, question, stub),
bases AS (SELECT wave, question, sum(n) AS base FROM counts GROUP BY wave, question)
SELECT c.wave, c.question, c.stub, c.n, CAST(b.base AS BIGINT) AS base,
       round_even(CAST(c.n AS DOUBLE) / b.base * 100 * 10, 0) / 10 AS pct
FROM counts c JOIN bases b ON c.question = b.question AND c.wave IS NOT DISTINCT FROM b.wave
"""

CODEBOOK_FFILL_SQL = f"WITH {CODEBOOK_CTES}\nSELECT row_no, variable, code, label FROM ffill"
CODEBOOK_LAST_WINS_SQL = f"WITH {CODEBOOK_CTES}\nSELECT variable, code, label, row_no FROM lastwins"
CODEBOOK_VARIABLES_SQL = (
    f"WITH {CODEBOOK_CTES}\nSELECT DISTINCT variable FROM ffill WHERE variable IN "
    f"({', '.join(repr(c) for c in ALL_COLUMNS)})")

# Labelled answers of the banner questions, one row per (response row, question),
# with the labelled values of every column a cut may test.
_LABELLED_COLS = ALL_COLUMNS
_KINDS = dict(RESPONSE_QUESTIONS) | {"record": "int", "uuid": "text", "source": "text", "date": "date"}


def _labelled(col: str) -> str:
    kind = _KINDS[col]
    stub = "CAST(\"date\" AS VARCHAR)" if kind == "date" else _stub(col, kind)
    return (f"COALESCE((SELECT l.label FROM labels l WHERE l.variable = '{col}' AND l.code = {stub}), {stub})")


VALID_BANNERS_SQL = (
    "SELECT CAST(row_no AS INTEGER) AS banner_id, var_labels AS variable, val_labels AS value, "
    "val_labels AS banner FROM banner_rows WHERE var_labels IS NOT NULL AND val_labels IS NOT NULL AND var_labels IN "
    f"({', '.join(repr(c) for c in ALL_COLUMNS)})")

_CUT_VARS = ALL_COLUMNS

BANNER_CTES = f"""{CODEBOOK_CTES},
rows_l AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, record,
         {", ".join(f'{_num(q, k)} AS "n_{q}"' for q, k in RESPONSE_QUESTIONS if k != "text")},
         {", ".join(f'{_labelled(c)} AS "l_{c}"' for c in _CUT_VARS)}
  FROM responses
),
cuts AS ({VALID_BANNERS_SQL}),
member AS (
  SELECT rid, record, 0 AS banner_id FROM rows_l
  UNION ALL
  SELECT r.rid, r.record, c.banner_id FROM rows_l r JOIN cuts c ON
    {" OR ".join(f"(c.variable = '{v}' AND r.\"l_{v}\" = c.value)" for v in _CUT_VARS)}
),
answers AS (
  {" UNION ALL ".join(f"SELECT rid, '{q}' AS question, \"l_{q}\" AS stub FROM rows_l" for q in BANNER_QUESTION_LIST)}
),
counts AS (
  SELECT a.question, a.stub, m.banner_id, count(*) AS n
  FROM answers a JOIN member m USING (rid) WHERE a.stub IS NOT NULL
  GROUP BY a.question, a.stub, m.banner_id
),
stubs AS (SELECT question, stub FROM counts WHERE banner_id = 0),
allcuts AS (SELECT 0 AS banner_id UNION ALL SELECT banner_id FROM cuts),
grid AS (
  SELECT s.question, s.stub, k.banner_id, COALESCE(c.n, 0) AS n
  FROM stubs s CROSS JOIN allcuts k
  LEFT JOIN counts c ON c.question = s.question AND c.stub = s.stub AND c.banner_id = k.banner_id
),
bases AS (SELECT question, banner_id, CAST(sum(n) AS BIGINT) AS base FROM grid GROUP BY question, banner_id)"""

TOTAL_COUNTS_SQL = f"WITH {BANNER_CTES}\nSELECT question, stub, n FROM counts WHERE banner_id = 0"
BANNER_COUNTS_SQL = f"WITH {BANNER_CTES}\nSELECT question, stub, CAST(banner_id AS INTEGER) AS banner_id, n FROM counts"
BANNER_GRID_SQL = f"WITH {BANNER_CTES}\nSELECT question, stub, CAST(banner_id AS INTEGER) AS banner_id, n FROM grid"
COLUMN_BASES_SQL = f"WITH {BANNER_CTES}\nSELECT question, CAST(banner_id AS INTEGER) AS banner_id, base FROM bases"
PERCENT_OF_BASE_SQL = f"""WITH {BANNER_CTES}
SELECT g.question, g.stub, CAST(g.banner_id AS INTEGER) AS banner_id, g.n, b.base,
       CASE WHEN b.base > 0 THEN CAST(g.n AS DOUBLE) / b.base * 100 END AS pct
FROM grid g JOIN bases b USING (question, banner_id)"""
BANNER_CELLS_SQL = f"""WITH {BANNER_CTES}
SELECT g.question, g.stub, CAST(g.banner_id AS INTEGER) AS banner_id,
       CASE WHEN b.base = 0 THEN '0 (0.0%)'
            ELSE CAST(g.n AS VARCHAR) || ' (' || printf('%.1f', CAST(g.n AS DOUBLE) / b.base * 100) || '%)' END AS cell
FROM grid g JOIN bases b USING (question, banner_id)"""
BANNER_MEMBERSHIP_SQL = f"""WITH {BANNER_CTES}
SELECT record, CAST(banner_id AS INTEGER) AS banner_id FROM member"""

def _stub_order_ctes(questions: tuple[str, ...]) -> str:
    kinds = dict(RESPONSE_QUESTIONS)
    parts = " UNION ALL ".join(
        f"SELECT '{q}' AS question, {kinds[q] != 'text'} AS is_num, {_stub(q, kinds[q])} AS raw FROM responses"
        for q in questions)
    return f"""long_o AS ({parts}),
lab_o AS (
  SELECT l.question, l.is_num, COALESCE(b.label, l.raw) AS stub, b.label IS NOT NULL AS labelled
  FROM long_o l LEFT JOIN labels b ON b.variable = l.question AND b.code = l.raw WHERE l.raw IS NOT NULL
),
stubs_o AS (SELECT question, stub, bool_or(is_num) AND NOT bool_or(labelled) AS numeric FROM lab_o GROUP BY question, stub),
ord AS (
  SELECT question, stub,
         CAST(row_number() OVER (PARTITION BY question ORDER BY CASE WHEN numeric THEN 0 ELSE 1 END,
              CASE WHEN numeric THEN CAST(stub AS DOUBLE) END NULLS LAST, stub) AS INTEGER) AS stub_no
  FROM stubs_o
)"""


def stub_order_sql(questions: tuple[str, ...]) -> str:
    """Crosstab stub order of the given questions: unlabelled numbers by value, then text by code point."""
    return f"WITH {CODEBOOK_CTES},\n{_stub_order_ctes(questions)}\nSELECT question, stub, stub_no FROM ord"


STUB_ORDER_SORTED_SQL = stub_order_sql(BANNER_QUESTION_LIST)

RATING_SUMMARY_BY_BANNER_SQL = grouped_rating_sql(
    "CAST(p.g AS INTEGER)", "banner_id",
    BANNER_CTES + ",\nlong AS (" + " UNION ALL ".join(
        f"SELECT m.banner_id AS g, '{q}' AS question, TRUE AS is_num, r.\"n_{q}\" AS num "
        f"FROM rows_l r JOIN member m USING (rid)"
        for q, k in RESPONSE_QUESTIONS if k != "text") + ")",
    groups="SELECT 0 AS g UNION ALL SELECT banner_id FROM cuts",
).replace("WITH ,", "WITH ", 1)

# Report order of the labelled columns in the labelled-answers export.
LABELLED_EXPORT = ("gender", "region", "aware", "income", "sat", "ease", "value_rating", "brand", "member", "q12_r1")

APPLY_VALUE_LABELS_SQL = (f"WITH {CODEBOOK_CTES}\nSELECT record, "
                          + ", ".join(f'{_labelled(c)} AS "{c}"' for c in LABELLED_EXPORT) + " FROM responses")

UNLABELLED_CODES_SQL = f"""WITH {CODEBOOK_CTES},
raw AS ({" UNION ALL ".join(f"SELECT '{c}' AS question, {_stub(c, _KINDS[c])} AS stub FROM responses"
                            for c in LABELLED_EXPORT)})
SELECT question, stub, count(*) AS n FROM raw r
WHERE stub IS NOT NULL AND NOT EXISTS (SELECT 1 FROM labels l WHERE l.variable = r.question AND l.code = r.stub)
GROUP BY question, stub"""

INVALID_BANNERS_SQL = f"""WITH {BANNER_CTES},
members AS (SELECT banner_id, count(*) AS members FROM member WHERE banner_id > 0 GROUP BY banner_id)
SELECT * FROM (
  SELECT CAST(b.row_no AS INTEGER) AS banner_id,
         CASE WHEN b.var_labels IS NULL THEN 'no_variable'
              WHEN b.val_labels IS NULL THEN 'no_value'
              WHEN b.var_labels NOT IN ({", ".join(repr(c) for c in ALL_COLUMNS)}) THEN 'not_a_column'
              WHEN COALESCE(m.members, 0) = 0 THEN 'empty' END AS reason
  FROM banner_rows b LEFT JOIN members m ON m.banner_id = b.row_no
) WHERE reason IS NOT NULL"""

VARIABLE_LABEL_SETS_SQL = f"""WITH {CODEBOOK_CTES},
blocks AS (SELECT variable, min(row_no) AS first_row FROM ffill GROUP BY variable),
chosen AS (
  SELECT lower(regexp_replace(variable, '^\\s+|\\s+$', '', 'g')) AS k, arg_min(variable, first_row) AS set_variable
  FROM blocks GROUP BY 1
),
n_codes AS (SELECT variable AS set_variable, count(DISTINCT code) AS n_codes FROM lastwins GROUP BY variable),
qs AS ({TABULATED_VARIABLES_SQL})
SELECT qs.question, c.set_variable, CAST(COALESCE(n.n_codes, 0) AS BIGINT) AS n_codes
FROM qs LEFT JOIN chosen c ON c.k = lower(regexp_replace(qs.question, '^\\s+|\\s+$', '', 'g'))
LEFT JOIN n_codes n USING (set_variable)"""

CODEBOOK_ISSUES_SQL = f"""WITH {CODEBOOK_CTES},
f AS (
  SELECT r.row_no, r.code, r.label, d.variable AS fvar,
         CASE WHEN regexp_matches(r.code, '^\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*$') THEN
           CASE WHEN TRY_CAST(trim(r.code) AS DOUBLE) = floor(TRY_CAST(trim(r.code) AS DOUBLE))
                THEN CAST(CAST(TRY_CAST(trim(r.code) AS DOUBLE) AS BIGINT) AS VARCHAR)
                ELSE CAST(TRY_CAST(trim(r.code) AS DOUBLE) AS VARCHAR) END
         ELSE r.code END AS ncode
  FROM codebook_rows r LEFT JOIN filled d USING (row_no)
)
SELECT row_no, 'no_variable' AS issue FROM f WHERE fvar IS NULL
UNION ALL SELECT row_no, 'no_code' FROM f WHERE fvar IS NOT NULL AND code IS NULL
UNION ALL SELECT a.row_no, 'superseded' FROM f a WHERE a.fvar IS NOT NULL AND a.code IS NOT NULL AND EXISTS (
  SELECT 1 FROM f b WHERE b.fvar = a.fvar AND b.code IS NOT NULL AND b.ncode = a.ncode AND b.row_no > a.row_no)
UNION ALL SELECT row_no, 'blank_label' FROM f WHERE code IS NOT NULL AND (label IS NULL OR label = '')
UNION ALL SELECT row_no, 'not_a_column' FROM f WHERE fvar IS NOT NULL AND fvar NOT IN ({", ".join(repr(c) for c in ALL_COLUMNS)})"""

LONG_ANSWERS_SQL = f"WITH {LONG_CTE}\nSELECT record, question, stub, num FROM long"
EXCLUDE_DK_ANSWERS_SQL = (f"WITH {LONG_CTE}\nSELECT record, question, stub FROM long "
                          f"WHERE num IS NULL OR num NOT IN {_DK}")

BANNER_REPORT_SQL = f"""WITH {BANNER_CTES},
{_stub_order_ctes(BANNER_QUESTION_LIST)}
SELECT g.question, g.stub, o.stub_no, CAST(g.banner_id AS INTEGER) AS banner_id,
       CASE WHEN g.banner_id = 0 THEN 'Total' ELSE c.banner END AS banner,
       g.n, b.base,
       CASE WHEN b.base > 0 THEN CAST(g.n AS DOUBLE) / b.base * 100 END AS pct,
       CASE WHEN b.base = 0 THEN '0 (0.0%)'
            ELSE CAST(g.n AS VARCHAR) || ' (' || printf('%.1f', CAST(g.n AS DOUBLE) / b.base * 100) || '%)' END AS cell,
       g.question AS table_name
FROM grid g JOIN bases b USING (question, banner_id) JOIN ord o USING (question, stub)
LEFT JOIN cuts c ON c.banner_id = g.banner_id"""

SCAN_AUTO_SQL = """
SELECT file_name,
       CASE WHEN lower(file_name) LIKE '%.csv' THEN 'csv'
            WHEN lower(file_name) LIKE '%.xlsx' OR lower(file_name) LIKE '%.xls' THEN 'workbook'
            WHEN lower(file_name) LIKE '%.sav' THEN 'labelled'
            ELSE 'unsupported' END AS reader
FROM (SELECT file_name FROM upload_lines UNION SELECT file_name FROM workbook_files)"""

# The response columns need no character replacement, shortening or suffix.
REPORT_TABLE_NAMES_SQL = (
    "SELECT * FROM (VALUES "
    + ", ".join(f"({i}, '{q}', '{q}')" for i, (q, _) in enumerate(RESPONSE_QUESTIONS, start=1))
    + ") t(table_no, question, table_name)")

REPORT_CONTENTS_SQL = f"""WITH {RATING_CTES},
titles AS ({QUESTION_TITLES_SQL}),
cols AS ({TABULATED_VARIABLES_SQL})
SELECT CAST(c.col_no AS INTEGER) AS table_no, c.question AS table_name, c.question, t.title
FROM cols c JOIN titles t USING (question)
UNION ALL
SELECT CAST({len(RESPONSE_QUESTIONS) + 1} AS INTEGER), 'Mean_Top2_Bottom2_Summary', NULL, 'Summary'
WHERE EXISTS (SELECT 1 FROM metrics)"""

BANNER_SUBGROUP_SQL = "SELECT record, uuid, segment FROM responses WHERE segment = 'Retail'"

ORACLE_SQL: dict[str, str] = {
    "clean_titles": CLEAN_TITLES_SQL,
    "question_titles": QUESTION_TITLES_SQL,
    "tabulated_variables": TABULATED_VARIABLES_SQL,
    "dataset_shape": DATASET_SHAPE_SQL,
    "detect_ratings": DETECT_RATINGS_SQL,
    "rating_moments": RATING_MOMENTS_SQL,
    "scale_bounds": SCALE_BOUNDS_SQL,
    "top2_box": TOP2_BOX_SQL,
    "bottom2_box": BOTTOM2_BOX_SQL,
    "nps_score": NPS_SCORE_SQL,
    "rating_answers": RATING_ANSWERS_SQL,
    "rating_summary": RATING_SUMMARY_SQL,
    "dk_share_by_question": DK_SHARE_SQL,
    "frequency_by_wave": FREQUENCY_BY_WAVE_SQL,
    "codebook_ffill": CODEBOOK_FFILL_SQL,
    "codebook_last_wins": CODEBOOK_LAST_WINS_SQL,
    "codebook_variables": CODEBOOK_VARIABLES_SQL,
    "valid_banners": VALID_BANNERS_SQL,
    "total_counts": TOTAL_COUNTS_SQL,
    "banner_counts": BANNER_COUNTS_SQL,
    "banner_grid": BANNER_GRID_SQL,
    "column_bases": COLUMN_BASES_SQL,
    "percent_of_base": PERCENT_OF_BASE_SQL,
    "banner_cells": BANNER_CELLS_SQL,
    "banner_membership": BANNER_MEMBERSHIP_SQL,
    "banner_subgroup": BANNER_SUBGROUP_SQL,
    "stub_order_sorted": STUB_ORDER_SORTED_SQL,
    "rating_summary_by_wave": RATING_SUMMARY_BY_WAVE_SQL,
    "outlet_rating_summary": OUTLET_RATING_SUMMARY_SQL,
    "rating_summary_by_banner": RATING_SUMMARY_BY_BANNER_SQL,
    "apply_value_labels": APPLY_VALUE_LABELS_SQL,
    "unlabelled_codes": UNLABELLED_CODES_SQL,
    "invalid_banners": INVALID_BANNERS_SQL,
    "variable_label_sets": VARIABLE_LABEL_SETS_SQL,
    "codebook_issues": CODEBOOK_ISSUES_SQL,
    "long_answers": LONG_ANSWERS_SQL,
    "exclude_dk_answers": EXCLUDE_DK_ANSWERS_SQL,
    "banner_report": BANNER_REPORT_SQL,
    "scan_auto": SCAN_AUTO_SQL,
    "report_table_names": REPORT_TABLE_NAMES_SQL,
    "report_contents": REPORT_CONTENTS_SQL,
}


def oracle_queries() -> dict[str, str]:
    return dict(ORACLE_SQL)
