"""Reference SQL for the jobs, written independently of the Spark code.

Each ``*_SQL`` constant states in plain SQL (DuckDB dialect, input tables registered as
views under their own names) what one job returns with its default parameters. The test
suite runs both and compares them; they also document the jobs' semantics. The constants
are composed from shared CTE fragments so each rule is written once.
"""

from __future__ import annotations

from triagebox.functions.missing import MISSING_TOKENS
from triagebox.functions.text import WHITESPACE_RUN
from triagebox.sources.export import EXPORT_COLUMNS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_NUM_RE = r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INF_RE = r"[+-]?(?i:inf|infinity)"


def missing_to_null(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def number(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{_NUM_RE}') OR regexp_full_match({col}, '{_INF_RE}') "
        f"THEN TRY_CAST({col} AS DOUBLE) END"
    )


def _quantile(values_cte: str, level: str) -> str:
    """Exact linear quantile over a CTE of (v, i) with i = 0-based position in sorted order."""
    return f"""(SELECT lo_v + (h - lo) * (hi_v - lo_v) FROM (
        SELECT h, floor(h) AS lo,
               (SELECT v FROM {values_cte} WHERE i = floor(h)) AS lo_v,
               (SELECT v FROM {values_cte} WHERE i = ceil(h)) AS hi_v
        FROM (SELECT ((SELECT count(*) FROM {values_cte}) - 1) * ({level}) AS h)))"""


KS = (50, 100, 250, 500)
_KS_VALUES = ", ".join(f"({k})" for k in KS)

# The export as loaded: missing tokens become NULL.
EXPORT_CTE = "ex AS (SELECT line_no, " + ", ".join(f"{missing_to_null(c)} AS {c}" for c in EXPORT_COLUMNS) + " FROM issue_export)"

# Every export row with its normalised text and length.
PROCESSED_CTE = f"""pr AS (
  SELECT *, CAST(length(text) AS BIGINT) AS text_len FROM (
    SELECT *, trim(regexp_replace(coalesce(summary, 'nan'), '{WHITESPACE_RUN}', ' ', 'g'), ' ') AS text FROM ex))"""

# Kept rows with the rank keys.
ANNOTATED_CTE = f"""ann AS (
  SELECT *,
    CAST(CASE priority WHEN 'Blocker' THEN 1 WHEN 'Critical' THEN 2 WHEN 'Major' THEN 3
                       WHEN 'Minor' THEN 4 WHEN 'Trivial' THEN 5 END AS BIGINT) AS priority_ordinal,
    {number('created_ts')} AS created_num
  FROM pr WHERE text_len >= 30)"""

# The baseline: valid kept rows ranked by priority, creation time, key (NULL last), line.
BASELINE_CTE = """bl AS (
  SELECT CAST(row_number() OVER (ORDER BY priority_ordinal, created_num, issue_key ASC NULLS LAST, line_no) AS BIGINT)
           AS rank_priority_only,
         line_no, issue_key, project, created_ts, updated_ts, issue_type, status, priority, priority_ordinal, text_len, text
  FROM ann WHERE priority_ordinal IS NOT NULL AND created_num IS NOT NULL)"""

# The score sheet, parsed.
SHEET_CTE = (
    "sh AS (SELECT line_no, "
    + missing_to_null("issue_key")
    + " AS issue_key, "
    + ", ".join(f"{number(c)} AS {c}" for c in ("C", "S", "V"))
    + ", "
    + ", ".join(f"{missing_to_null(c)} AS {c}" for c in ("reason_C", "reason_S", "reason_V"))
    + " FROM score_sheet)"
)

KS_CTE = f"ks(K) AS (VALUES {_KS_VALUES})"

BASE_CTES = [EXPORT_CTE, PROCESSED_CTE, ANNOTATED_CTE, BASELINE_CTE]


def _with(ctes, body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


def _thresholds_cte(name: str, config_cte: str) -> str:
    """Effective rule, absolute thresholds (defaults filled) and quantile thresholds."""
    return f"""{name} AS (SELECT config_id, rule AS configured_rule, coalesce(rule, 'LOCKED_GATE_V1') AS rule,
                 coalesce(C_min, 0.0) AS c_min, coalesce(S_min, 0.0) AS s_min, coalesce(V_max, 1.0) AS v_max,
                 S_min_quantile, V_max_quantile,
                 {_quantile('svals', f'{config_cte}.S_min_quantile')} AS s_q,
                 {_quantile('vvals', f'{config_cte}.V_max_quantile')} AS v_q
               FROM {config_cte})"""


def _reasons(t: str) -> str:
    """Gate reasons of a row with C, S, V under the thresholds row ``t``."""
    return f"""CASE WHEN C IS NULL OR S IS NULL OR V IS NULL THEN ['missing_scores']
                  WHEN {t}.rule = 'LOCKED_GATE_V2' THEN list_filter(
                      [CASE WHEN S < {t}.s_q THEN 'low_S_q' END, CASE WHEN V > {t}.v_q THEN 'high_V_q' END],
                      lambda x: x IS NOT NULL)
                  ELSE list_filter(
                      [CASE WHEN C < {t}.c_min THEN 'low_C' END, CASE WHEN S < {t}.s_min THEN 'low_S' END,
                       CASE WHEN V > {t}.v_max THEN 'high_V' END],
                      lambda x: x IS NOT NULL) END"""


def _value_ctes(scores_cte: str) -> list[str]:
    return [
        f"svals AS (SELECT S AS v, row_number() OVER (ORDER BY S) - 1 AS i FROM {scores_cte} WHERE S IS NOT NULL)",
        f"vvals AS (SELECT V AS v, row_number() OVER (ORDER BY V) - 1 AS i FROM {scores_cte} WHERE V IS NOT NULL)",
    ]


def _joined_ctes(scores_cte: str, max_k: int) -> list[str]:
    return [
        f"sel AS (SELECT * FROM bl WHERE rank_priority_only <= {max_k})",
        f"""j AS (SELECT sel.*, {scores_cte}.line_no AS score_line_no, {scores_cte}.C, {scores_cte}.S, {scores_cte}.V
               FROM sel LEFT JOIN {scores_cte} ON sel.issue_key IS NOT DISTINCT FROM {scores_cte}.issue_key)""",
    ]


def _gate_ctes(config_id: str, scores_cte: str = "sh", max_k: int = max(KS)) -> list[str]:
    """Selection, config, thresholds and gated rows (``gt``) for one config id."""
    return [
        f"cfg AS (SELECT * FROM gate_configs WHERE config_id = '{config_id}')",
        *_value_ctes(scores_cte),
        _thresholds_cte("thr", "cfg"),
        *_joined_ctes(scores_cte, max_k),
        f"gt0 AS (SELECT j.*, {_reasons('thr')} AS gate_reasons FROM j, thr)",
        "gt1 AS (SELECT *, len(gate_reasons) = 0 AS is_ready FROM gt0)",
        KS_CTE,
        "gt AS (SELECT CAST(ks.K AS BIGINT) AS K, gt1.* FROM ks JOIN gt1 ON gt1.rank_priority_only <= ks.K)",
        "base AS (SELECT CAST(ks.K AS BIGINT) AS K, count(sel.line_no) AS baseline_count FROM ks LEFT JOIN sel ON sel.rank_priority_only <= ks.K GROUP BY ks.K)",
        """summ AS (SELECT base.K, CAST(base.baseline_count AS BIGINT) AS baseline_count,
                  CAST(count(gt.K) FILTER (WHERE gt.is_ready) AS BIGINT) AS ready_count,
                  CAST(count(gt.K) FILTER (WHERE NOT gt.is_ready) AS BIGINT) AS deferred_count
               FROM base LEFT JOIN gt ON gt.K = base.K GROUP BY base.K, base.baseline_count)""",
    ]


REASON_COUNTS_CTE = """rc AS (SELECT K, reason, CAST(count(*) AS BIGINT) AS n
  FROM (SELECT K, unnest(gate_reasons) AS reason FROM gt WHERE NOT is_ready) GROUP BY K, reason)"""


def _gate_with(config_id: str, body: str, after=()) -> str:
    ctes = BASE_CTES + [SHEET_CTE] + _gate_ctes(config_id) + list(after)
    return _with(ctes, body)


GATED_SELECT = "K, rank_priority_only, issue_key, score_line_no, C, S, V, gate_reasons, is_ready"
SUMMARY_SELECT = """K, baseline_count, ready_count, deferred_count,
  CASE WHEN baseline_count = 0 THEN 0.0 ELSE deferred_count / baseline_count END AS deferred_rate"""

# ---- export ---------------------------------------------------------------------------

LOAD_ISSUE_EXPORT_SQL = _with([EXPORT_CTE], "SELECT * FROM ex")

PREVIEW_EXPORT_SQL = _with(
    [EXPORT_CTE],
    "SELECT line_no, issue_key, project, created_ts, updated_ts, issue_type, status, priority, summary "
    "FROM ex ORDER BY line_no LIMIT 50",
)

NULL_PROFILE_EXPORT_SQL = _with(
    [EXPORT_CTE],
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing FROM ex"
        for c in EXPORT_COLUMNS
    ),
)


def _value_counts(col: str) -> str:
    return _with([EXPORT_CTE], f"SELECT {col}, CAST(count(*) AS BIGINT) AS n FROM ex WHERE {col} IS NOT NULL GROUP BY {col}")


PRIORITY_COUNTS_SQL = _value_counts("priority")
PROJECT_COUNTS_SQL = _value_counts("project")


def _top10(col: str) -> str:
    return _with(
        [EXPORT_CTE],
        f"""SELECT CAST(row_number() OVER (ORDER BY n DESC, {col}) AS BIGINT) AS pos, {col}, n FROM (
              SELECT {col}, CAST(count(*) AS BIGINT) AS n FROM ex WHERE {col} IS NOT NULL GROUP BY {col})
            ORDER BY n DESC, {col} LIMIT 10""",
    )


TOP_ISSUE_TYPES_SQL = _top10("issue_type")
TOP_STATUSES_SQL = _top10("status")

ISSUE_KEY_UNIQUENESS_SQL = _with(
    [EXPORT_CTE],
    """SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT issue_key) AS BIGINT) AS unique_issue_keys,
              CAST(count(*) - count(DISTINCT issue_key) AS BIGINT) AS duplicate_issue_keys FROM ex""",
)

_CONTENT = "{" + ", ".join(f"'{c}': {c}" for c in EXPORT_COLUMNS) + "}"

DUPLICATE_ISSUE_KEYS_SQL = _with(
    [EXPORT_CTE],
    f"""SELECT issue_key, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT {_CONTENT}) AS BIGINT) AS n_versions,
              min(line_no) AS first_line_no, max(line_no) AS last_line_no
        FROM ex WHERE issue_key IS NOT NULL GROUP BY issue_key HAVING count(*) > 1""",
)

DUPLICATE_EXPORT_ROWS_SQL = _with(
    [EXPORT_CTE],
    f"""SELECT min(line_no) AS first_line_no, issue_key, CAST(count(*) AS BIGINT) AS n_lines
        FROM ex GROUP BY {", ".join(EXPORT_COLUMNS)} HAVING count(*) > 1""",
)

PRIORITY_ORDINALS_SQL = _with(
    [EXPORT_CTE],
    """SELECT line_no, priority, CAST(CASE priority WHEN 'Blocker' THEN 1 WHEN 'Critical' THEN 2 WHEN 'Major' THEN 3
              WHEN 'Minor' THEN 4 WHEN 'Trivial' THEN 5 END AS BIGINT) AS priority_ordinal FROM ex""",
)

CREATED_TS_NUMERIC_SQL = _with([EXPORT_CTE], f"SELECT line_no, created_ts, {number('created_ts')} AS created_num FROM ex")

PROFILE_EXPORT_SQL = _with(
    [EXPORT_CTE],
    "SELECT 'rows' AS measure, CAST(NULL AS VARCHAR) AS item, CAST(count(*) AS BIGINT) AS n FROM ex\nUNION ALL\n"
    + "\nUNION ALL\n".join(
        f"SELECT 'missing', '{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM ex" for c in EXPORT_COLUMNS
    )
    + "\nUNION ALL\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}', {c}, CAST(count(*) AS BIGINT) FROM ex WHERE {c} IS NOT NULL GROUP BY {c}" for c in ("priority", "project")
    )
    + "\nUNION ALL\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{c}_top10', {c}, n FROM (SELECT {c}, CAST(count(*) AS BIGINT) AS n FROM ex WHERE {c} IS NOT NULL
              GROUP BY {c} ORDER BY n DESC, {c} LIMIT 10)"""
        for c in ("issue_type", "status")
    )
    + """
UNION ALL SELECT 'unique_issue_keys', NULL, CAST(count(DISTINCT issue_key) AS BIGINT) FROM ex
UNION ALL SELECT 'duplicate_issue_keys', NULL, CAST(count(*) - count(DISTINCT issue_key) AS BIGINT) FROM ex""",
)

# ---- text -----------------------------------------------------------------------------

NORMALIZE_ISSUE_TEXT_SQL = _with([EXPORT_CTE, PROCESSED_CTE], "SELECT line_no, issue_key, text, text_len FROM pr")

BUILD_TEXT_SQL = _with(
    [EXPORT_CTE, PROCESSED_CTE],
    f"SELECT line_no, {', '.join(EXPORT_COLUMNS)}, text, text_len FROM pr WHERE text_len >= 30",
)

TEXT_FILTER_COUNTS_SQL = _with(
    [EXPORT_CTE, PROCESSED_CTE],
    """SELECT CAST(count(*) AS BIGINT) AS rows_before, CAST(count(*) FILTER (WHERE text_len >= 30) AS BIGINT) AS rows_after,
              CAST(count(*) FILTER (WHERE text_len < 30) AS BIGINT) AS removed_short_text, CAST(30 AS BIGINT) AS min_len FROM pr""",
)

DESCRIBE_TEXT_LENGTH_SQL = _with(
    [EXPORT_CTE, PROCESSED_CTE],
    """SELECT CAST(count(*) AS BIGINT) AS count, avg(text_len) AS mean, stddev_samp(text_len) AS std, min(text_len) AS min,
              quantile_cont(text_len, 0.25) AS p25, quantile_cont(text_len, 0.5) AS p50, quantile_cont(text_len, 0.75) AS p75,
              max(text_len) AS max FROM pr""",
)

SHORTEST_TEXTS_SQL = _with(
    [EXPORT_CTE, PROCESSED_CTE],
    """SELECT CAST(row_number() OVER (ORDER BY text_len, line_no) AS BIGINT) AS pos, line_no, issue_key, priority, issue_type,
              status, text_len, text FROM pr ORDER BY text_len, line_no LIMIT 5""",
)

TEXT_REPORT_SQL = _with(
    [EXPORT_CTE, PROCESSED_CTE],
    """SELECT CAST(count(*) AS BIGINT) AS rows_before, CAST(count(*) FILTER (WHERE text_len >= 30) AS BIGINT) AS rows_after,
              CAST(count(*) FILTER (WHERE text_len < 30) AS BIGINT) AS removed_short_text, CAST(30 AS BIGINT) AS min_len,
              CAST(count(*) AS BIGINT) AS len_count, avg(text_len) AS len_mean, stddev_samp(text_len) AS len_std,
              min(text_len) AS len_min, quantile_cont(text_len, 0.25) AS len_p25, quantile_cont(text_len, 0.5) AS len_p50,
              quantile_cont(text_len, 0.75) AS len_p75, max(text_len) AS len_max,
              (SELECT list({'issue_key': issue_key, 'priority': priority, 'issue_type': issue_type, 'status': status,
                            'text_len': text_len, 'text': text} ORDER BY text_len, line_no)
                 FROM (SELECT * FROM pr ORDER BY text_len, line_no LIMIT 5)) AS shortest5
       FROM pr""",
)

TEXT_LENGTH_BY_PROJECT_SQL = _with(
    [EXPORT_CTE, PROCESSED_CTE],
    """SELECT project, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE text_len >= 30) AS BIGINT) AS kept,
              avg(text_len) AS mean_len, quantile_cont(text_len, 0.5) AS p50_len, max(text_len) AS max_len
       FROM pr GROUP BY project""",
)

# ---- baseline -------------------------------------------------------------------------

UNKNOWN_PRIORITIES_SQL = _with(
    [EXPORT_CTE, PROCESSED_CTE, ANNOTATED_CTE],
    "SELECT priority, CAST(count(*) AS BIGINT) AS n FROM ann WHERE priority IS NOT NULL AND priority_ordinal IS NULL GROUP BY priority",
)

UNPARSABLE_CREATED_TS_SQL = _with(
    [EXPORT_CTE, PROCESSED_CTE, ANNOTATED_CTE], "SELECT line_no, issue_key, created_ts FROM ann WHERE created_num IS NULL"
)

RANK_BASELINE_QUARANTINED_SQL = _with(BASE_CTES, "SELECT * FROM bl")

QUARANTINED_ROWS_SQL = _with(
    [EXPORT_CTE, PROCESSED_CTE, ANNOTATED_CTE],
    """SELECT line_no, issue_key, priority, created_ts,
              concat_ws(',', CASE WHEN priority_ordinal IS NULL THEN 'priority' END,
                             CASE WHEN created_num IS NULL THEN 'created_ts' END) AS reason
       FROM ann WHERE priority_ordinal IS NULL OR created_num IS NULL""",
)

TOP_RANKED_KEYS_SQL = _with(BASE_CTES, "SELECT rank_priority_only, issue_key FROM bl WHERE rank_priority_only <= 10")

BASELINE_REPORT_SQL = _with(
    BASE_CTES,
    """SELECT 'rows' AS measure, CAST(NULL AS VARCHAR) AS item, CAST(count(*) AS BIGINT) AS n FROM bl
       UNION ALL SELECT 'priority', priority, CAST(count(*) AS BIGINT) FROM bl GROUP BY priority
       UNION ALL SELECT 'top10', issue_key, rank_priority_only FROM bl WHERE rank_priority_only <= 10""",
)

BASELINE_PREFIX_SETS_SQL = _with(
    BASE_CTES + [KS_CTE], "SELECT CAST(ks.K AS BIGINT) AS K, bl.* FROM ks JOIN bl ON bl.rank_priority_only <= ks.K"
)
FREEZE_TOPK_SETS_SQL = BASELINE_PREFIX_SETS_SQL

OVERSIZED_KS_SQL = _with(
    BASE_CTES + [KS_CTE],
    "SELECT CAST(K AS BIGINT) AS K, (SELECT CAST(count(*) AS BIGINT) FROM bl) AS baseline_rows FROM ks WHERE K > (SELECT count(*) FROM bl)",
)

PRIORITY_MIX_OF_TOPK_SQL = _with(
    BASE_CTES + [KS_CTE],
    "SELECT CAST(ks.K AS BIGINT) AS K, bl.priority, CAST(count(*) AS BIGINT) AS n FROM ks JOIN bl ON bl.rank_priority_only <= ks.K GROUP BY ks.K, bl.priority",
)

# ---- scores ---------------------------------------------------------------------------

LOAD_SCORE_SHEET_SQL = _with([SHEET_CTE], "SELECT * FROM sh")

NULL_PROFILE_SCORES_SQL = _with(
    [SHEET_CTE],
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing FROM sh"
        for c in ("issue_key", "C", "S", "V")
    ),
)

SCORE_RANGES_SQL = _with(
    [SHEET_CTE],
    "\nUNION ALL\n".join(f"SELECT '{c}' AS score, min({c}) AS min_value, max({c}) AS max_value FROM sh" for c in "CSV"),
)


def _monotonic(table: str, order: str, with_stats: bool) -> str:
    parts = []
    for c in "CSV":
        mono = f"""(count(*) FILTER (WHERE {c} IS NULL) = 0 AND
                    (coalesce(bool_and(nxt_{c} >= {c}), true) OR coalesce(bool_and(nxt_{c} <= {c}), true)))"""
        stats = (
            f"CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
            f"min({c}) AS min_value, max({c}) AS max_value, "
            if with_stats
            else ""
        )
        parts.append(f"SELECT '{c}' AS score, {stats}{mono} AS monotonic FROM ordered")
    return f"ordered AS (SELECT *, {', '.join(f'lead({c}) OVER (ORDER BY {order}) AS nxt_{c}' for c in 'CSV')} FROM {table})", "\nUNION ALL\n".join(parts)


_m_cte, _m_body = _monotonic("sh", "line_no", False)
SCORE_MONOTONICITY_SQL = _with([SHEET_CTE, _m_cte], _m_body)

_SCORE_TABLES = ("criticality_scored", "specificity_scores", "volatility_scores", "score_sheet")
SCORE_TABLE_REQUIRED_COLUMNS_SQL = f"""
SELECT t.table_name, r.missing_column
FROM (VALUES {", ".join(f"('{t}')" for t in _SCORE_TABLES)}) t(table_name),
     (VALUES ('issue_key'), ('C'), ('S'), ('V')) r(missing_column)
WHERE NOT EXISTS (SELECT 1 FROM information_schema.columns c
                  WHERE c.table_name = t.table_name AND c.column_name = r.missing_column)"""

_CANDIDATES = {
    ("C", "criticality_scored"): ("Criticality", "criticality", "C", "criticality_score"),
    ("S", "specificity_scores"): ("S_final_sys", "specificity", "S", "specificity_score"),
    ("V", "volatility_scores"): ("V_final", "volatility", "V", "volatility_score"),
}
RESOLVE_SCORE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS score, '{t}' AS table_name, (
          SELECT cand FROM (VALUES {", ".join(f"({i}, '{n}')" for i, n in enumerate(names))}) v(i, cand)
          WHERE EXISTS (SELECT 1 FROM information_schema.columns c WHERE c.table_name = '{t}' AND c.column_name = v.cand)
          ORDER BY i LIMIT 1) AS column_name"""
    for (s, t), names in _CANDIDATES.items()
)

MERGED_CTE = f"""ms AS (
  SELECT c.req_id AS issue_key, {number('c.criticality')} AS C, {number('s.S_final_sys')} AS S, {number('v.V_final')} AS V,
         c.line_no AS c_line_no, s.line_no AS s_line_no, v.line_no AS v_line_no
  FROM criticality_scored c
  JOIN specificity_scores s ON c.req_id IS NOT DISTINCT FROM s.req_id
  JOIN volatility_scores v ON c.req_id IS NOT DISTINCT FROM v.req_id)"""

MERGE_SCORER_OUTPUTS_SQL = _with([MERGED_CTE], "SELECT * FROM ms")

_a_cte, _a_body = _monotonic("ms", "c_line_no, s_line_no, v_line_no", True)
AUDIT_SCORES_SQL = _with([MERGED_CTE, _a_cte], _a_body)

SCORER_KEY_RECONCILIATION_SQL = _with(
    [EXPORT_CTE],
    """SELECT req_id, bool_or(src = 'c') AS in_c, bool_or(src = 's') AS in_s, bool_or(src = 'v') AS in_v,
              bool_or(src = 'e') AS in_export
       FROM (SELECT req_id, 'c' AS src FROM criticality_scored UNION ALL SELECT req_id, 's' FROM specificity_scores
             UNION ALL SELECT req_id, 'v' FROM volatility_scores UNION ALL SELECT issue_key, 'e' FROM ex)
       WHERE req_id IS NOT NULL GROUP BY req_id
       HAVING (bool_or(src = 'c') OR bool_or(src = 's') OR bool_or(src = 'v'))
          AND NOT (bool_or(src = 'c') AND bool_or(src = 's') AND bool_or(src = 'v') AND bool_or(src = 'e'))""",
)

DUPLICATE_SCORE_KEYS_SQL = _with(
    BASE_CTES + [SHEET_CTE],
    """SELECT 'selection' AS side, issue_key, CAST(count(*) AS BIGINT) AS n FROM bl WHERE rank_priority_only <= 500
         GROUP BY issue_key HAVING count(*) > 1
       UNION ALL
       SELECT 'scores', issue_key, CAST(count(*) AS BIGINT) FROM sh GROUP BY issue_key HAVING count(*) > 1""",
)

_ATTACH_CTE = """j AS (SELECT bl.rank_priority_only, bl.issue_key, sh.line_no AS score_line_no, sh.C, sh.S, sh.V
                     FROM bl LEFT JOIN sh ON bl.issue_key IS NOT DISTINCT FROM sh.issue_key
                     WHERE bl.rank_priority_only <= {k})"""

ATTACH_SCORES_LEFT_SQL = _with(BASE_CTES + [SHEET_CTE, _ATTACH_CTE.format(k=500)], "SELECT * FROM j")

MISSING_SCORES_EXAMPLES_SQL = _with(
    BASE_CTES + [SHEET_CTE, _ATTACH_CTE.format(k=500)],
    """SELECT rank_priority_only, issue_key, score_line_no, C IS NULL AS missing_c, S IS NULL AS missing_s,
              V IS NULL AS missing_v FROM j WHERE C IS NULL OR S IS NULL OR V IS NULL""",
)

SCORE_COVERAGE_BY_K_SQL = _with(
    BASE_CTES + [SHEET_CTE, _ATTACH_CTE.format(k=500), KS_CTE],
    """SELECT CAST(ks.K AS BIGINT) AS K, CAST(count(*) AS BIGINT) AS joined_rows,
              CAST(count(*) FILTER (WHERE C IS NOT NULL AND S IS NOT NULL AND V IS NOT NULL) AS BIGINT) AS fully_scored,
              CAST(count(*) FILTER (WHERE score_line_no IS NULL) AS BIGINT) AS unmatched,
              CAST(count(*) FILTER (WHERE score_line_no IS NOT NULL AND (C IS NULL OR S IS NULL OR V IS NULL)) AS BIGINT) AS partial
       FROM ks JOIN j ON j.rank_priority_only <= ks.K GROUP BY ks.K""",
)

PREPARE_SCORING_INPUT_SQL = _with(
    BASE_CTES,
    """SELECT *, 'tracker' AS system, coalesce(issue_type, 'Unknown') AS class, issue_key AS req_id,
              'tracker_export' AS source FROM bl WHERE rank_priority_only <= 500""",
)

DISTINCT_SCORING_CLASSES_SQL = _with(
    BASE_CTES,
    "SELECT CAST(count(DISTINCT coalesce(issue_type, 'Unknown')) AS BIGINT) AS n_classes FROM bl WHERE rank_priority_only <= 500",
)

# ---- gate -----------------------------------------------------------------------------

GATE_THRESHOLDS_SQL = _with(
    [
        SHEET_CTE,
        "svals AS (SELECT S AS v, row_number() OVER (ORDER BY S) - 1 AS i FROM sh WHERE S IS NOT NULL)",
        "vvals AS (SELECT V AS v, row_number() OVER (ORDER BY V) - 1 AS i FROM sh WHERE V IS NOT NULL)",
    ],
    f"""SELECT config_id, S_min_quantile, V_max_quantile,
              {_quantile('svals', 'g.S_min_quantile')} AS S_q,
              {_quantile('vvals', 'g.V_max_quantile')} AS V_q
       FROM gate_configs g
       WHERE rule = 'LOCKED_GATE_V2' AND S_min_quantile IS NOT NULL AND V_max_quantile IS NOT NULL""",
)

APPLY_READINESS_GATE_SQL = _gate_with("q_decile", f"SELECT {GATED_SELECT} FROM gt")
DEFERRED_ISSUES_SQL = _gate_with("q_decile", f"SELECT {GATED_SELECT} FROM gt WHERE NOT is_ready")
READY_ISSUES_SQL = _gate_with(
    "q_decile",
    """SELECT K, rank_priority_only, line_no, issue_key, project, created_ts, updated_ts, issue_type, status, priority,
              priority_ordinal, text_len, text, score_line_no, C, S, V, gate_reasons, is_ready FROM gt WHERE is_ready""",
)
GATE_SUMMARY_SQL = _gate_with("q_decile", f"SELECT {SUMMARY_SELECT} FROM summ")
GATE_REASON_COUNTS_SQL = _gate_with("q_decile", "SELECT K, reason, n FROM rc", after=[REASON_COUNTS_CTE])
DEFERRAL_REASON_SETS_SQL = _gate_with(
    "q_decile",
    "SELECT K, array_to_string(gate_reasons, ',') AS reason_set, CAST(count(*) AS BIGINT) AS n FROM gt WHERE NOT is_ready GROUP BY K, reason_set",
)
READY_ISSUES_BY_PROJECT_SQL = _gate_with(
    "q_decile",
    """SELECT K, project, CAST(count(*) FILTER (WHERE is_ready) AS BIGINT) AS ready_count,
              CAST(count(*) FILTER (WHERE NOT is_ready) AS BIGINT) AS deferred_count FROM gt GROUP BY K, project""",
)
GATE_REPORT_SQL = _gate_with(
    "q_decile",
    """SELECT s.K, thr.rule AS gate_rule,
              CASE WHEN thr.rule = 'LOCKED_GATE_V2' THEN thr.s_q END AS S_q,
              CASE WHEN thr.rule = 'LOCKED_GATE_V2' THEN thr.v_q END AS V_q,
              CASE WHEN thr.rule = 'LOCKED_GATE_V2' THEN thr.S_min_quantile END AS S_min_quantile,
              CASE WHEN thr.rule = 'LOCKED_GATE_V2' THEN thr.V_max_quantile END AS V_max_quantile,
              s.baseline_count, s.ready_count, s.deferred_count,
              CASE WHEN s.baseline_count = 0 THEN 0.0 ELSE s.deferred_count / s.baseline_count END AS deferred_rate,
              coalesce((SELECT map(list(reason), list(n)) FROM rc WHERE rc.K = s.K), MAP {}) AS deferred_reason_counts
       FROM summ s, thr""",
    after=[REASON_COUNTS_CTE],
)


def _single_k_gate(config_id: str) -> str:
    return _gate_with(
        config_id,
        "SELECT rank_priority_only, issue_key, score_line_no, gate_reasons, is_ready FROM gt WHERE K = 500",
    )


GATE_QUANTILE_RULE_SQL = _single_k_gate("q_decile")
GATE_ABSOLUTE_RULE_SQL = _single_k_gate("abs_strict")

READINESS_TRIAGE_SQL = _with(
    BASE_CTES
    + [MERGED_CTE, "msc AS (SELECT issue_key, c_line_no AS line_no, C, S, V FROM ms)"]
    + _gate_ctes("q_decile", "msc"),
    f"SELECT {SUMMARY_SELECT} FROM summ",
)

GATE_RULE_COMPARISON_SQL = _with(
    BASE_CTES
    + [SHEET_CTE]
    + _value_ctes("sh")
    + [
        "ca AS (SELECT * FROM gate_configs WHERE config_id = 'abs_strict')",
        "cb AS (SELECT * FROM gate_configs WHERE config_id = 'q_decile')",
        _thresholds_cte("ta", "ca"),
        _thresholds_cte("tb", "cb"),
        *_joined_ctes("sh", max(KS)),
        f"vd AS (SELECT j.rank_priority_only, len({_reasons('ta')}) = 0 AS a, len({_reasons('tb')}) = 0 AS b FROM j, ta, tb)",
        KS_CTE,
    ],
    """SELECT CAST(ks.K AS BIGINT) AS K,
              CAST(count(*) FILTER (WHERE a AND b) AS BIGINT) AS both_ready,
              CAST(count(*) FILTER (WHERE a AND NOT b) AS BIGINT) AS only_a_ready,
              CAST(count(*) FILTER (WHERE NOT a AND b) AS BIGINT) AS only_b_ready,
              CAST(count(*) FILTER (WHERE NOT a AND NOT b) AS BIGINT) AS neither_ready
       FROM ks JOIN vd ON vd.rank_priority_only <= ks.K GROUP BY ks.K""",
)

GATE_CONFIG_SWEEP_SQL = _with(
    BASE_CTES
    + [SHEET_CTE]
    + _value_ctes("sh")
    + [
        _thresholds_cte("tall", "gate_configs"),
        """cf AS (SELECT *, CASE WHEN rule NOT IN ('LOCKED_GATE_V1', 'LOCKED_GATE_V2')
                                   OR (rule = 'LOCKED_GATE_V2' AND (S_min_quantile IS NULL OR V_max_quantile IS NULL))
                              THEN 'rejected' ELSE 'ok' END AS status FROM tall)""",
        *_joined_ctes("sh", max(KS)),
        f"vd AS (SELECT cf.config_id, j.rank_priority_only, len({_reasons('cf')}) = 0 AS ready FROM cf, j WHERE cf.status = 'ok')",
        KS_CTE,
        "base AS (SELECT ks.K, count(sel.line_no) AS baseline_count FROM ks LEFT JOIN sel ON sel.rank_priority_only <= ks.K GROUP BY ks.K)",
        """cnt AS (SELECT vd.config_id, ks.K, count(*) FILTER (WHERE ready) AS ready_count,
                          count(*) FILTER (WHERE NOT ready) AS deferred_count
                   FROM ks JOIN vd ON vd.rank_priority_only <= ks.K GROUP BY vd.config_id, ks.K)""",
    ],
    """SELECT cf.config_id, CAST(ks.K AS BIGINT) AS K, cf.status,
              CASE WHEN cf.status = 'ok' THEN CAST(base.baseline_count AS BIGINT) END AS baseline_count,
              CASE WHEN cf.status = 'ok' THEN CAST(coalesce(cnt.ready_count, 0) AS BIGINT) END AS ready_count,
              CASE WHEN cf.status = 'ok' THEN CAST(coalesce(cnt.deferred_count, 0) AS BIGINT) END AS deferred_count,
              CASE WHEN cf.status = 'ok' THEN
                   CASE WHEN base.baseline_count = 0 THEN 0.0 ELSE coalesce(cnt.deferred_count, 0) / base.baseline_count END
              END AS deferred_rate
       FROM cf CROSS JOIN ks JOIN base ON base.K = ks.K
       LEFT JOIN cnt ON cnt.config_id = cf.config_id AND cnt.K = ks.K""",
)

TRIAGE_PER_PROJECT_SQL = _with(
    [EXPORT_CTE, PROCESSED_CTE, ANNOTATED_CTE, SHEET_CTE]
    + _value_ctes("sh")
    + [
        "cfg AS (SELECT * FROM gate_configs WHERE config_id = 'q_decile')",
        _thresholds_cte("thr", "cfg"),
        """pb AS (SELECT project, issue_key,
                  row_number() OVER (PARTITION BY project ORDER BY priority_ordinal, created_num, issue_key ASC NULLS LAST, line_no)
                    AS grank
                FROM ann WHERE priority_ordinal IS NOT NULL AND created_num IS NOT NULL)""",
        f"""pj AS (SELECT pb.project, pb.grank, len({_reasons('thr')}) = 0 AS ready
                FROM pb LEFT JOIN sh ON pb.issue_key IS NOT DISTINCT FROM sh.issue_key, thr WHERE pb.grank <= {max(KS)})""",
        KS_CTE,
        """base AS (SELECT pb.project, ks.K, count(*) AS baseline_count FROM ks JOIN pb ON pb.grank <= ks.K
                  GROUP BY pb.project, ks.K)""",
        """cnt AS (SELECT pj.project, ks.K, count(*) FILTER (WHERE ready) AS ready_count,
                         count(*) FILTER (WHERE NOT ready) AS deferred_count
                  FROM ks JOIN pj ON pj.grank <= ks.K GROUP BY pj.project, ks.K)""",
    ],
    """SELECT base.project, CAST(base.K AS BIGINT) AS K, CAST(base.baseline_count AS BIGINT) AS baseline_count,
              CAST(cnt.ready_count AS BIGINT) AS ready_count, CAST(cnt.deferred_count AS BIGINT) AS deferred_count
       FROM base JOIN cnt ON cnt.project IS NOT DISTINCT FROM base.project AND cnt.K = base.K""",
)

GATE_OUTCOMES_SQL = _with(
    BASE_CTES + [SHEET_CTE] + _gate_ctes("q_decile", max_k=2**60),
    f"""SELECT verdict, status, CAST(count(*) AS BIGINT) AS n, CAST(count(span) AS BIGINT) AS n_dated, quantile_cont(span, 0.5) AS p50_span
        FROM (SELECT CASE WHEN is_ready THEN 'ready' WHEN gate_reasons = ['missing_scores'] THEN 'unscored' ELSE 'deferred' END AS verdict,
                     status, CASE WHEN isfinite(updated) AND isfinite(created) THEN updated - created END AS span
              FROM (SELECT *, {number('updated_ts')} AS updated, {number('created_ts')} AS created FROM gt1))
        GROUP BY verdict, status""",
)

_AUTOMATIC = "\nUNION ALL ".join(
    f"SELECT '{score}' AS score, {missing_to_null('req_id')} AS key, line_no, {number(column)} AS value FROM {table}"
    for score, column, table in (("C", "criticality", "criticality_scored"), ("S", "S_final_sys", "specificity_scores"), ("V", "V_final", "volatility_scores"))
)
_MANUAL = " UNION ALL ".join(f"SELECT '{score}' AS score, issue_key AS key, line_no, {score} AS value FROM sh" for score in "CSV")
_LATEST = "SELECT score, key, arg_max(value, line_no) AS value FROM ({}) WHERE key IS NOT NULL AND isfinite(value) GROUP BY score, key"
SCORER_AGREEMENT_SQL = _with(
    [
        SHEET_CTE,
        f"""pairs AS (SELECT a.score, a.value AS a, m.value AS m FROM ({_LATEST.format(_AUTOMATIC)}) a
                      JOIN ({_LATEST.format(_MANUAL)}) m ON a.score = m.score AND a.key = m.key)""",
        """ranked AS (SELECT *, rank() OVER (PARTITION BY score ORDER BY a) + (count(*) OVER (PARTITION BY score, a) - 1) / 2 AS ra,
                             rank() OVER (PARTITION BY score ORDER BY m) + (count(*) OVER (PARTITION BY score, m) - 1) / 2 AS rm FROM pairs)""",
    ],
    """SELECT s.score, CAST(count(a) AS BIGINT) AS n_pairs, avg(a - m) AS mean_diff, avg(abs(a - m)) AS mean_abs_diff,
              CASE WHEN min(a) < max(a) AND min(m) < max(m) THEN corr(ra, rm) END AS rank_corr
       FROM (VALUES ('C'), ('S'), ('V')) s(score) LEFT JOIN ranked ON ranked.score = s.score GROUP BY s.score""",
)
