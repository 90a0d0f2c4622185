"""Jobs that count every issue once, however often it was exported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagebox.functions.numbers import parse_number
from triagebox.operators import gate as g
from triagebox.operators.baseline import DEFAULT_KS, annotate_rank_keys, normalize_ks, rank_order, split_valid
from triagebox.operators.ordering import top_rows
from triagebox.operators.scores import BROADCAST_KEYS, attach_scores
from triagebox.operators.text import DEFAULT_MIN_LEN, long_enough, with_text
from triagebox.plans import reference_sql as ref
from triagebox.plans.backlog import newest_lines
from triagebox.plans.gate_jobs import DEFAULT_CONFIG, GateRun, write_gate_outputs
from triagebox.plans.score_jobs import combine_score_sources
from triagebox.plans.stages import Stages
from triagebox.session import checkpoint_root
from triagebox.sources.export import EXPORT_COLUMNS
from triagebox.sources.files import write_table
from triagebox.sources.runs import records_settings

DONE = ("Closed", "Resolved")
VERSIONED_COLUMNS = tuple(c for c in EXPORT_COLUMNS if c != "updated_ts")
LONG_COLUMNS = ("summary", "description")


def current_rank_keys(export: DataFrame, min_len: int = DEFAULT_MIN_LEN) -> DataFrame:
    """The current line of every issue with what ranking needs, and whether its text is long enough. No text is carried."""
    lines = export.select("line_no", "issue_key", "project", "created_ts", "updated_ts", "status", "priority", long_enough(min_len).alias("_long"))
    return annotate_rank_keys(newest_lines(lines))


@records_settings
def issue_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every issue: what changed from the version before, and until when it held.

    Lines are compared in order of their update time, missing ones first, then of their place in the file. Long texts are
    compared by their SHA-256, so only short rows are sorted.
    """
    export = Stages(spark, tables_dir).export.where("issue_key IS NOT NULL")
    content = {c: F.sha2(c, 256) if c in LONG_COLUMNS else F.col(c) for c in VERSIONED_COLUMNS}
    lines = export.select("line_no", "updated_ts", *(value.alias(c) for c, value in content.items()))
    in_order = Window.partitionBy("issue_key").orderBy(parse_number(F.col("updated_ts")).asc_nulls_first(), "line_no")

    def changed(column: str) -> Column:
        return F.when(~F.col(column).eqNullSafe(F.lag(column).over(in_order)), F.lit(column))

    marked = lines.withColumns({"_first": F.row_number().over(in_order) == 1, "_changes": F.array_compact(F.array(*map(changed, VERSIONED_COLUMNS)))})
    starts = marked.where("_first OR size(_changes) > 0")
    following = F.lead("line_no").over(in_order)
    history = starts.select(
        "issue_key",
        F.row_number().over(in_order).cast("bigint").alias("version_no"),
        "line_no",
        "updated_ts",
        F.lead("updated_ts").over(in_order).alias("next_updated_ts"),
        "status",
        "priority",
        F.when(F.col("_first"), F.array().cast("array<string>")).otherwise(F.col("_changes")).alias("changed_columns"),
        following.isNull().alias("is_current"),
    )
    if out_dir:
        write_table(history, f"{out_dir}/issue_history", order_by=["issue_key", "version_no"])
    return history


@records_settings
def open_backlog_triage(
    spark: SparkSession, tables_dir: str, config_id: str = DEFAULT_CONFIG, ks=DEFAULT_KS, out_dir: str | None = None
) -> DataFrame:
    """Which of the top-K open issues are ready, each counted once and judged by the best scores there are.

    Issues whose current line is closed, short or invalid are left out; no older line stands in for them. With ``out_dir`` the
    ready issues and reports of each K are written, and the open issues set aside, with the reason.
    """
    stages = Stages(spark, tables_dir)
    cfg = stages.config(config_id)
    ks = normalize_ks(ks)
    is_open = F.col("status").isNull() | ~F.col("status").isin(*DONE)
    valid, quarantine = split_valid(current_rank_keys(stages.export).where(is_open & F.col("_long")).drop("_long"))
    checkpoint_root(spark)
    chosen = top_rows(valid, rank_order(), max(ks), "rank_priority_only").checkpoint(eager=True)
    numbers = chosen.select("line_no")
    texts = stages.export.select("line_no", "summary").join(F.broadcast(numbers) if max(ks) <= BROADCAST_KEYS else numbers, "line_no")
    selection = chosen.join(with_text(texts).select("line_no", "text"), "line_no")
    scores = combine_score_sources(spark, tables_dir).checkpoint(eager=True).withColumn("line_no", F.lit(None).cast("bigint"))
    thresholds = g.thresholds_for(cfg, scores)
    gated = g.gate_by_k(attach_scores(selection, scores, max(ks)), cfg, thresholds, ks)
    if out_dir:
        write_gate_outputs(spark, GateRun(stages, cfg, ks, selection, thresholds, gated), out_dir)
        write_table(quarantine.drop("priority_ordinal", "created_num"), f"{out_dir}/quarantine", order_by=["line_no"])
    return gated.select("K", "rank_priority_only", "line_no", "issue_key", "project", "status", "priority", "text", "C", "S", "V", "gate_reasons", "is_ready")


CURRENT_CTE = f"""cur AS (SELECT pr.* FROM pr JOIN ({ref.CREATED_TS_NUMERIC_SQL.replace("created_ts", "updated_ts")}) u USING (line_no)
QUALIFY issue_key IS NULL OR row_number() OVER (PARTITION BY issue_key ORDER BY u.created_num DESC NULLS LAST, line_no DESC) = 1)"""

_DIFFERS = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in VERSIONED_COLUMNS)
ISSUE_HISTORY_SQL = f"""WITH {ref.EXPORT_CTE}, lines AS (
  SELECT ex.*, u.created_num AS updated FROM ex JOIN ({ref.CREATED_TS_NUMERIC_SQL.replace("created_ts", "updated_ts")}) u USING (line_no) WHERE issue_key IS NOT NULL),
marked AS (SELECT *, row_number() OVER w AS n, list_filter([{_DIFFERS}], lambda x: x IS NOT NULL) AS changes
  FROM lines WINDOW w AS (PARTITION BY issue_key ORDER BY updated NULLS FIRST, line_no))
SELECT issue_key, row_number() OVER w AS version_no, line_no, updated_ts, lead(updated_ts) OVER w AS next_updated_ts, status, priority,
  CASE WHEN n = 1 THEN [] ELSE changes END AS changed_columns, lead(line_no) OVER w IS NULL AS is_current
FROM marked WHERE n = 1 OR len(changes) > 0 WINDOW w AS (PARTITION BY issue_key ORDER BY updated NULLS FIRST, line_no)"""


def _scored(table: str, key: str, column: str) -> str:
    return f"""(SELECT {key} AS issue_key, max_by(v, line_no) AS v FROM (
      SELECT {ref.missing_to_null(key)} AS {key}, line_no, {ref.number(column)} AS v FROM {table})
    WHERE {key} IS NOT NULL AND isfinite(v) GROUP BY {key})"""


_SCORERS = {"C": ("criticality_scored", "criticality"), "S": ("specificity_scores", "S_final_sys"), "V": ("volatility_scores", "V_final")}
_SIDES = [(s, "sheet", _scored("score_sheet", "issue_key", s)) for s in _SCORERS] + [(s, "scorer", _scored(t, "req_id", c)) for s, (t, c) in _SCORERS.items()]
_PICKED = ", ".join(f"coalesce(max(v) FILTER (s = '{s}' AND src = 'sheet'), max(v) FILTER (s = '{s}' AND src = 'scorer')) AS {s}" for s in _SCORERS)
_SOURCES = ", ".join(f"CASE WHEN bool_or(s = '{s}' AND src = 'sheet') THEN 'sheet' WHEN bool_or(s = '{s}') THEN 'scorer' END AS {s}_source" for s in _SCORERS)
COMBINE_SCORE_SOURCES_SQL = f"""SELECT issue_key, {_PICKED}, {_SOURCES} FROM (
{" UNION ALL ".join(f"SELECT '{s}' AS s, '{src}' AS src, * FROM {table}" for s, src, table in _SIDES)}) GROUP BY issue_key"""

OPEN_BACKLOG_TRIAGE_SQL = f"""WITH {ref.EXPORT_CTE}, {ref.PROCESSED_CTE}, {CURRENT_CTE}, cs AS ({COMBINE_SCORE_SOURCES_SQL}),
ranked AS (SELECT *, row_number() OVER (ORDER BY o, t, issue_key NULLS LAST, line_no) AS rank_priority_only FROM (
  SELECT *, CASE priority WHEN 'Blocker' THEN 1 WHEN 'Critical' THEN 2 WHEN 'Major' THEN 3 WHEN 'Minor' THEN 4 WHEN 'Trivial' THEN 5 END AS o, {ref.number("created_ts")} AS t
  FROM cur WHERE text_len >= 30 AND coalesce(status, '') NOT IN ('Closed', 'Resolved')) WHERE o IS NOT NULL AND t IS NOT NULL),
th AS (SELECT quantile_cont(S, 0.1) AS s_q, quantile_cont(V, 0.9) AS v_q FROM cs),
gated AS (SELECT r.*, C, S, V, CASE WHEN C IS NULL OR S IS NULL OR V IS NULL THEN ['missing_scores']
    ELSE list_filter([CASE WHEN S < s_q THEN 'low_S_q' END, CASE WHEN V > v_q THEN 'high_V_q' END], lambda x: x IS NOT NULL) END AS gate_reasons
  FROM ranked r LEFT JOIN cs USING (issue_key), th)
SELECT CAST(K AS BIGINT) AS K, rank_priority_only, line_no, issue_key, project, status, priority, text, C, S, V, gate_reasons, len(gate_reasons) = 0 AS is_ready
FROM gated JOIN (SELECT unnest([50, 100, 250, 500]) AS K) ON rank_priority_only <= K"""
