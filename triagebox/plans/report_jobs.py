"""Reports as JSON documents, for people and tools outside the engine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagebox.plans.baseline_jobs import baseline_report
from triagebox.plans.export_jobs import profile_export
from triagebox.plans.reference_sql import BASELINE_REPORT_SQL, PROFILE_EXPORT_SQL, TEXT_REPORT_SQL
from triagebox.plans.text_jobs import text_report
from triagebox.session import scratch_path
from triagebox.sources.documents import document_values, read_documents

REPORTS = {"schema": (profile_export, "schema_report"), "text": (text_report, "text_report"), "baseline": (baseline_report, "baseline_report")}


def report_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the schema, text and baseline reports, each as one JSON object, and list their values.

    The wording that describes the ranking order is written but not listed. Without ``out_dir`` the documents go to a new
    folder under the checkpoint root.
    """
    out_dir = out_dir or scratch_path(spark, "reports")
    for report, _ in REPORTS.values():
        report(spark, tables_dir, out_dir=out_dir)
    values = document_values(read_documents(spark, {name: f"{out_dir}/{folder}" for name, (_, folder) in REPORTS.items()}))
    return values.where("NOT (document = 'baseline' AND path LIKE 'ordering/%')")


_COUNTS = {"missing": "missing_per_column", "priority": "priority_counts", "project": "project_counts", "issue_type_top10": "issue_type_counts_top10", "status_top10": "status_counts_top10"}
_SCHEMA_PATH = " ".join(f"WHEN '{measure}' THEN '{field}/' || item" for measure, field in _COUNTS.items())
_DESCRIBED = {"len_count": "count", "len_mean": "mean", "len_std": "std", "len_min": "min", "len_p25": "25%", "len_p50": "50%", "len_p75": "75%", "len_max": "max"}
_TEXT_NUMBERS = {name: name for name in ("rows_before", "rows_after", "removed_short_text", "min_len")} | {c: f"text_len_describe/{n}" for c, n in _DESCRIBED.items()}
_EXAMPLE_TEXTS = ("issue_key", "priority", "issue_type", "status", "text")

REPORT_DOCUMENTS_SQL = f"""WITH sr AS ({PROFILE_EXPORT_SQL}), tr AS ({TEXT_REPORT_SQL}), br AS ({BASELINE_REPORT_SQL}),
ex5 AS (SELECT unnest(shortest5) AS e, unnest(range(len(shortest5))) AS i FROM tr)
SELECT 'schema' AS document, CASE measure {_SCHEMA_PATH} ELSE measure END AS path, CAST(NULL AS VARCHAR) AS text_value, CAST(n AS DOUBLE) AS number_value FROM sr
UNION ALL SELECT 'schema', 'columns/' || i, c, NULL FROM (
  SELECT unnest(['internal_id', 'issue_key', 'project', 'created_ts', 'updated_ts', 'issue_type', 'status', 'priority', 'summary', 'description']) AS c, unnest(range(10)) AS i)
{" ".join(f"UNION ALL SELECT 'text', '{path}', NULL, CAST({column} AS DOUBLE) FROM tr" for column, path in _TEXT_NUMBERS.items())}
{" ".join(f"UNION ALL SELECT 'text', 'removed_examples_shortest5/' || i || '/{c}', e.{c}, NULL FROM ex5" for c in _EXAMPLE_TEXTS)}
UNION ALL SELECT 'text', 'removed_examples_shortest5/' || i || '/text_len', NULL, CAST(e.text_len AS DOUBLE) FROM ex5
UNION ALL SELECT 'baseline', CASE measure WHEN 'rows' THEN 'rows' WHEN 'priority' THEN 'priority_distribution/' || item ELSE 'top10_issue_keys/' || (n - 1) END,
  CASE WHEN measure = 'top10' THEN item END, CASE WHEN measure <> 'top10' THEN CAST(n AS DOUBLE) END FROM br"""
