"""Readers and writers: the tracker export, scorer outputs, the score sheet, gate configs,
CSV stage files and JSON reports."""

from triagebox.sources.configs import GateConfig, gate_config, load_gate_configs
from triagebox.sources.export import EXPORT_COLUMNS, load_issue_export, read_issue_export
from triagebox.sources.files import (
    read_issue_export_csv,
    read_score_table_csv,
    read_stage_table,
    write_report,
    write_sets,
    write_table,
)
from triagebox.sources.score_sheet import load_score_sheet, read_score_sheet
from triagebox.sources.scorers import (
    SCORE_NAME_CANDIDATES,
    SCORER_TABLES,
    read_scorer_output,
    resolve_score_column,
    select_exact,
)
from triagebox.sources.tables import read_table

__all__ = [
    "EXPORT_COLUMNS",
    "SCORER_TABLES",
    "SCORE_NAME_CANDIDATES",
    "GateConfig",
    "gate_config",
    "load_gate_configs",
    "load_issue_export",
    "load_score_sheet",
    "read_issue_export",
    "read_issue_export_csv",
    "read_score_table_csv",
    "read_score_sheet",
    "read_scorer_output",
    "read_stage_table",
    "read_table",
    "resolve_score_column",
    "select_exact",
    "write_report",
    "write_sets",
    "write_table",
]
