"""Index of the jobs by name, and of the reference SQL written for them."""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame

from triagebox.plans import approx_jobs, baseline_jobs, current_jobs, export_jobs, gate_jobs, report_jobs, score_jobs, scorer_store, text_jobs
from triagebox.plans import reference_sql as ref
from triagebox.streaming import stream_jobs

_MODULES = (export_jobs, text_jobs, baseline_jobs, score_jobs, gate_jobs, current_jobs, report_jobs, scorer_store, approx_jobs, stream_jobs)

# Streaming jobs end with the same rows as these batch jobs.
STREAM_EQUIVALENTS = {
    "stream_build_text": "build_text",
    "stream_priority_counts": "priority_counts",
    "stream_text_filter_counts": "text_filter_counts",
    "stream_merge_scorer_outputs": "merge_scorer_outputs",
    "stream_readiness_gate": "apply_readiness_gate",
}

# Jobs that, by design, refuse the shipped tables at every scale (invalid priorities and
# creation times in the export; repeated keys and incomplete scores in the sheet).
REFUSING_JOBS = ("rank_baseline", "attach_scores_strict")


def jobs() -> dict:
    """Every public job function taking (spark, tables_dir, ...), by name."""
    out = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(inspect.unwrap(fn), "__code__", None) if callable(fn) else None
            if name.startswith("_") or code is None or getattr(fn, "__module__", None) != module.__name__:
                continue
            returns = getattr(fn, "__annotations__", {}).get("return")
            if code.co_varnames[:2] == ("spark", "tables_dir") and returns in ("DataFrame", DataFrame):
                out[name] = fn
    return out


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name (default parameters), streaming jobs included."""
    out = {
        name[: -len("_SQL")].lower(): getattr(module, name)
        for module in (*_MODULES, ref)
        for name in dir(module)
        if name.endswith("_SQL") and not name.startswith("_") and isinstance(getattr(module, name), str)
    }
    for stream, batch in STREAM_EQUIVALENTS.items():
        out[stream] = out[batch]
    return out
