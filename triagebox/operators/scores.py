"""Attaching, merging and reconciling readiness scores.

Key matching is exact text, and a missing key matches a missing key (``<=>``). A selection
is bounded by its largest K, so its keys are broadcast to cut the score table where it lies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagebox.functions.missing import null_if_missing
from triagebox.operators.agreement import is_finite
from triagebox.operators.frequent_keys import frequent_keys, join_in_grid
from triagebox.sources.score_sheet import REASON_COLUMNS
from triagebox.sources.scorers import read_scorer_output

# Most selected issue keys sent to every task: some tens of bytes each.
BROADCAST_KEYS = 100_000

# Columns each scorer needs in its input (exact names).
SCORER_REQUIREMENTS: dict[str, tuple[str, ...]] = {
    "criticality": ("system", "class"),
    "specificity": ("req_id", "system", "class", "source"),
    "volatility": ("req_id", "system", "class"),
}

# Columns a score table must carry to feed the gate directly.
GATE_SCORE_COLUMNS: tuple[str, ...] = ("issue_key", "C", "S", "V")


def attach_scores(
    selection: DataFrame,
    scores: DataFrame,
    selection_rows_bound: int | None,
    extra_score_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Left join of a selection with a score table on ``issue_key`` (NULL matches NULL).

    A key on m score rows gives m rows; a selection row with no match appears once with NULL
    scores and NULL ``score_line_no``. The score table is first cut to the selection's keys where
    it lies, so only the few matching rows are shuffled for the join. ``selection_rows_bound``
    is a proven upper bound of the selection's size (such as its largest K): keys of more than
    ``BROADCAST_KEYS`` rows are not forced into a broadcast, and Spark sizes that step itself. None
    stands for a whole table, for which the score table is not cut first.
    """
    right = scores.select(
        F.col("issue_key").alias("_score_key"),
        F.col("line_no").alias("score_line_no"),
        "C",
        "S",
        "V",
        *extra_score_columns,
    )
    if selection_rows_bound is not None:
        keys = selection.select(F.col("issue_key").alias("_selected"))
        if selection_rows_bound <= BROADCAST_KEYS:
            keys = F.broadcast(keys)
        right = right.join(keys, F.col("_score_key").eqNullSafe(F.col("_selected")), "left_semi")
    joined = selection.join(right, F.col("_score_key").eqNullSafe(F.col("issue_key")), "left_outer")
    return joined.select(*selection.columns, "score_line_no", "C", "S", "V", *extra_score_columns)


def any_score_missing() -> Column:
    return F.col("C").isNull() | F.col("S").isNull() | F.col("V").isNull()


def repeated_keys(df: DataFrame, key: str = "issue_key") -> DataFrame:
    """Keys on two or more rows (a missing key is one key), with their row count ``n``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def merge_scorer_outputs(c_raw: DataFrame, s_raw: DataFrame, v_raw: DataFrame) -> DataFrame:
    """Inner join of the three scorer outputs on ``req_id`` (NULL matches NULL).

    A key absent from any output is dropped and repeated keys multiply, as in any inner
    join. Keys with very many rows are spread over tasks.
    """
    c = read_scorer_output(c_raw, "C", "c_line_no").withColumnRenamed("key", "issue_key")
    s = read_scorer_output(s_raw, "S", "s_line_no").withColumnRenamed("key", "_s_key")
    v = read_scorer_output(v_raw, "V", "v_line_no").withColumnRenamed("key", "_v_key")
    frequent = frequent_keys({"c": c.select("issue_key"), "s": s.select("_s_key"), "v": v.select("_v_key")})
    of_c, of_s, of_v = F.col("c"), F.col("s"), F.col("v")
    cs = join_in_grid(c, s, ("issue_key", "_s_key"), (["c_line_no"], ["s_line_no"]), frequent, (of_c, of_s))
    csv = join_in_grid(cs, v, ("issue_key", "_v_key"), (["c_line_no", "s_line_no"], ["v_line_no"]), frequent, (of_c * of_s, of_v))
    return csv.select("issue_key", "C", "S", "V", "c_line_no", "s_line_no", "v_line_no")


def combine_sources(sheet: DataFrame, outputs: dict[str, DataFrame]) -> DataFrame:
    """One row per issue key: each score from the hand-kept ``sheet`` if it has one there, else from the scorer ``outputs``.

    Missing keys and scores that are no finite number are passed over. Of a key's repeated scores the last in file order counts. One
    aggregation does it all, so repeated keys are combined before anything is shuffled.
    """
    scores = list(outputs)

    def rows(df: DataFrame, source: str, key: str, line: str, held: list[str]) -> DataFrame:
        finite = {s: F.when(is_finite(F.col(s)), F.col(s)) if s in held else F.lit(None).cast("double") for s in scores}
        return df.select(F.lit(source).alias("_source"), null_if_missing(F.col(key)).alias("issue_key"), F.col(line).alias("_line"), *(v.alias(s) for s, v in finite.items()))

    parts = [rows(sheet, "sheet", "issue_key", "line_no", scores)]
    parts += [rows(read_scorer_output(df, s, "line_no"), "scorer", "key", "line_no", [s]) for s, df in outputs.items()]

    def last(score: str, source: str) -> Column:
        return F.max_by(score, F.when((F.col("_source") == source) & F.col(score).isNotNull(), F.col("_line"))).alias(f"_{score}_{source}")

    found = reduce(DataFrame.unionByName, parts).where("issue_key IS NOT NULL").groupBy("issue_key")
    found = found.agg(*(last(s, source) for s in scores for source in ("sheet", "scorer")))
    best = {s: F.coalesce(f"_{s}_sheet", f"_{s}_scorer").alias(s) for s in scores}
    source = {s: F.when(F.col(f"_{s}_sheet").isNotNull(), "sheet").when(F.col(f"_{s}_scorer").isNotNull(), "scorer").alias(f"{s}_source") for s in scores}
    return found.select("issue_key", *best.values(), *source.values()).where(F.coalesce(*scores).isNotNull())


def scorer_key_reconciliation(c_raw: DataFrame, s_raw: DataFrame, v_raw: DataFrame, export: DataFrame) -> DataFrame:
    """Non-null scorer keys that the merge will drop, with where each key is present.

    One union and one aggregation (partial aggregation bounds hot keys), instead of a chain
    of full outer joins.
    """
    def tagged(df: DataFrame, tag: str) -> DataFrame:
        return df.select(F.col("req_id").cast("string").alias("req_id"), F.lit(tag).alias("_src"))

    export_keys = export.select(F.col("issue_key").alias("req_id"), F.lit("e").alias("_src"))
    everything = tagged(c_raw, "c").unionByName(tagged(s_raw, "s")).unionByName(tagged(v_raw, "v"))
    everything = everything.unionByName(export_keys).where(F.col("req_id").isNotNull())
    flags = everything.groupBy("req_id").agg(
        *[F.max(F.col("_src") == F.lit(t)).alias(name) for t, name in
          (("c", "in_c"), ("s", "in_s"), ("v", "in_v"), ("e", "in_export"))]
    )
    in_scorer = F.col("in_c") | F.col("in_s") | F.col("in_v")
    everywhere = F.col("in_c") & F.col("in_s") & F.col("in_v") & F.col("in_export")
    return flags.where(in_scorer & ~everywhere).select("req_id", "in_c", "in_s", "in_v", "in_export")


def prepare_scoring_input(selection: DataFrame, system_label: str, source_label: str) -> DataFrame:
    """Add the scorers' grouping columns: constant ``system`` and ``source``, ``class`` =
    issue type or ``Unknown``, ``req_id`` = issue key."""
    return selection.withColumns(
        {
            "system": F.lit(system_label),
            "class": F.coalesce(F.col("issue_type"), F.lit("Unknown")),
            "req_id": F.col("issue_key"),
            "source": F.lit(source_label),
        }
    )


def missing_scorer_columns(columns) -> list[tuple[str, str]]:
    """(scorer, missing column) for every required name absent from ``columns``."""
    present = set(columns)
    return [(scorer, col) for scorer, req in SCORER_REQUIREMENTS.items() for col in sorted(req) if col not in present]


def missing_gate_columns(columns) -> list[str]:
    present = set(columns)
    return [c for c in GATE_SCORE_COLUMNS if c not in present]


def strict_annotation(joined: DataFrame, set_name: Column) -> DataFrame:
    return joined.select(
        set_name.alias("set_name"), "rank_priority_only", "issue_key", "C", "S", "V", *REASON_COLUMNS
    )
