"""The priority-only baseline: validate kept issues, rank them, and cut top-K selections.

Rank order: priority ordinal ascending (Blocker first), then creation time as a number
ascending (older first), then issue key ascending in binary string order with missing keys
last, then line number. The line number makes the order total, so ranks never depend on how
the input was split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagebox.errors import ValidationError
from triagebox.functions.numbers import parse_number
from triagebox.functions.priority import priority_ordinal
from triagebox.operators.ordering import ordered_index, top_rows
from triagebox.operators.text import with_text

DEFAULT_KS: tuple[int, ...] = (50, 100, 250, 500)

BASELINE_COLUMNS: tuple[str, ...] = (
    "rank_priority_only",
    "line_no",
    "issue_key",
    "project",
    "created_ts",
    "updated_ts",
    "issue_type",
    "status",
    "priority",
    "priority_ordinal",
    "text_len",
    "text",
)

RANK_ORDER_DESCRIPTION = {
    "primary": "priority, most urgent first: Blocker down to Trivial",
    "tie_breakers": ["earliest creation time", "issue key in alphabetical order", "position in the export"],
}


def rank_order() -> list[Column]:
    return [
        F.col("priority_ordinal").asc(),
        F.col("created_num").asc(),
        F.col("issue_key").asc_nulls_last(),
        F.col("line_no").asc(),
    ]


def normalize_ks(ks, allow_empty: bool = False) -> list[int]:
    """Selection sizes, each counted once, ascending. An empty list or a K below 1 is an error."""
    if isinstance(ks, (int, str)):
        ks = [ks]
    out = sorted({int(k) for k in ks})
    if not out and not allow_empty:
        raise ValueError("at least one selection size K is required")
    if out and out[0] < 1:
        raise ValueError(f"selection sizes must be at least 1, got {out[0]}")
    return out


def annotate_rank_keys(kept: DataFrame) -> DataFrame:
    """Add ``priority_ordinal`` and ``created_num`` (creation time by the number rule)."""
    return kept.withColumn("priority_ordinal", priority_ordinal(F.col("priority"))).withColumn(
        "created_num", parse_number(F.col("created_ts"))
    )


def valid_condition() -> Column:
    return F.col("priority_ordinal").isNotNull() & F.col("created_num").isNotNull()


def split_valid(annotated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rankable rows, quarantined rows with ``reason``: priority, created_ts or both)."""
    valid = annotated.where(valid_condition())
    reason = F.concat_ws(
        ",",
        F.when(F.col("priority_ordinal").isNull(), F.lit("priority")),
        F.when(F.col("created_num").isNull(), F.lit("created_ts")),
    )
    quarantine = annotated.where(~valid_condition()).withColumn("reason", reason)
    return valid, quarantine


def unknown_priorities(annotated: DataFrame) -> DataFrame:
    """Non-missing priority texts that map to no ordinal, with their row counts."""
    return (
        annotated.where(F.col("priority").isNotNull() & F.col("priority_ordinal").isNull())
        .groupBy("priority")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def unparsable_created_ts(annotated: DataFrame) -> DataFrame:
    return annotated.where(F.col("created_num").isNull()).select("line_no", "issue_key", "created_ts")


def require_rankable(annotated: DataFrame) -> None:
    """Fail, naming unmapped priorities and their counts, unless every kept row is rankable."""
    bad = annotated.agg(
        F.count_if(F.col("priority").isNull()).alias("missing_priority"),
        F.count_if(F.col("created_num").isNull()).alias("bad_created"),
        F.count_if(F.col("priority").isNotNull() & F.col("priority_ordinal").isNull()).alias("unknown"),
    ).first()
    if bad["missing_priority"] or bad["bad_created"] or bad["unknown"]:
        counts = {r["priority"]: r["n"] for r in unknown_priorities(annotated).collect()}
        raise ValidationError(
            f"unknown priority values {counts}; {bad['missing_priority']} kept rows lack a priority; "
            f"{bad['bad_created']} kept rows have a missing or non-numeric created_ts"
        )


def _project_baseline(df: DataFrame) -> DataFrame:
    """The baseline's columns. Texts are built here, for ranked rows only, unless ``df`` has them."""
    return (df if "text" in df.columns else with_text(df)).select(*BASELINE_COLUMNS)


def rank_all(valid: DataFrame) -> DataFrame:
    """Every valid row with ``rank_priority_only`` 1..n, computed by a distributed sort."""
    needed = [c for c in (*BASELINE_COLUMNS, "summary") if c in valid.columns]
    indexed = ordered_index(valid.select(*needed, "created_num"), rank_order(), "_pos")
    return _project_baseline(indexed.withColumn("rank_priority_only", F.col("_pos") + 1))


def rank_top(valid: DataFrame, n: int, partitions: int | None = None) -> DataFrame:
    """The baseline rows ranked 1..n without ranking the rest of the table.

    ``partitions``: how many partitions ``valid`` is read as, when known (see ``top_rows``).
    """
    return _project_baseline(top_rows(valid, rank_order(), int(n), "rank_priority_only", partitions))


def expand_ks(selection: DataFrame, ks, rank_col: str = "rank_priority_only") -> DataFrame:
    """One copy of each row per K it belongs to (rank <= K), with column ``K`` first.

    Work done once on the largest selection is shared by every smaller K.
    """
    ks = normalize_ks(ks)
    expanded = selection.withColumn("K", F.explode(F.array(*[F.lit(k).cast("bigint") for k in ks])))
    expanded = expanded.where(F.col(rank_col) <= F.col("K"))
    return expanded.select("K", *[c for c in selection.columns])


# Spark keeps only the first n rows per group in each task before the shuffle (a partial
# window group limit) for n up to this setting's default.
WINDOW_GROUP_LIMIT = 1000


def rank_within_groups(
    valid: DataFrame, group_col: str, n: int, rank_col: str = "group_rank", partitions: int | None = None
) -> DataFrame:
    """Rows ranked 1..n inside each group, in baseline order.

    For n up to the window group limit, filtering ``row_number() <= n`` lets Spark keep only n
    rows per group in every task before the shuffle, so a hot group ships at most n rows per
    task. A hot group's reducer would still receive n rows from every task, so rows are first ranked
    within (group, task group) -- task groups of about sqrt(partitions) input partitions --
    and only those survivors are ranked within the group. Beyond the window group limit,
    rows are positioned in one distributed sort on (group, rank order), which splits a hot
    group across many tasks, and each group's rank is its position minus the group's first.
    """
    n = int(n)
    limit = int(valid.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", str(WINDOW_GROUP_LIMIT)))
    if n <= limit:
        salt = F.spark_partition_id() % F.lit(max(1, math.isqrt(partitions or 1_000_000)))
        first = Window.partitionBy(group_col, "_salt").orderBy(*rank_order())
        source = (
            valid.withColumn("_salt", salt)
            .withColumn("_r1", F.row_number().over(first))
            .where(F.col("_r1") <= F.lit(n))
            .drop("_salt", "_r1")
        )
        w = Window.partitionBy(group_col).orderBy(*rank_order())
        return source.withColumn(rank_col, F.row_number().over(w).cast("bigint")).where(F.col(rank_col) <= F.lit(n))
    indexed = ordered_index(valid, [F.col(group_col).asc_nulls_first(), *rank_order()], "_gpos")
    starts = indexed.groupBy(group_col).agg(F.min("_gpos").alias("_gstart")).withColumnRenamed(group_col, "_g")
    joined = indexed.join(starts, indexed[group_col].eqNullSafe(starts["_g"]))
    ranked = joined.withColumn(rank_col, (F.col("_gpos") - F.col("_gstart") + 1).cast("bigint"))
    return ranked.where(F.col(rank_col) <= F.lit(n)).drop("_gpos", "_gstart", "_g")
