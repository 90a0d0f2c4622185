"""Streaming versions of the text, count, merge and gate jobs.

Each job reads its input as a file stream, keeps its progress (and any state) in a
checkpoint, runs until the available input is consumed, and returns the written result. A
stopped job restarted with the same ``out_dir`` resumes where it left off, without losing or
repeating rows. Without ``out_dir`` each call is a fresh run in a new folder under the
session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagebox.operators import gate as g
from triagebox.operators.baseline import DEFAULT_KS, normalize_ks
from triagebox.operators.quantiles import quantiles_from_histogram, value_histogram
from triagebox.operators.scores import attach_scores
from triagebox.operators.text import DEFAULT_MIN_LEN, keep_min_length, with_text
from triagebox.plans.gate_jobs import DEFAULT_CONFIG, GATED_COLUMNS
from triagebox.plans.stages import Stages
from triagebox.sources.export import EXPORT_COLUMNS, load_issue_export
from triagebox.sources.score_sheet import load_score_sheet
from triagebox.sources.scorers import read_scorer_output
from triagebox.sources.storage import attempt_path, completed_attempts, read_batches
from triagebox.streaming.sources import run_append, run_batches, run_folder, stream_table


def _export_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return load_issue_export(stream_table(spark, tables_dir, "issue_export", max_files_per_trigger))


def stream_build_text(
    spark: SparkSession,
    tables_dir: str,
    min_len: int = DEFAULT_MIN_LEN,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append kept rows with their text to the processed table as the export streams in.

    Every row is handled on its own, so batches need no state; the file sink's commit log
    makes each batch land exactly once.
    """
    kept = keep_min_length(with_text(_export_stream(spark, tables_dir, max_files_per_trigger)), min_len)
    processed = kept.select("line_no", *EXPORT_COLUMNS, "text", "text_len")
    sink = run_append(processed, run_folder(spark, out_dir, "stream_build_text"))
    return spark.read.schema(processed.schema).parquet(sink)


def _complete_counts(spark: SparkSession, aggregated: DataFrame, folder: str) -> DataFrame:
    """Save a streaming aggregate's full result after every batch (each batch attempt in a
    folder of its own, nothing replaced) and return the latest one."""
    results = f"{folder}/data"

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(attempt_path(results, batch_id))

    run_batches(aggregated, folder, save, mode="complete")
    return read_batches(spark, results, aggregated.schema, latest_only=True)


def stream_priority_counts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Priority value counts kept up to date while the export streams in (state in the
    checkpoint, so a restart neither drops nor double-counts rows)."""
    export = _export_stream(spark, tables_dir, max_files_per_trigger)
    counts = export.where(F.col("priority").isNotNull()).groupBy("priority").agg(F.count(F.lit(1)).alias("n"))
    return _complete_counts(spark, counts, run_folder(spark, out_dir, "stream_priority_counts"))


def stream_text_filter_counts(
    spark: SparkSession,
    tables_dir: str,
    min_len: int = DEFAULT_MIN_LEN,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running rows before, after and removed by the length filter."""
    processed = with_text(_export_stream(spark, tables_dir, max_files_per_trigger))
    kept = F.col("text_len") >= F.lit(int(min_len))
    counts = processed.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(kept).alias("rows_after"),
        F.count_if(~kept).alias("removed_short_text"),
    ).withColumn("min_len", F.lit(int(min_len)).cast("bigint"))
    return _complete_counts(spark, counts, run_folder(spark, out_dir, "stream_text_filter_counts"))


def _keyed(df: DataFrame, prefix: str) -> DataFrame:
    """Split a nullable key into (is-null flag, value) so NULL keys can meet in an equi-join."""
    return df.withColumn(f"{prefix}_kn", F.col("key").isNull()).withColumn(f"{prefix}_kv", F.coalesce(F.col("key"), F.lit("")))


def stream_merge_scorer_outputs(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge the three scorer outputs as they stream in, with the batch merge's result.

    Stream-stream inner joins keep every row seen so far in the checkpointed join state, so
    a row arriving late still meets its partners. Scorer outputs have no event time to
    bound that state; for large ones use the RocksDB state store provider.
    """
    def stream(score: str, table: str, line_col: str, prefix: str) -> DataFrame:
        raw = stream_table(spark, tables_dir, table, max_files_per_trigger)
        return _keyed(read_scorer_output(raw, score, line_col), prefix)

    c = stream("C", "criticality_scored", "c_line_no", "c")
    s = stream("S", "specificity_scores", "s_line_no", "s").drop("key")
    v = stream("V", "volatility_scores", "v_line_no", "v").drop("key")
    cs = c.join(s, (F.col("c_kn") == F.col("s_kn")) & (F.col("c_kv") == F.col("s_kv")), "inner")
    csv = cs.join(v, (F.col("c_kn") == F.col("v_kn")) & (F.col("c_kv") == F.col("v_kv")), "inner")
    merged = csv.select(F.col("key").alias("issue_key"), "C", "S", "V", "c_line_no", "s_line_no", "v_line_no")
    sink = run_append(merged, run_folder(spark, out_dir, "stream_merge_scorer_outputs"))
    return spark.read.schema(merged.schema).parquet(sink)


def stream_readiness_gate(
    spark: SparkSession,
    tables_dir: str,
    config_id: str = DEFAULT_CONFIG,
    ks=DEFAULT_KS,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Gate the top-K selections while score-sheet rows stream in.

    The selection (at most the largest K rows) is fixed once. Each micro-batch saves three
    things under its batch id: its sheet rows, the rows whose key is selected (a semi-join
    against the broadcast selection keys), and, for the quantile rule, its S and V value
    histograms. The gate is then recomputed from the selected rows of all batches so far and
    thresholds from the summed histograms -- V2 thresholds need the whole sheet, but only
    through its value counts -- so a batch's work grows with the selection and the number of
    distinct score values, not with the sheet. The raw rows are read again only if a
    histogram grows past the exact-histogram limit. The job returns the latest result.
    """
    stages = Stages(spark, tables_dir)
    cfg = stages.config(config_id)
    ks = normalize_ks(ks)
    selection = stages.top(max(ks))
    keys = F.broadcast(selection.select(F.col("issue_key").alias("_sel_key")).distinct())
    folder = run_folder(spark, out_dir, "stream_readiness_gate")
    consumed, matched, histograms, results = (f"{folder}/{name}" for name in ("sheet", "matched", "histograms", "gated"))
    sheet_stream = load_score_sheet(stream_table(spark, tables_dir, "score_sheet", max_files_per_trigger))
    sheet_schema = sheet_stream.schema
    hist_schema = "c string, v double, n bigint"

    def thresholds_so_far() -> g.Thresholds | None:
        if not cfg.is_quantile:
            return None
        levels = {"S": [cfg.S_min_quantile], "V": [cfg.V_max_quantile]}
        hist = read_batches(spark, histograms, hist_schema)
        q = quantiles_from_histogram(hist, levels, values=read_batches(spark, consumed, sheet_schema))
        return g.Thresholds(q["S"][cfg.S_min_quantile], q["V"][cfg.V_max_quantile])

    def gated_for(selected_scores: DataFrame, thresholds) -> DataFrame:
        gated = g.gate_by_k(attach_scores(selection, selected_scores, max(ks)), cfg, thresholds, ks)
        return gated.select(*GATED_COLUMNS)

    def gate_batch(batch: DataFrame, batch_id: int) -> None:
        # Each attempt of a batch gets its own folders; readers take one completed attempt
        # per batch, so a batch re-run after a failure neither repeats nor loses rows.
        rows_path = attempt_path(consumed, batch_id)
        batch.write.mode("errorifexists").parquet(rows_path)
        saved = spark.read.schema(sheet_schema).parquet(rows_path)
        selected = saved.join(keys, saved["issue_key"].eqNullSafe(keys["_sel_key"]), "left_semi")
        selected.write.mode("errorifexists").parquet(attempt_path(matched, batch_id))
        if cfg.is_quantile:
            value_histogram(saved, ["S", "V"]).write.mode("errorifexists").parquet(attempt_path(histograms, batch_id))
        selected_all = read_batches(spark, matched, sheet_schema)
        gated_for(selected_all, thresholds_so_far()).write.mode("errorifexists").parquet(attempt_path(results, batch_id))

    run_batches(sheet_stream, folder, gate_batch)
    if not completed_attempts(spark, results):
        empty = spark.createDataFrame([], sheet_schema)
        return gated_for(empty, g.thresholds_for(cfg, empty))  # no sheet rows yet: all missing
    schema = gated_for(spark.createDataFrame([], sheet_schema), None if not cfg.is_quantile else g.Thresholds(None, None)).schema
    return read_batches(spark, results, schema, latest_only=True)
