"""The stages every triage job starts from, built lazily from one input folder.

Nothing here runs a Spark job: each property is a DataFrame plan that later stages extend,
so the optimizer sees the whole pipeline and prunes columns and pushes filters to the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from triagebox.operators.baseline import annotate_rank_keys, rank_top, split_valid
from triagebox.operators.ordering import scan_partitions
from triagebox.operators.text import DEFAULT_MIN_LEN, keep_min_length, long_enough, with_text
from triagebox.session import checkpoint_root
from triagebox.sources.configs import gate_config, read_gate_configs
from triagebox.sources.export import read_issue_export
from triagebox.sources.score_sheet import read_score_sheet
from triagebox.sources.tables import read_table


class Stages:
    """Lazy stage plans over the tables in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, min_len: int = DEFAULT_MIN_LEN):
        self.spark = spark
        self.tables_dir = tables_dir
        self.min_len = int(min_len)
        self._tops: dict[int, DataFrame] = {}
        self._configs: dict = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def export(self) -> DataFrame:
        """The export as loaded: fixed schema, missing tokens as NULL, every line kept."""
        return read_issue_export(self.spark, self.tables_dir)

    @cached_property
    def export_partitions(self) -> int | None:
        """How many partitions the export (and every stage derived from it) is read as."""
        return scan_partitions(self.export)

    @cached_property
    def processed_all(self) -> DataFrame:
        """Every export row with ``text`` and ``text_len``, before the length filter."""
        return with_text(self.export)

    @cached_property
    def kept(self) -> DataFrame:
        return keep_min_length(self.processed_all, self.min_len)

    @cached_property
    def annotated(self) -> DataFrame:
        """Kept rows with ``priority_ordinal`` and ``created_num``, their texts not built yet."""
        return annotate_rank_keys(self.export.where(long_enough(self.min_len)))

    @cached_property
    def _split(self):
        return split_valid(self.annotated)

    @property
    def valid(self) -> DataFrame:
        return self._split[0]

    @property
    def quarantine(self) -> DataFrame:
        return self._split[1]

    def top(self, n: int) -> DataFrame:
        """Baseline rows ranked 1..n.

        The selection is materialised once in the checkpoint folder: it is read by several branches of a gate plan (join, counts, reports), and
        this way the export is scanned and ranked once per run, not once per branch.
        """
        n = int(n)
        if n not in self._tops:
            checkpoint_root(self.spark)
            self._tops[n] = rank_top(self.valid, n, self.export_partitions).checkpoint(eager=True)
        return self._tops[n]

    @cached_property
    def score_sheet(self) -> DataFrame:
        return read_score_sheet(self.spark, self.tables_dir)

    @cached_property
    def gate_configs(self) -> DataFrame:
        return read_gate_configs(self.spark, self.tables_dir)

    def config(self, config_id: str, validate: bool = True):
        """One gate configuration, fetched once per run (a single small row)."""
        if config_id not in self._configs:
            self._configs[config_id] = gate_config(self.gate_configs, config_id, validate=False)
        cfg = self._configs[config_id]
        return cfg.validated() if validate else cfg
