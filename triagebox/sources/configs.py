"""Gate configurations: which rule to apply and its thresholds.

``LOCKED_GATE_V1`` compares scores with absolute thresholds; ``LOCKED_GATE_V2`` compares
them with quantiles of the whole score table. A configuration is validated before any
work starts, so a typo in a rule name never produces a half-written result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagebox.errors import ConfigError
from triagebox.sources.tables import read_table

ABSOLUTE_RULE = "LOCKED_GATE_V1"
QUANTILE_RULE = "LOCKED_GATE_V2"
KNOWN_RULES = (ABSOLUTE_RULE, QUANTILE_RULE)

# Absolute thresholds used when a V1 configuration leaves them empty.
DEFAULT_C_MIN = 0.0
DEFAULT_S_MIN = 0.0
DEFAULT_V_MAX = 1.0

CONFIG_FIELDS = ("config_id", "rule", "C_min", "S_min", "V_max", "S_min_quantile", "V_max_quantile")


def _num(value):
    if value is None:
        return None
    value = float(value)
    return None if math.isnan(value) else value


@dataclass(frozen=True)
class GateConfig:
    """One gate configuration. ``rule`` is the configured text (NULL means V1)."""

    config_id: str
    rule: str | None = None
    C_min: float | None = None
    S_min: float | None = None
    V_max: float | None = None
    S_min_quantile: float | None = None
    V_max_quantile: float | None = None

    @property
    def effective_rule(self) -> str:
        return ABSOLUTE_RULE if self.rule is None else self.rule

    @property
    def is_quantile(self) -> bool:
        return self.effective_rule == QUANTILE_RULE

    def problem(self) -> str | None:
        """Why the gate would refuse this configuration, or None when it is usable."""
        if self.effective_rule not in KNOWN_RULES:
            return f"unknown gate rule {self.rule!r} in config {self.config_id!r}"
        if self.is_quantile and (self.S_min_quantile is None or self.V_max_quantile is None):
            return f"config {self.config_id!r} uses {QUANTILE_RULE} but lacks a quantile level"
        return None

    def validated(self) -> "GateConfig":
        problem = self.problem()
        if problem:
            raise ConfigError(problem)
        return self

    @property
    def absolute_thresholds(self) -> tuple[float, float, float]:
        return (
            DEFAULT_C_MIN if self.C_min is None else self.C_min,
            DEFAULT_S_MIN if self.S_min is None else self.S_min,
            DEFAULT_V_MAX if self.V_max is None else self.V_max,
        )

    @classmethod
    def from_row(cls, row) -> "GateConfig":
        d = row.asDict()
        return cls(
            config_id=d["config_id"],
            rule=d.get("rule"),
            C_min=_num(d.get("C_min")),
            S_min=_num(d.get("S_min")),
            V_max=_num(d.get("V_max")),
            S_min_quantile=_num(d.get("S_min_quantile")),
            V_max_quantile=_num(d.get("V_max_quantile")),
        )


def load_gate_configs(raw: DataFrame) -> DataFrame:
    """Typed view of a gate-config table; absent optional columns read as NULL."""
    cols = []
    for name in CONFIG_FIELDS:
        typ = "string" if name in ("config_id", "rule") else "double"
        cols.append((F.col(name) if name in raw.columns else F.lit(None)).cast(typ).alias(name))
    return raw.select(*cols)


def gate_config(configs: DataFrame, config_id: str, validate: bool = True) -> GateConfig:
    """Fetch one configuration by id (a single small row) and, by default, validate it."""
    rows = load_gate_configs(configs).where(F.col("config_id") == config_id).limit(2).collect()
    if not rows:
        raise ConfigError(f"no gate config named {config_id!r}")
    if len(rows) > 1:
        raise ConfigError(f"gate config {config_id!r} is defined more than once")
    cfg = GateConfig.from_row(rows[0])
    return cfg.validated() if validate else cfg


def all_gate_configs(configs: DataFrame) -> list[GateConfig]:
    """Every stored configuration, unvalidated. People write them by hand; they do not grow with the data."""
    return [GateConfig.from_row(r) for r in load_gate_configs(configs).collect()]


def read_gate_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gate_configs")
