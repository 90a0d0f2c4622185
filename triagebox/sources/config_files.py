"""Gate configurations written by hand as JSON files, one object a file."""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from triagebox.sources.configs import GateConfig

NUMBERS = ("C_min", "S_min", "V_max", "S_min_quantile", "V_max_quantile")


def parse_config(name: str, text: str) -> tuple[GateConfig | None, str | None]:
    """The configuration in a file, or why it can't be used. Absent and null fields take the rule's defaults; other fields are ignored."""
    try:
        fields = json.loads(text)
    except json.JSONDecodeError as error:
        return None, f"no valid JSON: {error}"
    if not isinstance(fields, dict):
        return None, "not a JSON object"
    wrong = [n for n in NUMBERS if isinstance(fields.get(n), bool) or not isinstance(fields.get(n), (int, float, type(None)))]
    if wrong or not isinstance(fields.get("rule"), (str, type(None))):
        return None, f"fields of the wrong type: {wrong or ['rule']}"
    config = GateConfig(str(fields.get("config_id") or name), fields.get("rule"), *(None if fields.get(n) is None else float(fields[n]) for n in NUMBERS))
    problem = config.problem()
    return (None, problem) if problem else (config, None)


def read_config_files(spark: SparkSession, path: str) -> tuple[list[GateConfig], dict[str, str]]:
    """The usable configurations at ``path`` by name, and the reason for each file that was refused.

    A configuration is named by its ``config_id`` or else by its file; a name used twice is refused the second time.
    """
    usable, refused = {}, {}
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("file"), "value")
    for file, text in files.orderBy("file").collect():  # people write these files; they don't grow with the data
        name = re.sub(r"\.json$", "", file.rsplit("/", 1)[-1])
        config, problem = parse_config(name, text)
        if config and config.config_id in usable:
            config, problem = None, f"config {config.config_id!r} is defined more than once"
        if config:
            usable[config.config_id] = config
        else:
            refused[file] = problem
    return list(usable.values()), refused
