"""Small made-up corpora for the tests, with odd rows and columns that clash with internal names."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)) + "."


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from (doc_id, text, source) rows."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    clashing = ("size", "before", "place", "label", "fp", "component_id", "features", "part", "score", "block", "bucket", "length")
    return docs.withColumns({name: F.lit("x") for name in clashing})


def odd_rows() -> list[tuple]:
    rng = random.Random(5)
    long = prose(rng, 6000)
    rows = [(i, prose(rng, rng.randint(1, 300)), rng.choice(("a", "b", "é", None))) for i in range(60)]
    rows += [(100 + i, rows[i % 4][1], "a") for i in range(30)]  # copies, most in one source
    rows += [(200, None, "b"), (201, "", "b"), (202, " \n\t ", None), (203, long, "a"), (204, long + " again", "a"), (205, "é\xa0ß \U0001f600", None)]
    return rows
