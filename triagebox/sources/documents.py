"""Small JSON documents: reading them back as a table of their values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """document, text: the JSON files at each path, one object a file, under the path's name."""
    files = [spark.read.text(path, wholetext=True).select(F.lit(name).alias("document"), F.col("value").alias("text")) for name, path in paths.items()]
    return reduce(DataFrame.union, files)


def document_values(documents: DataFrame) -> DataFrame:
    """document, path, text_value, number_value: every value that is neither object nor list.

    ``path`` joins the field names and list positions that lead to it with '/'. Both values are NULL for a JSON null.
    Empty objects and lists have no values.
    """
    spark = documents.sparkSession
    level = documents.select("document", F.lit("").alias("path"), F.parse_json("text").alias("value"))
    found = []
    while True:
        kind = F.schema_of_variant("value")
        nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
        is_text = kind == "STRING"
        found.append(
            level.where(~nested).select(
                "document",
                F.substring("path", 2, 1 << 30).alias("path"),
                F.when(is_text, F.try_variant_get("value", "$", "string")).alias("text_value"),
                F.when(~is_text, F.try_variant_get("value", "$", "double")).alias("number_value"),
            )
        )
        inside = level.where(nested).select("document", F.col("path").alias("above"), F.col("value").alias("whole"))
        if inside.isEmpty():
            return reduce(DataFrame.union, found)
        parts = inside.lateralJoin(spark.tvf.variant_explode(F.col("whole").outer()))
        level = parts.select("document", F.concat_ws("/", "above", F.coalesce("key", F.col("pos").cast("string"))).alias("path"), "value")
