"""Quality rules whose verdict takes the whole host into account.

Each text is measured and judged by fixed rules. The failures are then summed for each host (the
``source`` of a document), and each host's failure rate is shrunk towards the rate of all hosts by a
beta prior fitted to the hosts themselves, so that a few bad pages don't condemn a small host. Documents
of a host whose shrunk rate is too high are dropped, however harmless they look.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagebox.llm.common import WORD_PATTERN, saved
from triagebox.sources.tables import read_table

LEAST_WORDS = 20
WINDOW = 8  # words of a passage that counts as repeated
MOST_REPEATED = 30  # percent of the words
MOST_SYMBOLS = 10  # percent of the characters in words
MOST_COPIED_LINES = 30  # percent of the words, a copied line counting as one word at least
SYMBOLS = "#*$%&|<>"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
HOST_LIMIT = 0.5


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def count_of(pattern: str, text: Column) -> Column:
    """Characters of ``text`` that a class of characters holds."""
    return F.length(F.regexp_replace(text, f"[^{pattern}]+", ""))


def windows_of(words: Column) -> Column:
    """A 64-bit hash of every run of eight words, from hashes of two halves each.

    Two different runs of one text share a hash about once in 10^19 pairs.
    """
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for half in (1, 2, 4):
        hashes = bound(hashes, lambda h: F.zip_with(first(h, F.size(h) - half), F.slice(h, half + 1, F.size(h) + 1), lambda a, b: F.xxhash64(a, b)))
    return hashes


def first(values: Column, count: Column) -> Column:
    return F.slice(values, 1, F.greatest(count, F.lit(0)))


def covered_by_repeats(windows: Column) -> Column:
    """How many words lie in a window that occurs twice or more.

    Equal windows meet by sorting. Each start then covers the words up to the next one, eight at most.
    """
    placed = F.transform(windows, lambda value, place: F.struct(value.alias("value"), place.alias("place")))
    met = bound(
        F.sort_array(placed),
        lambda rows: F.zip_with(rows, F.slice(rows, 2, F.size(rows)), lambda a, b: F.when(a["value"] == b["value"], F.array(a["place"], b["place"]))),
    )
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(met, lambda pair: pair.isNotNull()))))
    lengths = bound(starts, lambda s: F.zip_with(s, F.slice(s, 2, F.size(s)), lambda here, after: F.least(after - here, F.lit(WINDOW))))
    return F.aggregate(lengths, F.lit(0), lambda total, length: total + length)


def repeated_words(words: Column) -> Column:
    repeats = lambda windows: F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered_by_repeats(windows))
    return bound(windows_of(words), repeats)


def copied_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bound(lines, lambda rows: F.size(rows) - F.size(F.array_distinct(rows)))


def measured(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, host and the measures of each whole text; a missing text has no words."""
    text = F.coalesce("text", F.lit(""))
    found = bound(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), lambda words: F.struct(F.size(words).alias("n"), repeated_words(words).alias("repeated")))
    measures = {
        "n_words": F.col("_found.n"),
        "word_chars": F.length(F.regexp_replace(text, SPACE_PATTERN, "")),
        "n_symbols": count_of(SYMBOLS, text),
        "n_dup_lines": copied_lines(text),
        "n_repeat_words": F.col("_found.repeated"),
    }
    rows = docs.select("doc_id", F.col(host).alias("host"), "text", found.alias("_found"))
    return rows.select("doc_id", "host", *(value.cast("long").alias(name) for name, value in measures.items()))


def host_rates(rows: DataFrame) -> DataFrame:
    """host, n_docs, host_rate: the share of a host's documents that fail a rule, shrunk by a beta prior.

    The prior has the mean rate of all documents. Its weight, in documents, is fitted by moments: the more the
    hosts' rates differ beyond chance, the less it weighs. Where they don't, every host gets the mean.
    """
    hosts = saved(rows.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"), F.count_if("failed").alias("n_failed")))
    docs, failed, squares, count = hosts.agg(
        F.sum("n_docs"), F.sum("n_failed"), F.sum(F.pow("n_docs", F.lit(2.0))), F.count(F.lit(1))
    ).first()
    mean = failed / docs if docs else 0.0
    spread = mean * (1 - mean)
    observed = hosts.agg(F.sum(F.col("n_docs") * F.pow(F.col("n_failed") / F.col("n_docs") - mean, F.lit(2.0)))).first()[0] or 0.0
    between = (observed - (count - 1) * spread) / (docs - squares / docs) if count > 1 else 0.0
    if between <= 0:
        rate = F.lit(mean)
    else:
        weight = max(spread / between - 1, 0.0)
        rate = (F.col("n_failed") + weight * mean) / (F.col("n_docs") + weight)
    return hosts.select("host", "n_docs", rate.alias("host_rate"))


def judge(docs: DataFrame, host: str = "source", host_limit: float = HOST_LIMIT) -> DataFrame:
    """doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, host_rate.

    A text fails the base rules if it has under 20 words or more than 30 % of them repeat a passage. Too many
    symbols or copied lines count against its host as well. A document is kept if it passes the base rules
    and its host's shrunk failure rate is at most ``host_limit``.

    Missing and blank texts have no words and fail. Documents without a host are judged as one host. Rows that
    repeat count each time and get the same answer. An empty table gives an empty result. Other columns are
    ignored.
    """
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    noisy = (100 * F.col("n_symbols") > MOST_SYMBOLS * F.col("word_chars")) | (100 * F.col("n_dup_lines") > MOST_COPIED_LINES * F.col("n_words"))
    rows = saved(measured(docs, host).withColumn("base_failed", base))
    rates = host_rates(rows.select("host", (F.col("base_failed") | noisy).alias("failed")))
    # A host may hold a third of all rows: adaptive execution broadcasts a short list of hosts and splits large ones.
    judged = rows.alias("d").join(rates.alias("h"), F.expr("d.host <=> h.host"))
    kept = ~F.col("base_failed") & (F.col("host_rate") <= host_limit)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "host_rate")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdicts of every document of the corpus."""
    return judge(read_table(spark, tables_dir, "documents"))
