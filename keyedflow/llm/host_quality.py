"""Judge documents by rules on their text and by how often their host breaks them.

A host's failure rate is its share of failing documents, shrunk towards the rate of all
hosts by a beta prior fitted to them, so that a host with few documents is not judged on
chance.  Documents of a host whose shrunk rate is too high are rejected with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.operators.broadcast import broadcast_if_small
from keyedflow.session import new_run_folder

_SPACES = " \t\n\x0b\x0c\r"
_SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def _removed(text: Column, pattern: str) -> Column:
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def text_measures(docs: DataFrame, key: str, host: str, text: str) -> DataFrame:
    """``key``, ``host`` and the counts that the rules use, for every whole text."""
    split = docs.select(
        F.col(key).alias("key"),
        F.col(host).cast("string").alias("host"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).withColumn("trimmed", F.btrim("text", F.lit(_SPACES)))
    counted = split.select(
        "key",
        "host",
        F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", _SPACE_PATTERN)).alias("words"),
        _removed(F.col("text"), r"[#*$%&|<>]+").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "").alias("lines"),
    ).select(
        "key",
        "host",
        F.size("words").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda total, word: total + F.char_length(word)).alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        # Hashes of all windows of three words, by the place of their first word.
        F.when(
            F.size("words") >= 3,
            F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))),
        ).alias("windows"),
    )
    # Sorted by hash, equal windows are neighbours.
    placed = counted.withColumn(
        "placed",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("place")))),
        ),
    )
    repeated = F.filter(
        "placed",
        lambda x, i: (x["window"] == F.get("placed", i - 1)["window"]) | (x["window"] == F.get("placed", i + 1)["window"]),
    )
    covered = F.flatten(F.transform(repeated, lambda x: F.array(x["place"], x["place"] + 1, x["place"] + 2)))
    return placed.select(
        "key",
        "host",
        *[F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")],
        F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def host_rates(measures: DataFrame) -> DataFrame:
    """Per host, its documents, those that fail a rule, and the failure rate shrunk by an
    empirical beta prior (method of moments over the hosts)."""
    hosts = measures.groupBy("host").agg(F.count(F.lit(1)).alias("docs"), F.sum(F.col("failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("docs")
    all_hosts = hosts.agg(F.sum("failures") / F.sum("docs"), F.var_pop(rate), F.avg(1 / F.col("docs"))).first()
    mean, spread, chance = (x or 0.0 for x in all_hosts)
    # Rates of small hosts vary by chance alone; only the rest of the spread tells hosts apart.
    own_spread = max(spread - mean * (1 - mean) * chance, 1e-6)
    strength = max(mean * (1 - mean) / own_spread - 1, 1.0)
    return hosts.withColumn("rate", (F.col("failures") + mean * strength) / (F.col("docs") + strength))


def judge_by_host(
    docs: DataFrame,
    key: str = "doc_id",
    host: str = "source",
    text: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_symbol_percent: int = 10,
    max_host_rate: float = 0.6,
) -> DataFrame:
    """One row per document: counts, ``base_failed``, its host's ``host_rate`` and ``kept``.

    ``base_failed`` marks texts with under ``min_words`` words or more than
    ``max_repeat_percent`` of their words in repeated three-word windows.  These, and texts
    with over ``max_symbol_percent`` symbols to a hundred characters in words, count against
    the host.  ``kept`` is false for texts that fail and for all texts of hosts whose shrunk
    rate exceeds ``max_host_rate``.

    NULL and empty texts have no words, so they fail.  Documents without a host count as
    one host.  Repeated rows are judged and returned once each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "text-measures")
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    symbols = 100 * F.col("n_symbols") > max_symbol_percent * F.col("word_chars")
    measured = text_measures(docs, key, host, text).withColumn("base_failed", base_failed)
    measured.withColumn("failed", F.col("base_failed") | symbols).write.parquet(folder)
    measures = spark.read.parquet(folder)

    rates = host_rates(measures).select(F.col("host").alias("rated"), F.col("rate").alias("host_rate"))
    judged = measures.join(broadcast_if_small(rates), F.col("host").eqNullSafe(F.col("rated")), "left")
    return judged.select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("host_rate") <= max_host_rate)).alias("kept"), "host_rate",
    )
