"""Filter URLs by hand-written rules and, where none fits, by how they are spelled.

URLs that a rule accepts or blocks train two character models.  Each predicts the next
character from up to two before it, falling back smoothly to shorter contexts that it has
seen more often.  A URL's score is the mean difference of the two models' log-likelihoods
per character; URLs under a threshold, set on hosts that the models have not seen so that
few accepted URLs fall below it, are blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.operators.broadcast import broadcast_if_small
from keyedflow.session import new_run_folder

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters, one sign each for digits and other characters, ". / _ -", start and end: with
# contexts of two characters, a model holds at most 34 ** 3 rows.
_ALPHABET = 34


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for NULL and for text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.char_length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, such as ``example.com/en/``, else NULL.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _spelling(host: Column, path: Column) -> Column:
    """The URL in the models' alphabet, between two start signs and an end sign."""
    lower = F.lower(F.concat(host, path))
    return F.concat(F.lit("^^"), F.regexp_replace(F.regexp_replace(lower, r"[0-9]+", "0"), r"[^a-z0./_-]", "~"), F.lit("$"))


def _grams(spellings: DataFrame) -> DataFrame:
    places = F.sequence(F.lit(1), F.char_length("spelling") - 2)
    return spellings.withColumn("place", F.explode(places)).withColumn("gram", F.substring(F.col("spelling"), F.col("place"), F.lit(3)))


def character_odds(spellings: DataFrame, strength: float = 5.0) -> DataFrame:
    """Per three-character ``gram``, the log odds (accepted over blocked) of its last character
    after the first two, from the ``accepted`` and ``blocked`` counts of each spelling."""
    counts = _grams(spellings).groupBy("gram").agg(F.sum("accepted").alias("accepted"), F.sum("blocked").alias("blocked"))
    totals = counts.agg(F.sum("accepted"), F.sum("blocked")).first()

    def likelihood(seen: str, total: int) -> Column:
        def times(start: int, length: int) -> Column:
            return F.sum(seen).over(Window.partitionBy(F.substring("gram", start, length)))

        chance = (times(3, 1) + strength / _ALPHABET) / ((total or 0) + strength)
        chance = (times(2, 2) + strength * chance) / (times(2, 1) + strength)
        return (F.col(seen) + strength * chance) / (times(1, 2) + strength)

    return counts.select("gram", (F.log(likelihood("accepted", totals[0])) - F.log(likelihood("blocked", totals[1]))).alias("odds"))


def judge_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url", max_lost: float = 0.01) -> DataFrame:
    """One row per page: ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``rules`` maps rules to ``allow`` or ``block``; the longest that fits decides.  Other URLs
    are blocked when their score lies below the threshold that at most ``max_lost`` of the
    accepted URLs on unseen hosts miss (never above 0, where both models agree).

    NULL, empty and malformed URLs have no host and are allowed unless a rule fits.  Without
    both accepted and blocked URLs to learn from, all URLs that no rule fits are allowed.
    Repeated rows are judged once each; an empty table gives no rows.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col(url))
    parts = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map().cast("map<string,string>")
    ruled = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("spelling", _spelling(F.col("host"), F.col("path")))
    ruled = ruled.withColumn("ruling", F.element_at(verdicts, F.col("rule")))

    # One row per spelling: digits are alike in all of them, so there are far fewer than pages.
    folder = new_run_folder(spark, "url-spellings")
    unseen = F.crc32(F.col("host").cast("binary")) % 5 == 0
    count = lambda ruling, when: F.sum(((F.col("ruling") == ruling) & when).cast("long"))
    ruled.groupBy("spelling").agg(
        F.coalesce(count("allow", ~unseen), F.lit(0)).alias("accepted"),
        F.coalesce(count("block", ~unseen), F.lit(0)).alias("blocked"),
        F.coalesce(count("allow", unseen), F.lit(0)).alias("held_out"),
    ).write.parquet(folder)
    spellings = spark.read.parquet(folder)

    odds = character_odds(spellings)
    scored = _grams(spellings).join(F.broadcast(odds), "gram").groupBy("spelling", "held_out").agg(F.avg("odds").alias("score"))
    scores_folder = new_run_folder(spark, "url-scores")
    scored.write.parquet(scores_folder)
    scores = spark.read.parquet(scores_folder)
    learned = spellings.agg(F.sum("accepted"), F.sum("blocked")).first()
    lowest = scores.where("held_out > 0").agg(F.percentile_approx("score", max_lost)).first()[0]
    threshold = min(0.0, lowest if lowest is not None else 0.0) if all(learned) else float("-inf")

    judged = ruled.join(broadcast_if_small(scores.select("spelling", "score")), "spelling", "left")
    by_spelling = F.when((F.col("host") != "") & (F.col("score") < threshold), "block").otherwise("allow")
    return judged.select(F.col("key").alias(key), "host", "path", "rule", F.coalesce("ruling", by_spelling).alias("verdict"), "score")
