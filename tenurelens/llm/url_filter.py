"""URL filtering by host rules and by character language models.

Rules judge the urls they fit. They also supply the examples for everything
else: two variable-order Markov models over characters are learned, one from
the accepted and one from the rejected urls. A url that no rule fits is judged
by the difference of its two log-likelihoods per character, against a threshold
calibrated on examples that the models didn't see.

All steps are DataFrame operations. The models are a table with every character
sequence of the examples, so they grow with the input. Each different sequence of
the urls is looked up in it once, however many urls hold it.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.session import materialize, table_path

ALLOW, BLOCK = "allow", "block"
ORDER = 5
SMOOTHING = 10.0
ALPHABET = 256
SCORE_BINS = 400

#: Padding before and after a url, so that its first and last characters have a context.
_START, _END = "\x02", "\x03"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    place: str

    @property
    def host(self) -> str:
        return self.place.split("/", 1)[0]

    @property
    def path(self) -> str:
        return self.place[len(self.host) :]


DEFAULT_RULES = (
    Rule(ALLOW, "org/"),
    Rule(BLOCK, "example.org/es/"),
    Rule(BLOCK, "example.org/en/1"),
    Rule(ALLOW, "com/fr/"),
    Rule(BLOCK, "com/de/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for null and for urls without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url.cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(whole, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(whole, pattern, 2)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """Place and verdict of the longest rule that fits; null if none does."""
    place, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.place)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        place = F.when(fits, F.lit(rule.place)).otherwise(place)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return place, verdict


def sequences(url: Column, order: int = ORDER) -> Column:
    """For each character of a url, and its end, the ``order`` characters that end with it."""
    padded = F.concat(F.lit(_START * (order - 1)), url, F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order}}}))"), F.lit(1))


def sequence_ratios(examples: DataFrame, order: int = ORDER, smoothing: float = SMOOTHING) -> DataFrame:
    """Log-likelihood ratios learned from rows ``url, accepted``.

    One row ``sequence, n, ratio`` for every sequence of 1 to ``order``
    characters met in an example: how much likelier its last character is among
    accepted urls, after the characters before it. Each order is smoothed with
    the next lower one, the lowest with an even distribution.
    """
    longest = (
        examples.select("accepted", F.explode(sequences(F.col("url"), order)).alias("sequence"))
        .groupBy("sequence")
        .agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    )
    longest = materialize(longest, "url-sequences")
    levels, lower = [], None
    for size in range(1, order + 1):
        counts = longest.groupBy(F.substring("sequence", order - size + 1, size).alias("sequence")).agg(
            F.sum("good").alias("good"), F.sum("bad").alias("bad")
        )
        context = F.substring("sequence", 1, size - 1)
        totals = counts.groupBy(context.alias("context")).agg(
            F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad")
        )
        joined = counts.withColumn("context", context).join(totals, "context")
        if lower is None:
            joined = joined.withColumns({"low_good": F.lit(1 / ALPHABET), "low_bad": F.lit(1 / ALPHABET)})
        else:
            known = lower.select(
                F.col("sequence").alias("shorter"), F.col("p_good").alias("low_good"), F.col("p_bad").alias("low_bad")
            )
            joined = joined.withColumn("shorter", F.substring("sequence", 2, size - 1)).join(known, "shorter")
        lower = joined.select(
            "sequence",
            (F.col("good") + F.col("bad")).alias("n"),
            *[
                ((F.col(kind) + smoothing * F.col(f"low_{kind}")) / (F.col(f"all_{kind}") + smoothing)).alias(f"p_{kind}")
                for kind in ("good", "bad")
            ],
        )
        lower = materialize(lower, "url-model")
        levels.append(lower)
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level)
    return every.select("sequence", "n", F.log(F.col("p_good") / F.col("p_bad")).alias("ratio"))


def longest_known(wanted: DataFrame, ratios: DataFrame, order: int = ORDER) -> DataFrame:
    """``sequence, ratio`` of rows ``sequence``: the ratio of its longest ending that the models know.

    Sequences of which not even the last character is known are left out.
    """
    endings = F.transform(F.sequence(F.lit(1), F.lit(order)), lambda size: F.substring("sequence", -size, size))
    return (
        wanted.select("sequence", F.explode(endings).alias("ending"))
        .join(ratios.select(F.col("sequence").alias("ending"), "ratio"), "ending")
        .groupBy("sequence")
        .agg(F.max_by("ratio", F.length("ending")).alias("ratio"))
    )


def mean_ratio(urls: DataFrame, ratios: DataFrame, order: int = ORDER) -> DataFrame:
    """``url, likelihood`` of every different url: the mean log-likelihood ratio per character.

    Every character is judged after the longest context the models know. A null
    url counts as empty.
    """
    # Stored, so that a task run again meets the same numbers.
    different = urls.select(F.coalesce("url", F.lit("")).alias("url")).distinct()
    numbered = materialize(different.withColumn("number", F.monotonically_increasing_id()), "urls")
    parts = numbered.select("number", F.explode(sequences(F.col("url"), order)).alias("sequence"))
    known = materialize(longest_known(parts.select("sequence").distinct(), ratios, order), "url-ratios")
    means = (
        parts.join(known, "sequence", "left").groupBy("number").agg(F.avg(F.coalesce("ratio", F.lit(0.0))).alias("likelihood"))
    )
    return numbered.join(means, "number").select("url", "likelihood")


def calibrated_threshold(scored: DataFrame) -> float:
    """The likelihood that best parts rows ``likelihood, accepted``, errors of both kinds weighing the same.

    The scores are counted in ``SCORE_BINS`` bins first. Without examples of
    both kinds it is 0, where both models fit equally well.
    """
    spread = scored.agg(F.min("likelihood"), F.max("likelihood")).first()
    low, high = spread
    if low is None or low == high:
        return 0.0
    width = (high - low) / SCORE_BINS
    counts = (
        scored.groupBy(F.least(F.floor((F.col("likelihood") - low) / width), F.lit(SCORE_BINS - 1)).alias("bin"))
        .agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
        .orderBy("bin")
        .collect()
    )
    good, bad = sum(r["good"] for r in counts), sum(r["bad"] for r in counts)
    if not good or not bad:
        return 0.0
    best, threshold, lost, stopped, below = -1.0, 0.0, 0, 0, 0
    for r in counts:
        if (right := (good - lost) / good + stopped / bad) > best:
            # The middle of the gap between the scores on either side.
            best, threshold = right, low + (below + r["bin"]) / 2 * width
        lost, stopped, below = lost + r["good"], stopped + r["bad"], r["bin"] + 1
    return float(threshold)


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Judge every row of ``page_id, url``.

    Returns ``page_id, host, path, rule, verdict, likelihood``. ``rule`` is null
    where the language models judged. Null and empty urls have nothing to judge
    and are blocked.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", F.col("url").cast("string"), host.alias("host"), path.alias("path"))
    place, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": place, "known": verdict})
    examples = rows.where("known is not null").select("url", (F.col("known") == ALLOW).alias("accepted"))
    held_out = F.crc32("url") % 5 == 0
    ratios = materialize(sequence_ratios(examples.where(~held_out)), "url-model")
    likelihoods = materialize(mean_ratio(rows, ratios), "url-likelihoods")
    threshold = calibrated_threshold(examples.where(held_out).join(likelihoods, "url"))
    judged = F.when((F.length("url") > 0) & (F.col("likelihood") >= threshold), ALLOW).otherwise(BLOCK)
    scored = rows.join(likelihoods.withColumnRenamed("url", "scored"), F.coalesce("url", F.lit("")) == F.col("scored"), "left")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("known", judged).alias("verdict"), "likelihood")


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the url of every stored page."""
    return filter_urls(spark.read.parquet(table_path(tables_dir, "pages")))
