"""URL filter: rules for hosts and paths, and character models of accepted and rejected URLs for the rest."""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayload.llm.tables import written

#: A rule names a host, which stands for its subdomains too, and the start of a path.
DEFAULT_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Characters of the longest n-gram: the last one is predicted from those before it.
ORDER = 5
#: A context is used once a class has it this often; rarer ones leave the shorter context's estimate as it is.
MIN_CONTEXT = 3
#: Weight of the shorter context's estimate, in characters seen.
SMOOTHING = 2.0
#: Probability of a character before anything is seen.
UNIFORM = 1 / 96
#: Copies of the model that frequent n-grams are spread over.
SALTS = 32
#: Stands before a URL's first character; no URL holds it.
_START = "\x02"


class Filter(NamedTuple):
    """Log-likelihood ratios of n-grams that labelled URLs hold, and the score from which a URL is accepted."""

    grams: DataFrame
    threshold: float


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty for null and for text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, parts, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _windows(url: Column) -> Column:
    """Every character of a URL with the ``ORDER - 1`` before it."""
    characters = F.regexp_extract_all(F.concat(F.lit(_START * (ORDER - 1)), url), F.lit("(?s)."), F.lit(0))

    def cut(chars: Column) -> Column:
        spots = F.sequence(F.lit(0), F.size(chars) - ORDER)
        return F.transform(spots, lambda i: F.concat(*(F.get(chars, i + k) for k in range(ORDER))))

    # As a lambda's argument, the array is made once for each URL instead of once for each character.
    return F.flatten(F.transform(F.array(characters), cut))


def _suffixes(window: Column) -> Column:
    return F.array(*(F.substring(window, ORDER - k, k + 1) for k in range(ORDER)))


def _log_ratio(steps: Column) -> Column:
    """Interpolate from the shortest context to the longest, for both classes, and compare."""

    def estimate(which: str) -> Column:
        def longer(before: Column, step: Column) -> Column:
            seen, context = step[which], step[f"{which}_context"]
            better = (seen + SMOOTHING * before) / (context + SMOOTHING)
            return F.when(context >= MIN_CONTEXT, better).otherwise(before)

        return F.log(F.aggregate(steps, F.lit(UNIFORM), longer))

    return estimate("accepted") - estimate("rejected")


def fit(labelled: DataFrame, urls: DataFrame) -> Filter:
    """Train on the URLs of ``labelled`` (``url``, ``accepted``); ``urls`` are those to be judged.

    Counts of n-grams are summed before they are shuffled. Every n-gram of
    ``urls`` gets its log-likelihood ratio. A tenth of the labelled URLs is
    kept out of the counts; the threshold lies between the mean scores of its
    two classes, in proportion to their spread. It is 0 if a class is absent.
    """
    calibrating = F.pmod(F.xxhash64("url", F.lit("calibrate")), F.lit(10)) == 0
    labelled = labelled.where(F.col("url") != "")
    seen = labelled.where(~calibrating).select(F.explode(_windows(F.col("url"))).alias("window"), "accepted")
    counts = (
        seen.groupBy("window")
        .agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
        .select(F.explode(_suffixes(F.col("window"))).alias("gram"), "accepted", "rejected")
        .groupBy("gram")
        .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    )
    context = F.expr("left(gram, length(gram) - 1)")
    contexts = counts.groupBy(F.length("gram").alias("size"), context.alias("context")).agg(
        F.sum("accepted").alias("accepted_context"), F.sum("rejected").alias("rejected_context")
    )
    wanted = (
        urls.where(F.col("url") != "")
        .select(F.explode(_windows(F.col("url"))).alias("window"))
        .distinct()
        .select("window", F.explode(_suffixes(F.col("window"))).alias("gram"))
        .select("window", "gram", F.length("gram").alias("size"), context.alias("context"))
    )
    names = ["accepted", "rejected", "accepted_context", "rejected_context"]
    steps = F.array_sort(F.collect_list(F.struct("size", *(F.coalesce(n, F.lit(0)).alias(n) for n in names))))
    grams = (
        wanted.join(counts, "gram", "left")
        .join(contexts, ["size", "context"], "left")
        .groupBy("window")
        .agg(steps.alias("steps"))
        .select("window", _log_ratio(F.col("steps")).alias("ratio"))
    )
    grams = written(grams, "url-grams")
    means = (
        score(labelled.where(calibrating).distinct(), grams, ["url", "accepted"])
        .groupBy("accepted")
        .agg(F.avg("score").alias("mean"), F.coalesce(F.stddev("score"), F.lit(0.0)).alias("spread"))
    )
    sides = {row["accepted"]: row for row in means.collect()}
    if len(sides) < 2:
        return Filter(grams, 0.0)
    yes, no = sides[True], sides[False]
    weight = (no["spread"] + 1e-6) / (yes["spread"] + no["spread"] + 2e-6)
    return Filter(grams, no["mean"] + (yes["mean"] - no["mean"]) * weight)


def score(urls: DataFrame, grams: DataFrame, keys: list[str]) -> DataFrame:
    """Mean log-likelihood ratio per character of each URL, with the columns ``keys``.

    Some n-grams are in every URL. Their rows are spread over ``SALTS`` parts,
    each of which has its own copy of the model.
    """
    spots = urls.where(F.col("url") != "").select(*keys, F.explode(_windows(F.col("url"))).alias("window"))
    spots = spots.withColumn("salt", F.pmod(F.hash(*keys), F.lit(SALTS)))
    copies = grams.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return spots.join(copies, ["window", "salt"]).groupBy(*keys).agg(F.avg("ratio").alias("score"))


def filter_urls(pages: DataFrame, rules: dict[str, str] = DEFAULT_RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL by the longest rule that fits it, else by the models.

    The URLs that a rule decides are the examples from which the models of
    accepted and rejected URLs are trained. Returns one row per input row: the
    id, ``host``, ``path``, ``rule`` (null if none fits), ``score`` (null if a
    rule decides or the URL is empty) and ``verdict``, ``allow`` or ``block``.
    A null or empty URL gives no evidence and is allowed. Repeated rows are
    judged alike; other input columns are left out.
    """
    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.lit(None)
    labelled = judged.where("rule is not null").select("url", (verdicts[F.col("rule")] == "allow").alias("accepted"))
    open_urls = judged.where("rule is null")
    model = fit(labelled, judged.select("url"))
    keyed = open_urls.select("id", F.xxhash64("url").alias("url_hash"), "url").distinct()
    scores = score(keyed, model.grams, ["id", "url_hash"]).select(F.col("id").alias("of"), "url_hash", "score")
    scored = judged.withColumn("key", F.when(F.col("rule").isNull(), F.xxhash64("url"))).join(
        scores, F.col("id").eqNullSafe(F.col("of")) & (F.col("key") == F.col("url_hash")), "left"
    )
    modelled = F.when(F.coalesce(F.col("score") >= model.threshold, F.lit(True)), "allow").otherwise("block")
    verdict = F.coalesce(verdicts[F.col("rule")], modelled) if rules else modelled
    return scored.select(F.col("id").alias(id_col), "host", "path", "rule", "score", verdict.alias("verdict"))
