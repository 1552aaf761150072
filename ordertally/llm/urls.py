"""Filter URLs by rules, and by a character model where no rule fits.

The model is two smoothed Markov models of variable order, one of accepted and
one of rejected URLs: each character is predicted from up to three before it,
and a context seldom seen leans on the shorter one.  A URL is judged by the mean
log-ratio of the two over its characters, against a threshold calibrated on
URLs that the counts leave out.  Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.llm.components import saved

#: Characters of the longest n-gram: the one predicted and its context.
ORDER = 4
#: Characters that the models tell apart; all others read as one more.  With ``ORDER`` this bounds the model.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0./-_?=&%#:"
#: The threshold lies midway between the scores that this share of accepted URLs miss and of rejected ones pass.
WRONG_SHARE = 0.05
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (host and path, verdict): a rule fits its host and all subdomains where the path starts with the rule's.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty without one or for NULL."""
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(after_scheme(url), r"^([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, or NULL; ``rules`` is a short list, tried in turn."""
    def fits(rule: str) -> Column:
        own, slash, start = rule.partition("/")
        return ((host == own) | host.endswith("." + own)) & path.startswith(slash + start)
    longest_first = sorted((r for r, _ in rules), key=len, reverse=True)
    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in longest_first), F.lit(None).cast("string"))


def symbols(url: Column) -> Column:
    """The URL as the models read it: small letters, any digit as 0, rare characters as ~, and marks at both ends."""
    plain = F.regexp_replace(F.regexp_replace(F.translate(after_scheme(url), UPPER, LOWER), "[0-9]", "0"), f"[^{SYMBOLS.replace('-', '')}-]", "~")
    return F.concat(F.lit("^" * (ORDER - 1)), plain, F.lit("$"))


def grams(text: Column) -> Column:
    """The n-gram that ends at each character after the opening marks."""
    return F.transform(F.sequence(F.lit(1), F.length(text) - ORDER + 1), lambda i: F.substring(text, i, F.lit(ORDER)))


def log_ratios(seen: DataFrame) -> DataFrame:
    """``gram`` and ``ratio``, the log of its chance after accepted over rejected URLs.

    ``seen`` has each n-gram with its counts ``yes`` and ``no``, zero where only
    unlabelled URLs have it.  Each order mixes its counts with the order below
    by how many different characters followed the context, down to equal chances.
    """
    sides = ("yes", "no")
    size = len(SYMBOLS) + 2
    lower = None
    for n in range(1, ORDER + 1):
        part = F.substring("gram", ORDER - n + 1, n).alias("part")
        counts = seen.groupBy(part).agg(*(F.sum(s).alias(s) for s in sides)).withColumn("context", F.substring("part", 1, n - 1))
        totals = counts.groupBy("context").agg(
            *(F.sum(s).alias(f"{s}_total") for s in sides), *(F.sum((F.col(s) > 0).cast("long")).alias(f"{s}_kinds") for s in sides))
        level = counts.join(totals, "context")
        if lower is None:
            level = level.select("*", *(F.lit(1.0 / size).alias(f"{s}_below") for s in sides))
        else:
            level = level.withColumn("below", F.substring("part", 2, n)).join(lower, "below")
        chance = lambda s: F.when(F.col(f"{s}_total") > 0, (F.col(s) + F.col(f"{s}_kinds") * F.col(f"{s}_below"))
                                  / (F.col(f"{s}_total") + F.col(f"{s}_kinds"))).otherwise(F.col(f"{s}_below"))
        lower = level.select(F.col("part").alias("below"), *(chance(s).alias(f"{s}_below") for s in sides))
    return lower.select(F.col("below").alias("gram"), F.log(F.col("yes_below") / F.col("no_below")).alias("ratio"))


def url_scores(labelled: DataFrame) -> DataFrame:
    """``url``, ``score`` and ``bar`` for each distinct URL.

    ``labelled`` has ``url`` and ``accepted`` (true, false, or NULL if unknown).
    Four fifths of the labelled URLs are counted; the bar is set on the rest,
    between the accepted and the rejected ones (0 if either are missing).
    """
    # URLs are short and their n-grams are not: a fixed number of partitions keeps Spark from merging them into one task
    parts = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = labelled.where("url is not null").groupBy("url").agg(F.max("accepted").alias("accepted")).repartition(parts, F.xxhash64("url")) \
        .withColumn("aside", F.pmod(F.xxhash64("url"), F.lit(5)) == 0)
    rows = texts.select("url", "accepted", "aside", F.explode(grams(symbols(F.col("url")))).alias("gram"))
    counted = lambda side: F.sum(F.when((F.col("accepted") == side) & ~F.col("aside"), 1).otherwise(0))
    seen = saved(rows.groupBy("gram").agg(counted(True).alias("yes"), counted(False).alias("no")), "url-grams")
    model = saved(log_ratios(seen), "url-model")
    scores = saved(rows.join(model, "gram").groupBy("url", "accepted", "aside").agg(F.avg("ratio").alias("score")), "url-scores")
    edge = lambda side, share: F.percentile_approx(F.when(F.col("accepted") == side, F.col("score")), share, 10_000)
    bar = scores.where("accepted is not null and aside").agg(
        F.coalesce((edge(True, WRONG_SHARE) + edge(False, 1 - WRONG_SHARE)) / 2, F.lit(0.0)).alias("bar"))
    return scores.select("url", "score").join(F.broadcast(bar))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, key_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per row: host, path, the rule that fits, and the verdict ``allow`` or ``block``.

    URLs that a rule decides are also what the model learns from.  A NULL or
    empty URL, and any other that has no rule, gets the model's verdict; where
    there is nothing to score, that is ``block``.
    """
    verdict_of = reduce(lambda found, r: found.when(F.col("rule") == r[0], r[1]), rules[1:], F.when(F.col("rule") == rules[0][0], rules[0][1]))
    read = pages.select(F.col(key_col), F.col(url_col).alias("url" if key_col != "url" else "_url"))
    ruled = read.withColumn("host", F.coalesce(host_of(F.col("url")), F.lit(""))).withColumn("path", F.coalesce(path_of(F.col("url")), F.lit(""))) \
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("ruling", verdict_of)
    scores = url_scores(ruled.select("url", (F.col("ruling") == "allow").alias("accepted")))
    judged = F.when(F.col("score") >= F.col("bar"), "allow").otherwise("block")
    return ruled.join(scores, "url", "left").select(
        key_col, "host", "path", "rule", F.coalesce("ruling", judged).alias("verdict"), "score")
