"""URL filter: host and path rules first, then two character language models.

URLs that a rule accepts train one model, those that a rule rejects the other. A model predicts each
character from the two before it, backing off to one and to none by Witten-Bell smoothing. The score of
a URL is the mean log-likelihood ratio per character; the limit lies where it is equally many standard
deviations from the means of accepted and rejected URLs that the models were not trained on. Everything
runs as Spark SQL expressions; the model is one array of ``SIZE ** 3`` numbers, whatever the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealwright.llm.staging import store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALPHABET = LOWER + "0./-_?=&#%:~+@"  # every digit counts as 0; all other characters share code 0
SIZE = len(ALPHABET) + 1


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in small letters and path; both empty for a null url or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.regexp_replace(url, r"(?s)^.*?://", ""), "#", 1))
    rest = F.substring_index(F.coalesce(rest, F.lit("")), "?", 1)
    host = F.translate(F.substring_index(rest, "/", 1), UPPER, LOWER)
    return host, F.when(F.instr(rest, "/") > 0, F.regexp_replace(rest, r"(?s)^[^/]*", "")).otherwise("")


def best_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def trigrams(text: Column) -> Column:
    """Code of every character with the two before it; the text starts after two characters of code 0."""
    plain = F.translate(F.lower(text), "123456789", "000000000")
    codes = F.transform(F.split(plain, ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(ALPHABET), c)))
    before = lambda n: F.concat(F.array_repeat(F.lit(0), n), codes)
    triples = F.arrays_zip(before(2).alias("a"), F.concat(before(1), F.array(F.lit(0))).alias("b"),
                           F.concat(codes, F.array(F.lit(0), F.lit(0))).alias("c"))
    return F.transform(F.slice(triples, 1, F.size(codes)), lambda t: (t["a"] * SIZE + t["b"]) * SIZE + t["c"])


def _model(counts: DataFrame, side: str) -> DataFrame:
    """``code`` and ``p``: the smoothed probability of a trigram's last character, for every code."""
    every = counts.sparkSession.range(SIZE ** 3).withColumnRenamed("id", "code")
    seen = every.join(counts.where(F.col("side") == side), "code", "left").select(
        "code", (F.col("code") % SIZE).alias("c"), (F.floor(F.col("code") / SIZE) % SIZE).alias("b"),
        F.floor(F.col("code") / SIZE ** 2).alias("a"), F.coalesce("n", F.lit(0)).alias("n"))

    def order(keys: list[str], lower: Column, name: str, table: DataFrame) -> DataFrame:
        of = table.groupBy(*keys, "c").agg(F.sum("n").alias("m"))
        total = of.groupBy(*keys).agg(F.sum("m").alias("total"), F.count(F.when(F.col("m") > 0, 1)).alias("kinds"))
        joined = table.join(of, [*keys, "c"]).join(total, keys) if keys else table.join(of, "c").withColumns(
            {"total": F.lit(total_all), "kinds": F.lit(kinds_all)})
        share = (F.col("m") + F.col("kinds") * lower) / (F.col("total") + F.col("kinds"))
        return joined.withColumn(name, F.when(F.col("total") > 0, share).otherwise(lower)).drop("m", "total", "kinds")

    row = seen.groupBy("c").agg(F.sum("n").alias("m")).agg(F.sum("m"), F.count(F.when(F.col("m") > 0, 1))).first()
    total_all, kinds_all = row[0], row[1]
    zero = order([], F.lit(1.0 / SIZE), "p0", seen)
    one = order(["b"], F.col("p0"), "p1", zero)
    return order(["a", "b"], F.col("p1"), "p", one).select("code", "p")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``score`` (null under a rule) added.

    ``rules`` are pairs of a verdict, ``allow`` or ``block``, and a host and path such as ``example.com/en/``,
    which fits the host and its subdomains; the longest fitting one decides. Other URLs are allowed if their
    score reaches the limit, and all of them if the rules accept or reject nothing. A null or empty URL scores
    zero. Columns of the same names are replaced.
    """
    host, path = host_and_path(F.col(url))
    pages = pages.drop(*(c for c in ("host", "path", "rule", "verdict", "score") if c != url))
    ruled = pages.withColumns({"host": host, "path": path}).withColumn("_rule", best_rule(F.col("host"), F.col("path"), rules))
    grams = trigrams(F.coalesce(F.col(url), F.lit("")))
    known = ruled.where("_rule is not null").select(F.col("_rule.verdict").alias("side"), F.col(url).alias("url"))
    trained = F.pmod(F.xxhash64("url"), F.lit(2)) == 0
    counts = store(known.where(trained).select("side", F.explode(trigrams(F.col("url"))).alias("code"))
                   .groupBy("side", "code").agg(F.count("*").alias("n")))
    ratio = _model(counts, "allow").join(_model(counts, "block").withColumnRenamed("p", "q"), "code")
    weights = store(ratio.agg(F.transform(F.array_sort(F.collect_list(F.struct("code", F.log(F.col("p") / F.col("q")).alias("w")))),
                                          lambda x: x["w"]).alias("weights")))

    def scored(urls: DataFrame) -> DataFrame:
        total = F.aggregate("_grams", F.lit(0.0), lambda s, c: s + F.get("_weights", c))
        return urls.withColumn("_weights", weights.scalar()).withColumn(
            "score", total / F.greatest(F.size("_grams"), F.lit(1))).drop("_weights", "_grams")

    held = scored(known.where(~trained).withColumn("_grams", trigrams(F.col("url"))))
    spread = {r["side"]: (r["mean"], r["dev"]) for r in held.groupBy("side").agg(
        F.avg("score").alias("mean"), F.stddev_pop("score").alias("dev")).collect()}
    (good, wide), (bad, narrow) = spread.get("allow", (0.0, 0.0)), spread.get("block", (0.0, 0.0))
    limit = (good * narrow + bad * wide) / (wide + narrow) if wide + narrow else (good + bad) / 2
    if len(spread) < 2:
        limit = float("-inf")
    judged = scored(ruled.withColumn("_grams", F.when(F.col("_rule").isNull(), grams)))
    own = F.when(F.col("score") >= F.lit(limit), "allow").otherwise("block")
    return judged.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", own)}).drop("_rule")
