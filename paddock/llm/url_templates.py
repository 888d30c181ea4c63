"""URL filtering by explicit rules and by path templates learned per host.

For each host a tree of path segments is grown from the root. Segments with enough pages
to judge stay, the others become one wildcard. Templates whose share of bad pages is
statistically alike are merged, and a template is rejected if its smoothed purity is too low.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.session import new_work_dir

LEAST_PAGES = 5  # of a segment, for it to stay in a template
PRIOR_PAGES = 10  # weight of the overall purity in a template's own
LEAST_PURITY = 0.5

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both empty if it is null or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"^(?s)(?:.*?)://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column | str, path: Column | str, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that covers the host or a parent domain of it, else null."""
    host, path = (F.col(c) if isinstance(c, str) else c for c in (host, path))
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_templates(urls: DataFrame, work: str) -> DataFrame:
    """``urls (host, path, ...)`` with a column ``template``, such as ``/en/*``.

    Each level counts segments by branch with plain aggregations, so a host may hold most rows.
    Levels go as deep as ``LEAST_PAGES`` pages of any host; what lies below is one wildcard.
    """
    spark = urls.sparkSession

    def table(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    rows = urls.withColumn("_parts", F.split(F.regexp_replace("path", "^/", ""), "/")).withColumn("template", F.lit(""))
    deeper = Window.partitionBy("host").orderBy(F.desc("depth"))
    depths = rows.groupBy("host", F.size("_parts").alias("depth")).agg(F.count("*").alias("n"))
    depths = depths.withColumn("n", F.sum("n").over(deeper)).filter(F.col("n") >= LEAST_PAGES)
    ended = []
    for level in range(depths.agg(F.max("depth")).first()[0] or 0):
        rows = rows.withColumn("_part", F.get("_parts", F.lit(level)))
        kept = rows.groupBy("host", "template", "_part").agg(F.count("*").alias("_n")).filter(F.col("_n") >= LEAST_PAGES)
        part = F.when(F.col("_n").isNotNull(), F.col("_part")).otherwise("*")
        rows = rows.join(kept, ["host", "template", "_part"], "left").withColumn("template", F.concat("template", F.lit("/"), part))
        rows = table(rows.drop("_part", "_n"), f"level-{level}")
        ended.append(rows.filter(F.size("_parts") == level + 1))
        rows = rows.filter(F.size("_parts") > level + 1)
    rows = rows.withColumn("template", F.concat("template", F.lit("/*")))
    return functools.reduce(DataFrame.unionByName, ended, rows).drop("_parts")


def judge_templates(pages: DataFrame) -> DataFrame:
    """``host, template, purity, rejected`` from ``pages (host, template, bad)``.

    ``bad`` is true, false or null for pages without a label. Templates of a host join one branch
    in order of their share of bad pages, until one differs from the whole branch by two standard
    errors and starts the next. Templates with equal counts are placed as one, so a host with many
    templates has few rows to place.
    """
    counts = pages.groupBy("host", "template").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("int")), F.lit(0)).alias("n_bad"))
    overall = pages.agg(F.avg(F.col("bad").cast("double"))).first()[0] or 0.0

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, branch, all_n, all_bad = None, 0, 0, 0
        for frame in frames:
            branches = []
            for host, n, bad, alike in frame[["host", "n", "n_bad", "alike"]].itertuples(index=False, name=None):
                share = (all_bad + bad + PRIOR_PAGES * overall) / (all_n + n + PRIOR_PAGES)
                if host != last or abs(bad / n - all_bad / all_n) > 2 * math.sqrt(share * (1 - share) * (1 / n + 1 / all_n)):
                    last, branch, all_n, all_bad = host, branch + 1, 0, 0
                all_n, all_bad = all_n + alike * n, all_bad + alike * bad
                branches.append(branch)
            yield frame.assign(branch=branches)

    kinds = counts.filter("n > 0").groupBy("host", "n", "n_bad").agg(F.count("*").alias("alike"))
    kinds = kinds.repartition("host").sortWithinPartitions("host", F.col("n_bad") / F.col("n"), "n")
    kinds = kinds.mapInPandas(place, "host string, n long, n_bad long, alike long, branch long")
    branch = Window.partitionBy("host", "branch")
    merged = (F.sum(F.col("alike") * F.col("n_bad")).over(branch) + PRIOR_PAGES * overall) / (
        F.sum(F.col("alike") * F.col("n")).over(branch) + PRIOR_PAGES)
    judged = counts.join(kinds.select("host", "n", "n_bad", merged.alias("merged")), ["host", "n", "n_bad"], "left")
    purity = 1 - F.coalesce("merged", F.lit(overall))
    return judged.select("host", "template", purity.alias("purity"), (purity < LEAST_PURITY).alias("rejected"))


def looks_bad(html: Column | str) -> Column:
    """Label of a fetched page: true if a tenth of its visible words or more carry runs of symbols."""
    shown = F.regexp_replace(html, r"(?s)<script.*?</script>|<style.*?</style>|<[^>]*>|&[a-z]+;", " ")
    words = F.regexp_count(shown, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.when(words > 0, 10 * F.regexp_count(shown, F.lit(r"[#*$%!|]{2,}")) >= words)


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the url of every page: that of the longest rule, else of its path template.

    Templates are judged by pages fetched earlier, labelled by their own text. A page whose url is
    null belongs to an empty host.
    """
    work = new_work_dir(spark, "urls")
    host, path = split_url("url")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    pages = pages.select("page_id", host.alias("host"), path.alias("path"), looks_bad("html").alias("bad"))
    pages.write.parquet(f"{work}/pages")
    rows = url_templates(spark.read.parquet(f"{work}/pages"), work)
    judged = judge_templates(rows)
    judged.write.parquet(f"{work}/templates")
    judged = spark.read.schema(judged.schema).parquet(f"{work}/templates")
    rows = rows.join(judged, ["host", "template"], "left").withColumn("rule", matching_rule("host", "path", RULES))
    verdict = F.when(F.col("rejected"), "block").otherwise("allow")
    for rule, given in RULES.items():
        verdict = F.when(F.col("rule") == rule, given).otherwise(verdict)
    return rows.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity")
