"""URL filtering by host and path rules through short hash prefixes.

A URL is expanded into every suffix of its host joined with every prefix of its path
that ends in a slash, and its whole path. Expansions and rules are joined on the first
digits of their SHA-256, which keeps the join key short however long the rules are; of
the rows that meet, those whose full digests agree are matches, and the longest rule
decides (of equal ones the one that blocks).

Only expansions as deep as the deepest rule are made, and each distinct host and path is
judged once. A null URL, or one without ``://``, has an empty host and path and takes
the default verdict. Repeated rows are all returned.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.groups import join_same, unused
from tablecraft.operators.joins import bounded_broadcast

#: Hexadecimal digits of a digest that rules and expansions are joined on.
PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def expansions(host: Column, path: Column, labels: int, slashes: int) -> Column:
    """Suffixes of the host of up to ``labels`` labels, each with every prefix of the path of up to ``slashes`` slashes."""
    names, parts = F.split(host, r"\."), F.split(path, "/")
    few = lambda size, most: F.sequence(F.lit(1), F.least(size, F.lit(most)))
    hosts = F.transform(few(F.size(names), labels), lambda n: F.array_join(F.slice(names, -n, n), "."))
    begun = F.when(F.size(parts) > 1, F.transform(few(F.size(parts) - 1, slashes), lambda n: F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/")))).otherwise(F.array().cast("array<string>"))
    paths = F.array_distinct(F.concat(begun, F.array(path)))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def judge(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with columns ``host``, ``path``, ``rule`` and ``verdict`` (replacing columns of these names).

    ``rules`` has columns (verdict, host, path). A rule covers its host with all subdomains
    and the paths that start with its own, which ends in a slash or is one whole path.
    """
    added = ["host", "path", "rule", "verdict"]
    row = unused(urls, "row")
    sites = urls.select(F.struct("*").alias(row), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    depth = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)).first()
    digest = lambda text: F.sha2(text, 256)
    known = rules.select(F.concat("host", "path").alias("rule"), F.col("verdict").alias("says")).withColumn("digest", digest("rule")).withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))
    expanded = sites.select("host", "path").distinct().select("host", "path", F.explode(expansions(F.col("host"), F.col("path"), depth[0] or 1, max(depth[1] or 0, 1))).alias("expansion"))
    expanded = expanded.withColumn("full", digest("expansion")).withColumn("short", F.substring("full", 1, PREFIX_DIGITS))
    met = expanded.join(bounded_broadcast(known), "short").where("full = digest")
    best = F.max(F.struct(F.length("rule").alias("length"), (F.col("says") != "allow").alias("blocks"), "rule", "says"))
    decided = met.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", F.col("best.says").alias("verdict"))
    judged = join_same(sites, decided, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    return judged.select(*[F.col(row)[c].alias(c) for c in urls.columns if c.lower() not in added], *added)
