"""Judge URLs by rules, and by the templates of their host's paths where no rule fits.

Paths of a host form a tree. Segments that vary become wildcards, which leaves few templates:
numbers, values with one page, and values that are one of many with about as few pages under
the same parent. A section stays, however small its share of the host. A segment that a path
repeats counts once, wildcards too: traps for crawlers nest the same names without end. A template whose
labelled pages do not differ clearly from those of its parent (the template with its last
fixed segment opened) is merged into it. A template is rejected when the share of blocked
pages among its labelled ones, smoothed towards the share among all, reaches one half.
URLs that a rule decides are the labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.session import shared_dir

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MANY = 10  # a segment is variable when values with about as many pages under its parent outnumber its pages so many times
PRIOR = 4.0  # labelled pages that the overall share counts as
MOST_PRIOR = 0.4  # the overall share counts as this at most, so a template without labelled pages is allowed
SURE = 2.0  # deviations from its parent's share from which a template stands alone


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), CAPITALS, CAPITALS.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def best_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of length, rule and verdict of the longest of ``rules`` (rule, verdict) that fits; null for none.

    A rule is a host and the start of a path; it fits the host and its subdomains.
    """
    fits = []
    for rule, verdict in rules:
        name, start = rule.split("/", 1)
        same = (host == name) | host.endswith(f".{name}")
        found = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(same & path.startswith(f"/{start}"), found))
    return F.array_max(F.array(*fits))


def templates(paths: DataFrame) -> DataFrame:
    """``own``, the template of each distinct ``host`` and ``segments`` (an array, ``*`` for numbers).

    Segments are settled from the root down, one depth of all hosts at a time. A path that no
    other one shares its template with is settled to its end at once, so a lone deep path
    costs no further turns.
    """
    group = ["host", "own"]
    state = paths.groupBy("host", "segments").agg(F.count(F.lit(1)).alias("pages"))
    state = state.withColumn("own", F.lit("")).withColumn("rest", F.col("segments")).checkpoint()
    while not state.filter("size(rest) > 0").isEmpty():
        state = state.withColumn("segment", F.get("rest", F.lit(0)))
        going = state.filter("segment is not null")
        seen = going.groupBy(*group, "segment").agg(F.sum("pages").alias("n"), F.count(F.lit(1)).alias("paths"))
        sizes = seen.filter("segment <> '*'").groupBy(*group, "n").agg(F.count(F.lit(1)).alias("values"))
        similar = Window.partitionBy(group).orderBy(F.log2("n")).rangeBetween(-1, 1)  # half to twice as many pages
        few = sizes.withColumn("alike", F.sum("values").over(similar)).filter((F.col("n") > 1) & (F.col("alike") <= MANY * F.col("n")))
        fixed = seen.filter("segment <> '*'").join(few.select(*group, "n"), [*group, "n"]).select(*group, "segment", F.lit(True).alias("fixed"))
        alone = seen.groupBy(group).agg(F.sum("paths").alias("paths")).filter("paths = 1").select(*group, F.lit(True).alias("alone"))
        ending = F.transform("rest", lambda s: F.when(F.col("pages") > 1, s).otherwise("*"))
        more = F.when(F.col("alone"), ending).otherwise(F.array(F.when(F.col("fixed"), F.col("segment")).otherwise("*")))
        state = state.join(fixed, [*group, "segment"], "left").join(alone, group, "left").select(
            "host", "segments", "pages",
            F.when(F.col("segment").isNull(), F.col("own")).otherwise(F.concat("own", F.lit("/"), F.array_join(more, "/"))).alias("own"),
            F.when(F.col("alone") | F.col("segment").isNull(), F.array().cast("array<string>"))
            .otherwise(F.slice("rest", 2, F.greatest(F.size("rest"), F.lit(1)))).alias("rest"),
        ).checkpoint()
    return state.select("host", "segments", F.when(F.col("own") == "", "/").otherwise(F.col("own")).alias("own"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row for each page: ``id_col``, host, path, rule (null where none fits), verdict and template.

    ``verdict`` is ``allow`` or ``block``. Null URLs and URLs without ``://`` have empty host and
    path and are judged like any other template. Repeated ids are pages of their own.
    """
    shared_dir(pages.sparkSession)
    url = F.col(url_col)
    parts = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    names = F.filter(F.split("path", "/"), lambda s: s != "")
    parts = parts.withColumn("segments", F.array_distinct(F.transform(names, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))))
    known = parts.withColumn("found", best_rule(F.col("host"), F.col("path"), rules)).checkpoint()
    placed = known.join(templates(known), ["host", "segments"]).select("id", "host", "path", "found", "own")
    parent = F.regexp_replace("own", r"[^/*]+((?:/\*)*)$", "*$1")
    blocked = F.when(F.col("found").isNotNull(), (F.col("found.verdict") == "block").cast("int"))
    placed = placed.withColumn("parent", parent).withColumn("blocked", blocked).checkpoint()
    overall = min(MOST_PRIOR, placed.agg(F.coalesce(F.avg("blocked"), F.lit(0.0))).first()[0])

    def rates(key: str) -> DataFrame:
        return placed.groupBy("host", key).agg(F.count("blocked").alias(f"{key}_n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias(f"{key}_bad"))

    def share(key: str) -> Column:
        return (F.col(f"{key}_bad") + PRIOR * overall) / (F.col(f"{key}_n") + PRIOR)

    pairs = placed.select("host", "own", "parent").distinct().join(rates("own"), ["host", "own"]).join(rates("parent"), ["host", "parent"])
    spread = F.sqrt(share("parent") * (1 - share("parent")) / F.greatest(F.col("own_n"), F.lit(1)))
    alone = (F.col("own_n") == 0) | (F.abs(share("own") - share("parent")) > SURE * spread)
    judged = pairs.select(
        "host", "own", F.when(alone, F.col("own")).otherwise(F.col("parent")).alias("template"),
        F.when(F.when(alone, share("own")).otherwise(share("parent")) >= 0.5, "block").otherwise("allow").alias("method"),
    ).checkpoint()
    return placed.join(judged, ["host", "own"]).select(
        F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "method").alias("verdict"), "template",
    )
