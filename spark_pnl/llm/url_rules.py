"""Allow and block rules for web addresses, joined to pages by sorted key ranges.

A rule names a host and the start of a path, and holds for the host with all its
subdomains. A host is turned around (``com.example.www``), so that all addresses a
rule covers lie in one interval of sorted keys. At every host level the path rules
are nested intervals: sweeping rules and pages in key order, the rule that started
last, together with the rules that enclose it, is the stack of rules that can still
be open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_pnl.llm.rows import ROW, with_row_key


def split_url(url) -> tuple:
    """(host, path) columns of an address; both empty without ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and has
    A-Z in lower case; the path runs on to the next ``?`` or ``#``.
    """
    at = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise(F.lit(""))
    place = F.regexp_extract(rest, r"^([^?#]*)", 1)
    host = F.translate(
        F.regexp_extract(place, r"^([^/]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return host, place.substr(F.length(host) + 1, F.length(place))


def reversed_host(host):
    return F.concat_ws(".", F.reverse(F.split(host, r"\.")))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Per rule: its ``level`` (reversed host), ``start`` (path) and ``open``, the paths
    of the rules of the same host that enclose it, itself included, with verdicts.

    Equal rules are merged; when they disagree, ``block`` wins.
    """
    merged = rules.select(
        reversed_host(F.lower("host")).alias("level"), F.coalesce("path", F.lit("")).alias("start"),
        F.lower("host").alias("host"), "verdict",
    ).groupBy("level", "start").agg(F.max("verdict").alias("verdict"), F.min("host").alias("host"))
    inner = merged.select("level", "start", F.explode(F.sequence(F.lit(0), F.length("start"))).alias("n"))
    outer = merged.select("level", F.col("start").alias("outer"), "verdict", "host")
    return (
        inner.withColumn("outer", F.substring("start", F.lit(1), F.col("n")))
        .join(outer, ["level", "outer"])
        .groupBy("level", "start")
        .agg(F.sort_array(F.collect_list(F.struct(F.length("outer").alias("n"), "outer", "verdict", "host"))).alias("open"))
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url",
    salts: int | None = None,
) -> DataFrame:
    """Judge every address by its longest fitting rule; one result row per input row.

    ``rules`` has host, path (start of the path, with its leading ``/``) and verdict
    (``allow`` or ``block``). Columns: ``_row_key``, ``page_id``, ``host``, ``path``,
    ``rule`` (host and path of the rule, NULL when none fits) and ``verdict``. The
    longest rule in characters wins, then the one with the longer host. A NULL
    address or one without ``://`` has an empty host and path and gets ``default``.
    Repeated rows are judged alike, an empty table gives an empty result, and other
    columns of ``pages`` are ignored.

    A page is compared at the levels of its host that rules have, so it becomes a few
    rows, however long its host is. The rules are copied to ``salts`` (by default the
    number of shuffle partitions), which spreads a host that holds a third of all pages
    over all tasks, and the sweep reads each partition once in order and keeps no rows.
    """
    salts = salts or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    host, path = split_url(F.col(url_col))
    at = with_row_key(pages).select(ROW, F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    labels = F.split(reversed_host(F.col("host")), r"\.")
    levels = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth))), lambda n: F.concat_ws(".", F.slice(labels, F.lit(1), n)))
    sought = at.select(
        F.explode(levels).alias("level"), F.col("path").alias("start"),
        F.pmod(F.xxhash64(ROW), F.lit(salts)).alias("salt"), F.struct(ROW, "page_id", "host", "path").alias("page"),
        F.lit(None).cast("array<struct<n:int,outer:string,verdict:string,host:string>>").alias("open"),
    )
    opening = rule_stacks(rules).select(
        "level", "start", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).alias("salt"),
        F.lit(None).cast(sought.schema["page"].dataType).alias("page"), "open",
    )
    sweep = Window.partitionBy("level", "salt").orderBy("start", F.col("page").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    fits = F.filter("stack", lambda r: F.startswith(F.col("start"), r["outer"]))
    length = F.length("fit.host") + F.length("fit.outer")
    found = (
        sought.unionByName(opening)
        .withColumn("stack", F.last("open", ignorenulls=True).over(sweep))
        .where("page IS NOT NULL")
        .withColumn("fit", F.try_element_at(fits, F.lit(-1)))
        .groupBy("page")
        .agg(F.max(F.when(F.col("fit").isNotNull(), F.struct(
            length.alias("length"), F.length("fit.host").alias("host_length"),
            F.concat("fit.host", "fit.outer").alias("rule"), F.col("fit.verdict").alias("verdict"),
        ))).alias("best"))
    )
    return found.select("page.*", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
