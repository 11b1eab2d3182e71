"""Dated block lists applied to web captures as of their fetch time.

A list changes over time: entries for a domain or for a path of it are added and
removed at certain dates.  Each change holds until the next change of the same
entry, which gives validity intervals.  A capture is blocked if an entry for its
address, or for any parent of it, was active when it was fetched.

Everything is DataFrame operations.  Only addresses and times are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.words import bound


def intervals(changes: DataFrame) -> DataFrame:
    """Validity intervals from dated changes.

    ``changes`` has ``list_name``, ``entry`` (``example.com`` or
    ``example.com/ads``), ``changed_at`` and ``listed`` (true: added, false:
    removed).  Returns ``list_name``, ``entry``, ``valid_from`` (inclusive) and
    ``valid_to`` (exclusive, NULL while it still holds).  Of changes of an entry
    at the same time an addition counts.  Rows with a NULL in any of the four
    columns say nothing and are left out.
    """
    entry = F.regexp_replace(F.lower(F.trim("entry")), r"^www\.|/+$", "")
    known = changes.select("list_name", entry.alias("entry"), "changed_at", "listed").dropna()
    known = known.groupBy("list_name", "entry", "changed_at").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("list_name", "entry").orderBy("changed_at")
    turns = known.withColumn("_was", F.lag("listed").over(order)).filter("_was is null or _was <> listed")
    return (
        turns.withColumn("valid_to", F.lead("changed_at").over(order))
        .filter("listed")
        .select("list_name", "entry", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def host(url: Column) -> Column:
    """The host of a web address in lower case, without port, user and ``www.``."""
    return F.lower(F.regexp_extract(url, r"^(?i:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:(?i)www\.)?([^/?#:]+)", 1))


def parents(url: Column) -> Column:
    """Every entry that would cover an address: its host and the host's parent
    domains, and the host with each beginning of the path."""

    def joined(name: Column) -> Column:
        labels = F.split(name, r"\.")
        domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
        path = F.regexp_extract(url, r"^(?:[^/?#]*:)?//[^/?#]*/([^?#]*)", 1)
        steps = F.filter(F.split(path, "/"), lambda step: step != "")
        paths = F.transform(
            steps, lambda _, i: F.concat_ws("/", name, F.lower(F.array_join(F.slice(steps, F.lit(1), i + 1), "/")))
        )
        return F.when(name == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.concat(domains, paths)))

    return bound(F.coalesce(host(url), F.lit("")), joined)


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Each capture with ``blocked`` and ``blocked_by``, the sorted entries (as
    list and entry) that were active when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``; these three are
    returned.  A capture without a readable address or time is not blocked.
    Repeated rows are judged alike and all returned.
    """
    rows = captures.select("page_id", "url", "fetched_at")
    asked = rows.filter("url is not null and fetched_at is not null").select("url", "fetched_at").distinct()
    asked = asked.withColumn("entry", F.explode(parents(F.col("url"))))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    )
    hits = (
        asked.join(intervals(changes), "entry")
        .filter(active)
        .groupBy("url", "fetched_at")
        .agg(F.sort_array(F.collect_set(F.concat_ws(" ", "list_name", "entry"))).alias("blocked_by"))
    )
    return rows.join(hits, ["url", "fetched_at"], "left").select(
        "page_id",
        "url",
        "fetched_at",
        F.col("blocked_by").isNotNull().alias("blocked"),
        F.coalesce("blocked_by", F.array().cast("array<string>")).alias("blocked_by"),
    )
