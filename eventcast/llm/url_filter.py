"""URL filter lists as they stood when a page was fetched.

Lists change: entries are added, withdrawn and added again. Their dated changes become validity
intervals, and an as-of join finds the entries in force at the time of each capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """When each list entry was in force: ``list_name``, ``pattern``, ``valid_from``, ``valid_to``.

    ``changes`` has ``list_name``, ``pattern``, ``action`` (``add`` or ``remove``) and
    ``changed_at``. An interval holds its start but not its end, which is null while the entry is in
    force. Of changes at the same time the removal wins; repeated ones have no effect. Rows with
    a null in any of the four columns are ignored. Hosts are lower-cased; paths are not, as
    servers tell them apart by case.
    """
    host = F.substring_index("pattern", "/", 1)
    pattern = F.concat(F.rtrim(F.lower(host), F.lit(".")), F.substring("pattern", F.length(host) + 1, F.length("pattern")))
    changes = (changes.select("list_name", pattern.alias("pattern"), "action", "changed_at").dropna()
               .groupBy("list_name", "pattern", "changed_at").agg(F.max("action").alias("action")))
    entry = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    return (changes.withColumn("valid_to", F.lead("changed_at").over(entry)).where("action = 'add'")
            .select("list_name", "pattern", F.col("changed_at").alias("valid_from"), "valid_to"))


def url_keys(url: Column) -> Column:
    """All patterns that could match a URL: its host, the domains above, and its path prefixes.

    ``http://m.example.com/a/b?x`` gives ``m.example.com``, ``example.com``, ``com``,
    ``m.example.com/a`` and ``m.example.com/a/b``.
    """
    parts = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#\s]+)(?::\d*)?([^?#\s]*)"
    host, path = F.rtrim(F.lower(F.regexp_extract(url, parts, 1)), F.lit(".")), F.regexp_extract(url, parts, 2)
    labels = F.split(host, r"\.")
    steps = F.filter(F.split(path, "/"), lambda step: step != "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    prefixes = F.transform(steps, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, prefixes)))


def filter_urls(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge each capture by the entries in force when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``. Returns these with ``lists``, the
    sorted names of all lists that match, and ``blocked``, whether any does. Hosts match with all
    hosts below them, paths with all paths below them. A null or unreadable URL and a capture
    without a time match nothing.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    keys = (captures.select("url", "fetched_at").distinct()
            .select("url", "fetched_at", F.explode(url_keys(F.col("url"))).alias("pattern")))
    in_force = ((F.col("fetched_at") >= F.col("valid_from"))
                & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    matched = (keys.join(validity_intervals(changes), "pattern").where(in_force)
               .groupBy("url", "fetched_at").agg(F.array_sort(F.collect_set("list_name")).alias("lists")))
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return captures.join(matched, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", lists.alias("lists"), (F.size(lists) > 0).alias("blocked"))
