"""URL filters from lists whose entries come and go.

Dated entries become intervals in which they hold; a capture is judged by the
entries that held when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Lower-case host of a URL, without user, port, and a final dot; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.regexp_replace(host, r"\.$", ""), F.lit(""))


def entry_intervals(entries: DataFrame) -> DataFrame:
    """Intervals [valid_from, valid_to) in which each entry of ``entries`` holds.

    ``entries`` has list_name, domain, action (``add`` or ``remove``) and
    listed_at.  valid_to is null while an entry still holds.  Of changes at the
    same time a removal counts.  Rows with a null are skipped.
    """
    dated = entries.select("list_name", F.lower("domain").alias("domain"), "listed_at", (F.col("action") == "add").alias("held"))
    changes = dated.dropna().groupBy("list_name", "domain", "listed_at").agg(F.min("held").alias("held"))
    following = F.lead("listed_at").over(Window.partitionBy("list_name", "domain").orderBy("listed_at"))
    return (changes.withColumn("valid_to", following).filter("held")
            .select("list_name", "domain", F.col("listed_at").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge each row of ``captures`` (page_id, url, fetched_at) by the dated ``entries``.

    An entry covers its domain and all domains below it.  Returns page_id, url,
    fetched_at, host, blocked and lists (sorted names of the lists that hold
    the capture).  A capture without a host or time is in no list.  A page_id may
    be null or repeated: every capture is judged at its own time.  Other columns
    are not read.

    Listed domains are looked up once for each host, so captures of all hosts
    below a domain never meet under one key, and a host's entries reach its
    captures as one array, so those of a frequent host can be split over tasks.
    """
    rows = captures.select("page_id", "url", "fetched_at").withColumn("host", url_host(F.col("url")))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = rows.filter("host is not null").select("host").distinct().select("host", F.explode(domains).alias("domain"))
    listed = (hosts.join(entry_intervals(entries), "domain")
              .groupBy("host").agg(F.collect_list(F.struct("list_name", "valid_from", "valid_to")).alias("entries")))
    at = F.col("fetched_at")
    active = F.filter("entries", lambda e: (e["valid_from"] <= at) & (e["valid_to"].isNull() | (at < e["valid_to"])))
    lists = F.array_sort(F.array_distinct(F.coalesce(F.transform(active, lambda e: e["list_name"]), F.array().cast("array<string>"))))
    judged = rows.join(listed, "host", "left").withColumn("lists", lists)
    return judged.select("page_id", "url", "fetched_at", "host", (F.size("lists") > 0).alias("blocked"), "lists")
