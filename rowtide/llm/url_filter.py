"""URL filters with history: each capture is judged by the list as it stood when it was fetched.

A filter list changes from day to day.  Its dated entries become validity intervals, and
an as-of join finds, for every capture, the entries in force on the day of the fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scheme, then host with an optional port, then path.
HOST = r"(?i)^\s*(?:[a-z][a-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
PATH = r"(?i)^\s*(?:[a-z][a-z0-9+.\-]*:)?//[^/?#]*(/[^?#]*)"


def url_keys(url: Column, deepest: int | None = None) -> Column:
    """Every list key that covers a URL, most specific first.

    ``deepest`` is the most path steps that any key of the list has.

    These are the host with each leading part of the path, then the host and its parent
    domains: ``a.b.com/x/y``, ``a.b.com/x``, ``a.b.com``, ``b.com``, ``com``.
    """
    host = F.lower(F.regexp_replace(F.regexp_extract(url, HOST, 1), r"\.+$", ""))
    steps = F.filter(F.split(F.regexp_extract(url, PATH, 1), "/"), lambda s: s != "")
    depth = F.size(steps) if deepest is None else F.least(F.size(steps), F.lit(deepest))
    labels = F.split(host, r"\.")
    paths = F.transform(
        F.when(depth > 0, F.sequence(depth, F.lit(1), F.lit(-1))).otherwise(F.array().cast("array<int>")),
        lambda n: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), n), "/")),
    )
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), ".")
    )
    return F.when(host != "", F.concat(paths, domains))


def entry_intervals(entries: DataFrame) -> DataFrame:
    """``key, blocked, valid_from, valid_to``: what the list says about each key, and when.

    ``entries`` has ``key``, ``day`` and ``action``: ``block``, ``allow`` or ``remove``.  One
    entry holds from its day until the key's next one.  Of several on one day the strictest
    counts, so a key has at most one interval for each day of the list's history.  Rows
    without key or day, or with another action, say nothing.  Hosts are read without regard to
    case, paths as they are written.
    """
    key = F.concat(F.lower(F.regexp_extract("key", "^[^/]*", 0)), F.regexp_replace("key", "^[^/]*", ""))
    strictness = F.when(F.col("action") == "block", 2).when(F.col("action") == "allow", 1).when(F.col("action") == "remove", 0)
    daily = (
        entries.where("key is not null and day is not null").groupBy(key.alias("key"), "day")
        .agg(F.max(strictness).alias("says")).where("says is not null")
    )
    following = F.lead("day").over(Window.partitionBy("key").orderBy("day"))
    return (
        daily.select("key", "says", F.col("day").alias("valid_from"), following.alias("valid_to"))
        .where("says > 0")
        .select("key", (F.col("says") == 2).alias("blocked"), "valid_from", "valid_to")
    )


def judge_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", fetched_col: str = "fetched_at") -> DataFrame:
    """Add ``blocked``, ``matched_key`` and ``listed_since`` to every capture.

    The most specific key in force decides, so an allowed path inside a blocked domain
    stays.  Captures without a usable URL or fetch time, and those that no entry covers, are
    not blocked and have no key.

    Captures that share URL and day are judged once.  A key has few intervals, however many
    captures it covers, so a very frequent host splits like any skewed join.
    """
    captures = captures.drop("blocked", "matched_key", "listed_since")
    day = F.to_date(F.col(fetched_col))
    visits = captures.select(F.col(url_col).alias("visit_url"), day.alias("visit_day")).dropna().distinct()
    lists = entry_intervals(entries)
    deepest = lists.agg(F.max(F.size(F.split("key", "/")) - 1)).first()[0] or 0
    keys = visits.select("visit_url", "visit_day", F.posexplode(url_keys(F.col("visit_url"), deepest)).alias("place", "key"))
    in_force = (F.col("visit_day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("visit_day") < F.col("valid_to")))
    judged = (
        keys.join(lists, (keys["key"] == lists["key"]) & in_force)
        .groupBy("visit_url", "visit_day")
        .agg(F.min(F.struct("place", lists["key"].alias("key"), "blocked", "valid_from")).alias("decisive"))
    )
    return captures.join(judged, (F.col(url_col) == F.col("visit_url")) & (day == F.col("visit_day")), "left").select(
        *captures.columns,
        F.coalesce("decisive.blocked", F.lit(False)).alias("blocked"),
        F.col("decisive.key").alias("matched_key"),
        F.col("decisive.valid_from").alias("listed_since"),
    )
