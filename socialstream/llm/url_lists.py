"""Filter captured URLs by dated lists, as the lists stood when each page was fetched.

A list changes over time: entries are added and removed.  Its dated changes become intervals
in which an entry is valid, and every capture is matched with the interval that holds its
fetch time.  An entry names a host, with all hosts below it, or a host and the start of a
path; so a capture is looked up under its own host, every host above it and the starts of its
path.  Only starts as long as some entry's path are built, so a very long URL stays small.

The intervals are checkpointed before the join, so that adaptive execution may split a host
that holds a large part of all captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialstream.session import cut_lineage


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host without user, port and final dot, and the path without query and fragment."""
    rest = F.regexp_replace(F.trim(url), r"^(?i)(?:[a-z][a-z0-9+.-]*:)?//", "")
    host = F.regexp_extract(rest, r"^(?:[^/?#@]*@)?([^/?#:]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.lower(F.rtrim(host, F.lit("."))), path


def lookup_keys(url: Column, depths: Column) -> Column:
    """Every host at or above the URL's host, and its host with the starts of its path that have ``depths`` steps."""
    host, path = host_and_path(url)
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(path, "/"), lambda s: s != "")
    paths = F.transform(F.filter(depths, lambda n: n <= F.size(steps)), lambda n: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, n), "/")))
    return F.when(F.length(host) > 0, F.array_distinct(F.concat(hosts, paths)))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list, entry, valid_from, valid_to`` from dated changes ``list, entry, action, changed_at``.

    ``action`` is ``add`` or ``remove``.  ``valid_to`` is exclusive, and null while the entry is
    still on the list.  Adding an entry again, or removing one that is not there, changes
    nothing.  Of several changes at one time the removal comes first.  Changes with a null
    in any of the four columns are left out.
    """
    host, path = host_and_path(F.col("entry"))
    steps = F.array_join(F.filter(F.split(path, "/"), lambda s: s != ""), "/")
    entry = F.when(steps == "", host).otherwise(F.concat(host, F.lit("/"), steps))
    in_order = Window.partitionBy("list", "entry").orderBy("changed_at", F.col("action").desc())
    return (
        changes.select("list", entry.alias("entry"), "action", "changed_at")
        .where("list is not null and length(entry) > 0 and action in ('add', 'remove') and changed_at is not null")
        .withColumn("was", F.lag("action", 1, "remove").over(in_order))
        .where("action != was")
        .withColumn("valid_to", F.lead("changed_at").over(in_order))
        .where("action = 'add' and (valid_to is null or valid_to > changed_at)")
        .select("list", "entry", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def check_urls(captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Each capture with the entries active when it was fetched: ``id, url, fetched_at, blocked, matches``.

    ``matches`` holds ``list`` and ``entry`` of every active match in order, and ``blocked``
    tells whether there is any.  A capture without a URL, host or fetch time matches nothing.
    Repeated captures give one row.  Other columns are ignored; an empty table on either side
    gives no matches.
    """
    intervals = cut_lineage(validity_intervals(changes))
    steps = intervals.select((F.size(F.split("entry", "/")) - 1).alias("steps")).where("steps > 0").distinct().sort("steps")
    depths = F.array(*(F.lit(r["steps"]) for r in steps.collect())).cast("array<int>")
    rows = captures.select(F.col(id_col), F.col(url_col), F.col(time_col))
    keyed = rows.where(F.col(time_col).isNotNull()).select("*", F.explode(lookup_keys(F.col(url_col), depths)).alias("_key"))
    active = (F.col("_key") == F.col("entry")) & (F.col(time_col) >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col(time_col) < F.col("valid_to"))
    )
    nothing = F.lit(None).cast("struct<list:string,entry:string>")
    matched = keyed.join(intervals, active).select(id_col, url_col, time_col, F.struct(F.col("list").cast("string").alias("list"), "entry").alias("_match"))
    found = rows.select("*", nothing.alias("_match")).unionByName(matched).groupBy(id_col, url_col, time_col).agg(
        F.array_sort(F.collect_set("_match")).alias("matches")
    )
    return found.select(id_col, url_col, time_col, (F.size("matches") > 0).alias("blocked"), "matches")
