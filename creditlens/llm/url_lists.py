"""Judge web captures by the list entries that were active when they were fetched.

List changes become a history per entry: which categories it was listed under
from when on.  A capture meets the entries for its host, for the domains above
it and for the beginnings of its path, and looks up each history as of its fetch
time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_keys(url: Column) -> Column:
    """Entries that can match a URL: its host, each domain above it, and the host with each path beginning.

    Hosts are compared in lower case, without user, port, final dot or ``www.``;
    query and fragment don't count.  Null and URLs without a host give no key.
    """
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    host = F.regexp_replace(F.lower(host), r"^www\.|\.$", "")
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
    labels, parts = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda x: x != "")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    below = F.transform(F.sequence(F.lit(0), F.size(parts)),
                        lambda k: F.concat_ws("/", host, F.slice(parts, F.lit(1), k)))
    return F.when(host != "", F.array_union(above, below)).otherwise(F.array().cast("array<string>"))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals (entry, category, valid_from, valid_to) in which an entry is on the list.

    ``changes`` has ``entry``, ``category``, ``changed_at`` and ``listed`` (true: put
    on the list, false: taken off).  A change holds until the next for the same
    entry and category; the last is open-ended (null).  Of changes at the same
    time, listing wins; changes with a null among the columns are ignored.
    """
    known = (changes.select("entry", F.col("category"), "changed_at", "listed").dropna()
             .groupBy("entry", "category", "changed_at").agg(F.max("listed").alias("listed")))
    following = F.lead("changed_at").over(Window.partitionBy("entry", "category").orderBy("changed_at"))
    return (known.withColumn("valid_to", following).where("listed")
            .select("entry", "category", F.col("changed_at").alias("valid_from"), "valid_to"))


def listed_captures(captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """One row per capture id: ``blocked``, and the ``matches`` (entry, category, valid_from), sorted.

    An interval includes its start and not its end.  Captures without a URL or a
    time match nothing; rows with equal ids share a row with the matches of all.

    Each entry's intervals travel as one sorted array, as long as the entry has
    changes, so that captures of a busy host are not multiplied by them and the
    join can split that host.
    """
    history = (validity_intervals(changes).groupBy("entry")
               .agg(F.array_sort(F.collect_list(F.struct("valid_from", "valid_to", "category"))).alias("history")))
    asked = captures.select(F.col(id_col), F.col(time_col).alias("at"), F.explode_outer(url_keys(F.col(url_col))).alias("entry"))
    active = F.filter("history", lambda x: (x.valid_from <= F.col("at")) & (x.valid_to.isNull() | (F.col("at") < x.valid_to)))
    found = asked.join(history, "entry", "left").select(
        id_col, F.transform(active, lambda x: F.struct(F.col("entry"), x.category.alias("category"),
                                                       x.valid_from.alias("valid_from"))).alias("active"))
    matches = F.array_sort(F.array_distinct(F.flatten(F.collect_list("active"))))
    return found.groupBy(id_col).agg(matches.alias("matches")).select(
        id_col, (F.size("matches") > 0).alias("blocked"), "matches")
