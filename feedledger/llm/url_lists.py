"""Which web captures a dated domain list covered when they were fetched.

A list's dated entries become validity intervals, each from its date to the next entry of the same
domain. Every capture meets the intervals of its host and of the host's parent domains that hold its
fetch time, and the most specific domain decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def intervals(entries: DataFrame) -> DataFrame:
    """Turn ``entries`` (domain, action, listed_at) into (domain, action, valid_from, valid_to).

    An action holds until the next entry of its domain; ``remove`` ends one without a new one. Of
    several entries of a domain at the same time the last in alphabetical order counts. Entries with
    a null are void.
    """
    one = entries.dropna(subset=["domain", "action", "listed_at"]).groupBy(F.lower("domain").alias("domain"), "listed_at").agg(F.max("action").alias("action"))
    following = F.lead("listed_at").over(Window.partitionBy("domain").orderBy("listed_at"))
    return one.select("domain", "action", F.col("listed_at").alias("valid_from"), following.alias("valid_to")).where("action != 'remove'")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``action`` and ``domain``, the entry that applied, to every distinct row of ``captures``.

    ``captures`` has page_id, url and fetched_at. Both columns are null where no entry applied, and
    where the url has no host or the fetch time is null.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    asked = captures.select("page_id", "url", "fetched_at", F.explode_outer(F.when(host != "", parents)).alias("asked"))
    in_time = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    met = asked.join(intervals(entries), (F.col("asked") == F.col("domain")) & in_time, "left")
    best = F.max(F.when(F.col("domain").isNotNull(), F.struct(F.length("domain").alias("n"), "domain", "action")))
    return met.groupBy("page_id", "url", "fetched_at").agg(best.alias("best")).select(
        "page_id", "url", "fetched_at", F.col("best.action").alias("action"), F.col("best.domain").alias("domain")
    )
