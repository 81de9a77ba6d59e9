"""Judge every captured URL by the list entries in force when it was fetched.

Lists change: an entry is added on one day and lifted on another.  Dated entries
become validity intervals, and an as-of join holds each capture against the
intervals that cover its fetch time.  Everything is a built-in column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslog.session import checkpoint_root, work_dir


def url_keys(url: Column) -> Column:
    """What a list may name to match a URL: its host, parent domains of two labels or more, and folders.

    ``http://User@A.b.org:80/x/y.html?q`` gives ``a.b.org``, ``b.org``, ``a.b.org/x/`` and ``a.b.org/x/y.html``.
    """
    host = F.rtrim(F.lower(F.regexp_extract(url, r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit("."))
    path = F.regexp_extract(url, r"^\s*(?:[a-zA-Z][\w+.-]*:)?//[^/?#]*(/[^?#]*)", 1)
    labels, folders = F.split(host, r"\."), F.split(path, "/")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    below = F.transform(F.sequence(F.lit(2), F.greatest(F.size(folders), F.lit(2))), lambda i: F.concat(
        host, F.array_join(F.slice(folders, F.lit(1), i), "/"), F.when(i < F.size(folders), "/").otherwise("")))
    return F.when(host != "", F.array_distinct(F.concat(domains, F.when(F.size(folders) > 1, below).otherwise(F.array()))))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals (pattern, category, valid_from, valid_to) in which a pattern is listed.

    ``entries`` has ``pattern``, ``category``, ``changed_at`` and ``listed``: from
    then on the pattern is (true) or is not (false or null) on the list of that
    category.  Of several changes at one time, one that lists it counts.  An
    interval includes its start, not its end; the last one has no end.  Hosts
    are compared in lower case, paths as they are.
    """
    pattern = F.concat(F.lower(F.substring_index("pattern", "/", 1)), F.regexp_extract("pattern", "(?s)/.*", 0))
    changes = (entries.where("pattern is not null and changed_at is not null")
               .groupBy(pattern.alias("pattern"), "category", "changed_at")
               .agg(F.coalesce(F.max("listed"), F.lit(False)).alias("listed")))
    order = Window.partitionBy("pattern", "category").orderBy("changed_at")
    return (changes.withColumn("valid_to", F.lead("changed_at").over(order)).where("listed")
            .select("pattern", "category", F.col("changed_at").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``blocked``, and the ``pattern``, ``category`` and ``valid_from`` of the entry that blocks.

    Of several entries in force the longest pattern counts, then the least
    category.  Captures without a match, a host or a fetch time are not blocked.
    Every row is kept, repeated ones too; columns named like the new ones are replaced.
    """
    spark = captures.sparkSession
    checkpoint_root(spark)
    made = ("blocked", "pattern", "category", "valid_from")
    rows = captures.drop(*made).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    # A written table has a known size, so Spark can choose between sending it to all tasks and
    # a join by key, in which a host with very many captures is split.
    at = work_dir(spark, "url-validity")
    validity(entries).write.parquet(at)
    keys = rows.select("_row", F.col(fetched_at).alias("_time"), F.explode(url_keys(F.col(url))).alias("pattern"))
    covers = (F.col("_time") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_time") < F.col("valid_to")))
    best = F.struct((-F.length("pattern")).alias("n"), "category", "pattern", "valid_from")
    found = (keys.join(spark.read.parquet(at), "pattern").where(covers)
             .groupBy("_row").agg(F.min(best).alias("_best")))
    return rows.join(found, "_row", "left").select(
        *(F.col(f"`{c}`") for c in rows.columns if c != "_row"), F.col("_best").isNotNull().alias("blocked"),
        *(F.col(f"_best.{c}").alias(c) for c in made[1:]))
