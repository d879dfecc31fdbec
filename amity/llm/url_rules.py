"""URL filter rules applied by a sort-merge range join.

A host is written with its labels reversed and a dot after each (``news.example.net`` becomes
``net.example.news.``).  In this order everything a rule's host covers, itself and all
subdomains, is one interval of keys, and intervals either nest or are disjoint.  Rules and URLs
are sorted together by key; a sweep over the sorted rows keeps a stack of the rules that were
opened last, one slot per number of labels.  A slot counts for a URL while the URL's key still
starts with the slot's key.  The rule's path is then compared, and the longest rule wins.

The sweep runs in every range partition on its own.  What the partitions before it leave on
the stack is carried over in one small row per partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.session import cut_lineage

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Give every URL the verdict of the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all subdomains if
    the URL's path starts with the rule's path.  Returns ``page_id``, ``host``, ``path``, ``rule``
    (host and path of the winning rule, else null) and ``verdict`` (``default`` without a rule),
    one row per input row.

    A null URL or one without ``://`` has an empty host and path and fits no rule.  A rule with a
    null or empty host is ignored, a null path counts as empty.  Of equal rules with different
    verdicts the verdict that sorts last wins (``block`` over ``allow``).  Null ids and repeated
    rows are kept; other columns are not read.  Empty tables are fine on either side.
    """
    rule_text = F.concat("host", "path")
    opened = (
        rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .filter("host != ''")
        .groupBy(host_key(F.col("host")).alias("key"))
        .agg(F.collect_set(F.struct(F.length(rule_text).alias("length"), "verdict", "path", rule_text.alias("rule"))).alias("rules"))
        .withColumn("labels", F.size(F.split("key", r"\.")) - 1)
    )
    depths = [r.labels for r in opened.select("labels").distinct().orderBy("labels").collect()]
    urls = pages.select(
        F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")
    ).withColumn("key", host_key(F.col("host")))

    # equal keys may be a third of all rows: the path and the id split them between partitions
    spark = pages.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    swept = cut_lineage(
        urls.withColumn("is_url", F.lit(True))
        .unionByName(opened.withColumn("is_url", F.lit(False)), allowMissingColumns=True)
        .repartitionByRange(partitions, "key", "is_url", "path", "page_id")
        .withColumn("part", F.spark_partition_id())
    )
    slots = [f"slot_{d}" for d in depths]
    top = {s: F.when(F.col("labels") == d, F.struct("key", "rules")) for s, d in zip(slots, depths)}
    if not slots:
        return urls.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    left_over = swept.groupBy("part").agg(*[F.max_by(top[s], F.when(top[s].isNotNull(), F.col("key"))).alias(s) for s in slots])
    carried = left_over.select("part", *[F.last(s, ignorenulls=True).over(before).alias(f"carried_{s}") for s in slots])

    sweep = Window.partitionBy("part").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    stacked = (
        swept.repartitionById(partitions, F.col("part"))
        .select("*", *[F.last(top[s], ignorenulls=True).over(sweep).alias(s) for s in slots])
        .filter("is_url")
        .join(F.broadcast(carried), "part")  # one row per partition
    )
    fitting = [
        F.when(F.startswith("key", slot["key"]), F.filter(slot["rules"], lambda r: F.startswith(F.col("path"), r["path"])))
        for slot in (F.coalesce(s, f"carried_{s}") for s in slots)
    ]
    none = F.array().cast(opened.schema["rules"].dataType)
    best = F.array_max(reduce(F.concat, [F.coalesce(f, none) for f in fitting]))
    return stacked.withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
