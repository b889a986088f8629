"""Judge URLs by a list of canonical hosts and paths.

A URL's canonical keys are domains above its host joined with folders of its path, of
only those depths that the list has, so that a long URL costs no more than others. A
blocked Bloom filter of the listed keys, in which all bits of a key lie in one 64-bit
block, drops most keys that aren't listed. What passes is joined with the list, so
false positives change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.bloom import KeyFilter
from ledgerloom.llm.storage import stored


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "".join(map(chr, range(65, 91)))
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """A path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 1)


def _depths(rules: DataFrame) -> list[tuple[int, int]]:
    """How many labels and folders the listed keys have: a few pairs, however long the list is."""
    labels = F.size(F.split("rule_host", r"\."))
    return [tuple(row) for row in rules.select(labels, F.regexp_count("rule_path", F.lit("/"))).distinct().collect()]


def _keys(host: Column, path: Column, depths: list[tuple[int, int]]) -> Column:
    """The keys of one URL with so many labels and folders, as far as it has them."""
    n_labels, n_folders = F.size(F.split(host, r"\.")), F.regexp_count(path, F.lit("/"))
    keys = [
        F.when(
            (n_labels >= labels) & (n_folders >= folders),
            F.concat(F.substring_index(host, ".", -labels), F.substring_index(path, "/", folders), F.lit("/" if folders else "")),
        )
        for labels, folders in depths
    ]
    return F.array_compact(F.array(*keys)) if keys else F.array().cast("array<string>")


def filter_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page's ``page_id`` and ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's. The longest that fits
    gives ``rule`` (host and path joined) and ``verdict``; of equally long ones,
    the first by code point. Without any, ``rule`` is null and ``verdict`` is
    ``otherwise``. URLs that are null or lack ``://`` have an empty host and path.
    Repeated pages are judged one by one; other columns are ignored. A rule that
    is listed twice with different verdicts blocks or allows by the first in order.
    Without pages the result is empty.
    """
    listed = rules.groupBy(F.lower("host").alias("rule_host"), F.col("path").alias("rule_path")).agg(F.min("verdict").alias("rule_verdict"))
    depths = _depths(listed)
    listed = listed.select(
        F.concat("rule_host", "rule_path").alias("rule"),
        "rule_path",
        "rule_verdict",
        F.concat("rule_host", _folder(F.col("rule_path"))).alias("key"),
    )
    possible = KeyFilter(listed.select(F.xxhash64("key")))
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("keys", _keys(F.col("host"), F.col("path"), depths))
    judged = judged.withColumn("possible", possible.may_contain_each(F.transform("keys", lambda key: F.xxhash64(key))))
    passed = F.filter("keys", lambda _, i: F.get("possible", i))
    judged = stored(judged.select(F.monotonically_increasing_id().alias("row"), "page_id", "host", "path", passed.alias("keys")), "urls")

    # Only pages that may match a rule are moved.
    hits = judged.where("size(keys) > 0").select("row", "page_id", "host", "path", F.explode("keys").alias("key"))
    best = F.min(F.when(F.startswith("path", "rule_path"), F.struct((-F.length("rule")).alias("order"), "rule", "rule_verdict")))
    found = hits.join(listed, "key", "left").groupBy("row", "page_id", "host", "path").agg(best.alias("best"))
    found = found.select("page_id", "host", "path", "best.rule", F.coalesce("best.rule_verdict", F.lit(otherwise)).alias("verdict"))
    others = judged.where("size(keys) = 0")
    return found.union(others.select("page_id", "host", "path", F.lit(None).cast("string"), F.lit(otherwise)))
