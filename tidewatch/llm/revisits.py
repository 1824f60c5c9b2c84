"""Resolve "not modified" revisit records of a web crawl to the responses they stand for.

A crawler that gets status 304 stores a revisit record without a body.  Its
content is that of the latest earlier full response for the same page, and its
headers are that response's, updated by those that a 304 may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 response passes on to the stored one; all others describe the stored body.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """One form for the addresses of a page: no scheme, ``www.``, default port, fragment or closing slash, and the
    host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    bare = F.regexp_replace(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?]*", 0))
    rest = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"/+$", "")
    return F.concat(F.regexp_replace(host, r"^www\d*\.|:(80|443)$", ""), rest)


def _header(headers: Column, name: str) -> Column:
    return F.try_element_at(headers, F.lit(name))


def resolve_revisits(captures: DataFrame, block: str = "hour") -> DataFrame:
    """One row per revisit: record_id, url, captured_at, refers_to, payload_digest, headers, outcome.

    ``captures`` has record_id, record_type ('response' or 'revisit'), url,
    captured_at, headers (a map with lower-case names) and payload_digest;
    other columns are ignored.  ``refers_to`` is the latest response captured
    before the revisit at the same canonical URL; of several at that time, the
    greatest record_id.  The outcome is 'resolved', 'changed' (the revisit's
    etag, or else its last-modified, isn't the response's) or 'missing' (no
    earlier response, or no URL or time); only resolved revisits get a digest
    and merged headers.

    Captures of a page are split into blocks of time, so that a page crawled
    very often is spread over many tasks: a revisit takes the last response of
    its own block, or else that of the last block before it.
    """
    rows = captures.select("record_id", "record_type", "url", "captured_at", "headers", "payload_digest",
                           canonical_url(F.col("url")).alias("page"), F.date_trunc(block, "captured_at").alias("block"))
    full = F.when(F.col("record_type") == "response",
                  F.struct("captured_at", "record_id", "headers", "payload_digest"))
    usable = rows.where("page is not null and captured_at is not null")
    # a revisit never refers to a response of the same instant, so those come after it
    order = Window.partitionBy("page", "block").orderBy(
        "captured_at", F.when(F.col("record_type") == "response", 1).otherwise(0), "record_id")
    inside = usable.withColumn("own", F.last(full, ignorenulls=True).over(order))
    latest = (usable.where("record_type = 'response'").groupBy("page", "block")
              .agg(F.max(F.struct("captured_at", "record_id")).alias("key"),
                   F.max_by(F.struct("captured_at", "record_id", "headers", "payload_digest"),
                            F.struct("captured_at", "record_id")).alias("response")).drop("key"))
    blocks = usable.select("page", "block").distinct().join(latest, ["page", "block"], "left")
    before = Window.partitionBy("page").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("page", "block", F.last("response", ignorenulls=True).over(before).alias("earlier"))
    found = (inside.where("record_type = 'revisit'").join(carried, ["page", "block"])
             .withColumn("response", F.coalesce("own", "earlier")))
    lost = (rows.where("record_type = 'revisit' and (page is null or captured_at is null)")
            .withColumn("response", F.lit(None).cast(found.schema["response"].dataType)))
    columns = ["record_id", "url", "captured_at", "headers", "response"]
    both = found.select(*columns).union(lost.select(*columns))

    def weak(tag: Column) -> Column:
        return F.regexp_replace(tag, "^W/", "")

    own, stored = F.coalesce("headers", F.create_map().cast("map<string,string>")), F.coalesce(
        F.col("response.headers"), F.create_map().cast("map<string,string>"))
    same = F.when(_header(own, "etag").isNotNull(), weak(_header(own, "etag")).eqNullSafe(weak(_header(stored, "etag")))) \
        .when(_header(own, "last-modified").isNotNull(),
              _header(own, "last-modified").eqNullSafe(_header(stored, "last-modified"))).otherwise(True)
    outcome = F.when(F.col("response").isNull(), "missing").when(same, "resolved").otherwise("changed")
    passed = F.map_filter(own, lambda name, _: name.isin(*PERMITTED))
    merged = F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(passed, name)), passed)
    resolved = F.col("outcome") == "resolved"
    return both.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", F.col("response.record_id").alias("refers_to"),
        F.when(resolved, F.col("response.payload_digest")).alias("payload_digest"),
        F.when(resolved, merged).alias("headers"), "outcome")
