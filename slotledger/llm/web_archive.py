"""Write pages as WARC files, read them back, and merge their indexes into capture histories.

A payload that repeats becomes a revisit record that names the one stored response. Pages are
written by the task that read them, so they never move. Each file is a run of captures in
order of URL key and time. The runs' index entries are dealt by key ranges, and each range
merges its runs with a loser tree, so the merged index is in global order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotledger.llm.staging import broadcast_below, staged

#: Bytes of payload per file at most on average; a file is read back as one row.
FILE_BYTES = 16 << 20
#: Payloads from this size on are stored once.
LEAST_REPEATED = 1000
#: Every record ends with this; Spark's text writer puts it after each row.
RECORD_END = "\r\n\r\n"
INDEX = ("url_key string, captured_at timestamp, page_id bigint, archive string, offset bigint, length bigint, "
         "payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")
KEY = ("url_key", "captured_at", "page_id")


def url_key(url: Column) -> Column:
    """Host parts in reverse, then path and query, lower-cased: pages of a site sort together."""
    rest = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[^:/?#]+://(www\d*\.)?", "")
    host = F.regexp_extract(rest, r"^[^/?#:]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substr(rest, F.length(host) + 1))


def write_archives(pages: DataFrame, folder: str, captured_at: Column) -> None:
    """Write a record per page (page_id, url, html) to WARC files under ``folder``."""
    page = F.coalesce("html", F.lit(""))
    facts = staged(pages.select(F.col("page_id").cast("long"), F.sha1(page.cast("binary")).alias("digest"),
                                F.octet_length(page).cast("long").alias("bytes")), "payload-digests")
    keepers = staged(facts.where(F.col("bytes") >= LEAST_REPEATED).groupBy("digest").agg(
        F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "keeper"), "keepers")
    size, count = facts.agg(F.sum("bytes"), F.count(F.lit(1))).first()
    per_file = max(1, FILE_BYTES * count // max(size or 0, 1))

    sha = F.sha1(page.cast("binary"))
    # Files keep URLs without control characters and times in seconds, and are in order of those.
    clean = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "")
    rows = (pages.select(F.col("page_id").cast("long"), clean.alias("url"), page.alias("page"), sha.alias("digest"),
                         F.date_trunc("second", captured_at).alias("captured_at"), url_key(clean).alias("url_key"))
            .join(broadcast_below(keepers, 64), "digest", "left"))
    again = (F.col("keeper") != F.col("page_id")) & (F.octet_length("page") >= LEAST_REPEATED)
    revisit = F.coalesce(again, F.lit(False))
    uid = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(uid(F.col("page_id")), F.lit("<urn:page:>"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")), F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("X-Payload-Length: "), F.octet_length("page")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), uid(F.col("keeper")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.octet_length("page"))))
    record = F.concat(header, F.lit("\r\n\r\n"), F.when(revisit, F.lit("")).otherwise(F.col("page")))
    (rows.select(*KEY, record.alias("record")).sortWithinPartitions(*KEY).select("record")
     .write.option("lineSep", RECORD_END).option("maxRecordsPerFile", per_file).text(folder))


def _entries(content: bytes) -> Iterator[dict]:
    """Header fields, offset, length and payload of each record of a file."""
    at = 0
    while at < len(content):
        start = content.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in content[at:start - 4].decode().split("\r\n")[1:])
        end = start + int(fields["Content-Length"])
        if content[end:end + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} has a wrong length")
        yield fields | {"offset": at, "length": end + 4 - at, "payload": content[start:end]}
        at = end + 4


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """An index entry per record, in file order; response digests are computed from the payload."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda s: int(m[0]) if (m := re.search(r"-?\d+", s or "")) else None
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = []
                for r in _entries(content.as_py()):
                    stored = r["WARC-Type"] == "response"
                    rows.append((r["WARC-Target-URI"] if "WARC-Target-URI" in r else "", r.get("WARC-Date"), number(r["WARC-Record-ID"]),
                                 path.rsplit("/", 1)[-1], r["offset"], r["length"],
                                 len(r["payload"]) if stored else int(r["X-Payload-Length"]),
                                 hashlib.sha1(r["payload"]).hexdigest() if stored else r["WARC-Payload-Digest"][5:],
                                 r["WARC-Type"], number(r.get("WARC-Refers-To"))))
                if rows:
                    kinds = [pa.string()] * 2 + [pa.int64(), pa.string()] + [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                     ["url", "date", "page_id", "archive", "offset", "length", "payload_bytes",
                                                      "payload_digest", "record_type", "refers_to"])

    raw = spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(
        parse, "url string, date string, page_id bigint, archive string, offset bigint, length bigint, payload_bytes bigint, "
               "payload_digest string, record_type string, refers_to bigint")
    return raw.select(url_key(F.col("url")).alias("url_key"), F.to_timestamp("date").alias("captured_at"), "page_id", "archive",
                      "offset", "length", "payload_bytes", "payload_digest", "record_type", "refers_to")


def merged(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: one comparison per level for each item.

    Inner nodes hold the run that lost there; the winner of all is played again from its leaf.
    """
    n = len(runs)
    at, end = [0] * n, (1,)
    head = lambda r: (0, runs[r][at[r]], r) if at[r] < len(runs[r]) else end + ((), r)
    losers = [0] * n
    winners = [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if head(a) < head(b) else (b, a)
    best = winners[1] if n > 1 else 0
    while n and at[best] < len(runs[best]):
        yield runs[best][at[best]]
        at[best] += 1
        node = (best + n) // 2
        while node:
            if head(losers[node]) < head(best):
                best, losers[node] = losers[node], best
            node //= 2


def merge_indexes(entries: DataFrame) -> DataFrame:
    """All entries in global order of URL key, time and page id; the partitions are in order too."""
    names = [c.split()[0] for c in INDEX.split(", ")]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not sum(b.num_rows for b in held):
            return
        table = pa.Table.from_batches(held)
        keys = list(zip(*(["" if v is None else v for v in table.column(c).to_pylist()] if c == "url_key" else
                          [(v is not None, v) for v in table.column(c).to_pylist()] for c in KEY), strict=True))
        runs: dict[str, list[tuple]] = {}
        for i, (key, archive) in enumerate(zip(keys, table.column("archive").to_pylist(), strict=True)):
            runs.setdefault(archive, []).append((key, i))
        order = [i for _, i in merged(list(runs.values()))]
        yield from table.take(pa.array(order)).combine_chunks().to_batches()

    # Ordered by file and offset, every run arrives in its own order.
    return (entries.select(*names).repartitionByRange(*KEY).sortWithinPartitions("archive", "offset")
            .mapInArrow(merge, INDEX))


def archive_pages(pages: DataFrame, folder: str, captured_at: Column) -> DataFrame:
    """Write the pages as WARC files and return their merged index, one row per page.

    ``pages`` needs page_id (unique), url and html; other columns are ignored. Null html is an
    empty payload. Of equal payloads of at least ``LEAST_REPEATED`` bytes, the one with the
    largest page_id is the response and the others revisit it. A page without a capture time has
    none in its record either, and comes first among those of its URL.
    """
    write_archives(pages, folder, captured_at)
    return merge_indexes(staged(read_archives(pages.sparkSession, folder), "archive-index"))
