"""Web archives: pages written as WARC records, read back, and indexed as capture histories.

A page whose payload was already captured is written as a short revisit record. Reading an archive
gives a run of captures sorted by URL key and time; the runs are then merged into one global order,
each task merging its range of keys with a loser tree.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.rows import stored
from salesmart.session import scratch_path

END = "\r\n\r\n"
LEAST_REVISIT = 100
PAGES_A_FILE = 2_000
CAPTURES_A_TASK = 100_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ORDER = ["url_key", "captured_at", "page"]
CAPTURE = ("run string, url_key string, captured_at string, page string, payload_bytes long, "
           "payload_digest string, record_type string, refers_to string")


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so a step replays one path."""

    def __init__(self, runs: list[list]):
        self.runs, self.at = runs, [0] * len(runs)
        self.losers = [0] * max(1, len(runs))
        self.winner = self._play(1) if runs else 0

    def _beats(self, a: int, b: int) -> bool:
        if self.at[a] == len(self.runs[a]):
            return False
        return self.at[b] == len(self.runs[b]) or (self.runs[a][self.at[a]], a) < (self.runs[b][self.at[b]], b)

    def _play(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        left, right = self._play(2 * node), self._play(2 * node + 1)
        won, self.losers[node] = (left, right) if self._beats(left, right) else (right, left)
        return won

    def __iter__(self) -> Iterator[tuple[int, int]]:
        """(run, position) of every element in merged order; equal elements keep the order of the runs."""
        for _ in range(sum(map(len, self.runs))):
            run = self.winner
            yield run, self.at[run]
            self.at[run] += 1
            node = (run + len(self.runs)) // 2
            while node:
                if self._beats(self.losers[node], run):
                    run, self.losers[node] = self.losers[node], run
                node //= 2
            self.winner = run


def url_key(url: str) -> str:
    """Sortable form of a URL: host labels from the top domain down, then path and query."""
    try:
        parts = urlsplit(url.strip())
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return url.lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}".lower()


def write_archives(pages: DataFrame, path: str, *, id: str, url: str, html: str, captured_at: Column) -> None:
    """Write one WARC record per page under ``path``, in gzip files of a bounded number of pages.

    Of pages with equal payloads of at least LEAST_REVISIT bytes, the one with the smallest id holds
    the payload and the others refer to it. Pages without an id are revisits if any page with one is.
    """
    rows = pages.select(
        F.col(id).alias("id"), F.coalesce(html, F.lit("")).alias("html"),
        F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20]", "%20").alias("url"),
        F.date_format(F.coalesce(captured_at, F.timestamp_seconds(F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
    ).withColumns({"bytes": F.octet_length("html"), "digest": F.sha2("html", 256)})
    copies = (rows.where(F.col("bytes") >= LEAST_REVISIT).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(copies, "digest", "left")
    revisit = F.coalesce(~F.col("id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    # The length of a revisited payload stays in its HTTP header.
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    more = F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), "first", F.lit(f">\r\nWARC-Profile: {PROFILE}")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "), "date", F.lit("\r\nWARC-Target-URI: "), "url",
        F.lit("\r\nWARC-Payload-Digest: sha256:"), "digest", F.coalesce(more, F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block), F.lit(END), block)
    (rows.select(record.alias("value")).write.option("maxRecordsPerFile", PAGES_A_FILE)
     .text(path, compression="gzip", lineSep=END))


def records_of(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of a WARC file, by their stated lengths."""
    at, end = 0, END.encode()
    while at < len(archive):
        head = archive.index(end, at)
        first, *lines = archive[at:head].decode("utf-8").split("\r\n")
        if not first.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines)
        start = head + len(end)
        at = start + int(fields["Content-Length"])
        yield fields, archive[start:at]
        at += len(end)


def capture_of(run: str, fields: dict[str, str], block: bytes) -> tuple:
    """The index entry of one record; a stored payload must match its digest."""
    http, payload = block.split(END.encode(), 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    length = int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)

    def page(field: str) -> str | None:
        return fields.get(field, "").removeprefix("<urn:page:").removesuffix(">") or None

    return (run, url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], page("WARC-Record-ID"), length, digest,
            fields["WARC-Type"], page("WARC-Refers-To"))


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Captures of the archives under ``path``, one sorted run for each archive."""
    columns = [c.split()[0] for c in CAPTURE.split(", ")]

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for name, content in zip(files["path"], files["content"]):
                captures = [capture_of(name, fields, block) for fields, block in records_of(gzip.decompress(content))]
                yield pd.DataFrame(captures, columns=columns).sort_values(ORDER, na_position="first")

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInPandas(index, CAPTURE)


def merge_runs(runs: DataFrame) -> DataFrame:
    """All captures in global order of URL key, time and page.

    Every task merges one range of keys. Ranges are cut by the whole order, so a URL with very many
    captures spans several tasks.
    """

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches, ignore_index=True)
        starts = np.flatnonzero(np.append(True, (rows["run"].to_numpy()[1:] != rows["run"].to_numpy()[:-1])))
        keys = list(zip(rows["url_key"], rows["captured_at"], rows["page"].fillna("")))
        parts = [keys[a:b] for a, b in zip(starts, [*starts[1:], len(keys)])]
        order = [starts[run] + at for run, at in LoserTree(parts)]
        yield rows.iloc[order]

    def guarded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = list(batches)
        return merge(iter(batches)) if sum(map(len, batches)) else iter(())

    tasks = 1 + runs.count() // CAPTURES_A_TASK
    return runs.repartitionByRange(tasks, *ORDER).sortWithinPartitions("run", *ORDER).mapInPandas(guarded, CAPTURE)


def archive_pages(pages: DataFrame, path: str | None = None, *, id: str = "page_id", url: str = "url", html: str = "html",
                  captured_at: Column | None = None) -> DataFrame:
    """Archive ``pages`` and return their capture history as the archives hold it, in order.

    Per page: id, payload_bytes, payload_digest (SHA-256), record_type (response or revisit),
    refers_to, url_key, captured_at. ``captured_at`` defaults to the Unix epoch. Null pages have
    empty payloads, null URLs an empty key. Repeated rows of the smallest id are all responses.
    An empty table gives an empty result.
    """
    path = path or scratch_path(pages.sparkSession, "archives")
    kind = pages.schema[id].dataType
    write_archives(pages, path, id=id, url=url, html=html, captured_at=captured_at if captured_at is not None
                   else F.timestamp_seconds(F.lit(0)))
    merged = merge_runs(stored(read_runs(pages.sparkSession, path)))
    return merged.select(F.col("page").cast(kind).alias(id), "payload_bytes", "payload_digest", "record_type",
                         F.col("refers_to").cast(kind).alias("refers_to"), "url_key",
                         F.to_timestamp("captured_at", "yyyy-MM-dd'T'HH:mm:ssX").alias("captured_at"))
