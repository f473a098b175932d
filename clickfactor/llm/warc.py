"""Web archives (WARC 1.1) with a two-level capture index.

Pages are written as gzip-compressed records. Of pages with the same payload,
one holds it and the others are revisit records that refer to it. The index
sorts captures by URL key with the host reversed (``com,example,news)/a?b``)
into compressed blocks; a sparse directory holds the first key of each block.
A lookup searches the directory, reads one block, searches that, and then reads
only the record's range of the archive.

Null payloads count as empty, null URLs have the empty key. Repeated rows, and rows
with one id and URL but different payloads, are written as often as they occur, and each
is read back. Payloads may have any length. An empty table writes no archive.
"""

from __future__ import annotations

import gzip
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote, unquote, urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfactor.llm.storage import open_folder, prepare_workers, store
from clickfactor.session import work_dir

BLOCK_LINES = 3000  # captures in an index block: the directory has one row for each
BLOCKS_AT_ONCE = 10  # index blocks whose captures one task reads, about
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACES = "id string, url_key string, file string, offset long, length long"
DIRECTORY = "url_key string, id string, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that a domain's captures sort together."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url or ""
    if not host:
        return url or ""
    key = ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (parts.path or "/")
    return key + (f"?{parts.query}" if parts.query else "")


def _record(page_id: str, url: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:capture:{quote(page_id, safe='')}>"),
              ("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha1:{digest}")]
    if refers_to is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:capture:{quote(refers_to, safe='')}>")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """The fields of one compressed record, and its payload."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   revisit_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes archives into ``folder``; returns each capture's id, URL key, file, offset and length.

    Payloads of at least ``revisit_bytes`` are kept once, in the record of the largest id.
    """
    prepare_workers(pages.sparkSession)
    rows = pages.select(F.col(key).alias("id"), F.coalesce(url, F.lit("")).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    long = F.octet_length("html") >= revisit_bytes
    kept = store(rows.where(long).groupBy("digest").agg(F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1")
                 .select("digest", F.col("kept")), "warc-copies")
    marked = rows.join(kept, "digest", "left").select(
        F.col("id").cast("string"), "url", "html", "digest",
        F.when(F.col("id") != F.col("kept"), F.col("kept").cast("string")).alias("refers_to"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A name of its own for each attempt: the rows name the files of attempts that succeeded.
        files, root = open_folder(folder)
        out, name, offset = None, f"{uuid.uuid4().hex}.warc.gz", 0
        for frame in frames:
            places = []
            for r in frame.itertuples(index=False):
                refers_to = r.refers_to if isinstance(r.refers_to, str) else None
                page = r.id if isinstance(r.id, str) else ""
                data = _record(page, r.url, r.html.encode(), r.digest, refers_to, date)
                out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                out.write(data)
                places.append((page, url_key(r.url), name, offset, len(data)))
                offset += len(data)
            yield pd.DataFrame(places, columns=["id", "url_key", "file", "offset", "length"])
        if out:
            out.close()

    return store(marked.mapInPandas(write, PLACES), "warc-places")


def write_index(places: DataFrame, folder: str) -> DataFrame:
    """Writes sorted, compressed index blocks into ``folder``; returns their directory."""
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        out, name, offset, waiting = None, f"{uuid.uuid4().hex}.cdx.gz", 0, []

        def block(lines: list[tuple]) -> pd.DataFrame:
            nonlocal out, offset
            out = out or files.open_output_stream(f"{root}/{name}", compression=None)
            data = gzip.compress("\n".join(map(json.dumps, lines)).encode(), 6, mtime=0)
            out.write(data)
            offset += len(data)
            return pd.DataFrame([(*lines[0][:2], name, offset - len(data), len(data))],
                                columns=["url_key", "id", "file", "offset", "length"])

        for frame in frames:
            waiting += frame[["url_key", "id", "file", "offset", "length"]].astype(object).values.tolist()
            while len(waiting) >= BLOCK_LINES:
                yield block(waiting[:BLOCK_LINES])
                waiting = waiting[BLOCK_LINES:]
        if waiting:
            yield block(waiting)
        if out:
            out.close()

    ordered = places.repartitionByRange("url_key", "id").sortWithinPartitions("url_key", "id")
    return store(ordered.mapInPandas(write, DIRECTORY), "warc-directory")


def read_captures(wanted: DataFrame, folder: str, directory: DataFrame) -> DataFrame:
    """Looks up ``id`` and ``url`` in the index and reads the records.

    Returns ``id``, ``record_type``, ``refers_to``, the recorded ``digest`` and ``payload`` (none for revisits)
    of every capture with that id and URL, once. Captures that the index doesn't have are left out.
    """
    spark = wanted.sparkSession
    prepare_workers(spark)
    # One row for each BLOCK_LINES captures.
    shared = spark.sparkContext.broadcast([tuple(r) for r in directory.orderBy("url_key", "id").collect()])
    tasks = max(spark.sparkContext.defaultParallelism, len(shared.value) // BLOCKS_AT_ONCE)

    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        blocks, starts = shared.value, [b[:2] for b in shared.value]

        @lru_cache(maxsize=4)
        def lines(at: int) -> tuple[list, list]:
            _, _, name, offset, length = blocks[at]
            with files.open_input_file(f"{root}/{name}") as f:
                rows = [json.loads(x) for x in gzip.decompress(f.read_at(length, offset)).split(b"\n")]
            return [tuple(r[:2]) for r in rows], rows

        for frame in frames:
            found = []
            for page, key in sorted(zip(frame["id"], map(url_key, frame["url"]), strict=True), key=lambda x: x[::-1]):
                at = max(bisect_left(starts, (key, page)) - 1, 0)
                while at < len(starts) and starts[at] <= (key, page):  # equal entries may go on in the next block
                    keys, rows = lines(at)
                    found += [(page, *row[2:]) for row in rows[bisect_left(keys, (key, page)):bisect_right(keys, (key, page))]]
                    at += 1
            # In file order, so that each archive is opened once and read forwards.
            found.sort(key=lambda x: x[1:3])
            out, name, archive = [], None, None
            for page, file, offset, length in found:
                if file != name:
                    if archive:
                        archive.close()
                    name, archive = file, files.open_input_file(f"{root}/{file}")
                fields, payload = parse_record(archive.read_at(length, offset))
                refers_to = fields.get("WARC-Refers-To")
                out.append((page, fields["WARC-Type"], unquote(refers_to[13:-1]) if refers_to else None,
                            fields["WARC-Payload-Digest"].removeprefix("sha1:"), payload))
            if archive:
                archive.close()
            yield pd.DataFrame(out, columns=["id", "record_type", "refers_to", "digest", "payload"])

    asked = wanted.select(F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), F.coalesce("url", F.lit("")).alias("url"))
    # Ids and URLs are small, so Spark alone would give many archives to one task. Neighbouring URLs share index blocks.
    asked = asked.repartitionByRange(tasks, "url", "id").distinct().sortWithinPartitions("url", "id")
    return asked.mapInPandas(places, "id string, record_type string, refers_to string, digest string, payload binary")


def archive_round_trip(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Archives the pages and reads every capture back through the index.

    Size and digest are those of the full payload; for revisits, of the record they refer to.
    """
    folder = work_dir(pages.sparkSession, "warc")
    directory = write_index(write_archives(pages, folder, key, url, html), folder)
    captures = read_captures(pages.select(F.col(key).alias("id"), F.col(url).alias("url")), folder, directory)
    read = store(captures.select("id", "record_type", "refers_to", "digest", F.octet_length("payload").cast("long").alias("payload_bytes"),
                                 F.sha1("payload").alias("payload_digest")), "warc-read")
    kept = read.where("record_type = 'response'").select(
        F.col("id").alias("refers_to"), F.col("payload_bytes").alias("kept_bytes"), F.col("payload_digest").alias("digest")).distinct()
    full = read.join(kept, ["refers_to", "digest"], "left")
    revisit = F.col("record_type") == "revisit"
    kind = pages.schema[key].dataType
    return full.select(F.when(F.col("id") != "", F.col("id")).cast(kind).alias(key),
                       F.when(revisit, F.col("kept_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
                       F.when(revisit & F.col("kept_bytes").isNotNull(), F.col("digest")).when(~revisit, F.col("payload_digest")).alias("payload_digest"),
                       "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
