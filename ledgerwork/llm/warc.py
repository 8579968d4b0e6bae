"""WARC archives of web pages with a two-level capture index.

Pages are written as gzip members of WARC files, a repeated payload only once:
later copies are revisit records. Captures are indexed by reversed-host URL
key. The sorted keys lie in compressed blocks; each index file ends with the
directory of its blocks, and a short list names the index files with their key
ranges. A lookup finds the file, then the block, then the lines by binary
search and reads only those byte ranges, as it does for the records.

Archives and index lie in a folder all executors can reach, opened with
pyarrow's file systems. Names are new for each task attempt and only those of
finished attempts are listed, so a lost executor leaves no half record in use.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.settings import checkpointed

CAPTURED = "2026-01-01T00:00:00Z"
BLOCK_LINES = 1000
READ_TOGETHER = 8 << 20
# Fewer payloads than this can each make up more than one part in as many of
# all pages, which bounds the list of frequent payloads that every task gets.
MOST_COMMON = 1000
LOCATION = "key string, file string, offset long, length long"
PARTS = "first string, last string, file string, offset long, length long, archived long"


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder's or file's address."""
    uri = re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


@lru_cache(maxsize=16)
def _input(uri: str):
    system, path = opened(uri)
    return system.open_input_file(path)


def read_range(uri: str, offset: int, length: int) -> bytes:
    return _input(uri).read_at(length, offset)


def url_key(url: Column) -> Column:
    """Sort key of a URL: its host reversed, then its path and query. Null gives an empty key."""
    bare = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$|[\r\n\t]", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?]*", 0))
    reversed_host = F.array_join(F.reverse(F.split(F.regexp_replace(host, r":[0-9]+$", ""), r"\.")), ",")
    return F.when(bare == "", "").otherwise(F.concat(reversed_host, F.lit(")"), F.regexp_extract(bare, r"^[^/?]*(.*)$", 1)))


def payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: str | None, url: str | None, payload: bytes, first_id: str | None) -> bytes:
    """One WARC record; with ``first_id`` a revisit of that page's payload, which it leaves out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first_id is not None else http + payload
    name = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first_id is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
             f"WARC-Date: {CAPTURED}", f"WARC-Target-URI: {re.sub(r'[\r\n]', '', url or '')}",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if first_id is not None:
        lines += [f"WARC-Refers-To: <urn:page:{first_id}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed(raw: bytes) -> dict:
    """Fields and payload of one WARC record; of a revisit the payload's size and digest as stated."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(name: str) -> str | None:
        return name[10:-1] if name.startswith("<urn:page:") else None

    return {"page_id": page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "payload_bytes": size,
            "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": page(fields.get("WARC-Refers-To", "")),
            "html": payload.decode() if fields["WARC-Type"] == "response" else None}


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_revisit: int = 0) -> DataFrame:
    """Write a record per page to WARC files in ``folder``; returns (key, file, offset, length) of each.

    Of equal payloads with at least ``least_revisit`` bytes the page with the
    smallest id is written in full and the others refer to it. Rows that repeat this id are written in full
    too, as are pages without an id if no equal page has one. A null html is an empty payload.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"),
                        F.col(url_col).alias("url"), url_key(F.col(url_col)).alias("key"), html.alias("html"),
                        F.sha1(html.cast("binary")).alias("digest"))
    firsts = (rows.where(F.octet_length("html") >= least_revisit).groupBy("digest")
              .agg(F.min("order").alias("first"), F.count("*").alias("n")).where("n > 1").transform(checkpointed))
    common = F.col("n") * MOST_COMMON > pages.count()
    frequent = F.broadcast(firsts.where(common).select("digest", F.col("first").alias("known")))
    # Pages whose payload is frequent are resolved by then: a key of their own spreads them over tasks.
    wanted = F.when(F.col("known").isNull(), F.col("digest")).otherwise(F.concat_ws(" ", "digest", "id", "url"))
    first = F.coalesce("known", "first")
    revisits = first.isNotNull() & ~F.col("order").eqNullSafe(first)
    marked = (rows.join(frequent, "digest", "left").withColumn("wanted", wanted)
              .join(firsts.where(~common).select(F.col("digest").alias("wanted"), "first"), "wanted", "left")
              .select("id", "url", "key", "html", F.when(revisits, first.cast("string")).alias("first")))

    def write(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = opened(folder)
        uri, at, out = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for frame in frames:
            places = []
            for row in frame.itertuples(index=False):
                out = out or system.open_output_stream(f"{path}/{uri.rpartition('/')[2]}", compression=None)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                raw = packer.compress(record(row.id, row.url, row.html.encode(), row.first)) + packer.flush()
                out.write(raw)
                places.append((row.key, uri, at, len(raw)))
                at += len(raw)
            yield pd.DataFrame(places, columns=["key", "file", "offset", "length"])
        if out:
            out.close()

    opened(folder)[0].create_dir(opened(folder)[1])
    return marked.mapInPandas(write, LOCATION).transform(checkpointed)


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the capture index to ``folder``; returns one row per index file: its key range, directory and archived bytes.

    Captures are split by key and place, so even one URL with most captures spreads over files.
    """
    def write(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = opened(folder)
        uri, at, blocks, out, archived = f"{folder}/index-{uuid.uuid4().hex}.cdx", 0, [], None, 0
        for frame in frames:
            for k in range(0, len(frame), BLOCK_LINES):
                part = frame.iloc[k:k + BLOCK_LINES]
                out = out or system.open_output_stream(f"{path}/{uri.rpartition('/')[2]}", compression=None)
                raw = zlib.compress(json.dumps(part.to_numpy().tolist()).encode())
                out.write(raw)
                blocks.append((part["key"].iloc[0], part["key"].iloc[-1], at, len(raw)))
                at += len(raw)
                archived += int(part["length"].sum())
        if out:
            directory = zlib.compress(json.dumps(blocks).encode())
            out.write(directory)
            out.close()
            yield pd.DataFrame([(blocks[0][0], blocks[-1][1], uri, at, len(directory), archived)],
                               columns=["first", "last", "file", "offset", "length", "archived"])

    return (captures.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
            .mapInPandas(write, PARTS).transform(checkpointed))


@lru_cache(maxsize=64)
def _unpacked(uri: str, offset: int, length: int) -> list:
    return json.loads(zlib.decompress(read_range(uri, offset, length)))


def _spanning(ranges: list, lasts: list[str], key: str) -> Iterator:
    """Those of the sorted (first, last, ...) ranges that can hold ``key``."""
    for k in range(bisect.bisect_left(lasts, key), len(ranges)):
        if ranges[k][0] > key:
            return
        yield ranges[k]


def locate(parts: list, key: str) -> Iterator[tuple[str, str, int, int]]:
    """Places of a key's captures, by binary search through the list of files, a directory and blocks."""
    for _, _, uri, offset, length, _ in _spanning(parts, [p[1] for p in parts], key):
        directory = _unpacked(uri, offset, length)
        for _, _, at, size in _spanning(directory, [b[1] for b in directory], key):
            lines = _unpacked(uri, at, size)
            for k in range(bisect.bisect_left(lines, key, key=lambda line: line[0]), len(lines)):
                if lines[k][0] != key:
                    break
                yield tuple(lines[k])


def read_captures(urls: DataFrame, index: DataFrame, url_col: str = "url") -> DataFrame:
    """One row per capture of the given URLs, read from the archives through the index.

    The list of index files has a row per partition that wrote one, which bounds what every task gets.
    """
    parts = sorted(tuple(r) for r in index.collect())
    # The rows dealt out here are small but stand for much to read, so their number must not decide on the tasks.
    tasks = max(urls.sparkSession.sparkContext.defaultParallelism, sum(p[5] for p in parts) // READ_TOGETHER)
    keys = urls.select(url_key(F.col(url_col)).alias("key")).distinct().repartition(tasks, "key")

    def look(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for key in sorted(frame["key"]):
                for place in locate(parts, key):
                    found.append(place)
                    if len(found) == 10 * BLOCK_LINES:
                        yield pd.DataFrame(found, columns=["key", "file", "offset", "length"])
                        found = []
            yield pd.DataFrame(found, columns=["key", "file", "offset", "length"])

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for k in range(0, len(frame), BLOCK_LINES):
                yield pd.DataFrame([parsed(zlib.decompress(read_range(p.file, p.offset, p.length), 31))
                                    for p in frame.iloc[k:k + BLOCK_LINES].itertuples()])

    near = F.floor(F.col("offset") / READ_TOGETHER)
    return (keys.mapInPandas(look, LOCATION).repartition(tasks, "file", near).sortWithinPartitions("file", "offset")
            .mapInPandas(read, "page_id string, url string, payload_bytes long, payload_digest string, "
                               "record_type string, refers_to string, html string"))


def new_folder(spark: SparkSession, base: str) -> str:
    """Address of a folder that no other run uses, under ``base``."""
    return f"{base.rstrip('/')}/warc-{uuid.uuid4().hex}"
