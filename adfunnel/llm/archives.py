"""Web archives packaged as ZIP files: written from page rows and read back by byte range.

Each archive stores two members uncompressed: ``archive/data.warc.gz``, one gzip
stream per WARC record, and ``indexes/index.cdxj``, one line per record with its
place in the first. Stored members can be read in place: the reader finds them
through the ZIP directory and fetches single records without extracting anything.
"""

from __future__ import annotations

import gzip
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.stages import Stage, table
from adfunnel.session import work_path

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_END, _END64, _LOCATOR64, _ENTRY = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02"
_RECORD = ("page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
           "refers_to long, payload binary")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a URI, or of an absolute local path."""
    return fs.FileSystem.from_uri(path)


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit that has only the payload's length and digest."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
        payload = b""
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}", "", ""]
    return "\r\n".join(lines).encode() + http + payload + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """Fields of one WARC record as written by ``warc_record``."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    ids = {name: fields.get(name, "").removeprefix("<urn:page:").removesuffix(">") for name in ("WARC-Record-ID", "WARC-Refers-To")}
    page = lambda name: int(ids[name]) if ids[name] else None
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": length,
            "refers_to": page("WARC-Refers-To"), "payload": body if fields["WARC-Type"] == "response" else None}


def stored_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Where each stored member's bytes begin and how many there are, from the central directory.

    ``file`` needs ``seek`` and ``read``. ZIP64 records are followed where a
    32-bit field is full. Raises ValueError when the file isn't a ZIP file.
    """
    def at(offset: int, length: int) -> bytes:
        file.seek(offset)
        return file.read(length)

    tail_at = max(0, size - 65557)  # the end record, behind a comment of at most 65,535 bytes
    tail = at(tail_at, size - tail_at)
    found = tail.rfind(_END)
    if found < 0:
        raise ValueError("no end of central directory: not a ZIP file")
    length, start = struct.unpack("<II", tail[found + 12:found + 20])
    locator = at(tail_at + found - 20, 20) if tail_at + found >= 20 else b""
    if locator[:4] == _LOCATOR64:
        record = at(struct.unpack("<Q", locator[8:16])[0], 56)
        if record[:4] != _END64:
            raise ValueError("the ZIP64 locator points nowhere")
        length, start = struct.unpack("<QQ", record[40:56])
    directory, out, i = at(start, length), {}, 0
    while directory[i:i + 4] == _ENTRY:
        method = struct.unpack("<H", directory[i + 10:i + 12])[0]
        packed, full = struct.unpack("<II", directory[i + 20:i + 28])
        name, extra, comment = struct.unpack("<HHH", directory[i + 28:i + 34])
        offset = struct.unpack("<I", directory[i + 42:i + 46])[0]
        j, stop = i + 46 + name, i + 46 + name + extra
        while j + 4 <= stop:
            kind, n = struct.unpack("<HH", directory[j:j + 4])
            if kind == 1:  # 64-bit values stand in order for the fields that are full
                wide = iter(struct.unpack(f"<{n // 8}Q", directory[j + 4:j + 4 + n // 8 * 8]))
                full, packed, offset = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, offset))
            j += 4 + n
        if method == 0:
            local = at(offset, 30)
            out[directory[i + 46:i + 46 + name].decode()] = (offset + 30 + sum(struct.unpack("<HH", local[26:30])), packed)
        i = stop + comment
    return out


def write_archives(pages: DataFrame, folder: str, max_records: int = 20_000, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html", least_revisit: int = 1000) -> DataFrame:
    """Write a record per row of ``pages`` to ZIP archives in ``folder``; returns (archive, records).

    Of records with equal payloads of at least ``least_revisit`` bytes, the one
    with the largest id holds the payload and the others refer to it. Repeated
    rows are records of their own; those of the largest id all hold the payload. A null
    payload is empty, and a record without an id never refers to another. Every attempt of a task writes files of its own name, and
    only those of the attempt that succeeded are returned. ``folder`` must be
    one that all executors reach.
    """
    payload = F.coalesce(F.encode(F.col(payload_col), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload")) \
        .withColumn("digest", F.sha1("payload"))
    large = rows.where(F.octet_length("payload") >= least_revisit).select("page_id", "digest")
    keepers = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = Stage(large.join(keepers, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inner = open_store(folder)
        store.create_dir(inner, recursive=True)
        records = (row for batch in batches for piece in range(0, batch.num_rows, 256)
                   for row in batch.slice(piece, 256).to_pylist())
        first = next(records, None)
        while first is not None:
            name, n, index, offset = f"{uuid.uuid4().hex}.wacz", 0, io.StringIO(), 0
            with store.open_output_stream(f"{inner}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(DATA, "w", force_zip64=True) as data:
                    while first is not None and n < max_records:
                        raw = gzip.compress(warc_record(first["page_id"], first["url"], first["payload"], first["digest"],
                                                        first["refers_to"], date), 6)
                        data.write(raw)
                        index.write(json.dumps({"page": first["page_id"], "offset": offset, "length": len(raw)}) + "\n")
                        offset, n, first = offset + len(raw), n + 1, next(records, None)
                archive.writestr(INDEX, index.getvalue())
            yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([n], pa.int64())], names=["archive", "records"])

    return rows.join(revisits.df, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, "archive string, records long")


def read_archives(archives: DataFrame, run_bytes: int = 4 << 20) -> DataFrame:
    """The records of the ZIP archives named in column ``archive``.

    Returns page_id, url, record_type, payload_digest, payload_bytes, refers_to
    and payload (null for a revisit). The archives' indexes are read first;
    then runs of neighbouring records, about ``run_bytes`` long, are dealt to as many tasks as their number calls for.
    """
    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, inner = open_store(path)
            with store.open_input_file(inner) as file:
                members = stored_members(file, file.size())
                start, (at, length) = members[DATA][0], members[INDEX]
                file.seek(at)
                lines = [json.loads(x) for x in file.read(length).splitlines()]
            runs: list[list[int]] = []
            for x in lines:
                if not runs or sum(runs[-1]) >= run_bytes:
                    runs.append([])
                    places = [start + x["offset"]] if len(runs) == 1 else [*places, start + x["offset"]]
                runs[-1].append(x["length"])
            if runs:
                yield pa.record_batch([pa.array([path] * len(runs)), pa.array(places, pa.int64()),
                                       pa.array(runs, pa.list_(pa.int64()))], names=["archive", "at", "lengths"])

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            store, inner = open_store(row["archive"])
            with store.open_input_file(inner) as file:
                file.seek(row["at"])
                out = [parse_record(gzip.decompress(file.read(n))) for n in row["lengths"]]
            columns = {k: [x[k] for x in out] for k in out[0]}
            kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}
            yield pa.record_batch([pa.array(v, kinds.get(k, pa.string())) for k, v in columns.items()], names=list(columns))

    runs = Stage(archives.select("archive").mapInArrow(locate, "archive string, at long, lengths array<long>"), "record-runs").df
    return runs.repartition(1 + runs.count() // 4, "archive", "at").mapInArrow(fetch, _RECORD)


def archived_pages(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Archive every page, read the archives back and report each record's payload and kind."""
    folder = folder or work_path(spark, "llm", "archives", fresh=True)
    written = Stage(write_archives(table(spark, base, "pages"), folder), "archive-list")
    return read_archives(written.df).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
