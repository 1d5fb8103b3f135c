"""Write web pages to archives packaged as ZIP files, and read single records back from them."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.session import materialize, work_path

DATA_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.jsonl"
# Payloads shorter than this are always stored, however often they repeat.
MIN_REVISIT_BYTES = 0
PAGES_PER_ARCHIVE = 20_000
_DATE = "2000-01-01T00:00:00Z"
_MAX32, _MAX16 = 0xFFFFFFFF, 0xFFFF


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit that keeps only the payload's size and digest."""
    kind = "response" if refers_to is None else "revisit"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    # White space would end a header line, so a URL is written with it escaped.
    target = "".join(c if c > " " and c != "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    name = "" if page_id is None else page_id
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {_DATE}",
             f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record and, for a response, its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    page = lambda name: int(x) if (x := fields.get(name, "")[len("<urn:page:"):-1]) else None
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its size and digest")
    return {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": kind,
            "payload_bytes": size, "payload_digest": digest, "refers_to": page("WARC-Refers-To"),
            "payload": payload if kind == "response" else None}


class ZipWriter:
    """Writes stored members one after another to a stream that can't be rewound.

    Sizes and checksums follow each member's data; all numbers use the ZIP64 form, so archives and
    members may pass 4 GiB.
    """

    def __init__(self, out):
        self.out, self.at, self.members = out, 0, []

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def begin(self, name: str) -> None:
        self.name, self.start, self.crc, self.size = name.encode(), self.at, 0, 0
        extra = struct.pack("<HHQQ", 1, 16, 0, 0)
        self._write(struct.pack("<4sHHHHHIIIHH", b"PK\3\4", 45, 8, 0, 0, 33, 0, _MAX32, _MAX32, len(self.name), len(extra))
                    + self.name + extra)

    def add(self, data: bytes) -> int:
        """Append to the open member; returns where in it the data starts."""
        self.crc, place = zlib.crc32(data, self.crc), self.size
        self.size += len(data)
        self._write(data)
        return place

    def end(self) -> None:
        self._write(struct.pack("<4sIQQ", b"PK\7\x08", self.crc, self.size, self.size))
        self.members.append((self.name, self.start, self.crc, self.size))

    def close(self) -> None:
        begin = self.at
        for name, start, crc, size in self.members:
            extra = struct.pack("<HHQQQ", 1, 24, size, size, start)
            self._write(struct.pack("<4sHHHHHHIIIHHHHHII", b"PK\1\2", 45, 45, 8, 0, 0, 33, crc, _MAX32, _MAX32,
                                    len(name), len(extra), 0, 0, 0, 0, _MAX32) + name + extra)
        size, n = self.at - begin, len(self.members)
        end = self.at
        self._write(struct.pack("<4sQHHIIQQQQ", b"PK\6\6", 44, 45, 45, 0, 0, n, n, size, begin))
        self._write(struct.pack("<4sIQI", b"PK\6\7", 0, end, 1))
        self._write(struct.pack("<4sHHHHIIH", b"PK\5\6", 0, 0, _MAX16, _MAX16, _MAX32, _MAX32, 0))


def read_at(source, start: int, size: int) -> bytes:
    source.seek(start)
    data = source.read(size)
    if len(data) != size:
        raise ValueError("the archive ends too early")
    return data


def stored_members(source, size: int) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member lies: name to start and length, from the central directory.

    Reads the end of the archive, its directory and the members' short headers, never their data.
    """
    tail_at = max(0, size - 22 - _MAX16)
    tail = read_at(source, tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20:end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\5\6", 0, end)  # these bytes were part of the comment
    if end < 0:
        raise ValueError("this isn't a ZIP archive")
    count, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    if _MAX16 == count or _MAX32 in (length, start):
        magic, _, record, _ = struct.unpack("<4sIQI", read_at(source, tail_at + end - 20, 20))
        if magic != b"PK\6\7":
            raise ValueError("the archive's ZIP64 directory is missing")
        count, length, start = struct.unpack("<QQQ", read_at(source, record, 56)[32:56])
    directory, at, members = read_at(source, start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, full, n_name, n_extra, n_comment = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        local, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            tag, n = struct.unpack("<HH", extra[:4])
            if tag == 1:  # 64-bit values, only of the fields that are full
                values = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                full = next(values) if full == _MAX32 else full
                packed = next(values) if packed == _MAX32 else packed
                local = next(values) if local == _MAX32 else local
            extra = extra[4 + n:]
        if method == 0:
            names, extras = struct.unpack("<HH", read_at(source, local + 26, 4))
            members[name] = (local + 30 + names + extras, packed)
        at += 46 + n_name + n_extra + n_comment
    return members


def with_first_holder(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to``: the largest page_id with the same payload, null where that is the row's own.

    Repeats are counted on digests alone, and only payloads that do repeat are joined back. Their list
    is written first, so Spark can split the pages of a payload that very many of them share.
    """
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    keyed = pages.withColumn("__digest", digest)
    long_enough = F.octet_length(F.coalesce("html", F.lit(""))) >= min_bytes
    holders = (keyed.where(long_enough).groupBy("__digest")
               .agg(F.max("page_id").alias("__holder"), F.count(F.lit(1)).alias("__n")).where("__n > 1").drop("__n"))
    holders = materialize(holders, "payload-holders")
    own = F.col("page_id").eqNullSafe(F.col("__holder"))
    return (keyed.join(holders, "__digest", "left")
            .withColumn("refers_to", F.when(~own, F.col("__holder"))).drop("__digest", "__holder"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write every page as a WARC record; returns the written ``archive`` paths with ``n_records``.

    ``pages`` has ``page_id``, ``url`` and ``html`` (null: an empty payload). Of equal payloads of at
    least ``min_bytes`` bytes the one with the largest page_id is stored and the others revisit it;
    rows that repeat that page_id are stored as well. Each task writes archives of its own under
    fresh names in ``folder``, which all executors must reach; those of failed attempts are in
    ``folder`` too, but not in the result.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        files.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"], strict=True))
        row = next(rows, None)
        while row is not None:
            path, index = f"{root}/{uuid.uuid4().hex}.wacz", []
            with files.open_output_stream(path) as out:
                archive = ZipWriter(out)
                archive.begin(DATA_MEMBER)
                while row is not None and len(index) < PAGES_PER_ARCHIVE:
                    page_id, url, html, refers_to = row
                    known = lambda x: None if pd.isna(x) else int(x)
                    record = gzip.compress(warc_record(known(page_id), url, (html or "").encode("utf-8", "surrogatepass"), known(refers_to)), 1, mtime=0)
                    index.append(json.dumps({"offset": archive.add(record), "length": len(record)}))
                    row = next(rows, None)
                archive.end()
                archive.begin(INDEX_MEMBER)
                archive.add("\n".join(index).encode())
                archive.end()
                archive.close()
            yield pd.DataFrame({"archive": [path], "n_records": [len(index)]})

    # Ids as nullable numbers keep all 64 bits on their way through pandas.
    chosen = with_first_holder(pages.select("page_id", "url", "html"), min_bytes).select(
        F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string"))
    spark = pages.sparkSession
    listing = work_path(spark, "archive-list")
    chosen.mapInPandas(write, "archive string, n_records bigint").write.parquet(listing)
    return spark.read.parquet(listing).withColumn("folder", F.lit(folder))


RECORD = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary"


def read_archives(archives: DataFrame, records_per_task: int = 2000) -> DataFrame:
    """All records of the packaged archives listed in ``archives``, as ``write_archives`` returns it.

    A first pass reads only directories and indexes and lists the records' places in runs; then each
    task reads its runs by range. Nothing is unpacked to disk. The payload of a revisit is null.
    """
    def files_of(folder: str):
        return fs.FileSystem.from_uri(folder)[0] if "://" in folder or folder.startswith("file:") else fs.LocalFileSystem()

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, folder in zip(batch["archive"], batch["folder"], strict=True):
                with files_of(folder).open_input_file(archive) as source:
                    members = stored_members(source, source.size())
                    begin = members[DATA_MEMBER][0]
                    entries = [json.loads(x) for x in read_at(source, *members[INDEX_MEMBER]).splitlines()]
                parts = [entries[k:k + records_per_task] for k in range(0, len(entries), records_per_task)]
                yield pd.DataFrame({"archive": archive, "folder": folder, "offsets": [[begin + e["offset"] for e in p] for p in parts],
                                    "lengths": [[e["length"] for e in p] for p in parts]})

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in batch.itertuples():
                with files_of(run.folder).open_input_file(run.archive) as source:
                    for k in range(0, len(run.offsets), 200):
                        found = [parse_record(gzip.decompress(read_at(source, int(a), int(n))))
                                 for a, n in zip(run.offsets[k:k + 200], run.lengths[k:k + 200], strict=True)]
                        yield pd.DataFrame(found).astype({"page_id": "Int64", "refers_to": "Int64"})

    runs = archives.select("archive", "folder").mapInPandas(
        places, "archive string, folder string, offsets array<bigint>, lengths array<bigint>")
    # The runs are few small rows; without a number Spark would merge them into one task.
    tasks = archives.agg(F.sum(F.ceil(F.col("n_records") / records_per_task))).first()[0] or 1
    return runs.repartition(int(tasks), "archive", F.get("offsets", F.lit(0))).mapInPandas(records, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page under the session's checkpoint folder and list the records read back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    archives = write_archives(pages, work_path(spark, "web-archives"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
