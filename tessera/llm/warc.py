"""WARC archives as a Spark data source.

Reads archives of any crawler, plain or compressed, and those that this module writes. The latter are
split for reading and let readers step over records they don't want; other archives are one partition each.
"""

from __future__ import annotations

import gzip
import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, StringStartsWith,
    WriterCommitMessage)

from tessera.session import ship_package

COLUMNS = ("record_id string, record_type string, target_uri string, payload_digest string, payload_bytes bigint, "
           "refers_to string, payload binary")
#: The WARC header that holds each column; what is read before any payload.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Archives are split for reading at members, into partitions of about this many bytes.
SPLIT_BYTES = 64 << 20
#: Compressed bytes that are read ahead to find the headers of a record.
HEAD_BYTES = 4096
#: Archives of this module, which only count once a list names them.
OWN_ARCHIVE = re.compile(r"(^|/)part-[0-9a-f]{32}\.warc\.gz$")


def open_folder(path: str):
    """The file system of a path on any storage that Arrow knows, and the path within it."""
    from pyarrow.fs import FileSystem

    path = re.sub(r"^file:/+", "/", path)
    return FileSystem.from_uri(path) if "://" in path else (FileSystem.from_uri("file://" + path)[0], path)


def clean(value: str) -> str:
    """A header value without line breaks, which would start a new header."""
    return re.sub(r"[\r\n]+", " ", value)


def member(record: bytes) -> bytes:
    """A record as its own gzip member, whose extra field ``ts`` holds the member's length.

    The field lets readers step over the rest of a record; other tools ignore it.
    """
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    size = 10 + 2 + 12 + len(body) + 8
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<HccHQ", 12, b"t", b"s", 8, size)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def record(row) -> bytes:
    """One response or revisit record; a revisit has the response's HTTP headers alone."""
    payload = bytes(row["payload"] or b"")
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    lines = ["WARC/1.1"]
    for column, header in HEADERS.items():
        if row[column] is not None:
            lines.append(f"{header}: {clean(row[column])}")
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
        payload = b""
    lines += ["WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def header_fields(head: bytes) -> dict[str, str]:
    """Headers by lower-case name, without the first line; indented lines continue the one before."""
    text = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace"))
    pairs = (line.partition(":") for line in re.split(r"\r?\n", text)[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def column_values(fields: dict[str, str]) -> dict[str, str | None]:
    """The columns that headers hold; some crawlers put the address in angle brackets."""
    values = {column: fields.get(header.lower()) for column, header in HEADERS.items()}
    if values["target_uri"]:
        values["target_uri"] = re.sub(r"^<(.*)>$", r"\1", values["target_uri"])
    return values


def read_head(stream, most: int | None = None) -> bytes:
    """The lines up to the next empty one, which is included, and at most ``most`` bytes."""
    lines, size = [], 0
    while most is None or size < most:
        line = stream.readline() if most is None else stream.readline(most - size)
        if not line:
            raise EOFError("the archive ends within a record")
        lines.append(line)
        size += len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def next_record(stream) -> dict[str, str] | None:
    """Headers of the record that follows; None at the end of the archive."""
    while (line := stream.readline()) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    return header_fields(line + read_head(stream))


def skip(stream, size: int) -> None:
    """Step over bytes that must be there."""
    if size > 0:
        stream.seek(size - 1, io.SEEK_CUR)
        take(stream, 1)


def take(stream, size: int) -> bytes:
    """Exactly ``size`` bytes."""
    found = stream.read(size)
    if len(found) < size:
        raise EOFError("the archive ends within a record")
    return found


def unchunked(body: bytes) -> bytes:
    """A body without the marks of a chunked transfer; one that has none stays as it is."""
    parts, at = [], 0
    while mark := re.compile(rb"([0-9A-Fa-f]+)[ \t]*(;[^\r\n]*)?\r\n").match(body, at):
        size = int(mark[1], 16)
        if size == 0:
            return b"".join(parts)
        parts.append(body[mark.end():mark.end() + size])
        at = mark.end() + size + 2
    return b"".join(parts) if parts and at >= len(body) else body


@dataclass
class Written(WriterCommitMessage):
    """The archive that a task finished."""

    name: str | None


@dataclass
class Span(InputPartition):
    """Part of an archive: the records that begin from ``start`` until before ``end``, or all without an end."""

    path: str
    start: int = 0
    end: int | None = None


class WarcWriter(DataSourceWriter):
    """Each task writes one archive; those of finished tasks are listed when the whole write ends.

    A repeated or lost task leaves an archive that no list names, so records never count twice.
    """

    def __init__(self, path: str):
        self.path = path

    def write(self, rows: Iterator) -> Written:
        files, folder = open_folder(self.path)
        files.create_dir(folder, recursive=True)
        name, out = f"part-{uuid.uuid4().hex}.warc.gz", None
        ends = []
        for row in rows:
            out = out or files.open_output_stream(f"{folder}/{name}", compression=None)
            out.write(member(record(row)))
            if out.tell() - (ends[-1] if ends else 0) >= SPLIT_BYTES:
                ends.append(out.tell())
        if out is None:
            return Written(None)
        ends.append(out.tell())
        out.close()
        return Written(" ".join([name, *map(str, ends)]))

    def commit(self, messages: list[Written | None]) -> None:
        files, folder = open_folder(self.path)
        files.create_dir(folder, recursive=True)
        names = sorted(m.name for m in messages if m and m.name)
        with files.open_output_stream(f"{folder}/archives-{uuid.uuid4().hex}.list") as out:
            out.write("".join(f"{n}\n" for n in names).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Archives of a failed write stay unlisted."""


class WarcReader(DataSourceReader):
    """Reads headers first; payloads are only decoded for records that pass every header filter."""

    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload
        self.wanted: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if getattr(f, "attribute", None) and len(f.attribute) == 1 else None
            if column in HEADERS and isinstance(f, EqualTo):
                self.wanted.append(("is", column, (f.value,)))
            elif column in HEADERS and isinstance(f, In):
                self.wanted.append(("is", column, tuple(f.value)))
            elif column in HEADERS and isinstance(f, StringStartsWith):
                self.wanted.append(("starts", column, (f.value,)))
            else:
                yield f

    def partitions(self) -> list[Span]:
        from pyarrow.fs import FileSelector, FileType

        files, folder = open_folder(self.path)
        if files.get_file_info(folder).type == FileType.File:
            return [Span(folder)]
        found = []
        for info in files.get_file_info(FileSelector(folder)):
            if info.path.endswith(".list"):
                with files.open_input_stream(info.path) as listed:
                    for line in listed.read().decode().splitlines():
                        name, *ends = line.split(" ")
                        ends = list(map(int, ends))
                        found += [Span(f"{folder}/{name}", a, b) for a, b in zip([0, *ends], ends)]
            elif info.path.endswith((".warc", ".warc.gz")) and not OWN_ARCHIVE.search(info.path):
                found.append(Span(info.path))
        return found or [Span("")]

    def passes(self, values: dict) -> bool:
        for how, column, options in self.wanted:
            value = values[column]
            if value is None or not (value in options if how == "is" else value.startswith(options[0])):
                return False
        return True

    def read(self, span: Span) -> Iterator[tuple]:
        if not span.path:
            return
        files, _ = open_folder(self.path)
        with files.open_input_file(span.path) as archive:
            if span.end is not None:
                yield from self.members(archive, span)
            else:
                stream = gzip.GzipFile(fileobj=archive) if span.path.endswith(".gz") else io.BufferedReader(archive)
                yield from self.records(stream)

    def row(self, values: dict, length: int, payload: bytes | None) -> tuple:
        row = (values["record_id"], values["record_type"], values["target_uri"], values["payload_digest"], length,
               values["refers_to"])
        return (*row, payload) if self.with_payload else row

    def records(self, stream) -> Iterator[tuple]:
        """Records of any archive in their order; one that breaks off raises an error."""
        while (fields := next_record(stream)) is not None:
            left, values = int(fields["content-length"]), column_values(fields)
            if not self.passes(values):
                skip(stream, left)
                continue
            http = {}
            if fields.get("content-type", "").lower().startswith("application/http"):
                head = read_head(stream, left)
                http, left = header_fields(head), left - len(head)
            revisit = values["record_type"] == "revisit"
            chunked = "chunked" in http.get("transfer-encoding", "").lower()
            payload, length = None, left
            if not revisit and (self.with_payload or chunked):
                payload = take(stream, left)
                if chunked:
                    payload = unchunked(payload)
                length = len(payload)
            else:
                skip(stream, left)
            if revisit:
                stated = http.get("content-length", "")
                length = int(stated) if stated.isdecimal() else None
            yield self.row(values, length, payload)

    def members(self, archive, span: Span) -> Iterator[tuple]:
        """Records of an archive of this module, whose members state their lengths."""
        at = span.start
        while at < span.end:
            archive.seek(at)
            packed = take(archive, min(HEAD_BYTES, span.end - at))
            (size,) = struct.unpack_from("<Q", packed, 16)
            unpacker = zlib.decompressobj(31)
            plain = unpacker.decompress(packed, HEAD_BYTES)
            while plain.count(b"\r\n\r\n") < 2:  # headers longer than usual
                more = unpacker.unconsumed_tail
                if not more:
                    packed += (more := take(archive, min(HEAD_BYTES, span.end - at - len(packed)) or 1))
                plain += unpacker.decompress(more, HEAD_BYTES)
            head, http, rest = plain.split(b"\r\n\r\n", 2)
            values = column_values(header_fields(head))
            if self.passes(values):
                length = int(header_fields(http)["content-length"])
                payload = None
                if self.with_payload and values["record_type"] == "response":
                    parts = [rest, unpacker.decompress(unpacker.unconsumed_tail)]
                    if size > len(packed):
                        parts.append(unpacker.decompress(take(archive, size - len(packed))))
                    payload = b"".join(parts)[:length]
                yield self.row(values, length, payload)
            at += size


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")`` over an archive or a folder of them.

    Every record is a row, those of types such as ``warcinfo``, ``request`` and ``metadata`` included. The
    payload is what follows the HTTP headers, or the whole block of a record without them; a revisit
    has none, and its ``payload_bytes`` is what its HTTP headers state. Chunked transfers are joined;
    compressed content stays as it was sent. An archive that breaks off raises an error.

    With option ``payload`` set to ``false`` the column ``payload`` is left out and no payload
    is ever decoded. Filters on the columns in HEADERS are checked before payloads are decoded
    when ``spark.sql.python.filterPushdown.enabled`` is on.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    @property
    def with_payload(self) -> bool:
        return str(self.options.get("payload", "true")).lower() != "false"

    def schema(self) -> str:
        return COLUMNS if self.with_payload else COLUMNS.removesuffix(", payload binary")

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.with_payload)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session, with its filters."""
    ship_package(spark)
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def record_id(page_id) -> F.Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Archive one record per page, its payload the html in UTF-8 (null: empty).

    Of pages whose payloads are equal and have at least ``least_bytes`` bytes, the one with the
    smallest page_id is a response and the others revisit it; all smaller payloads are
    responses. Pages without a page_id are responses under an id of their payload's digest;
    rows that repeat both page_id and payload are all responses, or all revisit the same page. An
    empty table gives no records; other columns are not written.
    """
    register(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").alias("target_uri"), payload.alias("payload"))
    hashed = rows.select("page_id", F.octet_length("payload").alias("n"), F.sha2("payload", 256).alias("content"))
    large = hashed.where((F.col("n") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "content")
    firsts = (large.groupBy("content").agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
              .where("pages > 1").drop("pages"))
    revisits = (large.join(firsts, "content").where("page_id > first")
                .select(F.col("page_id").alias("later"), F.col("content").alias("same"), "first").distinct())
    joined = rows.join(revisits, (F.col("page_id") == F.col("later")) & (F.sha2("payload", 256) == F.col("same")), "left")
    digest = F.sha1("payload")
    (joined.select(
        F.coalesce(record_id(F.col("page_id")), F.concat(F.lit("<urn:sha1:"), digest, F.lit(">"))).alias("record_id"),
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"), "target_uri",
        F.concat(F.lit("sha1:"), base32(digest)).alias("payload_digest"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"), record_id(F.col("first")).alias("refers_to"),
        F.when(F.col("first").isNull(), F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(path))


def base32(hex_digest) -> F.Column:
    """A SHA-1 in hexadecimal as upper-case base32, which has a digit for every five bits."""
    letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    parts = [F.lpad(F.conv(F.substring(hex_digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), *letters)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive, or of a folder of them, with its payload; an empty folder gives no rows."""
    register(spark)
    return spark.read.format("warc").load(path)
