"""Web archives (WARC files) as a Spark data source.

``df.write.format("warc")`` stores records as HTTP responses, one file per task
and gigabyte.  The names of a job's files are published together once all its
tasks have ended, so a failed or repeated task leaves nothing that is read.
``read_warc`` plans files as partitions, reads the headers of a record first
and steps over its payload where a filter on the headers rejects the record or
no column needs the payload.

A payload that several records share is stored once: ``with_revisits`` picks the
record that keeps it, and the others refer to that one.
"""

import base64
import gzip
import io
import operator
import re
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    IsNotNull,
    LessThan,
    LessThanOrEqual,
    StringContains,
    StringEndsWith,
    StringStartsWith,
    WriterCommitMessage,
)

SCHEMA = ("record_id string, record_type string, target_uri string, recorded_at string, refers_to string, "
          "payload_digest string, content_length long, payload_length long, payload binary")
LEAST_SHARED = 1000
FILE_BYTES = 1 << 30
PARTITION_BYTES = 32 << 20
#: Names the files of all finished jobs, one per line.
LISTING = "_committed"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Columns and the headers they are read from.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "recorded_at": "WARC-Date", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
           "content_length": "Content-Length"}
TESTS = {EqualTo: operator.eq, GreaterThan: operator.gt, GreaterThanOrEqual: operator.ge, LessThan: operator.lt,
         LessThanOrEqual: operator.le, In: lambda value, wanted: value in wanted, StringStartsWith: str.startswith,
         StringEndsWith: str.endswith, StringContains: operator.contains}


def _head(first, fields):
    """A header block: control characters are percent-encoded, fields without a value left out."""
    lines = [first] + [f"{name}: {re.sub('[\x00-\x1f\x7f]', lambda m: quote(m[0]), str(value))}"
                       for name, value in fields.items() if value is not None]
    return ("\r\n".join(lines) + "\r\n\r\n").encode("utf-8", "surrogatepass")


def _fields(stream):
    """The header fields up to the next empty line, with names in lower case; a folded line continues its field."""
    found, name = {}, None
    while (line := stream.readline().rstrip(b"\r\n")):
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and name:
            found[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            found[name] = value.strip()
    return found


def _encoded(row):
    """One record in bytes; a revisit has the headers of its payload only."""
    payload = row["payload"] or b""
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    revisit = row["record_type"] == "revisit"
    block = http if revisit else http + payload
    digest = row["payload_digest"]
    fields = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": row["recorded_at"], "WARC-Target-URI": row["target_uri"],
        "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>", "WARC-Profile": PROFILE if revisit else None,
        "WARC-Payload-Digest": digest and "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return _head("WARC/1.1", fields) + block + b"\r\n\r\n"


class _Files(WriterCommitMessage):
    def __init__(self, names):
        self.names = names


class WarcWriter(DataSourceWriter):
    def __init__(self, location, compressed, replace):
        self.location, self.compressed, self.replace = location, compressed, replace

    def write(self, rows):
        files, root = FileSystem.from_uri(self.location)
        files.create_dir(root)
        names, stream = [], None
        try:
            for row in rows:
                if stream is None:
                    names.append(f"{uuid.uuid4().hex}.warc{'.gz' if self.compressed else ''}")
                    stream = files.open_output_stream(f"{root}/{names[-1]}", compression=None)
                record = _encoded(row)
                # Every record is a gzip member of its own, as readers of archives expect.
                stream.write(gzip.compress(record, 6) if self.compressed else record)
                if stream.tell() >= FILE_BYTES:
                    stream.close()
                    stream = None
        finally:
            if stream is not None:
                stream.close()
        return _Files(names)

    def commit(self, messages):
        files, root = FileSystem.from_uri(self.location)
        files.create_dir(root)
        names = [name for message in messages if message for name in message.names]
        if not self.replace:
            names = (_listed(files, root) or []) + names
        draft = f"{root}/{LISTING}.{uuid.uuid4().hex}"
        with files.open_output_stream(draft) as stream:
            stream.write("".join(f"{name}\n" for name in names).encode())
        files.move(draft, f"{root}/{LISTING}")


def _listed(files, root):
    """Names of the files that finished jobs have written; none if there is no listing."""
    if files.get_file_info(f"{root}/{LISTING}").type == FileType.NotFound:
        return None
    with files.open_input_stream(f"{root}/{LISTING}") as stream:
        return stream.read().decode().split()


class WarcReader(DataSourceReader):
    def __init__(self, location, columns, partition_bytes):
        self.location, self.columns, self.partition_bytes, self.tests = location, columns, partition_bytes, []

    def pushFilters(self, filters):
        for item in filters:
            column = item.attribute[0] if getattr(item, "attribute", None) and len(item.attribute) == 1 else None
            if column in HEADERS and type(item) is IsNotNull:
                self.tests.append((column, lambda value, _: True, None))
            elif column in HEADERS and type(item) in TESTS:
                self.tests.append((column, TESTS[type(item)], item.value))
            else:
                yield item

    def partitions(self):
        files, root = FileSystem.from_uri(self.location)
        names = _listed(files, root)
        if names is None:
            found = [x for x in files.get_file_info(FileSelector(root, recursive=True))
                     if re.search(r"\.warc(\.gz)?$", x.path)]
        else:
            found = files.get_file_info([f"{root}/{name}" for name in names])
        groups, size = [[]], 0
        for info in sorted(found, key=lambda x: x.path):
            if groups[-1] and size + info.size > self.partition_bytes:
                groups.append([])
                size = 0
            groups[-1].append(info.path)
            size += info.size
        return [InputPartition(paths) for paths in groups]

    def read(self, partition):
        files, _ = FileSystem.from_uri(self.location)
        for path in partition.value:
            with files.open_input_file(path) as source:
                stream = gzip.GzipFile(fileobj=source) if path.endswith(".gz") else io.BufferedReader(source, 1 << 18)
                yield from self._records(stream)

    def _records(self, stream):
        payload_wanted = bool({"payload", "payload_length"} & set(self.columns))
        while (version := stream.readline()):
            if not version.strip():
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
            fields = _fields(stream)
            row = {column: fields.get(name.lower()) for column, name in HEADERS.items()}
            row["record_id"], row["refers_to"] = (x and x.strip("<>") for x in (row["record_id"], row["refers_to"]))
            row["payload_digest"] = _plain_digest(row["payload_digest"])
            length = row["content_length"] = int(row["content_length"])
            passes = all(row[column] is not None and test(row[column], value) for column, test, value in self.tests)
            if not passes or not payload_wanted:
                stream.seek(length, io.SEEK_CUR)
            elif "http" not in fields.get("content-type", "") or not length:
                row["payload"] = stream.read(length) if "payload" in self.columns else stream.seek(length, io.SEEK_CUR) and None
                row["payload_length"] = length
            else:
                self._read_http(stream, row, length)
            if passes:
                yield tuple(row.get(column) for column in self.columns)

    def _read_http(self, stream, row, length):
        """Take the payload from an HTTP response; a revisit has none but declares its length."""
        start = stream.tell()
        stream.readline()
        declared = _fields(stream).get("content-length")
        rest = length - (stream.tell() - start)
        if row["record_type"] == "revisit":
            row["payload_length"] = int(declared) if declared and declared.isdigit() else None
            stream.seek(rest, io.SEEK_CUR)
            return
        row["payload_length"] = rest
        if "payload" in self.columns:
            row["payload"] = stream.read(rest)
        else:
            stream.seek(rest, io.SEEK_CUR)


def _plain_digest(value):
    """A SHA-1 digest in lower-case hexadecimal digits; other digests as they are."""
    kind, _, digits = (value or "").partition(":")
    if kind.lower() != "sha1":
        return value
    return base64.b32decode(digits.upper()).hex() if len(digits) == 32 else digits.lower()


class WarcSource(DataSource):
    """Options: ``path``, ``compression`` (``gzip`` or none) and ``partitionBytes``."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options["path"], schema.names, int(self.options.get("partitionBytes", PARTITION_BYTES)))

    def writer(self, schema, overwrite):
        return WarcWriter(self.options["path"], self.options.get("compression") == "gzip", overwrite)


def write_warc(records: DataFrame, location: str, compression: str = "none", mode: str = "append") -> None:
    """Write records with the columns of ``SCHEMA`` but the two lengths.

    Rows of type ``revisit`` are written without their payload.  A null payload is empty.
    """
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode(mode).option("compression", compression).save(location)


def read_warc(spark: SparkSession, location: str, *columns: str) -> DataFrame:
    """The records of a folder of archives, written by ``write_warc`` or not.

    Name the ``columns`` to be read: without ``payload`` and ``payload_length``
    only headers are parsed.  Filters on header columns are checked before a
    payload is read; the session's setting for that is turned on.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    kinds = dict(column.split() for column in SCHEMA.split(", "))
    wanted = ", ".join(f"{column} {kinds[column]}" for column in columns or kinds)
    return spark.read.format("warc").schema(wanted).load(location)


def with_revisits(records: DataFrame, least_bytes: int = LEAST_SHARED) -> DataFrame:
    """``records(number, payload, ...)`` with ``payload_digest``, ``record_type`` and ``refers_to``, a number.

    Of the records with one payload of ``least_bytes`` or more, that with the
    largest number is a response and the others revisit it.  Rows that repeat
    that number, and rows without a number, are responses too.  A null payload is empty.
    """
    payload = F.coalesce("payload", F.lit(b""))
    records = records.withColumn("payload", payload).withColumn("payload_digest", F.sha1(payload))
    large = records.where(F.length("payload") >= least_bytes).select("number", "payload_digest")
    kept = large.groupBy("payload_digest").agg(F.max("number").alias("refers_to"), F.count("*").alias("n"))
    # Only numbers and digests meet under a digest that many records share; payloads move by number.
    revisits = large.join(kept.where("n > 1"), "payload_digest").where("number < refers_to") \
        .select("number", "payload_digest", "refers_to").distinct()
    return records.join(revisits, ["number", "payload_digest"], "left").withColumn(
        "record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"))
