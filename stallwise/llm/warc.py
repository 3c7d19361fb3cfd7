"""Write pages as WARC files, deduplicated with revisit records, and read WARC files in parallel.

Each record is a separate gzip member. A read task scans its byte range for the gzip magic number, validates candidates
by decoding them, and reads the records that start in its range, so a large file is splittable without an index.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallwise.llm.frames import Store, salted_join, working_tables
from stallwise.llm.kernels.texts import iter_text_slices
from stallwise.llm.kernels.warc_members import (
    BLANK_LINE,
    WarcReader,
    Member,
    compress_record,
    parse_content_length,
    digest,
    parse_header_fields,
)
from stallwise.llm.tasks import Batches
from stallwise.sources.files import Folder

RECORD_SCHEMA = (
    "file string, offset long, length long, record_type string, record_id string, target_uri string, refers_to string,"
    " payload_bytes long, payload_digest string, fields map<string, string>, payload binary"
)
DAMAGED = "damaged"
# The WARC 1.1 profile URI for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 2**21


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 6,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id gets a response record and
    the rest get revisit records. Smaller payloads are always responses. A null html becomes an empty payload and a null
    url becomes 'about:invalid'. Duplicate rows are all written, as identical records. A page with a null id is always
    a response and never the target of a revisit. Other columns are ignored, and empty input gives an empty archive.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    content_hash = F.unhex(F.sha2(payload, 256)).alias("content")
    df = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload"), content_hash
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_records(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _ in iter_text_slices(batch["payload"]):
                members = [
                    compress_record(*_build_page_record(date, **page), level)
                    for page in batch[rows].to_pylist()
                ]
                yield pa.record_batch({"member": [member[:-1] for member in members]})

    with working_tables(pages.sparkSession) as store:
        records = df.join(
            _find_duplicate_payloads(df, min_revisit_bytes, store),
            ["page_id", "content"],
            "left",
        ).drop("content")
        # Spark's text writer passes arbitrary bytes through and commits each task once on any file system. The line
        # separator restores the trailing zero byte that was stripped from each gzip member.
        members = records.mapInArrow(encode_records, "member binary").select(
            F.col("member").cast("string")
        )
        members.write.text(output_dir, compression="none", lineSep="\0")
    output_folder = Folder(pages.sparkSession, output_dir)
    for name in output_folder.names("part-*.txt"):
        output_folder.rename(name, name.removesuffix("txt") + "warc.gz")


def read_warc(
    spark: SparkSession,
    path: str,
    range_bytes: int = 2**26,
    payloads: bool = True,
    report_damage: bool = False,
) -> DataFrame:
    """Read the WARC files matching a path or glob as ``RECORD_SCHEMA`` rows, with one task per ``range_bytes``.

    The payload is the raw body for HTTP messages and the whole block otherwise. With ``payloads=False`` it is null,
    but its size and digest are still computed. Revisit records take their size and digest from their headers. Corrupt
    bytes fail the job, or become a row of type 'damaged' if ``report_damage`` is set. Tasks open files with PyArrow,
    which supports local and mounted directories, HDFS, S3, Google Cloud Storage and Azure.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_ranges(batches: Batches) -> Iterator[pa.RecordBatch]:
        for file, start, end in (
            byte_range.values() for batch in batches for byte_range in batch.to_pylist()
        ):
            rows, buffered_bytes = [], 0
            for member in _read_members(file, start, end):
                if member.fields is None and not report_damage:
                    raise ValueError(
                        f"{file} has no WARC record at byte {member.start}"
                    )
                if member.fields != {}:
                    rows.append(
                        _parse_record(file, member)
                        | ({} if payloads else {"payload": None})
                    )
                if (
                    buffered_bytes := buffered_bytes
                    + member.end
                    - member.start
                    + len(member.block)
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    ).alias("start")
    ranges = files.select("path", starts, "length")
    ranges = ranges.select(
        "path", "start", F.least("length", F.col("start") + range_bytes).alias("end")
    )
    return ranges.repartition(max(1, ranges.count())).mapInArrow(
        read_ranges, RECORD_SCHEMA
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by :func:`write_warc`. Return null for any other record id."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _find_duplicate_payloads(df: DataFrame, min_bytes: int, store: Store) -> DataFrame:
    """Return pages that share a ``content`` hash with a smaller page id, with the smallest id as ``original``."""
    keys = store(
        df.where(F.length("payload") >= min_bytes).select("page_id", "content")
    )
    hash_counts = keys.groupBy("content").agg(
        F.min("page_id").alias("original"), F.count("*").alias("count")
    )
    hash_counts = store(hash_counts.where("count > 1"))
    duplicates = salted_join(
        keys, hash_counts, "content", by="page_id", sizes=hash_counts
    )
    return store(duplicates.where("page_id > original").drop("count").distinct())


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> tuple[dict[str, str], bytes]:
    target_uri = (
        "about:invalid" if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=")
    )
    payload_digest = digest(payload)
    record_id = (
        uuid5(NAMESPACE_URL, target_uri + payload_digest).urn
        if page_id is None
        else f"urn:page:{page_id}"
    )
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return fields, http_headers + payload
    revisit = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:page:{original}>",
    }
    return fields | revisit, http_headers


def _read_members(file: str, start: int, end: int) -> Iterator[Member]:
    file_system, path = FileSystem.from_uri(
        quote(file.replace("s3a://", "s3://", 1), safe=":/@")
    )
    with file_system.open_input_file(path) as stream:
        yield from WarcReader(stream).members(start, end)


def _parse_record(file: str, member: Member) -> dict:
    row = {
        "file": file,
        "offset": member.start,
        "length": member.end - member.start,
        "record_type": DAMAGED,
    }
    fields = member.fields
    http_headers = b""
    payload = member.block
    if fields is None:
        return row
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(BLANK_LINE)
    if fields.get("warc-type") == "revisit":
        header_digest = (
            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
        row |= {
            "payload_bytes": parse_content_length(parse_header_fields(http_headers)),
            "payload_digest": header_digest,
        }
    else:
        row |= {
            "payload_bytes": len(payload),
            "payload_digest": digest(payload),
            "payload": payload,
        }
    return row | {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "fields": list(fields.items()),
    }
