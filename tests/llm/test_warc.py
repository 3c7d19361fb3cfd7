"""Tests for lossless WARC round trips across byte-range splits, using synthetic pages and corrupt records."""

import gzip
import random
from base64 import b32encode
from hashlib import sha1

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from stallwise.llm import jobs
from stallwise.llm.kernels.warc_members import GZIP_MAGIC, WarcReader, compress_record
from stallwise.llm.warc import parse_page_id, read_warc, write_warc
from tests.compare import assert_rows, assert_same_rows
from tests.llm.corpus import generate_text, table

PAGE_SCHEMA = "page_id long, url string, html string"


def digest(html):
    return b32encode(sha1((html or "").encode()).digest()).decode()


def stored(block):
    return compress_record({"WARC-Type": "resource"}, block, level=0)


def read_in_ranges(data, range_bytes):
    ranges = (
        (start, min(start + range_bytes, len(data)))
        for start in range(0, len(data), range_bytes)
    )
    return [
        member
        for start, end in ranges
        for member in WarcReader(pa.BufferReader(data)).members(start, end)
    ]


@pytest.mark.parametrize("size", [1777, 40_000, 10**6])
def test_reads_each_record_once_when_payloads_contain_nested_archives(size):
    rng = random.Random(0)
    nested = b"".join(stored(rng.randbytes(3000)) for _ in range(50))
    random_blocks = [rng.randbytes(rng.randrange(9000)) for _ in range(30)]
    blocks = [b"", GZIP_MAGIC * 50, nested, *random_blocks, stored(b"inner")]
    assert [
        member.block for member in read_in_ranges(b"".join(map(stored, blocks)), size)
    ] == blocks


def test_range_boundary_can_split_gzip_magic_bytes():
    blocks = [b"one", b"two", b"three"]
    assert [
        member.block for member in read_in_ranges(b"".join(map(stored, blocks)), 1)
    ] == blocks


@pytest.mark.parametrize("size", [5000, 10**6])
def test_reader_reports_corrupt_record_once_and_continues(size):
    members = [stored(random.Random(seed).randbytes(4000)) for seed in range(60)]
    members[30] = members[30][:-100]
    parsed_members = read_in_ranges(b"".join(members), size)
    assert [member.fields is None for member in parsed_members] == [
        index == 30 for index in range(60)
    ]


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "\U0001f600" * 4_200_000
    text = generate_text(0, 30_000) + "\r\n\r\nWARC/1.1\0"
    pages = [
        (5, "http://a.example/x y\r\nz", text),
        (3, None, text),
        (3, None, text),
        (None, "n", text),
    ]
    pages += [(-1, "u", None), (8, "u", ""), (9, "u", large_html)]
    write_warc(table(spark, pages, PAGE_SCHEMA), str(tmp_path / "out"))
    records_df = read_warc(spark, str(tmp_path / "out"), range_bytes=20_000)
    id_columns = parse_page_id("record_id"), parse_page_id("refers_to")
    actual_df = records_df.select(
        *id_columns, "target_uri", "payload_bytes", "payload_digest"
    )
    size = len(text.encode())
    assert_same_rows(
        actual_df.collect(),
        [
            (5, 3, "http://a.example/x%20y%0D%0Az", size, digest(text)),
            *[(3, None, "about:invalid", size, digest(text))] * 2,
            (None, None, "n", size, digest(text)),
            (-1, None, "u", 0, digest("")),
            (8, -1, "u", 0, digest("")),
            (9, None, "u", 16_800_000, digest(large_html)),
        ],
    )
    assert records_df.filter("target_uri = 'n'").first().payload == text.encode()
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "out").glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC-Type: response"),
        decompressed.count(b"WARC-Type: revisit"),
    ) == (5, 2)


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages = [
        (page_id, "u", html) for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    write_warc(
        table(spark, pages, PAGE_SCHEMA), str(tmp_path / "out"), min_revisit_bytes=3
    )
    revisits_df = read_warc(spark, str(tmp_path / "out")).filter(
        "record_type = 'revisit'"
    )
    assert_rows(revisits_df, "record_id", [("<urn:page:3>",)])


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).count() == 0


def test_corrupt_file_raises_unless_report_damage_is_set(spark, tmp_path):
    (tmp_path / "cut off.warc.gz").write_bytes(
        stored(b"whole") + stored(b"cut off")[:-9]
    )
    assert_rows(
        read_warc(spark, str(tmp_path), report_damage=True),
        "record_type",
        [("resource",), ("damaged",)],
    )
    with pytest.raises(PythonException, match="no WARC record"):
        read_warc(spark, str(tmp_path)).collect()


def test_archived_pages_job_returns_every_page(spark, sample_dir):
    pages = jobs.read_corpus_table(spark, sample_dir, "pages").collect()
    expected = [
        (page.page_id, len(page.html.encode()), digest(page.html)) for page in pages
    ]
    assert_rows(
        jobs.archived_pages(spark, sample_dir),
        "page_id, payload_bytes, payload_digest",
        expected,
    )
