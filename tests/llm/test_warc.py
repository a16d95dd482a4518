"""Test WARC round trips across split sizes. All pages and corrupt archives are synthetic."""

import gzip
import random
import zlib
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from fleetlake.llm.warc import read_warc, resolve_revisits, write_warc
from fleetlake.llm.warc_format import (
    GZIP_MAGIC,
    WarcArchive,
    CorruptArchiveError,
    build_gzip_member,
)
from tests.llm.support import EDGE_CASE_TEXTS, to_multiset, generate_text, make_table_df

CAPTURED_AT = datetime(2024, 1, 31, tzinfo=UTC)


def resource(block):
    return build_gzip_member({"WARC-Type": "resource"}, block)


def to_stored_gzip_member(member):
    """Re-encode a gzip member without compression so its content appears verbatim in the file."""
    return zlib.compress(gzip.decompress(member), level=0, wbits=31)


def read_blocks_by_split(content, split_bytes):
    archive = WarcArchive(pa.BufferReader(content), "test")
    offsets = range(0, len(content), split_bytes)
    return [
        record.block
        for start in offsets
        for record in archive.records(start, start + split_bytes)
    ]


@pytest.mark.parametrize("split", [1, 7, 100, 10**6])
def test_each_record_belongs_to_exactly_one_split(split):
    blocks = [
        b"",
        b"x",
        GZIP_MAGIC * 9,
        b"WARC/1.1\r\n\r\n",
        random.Random(0).randbytes(900),
    ]
    assert (
        read_blocks_by_split(
            b"".join(to_stored_gzip_member(resource(b)) for b in blocks), split
        )
        == blocks
    )


@pytest.mark.parametrize("inner_records", [1, 80])
def test_archive_nested_in_payload_is_not_parsed_as_records(inner_records):
    nested_archive = b"".join(
        resource(random.Random(n).randbytes(2000)) for n in range(inner_records)
    )
    content = (
        resource(b"first")
        + to_stored_gzip_member(resource(nested_archive))
        + resource(b"last")
    )
    assert read_blocks_by_split(content, 150) == [b"first", nested_archive, b"last"]


@pytest.mark.parametrize("split", [50, 10**6])
@pytest.mark.parametrize("harm", ["cut", "flipped"])
def test_raises_on_truncated_or_corrupt_archive(split, harm):
    content = bytearray(b"".join(resource(f"record {n}".encode()) for n in range(9)))
    if harm == "cut":
        del content[-5:]
    else:
        content[len(content) // 2] ^= 0xFF
    with pytest.raises(CorruptArchiveError):
        read_blocks_by_split(bytes(content), split)


def test_pages_and_payloads_round_trip_with_small_splits(spark, tmp_path):
    long_html, short_html = "é" * 50, "x" * 99
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 100_000), *[long_html, short_html] * 20]
    rows = [(n, f"https://example.org/{n}", text) for n, text in enumerate(texts)]
    rows += [
        rows[11],
        (None, None, long_html),
        (99, "https://example.org/a b\r\nWARC-Type: x", ""),
    ]
    output_dir = tmp_path / "web archives"
    assert write_warc(
        make_table_df(spark, "pages", rows), str(output_dir), CAPTURED_AT
    ) == len(rows)

    records_df = read_warc(spark, str(output_dir), split_bytes=5000)
    assert to_multiset(records_df, "record_type") == {
        ("response",): len(rows) - 19,
        ("revisit",): 19,
    }
    assert to_multiset(
        records_df.filter("record_type = 'revisit'"), "fields.`refers-to-page-id`"
    ) == {("11",): 19}
    resolved = resolve_revisits(records_df).collect()
    assert sorted(
        (r.fields.get("page-id", "None"), r.payload.decode()) for r in resolved
    ) == sorted((str(page_id), html or "") for page_id, _, html in rows)
    assert {"about:blank", "https://example.org/a%20b%0D%0AWARC-Type:%20x"} < {
        r.url for r in resolved
    }
    response_ids = {
        r.fields["warc-record-id"] for r in resolved if r.record_type == "response"
    }
    assert {
        r.fields["warc-refers-to"] for r in resolved if r.record_type == "revisit"
    } < response_ids

    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.iterdir()
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(rows)
    with pytest.raises(FileExistsError):
        write_warc(make_table_df(spark, "pages", []), str(output_dir), CAPTURED_AT)
