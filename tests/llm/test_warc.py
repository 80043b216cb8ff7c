"""Tests that archives are valid WARC in the seekable Zstandard format and round-trip their input."""

import struct
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from tests.llm.corpus import (
    generate_text,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from txnscore.frames import create_small_df
from txnscore.llm import warc
from txnscore.llm.kernels import seekable

PAGES_SCHEMA = "page_id bigint, url string, html string"
SAMPLE_PAGES = [
    (n, f"https://a.example/{n}", f"<p>é {generate_text(n, 200)}\r\n\r\n</p>")
    for n in range(120)
]


def round_trip(spark, folder: Path, rows: list[tuple]):
    warc.write_archive(
        add_conflicting_columns(
            create_small_df(spark, rows, PAGES_SCHEMA), "record_id"
        ),
        str(folder),
    )
    return warc.read_archive(spark, str(folder))


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("an archive")
    pages_df = create_small_df(spark, SAMPLE_PAGES, PAGES_SCHEMA)
    warc_date = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    warc.write_archive(
        pages_df.coalesce(2),
        str(folder),
        warc_date,
        frame_bytes=8000,
        bundle_bytes=20_000,
    )
    return folder


def test_pages_round_trip_across_multiple_bundles_and_frames(spark, archive):
    records_df = warc.read_archive(spark, str(archive))
    expected = [(page_id, url, html.encode()) for page_id, url, html in SAMPLE_PAGES]
    assert collect_sorted_tuples(records_df, "page_id", "url", "payload") == expected
    locations = collect_sorted_tuples(
        warc.read_index(spark, str(archive)), "bundle", "frame"
    )
    assert (
        2
        < len({bundle for bundle, _ in locations})
        < len(set(locations))
        < len(locations)
    )


def test_seek_table_and_index_locate_records_with_independent_reader(spark, archive):
    for entry in warc.read_index(spark, str(archive)).collect():
        data = (archive / "bundles" / entry.bundle).read_bytes()
        num_frames, flags, magic = struct.unpack("<IBI", data[-9:])
        seek_table = data[-17 - 8 * num_frames : -9]
        assert (magic, flags) == (0x8F92EAB1, 0)
        header, *frame_sizes = struct.iter_unpack("<II", seek_table)
        assert header == (0x184D2A5E, 8 * num_frames + 9)
        start = sum(
            compressed_size for compressed_size, _ in frame_sizes[: entry.frame]
        )
        frame = zstandard.decompress(data[start : start + frame_sizes[entry.frame][0]])
        assert len(frame) == frame_sizes[entry.frame][1]
        expected = (
            f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {entry.record_id}\r\n"
        )
        assert frame[entry.offset_in_frame :].startswith(expected.encode())


def test_standard_zstd_decoder_reads_bundles_as_plain_warc(archive):
    record_count = 0
    for bundle in (archive / "bundles").iterdir():
        decoder = zstandard.ZstdDecompressor()
        remaining = decoder.stream_reader(
            bundle.read_bytes(), read_across_frames=True
        ).read()
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            fields = dict(
                line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
            )
            assert fields["WARC-Date"] == "2024-05-06T07:08:09Z"
            length = int(fields["Content-Length"])
            assert (
                remaining.startswith(b"HTTP/1.1 200 OK")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[length + 4 :]
            record_count = record_count + 1
    assert record_count == len(SAMPLE_PAGES)


def test_lookup_reads_only_target_frame(spark, tmp_path):
    pages_df = create_small_df(spark, SAMPLE_PAGES, PAGES_SCHEMA).coalesce(1)
    warc.write_archive(pages_df, str(tmp_path), frame_bytes=8000)
    (bundle,) = (tmp_path / "bundles").iterdir()
    # Deliberately corrupt the first frame so that reading it fails.
    bundle.write_bytes(bytes(100) + bundle.read_bytes()[100:])
    index_df = warc.read_index(spark, str(tmp_path))
    records_df = warc.fetch_records(index_df.filter("page_id = 77"), str(tmp_path))
    assert collect_sorted_tuples(records_df, "page_id", "payload") == [
        (77, SAMPLE_PAGES[77][2].encode())
    ]
    with pytest.raises(Exception, match="ZstdError"):
        warc.fetch_records(index_df.filter("frame = 0"), str(tmp_path)).collect()


def test_truncated_bundle_raises_error(archive):
    data = next((archive / "bundles").iterdir()).read_bytes()
    with pytest.raises(ValueError, match="seek table"):
        seekable.frame_offsets(pa.BufferReader(data[:-1]))


@pytest.mark.parametrize("large_table", [False, True])
def test_large_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, request, large_table
):
    if large_table:
        request.getfixturevalue("without_broadcasts")
    large_body, small_body = "é" * 500, "x" * 999
    rows = [
        (n, f"http://a.example/{n}", large_body if n < 600 else small_body)
        for n in range(603)
    ]
    records_df = round_trip(spark, tmp_path, rows)
    assert collect_sorted_tuples(
        records_df, "page_id", "record_type", "refers_to", "payload"
    ) == [
        (n, *(("revisit", 599) if n < 599 else ("response", None)), html.encode())
        for n, _, html in rows
    ]


def test_handles_edge_case_rows(spark, tmp_path):
    body = "b" * 1000
    large_body = generate_text(1, 1_000_000)
    rows = [
        (None, "http://a.example/", body),
        (1, None, None),
        (2, "http://a.example/a b\r\nWARC-Type: revisit", ""),
        (3, "http://a.example/3", body),
        (3, "http://a.example/3", body),
        (4, "http://a.example/4", large_body),
    ]
    assert collect_sorted_tuples(
        round_trip(spark, tmp_path, rows), "page_id", "url", "refers_to", "payload"
    ) == [
        (None, "http://a.example/", 3, body.encode()),
        (1, "about:blank", None, b""),
        (2, "http://a.example/a%20b%0D%0AWARC-Type:%20revisit", None, b""),
        (3, "http://a.example/3", None, body.encode()),
        (3, "http://a.example/3", None, body.encode()),
        (4, "http://a.example/4", None, large_body.encode()),
    ]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert round_trip(spark, tmp_path, []).collect() == []
