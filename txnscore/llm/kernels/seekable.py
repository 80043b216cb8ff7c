"""Reader and writer for WARC bundles in the Zstandard seekable format.

A bundle is a sequence of independent frames of complete WARC records, followed by a skippable frame
holding the seek table of frame sizes. Any Zstandard decoder can read it as a plain WARC file.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem

from txnscore.llm.kernels.arrays import lengths_to_offsets

# Seek table layout: header (magic, size), entries (frame sizes), footer (count, flags, magic).
_TABLE_HEAD = "<II"
_TABLE_ENTRY = "<II"
_TABLE_FOOT = "<IBI"
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_BLANK_LINE = b"\r\n\r\n"
_RECORD_TYPE = pa.struct(
    {"fields": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
)


def write_bundles(
    batches: Iterator[pa.RecordBatch], folder: str, frame_bytes: int, bundle_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write each ``record`` to a bundle and yield the other columns with the record's location.

    Each bundle is written to a temporary file and renamed to its content hash once complete, so
    task retries and speculative attempts cannot corrupt each other's output.
    """
    file_system, root = FileSystem.from_uri(folder)
    frames = (frame for batch in batches for frame in _iter_frames(batch, frame_bytes))
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    for first_frame in frames:
        file_system.create_dir(root)
        tmp_path = f"{root}/.{uuid.uuid4().hex}"
        digest = hashlib.sha256()
        entries = []
        locations = []
        with file_system.open_output_stream(tmp_path, compression=None) as bundle:
            for content, rows in chain([first_frame], frames):
                compressed = compressor.compress(content)
                bundle.write(compressed)
                digest.update(compressed)
                locations.append(
                    rows.append_column("frame", pa.repeat(len(entries), len(rows)))
                )
                entries.append(struct.pack(_TABLE_ENTRY, len(compressed), len(content)))
                if bundle.tell() >= bundle_bytes:
                    break
            table = b"".join(entries) + struct.pack(
                _TABLE_FOOT, len(entries), 0, _SEEKABLE_MAGIC
            )
            bundle.write(struct.pack(_TABLE_HEAD, _SKIPPABLE_MAGIC, len(table)) + table)
        name = f"{digest.hexdigest()[:32]}.warc.zst"
        file_system.move(tmp_path, f"{root}/{name}")
        index = pa.concat_batches(locations)
        yield index.append_column("bundle", pa.repeat(name, len(index)))


def read_records(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Read records by location. Input must be sorted by ``bundle``, ``frame``, ``offset_in_frame``.

    Only the seek table and the requested frames of each bundle are read, once each.
    """
    file_system, root = FileSystem.from_uri(folder)
    locations = (row for batch in batches for row in batch.to_pylist())
    decompressor = zstandard.ZstdDecompressor()
    for name, bundle_rows in groupby(locations, itemgetter("bundle")):
        with file_system.open_input_file(f"{root}/{name}") as bundle:
            starts = frame_offsets(bundle)
            for frame, frame_rows in groupby(bundle_rows, itemgetter("frame")):
                compressed = bundle.read_at(
                    starts[frame + 1] - starts[frame], starts[frame]
                )
                content = decompressor.decompress(compressed)
                records = [
                    _parse_record(content, row["offset_in_frame"]) for row in frame_rows
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(records, _RECORD_TYPE))


def frame_offsets(bundle: pa.NativeFile) -> list[int]:
    """Read the seek table and return each frame's start offset, plus the final end offset."""
    footer_size = struct.calcsize(_TABLE_FOOT)
    footer_offset = bundle.size() - footer_size
    count, flags, magic = struct.unpack(
        _TABLE_FOOT, bundle.read_at(footer_size, footer_offset)
    )
    if magic != _SEEKABLE_MAGIC:
        raise ValueError("A bundle does not end with a seek table; it may be cut off")
    num_fields = 3 if flags & _CHECKSUM_FLAG else 2
    table = bundle.read_at(
        4 * num_fields * count, footer_offset - 4 * num_fields * count
    )
    return lengths_to_offsets(np.frombuffer(table, "<u4")[::num_fields]).tolist()


def _iter_frames(
    batch: pa.RecordBatch, frame_bytes: int
) -> Iterator[tuple[bytes, pa.RecordBatch]]:
    records = batch["record"].to_pylist()
    starts = lengths_to_offsets(list(map(len, records)))[:-1]
    boundaries = np.flatnonzero(np.diff(starts // frame_bytes)) + 1
    for rows in np.split(np.arange(len(starts)), boundaries):
        offsets = pa.array(starts[rows] - starts[rows[0]])
        metadata = (
            batch.drop_columns("record")
            .take(rows)
            .append_column("offset_in_frame", offsets)
        )
        yield b"".join(records[rows[0] : rows[-1] + 1]), metadata


def _parse_record(content: bytes, offset: int) -> tuple[dict[str, str], bytes]:
    """Parse the record at ``offset`` into its WARC header fields and HTTP body."""
    header_end = content.index(_BLANK_LINE, offset)
    version, *lines = content[offset:header_end].decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("The index points at something that is not a WARC record")
    fields = dict(line.split(": ", 1) for line in lines)
    start = header_end + len(_BLANK_LINE)
    return (
        fields,
        content[start : start + int(fields["Content-Length"])].partition(_BLANK_LINE)[
            2
        ],
    )
