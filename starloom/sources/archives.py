"""Read CSV members of ZIP archives on the executors, without extracting them to local disk.

Archives are rows of ``archive_name`` and ``zip_bytes``. ZIP files are not splittable, so each archive
is decompressed by a single task. The task streams it a megabyte at a time and emits blocks (see
``sources.csv``), which are then parsed in parallel across the cluster.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator
from itertools import islice
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.functions.csv import header_names, split_lines
from starloom.operators.joins import with_match, without_match
from starloom.shipping import register_module_by_value
from starloom.sources.csv import repartition_blocks
from starloom.storage.tables import AppendTable
from starloom.storage.workspace import materialize

register_module_by_value(__name__)

# Exceptions raised when reading a truncated, corrupted, encrypted or unsupported archive.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_BLOCK_BYTES = 1 << 20
_BLOCKS_PER_BATCH = 64
_ARCHIVE_KEY = ("archive_name", "digest")
_BLOCK_SCHEMA = (
    "archive_name string, digest string, file_name string, source_name string,"
    " header array<string>, first_line_no bigint, lines array<string>"
)
_RAW_BLOCK_SCHEMA = pa.schema(
    {
        "archive_name": pa.string(),
        "digest": pa.string(),
        "member": pa.string(),
        "source_name": pa.string(),
        "header": pa.string(),
        "first_line_no": pa.int64(),
        "text": pa.string(),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "archive_name": pa.string(),
        "readable": pa.bool_(),
        "member_count": pa.int64(),
        "unpacked_bytes": pa.int64(),
        "source_members": pa.int64(),
        "record_count": pa.int64(),
    }
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as archives named by file path. Each file must be under 2 GB."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path AS archive_name", "content AS zip_bytes")
    )


def extract_archive_blocks(
    archives: DataFrame, members: dict[str, str], block_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    """Extract the members in ``{source name: base name}`` as blocks, with their ``archive_name`` and ``digest``.

    Only ``*.zip`` archives are read. An unreadable one fails the job with an error that names it.
    """
    return _unpack_archives(
        _fingerprint_archives(archives, members), members, block_bytes
    )


def _fingerprint_archives(archives: DataFrame, members: dict[str, str]) -> DataFrame:
    """Select ``*.zip`` archives and add a digest of their bytes and ``members``, which determine their blocks."""
    digest = sha2(
        concat(sha2("zip_bytes", 256), lit(repr(sorted(members.items())))), 256
    )
    return archives.where("endswith(archive_name, '.zip')").select(
        "archive_name", digest.alias("digest"), "zip_bytes"
    )


def _unpack_archives(
    archives: DataFrame, members: dict[str, str], block_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    source_by_member = {base_name: source for source, base_name in members.items()}

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            (name, digest, *block)
            for name, digest, data in _iter_rows(batches)
            for block in _iter_archive_blocks(name, data, source_by_member, block_bytes)
        )
        while block_batch := list(islice(blocks, _BLOCKS_PER_BATCH)):
            yield pa.record_batch(list(zip(*block_batch)), schema=_RAW_BLOCK_SCHEMA)

    blocks = archives.mapInArrow(
        unpack_batches, from_arrow_schema(_RAW_BLOCK_SCHEMA)
    ).selectExpr(
        *_ARCHIVE_KEY,
        "archive_name || '/' || member AS file_name",
        "source_name",
        f"{header_names('header')} AS header",
        "first_line_no",
        f"{split_lines('text')} AS lines",
    )
    return repartition_blocks(blocks)


def unpack_incrementally(
    archives: DataFrame, members: dict[str, str], staging_path: str
) -> DataFrame:
    """Return the blocks of the current archives, unpacking only those missing from the staging table.

    Archives are keyed by name and content digest, so removed ones are excluded and modified ones are reprocessed.
    """
    staging = AppendTable(
        archives.sparkSession, staging_path, _BLOCK_SCHEMA, partition_by="source_name"
    )
    current_df = _fingerprint_archives(archives, members)
    last_batch_id = staging.last_batch()
    if last_batch_id < 0:
        staging.append(_unpack_archives(current_df, members), 0)
        return staging.read()
    staged_keys = materialize(
        staging.read().select(*_ARCHIVE_KEY).distinct(), "unpacked-archives"
    )
    staging.append(
        _unpack_archives(without_match(current_df, staged_keys, _ARCHIVE_KEY), members),
        last_batch_id + 1,
    )
    return with_match(
        staging.read(),
        materialize(current_df.select(*_ARCHIVE_KEY), "delivered-archives"),
        _ARCHIVE_KEY,
    )


def audit_archives(archives: DataFrame, source_members: Collection[str]) -> DataFrame:
    """Report integrity and size metrics for every archive, regardless of name, without failing on corrupt ones.

    ``readable`` is true if all members decompress with valid checksums. The metrics are the member count,
    uncompressed bytes, number of members listed in ``source_members`` and their record count. All are null
    for an unreadable archive.
    """
    member_names = frozenset(source_members)

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"archive_name": name, **_audit_archive(data, member_names)}
                for name, data in _iter_rows([batch])
            ]
            yield pa.RecordBatch.from_pylist(rows, _AUDIT_SCHEMA)

    return archives.select("archive_name", "zip_bytes").mapInArrow(
        audit_batches, from_arrow_schema(_AUDIT_SCHEMA)
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _base_name(member: zipfile.ZipInfo) -> str:
    return member.filename.rpartition("/")[2]


def _iter_line_chunks(stream: IO[bytes], size: int) -> Iterator[bytes]:
    """Yield the rest of the stream in line-aligned chunks. Always yields at least one, which may be empty."""
    while True:
        chunk = stream.read(size) + stream.readline()
        yield chunk
        if len(chunk) < size:
            return


def _iter_archive_blocks(
    name: str, data: bytes, source_by_member: dict[str, str], block_bytes: int
) -> Iterator[tuple]:
    """Yield the blocks of an archive's source members as the ``_RAW_BLOCK_SCHEMA`` columns from ``member`` onward."""
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as archive:
            for member in archive.infolist():
                if source := source_by_member.get(_base_name(member)):
                    for block in _iter_member_blocks(archive, member, block_bytes):
                        yield member.filename, source, *block
    except _CORRUPT_ARCHIVE_ERRORS as error:
        raise OSError(f"unreadable archive {name}: {error}") from error


def _iter_member_blocks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, size: int
) -> Iterator[tuple[str, int, str]]:
    """Yield ``(header, first_line_no, text)`` for each chunk of a member."""
    with archive.open(member) as stream:
        header = (
            stream.readline()
            .removesuffix(b"\n")
            .removesuffix(b"\r")
            .decode(errors="replace")
        )
        line_no = 2
        for chunk in _iter_line_chunks(stream, size):
            yield header, line_no, chunk.decode(errors="replace")
            line_no += chunk.count(b"\n")


def _audit_archive(data: bytes, member_names: frozenset[str]) -> dict:
    """Return the audit metrics for one archive, keyed by ``_AUDIT_SCHEMA`` column."""
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as archive:
            members = [member for member in archive.infolist() if not member.is_dir()]
            return {
                "readable": True,
                "member_count": len(members),
                "unpacked_bytes": sum(member.file_size for member in members),
                "source_members": sum(
                    _base_name(member) in member_names for member in members
                ),
                "record_count": sum(
                    _verify_and_count_records(archive, member, member_names)
                    for member in members
                ),
            }
    except _CORRUPT_ARCHIVE_ERRORS:
        return {"readable": False}


def _verify_and_count_records(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, member_names: frozenset[str]
) -> int:
    """Read a member to EOF to verify its checksum. Return its record count, or 0 if not in ``member_names``."""
    record_count = 0
    with archive.open(member) as stream:
        if _base_name(member) in member_names:
            stream.readline()
            for chunk in _iter_line_chunks(stream, _BLOCK_BYTES):
                lines = chunk.replace(b"\r\n", b"\n").split(b"\n")
                record_count += len(lines) - lines.count(b"")
        while stream.read(_BLOCK_BYTES):
            pass
    return record_count
