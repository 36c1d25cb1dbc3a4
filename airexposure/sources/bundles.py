"""Reading packed report archives: one day of minute files in a gzipped tar or a zip."""

from __future__ import annotations

import gzip
import io
import tarfile
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

UNPACKED = "path string, archive string, member string, line string"
LINES = 20_000  # lines a batch
DAMAGED = (OSError, EOFError, ValueError, RuntimeError, NotImplementedError, zlib.error, tarfile.TarError, zipfile.BadZipFile)


def _zip_files(content: bytes) -> Iterator[tuple[str, io.BufferedIOBase]]:
    with zipfile.ZipFile(io.BytesIO(content)) as packed:
        for entry in packed.infolist():
            if not entry.is_dir():
                with packed.open(entry) as file:
                    yield entry.filename, file


def _tar_files(content: bytes) -> Iterator[tuple[str, io.BufferedIOBase]]:
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as plain, tarfile.open(fileobj=plain, mode="r:") as packed:
        for entry in packed:
            if entry.isfile():
                yield entry.name, packed.extractfile(entry)
            packed.members = []  # else it remembers every entry
        # A damaged header ends the list like a proper end does, but isn't followed by zeros alone.
        plain.seek(packed.offset)
        while rest := plain.read(1 << 20):
            if rest.strip(b"\0"):
                raise tarfile.ReadError("data behind the last entry")


def packed_files(content: bytes) -> Iterator[tuple[str, io.BufferedIOBase]]:
    """(name, open file) of each regular file, in whatever folder; fails somewhere if the bundle is damaged."""
    return _zip_files(content) if content[:2] == b"PK" else _tar_files(content)


def is_whole(content: bytes) -> bool:
    """Whether everything in the bundle can be read, checksums included."""
    try:
        for _, file in packed_files(content):
            while file.read(1 << 20):
                pass
        return True
    except DAMAGED:
        return False


def minute_lines(content: bytes) -> Iterator[tuple[str, str]]:
    """(minute file, line) of every line; the file's name is without its folders."""
    for name, file in packed_files(content):
        if name.endswith(".json"):
            for line in file:
                yield name.rsplit("/", 1)[-1], line.rstrip(b"\r\n").decode("utf-8", "replace")


def unpack_bundles(bundles: DataFrame) -> DataFrame:
    """(path, archive, member, line) of every line in ``bundles`` (path, content).

    A bundle that is empty, cut off or damaged anywhere gives one row without member and line, and
    nothing else.  It is read twice, first to see whether it is whole, so that its lines never have to
    be held together in memory.
    """
    names = ["path", "archive", "member", "line"]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in zip(*rows)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                path, content = path.as_py(), content.as_py() or b""
                archive = path.rsplit("/", 1)[-1]
                archive = archive.removesuffix(".zip") + ".tar.gz" if archive.endswith(".zip") else archive
                if not is_whole(content):
                    rows.append((path, archive, None, None))
                    continue
                for member, line in minute_lines(content):
                    rows.append((path, archive, member, line))
                    if len(rows) == LINES:
                        yield table(rows)
                        rows = []
        if rows:
            yield table(rows)

    return bundles.select("path", "content").mapInArrow(run, UNPACKED)
