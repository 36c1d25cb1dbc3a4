"""Packed archives against a plain reading of the same bundles, and damaged ones made up for the test."""

import gzip
import io
import json
import os
import tarfile
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airexposure.plans import bundles, ingest
from airexposure.schemas import REPORT_COLUMNS
from airexposure.sources.bundles import is_whole
from tests.frames import assert_same_rows, rows_of_spark
from tests.test_ingest import NUMBER, valid


def tar_of(files: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w:gz") as packed:
        for name, content in files.items():
            entry = tarfile.TarInfo(name)
            entry.size = len(content)
            packed.addfile(entry, io.BytesIO(content))
    return out.getvalue()


def zip_of(files: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as packed:
        for name, content in files.items():
            packed.writestr(name, content)
    return out.getvalue()


def files_of(content: bytes) -> dict[str, bytes]:
    """All files of a bundle; none if any part of it is damaged."""
    try:
        if content[:2] == b"PK":
            with zipfile.ZipFile(io.BytesIO(content)) as packed:
                return {name: packed.read(name) for name in packed.namelist() if not name.endswith("/")}
        with tarfile.open(fileobj=io.BytesIO(gzip.decompress(content))) as packed:
            return {entry.name: packed.extractfile(entry).read() for entry in packed if entry.isfile()}
    except Exception:
        return {}


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_bundles_match_a_plain_reading_and_load_once(spark, scratch, tables):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    want, invalid, unreadable = set(), set(), set()
    for bundle in pq.read_table(f"{data_dir}/archive_bundles.parquet").to_pylist():
        archive = os.path.basename(bundle["path"]).replace(".zip", ".tar.gz")
        files = files_of(bundle["content"] or b"")
        if not files:
            unreadable.add((bundle["path"],))
        for name, content in files.items():
            for line in content.decode().split("\n") if name.endswith(".json") else []:
                member, line = os.path.basename(name), line.rstrip("\r")
                if line.strip() and valid(line):
                    record = json.loads(line) | {"archive": archive, "member": member}
                    want.add(tuple(float(record[c]) if c in NUMBER and record.get(c) is not None else record.get(c)
                                   for c in REPORT_COLUMNS))
                elif line.strip():
                    invalid.add((member, line, archive))
    assert want and unreadable
    store = {name: f"{scratch}/{name}" for name in ("table", "quarantine", "unreadable")}
    for _ in range(2):
        got = rows_of_spark(bundles.load_archive_bundles(spark, data_dir, **store))
        assert set(got) == want and len(got) == len(want)
        stored = ingest.read_report_table(spark, store["table"]).select(*REPORT_COLUMNS)
        assert_same_rows(rows_of_spark(stored), got)
        kept = spark.read.parquet(store["quarantine"]).select("member", "line", "archive")
        assert sorted(map(tuple, kept.collect())) == sorted(invalid)
        assert sorted(map(tuple, spark.read.parquet(store["unreadable"]).collect())) == sorted(unreadable)


def test_a_damaged_bundle_gives_nothing(spark, scratch):
    line = json.dumps({"Id": 7, "Reg": "made-up"}).encode()
    files = {"2025-03-01/2025-03-01-0000Z.json": line * 1 + b"\r\n\r\n" + line, "2025-03-01/readme.txt": os.urandom(5000)}
    tar, packed = tar_of(files), zip_of(files)
    plain = bytearray(gzip.decompress(tar))
    plain[1024 + 10] ^= 255  # in the second header, behind a file that can still be read
    flipped = bytearray(packed)
    flipped[len(packed) // 2] ^= 255
    damaged = [b"", None, b"<html>not found</html>", tar[:-9], tar[:len(tar) // 2], packed[:-30], bytes(flipped), gzip.compress(bytes(plain))]
    assert is_whole(tar) and is_whole(packed)
    assert [is_whole(content or b"") for content in damaged] == [False] * len(damaged)
    rows = [{"path": f"/in/{k}/2025-03-02.zip", "content": content} for k, content in enumerate(damaged)]
    rows += [{"path": "/in/8/2025-03-01.zip", "content": packed}, {"path": "/in/9/2025-03-01.tar.gz", "content": tar}]
    pq.write_table(pa.Table.from_pylist(rows), f"{scratch}/archive_bundles.parquet")
    got = bundles.load_archive_bundles(spark, scratch, f"{scratch}/t", f"{scratch}/q", f"{scratch}/u").collect()
    assert [(r["Id"], r["archive"], r["member"]) for r in got] == [(7, "2025-03-01.tar.gz", "2025-03-01-0000Z.json")]
    assert spark.read.parquet(f"{scratch}/u").count() == len(damaged)
