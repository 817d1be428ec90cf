"""Packaged archives: round trips, repeated payloads and 64-bit directories.  All pages are made up for the test."""

from __future__ import annotations

import struct

import pyarrow as pa

from basketlens.llm import archives as A


def test_pages_round_trip(spark, scratch_dir):
    rows = [(4, "http://a/x y\n", "same"), (2, None, "same"), (2, "http://b", "same"), (9, "u", None), (8, "u", ""), (None, "u", "same"), (1, "u", "\r\n\r\nWARC/1.1 é" * 9000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    packages = A.write_packages(pages, scratch_dir)
    assert sum(r.records for r in packages.collect()) == len(rows)
    found = A.read_packages(packages).collect()
    seen = sorted((str(r.page_id), r.record_type, r.refers_to, r.payload_bytes) for r in found)
    assert seen == [
        ("1", "response", None, 15 * 9000), ("2", "response", None, 4), ("2", "response", None, 4), ("4", "revisit", 2, 4),
        ("8", "response", None, 0), ("9", "revisit", 8, 0), ("None", "revisit", 2, 4),
    ]
    assert {bytes(r.payload).decode() for r in found if r.record_type == "response"} == {"same", "", rows[-1][2]}
    assert A.read_packages(A.write_packages(pages.limit(0), scratch_dir)).count() == 0


def test_zip64_directory():
    # A stored member whose sizes and offset are given in the 64-bit fields alone.
    name, data, wide = b"m", b"content", 0xFFFFFFFF
    local = struct.pack("<4s5H3I2H", b"PK\x03\x04", 45, 0, 0, 0, 0, 0, wide, wide, 1, 0) + name + data
    extra = struct.pack("<2H3Q", 1, 24, len(data), len(data), 0)
    central = struct.pack("<4s6H3I5H2I", b"PK\x01\x02", 45, 45, 0, 0, 0, 0, 0, wide, wide, 1, len(extra), 0, 0, 0, 0, wide) + name + extra
    end64 = struct.pack("<4sQ2H2I4Q", b"PK\x06\x06", 44, 45, 45, 0, 0, 1, 1, len(central), len(local))
    locator = struct.pack("<4sIQI", b"PK\x06\x07", 0, len(local) + len(central), 1)
    end = struct.pack("<4s4H2IH", b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, wide, wide, 0)
    file = pa.BufferReader(local + central + end64 + locator + end)
    assert A.stored_members(file) == {"m": (31, 7)}
