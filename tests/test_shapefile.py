"""Zipped shapefile reading, on a small shapefile written by the test."""

import os
import struct
import zipfile

from velozone.operators import geometry as geo
from velozone.sources.shapefile import read_zone_archives


def _shp(records):
    body = b""
    for i, rings in enumerate(records, start=1):
        pts = [p for r in rings for p in r]
        starts, k = [], 0
        for r in rings:
            starts.append(k)
            k += len(r)
        content = struct.pack("<i4d", 5, 0, 0, 0, 0) + struct.pack("<ii", len(rings), len(pts))
        content += struct.pack(f"<{len(rings)}i", *starts) + b"".join(struct.pack("<2d", *p) for p in pts)
        body += struct.pack(">ii", i, len(content) // 2) + content
    header = struct.pack(">i5ii", 9994, 0, 0, 0, 0, 0, (100 + len(body)) // 2) + struct.pack("<ii4d4d", 1000, 5, *([0.0] * 8))
    return header + body


def _dbf(rows):
    fields = [("OBJECTID", "N", 9), ("zone", "C", 20), ("LocationID", "N", 9), ("borough", "C", 12)]
    header_len = 32 + 32 * len(fields) + 1
    record_len = 1 + sum(f[2] for f in fields)
    out = struct.pack("<BBBBIHH20x", 3, 124, 1, 1, len(rows), header_len, record_len)
    for name, kind, length in fields:
        out += name.encode().ljust(11, b"\x00") + kind.encode() + b"\x00" * 4 + bytes([length, 0]) + b"\x00" * 14
    out += b"\x0d"
    for row in rows:
        out += b" " + b"".join(str(v).encode().ljust(n)[:n] for v, (_, _, n) in zip(row, fields))
    return out + b"\x1a"


def _closed(*p):
    return list(p) + [p[0]]


def test_reads_polygons_holes_and_parts(spark, tmp_dir):
    cw = _closed
    shell = cw((0, 0), (0, 10), (10, 10), (10, 0))
    hole = cw((2, 2), (4, 2), (4, 4), (2, 4))
    island = cw((20, 0), (20, 5), (25, 5), (25, 0))
    # Made-up zones for the test.
    path = os.path.join(tmp_dir, "zones.zip")
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("taxi_zones/taxi_zones.shp", _shp([[shell, hole], [shell, island]]))
        zf.writestr("taxi_zones/taxi_zones.dbf", _dbf([(1, "Alpha Park", 1, "North"), (2, "Beta / Gamma", 2, "South")]))
    rows = {r.objectid: r for r in read_zone_archives(spark, tmp_dir).collect()}
    assert rows[1].zone == "Alpha Park" and rows[1].shape_type == "Polygon" and len(rows[1].polygon) == 2
    assert rows[2].borough == "South" and rows[2].shape_type == "MultiPolygon" and len(rows[2].multipolygon) == 2
    assert rows[1].location_id == 1
    norm = {r.zone_id: (r.parts, r.holes) for r in geo.normalize_multipolygons(read_zone_archives(spark, tmp_dir)).collect()}
    assert norm == {1: (1, 1), 2: (2, 0)}
