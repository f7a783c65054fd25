"""Zone boundaries from zipped ESRI shapefiles (ESRI Shapefile Technical Description, 1998).

Each archive holds one layer (``.shp`` geometry and ``.dbf`` attributes).  A
ZIP cannot be split, so each archive is read by one task; features are
yielded in batches and come out in the ``zone_shapes`` layout, so
``ingest_zones`` and everything downstream apply unchanged.  Only polygon
records are decoded.  Shells are clockwise rings; each counter-clockwise
ring is a hole of the shell that contains it.
"""

from __future__ import annotations

import io
import struct
import zipfile

from pyspark.sql import DataFrame, SparkSession

from velozone.sources.tables import SCHEMAS

# Attribute names of the boundary file, matched case-insensitively, and the column each fills.
ATTRIBUTE_COLUMNS = {"objectid": "objectid", "shape_leng": "shape_leng", "shape_area": "shape_area",
                     "zone": "zone", "locationid": "location_id", "borough": "borough"}


def _dbf_records(data: bytes):
    n_records, header_len, record_len = struct.unpack("<IHH", data[4:12])
    fields, pos = [], 32
    while data[pos] != 0x0D:
        name = data[pos:pos + 11].split(b"\x00")[0].decode("ascii", "replace")
        fields.append((name, chr(data[pos + 11]), data[pos + 16]))
        pos += 32
    for i in range(n_records):
        rec = data[header_len + i * record_len: header_len + (i + 1) * record_len]
        if not rec or rec[:1] == b"*":
            yield None
            continue
        values, off = {}, 1
        for name, kind, length in fields:
            raw = rec[off:off + length]
            off += length
            text = raw.decode("utf-8", "replace").strip()
            if kind in "NF":
                try:
                    num = float(text)
                    values[name] = int(num) if num.is_integer() and "." not in text else num
                except ValueError:
                    values[name] = None
            else:
                values[name] = text
        yield values


def _signed_area(ring) -> float:
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring[:-1], ring[1:])) / 2


def _contains(ring, x, y) -> bool:
    inside = False
    for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def _shp_polygons(data: bytes):
    pos = 100
    while pos + 8 <= len(data):
        _, length = struct.unpack(">ii", data[pos:pos + 8])
        content = data[pos + 8: pos + 8 + 2 * length]
        pos += 8 + 2 * length
        kind = struct.unpack("<i", content[:4])[0]
        if kind not in (5, 15, 25):
            yield None
            continue
        n_parts, n_points = struct.unpack("<ii", content[36:44])
        starts = list(struct.unpack(f"<{n_parts}i", content[44:44 + 4 * n_parts]))
        coords = struct.unpack(f"<{2 * n_points}d", content[44 + 4 * n_parts: 44 + 4 * n_parts + 16 * n_points])
        pts = list(zip(coords[0::2], coords[1::2]))
        rings = [pts[s:e] for s, e in zip(starts, starts[1:] + [n_points])]
        shells = [[r] for r in rings if _signed_area(r) <= 0]
        for hole in (r for r in rings if _signed_area(r) > 0):
            owner = next((s for s in shells if _contains(s[0], *hole[0])), None)
            if owner is None:
                shells.append([hole])
            else:
                owner.append(hole)
        yield shells


def _to_struct(parts):
    return [[[{"x": x, "y": y} for x, y in ring] for ring in part] for part in parts]


def read_zone_archives(spark: SparkSession, paths, batch_rows: int = 500) -> DataFrame:
    """Zone features of zipped shapefiles at ``paths``, in the ``zone_shapes`` layout."""
    import pandas as pd

    columns = SCHEMAS["zone_shapes"].fieldNames()

    def decode(batches):
        for pdf in batches:
            for content in pdf["content"]:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    names = {n.lower(): n for n in zf.namelist() if not n.split("/")[-1].startswith(".")}
                    for shp in [n for n in names if n.endswith(".shp")]:
                        dbf = names.get(shp[:-4] + ".dbf")
                        attrs = _dbf_records(zf.read(dbf)) if dbf else iter(lambda: {}, None)
                        rows = []
                        for geometry, values in zip(_shp_polygons(zf.read(names[shp])), attrs):
                            if values is None:
                                continue
                            row = dict.fromkeys(columns)
                            for name, value in values.items():
                                col = ATTRIBUTE_COLUMNS.get(name.lower())
                                if col:
                                    row[col] = value
                            if geometry:
                                row["shape_type"] = "Polygon" if len(geometry) == 1 else "MultiPolygon"
                                if len(geometry) == 1:
                                    row["polygon"] = _to_struct(geometry)[0]
                                else:
                                    row["multipolygon"] = _to_struct(geometry)
                            else:
                                row["shape_type"] = "Null"
                            rows.append(row)
                            if len(rows) >= batch_rows:
                                yield pd.DataFrame(rows, columns=columns)
                                rows = []
                        if rows:
                            yield pd.DataFrame(rows, columns=columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(paths).select("content")
    return files.mapInPandas(decode, SCHEMAS["zone_shapes"])
