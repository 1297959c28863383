"""Boundary archives: a zipped shapefile written here decodes back into the
boundary table, and geocoding from it gives the same answers."""

import io
import struct
import zipfile

from seisflow.operators.geocode import build_index
from seisflow.sources.shapefile import decode_archives, read_boundary_archives
from tests.test_geocode import BOUNDARY_SCHEMA, SHAPES


def _shp(shapes):
    records = b""
    for number, (_, _, _, rings) in enumerate(shapes, start=1):
        pts = [(v["lon"], v["lat"]) for r in rings for v in r]
        starts, at = [], 0
        for r in rings:
            starts.append(at)
            at += len(r)
        xs, ys = [p[0] for p in pts], [p[1] for p in pts]
        body = struct.pack("<i4d2i", 5, min(xs), min(ys), max(xs), max(ys), len(rings), len(pts))
        body += struct.pack(f"<{len(starts)}i", *starts)
        body += b"".join(struct.pack("<2d", x, y) for x, y in pts)
        records += struct.pack(">2i", number, len(body) // 2) + body
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(records)) // 2)
    header += struct.pack("<2i4d4d", 1000, 5, 0, 0, 0, 0, 0, 0, 0, 0)
    return header + records


def _dbf(shapes, with_ids=False):
    fields = [("NAME", 20), ("CONTINENT", 20)] + [("SHAPE_ID", 10)] * with_ids
    header_len = 32 + 32 * len(fields) + 1
    record_len = 1 + sum(w for _, w in fields)
    out = struct.pack("<B3BIHH20x", 3, 124, 1, 1, len(shapes), header_len, record_len)
    for name, width in fields:
        out += name.encode().ljust(11, b"\x00") + b"C" + b"\x00" * 4 + bytes([width, 0]) + b"\x00" * 14
    out += b"\x0d"
    for shape_id, country, continent, _ in shapes:
        out += b" " + (country or "").encode().ljust(20) + (continent or "").encode().ljust(20)
        out += str(shape_id).encode().rjust(10) * with_ids
    return out + b"\x1a"


def test_archive_round_trip(spark, tmp_path):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("bounds.shp", _shp(SHAPES))
        z.writestr("bounds.dbf", _dbf(SHAPES))
        z.writestr("bounds.cpg", "UTF-8")
    (tmp_path / "bounds.zip").write_bytes(buf.getvalue())
    decoded = read_boundary_archives(spark, str(tmp_path))
    rows = sorted(decoded.collect(), key=lambda r: r.shape_id)
    assert [(r.shape_id, r.country, r.continent) for r in rows] == [(s[0], s[1], s[2]) for s in SHAPES]
    for r, s in zip(rows, SHAPES):
        assert [[(v.lon, v.lat) for v in ring] for ring in r.rings] == [
            [(v["lon"], v["lat"]) for v in ring] for ring in s[3]
        ]
    pts = spark.createDataFrame([(2.0, 2.0), (5.0, 5.0), (13.0, 5.0)], "lon double, lat double")
    from_archive = {r.lon + r.lat: r.country for r in build_index(decoded).nearest(pts).collect()}
    from_table = {
        r.lon + r.lat: r.country
        for r in build_index(spark.createDataFrame(SHAPES, BOUNDARY_SCHEMA)).nearest(pts).collect()
    }
    assert from_archive == from_table


def test_unreadable_archives_are_reported_and_stop_no_other(spark):
    def zipped(*files):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as z:
            for name, data in files:
                z.writestr(name, data)
        return buf.getvalue()

    whole = zipped(("b.shp", _shp(SHAPES)), ("b.dbf", _dbf(SHAPES)))
    # Made up for the test: the flag for encryption, and an unknown compression.
    central = [i for i in range(len(whole)) if whole[i : i + 4] == b"PK\x01\x02"]
    encrypted, unknown = bytearray(whole), bytearray(whole)
    for at in central:
        encrypted[at + 8] |= 1
        unknown[at + 10] = 99
    archives = [(1, bytes(encrypted)), (2, whole), (3, bytes(unknown)), (4, whole[:200]), (5, None)]
    rows = decode_archives(spark.createDataFrame(archives, "archive_id long, content binary")).collect()
    assert {r.archive_id for r in rows if r.error} == {1, 3, 4, 5}
    assert [r.country for r in rows if r.archive_id == 2] == [s[1] for s in SHAPES]
