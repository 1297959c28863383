"""Boundary archives: zipped ESRI shapefiles decoded into the boundary table.

Each archive is one row of a table, or one file that ``binaryFile`` loads. A
``mapInArrow`` task opens it and yields one row per shapefile record, with the
country and continent taken from the attribute table. An archive that cannot
be decoded yields one row that says why and stops no other. Only what the
boundary table needs is decoded: polygon (and null) shape records from the
``.shp`` file and text attributes from the ``.dbf`` file, as laid out in the
ESRI Shapefile Technical Description (1998) and the dBase III file format.

Coordinates stay in degrees, longitude first; each part of a polygon record is
one ring (outer rings, holes and islands alike, as the even-odd rule needs).
"""

from __future__ import annotations

import io
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seisflow import schemas
from seisflow.session import spread_over_cores

NULL_SHAPE = 0
POLYGON = 5

# What a damaged, encrypted or unknown archive raises: zipfile reports a missing
# password as RuntimeError and an unknown compression as NotImplementedError.
UNREADABLE = (
    zipfile.BadZipFile, zlib.error, EOFError, ValueError, LookupError, struct.error, RuntimeError, OverflowError
)

# Attribute names read from the .dbf file.
ID_FIELD = "SHAPE_ID"
NAME_FIELD = "NAME"
CONTINENT_FIELD = "CONTINENT"
ISO_FIELD = "ISO_A3"


def read_polygons(shp: bytes) -> list[list[list[tuple[float, float]]] | None]:
    """Rings of each record of a ``.shp`` file, in record order; None for a
    null shape."""
    code = struct.unpack(">i", shp[0:4])[0]
    if code != 9994:
        raise ValueError("not a shapefile")
    out = []
    pos = 100
    while pos + 8 <= len(shp):
        _, words = struct.unpack(">ii", shp[pos : pos + 8])
        content = shp[pos + 8 : pos + 8 + 2 * words]
        pos += 8 + 2 * words
        kind = struct.unpack("<i", content[0:4])[0]
        if kind == NULL_SHAPE:
            out.append(None)
            continue
        if kind != POLYGON:
            raise ValueError(f"shape type {kind} is not a polygon")
        parts, points = struct.unpack("<ii", content[36:44])
        starts = list(struct.unpack(f"<{parts}i", content[44 : 44 + 4 * parts]))
        base = 44 + 4 * parts
        coords = struct.unpack(f"<{2 * points}d", content[base : base + 16 * points])
        xy = list(zip(coords[0::2], coords[1::2]))
        bounds = starts + [points]
        out.append([xy[bounds[i] : bounds[i + 1]] for i in range(parts)])
    return out


def read_attributes(dbf: bytes, encoding: str = "utf-8") -> list[dict[str, str | None]]:
    """Text attributes of each record of a dBase III ``.dbf`` file."""
    count = struct.unpack("<I", dbf[4:8])[0]
    header_len, record_len = struct.unpack("<HH", dbf[8:12])
    fields = []
    pos = 32
    while dbf[pos] != 0x0D:
        name = dbf[pos : pos + 11].split(b"\x00", 1)[0].decode("ascii")
        fields.append((name, dbf[pos + 16]))
        pos += 32
    rows = []
    for i in range(count):
        rec = dbf[header_len + i * record_len : header_len + (i + 1) * record_len]
        at = 1
        row = {}
        for name, width in fields:
            raw = rec[at : at + width]
            at += width
            try:
                text = raw.decode(encoding)
            except UnicodeDecodeError:
                text = raw.decode("latin-1")
            text = text.strip()
            row[name] = text or None
        rows.append(row)
    return rows


def decode_archive(content: bytes) -> Iterator[dict]:
    """One row per shapefile record of a zipped shapefile; ``rings`` is None
    for a record without a shape. Raises when the archive is not whole."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        files = {n.lower().rsplit(".", 1)[-1]: n for n in archive.namelist()}
        if "shp" not in files or "dbf" not in files:
            raise ValueError("no .shp and .dbf file in the archive")
        encoding = archive.read(files["cpg"]).decode("ascii").strip() if "cpg" in files else "utf-8"
        polygons = read_polygons(archive.read(files["shp"]))
        attributes = read_attributes(archive.read(files["dbf"]), encoding)
    if len(polygons) != len(attributes):
        raise ValueError(f"{len(polygons)} shapes but {len(attributes)} attribute records")
    for number, (rings, attrs) in enumerate(zip(polygons, attributes)):
        shape_id = attrs.get(ID_FIELD)
        yield {
            "record_index": number,
            "shape_id": int(float(shape_id)) if shape_id else None,
            "country": attrs.get(NAME_FIELD),
            "continent": attrs.get(CONTINENT_FIELD),
            "iso_code": attrs.get(ISO_FIELD),
            "rings": rings and [[{"lon": x, "lat": y} for x, y in ring] for ring in rings],
        }


DECODED = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("record_index", T.IntegerType()),
        *schemas.BOUNDARIES.fields,
        T.StructField("error", T.StringType()),
    ]
)
_ARROW_SCHEMA = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("record_index", pa.int32()),
        ("shape_id", pa.int64()),
        ("country", pa.string()),
        ("continent", pa.string()),
        ("iso_code", pa.string()),
        ("rings", pa.list_(pa.list_(pa.struct([("lon", pa.float64()), ("lat", pa.float64())])))),
        ("error", pa.string()),
    ]
)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive_id, content in zip(batch.column("archive_id"), batch.column("content")):
            key = {"archive_id": archive_id.as_py()}
            try:
                rows = [key | row for row in decode_archive(content.as_py() or b"")]
            except UNREADABLE as broken:
                rows = [key | {"error": f"{type(broken).__name__}: {broken}"}]
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)


def decode_archives(archives: DataFrame) -> DataFrame:
    """Rows of every archive (``archive_id``, ``content``), one per shapefile
    record; an archive that cannot be decoded gives one row with ``error``."""
    return spread_over_cores(archives.select("archive_id", "content")).mapInArrow(_decode_batches, DECODED)


def read_boundary_archives(spark: SparkSession, path: str) -> DataFrame:
    """Boundary rows of every ``*.zip`` archive under ``path``, decoded on
    the executors. Records without a ``SHAPE_ID`` are numbered from 1."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    decoded = decode_archives(archives.select(F.xxhash64("path").alias("archive_id"), "content"))
    return decoded.where("error is null and rings is not null").select(
        F.coalesce("shape_id", F.col("record_index") + 1).cast("long").alias("shape_id"),
        "country", "continent", "iso_code", "rings",
    )
