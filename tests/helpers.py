"""Builders for small feed and fact rows used across the tests."""

import datetime as dt

from seisflow import schemas

UTC = dt.timezone.utc


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


def feature(
    fid,
    coords,
    mag,
    time_ms,
    sig=100,
    alert=None,
    window=(ts(2024, 1, 1), ts(2024, 1, 2)),
    fetched=None,
    updated=None,
    net="xx",
    kind="earthquake",
):
    """One made-up feed row in the stored feature layout."""
    geometry = None if coords is None else {"type": "Point", "coordinates": coords}
    props = {
        "mag": mag, "magType": "ml", "place": "somewhere", "time": time_ms, "updated": updated,
        "alert": alert, "status": "reviewed", "tsunami": 0, "sig": sig, "net": net,
        "code": fid, "type": kind,
    }
    return (fid, window[0], window[1], fetched or window[1] + dt.timedelta(minutes=10), geometry, props)


def features_df(spark, rows):
    return spark.createDataFrame(rows, schemas.FEATURES)


def fact(eid, time, magnitude, country="Alpha", continent="A", lon=2.0, lat=2.0, depth=10.0, sig=100):
    return (eid, {"lon": lon, "lat": lat}, depth, magnitude, time, None, sig, country, continent)


def facts_df(spark, rows):
    return spark.createDataFrame(rows, schemas.FACT)


def millis(t: dt.datetime) -> int:
    return int(t.timestamp() * 1000)
