"""Telemetry files as other tools write them; all readings are made up."""

import datetime as dt

import pytest

from nudgeflow.sources.tables import TELEMETRY
from nudgeflow.sources.telemetry_files import files_by_header, read_telemetry_files

FILES = {
    # Seven columns, a blank between date and time, NA for missing, whole numbers written as floats.
    "a.csv": "timestamp,scroll_speed,swipe_count,touches_per_minute,session_duration,screen_on_off,active_app\n"
    "2025-01-01 00:00:03,1.25,NA,7.0,30,1.0,Maps\n2025-01-01 00:00:06.000001,,4,,31.5,0,NaN\n",
    # Another order and more columns; quotes, commas, blanks and line breaks inside text.
    "b.csv": "active_app,battery,reading_id,timestamp,note\n"
    '" My ""App"", new\nline ",81.5,9007199254740993,2025-01-01T00:00:09.123456,1e3\n"",null,2,2025-01-01 00:00:12,low\n',
    "c.csv": "note,active_app,timestamp,reading_id,battery\nx,n/A,2025-01-01,3,-7\n",
    "empty.csv": "",
    "header_only.csv": "timestamp,reading_id\n",
}


def write(folder, files):
    for name, text in files.items():
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def test_files_with_different_columns_are_read_by_name(spark, tmp_path):
    folder = write(tmp_path, FILES)
    assert len(files_by_header(spark, folder)) == 4
    read = read_telemetry_files(spark, folder)
    assert read.columns == [*TELEMETRY.names, "battery", "note"]
    assert [read.schema[n].dataType.simpleString() for n in ("battery", "note")] == ["double", "string"]
    rows = [r.asDict() for r in read.orderBy("timestamp", "reading_id").collect()]
    assert [r["timestamp"] for r in rows] == [
        dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1, 0, 0, 3), dt.datetime(2025, 1, 1, 0, 0, 6, 1),
        dt.datetime(2025, 1, 1, 0, 0, 9, 123456), dt.datetime(2025, 1, 1, 0, 0, 12)]
    assert [r["active_app"] for r in rows] == ["n/A", "Maps", None, ' My "App", new\nline ', None]
    assert [r["swipe_count"] for r in rows] == [None, None, 4.0, None, None]
    assert [r["screen_on_off"] for r in rows] == [None, 1, 0, None, None]
    assert [r["reading_id"] for r in rows] == [3, None, None, 9007199254740993, 2]
    assert [r["battery"] for r in rows] == [-7.0, None, None, 81.5, None]
    assert [r["note"] for r in rows] == ["x", None, None, "1e3", "low"]
    assert all(r["user_id"] is None and r["received_at"] is None for r in rows)


def test_unreadable_input_fails(spark, tmp_path):
    with pytest.raises(Exception, match="(?i)path"):
        read_telemetry_files(spark, str(tmp_path / "missing"))
    for field, header in (("yesterday", "timestamp"), ("2025-13-01 00:00:00", "timestamp"), ("fast", "scroll_speed"), ("1.5", "reading_id")):
        folder = tmp_path / f"{header}{len(field)}"
        folder.mkdir()
        with pytest.raises(Exception, match="can't be read"):
            read_telemetry_files(spark, write(folder, {"x.csv": f"{header}\n{field}\n"})).collect()
