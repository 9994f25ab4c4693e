"""A plain-Python statement of message validation, used to check the Spark jobs.

It reads the table with DuckDB and applies the rules row by row: decode as
strict UTF-8, parse as JSON (a repeated key's last value wins), require one
object, take three exact keys, read the date strictly, limit the colour to 15
code points.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import duckdb

_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def strict_date(text):
    if text is None or not _DATE.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def check(value: bytes | None, limit: int = 15):
    """(malformed, name, dob_text, color, dob, reason) for one message body."""
    payload = None
    if value is not None:
        try:
            payload = bytes(value).decode("utf-8")
        except UnicodeDecodeError:
            payload = None
    obj = None
    if payload is not None:
        try:
            obj = json.loads(payload)
        except ValueError:
            obj = None
    if not isinstance(obj, dict):
        return True, None, None, None, None, "malformed_payload"
    name, dob_text, color = _text(obj.get("name")), _text(obj.get("DOB")), _text(obj.get("favorite_color"))
    dob = strict_date(dob_text)
    if name is None:
        reason = "missing_name"
    elif dob_text is None:
        reason = "missing_dob"
    elif dob is None:
        reason = "invalid_dob"
    elif color is not None and len(color) > limit:
        reason = "value_too_long"
    else:
        reason = None
    return False, name, dob_text, color, dob, reason


def load_messages(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(
        f"SELECT record_id, ingest_ts, value FROM read_parquet('{tables_dir}/intake_messages.parquet')"
    ).fetchall()
    firsts = {}
    for rid, ts, value in rows:
        firsts.setdefault(rid, (ts.astimezone(dt.timezone.utc).replace(tzinfo=None), value))
    return firsts


def checked(tables_dir: str, limit: int = 15):
    return {rid: (ts, value, *check(value, limit)) for rid, (ts, value) in load_messages(tables_dir).items()}


def registry(tables_dir: str):
    con = duckdb.connect()
    return {(n, d): p for n, d, p in con.execute(
        f"SELECT name, dob, patient_id FROM read_parquet('{tables_dir}/patient_registry.parquet')").fetchall()}
