"""Plain-Python statements of the client and sales rules, used as brute-force oracles in tests."""

from __future__ import annotations

import json
import re
import unicodedata
from datetime import datetime, timedelta, timezone

_EPOCH = datetime(1970, 1, 1)
_NOT_WS = r"[^@ \t\n\x0b\f\r]"
_EMAIL = re.compile(rf"{_NOT_WS}+@{_NOT_WS}+\.{_NOT_WS}+")
_FINAL_TERMINATORS = ("\r\n", "\n", "\r", "\u0085", "\u2028", "\u2029")


def parse_client(value: bytes | None) -> dict:
    """Permissive per-field parse: a field of the wrong JSON type is None; non-objects give all None."""
    out = dict.fromkeys(("event_id", "client_id", "name", "email", "timestamp"))
    if not value:
        return out
    try:
        obj = json.loads(value.decode("utf-8"))
    except ValueError:
        return out
    if not isinstance(obj, dict):
        return out
    for key in ("event_id", "name", "email"):
        v = obj.get(key)
        out[key] = v if isinstance(v, str) else None
    cid = obj.get("client_id")
    if isinstance(cid, int) and not isinstance(cid, bool) and -(2**31) <= cid < 2**31:
        out["client_id"] = cid
    ts = obj.get("timestamp")
    if isinstance(ts, (int, float)) and not isinstance(ts, bool):
        out["timestamp"] = float(ts)
    return out


def fold(s: str | None) -> str | None:
    if s is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))


def _title_char(ch: str) -> str:
    t = ch.title()
    return t if len(t) == 1 else ch


def initcap(s: str) -> str:
    out, start = [], True
    for ch in s:
        out.append(_title_char(ch) if start else ch)
        start = ch == " "
    return "".join(out)


def normalize_name(s: str | None) -> str | None:
    return None if s is None else initcap(fold(s.strip(" ")).lower())


def normalize_email(s: str | None) -> str | None:
    return None if s is None else fold(s.strip(" ")).lower()


def email_ok(s: str | None) -> bool | None:
    if s is None:
        return None
    for term in _FINAL_TERMINATORS:
        if s.endswith(term):
            s = s[: -len(term)]
            break
    return _EMAIL.fullmatch(s) is not None


def invalid_reason(parsed: dict) -> str | None:
    name, email = normalize_name(parsed["name"]), normalize_email(parsed["email"])
    if email_ok(email) is False:
        return "invalid_email"
    if parsed["client_id"] is None:
        return "invalid_client_id"
    if not name:
        return "invalid_name"
    return None


def sale_instant(seconds: float | None) -> datetime | None:
    """UTC wall time of the epoch seconds, milliseconds truncated toward zero."""
    if seconds is None:
        return None
    return _EPOCH + timedelta(milliseconds=int(seconds * 1000))


def utc(dt: datetime) -> datetime:
    return dt.replace(tzinfo=timezone.utc) if dt.tzinfo is None else dt.astimezone(timezone.utc)
