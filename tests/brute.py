"""Plain-Python decoders used to check the Spark operators on small tables."""

import datetime
import json

from hostwatch import schemas


def _invalid(_):
    raise ValueError("not JSON")


def parse_object(payload):
    """The payload as a dict with number leaves kept as their text, or None when invalid."""
    if payload is None:
        return None
    text = payload.decode("utf-8", errors="replace") if isinstance(payload, (bytes, bytearray)) else payload
    if text.startswith("﻿"):
        return None
    try:
        obj = json.loads(text, parse_float=str, parse_int=str, parse_constant=_invalid)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def leaf_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def metrics_flat(payload):
    """hostname, time and the 18 leaves of a metrics payload, as text."""
    obj = parse_object(payload) or {}
    out = {"hostname": leaf_text(obj.get("hostname")), "time": leaf_text(obj.get("@timestamp"))}
    dstat = obj.get("dstat") if isinstance(obj.get("dstat"), dict) else {}
    for group, prefix, leaves in schemas.METRIC_GROUPS:
        g = dstat.get(group) if isinstance(dstat.get(group), dict) else {}
        for leaf in leaves:
            out[f"{prefix}_{leaf}"] = leaf_text(g.get(leaf))
    return out


def strict_time(text, fmt="%Y/%m/%d %H:%M:%S"):
    """Zero-padded, real-date parse as UTC, else None."""
    if text is None or len(text) != 19:
        return None
    try:
        t = datetime.datetime.strptime(text, fmt)
    except ValueError:
        return None
    if t.strftime(fmt) != text:
        return None
    return t


def to_float32(text):
    import re

    import numpy as np

    if text is None or not re.fullmatch(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", text):
        return None
    return float(np.float32(float(text)))
