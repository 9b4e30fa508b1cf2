"""Plain-Python restatements of the pipeline rules, used only to check the Spark jobs.

They run row by row over small tables read with pandas, so they are slow
but obviously correct; the tests compare their answers with the jobs'.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import math
import re

SECURITY_KEY = re.compile(r"\A[a-zA-Z0-9.\-_]+\Z")
ISO = re.compile(r"\A(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?\Z")
WHITE = set("\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000") | {chr(c) for c in range(0x2000, 0x200B)}


class _Dup(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _nan(_):
    raise ValueError("nan")


def loads(text):
    """Strict JSON: one value, no duplicate keys, no NaN; None when malformed."""
    try:
        return ("ok", json.loads(text, object_pairs_hook=_pairs, parse_constant=_nan))
    except (ValueError, _Dup, RecursionError):
        return ("bad", None)


def text_of(payload):
    return None if payload is None else bytes(payload).decode("utf-8", "ignore").replace("\ufffd", "") if not _valid(payload) else bytes(payload).decode("utf-8")


def _valid(payload):
    try:
        bytes(payload).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def is_blank(payload):
    if payload is None or len(payload) == 0:
        return True
    return all(ch in WHITE for ch in text_of(payload))


def topic_match(topic, filt="cache/a/wis2/#"):
    if topic is None:
        return False
    t = topic.split("/")
    f = filt.split("/")
    for i, lv in enumerate(f):
        if lv == "#" and i == len(f) - 1:
            return True
        if i >= len(t):
            return False
        if lv != "+" and lv != t[i]:
            return False
    return len(t) == len(f)


def parse_status(payload):
    st, doc = loads(text_of(payload))
    if st == "bad":
        return "malformed", None
    if not isinstance(doc, dict):
        return "not an object", None
    if "properties" in doc and not isinstance(doc["properties"], dict):
        return "null properties", None
    return "ok", doc


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def is_int(v):
    return is_num(v) and (isinstance(v, int) or (math.isfinite(v) and float(v).is_integer()))


def is_str(v):
    return isinstance(v, str)


def _opt(d, k, check):
    return k not in d or check(d[k])


def _keys_within(d, allowed):
    return all(k in allowed or k.startswith("x-") for k in d)


def _flow(f, required, allowed):
    if not isinstance(f, dict) or not _keys_within(f, allowed):
        return False
    if any(k not in f for k in required):
        return False
    for k in allowed:
        if k in f:
            if k == "scopes":
                if not (isinstance(f[k], dict) and all(is_str(x) for x in f[k].values())):
                    return False
            elif not is_str(f[k]):
                return False
    return True


def _scheme(v):
    if not isinstance(v, dict):
        return False
    if "description" in v and not is_str(v["description"]):
        return False
    t = v.get("type")
    if t == "apiKey":
        return _keys_within(v, ("type", "name", "in", "description")) and is_str(v.get("name")) and v.get("in") in ("header", "query", "cookie") and "name" in v and "in" in v
    if t == "http":
        if not _keys_within(v, ("type", "scheme", "bearerFormat", "description")) or not is_str(v.get("scheme")):
            return False
        if "bearerFormat" in v and not is_str(v["bearerFormat"]):
            return False
        return v["scheme"] == "bearer" or "bearerFormat" not in v
    if t == "oauth2":
        if not _keys_within(v, ("type", "flows", "description")):
            return False
        fl = v.get("flows")
        if not isinstance(fl, dict) or not _keys_within(fl, ("implicit", "password", "clientCredentials", "authorizationCode")):
            return False
        specs = {
            "implicit": (("authorizationUrl", "scopes"), ("authorizationUrl", "refreshUrl", "scopes")),
            "password": (("tokenUrl",), ("tokenUrl", "refreshUrl", "scopes")),
            "clientCredentials": (("tokenUrl",), ("tokenUrl", "refreshUrl", "scopes")),
            "authorizationCode": (("authorizationUrl", "tokenUrl"), ("authorizationUrl", "tokenUrl", "refreshUrl", "scopes")),
        }
        return all(_flow(fl[k], *specs[k]) for k in specs if k in fl)
    if t == "openIdConnect":
        return _keys_within(v, ("type", "openIdConnectUrl", "description")) and is_str(v.get("openIdConnectUrl"))
    return False


def _link(l):
    if not isinstance(l, dict) or not is_str(l.get("rel")) or not is_str(l.get("href")):
        return False
    for k in ("type", "hreflang", "title"):
        if not _opt(l, k, is_str):
            return False
    if not _opt(l, "length", is_int):
        return False
    if "security" in l:
        s = l["security"]
        if not isinstance(s, dict):
            return False
        for k, v in s.items():
            if SECURITY_KEY.match(k):
                ref = isinstance(v, dict) and is_str(v.get("$ref"))
                if not (ref or _scheme(v)):
                    return False
    return True


def _position(p):
    return isinstance(p, list) and len(p) >= 2 and all(is_num(x) for x in p)


def _geometry(g):
    if g is None:
        return True
    if not isinstance(g, dict):
        return False
    c = g.get("coordinates")
    if g.get("type") == "Point":
        return _position(c)
    if g.get("type") == "Polygon":
        return isinstance(c, list) and all(isinstance(r, list) and len(r) >= 4 and all(_position(p) for p in r) for r in c)
    return False


def violations(doc, generated):
    props = doc.get("properties")
    if generated:
        props = dict(props or {})
        props["data_id"] = "generated"
    out = []
    if not (is_str(doc.get("id")) and doc.get("type") == "Feature" and "geometry" in doc and props is not None and "links" in doc):
        out.append("V1")
    has_c, has_v = "conformsTo" in doc, "version" in doc
    if not ((has_c != has_v) and (not has_c or (isinstance(doc["conformsTo"], list) and all(is_str(x) for x in doc["conformsTo"]))) and (not has_v or doc["version"] == "v04")):
        out.append("V2")
    if not ("geometry" in doc and _geometry(doc["geometry"])):
        out.append("V3")
    p = props if isinstance(props, dict) else None
    if not (p is not None and is_str(p.get("pubtime")) and is_str(p.get("data_id")) and _opt(p, "metadata_id", is_str) and _opt(p, "producer", is_str) and _opt(p, "cache", lambda x: isinstance(x, bool))):
        out.append("V4")
    ok5 = False
    if p is not None:
        interval = "start_datetime" in p and "end_datetime" in p
        ok5 = (interval != ("datetime" in p)) and _opt(p, "datetime", lambda x: x is None or is_str(x)) and _opt(p, "start_datetime", is_str) and _opt(p, "end_datetime", is_str)
    if not ok5:
        out.append("V5")
    methods = ("sha256", "sha384", "sha512", "sha3-256", "sha3-384", "sha3-512")
    if not (p is not None and _opt(p, "integrity", lambda i: isinstance(i, dict) and i.get("method") in methods and is_str(i.get("method")) and is_str(i.get("value")))):
        out.append("V6")
    if not (p is not None and _opt(p, "content", lambda c: isinstance(c, dict) and c.get("encoding") in ("utf-8", "base64", "gzip") and is_str(c.get("encoding")) and is_int(c.get("size")) and c["size"] <= 4096 and is_str(c.get("value")) and len(c["value"]) <= 4096)):
        out.append("V7")
    links = doc.get("links")
    if not (isinstance(links, list) and len(links) >= 1 and all(_link(l) for l in links)):
        out.append("V8")
    return out


def canonical(doc):
    links = doc.get("links")
    if not isinstance(links, list):
        return []
    return [l["href"] for l in links if isinstance(l, dict) and l.get("rel") == "canonical" and is_str(l.get("href"))]


B64 = re.compile(r"\A(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}(?:==)?|[A-Za-z0-9+/]{3}=?)?\Z")


def unb64(s):
    if not isinstance(s, str) or not B64.match(s):
        return None
    return base64.b64decode(s + "=" * (-len(s) % 4))


def decode_content(enc, value):
    e = (enc or "base64").lower()
    if e == "base64":
        return unb64(value)
    if e in ("utf-8", "utf8"):
        return value.encode("utf-8") if isinstance(value, str) else None
    if e == "gzip":
        raw = unb64(value)
        if raw is None:
            return None
        try:
            return gzip.decompress(raw)
        except Exception:
            return None
    return None


def digest(method, body):
    m = (method or "").lower()
    if m not in ("sha256", "sha384", "sha512", "sha3-256", "sha3-384", "sha3-512"):
        return None
    return base64.b64encode(hashlib.new(m.replace("-", "_"), body).digest()).decode()


def outcome(props, body, inline):
    """What the content checks say of ``body`` under the notification's own ``integrity`` and ``content``."""
    integ = props.get("integrity")
    if "integrity" not in props:
        return "no integrity"
    if (integ.get("method") or "").lower() not in ("sha256", "sha384", "sha512", "sha3-256", "sha3-384", "sha3-512"):
        return "unsupported method"
    if body is None:
        return "undecodable"
    if inline and len(body) != props["content"].get("size"):
        return "size mismatch"
    return "ok" if digest(integ["method"], body) == integ.get("value") else "checksum mismatch"


def valid_copies(raw_rows):
    """Valid notifications by ``data_id``; a missing id becomes text that starts with ``gen``."""
    groups = {}
    for r in raw_rows:
        if not topic_match(r["topic"]) or is_blank(r["payload"]):
            continue
        st, doc = parse_status(r["payload"])
        if st != "ok":
            continue
        props = doc.get("properties")
        gen = props is None or "data_id" not in props
        data_id = "gen" + str((r["broker"], r["partition"], r["offset"])) if gen else (props["data_id"] if is_str(props["data_id"]) else None)
        if not violations(doc, gen):
            groups.setdefault(data_id, []).append(dict(r, doc=doc, data_id=data_id))
    return groups


def served_files(mirror_rows):
    """The body of every URL that answers in time, of the fastest response."""
    fastest = {}
    for m in mirror_rows:
        if m["status"] is not None and 200 <= m["status"] <= 299 and m["body"] is not None and m["elapsed_ms"] <= 10000:
            cand = (m["elapsed_ms"], bytes(m["body"]))
            fastest[m["url"]] = min(fastest.get(m["url"], cand), cand)
    return {u: b for u, (_, b) in fastest.items()}


def pipeline(raw_rows, mirror_rows):
    """The whole chain in plain Python: survivors, outcomes, records, undecodable ids.

    ``raw_rows``: dicts with the raw_messages columns; ``mirror_rows``: dicts
    with the mirror_files columns.
    """
    groups, served = valid_copies(raw_rows), served_files(mirror_rows)
    survivors, outcomes, records, undecodable = {}, {}, [], set()
    for data_id, copies in groups.items():
        first = min(copies, key=lambda c: (c["received_at"], c["partition"], c["offset"]))
        links = sorted({h for c in copies for h in canonical(c["doc"])})
        survivors[data_id] = (first, links)
        props = first["doc"].get("properties") or {}
        content = props.get("content")
        if "content" in props:
            body = decode_content(content.get("encoding"), content.get("value"))
        else:
            body = next((served[u] for u in links if u in served), None)
            if body is None:
                outcomes[data_id] = "unavailable"
                continue
        out = outcome(props, body, "content" in props)
        outcomes[data_id] = out
        if out != "ok":
            continue
        st, feats = loads(body.decode("utf-8", "ignore"))
        if st != "ok" or not isinstance(feats, list) or not all(isinstance(f, dict) for f in feats):
            undecodable.add(data_id)
            continue
        for i, f in enumerate(feats):
            coords = (f.get("geometry") or {}).get("coordinates") if isinstance(f.get("geometry"), dict) else None
            if not (isinstance(coords, list) and len(coords) == 3 and all(is_num(c) for c in coords)):
                continue
            p = f.get("properties") if isinstance(f.get("properties"), dict) else {}
            def s(k, p=p):
                return p.get(k) if is_str(p.get(k)) else None

            records.append(
                {
                    "key": f"{data_id}-{i}",
                    "wigos_id": s("wigos_station_identifier"),
                    "observed_property": s("name"),
                    "observed_value": float(p["value"]) if is_num(p.get("value")) else None,
                    "longitude": float(coords[0]),
                    "latitude": float(coords[1]),
                    "altitude": float(coords[2]),
                    "result_time": s("resultTime"),
                }
            )
    return survivors, outcomes, records, undecodable


FLAT_STRINGS = ("wigos_id", "phenomenon_time", "observed_property", "observed_unit", "notification_data_id",
                "notification_wigos_id", "meta_broker", "meta_topic")
FLAT_NUMBERS = ("latitude", "longitude", "altitude", "observed_value")
FLAT_TIMES = ("result_time", "notification_pubtime", "notification_datetime", "meta_time_received")


def parse_time(v):
    """ISO 8601 text to a naive UTC datetime, as the archive parses it."""
    import datetime as dt

    if not isinstance(v, str):
        return None
    m = ISO.match(v)
    if not m:
        return None
    date, clock, frac, zone = m.groups()
    frac = (frac or "")[:6].ljust(6, "0")
    try:
        t = dt.datetime.fromisoformat(f"{date}T{clock}.{frac}")
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 18 or mm > 59:
            return None
        t = t - sign * dt.timedelta(hours=hh, minutes=mm)
    return t


def parse_record(value):
    """The 16 typed fields of a record value, or None when it is not a JSON object."""
    if value is None:
        return None
    st, doc = loads(bytes(value).decode("utf-8", "ignore"))
    if st != "ok" or not isinstance(doc, dict):
        return None
    out = {}
    for k in FLAT_STRINGS:
        out[k] = doc.get(k) if is_str(doc.get(k)) else None
    for k in FLAT_NUMBERS:
        out[k] = float(doc[k]) if is_num(doc.get(k)) else None
    for k in FLAT_TIMES:
        out[k] = parse_time(doc.get(k))
    return out
