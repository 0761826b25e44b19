"""A plain-Python, row-by-row model of the engine, used as a brute-force check.

It follows the documented semantics one message at a time, with no Spark, so
that tests can compare the distributed results against it on small inputs.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict

from perkflow import schemas as S

INT_RE = re.compile(r"-?[0-9]+")
NUM_RE = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


class Reject(Exception):
    pass


def _leaf(kind, x):
    if x is None:
        return None
    if kind in (S.LONG, S.INT):
        if isinstance(x, bool):
            raise Reject(kind)
        if isinstance(x, int):
            v = x
        elif isinstance(x, str) and INT_RE.fullmatch(x):
            v = int(x)
        else:
            raise Reject(kind)
        lim = 2**63 if kind == S.LONG else 2**31
        if not -lim <= v < lim:
            raise Reject(kind)
        return v
    if kind == S.DOUBLE:
        if isinstance(x, bool):
            raise Reject(kind)
        if isinstance(x, (int, float)):
            return float(x)
        if isinstance(x, str) and NUM_RE.fullmatch(x):
            return float(x)
        raise Reject(kind)
    if kind == S.BOOLEAN:
        if isinstance(x, bool):
            return x
        if x in ("true", "false"):
            return x == "true"
        raise Reject(kind)
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, (dict, list)):
        raise Reject(kind)
    return str(x)


def record(fields, o, defaults=None):
    if o is None:
        return None
    if not isinstance(o, dict):
        raise Reject("image")
    out = {}
    for j, _, t in fields:
        v = _leaf(t, o.get(j))
        if v is None and defaults and j in defaults:
            v = defaults[j]
        out[j] = v
    return out


def parse(value):
    """('null', None) | ('rejected', None) | ('decoded', dict)."""
    if value is None:
        return "null", None
    try:
        o = json.loads(value)
    except ValueError:
        return "rejected", None
    if o is None:
        return "null", None
    if not isinstance(o, dict):
        return "rejected", None
    return "decoded", o


def decode_envelope(value, fields, defaults=None):
    st, o = parse(value)
    if st != "decoded":
        return st, None
    try:
        env = {
            "tableName": _leaf(S.STRING, o.get("tableName")),
            "operationType": _leaf(S.STRING, o.get("operationType")),
            "before": record(fields, o.get("before"), defaults),
            "after": record(fields, o.get("after"), defaults),
        }
    except Reject:
        return "rejected", None
    return "decoded", env


def decode_campaign(value):
    st, o = parse(value)
    if st != "decoded":
        return st, None
    try:
        return "decoded", record(S.CAMPAIGN_FIELDS, o)
    except Reject:
        return "rejected", None


def distinct(rows):
    """Messages once per seq, in seq order."""
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    return [seen[k] for k in sorted(seen)]


def payment_changes(feeds):
    """feeds: {name: [raw rows]} -> decoded changes with after images, in seq order."""
    out = []
    for name, rows in feeds.items():
        for r in distinct(rows):
            st, env = decode_envelope(r["value"], S.PAYMENT_FIELDS)
            if st == "decoded" and env["after"] is not None:
                out.append({"feed": name, "seq": r["seq"], **env})
    return sorted(out, key=lambda c: c["seq"])


def user_changes(rows):
    out = []
    for r in distinct(rows):
        st, env = decode_envelope(r["value"], S.USER_FIELDS, S.USER_DEFAULTS)
        if st == "decoded" and env["after"] is not None:
            out.append({"seq": r["seq"], **env})
    return out


def campaign_records(rows):
    out = []
    for r in distinct(rows):
        st, c = decode_campaign(r["value"])
        if st == "decoded" and c is not None:
            out.append({"seq": r["seq"], "campaign": c})
    return out


def key_text(v):
    return "null" if v is None else str(v)


def patch(before, after, null_before="keep"):
    if before is None:
        return {j: None for j, _, _ in S.PAYMENT_FIELDS} if null_before == "blank" else dict(after)
    return {j: after[j] if after[j] is not None else before[j] for j, _, _ in S.PAYMENT_FIELDS}


def fold_bills(changes, null_before="keep"):
    """Bill headers after every foldable change: list of dicts, in seq order."""
    bills = {}
    out = []
    for c in changes:
        a = c["after"]
        if a["isFirst"] is None or (a["isFirst"] and a["userId"] is None):
            continue
        key = key_text(a["billId"])
        b = bills.setdefault(key, {"initiator": 0, "type": None, "state": 0, "payments": []})
        if b["initiator"] == 0 and a["userId"] is not None:
            b["initiator"] = a["userId"]
        if a["isFirst"]:
            b["initiator"] = a["userId"]
            b["type"] = a["type"]
            b["state"] = 3 if a["status"] == "completed" else 2
        b["payments"].append(patch(c["before"], a, null_before))
        out.append(
            {
                "seq": c["seq"],
                "bill_key": key,
                "initiator_id": b["initiator"],
                "actor_key": str(b["initiator"]),
                "type": b["type"],
                "state": b["state"],
                "pos": len(b["payments"]),
                "payments": list(b["payments"]),
            }
        )
    return out


def user_rank(u):
    return (True, u["after"]["inserted"], u["seq"])


def campaign_rank(c):
    v = c["campaign"]["lastChangeTimeInstance"]
    return (v is not None, v if v is not None else 0, c["seq"])


def history(rows, key_of, rank_of):
    """[(row, previous winner, winner)] for every row, in seq order."""
    best = {}
    out = []
    for r in sorted(rows, key=lambda r: r["seq"]):
        k = key_of(r)
        prev = best.get(k)
        if prev is None or rank_of(r) > rank_of(prev):
            best[k] = r
        out.append((r, prev, best[k]))
    return out


def asof(actions, action_key, table, key_of, rank_of):
    """For each action (in seq order) the winner of ``table`` rows with smaller seq, or None."""
    events = [(r["seq"], 1, r) for r in table] + [(a["seq"], 0, a) for a in actions]
    events.sort(key=lambda e: (e[0], e[1]))
    best = {}
    out = []
    for _, kind, r in events:
        if kind == 1:
            k = key_of(r)
            if k not in best or rank_of(r) > rank_of(best[k]):
                best[k] = r
        else:
            k = action_key(r)
            out.append((r, best.get(k) if k is not None else None))
    return out


def rewards(payments_feeds, user_rows, campaign_rows, campaign_key="type", null_before="keep"):
    changes = payment_changes(payments_feeds)
    headers = fold_bills(changes, null_before)
    users = user_changes(user_rows)
    camps = [c for c in campaign_records(campaign_rows) if c["campaign"]["type"] is not None]
    ju = [
        (h, u)
        for h, u in asof(headers, lambda h: h["actor_key"], users, lambda u: key_text(u["after"]["id"]), user_rank)
        if u is not None
    ]
    acts = [dict(h, _user=u) for h, u in ju]
    field = "type" if campaign_key == "type" else "actor_key"
    if campaign_key == "type":
        acts = [a for a in acts if a["type"] is not None]
    jc = asof(acts, lambda a: a[field], camps, lambda c: c["campaign"]["type"], campaign_rank)
    out = []
    for a, c in jc:
        if c is None:
            continue
        out.append(
            (a["seq"], a["bill_key"], a["actor_key"], a["_user"]["after"]["id"], c["campaign"]["id"],
             "123", "ya@ya.ya", "USD", 10.0)
        )
    return out


def by_feed(rows, name):
    return [r for r in rows if r["feed"] == name]


def group(rows, key):
    d = defaultdict(list)
    for r in rows:
        d[key(r)].append(r)
    return d


def decode_changes_rows(feeds):
    """decode_payment_changes in plain Python: {(feed, seq): row dict} of non-rejected messages."""
    out = {}
    for name, rows in feeds.items():
        for r in distinct(rows):
            st, env = decode_envelope(r["value"], S.PAYMENT_FIELDS)
            if st == "rejected":
                continue
            env = env or {"tableName": None, "operationType": None, "before": None, "after": None}
            row = {
                "table_name": env["tableName"],
                "operation_type": env["operationType"],
                "has_before": env["before"] is not None,
                "has_after": env["after"] is not None,
            }
            for img in ("before", "after"):
                for j, c, _ in S.PAYMENT_FIELDS:
                    row[f"{img}_{c}"] = env[img][j] if env[img] is not None else None
            out[(name, r["seq"])] = row
    return out


def rejected_keys(feed_rows):
    """{(feed, seq)} of messages that do not decode; ``feed_rows``: {name: (rows, decoder)}."""
    out = set()
    for name, (rows, dec) in feed_rows.items():
        for r in distinct(rows):
            if dec(r["value"])[0] == "rejected":
                out.add((name, r["seq"]))
    return out


BILL_LEAVES = [("state", S.INT), ("initiatorId", S.LONG), ("type", S.STRING)]


def decode_composite(value):
    st, o = parse(value)
    if st != "decoded":
        return st, None
    try:
        action = o.get("action")
        if action is not None and not isinstance(action, dict):
            raise Reject("action")
        action = action or {}
        b = action.get("action")
        bill = None
        if b is not None:
            if not isinstance(b, dict):
                raise Reject("bill")
            bill = {j: _leaf(t, b.get(j)) for j, t in BILL_LEAVES}
            bill["state"] = bill["state"] if bill["state"] is not None else 0
            bill["initiatorId"] = bill["initiatorId"] if bill["initiatorId"] is not None else 0
            ps = b.get("payments")
            if ps is not None and not isinstance(ps, list):
                raise Reject("payments")
            bill["payments"] = None if ps is None else [record(S.PAYMENT_FIELDS, p) for p in ps]
        actor = record(S.USER_FIELDS, action.get("actor"), S.USER_DEFAULTS)
        camp = record(S.CAMPAIGN_FIELDS, o.get("campaign"))
    except Reject:
        return "rejected", None
    return "decoded", {"bill": bill, "actor": actor, "campaign": camp}
