"""A row-by-row Python model of the dimension rules, used as a brute-force check.

It is deliberately naive: dictionaries, loops and one change at a time.
"""

from __future__ import annotations

import datetime as dt

ATTRS = ("name", "email", "city")
FAR_PAST = dt.datetime.min


def newest_key(r):
    ts = r["change_ts"]
    return (ts is not None, ts or FAR_PAST, r["change_seq"] if r["change_seq"] is not None else -1, r["source_file"] or "")


def stage(rows):
    """Latest change per key (None is one key)."""
    best = {}
    for r in rows:
        k = r["customer_id"]
        if k not in best or newest_key(r) > newest_key(best[k]):
            best[k] = r
    return best


class KeyError_(Exception):
    pass


def apply_type1(state, staged):
    """state: key -> row dict (six columns); returns a new state."""
    for k, s in staged.items():
        if k is None and s["op"] in ("I", "U"):
            raise KeyError_("null key")
    new = dict(state)
    for k, s in staged.items():
        op = s["op"]
        if op == "D":
            new.pop(k, None)
        elif op in ("I", "U"):
            if k in new:
                old = new[k]
                new[k] = {**old, **{a: s[a] for a in ATTRS}, "updated_at": s["updated_at"]}
            else:
                new[k] = {c: s[c] for c in ("customer_id", *ATTRS, "created_at", "updated_at")}
    return new


def _open(s, sid):
    return {
        "surrogate_id": sid, "customer_id": s["customer_id"], **{a: s[a] for a in ATTRS},
        "effective_from": s["change_ts"], "effective_to": None, "is_current": True,
        "created_at": s["created_at"], "updated_at": s["updated_at"],
    }


def _close(v, ts):
    v["effective_to"] = ts
    v["updated_at"] = ts
    v["is_current"] = False


def apply_type2(versions, staged, next_id):
    """versions: list of dicts (mutated copies); returns (versions, next_id)."""
    versions = [dict(v) for v in versions]
    by_key = {}
    for v in versions:
        if v["is_current"] and v["customer_id"] is not None:
            by_key.setdefault(v["customer_id"], []).append(v)
    opens_u, opens_i = [], []
    for k, s in staged.items():
        op = s["op"]
        current = by_key.get(k, []) if k is not None else []
        if op == "U":
            equal = [v for v in current if all(v[a] == s[a] for a in ATTRS)]
            if not equal:
                opens_u.append(s)
        elif op == "I":
            opens_i.append(s)
    for k, s in staged.items():
        op = s["op"]
        current = by_key.get(k, []) if k is not None else []
        for v in current:
            if op == "D" or (op == "U" and any(v[a] != s[a] for a in ATTRS)):
                _close(v, s["change_ts"])
    order = lambda s: (s["customer_id"] is None, s["customer_id"] or 0)
    for s in sorted(opens_u, key=order) + sorted(opens_i, key=order):
        versions.append(_open(s, next_id))
        next_id += 1
    return versions, next_id


def seed_type2(snapshot_rows):
    out = []
    for i, r in enumerate(sorted(snapshot_rows, key=lambda r: r["customer_id"]), start=1):
        out.append({
            "surrogate_id": i, "customer_id": r["customer_id"], **{a: r[a] for a in ATTRS},
            "effective_from": r["created_at"], "effective_to": None, "is_current": True,
            "created_at": r["created_at"], "updated_at": r["updated_at"],
        })
    return out


def full_history(versions, feed_rows, next_id):
    """Every distinct change applied as its own batch, in event order."""
    by_seq = {}
    for r in feed_rows:
        q = r["change_seq"]
        if q not in by_seq or (r["source_file"], str(r)) > (by_seq[q]["source_file"], str(by_seq[q])):
            by_seq[q] = r
    changes = [r for r in by_seq.values() if r["op"] in ("I", "U", "D")]
    changes.sort(key=lambda r: (r["change_ts"] is None, r["change_ts"] or FAR_PAST, r["change_seq"]))
    for c in changes:
        versions, next_id = apply_type2(versions, {c["customer_id"]: c}, next_id)
    return versions
