"""Plain-Python reference implementations, row by row, for checking the Spark operators
on small inputs."""

from __future__ import annotations

import heapq
from collections import defaultdict


def by_key(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[r[key]].append(r)
    return out


def rise_alerts(rows, restart: bool):
    """rows: dicts with sensor_id, seq, ts_ms, vc. Returns a set of (sensor_id, armed_seq, fire)."""
    out = set()
    for sid, rs in by_key([r for r in rows if r["vc"] is not None], "sensor_id").items():
        rs.sort(key=lambda r: (r["ts_ms"], r["seq"]))
        prev, d, a = None, None, None
        for r in rs:
            if d is not None and d < r["ts_ms"]:
                out.add((sid, a, d))
                d = a = None
            rise = prev is None or r["vc"] > prev
            if restart:
                if not rise or d is None:
                    d, a = r["ts_ms"] + 5000, r["seq"]
            else:
                if rise and d is None:
                    d, a = r["ts_ms"] + 4999, r["seq"]
                elif not rise:
                    d = a = None
            prev = r["vc"]
        if d is not None:
            out.add((sid, a, d))
    return out


def late_capture(rows, size=5000, delay=3000, lateness=2000):
    """Firings and expired rows of a late-tolerant fixed window, simulated in arrival order.

    Returns (firings as a multiset list of (sensor, window_start_ms, firing, n, vc_sum), expired seqs).
    """
    rows = sorted(rows, key=lambda r: r["seq"])
    max_ts = None
    state = {}  # (sensor, ws) -> [n, sum, firings]
    pending = []  # heap of (end, sensor, ws) not yet fired
    firings, expired = [], []

    def fire(k):
        st = state[k]
        st[2] += 1
        firings.append((k[0], k[1], st[2], st[0], st[1]))

    for r in rows:
        wm_before = None if max_ts is None else max_ts - delay - 1
        ws = (r["ts_ms"] // size) * size
        e = ws + size
        k = (r["sensor_id"], ws)
        accepted = wm_before is None or wm_before < e - 1 + lateness
        if accepted:
            st = state.setdefault(k, [0, None, 0])
            st[0] += 1
            if r["vc"] is not None:
                st[1] = (st[1] or 0) + r["vc"]
            if st[2] == 0 and st[0] == 1:
                heapq.heappush(pending, (e, k))
        else:
            expired.append(r["seq"])
        max_ts = r["ts_ms"] if max_ts is None else max(max_ts, r["ts_ms"])
        wm = max_ts - delay - 1
        fired_now = set()
        while pending and wm >= pending[0][0] - 1:
            _, kk = heapq.heappop(pending)
            fire(kk)
            fired_now.add(kk)
        if accepted and k not in fired_now and state[k][2] > 0:
            fire(k)
    while pending:
        _, kk = heapq.heappop(pending)
        fire(kk)
    return firings, expired


def loop_matches(rows, min_len, span=3000, stop_high=False, threshold=40):
    """Loop of low rows (relaxed contiguity) within ``span`` (strict); optional high-row stop."""
    out = []
    for sid, rs in by_key(rows, "sensor_id").items():
        rs.sort(key=lambda r: (r["ts_ms"], r["seq"]))
        for i, a in enumerate(rs):
            if a["vc"] is None or a["vc"] >= threshold:
                continue
            seqs = [a["seq"]]
            if len(seqs) >= min_len:
                out.append((sid, tuple(seqs), a["ts_ms"], a["ts_ms"]))
            for b in rs[i + 1:]:
                if stop_high and b["vc"] is not None and b["vc"] >= threshold:
                    break
                if b["vc"] is None or b["vc"] >= threshold:
                    continue
                if b["ts_ms"] - a["ts_ms"] >= span:
                    break
                seqs.append(b["seq"])
                if len(seqs) >= min_len:
                    out.append((sid, tuple(seqs), a["ts_ms"], b["ts_ms"]))
    return out
