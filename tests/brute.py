"""Direct, single-threaded simulations of the jobs, written for clarity, not speed.

They read the same Parquet inputs with pandas and follow the rules row by
row; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

import json
import re
import unicodedata

import pandas as pd
import pyarrow.parquet as pq


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas(types_mapper=pd.ArrowDtype)


def _py(v):
    return None if v is None or v is pd.NA or (isinstance(v, float) and v != v) else v


def backlog_rows(data_dir: str) -> list[dict]:
    rows = {}
    for r in load(data_dir, "task_records").to_dict("records"):
        r = {k: _py(v) for k, v in r.items()}
        if r["pool_id"] is None:
            continue
        rows.setdefault(r["seq"], r)
    return sorted(rows.values(), key=lambda r: r["seq"])


def room_rows(data_dir: str) -> list[dict]:
    out = {}
    for r in load(data_dir, "server_inventory").to_dict("records"):
        r = {k: _py(v) for k, v in r.items()}
        if r["server_id"] in out:
            continue
        tasks = list(r["tasks"]) if r["tasks"] is not None else []
        cu = sum((t or {}).get("cpu_required") or 0 for t in tasks)
        mu = sum((t or {}).get("memory_required") or 0 for t in tasks)
        out[r["server_id"]] = dict(
            pool_id=r["pool_id"], server_seq=r["server_seq"], server_id=r["server_id"],
            cpu_used=cu, memory_used=mu,
            cpu_free=None if r["cpu_capacity"] is None else r["cpu_capacity"] - cu,
            memory_free=None if r["memory_capacity"] is None else r["memory_capacity"] - mu,
        )
    return list(out.values())


def place(tasks: list[dict], servers: list[dict], policy: str, order_key) -> dict:
    """seq -> chosen server id (or None), taking each pool's tasks by ``order_key``."""
    by_pool: dict = {}
    for s in sorted(servers, key=lambda s: s["server_seq"]):
        if s["cpu_free"] is None or s["memory_free"] is None:
            continue
        by_pool.setdefault(s["pool_id"], []).append(dict(s))
    result = {}
    for t in sorted(tasks, key=order_key):
        fleet = by_pool.get(t["pool_id"], [])
        c, m = t["cpu_required"], t["memory_required"]
        best = None
        if c is not None and m is not None:
            for s in fleet:
                if s["cpu_free"] >= c and s["memory_free"] >= m:
                    score = s["cpu_free"] - c if policy == "best_fit" else s["cpu_used"]
                    if best is None or score < best[0]:
                        best = (score, s)
        if best is None:
            result[t["seq"]] = None
        else:
            s = best[1]
            s["cpu_free"] -= c
            s["memory_free"] -= m
            s["cpu_used"] += c
            result[t["seq"]] = s["server_id"]
    return result


# ------------------------------------------------------------------ fleet studies

DEMAND = "cpu_required", "memory_required"
FREE = "cpu_free", "memory_free"


def running_rows(data_dir: str) -> list[dict]:
    """Running tasks in the order of the inventory and of their slots."""
    servers = {r["server_id"]: {k: _py(v) for k, v in r.items()} for r in reversed(load(data_dir, "server_inventory").to_dict("records"))}
    return [
        dict(pool_id=s["pool_id"], server_id=s["server_id"], slot=slot, **{k: _py(v) for k, v in t.items()})
        for s in sorted(servers.values(), key=lambda s: (s["server_seq"], s["server_id"])) for slot, t in enumerate(s["tasks"] if s["tasks"] is not None else [])]


def fits(task: dict, server: dict) -> bool:
    pairs = [(task[d], server[f]) for d, f in zip(DEMAND, FREE)]
    return all(d is not None and f is not None and f >= d for d, f in pairs)


def put(task: dict, server: dict, sign: int = 1) -> None:
    server["cpu_used"] += sign * task["cpu_required"]
    for d, f in zip(DEMAND, FREE):
        if server[f] is not None:
            server[f] -= sign * task[d]


def best_fit(task: dict, fleet: list[dict]) -> dict | None:
    """The fitting server with the least free CPU, the first of equals; it takes the task."""
    found = min((s for s in fleet if fits(task, s)), key=lambda s: s["cpu_free"], default=None)
    if found:
        put(task, found)
    return found


def fleets(data_dir: str) -> dict:
    """Per pool, copies of its servers in inventory order."""
    out: dict = {}
    for s in sorted(room_rows(data_dir), key=lambda s: s["server_seq"]):
        out.setdefault(s["pool_id"], []).append(dict(s))
    return out


def rejected_demand(tasks: list[dict]) -> list[int]:
    return [sum(t[d] or 0 for t in tasks) for d in DEMAND]


def what_if(data_dir: str) -> list[dict]:
    changes = {}
    for r in load(data_dir, "fleet_changes").to_dict("records"):
        changes.setdefault(r["change_seq"], {k: _py(v) for k, v in r.items()})
    tasks: dict = {}
    for t in backlog_rows(data_dir):
        tasks.setdefault(t["pool_id"], []).append(t)
    plans: dict = {}
    for seq in sorted(changes):
        plans.setdefault((changes[seq]["plan_id"], changes[seq]["pool_id"]), []).append(changes[seq])
    out = []
    for (plan, pool), steps in plans.items():
        now = fleets(data_dir).get(pool, [])
        drained = {c["server_id"] for c in steps if c["action"] == "drain"}
        planned = [dict(s) for s in now if s["server_id"] not in drained]
        planned += [dict(cpu_free=c["cpu_capacity"], memory_free=c["memory_capacity"], cpu_used=0) for c in steps if c["action"] == "add"]
        n_servers, own = len(planned), tasks.get(pool, [])
        rejected = [t for t in own if not best_fit(t, planned)]
        cpu, memory = rejected_demand(rejected)
        out.append(dict(plan_id=plan, pool_id=pool, n_tasks=len(own), n_servers_now=len(now), n_servers=n_servers,
                        n_placed_now=sum(bool(best_fit(t, now)) for t in own), n_placed=len(own) - len(rejected), cpu_rejected=cpu, memory_rejected=memory))
    return out


def losses(data_dir: str) -> list[dict]:
    tasks: dict = {}
    for t in running_rows(data_dir):
        tasks.setdefault(t["server_id"], []).append(t)
    out = []
    for pool, fleet in fleets(data_dir).items():
        for lost in fleet:
            others = [dict(s) for s in fleet if s is not lost]
            stranded = [t for t in tasks.get(lost["server_id"], []) if not best_fit(t, others)]
            cpu, memory = rejected_demand(stranded)
            out.append(dict(pool_id=pool, server_id=lost["server_id"], n_tasks=len(tasks.get(lost["server_id"], [])),
                            n_stranded=len(stranded), cpu_stranded=cpu, memory_stranded=memory))
    return out


def relief(data_dir: str) -> tuple[list[dict], list[str]]:
    """Moves, and the servers still overcommitted."""
    lacks = lambda s: [s[f] is not None and s[f] < 0 for f in FREE]
    tasks, moves, left = running_rows(data_dir), [], []
    for fleet in fleets(data_dir).values():
        for full in [s for s in fleet if any(lacks(s))]:
            for t in reversed([t for t in tasks if t["server_id"] == full["server_id"]]):
                if any(lack and (t[d] or 0) > 0 for lack, d in zip(lacks(full), DEMAND)):
                    to = min((s for s in fleet if s is not full and fits(t, s)), key=lambda s: s["cpu_used"], default=None)
                    if to:
                        put(t, to)
                        put(t, full, -1)
                        moves.append(t | {"new_server_id": to["server_id"]})
        left += [s["server_id"] for s in fleet if any(lacks(s))]
    return moves, left


def fragmentation(data_dir: str) -> list[dict]:
    pools, out = fleets(data_dir), []
    for t in backlog_rows(data_dir):
        fleet = pools.get(t["pool_id"], [])
        if best_fit(t, fleet):
            continue
        is_open = [s for s in fleet if all(s[f] is not None and s[f] >= 0 for f in FREE)]
        cpu, memory = (sum(s[f] for s in is_open) for f in FREE)
        known = all(t[d] is not None for d in DEMAND)
        out.append(t | dict(pool_cpu_free=cpu, pool_memory_free=memory,
                            fragmented=bool(is_open) and cpu >= t["cpu_required"] and memory >= t["memory_required"] if known else None))
    return out


def repack(data_dir: str) -> list[dict]:
    pools = fleets(data_dir)
    for fleet in pools.values():
        for s in fleet:
            s.update({f: None if s[f] is None else s[f] + s[u] for f, u in zip(FREE, ("cpu_used", "memory_used"))})
    return [t | {"new_server_id": (best_fit(t, pools[t["pool_id"]]) or {}).get("server_id")} for t in running_rows(data_dir)]


def growth(data_dir: str, cpu: int, memory: int) -> list[dict]:
    pools, tasks = fleets(data_dir), {}
    for t in backlog_rows(data_dir):
        tasks.setdefault(t["pool_id"], []).append(t)
    out = []
    for pool, own in tasks.items():
        fleet, rejected = pools.get(pool, []), 0
        now = len(fleet)
        for t in own:
            new = dict(cpu_free=cpu, memory_free=memory, cpu_used=0)
            if not best_fit(t, fleet):
                if best_fit(t, [new]):
                    fleet.append(new)
                else:
                    rejected += 1
        out.append(dict(pool_id=pool, n_tasks=len(own), n_servers_now=now, n_added=len(fleet) - now, n_rejected=rejected))
    return out


def revalidated(data_dir: str) -> list[dict]:
    log = sorted(({k: _py(v) for k, v in r.items()} for r in load(data_dir, "decisions").to_dict("records")), key=lambda r: r["seq"])
    pools, now = fleets(data_dir), {}
    for d in log:
        now[d["seq"]] = best_fit(d, [s for s in pools.get(d["pool_id"], []) if s["server_id"] == d["server_id"]])
    for d in log:
        now[d["seq"]] = now[d["seq"]] or best_fit(d, pools.get(d["pool_id"], []))
    return [d | {"logged_server_id": d["server_id"], "server_id": (now[d["seq"]] or {}).get("server_id")} for d in log]


def waves(data_dir: str) -> tuple[list[dict], list[tuple]]:
    """Each server's wave, and the moved tasks: server, slot, wave, temporary server."""
    tasks, found, moves = running_rows(data_dir), [], []
    for pool, fleet in fleets(data_dir).items():
        wave_of, wave = {}, 0
        while True:
            wave, hosts, state = wave + 1, set(), [dict(s) for s in fleet]
            for k, server in enumerate(s["server_id"] for s in fleet):
                if server in wave_of or server in hosts:
                    continue
                tried = [dict(s) for s in state]
                others = [s for i, s in enumerate(tried) if i != k and wave_of.get(s["server_id"]) != wave]
                own = [t for t in tasks if t["server_id"] == server]
                to = [best_fit(t, others) for t in own]
                if all(to):
                    state, wave_of[server] = tried, wave
                    hosts |= {s["server_id"] for s in to}
                    moves += [(server, t["slot"], wave, s["server_id"]) for t, s in zip(own, to)]
            if wave not in wave_of.values():
                break
        found += [dict(pool_id=pool, server_id=s["server_id"], wave=wave_of.get(s["server_id"])) for s in fleet]
    return found, moves


# ------------------------------------------------------------------ text

_SPACE = "\t\n\x0b\x0c\r﻿  "


def js_parse_int(text):
    """The form's integer parse, one character at a time."""
    if text is None:
        return None
    i = 0
    while i < len(text) and (text[i] in _SPACE or unicodedata.category(text[i]) == "Zs"):
        i += 1
    sign = 1
    if i < len(text) and text[i] in "+-":
        sign = -1 if text[i] == "-" else 1
        i += 1
    if text[i:i + 2].lower() == "0x":
        j = i + 2
        while j < len(text) and text[j] in "0123456789abcdefABCDEF":
            j += 1
        if j == i + 2:
            return None
        value = int(text[i + 2:j], 16)
    else:
        j = i
        while j < len(text) and text[j] in "0123456789":
            j += 1
        if j == i:
            return None
        value = int(text[i:j])
    value *= sign
    return value if -(1 << 63) <= value < (1 << 63) else None


def envelope(items: list[tuple]) -> str:
    return json.dumps({"tasks": [{"task_id": t, "priority": p} for t, p in items]},
                      ensure_ascii=False, separators=(",", ":"))


def _no_constants(name):
    raise ValueError(name)


def read_envelope(body):
    """Items of a stored envelope, or None when the body is not a valid envelope."""
    if body is None:
        return None
    try:
        doc = json.loads(body, parse_constant=_no_constants)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("tasks"), list):
        return None
    out = []
    for it in doc["tasks"]:
        it = it if isinstance(it, dict) else {}
        tid = it.get("task_id")
        pri = it.get("priority")
        ok = isinstance(pri, int) and not isinstance(pri, bool) and -(1 << 63) <= pri < (1 << 63)
        out.append((tid if isinstance(tid, str) else None, pri if ok else None))
    return out


_INT_TEXT = re.compile(r"-?[0-9]+")
