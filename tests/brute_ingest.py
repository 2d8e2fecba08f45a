"""Row-at-a-time Python model of envelope parsing, used to check the Spark parser."""

from __future__ import annotations

import datetime as dt
import json


def _ts(text):
    if text is None:
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).replace(tzinfo=None)
    except ValueError:
        return None


def _load(text, kind):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    if kind == "object":
        return v if isinstance(v, dict) else None
    if not isinstance(v, list) or not all(isinstance(e, dict) for e in v):
        return None
    return v


def _int_or_null(v):
    if v is None:
        return True
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return -2**31 <= v < 2**31
    if isinstance(v, str):
        try:
            n = int(v.strip())
        except ValueError:
            return False
        return -2**31 <= n < 2**31
    return False


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def parse(env, release_page=30, contributor_page=50):
    """Outcome dict for one envelope tuple (8 fields in schema order)."""
    name, collected, rs, rj, ls, lj, cs, cj = env
    out = {"requested_name": name, "collected_at": _ts(collected), "repo_id": None,
           "failed_stage": None, "releases": [], "contributors": [], "repo": None,
           "counters": None}
    repo = _load(rj, "object") if rs is not None and rs < 400 else None
    ok = repo is not None and all(k in repo for k in ("id", "name", "full_name", "created_at"))
    if ok:
        rid = repo["id"]
        ok = (isinstance(rid, int) and repo["name"] is not None and repo["full_name"] is not None
              and len(_text(repo["name"])) <= 255 and len(_text(repo["full_name"])) <= 255
              and (repo.get("language") is None or len(_text(repo["language"])) <= 100)
              and (repo["created_at"] is None or _ts(repo["created_at"]) is not None))
    if not ok:
        out["failed_stage"] = "repository"
        return out
    out["repo_id"] = repo["id"]
    out["repo"] = (repo["id"], _text(repo["name"]), _text(repo["full_name"]),
                   _text(repo.get("description")), _text(repo.get("language")),
                   _ts(repo["created_at"]), _ts(collected))
    keys = ("stargazers_count", "forks_count", "open_issues_count", "watchers_count")
    if not all(k in repo and _int_or_null(repo[k]) for k in keys):
        out["failed_stage"] = "snapshot"
        return out
    out["counters"] = tuple(None if repo[k] is None else int(repo[k]) for k in keys)
    rel = _load(lj, "array") if ls is not None and ls < 400 else None
    rows = []
    ok = rel is not None
    for pos, e in enumerate((rel or [])[:release_page], start=1):
        pub = e.get("published_at")
        if not pub:
            continue
        tag, rname = _text(e.get("tag_name")), _text(e.get("name"))
        if (tag is not None and len(tag) > 100) or (rname is not None and len(rname) > 255) \
                or _ts(pub) is None:
            ok = False
            break
        body = e.get("body")
        rows.append((out["repo_id"], pos, tag, rname, _ts(pub), len(_text(body) or ""),
                     e.get("prerelease", False), _ts(collected)))
    if not ok:
        out["failed_stage"] = "releases"
        return out
    out["releases"] = rows
    con = _load(cj, "array") if cs is not None and cs < 400 else None
    rows = []
    ok = con is not None
    for pos, e in enumerate((con or [])[:contributor_page], start=1):
        login = _text(e.get("login"))
        if (login is not None and len(login) > 255) or not _int_or_null(e.get("contributions", 0)):
            ok = False
            break
        c = e.get("contributions", 0)
        rows.append((out["repo_id"], pos, login, None if c is None else int(c),
                     _ts(collected).date(), _ts(collected)))
    if not ok:
        out["failed_stage"] = "contributors"
        return out
    out["contributors"] = rows
    return out


def _low(v):
    """Sort key placing None below every value."""
    return (0,) if v is None else (1, v)


def _key(*vals):
    return tuple(_low(v) for v in vals)


def merged_snapshots(stored, outcomes):
    """(repo_id, date) -> counters after the upsert; stored rows are 6-tuples."""
    best = {}
    for r in stored:
        k = (r[0], r[1])
        cand = (_key(None, *r[2:6]), r[2:6])
        if k not in best or cand[0] > best[k][0]:
            best[k] = cand
    for o in outcomes:
        if o["counters"] is None:
            continue
        k = (o["repo_id"], o["collected_at"].date())
        cand = (_key(o["collected_at"], *o["counters"]), o["counters"])
        if k not in best or cand[0] > best[k][0]:
            best[k] = cand
    return {k: v[1] for k, v in best.items()}


def merged_repositories(stored, outcomes):
    out = {r[0]: r for r in stored}
    first, last = {}, {}
    for o in outcomes:
        if o["repo"] is None:
            continue
        rid, name, full, desc, lang, created, coll = o["repo"]
        f = (_key(coll, name, full, created), (name, full, created, coll))
        if rid not in first or f[0] < first[rid][0]:
            first[rid] = f
        l_ = (_key(coll, desc, lang), (desc, lang))
        if rid not in last or l_[0] > last[rid][0]:
            last[rid] = l_
    result = {}
    for rid in set(out) | set(first):
        if rid in out:
            _, name, full, desc, lang, created, coll = out[rid]
        else:
            name, full, created, coll = first[rid][1]
            desc = lang = None
        if rid in last:
            desc, lang = last[rid][1]
        result[rid] = (rid, name, full, desc, lang, created, coll)
    return result


def merged_contributors(stored, outcomes):
    """Named: key -> contributions; anonymous: list of (repo_id, date)."""
    best, anonymous = {}, []
    for r in stored:
        rid, user, contrib, day = r
        if user is None:
            anonymous.append((rid, None, contrib, day))
            continue
        cand = (_key(None, None, contrib), contrib)
        if (rid, user, day) not in best or cand[0] > best[(rid, user, day)][0]:
            best[(rid, user, day)] = cand
    for o in outcomes:
        for (rid, pos, user, contrib, day, coll) in o["contributors"]:
            if user is None:
                anonymous.append((rid, None, contrib, day))
                continue
            cand = (_key(coll, pos, contrib), contrib)
            if (rid, user, day) not in best or cand[0] > best[(rid, user, day)][0]:
                best[(rid, user, day)] = cand
    named = [(k[0], k[1], v[1], k[2]) for k, v in best.items()]
    return named + anonymous


def new_releases(stored, outcomes):
    keys = {(r[0], r[1]) for r in stored if r[1] is not None}
    first, untagged = {}, []
    for o in outcomes:
        for (rid, pos, tag, name, pub, blen, pre, coll) in o["releases"]:
            row = (rid, tag, name, pub, blen, pre, coll)
            if tag is None:
                untagged.append(row)
                continue
            if (rid, tag) in keys:
                continue
            k = _key(coll, pub, -blen, name, pre)
            if (rid, tag) not in first or k < first[(rid, tag)][0]:
                first[(rid, tag)] = (k, row)
    return [v[1] for v in first.values()] + untagged


def quarantine(env):
    name, collected = env[0], env[1]
    out = []
    for stage, status, body, kind in (("repository", env[2], env[3], dict),
                                      ("releases", env[4], env[5], list),
                                      ("contributors", env[6], env[7], list)):
        if status is None:
            reason = "no_response"
        elif status >= 400:
            reason = "http_error"
        else:
            try:
                ok = isinstance(json.loads(body), kind) if body else False
            except ValueError:
                ok = False
            reason = None if ok else "bad_json"
        if reason:
            out.append((name, collected, stage, status, reason))
    return out


STAGE_ORDER = ["repository", "snapshot", "releases", "contributors", "none"]


def coverage(names, outcomes):
    out = {}
    for n in set(names):
        mine = [o for o in outcomes if o["requested_name"] == n]
        ok = [o["collected_at"] for o in mine if o["failed_stage"] is None]
        latest = None
        if mine:
            top = max(o["collected_at"] for o in mine)
            latest = min((o["failed_stage"] or "none" for o in mine if o["collected_at"] == top),
                         key=STAGE_ORDER.index)
        out[n] = (n, len(mine), len(ok), max(ok) if ok else None, latest)
    return out


def freshness(names, outcomes):
    as_of = max(o["collected_at"] for o in outcomes).date() if outcomes else None
    out = {}
    for n in set(names):
        mine = [o for o in outcomes if o["requested_name"] == n]
        ok = [o["collected_at"] for o in mine if o["failed_stage"] is None]
        last = max(ok) if ok else None
        days = (as_of - last.date()).days if last is not None else None
        since = sum(1 for o in mine if last is None or o["collected_at"] > last)
        out[n] = (n, last, as_of, days, since)
    return out


def renamed(outcomes):
    groups = {}
    for o in outcomes:
        if o["repo"] is None or o["repo"][2] == o["requested_name"]:
            continue
        k = (o["requested_name"], o["repo"][2], o["repo_id"])
        groups.setdefault(k, []).append(o["collected_at"])
    return [(*k, min(v), max(v), len(v), k[0].lower() == k[1].lower())
            for k, v in groups.items()]


def history(outcomes):
    rows = {(o["repo_id"], o["collected_at"], o["repo"][2], o["repo"][3], o["repo"][4])
            for o in outcomes if o["repo"]}
    by_repo = {}
    for r in rows:
        by_repo.setdefault(r[0], []).append(r)
    out = []
    for rid, rs in by_repo.items():
        rs.sort(key=lambda r: _key(r[1], r[2], r[3], r[4]))
        versions = []
        for r in rs:
            if not versions or versions[-1][1:] != r[2:]:
                versions.append((r[1], *r[2:]))
        for i, v in enumerate(versions):
            nxt = versions[i + 1][0] if i + 1 < len(versions) else None
            out.append((rid, v[1], v[2], v[3], v[0], nxt, nxt is None))
    return out
