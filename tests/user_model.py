"""A sequential model of the user-state replay, used only to check the Spark jobs."""

from __future__ import annotations

import json

import pyarrow.parquet as pq


def _load(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _key(g):
    return g.rstrip(" ").lower()


def _active(v):
    if isinstance(v, bool):
        return 1 if v else 0
    if isinstance(v, int) and v in (0, 1):
        return v
    if isinstance(v, str) and v in ("0", "1"):
        return int(v)
    return None


def replay(root, defaults, with_seeds):
    reqs = sorted(_load(root, "api_request"), key=lambda r: r["seq"])
    authors = {a["author_id"] for a in _load(root, "author")}
    profiles = {_key(p["guid"]): dict(p) for p in _load(root, "user_profile")}
    favs = {}
    for f in _load(root, "user_favorite"):
        favs[(_key(f["user_guid"]), f["author_id"])] = (f["user_guid"], f["active"])
    seeds = []
    for r in reqs:
        if r["method"] != "POST":
            continue
        try:
            body = json.loads(r["body"]) if r["body"] else None
        except ValueError:
            body = None
        if r["path"] == "/api/v1/user":
            if not isinstance(body, dict) or not isinstance(body.get("guid"), str):
                continue
            g = _key(body["guid"])
            push = body.get("push_setting")
            if push is None:
                continue
            token = body.get("device_token")
            if g in profiles:
                p = profiles[g]
                p.update(push_setting=push, device_token=token, login_time=r["ts"])
            else:
                profiles[g] = dict(guid=g, push_setting=push, device_token=token,
                                   created_time=r["ts"], login_time=r["ts"])
                for a in defaults:
                    if a in authors:
                        seeds.append((g, a, 1, r["seq"]))
                        if with_seeds:
                            favs[(g, a)] = (favs.get((g, a), (g,))[0], 1)
        elif r["path"] == "/api/v1/favorite":
            if not isinstance(body, dict) or not isinstance(body.get("user_profile"), dict):
                continue
            g = body["user_profile"].get("guid")
            lst = body.get("favorite_list")
            if not isinstance(g, str) or not isinstance(lst, list):
                continue
            items = []
            ok = True
            for it in lst:
                a = it.get("author_id") if isinstance(it, dict) else None
                act = _active(it.get("active")) if isinstance(it, dict) else None
                if not isinstance(a, int) or isinstance(a, bool) or act is None:
                    ok = False
                items.append((a, act))
            g = _key(g)
            if not ok or g not in profiles or any(a not in authors for a, _ in items):
                continue
            for a, act in items:
                favs[(g, a)] = (favs.get((g, a), (g,))[0], act)
    prof_rows = [(p["guid"], p["push_setting"], p["device_token"], p["created_time"], p["login_time"])
                 for p in profiles.values()]
    fav_rows = [(v[0], k[1], v[1]) for k, v in favs.items()]
    return prof_rows, fav_rows, seeds
