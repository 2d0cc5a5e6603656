"""A slow, obviously-correct replay of the daily load, one batch date at a time, in plain Python.

Tests compare the distributed plans with it on small tables.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pandas as pd

TEXT = ["order_id", "customer_id", "order_date", "ship_date", "ship_mode", "product_id", "product_name",
        "category", "sub_category", "sales", "quantity", "discount", "profit", "city", "state", "country",
        "region"]
LIMITS = {"order_id": 50, "customer_id": 50, "ship_mode": 50, "product_id": 50, "category": 50,
          "sub_category": 50, "region": 50, "order_date": 30, "ship_date": 30, "city": 100, "state": 100,
          "country": 100}
C_LIMITS = {"customer_id": 50, "customer_name": 150, "segment": 50}
QTY = re.compile(r"[+-]?[0-9]+")
MONEY = re.compile(r"[+-]?[0-9]{1,10}(\.[0-9]{1,2})?")
DISC = re.compile(r"[+-]?[0-9]{1,3}(\.[0-9]{1,2})?")
DATE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def batch_of(name):
    m = re.search(r"([0-9]{8})", name or "")
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(1), "%Y%m%d").date()
    except ValueError:
        return None


def parse_date(text):
    m = DATE.fullmatch(text or "")
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def qty_ok(t):
    return bool(QTY.fullmatch(t)) and -2**31 <= int(t) < 2**31


def bad_value(r):
    if not qty_ok(r["quantity"]) or not MONEY.fullmatch(r["sales"]) or not MONEY.fullmatch(r["profit"]):
        return True
    if not DISC.fullmatch(r["discount"]):
        return True
    return any(len(r[c]) > n for c, n in LIMITS.items())


def bad_date(r):
    return parse_date(r["order_date"]) is None or (r["ship_date"] != "" and parse_date(r["ship_date"]) is None)


def money(t):
    from decimal import Decimal
    return Decimal(t).quantize(Decimal("0.01")) if MONEY.fullmatch(t or "") else None


def load_ts(d):
    return dt.datetime.combine(d + dt.timedelta(days=1), dt.time(2, 0))


def replay(order_feed: pd.DataFrame, customer_feed: pd.DataFrame, prior_c: pd.DataFrame, prior_p: pd.DataFrame):
    """Return dict of final tables and per-date log, loading dates one by one."""
    lines = order_feed.copy()
    for c in TEXT:
        lines[c] = lines[c].where(lines[c].notna(), "")
    lines["batch_date"] = lines["source_file"].map(batch_of)
    custs = customer_feed.copy()
    for c in ["customer_id", "customer_name", "segment"]:
        custs[c] = custs[c].where(custs[c].notna(), "")
    custs["batch_date"] = custs["source_file"].map(batch_of)

    cust = {r.customer_id: dict(customer_key=r.customer_key, customer_name=r.customer_name, segment=r.segment,
                                valid_from=r.valid_from, valid_to=r.valid_to, is_current=r.is_current)
            for r in prior_c.itertuples()}
    prod = {r.product_id: dict(product_key=r.product_key, product_name=r.product_name, category=r.category,
                               sub_category=r.sub_category, valid_from=r.valid_from, valid_to=r.valid_to,
                               is_current=r.is_current)
            for r in prior_p.itertuples()}
    geo = {}
    days = set()
    facts = []
    log = []
    orphans = []
    by_date_l = defaultdict(list)
    for r in lines.to_dict("records"):
        by_date_l[r["batch_date"]].append(r)
    by_date_c = defaultdict(list)
    for r in custs.to_dict("records"):
        by_date_c[r["batch_date"]].append(r)
    dates = sorted(d for d in set(by_date_l) | set(by_date_c) if d is not None)
    for d in dates:
        L, C = by_date_l.get(d, []), by_date_c.get(d, [])
        reasons = set()
        if any(bad_value(r) for r in L) or any(len(r[c]) > n for r in C for c, n in C_LIMITS.items()):
            reasons.add("invalid_value")
        if any(bad_date(r) for r in L):
            reasons.add("invalid_date")
        seen = defaultdict(set)
        for r in C:
            seen[r["customer_id"]].add((r["customer_name"], r["segment"]))
        if any(len(v) > 1 for v in seen.values()):
            reasons.add("customer_conflict")
        pseen = defaultdict(set)
        for r in L:
            pseen[r["product_id"]].add((r["product_name"], r["category"], r["sub_category"]))
        if any(len(v) > 1 for v in pseen.values()):
            reasons.add("product_conflict")
        members = set(cust) | {r["customer_id"] for r in C}
        new = [r for r in L if r["customer_id"] in members]
        if any((money(r["sales"]) is not None and money(r["sales"]) < 0) for r in new):
            reasons.add("negative_sales")
        if not facts and not new:
            reasons.add("empty_fact")
        if reasons:
            log.append(dict(batch_date=d, lines=len(L), loaded=False, reasons=sorted(reasons), facts=0,
                            dropped_unknown_customer=0))
            continue
        ts = load_ts(d)
        # customers
        applied = {r["customer_id"]: (r["customer_name"], r["segment"]) for r in C}
        top = max([v["customer_key"] for v in cust.values()] or [0])
        fresh = sorted(k for k in applied if k not in cust)
        for k, (n, s) in applied.items():
            if k in cust:
                cust[k]["customer_name"], cust[k]["segment"] = n, s
        for i, k in enumerate(fresh, 1):
            n, s = applied[k]
            cust[k] = dict(customer_key=top + i, customer_name=n, segment=s, valid_from=ts, valid_to=None,
                           is_current=True)
        # products
        papplied = {r["product_id"]: (r["product_name"], r["category"], r["sub_category"]) for r in L}
        top = max([v["product_key"] for v in prod.values()] or [0])
        fresh = sorted(k for k in papplied if k not in prod)
        for k, v in papplied.items():
            if k in prod:
                prod[k]["product_name"], prod[k]["category"], prod[k]["sub_category"] = v
        for i, k in enumerate(fresh, 1):
            n, c, s = papplied[k]
            prod[k] = dict(product_key=top + i, product_name=n, category=c, sub_category=s, valid_from=ts,
                           valid_to=None, is_current=True)
        # places
        regions = defaultdict(list)
        for r in L:
            regions[(r["city"], r["state"], r["country"])].append(r["region"])
        top = max([v[0] for v in geo.values()] or [0])
        fresh = sorted(k for k in regions if k not in geo)
        for i, k in enumerate(fresh, 1):
            geo[k] = (top + i, min(regions[k]))
        # days
        ds = [parse_date(r["order_date"]) for r in L] + [parse_date(r["ship_date"]) for r in L if r["ship_date"]]
        if ds:
            lo, hi = min(ds), max(ds)
            days.update(lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1))
        n_facts = 0
        for r in L:
            if r["customer_id"] not in cust:
                orphans.append(dict(source_file=r["source_file"], line_no=r["line_no"], batch_date=d,
                                    order_id=r["order_id"], customer_id=r["customer_id"]))
                continue
            od = parse_date(r["order_date"])
            sd = parse_date(r["ship_date"]) if r["ship_date"] else None
            facts.append(dict(
                order_id=r["order_id"], order_date_key=od.year * 10000 + od.month * 100 + od.day,
                ship_date_key=None if sd is None else sd.year * 10000 + sd.month * 100 + sd.day,
                customer_key=cust[r["customer_id"]]["customer_key"], product_key=prod[r["product_id"]]["product_key"],
                geo_key=geo[(r["city"], r["state"], r["country"])][0], ship_mode=r["ship_mode"],
                quantity=int(r["quantity"]), sales=money(r["sales"]), discount=money(r["discount"]),
                profit=money(r["profit"]), _loaded_at=ts, _load_date=d,
                source_file=r["source_file"], line_no=r["line_no"]))
            n_facts += 1
        log.append(dict(batch_date=d, lines=len(L), loaded=True, reasons=[], facts=n_facts,
                        dropped_unknown_customer=len(L) - n_facts))
    return dict(
        dim_customer=pd.DataFrame([dict(customer_id=k, **v) for k, v in cust.items()]),
        dim_product=pd.DataFrame([dict(product_id=k, **v) for k, v in prod.items()]),
        dim_geography=pd.DataFrame([dict(geo_key=v[0], city=k[0], state=k[1], country=k[2], region=v[1])
                                    for k, v in geo.items()]),
        days=sorted(days),
        facts=pd.DataFrame(facts),
        load_log=pd.DataFrame(log),
        orphans=pd.DataFrame(orphans),
    )
