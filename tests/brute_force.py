"""Straightforward single-process versions of the queries, used only to check the Spark jobs.

They read the Parquet tables with pyarrow and apply the rules record by record
in plain Python.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq

CATALOG_FIELDS = ["product_name", "size", "milk", "whip", "serv_size_m_l", "calories", "total_fat_g",
                  "saturated_fat_g", "trans_fat_g", "cholesterol_mg", "sodium_mg", "total_carbs_g", "fiber_g",
                  "sugar_g", "caffeine_mg"]
INT_POS = {2, 3, 4, 5, 9, 10, 14}
DEC_POS = {6, 7, 8, 11, 12, 13}
INT32 = (-2**31, 2**31 - 1)


def rows(path):
    return pq.read_table(path).to_pylist()


def distinct(records, key=("topic_part", "msg_offset")):
    seen = {}
    for r in records:
        seen.setdefault(tuple(r[k] for k in key), r)
    return list(seen.values())


class _Bad(Exception):
    pass


def _no_constants(name):
    raise _Bad(name)


def as_object(text):
    """The parsed object, or None when the text is not a standard JSON object."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_no_constants)
    except (ValueError, _Bad):
        return None
    return value if isinstance(value, dict) else None


def int_read(obj, name):
    if obj is None or name not in obj:
        return None
    v = obj[name]
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        if isinstance(v, float) and not math.isfinite(v):
            return None
        t = int(v)
    elif isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        t = int(v)
    else:
        return None
    return t if INT32[0] <= t <= INT32[1] else None


def str_read(obj, name):
    if obj is None:
        return None
    v = obj.get(name)
    return v if isinstance(v, str) else None


def split_csv(line):
    """Split at commas; a field wholly wrapped in quotes is unquoted, doubled quotes read as one."""
    fields, i, n = [], 0, len(line)
    while True:
        m = re.match(r'"(?:[^"]|"")*"(?=,|$)', line[i:]) if i <= n else None
        if m:
            fields.append(m.group(0)[1:-1].replace('""', '"'))
            i += m.end()
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append("")
            break
    return fields


def int_ok(t):
    return t is not None and re.fullmatch(r"[+-]?[0-9]+", t) is not None and INT32[0] <= int(t) <= INT32[1]


def dec_ok(t):
    return t is not None and re.fullmatch(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", t) is not None


def first_error(fields):
    if len(fields) < 15:
        return ("short_row", None, None)
    for p in range(2, 15):
        t = fields[p]
        if p in INT_POS and not int_ok(t):
            return ("bad_integer", CATALOG_FIELDS[p], t)
        if p in DEC_POS and not dec_ok(t):
            return ("bad_decimal", CATALOG_FIELDS[p], t)
    return None


def line_errors(menu_csv):
    out = {}
    for r in menu_csv:
        if r["line_no"] == 1:
            continue
        err = first_error(split_csv(r["line"]))
        if err:
            out[r["line_id"]] = (r["file_name"], r["line_no"], *err)
    return out


def load_catalog(menu_csv):
    bad_files = {v[0] for v in line_errors(menu_csv).values()}
    data = sorted((r for r in menu_csv if r["line_no"] != 1 and r["file_name"] not in bad_files),
                  key=lambda r: (r["file_name"], r["line_no"]))
    out = []
    for i, r in enumerate(data, start=1):
        f = split_csv(r["line"])
        typed = [f[0], f[1]] + [int(f[p]) if p in INT_POS else float(f[p].strip()) for p in range(2, 15)]
        out.append((i, *typed))
    return out


def decode_drink(obj):
    return (obj is not None, str_read(obj, "product_name"), str_read(obj, "size"), int_read(obj, "milk"),
            int_read(obj, "whip"), int_read(obj, "serv_size_m_l"), int_read(obj, "calories"))


def reject_reason(topic_table, rec):
    v = rec["msg_value"]
    if v is None:
        return "null_value"
    obj = as_object(v)
    if obj is None:
        return "not_object"
    if topic_table == "menu_topic":
        if int_read(obj, "milk") is None:
            return "bad_milk"
        if int_read(obj, "calories") is None:
            return "bad_calories"
    if topic_table == "drink_topic":
        if str_read(obj, "product_name") is None:
            return "bad_product_name"
        if int_read(obj, "calories") is None:
            return "bad_calories"
    return None


def pairs(drinks, nutrition, window=timedelta(minutes=5)):
    """Every readable drink-nutrition pair with equal key and times within the window."""
    by_key = defaultdict(list)
    for n in distinct(nutrition):
        if n["msg_key"] is not None and as_object(n["msg_value"]) is not None:
            by_key[n["msg_key"]].append(n)
    out = []
    for d in distinct(drinks):
        if d["msg_key"] is None or reject_reason("drink_topic", d) is not None:
            continue
        for n in by_key.get(d["msg_key"], []):
            if abs(d["msg_ts"] - n["msg_ts"]) <= window:
                out.append((d, n))
    return out


def latest_per_product(pair_list):
    best = {}
    for d, n in pair_list:
        name = as_object(d["msg_value"])["product_name"]
        order = (max(d["msg_ts"], n["msg_ts"]), min(d["msg_ts"], n["msg_ts"]),
                 d["topic_part"], d["msg_offset"], n["topic_part"], n["msg_offset"])
        if name not in best or order > best[name][0]:
            best[name] = (order, d, n)
    return best


def merged(d, n, later):
    do, no = as_object(d["msg_value"]), as_object(n["msg_value"])
    out = dict(do)
    out["join_id"] = f"{do['product_name']}_{int(later.timestamp() * 1000)}"
    for k, v in no.items():
        if k != "product_name":
            out[k] = v
    return out


def first_deliveries(feed):
    """Each record of a feed once, as it arrived first."""
    return distinct(sorted(feed, key=lambda r: r["arrival_no"]), ("topic_name", "topic_part", "msg_offset"))


def delivered_pairs(feed):
    """Pairs of a feed's drink and nutrition records."""
    side = lambda topic: [r for r in first_deliveries(feed) if r["topic_name"] == topic]
    return pairs(side("drinks-info"), side("nutrition-info"))


def history(feed):
    """The latest pair of each product after every batch, as ``{(product, first batch): (last pair, next batch)}``."""
    pair_list, rows, now = delivered_pairs(feed), {}, {}
    for batch in sorted({r["batch_id"] for r in feed}):
        for name, (order, d, n) in latest_per_product([p for p in pair_list if max(p[0]["batch_id"], p[1]["batch_id"]) <= batch]).items():
            if name not in now or now[name][1] != order:
                if name in now:
                    rows[name, now[name][0]][-1] = batch
                now[name] = batch, order
                rows[name, batch] = [d, n, order[0], None]
    return rows


def census(feed):
    """Records in each output topic of the stream jobs when they take a feed batch by batch."""
    counts = dict.fromkeys(["no_milk_drinks", "coconut_milk_drinks", "other_milk_drinks", "high_calorie_count", "no_milk_calories_sum",
                            "high-calorie-drinks", "low-calorie-drinks", "complete-drinks-info"], 0)
    over, no_milk = set(), set()
    for r in first_deliveries(feed):
        obj = as_object(r["msg_value"])
        if r["topic_name"] == "coffee_products" and reject_reason("menu_topic", r) is None:
            milk = int_read(obj, "milk")
            if milk == 0:
                no_milk.add(r["batch_id"])
            if int_read(obj, "calories") > 200:
                over.add(r["batch_id"])
                counts["no_milk_drinks" if milk == 0 else "coconut_milk_drinks" if milk == 5 else "other_milk_drinks"] += 1
        if r["topic_name"] == "drinks-info" and reject_reason("drink_topic", r) is None:
            counts["high-calorie-drinks" if int_read(obj, "calories") >= 200 else "low-calorie-drinks"] += 1
    updates = {(max(d["batch_id"], n["batch_id"]), as_object(d["msg_value"])["product_name"]) for d, n in delivered_pairs(feed)}
    return counts | {"high_calorie_count": len(over), "no_milk_calories_sum": len(no_milk), "complete-drinks-info": len(updates)}
