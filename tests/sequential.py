"""Row-at-a-time models of the sequential rules, used as brute-force checks.

These follow the rules one record or request at a time, the way a single
writer applying them in order would, with plain Python over pandas rows.
"""

from __future__ import annotations

import re


def strip(s):
    return (s or "").strip()


def is_numeric(b):
    return bool(re.fullmatch(r"[0-9]+", b)) and int(b) <= 2**63 - 1


def next_number(values):
    m = max(values, default=0)
    return f"{m + 1:06d}"


def import_sequential(uploads, lots, categories, events, purposes, locations, blank_bins="single"):
    """Import uploads one record at a time.

    ``uploads``: list of (upload_id, upload_time, [(row_number, fields dict)]),
    in any order. Returns (outcomes dict keyed by (upload_id, row_number) ->
    (bin_number, outcome, message), new categories [(id, name, upload, row)],
    new events [(id, name, upload, row)], created lots [(lot_id, bin, cat_id,
    purpose_id, location_id, zone, event_id)]).
    """
    stored_bins = set(lots["bin_number"])
    numeric_values = [int(b) for b in stored_bins if is_numeric(b)]
    cat_by_key = {}
    for cid, name in sorted(zip(categories["category_id"], categories["category_name"])):
        cat_by_key.setdefault(name.lower(), cid)
    ev_by_name = {}
    for eid, name in sorted(zip(events["event_id"], events["event_name"])):
        ev_by_name.setdefault(name, eid)
    pur = {}
    for pid, name in sorted(zip(purposes["storage_purpose_id"], purposes["purpose_name"])):
        pur.setdefault(name.lower(), (pid, name))
    loc = {}
    for lid, name in sorted(zip(locations["location_id"], locations["location_name"])):
        loc.setdefault(name.lower(), (lid, name))
    next_cat = max(categories["category_id"], default=0) + 1
    next_ev = max(events["event_id"], default=0) + 1
    next_lot = max(lots["inventory_lot_id"], default=0) + 1
    outcomes, new_cats, new_evs, new_lots = {}, [], [], []
    def locally_valid(f):
        cat, p, l = strip(f["category"]), strip(f["storage_purpose"]), strip(f["location"])
        if not cat or not p or not l or p.lower() not in pur or l.lower() not in loc:
            return False
        zone = strip(f["warehouse_zone"]).upper()
        return not (loc[l.lower()][1] == "Warehouse" and zone not in ("A", "B", "C", "D", "E"))

    for upload_id, _, records in sorted(uploads, key=lambda u: (u[1], u[0])):
        blank_number = next_number(numeric_values)
        explicit = [strip(f["bin_number"]).zfill(6) for _, f in records if strip(f["bin_number"])]
        file_max = max((int(b) for b in explicit if is_numeric(b)), default=0)
        sequence_next = max(max(numeric_values, default=0), file_max) + 1
        for row_number, f in sorted(records, key=lambda r: r[0]):
            raw = strip(f["bin_number"])
            if raw:
                bin_number = raw.zfill(6)
            elif blank_bins == "single":
                bin_number = blank_number
            elif locally_valid(f):
                bin_number = f"{sequence_next:06d}"
                sequence_next += 1
            else:
                bin_number = ""
            cat, p, l = strip(f["category"]), strip(f["storage_purpose"]), strip(f["location"])
            zone, ev = strip(f["warehouse_zone"]).upper(), strip(f["event"])
            prefix = f"Row {row_number}: "
            if not cat or not p or not l:
                outcomes[(upload_id, row_number)] = (bin_number, "missing", prefix + "missing category, purpose, or location.")
                continue
            if bin_number in stored_bins:
                outcomes[(upload_id, row_number)] = (bin_number, "exists", prefix + f"bin {bin_number} already exists.")
                continue
            if cat.lower() not in cat_by_key:
                cat_by_key[cat.lower()] = next_cat
                new_cats.append((next_cat, cat, upload_id, row_number))
                next_cat += 1
            if p.lower() not in pur:
                outcomes[(upload_id, row_number)] = (bin_number, "purpose", prefix + f"purpose '{p}' was not found.")
                continue
            if l.lower() not in loc:
                outcomes[(upload_id, row_number)] = (bin_number, "location", prefix + f"location '{l}' was not found.")
                continue
            lid, lname = loc[l.lower()]
            if lname == "Warehouse" and zone not in ("A", "B", "C", "D", "E"):
                outcomes[(upload_id, row_number)] = (bin_number, "zone", prefix + "Warehouse bins require zone A, B, C, D, or E.")
                continue
            eid = None
            if ev:
                if ev not in ev_by_name:
                    ev_by_name[ev] = next_ev
                    new_evs.append((next_ev, ev, upload_id, row_number))
                    next_ev += 1
                eid = ev_by_name[ev]
            stored_bins.add(bin_number)
            if is_numeric(bin_number):
                numeric_values.append(int(bin_number))
            new_lots.append(
                (next_lot, bin_number, cat_by_key[cat.lower()], pur[p.lower()][0], lid,
                 zone if lname == "Warehouse" else None, eid)
            )
            next_lot += 1
            outcomes[(upload_id, row_number)] = (bin_number, "created", None)
    return outcomes, new_cats, new_evs, new_lots


def apply_commands_sequential(commands, lots, location_names):
    """Apply bulk request rows one at a time, in request then lot order.

    ``commands``: rows (request_id, ts, lot, action, to_location_id, zone);
    each row carries its own action and destination.
    ``lots``: dict lot_id -> dict(status, loc, zone, updated_at, bin).
    Returns (final lots dict, ledger rows [(request_id, lot, type, from, to, note, ts)]).
    """
    lots = {k: dict(v) for k, v in lots.items()}
    rows = {}
    for rid, ts, lot, action, to_loc, zone in commands:
        rows.setdefault((rid, lot), (ts, action, to_loc, zone))
    ledger = []
    for (rid, lot), (ts, action, to_loc, zone) in sorted(rows.items()):
        if action not in ("move", "deplete", "delete"):
            continue
        if action == "move":
            if to_loc is None or to_loc not in location_names:
                continue
            z = strip(zone).upper()
            is_wh = location_names[to_loc] == "Warehouse"
            if is_wh and z not in ("A", "B", "C", "D", "E"):
                continue
        if lot not in lots:
            continue
        state = lots[lot]
        if action == "move":
            ledger.append((rid, lot, "move", state["loc"], to_loc, f"Bin {state['bin']} moved", ts))
            state["loc"] = to_loc
            state["zone"] = z if is_wh else None
        else:
            new_status = "depleted" if action == "deplete" else "deleted"
            ledger.append((rid, lot, action, state["loc"], None, f"Bin {state['bin']} marked {new_status}", ts))
            state["status"] = new_status
        state["updated_at"] = ts
    return lots, ledger
