"""Spelling suggestions, re-sent uploads and quarantined rows against comparisons of everything with everything."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from binledger.functions.text import ZONES
from binledger.plans.integrity import FOREIGN_KEYS, UNIQUE_COLUMNS
from binledger.plans.quarantine import split_rows
from binledger.plans.spelling import category_suggestions
from binledger.sources.tables import NULLABLE_COLUMNS, load_inventory, table_schema
from tests.conftest import data_dir


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_a_comparison_of_all_names(spark):
    rnd, t = random.Random(3), dt.datetime(2024, 1, 1)

    def word(n):
        return "".join(rnd.choice("abcé ") for _ in range(n)).strip()

    stored = [(i, word(rnd.randint(1, 12)) or "x") for i in range(60)] + [(60, "ABC"), (61, "abc"), (62, "a" * 80)]
    typed = [word(rnd.randint(0, 14)) for _ in range(250)] + [" Abc ", "", None, "ß", "\U0001f600 b", "b" * 300]
    rows = [(1, "f", t, i, "1", c, "", "", "", "") for i, c in enumerate(typed)] + [(2, "f", t, i, "1", c, "", "", "", "") for i, c in enumerate(typed[:50])]
    rows += rows[:20]
    uploads = spark.createDataFrame(rows, table_schema("upload_rows"))
    categories = spark.createDataFrame([(i, n, None, i % 2 == 0, t) for i, n in stored], table_schema("categories"))
    keys = {}
    for i, n in stored:
        keys.setdefault(n.strip().lower(), (i, n))
    want = {}
    for c in typed + typed[:50]:
        key = (c or "").strip().lower()
        if key and key not in keys:
            best = min((edits(key, k), i, n) for k, (i, n) in keys.items())
            want[key] = (want.get(key, (0,))[0] + 1, best[1], best[2], best[0])
    got = {r[0]: tuple(r)[1:] for r in category_suggestions(uploads, categories).collect()}
    assert got == want


def broken_rule(table, row, accepted):
    for c, v in row.items():
        if v is None and c not in NULLABLE_COLUMNS[table]:
            return f"not_null:{c}"
    if table == "inventory_lots" and row["warehouse_zone"] not in (None, *ZONES):
        return "check:warehouse_zone"
    if table == "inventory_lots" and row["quantity_on_hand"] < 0:
        return "check:quantity_on_hand"
    if table == "inventory_transactions" and row["quantity"] <= 0:
        return "check:quantity"
    for _, col, parent, _ in (fk for fk in FOREIGN_KEYS if fk[0] == table):
        if row[col] is not None and row[col] not in accepted[parent]:
            return f"fk:{col}"
    return None


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_quarantine_equals_a_row_by_row_check(spark, name):
    inv = load_inventory(spark, data_dir(name))
    accepted, want = {}, set()
    for table, df in inv.named().items():
        rows = sorted({tuple(r): r.asDict() for r in df.collect()}.values(), key=lambda r: r[df.columns[0]] or 0)
        passing = []
        for row in rows:
            rule = broken_rule(table, row, accepted)
            want |= {(table, row[df.columns[0]], rule)} if rule else set()
            passing += [] if rule else [row]
        for col in UNIQUE_COLUMNS[table]:
            seen, left = set(), []
            for row in passing:
                if row[col] in seen:
                    want.add((table, row[df.columns[0]], f"unique:{col}"))
                else:
                    left.append(row)
                seen.add(row[col])
            passing = left
        accepted[table] = {r[df.columns[0]]: r for r in passing}
    kept, quarantined = split_rows(inv)
    assert {tuple(r) for r in quarantined.collect()} == want and want
    assert {t: df.count() for t, df in kept.named().items()} == {t: len(a) for t, a in accepted.items()}
    assert split_rows(kept)[1].count() == 0
