"""Linked records, stock layers and rolled-up costs against plain loops over made-up rows."""

import datetime as dt
import random

import pytest

from ledgerframe.operators.components import connected_components
from ledgerframe.plans.entities import duplicate_parties
from ledgerframe.plans.matching import clear_accruals
from tests.builders import D, ap_line, party, tables
from tests.conftest import data_root, duck


def roots(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(1)
    chain = list(range(1000, 1060))
    rng.shuffle(chain)
    pairs = list(zip(chain, chain[1:])) + [(5000, i) for i in range(5001, 5040)] + [(6001, 5000), (7, 7)]
    pairs += [(rng.randrange(200), rng.randrange(200)) for _ in range(110)]
    found = connected_components(spark.createDataFrame(pairs, "node long, other long"))
    assert {r.node: r.root for r in found.collect()} == {x: r for x, r in roots(pairs).items() if x != r}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_parties_against_union_find(spark, folder):
    path = str(data_root() / folder)
    records = duck(path).execute("SELECT party_id, party_kind, name, tax_no FROM parties").fetchall()
    links = [(i, i) for i, *_ in records]
    first = {}
    for i, _, name, tax in records:
        for key in (("n", " ".join(x for x in name.lower().split(" ") if x)), ("t", "".join(c for c in tax or "" if c in "0123456789"))):
            if key[1]:
                links.append((first.setdefault(key, i), i))
    root = roots(links)
    kinds = {}
    for i, kind, *_ in records:
        kinds.setdefault(root[i], []).append(kind)
    want = sorted((i, root[i], len(kinds[root[i]]), sorted(set(kinds[root[i]]))) for i, *_ in records)
    from ledgerframe.plans.entities import party_duplicates

    assert sorted(map(tuple, party_duplicates(spark, path).collect())) == want


def test_parties_linked_through_others(spark):
    t = tables(spark, parties=[
        party(4, "Made-up  Motors", tax_no="12-3"), party(2, " made-up motors ", party_kind="CUSTOMER"), party(9, "Other", tax_no="1 23"),
        party(5, "", tax_no="--"), party(6, "", tax_no=None),
    ])
    both = ["CUSTOMER", "SUPPLIER"]
    assert sorted(map(tuple, duplicate_parties(t).collect())) == [(2, 2, 3, both), (4, 2, 3, both), (5, 5, 1, ["SUPPLIER"]), (6, 6, 1, ["SUPPLIER"]), (9, 2, 3, both)]


def plain_layers(moves):
    """(receipt, issue, qty) by serving issues one after the other."""
    queues, out = {}, []
    for m in sorted(moves, key=lambda m: (m["txn_ts"], m["txn_id"])):
        queues.setdefault(m["item_id"], ([], []))[m["qty"] < 0].append([m["txn_id"], abs(m["qty"])])
    for receipts, issues in queues.values():
        while receipts or issues:
            qty = min(q[0][1] for q in (receipts, issues) if q)
            out.append((receipts[0][0] if receipts else None, issues[0][0] if issues else None, qty))
            for queue in (receipts, issues):
                if queue:
                    queue[0][1] -= qty
                    if not queue[0][1]:
                        queue.pop(0)
    return sorted(out, key=str)


def test_receipts_and_bills_that_hang_together(spark):
    """Made-up receipts 1-2-3 share invoices in a chain, 4 is unbilled, 5 billed without a receipt."""
    order = lambda i, qty: dict(po_line_id=i, po_id=i, po_no=str(i), line_num=1, party_id=1, order_date=dt.date(2017, 1, 1), currency="PHP", status="OPEN", qty=D(qty),
                                unit_price=D("10"), uom="EA", receipts=[(i, str(i), dt.date(2017, 2, 1), D(qty), None, None, None, None)])
    bill = lambda invoice, line, receipt_id, amount, **kw: ap_line(invoice, line, receipt_id=receipt_id, amount=D(amount), **kw)
    t = tables(spark, po_lines=[order(i, q) for i, q in ((1, "1"), (2, "2"), (3, "3"), (4, "4"))], ap_invoice_lines=[
        bill(1, 1, 2, "20"), bill(1, 2, 1, "5"), bill(2, 1, 3, "30"), bill(2, 2, 1, "5"), bill(2, 2, 1, "5"), bill(3, 1, 5, "8"), bill(4, 1, 4, "40", cancelled_date=dt.date(2017, 3, 1)),
    ])
    rows = sorted((r.receipt_id, r.group_id, int(r.received_value), int(r.billed_value), int(r.group_balance), r.is_cleared) for r in clear_accruals(t).collect())
    assert rows == [(1, 1, 10, 10, 0, True), (2, 1, 20, 20, 0, True), (3, 1, 30, 30, 0, True), (4, 4, 40, 0, 40, False), (5, 5, 0, 8, -8, False)]
