"""Removed passages against a plain search over all windows, on made-up texts."""

import random

import pytest

from ledgerframe.llm.repeated_passages import drop_repeated_passages


def plain(rows, window):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, (r[1] or "").encode())):
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - window + 1):
            part = tuple(words[i:i + window])
            if part in seen:
                gone.update(range(i, i + window))
            seen.add(part)
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def made(seed):
    """Texts of random words, with passages that several share, whole, cut short or changed."""
    rng = random.Random(seed)
    passages = [[f"w{rng.randrange(400)}" for _ in range(rng.randrange(10, 80))] for _ in range(12)]
    rows = []
    for i in range(90):
        words = []
        for _ in range(rng.randrange(6)):
            words += [f"w{rng.randrange(400)}" for _ in range(rng.randrange(40))]
            part = list(rng.choice(passages))
            if rng.random() < 0.3:
                part[rng.randrange(len(part))] = "changed"
            words += part[rng.randrange(8):][:rng.randrange(15, 90)]
        rows.append((rng.randrange(10**6), " ".join(words)))
    loop = "again and " * 50
    long = " ".join(f"v{i * i % 9973}" for i in range(30_000))
    return rows + [(5, None), (6, ""), (7, " \t"), (8, loop), (9, loop + "end"), (8, loop), (None, rows[3][1]), (10**12, long), (-3, long)]


@pytest.mark.parametrize(("window", "block_bytes", "parts"), [(20, 2000, 4), (20, 1 << 21, 256), (13, 5000, 1)])
def test_equals_a_plain_search(spark, window, block_bytes, parts):
    rows = made(window + parts)
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, block long, kept string").repartition(3)
    got = sorted(map(tuple, drop_repeated_passages(docs, window, block_bytes, parts).collect()), key=str)
    want = plain(rows, window)
    assert got == want
    assert sum(r[2] for r in got) > 30_000


def test_no_rows(no_docs):
    assert drop_repeated_passages(no_docs).count() == 0
