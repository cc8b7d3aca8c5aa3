"""The operators against brute-force versions on small made-up rows, odd ones among them."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
import xxhash
from tokenizers import Tokenizer

from ledgerframe.llm import (
    bpe, exact_dedup, license_names, license_scan, near_dedup, packing, quality, sharding, token_records, top_k_search, toxicity,
)
from ledgerframe.llm.common import Memo, shared_path, word_number
from ledgerframe.llm.tokens import WORD_BPE, tokenizer_json


def word_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=6).tolist()) for i in range(90)]
    vectors += [(90, vectors[3][1]), (91, vectors[3][1]), (92, None), (93, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (94, [float("nan")] * 6), (95, [float("inf")] * 6)]
    stock = top_k_search.quantized(spark.createDataFrame(vectors, "vec_id long, v array<double>"), "vec_id", "v", 64)
    found = top_k_search.top_k_search(stock.where("id % 10 = 0"), stock, 7, shard_rows=20, block_rows=4)
    whole = {i: np.floor(64 * np.array(v)) for i, v in vectors[:92]}
    want = []
    for q in range(0, 91, 10):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert rows(found) == sorted(want, key=repr)
    # A repeated query row is searched once, and one that shares only its id has results of its own.
    repeated = stock.where("id in (10, 20)").unionByName(stock.where("id = 10"))
    assert rows(top_k_search.top_k_search(repeated, stock, 7, shard_rows=20)) == sorted((w for w in want if w[0] in (10, 20)), key=repr)
    other = repeated.unionByName(stock.where("id = 30").withColumn("id", F.lit(10).cast("long")))
    assert top_k_search.top_k_search(other, stock, 7).where("query_id = 10 and rank = 7").count() == 2
    assert top_k_search.top_k_search(stock.limit(0), stock).count() == 0
    assert top_k_search.top_k_search(stock.where("id = 0"), stock.where("id < 3"), 20).count() == 2


def test_licenses_are_found_wherever_they_stand(spark, docs, no_docs):
    notices = license_scan.NOTICES
    filler = "amber basin cedar delta " * 400
    made = [(i, filler[: i * 37] + "\n" + notice.upper() + ". " + filler) for i, notice in enumerate(notices.values())]
    found = {(r.doc_id, r.license) for r in license_scan.license_scan(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert found >= set(enumerate(notices))
    assert license_scan.license_scan(docs).count() == 0 and license_scan.license_scan(no_docs).count() == 0
    # Half of a notice isn't one.
    half = " ".join(notices["BSD"].split()[:11])
    assert license_scan.license_scan(spark.createDataFrame([(1, half)], "doc_id long, text string")).count() == 0
    with pytest.raises(ValueError):
        license_scan.LicenseIndex({"short": "too few words"})


def test_licenses_are_told_by_name_version_and_text(spark):
    # Made-up sentences; the license texts are the complete ones.
    said = {
        "Licensed under the Apache License, Version 2.0": "Apache-2.0", "Released under the MIT License": "MIT",
        "This work is licensed under the GNU General Public License, version 3": "GPL-3.0", "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
        "Licensed under the MIT License": "MIT", "SPDX-License-Identifier: MIT": "MIT", "It is MIT licensed.": "MIT",
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 4": "GPL", "under the GPL version 2.5": "GPL",
        "distributed under the terms of version 2.1 of the GNU Lesser General Public License": "LGPL-2.1",
        "Available under the GNU AGPLv3": "AGPL-3.0", "SPDX-License-Identifier: ISC": "ISC", "released under CC0 1.0": "CC0-1.0",
        "provided under the 3-Clause BSD License": "BSD-3-Clause", "See https://creativecommons.org/licenses/by-sa/3.0/": "CC-BY-SA-3.0",
        "She studied at MIT and flew an Apache.": None, "A new version of the general plan": None,
    }
    wanted = {(i, license) for i, license in enumerate(said.values()) if license}
    made = list(enumerate(said))
    for i, path in enumerate(sorted(license_scan.TEXTS.glob("*.txt")), 100):
        made.append((i, "amber basin " * 700 + path.read_text("utf-8") + " delta ember" * 90))
        wanted.add((i, f"{path.stem} text"))
    notice = "modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"
    made.append((200, notice))
    wanted.add((200, "GPL-2.0"))
    found = license_scan.license_scan(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == wanted


def test_license_windows_find_what_a_plain_scan_finds():
    """Every template at every place, without hashes, gives the same licenses; the words are made up from pieces of names."""
    rng = np.random.default_rng(6)
    pieces = "under the|licensed|released under|or|and|of the|version|v2|2 0|3|4 0|license|amber basin cedar|delta|as published by".split("|")
    pieces += [" ".join(name) for name in list(license_names.NAMES)[::97]] + list(license_scan.NOTICES.values())
    texts = [license_scan.words_of(" ".join(rng.choice(pieces, rng.integers(1, 60)))) for _ in range(300)]

    def scan(templates, names):
        return {r[:2] for r in license_scan._scan_texts(license_scan.LicenseIndex(templates), names, Memo(word_number), list(enumerate(texts)), 1.0)}

    for name, notice in license_scan.NOTICES.items():
        whole = license_scan.words_of(notice)
        holds = {(at, name) for at, words in enumerate(texts) if any(words[i:i + len(whole)] == whole for i in range(len(words)))}
        assert holds and scan({name: notice}, []) == holds
    want = set()
    for at, words in enumerate(texts):
        stated = [(name, 1.0, list(range(a, b))) for name, a, b in license_names.statements(words, list(range(len(words))))]
        want |= {(at, row[0]) for row in license_scan._largest(stated)}
    assert len(want) > 300 and scan({"unused": "none of these words occurs"}, license_scan.name_indexes()) == want


def test_token_records_round_trip(spark, docs, texts, no_docs):
    path = shared_path(spark, "records")
    token_records.write_token_records(docs, path, tokenizer_json(WORD_BPE))
    index = token_records.read_index(spark, path)
    records = token_records.token_positions(token_records.read_token_records(index.orderBy("length"), path), index)
    want, start = [], 0
    for doc_id, text in sorted(texts, key=lambda x: x[0]):
        ids = word_ids(text)
        want.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert sorted((r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in records.collect()) == want
    empty = shared_path(spark, "records")
    token_records.write_token_records(no_docs, empty, tokenizer_json(WORD_BPE))
    assert token_records.read_index(spark, empty).count() == 0


def test_a_damaged_record_is_refused():
    record = token_records.frame(b"payload")
    assert token_records.unframe(record) == b"payload"
    for at in range(len(record)):
        with pytest.raises(ValueError):
            token_records.unframe(record[:at] + bytes([record[at] ^ 1]) + record[at + 1:])


@pytest.mark.parametrize("shards", [1, 3, 24])
def test_the_largest_shard_is_as_small_as_runs_allow(docs, texts, no_docs, shards):
    found = sharding.shard_documents(docs, shards).collect()
    groups, sizes, slots, of_text = defaultdict(int), defaultdict(int), defaultdict(list), defaultdict(set)
    for _, text in texts:
        groups[np.uint64(xxhash.xxh64_intdigest((text or "").encode(), 42)).view(np.int64)] += len((text or "").encode()) + 8
    for r in found:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        of_text[r.text_crc32].add(r.shard)
    order = [groups[k] for k in sorted(groups)]

    def needed(capacity):
        runs, used = 1, 0
        for size in order:
            runs, used = (runs, used + size) if used + size <= capacity else (runs + 1, size)
        return runs

    capacities = sorted({sum(order[a:b]) for a in range(len(order)) for b in range(a + 1, len(order) + 1)})
    assert max(sizes.values()) == next(c for c in capacities if c >= max(order) and needed(c) <= shards)
    assert len(found) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values())
    assert sharding.shard_documents(no_docs, shards).count() == 0


@pytest.mark.parametrize("place", [0, 1000, 2999])
def test_a_large_group_leaves_the_other_shards_even(place):
    sizes = [(i * 7919) % 100 + 1 for i in range(3000)]
    sizes[place] = sum(sizes) // 2
    ranges = sharding.Ranges([(i, 1, s, 1) for i, s in enumerate(sizes)])
    capacity, _ = sharding.smallest_capacity(ranges, 24, None)
    cuts = [0, *sharding.even_cuts(ranges, capacity, 24)]
    shards = sorted(b - a for a, b in zip(cuts, cuts[1:], strict=False))
    assert len(shards) == 24 and cuts[-1] == sum(sizes) and shards[-1] == capacity == sizes[place]
    assert shards[-2] < 1.15 * shards[0]


def test_ranges_are_refined_only_where_needed():
    sizes = [(i * 7919) % 1000 + 1 for i in range(4096)]
    sizes[2000] = 700_000
    total = lambda first, span: (first, span, sum(sizes[first:first + span]), span)
    finer = lambda ranges: [total(f + i, 1) for f, span, _, _ in ranges for i in range(span)]
    fine = sharding.smallest_capacity(sharding.Ranges(finer([(0, 4096, 0, 0)])), 24, None)
    assert sharding.smallest_capacity(sharding.Ranges([total(i, 64) for i in range(0, 4096, 64)]), 24, finer) == fine


def test_toxic_texts_of_unseen_documents_score_higher(spark, no_docs):
    # Made-up texts; "grumble" and its forms stand for toxic words.
    from tests.llm.conftest import prose
    made = [(i, prose(i, 30) + (f" grumble{'dsr'[i % 3]} " * 3 if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(800)]
    made += [(900, None, 0), (901, "", 0)]
    docs = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    scored = toxicity.toxicity_scores(docs.drop("toxic"), docs.select("doc_id", "toxic")).collect()
    unseen = [(r.toxicity >= toxicity.THRESHOLD, r.doc_id % 4 == 0) for r in scored if r.doc_id < 900 and zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert sum(a == b for a, b in unseen) > 0.95 * len(unseen)
    assert all(0 <= r.toxicity <= 1 for r in scored) and len(scored) == len(made)
    assert {r.toxicity < toxicity.THRESHOLD for r in scored if r.doc_id >= 900} == {True}
    assert toxicity.toxicity_scores(no_docs, docs.select("doc_id", "toxic")).columns[-1] == "toxicity"
    assert toxicity.toxicity_scores(docs.drop("toxic"), docs.select("doc_id", "toxic").limit(0)).count() == len(made)


@pytest.mark.parametrize("table_bytes", [1, 2000, 1 << 27])
def test_equal_texts_share_a_group(docs, texts, no_docs, table_bytes):
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    want = [
        (doc_id, min(g)[1], len(g), i == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, g in groups.items() for i, (_, doc_id) in enumerate(sorted(g))
    ]
    assert rows(exact_dedup.exact_dedup(docs, table_bytes)) == sorted(want, key=repr)
    assert exact_dedup.exact_dedup(no_docs).count() == 0


@pytest.mark.parametrize("repeats", [4, 100_000])
def test_one_row_of_each_group_stays_where_rows_repeat(spark, monkeypatch, repeats):
    monkeypatch.setattr(exact_dedup, "REPEATS", repeats)
    made = [(7, "a  b")] * 10 + [(7, "ab"), (3, "a b"), (None, "a  b"), (None, "solo"), (None, "solo")]
    found = exact_dedup.exact_dedup(spark.createDataFrame(made, "doc_id long, text string").repartition(4)).collect()
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.kept) for r in found if r.keep_id) == sorted(
        [("7", 7, 13, True)] + [("7", 7, 13, False)] * 10 + [("3", 7, 13, False), ("None", 7, 13, False)]
    )
    assert sorted((r.doc_id, r.group_size, r.kept) for r in found if not r.keep_id) == [(None, 2, False), (None, 2, True)]


def test_packing_places_every_token_once(docs, texts, no_docs):
    placed = packing.pack_documents(docs, tokenizer_json(WORD_BPE)).collect()
    ids = {doc_id: word_ids(text) for doc_id, text in texts}
    total = sum(len(word_ids(text)) for _, text in texts)
    sequences = defaultdict(list)
    for r in placed:
        assert r.start == 4096 * r.piece and r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
    assert sum(r.length for r in placed) == total and len(sequences) == -(-total // 4096)
    assert packing.pack_documents(no_docs, tokenizer_json(WORD_BPE)).count() == 0


def test_underfull_sequences_of_different_tasks_meet(spark):
    pieces = spark.range(0, 400, numPartitions=40).selectExpr("id", "cast(410 + id % 3 as int) length", "'x' offset")
    packed = packing.pack(pieces, 4096)
    assert packed.select("sequence_id").distinct().count() == -(-400 // 9) and packed.count() == 400


def test_packing_is_as_tight_in_many_small_tasks(spark):
    """Made-up lengths, in many partitions; whatever is left, no two sequences fit together."""
    lengths = spark.range(3000).select("id", (F.pmod(F.xxhash64("id"), F.lit(60)) * F.pmod(F.xxhash64("id"), F.lit(47)) + 1).alias("length"))
    least = -(-lengths.agg(F.sum("length")).first()[0] // 4096)
    for tasks, items in ((60, 200), (3, 50_000)):
        packed = packing.pack(lengths.repartition(tasks), 4096, items)
        used = sorted(r[0] for r in packed.groupBy("sequence_id").agg(F.sum("length")).select("sum(length)").collect())
        assert packed.count() == 3000 and used[-1] <= 4096 < sum(used[:2])
        assert len(used) <= 1.02 * least


def test_bpe_equals_the_library(docs, texts):
    definition = tokenizer_json(bpe.BYTE_BPE)
    library = Tokenizer.from_str(definition)
    own = bpe.ByteBpe(definition)
    want = []
    for doc_id, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert own.encode(text) == ids and own.decode(ids) == library.decode(ids, skip_special_tokens=False)
        want.append((doc_id, len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text or ""))))
    assert rows(bpe.bpe_digests(docs, definition)) == sorted(want, key=repr)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, texts, no_docs):
    prints = {doc_id: plain_fingerprint(text) for doc_id, text in texts}
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            component[a] = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    want = [(i, f"{prints[i]:016x}", component[i]) for i, _ in texts]
    assert rows(near_dedup.near_duplicates(docs)) == sorted(want, key=repr)
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_links_connect_chains_across_shards(spark):
    rng = np.random.default_rng(4)
    chain = [int(rng.integers(1 << 62))]
    for _ in range(60):
        bits = rng.choice(64, 3, replace=False).tolist()
        chain.append(chain[-1] ^ sum(1 << b for b in bits))
    values = [v - (1 << 64) if v >> 63 else v for v in set(chain)]
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(4)
    roots = near_dedup.components(near_dedup.links(df)).collect()
    assert len(roots) == len(values) - 1 and {r.root for r in roots} == {min(values)}


def test_the_sample_prefers_texts_like_the_target(spark, docs, no_docs):
    from tests.llm.conftest import prose
    made = [(i, prose(i, 40) if i % 4 else "!! ## " * 40, int(i % 4 > 0)) for i in range(400)] + [(900, None, None), (901, "", None)]
    frame = spark.createDataFrame(made, "doc_id long, text string, quality int")
    labels = frame.select("doc_id", "quality").where("doc_id < 200")
    sample = quality.gumbel_top_k(quality.log_weights(frame.drop("quality"), labels), 0.75).collect()
    assert {r.doc_id for r in sample if r.selected} >= {i for i, _, q in made if q} - {min(sample, key=lambda r: r.sample_key).doc_id}
    assert sum(r.selected for r in sample) == -(-len(made) * 3 // 4)
    assert quality.gumbel_top_k(quality.log_weights(no_docs, labels), 0.9).count() == 0
    weighted = quality.log_weights(docs, labels.limit(0))
    assert quality.gumbel_top_k(weighted, lambda rows: quality.target_share(rows, labels.limit(0))).where("selected").count() == docs.count()


def test_the_sample_is_as_large_as_the_good_part_of_the_input(spark):
    """The labels are a third junk; the made-up inputs hold none, that much, and mostly junk."""
    from tests.llm.conftest import prose
    made = [(i, prose(i, 40) if i % 3 else f"!! ## {i % 7} " * 40, int(i % 3 > 0)) for i in range(1500)]
    frame = spark.createDataFrame(made, "doc_id long, text string, quality int")
    labels = frame.select("doc_id", "quality")
    for part, least, most in (("quality = 1", 1.0, 1.0), ("true", 0.66, 0.75), ("quality = 0 or doc_id % 5 = 0", 0.28, 0.4)):
        docs = frame.where(part).drop("quality")
        sample = quality.gumbel_top_k(quality.log_weights(docs, labels), lambda rows: quality.target_share(rows, labels))
        chosen = sample.join(labels, "doc_id").agg(F.avg(F.col("selected").cast("int")), F.count_if(F.expr("quality = 1 and not selected"))).first()
        assert least <= chosen[0] <= most and chosen[1] <= 3, (part, chosen)


def test_key_at_rank_counts_ties(spark):
    keys = [float(i % 50) for i in range(30_000)]
    df = spark.createDataFrame([(k,) for k in keys], "k double")
    for rank in (1, 600, 601, 30_000):
        assert quality.key_at_rank(df, "k", rank) == sorted(keys, reverse=True)[rank - 1]
