"""SimHash groups against all-pairs comparison, and the keys against every small error."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import xxhash

from salesmart.llm import near_duplicates as nd


def plain_fingerprint(text):
    import re

    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_every_error_of_three_bits_shares_a_key():
    flips = [sum(1 << i for i in at) for n in range(4) for at in combinations(range(64), n)]
    for base in (0, 0x0123456789ABCDEF, 0xFFFFFFFFFFFFFFFF):
        keys = nd.golay_keys(np.array([base ^ f for f in flips], np.uint64))
        assert np.isin(keys, keys[0]).any(axis=1).all()


def test_fingerprints_follow_their_definition():
    rng = random.Random(3)
    texts = [None, "", " \t\n", "One", "one Two", "É x Ab\x0bcd ef", "ＡB c d e"]
    texts += [" ".join(rng.choices("Ab bc cd De ef".split(), k=rng.randrange(40))) for _ in range(50)]
    for t in texts:
        assert nd.fingerprint(None if t is None else t.encode()) == plain_fingerprint(t)


def test_long_text_is_summed_in_parts(monkeypatch):
    text = " ".join(str(i * i) for i in range(500)).encode()
    whole = nd.fingerprint(text)
    monkeypatch.setattr(nd, "HASHES_AT_ONCE", 7)
    assert nd.fingerprint(text) == whole


def brute_groups(rows):
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    ids = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return sorted((str(r[0]), f"{p:016x}", ids[g]) for r, p, g in zip(rows, prints, group))


def made_up_rows():
    rng = random.Random(8)
    rows, words = [], [f"w{i}" for i in range(400)]
    for _ in range(12):
        text = rng.choices(words, k=300)
        for _ in range(rng.randrange(1, 9)):
            text = list(text)
            text[rng.randrange(300)] = "new"
            rows.append((len(rows) * 3 % 101, " ".join(text)))
    return rows + [(500, None), (501, ""), (None, "lone words here now"), rows[0], rows[0]]


def test_groups_match_all_pairs(spark, monkeypatch):
    rows = made_up_rows()
    for block in (nd.BLOCK_ROWS, 2):
        monkeypatch.setattr(nd, "BLOCK_ROWS", block)
        got = nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
        assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in got) == brute_groups(rows)


def test_one_document_of_a_group_stays(spark):
    rows = [(3, "a b c d", 1), (2, "a b c d", 2), (2, "a b c d", 2), (9, "other words in here", 3), (None, "a b c d", 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id int")
    kept = nd.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == ["2", "9", "None"]
    assert nd.keep_one_per_group(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_but_not_their_text_stay(spark):
    rows = [(1, "one text of some words"), (1, "something else is written here"), (1, "one text of some words"), (2, "something else is written here")]
    kept = nd.keep_one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted(rows[:2])
