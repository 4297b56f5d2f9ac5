"""Fingerprints and their groups against plain versions that compare all pairs."""

import random
import re

import pytest
import xxhash

from tickboard.llm import fingerprint_groups as groups
from tickboard.llm.fingerprint_groups import fingerprint, fingerprint_links


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    lead = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and lead[i] != lead[j]:
                low, high = sorted((lead[i], lead[j]))
                lead = [low if x == high else x for x in lead]
    return lead


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def families(rng, n):
    """Numbers made up for the test: families whose members differ from one another in a few bits, anywhere."""
    found = {0, (1 << 64) - 1}
    while len(found) < n:
        seed = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 6, 25])):
            found.add(seed)
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                seed ^= 1 << bit
    return sorted(found)


@pytest.mark.parametrize("most_compared", [50_000, 3])
def test_links_join_what_all_pairs_join(spark, monkeypatch, most_compared):
    monkeypatch.setattr(groups, "MOST_COMPARED", most_compared)
    prints = families(random.Random(most_compared), 700)
    df = spark.createDataFrame([(signed(x),) for x in prints], "fingerprint long").repartition(3)
    lead = {signed(x): signed(x) for x in prints}

    def top(x):
        while lead[x] != x:
            x = lead[x]
        return x

    for a, b in fingerprint_links(df).collect():
        lead[top(a)] = top(b)
    wanted = plain_components(prints)
    tops = [top(signed(x)) for x in prints]
    assert len(set(tops)) == len(set(wanted)) == len(set(zip(tops, wanted, strict=True)))


def test_documents_are_named_by_their_smallest_id(spark):
    rng = random.Random(9)
    base = [f"w{rng.randrange(300)}" for _ in range(400)]
    texts = [None, "", " \n", "One", "one", "one two", "Ä b c D", "ä b c d", "a b c d e", "x " * 5000]
    for _ in range(40):
        words = list(base)
        for _ in range(rng.choice([0, 1, 2, 5])):
            words[rng.randrange(len(words))] = "new"
        texts.append(" ".join(words))
    texts += texts[-3:]
    rows = [(1000 - i, t, i) for i, t in enumerate(texts)] + [(None, texts[3], -1), (None, "none of it known", -2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long").repartition(3)
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    assert [fingerprint(t.encode() if t is not None else None) for _, t, _ in rows] == prints
    lead = plain_components(prints)
    lowest = {g: min((r[0] for r, h in zip(rows, lead, strict=True) if h == g and r[0] is not None), default=None) for g in lead}
    wanted = sorted(((r[0], signed(p), lowest[g]) for r, p, g in zip(rows, prints, lead, strict=True)), key=str)
    assert sorted((tuple(r) for r in groups.fingerprint_groups(docs).collect()), key=str) == wanted


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert groups.fingerprint_groups(docs).count() == 0
    with pytest.raises(ValueError):
        fingerprint_links(docs, 5)
