import random
import re

import xxhash

from cadenza.llm.components import connected_components
from cadenza.llm.simhash import fingerprint_links, near_duplicates


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(points, linked):
    group = {p: p for p in points}
    changed = True
    while changed:
        changed = False
        for a in points:
            for b in points:
                if linked(a, b) and group[b] != min(group[a], group[b]):
                    group[b], changed = min(group[a], group[b]), True
    return group


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200), (301, 300), (None, 5)]
    random.Random(1).shuffle(edges)
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    got = {k: v for k, v in got.items() if k != v}
    assert got == {**{i: 1 for i in range(2, 41)}, **{i: 100 for i in range(101, 160)}, 301: 300}


def test_links_find_every_pair_within_two_bits(spark):
    rnd = random.Random(3)
    prints = [0, (1 << 64) - 1]
    for _ in range(60):
        base = rnd.getrandbits(64)
        prints.append(base)
        for _ in range(3):
            base ^= sum({1 << rnd.randrange(64) for _ in range(rnd.choice([1, 2, 3]))})
            prints.append(base)
    signed = {p - (1 << 64) if p >> 63 else p: i for i, p in enumerate(dict.fromkeys(prints))}
    prints = list(dict.fromkeys(prints))
    rows = spark.createDataFrame(list(signed.items()), "fingerprint long, id long")
    for bits in (0, 1, 2, 3):
        links = connected_components(fingerprint_links(rows, bits)).collect()
        got = {i: i for i in range(len(prints))} | {r[0]: r[1] for r in links}
        assert got == slow_groups(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= bits)


def test_near_duplicates_match_brute_force(spark, odd_documents, no_documents):
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(50)]
    texts = [" ".join(rnd.choices(words, k=rnd.randrange(1, 300))) for _ in range(20)]
    texts += [t + " end" for t in texts] + texts[:4]
    docs = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string")
    docs = docs.unionByName(odd_documents.select("doc_id", "text"))
    prints = {r["doc_id"]: slow_fingerprint(r["text"]) for r in docs.collect()}
    groups = slow_groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r["id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {k: (prints[k], groups[k]) for k in prints}
    assert near_duplicates(no_documents).count() == 0


def test_rows_without_an_id_still_link_others(spark):
    bits = lambda text: slow_fingerprint(text)
    rows = [(None, "a b c d"), (7, "a b c d"), (3, "a b c d"), (3, "a b c d"), (None, "x y z q r s")]
    got = {(r["id"], r["fingerprint"] % (1 << 64), r["component_id"]) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    same, other = bits("a b c d"), bits("x y z q r s")
    assert got == {(None, same, 3), (7, same, 3), (3, same, 3), (None, other, None)}
