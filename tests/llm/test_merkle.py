import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cadenza.llm import merkle
from cadenza.llm.queries import prove_documents


def h(text):
    return sha256(text.encode()).hexdigest()


def row_leaf(values):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root, and for each leaf the nodes to its left and right on every level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            start = i // 8 * 8
            way.append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + 8])))
        at = [i // 8 for i in at]
        nodes = [h("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], ways


def plain_proofs(documents):
    """All rows by plain lists, one group after another."""
    groups = {}
    for row in documents:
        groups.setdefault(row["lang"], []).append(row)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for lang in langs:
        rows = sorted(groups[lang], key=lambda r: r["doc_id"])
        trees.append((rows, *climb([row_leaf([r[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]) for r in rows])))
    root, tops = climb([t[1] for t in trees])
    for (rows, subroot, ways), top in zip(trees, tops):
        for row, way in zip(rows, ways):
            text = row["text"]
            if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0 and text:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = row_leaf([row["doc_id"], row["source"], row["lang"], row["n_chars"], text])
            for left, right in way + top:
                node = h(left + node + right)
            leaf = row_leaf([row[c] for c in ("doc_id", "source", "lang", "n_chars", "text")])
            yield (row["doc_id"], leaf, subroot, root, h("".join(a + b for a, b in way + top)), node, node == root)


def test_proofs_match_plain_trees(spark, sf0001):
    expected = set(plain_proofs(spark.read.parquet(f"{sf0001}/documents.parquet").collect()))
    got = {tuple(r) for r in prove_documents(spark, sf0001).collect()}
    assert got == expected and {r[-1] for r in got} == {True, False}


@pytest.mark.parametrize("count", [1, 2, 8, 9, 65, 700])
def test_trees_of_several_stages(spark, count):
    leaves = spark.range(count).select(F.lit("t").alias("tree"), F.col("id").alias("place"), F.lit(count).cast("long").alias("count"),
                                       F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    blocks, roots = merkle.plant(leaves, block_levels=1)
    root, ways = climb([h(str(i)) for i in range(count)])
    assert [r["root"] for r in roots.collect()] == [root]
    above = spark.createDataFrame([("t", [])], f"tree string, above {merkle.PATH}")
    paths = merkle.leaf_paths(merkle.descend(blocks, above, 1), 1).collect()
    assert {r["place"]: [tuple(s) for s in r["above"]] for r in paths} == dict(enumerate(ways))


def test_addresses_are_those_of_halved_trees():
    for layers in range(1, 6):
        every = [a for layer in merkle.addresses(layers) for a in layer.tolist()]
        assert sorted(every) == list(range(len(every)))
    root, children, leaves = merkle.addresses(3)
    assert [root[0], *children[:2], *leaves[:9]] == [0, 1, 10, *range(2, 10), 11]


def test_odd_rows(spark, odd_documents, no_documents):
    leaf = merkle.row_digest("doc_id", "text")
    docs = odd_documents.unionByName(odd_documents).withColumn("doc_id", F.expr("if(doc_id < 3, null, doc_id)"))
    found = merkle.prove(docs, "lang", "doc_id", leaf, leaf).collect()
    assert len(found) == docs.count() and all(r["verified"] for r in found) and len({r["root"] for r in found}) == 1
    assert merkle.prove(no_documents, "lang", "doc_id", leaf, leaf).count() == 0
