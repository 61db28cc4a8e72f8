import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from searchlake.llm import manifest
from searchlake.llm.manifest import folded_root, row_digest, with_witnesses, witness_digest
from tests.llm.samples import DOC_SCHEMA, documents


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def written(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and for each node its siblings end to end, level by level."""
    siblings, level = [""] * len(nodes), [(node, [i]) for i, node in enumerate(nodes)]
    while len(level) > 1:
        runs = [level[i:i + 8] for i in range(0, len(level), 8)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    siblings[i] += "".join(node for j, (node, _) in enumerate(run) if j != k)
        level = [(digest("".join(n for n, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return level[0][0], siblings


def expected(rows) -> list[tuple]:
    leaves = {}
    for r in rows:
        leaf = digest("".join(map(written, (r.doc_id, r.source, r.lang, r.n_chars, r.text))))
        leaves.setdefault((r.lang is not None, (r.lang or "").encode()), []).append((r.doc_id is not None, r.doc_id or 0, leaf))
    trees = [sorted(leaves[k]) for k in sorted(leaves)]
    roots = [climb([leaf for *_, leaf in tree]) for tree in trees]
    root, above = climb([r for r, _ in roots])
    return sorted((leaf, subroot, root, digest(own + rest)) for tree, (subroot, siblings), rest in zip(trees, roots, above)
                  for (*_, leaf), own in zip(tree, siblings))


@pytest.mark.parametrize("n, langs", [(1, 1), (9, 1), (700, 3), (5000, 2), (1200, 600)])
def test_every_row_has_its_witness(spark, n, langs):
    rng = random.Random(n)
    names = [None, "", "é", "z"] + [f"l{i}" for i in range(langs)]
    docs = spark.createDataFrame([(i, f"Text {i}", names[int(langs * rng.random() ** 2)], "h", None, None, None)
                                  for i in range(n)], DOC_SCHEMA)
    leaves = docs.select("doc_id", "lang", row_digest(*manifest.FIELDS).alias("leaf"),
                         row_digest("doc_id", "source", "lang", "n_chars", F.upper("text")).alias("changed"))
    rows = with_witnesses(leaves).select("leaf", "subroot", "root", witness_digest(F.col("witness")).alias("proof"),
                                         folded_root(F.col("leaf"), F.col("witness")).alias("same"),
                                         folded_root(F.col("changed"), F.col("witness")).alias("other")).collect()
    assert sorted(tuple(r)[:4] for r in rows) == expected(docs.collect())
    assert all(r.same == r.root != r.other for r in rows)


def test_odd_rows(spark):
    docs = documents(spark)
    found = with_witnesses(docs.withColumn("leaf", row_digest(*manifest.FIELDS)))
    assert found.columns == [*docs.columns, "leaf", "subroot", "root", "witness"]
    rows = found.select("leaf", "subroot", "root", witness_digest(F.col("witness"))).collect()
    assert sorted(map(tuple, rows)) == expected(docs.collect())
    none = documents(spark, []).withColumn("leaf", row_digest(*manifest.FIELDS))
    assert with_witnesses(none).count() == 0
