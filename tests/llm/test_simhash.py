import re

from xxhash import xxh64_intdigest

from searchlake.llm.components import components
from searchlake.llm.simhash import near_duplicate_groups, near_links
from tests.llm.samples import documents


def simhash(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(items, linked):
    """Least reachable member of each item, by trying all pairs."""
    root = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def test_groups_equal_all_pairs(spark):
    docs = documents(spark)
    rows = [(r.doc_id, simhash(r.text)) for r in docs.collect()]
    roots = grouped(sorted({fp for _, fp in rows}), lambda a, b: (a ^ b).bit_count() <= 2)
    least = {}
    for i, fp in rows:
        if i is not None:
            least[roots[fp]] = min(i, least.get(roots[fp], i))
    got = [(r.doc_id, r.fp % 2**64, r.component_id) for r in near_duplicate_groups(docs).collect()]
    assert sorted(got, key=str) == sorted([(i, fp, least.get(roots[fp])) for i, fp in rows], key=str)


def test_fingerprints_two_bits_apart_are_linked_across_any_bits(spark):
    base = 0x0123456789ABCDEF
    apart = [base, base ^ 1, base ^ 1 << 63, base ^ 3 << 20, base ^ 7 << 40, base ^ 0xFF, 0, 1 << 62]
    signed = [(x - 2**64 if x >> 63 else x,) for x in apart]
    roots = {r.node: r.root for r in components(near_links(spark.createDataFrame(signed, "fp long"))).collect()}
    want = grouped([x for x, in signed], lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2)
    assert {x: roots.get(x, x) for x in want} == want


def test_no_documents(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id AS a", "id - 1 AS b")
    assert {(r.root) for r in components(links).collect()} == {0}
    assert components(links).count() == 300
