import random
import zlib

from hypothesis import given
from hypothesis import strategies as st

from searchlake.llm.sharding import pack, pack_evenly, shard_documents, with_shard
from tests.llm.samples import documents


@given(st.lists(st.integers(1, 50)), st.integers(1, 80))
def test_best_fit_decreasing(sizes, capacity):
    room, want = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [(r, s) for s, r in enumerate(room) if r >= sizes[i]]
        shard = min(fits)[1] if fits else len(room)
        if not fits:
            room.append(max(capacity, sizes[i]))
        room[shard] -= sizes[i]
        want[i] = shard
    assert pack(sizes, capacity) == [want[i] for i in range(len(sizes))]


def test_even_shards():
    sizes = [random.Random(1).randint(1, 1000) for _ in range(3000)]
    shards = pack_evenly(sizes, 8)
    loads = [sum(s for s, x in zip(sizes, shards) if x == k) for k in range(8)]
    assert max(loads) < 1.002 * sum(sizes) / 8 and min(loads) > 0.99 * sum(sizes) / 8
    assert pack_evenly([], 8) == []
    assert sorted(pack_evenly([100, 1, 1, 1], 2)) == [0, 1, 1, 1]


def test_every_document_has_a_place(spark):
    docs = documents(spark)
    rows = shard_documents(docs, 3, units_per_shard=8).collect()
    text_of = lambda r: ((r.text or "").encode())
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in rows) == sorted(
        (str(r.doc_id), len(text_of(r)) + 1, zlib.crc32(text_of(r))) for r in docs.collect())
    assert len({(r.group, r.shard) for r in rows}) == len({r.group for r in rows})
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_shard_column_keeps_the_others(spark):
    docs = documents(spark)
    out = with_shard(docs.withColumnRenamed("component_id", "size"), 3)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "fp", "size", "shard"]
    assert out.count() == docs.count() and out.where("shard is null").count() == 0
    assert with_shard(documents(spark, []), 3).count() == shard_documents(documents(spark, []), 3).count() == 0
