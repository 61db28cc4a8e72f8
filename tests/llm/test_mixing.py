import re
from collections import Counter

import pytest

from searchlake.llm.mixing import mix_documents, repeat_to_targets, slot_schedule, source_targets
from tests.llm.samples import documents


def test_targets_are_capped_and_shared_anew():
    found = source_targets({"a": 10, "b": 1000, None: 500, "c": 0})
    assert [s.name for s in found] == ["a", "b", "c", None]
    assert found[0].target == 30 and found[2].target == 0
    assert sum(s.target for s in found) == pytest.approx(1510)
    assert found[1].target / found[3].target == pytest.approx(2 / 5)


def test_every_stretch_of_the_schedule_follows_the_targets(spark):
    slots = slot_schedule(spark, [50_000.0, 20_000.0, 9_995.0, 3.0], block_words=1).orderBy("slot").collect()
    words = Counter()
    for r in slots:
        words[r.source_no] += r.words
    assert words == {0: 50_000, 1: 20_000, 2: 9_995, 3: 3}
    for at in range(0, 60_000, 1000):
        part = Counter(r.source_no for r in slots[at:at + 1000])
        assert abs(part[0] - 625) < 6 and abs(part[1] - 250) < 6
    assert sorted(r["rank"] for r in slots if r.source_no == 1) == list(range(sum(r.source_no == 1 for r in slots)))


@pytest.mark.parametrize("block_words", [1, 7, 256])
def test_sources_reach_their_targets(spark, block_words):
    docs = documents(spark)
    rows = mix_documents(docs, block_words=block_words).collect()
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sorted((str(r.doc_id), r.size) for r in rows) == sorted((str(r.doc_id), words(r.text)) for r in docs.collect())
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert sum(r.taken for r in own) == round(own[0].target)
    assert all(0 <= r.taken <= 3 * r.size and (r.first_slot is None) == (r.taken == 0) for r in rows)
    again = mix_documents(docs.repartition(7), block_words=block_words).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_rows_are_repeated_whole(spark):
    docs = documents(spark)
    taken = {r.doc_id: round(r.taken / r.size + 1e-9) if r.size else 0 for r in mix_documents(docs).collect() if r.doc_id}
    out = repeat_to_targets(docs)
    assert out.columns == docs.columns
    times = Counter(r.doc_id for r in out.collect() if r.doc_id)
    assert {k: v for k, v in taken.items() if v} == dict(times)


def test_no_documents(spark):
    assert mix_documents(documents(spark, [])).count() == 0
    assert repeat_to_targets(documents(spark, [])).count() == 0
