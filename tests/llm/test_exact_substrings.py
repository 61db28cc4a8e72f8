import hashlib
import random
from collections import Counter

import pytest

from searchlake.llm.exact_substrings import remove_repeats
from tests.llm.samples import documents, texts


def expected(rows, length):
    data = [(t or "").encode() for _, t in rows]
    often = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for (doc_id, _), t in zip(rows, data):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if often[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((doc_id, len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def shared_passages():
    """Passages around the limit in length, at all distances from the ends."""
    rng = random.Random(5)
    fresh = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    passages = [fresh(n) for n in (100, 150, 190, 199, 200, 201, 260, 700)]
    rows = [fresh(rng.choice([0, 3, 90, 400])) + p + fresh(rng.choice([0, 1, 77, 500])) for p in passages for _ in range(4)]
    edited = list(rows[-1])
    edited[300] = "#"
    return rows + ["".join(edited), "ab" * 400, "x" * 199, "x" * 200, "y" * 201, passages[-1] * 2, passages[-1][:300]]


@pytest.mark.parametrize("sent_rows", [10**6, 0])
def test_equals_counting_every_string(spark, sent_rows):
    docs = documents(spark, shared_passages() + texts()[:-1])
    want = expected([(r.doc_id, r.text) for r in docs.collect()], 200)
    assert sorted(map(tuple, remove_repeats(docs, sent_rows=sent_rows).collect()), key=str) == want


def test_no_documents(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
