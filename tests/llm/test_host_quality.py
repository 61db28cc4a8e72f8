import re
from collections import Counter

from searchlake.llm.host_quality import judge_by_host
from tests.llm.samples import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_counts_equal_plain_python(spark):
    docs = documents(spark)
    got = judge_by_host(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                     "n_repeat_words", "base_failed").collect()
    want = []
    for r in docs.collect():
        c = counts(r.text)
        want.append((r.doc_id, *c, c[0] < 50 or 100 * c[4] > 50 * c[0]))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_a_failing_host_loses_its_good_documents(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, "short", "bad") for i in range(60)] + [(100, good, "bad"), (101, good, None), (102, "short", "small")]
    rows += [(200 + 100 * h + i, good, f"fine{h}") for h in range(9) for i in range(30)] + [(103, good, "small")]
    out = {r.doc_id: r for r in judge_by_host(spark.createDataFrame(rows, "doc_id long, text string, source string"))
           .collect()}
    assert not out[100].kept and not out[100].base_failed
    assert out[101].kept and out[101].host_failure_rate is None
    assert out[103].kept and not out[102].kept and out[200].kept


def test_no_documents(spark):
    assert judge_by_host(documents(spark, [])).collect() == []
