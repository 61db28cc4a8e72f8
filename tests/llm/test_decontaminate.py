import re

from searchlake.llm.decontaminate import contained_items, sketch_length
from tests.llm.samples import documents, texts


def words_of(text):
    return re.findall(r"[\u3040-\u30ff\u4e00-\u9fff]|[^\W_\u3040-\u30ff\u4e00-\u9fff]+", (text or "").encode().lower().decode())


def shingles(text, n):
    words = words_of(text)
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


def expected(docs, items):
    out = []
    for item_id, text in set(items):
        words = len(words_of(text))
        n = min(5, words)
        own = shingles(text, n) if n else set()
        for doc_id, doc in docs:
            shared = len(own & shingles(doc, n)) if n else 0
            if own and shared >= 0.8 * len(own) - 1e-9:
                out.append((doc_id, item_id, len(own), shared))
    return sorted(out, key=str)


def test_equals_all_pairs(spark):
    rows = texts()
    words = rows[-1].split()
    damaged = words[500:560]
    damaged[30] = "changed"
    more = words[900:960]
    more[10] = more[25] = more[40] = "changed"
    items = [(1, " ".join(words[100:140])), (2, " ".join(damaged)), (3, " ".join(more)), (4, "two words"),
             (5, ""), (6, None), (7, "TWO, words!"), (8, rows[3]), (8, rows[3]), (9, "never seen before at all")]
    docs = documents(spark)
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = expected([(r.doc_id, r.text) for r in docs.collect()], items)
    assert any(i == 2 for _, i, _, _ in want) and not any(i == 3 for _, i, _, _ in want)
    for block_bytes in (1 << 20, 100):
        got = contained_items(docs, bench, block_bytes=block_bytes).drop("containment")
        assert sorted(map(tuple, got.collect()), key=str) == want


def test_items_inside_longer_sentences_of_any_script(spark):
    items = ["哪一条河流是世界上最长的河流", "最も高い山はどこですか", "какая река самая длинная в мире"]
    texts = ["昨天老师问我们哪一条河流是世界上最长的河流，没有人知道。", "先生は「日本で最も高い山はどこですか」と聞いた。",
             "Учитель спросил:«какая река самая длинная в мире»—и ушёл", "昨天没有人知道河流在哪里。"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contained_items(documents(spark, texts), bench).select("doc_id", "item_id").dropna().distinct().collect()
    assert sorted(map(tuple, found)) == [(0, 0), (1, 1), (2, 2)]


def test_empty_tables(spark):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert contained_items(documents(spark), bench).count() == 0
    assert contained_items(documents(spark, []), bench).count() == 0


def test_sketch_outnumbers_the_shingles_a_match_may_lack():
    for n in range(1, 500):
        assert sketch_length(n, 0.8) > n - -(-0.8 * n // 1) - 1e-9
