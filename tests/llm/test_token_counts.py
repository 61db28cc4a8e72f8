import os
import random

from searchlake.llm.token_counts import Counter, Edit, TokenTree, count_with_edits, personal_data, read_ranks
from tests.llm.samples import documents

RANKS = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_edits_equal_encoding_anew():
    random.seed(4)
    counter = Counter(RANKS)
    bits = ["a", "Word", " ", "  ", "\n", "'", "'re", "'rx", "12", "é", "…", "日本", "!?", "\t", "ll", "s"]
    for _ in range(60):
        tree = TokenTree("".join(random.choices(bits, k=random.choice([0, 3, 40, 900]))), counter)
        for _ in range(12):
            a, b = sorted(random.randint(0, len(tree.text)) for _ in range(2))
            b = min(b, a + random.choice([0, 1, 5, 300]))
            new = "".join(random.choices(bits, k=random.choice([0, 1, 4, 200])))
            want = tree.text[:a] + new + tree.text[b:]
            tree.apply(Edit(a, b, new))
            assert tree.text == want
            assert tree.n_tokens == len(counter._encoding.encode_ordinary(want))


def test_an_edit_encodes_little_of_a_long_text():
    tree = TokenTree("some words of a long text. " * 5000, Counter(RANKS))
    before = tree.encoded
    tree.apply(Edit(60_000, 60_004, "other"))
    assert tree.encoded - before < 2000


def test_all_documents_are_counted(spark):
    made_up = [None, "", "write to a.b@mail.example.com or 10.0.0.1 now", "x" * 50_000, "plain"]
    docs = documents(spark, made_up)
    rows = {r.doc_id: r for r in count_with_edits(docs, RANKS).where("doc_id is not null").collect()}
    counter = Counter(RANKS)
    assert [rows[i].n_edits for i in range(5)] == [0, 0, 2, 0, 0] and rows[0].n_tokens == 0
    assert rows[2].n_tokens_after == TokenTree("write to [masked] or [masked] now", counter).n_tokens
    assert len(personal_data(made_up[2])) == 2 and count_with_edits(documents(spark, []), RANKS).count() == 0
