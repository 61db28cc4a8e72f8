import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from searchlake.llm.text_arrays import blocks
from searchlake.llm.token_files import Encoder, read_token_ids, write_token_ids
from tests.llm.samples import DOC_SCHEMA, documents

SPACES = [" ", "  ", "\n", "\t", " ", "　", " ", " ", "\u0085", "\x1f", "\v"]
BITS = ["word", "Élé", "naïve", "don't", "it'S", "7", "x9", "1,000.5", "…", "-", "日本", "ß", "é", "٣", "<|endoftext|>", "_a", "'s", "\x00"]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as text:
        return text.read()


@pytest.fixture(scope="module")
def encode(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_pieces_encode_like_whole_texts(definition, encode):
    rng = random.Random(5)
    texts = ["".join(rng.choice(rng.choice([SPACES, BITS])) for _ in range(rng.randint(0, 30))) for _ in range(3000)] + [None]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    found = [Encoder(definition)(block, 0) for block in blocks([batch], block_bytes=5000)]
    lengths = np.concatenate([n for _, n in found])
    want = [encode(t) for t in texts]
    assert lengths.tolist() == [len(ids) for ids in want]
    assert np.concatenate([ids for ids, _ in found]).tolist() == [i for ids in want for i in ids]


@pytest.mark.parametrize("block_ids", [7, 1 << 16])
def test_round_trip(spark, tmp_path, definition, encode, block_ids):
    docs = documents(spark)
    write_token_ids(docs, definition, f"{tmp_path}/ids", block_ids=block_ids)
    rows = sorted(read_token_ids(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    want = sorted(((r.doc_id is not None, r.doc_id or 0), np.array(encode(r.text), "<u4").tobytes()) for r in docs.collect())
    assert sorted(((r.doc_id is not None, r.doc_id or 0), bytes(r.ids)) for r in rows) == want
    assert [(r.doc_id is not None, r.doc_id or 0) for r in rows] == [k for k, _ in want]
    assert [r.start for r in rows] == [sum(r.length for r in rows[:i]) for i in range(len(rows))]
    sums = read_token_ids(spark, f"{tmp_path}/ids").select(F.crc32("ids").alias("c"))
    assert sorted(r.c for r in sums.collect()) == sorted(zlib.crc32(ids) for _, ids in want)
    chunks = spark.read.parquet(f"{tmp_path}/ids").collect()
    assert all(c.n <= block_ids for c in chunks) and all(len(c.planes) == 4 for c in chunks)


def test_reading_back_does_not_shuffle_whole_documents(spark, tmp_path, definition):
    write_token_ids(documents(spark), definition, f"{tmp_path}/ids")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if the tables were large
    try:
        plan = read_token_ids(spark, f"{tmp_path}/ids")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_no_documents(spark, tmp_path, definition):
    write_token_ids(spark.createDataFrame([], DOC_SCHEMA), definition, f"{tmp_path}/none")
    assert read_token_ids(spark, f"{tmp_path}/none").count() == 0


def test_other_tokenizers_are_refused(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as text, pytest.raises(ValueError):
        write_token_ids(documents(spark), text.read(), f"{tmp_path}/refused")
