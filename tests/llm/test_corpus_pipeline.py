import os

import corpus_pipeline
from searchlake.llm.decontaminate import contained_items
from searchlake.llm.simhash import near_duplicate_groups, without_near_duplicates
from tests.llm.samples import documents


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = near_duplicate_groups(docs)
    assert kept.count() == groups.select("root").distinct().count()
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in groups.collect()}


def test_stages_on_odd_tables(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    out = corpus_pipeline.run(spark, tables).cache()
    assert out.columns == [*docs.columns, "shard"]
    assert out.where("text is null or shard is null").count() == 0
    assert contained_items(out, benchmark).count() == 0
    assert 0 < out.select("doc_id").distinct().count() < docs.count()


def test_stages_on_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
