"""The corpus pipeline over the small and the odd documents."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables('odd')}/documents.parquet").withColumn("score", F.lit(1)).withColumn("_text", F.lit("x")).withColumn("source name", F.lit("y"))
    labels = spark.read.parquet(f"{tables('odd')}/labels.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        before, docs = docs, stage(spark, docs, tables("odd")).cache()
        assert docs.columns == columns
        assert 0 < docs.count() <= before.count()
        if name == "language":
            assert docs.where("text is null").count() == 0
    assert docs.count() == docs.select("doc_id").distinct().count()
    assert docs.join(labels.where("quality = 1"), "doc_id").count() > 200
    packed = corpus_pipeline.STAGES[3][1](spark, docs, tables("odd"))
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_run_leaves_one_table_a_stage(spark, tables):
    folder = spark._jvm.org.apache.hadoop.fs.Path(spark.sparkContext.getCheckpointDir())
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tables_in = lambda: {str(f.getPath().getName()) for f in files.listStatus(folder) if not f.getPath().getName().startswith("rdd")}
    before = tables_in()
    packed = corpus_pipeline.run(spark, tables("odd"))
    assert packed.count() > 0
    assert len(tables_in() - before) == len(corpus_pipeline.STAGES)
