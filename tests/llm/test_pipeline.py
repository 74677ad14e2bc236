"""The corpus pipeline from its first stage to its last."""

from pyspark.sql import functions as F

import corpus_pipeline
from cartwise.llm.tables import written
from cartwise.sources.tables import table_path


def test_stages_follow_each_other(spark, data_root):
    folder = f"{data_root}/odd"
    documents = spark.read.parquet(table_path(folder, "documents"))
    docs, left = documents, [documents.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, folder), "pipeline-test")
        assert docs.columns == documents.columns, name
        left.append(docs.count())
    # Each of the first three stages drops something here, and the fourth only shortens texts.
    assert left[0] > left[1] > left[2] > left[3] == left[4]
    assert docs.filter("n_chars != length(text)").isEmpty()
    shorter = docs.select("doc_id", F.length("text").alias("now")).join(documents, "doc_id").filter("now < length(text)")
    assert not shorter.isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    pieces = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("all"))
    assert pieces.count() == left[4] and pieces.filter("n != all").isEmpty()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 1024").isEmpty()
