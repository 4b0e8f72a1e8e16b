"""What each stage of the corpus pipeline keeps, and how a stopped run goes on."""

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

GOOD, EXACT, NEAR, LEAK = 5, 900_001, 900_002, 900_003  # nothing in the tables resembles the good one


@pytest.fixture(scope="module")
def planted(spark, small_tables, tmp_path_factory):
    """The small tables with made-up copies of one good document and a leaked benchmark item."""
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    good = docs.where(F.col("doc_id") == GOOD)
    item = spark.read.parquet(f"{small_tables}/benchmark.parquet").where("item_id = 0").first()["text"]
    words = F.split("text", " ")
    near = F.array_join(F.concat(F.slice(words, 1, 20), F.array(F.lit("changed")), F.slice(words, 22, 100_000)), " ")
    docs.unionByName(good.withColumn("doc_id", F.lit(EXACT).cast("bigint"))) \
        .unionByName(good.withColumns({"doc_id": F.lit(NEAR).cast("bigint"), "text": near})) \
        .unionByName(good.withColumns({"doc_id": F.lit(LEAK).cast("bigint"), "text": F.concat(
            F.array_join(F.reverse(words), " "), F.lit(" " + item))})) \
        .write.parquet(f"{folder}/documents.parquet")
    for table in ("labels", "benchmark"):
        os.symlink(f"{small_tables}/{table}.parquet", f"{folder}/{table}.parquet")
    return folder


def test_stages_and_restart(spark, planted, scratch_dir, monkeypatch):
    def stop(*_):
        raise OSError("made up: the cluster is gone")
    stages = corpus_pipeline.STAGES
    with monkeypatch.context() as patch:
        patch.setattr(corpus_pipeline, "STAGES", [*stages[:3], ("benchmark leaks", stop), stages[4]])
        with pytest.raises(OSError):
            corpus_pipeline.run(spark, planted, scratch_dir)
    # finished stages are not called again
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*[(name, stop) for name, _ in stages[:3]], *stages[3:]])
    tokens = corpus_pipeline.run(spark, planted, scratch_dir)

    def ids(name):
        return {row.doc_id for row in spark.read.parquet(f"{scratch_dir}/{name}").select("doc_id").collect()}
    assert {GOOD, EXACT, NEAR, LEAK} <= ids("quality")
    assert ids("quality") - ids("exact-copies") >= {GOOD} and {EXACT, NEAR, LEAK} <= ids("exact-copies")
    assert len(ids("near-copies") & {EXACT, NEAR}) == 1 and LEAK in ids("near-copies")
    assert LEAK not in ids("benchmark-leaks") and ids("benchmark-leaks") & {EXACT, NEAR}
    assert {row.doc_id for row in tokens.collect()} == ids("benchmark-leaks")
    assert tokens.where("size(ids) = 0").isEmpty()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{planted}/labels.parquet").collect()}
    judged = [(doc in ids("quality")) == bool(good) for doc, good in labels.items()]
    assert sum(judged) >= 0.9 * len(judged)
