"""The corpus pipeline and its intermediate tables."""

import os

import corpus_pipeline
from scorewright.llm.store import saved
from scorewright.session import work_path


def test_a_stage_leaves_only_its_result_behind(spark, documents, tmp_path, monkeypatch):
    documents(["a", "b", None, "c"], extra=False).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [
        ("first", lambda _, docs, __: saved(docs, "aside").where("text is not null")),
        ("second", lambda _, docs, __: saved(docs, "aside").where("text != 'b'"))])
    folder = work_path(spark, "text")
    earlier = saved(spark.range(3), "earlier")
    before = set(os.listdir(folder))
    out = corpus_pipeline.run(spark, str(tmp_path))
    left = set(os.listdir(folder))
    assert before < left and [name.split("-")[0] for name in left - before] == ["second"]
    assert sorted(r.text for r in out.collect()) == ["a", "c"]
    assert earlier.count() == 3 and spark.read.parquet(f"{tmp_path}/documents.parquet").count() == 4
