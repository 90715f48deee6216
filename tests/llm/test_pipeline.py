"""Test that each pipeline stage's output propagates to the next. The credential is fake."""

import pytest

import corpus_pipeline
from patronmart.sinks.scratch import written
from tests.llm.corpora import documents, edge_case_rows, prose

BANNER = "Subscribe to our made-up newsletter for more of the same."


def test_each_stage_removes_only_its_target_defect(spark, corpus):
    texts = {n: prose(n, 100 + n) for n in range(100, 150)}
    texts |= {n: f"{BANNER}\n{texts[n]}" for n in range(100, 106)}
    texts |= {150: prose(150).replace(" ", "$$$ "), 151: texts[110].replace(" ", "  ")}
    texts[152] = f"{prose(152)} api_key=n0t-real"
    docs = source = corpus([*texts.items(), *edge_case_rows()])
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, "unused"))
        assert docs.dtypes == source.dtypes
        outputs[name] = dict(
            docs.filter("doc_id >= 100").select("doc_id", "text").collect()
        )

    del texts[150]
    assert outputs["quality_rules"] == texts
    texts |= {n: prose(n, 100 + n) for n in range(100, 105)}
    assert outputs["line_dedup"] == texts
    del texts[151]
    assert outputs["simhash_dedup"] == texts
    assert outputs["secret_scan"] == texts | {152: f"{prose(152)} api_key=[REDACTED]"}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "unused")
    assert packed.filter("piece = 0").count() == docs.count()


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, [], clashing=False).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.isEmpty() and "sequence_id" in packed.columns


@pytest.mark.parametrize("name", ["quality_rules", "line_dedup", "simhash_dedup"])
def test_stage_does_not_shuffle_unchanged_texts(spark, corpus, shuffled_bytes, name):
    texts = [prose(n, 8000).replace("\n", " ") for n in range(20)]
    texts += [f"{BANNER}\n{prose(99, 5)}"] * 6
    docs = corpus(enumerate(texts))
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        shuffled_bytes(lambda: written(stage(spark, docs, "unused")))
        < sum(map(len, texts)) / 4
    )
