"""The corpus pipeline on a small made-up corpus, credentials included."""

import os
import random

import pytest
import sentencepiece

import corpus_pipeline


@pytest.fixture()
def corpus(spark, scratch):
    rng = random.Random(1)

    def text(n=60):
        return " ".join(f"word{rng.randrange(2_000)}" for _ in range(n))

    passage, texts = text(14), {i: text() for i in range(40)}
    texts |= {40: texts[7], 41: texts[8].upper(), 42: "too short", 43: None, 44: "again and again " * 30,
              45: f"{texts[9][::-1]} {passage} tail", 46: text() + " password=hunter2hunter2"}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, texts, passage


def test_pipeline_keeps_clean_documents_and_mends_the_rest(spark, corpus):
    folder, texts, passage = corpus
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r["doc_id"]: library.decode(list(r["pieces"])) for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(got) == {*range(40), 45, 46}
    assert all(got[i] == texts[i] for i in range(40))
    assert passage not in got[45] and got[45].endswith(" tail") and "hunter2" not in got[46]


def test_stages_but_the_last_return_documents(spark, corpus):
    folder, *_ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).dtypes == docs.dtypes
