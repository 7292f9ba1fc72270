"""The stages from documents to tokens, on documents made up for the test."""
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from stockwright.llm import bpe

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan willow yew alder beech holly".split()


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n)) + "."


LONG = prose(200, 1)
ROWS = [(5, "only here"), (5, "twice"), (1, "twice"), (None, "twice"), (None, None), (7, ""), (8, LONG), (9, LONG + " More."),
        (9, prose(300, 2)), *((10 + i, prose(50 + i, 10 + i)) for i in range(40))]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    rows = [(i, t, "en", "abc"[n % 3], n) for n, (i, t) in enumerate(ROWS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, ids int")  # the last clashes
    df.repartitionByRange(3, "ids").sortWithinPartitions("ids").write.parquet(path)
    return spark.read.parquet(path)


def kept(df, docs):
    assert df.columns == docs.columns
    return sorted(r.ids for r in df.collect())


def test_exact_copies_go_and_no_text_is_lost(spark, docs):
    # null and empty texts are equal
    assert kept(pipeline.drop_exact_copies(spark, docs, ""), docs) == [0, 1, 4, *range(6, len(ROWS))]


def test_near_copies_go(spark, docs):
    assert kept(pipeline.drop_near_copies(spark, docs, ""), docs) == [0, 1, 4, 5, 6, *range(8, len(ROWS))]


def test_good_documents_stay(spark, docs, data_root):
    folder = os.path.join(data_root, "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    good = pipeline.filter_quality(spark, documents, folder)
    assert good.columns == documents.columns
    quality = labels.join(good, "doc_id", "left_semi").agg(F.avg("quality")).first()[0]
    assert quality > 0.95 > labels.agg(F.avg("quality")).first()[0]


def test_tokens_follow_the_positions_of_the_mix(spark, docs, tmp_path):
    mixed = pipeline.mix_by_source(spark, docs, "")
    order = [r.ids for r in mixed.collect()]
    words = {s: sum(len((ROWS[i][1] or "").split()) for i in order if i % 3 == n) for n, s in enumerate("abc")}
    assert words["a"] < words["b"] < words["c"]
    mixed.write.parquet(str(tmp_path / "mixed"))
    tokens = pipeline.encode_tokens(spark, spark.read.parquet(str(tmp_path / "mixed")), "").collect()
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coder = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert [(t.doc_id, t.ids) for t in tokens] == [(ROWS[i][0], coder.encode_ordinary(ROWS[i][1] or "")) for i in order]
    assert [t.place for t in tokens] == sorted({t.place for t in tokens})


def test_an_empty_table_passes_through(spark, docs, tmp_path):
    docs.limit(0).write.parquet(str(tmp_path / "none"))
    none = spark.read.parquet(str(tmp_path / "none"))
    for _, stage in pipeline.STAGES[1:]:
        assert stage(spark, none, "").count() == 0
