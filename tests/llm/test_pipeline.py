"""The corpus pipeline from documents to packed sequences on made-up texts."""

import random

import pytest

import corpus_pipeline

rng = random.Random(4)
WORDS = ["".join(rng.choice("abdegiklmnorstu") for _ in range(rng.randrange(3, 9))) for _ in range(400)]
#: Texts with little in common, then a toxic one in every fifth place.
TEXTS = [" ".join(rng.choices(WORDS, k=60) + (["you", "vile", "scumbag"] if i % 5 == 0 else [])) for i in range(120)]


@pytest.fixture
def folder(spark, tmp_path):
    def write(docs, labels):
        (spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, id string")
         .write.parquet(f"{tmp_path}/documents.parquet"))
        (spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet"))
        return str(tmp_path)
    return write


def document(i, text, source="web"):
    return i, text, "en", source, None, "x"


@pytest.mark.parametrize("labels", [[], [(i, 1, 0) for i in range(120)], [(i, 0, 1) for i in range(120)], [(None, None, None)]])
def test_nothing_is_toxic_without_labels_of_both_kinds(spark, folder, labels):
    data = folder([document(i, t) for i, t in enumerate(TEXTS)], labels)
    docs = spark.read.parquet(f"{data}/documents.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, data).count() == len(TEXTS)


def test_stages_drop_toxic_equal_and_near_equal_texts(spark, folder):
    docs = [document(i, t, [None, "web", "books"][i % 3]) for i, t in enumerate(TEXTS)]
    docs += [document(200, TEXTS[1]), document(201, TEXTS[1]), document(202, None), document(203, ""), document(204, None)]
    docs += [docs[7]]
    data = folder(docs, [(i, 1, int(i % 5 == 0)) for i in range(120)])
    left = spark.read.parquet(f"{data}/documents.parquet")
    columns = left.columns
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, data)
        assert left.columns == columns
        kept.append(sorted(r["doc_id"] for r in left.select("doc_id").collect()))
    clean = [i for i in range(120) if i % 5]
    assert kept[0] == sorted(clean + [7] + [200, 201, 202, 203, 204])
    assert kept[1] == kept[2] == [i for i in clean if i != 1] + [201, 204]
    packed = corpus_pipeline.run(spark, data).collect()
    assert {r["doc_id"] for r in packed} <= set(kept[2]) and packed


def test_an_empty_corpus_gives_no_sequences(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [])).count() == 0
