"""Every stage of the corpus pipeline on small tables: exactly which rows stay."""

from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def table(spark):
    def make(*texts, lang="en"):
        rows = [(*t, lang, "s", 1) if isinstance(t, tuple) else (i, t, lang, "s", 1) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)
    return make


@pytest.fixture
def folder(spark, sentence, tmp_path):
    """'blarg' is a made-up insult."""
    spark.createDataFrame([(i, 1, i % 2) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", sentence(900, 15)), ("b", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def kept(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_language_stage(spark, table, folder, sentence):
    docs = table(sentence(1, 9), None, "", "12 - 3", "日本", (7, "one text"), (7, "one text"), (None, "no id"))
    right = Counter({(0, sentence(1, 9)): 1, (4, "日本"): 1, (7, "one text"): 2, (None, "no id"): 1})
    found = pipeline.identify_language(spark, docs, folder)
    assert kept(found) == right and {r["lang"] for r in found.collect()} == {"en"} and found.columns == docs.columns
    unknown = pipeline.identify_language(spark, docs.withColumn("lang", docs["lang"].substr(9, 0)).replace("", None, ["lang"]), folder)
    assert kept(unknown) == right and {r["lang"] for r in unknown.collect()} == {None}
    assert pipeline.identify_language(spark, docs.limit(0), folder).collect() == []


def test_toxicity_stage(spark, table, folder, sentence):
    texts = [sentence(i, 20) + (" blarg" if i % 2 else "") for i in range(400)]
    docs = table(*texts, (1000, None), (1001, ""), (None, "clean words"), (1002, "such a blarg indeed"), (0, texts[0]))
    found = kept(pipeline.drop_toxic(spark, docs, folder))
    assert found == Counter([*((i, texts[i]) for i in range(0, 400, 2)), (1000, None), (1001, ""), (None, "clean words"), (0, texts[0])])
    assert pipeline.drop_toxic(spark, docs.limit(0), folder).collect() == []


def test_near_duplicate_stage(spark, table, folder, sentence):
    long, other = sentence(1, 400), sentence(2, 400)
    near = long + " tail"
    docs = table((5, near), (4, long), (4, long), (4, other), (None, other), (9, None), (8, ""), (7, "lone"), (None, sentence(3, 50)))
    found = kept(pipeline.drop_near_duplicates(spark, docs, folder))
    assert found == Counter([(4, long), (4, other), (8, ""), (7, "lone"), (None, sentence(3, 50))])
    assert pipeline.drop_near_duplicates(spark, docs.limit(0), folder).collect() == []


def test_texts_are_moved_once(spark, table, folder, sentence):
    docs = table(*(sentence(i, 30) for i in range(20)))
    plan = pipeline.drop_near_duplicates(spark, docs, folder)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(_key" in line]
    assert len(moved) == 1 and "ShuffledHashJoin [_key" in plan


def test_contamination_stage(spark, table, folder, sentence):
    leak = "before " + sentence(900, 15) + " after"
    docs = table((1, leak), (1, "clean text"), (2, sentence(4, 40)), (2, sentence(4, 40)), (3, None), (None, leak), (None, "clean"))
    found = kept(pipeline.drop_contaminated(spark, docs, folder))
    assert found == Counter([(1, "clean text"), (2, sentence(4, 40)), (2, sentence(4, 40)), (3, None), (None, "clean")])
    assert pipeline.drop_contaminated(spark, docs.limit(0), folder).collect() == []


def test_packing_stage(spark, table, folder, sentence):
    docs = table(*(sentence(i, 20 + 9 * i) for i in range(40)), (50, None))
    rows = pipeline.pack_sequences(spark, docs, folder).collect()
    assert {r["doc_id"] for r in rows} == {*range(40), 50}
    assert sum(r["length"] for r in rows if r["doc_id"] == 50) == 1
    filled = Counter()
    for r in rows:
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 1024
    assert 9 * len(filled) <= 11 * -(-sum(filled.values()) // 1024) + 6  # what best-fit decreasing guarantees
