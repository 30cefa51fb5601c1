"""Every stage of the corpus pipeline on small made-up tables, whose documents have columns with clashing names."""

import random

import pytest

from herdspark.llm import stages

SCHEMA = "doc_id long, text string, source string, time string, times int, id string, score double, doc int, hash long, size int, taken int"
FILTERS = [stages.without_toxic, stages.without_near_copies, stages.without_leaks, stages.mixed]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels of made-up prose; the abuse is two invented words."""
    path = str(tmp_path_factory.mktemp("corpus"))
    draw = random.Random(3)
    words = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 8))) for _ in range(300)]
    texts = [draw.choices(words, k=draw.randint(30, 90)) for _ in range(400)]
    for text in texts[::3]:
        for _ in range(5):
            text.insert(draw.randrange(len(text)), draw.choice(["zorgbag", "wuffelhead"]))
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 3 == 0) for i in range(400)], "doc_id long, toxic boolean").selectExpr("doc_id", "int(toxic) AS toxic").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(0, " ".join(texts[1])), (1, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, "t", 7, "x", 0.5, 1, 2, 3, 4) for i, t, s in rows], SCHEMA)


def test_stages_keep_columns_and_the_right_rows(spark, folder):
    text = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [(1, text[1], "a"), (2, text[2], "a"), (3, text[3], "b"), (4, text[4], None), (5, text[4], "b"), (None, text[5], "a"), (7, None, "a"), (7, None, "a"), (8, text[8], "b")]
    docs = documents(spark, rows)
    kept = {}
    for stage in FILTERS:
        found = stage(spark, docs, folder)
        assert found.schema.names == docs.schema.names
        kept[stage] = [(r["doc_id"], r["text"], r["source"]) for r in found.collect()]
        assert set(kept[stage]) <= set(rows) and all((r["time"], r["times"], r["id"], r["doc"], r["size"]) == ("t", 7, "x", 1, 3) for r in found.collect())
    ids = {stage: {r[0] for r in found} for stage, found in kept.items()}
    assert 3 not in ids[stages.without_toxic] and {1, 2, 4, 5, 8, None} <= ids[stages.without_toxic]
    assert ids[stages.without_near_copies] == {1, 2, 3, 4, 7, 8, None} and len(kept[stages.without_near_copies]) == 7
    assert ids[stages.without_leaks] == {2, 3, 4, 5, 7, 8, None}
    assert max(kept[stages.mixed].count(r) for r in kept[stages.mixed]) <= 2 * 2


@pytest.mark.parametrize("stage", FILTERS)
def test_stages_of_an_empty_table(spark, folder, stage):
    assert stage(spark, documents(spark, []), folder).collect() == []
