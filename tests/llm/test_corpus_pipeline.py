"""The corpus pipeline on a small corpus with odd rows. All texts are made up for the test."""

import random

import corpus_pipeline
from starmart.session import new_run_dir


def test_drops_what_each_stage_rejects(spark):
    rng = random.Random(8)
    folder = new_run_dir(spark, "test")

    def words(n):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))

    item = words(30)
    rows = [(i, words(60) + (" vileword" if i % 4 == 0 else ""), "en", None, None) for i in range(80)]
    rows += [(100, rows[1][1], "en", "copy", 1), (101, words(20) + " " + item, None, None, None)]
    rows += [(102, None, None, None, None), (103, "", "en", None, None), (104, "12 34", None, None, None), (None, words(9), None, None, None)]
    rows += [(105, "Все люди рождаются свободными и равными в своем достоинстве и правах", None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, None, int(i % 4 == 0)) for i in range(60)] + [(70, 1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert kept == {None, *(i for i in range(80) if i % 4)}
