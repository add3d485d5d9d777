"""Every stage of the corpus pipeline, with made-up documents of which some share an id or have none."""

import random

import corpus_pipeline

from .texts import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "xx", None, None) for i, text in rows], SCHEMA)


def texts(df):
    return sorted((str(r.doc_id), r.text) for r in df.collect())


def test_stages_tell_documents_by_id_and_text(spark, tmp_path):
    rng = random.Random(21)
    item, good = prose(rng, 40), [prose(rng, 90) for _ in range(6)]
    near = good[0].replace(" ", " and ", 1)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leak = f"{good[3]} {item} {good[4]}"

    rows = [(None, good[0]), (None, near), (7, good[1]), (7, good[0] + " end."), (8, good[2]), (8, good[2]), (9, None)]
    kept = corpus_pipeline.near_duplicates(spark, documents(spark, rows), str(tmp_path))
    assert kept.columns == corpus_pipeline.COLUMNS
    kept = texts(kept)
    assert sum(text in (good[0], near, good[0] + " end.") for _, text in kept) == 1
    assert {("7", good[1]), ("8", good[2]), ("9", None)} < set(kept) and len(kept) == 4

    rows = [(None, leak), (None, good[0]), (7, leak + " x"), (7, good[1]), (8, None)]
    kept = corpus_pipeline.benchmark_leaks(spark, documents(spark, rows), str(tmp_path))
    assert texts(kept) == texts(documents(spark, [rows[1], rows[3], rows[4]]))

    menu = "Home | News | Help"
    rows = [(1, f"{good[0]}\n{menu}"), (1, menu * 3), (None, good[1]), (2, None)]
    assert texts(corpus_pipeline.quality_rules(spark, documents(spark, rows), str(tmp_path))) == texts(documents(spark, [(1, good[0]), (None, good[1])]))


def test_run_leaves_clean_documents_and_one_folder(spark, tmp_path):
    rng = random.Random(22)
    item, good = prose(rng, 40), [prose(rng, 90) for _ in range(4)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [*enumerate(good), (10, good[0]), (11, f"{prose(rng, 60)} {item}"), (12, "too short.")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    done = corpus_pipeline.run(spark, str(tmp_path))
    found = {r.text if "text" in done.columns else r.decoded for r in done.collect()}
    assert found == set(good)
    [folder] = {path.rsplit("/", 2)[0] for path in done.inputFiles()}
    listed = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    assert len(listed.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(listed)) == 1
