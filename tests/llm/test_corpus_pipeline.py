"""Every stage of the corpus pipeline on null and repeated ids; texts and labels are made up here."""

import os
from collections import Counter

import corpus_pipeline
from evidentia.sources.tables import write_table


def test_stages_keep_rows_with_null_and_repeated_ids(spark, scratch):
    text = lambda name, n=40: " ".join(f"{name}{j}" for j in range(n))
    item = f"{text('ask', 25)}. {text('answer', 8)}."
    rows = [(None, text("a")), (None, text("b")), (None, text("leak") + " " + item), (None, text("twin")), (7, text("c")), (7, text("d")), (7, text("twin")),
            (8, text("twin")), (9, text("e")), (9, text("e")), (9, text("e")), (10, item), (10, text("f")), (11, "you nitwit " * 9), (None, "you nitwit " * 9)]
    rows += [(100 + i, f"you nitwit {i}" if i % 4 == 0 else text(f"other{i}.", 9)) for i in range(300)]
    write_table(spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100, 400)], "doc_id long, toxic int"), f"{scratch}/labels.parquet")
    write_table(spark.createDataFrame([(1, item)], "item_id long, text string"), f"{scratch}/benchmark.parquet")
    source = spark.createDataFrame([(i, t, "web") for i, t in rows], "doc_id long, text string, source string")
    write_table(source, f"{scratch}/documents.parquet")
    docs, after = spark.createDataFrame([(i, t, "web") for i, t in rows], "doc_id long, text string, source string"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = write_table(stage(spark, docs, scratch), f"{scratch}/{name}")
        after[name] = Counter((r["doc_id"], r["text"] if "text" in docs.columns else None) for r in docs.collect())
    clean = Counter(r for r in rows if "nitwit" not in r[1])
    assert after["toxicity"] == clean
    single = Counter(set(clean) - {(None, text("twin")), (8, text("twin")), (10, item)}) + Counter([(10, item)])
    assert after["near_duplicates"] == single
    clear = Counter({r: n for r, n in single.items() if item not in r[1]})
    assert after["decontamination"] == clear
    assert set(after["mixing"]) == set(clear) and set(after["mixing"].values()) <= {1, 2}
    assert after["token_files"] == Counter((i, None) for i, _ in after["mixing"].elements())

    docs = corpus_pipeline.run(spark, scratch, f"{scratch}/run")
    again = corpus_pipeline.run(spark, scratch, f"{scratch}/run")  # every stage is there already
    assert Counter(r["doc_id"] for r in again.collect()) == Counter(r["doc_id"] for r in docs.collect()) == Counter(i for i, _ in after["mixing"].elements())
    assert all(os.listdir(f"{scratch}/run/{name}") == ["version=1"] for name, _ in corpus_pipeline.STAGES)
