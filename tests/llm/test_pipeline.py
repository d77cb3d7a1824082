"""The whole corpus pipeline on documents made up for the test, with columns named like those that stages use."""

import random

import corpus_pipeline


def test_one_of_each_kind_stays(spark, scratch_dir):
    rng = random.Random(9)

    def prose(n):
        return " ".join(f"word{rng.randrange(3000)}" for _ in range(n))

    clean = {n: prose(60) for n in range(100, 160)}
    toxic = {n: f"{prose(20)} grrzl blarg grrzl snarf {prose(20)}" for n in range(200, 260)}
    item = prose(30)
    near = clean[101].split()
    near[5] = "changed"
    others = {300: clean[100].upper(), 301: " ".join(near), 302: f"{prose(40)} {item} {prose(40)}", 303: None, 304: "", 305: "short text"}
    rows = [(i, t, "en", "web", 1, 7, "mine", True, "d") for i, t in (clean | toxic | others).items()]
    kinds = "doc_id long, text string, lang string, source string, n_chars long, _row_key long, _toxicity string, intact boolean, decoded string"
    spark.createDataFrame(rows, kinds).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in clean | toxic]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    found = corpus_pipeline.run(spark, scratch_dir).collect()
    # the larger id of the exact copies, the smaller of the near ones, one without text
    assert sorted(r.doc_id for r in found) == sorted({*clean, 300, 304, 305} - {100})
    assert all(r.intact and r["_row_key"] == 7 and r["_toxicity"] == "mine" and r.decoded == "d" for r in found)
    assert {r.doc_id: r.token_ids for r in found}[304] == []
