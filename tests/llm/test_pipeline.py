import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch):
    # All texts, insults and credentials are made up for this test.
    rng = random.Random(9)
    some = lambda n: " ".join(f"w{rng.randint(0, 3000)}" for _ in range(n))
    item = some(30)
    rows = [(i, some(80) + (" schuft!" if i % 4 == 0 else ""), "en", f"src{i % 3}") for i in range(200)]
    rows += [(500, rows[1][1] + " end", "en", "src0"), (501, some(20) + " " + item, "en", "src1"), (502, "password=abcdefgh12 " + some(40), None, None), (503, None, "en", "src1")]
    documents = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    result = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(result) == {i for i in range(200) if i % 4} | {502, 503}
    assert result[502].text.startswith("[SECRET] ") and result[502].n_chars == len(result[502].text)
    assert result[1].text == rows[1][1] and result[503].text is None
    assert all(0 <= r.copies <= 3 for r in result.values())
