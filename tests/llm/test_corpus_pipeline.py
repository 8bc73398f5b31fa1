import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    """Credentials and texts are made up for the test."""
    words = [f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(500)]
    prose = lambda a: ". ".join(" ".join(words[(a * 37 + k * 7 + j * a) % 500] for j in range(9)).capitalize() for k in range(12)) + "."
    item = "Who keeps the old lighthouse keys of the eastern harbour town? The miller and his youngest daughter."
    rows = [(k, prose(k)) for k in range(1, 40)]
    rows += [(k, " ".join(w.upper() + "!!" for w in prose(k).split())) for k in range(50, 60)]
    rows += [(70, prose(5)), (71, prose(6) + " " + item), (72, prose(80) + ' token = "5a1f0c9be27d4438a6fb0e91d7c2853f4be60a19"')]
    rows += [(None, prose(90)), (91, None)]
    docs = spark.createDataFrame([(k, t, "en", "src1", len(t or "")) for k, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    clean = set(range(1, 40)) | {None, 72, 91}
    assert kept["quality classifier"].keys() == clean | {70, 71}
    assert kept["near duplicates"].keys() == clean | {71}
    assert kept["benchmark decontamination"].keys() == clean
    last = kept["secret scan"]
    assert last.keys() == clean and last[72].text.endswith('token = "[secret]"') and last[72].n_chars == len(last[72].text)
    assert last[1].text == prose(1)
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == clean
