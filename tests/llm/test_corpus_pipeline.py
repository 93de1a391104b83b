import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_others(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    own = " ".join(f"word{i} and" for i in range(60)) + "."
    extra = spark.createDataFrame([  # made up for the test: a copy, a leak, a document without an id or text
        (9001, own, "en", "test", 1), (9002, own.replace("word7", "word8"), "en", "test", 1),
        (9003, f"Something before it. {item} Something after it.", "en", "test", 1), (None, None, None, None, None)], docs.schema)
    rows = docs.union(extra)
    before = rows.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, folder)
        assert rows.schema.names == docs.schema.names, name
        rows.write.mode("errorifexists").parquet(path := f"{spark.sparkContext.getCheckpointDir() or '/tmp'}/{id(rows)}-{len(name)}")
        rows = spark.read.parquet(path)
    ids = {r.doc_id for r in rows.collect()}
    assert 9001 in ids and not ids & {9002, 9003} and before * 0.5 < len(ids) < before
    tokens = corpus_pipeline.encode_documents(spark, rows, folder).collect()
    assert len(tokens) == rows.count() and all(r.decodes and len(r.token_ids) == 4 * r.n_tokens for r in tokens)


def test_documents_lose_nothing_but_what_a_stage_removes(spark, data_root):
    folder = f"{data_root}/sf0.001"
    text = lambda word, n=40: " ".join(f"{word}{i}" for i in range(n)) + "."
    passage = text("é", 60)
    # Made-up documents: two under one id, a repeated one, and a passage cut from one with odd characters of its own.
    rows = [(1, passage, 5, "a"), (2, text("b"), 6, "b"), (2, text("c"), 7, "c"), (2, text("c"), 7, "c"),
            (3, f"\ufffd \uffff \uffff1 {text('d')} {passage} {text('e')} \ufffd", 8, "d"), (4, None, 9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, kept string")
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality rules"](spark, docs, folder)
    assert good.columns == docs.columns and sorted((r.doc_id, r.n_words, r.kept) for r in good.collect()) == [
        (1, 5, "a"), (2, 6, "b"), (2, 7, "c"), (2, 7, "c"), (3, 8, "d")]
    apart = stages["similar documents"](spark, docs, folder)
    assert sorted((r.doc_id, r.kept or "") for r in apart.collect()) == [(1, "a"), (2, "b"), (2, "c"), (3, "d"), (4, "")]
    cut = {r.kept: r for r in stages["repeated passages"](spark, docs, folder).collect()}
    assert cut["a"].text == passage and cut[None].text is None and cut["d"].n_words == 8
    assert cut["d"].text.startswith("\ufffd \uffff \uffff1 d0 ") and cut["d"].text.endswith("\ufffd") and len(cut["d"].text) < len(rows[4][1]) - 100
    assert stages["benchmark leaks"](spark, docs, folder).count() == len(rows)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0).withColumn("lang", docs.kept).withColumn("source", docs.kept), folder).collect() == [], name
