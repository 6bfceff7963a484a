"""The corpus pipeline on odd rows.  All texts are made up for the tests."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, n_chars long, kept string, copies string, size int"


def test_stages_treat_rows_without_or_with_repeated_ids_alike(spark, tmp_path):
    pick = random.Random(9)
    word = lambda: "".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(3, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, shared, copied = prose(30), prose(40), prose(120)
    texts = [prose(150) for _ in range(60)]
    texts += [copied, copied, copied.replace(" ", "\n", 3)]       # one stays
    texts += [prose(80) + " " + passage + " " + prose(80)] * 2    # holds a benchmark passage
    texts += [prose(90) + " " + shared + " " + prose(90), prose(90) + " " + shared + " " + prose(90)]
    texts += [None, "", "too short", "### $$$ " * 60]
    ids = [None if i % 5 == 0 else i // 2 for i in range(len(texts))]
    rows = [(i, t, "ab"[n % 2], len(t or ""), "own", "mine", n) for n, (i, t) in enumerate(zip(ids, texts))]
    base = str(tmp_path / "tables")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, word()), (3, None)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")

    docs, seen = spark.read.parquet(f"{base}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, base)
        docs = corpus_pipeline.settled(out, "test")
        assert docs.columns[:7] == out.columns[:7] and {"kept", "copies"} < set(docs.columns)
        seen[name] = {r["size"]: r for r in docs.collect()}
        assert all(r.kept == "own" and r.copies == "mine" for r in seen[name].values())
    assert set(seen["quality rules"]) == set(range(67))
    assert len(set(seen["near duplicates"]) & {60, 61, 62}) == 1 and len(set(seen["near duplicates"]) & {63, 64}) == 1
    assert len(seen["near duplicates"]) == 64
    assert sum(shared in r.text for r in seen["repeated passages"].values()) == 1
    assert set(seen["benchmark decontamination"]) == set(seen["repeated passages"]) - {63, 64}
    assert 0 < len(seen["source mix"]) <= 63 and all(r.mix_copies in (1, 2) for r in seen["source mix"].values())

    nothing = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, base).count() == 0
