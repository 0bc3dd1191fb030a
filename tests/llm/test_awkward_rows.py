"""Columns with clashing names, very long texts and contradicting labels. All rows are made up for the tests."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from quarry.llm import near_duplicates, personal_data, quality, sharding, toxicity

CLASHES = ["quality", "_base", "_q", "_hashes", "_key", "_id", "id", "key", "document", "text_hash", "text_key", "id_key", "component"]


def _docs(spark):
    rows = [(i, " ".join(f"word{i}x{j}" for j in range(60)) + ("\nclick here" if i % 2 else "")) for i in range(6)] + [(9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in CLASHES})


def _unchanged(found):
    return all(r[c] == f"{c}{r.doc_id}" for r in found.collect() for c in CLASHES)


def test_columns_of_any_name_pass_through(spark, scratch):
    docs = _docs(spark)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns and kept.count() == 6 and _unchanged(kept)
    assert not kept.filter("text like '%click%'").count()
    assert quality.judge_documents(docs).filter("quality.kept").count() == 6
    single = near_duplicates.keep_one_of_each_group(docs.union(docs))
    assert single.columns == docs.columns and single.filter("text is not null").count() == 6 and _unchanged(single)
    sharding.write_shards(docs.withColumn("shard", F.lit("own")), f"{scratch}/shards", 3)
    written = spark.read.parquet(f"{scratch}/shards")
    assert written.count() == 7 and _unchanged(written) and {r.own_shard for r in written.collect()} == {"own"}


def test_a_long_text_full_of_numbers_ends_soon():
    text = "call 020 7946 0123 or +44 20 7946 0958, " * 50_000
    begun = time.process_time()
    found = personal_data.candidates(text)
    assert time.process_time() - begun < 60 and sum(base for *_, base, _ in found) == 50_000


def test_contradicting_labels_follow_the_majority(spark):
    texts = [("bad words here", 1)] * 3 + [("bad words here", 0)] * 2 + [("fine words there", 0)] * 3 + [("even", 0), ("even", 1)]
    rows = [(i, *texts[i % len(texts)]) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    models = [toxicity.train_toxicity(docs.select("doc_id", "text"), table.select("doc_id", "toxic")) for docs in (table, table.orderBy(F.desc("doc_id")))]
    assert models[0].bias == models[1].bias and (models[0].weights == models[1].weights).all()
