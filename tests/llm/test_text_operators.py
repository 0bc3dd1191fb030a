"""Encoding, packing, sharding, quality, chat, personal data and toxicity on small tables. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import bpe, chat, packing, personal_data, quality, sharding, toxicity, words
from quarry.llm.tokenizer_files import tokenizer_file

WORDS = "the cat sat on a mat while it rained in the old town and nobody came home before nine".split()
TEXTS = [
    None, "", " \n\t ", "one", "It's we'll 123 ½ ΑΣ <|endoftext|> end", "naïve café ÉTÉ été 日本語 🙂", "x" * 5000,
    " ".join(WORDS[i % 17] + str(i % 7) for i in range(3000)), "same text here", "same text here",
]
SCHEMA = "doc_id long, text string, lang string, shard int, score string, quality string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", 7, "x", "y") for i, t in enumerate(TEXTS)] + [(None, "a row without an id", None, None, None, None), (8, "same text here", "en", 7, "x", "y")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_tokenizer_library(docs, empty):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want = []
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        want.append((row.doc_id, len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)))
    assert Counter(map(tuple, bpe.encode_texts(docs, path).collect())) == Counter(want)
    assert bpe.encode_texts(empty, path).count() == 0


def test_packing_keeps_every_token_once_and_fills_sequences(docs, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs.coalesce(1), path, 256).collect()
    whole, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert sequences.get(p.sequence_id, 0) == p.offset and len(p.ids) == 4 * p.length
        sequences[p.sequence_id] = p.offset + p.length
        whole.setdefault(p.doc_id, []).append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    assert max(sequences.values()) <= 256
    assert sum(sequences.values()) > 0.9 * 256 * (len(sequences) - 1)
    for i, text in enumerate(TEXTS[:8]):
        assert sum([ids for _, ids in sorted(whole[i])], []) == library.encode(text or "", add_special_tokens=False).ids + [1]
    assert packing.pack_documents(empty, path).count() == 0


def test_cuts_equal_the_best_of_all_cuts():
    rng = np.random.default_rng(1)
    for _ in range(30):
        points = np.concatenate([[0], np.cumsum(rng.integers(1, 9, 12))])
        penalties = rng.integers(0, 6, 13)
        cost = {0: 0}
        for j in range(1, 13):
            cost[j] = min(cost[i] + 20 - (points[j] - points[i]) + penalties[j] for i in range(j) if points[j] - points[i] <= 20)
        cuts = packing.best_cuts(points, penalties, 20)
        at = [int(np.flatnonzero(points == c)[0]) for c in cuts]
        assert sum(20 - (points[b] - points[a]) + penalties[b] for a, b in zip(at, at[1:])) == cost[12]


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark, docs, empty):
    many = spark.range(3000).selectExpr("id as doc_id", "repeat('word ', cast(id % 97 as int)) || (id div 3) as text")
    rows = sharding.assign_shards(many, 10).collect()
    sizes, slots, homes = Counter(), {}, {}
    for r in rows:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        homes.setdefault(r.text_hash, set()).add(r.shard)
    assert len(rows) == 3000 and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert sharding.assign_shards(docs, 3).count() == 12 and sharding.assign_shards(empty, 3).count() == 0


def test_one_text_with_most_rows_is_spread(spark):
    hot = spark.range(2000).selectExpr("id as doc_id", "if(id % 4 = 0, cast(id as string), 'copied again and again') as text")
    sizes = [r[1] for r in sharding.assign_shards(hot, 8).groupBy("shard").sum("size").collect()]
    assert len(sizes) == 8 and max(sizes) < 1.1 * min(sizes)


def test_written_shards_hold_every_row(spark, scratch):
    many = spark.range(500).selectExpr("id as doc_id", "cast(id as string) as text", "id * 2 as other")
    sharding.write_shards(many, f"{scratch}/shards", 4)
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.groupBy("shard").count().count() == 4 and back.selectExpr("sum(other)").first()[0] == 499 * 500


def test_quality_counts_equal_a_plain_count(docs, empty):
    for row in quality.judge_documents(docs).select("doc_id", "text", "quality.*").collect():
        text, words = row.text or "", re.findall("[^\x20\x09-\x0d]+", row.text or "")
        triples = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", text))
    assert quality.keep_good_documents(empty).columns == empty.columns and quality.keep_good_documents(empty).count() == 0


def test_bad_lines_go_and_documents_of_bad_lines_are_rejected(spark):
    prose = "\n".join(f"Line {i} tells of {w} and {w} in plain words." for i, w in enumerate(WORDS))
    noise = "\n".join(f"home{i} | shop{i} | cart{i} | help{i}" for i in range(60))
    rows = quality.judge_documents(spark.createDataFrame([(1, prose + "\nHome | Shop | Cart | Help"), (2, noise)], "doc_id long, text string"))
    good, bad = rows.orderBy("doc_id").collect()
    assert good.quality.kept and good.quality.cleaned == prose and not bad.quality.kept


def test_prose_with_quotations_or_a_few_marks_stays(spark):
    quoted = "She said «yes» and he said «no» but they both meant «perhaps»"
    long = " ".join(f"word{i}" for i in range(80)) + " one · two · three · four"
    bars = ["Home » Shop » Cart » Help", "Home › Shop › Cart › Help", "About us | Write to us | Terms | Help"]
    lines = spark.createDataFrame([(x,) for x in [quoted, long, *bars]], "line string")
    found = {r.line: r.fails for r in lines.select("line", quality.line_fails(F.col("line")).alias("fails")).collect()}
    assert found == {quoted: False, long: False} | dict.fromkeys(bars, True)


def test_stock_phrases_fail_as_whole_words(spark):
    wanted = {"Follow us!": True, "Share on your wall": True, "We use cookies to help you": True, "They share one room": False, "Click here": True}
    lines = spark.createDataFrame([(x,) for x in wanted], "line string")
    assert {r.line: r.fails for r in lines.select("line", quality.line_fails(F.col("line")).alias("fails")).collect()} == wanted


def test_formatted_conversations_read_back(spark):
    texts = ["<|end|> hi <|turn|>", r"a<\|b <\\|", "<", None, "</s>[INST] ok"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(None, 0, None, "x")]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    other = spark.createDataFrame([(2, [("user", "q<|text|>"), ("assistant", "a")])], "conv_id long, messages array<struct<role:string,content:string>>")
    found = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(given, other)).collect()}

    def digest(turns):
        return hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()

    assert found[1].turns_sha256 == digest([(r[2], r[3] or "") for r in rows[:5]])
    assert found[1].loss_sha256 == hashlib.sha256(texts[1].encode()).hexdigest() and found[1].n_turns == 5
    assert found[2].turns_sha256 == digest([("user", "q<|text|>"), ("assistant", "a")]) and found[None].n_turns == 1
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.range(1))


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def test_personal_data_spans(spark, docs):
    text = "mail a.b@x.example.com or @x@y.de, host 10.0.0.1 not 300.1.1.1, call +1 (269) 555-0100 4111111111111111 now"
    assert [s[1:] for s in personal_data.base_spans(text) if s[0] == "email"] == [m.span() for m in EMAIL.finditer(text)]
    found = [(k, text[s:e]) for k, s, e, _, _ in personal_data.candidates(text)]
    assert ("ip", "10.0.0.1") in found and ("card", "4111111111111111") in found and ("phone", "+1 (269) 555-0100") in found
    many = spark.createDataFrame([(i, text if i % 2 else "nothing to see") for i in range(40)], "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(many).collect()}
    assert not spans[0] and {s.kind for s in spans[1]} == {"email", "ip", "card", "phone"}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(many).collect()}
    assert masked[0] == "nothing to see" and "@x.example" not in masked[1] and "<card>" in masked[1]
    assert personal_data.find_personal_data(docs).count() == 12


def test_long_credentials_are_masked_whole(spark):
    # The tokens are made up for the test.
    token = "aB3dE6gH9k" * 100
    texts = [f"login token={token} ends", f"login token={token}&to=a.b@x.example.com&{token} ends"]
    docs = spark.createDataFrame([(i, texts[i % 2]) for i in range(40)], "doc_id long, text string")
    assert {r.text for r in personal_data.mask_personal_data(docs).collect()} == {"login <secret> ends"}


def test_toxicity_on_held_out_rows(spark, docs):
    rng = np.random.default_rng(3)
    bad = ["zorg", "blarp", "snib"]  # stand-ins for insults
    rows = [(i, i % 4 == 0, " ".join([*rng.choice(WORDS, 30), *(rng.choice(bad, 3) if i % 4 == 0 else [])])) for i in range(1500)]
    texts = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(b)) for i, b, _ in rows], "doc_id long, toxic int")
    model = toxicity.train_toxicity(texts, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_documents(texts, model).collect()}
    unseen = [(b, scores[i] >= toxicity.THRESHOLD) for i, b, _ in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert np.mean([a == b for a, b in unseen]) > 0.97
    assert toxicity.drop_toxic_documents(texts, model).count() < 1200
    assert all(0 <= r.score <= 1 for r in toxicity.score_documents(docs, model).collect())
    nothing = toxicity.train_toxicity(docs, labels.limit(0))
    assert {r.score for r in toxicity.score_documents(docs, nothing).collect()} == {0.5}


def test_counting_codes_keeps_one_copy_of_them():
    assert words.count_codes([np.array([5, -3]), np.array([5])]).to_pydict() == {"code": [-3, 5], "n": [1, 2]}
    assert words.count_codes([]).num_rows == 0
    tracemalloc.start()
    words.count_codes([np.arange(at, 1_000_000, 4) for at in range(4)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * 8_000_000
