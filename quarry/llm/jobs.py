"""Jobs over a folder of tables: each applies one operator to a whole table and reports ids, counts and digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import quality_classifier
from quarry.llm.bpe import encode_texts
from quarry.llm.collocations import mine_phrases, top_phrases
from quarry.llm.filter_audit import audit_orders, document_failures
from quarry.llm.language_model import score_texts
from quarry.llm.near_duplicates import near_duplicate_groups, smallest_ids
from quarry.llm.packing import pack_documents
from quarry.llm.personal_data import find_personal_data
from quarry.llm.quality import judge_documents
from quarry.llm.search import top_matches
from quarry.llm.sharding import assign_shards
from quarry.llm.tokenizer_files import tokenizer_file
from quarry.llm.toxicity import THRESHOLD, held_out, score_documents, train_toxicity
from quarry.session import table_path

SHARDS = 40
SEQUENCE_TOKENS = 2048
PHRASES = 2000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every text encoded with the lower-case word vocabulary and decoded again: token count and digests of both."""
    coded = encode_texts(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 40 shards of near-equal bytes, with a gapless slot number in each."""
    placed = assign_shards(_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens: one row per piece with a checksum of its ids."""
    pieces = pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether line-first cleaning keeps it."""
    judged = judge_documents(_table(spark, folder, "documents").select("doc_id", "text"))
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *[F.col(f"quality.{f}") for f in fields])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels of two thirds of the ids."""
    docs = _table(spark, folder, "documents")
    scored = score_documents(docs, train_toxicity(docs, _table(spark, folder, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document: counts and a digest of the base spans, and all spans."""
    found = find_personal_data(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["base"])

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", number("email"), number("ip"), number("card"), number("phone"), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the highest inner products for every twentieth one, on components scaled by 64 and rounded down."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(64.0) * x.cast("double")))
    vectors = _table(spark, folder, "embeddings").filter(finite).select("vec_id", scaled.alias("vector"))
    return top_matches(vectors, F.col("vec_id") % 20 == 0, 20)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document by a suffix tree and by word counts, learnt from six sevenths of the ids."""
    return score_texts(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among the near copies that it is linked with."""
    return smallest_ids(near_duplicate_groups(_table(spark, folder, "documents")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labels of four fifths of the ids."""
    docs = _table(spark, folder, "documents")
    scored = quality_classifier.score_documents(docs, quality_classifier.train_quality(docs, _table(spark, folder, "labels")))
    predicted = (F.col("score") >= quality_classifier.THRESHOLD).cast("int")
    return scored.select("doc_id", quality_classifier.held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of every language whose words occur together most clearly."""
    top = top_phrases(mine_phrases(_table(spark, folder, "documents")), PHRASES)
    return top.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five document filters removes at every step of every order in which they can run, by language."""
    return audit_orders(document_failures(_table(spark, folder, "documents"), _table(spark, folder, "labels")))
