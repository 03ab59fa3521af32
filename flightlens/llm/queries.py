"""Ready-made jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each takes a session and the folder of the tables.  Vocabularies lie in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import (bpe, decontaminate, level_packing, lines, ngram_join, packing, phrases, quality, repeats,
                            token_counts, toxicity, vector_dups, word_tokens)
from flightlens.session import stored


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line of each document, from one encoding of the whole document."""
    return token_counts.count_by_line(read(spark, data_dir, "documents").select("doc_id", "text"), rank_file())


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    both = bpe.round_trip(read(spark, data_dir, "documents").select("doc_id", "text"), rank_file())
    return both.select("doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word sets overlap by 80% or more."""
    return ngram_join.similar_groups(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of 2048, filled up with the id after the vocabulary's last."""
    docs = read(spark, data_dir, "documents")
    return packing.pack(docs, capacity=2048, padding=50256, ids="text", encode=bpe.column_encoder(spark, rank_file()))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.9 or more."""
    return vector_dups.near_duplicates(read(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the strings of 400 bytes that occur more than once."""
    found = repeats.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                        (F.size("removed") > 0).alias("has_repeats"))


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more documents have."""
    kept = lines.drop_common_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that test items hold in runs of 13."""
    docs = decontaminate.find_passages(read(spark, data_dir, "documents").select("doc_id", "text"),
                                       read(spark, data_dir, "benchmark"))
    return docs.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                       decontaminate.is_contaminated().alias("contaminated"))


def held_out() -> Column:
    """A third of the documents, by their id, that no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


#: labelled documents that a classifier learns from, chosen by a hash of their id
LEARNT_FROM = 30_000


def labelled(docs: DataFrame, labels: DataFrame, label: str, most: int = LEARNT_FROM) -> DataFrame:
    """Up to ``most`` of the documents with a ``label`` that may be learnt from; an id labelled twice takes the lower
    label.  The ids are chosen among the labels, and few enough to be sent to the documents, which are not shuffled."""
    chosen = (labels.where(F.col(label).isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.min(label).alias(label))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")


def quality_model(spark: SparkSession, data_dir: str) -> quality.Model:
    rows = labelled(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), "quality")
    return quality.fit(rows.withColumnRenamed("quality", "label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    scored = quality.score(read(spark, data_dir, "documents").select("doc_id", "text"), quality_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of each document's toxic language, from 0 to 2."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    rows = labelled(docs, read(spark, data_dir, "labels"), "toxic")
    words, odds = toxicity.telling_stems(rows)
    model = toxicity.fit(toxicity.graded(rows, words, odds), words)
    return toxicity.score(docs, model).select("doc_id", held_out().alias("held_out"), "toxicity.severity", "toxicity.toxic")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies when all are packed online into sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read(spark, data_dir, "documents")
    encode = word_tokens.column_encoder(spark, vocabulary, end=1)
    return level_packing.pack(docs, capacity=2048, ids="text", encode=encode).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("bigint").alias("length"), F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stick together most."""
    return phrases.collocations(read(spark, data_dir, "documents"))
