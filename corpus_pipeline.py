"""Clean and tokenize a corpus in stages; each stage works on what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import bpe, decontaminate, lines, ngram_join, quality, queries
from flightlens.session import work_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject; it learns from the labelled ones among ``docs``."""
    labels = queries.read(spark, sf_dir, "labels")
    model = quality.fit(queries.labelled(docs, labels, "quality").withColumnRenamed("quality", "label"))
    return quality.score(docs, model, to="_score").where(F.col("_score") >= 0.5).drop("_score")


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that ten or more of them share; ``n_chars`` follows the text."""
    kept = lines.drop_common_lines(docs).drop("n_lines", "n_dropped")
    return kept.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, and all that have no id."""
    groups = ngram_join.similar_groups(docs)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that test items do not cover by a twentieth or more."""
    found = decontaminate.find_passages(docs, queries.read(spark, sf_dir, "benchmark"), to="_found")
    return found.where(~decontaminate.is_contaminated("_found")).drop("_found")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids."""
    encoded = bpe.encode(docs, queries.rank_file())
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_common_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_test_items),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written and read again before the next."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
