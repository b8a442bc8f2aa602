"""One function of (spark, folder) for each corpus job, over the tables in that folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from binledger.llm import (
    alignment, centroids, decontaminate, licenses, mixing, near_duplicates, quality, repeats, secrets, token_files, toxicity, urls, vector_links,
)
from binledger.llm.native import read_table
from binledger.session import scratch_path


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    trusted = quality.trusted_documents(read_table(spark, folder, "labels"))
    return quality.judged(docs, trusted).select("doc_id", "_quality.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document."""
    return mixing.words_taken(read_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.scan(read_table(spark, folder, "documents"))
    labels = F.array_distinct(F.concat("base_labels", F.transform("matches", lambda m: m["label"])))
    best = F.coalesce(F.array_max(F.transform("matches", lambda m: m["shared"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(best).alias("score"),
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, write their ids, and read back where each document lies."""
    return write_tokens(read_table(spark, folder, "documents"))


def write_tokens(docs: DataFrame) -> DataFrame:
    """Write the ids of ``docs`` to a new folder below the checkpoint folder, and read them back."""
    path = scratch_path(docs.sparkSession, "tokens")
    token_files.write(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read(docs.sparkSession, path)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return urls.judge(read_table(spark, folder, "pages"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = secrets.scan(read_table(spark, folder, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    model = toxicity.learn(docs, read_table(spark, folder, "labels").where(~held_out))
    return toxicity.judge(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates and the number of links of every document."""
    return near_duplicates.find(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return decontaminate.find(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages that earlier documents hold."""
    return repeats.remove(read_table(spark, folder, "documents")).drop("kept")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, with the sum of squared distances of the cluster and of all, and the centroid's digest."""
    found, means = centroids.cluster(read_table(spark, folder, "embeddings"), dimensions=64, k=8, rounds=10, seed="3:")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))  # a row for each cluster
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    clusters = sums.join(means.select("cluster", digest.alias("centroid_sha256")), "cluster")
    return found.join(clusters, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The number of near-duplicate vectors of every vector, and the group that it belongs to."""
    return vector_links.link(read_table(spark, folder, "embeddings"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers lie beside each other in every document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.align(read_table(spark, folder, "documents"), *files)
