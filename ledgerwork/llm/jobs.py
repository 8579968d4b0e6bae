"""Corpus jobs: each takes (spark, folder of tables) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.llm import (centroids, chunks, decontaminate, language, licenses, mixing, personal, pieces, quality,
                            search, simhash, tokens, warc)
from ledgerwork.settings import checkpointed, shared_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents, with place and edits."""
    return decontaminate.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, then read every capture back through the index."""
    pages = table(spark, folder, "pages")
    target = warc.new_folder(spark, shared_dir(spark))
    index = warc.write_index(warc.write_archives(pages, target), target)
    page_id = F.col("page_id").cast(pages.schema["page_id"].dataType)
    refers_to = F.col("refers_to").cast(pages.schema["page_id"].dataType)
    return (warc.read_captures(pages, index)
            .select(page_id.alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    refers_to.alias("refers_to"), "url"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share with a document of smaller id, or repeat themselves."""
    return chunks.repeated_passages(table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the fixed patterns' spans, and all spans."""
    docs = table(spark, folder, "documents")
    found = personal.find_personal(docs, personal.train(personal.labelled_windows(docs)))
    return found.select("doc_id", *(F.col(f"base_{k}").alias(f"n_{k}") for k in personal.KINDS), "base_sha256", "spans")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that each source weighs the square root of its size, in shuffled order."""
    return mixing.mix(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents, with their family."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return tokens.count_tokens(table(spark, folder, "documents"), tokens.default_model())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return quality.judge(table(spark, folder, "documents"), table(spark, folder, "labels"))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(5)) == 0, F.lit(False))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from those that are not held out."""
    docs = table(spark, folder, "documents")
    trees = language.learn(docs.where(F.col("doc_id").isNotNull() & ~held_out()))
    return language.identify(docs, trees).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, its distance to the centroid, and how far all of the cluster and of all lie."""
    found, centres = centroids.cluster_vectors(table(spark, folder, "embeddings"))
    found = checkpointed(found)
    digests = spark.createDataFrame([(k, ",".join(map(str, c.tolist()))) for k, c in enumerate(centres)],
                                    "cluster int, components string")
    clusters = (found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(digests, "cluster")
                .select("cluster", "cluster_inertia", F.lit(found.agg(F.sum("distance")).first()[0]).cast("long").alias("inertia"),
                        F.sha2("components", 256).alias("centroid_sha256")))
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of token ids of every document, with digests of the ids, of the text they decode to, and of their places."""
    found = pieces.digests(table(spark, folder, "documents"), tokens.default_model())
    return found.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "places_sha256")
