"""Ready-made jobs over the corpus tables of a dataset folder: functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilkit.llm import (alignment, decontamination, language, main_text, manifest, near_duplicates, packing, quality, resharding, secrets,
                         text_versions, top_k, url_filter)
from veilkit.session import fresh_dir

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return (pages.select("page_id", "url", main_text.main_text_column(F.col("html"), pages).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place in a 2,048-token training sequence for every piece of every document."""
    return packing.pack_documents(_table(spark, folder, "documents").select("doc_id", "text"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every test item that a document contains: doc_id, item_id, BM25 score and both overlaps."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return (decontamination.with_leaks(docs, _table(spark, folder, "benchmark"))
            .select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of being good, and whether to keep it, for every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return quality.score_quality(docs, quality.fit_quality(docs)).select(
        "doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("keep"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=4, max_distance=4)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate for a secret with its place, digest and score; ``is_secret`` is the forest's verdict."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return (secrets.with_findings(docs).select("doc_id", F.explode("findings").alias("f"))
            .select("doc_id", "f.start", "f.length", F.sha2("f.value", 256).alias("value_sha256"), "f.score",
                    (F.col("f.score") >= 0.5).alias("is_secret")))


def reshard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Move the documents from the table's files to 16 shards of equal size; the shard and slot of each.

    New shards are written to a fresh folder under the checkpoint folder. A
    file that already is one of the new shards stays where it is.
    """
    docs, file = _table(spark, folder, "documents"), F.col("_metadata.file_name")
    _, plan = resharding.reshard(docs, file, shards=16)
    target = fresh_dir(spark, "shards")
    written = resharding.rewrite_affected(docs, file, plan, target)
    return resharding.stored_places(docs, file, plan, written, target).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page: that of the longest fitting rule, else the classifier's."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "block_score")


def fingerprint_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited version, and how alike they and the next document are."""
    return text_versions.compare_versions(_table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them.

    Documents whose id has remainder 2 under crc32 modulo 4 are held out.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict_language(F.col("text"), model, docs).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of every document against one root, and whether it detects lost line breaks.

    Documents whose id has an even crc32 lose the line breaks of their text
    before they are checked.
    """
    docs = _table(spark, folder, "documents")
    own = ["doc_id", "source", "lang", "n_chars"]
    leaf = manifest.row_digest(*[F.col(c) for c in own], F.col("text"))
    tampered = manifest.row_digest(*[F.col(c) for c in own], F.replace("text", F.lit("\n"), F.lit("")))
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(hit, tampered).otherwise(leaf).alias("checked"))
    proven = manifest.prove_rows(rows, F.col("source"), "doc_id")
    return proven.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.replace(F.array_join("runs", ""), F.lit(manifest.SELF), F.lit("")), 256).alias("proof_sha256"),
        manifest.folded(F.col("checked"), F.col("runs")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows most alike to every fiftieth embedding, by the inner product in steps of 1/256."""
    rows = _table(spark, folder, "embeddings").select("vec_id", top_k.whole_vectors(F.col("embedding"), 256).alias("vector"))
    found = top_k.top_k(rows, F.col("vec_id") % 50 == 0, k=5, id_col="vec_id")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return alignment.align_documents(_table(spark, folder, "documents").select("doc_id", "text"))
