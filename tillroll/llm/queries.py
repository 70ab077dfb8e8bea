"""Jobs over a folder of tables: each reads its tables, applies one operator and returns one row per document or vector."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, covertree, licenses, lines, minhash, mixing, pii, ppm, quality, simhash, toxicity
from tillroll.llm.labelled import labelled_sample, remainder
from tillroll.session import run_dir
from tillroll.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
ALIGNED_VOCABULARIES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    taken = mixing.mix(read_table(spark, tables_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "copies")


def _scored(spark: SparkSession, tables_dir: str, label: str, module, fit, score, threshold: float) -> DataFrame:
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(remainder("doc_id", 4) != 2)
    model = fit(labelled_sample(documents, labels, label, module.TRAINING_ROWS))
    return score(documents, model).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter."""
    return _scored(spark, tables_dir, "toxic", toxicity, toxicity.fit_toxicity, toxicity.toxicity_scores, 0.3)


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and templates found in every document."""
    return licenses.license_scan(read_table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to.

    ``vocabulary`` is the path of the tokenizer's file, by default in the folder TOKENIZER_DIR.
    """
    definition = bpe.read_definition(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return bpe.encoded(read_table(spark, tables_dir, "documents"), definition, with_ids=False)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out quarter."""
    return _scored(spark, tables_dir, "quality", quality, quality.fit_quality, quality.quality_scores, 0.7)


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from six sevenths of them."""
    scores = ppm.language_scores(read_table(spark, tables_dir, "documents"), remainder("doc_id", 7) != 2)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pii.with_spans(documents, pii.fit_spans(documents))
    counts = [F.expr(f"cast(size(filter(tested, s -> s.kind_no = {k})) as long)").alias(f"n_{kind}") for k, kind in enumerate(pii.TESTED)]
    return found.select("doc_id", *counts, F.sha2(pii.span_list("tested"), 256).alias("base_sha256"), pii.span_list("spans").alias("spans"))


def fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced copy of it, and how alike neighbours are.

    ``n_close`` counts the other documents found within the search's radius, for every twentieth id.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.col("next_text"), F.lit(1), half))
    both = simhash.with_successor(documents).select(
        "range", "doc_id", "next_id", n.cast("long").alias("n_chars"), F.explode(F.array(F.struct(F.lit(0).alias("edit"), F.col("text")), F.struct(F.lit(1).alias("edit"), edited.alias("text")))).alias("v")
    ).select("range", "doc_id", "next_id", "n_chars", "v.edit", "v.text", F.when(F.col("v.edit") == 1, F.sha2("v.text", 256)).alias("sha256"))
    keys = ["range", "doc_id", "next_id", "n_chars", "edit", "sha256"]
    path = run_dir(spark, "fingerprints")
    simhash.fingerprints(both, keys, "text").drop("range").write.parquet(path)
    made = spark.read.parquet(path)
    own = made.where("edit = 0").select("doc_id", "next_id", "n_chars", "high", "low")
    changed = made.where("edit = 1").select("doc_id", F.col("sha256").alias("edited_sha256"), F.col("high").alias("e_high"), F.col("low").alias("e_low"))
    following = own.select(F.col("doc_id").alias("next_id"), F.col("high").alias("n_high"), F.col("low").alias("n_low"))
    index = own.groupBy("high", "low").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    asked = own.where("doc_id % 20 = 0").select(F.col("doc_id").alias("asked"), "high", "low").join(index, ["high", "low"])
    near = simhash.near_fingerprints(asked.select("id", "high", "low").distinct(), index).join(index.select(F.col("id").alias("found"), "copies"), "found")
    close = near.groupBy(F.col("query").alias("id")).agg(F.sum("copies").alias("others"))
    close = asked.join(close, "id", "left").select(F.col("asked").alias("doc_id"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_close"))

    def alike(prefix: str):
        return 1 - simhash.differing([F.col("high"), F.col("low")], [F.col(prefix + "high"), F.col(prefix + "low")]) / 128

    return own.join(changed, "doc_id").join(following, "next_id").join(close, "doc_id", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        simhash.as_hex(F.col("high"), F.col("low")).alias("fingerprint"),
        simhash.as_hex(F.col("e_high"), F.col("e_low")).alias("edited_fingerprint"),
        alike("e_").alias("near_edited"),
        alike("n_").alias("near_next"),
        "n_close",
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 of 100 three-word shingles."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"), width=3, percent=85)


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings at a cosine of 0.95 or more."""
    return covertree.vector_groups(read_table(spark, tables_dir, "embeddings"), 0.95)


def line_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that each document loses because a later document repeats them, and a digest of what stays."""
    documents = read_table(spark, tables_dir, "documents")
    kept = lines.with_kept_text(documents, lines.keep_bitmaps(documents))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
