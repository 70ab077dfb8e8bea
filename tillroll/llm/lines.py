"""Lines that many documents share, dropped everywhere but in one document.

The hashes of all long lines are dealt to ranges and sorted there by document and position, so that one
pass over each range meets a line's first occurrence first and can mark all later ones.  What comes
back is not text but a bitmap for each document of the lines that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import run_dir

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
#: Lines that so many of the most frequent hashes belong to are counted by partial sums, never sorted together.
FREQUENT_HASHES = 1000
#: Lines per entry of a bitmap.
WORD = 64

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLANKS = "\t\n\x0b\x0c\r "


def lines_of(text: Column) -> Column:
    """The lines of a text between line feeds; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z lower-cased."""
    line = F.btrim(line, F.lit(_BLANKS))
    is_ascii = F.octet_length(line) == F.char_length(line)
    return F.when(is_ascii, F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))


def text_id(text: Column) -> Column:
    """Tells apart the texts of rows that share a document id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _long_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Position and 128-bit hash of every line whose key is long enough."""
    rows = documents.select(F.col("doc_id"), text_id(F.col("text")).alias("text_id"), F.posexplode(lines_of(F.col("text"))).alias("position", "line"))
    keys = rows.where(F.octet_length("line") >= min_length).select("doc_id", "text_id", "position", line_key(F.col("line")).alias("key"))
    return keys.where(F.char_length("key") >= min_length).select(
        F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("hash2"), "doc_id", "text_id", "position"
    )


def _later_occurrences(lines: DataFrame, min_documents: int) -> DataFrame:
    """Lines of hashes in enough documents, without those of the hash's first document (the greatest id)."""
    ranged = lines.repartitionByRange("hash").sortWithinPartitions("hash", "hash2", F.col("doc_id").desc(), "position")
    same = Window.partitionBy("hash", "hash2")
    counted = ranged.withColumn("nth", F.dense_rank().over(same.orderBy(F.col("doc_id").desc()))).withColumn("documents", F.max("nth").over(same))
    return counted.where((F.col("documents") >= min_documents) & (F.col("nth") > 1)).select("doc_id", "text_id", "position")


def _later_occurrences_of_frequent(lines: DataFrame, min_documents: int) -> DataFrame:
    """The same for few but very frequent hashes, by partial sums and a small broadcast table."""
    found = lines.select("hash", "hash2", "doc_id").distinct().groupBy("hash", "hash2").agg(F.count("*").alias("documents"), F.max("doc_id").alias("first"))
    later = lines.join(F.broadcast(found.where(F.col("documents") >= min_documents)), ["hash", "hash2"])
    return later.where(~F.col("doc_id").eqNullSafe(F.col("first"))).select("doc_id", "text_id", "position")


def keep_bitmaps(documents: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Which lines stay, for every document that loses some: ``doc_id``, ``text_id`` and ``keep``.

    A line goes if its key has at least ``min_length`` characters and occurs in at least
    ``min_documents`` documents, unless its document has the greatest id among them.  Repeated lines of
    that document all stay.  ``keep`` lists (``word``, ``bits``): bit i of a word stands for line
    64 * word + i and is 1 if the line stays; words without a dropped line are left out.

    Null and empty texts lose nothing.  Rows that share an id count as one document, and each text of
    theirs has a bitmap of its own.  A null id is one document, smaller than all others.  Other columns
    are ignored.  An empty table gives an empty result.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "lines")
    _long_lines(documents, min_length).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    top = lines.agg(F.expr(f"approx_top_k(hash, {FREQUENT_HASHES}, {64 * FREQUENT_HASHES})").alias("top"))
    frequent = F.broadcast(top.select(F.explode("top.item").alias("hash")))
    later = _later_occurrences(lines.join(frequent, "hash", "left_anti"), min_documents).unionAll(
        _later_occurrences_of_frequent(lines.join(frequent, "hash", "left_semi"), min_documents)
    )
    bit = F.expr(f"shiftleft(1L, position % {WORD})")
    words = later.groupBy("doc_id", "text_id", F.floor(F.col("position") / WORD).cast("int").alias("word")).agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
    words.groupBy("doc_id", "text_id").agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("keep")).write.parquet(f"{folder}/keep")
    return spark.read.parquet(f"{folder}/keep")


def dropped_positions(keep: Column) -> Column:
    """Positions of the lines that a bitmap drops, in order."""
    bits = F.sequence(F.lit(0), F.lit(WORD - 1))
    return F.flatten(F.transform(keep, lambda w: F.transform(F.filter(bits, lambda b: F.getbit(w["bits"], b) == 0), lambda b: w["word"] * WORD + b)))


def with_kept_text(documents: DataFrame, keep: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every row with ``n_lines``, ``n_dropped`` and ``kept_text``, the lines that stay."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", text_id(F.col("text")))
    keep = keep.select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text"), dropped_positions(F.col("keep")).alias("dropped"))
    keep = keep.hint("shuffle_hash")  # one plan at every size; texts are shuffled but not sorted
    joined = texts.join(keep, texts["doc_id"].eqNullSafe(keep["_id"]) & (texts["text_id"] == keep["_text"]), "left")
    lines = lines_of(F.col("text"))
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    kept = F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    return joined.withColumn("lines", F.when(F.col("dropped").isNotNull(), lines)).select(
        "doc_id",
        "text",
        (F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("kept_text"),
    )
