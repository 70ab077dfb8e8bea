"""Language-model scores by prediction by partial matching over bytes, beside a word-count baseline.

Every training text's bytes are counted under the contexts of up to four bytes before them.  A context
escapes to the next shorter one by how many different symbols followed it, and symbols that it has
seen are excluded there.  Every context counts, however rare, so the model grows with the corpus.  It
stays a distributed table, and each block of texts receives the probabilities of its own byte runs only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text import joined_bytes, slices, sums_by_text, words_of
from tillroll.session import run_dir

LONGEST_CONTEXT = 4
#: Stands before each text (as its first context) and after it (as its last symbol); UTF-8 has no such byte.
EDGE = 0xFF
#: Text that one task scores at a time.
BLOCK_BYTES = 16 << 20


def edged(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one run of bytes with ``LONGEST_CONTEXT`` edges before each and after the last, and
    where each text starts and ends (its final edge included)."""
    raw, at = joined_bytes(texts)
    start = at[:-1] + LONGEST_CONTEXT * np.arange(1, len(texts) + 1)
    size = np.diff(at)
    stream = np.full(len(raw) + LONGEST_CONTEXT * (len(texts) + 1), EDGE, np.uint8)
    stream[np.arange(len(raw)) + np.repeat(start - at[:-1], size)] = raw
    return stream, start, start + size + 1


def grams_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol of all texts with the context before it, as one integer, and the n + 1 offsets at which texts start."""
    stream, start, end = edged(texts)
    wanted = np.zeros(len(stream) + 1, np.int8)
    wanted[start], wanted[end] = 1, -1
    keys = np.zeros(len(stream) - LONGEST_CONTEXT, np.int64)
    for i in range(LONGEST_CONTEXT + 1):
        keys = (keys << 8) | stream[i : len(stream) - LONGEST_CONTEXT + i]
    return keys[np.cumsum(wanted[:-1])[LONGEST_CONTEXT:] > 0], np.append(0, np.cumsum(end - start))


def summed(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``grams`` in order, with the sums of their ``n``."""
    order = np.argsort(grams, kind="stable")
    grams, n = grams[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.empty(0, np.int64)
    return grams[first], np.add.reduceat(n, first) if len(grams) else n


def count_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (context, symbol) runs of all texts as integers, with their counts."""
    keys = np.sort(grams_of(texts)[0])
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))


def gram_scores(counts: DataFrame) -> DataFrame:
    """log10 probability (``log10``) of the last byte of each distinct ``gram`` after the bytes before it.

    ``counts`` has ``gram`` and its training count ``n``, in any number of rows.  A count of 0 asks for
    a run that training lacks.  No context has more than 256 rows, so no task depends on how frequent one is.
    """
    shorter = None
    for k in range(LONGEST_CONTEXT + 1):
        mask = F.lit((1 << 8 * (k + 1)) - 1).cast("long")
        own = counts.groupBy(F.col("gram").bitwiseAND(mask).alias("gram")).agg(F.sum("n").alias("n"))
        if shorter is None:  # before any context, all 256 symbols are alike
            own = own.withColumns({"up_n": F.lit(1).cast("long"), "up_all": F.lit(256).cast("long"), "up_p": F.lit(1 / 256)})
        else:
            up = shorter.select(F.col("gram").alias("up"), F.col("n").alias("up_n"), F.col("all").alias("up_all"), F.col("p").alias("up_p"))
            own = own.join(up, F.col("gram").bitwiseAND(F.lit((1 << 8 * k) - 1).cast("long")) == F.col("up")).drop("up")
        context = Window.partitionBy(F.shiftright("gram", 8))
        seen = F.col("n") > 0
        # ``rest`` is what the shorter context leaves to symbols not seen here, as a part of ``up_all``.
        own = own.withColumns(
            {
                "total": F.sum("n").over(context),
                "kinds": F.sum(seen.cast("long")).over(context),
                "rest": F.col("up_all") - F.sum(F.when(seen, F.col("up_n")).otherwise(0)).over(context),
            }
        ).withColumn("escape", F.when(F.col("rest") > 0, F.col("kinds")).otherwise(0))
        own = own.withColumn("all", F.col("total") + F.col("escape"))
        p = F.when(F.col("total") == 0, F.col("up_p")).when(seen, F.col("n") / F.col("all"))
        p = p.otherwise(F.col("escape") / F.col("all") * F.col("up_p") * F.col("up_all") / F.col("rest"))
        shorter = own.select("gram", "n", "all", p.alias("p"))
    return shorter.select("gram", F.log10("p").alias("log10"))


def language_scores(documents: DataFrame, learned: Column) -> DataFrame:
    """Scores of every whole text under models of those rows where ``learned`` holds.

    Tokens are words between white space, in lower case for A-Z, and one end for each text.  Columns:
    ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens met in training), ``train_tokens``,
    ``base_score`` (log10 probability under add-one word counts) and ``score`` (log10 probability of
    the text's bytes).  A null text is an empty one; a null ``learned`` counts as false.  Repeated
    rows count and are scored each by itself.  No rows give no rows.

    Counts stay distributed: texts are dealt into blocks, and each block receives the counts of its own
    words and the probabilities of its own byte runs only.
    """
    spark = documents.sparkSession
    docs = documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned")
    )
    size = F.octet_length("text") + 1
    everything, texts = docs.agg(F.sum(size), F.count_if("learned")).first()
    blocks = 1 + (everything or 0) // BLOCK_BYTES
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))

    def block_counts(group: pa.Table) -> pa.Table:
        found, grams, n = [], np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in group.combine_chunks().to_batches():
            for part in slices(batch):
                words, at = words_of(part["text"])
                learned = part["learned"].to_numpy(zero_copy_only=False)
                counts = pa.table({"word": words, "n": np.repeat(learned, np.diff(at)).astype(np.int64)})
                found.append(counts.group_by("word").aggregate([("n", "sum")]))
                for rows, weight in ((learned, 1), (~learned, 0)):
                    g, c = count_grams(part["text"].filter(pa.array(rows)))
                    grams, n = summed(np.concatenate([grams, g]), np.concatenate([n, c * weight]))
        merged = pa.concat_tables(found).group_by("word").aggregate([("n_sum", "sum")])
        return pa.table(
            {
                "block": pa.array(np.full(len(merged) + len(grams), group["block"][0].as_py(), np.int32)),
                "word": pa.chunked_array([*merged["word"].chunks, pa.nulls(len(grams), pa.binary())]),
                "gram": pa.chunked_array([pa.nulls(len(merged), pa.int64()), pa.array(grams)]),
                "n": pa.chunked_array([*merged["n_sum_sum"].chunks, pa.array(n)]),
            }
        )

    folder = run_dir(spark, "text-counts")
    dealt.groupBy("block").applyInArrow(block_counts, "block int, word binary, gram long, n long").write.parquet(f"{folder}/blocks")
    found = spark.read.parquet(f"{folder}/blocks")
    by_word = Window.partitionBy("word")
    counted = found.where("word is not null").select(
        "block", "word", F.sum("n").over(by_word).alias("n"), (F.min("block").over(by_word) == F.col("block")).alias("first")
    )
    counted.where("n > 0").write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    runs = found.where("gram is not null").select("block", "gram", "n")
    likely = runs.select("block", "gram").join(gram_scores(runs), "gram")
    nothing = F.lit(None)
    known = counts.select("block", "word", "n", nothing.cast("long").alias("gram"), nothing.cast("double").alias("log10")).unionByName(
        likely.select("block", nothing.cast("binary").alias("word"), nothing.cast("long").alias("n"), "gram", "log10")
    )
    words, kinds = counts.where("first").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total = words + texts
    share = float(np.log10(total + kinds + (texts > 0) + 1))

    def scored(group: pa.Table, known: pa.Table) -> pa.Table:
        is_word = pc.is_valid(known["word"])
        counted, runs = known.filter(is_word), known.filter(pc.invert(is_word))
        names, n = counted["word"].combine_chunks(), counted["n"].to_numpy()
        grams, likely = runs["gram"].combine_chunks(), runs["log10"].to_numpy()
        logs, out = np.append(np.log10(n + 1.0), 0.0), []
        for batch in group.combine_chunks().to_batches():
            for part in slices(batch):
                tokens, at = words_of(part["text"])
                code = pc.index_in(tokens, value_set=names).fill_null(len(n)).to_numpy()
                length = np.diff(at) + 1
                base = sums_by_text(logs[code], at) + np.log10(texts + 1.0) - length * share
                met = sums_by_text((code < len(n)).astype(np.float64), at) + (texts > 0)
                keys, starts = grams_of(part["text"])
                symbols = likely[pc.index_in(pa.array(keys), value_set=grams).to_numpy()]
                out.append(
                    pa.table(
                        {
                            "doc_id": part["doc_id"],
                            "learned": part["learned"],
                            "n_tokens": length.astype(np.int64),
                            "n_known": met.astype(np.int64),
                            "train_tokens": np.full(len(length), total, np.int64),
                            "base_score": base,
                            "score": sums_by_text(symbols, starts),
                        }
                    )
                )
        return pa.concat_tables(out) if out else EMPTY.slice(0)

    schema = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(scored, schema)


EMPTY = pa.table(
    {
        "doc_id": pa.array([], pa.int64()),
        "learned": pa.array([], pa.bool_()),
        "n_tokens": pa.array([], pa.int64()),
        "n_known": pa.array([], pa.int64()),
        "train_tokens": pa.array([], pa.int64()),
        "base_score": pa.array([], pa.float64()),
        "score": pa.array([], pa.float64()),
    }
)
