"""Document fingerprints by SimHash, and a search for fingerprints within a Hamming radius.

A text's terms are its runs of two words.  Each occurrence of a term votes on every bit with the
term's hash, so a term weighs as much as it is frequent, and the majority sets the bit.  Texts that
share most terms differ in few bits.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TERM_WORDS = 2
#: A fingerprint is two 64-bit halves.
HALVES = ("high", "low")
#: Texts that share four in five of their five-word runs differ in at most so many bits, with few exceptions.
RADIUS = 16
#: Blocks that the search cuts a fingerprint into, and bits of each.
BLOCKS = 8
BLOCK_BITS = 128 // BLOCKS
#: Texts that one task pairs with their successors, at most about this many.
RANGE_ROWS = 2_000

#: Two counters of 32 bits in one long: bit k and bit k + 32 of a hash.
_PAIR = (1 << 32) | 1


def terms(text: Column) -> Column:
    """Hashes of all runs of ``TERM_WORDS`` words in lower case; a shorter text is one term, an empty one has none."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        return F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - (TERM_WORDS - 1), F.lit(1))),
            lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, TERM_WORDS)]),
        )

    # The word hashes are named once, inside a one-element array, so that they are computed once.
    return F.flatten(F.transform(F.array(hashes), lambda h: F.when(F.size(h) > 0, runs(h)).otherwise(F.array().cast("array<bigint>"))))


def fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` with the fingerprint's halves; ``keys`` must tell rows apart.  A text without words has no bit set."""
    voted = texts.select(*keys, F.explode_outer(terms(F.col(text))).alias("high")).withColumn("low", F.when(F.col("high").isNotNull(), F.xxhash64("high")))
    counters = [
        F.sum(F.shiftrightunsigned(half, k).bitwiseAND(F.lit(_PAIR))).alias(f"{half}{k}") for half in HALVES for k in range(32)
    ]
    counted = voted.groupBy(*keys).agg(F.count("high").alias("votes"), *counters)

    def half(name: str) -> Column:
        bits = F.lit(0).cast("long")
        for k in range(32):
            both = F.coalesce(F.col(f"{name}{k}"), F.lit(0))
            for value, bit in ((both.bitwiseAND(F.lit(0xFFFFFFFF)), k), (F.shiftrightunsigned(both, 32), k + 32)):
                mask = (1 << bit) - (1 << 64 if bit == 63 else 0)
                bits = bits.bitwiseOR(F.when(value * 2 > F.col("votes"), F.lit(mask).cast("long")).otherwise(F.lit(0).cast("long")))
        return bits

    return counted.select(*keys, *[half(name).alias(name) for name in HALVES])


def as_hex(high: Column, low: Column) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def differing(a: list[Column], b: list[Column]) -> Column:
    """Number of bits in which two fingerprints differ."""
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(a, b)), F.lit(0))


def with_successor(documents: DataFrame) -> DataFrame:
    """Each row's ``doc_id`` and ``text`` with those of the next row by descending id; the first follows the last.

    Ids are dealt into ranges of about equal size.  The row on each bound stands in both ranges, so
    every successor is at hand without a second pass over the texts.  Expects distinct ids.
    """
    rows = documents.count()
    ranges = 1 + rows // RANGE_ROWS
    cuts = documents.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] + [1.0], 100 * ranges)).first()[0] or []
    cuts = sorted(set(cuts))  # each is the largest id of its range
    last = documents.agg(F.max("doc_id")).first()[0]
    bounds = F.array(*[F.lit(c).cast("long") for c in cuts]) if cuts else F.array().cast("array<bigint>")
    # Range r holds the ids above cuts[r - 1] and up to cuts[r], and cuts[r - 1] once more as the successor of its smallest id.
    place = F.size(F.filter(bounds, lambda c: c < F.col("doc_id")))
    on_bound = F.array_contains(bounds, F.col("doc_id"))
    copies = F.when(F.col("doc_id") == last, F.array(F.struct(place.alias("range"), F.lit(False).alias("extra")), F.struct(F.lit(0).alias("range"), F.lit(True).alias("extra"))))
    copies = copies.when(on_bound, F.array(F.struct(place.alias("range"), F.lit(False).alias("extra")), F.struct((place + 1).alias("range"), F.lit(True).alias("extra"))))
    copies = copies.otherwise(F.array(F.struct(place.alias("range"), F.lit(False).alias("extra"))))
    order = Window.partitionBy("range").orderBy("extra", F.desc("doc_id"))
    return (
        documents.select("doc_id", "text", F.explode(copies).alias("at"))
        .select("doc_id", "text", "at.range", "at.extra")
        .withColumns({"next_id": F.lead("doc_id").over(order), "next_text": F.lead("text").over(order)})
        .where("not extra")
    )


def block_tolerances(radius: int) -> list[int]:
    """How many bits may differ in each block so that any two fingerprints within ``radius`` bits meet in one of them.

    Two that exceed every block's tolerance differ in at least one bit more than that in each, and so
    in more than ``radius`` bits altogether.  A block with -1 is not needed.
    """
    each, more = divmod(radius + 1, BLOCKS)
    return [each - 1 + (block < more) for block in range(BLOCKS)]


def flips(bits: int) -> list[int]:
    """All values of a block with at most ``bits`` bits set."""
    return [sum(1 << b for b in chosen) for n in range(bits + 1) for chosen in combinations(range(BLOCK_BITS), n)]


def near_fingerprints(queries: DataFrame, index: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs (``query``, ``found``, ``distance``) of fingerprints within ``radius`` bits, each once.

    Both inputs have ``id``, ``high`` and ``low``.  Fingerprints are cut into blocks, and a query looks up
    every value that its block can have within the block's tolerance.  So no pair is missed, and
    few others are compared.  A pair comes from the first block that it meets in.
    """
    used = [(block, bits) for block, bits in enumerate(block_tolerances(radius)) if bits >= 0]

    def block_of(high: Column, low: Column, block: int) -> Column:
        half, place = divmod(block, BLOCKS // 2)
        return F.shiftrightunsigned((high, low)[half], place * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))

    def keyed(fingerprinted: DataFrame, prefix: str, near: bool) -> DataFrame:
        rows = fingerprinted.select(*[F.col(c).alias(prefix + c) for c in ("id", "high", "low")])
        keys = []
        for block, bits in used:
            value = block_of(F.col(prefix + "high"), F.col(prefix + "low"), block)
            flipped = F.array(*[F.lit(f).cast("long") for f in flips(bits if near else 0)])
            keys.append(F.struct(F.lit(block).alias("block"), value.alias("value"), flipped.alias("flips")))
        rows = rows.select("*", F.explode(F.array(*keys)).alias("at"))
        return rows.select("*", F.explode("at.flips").alias("flip")).select(
            *rows.columns[:-1], F.col("at.block").alias(prefix + "block"), (F.col("at.block") * (1 << BLOCK_BITS) + F.col("at.value").bitwiseXOR(F.col("flip"))).alias("key")
        )

    q, i = keyed(queries, "q_", True), keyed(index, "i_", False).drop("i_block")
    unlike = [F.col(f"q_{half}").bitwiseXOR(F.col(f"i_{half}")) for half in HALVES]
    distance = F.bit_count(unlike[0]) + F.bit_count(unlike[1])
    first = F.coalesce(*[F.when(F.bit_count(block_of(*unlike, block)) <= bits, block) for block, bits in used])
    return (
        q.join(i, "key")
        .where((distance <= radius) & (F.col("q_id") != F.col("i_id")))
        .where(first == F.col("q_block"))
        .select(F.col("q_id").alias("query"), F.col("i_id").alias("found"), distance.alias("distance"))
    )
