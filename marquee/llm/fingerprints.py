"""SimHash fingerprints of texts, and the search for fingerprints within a Hamming radius.

Everything here is made of built-in column functions. A text's terms are its
pairs of neighbouring words, weighted by length; each term's hash votes for or
against every bit of the fingerprint.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.shared import shuffle_partitions, stored

BITS = 64
#: Votes for two bits share one number: bit i in its lower half, bit i + 32 in its upper half.
LANES = 32
LANE_MASK = 0x0000000100000001


def word_pairs(text: Column) -> Column:
    """The lower-cased text's neighbouring words as an array of pairs; the last word pairs with nothing."""
    words = F.split(F.translate(F.lower(text), "\n", " "), " ")
    return F.arrays_zip(words.alias("a"), F.slice(words, 2, 1 << 30).alias("b"))


def votes() -> list[Column]:
    """Sums of the bits of the hashes of word pairs ``a``, ``b``, two bits to a number."""
    code = F.xxhash64("a", "b")
    lanes = (F.shiftrightunsigned(code, i).bitwiseAND(F.lit(LANE_MASK)) for i in range(LANES))
    return [F.sum(lane).alias(f"v{i}") for i, lane in enumerate(lanes)] + [F.count(F.lit(1)).alias("n")]


def decided() -> Column:
    """The fingerprint: bits for which more than half of the votes were cast."""
    bits = []
    for i in range(LANES):
        lane = F.col(f"v{i}")
        upper = -(1 << 63) if i == LANES - 1 else 1 << (i + LANES)
        for share, bit in ((lane.bitwiseAND(F.lit(0xFFFFFFFF)), 1 << i), (F.shiftrightunsigned(lane, 32), upper)):
            bits.append(F.when(2 * share > F.col("n"), F.lit(bit)).otherwise(F.lit(0)).cast("long"))
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def simhash(df: DataFrame, text: str, *keys: str) -> DataFrame:
    """The 64-bit fingerprint of a text column, one row per different ``keys``.

    Every word pair votes with the bits of its hash, pairs that occur more
    often with more weight.
    """
    pairs = df.select(*keys, F.inline(word_pairs(F.col(text))).alias("a", "b"))
    return pairs.groupBy(*keys).agg(*votes()).select(*keys, decided().alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def as_text(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def block_keys(fingerprint: Column, radius: int, blocks: int) -> Column:
    """A row per permuted table: the fingerprint's blocks that lead the permutation.

    Two fingerprints that differ in at most ``radius`` bits agree in at least
    ``blocks - radius`` blocks, and one table leads with exactly those.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    keys = []
    for table, chosen in enumerate(combinations(range(blocks), blocks - radius)):
        mask = sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in chosen)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(table).alias("table"), fingerprint.bitwiseAND(F.lit(signed)).alias("key")))
    return F.array(*keys)


def within_radius(asked: DataFrame, fingerprints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All different fingerprints within ``radius`` bits of each different one asked for.

    Both inputs have a ``fingerprint`` column (long). Returns asked,
    fingerprint and distance, one row per pair, a fingerprint itself included.
    """
    def keyed(df: DataFrame, name: str) -> DataFrame:
        different = df.select(F.col("fingerprint").alias(name)).dropna().distinct()
        return different.select(name, F.inline(block_keys(F.col(name), radius, blocks)))

    distance = F.bit_count(F.col("asked").bitwiseXOR(F.col("fingerprint"))).alias("distance")
    pairs = keyed(asked, "asked").join(keyed(fingerprints, "fingerprint"), ["table", "key"])
    return pairs.select("asked", "fingerprint", distance).where(F.col("distance") <= radius).distinct()


def bounds_reached(ids: Column, bounds: list[int]) -> Column:
    """How many of the ascending bounds an id reaches, found in halving steps; none for null."""
    if not bounds:
        return F.lit(0)
    known = F.array(*(F.lit(b).cast("long") for b in bounds))
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) <= ids, at + step).otherwise(at))


def in_ranges(docs: DataFrame, ranges: int) -> DataFrame:
    """Adds ``range``: consecutive doc_ids in up to ``ranges`` ranges of about as many documents each."""
    shares = [i / ranges for i in range(1, ranges)]
    found = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 10 * ranges)).alias("bounds")).first()["bounds"]
    return docs.withColumn("range", bounds_reached(F.col("doc_id"), sorted(set(found or []))))


def with_next(docs: DataFrame, column: str, name: str) -> DataFrame:
    """Documents with a column of the next one by doc_id, the first one's after the last.

    Ids are cut into ranges that are ordered on their own; the last document
    of a range takes the value from the first of the next range. Ranges follow the
    ids' distribution, so far-off or clustered ids don't fill one of them. Null ids come
    first, and documents that share an id are ordered by ``text_hash``.
    """
    docs = in_ranges(docs, 4 * shuffle_partitions(docs.sparkSession))
    heads = docs.groupBy("range").agg(F.min(F.struct("doc_id", "text_hash", column)).alias("head"))  # a row per range
    by_range = Window.orderBy("range")
    first = F.first("head").over(by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select("range", F.coalesce(F.lead("head").over(by_range), first)[column].alias("next_head"))
    within = Window.partitionBy("range").orderBy("doc_id", "text_hash")
    return (docs.withColumn(name, F.lead(column).over(within)).join(heads, "range")
            .withColumn(name, F.coalesce(name, "next_head")).drop("range", "next_head"))


def fingerprint_documents(docs: DataFrame, is_query=None, radius: int = 3) -> DataFrame:
    """Fingerprints of every text and of an edited text whose last quarter is the next document's start.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness of the text's fingerprint to the edited
    text's and to the next document's), and n_near: for documents whose id
    meets ``is_query``, how many others have a fingerprint within ``radius``
    bits. Null texts count as empty; repeated rows are kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = with_next(docs.withColumn("text_hash", F.xxhash64("text")), "text", "next_text")
    size, replaced = F.char_length("text"), F.floor(F.char_length("text") / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - replaced),
                      F.substring(F.col("next_text"), F.lit(1), replaced))
    docs = docs.withColumn("row", F.monotonically_increasing_id())
    both = docs.select("row", "doc_id", "text_hash",
                       size.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
                       F.posexplode(F.array("text", edited)).alias("which", "version"))
    prints = simhash(both, "version", "row", "doc_id", "text_hash", "n_chars", "edited_sha256", "which")
    prints = prints.groupBy("row", "doc_id", "text_hash", "n_chars", "edited_sha256").agg(
        F.max(F.when(F.col("which") == 0, F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("which") == 1, F.col("fingerprint"))).alias("edited"))
    prints = stored(prints, "fingerprints")
    asked = F.coalesce(is_query(F.col("doc_id")), F.lit(False)) if is_query else F.lit(False)
    copies = prints.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"))
    near = (within_radius(prints.where(asked), prints, radius).join(copies, "fingerprint")
            .groupBy(F.col("asked").alias("fingerprint")).agg((F.sum("n") - 1).alias("n_near")))
    return with_next(prints, "fingerprint", "following").join(near, "fingerprint", "left").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("following")).alias("near_next"),
        F.when(asked, F.col("n_near")).alias("n_near"))
