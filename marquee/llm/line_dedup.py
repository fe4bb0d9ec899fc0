"""Drop lines that other documents hold, too.

Lines are compared by their key: the line without white space at its ends, in
lower case as far as A to Z go. The first document that holds a key keeps its
lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: A key with more than this share of all lines is common; there can't be more than its inverse of them.
COMMON_SHARE = 1 / 10_000
#: Stands for a missing doc_id, so that such rows come last.
LAST_ID = (1 << 63) - 1


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def lines_of(text: Column) -> Column:
    return F.split(text, "\n", -1)


def keyed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """id, text_hash, place and the key's 128-bit hash (a, b) of every line long enough to count."""
    lines = docs.select("id", "text_hash", F.posexplode(lines_of(F.col("text"))).alias("place", "line"))
    keys = lines.select("id", "text_hash", "place", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    return keys.select("id", "text_hash", "place", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"))


def repeated_keys(lines: DataFrame, min_documents: int) -> DataFrame:
    """Keys that enough documents hold: a, b, the smallest id among them, and the number of lines."""
    held = lines.groupBy("a", "b", "id").agg(F.count(F.lit(1)).alias("lines"))
    return (held.groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents"), F.min("id").alias("first"),
                                       F.sum("lines").alias("lines"))
            .where(F.col("documents") >= min_documents).select("a", "b", "first", "lines"))


def dropped_lines(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """The lines (id, text_hash, place) of repeated keys outside their first document.

    A common line may be in a third of all documents. Common keys are few by
    their definition, so they go to the lines; all others meet theirs in a shuffle.
    """
    common = F.broadcast(repeated.where(F.col("lines") > lines.count() * COMMON_SHARE))  # 1 / COMMON_SHARE rows at most
    others = lines.join(common, ["a", "b"], "left_anti").join(repeated, ["a", "b"])
    return (lines.join(common, ["a", "b"]).unionByName(others)
            .where(F.col("id") != F.col("first")).select("id", "text_hash", "place"))


def without_repeated_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """Every document without lines that earlier documents hold: doc_id, text, n_lines, n_dropped.

    A key of at least ``min_chars`` characters that ``min_documents`` documents
    hold keeps its lines in the one with the smallest doc_id only. Within that
    document repeated lines stay.

    Null and empty texts have one empty line. Rows with the same doc_id are one
    document, and all rows without a doc_id are one, which comes last. Other
    columns are ignored. A table without rows gives none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text")).select(
        "doc_id", F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    lines = stored(keyed_lines(docs, min_chars), "line-keys")
    repeated = stored(repeated_keys(lines, min_documents), "repeated-lines")
    dropped = dropped_lines(lines, repeated).groupBy("id", "text_hash").agg(F.collect_set("place").alias("dropped"))
    # Split before the join, so that each text is split once and not once per line.
    split = docs.select("doc_id", "id", "text_hash", lines_of(F.col("text")).alias("lines"))
    both = split.join(dropped, ["id", "text_hash"], "left")
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    rest = F.transform(stay, lambda place: F.get("lines", place))
    return both.select("doc_id", F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(rest), "\n").alias("text"),
                       F.size("lines").cast("long").alias("n_lines"),
                       F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
