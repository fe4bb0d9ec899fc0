"""Rank documents for text items by the words they share, reading the texts themselves.

No index of the documents is built. All terms of the items make one automaton
(Aho-Corasick), which finds them in a text in a single pass. Terms are guarded
by a separator on both sides, so that only whole terms count. One pass over
the documents gives their number, their length and how many hold each term; a
second one scores them and keeps the best of each item.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.shared import map_batches

#: Bytes of item texts that share an automaton; more items are taken in several turns.
ITEM_BYTES = 8_000_000
#: Numbers (scores, or term counts) that a task works on at once.
AT_ONCE = 2_000_000
#: Stands for a missing doc_id.
LAST_ID = (1 << 63) - 1

#: Bytes of terms: digits, letters in lower case, and all parts of characters beyond ASCII. Others separate terms.
FOLDED = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


class Items(NamedTuple):
    """Item ids, all their different terms, and how often each term is in which item (sorted by term)."""

    ids: list
    terms: list[bytes]
    term: np.ndarray
    item: np.ndarray
    times: np.ndarray


class Found(NamedTuple):
    """Terms of the items in a run of documents: document, term and how often; and each document's terms in all."""

    document: np.ndarray
    term: np.ndarray
    times: np.ndarray
    lengths: np.ndarray


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(FOLDED).split()


def read_items(rows: list) -> Items:
    """Items from rows of (item_id, text); rows that share an item_id are one item."""
    counts: dict = {}
    numbers: dict = {}
    ids: dict = {}
    for item_id, text in rows:
        item = ids.setdefault(item_id, len(ids))
        for term in terms_of(text.encode()):
            key = numbers.setdefault(term, len(numbers)), item
            counts[key] = counts.get(key, 0) + 1
    pairs = np.array(sorted(counts), np.int64).reshape(-1, 2)
    times = np.array([counts[term, item] for term, item in pairs.tolist()], np.int64)
    return Items(list(ids), list(numbers), pairs[:, 0], pairs[:, 1], times)


def automaton_of(terms: list[bytes]):
    """Finds guarded terms in texts that hold one character per byte."""
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term.decode('latin-1')} ", number)
    automaton.make_automaton()
    return automaton


def scan(batches, terms: list[bytes]):
    """Yields (doc_ids, Found) for runs of whole documents, as many as hold about AT_ONCE found terms."""
    automaton = automaton_of(terms)
    for batch in batches:
        ids = np.array([LAST_ID if i is None else i for i in batch["doc_id"].to_pylist()], np.int64)
        hits, ends, lengths, first, total = [], [], [], 0, 0
        texts = batch["text"]
        for at in range(len(ids)):
            text = (texts[at].as_py() or b"").translate(FOLDED)
            own = [number for _, number in automaton.iter(f" {text.decode('latin-1')} ")]
            hits.append(np.array(own, np.int64))
            lengths.append(len(text.split()))
            total += len(own)
            if total >= AT_ONCE or at == len(ids) - 1:
                document = np.repeat(np.arange(len(hits)), [len(h) for h in hits])
                pair, times = np.unique(document * len(terms) + np.concatenate(hits), return_counts=True)
                yield ids[first:at + 1], Found(pair // len(terms), pair % len(terms), times, np.array(lengths, np.int64))
                hits, lengths, first, total = [], [], at + 1, 0


def document_counts(docs: DataFrame, terms: list[bytes]) -> tuple[int, int, np.ndarray]:
    """Documents with a term at all, terms in all documents, and documents that hold each of the given terms."""
    def count(batches):
        holding, documents, length = np.zeros(len(terms), np.int64), 0, 0
        for _, found in scan(batches, terms):
            holding += np.bincount(found.term, minlength=len(terms))
            documents += int((found.lengths > 0).sum())
            length += int(found.lengths.sum())
        used = np.flatnonzero(holding)
        yield {"term": [-2, -1, *used], "n": [documents, length, *holding[used]]}

    counts = map_batches(docs, "term long, n long", count).groupBy("term").agg(F.sum("n").alias("n"))
    known = {term: n for term, n in counts.toLocalIterator()}  # the items' terms, and two more
    return known.get(-2, 0), known.get(-1, 0), np.array([known.get(i, 0) for i in range(len(terms))], np.int64)


def best_of(item: np.ndarray, doc_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each item's k highest scores, equal ones by ascending doc_id."""
    order = np.lexsort((doc_id, -score, item))
    item = item[order]
    return order[np.arange(len(item)) - np.searchsorted(item, item) < k]


def score_documents(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """Each task's k best documents of every item: item (its number), doc_id, score."""
    documents, length, holding = document_counts(docs, items.terms)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    starts = np.searchsorted(items.term, np.arange(len(items.terms) + 1))

    def score(batches):
        top = np.empty((3, 0), np.int64)  # item, doc_id, score
        least = np.ones(len(items.ids), np.int64)
        for ids, found in scan(batches, items.terms):
            size = 75 + 25 * found.lengths * documents // max(length, 1)
            value = weight[found.term] * (10**9 * found.times // (1000 * found.times + 12 * size[found.document]))
            rows = max(AT_ONCE // len(items.ids), 1)
            for first in range(0, len(ids), rows):
                own = slice(*np.searchsorted(found.document, [first, first + rows]))
                term = found.term[own]
                shared = starts[term + 1] - starts[term]  # items with the term
                at = np.arange(shared.sum()) + np.repeat(starts[term] - np.cumsum(shared) + shared, shared)
                cell = np.repeat(found.document[own] - first, shared) * len(items.ids) + items.item[at]
                scores = np.zeros(min(rows, len(ids) - first) * len(items.ids), np.int64)
                np.add.at(scores, cell, np.repeat(value[own], shared) * items.times[at])
                document, item = np.nonzero(scores.reshape(-1, len(items.ids)) >= least)
                new = np.stack([item, ids[first + document], scores[document * len(items.ids) + item]])
                top = np.concatenate([top, new], axis=1)
                top = top[:, best_of(*top, k)]
                full = np.bincount(top[0], minlength=len(items.ids)) == k
                lowest = np.full(len(items.ids), LAST_ID)
                np.minimum.at(lowest, top[0], top[2])
                least = np.where(full, lowest, 1)
        yield {"item": top[0], "doc_id": top[1], "score": top[2]}

    return map_batches(docs, "item long, doc_id long, score long", score)


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k best documents of each item, by rank: item_id, rank, doc_id, score.

    ``items`` has item_id and text. Terms are runs of digits, letters and
    characters beyond ASCII, with A to Z in lower case. A term that few documents
    hold weighs more, and it counts less in long documents. Only documents with a
    score above 0 are returned; equal scores go by ascending doc_id.

    Null and empty texts hold no terms, so they are never found and find nothing.
    A repeated document counts as often as it is there; rows that share an item_id
    are one item. Other columns are ignored. The items are taken in turns of
    bounded size, each of which reads the documents.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    items = items.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = math.ceil(size / ITEM_BYTES)
    best = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    found = None
    for turn in range(turns):
        known = read_items(items.where(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).collect())  # ITEM_BYTES or so
        if not known.terms:
            continue
        ids = docs.sparkSession.createDataFrame(list(enumerate(known.ids)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        scored = score_documents(docs, known, k).join(F.broadcast(ids), "item")  # as many as items in a turn
        part = scored.select("item_id", F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"), "score")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = items.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where("false")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
