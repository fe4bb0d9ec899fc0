"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other; each model sees the words of a
document and the probabilities of the categories before it. In training those
probabilities come from models that haven't seen the document (out-of-fold), so
that later models learn how far earlier ones can be trusted on new text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import WordHashes, in_parts, map_batches, parts_of, texts, word_hashes

#: Labelled documents to learn from, at most.
SAMPLE_ROWS = 6_000
FOLDS = 3
#: Words that fewer labelled documents hold are left out.
LEAST_DOCUMENTS = 4
#: A word counts once this many more documents speak for it than against it.
LEAST_EVIDENCE = 1.0


class Linear(NamedTuple):
    """A logistic model: weights of words, weights of earlier probabilities, and the intercept."""

    words: np.ndarray
    earlier: np.ndarray
    intercept: float


class Chain(NamedTuple):
    """The words' hashes (sorted), a model per category in order, and the last category's threshold."""

    vocabulary: np.ndarray
    models: tuple[Linear, ...]
    threshold: float


class Rows(NamedTuple):
    """Which words documents hold: pairs of document and word numbers."""

    document: np.ndarray
    word: np.ndarray
    count: int


def presence(batch_texts: list[str], hashes: WordHashes, vocabulary: np.ndarray | None = None) -> Rows:
    """The different words of each text, as hashes or as places in the vocabulary."""
    found = [hashes.array(regex.findall(r"[\p{L}\p{Nd}]+", t.lower())) for t in batch_texts]
    document = np.repeat(np.arange(len(found)), [len(f) for f in found])
    word = np.concatenate(found) if found else np.empty(0, np.uint64)
    if vocabulary is not None:
        place = np.minimum(np.searchsorted(vocabulary, word), max(len(vocabulary) - 1, 0))
        known = vocabulary[place] == word if len(vocabulary) else np.zeros(len(word), bool)
        document, word = document[known], place[known]
    order = np.lexsort((word, document))
    document, word = document[order], word[order]
    new = np.ones(len(word), bool)
    new[1:] = (document[1:] != document[:-1]) | (word[1:] != word[:-1])
    return Rows(document[new], word[new], len(found))


def chances(rows: Rows, model: Linear, earlier: np.ndarray) -> np.ndarray:
    margin = np.bincount(rows.document, model.words[rows.word], rows.count) + earlier @ model.earlier + model.intercept
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def learn(rows: Rows, earlier: np.ndarray, label: np.ndarray, words: int, steps: int = 250) -> Linear:
    """Logistic regression with sparse word weights, by accelerated proximal steps.

    Each word has a step of its own, from the most that its documents' words
    together can change the loss.
    """
    n = max(rows.count, 1)
    size = np.bincount(rows.document, minlength=rows.count) + earlier.shape[1] + 1.0
    pace = 4 * n / np.maximum(np.bincount(rows.word, size[rows.document], words), 1)
    rest_pace = 4 * n / size.sum()
    penalty = LEAST_EVIDENCE / n
    model = ahead = Linear(np.zeros(words), np.zeros(earlier.shape[1]), 0.0)
    momentum = 1.0
    for _ in range(steps):
        miss = (chances(rows, ahead, earlier) - label) / n
        moved = ahead.words - pace * np.bincount(rows.word, miss[rows.document], words)
        new = Linear(np.sign(moved) * np.maximum(np.abs(moved) - pace * penalty, 0),
                     ahead.earlier - rest_pace * (miss @ earlier), ahead.intercept - rest_pace * miss.sum())
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        push = (momentum - 1) / following
        ahead = Linear(*(a + push * (a - b) for a, b in zip(new, model)))
        model, momentum = new, following
    return model


def chosen(rows: Rows, keep: np.ndarray) -> Rows:
    """The rows of the documents to keep, numbered anew."""
    number = np.cumsum(keep) - 1
    inside = keep[rows.document]
    return Rows(number[rows.document[inside]], rows.word[inside], int(keep.sum()))


def best_threshold(chance: np.ndarray, label: np.ndarray, precision: float = 0.97) -> float:
    """The lowest held-out probability, at most a half, from which on ``precision`` of the documents are labelled."""
    order = np.argsort(-chance, kind="stable")
    right = np.cumsum(label[order]) >= precision * np.arange(1, len(order) + 1)
    good = chance[order][right & (chance[order] >= 0.1)]
    return float(min(good.min(), 0.5)) if len(good) else 0.5


def fit_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...],
              sample_rows: int = SAMPLE_ROWS) -> Chain | None:
    """Learn the chain from at most ``sample_rows`` labelled documents.

    ``labels`` has doc_id and a 0/1 column per category; rows where one is null
    don't count. Returns None where no document has a usable label or the last
    category has a single value only.
    """
    known = labels.select(F.col("doc_id").cast("long"), *(F.col(c).cast("double") for c in categories)).dropna()
    ids = known.orderBy(F.xxhash64("doc_id"), "doc_id", *categories).limit(sample_rows).dropDuplicates(["doc_id"])
    sample = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(ids), "doc_id")  # sample_rows at most

    def describe(batches):
        hashes = word_hashes()
        for batch in in_parts(batches):
            rows = presence(texts(batch["text"]), hashes)
            starts = np.searchsorted(rows.document, np.arange(rows.count + 1))
            words = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(rows.word.view(np.int64)))
            yield {**batch, "words": words.to_pylist()}

    schema = "doc_id long, words array<long>, " + ", ".join(f"{c} double" for c in categories)
    table = map_batches(sample, schema, describe).toArrow().sort_by("doc_id")
    label = np.stack([table[c].to_numpy() for c in categories], axis=1)
    if not len(label) or label[:, -1].min() == label[:, -1].max():
        return None
    lists = table["words"].combine_chunks()
    documents = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    hashes, word, held = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True, return_counts=True)
    common = held >= LEAST_DOCUMENTS
    number = np.cumsum(common) - 1
    rows = Rows(documents[common[word]], number[word[common[word]]], len(lists))
    fold = np.arange(len(lists)) % FOLDS
    earlier, models = np.empty((len(lists), 0)), []
    for i in range(len(categories)):
        held_out = np.zeros(len(lists))
        for part in range(FOLDS):
            own = fold == part
            model = learn(chosen(rows, ~own), earlier[~own], label[~own, i], int(common.sum()))
            held_out[own] = chances(chosen(rows, own), model, earlier[own])
        models.append(learn(rows, earlier, label[:, i], int(common.sum())))
        earlier = np.column_stack([earlier, held_out])
    used = np.any([m.words != 0 for m in models], axis=0)
    models = tuple(m._replace(words=m.words[used]) for m in models)
    return Chain(hashes[common][used], models, best_threshold(earlier[:, -1], label[:, -1]))


def probabilities(batch_texts: list[str], hashes: WordHashes, chain: Chain) -> np.ndarray:
    """Probabilities of every category (columns, in order) for each text."""
    rows = presence(batch_texts, hashes, chain.vocabulary)
    earlier = np.empty((rows.count, 0))
    for model in chain.models:
        earlier = np.column_stack([earlier, chances(rows, model, earlier)])
    return earlier


def score_toxicity(docs: DataFrame, chain: Chain | None, categories: tuple[str, ...]) -> DataFrame:
    """Adds ``p_<category>`` for each category and ``toxic_text``, whether the last one passes its threshold.

    The text itself is left out of the result. All other columns go through
    Python, so select those that are needed.
    Null and empty texts are scored as texts without words. Without a chain
    (no usable labels) probabilities are null and nothing is toxic.
    """
    added = [f"p_{c}" for c in categories]
    if chain is None:
        return docs.drop("text").select("*", *(F.lit(None).cast("double").alias(c) for c in added), F.lit(False).alias("toxic_text"))

    def rest_of(batch):
        return {name: column for name, column in batch.items() if name != "text"}

    def score(batches):
        hashes = word_hashes()
        for batch in in_parts(batches):
            found = probabilities(texts(batch["text"]), hashes, chain)
            yield {**rest_of(batch), **dict(zip(added, found.T)), "toxic_text": found[:, -1] >= chain.threshold}

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return map_batches(docs, f"{fields}, {', '.join(f'{c} double' for c in added)}, toxic_text boolean", score)


def without_toxic(docs: DataFrame, chain: Chain | None) -> DataFrame:
    """The documents that the chain doesn't reject, in all their columns.

    Every row is judged by its own text, so rows may repeat an id. Rows with null
    or empty texts stay.
    """
    if chain is None:
        return docs
    place = docs.columns.index("text")

    def keep(batches):
        hashes = word_hashes()
        for batch in batches:
            for part in map(batch.__getitem__, parts_of(batch.column(place))):
                yield part.filter(pa.array(probabilities(texts(part.column(place)), hashes, chain)[:, -1] < chain.threshold))

    return docs.mapInArrow(keep, docs.schema)
