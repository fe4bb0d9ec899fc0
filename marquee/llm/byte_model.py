"""Score texts with a byte model by context-tree weighting, beside a word-frequency baseline.

Every byte is coded as eight binary decisions. Each decision has a
Krichevsky-Trofimov estimate for the preceding bytes of every length from none
to ``DEPTH``, and the estimates of all lengths are mixed with the weights that
the context tree gives them on the training texts. A context that training
never met predicts as the next shorter one does. A text's score is the sum of
the logarithms of its bytes' probabilities.

Texts are scored as UTF-8 with A-Z in lower case and a zero byte at the end.

Neither the tree nor the word counts are ever held in one place. Documents are
dealt into chunks; each chunk lists its different tokens and contexts, the
values of these are worked out in buckets of contexts, and joined back to the
chunks that asked for them. Only the top of the tree, contexts of no more than
one byte, is shared by all tasks: at most 2^16 decisions, whatever the corpus.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import WordHashes, shuffle_partitions, stored, texts

DEPTH = 5
#: Contexts of this many bytes are the roots of the subtrees that tasks work on.
ROOT = 2
END = b"\0"
#: Stands for the end of a text among its words, none of which can hold a space.
LAST_WORD = b" "
#: Bytes of text in a chunk, and bytes whose contexts are sorted at once.
CHUNK = 1 << 25
RUN = 1 << 21
#: Set in the keys of tokens; those of contexts have six bytes.
TOKEN = np.uint64(1 << 63)
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def token_keys(documents: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every document's words and of its end, and where each document starts."""
    parts = [hashes.array([*document.split(), LAST_WORD]) for document in documents]
    sizes = np.array([len(part) for part in parts], np.int64)
    return np.concatenate(parts) | TOKEN, np.cumsum(sizes) - sizes


def contexts(documents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the DEPTH bytes before it as one number, and where each document starts."""
    lengths = np.array([len(d) + 1 for d in documents])
    joined = np.frombuffer(b"".join(bytes(DEPTH) + d + END for d in documents), np.uint8).astype(np.uint64)
    gram = np.zeros(len(joined) - DEPTH, np.uint64)
    for back in range(DEPTH, -1, -1):
        gram = (gram << np.uint64(8)) | joined[DEPTH - back:len(joined) - back]
    starts = np.cumsum(lengths) - lengths
    keep = np.ones(len(gram), bool)
    between = (starts[1:] + DEPTH * np.arange(len(starts) - 1))[:, None] + np.arange(DEPTH)
    keep[between.ravel()] = False  # the padding before each later document isn't predicted
    return gram[keep], starts


def text_runs(table: pa.Table):
    """Slices of a chunk of about RUN bytes, each with its texts as lower-case bytes."""
    sizes = pc.fill_null(pc.binary_length(table["text"]), 0).to_numpy()
    run = np.cumsum(sizes, dtype=np.int64) // RUN
    edges = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1], [True]]))
    for begin, end in zip(edges[:-1], edges[1:]):
        rows = table.slice(begin, end - begin)
        yield rows, [text.encode().lower() for text in texts(rows["text"])]


def chunk_counts(table: pa.Table) -> pa.Table:
    """The different tokens and contexts of a chunk, with how often its training texts hold them."""
    hashes, keys, counts = WordHashes(), np.empty(0, np.uint64), np.empty(0)
    for rows, documents in text_runs(table):
        all_keys, all_counts = [keys], [counts]
        for held in (False, True):
            chosen = [d for d, h in zip(documents, rows["held_out"].to_pylist()) if h == held]
            for find in (lambda run: token_keys(run, hashes), contexts) if chosen else ():
                different, n = np.unique(find(chosen)[0], return_counts=True)
                all_keys.append(different)
                all_counts.append(np.zeros(len(n)) if held else n)
        keys, place = np.unique(np.concatenate(all_keys), return_inverse=True)
        counts = np.bincount(place, np.concatenate(all_counts))
    return pa.table({"chunk": pa.array(np.full(len(keys), table["chunk"][0].as_py()), pa.int64()),
                     "key": keys.view(np.int64), "n": counts.astype(np.int64)})


def log_gamma_half(n: np.ndarray) -> np.ndarray:
    """log Gamma(n + 1/2) for counts."""
    x = n + 0.5
    small = np.cumsum(np.concatenate([[0.5 * np.log(np.pi)], np.log(np.arange(64) + 0.5)]))
    series = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x ** 3)
    return np.where(n < 64, small[np.minimum(n, 64).astype(int)], series)


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a sequence with these counts under the Krichevsky-Trofimov estimator."""
    n = zeros + ones + 1.0
    log_factorial = log_gamma_half(n - 0.5)  # log Gamma(n)
    exact = np.cumsum(np.concatenate([[0.0], np.log(np.arange(1, 65))]))
    log_factorial = np.where(n <= 64, exact[np.minimum(n - 1, 64).astype(int)], log_factorial)
    return log_gamma_half(zeros) + log_gamma_half(ones) - log_factorial - np.log(np.pi)


def weigh(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of what contexts saw, mixed from their own estimate and longer contexts', and the former's share."""
    own = log_kt(zeros, ones)
    mixed = np.logaddexp(own, longer) - np.log(2)
    return mixed, np.exp(own - np.log(2) - mixed)


class Mixture(NamedTuple):
    """Per decision: the probability of a 1 mixed so far, the weight left for longer contexts, the last estimate."""

    chance: np.ndarray
    rest: np.ndarray
    estimate: np.ndarray

    def at(self, places: np.ndarray) -> Mixture:
        return Mixture(*(part[places] for part in self))

    def add(self, zeros: np.ndarray, ones: np.ndarray, share: np.ndarray) -> Mixture:
        """With the estimates of contexts one byte longer."""
        seen = zeros + ones
        estimate = np.where(seen > 0, (ones + 0.5) / (seen + 1), self.estimate)
        return Mixture(self.chance + self.rest * share * estimate, self.rest * (1 - share), estimate)


class Level(NamedTuple):
    """The different contexts of one length with a byte after them, sorted, and where the next longer ones belong."""

    symbols: np.ndarray
    counts: np.ndarray
    up: np.ndarray

    def decisions(self, bit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Decisions on a bit: the first symbol of each, each symbol's decision, and how often it was 0 and 1."""
        known = self.symbols >> np.uint64(8 - bit)
        new = np.concatenate([[True], known[1:] != known[:-1]])
        first = np.flatnonzero(new)
        ones = np.add.reduceat(self.counts * self.bits(bit), first)
        return first, np.cumsum(new) - 1, np.add.reduceat(self.counts, first) - ones, ones

    def bits(self, bit: int) -> np.ndarray:
        return ((self.symbols >> np.uint64(7 - bit)) & np.uint64(1)).astype(float)

    def top(self, bit: int) -> np.ndarray:
        """Each symbol's decision in the context of one byte, as a number below 2^16."""
        byte = self.symbols & np.uint64(255)
        return ((self.symbols & np.uint64(0xFF00)) | np.uint64(1 << bit) | (byte >> np.uint64(8 - bit))).astype(np.int64)


def tree_levels(grams: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Levels of the tree from contexts of DEPTH bytes to those of ROOT."""
    levels, symbols = [], grams
    for depth in range(DEPTH, ROOT - 1, -1):
        symbols, up = np.unique(symbols & np.uint64((1 << 8 * (depth + 1)) - 1), return_inverse=True)
        counts = np.bincount(up, counts, len(symbols))
        levels.append(Level(symbols, counts, up))
    return levels


def weighted_decisions(levels: list[Level], bit: int) -> tuple[list[tuple], np.ndarray]:
    """Per level each symbol's decision, its counts and share; and the roots' mixed log probabilities."""
    found, below, mixed = [], None, None
    for level in levels:
        first, decision, zeros, ones = level.decisions(bit)
        if below is None:
            mixed, share = log_kt(zeros, ones), np.ones(len(first))
        else:
            mixed, share = weigh(zeros, ones, np.bincount(decision[level.up[below]], mixed, len(first)))
        found.append((decision, zeros, ones, share))
        below = first
    return found, mixed


def root_sums(grams: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """What subtrees add to the decisions in contexts of one byte."""
    sums, levels = np.zeros((3, 1 << 16)), tree_levels(grams, counts)
    for bit in range(8):
        found, mixed = weighted_decisions(levels, bit)
        _, zeros, ones, _ = found[-1]
        at = levels[-1].top(bit)[levels[-1].decisions(bit)[0]]
        sums += [np.bincount(at, part, 1 << 16) for part in (zeros, ones, mixed)]
    met = np.flatnonzero(sums[0] + sums[1])
    return {"decision": met, "zeros": sums[0][met], "ones": sums[1][met], "longer": sums[2][met]}


def tree_top(decision: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> Mixture:
    """The mixture over contexts of no byte and of one byte."""
    zeros, ones, longer = (np.bincount(decision, part, 1 << 16) for part in (zeros, ones, longer))
    mixed, share = weigh(zeros, ones, longer)
    whole = [part.reshape(256, 256).sum(0) for part in (zeros, ones, mixed)]
    even = Mixture(np.zeros(256), np.ones(256), np.full(256, 0.5))
    start = even.add(whole[0], whole[1], weigh(*whole)[1])
    return start.at(np.arange(1 << 16) & 255).add(zeros, ones, share)


def log10_bytes(grams: np.ndarray, counts: np.ndarray, top: Mixture) -> np.ndarray:
    """Log probability of each byte after its context. Whole subtrees must be given, with training counts."""
    levels, total = tree_levels(grams, counts), np.zeros(len(grams))
    for bit in range(8):
        mixture = top.at(levels[-1].top(bit))
        for level, (decision, zeros, ones, share) in zip(levels[::-1], weighted_decisions(levels, bit)[0][::-1]):
            mixture = mixture.add(zeros[decision], ones[decision], share[decision]).at(level.up)
        one = (grams >> np.uint64(7 - bit)) & np.uint64(1) == 1
        total += np.log10(np.where(one, mixture.chance, 1 - mixture.chance))
    return total


def key_values(counts: DataFrame) -> DataFrame:
    """Each token's training count and each context's log probability of its byte, by key."""
    totals = stored(counts.groupBy("key").agg(F.sum("n").alias("n")), "corpus-counts")
    root = F.shiftright("key", 8).bitwiseAND((1 << 8 * ROOT) - 1)
    subtrees = totals.where("key >= 0").groupBy(F.pmod(F.xxhash64(root), F.lit(shuffle_partitions(counts.sparkSession))))

    def columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return table["key"].to_numpy().view(np.uint64), table["n"].to_numpy().astype(float)

    sums = subtrees.applyInArrow(lambda table: pa.table(root_sums(*columns(table))),
                                 "decision long, zeros double, ones double, longer double")
    sums = sums.groupBy("decision").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "longer"))).toArrow()
    top = tree_top(*(sums[c].to_numpy() for c in ("decision", "zeros", "ones", "longer")))
    values = subtrees.applyInArrow(
        lambda table: pa.table({"key": table["key"], "value": log10_bytes(*columns(table), top)}), "key long, value double")
    return values.unionByName(totals.where("key < 0").select("key", F.col("n").cast("double").alias("value")))


class Values:
    """Values by key. Keys are spread over a table by a hash; those that share a place there are found by search."""

    SPREAD = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        bits = max(10, int(np.ceil(np.log2(len(keys) + 1))) + 1)
        self.shift = np.uint64(64 - bits)
        place = (self.keys * self.SPREAD) >> self.shift
        number = np.arange(len(keys), dtype=np.int32)
        self.table = np.full(1 << bits, -1, np.int32)  # numbers take half the bytes of values
        self.table[place] = number
        self.table[place[self.table[place] != number]] = -1

    def of(self, keys: np.ndarray) -> np.ndarray:
        number = self.table[(keys * self.SPREAD) >> self.shift]
        shared = np.flatnonzero(number < 0)
        number[shared] = np.searchsorted(self.keys, keys[shared])
        return self.values[number]


def in_training(doc_id: Column) -> Column:
    """Nine of ten documents, by the checksum of the id as text (a null id counts as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 10 != 0


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text by the byte model and by word frequencies, both learnt from the training documents.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score and score (log10 probabilities). Null texts count
    as empty, which still have their end. Rows that repeat an id are scored
    one by one. With no training documents every token is unknown and every
    byte even.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       (~in_training(F.col("doc_id"))).alias("held_out"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunks = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // CHUNK + 1))).groupBy("chunk")
    counts = stored(chunks.applyInArrow(chunk_counts, "chunk long, key long, n long"), "chunk-counts")
    values = stored(key_values(counts), "model-values")
    known = values.where("key < 0 and value > 0").agg(F.coalesce(F.sum("value"), F.lit(0.0)), F.count(F.lit(1))).first()
    train_tokens, base_total = int(known[0]), np.log10(known[0] + 0.1 * (known[1] + 1))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = Values(answers["key"].to_numpy().view(np.uint64), answers["value"].to_numpy())
        hashes, parts = WordHashes(), []
        for rows, run in text_runs(table):
            keys, starts = token_keys(run, hashes)
            count = found.of(keys)
            grams, places = contexts(run)
            parts.append(pa.table({
                "doc_id": rows["doc_id"], "held_out": rows["held_out"],
                "n_tokens": np.diff(np.append(starts, len(keys))),
                "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
                "base_score": np.add.reduceat(np.log10(count + 0.1) - base_total, starts),
                "score": np.add.reduceat(found.of(grams), places)}))
        return pa.concat_tables(parts)

    answers = counts.select("chunk", "key").join(values, "key").groupBy("chunk")
    return chunks.cogroup(answers).applyInArrow(score, SCORES).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
