"""Pack token sequences: documents cut into pieces that fill fixed-length sequences.

Lengths are packed, not pieces: at most ``max_tokens`` different lengths exist,
so the plan is made from a histogram whose size doesn't grow with the corpus.
For each length, longest first, the lengths that exactly fill the rest of the
sequence are looked up as a single length, a pair or a triple, and consumed as
often as all of them are available. What then remains goes into the open
sequence with the least sufficient room. Pieces find their place in the plan by
their rank among pieces of the same length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.shared import in_parts, map_batches, stored, texts, worker_memory

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose tokens a worker remembers at once.
REMEMBERED_WORDS = 1_000_000

Pattern = tuple[tuple[int, ...], int]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordTokens(dict):
    """Token ids (little-endian 32-bit) of the parts of a text between spaces and line ends.

    Made for tokenizers that drop white space and never join letters with
    punctuation. Words of a-z are given to the tokenizer's model directly where
    that is seen to give the same ids.
    """

    ENDINGS = ".,;:!?"

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.direct = all(self._by_model(w) == self._in_full(w) for w in ("a", "the", "tokenizer", "qzx"))

    def _by_model(self, word: str) -> bytes:
        return np.array([token.id for token in self.model.tokenize(word)], "<u4").tobytes()

    def _in_full(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(self.ENDINGS)
        plain = core.isascii() and core.isalpha()
        if plain and self.direct:
            lower = core.lower()
            if lower == word:
                ids = self._by_model(word)
            else:
                ids = self[lower] + (self[word[len(core):]] if len(core) < len(word) else b"")
        else:
            ids = self._in_full(word)
        self[word] = ids
        return ids

    def document(self, text: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, tokenizer: str, max_tokens: int = 2048, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """Each document's tokens, ended by ``end_id`` and cut into pieces of at most ``max_tokens``.

    Null texts count as empty and give one piece that holds the end token.
    ``task`` and ``place`` number the pieces of one length within a task.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"
              + ", ids array<int>" * with_ids)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        words, task = worker_memory(WordTokens, definition), TaskContext.get().partitionId()
        seen = np.zeros(max_tokens + 1, np.int64)
        for batch in in_parts(batches):
            out = defaultdict(list)
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts(batch["text"])):
                ids = words.document(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at:at + 4 * max_tokens]
                    length = len(part) // 4
                    row = (doc_id, piece, at // 4, length, zlib.crc32(part), task, int(seen[length]))
                    seen[length] += 1
                    for name, value in zip(("doc_id", "piece", "start", "length", "ids_crc32", "task", "place"), row):
                        out[name].append(value)
                    if with_ids:
                        out["ids"].append(np.frombuffer(part, "<i4"))
            if out:
                yield out

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), schema, cut)


def exact_fill(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One to three available lengths that add up to ``gap``, the fewest and longest first."""
    if counts[gap] > 0:
        return (gap,)
    have = counts[:gap] > 0
    longer = np.arange((gap + 1) // 2, gap)

    def pair(total: int) -> tuple[int, int] | None:
        a = np.arange((total + 1) // 2, total)
        found = a[have[a] & have[total - a] & ((2 * a != total) | (counts[a] > 1))]
        return (int(found[-1]), total - int(found[-1])) if len(found) else None

    if len(longer) and (two := pair(gap)):
        return two
    for a in np.flatnonzero(have)[::-1]:
        if 3 * a < gap:
            break
        counts[a] -= 1
        have[a] = counts[a] > 0
        rest = pair(gap - int(a))
        counts[a] += 1
        have[a] = True
        if rest:
            return (int(a), *rest)
    return None


def plan_sequences(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Patterns of lengths and how many sequences follow each, placing every counted piece.

    ``counts[n]`` is the number of pieces of length n, 1 to ``capacity``.
    """
    counts = np.array(counts, np.int64)
    plan: list[Pattern] = [((capacity,), int(counts[capacity]))] if counts[capacity] else []
    counts[capacity] = 0
    for length in range(capacity - 1, 0, -1):
        while counts[length]:
            counts[length] -= 1  # the piece whose gap is to be filled
            fill = exact_fill(counts, capacity - length)
            counts[length] += 1
            if fill is None:
                break
            lengths, needed = np.unique((length, *fill), return_counts=True)
            times = int((counts[lengths] // needed).min())
            counts[lengths] -= needed * times
            plan.append(((length, *fill), times))
    return plan + best_fit(counts, capacity)


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Longest pieces first, each into the open sequence with the least sufficient room."""
    room: dict[int, list[list]] = defaultdict(list)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            fits = min((r for r, rows in room.items() if r >= length and rows), default=None)
            if fits is None:
                each = min(capacity // length, left)
                room[capacity - each * length].append([(length,) * each, left // each])
                left -= each * (left // each)
                continue
            items, times = room[fits].pop()
            used = min(times, left)
            if times > used:
                room[fits].append([items, times - used])
            room[fits - length].append([(*items, length), used])
            left -= used
    return [(tuple(items), times) for rows in room.values() for items, times in rows]


def pack(pieces: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Give every piece of :func:`token_pieces` its sequence and its offset there.

    Sequences have no gaps. Pieces with equal values (repeated rows) are placed
    one by one. An empty input gives an empty result.
    """
    by_task = stored(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    counts = np.zeros(max_tokens + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most max_tokens rows
        counts[row["length"]] = row["n"]

    runs, first = [], np.zeros(max_tokens + 1, np.int64)
    sequence = 0
    for lengths, times in plan_sequences(counts, max_tokens):
        offset = 0
        for length in lengths:
            runs.append((length, int(first[length]), sequence, offset))
            first[length] += times
            offset += length
        sequence += times
    runs.sort()
    length_of, first_rank, first_sequence, offset_of = (np.array([r[i] for r in runs], np.int64) for i in range(4))
    starts = (length_of << 48) + first_rank  # ranks stay below 2^48

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(earlier, ["task", "length"]).withColumn("rank", F.col("earlier") + F.col("place"))
    columns = [c for c in pieces.columns if c not in ("task", "place")]
    ranked = ranked.select(*columns, "rank")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank")

    def place(batches):
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            run = np.searchsorted(starts, (length << 48) + rank, side="right") - 1
            yield {**batch, "sequence_id": first_sequence[run] + rank - first_rank[run], "offset": offset_of[run]}

    return map_batches(ranked, f"{schema}, sequence_id long, offset long", place)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, max_tokens: int = 2048,
                   with_ids: bool = False) -> DataFrame:
    """Documents packed into as few sequences of ``max_tokens`` tokens as can be found.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32 (of the
    ids as little-endian 32-bit numbers), sequence_id and offset; ``with_ids``
    adds the token ids themselves, which :func:`sequences` joins.
    """
    pieces = token_pieces(docs, tokenizer or default_tokenizer(), max_tokens, with_ids=with_ids)
    return pack(stored(pieces, "pieces"), max_tokens)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence in order, from pieces packed with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
