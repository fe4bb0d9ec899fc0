"""Remove passages that an earlier document already holds, byte for byte.

Two documents that share ``LENGTH`` bytes also share the place in them where a
hash of ``ANCHOR`` bytes is smallest. Such anchors are about a thirteenth of all
positions. Those that occur in one text only are dropped; the others are sent
to tasks by their hash, with the bytes around them. Of equal ones that meet before
that, only those of the smallest doc_id are sent, as the others are repeats already.
Anchors of very many texts are sent window by window, dealt by the windows' bytes, so
that no task gets a share of all documents. Each task sorts the suffixes
there: polynomial hashes of prefixes let a binary search find how far two
suffixes agree, so comparisons take logarithmic time, and suffixes that come out
equal are compared by their bytes as well. Among equal suffixes the smallest
doc_id keeps its bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import map_batches, mix64, shuffle_partitions, texts

LENGTH = 50
ANCHOR = 24
AROUND = LENGTH - ANCHOR
SPAN = 2 * AROUND + ANCHOR
BASE = 0x5851F42D4C957F2D | 1
#: Positions hashed at once.
STRIP = 1 << 19
#: Anchors that more texts have are dealt window by window.
COMMON = 20_000
#: Bytes of text for each group of anchors.
GROUP_BYTES = 64 << 20
#: Marks such an anchor, above the bits of its short hash.
COMMON_BIT = np.uint32(1 << 31)
#: Groups that lists of anchors are dealt to where there is little text. A text's id goes to
#: each group that one of its anchors is in, so more groups than the text needs only add ids.
LIST_GROUPS = 64

#: An anchor with its surroundings: the bytes, the owner, its place, and the window starts it stands for.
ENTRY = np.dtype([("hash", "<u8"), ("doc", "<i8"), ("text", "<i8"), ("at", "<i4"), ("first", "<i4"), ("last", "<i4"),
                  ("bytes", "u1", (SPAN,))])


def powers(n: int) -> np.ndarray:
    """BASE to the powers 0 to n - 1, modulo 2^64."""
    return np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(max(n - 1, 0), BASE, np.uint64))])[:n]


POWERS = powers(STRIP + 2 * LENGTH)
INVERSES = np.concatenate([[np.uint64(1)], np.multiply.accumulate(
    np.full(STRIP + 2 * LENGTH, pow(BASE, -1, 1 << 64), np.uint64))])


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums of bytes times powers; the difference of two, moved to power 0, is a substring's hash."""
    return np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * POWERS[:len(data)])])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and places of a text's anchors, and the first and last window start that each is smallest in."""
    parts = []
    for begin in range(0, max(len(data) - LENGTH + 1, 0), STRIP - LENGTH):
        strip = data[begin:begin + STRIP]
        if len(strip) < LENGTH:
            break
        sums, count = prefix_hashes(strip), len(strip) - ANCHOR + 1
        hashes = mix64((sums[ANCHOR:] - sums[:count]) * INVERSES[:count])
        ranked = (hashes & ~np.uint64(STRIP - 1)) | np.arange(count, dtype=np.uint64)  # ties go to the left
        least, width = ranked, 1
        while 2 * width <= AROUND + 1:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        rest = AROUND + 1 - width
        least = np.minimum(least[:len(least) - rest], least[rest:])
        place = (least & np.uint64(STRIP - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        last = np.append(first[1:], len(place)) - 1
        at = place[first]
        parts.append((hashes[at], at + begin, first + begin, last + begin))
    return tuple(np.concatenate([p[i] for p in parts]) if parts else np.empty(0, np.int64) for i in range(4))


def as_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


def dealt(bucket: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Each bucket that occurs, with the places where it does. Costs nothing for buckets that don't."""
    order = np.argsort(bucket, kind="stable")
    found, start = np.unique(bucket[order], return_index=True)
    return list(zip(found.tolist(), np.split(order, start[1:])))


def anchor_hashes(docs: DataFrame, buckets: int) -> DataFrame:
    """All anchors' hashes, packed by bucket: a row holds those of many texts."""
    def pack(batches):
        for batch in batches:
            ids, hashes, owners = batch["text_hash"].to_numpy(), [], []
            for i, text in enumerate(texts(batch["text"])):
                found = np.unique(anchors(as_bytes(text))[0]).astype(np.uint64)
                hashes.append(found)
                owners.append(np.full(len(found), i))
            hashes, owners = np.concatenate(hashes), np.concatenate(owners)
            out = {"bucket": [], "hashes": [], "sizes": [], "texts": []}
            for b, chosen in dealt(hashes % np.uint64(buckets)):
                who, sizes = np.unique(owners[chosen], return_counts=True)
                out["bucket"].append(b)
                out["hashes"].append(short_hash(hashes[chosen]).tobytes())
                out["sizes"].append(sizes.astype("<u4").tobytes())
                out["texts"].append(ids[who].astype("<i8").tobytes())
            yield out

    return map_batches(docs.select("text_hash", "text"), "bucket int, hashes binary, sizes binary, texts binary", pack)


def short_hash(hashes: np.ndarray) -> np.ndarray:
    """The 31 bits by which anchors of a group are first matched. The highest bits are left out, as anchors have small hashes."""
    return (hashes >> np.uint64(16)).astype(np.uint32) & ~COMMON_BIT


def shared_anchors(table: pa.Table, common: int = COMMON) -> pa.Table:
    """Per text, the anchors of a bucket that other texts have too, marked where more than ``common`` texts do."""
    column = lambda name: b"".join(table[name].to_pylist())
    hashes = np.frombuffer(column("hashes"), "<u4")
    owners = np.repeat(np.frombuffer(column("texts"), "<i8"), np.frombuffer(column("sizes"), "<u4"))
    different, count = np.unique(hashes, return_counts=True)  # a text hardly ever lists one twice
    shared = np.isin(hashes, different[count > 1])
    hashes, owners = hashes[shared], owners[shared]
    hashes = np.where(np.isin(hashes, different[count > common]), hashes | COMMON_BIT, hashes)
    order = np.argsort(owners, kind="stable")
    who, first = np.unique(owners[order], return_index=True)
    lists = [part.tobytes() for part in np.split(hashes[order], first[1:])] if len(who) else []
    return pa.table({"text_hash": pa.array(who, pa.int64()), "shared": pa.array(lists, pa.binary())})


def inside_windows(entries: np.ndarray) -> np.ndarray:
    """Which of the bytes around each anchor lie in one of its windows; the others are never compared."""
    begin = (AROUND - (entries["at"] - entries["first"])).astype(np.int8)[:, None]
    end = (AROUND + LENGTH - (entries["at"] - entries["last"])).astype(np.int8)[:, None]
    place = np.arange(SPAN, dtype=np.int8)
    return (place >= begin) & (place < end)


def window_entries(entries: np.ndarray) -> np.ndarray:
    """An entry for each window of the given ones, blank outside it and with a hash of its bytes."""
    count = entries["last"] - entries["first"] + 1
    out = np.repeat(entries, count)
    out["first"] += (np.arange(len(out)) - np.repeat(np.cumsum(count) - count, count)).astype(np.int32)
    out["last"] = out["first"]
    out["bytes"] *= inside_windows(out)
    out["hash"] = mix64(row_codes(out["bytes"]))
    return out


def settled(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries that hold the smallest doc_id of their kind, and the others, whose windows are all repeated."""
    _, kind, docs = equal_entries(entries)
    least = entries["doc"] == docs[kind]
    return entries[least], entries[~least]


def stretches_by_text(text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The texts' hashes, and for each its stretches as pairs of 32-bit numbers."""
    by = np.argsort(text, kind="stable")
    stretch = np.stack([begin, end], axis=1).astype("<i4")[by]
    different, cut = np.unique(text[by], return_index=True)
    return different, [part.tobytes() for part in np.split(stretch, cut[1:])] if len(different) else []


def compressed(entries: np.ndarray) -> bytes:
    """Entries field by field, which takes less than half of their bytes."""
    fields = [(entries["hash"] & np.uint64(0xFFFFFFFF)).astype("<u4"), entries["doc"], entries["text"], entries["at"],
              (entries["at"] - entries["first"]).astype("u1"), (entries["last"] - entries["first"]).astype("u1"), entries["bytes"]]
    data = b"".join(np.ascontiguousarray(field).tobytes() for field in fields)
    return len(entries).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def restored(packed: bytes) -> np.ndarray:
    """The entries that :func:`compressed` packed, with the lower half of their hashes."""
    entries = np.empty(int.from_bytes(packed[:4], "little"), ENTRY)
    width = 4 + 8 + 8 + 4 + 1 + 1 + SPAN
    data, at = pa.decompress(packed[4:], len(entries) * width, "zstd", asbytes=True), 0
    for name, kind, size in (("hash", "<u4", 1), ("doc", "<i8", 1), ("text", "<i8", 1), ("at", "<i4", 1),
                             ("first", "u1", 1), ("last", "u1", 1), ("bytes", "u1", SPAN)):
        field = np.frombuffer(data, kind, len(entries) * size, at)
        entries[name] = field.reshape(-1, SPAN) if name == "bytes" else field
        at += field.nbytes
    entries["first"] = entries["at"] - entries["first"]
    entries["last"] += entries["first"]
    return entries


def surroundings(docs: DataFrame, buckets: int, packed: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> DataFrame:
    """The shared anchors with the bytes around them, by bucket and as ``packed`` writes them.

    Rows with a text_hash have no entries, but stretches of that text that are
    known to be repeated; they are spread over the buckets by text.
    """
    def pack(batches):
        for batch in batches:
            entries, common = [], []
            for doc, text_hash, text, lists in zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist(),
                                                   texts(batch["text"]), batch["shared"].to_pylist()):
                data = as_bytes(text)
                hashes, at, first, last = anchors(data)
                wanted = np.frombuffer(b"".join(lists), "<u4")
                keep = np.isin(short_hash(hashes), wanted & ~COMMON_BIT)
                common.append(np.isin(short_hash(hashes[keep]) | COMMON_BIT, wanted))
                entry = np.zeros(int(keep.sum()), ENTRY)
                for name, values in (("hash", hashes), ("at", at), ("first", first), ("last", last)):
                    entry[name] = values[keep]
                entry["doc"], entry["text"] = doc, text_hash
                padded = np.concatenate([np.zeros(AROUND, np.uint8), data, np.zeros(AROUND, np.uint8)])
                around = np.lib.stride_tricks.sliding_window_view(padded, SPAN)[entry["at"]]
                entry["bytes"] = around * inside_windows(entry)
                entries.append(entry)
            if not entries:
                continue
            entries, common = np.concatenate(entries), np.concatenate(common)
            rare, repeated = settled(entries[~common])
            often, more = settled(entries[common])
            often, most = settled(window_entries(often))
            entries, repeated = np.concatenate([rare, often]), np.concatenate([repeated, more, most])
            parts = dealt(mix64(entries["hash"]) % np.uint64(buckets))
            known, stretches = stretches_by_text(repeated["text"], repeated["first"], repeated["last"] + LENGTH)
            yield {"bucket": [b for b, _ in parts] + (known % buckets).tolist(),
                   "entries": [packed(entries[chosen]) for _, chosen in parts] + [None] * len(known),
                   "text_hash": [None] * len(parts) + known.tolist(), "stretches": [None] * len(parts) + stretches}

    return map_batches(docs.select("doc_id", "text_hash", "text", "shared"),
                       "bucket int, entries binary, text_hash long, stretches binary", pack)


class Suffixes:
    """Suffixes of one buffer, compared over LENGTH bytes by prefix hashes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        self.data, self.starts = data, starts
        rows = data.reshape(-1, SPAN).astype(np.uint64) + np.uint64(1)
        sums = np.cumsum(rows * POWERS[:SPAN], axis=1)
        self.sums = np.concatenate([np.zeros((len(rows), 1), np.uint64), sums], axis=1).ravel()
        self.row, self.column = np.divmod(starts, SPAN)

    def hash(self, i: np.ndarray, length: np.ndarray) -> np.ndarray:
        at = self.row[i] * (SPAN + 1) + self.column[i]
        return (self.sums[at + length] - self.sums[at]) * INVERSES[self.column[i]]

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many bytes, up to LENGTH, two suffixes agree in."""
        low, high = np.zeros(len(i), np.int64), np.full(len(i), LENGTH)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.hash(i, middle) == self.hash(j, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, i: np.ndarray, j: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix i sorts before j; ``ties`` where they are equal."""
        agree = self.common(i, j)
        ended = agree == LENGTH
        step = np.where(ended, 0, agree)
        return np.where(ended, ties, self.data[self.starts[i] + step] < self.data[self.starts[j] + step])

    def same(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether suffixes agree over LENGTH bytes, by hash and then byte by byte."""
        full = np.full(len(i), LENGTH)
        equal = np.flatnonzero(self.hash(i, full) == self.hash(j, full))
        windows = np.lib.stride_tricks.sliding_window_view(self.data, LENGTH)
        out = np.zeros(len(i), bool)
        for part in np.array_split(equal, len(equal) // (1 << 18) + 1):
            out[part] = (windows[self.starts[i[part]]] == windows[self.starts[j[part]]]).all(1)
        return out


def sort_groups(suffixes: Suffixes, group: np.ndarray) -> np.ndarray:
    """Merge sort of the suffixes within their groups, all groups and runs of a level at once."""
    order = np.argsort(group, kind="stable")
    _, first, size = np.unique(group[order], return_index=True, return_counts=True)
    first, size = np.repeat(first, size), np.repeat(size, size)
    width = 1
    while True:
        at = np.flatnonzero(size > width)  # groups that are still in several runs
        if not len(at):
            return order
        begin, end = first[at], first[at] + size[at]
        run = (at - begin) // width
        low = np.minimum(begin + (run ^ 1) * width, end)
        high = np.minimum(low + width, end)
        start, right = low.copy(), run % 2 == 1
        while True:  # how many of the neighbouring run come first
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                break
            middle = (low[open_] + high[open_]) // 2
            less = suffixes.before(order[middle], order[at[open_]], right[open_])
            low[open_] = np.where(less, middle + 1, low[open_])
            high[open_] = np.where(less, high[open_], middle)
        target = begin + (run - run % 2) * width + (at - begin) % width + (low - start)
        merged = order.copy()
        merged[target] = order[at]
        order, width = merged, 2 * width


def row_codes(rows: np.ndarray) -> np.ndarray:
    """A hash of each row of bytes, worked out in parts, as the products take eight times the rows' memory."""
    parts = np.array_split(rows, len(rows) // (1 << 16) + 1)
    return np.concatenate([((part.astype(np.uint64) + np.uint64(1)) * POWERS[:rows.shape[1]]).sum(1, dtype=np.uint64) for part in parts])


def equal_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries with the same anchor, bytes and windows: one of each kind, every entry's kind, and each kind's least doc_id."""
    if not len(entries):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    alike = np.zeros((len(entries), SPAN + 2), np.uint8)
    alike[:, :SPAN] = entries["bytes"]
    alike[:, SPAN] = entries["at"] - entries["first"]
    alike[:, SPAN + 1] = entries["last"] - entries["at"] + AROUND
    code = row_codes(alike)
    order = np.lexsort((entries["doc"], code))
    new = np.concatenate([[True], (alike[order[1:]] != alike[order[:-1]]).any(1)])
    kind = np.empty(len(entries), np.int64)
    kind[order] = np.cumsum(new) - 1
    return order[new], kind, np.minimum.reduceat(entries["doc"][order], np.flatnonzero(new))


def repeated_windows(table: pa.Table) -> pa.Table:
    """Per text, the stretches of a bucket's windows that a smaller doc_id holds too."""
    known = table.filter(pc.is_valid(table["text_hash"])).select(["text_hash", "stretches"])
    entries = np.concatenate([np.empty(0, ENTRY), *(restored(part) for part in table["entries"].drop_null().to_pylist())])
    hashes, group = np.unique(entries["hash"], return_inverse=True)
    spread = np.bincount(group, minlength=len(hashes))
    entries, group = entries[spread[group] > 1], group[spread[group] > 1]
    # Equal surroundings are sorted once, for the smallest doc_id that has them.
    leader, kind, docs = equal_entries(entries)
    count = (entries["last"] - entries["first"] + 1)[leader]
    owner = np.repeat(np.arange(len(leader)), count)
    begin = np.cumsum(count) - count
    before = (entries["at"] - entries["first"])[leader][owner] - (np.arange(len(owner)) - begin[owner])
    suffixes = Suffixes(entries["bytes"][leader].ravel(), owner * SPAN + AROUND - before)
    out = {"text_hash": np.empty(0, np.int64), "stretches": []}
    if len(owner):
        order = sort_groups(suffixes, group[leader][owner] * (AROUND + 1) + before)
        starts = np.flatnonzero(np.concatenate([[True], ~suffixes.same(order[:-1], order[1:])]))
        smallest = np.empty(len(order), np.int64)
        smallest[order] = np.repeat(np.minimum.reduceat(docs[owner[order]], starts), np.diff(np.append(starts, len(order))))
        # Back to every entry and its windows.
        every = np.repeat(np.arange(len(entries)), count[kind])
        step = np.arange(len(every)) - np.repeat(np.cumsum(count[kind]) - count[kind], count[kind])
        repeated = np.flatnonzero(entries["doc"][every] > smallest[begin[kind[every]] + step])
        owner, window = every, entries["first"][every] + step
        if len(repeated):
            new = np.concatenate([[True], (np.diff(repeated) != 1) | (np.diff(owner[repeated]) != 0)])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(repeated)) - 1
            entry = owner[repeated[first]]
            text, stretches = stretches_by_text(entries["text"][entry], window[repeated[first]], window[repeated[last]] + LENGTH)
            out = {"text_hash": text, "stretches": stretches}
    found = pa.table({"text_hash": pa.array(out["text_hash"], pa.int64()), "stretches": pa.array(out["stretches"], pa.binary())})
    return pa.concat_tables([found, known.cast(found.schema)])


def text_groups(docs: DataFrame, group_bytes: int) -> int:
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    return -(-size // group_bytes)


def group_count(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> int:
    """Groups that anchors are dealt to: their number follows the bytes of text, so that a group's size doesn't."""
    return max(2 * shuffle_partitions(docs.sparkSession), text_groups(docs, group_bytes))


def without_repeats(docs: DataFrame, with_text: bool = False, common: int = COMMON) -> DataFrame:
    """Documents without the bytes of any 50-byte string that starts in a document of smaller doc_id.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256; ``with_text`` adds the remaining bytes as ``kept``. Anchors of
    more than ``common`` texts are dealt window by window, with the same result. Strings
    are judged on the input and don't cross documents. Null texts are empty.
    Whole copies are recognised by a 64-bit hash. Rows of equal doc_id don't remove each other's text, and rows with a null
    doc_id neither lose bytes nor cause others to.
    """
    by_size, most = text_groups(docs, GROUP_BYTES), 2 * shuffle_partitions(docs.sparkSession)
    lists, buckets = max(min(LIST_GROUPS, most), by_size), max(most, by_size)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    # Copies of a whole text take no further part: the first of them holds the same strings. All joins are on
    # text_hash and read the same columns, so that texts are shuffled once.
    firsts = docs.groupBy("text_hash").agg(F.min("doc_id").alias("first_id"))
    docs = docs.join(firsts, "text_hash")
    # Not written as an equality, which would become part of the join and deal the texts out anew.
    different = docs.where(F.coalesce(F.col("doc_id") <= F.col("first_id"), F.lit(False)))
    shared = (anchor_hashes(different, lists).groupBy("bucket").applyInArrow(
        lambda table: shared_anchors(table, common), "text_hash long, shared binary")
              .groupBy("text_hash").agg(F.collect_list("shared").alias("shared")))
    around = surroundings(different.join(shared, "text_hash"), buckets, compressed)
    stretches = (around.groupBy("bucket").applyInArrow(repeated_windows, "text_hash long, stretches binary")
                 .groupBy("text_hash").agg(F.collect_list("stretches").alias("stretches")))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text

    def remove(batches):
        for batch in batches:
            out = {name.split()[0]: [] for name in schema.split(", ")}
            for doc, first, text, parts in zip(*(batch[c].to_pylist() for c in ("doc_id", "first_id", "text", "stretches"))):
                data = as_bytes(text)
                step = np.zeros(len(data) + 1, np.int64)
                if doc is not None and first is not None and first < doc and len(data) >= LENGTH:
                    step[0] += 1
                for begin, end in np.frombuffer(b"".join(parts or []), "<i4").reshape(-1, 2):
                    step[begin] += 1
                    step[end] -= 1
                gone = np.cumsum(step[:-1]) > 0
                kept = data[~gone].tobytes()
                row = (doc, len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                       hashlib.sha256(kept).hexdigest(), kept)
                for name, value in zip(out, row):
                    out[name].append(value)
            yield out

    joined = docs.join(stretches, "text_hash", "left")
    return map_batches(joined.select("doc_id", "first_id", "text", "stretches"), schema, remove)
