"""Group documents whose wording is nearly the same.

Documents are compared as weighted sets of shingles (runs of five words); a
shingle's weight is its count times the inverse document frequency of its
words. Consistent weighted sampling draws the same sample from two sets with
the probability of their weighted Jaccard similarity. Samples are banded, and
texts that share a band are compared exactly: first with the most connected
texts there, then, where that leaves a link open, among each other in blocks.
Linked texts form groups.
"""

from __future__ import annotations

from collections import OrderedDict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import WordHashes, in_parts, map_batches, mix64, stored, texts, word_hashes

SHINGLE = 5
BANDS, ROWS = 12, 4
#: Words are counted in this many hashed places, so that every task can hold all frequencies.
WORD_PLACES = 1 << 18
#: Random draws for the sampling, picked by hashes of shingles.
DRAWS = 1 << 15
WORD = r"\w+"
#: About how many texts of one side a task compares at once.
BLOCK = 256
#: What rounding may change in a similarity.
ROUNDING = 0.001


def words_in(text: str) -> list[str]:
    import regex

    return regex.findall(WORD, text.lower())


def hashed_words(text: str, hashes: WordHashes) -> np.ndarray:
    return hashes.array(words_in(text))


def split_texts(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, a digest of the word sequence (null without words), and the words as 32-bit hashes."""
    def split(batches):
        hashes = word_hashes()
        for batch in in_parts(batches):
            found = [hashed_words(text, hashes) for text in texts(batch["text"])]
            yield {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
                   "digest": [xxhash.xxh3_128_digest(words.tobytes()) if len(words) else None for words in found],
                   "words": [words.astype("<u4").tobytes() for words in found]}

    return map_batches(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"),
                       "doc_id long, text_hash long, digest binary, words binary", split)


def unpacked_words(value: bytes) -> np.ndarray:
    return np.frombuffer(value, "<u4").astype(np.uint64)


def word_rarity(split: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequency by hashed word, over all documents."""
    def count(batches):
        total, n = np.zeros(WORD_PLACES + 1, np.int64), 0
        for batch in batches:
            for value in batch["words"].to_pylist():
                total[np.unique(np.frombuffer(value, "<u4") & np.uint32(WORD_PLACES - 1))] += 1
                n += 1
        total[WORD_PLACES] = n
        used = np.flatnonzero(total)
        yield {"place": used, "n": total[used]}

    counts = map_batches(split.select("words"), "place int, n long", count).groupBy("place").agg(F.sum("n").alias("n"))
    table = counts.toArrow()  # WORD_PLACES + 1 rows at most
    frequency = np.zeros(WORD_PLACES + 1)
    frequency[table["place"].to_numpy()] = table["n"].to_numpy()
    return (np.log((frequency[WORD_PLACES] + 1) / (frequency[:WORD_PLACES] + 1)) + 1).astype(np.float32)


def weighted_shingles(words: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of a sequence of word hashes, with their weights.

    One to four words are one shingle.
    """
    size = min(SHINGLE, len(words))
    count = len(words) - size + 1
    codes, rare = np.zeros(count, np.uint64), np.zeros(count, np.float32)
    weights = rarity[(words & np.uint64(WORD_PLACES - 1)).astype(np.int64)]
    for i in range(size):
        codes = codes * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
        rare += weights[i:i + count]
    shingles, first, times = np.unique(mix64(codes), return_index=True, return_counts=True)
    return shingles, times.astype(np.float32) * rare[first] / size


class Sampler:
    """Improved consistent weighted sampling: BANDS x ROWS samples of a weighted set."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.r = rng.gamma(2, 1, DRAWS).astype(np.float32)
        self.beta = rng.random(DRAWS, np.float32)
        self.log_c = np.log(rng.gamma(2, 1, DRAWS)).astype(np.float32)
        self.inverse = 1 / self.r
        self.turns = rng.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)

    def bands(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One key per band; equal sets have equal keys. ``shingles`` are sorted, so ties go to the smaller."""
        samples = len(self.turns)
        best = np.full(samples, np.inf, np.float32)
        chosen = np.zeros(samples, np.uint64)
        logs = np.log(weights)
        for at in range(0, len(shingles), 1024):
            part, log = shingles[at:at + 1024], logs[at:at + 1024]
            draw = ((part[None, :] * self.turns[:, None]) >> np.uint64(49)).astype(np.int32)
            r, beta = self.r[draw], self.beta[draw]
            step = np.floor(log[None, :] * self.inverse[draw] + beta)
            value = self.log_c[draw] - r * (step - beta + 1)
            least = value.argmin(1)
            found = value[np.arange(samples), least]
            better = found < best
            best = np.where(better, found, best)
            code = mix64(part[least] + step[np.arange(samples), least].astype(np.int64).view(np.uint64))
            chosen = np.where(better, code, chosen)
        keys = np.zeros(BANDS, np.uint64)
        for row in chosen.reshape(BANDS, ROWS).T:
            keys = mix64(keys * np.uint64(31) + row)
        return mix64(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def signatures(split: DataFrame, rarity: np.ndarray) -> DataFrame:
    """The digest and the band keys of every text with words."""
    def sign(batches):
        sampler = Sampler()
        for batch in batches:
            known = {}
            for digest, words in zip(batch["digest"].to_pylist(), batch["words"].to_pylist()):
                if digest not in known:
                    known[digest] = sampler.bands(*weighted_shingles(unpacked_words(words), rarity))
            yield {"digest": list(known), "bands": list(known.values())}

    return map_batches(split.where("digest is not null").select("digest", "words"), "digest binary, bands array<long>", sign)


def shingle_table(split: DataFrame, wanted: DataFrame, rarity: np.ndarray) -> DataFrame:
    """digest and weighted shingles of each wanted text; ``wanted`` has a digest and one doc_id with that text."""
    def describe(batches):
        for batch in in_parts(batches, "words"):
            sets = [weighted_shingles(unpacked_words(words), rarity) for words in batch["words"].to_pylist()]
            yield {"digest": batch["digest"], "shingles": [
                (shingles >> np.uint64(32)).astype("<u4").tobytes() + weights.astype("<f4").tobytes() for shingles, weights in sets]}

    same = split["doc_id"].eqNullSafe(wanted["doc_id"]) & (split["digest"] == wanted["digest"])
    return map_batches(split.join(wanted, same, "left_semi").select("digest", "words"),
                       "digest binary, shingles binary", describe).dropDuplicates(["digest"])


def unpacked(value: bytes) -> tuple[np.ndarray, np.ndarray]:
    half = len(value) // 2
    return np.frombuffer(value[:half], "<u4"), np.frombuffer(value[half:], "<f4")


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Shared weight over total weight of two weighted sets with sorted members."""
    _, i, j = np.intersect1d(a[0], b[0], return_indices=True)
    shared = float(np.minimum(a[1][i], b[1][j]).sum())
    return shared / (float(a[1].sum()) + float(b[1].sum()) - shared)


def compared(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The pairs (digest, hub) with their weighted Jaccard similarity."""
    def compare(batches):
        recent: OrderedDict = OrderedDict()
        for batch in batches:
            similarity = []
            for hub, mine, theirs in zip(*(batch[c].to_pylist() for c in ("hub", "shingles", "hub_shingles"))):
                if hub not in recent:
                    recent[hub] = unpacked(theirs)
                    if len(recent) > 64:
                        recent.popitem(last=False)
                similarity.append(weighted_jaccard(unpacked(mine), recent[hub]))
            yield {"digest": batch["digest"], "hub": batch["hub"], "similarity": similarity}

    hubs = shingles.select(F.col("digest").alias("hub"), F.col("shingles").alias("hub_shingles"))
    return map_batches(pairs.join(shingles, "digest").join(hubs, "hub").select("digest", "hub", "shingles", "hub_shingles"),
                       "digest binary, hub binary, similarity double", compare)


def connected(links: DataFrame) -> DataFrame:
    """Groups of linked digests: (digest, root), where a group's root is its smallest digest.

    Every digest points to the smallest one it knows of. Each round lets linked
    ones share their pointers and then follows pointers of pointers, until
    nothing changes; rounds grow with the logarithm of the longest chain.
    """
    both = links.select(F.col("digest").alias("a"), F.col("hub").alias("b"))
    both = stored(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root")), "roots")
    while True:
        seen = both.join(roots.withColumnRenamed("a", "b"), "b").select("a", "root")
        # Whoever was pointed to hears of better roots too.
        offered = seen.join(roots.select("a", F.col("root").alias("old")), "a").select(F.col("old").alias("a"), "root")
        least = roots.unionByName(seen).unionByName(offered).groupBy("a").agg(F.min("root").alias("root"))
        jumped = least.join(least.select(F.col("a").alias("root"), F.col("root").alias("next")), "root", "left")
        new = stored(jumped.select("a", F.coalesce("next", "root").alias("root")), "roots")
        changed = new.join(roots.withColumnRenamed("root", "old"), "a").where("root != old").limit(1).count()
        roots = new
        if not changed:
            return roots.withColumnRenamed("a", "digest")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Each text with the best connected text of every band it shares: (key, digest, hub)."""
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = members.join(sizes, "key")
    degrees = members.groupBy("digest").agg(F.sum("size").alias("degree"))
    ranked = members.join(degrees, "digest")
    hubs = ranked.groupBy("key").agg(F.max(F.struct("degree", "digest"))["digest"].alias("hub"))
    return members.join(hubs, "key").select("key", "digest", "hub")


def block_links(table: pa.Table, threshold: float) -> pa.Table:
    """Links between the left and the right texts of a block, as many as join all groups that are near there."""
    left, right = (table.filter(pc.equal(table["left"], side)) for side in (True, False))
    out = {"digest": [], "hub": []}
    if len(left) and len(right):
        names = right["digest"].to_pylist()
        sets = [unpacked(value) for value in right["shingles"].to_pylist()]
        owner = np.repeat(np.arange(len(sets)), [len(s[0]) for s in sets])
        codes, weights = (np.concatenate([s[i] for s in sets]) for i in range(2))
        totals = np.bincount(owner, weights, len(sets))
        order = np.argsort(codes, kind="stable")
        codes, weights, owner = codes[order], weights[order], owner[order]
        known: dict = {}
        group = np.array([known.setdefault(root, len(known)) for root in right["root"].to_pylist()])
        for digest, root, value in zip(*(left[c].to_pylist() for c in ("digest", "root", "shingles"))):
            own, weight = unpacked(value)
            first, last = np.searchsorted(codes, own), np.searchsorted(codes, own, side="right")
            times = last - first
            at = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
            shared = np.bincount(owner[at], np.minimum(weights[at], np.repeat(weight, times)), len(sets))
            near = shared >= threshold * (totals + weight.sum(dtype=np.float64) - shared)
            mine = known.setdefault(root, len(known))
            found = np.flatnonzero(near & (group != mine))
            others, one = np.unique(group[found], return_index=True)
            for i in found[one]:
                out["digest"].append(digest)
                out["hub"].append(names[i])
            if len(others):
                group[np.isin(group, others)] = mine
                known = {r: mine if g in others else g for r, g in known.items()}
    return pa.table({name: pa.array(values, pa.binary()) for name, values in out.items()})


def links_in_blocks(sides: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """Links (digest, hub) between the left and the right texts of each job: (job, left, digest, root).

    Both sides are cut into blocks by hash, and every left block meets every
    right one in a task of its own, so no task grows with the size of a job.
    """
    sizes = sides.groupBy("job").agg(*(F.ceil(F.count(F.when(F.col("left") == side, 1)) / BLOCK).cast("int").alias(name)
                                       for name, side in (("lefts", True), ("rights", False)))).where("lefts > 0 and rights > 0")
    own = F.pmod(F.xxhash64("digest"), F.when(F.col("left"), F.col("lefts")).otherwise(F.col("rights"))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.when(F.col("left"), F.col("rights")).otherwise(F.col("lefts")) - 1))
    cells = sides.join(sizes, "job").select("job", "left", "digest", "root", own.alias("own"), other.alias("other"))
    cells = cells.select("job", "left", "digest", "root", F.when(F.col("left"), F.col("own")).otherwise(F.col("other")).alias("row"),
                         F.when(F.col("left"), F.col("other")).otherwise(F.col("own")).alias("column"))
    return cells.join(shingles, "digest").groupBy("job", "row", "column").applyInArrow(
        lambda table: block_links(table, threshold), "digest binary, hub binary")


def open_comparisons(scored: DataFrame, left_over: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """What hubs leave undecided, as jobs for :func:`links_in_blocks`.

    One minus the similarity is a distance. A text that isn't near to a hub can
    therefore only be near to the hub's copies if its own distance to the hub is
    at most twice the limit; such texts are compared with those copies. Texts that
    no hub of their band took (``left_over``: key, digest) are compared among
    themselves. Texts that are in one group already need neither.
    """
    reach = 1 - threshold + ROUNDING

    def rooted(rows: DataFrame, name: str) -> DataFrame:
        known = roots.select(F.col("digest").alias(name), F.col("root").alias(f"{name}_root"))
        return rows.join(known, name, "left").withColumn(f"{name}_root", F.coalesce(f"{name}_root", name))

    border = rooted(rooted(scored.where((F.col("similarity") < threshold) & (F.col("similarity") >= threshold - reach)), "digest"), "hub")
    border = border.where("digest_root != hub_root")
    limits = border.groupBy("hub").agg((F.max("similarity") + reach).alias("most"))
    copies = rooted(scored.where(F.col("similarity") >= threshold).join(limits, "hub").where("similarity <= most"), "digest")
    jobs = [rows.select(F.col("hub").alias("job"), F.lit(left).alias("left"), "digest", F.col("digest_root").alias("root"))
            for rows, left in ((border, True), (copies, False))]
    apart = rooted(left_over, "digest")
    several = apart.groupBy("key").agg(F.min("digest_root").alias("a"), F.max("digest_root").alias("b")).where("a != b")
    apart = apart.join(several, "key").select(F.col("key").cast("string").cast("binary").alias("job"), "digest", F.col("digest_root").alias("root"))
    jobs += [apart.select("job", F.lit(left).alias("left"), "digest", "root") for left in (True, False)]
    return jobs[0].unionByName(jobs[1]).unionByName(jobs[2]).unionByName(jobs[3]).distinct()


def near_copies(docs: DataFrame, threshold: float = 0.8, rounds: int = 2) -> DataFrame:
    """Every document with its group: doc_id, text_hash, class_id (the group's smallest doc_id), and ``first``.

    Texts with the same words are one text from the start. Others are linked
    where their weighted Jaccard similarity is ``threshold`` or more. In each
    of the first ``rounds`` the texts of a band are compared with its most
    connected text, and those that weren't similar go on among themselves; every
    pair of a band that this doesn't decide is compared afterwards. ``first`` marks the row
    that stands for its group (several, where a row is repeated as a whole).
    Null, empty and wordless texts are groups of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    split = stored(split_texts(docs), "words")
    rarity = word_rarity(split)
    signed = split.select("doc_id", "text_hash", "digest")
    different = signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    members = stored(signatures(split, rarity), "signatures").select("digest", F.explode("bands").alias("key")).distinct()
    pairs = stored(candidate_pairs(members), "candidates")
    wanted = different.join(pairs.select("digest").distinct(), "digest")
    shingles = stored(shingle_table(split, wanted, rarity), "shingles")
    scored = None
    for _ in range(rounds):
        apart = pairs.where("digest != hub")
        found = stored(compared(apart.select("digest", "hub").distinct(), shingles), "near-pairs")
        scored = found if scored is None else scored.unionByName(found)
        near = found.where(F.col("similarity") >= threshold)
        left_over = apart.join(near, ["digest", "hub"], "left_anti").select("digest", "key")
        pairs = stored(candidate_pairs(left_over), "candidates")
    groups = connected(scored.where(F.col("similarity") >= threshold).select("digest", "hub"))
    jobs = stored(open_comparisons(scored, pairs.select("key", "digest"), groups, threshold), "open-comparisons")
    links = stored(links_in_blocks(jobs, shingles, threshold), "links")
    if not links.isEmpty():
        groups = connected(links.unionByName(groups.select("digest", F.col("root").alias("hub"))))
    classes = different.join(groups, "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    smallest = classes.groupBy("root").agg(F.min(F.struct("doc_id", "digest")).alias("least"))
    classes = classes.join(smallest, "root").select(
        "digest", F.col("least.doc_id").alias("class_id"), (F.col("digest") == F.col("least.digest")).alias("leads"))
    return signed.select("doc_id", "text_hash", "digest").join(classes, "digest", "left").select(
        "doc_id", "text_hash", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(F.col("digest").isNull(), True).otherwise(
            F.col("leads") & F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("first"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row left of each group of near copies, in all their columns."""
    rows = stored(near_copies(docs).groupBy("doc_id", "text_hash").agg(
        F.max("first").alias("first"), F.count(F.lit(1)).alias("n")), "kept-rows")
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"),
                        F.xxhash64(F.col("text").cast("string")).alias("hash"))

    def matches(chosen: DataFrame):
        return whole["id"].eqNullSafe(chosen["doc_id"]) & (whole["hash"] == chosen["text_hash"])

    others = rows.where(~F.col("first") | (F.col("n") > 1))
    kept = whole.join(others, matches(others), "left_anti")
    repeated = rows.where(F.col("first") & (F.col("n") > 1))
    if not repeated.isEmpty():
        once = whole.join(repeated, matches(repeated), "left_semi").dropDuplicates(["id", "hash"])
        kept = kept.unionByName(once)
    return kept.select("row.*")
