"""Nearest neighbours by inner product along shifted Hilbert curves.

Vectors are turned, shifted and cut to a few coordinates, and each of several
curves orders them by their Hilbert key. Every curve is range-partitioned in
Spark and numbered; a query looks at a window of the order around its own place
on each curve, and the windows' best are merged by exact inner product.

How wide windows must be depends on the data: neighbours in few effective
dimensions lie close on a curve, those in isotropic data don't. The number of
curves and the width are therefore fitted on a bounded sample of rows: the
cheapest choice that keeps the wanted recall there applies to the whole table.

Windows are searched from the query's own place outwards, in rings that get
``RING`` times wider. What lies further out only counts if it beats the best so
far, so few rows leave a ring however wide it is.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.shared import map_batches, shuffle_partitions, stored

#: Vectors of a curve that one task compares with queries, and queries that it takes, about.
BLOCK_ROWS = 4096
QUERY_ROWS = 16_384
#: How much further out each ring of a window goes than the one before.
RING = 8
#: Numbers of curves to choose from.
CURVES = (2, 4, 8)
#: More curves must save this share of the comparisons, as each holds a copy of the table.
WORTH = 0.25
#: What rounding may change in a score, relative to its size.
ROUNDING = 1e-9
#: Pairs that are scored exactly at once.
PAIRS = 100_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve of integer cells (rows x dimensions, ``bits`` each; at most 63 bits in all)."""
    x = cells.T.astype(np.int64).copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the turns and mirrorings of each level
        low = q - 1
        for i in range(len(x)):
            mirrored = (x[i] & q) > 0
            swap = np.where(mirrored, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(mirrored, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):  # Gray code
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = top
    while q > 1:
        flip ^= np.where((x[-1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> bit) & 1)
    return key


class Curves(NamedTuple):
    """Shifted and turned curves: a projection (dimensions x axes) and a cell grid for each."""

    projections: list[np.ndarray]
    lows: list[np.ndarray]
    widths: list[np.ndarray]
    bits: int

    def keys(self, vectors: np.ndarray) -> list[np.ndarray]:
        out = []
        for turn, low, width in zip(self.projections, self.lows, self.widths):
            cells = np.clip((vectors @ turn - low) / width, 0, (1 << self.bits) - 1)
            out.append(hilbert_keys(cells.astype(np.int64), self.bits))
        return out


def fit_curves(sample: np.ndarray, count: int, axes: int, bits: int, seed: int) -> Curves:
    rng = np.random.default_rng(seed)
    axes = min(axes, sample.shape[1], 60 // bits)
    _, _, main = np.linalg.svd(sample - sample.mean(0), full_matrices=False)
    projections, lows, widths = [], [], []
    for _ in range(count):
        # Each curve sees a random mixture of the principal directions, leading ones more often.
        weights = rng.standard_normal((len(main), axes)) / np.sqrt(1 + np.arange(len(main)))[:, None]
        turn, _ = np.linalg.qr(main.T @ weights)
        seen = sample @ turn
        low, high = np.quantile(seen, [0.001, 0.999], axis=0)
        width = np.maximum(high - low, 1e-9) * 1.5 / (1 << bits)
        projections.append(turn)
        lows.append(low - rng.uniform(0, 0.5, turn.shape[1]) * (high - low + 1e-9))  # the shift
        widths.append(width)
    return Curves(projections, lows, widths, bits)


class Plan(NamedTuple):
    """Curves and how far a window goes to either side, as a share of the order."""

    curves: Curves
    share: float


def fit_windows(sample: np.ndarray, k: int, recall: float, axes: int, bits: int, seed: int, queries: int = 500) -> Plan:
    """The curves and windows with the fewest comparisons that hold ``recall`` of the true neighbours in the sample."""
    n = len(sample)
    if n <= k + 1:
        return Plan(fit_curves(sample, CURVES[0], axes, bits, seed), 1.0)
    asked = np.linspace(0, n - 1, min(queries, n)).astype(int)
    scores = sample[asked] @ sample.T
    scores[np.arange(len(asked)), asked] = -np.inf
    nearest = np.argpartition(-scores, k, axis=1)[:, :k]
    best, least = None, np.inf
    for count in CURVES:
        curves = fit_curves(sample, count, axes, bits, seed)
        away = np.full(nearest.shape, n)
        for keys in curves.keys(sample):
            place = np.empty(n, np.int64)
            place[np.argsort(keys, kind="stable")] = np.arange(n)
            away = np.minimum(away, np.abs(place[nearest] - place[asked][:, None]))
        share = float(np.quantile(away, recall) + 1) / n
        compared = count * (2 * share - share * share)  # windows end where the order does
        if compared < (1 - WORTH) * least:
            best, least = Plan(curves, share), compared
    return best


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """Rows with their place (``pos``, from 0) in the global order of the given columns.

    Range partitions are sorted on their own and stored; only their row counts
    are added up.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order)
    local = F.monotonically_increasing_id()
    placed = stored(ranged.withColumn("part", F.shiftright(local, 33).cast("int"))
                    .withColumn("row", local.bitwiseAND((1 << 33) - 1)), "ordered")
    counts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))  # one row per partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return placed.join(F.broadcast(starts), "part").withColumn("pos", F.col("start") + F.col("row")).drop(
        "part", "row", "start")


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products row by row, summed in the order of the components, so that equal pairs score alike anywhere."""
    return np.cumsum(a * b, axis=1)[:, -1] if len(a) else np.empty(0)


def best_of_blocks(k: int):
    """Scores each block's queries against its vectors; keeps the k best of each query that reach its ``least``."""

    def score(table: pa.Table) -> pa.Table:
        vectors = np.stack([np.frombuffer(v, "<f8") for v in table["vector"].to_pylist()])
        ids, least = table["vec_id"].to_numpy(), table["least"].to_numpy()
        is_query = ~np.isnan(least)
        rows, asked = vectors[~is_query], vectors[is_query]
        row_ids, query_ids, least = ids[~is_query], ids[is_query], least[is_query]
        found = {"query_id": [], "vec_id": [], "score": []}
        for at in range(0, len(asked) if len(rows) else 0, 512):
            scores = asked[at:at + 512] @ rows.T
            scores[query_ids[at:at + 512, None] == row_ids[None, :]] = -np.inf
            keep = min(k, len(rows))
            limit = np.maximum(-np.partition(-scores, keep - 1, axis=1)[:, keep - 1], least[at:at + 512])
            # A last digit may differ from the exact score, so all that come close are scored exactly.
            limit = np.where(np.isfinite(limit), limit - ROUNDING * np.maximum(1, np.abs(limit)), limit)
            q, r = np.nonzero((scores >= limit[:, None]) & np.isfinite(scores))
            parts = [slice(i, i + PAIRS) for i in range(0, len(q), PAIRS)]
            exact = np.concatenate([exact_scores(asked[at + q[p]], rows[r[p]]) for p in parts] or [np.empty(0)])
            order = np.lexsort((row_ids[r], -exact, q))
            order = order[np.arange(len(q)) - np.searchsorted(q, q[order]) < k]
            order = order[exact[order] >= least[at + q[order]]]
            found["query_id"].append(query_ids[at + q[order]])
            found["vec_id"].append(row_ids[r[order]])
            found["score"].append(exact[order])
        return pa.table({c: pa.array(np.concatenate(v) if v else np.empty(0), pa.float64() if c == "score" else pa.int64())
                         for c, v in found.items()})

    return score


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best of each query, each vector once."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def search_windows(ordered: DataFrame, total: int, reach: int, is_query, k: int) -> DataFrame:
    """Query rows against all vectors up to ``reach`` places away on a curve: query_id, vec_id, score, rank."""
    block = lambda pos: F.floor(pos / BLOCK_ROWS)
    queries = ordered.where(is_query(F.col("vec_id")))
    chunks = -(-queries.select("vec_id").distinct().count() // QUERY_ROWS) or 1
    vectors = ordered.select("curve", block(F.col("pos")).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"),
                             "vec_id", "vector", F.lit(float("nan")).alias("least"))
    first = block(F.greatest(F.col("pos") - reach, F.lit(0)))
    last = block(F.least(F.col("pos") + reach, F.lit(total - 1)))
    best, inner, outer = None, -1, 0
    while inner * BLOCK_ROWS < reach:
        ring = F.filter(F.sequence(first, last), lambda b: (F.abs(b - block(F.col("pos"))) > inner) & (F.abs(b - block(F.col("pos"))) <= outer))
        asked = queries.select("curve", F.explode(ring).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int").alias("chunk"),
                               "vec_id", "vector")
        least = F.lit(float("-inf"))
        if best is not None:
            full = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("known"))
            asked, least = asked.join(full, "vec_id", "left"), F.coalesce("known", least)
        asked = asked.select("curve", "block", "chunk", "vec_id", "vector", least.alias("least"))
        found = vectors.unionByName(asked).groupBy("curve", "block", "chunk").applyInArrow(
            best_of_blocks(k), "query_id long, vec_id long, score double")
        if best is not None:
            found = found.unionByName(best.select("query_id", "vec_id", "score"))
        best = stored(ranked(found, k), "nearest")
        inner, outer = outer, max(outer, 1) * RING
    return best


def nearest(vectors: DataFrame, is_query, k: int = 20, recall: float = 0.97, axes: int = 10,
            bits: int = 6, sample_rows: int = 20_000, seed: int = 7) -> DataFrame:
    """The k rows of largest inner product for every query row.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on
    vec_id. Vectors that are null, zero, of another length than most, or hold
    null or non-finite components take no part; of rows that repeat a vec_id
    one counts. Ties go to the smaller vec_id. Curves and window width are
    fitted on at most ``sample_rows`` rows. Returns query_id, rank (from 1),
    vec_id and score; nothing for an empty table.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(
        "embedding", lambda v: v != 0)
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .where(F.col("vec_id").isNotNull() & usable).groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    rows = stored(rows, "vectors")
    size = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, rank int, vec_id long, score double"
    if size is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("embedding") == size["size"])
    longest = rows.agg(F.max(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v * v))).first()[0]

    taken = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()
    sample = np.stack(taken["embedding"].to_numpy())

    def lifted(x: np.ndarray) -> np.ndarray:
        """One more coordinate makes all vectors equally long, so that near means a large inner product."""
        return np.hstack([x, np.sqrt(np.maximum(longest - (x * x).sum(1), 0))[:, None]])

    fitted, share = fit_windows(lifted(sample), k, recall, axes, bits, seed)

    def place(batches):
        for batch in batches:
            x = np.stack(batch["embedding"].to_numpy(zero_copy_only=False))
            ids, packed = batch["vec_id"].to_numpy(), [v.astype("<f8").tobytes() for v in x]
            for curve, keys in enumerate(fitted.keys(lifted(x))):
                yield {"curve": np.full(len(ids), curve), "key": keys, "vec_id": ids, "vector": packed}

    keyed = map_batches(rows, "curve int, key long, vec_id long, vector binary", place)
    ordered = numbered(keyed, "curve", "key", "vec_id")
    # Every curve holds all rows, so places modulo the row count are places on a curve.
    total = rows.count()
    reach = min(total, int(np.ceil(share * total)) + k)
    ordered = ordered.withColumn("pos", F.col("pos") % total)
    return search_windows(ordered, total, reach, is_query, k).select("query_id", "rank", "vec_id", "score")
