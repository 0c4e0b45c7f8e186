"""Nearest neighbours by inner product through shifted space-filling curves.

Several random projections of the vectors, each shifted on its own, are put in
Hilbert order and range-partitioned, so near vectors tend to stand close together
on at least one curve.  A query is compared with the blocks around its place on
every curve; the merged windows give it a first answer and with it a score that
any better neighbour must reach.

Each block of the first curve also knows its centre and radius.  No vector in a
block can score more than the query's product with the centre plus its length
times the radius, so only blocks that could still hold a better neighbour are
searched after that.  This completes the answer, whatever the data look like: the
curves decide how much work it takes, not what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factloom.llm.storage import stored

NEIGHBOURS = 20
CURVES = 4
AXES = 10
BITS = 6
BLOCK_ROWS = 4096
QUERY_ROWS = 4096
QUERY_STEP = 20


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along a Hilbert curve of integer cells (rows of coordinates below ``2**bits``).

    From the top bit down, each coordinate either mirrors the lower bits of the
    first or swaps them with its own, which turns every sub-cube so that the curve
    runs on; a Gray code then orders the interleaved bits.
    """
    x = cells.astype(np.int64).copy()
    axes = x.shape[1]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(axes):
            mirrored = (x[:, axis] >> bit & 1).astype(bool)
            swapped = np.where(mirrored, 0, (x[:, 0] ^ x[:, axis]) & low)
            x[:, 0] ^= np.where(mirrored, low, swapped)
            x[:, axis] ^= swapped
    for axis in range(1, axes):
        x[:, axis] ^= x[:, axis - 1]
    turned = np.zeros(len(x), np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[:, -1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned[:, None]
    keys = np.zeros(len(x), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in range(axes):
            keys = keys << 1 | x[:, axis] >> bit & 1
    return keys


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows with an id whose vector is finite, complete and not zero."""
    vector = F.col("embedding").cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(F.col("vec_id").isNotNull() & ~bad & F.exists(vector, lambda x: x != 0))


def curve_blocks(vectors: DataFrame, curves: int, block_rows: int) -> DataFrame:
    """Every vector once per ``curve``, in consecutive ``block`` numbers of at most ``block_rows`` rows along it."""
    spread = vectors.agg(F.avg(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x) / F.size("vector"))).first()[0] or 1.0

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                matrix = np.stack(part["vector"].to_numpy()) / np.sqrt(spread)
                for curve in range(curves):
                    random = np.random.default_rng([size, curve])
                    axes = random.normal(size=(size, AXES)) / np.sqrt(size)
                    cells = (matrix @ axes + random.uniform(-0.5, 0.5, AXES) + 4) * 2**BITS / 8
                    yield part.assign(curve=curve, key=hilbert_keys(np.clip(cells, 0, 2**BITS - 1).astype(np.int64)))

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = 0
        for batch in batches:
            yield batch.drop(columns="key").assign(place=(TaskContext.get().partitionId() << 32) + (np.arange(len(batch)) + rows) // block_rows)
            rows += len(batch)

    keyed = vectors.mapInPandas(place, "vec_id long, vector array<double>, curve int, key long")
    ordered = keyed.repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id")
    placed = stored(ordered.mapInPandas(number, "vec_id long, vector array<double>, curve int, place long"), "curves")
    blocks = placed.select("curve", "place").distinct().withColumn("block", F.row_number().over(Window.partitionBy("curve").orderBy("place")))
    return placed.join(blocks, ["curve", "place"]).drop("place")


def _search(neighbours: int):
    """Best ``neighbours`` of one block for the queries sent to it; ``least`` is the score a query already has."""

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(block):
            block = block.sort_values("vec_id")
            ids = block["vec_id"].to_numpy()
            for size, part in queries.groupby(queries["vector"].map(len)):
                same = (block["vector"].map(len) == size).to_numpy()
                if not same.any():
                    continue
                matrix, own = np.stack(block["vector"].to_numpy()[same]), ids[same]
                for start in range(0, len(part), 512):
                    some = part.iloc[start : start + 512]
                    near = np.stack(some["vector"].to_numpy()) @ matrix.T
                    near[own[None, :] == some["query_id"].to_numpy()[:, None]] = -np.inf
                    slack = 1e-9 * np.abs(near, where=np.isfinite(near), out=np.zeros_like(near)).max(axis=1)
                    if len(own) > neighbours:
                        bound = np.partition(near, len(own) - neighbours, axis=1)[:, len(own) - neighbours]
                    else:
                        bound = np.full(len(some), -np.inf)
                    for row, query_id, vector, least, low, margin in zip(near, some["query_id"], some["vector"], some["least"], bound, slack, strict=True):
                        at = np.flatnonzero((row >= max(low, least) - margin) & (row > -np.inf))
                        scores = (matrix[at] * vector).sum(axis=1)
                        best = np.lexsort((own[at], -scores))[:neighbours]
                        found.append(pd.DataFrame({"query_id": query_id, "vec_id": own[at][best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def _ranked(found: DataFrame, neighbours: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)


def nearest_in_windows(queries: DataFrame, blocks: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Best neighbours of each query within its own and the adjoining block of every curve."""
    places = blocks.join(queries.select("vec_id"), "vec_id", "left_semi")
    sent = places.select(F.col("vec_id").alias("query_id"), "vector", "curve", F.explode(F.array(F.col("block") - 1, "block", F.col("block") + 1)).alias("block"), F.lit(float("-inf")).alias("least"))
    sent = sent.toDF(*sent.columns)
    found = sent.groupBy("curve", "block").cogroup(blocks.groupBy("curve", "block")).applyInPandas(_search(neighbours), "query_id long, vec_id long, score double")
    return _ranked(found.distinct(), neighbours)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, curves: int = CURVES, block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``neighbours`` vectors with the largest inner product for every query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` are the rows of it to
    search for.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties
    go to the smaller id and a query never finds itself.  NULL, zero and non-finite
    vectors take no part; vectors of another length than the query's are no
    candidates; rows repeating an id count once.  A block meets the queries in chunks
    of about ``query_rows``, so no task holds more of them, however many there are.
    """
    usable = stored(usable_vectors(vectors).dropDuplicates(["vec_id"]), "vectors")
    asked = usable_vectors(queries).dropDuplicates(["vec_id"])
    blocks = stored(curve_blocks(usable, curves, block_rows), "blocks")
    first = nearest_in_windows(asked, blocks, neighbours)
    least = first.groupBy("query_id").agg(F.when(F.count("*") >= neighbours, F.min("score")).otherwise(float("-inf")).alias("least"))
    asked = stored(asked.withColumnRenamed("vec_id", "query_id").join(least, "query_id", "left").fillna(float("-inf"), ["least"]), "queries")

    def extent(block: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for size, part in block.groupby(block["vector"].map(len)):
            matrix = np.stack(part["vector"].to_numpy())
            centre = matrix.mean(axis=0)
            rows.append({"block": block["block"].iloc[0], "size": size, "centre": centre, "radius": np.sqrt(((matrix - centre) ** 2).sum(axis=1).max())})
        return pd.DataFrame(rows)

    first_curve = blocks.where("curve = 0")
    extents = first_curve.groupBy("block").applyInPandas(extent, "block int, size int, centre array<double>, radius double")
    product = F.aggregate(F.zip_with("vector", "centre", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    reachable = (product + length * F.col("radius")) * (1 + 1e-9) + 1e-9 >= F.col("least")
    chunk = F.pmod(F.xxhash64("query_id"), F.lit(-(-asked.count() // query_rows) or 1))
    reached = stored(asked.join(stored(extents, "extents"), F.size("vector") == F.col("size")).where(reachable).select("query_id", "block", chunk.alias("chunk")), "reached")
    sent = reached.join(asked, "query_id").select("query_id", "vector", "least", "block", "chunk")
    sent = sent.toDF(*sent.columns)
    searched = first_curve.join(reached.select("block", "chunk").distinct(), "block")
    found = sent.groupBy("block", "chunk").cogroup(searched.groupBy("block", "chunk")).applyInPandas(_search(neighbours), "query_id long, vec_id long, score double")
    return _ranked(found, neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
