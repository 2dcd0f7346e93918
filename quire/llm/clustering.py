"""Clustering vectors around centroids with dictionaries of subvectors.

Vectors are cut into blocks of a few dimensions.  In coarse integer vectors a
block takes few different values, so a chunk of vectors is stored as one
dictionary of distinct subvectors for each block and a code for each vector.
Nothing is lost.  A round computes the squared distance of each dictionary
entry to each centroid once.  A vector's distances are then sums over its
codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.scratch import stored
from quire.session import ship_package
from quire.sources.tables import read_table

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
#: Dimensions of one block; few enough that subvectors repeat within a chunk.
BLOCK = 2
#: Vectors that share dictionaries, and that one task holds at a time.
CHUNK_ROWS = 16_384
#: Components stay below this, so that distances of vectors up to 64 long are exact in 64 bits.
LIMIT = 1 << 27


def coarse(vector: Column, scale: int = 64) -> Column:
    """Each component times ``scale``, rounded down to an integer."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column, dimensions: int = DIMENSIONS, scale: int = 64) -> Column:
    """True for vectors of the right length whose components are all there, finite and not absurdly large."""
    return (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) < LIMIT / scale), F.lit(False)))


def encode(vectors: np.ndarray, block: int = BLOCK) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct subvectors of each block and, for each vector, their codes."""
    dictionaries, codes = [], []
    for at in range(0, vectors.shape[1], block):
        part = np.ascontiguousarray(vectors[:, at:at + block])
        # Whole subvectors compare as single values.
        distinct, code = np.unique(part.view([("", part.dtype)] * part.shape[1]).ravel(), return_inverse=True)
        dictionaries.append(distinct.view(part.dtype).reshape(-1, part.shape[1]))
        codes.append(code.astype(np.int32))
    return dictionaries, np.stack(codes)


def decode(dictionaries: list[np.ndarray], codes: np.ndarray) -> np.ndarray:
    """The vectors again."""
    return np.concatenate([d[c] for d, c in zip(dictionaries, codes)], axis=1)


def nearest(dictionaries: list[np.ndarray], codes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first one of equals, and its squared distance."""
    total = np.zeros((codes.shape[1], len(centroids)), np.int64)
    at = 0
    for subvectors, code in zip(dictionaries, codes):
        own = centroids[:, at:at + subvectors.shape[1]]
        total += ((subvectors[:, None, :] - own) ** 2).sum(axis=2)[code]
        at += subvectors.shape[1]
    best = total.argmin(axis=1)
    return best, total[np.arange(len(best)), best]


def cluster_sums(dictionaries: list[np.ndarray], codes: np.ndarray, best: np.ndarray, clusters: int) -> np.ndarray:
    """For each cluster, how many vectors it has and their componentwise sums."""
    sums = [np.bincount(best, minlength=clusters)[:, None]]
    for subvectors, code in zip(dictionaries, codes):
        # Count how often a cluster uses each subvector; the entries are multiplied once, not for each vector.
        used = np.bincount(best * len(subvectors) + code, minlength=clusters * len(subvectors))
        sums.append(used.reshape(clusters, -1) @ subvectors)
    return np.concatenate(sums, axis=1)


def _write_chunks(vectors: DataFrame) -> DataFrame:
    """Store ``(vec_id, vector)`` as chunks of codes with their dictionaries."""
    names = ["ids", "codes", "entries", "sizes"]

    def pack(ids: list[pa.Array], rows: list[np.ndarray]) -> pa.RecordBatch:
        dictionaries, codes = encode(np.concatenate(rows))
        entries = b"".join(d.tobytes() for d in dictionaries)
        return pa.RecordBatch.from_arrays(
            [pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(pa.int64())), pa.array([codes.tobytes()], pa.binary()),
             pa.array([entries], pa.binary()), pa.array([[len(d) for d in dictionaries]], pa.list_(pa.int32()))], names)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, held = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                piece = batch.slice(at, CHUNK_ROWS)
                if held and held + piece.num_rows > CHUNK_ROWS:
                    yield pack(ids, rows)
                    ids, rows, held = [], [], 0
                ids.append(piece.column("vec_id"))
                rows.append(piece.column("vector").flatten().to_numpy().reshape(piece.num_rows, -1))
                held += piece.num_rows
        if held:
            yield pack(ids, rows)

    return stored(vectors.mapInArrow(chunks, "ids array<long>, codes binary, entries binary, sizes array<int>"), "coded-vectors")


def _read_chunks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, list[np.ndarray], np.ndarray]]:
    """The ids, dictionaries and codes of each stored chunk."""
    for batch in batches:
        for ids, codes, entries, sizes in zip(*(batch.column(c) for c in ("ids", "codes", "entries", "sizes"))):
            values, at, dictionaries = np.frombuffer(entries.as_py(), np.int64), 0, []
            for block, size in enumerate(sizes.as_py()):
                width = min(BLOCK, dimensions - block * BLOCK)
                dictionaries.append(values[at:at + size * width].reshape(size, width))
                at += size * width
            yield ids.values, dictionaries, np.frombuffer(codes.as_py(), np.int32).reshape(len(dictionaries), -1)


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = 1) -> np.ndarray:
    """The vectors whose hashed ids come first; equal ids are taken in the order of their components."""
    by_hash = vectors.orderBy(F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id").cast("string")), 256), "vector")
    return np.array([r.vector for r in by_hash.limit(clusters).collect()], np.int64)


def cluster(vectors: DataFrame, dimensions: int = DIMENSIONS, clusters: int = CLUSTERS,
            rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` for every row of ``vectors(vec_id, vector)``, and the final centroids.

    ``vector`` holds integers.  Each round assigns all vectors and moves every
    centroid to the mean of its own, rounded down; one without vectors stays.
    Sums are exact, so the partitioning never changes a result.  Repeated rows
    count as often as they come.  With fewer vectors than clusters there are
    fewer clusters, and an empty table has none.  Only the centroids and their
    sums pass through the driver.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long"), "vector")
    centroids = first_centroids(vectors, clusters)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    coded, k = _write_chunks(vectors), len(centroids)

    def add_up(now: np.ndarray):
        def one_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((k, 1 + dimensions), np.int64)
            for _, dictionaries, codes in _read_chunks(batches, dimensions):
                sums += cluster_sums(dictionaries, codes, nearest(dictionaries, codes, now)[0], k)
            cell = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(sums.ravel()[cell])], ["cell", "total"])
        return one_task

    for _ in range(rounds):
        sums = np.zeros(k * (1 + dimensions), np.int64)
        for r in coded.mapInArrow(add_up(centroids), "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect():
            sums[r.cell] = r.total
        sums = sums.reshape(k, -1)
        count = sums[:, :1]
        centroids = np.where(count > 0, sums[:, 1:] // np.maximum(count, 1), centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, dictionaries, codes in _read_chunks(batches, dimensions):
            best, distance = nearest(dictionaries, codes, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(best.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return coded.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every usable vector of ``embeddings``, with the inertia of the cluster and of all.

    Vectors of another length, or with a missing, non-finite or absurdly large component, are left out.
    """
    table = read_table(spark, data_dir, "embeddings").filter(usable(F.col("embedding")))
    assigned, centroids = cluster(table.select("vec_id", coarse(F.col("embedding")).alias("vector")))
    assigned = stored(assigned, "clustered")
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
         for i, c in enumerate(centroids)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each cluster.
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
