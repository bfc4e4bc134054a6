"""Approximate nearest neighbours by inner product, with learned partitions.

The neighbour graph of a sample is cut into balanced parts with few edges between them. A small
neural network learns which part a vector's neighbours lie in. It assigns every vector to its most
probable partition, and sends a query to as many of its most probable partitions as the sample shows
are needed for the wanted recall. There all vectors are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.llm.common import read_table, written

SAMPLE = 12_000          # vectors that the index is fitted on
GRAPH_NEIGHBOURS = 20
RECALL = 0.97            # wanted on the sample; the full table is denser, which helps
BLOCK = 4_096            # vectors, or queries, of a partition that one task compares


def _nearest(vectors: np.ndarray, count: int) -> np.ndarray:
    """Rows of the ``count`` largest inner products of each row, itself excluded."""
    found = []
    for start in range(0, len(vectors), 200):
        scores = vectors[start:start + 200] @ vectors.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        found.append(np.argpartition(scores, -count, axis=1)[:, -count:].copy())  # a view would keep the block
    return np.concatenate(found)


def _balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, passes: int = 15) -> np.ndarray:
    """Cut the graph into parts of equal size: median splits first, then moves that keep edges inside."""
    count = len(vectors)
    part = np.zeros(count, int)
    groups = [np.arange(count)]
    while len(groups) < parts:
        groups.sort(key=len)
        rows = groups.pop()
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        order = np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable")
        groups += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    for number, rows in enumerate(groups):
        part[rows] = number
    room = int(np.ceil(1.1 * count / parts))
    for _ in range(passes):
        links = np.zeros((count, parts))
        np.add.at(links, (np.repeat(np.arange(count), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(links, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        best = links.argmax(axis=1)
        gain = links[np.arange(count), best] - links[np.arange(count), part]
        sizes = np.bincount(part, minlength=parts)
        for row in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            if sizes[best[row]] < room:
                sizes[part[row]] -= 1
                sizes[best[row]] += 1
                part[row] = best[row]
    return part


class Router:
    """A network with one hidden layer that gives the probability of each partition."""

    def __init__(self, vectors: np.ndarray, shares: np.ndarray, hidden: int = 128, epochs: int = 15, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.centre, self.scale = vectors.mean(axis=0), vectors.std(axis=0) + 1e-9
        sizes = [(vectors.shape[1], hidden), (hidden,), (hidden, shares.shape[1]), (shares.shape[1],)]
        self.weights = [draw.normal(size=size) / np.sqrt(size[0]) if len(size) == 2 else np.zeros(size) for size in sizes]
        moments = [(np.zeros(size), np.zeros(size)) for size in sizes]
        inputs, step = (vectors - self.centre) / self.scale, 0
        for _ in range(epochs):
            for rows in np.array_split(draw.permutation(len(inputs)), max(1, len(inputs) // 128)):
                step += 1
                layer, chances = self._forward(inputs[rows])
                error = (chances - shares[rows]) / len(rows)
                back = (error @ self.weights[2].T) * (layer > 0)
                slopes = [inputs[rows].T @ back, back.sum(axis=0), layer.T @ error, error.sum(axis=0)]
                for weight, (mean, square), slope in zip(self.weights, moments, slopes):  # Adam
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    weight -= 0.002 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        layer = np.maximum(inputs @ self.weights[0] + self.weights[1], 0)
        logits = layer @ self.weights[2] + self.weights[3]
        chances = np.exp(logits - logits.max(axis=1, keepdims=True))
        return layer, chances / chances.sum(axis=1, keepdims=True)

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        """Probability of each partition for each vector."""
        return self._forward((vectors - self.centre) / self.scale)[1]


class Index:
    """A router, and the probability that a query's partitions must hold together."""

    def __init__(self, sample: np.ndarray, parts: int):
        self.parts = parts if len(sample) > 4 * GRAPH_NEIGHBOURS else 1
        if self.parts == 1:
            return
        graph = _nearest(sample, GRAPH_NEIGHBOURS)
        part = _balanced_parts(sample, graph, parts)
        self.router = Router(sample, np.apply_along_axis(np.bincount, 1, part[graph], minlength=parts) / graph.shape[1])
        chances = self.router.chances(sample)
        homes = chances.argmax(axis=1)
        order = np.argsort(-chances, axis=1, kind="stable")
        place = np.argsort(order, axis=1)
        earlier = np.cumsum(np.take_along_axis(chances, order, axis=1), axis=1) - np.take_along_axis(chances, order, axis=1)
        # A neighbour is found if the partitions more probable than its own hold less than the coverage.
        needed = np.take_along_axis(earlier, np.take_along_axis(place, homes[graph], axis=1), axis=1)
        self.coverage = float(np.quantile(needed, RECALL)) + 1e-12

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """The partition that holds each vector."""
        return np.zeros(len(vectors), int) if self.parts == 1 else self.router.chances(vectors).argmax(axis=1)

    def probes(self, vectors: np.ndarray, held: np.ndarray, least: int) -> list[np.ndarray]:
        """The partitions to search for each query, most probable first.

        There are as many as the wanted recall takes, and more until they hold ``least`` rows;
        ``held`` has the rows of each partition.
        """
        if self.parts == 1:
            return [np.zeros(1, int)] * len(vectors)
        chances = self.router.chances(vectors)
        order = np.argsort(-chances, axis=1, kind="stable")
        ordered = np.take_along_axis(chances, order, axis=1)
        wanted = (np.cumsum(ordered, axis=1) - ordered < self.coverage) | (np.cumsum(held[order], axis=1) - held[order] < least)
        return [row[:count] for row, count in zip(order, wanted.sum(axis=1))]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float) if len(column) else np.zeros((0, 1))


def fit_index(vectors: DataFrame, count: int) -> Index:
    """Fit on about ``SAMPLE`` of the ``count`` distinct vectors, chosen by a hash."""
    share = F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / max(count, 1)) * (1 << 30))
    rows = vectors.where(share).select("vector").toPandas()["vector"]
    return Index(_matrix(rows), int(np.clip(np.sqrt(count) / 4, 8, 256)))


def nearest_neighbours(vectors: DataFrame, is_query, top: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``top`` rows of largest inner product for each row that satisfies the column ``is_query``.

    Returns query_id, rank from 1, the neighbour's id and the score in double precision; ties go to
    the smaller id, and a query is not its own neighbour. Vectors that are null, zero, of another
    length than most, or hold nulls or non-finite numbers take no part. Equal vectors are compared
    once: of each, only the ``top`` + 1 smallest ids can be neighbours. An empty table gives an empty result.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks")).where(usable)
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("vector") == (common["length"] if common else 0))
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = written(rows.select("id", "vector").withColumn("place", place).where(F.col("place") <= top + 1)
                       .groupBy("vector").agg(F.min("id").alias("first"), F.sort_array(F.collect_list("id")).alias("ids")),
                       "vectors")
    queries = rows.where("asks").select("id", "vector")
    index = vectors.sparkSession.sparkContext.broadcast(fit_index(distinct, distinct.count()))

    @F.pandas_udf("array<int>")
    def probes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = index.value.probes(_matrix(batch), sizes, top + 1)
            yield pd.Series([parts.astype("int32") for parts in found], dtype=object)

    @F.pandas_udf("int")
    def home(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(index.value.home(_matrix(batch)), dtype="int32")

    held = written(distinct.select("ids", "vector", F.xxhash64("vector").alias("hash"), home("vector").alias("part")), "partitions")
    sizes = np.zeros(index.value.parts, int)
    for row in held.groupBy("part").agg(F.sum(F.size("ids")).alias("rows")).collect():
        sizes[row["part"]] = row["rows"]
    # One query of each vector asks for all of its copies.
    askers = written(queries.groupBy("vector").agg(F.min("id").alias("asker")), "askers")
    asked = written(askers.select("asker", F.xxhash64("vector").alias("hash"), "vector",
                                  F.explode(probes("vector")).alias("part")), "queries")
    blocks = held.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("held_blocks")).join(
        asked.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("asked_blocks")), "part")
    blocks = F.broadcast(blocks)  # at most 256 partitions
    every = "explode(sequence(0L, {} - 1))"
    left = asked.join(blocks, "part").select("part", "asker", "vector", F.pmod("hash", "asked_blocks").alias("asked_block"),
                                             F.expr(every.format("held_blocks")).alias("held_block"))
    right = held.join(blocks, "part").select("part", "vector", "ids", F.pmod("hash", "held_blocks").alias("held_block"),
                                             F.expr(every.format("asked_blocks")).alias("asked_block"))

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"asker": [], "ids": [], "score": []})
        candidates, found = _matrix(held["vector"]), []
        for start in range(0, len(asked), 500):
            some = asked.iloc[start:start + 500]
            scores = _matrix(some["vector"]) @ candidates.T
            keep = min(top + 1, scores.shape[1])
            # Those that tie with the last one kept stay too: the smaller id decides later.
            least = np.partition(scores, -keep, axis=1)[:, -keep]
            row, column = np.nonzero(scores >= least[:, None])
            found.append(pd.DataFrame({"asker": some["asker"].to_numpy()[row], "ids": held["ids"].to_numpy()[column],
                                       "score": scores[row, column]}))
        return pd.concat(found)

    keys = ["part", "held_block", "asked_block"]
    id_kind = rows.schema["id"].dataType.simpleString()
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        compare, f"asker {id_kind}, ids array<{id_kind}>, score double")
    by_score = [F.desc("score"), F.asc("id")]
    best = near.select("asker", "score", F.explode("ids").alias("id")).withColumn(
        "place", F.row_number().over(Window.partitionBy("asker").orderBy(*by_score))).where(F.col("place") <= top + 1)
    lists = best.groupBy("asker").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("near")).join(
        askers, "asker")
    # Each query row takes its vector's list without itself.
    own = queries.withColumnRenamed("id", "query_id").join(lists, "vector").select("query_id", F.posexplode(F.slice(F.filter(
        "near", lambda one: one["id"] != F.col("query_id")), 1, top)).alias("rank", "one"))
    return own.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("one.id").alias(id_col), "one.score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
