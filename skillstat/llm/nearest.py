"""Exact search for the vectors with the highest inner product, by an impact-ordered index.

Components are whole numbers, so each is an impact.  Every block of vectors is
indexed by dimension and by bands of impact.  Queries read the bands from the
largest impacts down and add up scores; the length of what is unread of each
vector bounds what its score can still gain or lose.  A query is settled once
few vectors can reach its best scores: the bound proves that no other can, and
those few are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table

BLOCK_VECTORS = 8192     # vectors indexed together
BLOCK_QUERIES = 4096     # queries sent to a block together
QUERY_GROUP = 64         # queries that read the index at once
BANDS = 8


class ImpactIndex:
    """Postings of a block of integer vectors, in bands of falling impact."""

    def __init__(self, vectors: np.ndarray, bands: int = BANDS):
        self.vectors = vectors
        self.postings_read = 0      # postings times queries that searches went through
        size = np.abs(vectors)
        # Band limits follow the spread of impacts, so that bands hold about equally many postings.
        limits = np.unique(np.quantile(size, np.linspace(0, 1, bands + 1)[1:-1]).astype(np.int64))[::-1] if size.size else []
        self.segments: list[tuple[list, np.ndarray, int]] = []
        above = np.iinfo(np.int64).max
        for limit in [*limits, 0]:
            inside = (size > limit) & (size <= above)
            postings = [np.flatnonzero(inside[:, d]) for d in range(vectors.shape[1])]
            # Length of the part of each vector that remains unread after this band.
            rest = np.sqrt((np.where(size <= limit, size, 0).astype(float) ** 2).sum(axis=1))
            self.segments.append((postings, rest, int((size * (size <= limit) > 0).sum())))
            above = limit

    def search(self, queries: np.ndarray, k: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (query, vector) pairs that may belong to a query's ``k`` best; ``own`` is each query's row or -1.

        Nothing that could be among the best, or tie with them, is left out.
        A query stops reading once scoring its possible members exactly costs
        less than the postings that are left.
        """
        if len(self.vectors) <= k + 1:
            query, row = np.divmod(np.arange(len(queries) * len(self.vectors)), max(len(self.vectors), 1))
            return query[own[query] != row], row[own[query] != row]
        scores = np.zeros((len(self.vectors), len(queries)), np.int64)
        reading = np.arange(len(queries))
        lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        found = []
        for postings, rest, left in self.segments:
            asked = queries[reading]
            for d, rows in enumerate(postings):
                if len(rows):
                    scores[rows] += self.vectors[rows, d, None] * asked[None, :, d]
                    self.postings_read += len(rows) * len(reading)
            # The unread part of a vector changes its score by at most the product of both lengths.
            slack = np.ceil(rest[:, None] * lengths[reading] * (1 + 1e-9)).astype(np.int64)
            itself = np.flatnonzero(own[reading] >= 0)
            lowest = scores - slack
            lowest[own[reading][itself], itself] = np.iinfo(np.int64).min
            sure = np.partition(lowest, len(lowest) - k, axis=0)[len(lowest) - k]
            possible = scores + slack >= sure
            possible[own[reading][itself], itself] = False
            settled = possible.sum(axis=0) * queries.shape[1] <= left if left else np.ones(len(reading), bool)
            query, row = np.nonzero(possible[:, settled].T)
            found.append((reading[settled][query], row))
            reading, scores = reading[~settled], scores[:, ~settled]
            if not len(reading):
                break
        return np.concatenate([q for q, _ in found]), np.concatenate([r for _, r in found])


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Whole-number components: floor(1024 x); shorter vectors are filled with zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = np.floor(1024 * np.asarray(vector, np.float64))
    return rows


def search_block(block: pd.DataFrame, k: int) -> pd.DataFrame:
    """Best ``k`` vectors of one block for each query sent to it, ties to the smaller id."""
    width = max(map(len, block["vector"]), default=0)
    stored, asked = block[~block["query"]], block[block["query"]]
    found = []
    if len(stored) and len(asked):
        order = np.argsort(stored["vec_id"].to_numpy(), kind="stable")
        ids = stored["vec_id"].to_numpy()[order]
        index = ImpactIndex(_matrix(stored["vector"].iloc[order], width))
        queries, query_ids = _matrix(asked["vector"], width), asked["vec_id"].to_numpy()
        for at in range(0, len(queries), QUERY_GROUP):
            some, names = queries[at:at + QUERY_GROUP], query_ids[at:at + QUERY_GROUP]
            place = np.minimum(np.searchsorted(ids, names), len(ids) - 1)
            query, row = index.search(some, k, np.where(ids[place] == names, place, -1))
            exact = np.einsum("pd,pd->p", index.vectors[row], some[query])
            best = np.lexsort((ids[row], -exact, query))
            rank = np.arange(len(best)) - np.searchsorted(query[best], query[best])
            best = best[rank < k]
            found.append(pd.DataFrame({"query_id": names[query[best]], "vec_id": ids[row[best]], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For every query (vec_id, embedding) the ``k`` other vectors with the highest inner product.

    Columns: query_id, rank (from 1), vec_id, score; ties go to the smaller
    id, and fewer than ``k`` come back if there are fewer.  Rows without an
    id, null vectors and vectors with null or non-finite components take no
    part; missing components of shorter vectors count as zero.  Ids name
    vectors, so of repeated ids one row takes part.  Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    stored, asked = _usable(vectors), _usable(queries)
    blocks = stored.count() // BLOCK_VECTORS + 1
    groups = asked.count() // BLOCK_QUERIES + 1

    def everywhere(count: int, name: str):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    def share(count: int, name: str):
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(name)

    # Every block of vectors meets every group of queries in one task of bounded size.
    meeting = (stored.select("vec_id", "vector", F.lit(False).alias("query"), share(blocks, "block"),
                             everywhere(groups, "group"))
               .unionByName(asked.select("vec_id", "vector", F.lit(True).alias("query"),
                                         everywhere(blocks, "block"), share(groups, "group"))))
    best = meeting.groupBy("block", "group").applyInPandas(
        lambda block: search_block(block, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _usable(vectors: DataFrame) -> DataFrame:
    infinite = float("inf")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return (vectors.where("vec_id is not null and embedding is not null").where(finite)
            .groupBy("vec_id").agg(F.min("embedding").alias("vector")))


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return top_matches(vectors, vectors.where("vec_id % 100 = 0"))
