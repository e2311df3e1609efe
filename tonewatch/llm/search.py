"""Exact maximum inner product search, using cover trees over both queries and data.

The top level of the tree is a set of cells shared by queries and data, and is searched with Spark:

1. Search each query against one block of its own cell to get a lower bound on its k-th best score.
2. Prune a cell pair if the score upper bound from its covering radii is below the smallest lower
   bound in the query cell.
3. Search the remaining pairs block by block, with each task traversing the trees of its two blocks.

Blocks are hash-partitioned by id, so a large cell does not cause task skew. Pruning requires
structure in the data: as with any exact index, nothing is pruned for vectors that are uniformly
distributed over many dimensions.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.llm.arrays import to_numpy
from tonewatch.llm.cover_tree import (
    NO_SCORE,
    DualTreeSearch,
    Vectors,
    farthest_first,
    score_upper_bounds,
)
from tonewatch.llm.frames import stored
from tonewatch.llm.tasks import with_batch_columns

# Block size in vector components, regardless of dimension: 4 MB as 64-bit integers.
BLOCK_COMPONENTS = 2**19
# Bounds the size of the cell-pair table, which is broadcast.
MAX_CELLS = 512

_BLOCK_PAIR_KEY = ["query_cell", "query_block", "data_cell", "data_block"]
_PAIR_COLUMNS = [
    "query_cell",
    "query_blocks",
    "data_cell",
    "data_blocks",
    "first",
    "last",
]
_LOWER_BOUND_COLUMNS = ["floor_score", "floor_id"]
_MATCH_COLUMNS = ["query_id", "vec_id", "score"]


def quantize(vector: Column | str, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null or not finite."""

    def quantize_component(component: Column) -> Column:
        return F.when(
            F.abs(component) < math.inf, F.floor(component.cast("double") * scale)
        )

    return F.transform(vector, quantize_component)


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    ``vectors`` has a ``vec_id`` and an integer ``vector``, and the queries are the rows where
    ``is_query`` is true. A query never matches itself, and ties are broken by the smaller id. Cell
    centres are chosen from a sample of about one block, but every row is searched and the result
    is exact.

    Rows with a null id, vector or component are ignored. Rows with the same id are deduplicated by
    keeping the greatest vector. Shorter vectors, including empty ones, are zero-padded. A query has
    fewer than ``k`` results only if there are fewer than ``k`` other rows. Raises ``ValueError`` if
    the norms are large enough that a score could overflow 64 bits.
    """
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    rows = vectors.filter(is_valid).groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    rows = rows.agg(
        F.max(F.col("vector").cast("array<bigint>")).alias("vector"),
        F.bool_or(F.coalesce(is_query, F.lit(False))).alias("asks"),
    )
    index = _CellIndex(stored(rows, "vectors"), block_components)

    queries = index.rows.filter("asks")
    null_bounds = dict.fromkeys(_LOWER_BOUND_COLUMNS, F.lit(None).cast("bigint"))
    initial_matches = _meet(
        queries.withColumns(null_bounds), index.rows, index.own_blocks(), k
    )
    initial_top_k = stored(_rank_top_k(initial_matches, k), "first-matches")

    kth_matches = initial_top_k.filter(F.col("rank") == k).select(_MATCH_COLUMNS)
    lower_bounds = kth_matches.toDF("vec_id", "floor_id", "floor_score")
    queries = stored(queries.join(lower_bounds, "vec_id", "left"), "queries")
    cell_bounds = queries.groupBy("cell").agg(
        F.min(F.coalesce("floor_score", F.lit(NO_SCORE)))
    )
    remaining_matches = _meet(
        queries, index.rows, index.unpruned_blocks(dict(cell_bounds.collect())), k
    )
    return _rank_top_k(initial_top_k.select(_MATCH_COLUMNS).union(remaining_matches), k)


class _CellIndex:
    """Top level of the tree. ``rows`` holds each vector with the ``cell`` of its nearest centre."""

    def __init__(self, rows: DataFrame, block_components: int):
        n_rows, n_queries, n_dims = rows.agg(
            F.count("*"), F.count_if("asks"), F.max(F.size("vector"))
        ).first()
        self._block_rows = max(block_components // max(n_dims or 0, 16), 1)
        # Data is replicated for every query block that searches it, so cells must not be too small.
        n_cells = min(math.ceil(2 * n_queries / self._block_rows), MAX_CELLS)
        self._centres = _sample_centres(
            rows, self._block_rows / max(n_rows, 1), n_cells, n_dims or 0
        )
        self.rows = stored(_assign_cells(rows, self._centres), "cells")

        query_distance = F.when(F.col("asks"), F.col("distance"))
        query_norm = F.when(F.col("asks"), F.col("norm"))
        cell_stats = self.rows.groupBy("cell").agg(
            F.count("*"),
            F.count_if("asks"),
            *map(F.max, ("distance", query_distance, "norm", query_norm)),
        )
        stats = np.zeros((len(self._centres), len(cell_stats.columns) - 1))
        for cell, *values in cell_stats.fillna(0).collect():
            stats[cell] = values
        counts, (self._radii, self._query_radii, norms, query_norms) = (
            stats.T[:2],
            stats.T[2:],
        )
        self._data_blocks, self._query_blocks = np.ceil(
            counts / self._block_rows
        ).astype(np.int64)
        if norms.max() * query_norms.max() >= 2.0**63:
            raise ValueError("these vectors' scores might not fit 64 bits")

    def own_blocks(self) -> DataFrame:
        """Pair each cell's queries with the first data block of the same cell."""
        cells = np.flatnonzero(self._query_blocks)
        return self._pairs(
            cells, cells, first=np.zeros_like(cells), last=np.zeros_like(cells)
        )

    def unpruned_blocks(self, lower_bounds: dict[int, int]) -> DataFrame:
        """Pair each cell's queries with the remaining blocks that could reach its lower bound."""
        is_candidate = np.zeros((len(self._centres),) * 2, bool)
        for cell, lower_bound in lower_bounds.items():
            query_ball = self._centres[cell], self._query_radii[cell]
            is_candidate[cell] = (
                score_upper_bounds(*query_ball, self._centres, self._radii)
                >= lower_bound
            )
        query_cells, data_cells = np.nonzero(is_candidate)
        return self._pairs(
            query_cells,
            data_cells,
            query_cells == data_cells,
            self._data_blocks[data_cells] - 1,
        )

    def _pairs(
        self,
        query_cells: np.ndarray,
        data_cells: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
    ) -> DataFrame:
        cell_columns = [
            query_cells,
            self._query_blocks[query_cells],
            data_cells,
            self._data_blocks[data_cells],
        ]
        columns = np.array([*cell_columns, first, last])[:, first <= last]
        return self.rows.sparkSession.createDataFrame(
            pa.table(list(columns), _PAIR_COLUMNS)
        )


def _sample_centres(
    rows: DataFrame, fraction: float, n_cells: int, n_dims: int
) -> np.ndarray:
    """Choose centres from a random sample by farthest-first traversal, or fall back to the origin."""
    if n_cells > 1 and len(sample := rows.sample(min(fraction, 1.0), seed=0).toArrow()):
        points = _to_padded_matrix(sample["vector"].combine_chunks(), n_dims).astype(
            float
        )
        return points[farthest_first(points, 0, n_cells)[0]]
    return np.zeros((1, n_dims))


def _assign_cells(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    def assign_batch(vectors: pa.Array) -> list[np.ndarray]:
        points = _to_padded_matrix(vectors, centres.shape[1]).astype(float)
        cell = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        return [cell, *np.linalg.norm([points - centres[cell], points], axis=2)]

    fields = {"cell": "bigint", "distance": "double", "norm": "double"}
    return with_batch_columns(rows, "vector", assign_batch, fields)


def _meet(queries: DataFrame, data: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """For each cell pair, search every query block against data blocks ``first`` to ``last``."""

    def assign_block(n_blocks_col: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(n_blocks_col))

    query_rows = queries.join(
        F.broadcast(pairs), F.col("cell") == F.col("query_cell")
    ).withColumns(
        {
            "query_block": assign_block("query_blocks"),
            "data_block": F.explode(F.sequence("first", "last")),
        }
    )
    data_rows = (
        data.join(F.broadcast(pairs), F.col("cell") == F.col("data_cell"))
        .withColumns({"asks": F.lit(False), "data_block": assign_block("data_blocks")})
        .filter(F.col("data_block").between(F.col("first"), F.col("last")))
        .withColumn(
            "query_block", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1))
        )
    )
    combined = query_rows.unionByName(data_rows, allowMissingColumns=True)
    block_pairs = combined.select(
        *_BLOCK_PAIR_KEY, "asks", "vec_id", "vector", *_LOWER_BOUND_COLUMNS
    )
    return block_pairs.groupBy(_BLOCK_PAIR_KEY).applyInArrow(
        lambda block_pair: _search_block_pair(block_pair, k),
        ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS),
    )


def _search_block_pair(block_pair: pa.Table, k: int) -> pa.Table:
    is_query = block_pair["asks"].to_numpy()
    ids = block_pair["vec_id"].to_numpy()
    top_matches = np.empty((len(_MATCH_COLUMNS), 0), np.int64)
    if is_query.any() and not is_query.all():
        values = _to_padded_matrix(block_pair["vector"].combine_chunks())
        lower_bounds = [
            block_pair[name].fill_null(NO_SCORE).to_numpy()
            for name in _LOWER_BOUND_COLUMNS
        ]
        queries, data = (
            Vectors(ids[mask], values[mask]) for mask in (is_query, ~is_query)
        )
        top_matches = DualTreeSearch(
            queries, data, k, np.array(lower_bounds)[:, is_query]
        ).best()
    return pa.table(list(top_matches), _MATCH_COLUMNS)


def _to_padded_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    """Stack the vectors as rows, zero-padded to the longest vector and at least ``min_width``."""
    lengths = to_numpy(vectors.value_lengths())
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = to_numpy(vectors.flatten())
    return matrix


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
