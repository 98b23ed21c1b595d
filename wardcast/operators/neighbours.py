"""Approximate nearest neighbour search for every row, using an inverted file (IVF) index.

A bounded, seeded sample of the rows provides the cell centroids. Each row is indexed under its
nearest centroid and probes the cells of its few nearest centroids. A cell too large for one task
is split into tiles that together cover all its pairwise comparisons.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.operators.sampling import SEED
from wardcast.scratch import materialize


@dataclass(frozen=True)
class NeighbourSearch:
    """Approximate ``k``-nearest neighbour search by Euclidean distance.

    Self-matches are excluded and ties are broken by lowest key. There is one centroid per
    ``cell_rows`` rows, up to ``max_cells``. The search is exact with at most ``probes`` cells.
    """

    k: int = 5
    probes: int = 8
    cell_rows: int = 512
    max_cells: int = 16_384
    tile_rows: int = 2048
    seed: int = SEED

    def neighbours(self, df: DataFrame, key: str, vector_col: str) -> DataFrame:
        """Return each ``key`` with ``neighbours``, an array of its nearest neighbours' keys.

        ``df`` must be materialized and have a unique integer ``key``.
        """
        points_df = df.select(
            F.col(key).cast("long").alias("id"), F.col(vector_col).alias("point")
        )
        n_cells = min(points_df.count() // self.cell_rows + 1, self.max_cells)
        sampled_rows = points_df.orderBy(F.xxhash64(F.lit(self.seed), "id")).take(
            n_cells
        )
        centroids = np.unique([row.point for row in sampled_rows], axis=0)
        k = self.k
        n_probes = self.probes

        # Nested functions are serialized with the tasks, so executors don't need this package.
        def to_matrix(column: pa.Array) -> np.ndarray:
            return pc.list_flatten(column).to_numpy().reshape(-1, centroids.shape[1])

        def iter_nearest(
            queries: np.ndarray, candidates: np.ndarray, n_nearest: int
        ) -> Iterator[tuple]:
            sq_distances = (
                (queries**2).sum(1)[:, None]
                - 2 * queries @ candidates.T
                + (candidates**2).sum(1)
            )
            # Round so that floating-point summation order does not affect tie-breaking.
            sq_distances = sq_distances.round(8)
            row_indices = np.arange(len(queries))
            for _ in range(min(n_nearest, len(candidates))):
                nearest_indices = sq_distances.argmin(axis=1)
                yield nearest_indices, sq_distances[row_indices, nearest_indices]
                sq_distances[row_indices, nearest_indices] = np.inf

        def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(max_chunksize=512):
                    for rank, (cell_ids, _) in enumerate(
                        iter_nearest(to_matrix(chunk[1]), centroids, n_probes)
                    ):
                        columns = [
                            *chunk.columns,
                            cell_ids,
                            np.full(len(chunk), rank == 0),
                        ]
                        yield pa.record_batch(
                            columns, ["id", "point", "cell", "is_home"]
                        )

        def search_tile(queries: pa.Table, indexed: pa.Table) -> pa.Table:
            indexed = indexed.sort_by("id")
            nearest = iter_nearest(
                to_matrix(queries["point"]), to_matrix(indexed["point"]), k + 1
            )
            matches = [
                pa.table(
                    {
                        "id": queries["id"],
                        "other": indexed["id"].take(nearest_indices),
                        "square": sq_distances,
                    }
                )
                for nearest_indices, sq_distances in nearest
            ]
            return pa.concat_tables(matches) if matches else pa.table({})

        schema = "id long, point array<double>, cell long, is_home boolean"
        queries_df, indexed_df = self._tiled(
            materialize(points_df.mapInArrow(assign_cells, schema))
        )
        tile_keys = ["cell", "seeker_tile", "filed_tile"]
        cogrouped = queries_df.groupBy(tile_keys).cogroup(indexed_df.groupBy(tile_keys))
        candidates_df = cogrouped.applyInArrow(
            search_tile, "id long, other long, square double"
        )
        sorted_candidates = F.sort_array(F.collect_list(F.struct("square", "other")))
        grouped_candidates = candidates_df.filter("id != other").groupBy(
            F.col("id").alias(key)
        )
        return grouped_candidates.agg(
            F.slice(sorted_candidates, 1, k)["other"].alias("neighbours")
        )

    def _tiled(self, queries_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Tile each cell's query and indexed rows, replicating each across the other's tiles."""
        # A search returns at most k + 1 identical points, so further duplicates are not indexed.
        duplicate_rank = F.row_number().over(Window.partitionBy("point").orderBy("id"))
        indexed_df = queries_df.filter("is_home").withColumn("copy_no", duplicate_rank)
        dfs_by_side = {
            "seeker": queries_df,
            "filed": materialize(indexed_df.filter(F.col("copy_no") <= self.k + 1)),
        }
        n_tiles = F.ceil(F.count("*") / self.tile_rows)
        query_tiles_df, indexed_tiles_df = (
            df.groupBy("cell").agg(n_tiles.alias(side))
            for side, df in dfs_by_side.items()
        )
        tile_counts_df = F.broadcast(
            materialize(query_tiles_df.join(indexed_tiles_df, "cell"))
        )
        return tuple(
            dfs_by_side[side]
            .join(tile_counts_df, "cell")
            .select(
                F.col("cell").alias("cell"),
                F.pmod(F.xxhash64("id"), side).alias(f"{side}_tile"),
                F.explode(F.sequence(F.lit(0), F.col(other_side) - 1)).alias(
                    f"{other_side}_tile"
                ),
                "id",
                "point",
            )
            for side, other_side in (("seeker", "filed"), ("filed", "seeker"))
        )
