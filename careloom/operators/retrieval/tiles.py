"""Top-k search in tiles of bounded size.

Joining queries to their candidates would produce one row per pair, and pairs outnumber results by many orders
of magnitude. Instead, as in a sharded search engine, items are partitioned into shards and queries into blocks.
A task scores one block against one shard at a time and emits at most ``k`` rows per query, and Spark merges
these partial results. Rows are hash-partitioned by their own key, so no term, vector or group of duplicates can
skew a tile.

Both sides of a search have one array column, ``features``. Their remaining columns form their keys, and ties are
broken by item key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from careloom.concurrency import map_concurrently
from careloom.operators.core.relational import estimate_num_partitions
from careloom.operators.retrieval.ranking import (
    FEATURES,
    best_per_query,
    quantize_scores,
)
from careloom.sources.storage import materialize

# Target number of array elements on each side of a tile. The actual number varies with the hash distribution.
TILE_VALUES = 1_000_000
# Number of hits that one task ranks after a search of all shards.
TASK_HITS = 250_000

_LAYOUT = ("_cell", "_blocks", "_shards")
_MAX_TASKS = 200_000
_MAX_LISTED_CELLS = 5_000
# A search of all shards runs about this many tasks per core, each with at most this many compressed shards.
_WAVES, _MAX_TASK_SHARDS = 4, 64

# Query indices, item indices and scores.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]
# Takes a tile's query features, its item features sorted by key, and ``k``.
Scorer = Callable[[pa.ListArray, pa.ListArray, int], Iterator[Matches]]


class SearchInput(NamedTuple):
    """The materialized queries or items of a search, with their row count and feature value count."""

    rows: DataFrame
    n_rows: int
    n_values: int


def store_side(side: DataFrame) -> SearchInput:
    """Materialize one side of a search and count its rows and feature values."""
    df = materialize(side)
    return SearchInput(
        df, *df.agg(count("*"), zeroifnull(F.sum(array_size(FEATURES)))).first()
    )


def store_search_inputs(queries: DataFrame, items: DataFrame) -> list[SearchInput]:
    """Run ``store_side`` on the queries and items concurrently."""
    return map_concurrently(queries.sparkSession, store_side, (queries, items))


@dataclass(frozen=True)
class TiledSearch:
    """A search for the top ``k`` items per query. Results have the query key, ``rank``, item key and ``score``."""

    scorer: Scorer
    k: int
    tile_values: int = TILE_VALUES

    def in_all_shards(self, queries: SearchInput, items: SearchInput) -> DataFrame:
        """Search every shard for every query. This scores all pairs, block by block.

        Each block and shard is serialized into one row, and the rows are split into a few groups based on cluster
        size. A task joins one group of blocks to one group of shards. As a result, each row and each query's hits
        are shuffled once per group of the other side rather than once per tile.
        """
        spark = queries.rows.sparkSession
        cores = spark.sparkContext.defaultParallelism
        n_blocks, n_shards = self._grid(queries.n_values, items.n_values, cores)
        n_shard_groups = min(
            n_shards, max(cores, math.ceil(n_shards / _MAX_TASK_SHARDS))
        )
        n_block_groups = min(n_blocks, math.ceil(_WAVES * cores / n_shard_groups))
        group_counts = {"block": n_block_groups, "shard": n_shard_groups}
        serialized_blocks = _serialize_partitions(
            queries.rows, n_blocks, group_counts, own="block", other="shard"
        )
        serialized_shards = _serialize_partitions(
            items.rows, n_shards, group_counts, own="shard", other="block"
        )

        query_key, item_key = (
            side.rows.drop(FEATURES).columns for side in (queries, items)
        )
        scorer, k = self.scorer, self.k

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tiles = (
                tile
                for batch in batches
                for tile in zip(batch["block"], batch["shard"], strict=True)
            )
            for block_bytes, block_tiles in groupby(
                tiles, key=lambda tile: tile[0].as_py()
            ):
                block = _deserialize_partition(block_bytes)
                hits = (
                    _search_tile(
                        block,
                        _deserialize_partition(shard.as_buffer()),
                        item_key,
                        scorer,
                        k,
                    )
                    for _, shard in block_tiles
                )
                yield from _with_query_key(
                    reduce(partial(_merge_top_k, k=k), hits), block, query_key
                ).to_batches()

        tiles_df = serialized_blocks.join(
            serialized_shards.hint("merge"), "_task"
        ).select("block", "shard")
        schema = _hit_schema(
            queries.rows.select(*query_key), items.rows.select(*item_key)
        )
        # Repartition the hits before ranking; otherwise each search task would sort the hits of all its blocks.
        tasks = min(
            estimate_num_partitions(
                spark, queries.n_rows * n_shard_groups * k, TASK_HITS
            ),
            _MAX_TASKS,
        )
        partial_hits = tiles_df.mapInArrow(search_tiles, schema).repartition(
            tasks, *query_key
        )
        return best_per_query(partial_hits, query_key, item_key, k)

    def within_cells(
        self,
        queries: DataFrame,
        items: DataFrame,
        cell: str,
        item_value_counts: Mapping[int, int],
    ) -> DataFrame:
        """Search only the cells that each query probes. A cell that is large on either side is split into tiles.

        The ``cell`` column holds a cell ID for an item and an array of IDs for a query. The queries are read twice,
        so they should be materialized. ``item_value_counts`` maps each cell to its number of feature values, and
        bounds the size of the broadcast.
        """
        spark = queries.sparkSession
        probes = queries.withColumn(cell, explode(cell))
        layouts, shuffled_values = [], 0
        for cell_id, n_query_values in (
            probes.groupBy(cell).agg(F.sum(array_size(FEATURES))).collect()
        ):
            n_blocks, n_shards = self._grid(
                n_query_values, item_value_counts[cell_id], cores=1
            )
            layouts.append((cell_id, n_blocks, n_shards))
            shuffled_values += (
                n_query_values * n_shards + item_value_counts[cell_id] * n_blocks
            )
        if len(layouts) <= min(len(item_value_counts) // 2, _MAX_LISTED_CELLS):
            # This filter is pushed down to the scan, enabling partition pruning when items are partitioned by cell.
            items = items.filter(col(cell).isin([cell_id for cell_id, *_ in layouts]))

        columns = np.array(layouts, dtype=np.int32).reshape(-1, len(_LAYOUT)).T
        layout_df = broadcast(
            spark.createDataFrame(pa.table(list(columns), list(_LAYOUT)))
        )
        tasks = max(
            spark.sparkContext.defaultParallelism,
            shuffled_values // (2 * self.tile_values),
        )
        with_layout = (
            side.withColumnRenamed(cell, "_cell").join(layout_df, "_cell")
            for side in (probes, items)
        )
        return self._search(*with_layout, tasks=tasks)

    def _grid(
        self, n_query_values: int, n_item_values: int, cores: int
    ) -> tuple[int, int]:
        """Return block and shard counts that bound tile size, splitting the larger side to fill the last task wave."""
        n_blocks, n_shards = (
            max(1, math.ceil(n / self.tile_values))
            for n in (n_query_values, n_item_values)
        )
        n_slots = math.ceil(n_blocks * n_shards / cores) * cores
        return (
            (n_slots // n_shards, n_shards)
            if n_query_values > n_item_values
            else (n_blocks, n_slots // n_blocks)
        )

    def _search(self, queries: DataFrame, items: DataFrame, tasks: int) -> DataFrame:
        query_key, item_key = (
            side.drop(FEATURES, *_LAYOUT).columns for side in (queries, items)
        )
        scorer = self.scorer
        k = self.k
        tasks = min(tasks, _MAX_TASKS)

        def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _with_query_key(
                _search_tile(block, shard, item_key, scorer, k), block, query_key
            )

        blocks = _group_by_tile(queries, query_key, tasks, own="_block", other="_shard")
        shards = _group_by_tile(items, item_key, tasks, own="_shard", other="_block")
        schema = _hit_schema(queries.select(*query_key), items.select(*item_key))
        return best_per_query(
            blocks.cogroup(shards).applyInArrow(search_tile, schema),
            query_key,
            item_key,
            k,
        )


def _search_tile(
    block: pa.Table, shard: pa.Table, item_key: list[str], scorer: Scorer, k: int
) -> pa.Table:
    """Return one tile's top hits as ``_query`` (the query's index in the block), the item key and ``score``."""
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(block) and len(shard):
        shard = shard.sort_by([(name, "ascending") for name in item_key])
        matches += scorer(
            block[FEATURES].combine_chunks(), shard[FEATURES].combine_chunks(), k
        )
    query_indices, item_indices, scores = map(
        np.concatenate, zip(*matches, strict=True)
    )
    keys = {name: shard[name].take(item_indices) for name in item_key}
    return pa.table({"_query": query_indices, **keys, "score": scores})


def _merge_top_k(earlier: pa.Table, later: pa.Table, k: int) -> pa.Table:
    """Merge two ``_search_tile`` results for the same block, keeping the top ``k`` hits per query."""
    hits = pa.concat_tables([earlier, later])
    ranked = hits.add_column(
        1,
        "_order",
        pa.array(-quantize_scores(hits["score"].to_numpy()).astype(np.int64)),
    )
    ranked = ranked.sort_by(
        [(name, "ascending") for name in ranked.column_names], null_placement="at_start"
    )
    queries = ranked["_query"].to_numpy()
    return ranked.drop_columns("_order").filter(
        np.arange(len(queries)) - queries.searchsorted(queries) < k
    )


def _with_query_key(hits: pa.Table, block: pa.Table, query_key: list[str]) -> pa.Table:
    keys = {name: block[name].take(hits["_query"]) for name in query_key}
    return pa.table(keys | {name: hits[name] for name in hits.column_names[1:]})


def _hit_schema(query_keys: DataFrame, item_keys: DataFrame) -> StructType:
    return (
        StructType([*query_keys.schema, *item_keys.schema])
        .add("score", "double")
        .toNullable()
    )


def _serialize_partitions(
    side: DataFrame,
    n_partitions: int,
    group_counts: Mapping[str, int],
    own: str,
    other: str,
) -> DataFrame:
    """Serialize each partition to one compressed value in column ``own``, replicated to its group's ``_task`` IDs."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            table = pa.Table.from_batches(buffered).drop_columns("_part")
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as writer:
                writer.write_table(table)
            yield pa.record_batch(
                {"_part": buffered[0]["_part"][:1], own: [sink.getvalue().to_pybytes()]}
            )

    return (
        side.withColumn(
            "_part",
            pmod(xxhash64(*side.drop(FEATURES).columns), n_partitions).cast("int"),
        )
        .repartitionById(n_partitions, "_part")
        .mapInArrow(serialize, f"_part int, {own} binary")
        .withColumn(f"{own}_group", col("_part") % group_counts[own])
        .withColumn(
            f"{other}_group", explode(sequence(lit(0), lit(group_counts[other] - 1)))
        )
        .select(
            own,
            (col("block_group") * group_counts["shard"] + col("shard_group")).alias(
                "_task"
            ),
        )
        .repartitionById(math.prod(group_counts.values()), "_task")
    )


def _deserialize_partition(data: bytes | pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def _group_by_tile(
    side: DataFrame, key: list[str], tasks: int, own: str, other: str
) -> GroupedData:
    """Group one side by tile, hash-partitioning rows along the ``own`` axis and replicating them along ``other``."""
    tile_id = col("_block") * col("_shards") + col("_shard")
    # If both sides of a cogroup share a column's expression ID, Spark prunes it from one side. Aliases get new IDs.
    payload = [col(name).alias(name) for name in (*key, FEATURES)]
    return (
        side.withColumn(own, pmod(xxhash64(*key), col(f"{own}s")))
        .withColumn(other, explode(sequence(lit(0), col(f"{other}s") - 1)))
        .select(*payload, "_cell", tile_id.alias("_tile"))
        .withColumn("_task", pmod(col("_cell") + col("_tile"), tasks).cast("int"))
        .repartitionById(tasks, "_task")
        .groupBy("_task", "_cell", "_tile")
    )
