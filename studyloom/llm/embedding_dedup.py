"""Find near-duplicate embeddings by filtering on binary codes and verifying with exact cosines.

Each distinct vector is a member of its nearest cell (see `vector_cells`), and its code (see
`rotation_codes`) also probes the next few nearest. The full vector is sent to a cell only if the
upper confidence bound on the code's cosine similarity to some member reaches the threshold; those
candidate pairs are then verified exactly. Most replicated data is therefore one bit per dimension.
Hot cells are split into tiles of bounded size, and each tile emits link counts and a spanning
forest rather than its pairs. In column names, "host" means member and "visitor" means probe.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studyloom.llm.batches import Batches, Columns, map_batches, map_groups
from studyloom.llm.clusters import UnionFind, connected_components
from studyloom.llm.documents import (
    uniform_hash,
    deduplicate_by_key,
    oversampling_fraction,
)
from studyloom.llm.rotation_codes import (
    QuantizedVectors,
    Quantizer,
    estimate_cosines,
    normalize_rows,
)
from studyloom.llm.vector_cells import SAMPLE_ROWS, CellQuantizer, fit_cell_quantizer
from studyloom.runtime import settings
from studyloom.runtime.joins import Measured, lookup, measure, union_by_name
from studyloom.runtime.lineage import pin_as_table

_CELL_KEYS = ["label", "dimensions", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "host_block", "visitor_block"]
_CODE_COLUMNS = ["bits", "radius", "alignment"]
_INDEX_SCHEMA = "bits binary, radius double, alignment double, cells array<long>"
_EDGES_SCHEMA = "node long, other long, n_links long"

# Ratio of a tile's probe capacity to its member capacity.
_PROBES_PER_MEMBER = 24
_PROBES_PER_BATCH = 128

# A dense cluster of near-duplicates produces far more candidate pairs than a typical tile. Its tile
# is split into this many parts on each side for exact verification.
_HOT_CELL_SPLITS = 4

# Prevents floating-point rounding from rejecting a pair whose code has zero quantization error.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchConfig:
    """Parameters that trade off recall against compute cost.

    There is one cell per `cell_rows` vectors of the largest label, fitted on at most
    `sample_values` scalar values. Each code probes at least `min_probes` cells, and more if needed
    to reach `recall` for pairs exactly at the threshold. A pair is verified if its estimate plus
    `confidence` standard errors reaches the threshold. A task holds about `tile_rows` cell members.
    """

    cell_rows: int = 256
    sample_values: int = 1 << 23
    min_probes: int = 12
    recall: float = 0.99
    confidence: float = 4.0
    tile_rows: int = 2048


def group_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, config: SearchConfig | None = None
) -> DataFrame:
    """Cluster `vectors` (`vec_id`, `embedding`, `label`) linked by cosines of at least `threshold`.

    Only vectors with the same label and dimension are compared. There are no false positives, but
    a link is missed if neither vector probes the other's cell, or if its estimate falls outside
    the confidence bound. Returns one row per vector: `vec_id`, `n_links` (its number of direct
    neighbors), `component_id` (the smallest id in its connected component) and `kept` (whether
    that id is its own).

    Identical vectors are always linked, and are searched once. A row has no links if its label or
    vector is null, or the vector is empty, zero, or contains null, NaN or infinity. Rows are
    deduplicated by id; those with a null id are ignored, as are extra columns. Empty input returns
    no rows.
    """
    config = config or SearchConfig()
    df = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    df = deduplicate_by_key(df, "vec_id", "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = df.where(
        F.isnotnull("label") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    distinct_df = valid_df.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("n_copies")
    )
    distinct_df = pin_as_table(
        distinct_df.withColumn("dimensions", F.size("embedding"))
    )
    matcher = _Matcher(_fit_models(distinct_df, threshold, config), threshold, config)
    edges = pin_as_table(_find_edges(distinct_df, matcher))

    node_ids = distinct_df.select("node", F.col("node").alias("id"))
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = link_counts.join(connected_components(edges, node_ids), "node")
    exact_duplicates = distinct_df.where("n_copies > 1").drop("dimensions")
    df = lookup(
        df, exact_duplicates, ["label", "embedding"], spread_by=["vec_id"], how="left"
    )
    df = df.select("vec_id", "n_copies", F.coalesce("node", "vec_id").alias("node"))
    component_id = F.coalesce("component_id", "node")
    return lookup(df, linked_nodes, ["node"], spread_by=["vec_id"], how="left").select(
        "vec_id",
        F.expr("coalesce(n_links, 0) + coalesce(n_copies, 1) - 1").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pc.list_flatten(rows["embedding"]).to_numpy(zero_copy_only=False)
    return normalize_rows(values.reshape(rows.num_rows, -1))


def _split_by_dimensions(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table]]:
    for dimensions in pc.unique(rows["dimensions"]):
        yield dimensions.as_py(), rows.filter(pc.equal(rows["dimensions"], dimensions))


def _fit_models(
    distinct_df: DataFrame, threshold: float, config: SearchConfig
) -> Broadcast:
    """Fit and broadcast a `Quantizer` and a `CellQuantizer` per vector dimension in a sample.

    Fitting on a sample bounds the size of the models.
    """
    group_counts = distinct_df.groupBy("label", "dimensions").count()
    total_rows, max_group_rows, max_dimensions = group_counts.agg(
        F.sum("count"), F.max("count"), F.max("dimensions")
    ).first()
    n_cells = max(1, (max_group_rows or 0) // config.cell_rows)
    n_rows = min(SAMPLE_ROWS, config.sample_values // (max_dimensions or 1))
    oversampled = distinct_df.where(
        uniform_hash("node") < oversampling_fraction(n_rows, total_rows or 1)
    )
    sample = (
        oversampled.orderBy(uniform_hash("node"))
        .limit(n_rows)
        .select("dimensions", "embedding")
    )
    models = {}
    for dimensions, rows in _split_by_dimensions(sample.toArrow()):
        vectors = _matrix(rows)
        cell_quantizer = fit_cell_quantizer(
            vectors, n_cells, threshold, config.recall, config.min_probes
        )
        models[dimensions] = Quantizer(vectors.mean(axis=0)), cell_quantizer
    return distinct_df.sparkSession.sparkContext.broadcast(models)


@dataclass(frozen=True)
class _Matcher:
    """Executor-side matching. In a tile, `is_host` rows are cell members and the rest probes."""

    models: Broadcast
    threshold: float
    search: SearchConfig

    def index(self, batches: Batches) -> Iterator[Columns]:
        """Append each row's binary code and the cells it probes, with its home cell first."""
        for batch in batches:
            for dimensions, rows in _split_by_dimensions(batch):
                quantizer, cell_quantizer = self._model(dimensions)
                vectors = _matrix(rows)
                codes = quantizer.encode(vectors)
                cells = cell_quantizer.visited(vectors).tolist()
                bits = list(map(bytes, codes.bits))
                yield *rows.columns, bits, codes.radius, codes.alignment, cells

    def screen(self, tile: pa.Table) -> Columns:
        """Return the probes that have candidate matches among the members, with their counts."""
        members = tile.filter(tile["is_host"])
        probes = tile.filter(pc.invert(tile["is_host"]))
        counts = np.zeros(probes.num_rows, np.int64)
        for rows, _, is_candidate in self._candidates(members, probes):
            counts[rows] = is_candidate.sum(axis=1)
        return (
            *probes.filter(counts > 0).select([*_TILE_KEYS, "node"]).columns,
            counts[counts > 0],
        )

    def confirm(self, tile: pa.Table) -> Columns:
        """Verify a tile's candidates; return each linked node, its root and its link count."""
        members = tile.filter(tile["is_host"])
        probes = tile.filter(pc.invert(tile["is_host"]))
        combined = pa.concat_tables([members, probes])
        nodes = combined["node"].to_numpy()
        n_copies = combined["n_copies"].to_numpy()
        forest = UnionFind(len(nodes))
        n_links = np.zeros(len(nodes), np.int64)
        for rows, columns, is_candidate in self._candidates(members, probes):
            cosines = _matrix(probes.take(rows)) @ _matrix(members.take(columns)).T
            linked = is_candidate & (cosines >= self.threshold)
            rows = rows + members.num_rows
            n_links[rows] += linked @ n_copies[columns]
            n_links[columns] += n_copies[rows] @ linked
            probe, member = np.nonzero(
                linked & (forest.roots[rows, None] != forest.roots[columns])
            )
            forest.link(rows[probe], columns[member])
        return (
            nodes[n_links > 0],
            nodes[forest.roots][n_links > 0],
            n_links[n_links > 0],
        )

    def _model(self, dimensions: int) -> tuple[Quantizer, CellQuantizer]:
        return self.models.value.get(dimensions) or (
            Quantizer(np.zeros(dimensions)),
            CellQuantizer(),
        )

    def _candidates(
        self, members: pa.Table, probes: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of probe indices, member indices and a mask of their candidate pairs.

        A pair is a candidate if its upper confidence bound reaches the threshold. If two vectors
        probe each other's cells, the pair is assigned to the home cell of the smaller id.
        """
        if not (members.num_rows and probes.num_rows):
            return
        quantizer, _ = self._model(members["dimensions"][0].as_py())
        offsets = quantizer.offsets(_matrix(members))
        member_ids = members["node"].to_numpy()
        probed_cells = (
            pc.list_flatten(members["cells"]).to_numpy().reshape(members.num_rows, -1)
        )
        probe_ids, home_cells, radius, alignment = (
            probes[name].to_numpy() for name in ("node", "home", "radius", "alignment")
        )
        bits = np.frombuffer(b"".join(probes["bits"].to_pylist()), np.uint8).reshape(
            len(probe_ids), -1
        )
        for start in range(0, len(probe_ids), _PROBES_PER_BATCH):
            batch = slice(start, start + _PROBES_PER_BATCH)
            estimates, errors = estimate_cosines(
                QuantizedVectors(bits[batch], radius[batch], alignment[batch]), offsets
            )
            mask = (
                estimates + self.search.confidence * errors
                >= self.threshold - _ROUNDING_TOLERANCE
            )
            rows = np.flatnonzero(mask.any(axis=1))
            columns = np.flatnonzero(mask.any(axis=0))
            mask = mask[np.ix_(rows, columns)]
            rows = start + rows
            unique_cells, inverse = np.unique(home_cells[rows], return_inverse=True)
            is_mutual = (probed_cells[columns] == unique_cells[:, None, None]).any(
                axis=2
            )[inverse]
            mask &= (member_ids[columns] < probe_ids[rows, None]) | ~is_mutual
            if (has_candidates := mask.any(axis=1)).any():
                yield rows[has_candidates], columns, mask[has_candidates]


def _replicate_to_grid(
    df: DataFrame, side: str, grid: Measured, unit: str
) -> DataFrame:
    """Hash each row to one `unit` of its `side` and replicate it across the other side's units."""
    other_side = "visitor" if side == "host" else "host"
    join_keys = grid.frame.drop("host_units", "visitor_units").columns
    return lookup(df, grid, join_keys, spread_by=["node"]).select(
        *df.drop("is_host").columns,
        F.lit(side == "host").alias("is_host"),
        F.pmod(F.xxhash64("node", F.lit(unit)), f"{side}_units").alias(
            f"{side}_{unit}"
        ),
        F.explode(F.expr(f"sequence(0L, {other_side}_units - 1)")).alias(
            f"{other_side}_{unit}"
        ),
    )


def _find_edges(distinct_df: DataFrame, matcher: _Matcher) -> DataFrame:
    """Return `node`, `other` and `n_links` for each vector and each tile in which it has links."""
    index_schema = StructType([*distinct_df.schema, *StructType.fromDDL(_INDEX_SCHEMA)])
    index = pin_as_table(map_batches(distinct_df, matcher.index, index_schema))
    index = index.withColumn("home", F.col("cells")[0])
    tile_rows = matcher.search.tile_rows
    codes = index.select(
        "label",
        "dimensions",
        "node",
        "home",
        *_CODE_COLUMNS,
        F.explode("cells").alias("cell"),
    )
    blocks = codes.groupBy(*_CELL_KEYS).agg(
        F.ceil(F.count_if(F.expr("home = cell")) / tile_rows).alias("host_units"),
        F.ceil((F.count("*") - 1) / (tile_rows * _PROBES_PER_MEMBER)).alias(
            "visitor_units"
        ),
    )
    blocks = measure(blocks.where("host_units > 0 AND visitor_units > 0"), pin_as_table)
    members = _replicate_to_grid(
        index.drop(*_CODE_COLUMNS).withColumn("cell", F.col("home")),
        "host",
        blocks,
        "block",
    )
    tiles = union_by_name(
        members, _replicate_to_grid(codes, "visitor", blocks, "block")
    )
    candidate_schema = (
        tiles.select(*_TILE_KEYS, "node").schema.toNullable().add("n_open", "long")
    )
    candidates = pin_as_table(
        map_groups(tiles, _TILE_KEYS, matcher.screen, candidate_schema)
    )

    is_hot = F.sum("n_open") > settings.get_max_task_rows(distinct_df.sparkSession)
    n_parts = F.when(is_hot, _HOT_CELL_SPLITS).otherwise(1)
    parts = candidates.groupBy(*_TILE_KEYS).agg(
        n_parts.alias("host_units"), n_parts.alias("visitor_units")
    )
    parts = measure(parts, pin_as_table)
    probes = candidates.join(index.drop("label", "dimensions", "cells"), "node")
    tiles = union_by_name(
        _replicate_to_grid(members, "host", parts, "part"),
        _replicate_to_grid(probes, "visitor", parts, "part"),
    )
    return map_groups(
        tiles,
        [*_TILE_KEYS, "host_part", "visitor_part"],
        matcher.confirm,
        _EDGES_SCHEMA,
    )
