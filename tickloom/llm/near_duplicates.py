"""Near-duplicate detection using HyperMinHash LSH banding, verified against full shingle sets.

Candidate pairs are never materialized as a table, so large duplicate clusters stay cheap:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative is compared with the most frequent leader among its buckets. This connects
   most of a near-duplicate cluster with one comparison per member. Buckets that still have many
   components are retried with new leaders until the component count stops shrinking enough.
3. Every bucket that still spans several components is searched exhaustively, skipping pairs within
   the same component. There is no cap on bucket size or comparisons.

Both searches run in tiles of bounded size. Each tile is first filtered on sketches, so text is only
shuffled for rows in a candidate pair. The tile then returns a spanning forest of its verified edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    mix64,
    sizes_to_offsets,
    segment_sums,
    concat_ranges,
    run_offsets,
    split_by_weight,
)
from tickloom.llm.batches import map_chunks, map_groups
from tickloom.llm.frames import select_id_and_text
from tickloom.llm.hyperminhash import HyperMinHash, shingle_sets
from tickloom.llm.words import split_buffer, concat_texts
from tickloom.operators.components import connected_components
from tickloom.operators.lookup import broadcast_if_small
from tickloom.operators.projection import alias_columns
from tickloom.storage import materialize

# Pairs estimated up to this many standard errors below the threshold are still verified.
_ESTIMATE_SLACK = 5
_MAX_FALSE_NEGATIVE_RATE = 1e-4
_PAIR_BATCH_SIZE = 1 << 15
# When sizing blocks, a document counts as one extra row per this many shingles.
_SHINGLES_PER_PLACE = 2000
# A bucket's largest component is dominant if it has at least this many members in the bucket.
_DOMINANT_COMPONENT_THRESHOLD = 8
# Tile count is quadratic in bucket size. Above this many blocks, it is cheaper to retry with new
# leaders, as long as each attempt shrinks the component count to below the given ratio.
_TILING_THRESHOLD_BLOCKS = 4
_SHRINK_RATIO_THRESHOLD = 0.9
# A tile pairs either one block with itself, or a left block with a right one.
_BOTH_SIDES, _LEFT, _RIGHT = range(3)
_TILE_ORDER = ["tile", "side", "id"]
_TILE_ROW_SCHEMA = "tile long, side int, id long, band int, component long, size long, registers binary"
_EDGE_SCHEMA = "id long, other long"

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose `shingle`-word n-gram sets have a Jaccard similarity >= `percent`%.

    Every edge is verified on full sets of 64-bit shingle hashes. With the default `sketch`, the
    false negative rate at exactly 75% is one in a million, or about ten in a million for pairs with
    very few shingles. `block_rows` sets the approximate block size and does not affect the result.
    """

    shingle: int = 5
    percent: int = 75
    sketch: HyperMinHash = HyperMinHash()
    block_rows: int = 256
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self):
        if self.sketch.miss_chance(self.percent / 100) > _MAX_FALSE_NEGATIVE_RATE:
            raise ValueError(
                f"{self.sketch} has too few or too wide bands for {self.percent}%"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return the id, `n_shingles`, `component_id` and `kept` for each row.

        `component_id` is the smallest id in the row's connected component, and `kept` is true if
        that is the row's own id. Null texts and texts without words have no shingles or edges. Rows
        with a null id have no edges or component, and are kept. Duplicate rows get the same result.
        Empty input produces empty output, and other columns are ignored.
        """
        texts = select_id_and_text(docs, self.id_col, self.text_col)
        schema = "id long, size long, digest binary, registers binary"
        sketches = materialize(map_chunks(texts, self._sketched, schema), "sketches")
        valid_sketches = sketches.filter("size > 0 AND id IS NOT NULL")
        min_ids = valid_sketches.groupBy("digest").agg(F.min("id").alias("id"))
        min_ids = materialize(min_ids, "first-copies")
        representatives = materialize(
            valid_sketches.join(min_ids, ["digest", "id"]), "representatives"
        )
        roots = connected_components(self._links(representatives, texts), "id", "other")
        digest_components = materialize(
            _with_component(min_ids, roots).drop("id"), "set-components"
        )
        component = F.when(F.isnotnull("id"), F.coalesce("component", "id"))
        return sketches.join(digest_components, "digest", "left").select(
            F.col("id").alias(self.id_col),
            F.col("size").alias("n_shingles"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("id")).alias("kept"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Return the `kept` rows of `docs` with all their columns, deduplicated by id."""
        duplicates = (
            self.components(docs)
            .groupBy(F.col(self.id_col).alias("id"))
            .agg(F.max("kept").alias("kept"), F.count("*").alias("count"))
            .filter("id IS NOT NULL AND (count > 1 OR NOT kept)")
        )
        duplicates = broadcast_if_small(
            materialize(duplicates.drop("count"), "surplus-documents")
        )
        join_condition = docs[self.id_col] == duplicates["id"]
        unique_docs = docs.join(duplicates, join_condition, "anti")
        repeated_ids = duplicates.filter("kept")
        if repeated_ids.isEmpty():
            return unique_docs
        return unique_docs.union(
            docs.join(repeated_ids, join_condition, "semi").dropDuplicates(
                [self.id_col]
            )
        )

    def _links(self, representatives: DataFrame, texts: DataFrame) -> DataFrame:
        """Return enough verified (`id`, `other`) edges to connect each near-duplicate cluster."""
        members = self._bucket_members(representatives)
        candidate_ids = broadcast_if_small(
            materialize(members.select("id").distinct(), "contenders")
        )
        texts = materialize(texts.join(candidate_ids, "id", "semi"), "contender-texts")
        registers = representatives.select("id", "size", "registers")

        def find_edges(groups: DataFrame) -> DataFrame:
            tile_rows = (
                _assign_tiles(groups, self.block_rows)
                .join(registers, "id")
                .select(*_parse_field_names(_TILE_ROW_SCHEMA))
            )
            candidates = map_groups(
                tile_rows, _TILE_ORDER, "registers", self._shortlisted, _TILE_ROW_SCHEMA
            )
            with_text = candidates.join(texts, "id")
            return map_groups(
                with_text, _TILE_ORDER, "text", self._confirmed, _EDGE_SCHEMA
            )

        edges = find_edges(_build_leader_groups(members))
        remaining = np.inf
        for attempt in count():
            roots = connected_components(edges, "id", "other")
            labeled_members = _with_component(members, roots)
            buckets = _find_large_buckets(labeled_members, attempt)
            oversized_buckets = buckets.filter(
                F.col("parties") > _TILING_THRESHOLD_BLOCKS * self.block_rows
            )
            prev_remaining = remaining
            remaining = oversized_buckets.agg(F.sum("parties")).first()[0] or 0
            if not 0 < remaining < _SHRINK_RATIO_THRESHOLD * prev_remaining:
                return find_edges(_build_bucket_groups(labeled_members, buckets)).union(
                    roots
                )
            reassigned_members = members.drop("leader").join(
                oversized_buckets, "bucket"
            )
            edges = find_edges(_build_leader_groups(reassigned_members)).union(roots)

    def _bucket_members(self, representatives: DataFrame) -> DataFrame:
        """Return `bucket`, `band`, `id`, `size` and `leader` for LSH buckets with multiple members."""

        def band_keys(registers: pa.Array) -> pa.Array:
            keys = self.sketch.band_keys(self._matrix(registers))
            return pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
            )

        keys = F.posexplode_outer(F.arrow_udf(band_keys, "array<long>")("registers"))
        bands = representatives.select("id", "size", keys.alias("band", "bucket"))
        shared_buckets = bands.groupBy("bucket").agg(
            F.min("id").alias("leader"), F.max("id").alias("last")
        )
        shared_buckets = materialize(
            shared_buckets.filter("leader < last").drop("last"), "shared-buckets"
        )
        return materialize(
            bands.join(broadcast_if_small(shared_buckets), "bucket"), "bucket-members"
        )

    def _sketched(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = shingle_sets(batch["text"], self.shingle)
        sums = [segment_sums(hashes, offsets) for hashes in (shingles, mix64(shingles))]
        return pa.record_batch(
            {
                "id": batch["id"],
                "size": np.diff(offsets),
                "digest": _matrix_to_binary_array(np.stack(sums, axis=1)),
                "registers": _matrix_to_binary_array(
                    self.sketch.registers(shingles, offsets)
                ),
            }
        )

    def _shortlisted(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Keep the rows that are in at least one candidate pair within their tile."""
        is_candidate = np.zeros(len(tiles), bool)
        for left, right in self._promising_pairs(tiles):
            is_candidate[left] = is_candidate[right] = True
        return tiles.filter(is_candidate)

    def _confirmed(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Return edges verified by exact Jaccard similarity, skipping already connected pairs."""
        shingles, offsets = shingle_sets(tiles["text"], self.shingle)
        codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
        sizes = np.diff(offsets)
        shingle_mask = np.zeros(len(codes), np.int32)
        components = tiles["component"].to_numpy().copy()
        edges = [np.empty((0, 2), np.int64)]
        for left, right in self._promising_pairs(tiles):
            runs = run_offsets(left)
            for row, candidates in zip(
                left[runs[:-1]].tolist(), np.split(right, runs[1:-1])
            ):
                if not len(
                    candidates := candidates[components[candidates] != components[row]]
                ):
                    continue
                row_codes = codes[offsets[row] : offsets[row + 1]]
                shingle_mask[row_codes] = 1
                hits = shingle_mask[
                    codes[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                shingle_mask[row_codes] = 0
                intersection = segment_sums(hits, sizes_to_offsets(sizes[candidates]))
                union = np.maximum(sizes[row] + sizes[candidates] - intersection, 1)
                if len(
                    matched := components[
                        candidates[100 * intersection >= self.percent * union]
                    ]
                ):
                    matched = np.unique(matched)
                    edges.append(
                        np.stack(np.broadcast_arrays(components[row], matched), axis=1)
                    )
                    components[np.isin(components, matched)] = components[row]
        return pa.record_batch(list(np.concatenate(edges).T), ["id", "other"])

    def _promising_pairs(self, tiles: pa.RecordBatch) -> Iterator[Pairs]:
        """Yield batches of row index pairs that pass the size and estimated similarity filters.

        A pair that collides in several bands is only handled in the first of them.
        """
        registers = self._matrix(tiles["registers"])
        keys = self.sketch.band_keys(registers)
        threshold = self.percent / 100
        bands = tiles["band"].to_numpy()
        sizes = tiles["size"].to_numpy()
        components = tiles["component"].to_numpy()
        for left, right in _iter_candidate_pairs(
            tiles["tile"].to_numpy(), tiles["side"].to_numpy()
        ):
            pair_sizes = sizes[left], sizes[right]
            is_eligible = 100 * np.minimum(*pair_sizes) >= self.percent * np.maximum(
                *pair_sizes
            )
            is_eligible &= components[left] != components[right]
            left = left[is_eligible]
            right = right[is_eligible]
            is_first_band = np.argmax(keys[left] == keys[right], axis=1) >= bands[left]
            left = left[is_first_band]
            right = right[is_first_band]
            estimates, sample_sizes = self.sketch.similarity(
                registers[left], registers[right], sizes[left], sizes[right]
            )
            std_error = np.sqrt(threshold * (1 - threshold) / sample_sizes)
            is_similar = (
                estimates
                >= threshold - _ESTIMATE_SLACK * std_error - 1 / self.sketch.buckets
            )
            yield left[is_similar], right[is_similar]

    def _matrix(self, registers: pa.Array) -> np.ndarray:
        return np.frombuffer(concat_texts(registers)[0], np.uint16).reshape(
            -1, self.sketch.buckets
        )


def _build_leader_groups(members: DataFrame) -> DataFrame:
    """Build one group per leader, with the leader as `party` 0 and its followers as `party` 1."""
    followers = members.filter("leader <> id").groupBy("id")
    followers = followers.agg(
        F.mode("leader", True).alias("group"), F.max("size").alias("size")
    )
    stack_expr = "stack(2, id, size, 1L, group, 0L, 0L) AS (id, size, party)"
    group_members = followers.selectExpr("group", stack_expr)
    return group_members.distinct().selectExpr("*", "0 AS band", "id AS component")


def _find_large_buckets(members: DataFrame, seed: int) -> DataFrame:
    """Find buckets that have many components or a dominant one.

    Returns the component count as `parties`, the dominant component (if any) as `crowd`, and a
    pseudorandom `leader` determined by `seed`.
    """
    random_member = F.min(F.struct(F.xxhash64("id", F.lit(seed)), "id"))
    buckets = (
        members.groupBy("bucket", "component")
        .agg(*alias_columns(members="count(*)", lot=random_member))
        .groupBy("bucket")
        .agg(
            *alias_columns(
                parties="count(*)",
                top="max(struct(members, component))",
                lot="min(lot)",
            )
        )
        .withColumn(
            "crowd",
            F.expr(
                f"if(top.members >= {_DOMINANT_COMPONENT_THRESHOLD}, top.component, NULL)"
            ),
        )
        .filter(f"crowd IS NOT NULL OR parties > {_TILING_THRESHOLD_BLOCKS}")
        .selectExpr("bucket", "parties", "crowd", "lot.id AS leader")
    )
    return materialize(buckets, "large-buckets")


def _build_bucket_groups(members: DataFrame, large_buckets: DataFrame) -> DataFrame:
    """Build one group per bucket, with one `party` per component.

    Near duplicates share a bucket in every band, which would shuffle their texts once per band. To
    avoid this, a dominant component (`crowd`) is moved to its own group, where it is compared once
    with all other members of its buckets.
    """
    bucket_struct = "struct(bucket AS group, band, component AS party)"
    dominant_struct = (
        "struct(crowd AS group, 0 AS band, bigint(component = crowd) AS party)"
    )
    groups_expr = f"""inline(CASE WHEN crowd IS NULL THEN array({bucket_struct})
        WHEN crowd = component THEN array({dominant_struct}) ELSE array({bucket_struct}, {dominant_struct}) END)"""
    with_dominant = members.join(
        large_buckets.select("bucket", "crowd").dropna(), "bucket", "left"
    )
    return with_dominant.selectExpr("id", "size", "component", groups_expr).distinct()


def _assign_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Assign the `members` of each `group` to tiles so any two with different `party` share a tile.

    The largest `party` is hash-partitioned into its own (closed) blocks, which are numbered after
    the (open) blocks of all other members and are never paired with each other. A group with a
    single `party` produces no tiles.
    """
    members = materialize(members, "group-members")
    weight = F.sum(1 + F.col("size") / _SHINGLES_PER_PLACE).cast("long").alias("places")
    layouts = (
        members.groupBy("group", "party")
        .agg(weight)
        .groupBy("group")
        .agg(
            F.max(F.struct("places", "party")).alias("largest"),
            F.sum("places").alias("places"),
        )
        .filter("places > largest.places")
        .selectExpr(
            "group",
            "largest.party AS largest_party",
            f"ceil((places - largest.places) / {block_rows}) AS open_blocks",
            f"ceil(largest.places / {block_rows}) AS closed_blocks",
        )
    )
    is_open = F.col("party") != F.col("largest_party")
    id_hash = F.xxhash64("id")
    open_blocks = F.col("open_blocks")
    own_block = F.col("block")
    other_block = F.col("other_block")
    block = F.when(is_open, F.pmod(id_hash, open_blocks))
    block = block.otherwise(open_blocks + F.pmod(id_hash, "closed_blocks"))
    num_paired_blocks = open_blocks + F.when(is_open, F.col("closed_blocks")).otherwise(
        0
    )
    return (
        members.join(materialize(layouts, "group-layouts"), "group")
        .withColumn("block", block)
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1))
        )
        .select(
            F.xxhash64(
                "group",
                F.least(own_block, other_block),
                F.greatest(own_block, other_block),
            ).alias("tile"),
            _get_tile_side(own_block, other_block).alias("side"),
            "id",
            "band",
            "component",
        )
    )


def _get_tile_side(block: Column, other_block: Column) -> Column:
    return (
        F.when(block == other_block, _BOTH_SIDES)
        .when(block < other_block, _LEFT)
        .otherwise(_RIGHT)
    )


def _iter_candidate_pairs(tiles: np.ndarray, sides: np.ndarray) -> Iterator[Pairs]:
    """Yield batches of row index pairs to compare. Rows must be sorted by tile and side."""

    def get_run_ends(*columns: np.ndarray) -> np.ndarray:
        runs = run_offsets(*columns)
        return np.repeat(runs[1:], np.diff(runs))

    rows = np.arange(len(tiles))
    right_starts = np.where(sides == _BOTH_SIDES, rows + 1, get_run_ends(tiles, sides))
    counts = get_run_ends(tiles) - right_starts
    for batch in split_by_weight(counts, _PAIR_BATCH_SIZE):
        yield np.repeat(rows[batch], counts[batch]), concat_ranges(
            right_starts[batch], counts[batch]
        )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("id", "root"), "id", "left")
    return joined.withColumn("component", F.coalesce("root", "id")).drop("root")


def _matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    return split_buffer(
        matrix.tobytes(), np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def _parse_field_names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]
