"""Hamming-distance similarity join on 64-bit fingerprints, using a Gray-order hierarchical index.

This follows the HA-index of Tang et al. (EDBT 2015). Fingerprints are sorted by their rank in the
Gray code, so that neighbours share most of their leading bits. Each internal node stores only the
pattern that all its descendants share: the bits set in all (``ones``) and in none (``zeros``). A
pair of nodes is expanded only while the number of conflicting bits in their patterns, which can
only grow with depth, stays within the maximum distance.

Fingerprints at distance ``d`` agree on one of ``d + 1`` blocks of bits, so the index is built once
with each block rotated to the front, and nodes that differ in that block are pruned too. The sorted
keys are split into pages of bounded size, regardless of skew. Spark joins traverse the levels above
the pages, and a task traverses the levels within a pair of pages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
)

from rowtide.llm.arrays import run_start_mask, steps
from rowtide.llm.tasks import Batches, map_batches
from rowtide.workspace import materialize

_PAGE_SCHEMA = "rotation int, first_rank long, last_rank long, ones long, zeros long, keys array<long>"
_PAGE_FAN_OUT = 16
_NODE_FAN_OUT = 4
_PAIRS_PER_STEP = 2**14

Level = tuple[np.ndarray, np.ndarray]
"""The ``ones`` and ``zeros`` bitmasks of each node in a tree level."""


@dataclass(frozen=True)
class GrayIndex:
    max_distance: int
    page_size: int = 10_000

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < 64:
            raise ValueError("max_distance must be between 0 and 63")

    @property
    def _block_bits(self) -> int:
        return 64 // (self.max_distance + 1)

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return ``(node, peer)`` edges that connect the distinct values of ``fingerprint``.

        The edges give the same connected components as all pairs within ``max_distance``, but each
        task reduces its pairs to a spanning forest, so a dense cluster's edge count stays linear.
        """
        pages = materialize(self._pages(fingerprints))
        page_keys = pages.select("rotation", "first_rank", "keys")
        cross_page = (
            self._page_pairs(pages.drop("keys"))
            .join(
                page_keys.toDF("rotation", "left_page", "left"),
                ["rotation", "left_page"],
            )
            .join(
                page_keys.toDF("rotation", "right_page", "right"),
                ["rotation", "right_page"],
            )
            .select("rotation", "left", "right")
        )
        same_page = pages.selectExpr(
            "rotation", "keys AS left", "CAST(NULL AS array<long>) AS right"
        )
        return map_batches(
            same_page.unionByName(cross_page), self._link_pages, "node long, peer long"
        )

    def _pages(self, fingerprints: DataFrame) -> DataFrame:
        rotations = [block * self._block_bits for block in range(self.max_distance + 1)]
        key_expr = "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, 64 - rotation)"
        entries = (
            fingerprints.select(
                "fingerprint", explode(lit(rotations)).alias("rotation")
            )
            .selectExpr("rotation", f"{key_expr} AS key")
            .withColumn("rank", gray_rank(col("key")))
            .orderBy("rotation", "rank")
        )
        return map_batches(entries, self._cut_pages, _PAGE_SCHEMA)

    def _cut_pages(self, batches: Batches) -> Batches:
        for batch in batches:
            rotations, keys, ranks = (column.to_numpy() for column in batch.columns)
            is_page_start = run_start_mask(rotations)
            is_page_start[:: self.page_size] = True
            starts = np.flatnonzero(is_page_start)
            offsets = np.append(starts, len(keys))
            yield pa.record_batch(
                {
                    "rotation": rotations[starts],
                    "first_rank": ranks[starts],
                    "last_rank": ranks[offsets[1:] - 1],
                    "ones": np.bitwise_and.reduceat(keys, starts),
                    "zeros": np.bitwise_and.reduceat(~keys, starts),
                    "keys": pa.ListArray.from_arrays(offsets, keys),
                }
            )

    def _page_pairs(self, pages: DataFrame) -> DataFrame:
        """Find candidate pairs of distinct pages by traversing the index top-down.

        One tree is built for each value of the leading block that spans multiple pages.
        """
        tree_cols = ["rotation", "block"]
        block_bounds = [
            shiftright(rank, 64 - self._block_bits)
            for rank in ("first_rank", "last_rank")
        ]
        tree_window = Window.partitionBy(*tree_cols).orderBy("first_rank")
        leaves = materialize(
            pages.withColumn(
                "block", explode(array_distinct(array(*block_bounds)))
            ).withColumn("place", row_number().over(tree_window) - 1)
        )
        max_leaf_index = leaves.agg(F.max("place")).first()[0] or 0
        spans = [1]
        while spans[-1] * _PAGE_FAN_OUT <= max_leaf_index:
            spans.append(spans[-1] * _PAGE_FAN_OUT)

        pairs = leaves.where("place = 1").selectExpr(
            *tree_cols, "0L AS left", "0L AS right"
        )
        for span in reversed(spans):
            agg_exprs = "bit_and(ones) AS ones, bit_and(zeros) AS zeros, min(first_rank) AS page"
            nodes = (
                leaves.groupBy(*tree_cols, expr(f"place DIV {span} AS id"))
                .agg(expr(f"struct({agg_exprs}) AS node"))
                .selectExpr(*tree_cols, f"id DIV {_PAGE_FAN_OUT}", "struct(id, node.*)")
            )
            min_distance = expr("bit_count(a.ones & b.zeros | a.zeros & b.ones)")
            candidates = (
                pairs.join(nodes.toDF(*tree_cols, "left", "a"), [*tree_cols, "left"])
                .join(nodes.toDF(*tree_cols, "right", "b"), [*tree_cols, "right"])
                .where(expr("a.id <= b.id") & (min_distance <= self.max_distance))
            )
            pairs = candidates.selectExpr(*tree_cols, "a.id AS left", "b.id AS right")
        return candidates.where("a.id < b.id").selectExpr(
            "rotation", "a.page AS left_page", "b.page AS right_page"
        )

    def _link_pages(self, batches: Batches) -> Batches:
        for batch in batches:
            for rotation, *sides in zip(*batch.columns):
                pages = [
                    side.values.to_numpy().view(np.uint64)
                    for side in sides
                    if side.is_valid
                ]
                keys = np.concatenate(pages)
                roots = np.arange(len(keys))
                for left, right in self._close_pairs(pages[0], pages[-1]):
                    _union_sets(roots, left, right + len(keys) - len(pages[-1]))
                shift = rotation.as_py()
                fingerprints = ((keys >> shift) | (keys << (-shift % 64))).view(
                    np.int64
                )
                non_roots = np.flatnonzero(roots != np.arange(len(keys)))
                yield pa.record_batch(
                    {
                        "node": fingerprints[non_roots],
                        "peer": fingerprints[roots[non_roots]],
                    }
                )

    def _close_pairs(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of keys within ``max_distance`` that share the leading block.

        Pairs are yielded in chunks of bounded size.
        """
        trees = [[(keys, ~keys)] for keys in (left, right)]
        while any(len(tree[-1][0]) > 1 for tree in trees):
            for tree in trees:
                tree.append(_build_parent_level(tree[-1]))
        left_child, right_child = np.divmod(np.arange(_NODE_FAN_OUT**2), _NODE_FAN_OUT)
        stack = [(len(trees[0]) - 1, np.array([0]), np.array([0]))]
        while stack:
            height, a, b = stack.pop()
            (a_ones, a_zeros), (b_ones, b_zeros) = (tree[height] for tree in trees)
            is_valid = (
                (a < len(a_ones)) & (b < len(b_ones)) & ((a <= b) | (left is not right))
            )
            a, b = a[is_valid], b[is_valid]
            diff_bits = a_ones[a] & b_zeros[b] | a_zeros[a] & b_ones[b]
            is_close = np.bitwise_count(diff_bits) <= self.max_distance
            is_close &= diff_bits >> (64 - self._block_bits) == 0
            if height == 0:
                yield a[is_close], b[is_close]
                continue
            a = (a[is_close, None] * _NODE_FAN_OUT + left_child).ravel()
            b = (b[is_close, None] * _NODE_FAN_OUT + right_child).ravel()
            stack += [
                (height - 1, a[chunk], b[chunk])
                for chunk in steps(len(a), _PAIRS_PER_STEP)
            ]


def gray_rank(code: Column) -> Column:
    """Return the Gray code rank of a 64-bit word, minus 2^63 so that it sorts as a signed long."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code.bitwiseXOR(lit(-(2**63)))


def _build_parent_level(level: Level) -> Level:
    ones, zeros = level
    starts = np.arange(0, len(ones), _NODE_FAN_OUT)
    return np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, pointing every entry of ``roots`` to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed
