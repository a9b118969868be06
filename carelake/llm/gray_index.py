"""Match 64-bit fingerprints within a Hamming distance using a Gray-ordered hierarchical index.

Fingerprints are sorted by Gray rank, so neighbours share most of their leading bits. Each node of a
tree over that order stores the bits common to all its descendants as ``ones`` and ``zeros``
bitmasks; all other bits are ignored. Node pairs whose bitmasks already differ too much are pruned
along with their subtrees (the index follows Tang et al., 2015).

To allow pruning from the first bit, each fingerprint is split into ``distance + 1`` segments and
indexed once per segment rotation. By the cycle lemma, any two matching fingerprints have a rotation
in which the first n segments differ in fewer than n bits, for every n, so no match is missed.

The upper nodes are rows that Spark joins level by level. Their leaves are *pages* of bounded size,
whose subtrees are arrays within a task. Dense regions only produce more pages.
"""

import functools
import operator
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    col,
    expr,
    inline,
    lit,
    shiftright,
    struct,
    zeroifnull,
)

from carelake.session import materialize, materialize_with_metrics, shuffle_partitions

PAGE_SIZE = 16_384
FAN_OUT_BITS = 4
NODE_PAIRS_PER_BATCH = 32_768
SIGN_BIT = -(2**63)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the same components as all pairs within ``max_distance``.

    ``fingerprints`` must have unique values in the bigint column ``fingerprint``. Tasks reduce
    their matches to a spanning forest, so a dense cluster does not produce quadratic output.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits")
    segment_bounds = [
        64 * segment // (max_distance + 1) for segment in range(max_distance + 2)
    ]
    prefix_masks = [-1 << (64 - end) for end in segment_bounds[1:]]
    pages, height = _build_pages(fingerprints, segment_bounds[:-1], page_size)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = np.array(prefix_masks, np.int64).view(np.uint64)
        for batch in batches:
            for rotation, is_same_page, *sides in zip(*batch.columns, strict=True):
                left, right = (side.values.to_numpy().view(np.uint64) for side in sides)
                edges = _search_pages(left, right, is_same_page.as_py(), masks)
                unrotated = (
                    edges >> rotation.as_py() | edges << (64 - rotation.as_py()) % 64
                )
                yield pa.record_batch(list(unrotated.view(np.int64)), ["a", "b"])

    pairs = _find_candidate_page_pairs(pages, height, prefix_masks)
    for side in "ab":
        codes = pages.select(
            "turn", col("page").alias(side), col("codes").alias(f"{side}_codes")
        )
        pairs = pairs.join(codes.hint("merge"), ["turn", side])
    candidates = pairs.select(
        "turn", (col("a") == col("b")).alias("is_same"), "a_codes", "b_codes"
    )
    return candidates.mapInArrow(search_partition, "a bigint, b bigint")


def _build_pages(
    fingerprints: DataFrame, rotations: list[int], page_size: int
) -> tuple[DataFrame, int]:
    """Return each rotation's pages, numbered in Gray order, and the tree height above them."""
    rotated_codes = [
        struct(
            lit(rotation).alias("turn"),
            expr(
                f"fingerprint << {rotation} | fingerprint >>> {64 - rotation} AS code"
            ),
        )
        for rotation in rotations
    ]
    ranked = fingerprints.select(inline(array(*rotated_codes))).withColumn(
        "rank", col("code")
    )
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    sort_keys = ["turn", col("rank").bitwiseXOR(SIGN_BIT)]
    n_partitions = shuffle_partitions(fingerprints.sparkSession)
    sorted_codes = ranked.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)

    def paginate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for page_index, (rotation, codes) in enumerate(
            _split_into_pages(batches, page_size)
        ):
            yield pa.record_batch(
                {
                    "turn": [rotation],
                    "part": [TaskContext.get().partitionId()],
                    "number": [page_index],
                    "ones": [np.bitwise_and.reduce(codes)],
                    "zeros": [np.bitwise_and.reduce(~codes)],
                    "codes": [codes],
                }
            )

    pages, metrics = materialize_with_metrics(
        sorted_codes.select("turn", "code").mapInArrow(
            paginate_partition,
            "turn bigint, part bigint, number bigint, ones bigint, zeros bigint, "
            "codes array<bigint>",
        ),
        last=zeroifnull(F.max("number")),
    )
    partition_stride = metrics["last"] + 1
    height = -(-(n_partitions * partition_stride - 1).bit_length() // FAN_OUT_BITS)
    return (
        pages.withColumn("page", col("part") * partition_stride + col("number")),
        height,
    )


def _split_into_pages(
    batches: Iterable[pa.RecordBatch], page_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    current_rotation = None
    buffer = np.empty(0, np.int64)
    for batch in batches:
        rotations = batch["turn"].to_numpy()
        codes = batch["code"].to_numpy()
        for rotation in np.unique(rotations).tolist():
            if rotation != current_rotation and len(buffer):
                yield current_rotation, buffer
                buffer = buffer[:0]
            current_rotation = rotation
            buffer = np.append(buffer, codes[rotations == rotation])
            while len(buffer) >= page_size:
                yield current_rotation, buffer[:page_size]
                buffer = buffer[page_size:]
    if len(buffer):
        yield current_rotation, buffer


def _find_candidate_page_pairs(
    pages: DataFrame, height: int, prefix_masks: list[int]
) -> DataFrame:
    """Traverse each rotation's tree to find the page pairs ``a <= b`` that may contain a match."""
    page_masks = materialize(pages.select("turn", "page", "ones", "zeros"))
    diff_bits = expr("a.ones & b.zeros | a.zeros & b.ones")
    pairs = page_masks.select("turn", lit(0).alias("a"), lit(0).alias("b")).distinct()
    for level in reversed(range(height)):
        nodes = page_masks.groupBy(
            "turn", shiftright("page", level * FAN_OUT_BITS).alias("node")
        )
        nodes = nodes.agg(
            bit_and("ones").alias("ones"), bit_and("zeros").alias("zeros")
        )
        for side in "ab":
            children = nodes.select(
                "turn",
                shiftright("node", FAN_OUT_BITS).alias("parent"),
                struct("node", "ones", "zeros").alias(side),
            )
            pairs = pairs.withColumnRenamed(side, "parent").join(
                children, ["turn", "parent"]
            )
            pairs = pairs.drop("parent")
        pairs = pairs.filter(
            (col("a.node") <= col("b.node"))
            & _is_within_distance(diff_bits, prefix_masks)
        )
        pairs = pairs.select("turn", col("a.node").alias("a"), col("b.node").alias("b"))
    return pairs


def _is_within_distance(diff_bits: Column, prefix_masks: list[int]) -> Column:
    masks = [lit(mask).cast("bigint") for mask in prefix_masks]
    conditions = [
        bit_count(diff_bits.bitwiseAND(mask)) <= limit
        for limit, mask in enumerate(masks)
    ]
    return functools.reduce(operator.and_, conditions)


def _search_pages(
    left: np.ndarray, right: np.ndarray, is_same_page: bool, prefix_masks: np.ndarray
) -> np.ndarray:
    """Search two pages for matches and return a spanning forest as a 2 x N array of edges."""
    height = (max(len(left), len(right)) - 1).bit_length()
    sides = [left] if is_same_page else [left, right]
    # Pad each page with its last code so the pages form the two halves of a perfect binary tree.
    codes = np.concatenate(
        [np.pad(side, (0, 2**height - len(side)), "edge") for side in sides]
    )
    is_valid = np.concatenate([np.arange(2**height) < len(side) for side in sides])
    levels = [(codes, ~codes)]
    for _ in range(height):
        levels.append(tuple(bits[0::2] & bits[1::2] for bits in levels[-1]))

    roots = np.arange(len(codes))
    stack = [(height, np.array([0]), np.array([len(sides) - 1]))]
    while stack:
        level, a, b = stack.pop()
        ones, zeros = levels[level]
        diff_bits = ones[a] & zeros[b] | zeros[a] & ones[b]
        is_candidate = (a <= b) & is_valid[a << level] & is_valid[b << level]
        is_candidate &= ~_are_connected(roots.reshape(len(ones), -1), a, b)
        for limit, mask in enumerate(prefix_masks):
            is_candidate &= np.bitwise_count(diff_bits & mask) <= limit
        a, b = a[is_candidate], b[is_candidate]
        if level == 0:
            roots = _merge_components(roots, a, b)
            continue
        a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
        for start in range(0, len(a), NODE_PAIRS_PER_BATCH):
            chunk = slice(start, start + NODE_PAIRS_PER_BATCH)
            stack.append((level - 1, a[chunk], b[chunk]))
    edges = np.stack([codes, codes[roots]])
    return edges[:, edges[0] != edges[1]]


def _are_connected(
    roots_by_node: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Check whether both subtrees are already in one component, making further edges redundant."""
    first_root = roots_by_node[:, 0]
    is_single_component = (roots_by_node == first_root[:, None]).all(axis=1)
    return (
        is_single_component[a]
        & is_single_component[b]
        & (first_root[a] == first_root[b])
    )


def _merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components of each (``a``, ``b``) pair, with full path compression."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
