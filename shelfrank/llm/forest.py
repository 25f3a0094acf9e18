"""A MinHash LSH forest (Bawa, Condie and Ganesan, WWW 2005), stored as one sorted table.

Each tree is a trie whose paths are sequences of MinHash values. Two texts share a prefix of length
`d` with probability `similarity ** d`. Sorting by path makes the leaves under any trie node
contiguous, so one pass over adjacent rows finds every leaf that shares a node with another.

The prefix is shortened until the target recall is reached. Recall is measured by giving every text
a probe: a copy with just enough shingles removed to put it at the similarity threshold.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, substring, xxhash64

from shelfrank.llm.frames import apply_row_udf

_STEP_DTYPE = np.dtype(">u2")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 256


def shingle_words(text: str) -> list[bytes]:
    """Lowercase the text and split it into words on ASCII whitespace."""
    return text.lower().encode().split()


@dataclass(frozen=True)
class LSHForest:
    """MinHash LSH candidate generation for a given similarity threshold and target recall.

    Attributes:
        threshold: Minimum Jaccard similarity for two texts to be linked.
        words: Number of words per shingle. A shorter text is a single shingle.
        recall: Target recall for pairs at the threshold. More similar pairs have higher recall.
        trees: Number of trees. More trees allow longer prefixes, and so produce fewer candidates.
        height: Number of MinHash values per path.
        crowd: Node size above which texts are regrouped by their rarest shingles.
    """

    threshold: float = 0.8
    words: int = 5
    recall: float = 0.9999
    trees: int = 36
    height: int = 10
    crowd: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.words, self.trees, self.height) < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and the sizes must be positive"
            )
        if self.expected_recall(1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall}"
            )

    def expected_recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold collides at `depth` in some tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    def matching_depth(self, probe_counts: Mapping[int, int]) -> int:
        """Return the longest prefix length at which measured and expected recall meet the target.

        `probe_counts` is a histogram of the longest prefix each text shares with its probe.
        """
        recalled = 0
        required = self.recall * sum(probe_counts.values())
        for depth in range(self.height, 1, -1):
            recalled += probe_counts.get(depth, 0)
            if recalled >= required and self.expected_recall(depth) >= self.recall:
                return depth
        return 1

    def sketch(self, text: Column) -> Column:
        """Return a struct of `paths` and `probe_depth`, both null if the text has no words."""
        return apply_row_udf(self._sketch, "paths binary, probe_depth int", text)

    def shingles(self, text: Column) -> Column:
        """Return an array of the text's distinct 64-bit shingle hashes."""
        return apply_row_udf(
            lambda t: np.unique(self._hashes(t)).view(np.int64), "array<long>", text
        )

    def leaves(self, sketches: DataFrame) -> DataFrame:
        """Return one row per `digest` and tree, with its `path` and `matched` prefix length.

        `matched` is the length of the longest prefix shared with another leaf. The range partition
        key includes the digest, so even a single skewed node is split across tasks. A leaf at a
        batch boundary cannot be compared with both neighbours and is treated as a full match.
        """
        width = (self.height + 1) * _STEP_DTYPE.itemsize
        paths = [
            substring("paths", tree * width + 1, width) for tree in range(self.trees)
        ]
        leaves = sketches.select(explode(array(*paths)).alias("path"), "digest")
        sorted_leaves = leaves.repartitionByRange(
            "path", "digest"
        ).sortWithinPartitions("path")
        return sorted_leaves.mapInArrow(
            self._match, "path binary, digest binary, matched long"
        )

    def shared_nodes(self, sketches: DataFrame, depth: int) -> DataFrame:
        """Return each leaf's `digest` and its `node` at `depth`, excluding known singletons."""
        prefix = substring("path", 1, (depth + 1) * _STEP_DTYPE.itemsize)
        matched_leaves = self.leaves(sketches).filter(col("matched") >= depth)
        return matched_leaves.select(xxhash64(prefix).alias("node"), "digest")

    @cached_property
    def _multipliers(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return rng.integers(0, 1 << 32, self.trees * self.height, np.uint32) | 1

    def _minima(self, shingles: np.ndarray) -> np.ndarray:
        min_hashes = np.full_like(self._multipliers, 0xFFFFFFFF)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            hashes = (
                shingles[start : start + _SHINGLES_PER_BATCH, None] * self._multipliers
            )
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return min_hashes.reshape(self.trees, self.height)

    def _hashes(self, text: str) -> np.ndarray:
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, shingle_words(text)), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        shingle_size = min(self.words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
        for i in range(shingle_size):
            hashes = (
                hashes ^ hashes >> 29 ^ word_hashes[i : i + len(hashes)]
            ) * _HASH_MULTIPLIER
        return hashes

    def _sketch(self, text: str) -> tuple[bytes | None, int | None]:
        if not len(hashes := self._hashes(text)):
            return None, None
        sorted_hashes = np.sort((hashes >> 32).astype(np.uint32) | 1)
        shingles = sorted_hashes[
            np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
        ]

        probe_size = math.ceil(self.threshold * len(shingles))
        probe = self._minima(shingles[:probe_size])
        signature = np.minimum(probe, self._minima(shingles[probe_size:]))
        # Prefix each path with its tree index. A MinHash's low bits are random, so truncate to them.
        paths = np.column_stack([np.arange(self.trees), signature >> 1]).astype(
            _STEP_DTYPE
        )
        return paths.tobytes(), int(
            (probe == signature).cumprod(axis=1).sum(axis=1).max()
        )

    def _match(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path_bytes = b"".join(batch["path"].to_numpy(zero_copy_only=False))
            paths = np.frombuffer(path_bytes, _STEP_DTYPE).reshape(
                len(batch), self.height + 1
            )
            depths = (paths[1:] == paths[:-1]).cumprod(axis=1).sum(axis=1) - 1
            depths = np.concatenate([[self.height], depths, [self.height]])
            yield batch.append_column(
                "matched", pa.array(np.maximum(depths[:-1], depths[1:]))
            )
