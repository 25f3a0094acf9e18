"""Harmonic bin packing of tokenized documents into training sequences.

A piece with more than `capacity / (j + 1)` and at most `capacity / j` tokens has size class `j`, and
a sequence of that class holds exactly `j` pieces (Lee and Lee, "A simple on-line bin-packing
algorithm", JACM 1985). The shortest pieces share the last class and are packed next-fit. Since any
`j` pieces of a class fit together, partitions are packed independently: there is no shuffle, and
each task keeps one open sequence per class.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfrank.llm.bpe import TOKEN_DTYPE

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long,"
    " offset long, size_class int"
)
_PIECES_PER_BATCH = 2000
_SEQUENCES_PER_TASK = 1 << 32


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int


def _sequence_length(sequence: list[_Piece]) -> int:
    return sum(piece.length for piece in sequence)


@dataclass(frozen=True)
class HarmonicPacking:
    """Strategy for splitting documents into pieces and packing them by size class.

    Attributes:
        capacity: The maximum number of tokens per sequence.
        classes: The number of size classes. The last one holds all shorter pieces.
        slack: The maximum padding per piece. A piece that would need more is split to fill a slot
            of the next class exactly. Set this to `capacity` to never split a document that fits
            in one sequence.
    """

    capacity: int = 1024
    classes: int = 32
    slack: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 1 or self.slack < 0:
            raise ValueError(
                "capacity and classes must be positive, and slack not negative"
            )

    def size_class(self, length: int) -> int:
        """Return the size class for a piece of `length` tokens."""
        return min(self.capacity // length, self.classes)

    def cut(self, n_tokens: int) -> Iterator[tuple[int, int]]:
        """Split a document of `n_tokens` tokens, yielding the `(start, length)` of each piece."""
        start = 0
        while start < n_tokens:
            length = min(n_tokens - start, self.capacity)
            size_class = self.size_class(length)
            if (
                size_class < self.classes
                and self.capacity // size_class - length > self.slack
            ):
                length = self.capacity // (size_class + 1)
            yield start, length
            start += length

    def fill(
        self, pieces: Iterable[_Piece]
    ) -> Iterator[tuple[int | None, list[_Piece]]]:
        """Yield `(size_class, sequence)` pairs. Leftovers use first-fit decreasing, with class None."""
        open_sequences: dict[int, list[_Piece]] = {}
        for piece in pieces:
            size_class = self.size_class(piece.length)
            if (
                _sequence_length(open_sequences.get(size_class, [])) + piece.length
                > self.capacity
            ):
                yield size_class, open_sequences.pop(size_class)
            open_sequences.setdefault(size_class, []).append(piece)
            if len(open_sequences[size_class]) == size_class < self.classes:
                yield size_class, open_sequences.pop(size_class)

        mixed_sequences: list[list[_Piece]] = []
        remaining = [
            piece for sequence in open_sequences.values() for piece in sequence
        ]
        for piece in sorted(remaining, key=lambda piece: -piece.length):
            candidates = (
                s
                for s in mixed_sequences
                if _sequence_length(s) + piece.length <= self.capacity
            )
            if (sequence := next(candidates, None)) is None:
                mixed_sequences.append(sequence := [])
            sequence.append(piece)
        yield from ((None, sequence) for sequence in mixed_sequences)


DEFAULT_PACKING = HarmonicPacking()


def pack_documents(
    docs: DataFrame,
    packing: HarmonicPacking = DEFAULT_PACKING,
    end_token: int | None = None,
    doc_id: str = "doc_id",
    ids: str = "ids",
) -> DataFrame:
    """Append `end_token`, if set, to each document and pack every token into exactly one sequence.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's `doc_tokens`,
    its `ids`, its `sequence_id` and `offset` in that sequence, and the sequence's `size_class`.
    Sequence ids are unique but not consecutive. Each partition is sorted by document id so that
    task retries are deterministic.

    Null `ids` are treated as empty, and a document with no tokens produces no pieces. All rows are
    packed, including duplicates and rows with a null `doc_id`. Other columns are ignored.
    """
    schema = StructType.fromDDL(_PIECE_SCHEMA)
    arrow_type = to_arrow_type(schema)
    end_token_bytes = np.array(
        [] if end_token is None else [end_token], TOKEN_DTYPE
    ).tobytes()

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
        for batch in batches:
            for document_id, encoded_ids in zip(
                batch["doc_id"].to_pylist(), batch["ids"], strict=True
            ):
                tokens = np.frombuffer(
                    (encoded_ids.as_py() or b"") + end_token_bytes, TOKEN_DTYPE
                )
                for start, length in packing.cut(len(tokens)):
                    piece_bytes = tokens[start : start + length].tobytes()
                    yield _Piece(document_id, start, length, piece_bytes, len(tokens))

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        base_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for sequence_id, (size_class, sequence) in enumerate(
            packing.fill(split_documents(batches)), base_id
        ):
            offset = 0
            for piece in sequence:
                yield *piece, sequence_id, offset, size_class
                offset += piece.length

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = assign_sequences(batches)
        while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, arrow_type))

    tokenized = docs.select(
        docs[doc_id].cast("long").alias("doc_id"), docs[ids].alias("ids")
    )
    return tokenized.sortWithinPartitions("doc_id", "ids").mapInArrow(
        pack_partition, schema
    )
