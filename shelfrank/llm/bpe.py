"""Byte-pair encoding and decoding by forced-boundary splitting.

Two bytes that are not adjacent in any vocabulary token can never be merged, so a word always has a
token boundary between them. The fragments between these boundaries are encoded independently and
their tokens concatenated. Because fragments are short and independent, the merge steps for a whole
batch are vectorized, with one fragment per matrix row.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers, the format that
training data loaders memory-map.
"""

import heapq
import json
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers import Regex, Tokenizer, pre_tokenizers

from shelfrank.llm.frames import apply_batch_udf, sanitize_text

TOKEN_DTYPE = np.dtype("<u4")

# The word-splitting regex built into the `ByteLevel` pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_MAX_MATRIX_WIDTH = 48
_UNICODE_CLASS_PATTERN = re.compile(r"\\p\{\w+\}|\\s")
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


def _build_byte_decoder() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }


def _compile_word_patterns(pattern: str) -> tuple[re.Pattern, re.Pattern]:
    """Compile `pattern` into a much faster BMP-only regex and a general regex for any text.

    Unicode classes are expanded to the ranges that `tokenizers` uses, so matching does not depend
    on Python's Unicode version.
    """
    pattern = pattern.replace(r"\S", r"[^\s]")
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    class_ranges = {}
    for name in set(_UNICODE_CLASS_PATTERN.findall(pattern)):
        splitter = pre_tokenizers.Split(Regex(f"{name}+"), "removed", invert=True)
        class_ranges[name] = [
            (run[0], run[-1]) for run, _ in splitter.pre_tokenize_str(characters)
        ]

    def compile_up_to(max_char: str) -> re.Pattern:
        def format_ranges(match: re.Match) -> str:
            ranges = (
                bounds for bounds in class_ranges[match[0]] if bounds[0] <= max_char
            )
            return "".join("-".join(map(re.escape, bounds)) for bounds in ranges)

        def expand_class(match: re.Match) -> str:
            expanded = _UNICODE_CLASS_PATTERN.sub(format_ranges, match[0])
            return expanded if match[0].startswith("[") else f"[{expanded}]"

        return re.compile(
            re.sub(
                rf"\[[^\]]*\]|{_UNICODE_CLASS_PATTERN.pattern}", expand_class, pattern
            )
        )

    return compile_up_to("\uffff"), compile_up_to(characters[-1])


def _get_pretokenizer_pattern(config: dict | None) -> str:
    match config:
        case {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}:
            return _BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
            ]
        }:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {config}")


def _get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(values).to_numpy())])
    data_buffer = pa.concat_arrays([values]).buffers()[2]
    return offsets, np.frombuffer(data_buffer or b"", np.uint8, offsets[-1])


def _join_parts(
    parts: pa.Array, offsets: np.ndarray | pa.Array, separator: bytes
) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, parts), pa.scalar(separator)
    )


class Vocabulary:
    """A byte-level BPE model that loads a `tokenizers` JSON file and matches that library's ids.

    Attributes:
        joinable: Boolean matrix indicating whether each byte pair occurs within any token.
    """

    def __init__(self, path: str) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        model = config["model"]
        byte_decoder = _build_byte_decoder()
        self._check(config)
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]

        self._normalizer = Tokenizer.from_str(config_json).normalizer
        self._basic_words, self._any_words = _compile_word_patterns(
            _get_pretokenizer_pattern(config["pre_tokenizer"])
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(map(re.escape, self._added), key=len, reverse=True)
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        byte_chars = sorted(byte_decoder, key=byte_decoder.get)
        self._inner_ids = np.array([vocab[c] for c in byte_chars])
        self._final_ids = np.array([vocab[c + suffix] for c in byte_chars])
        self._pairs = pd.Index(
            [vocab[a] << 32 | vocab[b] for a, b in merges], dtype=np.int64
        )
        self._merged = np.array([vocab[a + b] for a, b in merges])
        # Every adjacent byte pair in a token spans the boundary of one of the merges that built it.
        self.joinable = np.zeros((256, 256), bool)
        for left, right in merges:
            self.joinable[byte_decoder[left[-1]], byte_decoder[right[0]]] = True

        self._decodes_bytes = config["decoder"] is not None
        id_to_bytes = {i: token.encode() for token, i in (vocab | self._added).items()}
        if self._decodes_bytes:
            base_tokens = vocab.keys() - self._added.keys()
            id_to_bytes |= {
                vocab[token]: bytes(map(byte_decoder.get, token))
                for token in base_tokens
            }
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        )

    @staticmethod
    def _check(config: dict) -> None:
        model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        token_options = ("single_word", "lstrip", "rstrip", "normalized")
        if (
            config["model"]["type"] != "BPE"
            or any(config["model"].get(option) for option in model_options)
            or any(
                token[option]
                for token in config["added_tokens"]
                for option in token_options
            )
            or (config["decoder"] and config["decoder"]["type"] != "ByteLevel")
        ):
            raise ValueError("only plain byte-level BPE vocabularies are supported")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Each distinct word in the batch is encoded only once."""
        words = pa.array(
            [self._words(text) for text in texts.to_pylist()], pa.list_(pa.string())
        )
        dict_encoded = words.flatten().dictionary_encode()
        tokens = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return _join_parts(tokens, words.offsets, b"")

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each id sequence to text. Without a decoder, tokens are joined with spaces."""
        offsets, data = _get_offsets_and_bytes(encoded)
        ids = data.view(TOKEN_DTYPE)
        unknown_indices = np.flatnonzero(ids >= len(self._spellings))
        offsets //= TOKEN_DTYPE.itemsize
        offsets -= np.searchsorted(unknown_indices, offsets)
        tokens = self._spellings.take(np.delete(ids, unknown_indices))
        joined = _join_parts(tokens, offsets, b"" if self._decodes_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _words(self, text: str) -> list[str]:
        words = []
        for i, part in enumerate(self._added_pattern.split(text)):
            if i % 2:
                words.append(part)
                continue
            if self._normalizer is not None:
                part = self._normalizer.normalize_str(part)
            pattern = (
                self._any_words if _NON_BMP_PATTERN.search(part) else self._basic_words
            )
            words += pattern.findall(part)
        return words

    def _encode_words(self, words: pa.Array) -> pa.Array:
        offsets, data = _get_offsets_and_bytes(words)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        tokens = self._encode_fragments(symbols, np.flatnonzero(is_boundary))
        for content, token_id in self._added.items():
            if (word_index := pc.index(words, content).as_py()) >= 0:
                tokens[offsets[word_index] : offsets[word_index + 1]] = -1
                tokens[offsets[word_index]] = token_id
        positions = np.flatnonzero(tokens >= 0)
        byte_offsets = (
            np.searchsorted(positions, offsets) * TOKEN_DTYPE.itemsize
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(tokens[positions].astype(TOKEN_DTYPE)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _encode_fragments(
        self, symbols: np.ndarray, boundaries: np.ndarray
    ) -> np.ndarray:
        """Return each fragment's tokens, left-aligned in its span of `symbols` and padded with -1.

        Fragments of equal width form a matrix. Each row is either finished or applies its
        lowest-ranked merge and moves to the matrix that is one column narrower.
        """
        tokens = np.full(len(symbols), -1)
        starts = boundaries[:-1]
        widths = np.diff(boundaries)
        for i in np.flatnonzero(widths > _MAX_MATRIX_WIDTH):
            merged = self._encode_long(
                symbols[boundaries[i] : boundaries[i + 1]].tolist()
            )
            tokens[boundaries[i] : boundaries[i] + len(merged)] = merged

        rows, offsets = symbols[:0], starts[:0]
        for width in range(min(widths.max(initial=0), _MAX_MATRIX_WIDTH), 0, -1):
            columns = np.arange(width)
            new_starts = starts[widths == width]
            rows = np.concatenate(
                [rows.reshape(-1, width), symbols[new_starts[:, None] + columns]]
            )
            offsets = np.concatenate([offsets, new_starts])
            ranks = np.full(rows.shape, -1)
            pairs = rows[:, :-1] << 32 | rows[:, 1:]
            ranks[:, :-1] = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            # View ranks as unsigned so that -1 (no merge for the pair) sorts last.
            best_col = ranks.view(np.uint64).argmin(axis=1)
            rank = ranks[np.arange(len(rows)), best_col]
            done = rank < 0
            tokens[offsets[done, None] + columns] = rows[done]
            rows, offsets, best_col, rank = (
                arr[~done] for arr in (rows, offsets, best_col, rank)
            )
            rows[np.arange(len(rows)), best_col] = self._merged[rank]
            rows = rows[columns != best_col[:, None] + 1]
        return tokens

    def _encode_long(self, symbols: list[int]) -> list[int]:
        """Encode one fragment using a heap to avoid quadratic time on very long words."""
        length = len(symbols)
        next_pos = list(range(1, length + 2))
        prev_pos = list(range(-1, length))
        symbols.append(-1)

        def get_rank(pos: int) -> int | None:
            pair = symbols[pos] << 32 | symbols[next_pos[pos]] if pos >= 0 else -1
            return self._pairs.get_loc(pair) if pair in self._pairs else None

        heap = sorted(
            (rank, i) for i in range(length) if (rank := get_rank(i)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = int(self._merged[rank]), -1
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_rank(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return [symbol for symbol in symbols if symbol >= 0]


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a binary value."""
    return (octet_length(ids) / TOKEN_DTYPE.itemsize).cast("long")


def encode_texts(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "ids",
) -> DataFrame:
    """Encode each full text as token ids in `output_col`, replacing that column if it exists.

    Null and empty texts produce no ids. Special token strings are encoded as those tokens. Rows
    are encoded independently, including duplicates, with no shuffle.
    """
    return df.withColumn(
        output_col,
        apply_batch_udf(vocabulary.encode, "binary", sanitize_text(df[text_col])),
    )


def decode_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids to text in `output_col`, replacing that column if it exists.

    Special tokens are included and unknown ids are skipped. Null decodes to an empty string, and
    invalid UTF-8 is replaced with U+FFFD.
    """
    non_null_ids = coalesce(df[ids_col], lit(b""))
    return df.withColumn(
        output_col, apply_batch_udf(vocabulary.decode, "string", non_null_ids)
    )
