"""Batch byte-pair encoding (BPE) using the vocabulary and merges from a tokenizer file."""

import json
import os
from array import array
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from cratelake.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    lists,
    to_bytes_and_offsets,
)

# Pre-tokenization pattern for byte-level tokenizers, whose files do not include it.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Pre-tokenization pattern for word-level tokenizers.
WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizers that leave Latin-1 text unchanged apart from case and whitespace.
COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
LOWERCASE = {"type": "Lowercase"}
NORMALIZE_NFC = {"type": "NFC"}

# Limits on entry count and piece length for each worker's token ID cache (about 100 MB).
CACHED_PIECES = 600_000
MAX_CACHED_LENGTH = 48

TOMBSTONE = -1


def read_definition(path: str) -> dict:
    """Load a ``tokenizer.json``, resolving relative paths against ``TOKENIZER_DIR``.

    Supports byte-level BPE, and word-level BPE that drops whitespace.
    """
    definition = json.loads(
        Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
    )
    model = definition["model"]
    pre_steps = _get_stage_steps(definition, "pre_tokenizer")
    types = [step["type"] for step in pre_steps]
    splitter = {
        "pattern": {"Regex": WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    is_word_level = (
        types == ["Split", "ByteLevel"] and pre_steps[0] | splitter == pre_steps[0]
    )
    normalizers = [NORMALIZE_NFC, COLLAPSE_SPACE, LOWERCASE] if is_word_level else []
    unsupported = list(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    unsupported += [step.get("add_prefix_space") for step in pre_steps]
    unsupported += [
        step not in normalizers for step in _get_stage_steps(definition, "normalizer")
    ]
    unsupported += [
        step["type"] != "ByteLevel" for step in _get_stage_steps(definition, "decoder")
    ]
    for token in definition["added_tokens"]:
        unsupported += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    if (
        model["type"] != "BPE"
        or not (is_word_level or types == ["ByteLevel"])
        or any(unsupported)
    ):
        raise ValueError(
            f"{path} is not a plain byte-level or word-level BPE tokenizer."
        )
    return definition


def is_lossless(definition: dict) -> bool:
    """Return whether a text's tokens decode to exactly its original bytes."""
    return definition["pre_tokenizer"]["type"] == "ByteLevel" and bool(
        definition["decoder"]
    )


def merge_symbols(
    symbols: list[int], ranks: dict[tuple[int, int], int], merged_ids: list[int]
) -> list[int]:
    """Merge adjacent symbols in ascending rank order, leftmost first, in O(n log n) time.

    The symbols form a doubly linked list, and a priority queue holds the mergeable pairs. The queue
    uses lazy deletion: stale entries, whose pair has since changed, are skipped when popped.
    """
    get_rank = ranks.get
    initial_ranks = enumerate(map(get_rank, pairwise(symbols)))
    queue = [(rank, pos) for pos, rank in initial_ranks if rank is not None]
    heapify(queue)
    # One trailing sentinel terminates both ends of the list, since it is also at index -1.
    symbols = [*symbols, TOMBSTONE]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols)))
    while queue:
        rank, pos = heappop(queue)
        successor = next_pos[pos]
        if get_rank((symbols[pos], symbols[successor])) != rank:
            continue
        symbols[pos] = symbol = merged_ids[rank]
        symbols[successor] = TOMBSTONE
        left, right = prev_pos[pos], next_pos[successor]
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := get_rank((symbols[left], symbol))) is not None:
            heappush(queue, (rank, left))
        if (rank := get_rank((symbol, symbols[right]))) is not None:
            heappush(queue, (rank, pos))
    return [symbol for symbol in symbols if symbol != TOMBSTONE]


class Tokenizer:
    """BPE encoder and decoder that matches the ``tokenizers`` library. Adds no special tokens."""

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        ids = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(pairs)
        }
        self._merged = [ids[left + right] for left, right in pairs]
        alphabet = _byte_level_alphabet()
        word_suffix = model["end_of_word_suffix"] or ""
        self._inner = [ids[char] for char in alphabet]
        self._final = [ids[char + word_suffix] for char in alphabet]
        self._cache: dict[str | bytes, bytes] = {}

        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._unusual = regex.compile(rf"[^\x00-\xff]|{self._specials.pattern}").search
        self._lowercase = LOWERCASE in _get_stage_steps(definition, "normalizer")
        self._drops_space = (
            _get_stage_steps(definition, "pre_tokenizer")[0]["type"] == "Split"
        )
        self._signs = _byte_mask(set(punctuation) - set("".join(self._special)))
        split_pattern = (
            WORD_SPLIT_PATTERN if self._drops_space else BYTE_LEVEL_SPLIT_PATTERN
        )
        self._latin_pieces = regex.compile(split_pattern).findall
        without_model = definition | {"model": model | {"vocab": {}, "merges": []}}
        self._rules = tokenizers.Tokenizer.from_str(json.dumps(without_model))

        self._separator = b"" if definition["decoder"] else b" "
        self._spellings = _spellings(
            ids, self._special, as_bytes=bool(definition["decoder"])
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, encoding each distinct word once per batch."""
        data, text_offsets = to_bytes_and_offsets(texts)
        offsets = _word_offsets(data, text_offsets, self._signs)
        words = to_binary_array(data, offsets).dictionary_encode()
        distinct, cached = words.dictionary.cast(pa.string()), self._cache.get
        if self._drops_space:
            distinct = pc.ascii_ltrim_whitespace(distinct)
        # Most words are a single piece, so they hit the piece cache without pre-tokenization.
        packed = [
            cached(word) or self._encode_word(word)
            for word in distinct.to_numpy(zero_copy_only=False)
        ]
        ids, id_offsets = to_bytes_and_offsets(
            pa.array(packed, pa.large_binary()).take(words.indices)
        )
        return lists(
            ids.view(np.int32), id_offsets[np.searchsorted(offsets, text_offsets)] // 4
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text, skipping null and out-of-vocabulary IDs."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        valid = (flat >= 0) & (flat < len(self._spellings))
        offsets = sizes_to_offsets(valid)[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        joined = pc.binary_join(
            lists(self._spellings.take(flat[valid]), offsets), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def byte_lengths(self, ids: np.ndarray) -> np.ndarray:
        return pc.binary_length(self._spellings).to_numpy()[ids]

    def _encode_word(self, word: str) -> bytes:
        cached = self._cache.get
        if not self._unusual(word):
            pieces = self._latin_pieces(word.lower() if self._lowercase else word)
            return b"".join(
                [cached(piece) or self._encode_piece(piece) for piece in pieces]
            )
        packed = []
        for part in self._specials.split(word):
            if part in self._special:
                packed.append(array("i", [self._special[part]]).tobytes())
            else:
                packed += [
                    cached(piece) or self._encode_piece(piece)
                    for piece in self._cut(part)
                ]
        return b"".join(packed)

    def _cut(self, word: str) -> list[bytes]:
        """Pre-tokenize with ``tokenizers``, because Unicode versions differ outside Latin-1.

        Normalising these pieces again may change them, so they are returned as bytes to keep their
        cache keys from colliding with raw words.
        """
        if self._rules.normalizer is not None:
            word = self._rules.normalizer.normalize_str(word)
        spans = self._rules.pre_tokenizer.pre_tokenize_str(word)
        return [word[start:end].encode() for _, (start, end) in spans]

    def _encode_piece(self, piece: str | bytes) -> bytes:
        data = piece.encode() if isinstance(piece, str) else piece
        byte_to_id = self._inner
        symbols = [byte_to_id[byte] for byte in data]
        symbols[-1] = self._final[data[-1]]
        packed = array("i", merge_symbols(symbols, self._ranks, self._merged)).tobytes()
        if len(data) <= MAX_CACHED_LENGTH:
            if len(self._cache) == CACHED_PIECES:
                # Evict the most recently added pieces, which tend to be the rarest.
                for _ in range(CACHED_PIECES // 4):
                    self._cache.popitem()
            self._cache[piece] = packed
        return packed


def _word_offsets(
    data: np.ndarray, text_offsets: np.ndarray, punct_mask: np.ndarray
) -> np.ndarray:
    """Return split offsets: between texts, where a byte in ``punct_mask`` follows a letter, and
    where a space or line feed follows a non-whitespace character.

    No piece crosses these boundaries. Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or
    E3, so a text is never split after a character that starts with one of those bytes.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[1:-1] |= (
        _byte_mask(set(ascii_letters))[data[:-1]] & punct_mask[data[1:]]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _byte_mask(characters: set[str]) -> np.ndarray:
    return np.array([chr(byte) in characters for byte in range(0x100)])


def _get_stage_steps(definition: dict, stage: str) -> list[dict]:
    """Return a stage's steps as a list, whether it is null, a single step or a ``Sequence``."""
    step = definition[stage]
    if step and step["type"] == "Sequence":
        return step[f"{stage.replace('_', '')}s"]
    return [step] if step else []


def _byte_level_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 up."""
    fallbacks = map(chr, range(0x100, 0x200))
    chars = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else next(fallbacks)
        for char in chars
    ]


def _spellings(
    vocab: dict[str, int], special: dict[str, int], as_bytes: bool
) -> pa.Array:
    """Build the decoding table from token ID to the token's raw bytes or its literal string."""
    char_to_byte = {char: byte for byte, char in enumerate(_byte_level_alphabet())}
    decoded = [b""] * (max((vocab | special).values()) + 1)
    for token, token_id in (vocab | special).items():
        is_literal = not as_bytes or token in special
        decoded[token_id] = (
            token.encode() if is_literal else bytes(map(char_to_byte.get, token))
        )
    return pa.array(decoded, pa.binary())
