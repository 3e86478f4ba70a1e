"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary and a pair occurrence index.

Each task concatenates the distinct words in a batch of texts and indexes the positions of each pair
by merge rank. Merges are applied in ascending rank order, each to all of its positions at once, and
the pairs they create are added to the index.
"""

import heapq
import json
import re
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.arrays import counts_to_offsets, concat_ranges, run_offsets
from eventlens.llm.texts import WORDS, TextBatch, sanitize_text, with_computed_columns

_BLOCK_BYTES = 4 * 2**20
_REMOVED_TOKEN = -1
# The Latin Unicode blocks, excluding the two non-ASCII spaces and the dotted capital I.
_PLAIN_LATIN = r"\x00-\x7F\xA1-\x{12F}\x{131}-\x{24F}"

# The normalizers and pre-tokenizers a vocabulary file must declare, in `tokenizers` format.
_PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PIECE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def _byte_characters() -> str:
    """Return the character that represents each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return "".join(
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    )


@dataclass(frozen=True)
class Vocabulary:
    """A lowercasing, byte-level BPE vocabulary that marks word ends and drops whitespace."""

    tokens: pa.Array
    special_ids: dict[str, int]
    byte_ids: np.ndarray  # indexed by [is_word_end, byte]
    merges: np.ndarray  # (left, right, merged) token ids, indexed by rank
    pair_keys: np.ndarray  # sorted
    pair_ranks: np.ndarray
    splitter: str  # tokenizer JSON with an empty model, used for pre-tokenization

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a `tokenizers` JSON file; raise ValueError if the tokenizer is unsupported."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_supported(config):
            raise ValueError(
                f"{path} is not a lower-casing BPE vocabulary with word ends"
            )
        model = config["model"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ids = model["vocab"]
        id_to_token = {
            token_id: token for token, token_id in (ids | special_ids).items()
        }
        tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        )
        token_ranks = np.full(len(tokens), -1)
        token_ranks[merges[:, 2]] = np.arange(len(merges))
        if (token_ranks[merges[:, :2]].max(axis=1) >= np.arange(len(merges))).any():
            raise ValueError(f"{path} has a merge that uses the result of a later one")

        keys = merges[:, 0] * len(tokens) + merges[:, 1]
        suffixes = ("", model["end_of_word_suffix"])
        byte_ids = [
            [ids[byte + suffix] for byte in _byte_characters()] for suffix in suffixes
        ]
        splitter = config | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        return cls(
            tokens,
            special_ids,
            np.array(byte_ids),
            merges,
            np.sort(keys),
            np.argsort(keys),
            json.dumps(splitter),
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text` without truncation, adding or replacing the `token_ids` column.

    The ids match those of the `tokenizers` library without added special tokens; special tokens
    that appear in the text map to their ids. Null or blank text yields an empty array. Rows are
    encoded independently, so duplicate rows and null ids need no special handling.
    """

    def compute(column: pa.Array, vocabulary: Vocabulary) -> dict:
        return {"token_ids": _encode_block(column, vocabulary)}

    return _apply_with_vocabulary(
        docs, sanitize_text(), vocabulary, compute, "token_ids array<int>"
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into `decoded`: space-separated tokens with their end-of-word suffixes.

    Null and unknown ids are skipped, and a null array yields an empty string.
    """

    def compute(column: pa.Array, vocabulary: Vocabulary) -> dict:
        return {"decoded": _decode_block(column, vocabulary)}

    return _apply_with_vocabulary(
        df, F.col("token_ids"), vocabulary, compute, "decoded string"
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, adding `n_tokens`, `packed_ids` and `decoded`.

    `packed_ids` holds the ids as little-endian 32-bit integers, the format used by training shards.
    """

    def compute(column: pa.Array, vocabulary: Vocabulary) -> dict:
        encoded = _encode_block(column, vocabulary)
        ids = encoded.values.to_numpy().astype("<u4")
        offsets = encoded.offsets.to_numpy()
        return {
            "n_tokens": np.diff(offsets).astype(np.int64),
            "packed_ids": [
                row_ids.tobytes() for row_ids in np.split(ids, offsets[1:-1])
            ],
            "decoded": _decode_block(encoded, vocabulary),
        }

    schema = "n_tokens long, packed_ids binary, decoded string"
    return _apply_with_vocabulary(docs, sanitize_text(), vocabulary, compute, schema)


def _is_supported(config: dict) -> bool:
    model = config["model"]
    added_tokens = config["added_tokens"]
    return bool(
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and config["decoder"] is None
        and model.get("end_of_word_suffix")
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token["normalized"] or token["single_word"] for token in added_tokens
        )
        and not any(re.search(r"\s", token["content"]) for token in added_tokens)
    )


def _apply_with_vocabulary(
    df, source, vocabulary: Vocabulary, compute, schema: str
) -> DataFrame:
    # Broadcasts pickle classes by reference rather than by value, so send only the fields.
    broadcast_fields = df.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def process_block(block: pa.Array) -> dict:
        return compute(block, Vocabulary(**broadcast_fields.value))

    return with_computed_columns(df, source, process_block, schema, _BLOCK_BYTES)


def _encode_block(column: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Split texts into words, pre-tokenize distinct words and apply merges to distinct pieces."""
    words, text_offsets = _distinct_words(column)
    pieces, word_offsets = _distinct_words(_pre_tokenize(words.dictionary, vocabulary))
    ids, offsets = _apply_merges(TextBatch(pieces.dictionary), vocabulary)

    # Append each special token as a single-id piece and use it instead of its BPE encoding.
    special_ids = vocabulary.special_ids
    special_indices = pc.add(
        pc.index_in(pieces.dictionary, pa.array(special_ids, "string")),
        len(offsets) - 1,
    )
    piece_indices = pc.coalesce(
        special_indices.take(pieces.indices), pieces.indices
    ).to_numpy()
    offsets = np.append(offsets, len(ids) + 1 + np.arange(len(special_ids)))
    ids = np.append(ids, np.fromiter(special_ids.values(), np.int32))

    ids, offsets = _concat_token_ids(ids, offsets, piece_indices, word_offsets)
    ids, offsets = _concat_token_ids(
        ids, offsets, words.indices.to_numpy(), text_offsets
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _distinct_words(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    texts = TextBatch(column)
    words = texts.tokens(WORDS)
    return texts.strings(words).dictionary_encode(), words.offsets


def _pre_tokenize(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Split each word into space-separated special tokens and normalized pieces.

    All Unicode versions and regex engines agree on `_PLAIN_LATIN`. Other characters fall back to
    `tokenizers`, so that letters, whitespace and composed forms follow the Unicode tables of the
    library that trained the vocabulary.
    """
    tokenizer = Tokenizer.from_str(vocabulary.splitter)
    to_bytes = str.maketrans(_byte_characters(), bytes(range(256)).decode("latin-1"))
    specials = [
        re.escape(token)
        for token in sorted(vocabulary.special_ids, key=len, reverse=True)
    ]
    split_on_specials = re.compile(f"({'|'.join(specials) or '(?!)'})").split

    def split(segment: str) -> str:
        if segment in vocabulary.special_ids:
            return segment
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(segment)
        )
        return (
            " ".join(piece for piece, _ in pieces)
            .translate(to_bytes)
            .encode("latin-1")
            .decode()
        )

    needs_fallback = pc.match_substring_regex(
        words, "|".join([f"[^{_PLAIN_LATIN}]", *specials])
    )
    fallback_words = words.filter(needs_fallback).to_pylist()
    fallback_pieces = pa.array(
        [" ".join(map(split, split_on_specials(word))) for word in fallback_words],
        "string",
    )
    latin_pieces = pc.replace_substring_regex(
        pc.utf8_lower(words), _PIECE_PATTERN, r"\0 "
    )
    return pc.replace_with_mask(latin_pieces, needs_fallback, fallback_pieces)


def _apply_merges(
    pieces: TextBatch, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges and return the flattened token ids with per-piece offsets."""
    raw_bytes = np.frombuffer(pieces.raw, np.uint8)
    sentinel = len(raw_bytes)
    last_positions = pieces.offsets[1:] - 1
    symbols = np.append(vocabulary.byte_ids[0, raw_bytes], _REMOVED_TOKEN)
    symbols[last_positions] = vocabulary.byte_ids[1, raw_bytes[last_positions]]
    next_pos = np.arange(1, sentinel + 2)
    prev_pos = np.arange(-1, sentinel)
    next_pos[last_positions] = next_pos[sentinel] = prev_pos[pieces.offsets[:-1]] = (
        sentinel
    )

    occurrences, active_ranks = defaultdict(list), []

    def index_pairs(positions: np.ndarray) -> None:
        positions = positions[next_pos[positions] != sentinel]
        keys = (
            symbols[positions] * len(vocabulary.tokens) + symbols[next_pos[positions]]
        )
        order = np.argsort(keys)
        positions, keys = positions[order], keys[order]
        bounds = run_offsets(keys)
        key_indices = np.searchsorted(vocabulary.pair_keys[:-1], keys[bounds[:-1]])
        matched = np.flatnonzero(vocabulary.pair_keys[key_indices] == keys[bounds[:-1]])
        runs = (
            vocabulary.pair_ranks[key_indices[matched]],
            bounds[matched],
            bounds[matched + 1],
        )
        for rank, start, end in zip(*(values.tolist() for values in runs)):
            if rank not in occurrences:
                heapq.heappush(active_ranks, rank)
            occurrences[rank].append(positions[start:end])

    index_pairs(np.arange(sentinel))
    while active_ranks:
        rank = heapq.heappop(active_ranks)
        left, right, merged = vocabulary.merges[rank].tolist()
        positions = np.concatenate(occurrences.pop(rank))
        # Lazily drop index entries invalidated by earlier merges.
        positions = positions[
            (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
        ]
        if not len(positions):
            continue
        if left == right:
            positions = _select_non_overlapping_pairs(np.unique(positions), next_pos)
        right_positions = next_pos[positions]
        symbols[positions], symbols[right_positions] = merged, _REMOVED_TOKEN
        next_pos[positions] = next_pos[right_positions]
        prev_pos[next_pos[positions]] = positions
        index_pairs(np.concatenate((prev_pos[positions], positions)))

    remaining = np.flatnonzero(symbols != _REMOVED_TOKEN)
    return symbols[remaining].astype(np.int32), np.searchsorted(
        remaining, pieces.offsets
    )


def _select_non_overlapping_pairs(
    positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Select non-overlapping pairs, left to right, within each run of a repeated symbol."""
    run_bounds = run_offsets(
        counts_to_offsets(next_pos[positions[:-1]] != positions[1:])
    )
    return positions[concat_ranges(0, np.diff(run_bounds)) % 2 == 0]


def _concat_token_ids(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray, group_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the token sequences at `indices` and return the ids with per-group offsets."""
    counts = np.diff(offsets)[indices]
    return (
        ids[concat_ranges(offsets[indices], counts)],
        counts_to_offsets(counts)[group_offsets],
    )


def _decode_block(encoded: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ids = encoded.flatten().fill_null(_REMOVED_TOKEN).to_numpy()
    offsets = counts_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
    tokens = vocabulary.tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    )
    if tokens.null_count:
        offsets = counts_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
        tokens = tokens.drop_null()
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), tokens), " "
    )
