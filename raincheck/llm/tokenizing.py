"""Batch tokenization with the ``tokenizers`` library, with a cache to avoid re-encoding repeated pieces of text.

A byte-level BPE tokenizer pre-tokenizes text with a regex and encodes each part independently. Text can therefore be
split wherever that regex is guaranteed to split, and the pieces' token ids concatenated. Most pieces are repeated words.
"""

import json
import string
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from raincheck.llm.arrays import lengths_to_bounds, pack_binary, unpack_binary

_MAX_CACHED_PIECES = 2**20
_MAX_CACHED_BYTES = 2**25
_PIECES_PER_SEQUENCE = 16
_SEQUENCES_PER_CALL = 256

# Bit 0 flags whitespace and the bytes it can be split from; bit 1 flags punctuation and the letters it can be split from.
_CUT_BEFORE = np.zeros(256, np.uint8)
_CUT_AFTER = np.ones(256, np.uint8)
_CUT_BEFORE[list(string.whitespace.encode())] = 1
_CUT_BEFORE[list(b".,;:!?")] = 2
_CUT_AFTER[: ord(" ") + 1] = 0
_CUT_AFTER[list(string.ascii_letters.encode())] = 3

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code_point).encode()[-2:])
    for code_point in range(0x80, 0x3001)
    if chr(code_point).isspace()
]


def find_piece_bounds(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return piece bounds, splitting where whitespace follows non-whitespace or punctuation follows an ASCII letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _CUT_AFTER[data[:-1]] & _CUT_BEFORE[data[1:]]
    multibyte_idx = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    is_boundary[multibyte_idx + 1] = ~np.isin(
        data[multibyte_idx - 1].astype(np.int64) << 8 | data[multibyte_idx],
        _MULTIBYTE_SPACE_SUFFIXES,
    )
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


class TextEncoder:
    """Produces the same ids as tokenizing whole texts, without truncation, padding or added special tokens.

    Falls back to whole-text encoding for tokenizers other than plain byte-level BPE.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_piece = _supports_piecewise_encoding(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known_pieces = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize a binary column of UTF-8 texts, returning the uint32 token ids and per-text bounds."""
        if not self._by_piece:
            ids_per_text = [self._ids([text.decode()]) for text in texts.to_pylist()]
            return np.concatenate(ids_per_text), lengths_to_bounds(
                list(map(len, ids_per_text))
            )
        data, bounds = unpack_binary(texts)
        piece_bounds = find_piece_bounds(data, bounds)
        pieces = pack_binary(data, piece_bounds).dictionary_encode()
        ids, id_bounds = unpack_binary(
            self._look_up(pieces.dictionary).take(pieces.indices), np.uint32
        )
        return ids, id_bounds[np.searchsorted(piece_bounds, bounds)]

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return packed ids for distinct pieces. Misses are cached while there is room; common pieces appear early."""
        piece_idx = pc.index_in(self._known_pieces, pieces).fill_null(-1).to_numpy()
        cache_idx = np.full(len(pieces), -1)
        cache_idx[piece_idx[piece_idx >= 0]] = np.flatnonzero(piece_idx >= 0)
        cache_misses = pieces.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known_pieces) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_pieces(cache_misses)])
        if len(ids) <= _MAX_CACHED_PIECES and ids.nbytes <= _MAX_CACHED_BYTES:
            self._known_pieces, self._known_ids = (
                pa.concat_arrays([self._known_pieces, cache_misses]),
                ids,
            )
        return ids.take(cache_idx)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        sequences = batched(pieces.cast(pa.string()).to_pylist(), _PIECES_PER_SEQUENCE)
        ids_per_batch = [
            self._ids(list(batch), is_pretokenized=True)
            for batch in batched(sequences, _SEQUENCES_PER_CALL)
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *ids_per_batch])
        return pack_binary(
            ids,
            np.searchsorted(
                lengths_to_bounds(self._token_bytes[ids]), unpack_binary(pieces)[1]
            ),
        )

    def _ids(self, inputs: list, is_pretokenized: bool = False) -> np.ndarray:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized, add_special_tokens=False
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )


def _supports_piecewise_encoding(config: dict) -> bool:
    """Check that no token can cross a piece boundary and that each token character represents exactly one byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = pa.array(
        [token["content"].encode() for token in config["added_tokens"]], pa.binary()
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and len(find_piece_bounds(*unpack_binary(added_tokens)))
        == len(added_tokens) + 1
        and all(
            token["content"].isascii()
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )
