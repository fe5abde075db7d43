"""Text encoding with the ``tokenizers`` library, caching the token ids of each distinct word."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rowtide.llm.arrays import lengths_to_offsets
from rowtide.llm.text import flat_bytes

_IDS_TYPE = pa.list_(pa.int32())
_CACHE_BYTES = 48 * 2**20
_PIECES_PER_CALL = 256

# UTF-8 leading bytes that never start a whitespace character.
_NON_WHITESPACE_BYTES = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]


class Encoder:
    """Caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` exactly.

    A byte-level BPE tokenizer always starts a new token at a space that precedes a word, so texts
    are split into pieces at those spaces and only uncached pieces are tokenized. Other tokenizer
    types bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(tokenizer_json)
        self._by_pieces = _is_plain_byte_level_bpe(settings)
        added_tokens = {
            token["id"]: token["content"].encode() for token in settings["added_tokens"]
        }
        self._opens_word = np.isin(np.arange(256), _NON_WHITESPACE_BYTES)
        self._opens_word[[content[0] for content in added_tokens.values()]] = False
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.zeros(max(id_to_token) + 1, np.int64)
        self._token_bytes[list(id_to_token)] = [
            len(token) for token in id_to_token.values()
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._by_pieces:
            encoded = pa.array(
                [self._ids_of(text.as_py()) for text in texts], _IDS_TYPE
            )
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        data, offsets = flat_bytes(texts)
        is_boundary = np.append(self._word_starts(data, offsets), False)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        encoded = self._look_up(
            pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        )
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the space bytes that precede a word within the same text."""
        is_word_start = data == ord(" ")
        is_word_start[:-1] &= self._opens_word[data[1:]]
        is_word_start[offsets[offsets > 0] - 1] = False
        return is_word_start

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        if self._pieces.nbytes + self._encoded.nbytes > _CACHE_BYTES:
            self._forget()
        dict_array = pieces.dictionary_encode()
        # Hashing the chunk's small dictionary and probing it is cheaper than rehashing the cache.
        dict_indices = (
            pc.index_in(self._pieces, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        if len(cache_misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[cache_misses] = len(self._pieces) + np.arange(
                len(cache_misses)
            )
            new_pieces = dict_array.dictionary.take(cache_misses)
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._encoded = pa.concat_arrays(
                [self._encoded, self._encode_pieces(new_pieces)]
            )
        return self._encoded.take(cache_indices[dict_array.indices.to_numpy()])

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces in concatenated batches, then split the ids per piece by byte offset."""
        data, offsets = flat_bytes(pieces)
        can_concat = self._word_starts(data, offsets)[offsets[:-1]]
        can_concat[::_PIECES_PER_CALL] = False
        batches = np.split(data, offsets[:-1][~can_concat][1:])
        ids = pa.array(
            (self._ids_of(batch.tobytes().decode()) for batch in batches), _IDS_TYPE
        ).values
        token_starts = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.ListArray.from_arrays(np.searchsorted(token_starts, offsets), ids)

    def _ids_of(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._encoded = pa.array([], _IDS_TYPE)


def _is_plain_byte_level_bpe(settings: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, which preserves the text exactly."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in settings["added_tokens"]
        )
    )
