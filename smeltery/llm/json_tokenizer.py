"""Batch encoding with a Hugging Face ``tokenizers`` JSON file."""

from __future__ import annotations

import string
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from smeltery.llm.arrays import counts_to_offsets
from smeltery.llm.segments import SegmentEncoder
from smeltery.llm.texts import WHITESPACE, as_strings, concat_utf8

_SEGMENTS_PER_CALL = 256


def load_encoder(tokenizer_json: str) -> SegmentEncoder:
    """Build an encoder that matches the library's ids for whole texts, adding no special tokens."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_each(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [np.array(encode_text(text), np.int32) for text in as_strings(texts)]
        return np.concatenate(encoded), np.array([len(ids) for ids in encoded])

    if not _is_plain_byte_level(tokenizer):
        return SegmentEncoder(np.zeros((256, 256), bool), encode_each)

    added_tokens = {
        id_: t.content.encode()
        for id_, t in tokenizer.get_added_tokens_decoder().items()
    }
    split_table = _build_byte_level_split_table(added_tokens.values())
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, id_ in vocabulary.items():
        token_lengths[id_] = len(added_tokens.get(id_, token))

    def encode_batched(segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode segments in batches where they cannot merge, to amortise per-call overhead."""
        data, offsets = concat_utf8(segments)
        values = np.frombuffer(data, np.uint8)
        is_batch_start = np.ones(len(offsets), bool)
        is_batch_start[1:-1] = ~split_table[
            values[offsets[1:-1] - 1], values[offsets[1:-1]]
        ]
        is_batch_start[::_SEGMENTS_PER_CALL] = True
        batches = (
            data[start:end].decode()
            for start, end in pairwise(offsets[is_batch_start].tolist())
        )
        ids = np.fromiter(chain.from_iterable(map(encode_text, batches)), np.int32)
        return ids, np.diff(
            np.searchsorted(counts_to_offsets(token_lengths[ids]), offsets)
        )

    return SegmentEncoder(split_table, encode_batched)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether only the standard byte-level regex splits text and every byte is a token."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


def _build_byte_level_split_table(added_tokens) -> np.ndarray:
    """Build a mask of byte pairs that the byte-level regex splits regardless of context."""
    space_last_bytes = {
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    }
    non_space_last_bytes = sorted(set(range(0x21, 0xC0)) - space_last_bytes)
    split_table = np.zeros((256, 256), bool)
    split_table[np.ix_(non_space_last_bytes, list(WHITESPACE))] = True
    non_letters = string.punctuation + string.digits
    split_table[
        np.ix_(list(string.ascii_letters.encode()), list(non_letters.encode()))
    ] = True
    for token in added_tokens:
        split_table[list(token[:-1]), list(token[1:])] = False
    return split_table
