"""Compile a SentencePiece model file into lookup tables for a weighted finite-state transducer."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

NO_MERGE_RANK = 2**31 - 1
CODE_POINT_BITS = 21
SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALISER, _DENORMALISER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 24, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = 1, 2, 3, 4, 5, 6
_UNIGRAM, _BPE = 1, 2

_UNKNOWN_PENALTY = 10.0
# Unigram score bonus for each byte of a user-defined piece after the first.
_USER_DEFINED_BONUS = 0.1


def compile_model(model_bytes: bytes) -> dict:
    """Compile a unigram or BPE model into lookup tables of plain values that can be broadcast.

    The transducer uses literal spaces instead of the model file's space marker (U+2581).
    """
    fields = list(_iter_protobuf_fields(model_bytes))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for number, value in fields
        if number == _PIECES
    ]
    trainer, normaliser, denormaliser = (
        dict(
            _iter_protobuf_fields(
                b"".join(value for number, value in fields if number == spec_field)
            )
        )
        for spec_field in (_TRAINER, _NORMALISER, _DENORMALISER)
    )
    texts = [piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces]
    kinds = [piece.get(_KIND, _NORMAL) for piece in pieces]
    scores = np.array(
        [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
    )
    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    unsupported = {
        "a model type other than unigram and BPE": model_type not in (_UNIGRAM, _BPE),
        "merges through unused pieces": model_type == _BPE and _UNUSED in kinds,
        "spaces at the end of pieces": trainer.get(_SPACE_AS_SUFFIX),
        "unescaped spaces": not normaliser.get(_ESCAPE_SPACES, True),
        "denormalisation rules": denormaliser.get(_CHARACTER_MAP),
    }
    for feature, present in unsupported.items():
        if present:
            raise ValueError(f"SentencePiece models with {feature} are not supported")

    unknown_id = kinds.index(_UNKNOWN)
    # Normalisation replaces spaces with markers, so a piece with a literal space never matches.
    matchable = [
        (text, id_) for id_, text in enumerate(texts) if b" " not in pieces[id_][_TEXT]
    ]
    vocabulary = {text: id_ for text, id_ in matchable if kinds[id_] == _NORMAL}
    user_defined = {text: id_ for text, id_ in matchable if kinds[id_] == _USER_DEFINED}
    byte_ids = {
        int(texts[id_][1:-1], 16): id_
        for id_, kind in enumerate(kinds)
        if kind == _BYTE
    }
    surfaces = [
        b"" if kinds[id_] == _CONTROL else text.encode()
        for id_, text in enumerate(texts)
    ]
    surfaces[unknown_id] = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
    for value, id_ in byte_ids.items():
        surfaces[id_] = bytes([value])

    if model_type == _BPE:
        merges, reachable = _build_merge_tables(texts, vocabulary, scores)
        weights = np.ones(len(texts))
    else:
        merges, reachable = None, vocabulary | user_defined
        weights = -scores
        weights[unknown_id] = (
            weights[list(vocabulary.values())].max() + _UNKNOWN_PENALTY
        )
        for id_ in user_defined.values():
            weights[id_] = -_USER_DEFINED_BONUS * (len(pieces[id_][_TEXT]) - 1)
    return {
        "never_rewritten": [
            piece[_TEXT] for piece in pieces if piece.get(_KIND) == _USER_DEFINED
        ],
        "never_merged": user_defined if model_type == _BPE else {},
        "character_map": normaliser.get(_CHARACTER_MAP, b""),
        "dummy_prefix": bool(normaliser.get(_DUMMY_PREFIX, True)),
        "squeeze_spaces": bool(normaliser.get(_SQUEEZE_SPACES, True)),
        **_build_trie(reachable),
        "weights": weights,
        "lengths": np.array([len(text) if text in reachable else 1 for text in texts]),
        "merges": merges,
        "cuts": _build_split_table(vocabulary | user_defined),
        "unknown": unknown_id,
        "byte_ids": (
            np.array([byte_ids[value] for value in range(256)]) if byte_ids else None
        ),
        "surfaces": surfaces,
        "is_text": np.isin(kinds, [_NORMAL, _USER_DEFINED]),
    }


def _build_trie(vocabulary: dict[str, int]) -> dict:
    """Build a trie where arc ``i``, keyed by source state and character, enters state ``i + 1``."""
    arcs: dict[int, int] = {}
    final_states = {}
    for text, id_ in vocabulary.items():
        state = 0
        for character in text:
            state = arcs.setdefault(
                state << CODE_POINT_BITS | ord(character), len(arcs) + 1
            )
        final_states[state] = id_
    outputs = np.full(len(arcs) + 1, -1)
    outputs[list(final_states)] = list(final_states.values())
    return {"arcs": np.array(list(arcs), np.int64), "outputs": outputs}


def _build_merge_tables(
    texts: list[str], vocabulary: dict[str, int], scores: np.ndarray
) -> tuple[dict, dict[str, int]]:
    """Return tables of BPE merge ranks and per-piece merge steps, and the reachable pieces.

    Each step holds the ids of the current first and last parts, and the rank of the next merge.
    """
    if not set("".join(vocabulary)) <= vocabulary.keys():
        raise ValueError("every character of a BPE piece must be a piece itself")
    ranks = np.unique(-scores, return_inverse=True)[1].tolist()
    piece_ranks = {text: ranks[id_] for text, id_ in vocabulary.items()}
    pair_ranks = {
        vocabulary[text[:split]] << 32 | vocabulary[text[split:]]: rank
        for text, rank in piece_ranks.items()
        for split in range(1, len(text))
        if text[:split] in vocabulary and text[split:] in vocabulary
    }
    steps, first_steps, reachable = [], [], {}
    for id_, text in enumerate(texts):
        first_steps.append(len(steps))
        parts = list(text) if vocabulary.get(text) == id_ else []
        while len(parts) > 1:
            candidates = [
                piece_ranks.get(left + right, NO_MERGE_RANK)
                for left, right in pairwise(parts)
            ]
            if (rank := min(candidates)) == NO_MERGE_RANK:
                break
            steps.append((vocabulary[parts[0]], vocabulary[parts[-1]], rank))
            pos = candidates.index(rank)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        steps.append((id_, id_, NO_MERGE_RANK))
        if len(parts) == 1:
            reachable[text] = id_
    tables = {
        "pairs": np.array(list(pair_ranks), np.int64),
        "pair_ranks": np.array([*pair_ranks.values(), NO_MERGE_RANK]),
        "first_steps": np.array(first_steps),
        "steps": np.array(steps).T.copy(),
    }
    return tables, reachable


def _build_split_table(vocabulary: dict[str, int]) -> np.ndarray:
    """Build a mask of byte pairs that span a character boundary and never occur within a piece."""
    split_table = np.ones((256, 256), bool)
    split_table[:, 0x80:0xC0] = False
    for left, right in {
        pair for text in vocabulary for pair in pairwise(text.encode())
    }:
        split_table[left, right] = False
    return split_table


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and raw value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte = message[pos]
            value |= (byte & 0x7F) << shift
            pos, shift = pos + 1, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield number, message[pos : pos + size]
            pos += size
