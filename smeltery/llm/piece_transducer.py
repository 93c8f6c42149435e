"""Encode text by composing it with a SentencePiece transducer and finding the shortest path.

The transducer is a cascade of four stages, composed on the fly.

- The *normaliser* rewrites characters by longest match and normalises whitespace.
- The *lexicon* is a trie that emits a piece and returns to its root. An out-of-vocabulary character
  takes an extra arc that emits the unknown piece.
- The *grammar* weights a piece given the previous one. For a unigram model the weight is the
  piece's negated score. For a BPE model it is infinite if a merge would have crossed the boundary
  between the two pieces, so the only finite path is the BPE segmentation.
- The *byte fallback* replaces an unknown piece with the byte pieces of its character.

User-defined pieces bypass the normaliser. In a BPE model such a piece is the only arc over its
characters, and in a unigram model it has a lower weight than any other path over them.

Weights are in the tropical semiring: they are summed along a path, and the minimum is selected.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from smeltery.llm.arrays import (
    counts_to_offsets,
    flatten_lists,
    build_list_array,
    concat_ranges,
    run_start_mask,
    get_lengths,
)
from smeltery.llm.piece_model import CODE_POINT_BITS, NO_MERGE_RANK, SPACE_MARK
from smeltery.llm.segments import SegmentEncoder
from smeltery.llm.texts import as_strings, concat_utf8

_SPACES = re.compile(" +")
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
_MAX_VECTORIZED_LENGTH = 256
_WEIGHT_CACHE_SIZE = 2**17


class Transducer:
    """Encodes and decodes using the tables from :func:`smeltery.llm.piece_model.compile_model`."""

    def __init__(self, tables: dict):
        self.tables = tables
        self.unknown = tables["unknown"]
        self.arcs = pd.Index(tables["arcs"])
        self.merges = tables["merges"]
        self.pairs = pd.Index(self.merges["pairs"]) if self.merges else None
        rules = tables["character_map"]
        self.rewrite = _CharacterMap(rules, tables["never_rewritten"]) if rules else str
        self.never_merged = re.compile(
            _build_longest_match_pattern(tables["never_merged"])
        )
        self.surfaces = pa.array(tables["surfaces"], pa.large_binary())
        self.weight = lru_cache(_WEIGHT_CACHE_SIZE)(self._weight)
        self.segments = SegmentEncoder(tables["cuts"], self._encode_segments)

    def normalise(self, text: str) -> str:
        """Apply the model's character and whitespace normalisation."""
        rewritten = self.rewrite(text)
        prefix = " " if text and self.tables["dummy_prefix"] else ""
        if self.tables["squeeze_spaces"]:
            collapsed = prefix + _SPACES.sub(" ", rewritten.lstrip(" "))
            return collapsed.replace(SPACE_MARK, " ").rstrip(" ")
        return prefix + rewritten.replace(SPACE_MARK, " ")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        encoded = self.segments(
            pa.array(map(self.normalise, as_strings(texts)), pa.large_string())
        )
        if self.tables["byte_ids"] is not None:
            return encoded
        ids = flatten_lists(encoded)
        text_idx = np.repeat(np.arange(len(texts)), get_lengths(encoded))
        keep = (ids != self.unknown) | run_start_mask(ids) | run_start_mask(text_idx)
        return build_list_array(
            counts_to_offsets(np.bincount(text_idx[keep], minlength=len(texts))),
            ids[keep],
        )

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids back into text."""
        ids = encoded.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(self.surfaces)), self.unknown, ids)
        data, piece_offsets = concat_utf8(self.surfaces.take(ids))
        offsets = counts_to_offsets(get_lengths(encoded))
        # Only the leading non-special pieces can contain a space added by the normaliser.
        special_idx = np.flatnonzero(
            ~self.tables["is_text"][ids] & (np.diff(piece_offsets) > 0)
        )
        first_special = np.append(special_idx, len(ids))[
            np.searchsorted(special_idx, offsets[:-1])
        ]
        bounds = piece_offsets[
            np.column_stack([offsets[:-1], first_special, offsets[1:]])
        ]
        texts = []
        for start, prefix_end, end in bounds.tolist():
            prefix = data[start : min(prefix_end, end)]
            if self.tables["squeeze_spaces"]:
                start += len(prefix) - len(prefix.lstrip(b" "))
            elif self.tables["dummy_prefix"]:
                start += prefix.startswith(b" ")
            texts.append(_decode_utf8_lossy(data[start:end]))
        return pa.array(texts, pa.string())

    def _encode_segments(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode segments independently, since every path passes through the segment boundaries."""
        data, byte_offsets = concat_utf8(segments)
        values = np.frombuffer(data, np.uint8)
        char_offsets = np.append(np.flatnonzero(values >> 6 != 2), len(data))
        code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<i4")
        bounds = np.searchsorted(char_offsets, byte_offsets)
        starts, ends = bounds[:-1], bounds[1:]

        # For each character, the last piece of the shortest path ending there.
        last_ids = np.full(len(code_points), self.unknown)
        on_path = np.zeros(len(code_points), bool)
        if self.tables["never_merged"]:
            starts, ends = self._take_whole_pieces(
                data.decode(), starts, ends, last_ids, on_path
            )
        is_short = ends - starts <= _MAX_VECTORIZED_LENGTH
        self._search_in_step(
            code_points, starts[is_short], ends[is_short], last_ids, on_path
        )
        for span in map(slice, starts[~is_short], ends[~is_short]):
            self._search_alone(code_points[span], last_ids[span], on_path[span])

        positions = np.flatnonzero(on_path)
        ids = last_ids[positions]
        counts = np.ones(len(positions), np.int64)
        if self.tables["byte_ids"] is not None:
            unknown_positions = positions[ids == self.unknown]
            widths = (
                char_offsets[unknown_positions + 1] - char_offsets[unknown_positions]
            )
            counts[ids == self.unknown] = widths
            ids = np.repeat(ids, counts)
            fallback_bytes = values[
                concat_ranges(char_offsets[unknown_positions], widths)
            ]
            ids[ids == self.unknown] = self.tables["byte_ids"][fallback_bytes]
        return ids, np.diff(
            counts_to_offsets(counts)[np.searchsorted(positions, bounds)]
        )

    def _take_whole_pieces(
        self, text: str, starts, ends, last_ids, on_path
    ) -> np.ndarray:
        """Add the unmergeable user-defined pieces to the path and return the remaining spans."""
        spans = []
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            pos = start
            for match in self.never_merged.finditer(text, start, end):
                spans.append((pos, match.start()))
                pos = match.end()
                last_ids[pos - 1], on_path[pos - 1] = (
                    self.tables["never_merged"][match[0]],
                    True,
                )
            spans.append((pos, end))
        return np.array([(a, b) for a, b in spans if a < b], np.int64).reshape(-1, 2).T

    def _lattice(self, code_points: np.ndarray, starts: np.ndarray, limits: np.ndarray):
        """Build the lattice: the first position, last position and id of each lexicon match.

        Matches begin at one of ``starts``, end before its limit and are ordered shortest first.
        """
        states = np.zeros(len(starts), np.int64)
        pos = starts
        matches = []
        while len(pos) or not matches:
            states = (
                self.arcs.get_indexer(states << CODE_POINT_BITS | code_points[pos]) + 1
            )
            ids = self.tables["outputs"][states]
            if not matches:
                ids[ids < 0] = self.unknown
            matches.append(
                np.stack([starts, pos, ids]).astype(np.int32).compress(ids >= 0, axis=1)
            )
            active = np.flatnonzero((states > 0) & (pos + 1 < limits))
            states = states[active]
            starts = starts[active]
            pos = pos[active] + 1
            limits = limits[active]
        return np.concatenate(matches, axis=1)

    def _search_in_step(self, code_points, starts, ends, last_ids, on_path) -> None:
        """Run a vectorized Viterbi search over many segments, one character position at a time."""
        lengths = ends - starts
        positions = concat_ranges(starts, lengths)
        offsets = np.zeros(len(code_points), np.int16)
        offsets[positions] = positions - np.repeat(starts, lengths)
        lattice = self._lattice(code_points, positions, np.repeat(ends, lengths))
        end_order = np.argsort(offsets[lattice[1]], kind="stable")
        distance = np.full(len(code_points), np.inf)
        for arcs in np.split(
            end_order, np.cumsum(np.bincount(offsets[lattice[1]]))[:-1]
        ):
            start, pos, ids = lattice.take(arcs, axis=1).astype(np.int64)
            is_first = offsets[start] == 0
            prev_ids = np.where(is_first, self.unknown, last_ids[start - 1])
            total = np.where(is_first, 0.0, distance[start - 1]) + self._weights(
                prev_ids, ids
            )
            np.minimum.at(distance, pos, total)
            is_best = total == distance[pos]
            last_ids[pos[is_best]] = ids[is_best]
        pos = ends - 1
        while len(pos):
            on_path[pos] = True
            pos = pos - self.tables["lengths"][last_ids[pos]]
            pos, starts = pos[pos >= starts], starts[pos >= starts]

    def _search_alone(self, code_points, last_ids, on_path) -> None:
        """Run a scalar Viterbi search over one segment that is too long to batch with others."""
        count = len(code_points)
        distance = [0.0] + [math.inf] * count
        pieces = [self.unknown] * (count + 1)
        for starts in np.array_split(np.arange(count), count // 2**14 + 1):
            lattice = self._lattice(code_points, starts, np.full(len(starts), count))
            for start, pos, id_ in lattice.T[np.argsort(lattice[0])].tolist():
                total = distance[start] + self.weight(pieces[start], id_)
                if total < distance[pos + 1]:
                    distance[pos + 1], pieces[pos + 1] = total, id_
        last_ids[:] = pieces[1:]
        while count:
            on_path[count - 1] = True
            count -= self.tables["lengths"][pieces[count]]

    def _weight(self, prev_id: int, id_: int) -> float:
        return self._weights(np.array([prev_id]), np.array([id_])).item()

    def _weights(self, prev_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the grammar weight of each piece given the previous piece."""
        weights = self.tables["weights"][ids]
        if self.merges:
            codes, pairs = pd.factorize(prev_ids << 32 | ids)
            weights[self._would_merge(pairs >> 32, pairs & 0xFFFFFFFF)[codes]] = np.inf
        return weights

    def _would_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges of adjacent pieces to check if a cross-boundary merge applies first."""
        first_part, last_part, next_rank = self.merges["steps"]
        left = self.merges["first_steps"][left]
        right = self.merges["first_steps"][right]
        would_merge = np.zeros(len(left), bool)
        active = np.arange(len(left))
        while len(active):
            pair_idx = self.pairs.get_indexer(last_part[left] << 32 | first_part[right])
            cross_rank = self.merges["pair_ranks"][pair_idx]
            # Break rank ties in favour of the leftmost merge.
            crosses = (cross_rank < next_rank[left]) & (cross_rank <= next_rank[right])
            would_merge[active[crosses]] = True
            advance_left = next_rank[left] <= next_rank[right]
            pending = ~crosses & (
                np.minimum(next_rank[left], next_rank[right]) < NO_MERGE_RANK
            )
            left = left + advance_left
            right = right + ~advance_left
            active = active[pending]
            left = left[pending]
            right = right[pending]
        return would_merge


class _CharacterMap:
    """Normalisation rules, stored as a double-array byte trie followed by replacement strings."""

    def __init__(self, compiled: bytes, protected: Sequence[bytes]):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]
        self.protected = re.compile(
            _build_longest_match_pattern(map(bytes.decode, protected)).encode()
        )
        self.openings = self._openings(protected)

    def __call__(self, text: str) -> str:
        data, parts, pos = text.encode(), [], 0
        values = np.frombuffer(data + b"\0", np.uint8)
        for start in np.flatnonzero(self.openings[values[:-1], values[1:]]).tolist():
            if start >= pos:
                end, replacement = self._longest_rule(data, start)
                parts += data[pos:start], replacement
                pos = end
        return b"".join([*parts, data[pos:]]).decode()

    def _openings(self, protected: Sequence[bytes]) -> np.ndarray:
        """Flag byte pairs that can start a rule or protected piece; others are copied unchanged."""
        prefix_mask = np.zeros((256, 256), bool)
        for first_byte in range(256):
            if step := self._step(self._children(0), first_byte):
                state, is_final = step
                prefix_mask[first_byte] = is_final or [
                    bool(self._step(state, b)) for b in range(256)
                ]
        for piece in protected:
            prefix_mask[tuple(piece[:2])] = True
        return prefix_mask

    def _longest_rule(self, data: bytes, start: int) -> tuple[int, bytes]:
        if match := self.protected.match(data, start):
            return match.end(), match[0]
        longest = start + 1, data[start : start + 1]
        state = self._children(0)
        for pos in range(start, len(data)):
            if not (step := self._step(state, data[pos])):
                break
            state, is_final = step
            if is_final:
                offset = self.units[state] & 0x7FFFFFFF
                longest = (
                    pos + 1,
                    self.replacements[offset : self.replacements.index(0, offset)],
                )
        return longest

    def _step(self, state: int, byte: int) -> tuple[int, bool] | None:
        """Return the next state and whether it is final, or None if ``byte`` has no transition."""
        arc = state ^ byte
        if not byte or self.units[arc] & 0x800000FF != byte:
            return None
        return self._children(arc), bool(self.units[arc] >> 8 & 1)

    def _children(self, state: int) -> int:
        unit = self.units[state]
        return state ^ (unit >> 10 << (unit >> 6 & 8))


def _build_longest_match_pattern(texts: Iterable[str]) -> str:
    """Build a regex that prefers the longest of ``texts``, and never matches if there are none."""
    return "|".join(map(re.escape, sorted(texts, key=len, reverse=True))) or "(?!)"


def _decode_utf8_lossy(raw: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", raw.decode(errors="surrogateescape"))
