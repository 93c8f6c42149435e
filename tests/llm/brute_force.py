"""Brute-force reference implementations of the operators, on lists of (id, text) pairs."""

import base64
import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from itertools import groupby

import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(tokens, size):
    return [tokens[start : start + size] for start in range(len(tokens) - size + 1)]


def contamination(docs, benchmark_items, ngram_size=13):
    def tokenize(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        if tokens := tokenize(text):
            for ngram in windows(tokens, min(ngram_size, len(tokens))):
                ngram_index[ngram].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in docs:
        tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(windows(tokens, length)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram] - {None}
        ids_hash = sha256(",".join(sorted(map(str, matched_ids))))
        yield doc_id, len(tokens), len(matched_positions), len(
            matched_ids
        ), ids_hash, 0 < len(tokens) <= 20 * len(matched_positions)


def _mark_repeated_units(docs, ngram_size):
    """Yield (id, retained tokens, removal mask), removing n-grams seen in a lower-ID document."""
    ranked = [
        (math.inf if doc_id is None else doc_id, tokens) for doc_id, tokens in docs
    ]
    first_seen = {}
    for rank, tokens in sorted(ranked, key=lambda doc: doc[0], reverse=True):
        first_seen.update(dict.fromkeys(windows(tokens, ngram_size), rank))
    for (doc_id, tokens), (rank, _) in zip(docs, ranked, strict=True):
        mask = [False] * len(tokens)
        for start, ngram in enumerate(windows(tokens, ngram_size)):
            if first_seen[ngram] < rank:
                mask[start : start + ngram_size] = [True] * ngram_size
        yield doc_id, [
            token
            for token, is_removed in zip(tokens, mask, strict=True)
            if not is_removed
        ], mask


def repeated_bytes(docs, ngram_size=50):
    for doc_id, retained, mask in _mark_repeated_units(
        [(k, (text or "").encode()) for k, text in docs], ngram_size
    ):
        span_count = sum(is_removed for is_removed, _ in groupby(mask))
        yield doc_id, len(mask), sum(mask), span_count, sha256(bytes(retained))


def repeated_words(docs, ngram_size=50):
    for doc_id, retained, mask in _mark_repeated_units(
        [(k, tuple(words(text))) for k, text in docs], ngram_size
    ):
        yield doc_id, len(mask), sum(mask), sha256(" ".join(retained))


def archive(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    for page_id, payload in payloads:
        ids = [
            other_id
            for other_id, content in payloads
            if content == payload and other_id is not None
        ]
        canonical_id = max(ids, default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        warc_fields = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), digest, *warc_fields


def simhash(text):
    tokens = words((text or "").translate(_LOWER))
    shingles = windows(tokens, min(3, len(tokens))) if tokens else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    majority_bits = (
        "01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes, strict=True)
    )
    return int("".join(majority_bits) or "0", 2)


def components(hashes, max_distance):
    """Map each hash to its connected component, linking pairs within Hamming ``max_distance``."""
    component_by_hash, unvisited = {}, set(hashes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {
                other
                for other in unvisited
                if ((node ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component.extend(neighbors)
        component_by_hash.update(dict.fromkeys(component, frozenset(component)))
    return component_by_hash


def near_duplicates(docs, max_distance=2):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    clusters = components([fp for _, fp in fingerprints], max_distance)
    for doc_id, fp in fingerprints:
        ids = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in clusters[fp] and other_id is not None
        ]
        yield doc_id, f"{fp:016x}", min(ids, default=None)


def quality_metrics(docs):
    for doc_id, text in docs:
        tokens = tuple(words(text))
        lines = [line for line in (text or "").split("\n") if words(line)]
        counts = Counter(windows(tokens, 3))
        starts = [
            start
            for start, trigram in enumerate(windows(tokens, 3))
            if counts[trigram] > 1
        ]
        repeated_tokens = len(
            {start + offset for start in starts for offset in range(3)}
        )
        symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(tokens) < 50 or 2 * repeated_tokens > len(tokens)
        duplicate_lines = len(lines) - len(set(lines))
        yield doc_id, len(tokens), sum(
            map(len, tokens)
        ), symbol_count, duplicate_lines, repeated_tokens, failed


def _digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _is_card_number(text):
    digits = _digits(text)[::-1]
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(_digits(text)) <= 15,
    ),
}


def find_pii_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _PII_PATTERNS.items()
        if pii_type != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def scan_pii(docs):
    for doc_id, text in docs:
        spans = find_pii_spans(text or "")
        counts = Counter(pii_type for pii_type, _, _ in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        yield doc_id, *(counts[pii_type] for pii_type in _PII_PATTERNS), sha256(
            serialized_spans
        )
