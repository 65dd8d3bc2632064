"""Brute-force reference implementations of the corpus operators, on lists of ``(doc_id, text)``."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def word_ngrams(words, n):
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


@cache
def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_ids(text, name):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def chunk_documents(rows, name, chunk_size):
    """Split documents into token chunks, yielding ``(doc_id, piece, start, length, ids_crc32)``."""
    for doc_id, text in rows:
        ids = [*token_ids(text, name), 0]
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            yield doc_id, chunk_index, start, len(
                ids[start : start + chunk_size]
            ), crc32(ids[start : start + chunk_size])


def remove_repeated_spans(rows, ngram_size):
    """Remove n-grams that also occur under a lower ID, yielding ``(doc_id, n_words, n_removed, kept_text)``."""
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in word_ngrams(WORD.findall(text or ""), ngram_size):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words, removed = WORD.findall(text or ""), set()
        for start, ngram in enumerate(word_ngrams(words, ngram_size)):
            if doc_id is not None and first_doc_ids[ngram] < doc_id:
                removed.update(range(start, start + ngram_size))
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def base_metrics(text):
    """Return the quality metrics ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)``."""
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    counts = Counter(word_ngrams(words, 5))
    repeated = {
        i + offset
        for i, ngram in enumerate(word_ngrams(words, 5))
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def find_base_secrets(text, whole_match=False):
    """Return ``(kind, start, end)`` for each detected secret, sorted by start offset."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def measure_contamination(rows, items, ngram_size=13):
    """Measure n-gram overlap with benchmark items, yielding ``(doc_id, n_words, n_hit, item_ids, contaminated)``."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := TERM.findall(ascii_lower(text)):
            for ngram in word_ngrams(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram] |= set() if item_id is None else {str(item_id)}
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        words, hit_positions, matched_ids = (
            TERM.findall(ascii_lower(text)),
            set(),
            set(),
        )
        for start, ngram in (
            entry for n in ngram_sizes for entry in enumerate(word_ngrams(words, n))
        ):
            if ngram in item_ids_by_ngram:
                hit_positions.update(range(start, start + len(ngram)))
                matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def near_duplicates(rows, shingle_size, threshold_percent):
    """Cluster documents by Jaccard similarity, yielding ``(doc_id, n_shingles, component_id, kept)``."""
    shingle_sets = [
        set(word_ngrams(words, max(min(shingle_size, len(words)), 1)))
        for words in (WORD.findall(ascii_lower(t)) for _, t in rows)
    ]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            labels[a] != labels[b]
            and min_size
            and 100 * min_size >= threshold_percent * max_size
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_percent * (min_size + max_size - overlap):
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    doc_ids_by_label = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels):
        doc_ids_by_label[label] += [] if doc_id is None else [doc_id]
    for (doc_id, _), label, shingles in zip(rows, labels, shingle_sets):
        component_id = min(doc_ids_by_label[label], default=None)
        yield doc_id, len(shingles), component_id, doc_id == component_id
