"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import Counter
from itertools import combinations

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def near_duplicate_components(texts, width, min_jaccard_pct):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets.items(), 2)
        if a
        and not a.isdisjoint(b)
        and 100 * len(a & b) >= min_jaccard_pct * len(a | b)
    ]
    return {
        i: (len(shingle_sets[i]), root)
        for i, root in connected_components(shingle_sets, edges).items()
    }


def _extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def _passes_luhn_check(digits):
    doubled = (d * 2 if i % 2 else d for i, d in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in doubled) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 12 <= len(_extract_digits(text)) <= 19
        and _passes_luhn_check(_extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}


def pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def greedy_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []

    def get_match_length(i, j):
        length = 0
        while i + length < len(item) and j + length < len(doc):
            if item[i + length] is None or item[i + length] != doc[j + length]:
                break
            length += 1
        return length

    while item and doc:
        neg_length, i, j = min(
            (-get_match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(doc))
        )
        if -neg_length < min_match:
            break
        item[i : i - neg_length] = doc[j : j - neg_length] = [None] * -neg_length
        tiles.append((i, j, -neg_length))
    return tiles


def lcs_length(left, right):
    table = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            table[i + 1][j + 1] = max(
                table[i][j] + (a == b), table[i][j + 1], table[i + 1][j]
            )
    return table[-1][-1]


def phrase_counts(rows, max_words):
    """Count n-grams per language. The empty n-gram holds the language's total word count."""
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(_ASCII_LOWER)
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ()] += len(words)
            for n in range(1, max_words + 1):
                counts.update(
                    (lang, tuple(words[i : i + n])) for i in range(len(words) - n + 1)
                )
    return +counts


def collocations(rows, max_words, min_count, subsumption_pct, top_k):
    counts = phrase_counts(rows, max_words)
    ranked = []
    for lang in {lang for lang, _ in counts}:
        freqs = {
            words: count
            for (phrase_lang, words), count in counts.items()
            if phrase_lang == lang
        }
        candidates = {
            " ".join(w): w
            for w, freq in freqs.items()
            if len(w) > 1 and freq >= min_count
        }
        scored = []
        for phrase, words in candidates.items():
            freq = freqs[words]
            containing_phrases = (
                w
                for p, w in candidates.items()
                if p != phrase and f" {phrase} " in f" {p} "
            )
            if not any(
                100 * freqs[other] >= subsumption_pct * freq
                for other in containing_phrases
            ):
                splits = [
                    (k, freqs[words[:k]], freqs[words[k:]])
                    for k in range(1, len(words))
                ]
                score, _, *part_freqs = min(
                    (10**6 * freq * freq // (x * y), k, x, y) for k, x, y in splits
                )
                scored.append((phrase, freq, *part_freqs, freqs[()], score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return sorted(ranked)
