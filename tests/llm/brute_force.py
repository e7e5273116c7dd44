"""Brute-force reference implementations of the operators in plain Python. Not meant to scale."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return (text or "").translate(_TO_LOWER)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs(tokens, n):
    """Return all n-grams. A non-empty input with fewer than n tokens gives one shorter n-gram."""
    return [
        tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, bool(tokens)))
    ]


def text_measures(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    tokens, text = words(text), text or ""
    lines = [line for line in text.split("\n") if words(line)]
    counts = Counter(runs(tokens, 3))
    repeated = {
        i + k
        for i, ngram in enumerate(runs(tokens, 3))
        if counts[ngram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    n_dup_lines = len(lines) - len(set(lines))
    return len(tokens), sum(map(len, tokens)), n_symbols, n_dup_lines, len(repeated)


def jaccard_components(texts, min_percent=75, shingle_words=5):
    """Return (doc_id, n_shingles, component_id) rows, comparing all pairs that share a shingle."""
    sets = {
        doc_id: set(runs(words(lower(text)), shingle_words))
        for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    components = {doc_id: {doc_id} for doc_id in sets}
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    for (a, b), n_common in overlaps.items():
        if 100 * n_common >= min_percent * (len(sets[a]) + len(sets[b]) - n_common):
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return [(doc_id, len(sets[doc_id]), min(components[doc_id])) for doc_id in sets]


def _is_card_number(value):
    digits = [int(digit) for digit in reversed(re.sub("[^0-9]", "", value))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def certain_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def contamination(texts, items):
    """Yield (doc_id, n_words, hit_words, item_ids) for each document."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in runs(tokenize(text), 10):
            item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts.items():
        tokens = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for n in ngram_sizes:
            for start in range(len(tokens) - n + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + n])
                ):
                    hit_positions.update(range(start, start + n))
                    item_ids |= matched_ids
        yield doc_id, len(tokens), sorted(hit_positions), sorted(item_ids - {None})


def remove_shared_lines(texts, min_chars=20, min_docs=3):
    """Deduplicate lines across documents, yielding (doc_id, text, n_lines, n_dropped)."""

    def normalize(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owners = {
        k: max(ids)
        for k, ids in doc_ids_by_line.items()
        if len(k) >= min_chars and len(ids) >= min_docs
    }
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if owners.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def mix_targets(sizes, weights, total, max_passes=3):
    """Return each source's target size, iteratively redistributing the excess of capped sources."""
    targets, pending = {}, set(sizes)
    while pending:
        rate = (total - sum(targets.values())) / sum(
            weights[source] for source in pending
        )
        capped = {s for s in pending if rate * weights[s] > max_passes * sizes[s]}
        targets |= {
            s: min(rate * weights[s], max_passes * sizes[s]) for s in capped or pending
        }
        pending -= targets.keys()
    return targets
