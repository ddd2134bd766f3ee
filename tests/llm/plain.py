"""Naive reference implementations used to verify the operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations, islice
from math import log2

import xxhash


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def blank_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def letter_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def simhash(text, size=3):
    words = blank_words(text)
    shingles = (
        [words[pos : pos + size] for pos in range(max(len(words) - size + 1, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(values, is_linked):
    """Map each key of ``values`` to the smallest key in its connected component."""
    labels = {key: key for key in values}
    for a, b in combinations(values, 2):
        if labels[a] != labels[b] and is_linked(values[a], values[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels


def find_overlap(text, items, window=13):
    """Return the positions of words that overlap a benchmark item, and the ids of the matched items."""
    words = letter_words(text)
    matched_positions = set()
    matched_ids = set()
    ngram_positions = defaultdict(list)
    for width in {min(len(letter_words(item)), window) for _, item in items} - {0}:
        for pos in range(len(words) - width + 1):
            ngram_positions[tuple(words[pos : pos + width])].append(pos)
    for item_id, item in items:
        item_words = letter_words(item)
        width = min(len(item_words), window)
        for start in range(len(item_words) - width + 1):
            for pos in ngram_positions.get(
                tuple(item_words[start : start + width]), ()
            ):
                matched_positions.update(range(pos, pos + width))
                matched_ids.add(item_id)
    return sorted(matched_positions), sorted(map(str, matched_ids - {None}))


def remove_repeated_substrings(texts, width=50):
    """Remove byte windows seen in earlier texts and return each text's removed spans and remaining bytes."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        windows = [data[pos : pos + width] for pos in range(len(data) - width + 1)]
        removal_mask = bytearray(len(data))
        for pos, window in enumerate(windows):
            if window in seen:
                removal_mask[pos : pos + width] = b"\1" * width
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, removed in zip(data, removal_mask, strict=True)
                    if not removed
                ),
            )
        )
    return results


def compute_water_filling_targets(sizes, weights, budget, max_epochs):
    """Compute each source's target by iteratively redistributing the excess budget of capped sources."""
    targets, uncapped = {}, set(sizes)
    while uncapped:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source
            for source in uncapped
            if level * weights[source] > max_epochs * sizes[source]
        }
        if not capped:
            return targets | {source: level * weights[source] for source in uncapped}
        targets |= {source: max_epochs * sizes[source] for source in capped}
        uncapped -= capped
    return targets


def ppm_bits(training_texts, text, order):
    """The code length under escape method C with exclusions, one byte after the other."""
    context_counts = defaultdict(Counter)
    padding = b"\xff" * order
    for sample in training_texts:
        data = padding + sample.encode()
        for pos in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[pos - length : pos]][data[pos]] += 1

    data, bits = padding + text.encode(), 0.0
    for pos in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            if byte_counts := context_counts.get(data[pos - length : pos]):
                total = sum(
                    count for byte, count in byte_counts.items() if byte not in excluded
                ) + len(byte_counts)
                bits -= log2(byte_counts.get(data[pos], len(byte_counts)) / total)
                if data[pos] in byte_counts:
                    break
                excluded |= byte_counts.keys()
        else:
            bits += log2(256 - len(excluded))
    return bits


def compute_spot_signatures(text, anchors, distance=1, length=2):
    words = letter_words(text)

    def iter_chains(is_anchor, is_content):
        for pos in filter(lambda i: is_anchor(words[i]), range(len(words))):
            following_words = (words[i] for i in range(pos + 1, len(words)))
            content = list(
                islice(filter(is_content, following_words), distance * length)
            )
            yield bool(content), (words[pos], *content[distance - 1 :: distance])

    signatures = {
        chain
        for has_content, chain in iter_chains(
            anchors.__contains__, lambda word: word not in anchors
        )
        if has_content
    }
    return signatures or {chain for _, chain in iter_chains(bool, bool)}


def jaccard(a, b):
    return len(a & b) / len(a | b) if a or b else 1.0
