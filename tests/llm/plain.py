"""Naive Python reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter
from itertools import combinations

import xxhash

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19 and is_luhn_valid(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def extract_digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def is_luhn_valid(match: re.Match) -> bool:
    reversed_digits = extract_digits(match)[::-1]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    return (sum(reversed_digits[::2]) + doubled_sum) % 10 == 0


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def span_digest(text: str | None, patterns: dict) -> tuple:
    """Return the number of valid matches per pattern, followed by a checksum of their spans."""
    spans = sorted(
        (match.start(), index, kind, match.end())
        for index, (kind, (pattern, is_valid)) in enumerate(patterns.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    counts = Counter(kind for _, _, kind, _ in spans)
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return *(counts[kind] for kind in patterns), sha256(serialized)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def ngrams(tokens: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def fingerprint(text: str | None) -> int:
    tokens = words(ascii_lower(text))
    shingles = ngrams(tokens, min(3, len(tokens))) if tokens else []
    encoded = (" ".join(shingle).encode() for shingle in shingles)
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in encoded]
    bits = ["01"[2 * column.count("1") > len(column)] for column in zip(*hashes)]
    return int("0" + "".join(bits), 2)


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_hamming_pairs(fingerprints: dict, max_distance: int) -> list[tuple]:
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((fingerprints[left] ^ fingerprints[right]) % 2**64).bit_count()
        <= max_distance
    ]


def compute_ngram_overlaps(
    texts: list, benchmark_items: list[tuple], n: int = 10
) -> list[tuple]:
    """Compute each text's n-gram overlap with the benchmark items.

    Each result holds the token count, matched token count, matched item count, checksum of the
    matched item IDs, and whether any token matched.
    """

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngram_index, results = {}, []
    for item_id, text in benchmark_items:
        for ngram in (
            ngrams(tokenize(text), min(n, len(tokenize(text))))
            if tokenize(text)
            else []
        ):
            ngram_index.setdefault(ngram, set()).add(item_id)
    lengths = set(map(len, ngram_index))
    for tokens in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start, ngram in enumerate(ngrams(tokens, length)):
                if ngram in ngram_index:
                    matched_positions |= set(range(start, start + length))
                    matched_ids |= {
                        str(item_id)
                        for item_id in ngram_index[ngram]
                        if item_id is not None
                    }
        checksum = sha256(",".join(sorted(matched_ids)))
        results.append(
            (
                len(tokens),
                len(matched_positions),
                len(matched_ids),
                checksum,
                bool(matched_positions),
            )
        )
    return results


def measures(text: str | None) -> tuple:
    """Compute text quality metrics.

    Returns the counts of words, word characters, symbols, duplicate lines and words in repeated
    trigrams, followed by whether the text fails the quality filter.
    """
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(ngrams(tokens, 3))
    repeat_starts = [
        start
        for start, trigram in enumerate(ngrams(tokens, 3))
        if trigram_counts[trigram] > 1
    ]
    num_repeated = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        num_repeated,
        len(tokens) < 50 or 100 * num_repeated > 50 * len(tokens),
    )


def compute_mix_targets(
    sizes: dict, weight_cycle=(3, 1, 2), budget_ratio: float = 1.5
) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = {
        name: weight_cycle[index % len(weight_cycle)]
        for index, name in enumerate(names)
    }
    capped_targets = {}
    while True:
        remaining = budget_ratio * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            name: remaining * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        over_cap = [
            name for name in uncapped_weights if targets[name] > 2 * sizes[name]
        ]
        if not over_cap:
            return capped_targets | targets
        for name in over_cap:
            capped_targets[name] = 2.0 * sizes[name]
            del uncapped_weights[name]
