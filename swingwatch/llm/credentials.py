"""Secret scanning that uses corpus-wide ownership counts to classify candidates.

Regular expressions find the candidates. The distinct repositories and owners of each candidate's
hash are then counted over the whole corpus: a value shared by many unrelated owners is a published
example, while a rare, high-entropy value is probably live. Raw secrets are never shuffled or stored
during the scan.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swingwatch.llm.batches import map_text_chunks
from swingwatch.llm.corpus import (
    document_key,
    repartition_small_corpus,
    valid_utf8_text,
)
from swingwatch.llm.findings import temp_column_name, join_findings
from swingwatch.llm.spans import sort_spans, replace_spans
from swingwatch.operators.joins import lookup_join
from swingwatch.sources.shared import materialize

# Maps each kind to (regex whose capture group is the secret, minimum length of the secret).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
    "opaque": (r"([A-Za-z0-9+/_-]{24,}={0,2})", 24),
}

# Matches of these kinds are always reported. An opaque token is reported only if it is live.
PATTERN_KINDS = ("assign", "access", "hex")
LIVE_KIND = "live"

# Minimum entropy, in bits per character, for a value to look generated. Opaque tokens need more
# because no keyword or known format marks them as secrets.
MIN_ENTROPY = 2.75
MIN_OPAQUE_ENTROPY = 4.0

# Common placeholders used instead of real secrets.
_PLACEHOLDER_RE = re.compile(
    "example|sample|dummy|placeholder|change_?me|redacted|your[_-]|x{4}"
)

_CANDIDATE_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "value_start": pa.int32(),
        "end": pa.int32(),
        "digest": pa.binary(),
        "looks_live": pa.bool_(),
    }
)
_CANDIDATES_SCHEMA = (
    "array<struct<kind: string, start: int, value_start: int, end: int, digest: binary,"
    " looks_live: boolean>>"
)


@dataclass(frozen=True)
class OwnershipConfig:
    """Owner and repository columns, and the minimum counts that classify a value as an example.

    By default each distinct text counts as a repository, so mirrored copies of a leak never turn it
    into an example. Null counts as one owner or repository.
    """

    owner: str = "source"
    repository: str = "text"
    example_owners: int = 3
    example_repositories: int = 5


def scan_secrets(
    documents: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Add a ``secrets`` column with the spans found in the full text, sorted by start and kind.

    Each pattern match produces a span, and each live value adds another of the kind ``live``.
    A span includes its value's ``repositories``, ``owners`` and ``verdict``: ``example`` if widely
    copied, otherwise ``live`` if it looks generated, otherwise ``weak``. Null and empty texts have
    no spans. Duplicate rows get the same spans and are counted once. An existing ``secrets`` column
    is replaced.
    """
    scanned = join_findings(
        documents, document_key(), _find_secrets(documents, ownership)
    )
    return scanned.withColumn("secrets", F.coalesce("secrets", F.array()))


def redact_secrets(
    documents: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace every non-example span with ``mask``. All rows are kept and only ``text`` changes."""

    def add_replacement(span: Column) -> Column:
        return span.withField("replacement", F.lit(mask))

    spans_col = temp_column_name()
    findings = _find_secrets(documents, ownership).withColumnRenamed(
        "secrets", spans_col
    )
    redactions = F.transform(
        F.filter(spans_col, lambda span: span.verdict != "example"), add_replacement
    )
    scanned = join_findings(documents, document_key(), findings)
    return scanned.withColumn("text", replace_spans(F.col("text"), redactions)).drop(
        spans_col
    )


def _find_secrets(documents: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return ``key`` and ``secrets`` for each document with at least one candidate."""
    scanned = repartition_small_corpus(documents).select(
        document_key(),
        F.xxhash64(ownership.owner).alias("owner"),
        F.xxhash64(ownership.repository).alias("repository"),
        map_text_chunks(valid_utf8_text(), _scan_texts, _CANDIDATES_SCHEMA).alias(
            "found"
        ),
    )
    candidates = materialize(
        scanned.select("key", "owner", "repository", F.inline("found"))
    )
    ownership_counts = candidates.groupBy("digest").agg(
        F.count_distinct("repository").alias("repositories"),
        F.count_distinct("owner").alias("owners"),
    )
    is_example = (F.col("owners") >= ownership.example_owners) & (
        F.col("repositories") >= ownership.example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), LIVE_KIND)
        .otherwise("weak")
    )
    common_fields = ["end", verdict.alias("verdict"), "repositories", "owners"]
    match_span = F.when(
        F.col("kind").isin(*PATTERN_KINDS), F.struct("kind", "start", *common_fields)
    )
    live_span = F.struct(
        F.lit(LIVE_KIND).alias("kind"),
        F.col("value_start").alias("start"),
        *common_fields
    )
    spans = F.concat(
        F.collect_set(match_span),
        F.collect_set(F.when(verdict == LIVE_KIND, live_span)),
    )
    joined = lookup_join(candidates, ownership_counts, "digest", spread_by=["key"])
    return joined.groupBy("key").agg(
        sort_spans(spans, [*PATTERN_KINDS, LIVE_KIND]).alias("secrets")
    )


def _scan_texts(texts: pa.Array) -> pa.Array:
    """Prefilter all texts with one combined regex, then extract candidates from those that match."""
    combined_pattern = "|".join(pattern for pattern, _ in PATTERNS.values())
    candidates = [[]] * len(texts)
    for index in pc.indices_nonzero(
        pc.match_substring_regex(texts, combined_pattern)
    ).to_pylist():
        candidates[index] = list(_iter_candidates(texts[index].as_py()))
    return pa.array(candidates, pa.list_(_CANDIDATE_ARROW_TYPE))


def _iter_candidates(text: str) -> Iterator[tuple]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            value = match[1]
            looks_live = _looks_generated(value, is_announced=kind in PATTERN_KINDS)
            if len(value) >= min_length and (looks_live or kind in PATTERN_KINDS):
                digest = hashlib.blake2b(value.encode(), digest_size=16).digest()
                yield kind, match.start(), match.start(
                    1
                ), match.end(), digest, looks_live


def _looks_generated(value: str, is_announced: bool) -> bool:
    if _PLACEHOLDER_RE.search(value.lower()):
        return False
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    if is_announced:
        return entropy >= MIN_ENTROPY and not (value.isalpha() and value[1:].islower())
    # Paths and identifiers have long runs of one character class, whereas random tokens do not.
    run_counts = [
        len(re.findall(pattern, value)) for pattern in ("[a-z]+", "[A-Z]+", "[0-9]+")
    ]
    return (
        entropy >= MIN_OPAQUE_ENTROPY
        and all(run_counts)
        and sum(run_counts) >= 0.4 * len(value)
    )
