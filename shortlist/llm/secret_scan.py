"""Detect credentials using three regex rules, falling back to statistical randomness tests.

Tokens not covered by a rule are tested with ``randomness``. Short tokens pass easily, so no single threshold
works for all. Distinct tokens across the corpus are counted by encoding, length and p-value. Each encoding and
length group gets the lowest threshold with an acceptable estimated false discovery rate, or is not reported at all.

Word-like tokens are never reported, but are tested as *decoys* (negative controls): they estimate how often a
non-random token of the same encoding and length passes a threshold.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from shortlist.llm.randomness import ENCODINGS, infer_encoding, randomness_p_value
from shortlist.llm.spans import (
    Span,
    filter_accepted_spans,
    explode_pattern_spans,
    scan_texts,
)

BASE_KINDS = ("assign", "access", "hex")
FALSE_DISCOVERY_RATE = 0.1

# Regex rules: an assignment to a credential-like name, a cloud access key, and a long hexadecimal string.
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_VALUE_LENGTH = 12
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")
_WORDS = re.compile(r"(?:(?:[A-Z]?[a-z]++|[A-Z]++)(?:[+/_-]++|\Z))++")
_PIECE = re.compile(r"[A-Z]?[a-z]{2,}+|[A-Z]{3,}(?![a-z])")
_UNPRONOUNCEABLE = re.compile(
    r"[^aeiouy]{4}|\A[^aeiouy]+\Z|q(?!u)|[jvwxz][^aeiouyhprt]", re.IGNORECASE
)
# A token is word-like if at least this fraction of its alphanumeric characters is in pronounceable segments.
_WORD_SHARE = 0.6
# Assume at least this many unrecognised word-like tokens per decoy in the same group.
_UNRECOGNISED_PER_DECOY = 0.05
# Token length bucket boundaries, and the candidate p-value thresholds for each group.
_LENGTH_BUCKETS = (20, 24, 32, 48, 64, 128)
_P_VALUE_THRESHOLDS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.35, 0.5)
_N_LEVELS = len(_P_VALUE_THRESHOLDS) + 1


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, with spans sorted by start offset and then kind.

    Spans in ``BASE_KINDS`` are always accepted; ``random`` spans passed the randomness tests. Null text has no spans,
    and texts of any length are scanned in full in linear time. Every row gets a result, including duplicates and rows
    with null ids, and empty input gives no rows. Other columns are ignored.
    """
    scanned = scan_texts(docs, scan_secrets)
    counts = (
        explode_pattern_spans(scanned)
        .select("pattern", "features")
        .distinct()
        .groupBy("pattern")
        .count()
    )
    passing_patterns = list(
        select_passing_patterns(dict(counts.collect()), false_discovery_rate)
    )
    return filter_accepted_spans(
        scanned, lambda span: span["pattern"].isin(passing_patterns)
    )


def _is_word_like(token: str) -> bool:
    n_pronounceable = sum(
        len(segment)
        for segment in _PIECE.findall(token)
        if not _UNPRONOUNCEABLE.search(segment)
    )
    return bool(_WORDS.fullmatch(token)) or n_pronounceable >= _WORD_SHARE * sum(
        map(str.isalnum, token)
    )


def scan_secrets(text: str) -> list[Span]:
    """Return spans for regex rule matches, plus candidate spans for other tokens with their hash as a feature.

    A token's pattern id represents its encoding, length bucket and p-value level, and is negative for decoys.
    """
    matches = _ASSIGN.finditer(text) if "=" in text or ":" in text else ()
    spans: list[Span] = [
        ("assign", *m.span(), True, None, None)
        for m in matches
        if len(m[2]) >= _MIN_VALUE_LENGTH
    ]
    assignment_starts = [span[1] for span in spans]
    assignment_ends = [span[2] for span in spans]
    # The other two rules can only match inside a token.
    for token in _TOKEN.finditer(text):
        start, end = token.span()
        rule_spans = [
            (kind, *match.span(), True, None, None)
            for kind, regex in (("access", _ACCESS), ("hex", _HEX))
            for match in regex.finditer(text, start, end)
        ]
        spans += rule_spans
        assignment_idx = bisect_left(assignment_ends, end)
        in_assignment = (
            assignment_idx < len(assignment_ends)
            and assignment_starts[assignment_idx] <= start
        )
        if in_assignment or any(span[1:3] == (start, end) for span in rule_spans):
            continue
        if encoding := infer_encoding(token[0]):
            group = list(ENCODINGS).index(encoding) * (len(_LENGTH_BUCKETS) + 1)
            group += bisect_right(_LENGTH_BUCKETS, end - start)
            pattern = group * _N_LEVELS + bisect_right(
                _P_VALUE_THRESHOLDS, randomness_p_value(token[0], encoding)
            )
            pattern = ~pattern if _is_word_like(token[0]) else pattern
            spans.append(
                (
                    "random",
                    start,
                    end,
                    False,
                    pattern,
                    [xxh3_64_intdigest(token[0].encode()) >> 1],
                )
            )
    return sorted(
        spans, key=lambda span: (span[1], (*BASE_KINDS, "random").index(span[0]))
    )


def select_passing_patterns(
    counts: dict[int, int], false_discovery_rate: float
) -> Iterator[int]:
    """Yield the patterns at or above their group's threshold, given distinct token counts per pattern."""
    groups: dict[int, np.ndarray] = defaultdict(lambda: np.zeros((2, _N_LEVELS)))
    for pattern, count in counts.items():
        group, level = divmod(max(pattern, ~pattern), _N_LEVELS)
        groups[group][int(pattern < 0), level] = count
    for group, level_counts in groups.items():
        tokens, decoys = np.cumsum(level_counts[:, ::-1], axis=1)[:, ::-1]
        meets_fdr = (
            _estimate_false_discoveries(tokens, decoys)
            <= false_discovery_rate * tokens[1:]
        )
        if meets_fdr.any():
            yield from range(
                group * _N_LEVELS + 1 + int(np.argmax(meets_fdr)),
                (group + 1) * _N_LEVELS,
            )


def _estimate_false_discoveries(tokens: np.ndarray, decoys: np.ndarray) -> np.ndarray:
    """Estimate the number of non-random tokens above each threshold, given totals and counts above each threshold.

    Random tokens have uniform p-values, so the count above the highest threshold bounds their number (Storey's
    estimate). Any excess above a lower threshold, beyond two standard errors, counts as false discoveries. This misses
    words that pass even the highest threshold, so the excess below the middle threshold is also treated as words,
    which are assumed to pass each threshold at the same rate as the decoys.
    """
    thresholds = np.array(_P_VALUE_THRESHOLDS)
    mid = len(_P_VALUE_THRESHOLDS) // 2
    tail_ratios = (1 - thresholds) / (1 - thresholds[-1])
    excess = (
        tokens[1:]
        - tokens[-1] * tail_ratios
        - 2 * np.sqrt(tokens[1:] * (tail_ratios - 1))
    )
    pass_rates = decoys[1:] / (decoys[0] + 1)
    n_words = (tokens[0] * (1 - thresholds[mid]) - tokens[1 + mid]) / max(
        1 - thresholds[mid] - pass_rates[mid], 1e-9
    )
    return np.maximum(
        excess,
        pass_rates * min(max(n_words, _UNRECOGNISED_PER_DECOY * decoys[0]), tokens[0]),
    )
