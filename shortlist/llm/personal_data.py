"""Detect personal data (PII) using deterministic rules for four base kinds, extended by weak supervision.

Permissive regexes generate candidate spans. Five labeling functions vote on each: three use regexes and checksums, one
uses gazetteers and one uses the preceding context. ``label_model`` estimates each function's reliability per kind from
their agreement across the corpus. The weighted votes then train two classifiers. The vote model uses the votes and the
span's shape features. The lexical model uses only hashed word and character features of the span and its context, so
it generalises to spans where every labeling function abstains, such as a name missing from the gazetteers.
"""

import json
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, from_json, greatest, lit, transform, xxhash64

from shortlist.llm.corpus import let
from shortlist.llm.label_model import (
    fit_logistic,
    fit_reliabilities,
    fit_sparse_logistic,
    sigmoid,
)
from shortlist.llm.spans import (
    Span,
    filter_accepted_spans,
    explode_pattern_spans,
    scan_texts,
)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "person", "address")
ACCEPT_THRESHOLD = 0.6
MAX_EXAMPLES = 200_000
# A span where every labeling function abstains is probably not PII, so it is used as a negative example with weight
# ABSTAIN_WEIGHT. WORD_OFFSET is the lexical model's prior log odds.
ABSTAIN_WEIGHT = 0.1
WORD_OFFSET = -1.0

# Deterministic patterns. The first two also match a bare prefix, so a long run is skipped without being rescanned.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Permissive patterns, used only for candidate generation.
_OBFUSCATED_AT = re.compile(r"[\[(]at[\])]", re.IGNORECASE)
_OBFUSCATED_EMAIL = re.compile(
    r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]{1,63}){1,6}",
    re.IGNORECASE,
)
_NUMBER_PATTERNS = {
    "card": re.compile(
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?)(?![0-9])"
    ),
    "phone": re.compile(
        r"(?<![0-9])(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])"
    ),
    "ssn": re.compile(r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"),
    "address": re.compile(r"(?<![0-9.])[0-9]{1,5}(?: [A-Z][a-z]{1,20}){2,4}\b"),
}
_LOWERCASE_RUN = "[a-zà-ÿ]{1,20}+"
_NAME = re.compile(
    rf"[A-Z](?<!\w[A-Z]){_LOWERCASE_RUN}(?: [A-Z]\.)?(?= ([A-Z]{_LOWERCASE_RUN}(?:-[A-Z]{_LOWERCASE_RUN})?)\b)"
)
_CAPITALISED_BEFORE = re.compile(r"\b[A-Z]\w* \Z")
_CAPITALISED_AFTER = re.compile(r" [A-Z]")

# Standard format of each kind.
_STANDARD_FORMATS = {
    "email": re.compile(r"[\w.+-]+ ?(?:@|\[at\]|\(at\)) ?\w.*", re.IGNORECASE),
    "ip": re.compile(r"(?:(?:0|[1-9][0-9]{0,2})\.?){4}"),
    "card": re.compile(
        r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
    ),
    "phone": re.compile(
        r"\+.*|\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}"
    ),
    "ssn": re.compile(r".*"),
    "person": re.compile(r"\w+ [A-Z]\. .*"),
    "address": re.compile(r"(?!)"),
}

# Gazetteers: common given names, street and institution suffixes, and common email top-level domains.
GIVEN_NAMES = frozenset(
    """Ahmed Ali Alice Amanda Ana Andrea Andrew Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Christopher
    Claire Daniel David Elena Elizabeth Emily Emma Fatima Francisco François Hans Isabel James Jane Javier Jean
    Jennifer Jessica John Jorge José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucía Luis Manuel Margaret
    Maria María Marie Mary Matthew Michael Michel Mohammed Monika Nathalie Nicolas Olivia Patricia Paul Peter Petra
    Philippe Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang""".split()
)
STREET_WORDS = frozenset(
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way".split()
)
INSTITUTION_WORDS = frozenset(
    "Airport Bank Church College Company Foundation Hospital Inc Institute License Ltd Museum School University".split()
)
MAIL_DOMAINS = frozenset("com de edu es fr gov io net org uk".split())
_CARD_ISSUER = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6011|65")
_PRIVATE_NETWORK = re.compile(r"(?:0|10|127|192\.168)\.")

# Cues in the preceding text that indicate either a kind of PII or a non-personal number.
_CUES = {
    "email": r"e-?mail|contact|write to|reach",
    "ip": r"ip|host|client|login",
    "card": r"card|visa|mastercard|amex|payment|karte|carte|tarjeta",
    "phone": r"phone|tel|telefon|téléphone|teléfono|call|mobile|fax",
    "ssn": r"ssn|social security",
    "person": r"(?:mr|mrs|ms|dr|prof|dear|name is|name:|signed|herr|frau|mme|señor|señora)(?=\.? $)",
    "address": r"lives? at|address|ship to|deliver to",
}
_PERSONAL_CUES = {
    kind: re.compile(rf"\b(?:{cue})(?!\w)", re.IGNORECASE)
    for kind, cue in _CUES.items()
}
_NON_PERSONAL_CUE = re.compile(
    r"(?i)\b(?:version|order|invoice|isbn|serial|tracking|sku|part|ref|build)\b\D{0,12}$"
)
_CONTEXT_LENGTH = 32

_DIGIT = re.compile(r"[0-9]")
_N_LABELERS, _N_SHAPE_FEATURES = 5, 3
_N_WORD_FEATURES = 7
_N_CONTEXT_FEATURES = 3
_N_WORD_WEIGHTS = 1 << 16
# A vote pattern is a flat index over these dimensions: the kind, each vote and each shape feature.
_PATTERN_DIMS = (len(KINDS), *[3] * _N_LABELERS, *[2] * _N_SHAPE_FEATURES)


def find_personal_data(
    docs: DataFrame,
    threshold: float = ACCEPT_THRESHOLD,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, with spans sorted in ``KINDS`` order and then by start offset.

    Base spans are always accepted. Other spans must reach ``threshold`` under the vote model, or under the lexical
    model with no negative votes. The vote model is fitted on all spans; the lexical model on at most ``max_examples``
    distinct examples, sampled by hash. Null text has no spans, and text of any length is scanned in full in linear
    time. Every input row produces an output row, including duplicates and rows with a null id. Empty input gives empty
    output. Other columns are ignored.
    """
    scanned = scan_texts(docs, scan_personal_data)
    spans = explode_pattern_spans(scanned).select("pattern", "features")
    pattern_counts = dict(spans.groupBy("pattern").count().collect())
    if not pattern_counts:
        return filter_accepted_spans(scanned, lambda span: lit(False))
    patterns, votes, probabilities = score_vote_patterns(pattern_counts)

    examples = (
        spans.distinct()
        .orderBy(xxhash64("pattern", "features"))
        .limit(max_examples)
        .toArrow()
    )
    pattern_indices = np.searchsorted(patterns, examples["pattern"].to_numpy())
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_WORD_FEATURES)
    )
    has_votes = votes.any(axis=1)[pattern_indices]
    labels = probabilities[pattern_indices] * has_votes
    sample_weights = np.where(has_votes, 1.0, ABSTAIN_WEIGHT)
    # Fit context and span features separately. In a joint fit, a gazetteer name would predict its own label and the
    # model would learn nothing from its context.
    views = np.split(features, [_N_CONTEXT_FEATURES], axis=1)
    word_weights = sum(
        fit_sparse_logistic(view, labels, sample_weights, _N_WORD_WEIGHTS, WORD_OFFSET)
        for view in views
    )
    weight_lookup = from_json(
        lit(json.dumps(word_weights.round(3).tolist())), "array<double>"
    )

    def is_accepted(span: Column) -> Column:
        margin = let(
            transform(span["features"], lambda feature: weight_lookup[feature]),
            _max_log_odds,
        )
        has_no_negative_votes = span["pattern"].isin(
            patterns[(votes >= 0).all(axis=1)].tolist()
        )
        passes_vote_model = span["pattern"].isin(
            patterns[probabilities >= threshold].tolist()
        )
        return passes_vote_model | has_no_negative_votes & (
            1 / (1 + exp(-margin)) >= threshold
        )

    return filter_accepted_spans(scanned, is_accepted)


def _max_log_odds(weights: Column) -> Column:
    """Return the greater of the log odds from the context features and from the span's own features."""
    terms = [weights[k] for k in range(_N_WORD_FEATURES)]
    return WORD_OFFSET + greatest(
        sum(terms[:_N_CONTEXT_FEATURES]), sum(terms[_N_CONTEXT_FEATURES:])
    )


def scan_personal_data(text: str) -> list[Span]:
    """Return base spans and any candidates they don't fully cover, each with its vote pattern and word features."""
    has_digits = bool(_DIGIT.search(text))
    spans = [(*span, True) for span in _find_base_spans(text, has_digits)]
    is_covered = bytearray(len(text))
    for _, start, end, _ in spans:
        is_covered[start:end] = b"\1" * (end - start)
    spans += [
        (*span, False)
        for span in _find_candidate_spans(text, has_digits)
        if 0 in is_covered[span[1] : span[2]]
    ]
    spans.sort(key=lambda span: (KINDS.index(span[0]), span[1]))
    return [
        (*span, _encode_vote_pattern(text, *span[:3]), _word_features(text, *span[:3]))
        for span in spans
    ]


def _digits(value: str) -> str:
    return "".join(_DIGIT.findall(value))


def passes_luhn(digits: str) -> bool:
    """Return whether the number has a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_base_spans(text: str, has_digits: bool) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        yield from (
            ("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        )
    if not has_digits:
        return
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if match[1] and all((len(octet), octet) <= (3, "255") for octet in octets):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if 16 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits):
            yield "card", *match.span()
    yield from (
        ("phone", *match.span())
        for match in _PHONE.finditer(text)
        if 8 <= len(_digits(match[0])) <= 15
    )


def _find_candidate_spans(
    text: str, has_digits: bool
) -> Iterator[tuple[str, int, int]]:
    if ("[" in text or "(" in text) and _OBFUSCATED_AT.search(text):
        yield from (
            ("email", *match.span()) for match in _OBFUSCATED_EMAIL.finditer(text)
        )
    if has_digits:
        yield from (
            (kind, *match.span())
            for kind, regex in _NUMBER_PATTERNS.items()
            for match in regex.finditer(text)
        )
    # Any pair of capitalised words is a candidate. Within a longer capitalised run, such as a title, it also needs a
    # known given name or a context cue.
    for match in _NAME.finditer(text):
        start = match.start()
        end = match.end(1)
        first_word = match[0].split()[0]
        in_title = _CAPITALISED_AFTER.match(text, end) or _CAPITALISED_BEFORE.search(
            text[max(0, start - 24) : start]
        )
        if first_word != match[1] and (
            not in_title
            or first_word in GIVEN_NAMES
            or _context_vote("person", text, start) > 0
        ):
            yield "person", start, end


def _validity_vote(kind: str, value: str) -> int:
    """Vote on a value using checksums and validation rules."""
    digits = _digits(value)
    if len(digits) > 6 and len(set(digits)) == 1:
        return -1
    if kind == "card":
        return 1 if passes_luhn(digits) else -1
    if kind == "ssn":
        is_valid_ssn = (
            "001" <= digits[:3] < "900"
            and digits[:3] != "666"
            and int(digits[3:5])
            and int(digits[5:])
        )
        return 1 if is_valid_ssn else -1
    return int(kind == "phone" and 10 <= len(digits) <= 13)


def _boundary_vote(text: str, start: int, end: int) -> int:
    """Vote against a span that is part of a longer token or number, and abstain otherwise."""
    before = text[max(0, start - 2) : start]
    after = text[end : end + 2]
    return -int(bool(re.search(r"\w[./-]?\Z", before) or re.match(r"[./-]?\w", after)))


def _gazetteer_vote(kind: str, value: str) -> int:
    words = re.findall(r"\w+", value)
    if kind in ("person", "address") and INSTITUTION_WORDS.intersection(words):
        return -1
    if kind == "person":
        return -1 if words[-1] in STREET_WORDS else int(words[0] in GIVEN_NAMES)
    if kind == "address":
        return 1 if STREET_WORDS.intersection(words[2:]) else -1
    if kind == "email":
        return int(bool(words) and words[-1].lower() in MAIL_DOMAINS)
    if kind == "ip":
        return -1 if _PRIVATE_NETWORK.match(value) else 1
    return int(
        kind == "card"
        and len(_digits(value)) in (15, 16)
        and bool(_CARD_ISSUER.match(value))
    )


def _context_vote(kind: str, text: str, start: int) -> int:
    before = text[max(0, start - _CONTEXT_LENGTH) : start]
    if kind != "person" and _NON_PERSONAL_CUE.search(before):
        return -1
    return int(bool(_PERSONAL_CUES[kind].search(before)))


def _encode_vote_pattern(text: str, kind: str, start: int, end: int) -> int:
    value = text[start:end]
    votes = (
        _validity_vote(kind, value),
        int(bool(_STANDARD_FORMATS[kind].fullmatch(value))),
        _boundary_vote(text, start, end),
        _gazetteer_vote(kind, value),
        _context_vote(kind, text, start),
    )
    shape_features = (
        value.isalnum(),
        len(value) > 20,
        text[max(0, start - 2) : start].rstrip().endswith(":"),
    )
    return int(
        np.ravel_multi_index(
            (KINDS.index(kind), *(vote + 1 for vote in votes), *shape_features),
            _PATTERN_DIMS,
        )
    )


def _word_features(text: str, kind: str, start: int, end: int) -> list[int]:
    """Return hashed features for a span's context words, its first and last words, and its prefix and suffix."""
    before = text[max(0, start - _CONTEXT_LENGTH) : start].split()
    after = text[end : end + _CONTEXT_LENGTH].split()
    words = text[start:end].split()
    values = (
        before[-1:],
        before[-2:],
        after[:1],
        words[:1],
        words[-1:],
        [words[0][:3]],
        [words[-1][-3:]],
    )
    return [
        crc32(" ".join([kind, str(k), *x]).lower().encode()) % _N_WORD_WEIGHTS
        for k, x in enumerate(values)
    ]


def score_vote_patterns(
    pattern_counts: dict[int, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the label model and the vote model, and return the sorted patterns with their votes and probabilities."""
    patterns, counts = np.array(sorted(pattern_counts.items())).T
    decoded = np.stack(np.unravel_index(patterns, _PATTERN_DIMS), axis=1)
    kinds = decoded[:, 0]
    votes = decoded[:, 1 : 1 + _N_LABELERS] - 1
    shape_features = decoded[:, 1 + _N_LABELERS :]
    # Treat each (kind, labeling function) pair as a separate labeling function.
    votes = (np.eye(len(KINDS))[kinds][:, :, None] * votes[:, None, :]).reshape(
        len(patterns), -1
    )
    _, soft_labels = fit_reliabilities(votes, counts)
    features = np.hstack([votes, shape_features])
    coefficients = fit_logistic(features, soft_labels, counts * votes.any(axis=1))
    return patterns, votes, sigmoid(features @ coefficients)
