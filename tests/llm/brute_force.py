"""Brute-force reference implementations of the operators, for tables that fit in memory."""

import hashlib
import math
import re
import unicodedata
from collections import Counter
from itertools import combinations
from statistics import median

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def without_repeats(
    docs: list[tuple[int, str | None]], length: int
) -> dict[int, tuple[list, bytes]]:
    """Remove previously seen ``length``-byte substrings and return each ID's removed spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                mask[start : start + length] = b"\1" * length
            seen.add(window)
        removed_spans = [match.span() for match in re.finditer(b"\1+", mask)]
        result[doc_id] = removed_spans, bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
    return result


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return (
        {tuple(words[k : k + width]) for k in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def find_connected_components(
    docs: list[tuple[int, str | None]], width: int
) -> dict[int, int]:
    """Map each ID to the smallest ID in its component, linking documents with Jaccard similarity of at least 0.8."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        is_candidate = left and 5 * min(len(left), len(right)) >= 4 * max(
            len(left), len(right)
        )
        if (
            is_candidate
            and components[a] is not components[b]
            and 5 * len(left & right) >= 4 * len(left | right)
        ):
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {doc_id: min(component) for doc_id, component in components.items()}


def find_baseline_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text or "")
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def find_baseline_pii(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_card_number(value: str) -> bool:
        luhn_terms = [
            digit * (1 + k % 2)
            for k, digit in enumerate(reversed(extract_digits(value)))
        ]
        return (
            16 <= len(luhn_terms) <= 19
            and sum(term - 9 * (term > 9) for term in luhn_terms) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]


def compute_text_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count the words, characters in words, symbols, duplicate lines, and words in repeated 8-grams."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        k + offset
        for k, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def evaluate_divergence(
    docs: list[tuple[str | None, str]],
) -> list[tuple[float, float | None, bool]]:
    """Return the character and word Jensen-Shannon distances and a pass flag for each (language, non-blank text)."""

    def classify_character(character: str) -> int:
        category = unicodedata.category(character)
        conditions = [
            not WORD_PATTERN.match(character),
            category in ("Ll", "Lo", "Lm") or category[0] == "M",
            category[0] == "L",
        ]
        return [
            *conditions,
            category[0] == "N",
            character in "#*$%&|<>",
            category[0] == "P",
            True,
        ].index(True)

    def js_distance(*histograms: list[float]) -> float:
        p, q = (
            [count / sum(histogram) for count in histogram] for histogram in histograms
        )
        return (
            max(
                0,
                sum(
                    a * math.log2(2 * a / (a + b)) / 2
                    for a, b in zip(p + q, q + p)
                    if a
                ),
            )
            ** 0.5
        )

    def bin_word_counts(counts: Counter, top_words: list[str]) -> list[int]:
        return [
            *(counts[word] for word in top_words),
            counts.total() - sum(counts[word] for word in top_words),
        ]

    char_histograms = [
        [counts[k] for k in range(7)]
        for counts in (Counter(map(classify_character, text)) for _, text in docs)
    ]
    class_ratios, vocabularies = {}, {}
    for (lang, text), char_histogram in zip(docs, char_histograms):
        for key in {lang, None}:
            class_ratios.setdefault(key, []).append(
                [round(count / len(text) + 1e-12, 4) for count in char_histogram]
            )
        vocabularies.setdefault(lang, Counter()).update(WORD_PATTERN.findall(text))
    results = []
    for (lang, text), char_histogram in zip(docs, char_histograms):
        vocab, (n_words, *_, n_repeated) = vocabularies[lang], compute_text_metrics(
            text
        )
        top_words = sorted(
            (x for x in vocab if len(x) <= 5 and x.isalpha()),
            key=lambda word: (-vocab[word], word),
        )[:20]
        char_distance = js_distance(
            char_histogram, [median(column) for column in zip(*class_ratios[lang])]
        )
        word_distance = lang and js_distance(
            bin_word_counts(Counter(WORD_PATTERN.findall(text)), top_words),
            bin_word_counts(vocab, top_words),
        )
        noise = 3 / (8 * math.log(2)) * (1 / n_words + bool(lang) / vocab.total())
        is_outlier = (
            char_distance**2 > 0.15**2 + 6 * noise
            or n_words >= 50
            and (word_distance or 0) ** 2 > 0.2**2 + 20 * noise
        )
        results.append(
            (
                char_distance,
                word_distance,
                n_words >= 20 and n_repeated <= 0.3 * n_words and not is_outlier,
            )
        )
    return results


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def build_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Build a prefix trie of conversation turns and return one row per node.

    Each row holds the smallest member ID, the depth, the parent's smallest member ID, the member, child and leaf
    counts, the characters saved in the subtree, and a digest of the IDs of conversations that end at the node.
    """

    def create_node(parent: dict | None, depth: int, text: str) -> dict:
        return {
            "parent": parent,
            "depth": depth,
            "text": text,
            "members": [],
            "ends": [],
            "children": {},
        }

    nodes = [create_node(None, 0, "")] if conversations else []
    for conv_id, turns in sorted(conversations.items()):
        node = nodes[0]
        node["members"].append(conv_id)
        for depth, turn in enumerate(turns, 1):
            if turn not in node["children"]:
                nodes.append(create_node(node, depth, turn[1]))
                node["children"][turn] = nodes[-1]
            node = node["children"][turn]
            node["members"].append(conv_id)
        node["ends"].append(str(conv_id))
    rows = []
    for node in reversed(nodes):
        members, children, parent = (
            node["members"],
            node["children"].values(),
            node["parent"],
        )
        node["leaves"] = sum(child["leaves"] for child in children) or 1
        node["saved"] = (len(members) - 1) * len(node["text"]) + sum(
            child["saved"] for child in children
        )
        counts = len(members), len(children), node["leaves"], node["saved"]
        terminal_ids_digest = sha256(",".join(node["ends"]))
        rows.append(
            (
                members[0],
                node["depth"],
                parent and parent["members"][0],
                *counts,
                terminal_ids_digest,
            )
        )
    return sorted(rows)


def build_merkle_tree(
    leaves: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's proof path, given as its left and right siblings at every level."""
    level, positions, paths = leaves, range(len(leaves)), [[] for _ in leaves]
    while len(level) > 1:
        for path, position in zip(paths, positions):
            group_start = position - position % arity
            path.append(
                (
                    "".join(level[group_start:position]),
                    "".join(level[position + 1 : group_start + arity]),
                )
            )
        level = [
            sha256("".join(level[k : k + arity])) for k in range(0, len(level), arity)
        ]
        positions = [position // arity for position in positions]
    return level[0], paths


def manifest(docs: list[tuple], arity: int) -> list[tuple]:
    """Return the expected ``manifest_report`` rows for (ID, source, language, length, text, received text) tuples."""

    def hash_leaf(*values) -> str:
        return sha256(
            "".join(
                "-" if value is None else f"{len(str(value).encode())}:{value}"
                for value in values
            )
        )

    docs_by_source = {}
    for doc_id, source, lang, n_chars, text, received_text in docs:
        leaves = (
            hash_leaf(doc_id, source, lang, n_chars, version)
            for version in (text, received_text)
        )
        source_key = source is not None, (source or "").encode()
        docs_by_source.setdefault(source_key, []).append(
            (doc_id is not None, doc_id, *leaves)
        )
    source_groups = [sorted(group) for _, group in sorted(docs_by_source.items())]
    trees = [
        build_merkle_tree([member[2] for member in group], arity)
        for group in source_groups
    ]
    root, upper_paths = build_merkle_tree([subroot for subroot, _ in trees], arity)
    rows = []
    for group, (subroot, paths), upper_path in zip(source_groups, trees, upper_paths):
        for (_, doc_id, digest, computed_hash), path in zip(group, paths):
            for left, right in path + upper_path:
                computed_hash = sha256(left + computed_hash + right)
            proof_digest = sha256(
                "".join(left + right for left, right in path + upper_path)
            )
            rows.append(
                (
                    doc_id,
                    digest,
                    subroot,
                    root,
                    proof_digest,
                    computed_hash,
                    computed_hash == root,
                )
            )
    return rows


def top_k_inner_products(
    vectors: list[tuple], queries: list[tuple], k: int
) -> list[tuple[int, int, int, int]]:
    """Return (query ID, rank, vector ID, score) for each query's top ``k`` inner products of quantized vectors."""

    def quantize(rows: list[tuple]) -> list[tuple[int, list[int]]]:
        valid_rows = (
            row
            for row in rows
            if None not in row
            and all(x is not None and math.isfinite(x) for x in row[1])
        )
        return [
            (vec_id, [math.floor(1_024 * x) for x in vector])
            for vec_id, vector in valid_rows
        ]

    result, candidates = [], quantize(vectors)
    for query_id, query in quantize(queries):
        other_vectors = (row for row in candidates if row[0] != query_id)
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in other_vectors
        )
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(result)
