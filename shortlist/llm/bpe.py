"""Byte-pair encoding (BPE) from a ``tokenizer.json``, with support for encoding a text in independent chunks.

A text is first pre-tokenized into a *spelling*: it is normalised, split into words and mapped to byte-level symbols,
with a space after each word. A spelling can be split at any position. To concatenate two encoded chunks, a growing
window around their boundary is re-encoded until its first and last tokens match the original ones. See Berglund and
van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

import json
import re
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from shortlist.llm.corpus import decoded

# Words with more symbols than this are recursively split in half before encoding.
LEAF_SYMBOLS = 64

# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_TO_SYMBOL = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
    byte: chr(256 + k)
    for k, byte in enumerate(
        byte for byte in range(256) if byte not in _PRINTABLE_BYTES
    )
}
_SYMBOL_TO_BYTE = {ord(symbol): byte for byte, symbol in _BYTE_TO_SYMBOL.items()}
_NON_PRINTABLE_BYTE = re.compile("[\x00-\x1f\x7f-\xa0\xad]")
# Each added token is represented by a single private-use character, so it can't be split across chunks.
_FIRST_ADDED = 0xE000
_NO_MERGE = 2**31 - 1

# Normalisers of a tokenizer that lowercases and drops whitespace. Latin letters and common punctuation are unchanged
# by NFC and stable across Unicode versions, so for those the pipeline reduces to ``str.lower`` and a single regex.
_LOWERCASE_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_NOT_PLAIN = re.compile("[^\t-\r -ɏ‐-‧‰-⁞€]")


class Vocabulary:
    """A byte-level BPE vocabulary with an optional end-of-word suffix, parsed from ``tokenizer.json`` contents."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, added = spec["model"], spec["added_tokens"]
        options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        options += [
            token[name]
            for token in added
            for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if (
            model["type"] != "BPE"
            or any(options)
            or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        ):
            raise ValueError("Only plain byte-level BPE is supported.")
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        left_ids, right_ids, self._merged = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64
        ).T
        self._pairs = pd.Index(left_ids << 32 | right_ids)

        self._marks = {
            token["content"]: chr(_FIRST_ADDED + k) for k, token in enumerate(added)
        }
        self._added = re.compile(
            f"({'|'.join(map(re.escape, sorted(self._marks, key=len, reverse=True))) or '(?!)'})"
        )
        # Token id of each symbol: row 0 within a word, row 1 at the end of a word.
        self._symbols = np.zeros((2, _FIRST_ADDED + len(added)), np.int64)
        self._symbols[:, _FIRST_ADDED:] = [token["id"] for token in added]
        for symbol in _BYTE_TO_SYMBOL.values():
            self._symbols[:, ord(symbol)] = ids[symbol], ids[symbol + suffix]

        tokens = {idx: token for token, idx in ids.items()} | {
            token["id"]: token["content"] for token in added
        }
        self._tokens = pa.array(
            [tokens.get(idx) for idx in range(max(tokens) + 1)], pa.large_string()
        )
        self._is_byte_decoded = (spec["decoder"] or {}).get("type") == "ByteLevel"
        if spec["decoder"] and not self._is_byte_decoded:
            raise ValueError("Only a byte-level decoder, or none, is supported.")
        # Length of each token in symbols.
        self._widths = np.ones(len(self._tokens), np.int64)
        for left, right, merged in zip(left_ids, right_ids, self._merged):
            self._widths[merged] = self._widths[left] + self._widths[right]

        empty_model_spec = spec | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(empty_model_spec))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._plain_words = _pretokenizer_pattern(spec)
        self._plain_lines = self._plain_words and regex.compile(
            rf"\n|{self._plain_words.pattern}"
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids."""
        if not self._plain_words:
            return self.encode_spellings(
                pa.array(map(self.spell, decoded(texts)), pa.string())
            )
        # This tokenizer drops whitespace, so each distinct whitespace-delimited span is pre-tokenized only once.
        spans = pc.ascii_split_whitespace(texts.view(pa.string()))
        return _encode_deduplicated(
            spans,
            lambda distinct: self.encode_spellings(self._spell_stretches(distinct)),
        )

    def spell(self, text: str) -> str:
        """Pre-tokenize a text into words of byte-level symbols, each followed by a space."""
        parts = self._added.split(text)
        return "".join(
            f"{self._marks[part]} " if k % 2 else self._spell(part)
            for k, part in enumerate(parts)
        )

    def _spell(self, text: str) -> str:
        if self._plain_words and not _NOT_PLAIN.search(text):
            return _to_byte_symbols(
                " ".join([*self._plain_words.findall(text.lower()), ""])
            )
        normalised = self._normalizer.normalize_str(text) if self._normalizer else text
        return "".join(
            f"{word} " for word, _ in self._splitter.pre_tokenize_str(normalised)
        )

    def _spell_stretches(self, spans: pa.Array) -> pa.Array:
        """Pre-tokenize spans that contain no ASCII whitespace. The regex fast path batches them, one per line."""
        lines = b"\n".join(spans.view(pa.binary()).to_pylist()).decode(
            "utf-8", "replace"
        )
        words = " ".join([*self._plain_lines.findall(lines.lower()), ""])
        spellings = _to_byte_symbols(words).split(_to_byte_symbols("\n "))
        if _NOT_PLAIN.search(lines) or self._added.search(lines):
            for k, line in enumerate(lines.split("\n")):
                if _NOT_PLAIN.search(line) or self._added.search(line):
                    spellings[k] = self.spell(line)
        return pa.array(spellings[: len(spans)], pa.string())

    def encode_spellings(self, spellings: pa.Array) -> pa.ListArray:
        """Encode pre-tokenized texts or chunks of them. A truncated word gets no end-of-word suffix."""
        words = pc.split_pattern(pc.replace_substring(spellings, " ", " \n"), "\n")
        return _encode_deduplicated(words, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_long = pc.greater(pc.utf8_length(words), LEAF_SYMBOLS).to_numpy(
            zero_copy_only=False
        )
        short_encodings = self._merge(words.filter(~is_long))
        if not is_long.any():
            return short_encodings
        long_encodings = []
        for word in words.filter(is_long).to_pylist():
            chunks = split_spelling(word, LEAF_SYMBOLS)
            encoded = self._merge(pa.array(chunks))
            long_encodings.append(
                self.concatenate(
                    [(c, ids.values.to_numpy()) for c, ids in zip(chunks, encoded)]
                )
            )
        indices = np.argsort(np.argsort(is_long, kind="stable"))
        return pa.concat_arrays(
            [short_encodings, pa.array(long_encodings, short_encodings.type)]
        ).take(indices)

    def concatenate(self, chunks: Sequence[tuple[str, np.ndarray]]) -> np.ndarray:
        """Combine encoded chunks into the token ids of the full text, using a pairwise tree reduction.

        Each chunk is a ``(spelling, ids)`` pair. Only the first and last words of the spelling are required.
        """
        return self._concatenate(chunks)[1]

    def _concatenate(
        self, chunks: Sequence[tuple[str, np.ndarray]]
    ) -> tuple[str, np.ndarray]:
        if len(chunks) == 1:
            return chunks[0]
        (before, left), (after, right) = map(
            self._concatenate, (chunks[: len(chunks) // 2], chunks[len(chunks) // 2 :])
        )
        head, (tail, end, _) = before.rpartition(" ")[2], after.partition(" ")
        return before + after, (
            self._join(left, head, right, tail, end) if head else np.append(left, right)
        )

    def _join(
        self, left: np.ndarray, head: str, right: np.ndarray, tail: str, end: str
    ) -> np.ndarray:
        """Concatenate token ids across a split word: ``head`` ends the left chunk, ``tail + end`` starts the right."""
        radius = 2
        while True:
            n_left, n_head = self._within(left[::-1][:radius], len(head))
            n_right, n_tail = self._within(right[:radius], len(tail))
            covers_head = n_head == len(head)
            covers_tail = n_tail == len(tail)
            window = self._merge(
                pa.array([head[-n_head:] + tail[:n_tail] + end * covers_tail])
            ).values.to_numpy()
            if (covers_head or window[0] == left[-n_left]) and (
                covers_tail or window[-1] == right[n_right - 1]
            ):
                return np.concatenate([left[:-n_left], window, right[n_right:]])
            radius *= 2

    def _within(self, ids: np.ndarray, n_symbols: int) -> tuple[int, int]:
        """Return the number of leading tokens that fit in ``n_symbols``, and their total length in symbols."""
        end_offsets = np.cumsum(self._widths[ids])
        count = int(np.searchsorted(end_offsets, n_symbols, "right"))
        return count, int(end_offsets[count - 1])

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Encode words by merging each one's lowest-ranked pair per pass. Words end in a space unless truncated."""
        code_points = np.frombuffer(
            "".join([*words.to_pylist(), "\0"]).encode("utf-32-le"), np.uint32
        )
        is_space = code_points == ord(" ")
        ids = self._symbols[is_space[1:].astype(np.intp), code_points[:-1]][
            ~is_space[:-1]
        ]
        word_ids = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy())[
            ~is_space[:-1]
        ]
        ranks = np.full(len(ids), _NO_MERGE)
        changed = np.arange(len(ids))
        done_ids = [ids[:0]]
        done_word_ids = [word_ids[:0]]
        while len(ids):
            is_word_start = np.append(True, word_ids[1:] != word_ids[:-1])
            ranks[changed] = _NO_MERGE
            changed = changed[~np.append(is_word_start[1:], True)[changed]]
            ranks[changed] = (
                self._pairs.get_indexer(ids[changed] << 32 | ids[changed + 1])
                & _NO_MERGE
            )
            word_starts = np.flatnonzero(is_word_start)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(ids)),
            )
            is_active = min_ranks != _NO_MERGE
            done_ids.append(ids[~is_active])
            done_word_ids.append(word_ids[~is_active])

            # For overlapping pairs, as in a run of one symbol, merge every second pair starting from the left.
            pos = np.flatnonzero(is_active & (ranks == min_ranks))
            pos = pos[
                (pos - np.maximum.accumulate(pos * (np.diff(pos, prepend=-2) > 1))) % 2
                == 0
            ]
            ids[pos] = self._merged[ranks[pos]]
            is_active[pos + 1] = False
            is_changed = np.zeros(len(ids), bool)
            is_changed[pos] = is_changed[pos - 1] = True
            remaining = np.flatnonzero(is_active)
            ids = ids[remaining]
            word_ids = word_ids[remaining]
            ranks = ranks[remaining]
            changed = np.flatnonzero(is_changed[remaining])
        word_ids = np.concatenate(done_word_ids)
        offsets = np.append(0, np.cumsum(np.bincount(word_ids, minlength=len(words))))
        ordered_ids = np.concatenate(done_ids)[np.argsort(word_ids, kind="stable")]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ordered_ids.astype(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. If no decoder is configured, tokens are joined with spaces.

        Out-of-vocabulary ids are skipped, and a null list decodes to an empty string.
        """
        flat_ids = ids.flatten()
        is_in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(is_in_range, flat_ids, None))
        offsets = pa.concat_arrays(
            [
                pa.array([0], pa.int32()),
                pc.cumulative_sum(ids.value_lengths().fill_null(0)),
            ]
        )
        if tokens.null_count:
            n_valid = pc.cumulative_sum(tokens.is_valid().cast(pa.int32()))
            offsets = pa.concat_arrays([offsets[:1], n_valid]).take(offsets)
            tokens = tokens.drop_null()
        separator = pa.scalar("" if self._is_byte_decoded else " ", pa.large_string())
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), separator)
        if self._is_byte_decoded:
            raw = (
                text.translate(_SYMBOL_TO_BYTE).encode("latin-1")
                for text in texts.to_pylist()
            )
            return pa.array(
                [data.decode("utf-8", "replace") for data in raw], pa.string()
            )
        return texts.cast(pa.string())


def _encode_deduplicated(
    lists: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated token ids of each list of strings, encoding each distinct string only once."""
    dict_array = lists.flatten().dictionary_encode()
    encoded = encode(dict_array.dictionary).take(dict_array.indices)
    return pa.ListArray.from_arrays(encoded.offsets.take(lists.offsets), encoded.values)


def _to_byte_symbols(words: str) -> str:
    """Map every UTF-8 byte except the space to its byte-level symbol."""
    return _NON_PRINTABLE_BYTE.sub(
        lambda match: _BYTE_TO_SYMBOL[ord(match[0])], words.encode().decode("latin-1")
    )


def _pretokenizer_pattern(spec: dict) -> regex.Pattern | None:
    """Return the word regex if the tokenizer qualifies for the ``_LOWERCASE_NORMALISERS`` fast path, else None."""
    steps = spec["pre_tokenizer"].get("pretokenizers", [])
    if (spec["normalizer"] or {}).get("normalizers") != _LOWERCASE_NORMALISERS or len(
        steps
    ) != 2:
        return None
    split, to_bytes = steps
    keeps_matches = (
        split["type"] == "Split" and split["behavior"] == "Removed" and split["invert"]
    )
    if (
        not keeps_matches
        or to_bytes["add_prefix_space"]
        or to_bytes["use_regex"]
        or "Regex" not in split["pattern"]
    ):
        return None
    pattern = regex.compile(split["pattern"]["Regex"])
    return (
        pattern if pattern.findall("abc de , 1 ") == ["abc", "de", ",", "1"] else None
    )


def split_spelling(spelling: str, max_symbols: int) -> list[str]:
    """Recursively halve a spelling into chunks of up to about ``max_symbols``. A trailing space stays with its word."""
    middle = len(spelling) // 2
    middle += spelling[middle : middle + 1] == " "
    if len(spelling) <= max_symbols or middle == len(spelling):
        return [spelling]
    return split_spelling(spelling[:middle], max_symbols) + split_spelling(
        spelling[middle:], max_symbols
    )
