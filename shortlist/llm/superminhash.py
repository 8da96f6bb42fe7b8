"""Word shingles and their signatures: Ertl, "SuperMinHash: A New Minwise Hashing Algorithm" (2017)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from shortlist.llm.corpus import dictionary_encode_words, splitmix64

_EMPTY = np.uint64(2**64 - 1)
_ODD_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_RANK_SHIFT = np.uint64(48)


def build_shingle_set(data: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the ``width``-word shingles of a UTF-8 text. A shorter, non-empty text gives a single shingle.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    words = data.lower().split()
    return set(zip(*(words[k:] for k in range(min(width, len(words))))))


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each UTF-8 text (see ``build_shingle_set``)."""
    encoded_texts, words = dictionary_encode_words(
        pc.ascii_lower(texts.view(pa.string())).view(pa.binary())
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words)
    )

    def combine_word_hashes(hashes: np.ndarray) -> np.ndarray:
        shingles = hashes[: max(len(hashes) - width + 1, 1)]
        for k in range(1, min(width, len(hashes))):
            shingles = (
                shingles ^ shingles >> np.uint64(31)
            ) * _ODD_MULTIPLIER + hashes[k : k + len(shingles)]
        shingles.sort()
        return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])

    return [combine_word_hashes(word_hashes[word_ids]) for word_ids in encoded_texts]


def compute_signatures(
    sets: list[np.ndarray], size: int, block: int = 1 << 15
) -> np.ndarray:
    """Compute a signature of ``size`` slots per set. The fraction of matching slots estimates Jaccard similarity.

    Each element seeds its own permutation of the slots, and its candidate value for the slot of rank ``j`` is ``j``
    plus a random fraction. Each slot keeps the minimum. Since an element maps to only one slot per rank, the minima
    are spread over the elements more evenly than with independent hashes, which lowers the estimate's variance.
    """
    result = np.full(len(sets) * size, _EMPTY)
    elements = np.concatenate([np.zeros(0, np.uint64), *sets])
    all_set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    signatures = result.reshape(-1, size)
    for start in range(0, len(elements), block):
        seeds = elements[start : start + block]
        set_ids = all_set_ids[start : start + block]
        permutations = np.tile(
            np.arange(size, dtype=np.min_scalar_type(size)), len(seeds)
        )
        offsets = np.arange(len(seeds)) * size
        active_sets = np.unique(set_ids)
        for rank in range(size):
            random = splitmix64(seeds, rank)
            # One Fisher-Yates step, using the low 32 bits of the random number.
            step = (random & np.uint64(0xFFFFFFFF)) * np.uint64(
                size - rank
            ) >> np.uint64(32)
            swap_indices = offsets + rank + step.view(np.int64)
            slots = permutations[swap_indices]
            permutations[swap_indices] = permutations[offsets + rank]
            candidates = np.uint64(rank) << _RANK_SHIFT | (
                random * _ODD_MULTIPLIER
            ) >> np.uint64(16)
            np.minimum.at(result, set_ids * size + slots, candidates)

            # Stop processing a set once no later rank can lower any of its slots.
            is_active = signatures[active_sets].max(axis=1) >> _RANK_SHIFT > rank
            if not is_active.any():
                break
            if not is_active.all():
                active_sets = active_sets[is_active]
                active_indices = np.flatnonzero(
                    np.isin(set_ids, active_sets, kind="table")
                )
                seeds = seeds[active_indices]
                set_ids = set_ids[active_indices]
                offsets = offsets[active_indices]
    return signatures
