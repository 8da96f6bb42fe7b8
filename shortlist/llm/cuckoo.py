"""A cuckoo filter over digests. See Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo Filter" (2014)."""

from array import array
from collections.abc import Iterable

SLOTS = 4
MAX_KICKS = 500
MIN_BUCKETS = 16


class CuckooFilter:
    """Approximate membership test for digests, with no false negatives and a false positive rate of about 1 in 8,000.

    Each digest has a 16-bit fingerprint in one of two buckets. The full digests are stored in ``keys``. Lookups don't
    need them; they are used to rebuild the filter when it overflows and to guard against deleting absent digests.
    """

    def __init__(self, table: bytes | None = None, keys: Iterable[bytes] = ()):
        self.table = array("H", table or bytes(2 * SLOTS * MIN_BUCKETS))
        self.keys = dict.fromkeys(keys)

    def __contains__(self, digest: bytes) -> bool:
        return self._find(digest) is not None

    def insert(self, digest: bytes) -> bool:
        """Insert a digest and return whether the filter already reported it as present."""
        is_hit = digest in self
        if not is_hit or digest not in self.keys:
            self.keys[digest] = None
            if not self._place(digest):
                self._grow()
        return is_hit

    def delete(self, digest: bytes) -> None:
        """Delete a digest. An absent digest is ignored, since its fingerprint may collide with a stored one."""
        if digest in self.keys:
            del self.keys[digest]
            self.table[self._find(digest)] = 0

    def _home(self, digest: bytes) -> tuple[int, int]:
        """Return a digest's non-zero fingerprint and its primary bucket."""
        hash_value = int.from_bytes(digest[-8:])
        return hash_value & 0xFFFF or 1, (hash_value >> 16) % (len(self.table) // SLOTS)

    def _other(self, bucket: int, fingerprint: int) -> int:
        """Return the alternate bucket. The mapping is symmetric because the bucket count is a power of two."""
        return (bucket ^ fingerprint * 0x5BD1E995 >> 8) % (len(self.table) // SLOTS)

    def _slot_with(self, value: int, *buckets: int) -> int | None:
        for bucket in buckets:
            slots = self.table[bucket * SLOTS : (bucket + 1) * SLOTS]
            if value in slots:
                return bucket * SLOTS + slots.index(value)
        return None

    def _find(self, digest: bytes) -> int | None:
        fingerprint, bucket = self._home(digest)
        return self._slot_with(fingerprint, bucket, self._other(bucket, fingerprint))

    def _place(self, digest: bytes) -> bool:
        """Store a fingerprint, evicting others to their alternate buckets as needed. Return False if one is dropped."""
        fingerprint, bucket = self._home(digest)
        for kick in range(MAX_KICKS):
            bucket, prev_bucket = self._other(bucket, fingerprint), bucket
            if (free_slot := self._slot_with(0, prev_bucket, bucket)) is not None:
                self.table[free_slot] = fingerprint
                return True
            slot = bucket * SLOTS + (fingerprint + kick) % SLOTS
            fingerprint, self.table[slot] = self.table[slot], fingerprint
        return False

    def _grow(self) -> None:
        """Double the table until all stored keys fit. Rehashing needs the full keys, not just the fingerprints."""
        while True:
            self.table = array("H", bytes(4 * len(self.table)))
            if all(map(self._place, self.keys)):
                return
