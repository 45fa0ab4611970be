"""A cuckoo filter over digests (Fan et al., "Cuckoo filter: practically better than Bloom", CoNEXT 2014)."""

from array import array
from collections.abc import Collection, Iterator

DIGEST_BYTES = 32
SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 256

_EMPTY_SLOT = 0
_INITIAL_SLOTS = bytes(2 * SLOTS_PER_BUCKET * 16)


class CuckooFilter:
    """Stores a 16-bit fingerprint of each digest in one of its two candidate buckets.

    There are no false negatives, and the false positive rate is about 1 in 8,000. Lookups need only
    ``slots``; the full ``digests`` are kept in a flat buffer that is read only to resize and delete.
    """

    def __init__(self, slots: bytes = _INITIAL_SLOTS, digests: bytes = b""):
        self.slots = array("H", slots)
        self.digests = bytearray(digests)

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, bucket = self._locate(digest)
        return (
            self._find(fingerprint, bucket, self._other(bucket, fingerprint))
            is not None
        )

    def stored(self) -> Iterator[bytes]:
        digests = bytes(self.digests)
        return (
            digests[start : start + DIGEST_BYTES]
            for start in range(0, len(digests), DIGEST_BYTES)
        )

    def insert(self, digest: bytes) -> None:
        """Add a digest that is not already stored. On overflow, double the table and rehash the stored digests."""
        self.digests += digest
        inserted = self._place(digest)
        while not inserted:
            self.slots = array("H", [_EMPTY_SLOT]) * (2 * len(self.slots))
            inserted = all(map(self._place, self.stored()))

    def delete(self, digests: Collection[bytes]) -> None:
        """Remove the given digests. Absent ones are skipped, as deleting them could clear a stored digest's fingerprint."""
        stored, self.digests = self.stored(), bytearray()
        for digest in stored:
            if digest in digests:
                fingerprint, bucket = self._locate(digest)
                self.slots[
                    self._find(fingerprint, bucket, self._other(bucket, fingerprint))
                ] = _EMPTY_SLOT
            else:
                self.digests += digest

    def _place(self, digest: bytes) -> bool:
        fingerprint, bucket = self._locate(digest)
        for eviction in range(MAX_EVICTIONS):
            slot = self._find(_EMPTY_SLOT, bucket, self._other(bucket, fingerprint))
            if slot is not None:
                self.slots[slot] = fingerprint
                return True
            slot = (
                bucket * SLOTS_PER_BUCKET + (fingerprint + eviction) % SLOTS_PER_BUCKET
            )
            fingerprint, self.slots[slot] = self.slots[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
        return False

    def _locate(self, digest: bytes) -> tuple[int, int]:
        return int.from_bytes(digest[:2]) or 1, int.from_bytes(digest[2:10]) % (
            len(self.slots) // SLOTS_PER_BUCKET
        )

    def _other(self, bucket: int, fingerprint: int) -> int:
        """Return the fingerprint's alternate bucket. This is symmetric because the bucket count is a power of two."""
        return (bucket ^ fingerprint * 0x9E3779B97F4A7C15 >> 24) % (
            len(self.slots) // SLOTS_PER_BUCKET
        )

    def _find(self, value: int, *buckets: int) -> int | None:
        for bucket in buckets:
            start = bucket * SLOTS_PER_BUCKET
            if value in self.slots[start : start + SLOTS_PER_BUCKET]:
                return self.slots.index(value, start)
        return None
