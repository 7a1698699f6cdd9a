"""Cuckoo filters: compact sets of 64-bit hashes that support deletion and have no false negatives.

A filter is an array of 15-bit fingerprints, four per bucket, and each hash has two candidate buckets. Tasks update a
filter through :class:`CuckooFilter`; queries probe the stored array with :func:`might_contain`. The false positive
rate is about 1 in 4,000. See Fan et al., "Cuckoo filter: practically better than Bloom", CoNEXT 2014.
"""

from collections.abc import Sequence
from random import Random

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_SLOTS = 4
NUM_FINGERPRINTS = 32767
EMPTY = 0
MAX_KICKS = 500
_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """A cuckoo filter backed by ``slots``. The number of buckets must be a power of two."""

    def __init__(self, slots: list[int]) -> None:
        self.slots = slots
        self._mask = len(slots) // BUCKET_SLOTS - 1

    @classmethod
    def holding(cls, hashes: Sequence[int]) -> "CuckooFilter":
        """Build a filter containing ``hashes``, with a load factor of at most 50%."""
        num_buckets = 1 << (2 * len(hashes) // BUCKET_SLOTS).bit_length()
        while True:
            cuckoo_filter = cls([EMPTY] * (num_buckets * BUCKET_SLOTS))
            if all(map(cuckoo_filter.add, hashes)):
                return cuckoo_filter
            num_buckets *= 2

    def add(self, hash_value: int) -> bool:
        """Insert a hash. Return False if the filter is full: it has lost a fingerprint and must be rebuilt larger."""
        fingerprint, bucket = self._place(hash_value)
        if self._replace(bucket, EMPTY, fingerprint) or self._replace(
            self._other(bucket, fingerprint), EMPTY, fingerprint
        ):
            return True
        rng = Random(hash_value)
        for _ in range(MAX_KICKS):
            slot = bucket * BUCKET_SLOTS + rng.randrange(BUCKET_SLOTS)
            fingerprint, self.slots[slot] = self.slots[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
            if self._replace(bucket, EMPTY, fingerprint):
                return True
        return False

    def remove(self, hash_value: int) -> None:
        """Delete a previously added hash."""
        fingerprint, bucket = self._place(hash_value)
        if not (
            self._replace(bucket, fingerprint, EMPTY)
            or self._replace(self._other(bucket, fingerprint), fingerprint, EMPTY)
        ):
            raise KeyError(hash_value)

    def _place(self, hash_value: int) -> tuple[int, int]:
        return (hash_value >> 32) % NUM_FINGERPRINTS + 1, hash_value & self._mask

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * _HASH_MULTIPLIER) & self._mask

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        for slot in range(bucket * BUCKET_SLOTS, (bucket + 1) * BUCKET_SLOTS):
            if self.slots[slot] == old:
                self.slots[slot] = new
                return True
        return False


def might_contain(slots: Column, hash_value: Column) -> Column:
    """Return whether the filter stored in ``slots`` might contain the hash."""
    mask = (F.size(slots) / BUCKET_SLOTS).cast("bigint") - 1
    fingerprint = F.pmod(F.shiftright(hash_value, 32), F.lit(NUM_FINGERPRINTS)) + 1
    starts = [
        (h.bitwiseAND(mask) * BUCKET_SLOTS).cast("int")
        for h in (hash_value, hash_value.bitwiseXOR(fingerprint * _HASH_MULTIPLIER))
    ]
    return F.array_contains(
        F.concat(*(F.slice(slots, start + 1, BUCKET_SLOTS) for start in starts)),
        fingerprint.cast("short"),
    )
