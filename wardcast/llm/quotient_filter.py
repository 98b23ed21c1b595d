"""A counting quotient filter for 64-bit fingerprints (Pandey et al., SIGMOD 2017)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np

from wardcast.llm.arrays import sum_by_key

RECORD_SCHEMA = "quotient_bits long, occupieds binary, runends binary, remainders binary, counts binary"

_MAX_LOAD_FACTOR = 0.95


@dataclass(frozen=True)
class CountingQuotientFilter:
    """A multiset of fingerprints, each split into a quotient (its high bits) and a remainder.

    Only remainders are stored. Remainders with the same quotient form a sorted run that starts at
    the quotient's home slot, or after the previous run. ``occupieds`` marks the quotients that
    have a run and ``runends`` marks each run's last slot, so the n-th set bit in both bitmaps
    refers to the same run.
    """

    quotient_bits: int
    occupieds: np.ndarray
    runends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> CountingQuotientFilter:
        """Build a filter from unsigned fingerprints, counting duplicates."""
        return cls._from_sorted(*np.unique(fingerprints, return_counts=True))

    @classmethod
    def merge(cls, filters: Iterable[CountingQuotientFilter]) -> CountingQuotientFilter:
        """Merge one or more filters of any size, summing their counts.

        Merging is lossless: a larger filter only moves bits from the remainders to the quotients.
        """
        fingerprints, counts = zip(*(cqf.items() for cqf in filters))
        return cls._from_sorted(
            *sum_by_key(np.concatenate(fingerprints), np.concatenate(counts))
        )

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray
    ) -> CountingQuotientFilter:
        quotient_bits = max(int(len(fingerprints) / _MAX_LOAD_FACTOR).bit_length(), 1)
        quotients, remainders = np.divmod(
            fingerprints, np.uint64(1 << 64 - quotient_bits)
        )
        quotients = quotients.astype(np.int64)
        rank = np.arange(len(fingerprints))
        slots = rank + np.maximum.accumulate(quotients - rank)
        n_slots = slots.max(initial=0) + 1
        cqf = cls(
            quotient_bits,
            *(np.zeros(n_slots, dtype) for dtype in (bool, bool, "u8", "i8")),
        )
        cqf.occupieds[quotients] = True
        cqf.runends[slots[np.diff(quotients, append=-1) != 0]] = True
        cqf.remainders[slots] = remainders
        cqf.counts[slots] = counts
        return cqf

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        used_slots = np.flatnonzero(self.counts)
        run_indices = (np.cumsum(self.runends) - self.runends)[used_slots]
        quotients = np.flatnonzero(self.occupieds)[run_indices].astype(np.uint64)
        high_bits = quotients << np.uint64(64 - self.quotient_bits)
        return high_bits | self.remainders[used_slots], self.counts[used_slots]

    def to_record(self) -> dict[str, int | bytes]:
        """Serialize the filter to a record matching ``RECORD_SCHEMA``."""
        return {
            "quotient_bits": self.quotient_bits,
            "occupieds": np.packbits(self.occupieds).tobytes(),
            "runends": np.packbits(self.runends).tobytes(),
            "remainders": self.remainders.tobytes(),
            "counts": self.counts.tobytes(),
        }

    @classmethod
    def from_record(cls, record: Mapping) -> CountingQuotientFilter:
        """Deserialize a filter from a record produced by ``to_record``."""
        counts = np.frombuffer(record["counts"], np.int64)
        occupieds, runends = (
            np.unpackbits(
                np.frombuffer(record[name], np.uint8), count=len(counts)
            ).view(bool)
            for name in ("occupieds", "runends")
        )
        remainders = np.frombuffer(record["remainders"], np.uint64)
        return cls(record["quotient_bits"], occupieds, runends, remainders, counts)
