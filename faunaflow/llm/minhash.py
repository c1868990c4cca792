"""Shingling, MinHash LSH banding and odd sketches (Mitzenmacher, Pagh and Pham 2014).

An odd sketch is a bitmap in which each MinHash sample flips one bit. Samples shared by two
documents cancel in the XOR of their sketches, so the result encodes only the samples that differ.
This gives accurate estimates at high similarity in 1/16 of the space of the full signature.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.llm.batches import (
    Batches,
    replace_text_column,
    to_list_array,
    mix64,
    replace_text_field,
    split_batches_by_text_size,
)
from faunaflow.llm.words import WHITESPACE, TokenizedTexts
from faunaflow.session import register_module_by_value

register_module_by_value(__name__)

# Batch sizes chosen so that the working arrays fit in the CPU cache.
HASH_BATCH_BYTES = 2**18
SAMPLED_SHINGLES = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash sketching with configurable near-duplicate threshold and recall.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle set holds the 64-bit hashes
    of all runs of ``shingle_words`` words; a shorter text forms a single shingle. Two sets are
    near-duplicates if their Jaccard similarity is at least ``threshold``. A pair exactly at the
    threshold shares no LSH band with probability ``band_miss``, and its sketch distance may exceed
    the expected value by up to ``sigmas`` standard deviations.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    band_miss: float = 1e-6
    samples: int = 512
    sketch_bits: int = 1024
    sigmas: float = 5.0

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")
        if self.sketch_bits % 64:
            raise ValueError("sketch_bits must be a multiple of 64")
        if self.bands * self.band_rows > self.samples:
            raise ValueError(f"{self.bands} bands need more samples or fewer band_rows")

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.band_miss, 1 - self.threshold**self.band_rows))

    @property
    def max_distance(self) -> int:
        """The maximum plausible Hamming distance between the sketches of near-duplicates."""
        flips = 2 * self.samples * (1 - self.threshold)
        slope = math.exp(-2 * flips / self.sketch_bits)
        sampling_var = 2 * flips * self.threshold * slope**2
        collision_var = self.sketch_bits / 4 * (1 - slope**2) - flips * slope**2
        expected_distance = self.sketch_bits / 2 * (1 - slope)
        return math.ceil(
            expected_distance + self.sigmas * math.sqrt(sampling_var + collision_var)
        )

    def estimate(self, distance: Column) -> Column:
        """Estimate Jaccard similarity from a ``sketch_distance``."""
        log_term = F.log(1 - 2 * distance / self.sketch_bits)
        return F.greatest(
            1 + self.sketch_bits / (4 * self.samples) * log_term, F.lit(0.0)
        )

    def are_near(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        merged = np.concatenate([left, right])
        merged.sort(kind="stable")
        return self.suffices(
            int(np.count_nonzero(merged[1:] == merged[:-1])), len(merged)
        )

    def suffices(self, overlap: int, total_size: int) -> bool:
        """Return whether ``overlap`` shared shingles meet the threshold, using integer arithmetic."""
        return (
            overlap * self._ratio.denominator
            >= (total_size - overlap) * self._ratio.numerator
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        words = TokenizedTexts(texts, WHITESPACE)
        hashes = words.hashes()
        counts, starts, widths = words.windows(self.shingle_words)
        shingles = np.zeros(len(starts), np.uint64)
        for i in range(self.shingle_words):
            shingles = mix64(
                shingles + hashes.take(starts + i, mode="clip") * (i < widths)
            )
        return [
            _sorted_unique(chunk)
            for chunk in np.split(shingles, np.cumsum(counts)[:-1])
        ]

    def sketch(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with its shingle count, 128-bit fingerprint, LSH buckets and odd sketch."""

        def sketch_partition(batches: Batches) -> Batches:
            for batch in split_batches_by_text_size(batches, HASH_BATCH_BYTES):
                sets = self.shingle_sets(batch["text"])
                signatures = self._sample(sets)
                yield replace_text_column(
                    batch,
                    n_shingles=np.array([len(shingles) for shingles in sets]),
                    fingerprint=pa.array(
                        [xxhash.xxh3_128_digest(shingles) for shingles in sets]
                    ),
                    buckets=_matrix_to_list_array(self._buckets(signatures)),
                    sketch=_matrix_to_list_array(self._fold(signatures)),
                )

        new_fields = "n_shingles long, fingerprint binary, buckets array<long>, sketch array<long>"
        return df.mapInArrow(sketch_partition, replace_text_field(df, new_fields))

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(str(self.threshold))

    def _sample(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures, hashing each minimum together with its permutation id."""
        permutation_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        multipliers = mix64(permutation_ids).astype(np.uint32) | 1
        minima = np.full((len(sets), self.samples), 2**32 - 1, np.uint32)
        for set_minima, shingles in zip(minima, sets):
            odd_hashes = shingles.astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), SAMPLED_SHINGLES):
                permuted = (
                    odd_hashes[start : start + SAMPLED_SHINGLES, None] * multipliers
                )
                np.minimum(set_minima, permuted.min(axis=0), out=set_minima)
        return mix64(permutation_ids << 32 | minima)

    def _buckets(self, signatures: np.ndarray) -> np.ndarray:
        banded = signatures[:, : self.bands * self.band_rows]
        return banded.reshape(-1, self.bands, self.band_rows).sum(axis=2)

    def _fold(self, signatures: np.ndarray) -> np.ndarray:
        bit_idx = (signatures % self.sketch_bits).view(np.int64)
        bit_idx += self.sketch_bits * np.arange(len(signatures))[:, None]
        parity = (
            np.bincount(bit_idx.ravel(), minlength=self.sketch_bits * len(signatures))
            & 1
        )
        return (
            np.packbits(parity.astype(bool))
            .view(np.uint64)
            .reshape(len(signatures), -1)
        )


def sketch_distance(left: Column | str, right: Column | str) -> Column:
    """Return the Hamming distance between two odd sketches."""
    bit_counts = F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bit_counts, F.lit(0), lambda acc, x: acc + x)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values.sort()
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel().view(np.int64)
    )
