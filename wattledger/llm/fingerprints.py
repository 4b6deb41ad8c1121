"""Compact MinHash fingerprints for estimating Jaccard similarity, built entirely from Spark SQL expressions.

Each shingle is hashed once. The high bits of a hash select its bin, and each bin keeps its minimum hash
(Li, Owen and Zhang, "One Permutation Hashing", 2012). An empty bin probes the others in its own random
order and copies the value of the first non-empty bin (Shrivastava, "Optimal Densification for
Fast and Accurate Minwise Hashing", 2017). Only the lowest bits of each bin are stored, and the
estimate is corrected for random collisions (Li and König, "b-Bit Minwise Hashing", 2010).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    bit_count,
    coalesce,
    concat,
    explode,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wattledger.llm.corpus import split_words

# Number of sequential probes per empty bin before falling back to a single pass over all non-empty bins.
_SINGLE_PROBES = 8


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), lambda x: func(x))[0]


def _bitwise_or_all(columns: Iterable[Column]) -> Column:
    return reduce(lambda acc, x: acc.bitwiseOR(x), columns)


@dataclass(frozen=True)
class MinHash:
    """Builds fingerprints of `bins * bits` bits. Fingerprints are comparable only if built with the same settings.

    With the defaults, a fingerprint takes 128 bytes and the similarity estimate has a standard error
    below 0.04 for texts of at least a few hundred words.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and bins a power of two that gives at least 64 bits"
            )
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text's set of lowercase word shingles, packed into an array of longs.

        A text shorter than a shingle counts as one shingle, so null, empty and blank texts share a fingerprint.
        """
        min_hashes = self._least_by_bin(self._shingle_hashes(coalesce(text, lit(""))))
        return _let(_let(min_hashes, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints. Returns null if either is null."""
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(xor_bits: Column) -> Column:
            mismatch_flags = _bitwise_or_all(
                shiftrightunsigned(xor_bits, shift) for shift in range(self.bits)
            )
            return bit_count(mismatch_flags.bitwiseAND(low_bit_mask))

        xor_values = zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
        mismatch_rate = (
            aggregate(xor_values, lit(0), lambda acc, x: acc + count_mismatches(x))
            / self.bins
        )
        # Correct for collisions: bins with different shingles still match with probability 1 / 2 ** bits.
        return when(
            mismatch_rate.isNotNull(),
            greatest(1 - mismatch_rate / (1 - 0.5**self.bits), lit(0.0)),
        )

    @property
    def _rank_bits(self) -> int:
        """Number of bits below the bin index in a non-negative hash."""
        return 64 - self.bins.bit_length()

    def _each_bin(self, func: Callable[[Column], Column]) -> Column:
        return transform(sequence(lit(0), lit(self.bins - 1)), func)

    def _bin_of(self, hash_value: Column) -> Column:
        return shiftright(hash_value, self._rank_bits).cast("int")

    def _shingle_hashes(self, text: Column) -> Column:
        def hash_shingles(word_hashes: Column) -> Column:
            def hash_shingle_at(start: Column) -> Column:
                shingle = (
                    get(word_hashes, start + offset)
                    for offset in range(self.shingle_words)
                )
                return shiftrightunsigned(xxhash64(lit(self.seed), *shingle), 1)

            return transform(
                sequence(
                    lit(0), greatest(size(word_hashes) - self.shingle_words, lit(0))
                ),
                hash_shingle_at,
            )

        return _let(
            transform(split_words(lower(text)), lambda word: xxhash64(word)),
            hash_shingles,
        )

    def _least_by_bin(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null for an empty bin.

        Each bin's largest possible value is added as a sentinel before sorting so that no bin is skipped.
        """
        max_rank = (1 << self._rank_bits) - 1
        sentinels = sequence(lit(max_rank), lit((1 << 63) - 1), lit(max_rank + 1))

        def get_first_per_bin(sorted_hashes: Column) -> Column:
            def is_first_in_bin(hash_value: Column, index: Column) -> Column:
                return ~self._bin_of(hash_value).eqNullSafe(
                    self._bin_of(get(sorted_hashes, index - 1))
                )

            return F.filter(sorted_hashes, is_first_in_bin)

        min_hashes = _let(sort_array(concat(hashes, sentinels)), get_first_per_bin)
        return transform(
            min_hashes, lambda x: when(x.bitwiseAND(max_rank) != max_rank, x)
        )

    def _densified(self, min_hashes: Column) -> Column:
        """Fill every empty bin from a non-empty one. Each bin uses the same probe sequence for all texts.

        Unbounded random probing visits the bins in random order, which is equivalent to picking the
        non-empty bin with the smallest probe hash. The copied value is rehashed with its new bin index,
        since two short texts would otherwise have correlated collisions across many bins.
        """

        def fill_empty_bins(donors: Column) -> Column:
            def get_bin_value(bin_index: Column) -> Column:
                def probe_hash(salt: Column) -> Column:
                    return xxhash64(lit(self.seed), bin_index, salt)

                probes = (
                    probe_hash(lit(-attempt)).bitwiseAND(self.bins - 1)
                    for attempt in range(1, _SINGLE_PROBES + 1)
                )
                candidates = transform(
                    donors,
                    lambda donor: struct(
                        probe_hash(self._bin_of(donor)), donor.alias("hash")
                    ),
                )
                donor_hash = coalesce(
                    *(min_hashes[probe.cast("int")] for probe in probes),
                    array_min(candidates)["hash"],
                )
                return coalesce(min_hashes[bin_index], xxhash64(bin_index, donor_hash))

            return self._each_bin(get_bin_value)

        return _let(F.filter(min_hashes, lambda x: x.isNotNull()), fill_empty_bins)

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits
        value_mask = (1 << self.bits) - 1

        def pack_long(start: Column) -> Column:
            masked_values = (
                values[start + i].bitwiseAND(value_mask) for i in range(bins_per_long)
            )
            return _bitwise_or_all(
                shiftleft(x, 64 - self.bits * (i + 1))
                for i, x in enumerate(masked_values)
            )

        return transform(
            sequence(lit(0), lit(self.bins - 1), lit(bins_per_long)), pack_long
        )


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hex string, in bin order."""
    return lower(
        array_join(transform(fingerprint, lambda bits: lpad(F.hex(bits), 16, "0")), "")
    )


def add_fingerprints(
    docs_df: DataFrame,
    minhash: MinHash = MinHash(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of `text_col` as `output_col`, in a single pass with no shuffle.

    Null text is treated as empty, long texts are not truncated, and equal texts get equal fingerprints.
    Duplicate rows and nulls in other columns are preserved, and empty input produces an empty result.
    An existing `output_col` is replaced; no other column name can collide.
    """
    # Wrap in a generator (explode) so that the optimizer does not inline the expression into each downstream use.
    return docs_df.withColumn(
        output_col, explode(array(minhash.fingerprint(docs_df[text_col])))
    )
