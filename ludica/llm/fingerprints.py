"""Document fingerprints: one-permutation MinHash of five-word shingles, as Spark expressions throughout.

Every shingle of a text is hashed once. The hash's place in the 64-bit range says which of N_BINS bins it
falls into, and each bin keeps its smallest hash. An empty bin borrows the value of a bin that is found by
following a fixed random sequence of its own, so two texts borrow alike. Of each bin BITS low-order bits are
stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_BINS = 256
BITS = 8
SHINGLE_WORDS = 5
_BIN_BITS = N_BINS.bit_length() - 1
# An empty bin looks at this many random bins. If they are all empty, it ranks the filled ones instead, which are
# few then. Both steps together are one fixed random sequence of all bins.
TRIES = 8


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - _BIN_BITS)


def shingle_hashes(text: Column) -> Column:
    """A 64-bit hash per run of five words; a shorter text is one shingle, a null text an empty one."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return _let(words, lambda w: F.when(
        F.size(w) >= SHINGLE_WORDS,
        F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS),
                    lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)])))
        .otherwise(F.array(F.xxhash64(F.array_join(w, " ")))))


def _smallest_per_bin(hashes: Column) -> Column:
    """One value per bin in bin order, null for an empty bin."""
    # The largest possible hash of every bin joins in, so that each bin is there and empty ones are known.
    shift = 64 - _BIN_BITS
    last = F.transform(F.sequence(F.lit(0), F.lit(N_BINS - 1)), lambda b: F.bitwise_not(
        F.shiftleft(F.bitwise_not(b.cast("long")), shift)))
    return _let(F.sort_array(F.concat(hashes, last)), lambda ordered: F.transform(
        F.array_sort(F.filter(ordered, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(ordered, i - 1)))),
                     lambda a, b: (_bin(a) - _bin(b)).cast("int")),
        lambda h: F.when(F.bitwise_not(h).bitwiseAND(F.lit((1 << shift) - 1)) != 0, h)))


def _fill(bins: Column) -> Column:
    def filled(values: Column) -> Column:
        used = F.filter(values, lambda v: v.isNotNull())

        def borrow(i: Column, used: Column) -> Column:
            tried = F.aggregate(F.sequence(F.lit(1), F.lit(TRIES)), F.lit(None).cast("long"), lambda found, t: F.when(
                found.isNotNull(), found).otherwise(F.get(values, F.pmod(F.xxhash64(i, t), F.lit(N_BINS)).cast("int"))))
            ranked = F.array_min(F.transform(used, lambda v: F.struct(F.xxhash64(i, _bin(v)).alias("rank"), v.alias("value"))))
            return F.coalesce(tried, ranked["value"])

        return _let(used, lambda u: F.transform(values, lambda v, i: F.when(v.isNotNull(), v).otherwise(borrow(i, u))))

    return _let(bins, filled)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text: N_BINS * BITS bits as lower-case hexadecimal digits."""
    digits = BITS // 4
    return F.lower(F.array_join(F.transform(_fill(_smallest_per_bin(shingle_hashes(text))), lambda v: F.lpad(
        F.hex(v.bitwiseAND(F.lit((1 << BITS) - 1))), digits, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles, 0 to 1, from two fingerprints; null if one is null.

    Bins of unlike texts agree by chance once in 2 ** BITS, which the estimate corrects for.
    """
    digits, chance = BITS // 4, 2.0 ** -BITS
    same = F.aggregate(F.sequence(F.lit(0), F.lit(N_BINS - 1)), F.lit(0), lambda n, i: n + F.when(
        F.substring(a, i * digits + 1, F.lit(digits)) == F.substring(b, i * digits + 1, F.lit(digits)), 1).otherwise(0))
    return F.greatest(F.lit(0.0), (same / F.lit(float(N_BINS)) - chance) / (1 - chance))


def fingerprint_documents(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of every whole text; equal texts have equal fingerprints.

    A null text has the fingerprint of an empty one. Repeated rows stay, a column called ``name`` is replaced
    and all others are kept; an empty table gives no rows.
    """
    return docs.withColumn(name, fingerprint(F.col(text)))
