"""Order MinHash fingerprints (Marçais et al., 2019), as native column expressions.

A text's k-mers (sequences of ``k`` words) are numbered by occurrence, so duplicates are distinct
elements. For each of several random permutations, the smallest few k-mers are selected, sorted by
text position, and hashed as a tuple. Two texts match on a tuple only if they share its k-mers *and*
their order, so similarity decreases with edit distance. Plain MinHash, by contrast, cannot detect
reordered or repeated passages.

Each hash function provides several permutations, which start at evenly spaced points on its hash
ring. This costs one sort per hash function and one binary search per permutation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.llm.columns import count_below, let

# Split on ASCII whitespace. Chinese and Japanese have none, so each character counts as a word.
_WORD = r"[^\x20\x09-\x0D\u2E80-\u9FFF]+|[\u2E80-\u9FFF]"

# A k-mer is packed into a long, with its hash in the high bits and its position in the low bits.
# The position bits are enough to index any Spark array.
_POSITION_BITS = 28
_HASH_BITS = 64 - _POSITION_BITS
_POSITION_MASK = (1 << _POSITION_BITS) - 1

_SEPARATOR = "-"


def order_minhash(
    text: Column,
    kmer_words: int = 2,
    tuple_size: int = 2,
    n_hashes: int = 2,
    permutations_per_hash: int = 32,
    seed: int = 0,
) -> Column:
    """Return the fingerprint of the full text: a string with one 32-bit tuple hash per permutation.

    The fingerprint depends only on the text's words, so identical texts and duplicate rows match
    regardless of other columns. Null, empty and whitespace-only texts share one fingerprint. A text
    shorter than ``kmer_words`` words is a single k-mer, and k-mers are reused if there are too few
    to fill a tuple. Hash ties are broken by position.
    """
    if min(kmer_words, tuple_size, n_hashes, permutations_per_hash) < 1:
        raise ValueError("all sizes of a fingerprint must be at least 1")
    spacing = 2**64 // permutations_per_hash
    origins = F.lit([i * spacing - 2**63 for i in range(permutations_per_hash)])

    def hash_tuples(kmers: Column, salt: Column) -> Column:
        rehashed = F.transform(kmers, lambda kmer: _rehash_kmer(kmer, salt))
        return let(
            F.sort_array(rehashed),
            lambda ring: F.transform(
                origins, lambda origin: _tuple_hash(ring, origin, tuple_size)
            ),
        )

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), 0)
    salted_kmers = let(
        let(words, lambda tokens: _sorted_kmers(tokens, kmer_words)),
        _salt_repeated_kmers,
    )
    hash_salts = F.array(*(F.xxhash64(F.lit(seed), F.lit(i)) for i in range(n_hashes)))
    tuple_hashes = let(
        salted_kmers,
        lambda kmers: F.transform(hash_salts, lambda salt: hash_tuples(kmers, salt)),
    )
    return F.array_join(F.flatten(tuple_hashes), _SEPARATOR)


def fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of matching tuples (0 to 1), or null if either fingerprint is null."""
    matches = F.zip_with(
        F.split(fingerprint, _SEPARATOR),
        F.split(other, _SEPARATOR),
        lambda a, b: a.eqNullSafe(b),
    )
    return let(
        matches,
        lambda flags: F.array_size(F.array_remove(flags, False)) / F.array_size(flags),
    )


def _pack_kmer(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _kmer_hash(kmer: Column) -> Column:
    return F.shiftrightunsigned(kmer, _POSITION_BITS)


def _rehash_kmer(kmer: Column, salt: Column) -> Column:
    return _pack_kmer(
        F.xxhash64(_kmer_hash(kmer), salt), kmer.bitwiseAND(_POSITION_MASK)
    )


def _sorted_kmers(words: Column, kmer_words: int) -> Column:
    """Return all k-mers sorted by hash, then position, so duplicates are adjacent."""

    def build_kmer(position: Column) -> Column:
        tokens = (F.get(words, position + offset) for offset in range(kmer_words))
        return _pack_kmer(F.xxhash64(*tokens), position)

    positions = F.sequence(
        F.lit(0), F.greatest(F.array_size(words) - kmer_words, F.lit(0))
    )
    return F.sort_array(F.transform(positions, build_kmer))


def _salt_repeated_kmers(kmers: Column) -> Column:
    """Salt each duplicate k-mer with its occurrence number to give it a distinct hash."""

    def salt_if_duplicate(kmer: Column, index: Column) -> Column:
        occurrence = index - count_below(kmers, kmer.bitwiseAND(~_POSITION_MASK))
        is_duplicate = _kmer_hash(F.get(kmers, index - 1)) == _kmer_hash(kmer)
        return F.when(is_duplicate, _rehash_kmer(kmer, occurrence)).otherwise(kmer)

    return F.transform(kmers, salt_if_duplicate)


def _tuple_hash(ring: Column, origin: Column, tuple_size: int) -> Column:
    """Take ``tuple_size`` k-mers from the ring, starting at ``origin``, and hash them in text order."""

    def get_position_sort_key(index: Column) -> Column:
        kmer = F.get(ring, index % F.array_size(ring))
        return F.shiftleft(kmer, _HASH_BITS).bitwiseOR(_kmer_hash(kmer))

    indices = let(
        count_below(ring, origin),
        lambda start: F.sequence(start, start + tuple_size - 1),
    )
    in_text_order = F.sort_array(F.transform(indices, get_position_sort_key))
    hashed = F.xxhash64(
        F.transform(in_text_order, lambda kmer: F.shiftleft(kmer, _POSITION_BITS))
    )
    return F.lpad(F.hex(F.shiftrightunsigned(hashed, 32)), 8, "0")
