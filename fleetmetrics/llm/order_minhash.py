"""Order MinHash fingerprints, implemented using only built-in column functions.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).
Each k-mer is tagged with its occurrence number so that repeats are distinct. For each of several
random permutations, the smallest few k-mers are selected, sorted by text position and hashed as a
tuple. Two texts match in a slot only if they share the k-mers *and* their order, so unlike plain
MinHash, similarity decreases when passages are reordered.

The permutations are rotations of a single hash order: slot ``j`` starts at its own offset on the
hash ring. Each rotation is a uniformly random order, and all of them share one sort per text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetmetrics.llm.expressions import bind_once, lower_bound

# Split patterns for word-level and character-level k-mers.
WORDS, CHARACTERS = r"\s+", ""

_SLOT_DIGITS = 8
# Each k-mer is packed into a long: hash in the high 32 bits, position in the low 32 bits.
_POSITION_MASK = 2**32 - 1
_HASH_MASK = ~_POSITION_MASK


def fingerprint(
    text: Column | str,
    k: int = 2,
    tuple_size: int = 2,
    slots: int = 64,
    unit: str = WORDS,
) -> Column:
    """Compute the Order MinHash signature of a whole text, as eight hex digits per slot.

    Null text is treated as empty. A text with fewer than ``k`` tokens yields a single k-mer, and
    k-mers are reused if there are fewer than ``tuple_size``. The result depends only on the text,
    so identical texts have identical fingerprints.
    """

    def build_signature(kmers: Column, ring: Column) -> Column:
        def hash_slot(slot_idx: Column) -> Column:
            start_hash = F.shiftleft(
                slot_idx.cast("long") * (2**32 // slots) - 2**31, 32
            )
            return bind_once(
                lower_bound(ring, start_hash), lambda start: hash_tuple(start, slot_idx)
            )

        def hash_tuple(start: Column, slot_idx: Column) -> Column:
            min_kmers = [
                F.get(ring, (start + offset) % F.size(ring))
                for offset in range(tuple_size)
            ]
            positions = F.sort_array(F.array(*(_position(kmer) for kmer in min_kmers)))
            ordered_hashes = F.transform(
                positions, lambda pos: F.get(kmers, pos).bitwiseAND(_HASH_MASK)
            )
            digits = F.hex(
                F.xxhash64(slot_idx, ordered_hashes).bitwiseAND(16**_SLOT_DIGITS - 1)
            )
            return F.lpad(digits, _SLOT_DIGITS, "0")

        return F.lower(
            F.array_join(
                F.transform(F.sequence(F.lit(0), F.lit(slots - 1)), hash_slot), ""
            )
        )

    def fingerprint_kmers(kmers: Column) -> Column:
        return bind_once(
            bind_once(F.sort_array(kmers), _rehash_by_occurrence),
            lambda ring: build_signature(kmers, ring),
        )

    tokens = F.array_remove(F.split(F.coalesce(text, F.lit("")), unit), "")
    return bind_once(bind_once(tokens, lambda arr: _kmers(arr, k)), fingerprint_kmers)


def fingerprint_similarity(a: Column | str, b: Column | str) -> Column:
    """Return the fraction of matching slots, or null if either fingerprint is null.

    Both fingerprints must have been computed with the same settings.
    """
    slots = [
        F.regexp_extract_all(signature, F.lit(f".{{{_SLOT_DIGITS}}}"), 0)
        for signature in (a, b)
    ]
    matches = F.zip_with(*slots, lambda x, y: x == y)
    return bind_once(
        matches,
        lambda arr: F.array_size(F.array_remove(arr, False)) / F.array_size(arr),
    )


def _position(kmer: Column) -> Column:
    return kmer.bitwiseAND(_POSITION_MASK).cast("int")


def _kmers(tokens: Column, k: int) -> Column:
    """Return the packed k-mers in text order."""

    def encode_kmer(start: Column) -> Column:
        kmer_hash = F.xxhash64(*(F.get(tokens, start + offset) for offset in range(k)))
        return kmer_hash.bitwiseAND(_HASH_MASK).bitwiseOR(start)

    return F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(tokens) - k, F.lit(0))), encode_kmer
    )


def _rehash_by_occurrence(grouped: Column) -> Column:
    """Rehash each k-mer of a sorted array with its occurrence number, then sort again."""

    def rehash_kmer(kmer: Column, index: Column) -> Column:
        content_hash = kmer.bitwiseAND(_HASH_MASK)
        is_repeat = F.get(grouped, index - 1) >= content_hash
        occurrence = F.when(
            is_repeat, index - lower_bound(grouped, content_hash)
        ).otherwise(0)
        occurrence_hash = F.xxhash64(content_hash, occurrence)
        return occurrence_hash.bitwiseAND(_HASH_MASK).bitwiseOR(
            kmer.bitwiseAND(_POSITION_MASK)
        )

    return F.sort_array(F.transform(grouped, rehash_kmer))
