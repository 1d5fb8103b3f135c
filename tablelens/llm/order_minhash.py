"""Document fingerprints that follow edit distance: Order MinHash over words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A k-mer is this many consecutive words.
KMER_WORDS = 2
SIGNATURES = 64
# The low bits of a k-mer's number hold its place in the text, the others its hash.
_PLACE_BITS = 24
_PLACE = 2 ** _PLACE_BITS - 1
# Where each signature starts on the circle of 64-bit numbers.
_STARTS = [-(2 ** 63) + k * (2 ** 64 // SIGNATURES) for k in range(SIGNATURES)]


def _numbered(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.bitwiseAND(F.lit(_PLACE)))


def _hash_of(number: Column) -> Column:
    return F.shiftright(number, _PLACE_BITS)


def add_fingerprint(docs: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """Add an array of ``SIGNATURES`` numbers that stays alike where texts are a few edits apart.

    Each run of ``KMER_WORDS`` words is a k-mer (the last ones end with the text); its equal copies
    are told apart by their occurrence number. A random order of these pairs is a hash read from a
    starting point on, round the circle of hashes; each signature has a starting point of its own.
    The first two pairs of an order, put back in text order and hashed together, are its signature:
    moving a passage changes signatures even if all words stay.

    Equal texts get equal fingerprints. A text without words, empty or null, gets zeros. Every word
    of the text counts; beyond 16 million words, places repeat and only the order of such far pairs
    is arbitrary (but the same for equal texts). Work grows as n log n with the words of one text,
    without a shuffle.
    """
    own = [F.col(f"`{c}`") for c in docs.columns if c != fingerprint]
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    step = docs.select(*own, F.transform(words, lambda w: F.xxhash64(w)).alias("__words"))
    kmer = lambda w, i: F.xxhash64(w, *[F.get("__words", i + k) for k in range(1, KMER_WORDS)])
    step = step.select(*own, F.sort_array(F.transform(
        "__words", lambda w, i: _numbered(kmer(w, i), i.cast("bigint")))).alias("__kmers"))
    # Equal k-mers are neighbours now; a run of them starts where the hash changes.
    starts = F.filter(F.transform("__kmers", lambda x, i: F.when(
        (i == 0) | (_hash_of(x) != _hash_of(F.get("__kmers", i - 1))), i)), lambda i: i.isNotNull())
    step = step.select(*own, "__kmers", starts.alias("__runs"))
    size = F.size("__kmers")
    ends = F.concat(F.slice("__runs", 2, F.greatest(F.size("__runs"), F.lit(1))), F.array(size))
    pairs = F.flatten(F.zip_with("__runs", ends, lambda a, b: F.transform(
        F.slice("__kmers", a + 1, b - a),
        lambda x, n: _numbered(F.xxhash64(_hash_of(x), n), x))))
    step = step.select(*own, F.when(size > 0, F.sort_array(pairs)).alias("__pairs"))
    # Sorted in among the pairs, a starting point tells how many pairs lie before it.
    marked = F.sort_array(F.concat("__pairs", F.array(*[F.lit(s) for s in _STARTS])))
    step = step.select(*own, "__pairs", marked.alias("__marked"))

    def signature(start: Column, k: Column) -> Column:
        before = F.array_position("__marked", start) - 1 - k
        first, second = (F.get("__pairs", F.pmod(before + d, F.size("__pairs")).cast("int")) for d in (0, 1))
        in_order = first.bitwiseAND(F.lit(_PLACE)) <= second.bitwiseAND(F.lit(_PLACE))
        return F.when(in_order, F.hash(_hash_of(first), _hash_of(second))).otherwise(
            F.hash(_hash_of(second), _hash_of(first)))

    signatures = F.transform(F.array(*[F.lit(s) for s in _STARTS]), signature)
    return step.select(*own, F.when(F.size("__marked") > SIGNATURES, signatures)
                       .otherwise(F.array_repeat(F.lit(0), SIGNATURES)).alias(fingerprint))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of text that two documents have in common, from 0 to 1.

    Two signatures agree if both their k-mers do, so the root of the share of equal signatures is
    the Jaccard index J of the k-mers, and 2J / (1 + J) the common share of two equally long texts.
    """
    same = F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda equal: equal)
    jaccard = F.sqrt(F.size(same) / F.lit(float(SIGNATURES)))
    return 2 * jaccard / (1 + jaccard)


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as eight hexadecimal digits for each signature."""
    digits = lambda n: F.lpad(F.hex(n.cast("bigint").bitwiseAND(F.lit(2 ** 32 - 1))), 8, "0")
    return F.array_join(F.transform(fingerprint, digits), "")
