"""Fingerprint texts as multisets of paragraphs, using column expressions with no Python UDFs.

Each paragraph is hashed to a vector of 64 signed 16-bit integers, and a fingerprint is the
hex-encoded sum of these vectors modulo 2**32 (the lattice hash of Bellare and Micciancio, 1997).
Fingerprints are therefore order-independent and incremental: paragraphs can be added or removed
without the rest of the text. The sum is also a random projection of the multiset, so it can be
used to estimate the overlap of two texts.

A paragraph is a non-empty string between line feeds, and every occurrence counts. Null texts,
empty texts and null fingerprints all represent the empty multiset, which is the zero vector.
Texts are never truncated. Fingerprints do not depend on other rows or columns, so duplicate rows
and empty tables need no special handling. The hash is not cryptographically secure.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.llm.corpus import evaluate_once

NUM_LANES = 64

_LANE_DIGITS = 8
_MODULUS = 16**_LANE_DIGITS


def _map_lanes(func: Callable[[Column], Column]) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(NUM_LANES - 1)), func)


def split_paragraphs(text: Column | str) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")


def _sum_paragraph_hashes(text: Column | str) -> Column:
    def sum_lane(digests: Column, lane: Column) -> Column:
        return F.aggregate(
            digests,
            F.lit(0).cast("long"),
            lambda acc, digest: acc + F.shiftright(F.xxhash64(lane, digest), 48),
        )

    digests = F.transform(
        split_paragraphs(text), lambda paragraph: F.unhex(F.sha2(paragraph, 256))
    )
    return evaluate_once(
        digests, lambda hashes: _map_lanes(lambda lane: sum_lane(hashes, lane))
    )


def _encode_hex(vector: Column) -> Column:
    digits = F.transform(
        vector, lambda v: F.lpad(F.hex(F.pmod(v, _MODULUS)), _LANE_DIGITS, "0")
    )
    return F.lower(F.array_join(digits, ""))


def _read(encoded: Column | str) -> Column:
    """Decode a hex fingerprint into one signed integer per lane."""

    def decode_lane(digits: Column, lane: Column) -> Column:
        lane_hex = F.substring(digits, lane * _LANE_DIGITS + 1, _LANE_DIGITS).cast(
            "string"
        )
        unsigned = F.coalesce(F.conv(lane_hex, 16, 10).cast("long"), F.lit(0))
        return (unsigned + _MODULUS // 2) % _MODULUS - _MODULUS // 2

    return evaluate_once(
        F.encode(encoded, "UTF-8"),
        lambda digits: _map_lanes(lambda lane: decode_lane(digits, lane)),
    )


def fingerprint(text: Column | str) -> Column:
    """Return the fingerprint of a text's paragraphs as 512 hex digits."""
    return _encode_hex(_sum_paragraph_hashes(text))


def update_fingerprint(
    current: Column | str, *, removed: Column | str, added: Column | str
) -> Column:
    """Update a fingerprint by subtracting the paragraphs in `removed` and adding those in `added`."""
    deltas = F.zip_with(
        _sum_paragraph_hashes(added), _sum_paragraph_hashes(removed), lambda a, b: a - b
    )
    return _encode_hex(
        F.zip_with(_read(current), deltas, lambda value, delta: value + delta)
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of paragraphs shared by two fingerprints, from 0 to 1.

    The estimate is the Tanimoto coefficient of the vectors. It is exactly 1 for equal fingerprints
    and otherwise has a standard error of at most 0.08.
    """

    def sum_terms(lanes: Column, term: Callable[[Column, Column], Column]) -> Column:
        return F.aggregate(
            lanes, F.lit(0.0), lambda acc, lane: acc + term(lane[0], lane[1])
        )

    def compute_tanimoto(lanes: Column) -> Column:
        intersection = sum_terms(lanes, lambda a, b: a * b)
        union = sum_terms(lanes, lambda a, b: a * b + (a - b) * (a - b))
        return F.greatest(
            F.coalesce(F.try_divide(intersection, union), F.lit(1.0)), F.lit(0.0)
        )

    lanes = F.zip_with(
        _read(left), _read(right), lambda a, b: F.array(a, b).cast("array<double>")
    )
    return evaluate_once(lanes, compute_tanimoto)


def aggregate_fingerprints(
    df: DataFrame, column: str = "fingerprint", by: tuple[str, ...] = ()
) -> DataFrame:
    """Combine each group's fingerprints into a single fingerprint of all its paragraphs.

    Equal results mean two copies of a corpus hold the same paragraphs, however split or ordered.
    """
    vectors = df.select(*by, _read(column).alias(column))
    sums = (
        F.sum(F.col(column)[lane].cast("decimal(28)")) % _MODULUS
        for lane in range(NUM_LANES)
    )
    lanes = F.array(*(F.zeroifnull(total).cast("long") for total in sums))
    return vectors.groupBy(*by).agg(_encode_hex(lanes).alias(column))
