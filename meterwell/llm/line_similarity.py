"""MinHash LSH and exact Jaccard similarity of lines, based on character shingles."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.llm.corpus import evaluate_once
from meterwell.llm.words import (
    hash_char_ngrams,
    distinct,
    iter_chunks,
    compute_minhashes,
)

# Lines are sliced as UTF-32, whose fixed width allows constant-time character access.
_CHAR_BYTES = 4
# 64-bit words per line bitmap. The bitmap is selective while a line has fewer shingles than bits.
_SKETCH_WORDS = 64
# Bins probed in generated code to fill an empty bin, before a slower search of the remaining bins.
_NEAR_BINS = 3
# Shingle slots per row. Batching amortizes the per-line key lookup, which costs as much as a hash.
_SLOTS = range(4)


def _by_bin(
    rows: DataFrame,
    keys: Sequence[str],
    carried: Sequence[str],
    aggregate: str,
    n_bins: int,
) -> DataFrame:
    """Group by `keys` and pivot `value_<slot>` on `bin_of_<slot>` into `bin_<n>` with `aggregate`.

    Values in the same row and bin are combined with bitwise OR. Empty bins are null. Keys are
    looked up for every row, whereas the numeric `carried` columns are read only from a line's
    first row.
    """
    flag_exprs, hit_exprs = [], []
    for word in range(math.ceil(n_bins / 64)):
        flag_exprs += (
            f"shiftleft(bigint(bin_of_{slot} >> 6 = {word}), bin_of_{slot}) AS flag_{word}_{slot}"
            for slot in _SLOTS
        )
        hit_exprs.append(
            " | ".join(f"flag_{word}_{slot}" for slot in _SLOTS) + f" AS hits_{word}"
        )

    def build_bin_agg(n: int) -> str:
        word, bit = divmod(n, 64)
        # Select the value with bit masks, since branching on a hash defeats branch prediction.
        masked = (
            f"(value_{slot} & (flag_{word}_{slot} << {63 - bit} >> 63))"
            for slot in _SLOTS
        )
        is_hit = f"(hits_{word} & shiftleft(1L, {bit})) != 0"
        return f"{aggregate}({' | '.join(masked)}) FILTER (WHERE {is_hit}) AS bin_{n}"

    passthrough_aggs = (
        f"min(`{name}`) FILTER (WHERE start = 1) AS `{name}`" for name in carried
    )
    flagged = rows.selectExpr("*", *flag_exprs).selectExpr("*", *hit_exprs)
    return flagged.groupBy(*keys).agg(
        *map(F.expr, [*passthrough_aggs, *map(build_bin_agg, range(n_bins))])
    )


def _min_rank_in_bin(slot: int) -> str:
    """Build SQL for the minimum rank among a row's shingles in the same bin as `slot`."""
    collisions = {
        other: f"bin_of_{other} = bin_of_{slot}" for other in _SLOTS if other != slot
    }
    ranks = ", ".join(
        f"IF({same_bin}, rank_{other}, rank_{slot})"
        for other, same_bin in collisions.items()
    )
    return f"IF({' OR '.join(collisions.values())}, least(rank_{slot}, {ranks}), rank_{slot})"


@dataclass(frozen=True)
class LineSimilarity:
    """Near-duplicate line matching using built-in Spark functions, with no Python UDFs.

    A line shorter than `shingle_chars` is treated as a single shingle.

    Attributes:
        threshold: Minimum Jaccard similarity of two lines' shingle sets for a match.
        recall: Probability that a pair exactly at the threshold shares a band. It determines the
            number of bands, and rises steeply with similarity. It is up to one percentage point
            lower for lines with fewer shingles than the signature length.
        band_rows: MinHash values per band. Higher values yield fewer false-positive candidates.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    recall: float = 0.99
    band_rows: int = 4

    @property
    def bands(self) -> int:
        band_miss_prob = max(1 - self.threshold**self.band_rows, 1 - self.recall)
        return math.ceil(math.log(1 - self.recall, band_miss_prob))

    def banded(self, lines: DataFrame) -> DataFrame:
        """Replace `line` with LSH `buckets`, one per band. The other columns must determine `line`.

        Uses one permutation hashing (Li, Owen and Zhang, 2012): each shingle is hashed to one bin,
        and each bin keeps its minimum hash, so a shingle costs a single update. Updates are cheaper
        if `digest_*` columns are present, in which case they must uniquely identify the row.
        """
        n_bins = self.bands * self.band_rows
        other_cols = lines.drop("line").columns
        digest_cols = [
            name for name in other_cols if name.startswith("digest_")
        ] or other_cols
        integer_cols = (
            name for name, dtype in lines.dtypes if dtype in ("int", "bigint")
        )
        passthrough_cols = [name for name in integer_cols if name not in digest_cols]
        keys = [name for name in other_cols if name not in passthrough_cols]
        bins = (
            f"int((hash_{slot} >>> 32) * {n_bins} >> 32) AS bin_of_{slot}"
            for slot in _SLOTS
        )
        ranks = (f"hash_{slot} << 32 >> 32 AS rank_{slot}" for slot in _SLOTS)
        values = (f"{_min_rank_in_bin(slot)} AS value_{slot}" for slot in _SLOTS)
        binned = (
            self._hashed(lines).selectExpr("*", *bins, *ranks).selectExpr("*", *values)
        )
        signatures = _by_bin(binned, keys, passthrough_cols, "min", n_bins).select(
            *other_cols, *(F.expr(f"int(bin_{n}) AS bin_{n}") for n in range(n_bins))
        )
        return signatures.select(*other_cols, self._buckets().alias("buckets"))

    def sketched(self, lines: DataFrame) -> DataFrame:
        """Replace `line` with a `sketch`: its shingle count and a bitmap with a bit set per shingle.

        The other columns must determine `line`.
        """
        other_cols = lines.drop("line").columns
        bits = self._hashed(lines).selectExpr(
            *other_cols,
            "start",
            f"int(last_start div {_CHAR_BYTES}) + 1 AS size",
            *(
                f"int(hash_{slot} & {_SKETCH_WORDS - 1}) AS bin_of_{slot}"
                for slot in _SLOTS
            ),
            *(
                f"shiftleft(1L, int(hash_{slot} >>> 58)) AS value_{slot}"
                for slot in _SLOTS
            ),
        )
        bitmap = F.array(
            *(F.zeroifnull(f"bin_{n}") for n in range(_SKETCH_WORDS))
        ).alias("bitmap")
        bitmap_words = _by_bin(bits, other_cols, ["size"], "bit_or", _SKETCH_WORDS)
        return bitmap_words.select(
            *other_cols, F.struct("size", bitmap).alias("sketch")
        )

    def possible_pairs(self, pairs: DataFrame) -> DataFrame:
        """Filter to the pairs that could match, based on `one_sketch` and `other_sketch`.

        Each bit set in only one bitmap implies a shingle found in only one line (Sandes, Teodoro
        and Melo, 2017). This gives an upper bound on similarity, so there are no false negatives.
        """
        xor_bitmap = F.zip_with(
            "one_sketch.bitmap", "other_sketch.bitmap", lambda a, b: a.bitwiseXOR(b)
        )
        total_size = F.col("one_sketch.size") + F.col("other_sketch.size")
        upper_bound = F.aggregate(
            xor_bitmap,
            F.lit(0),
            lambda acc, word: acc + F.bit_count(word),
            lambda distance: (total_size - distance) / (total_size + distance),
        )
        return pairs.filter(upper_bound >= self.threshold)

    def shingles(self, line: str) -> Column:
        """Return the distinct hashes of a line's shingles."""
        return F.array_distinct(self._all_shingles(line))

    def similar_pairs(self, pairs: DataFrame) -> DataFrame:
        """Filter to the pairs whose `one_line` and `other_line` meet the Jaccard threshold.

        `array_union` preserves order, so the position of a sentinel appended to the first line's
        shingles gives their distinct count without building a separate set.
        """
        sentinel = F.lit(0).cast("long")
        with_sentinel = F.concat(self._all_shingles("one_line"), F.array(sentinel))
        sizes = F.struct(
            (F.array_position("united", sentinel) - 1 + F.size("other_set")).alias(
                "total"
            ),
            (F.size("united") - 1).alias("either"),
        )
        # The generator blocks predicate pushdown, which would compute each set three times.
        return (
            pairs.withColumn("other_set", self.shingles("other_line"))
            .withColumn("united", F.array_union(with_sentinel, "other_set"))
            .select(*pairs.columns, F.inline_outer(F.array(sizes)))
            .filter(
                (F.col("total") - F.col("either")) / F.col("either") >= self.threshold
            )
            .select(*pairs.columns)
        )

    def _all_shingles(self, line: str) -> Column:
        def hash_shingles(chars: Column) -> Column:
            starts = F.sequence(F.lit(1), self._last_start(chars), F.lit(_CHAR_BYTES))
            return F.transform(starts, lambda start: self._shingle_at(chars, start))

        return evaluate_once(F.encode(line, "UTF-32"), hash_shingles)

    def _hashed(self, lines: DataFrame) -> DataFrame:
        """Explode lines into rows of `hash_<slot>` from `start`. The last shingle may repeat."""
        chars = F.col("chars")
        last_start = F.col("last_start")
        row_starts = F.sequence(F.lit(1), last_start, F.lit(len(_SLOTS) * _CHAR_BYTES))
        starts = {
            slot: F.least(F.col("start") + slot * _CHAR_BYTES, last_start)
            for slot in _SLOTS
        }
        return (
            lines.withColumn("chars", F.encode("line", "UTF-32"))
            .withColumn("last_start", self._last_start(chars))
            .withColumn("start", F.explode_outer(row_starts))
            .withColumns(
                {
                    f"hash_{slot}": self._shingle_at(chars, starts[slot])
                    for slot in _SLOTS
                }
            )
        )

    def _shingle_at(self, chars: Column, start: Column) -> Column:
        return F.xxhash64(F.substring(chars, start, self.shingle_chars * _CHAR_BYTES))

    def _last_start(self, chars: Column) -> Column:
        return F.greatest(
            F.length(chars) - (self.shingle_chars * _CHAR_BYTES - 1), F.lit(1)
        )

    def _buckets(self) -> Column:
        """Compute one LSH bucket per band from a line's per-bin minimum hashes.

        Densification (Shrivastava, 2017) fills each empty bin from the first non-empty one in its
        own random probe order, so it has the same collision probability as any other bin.
        """
        bins = [f"bin_{n}" for n in range(self.bands * self.band_rows)]
        rng = random.Random(0)

        def densify_bin(bin_col: str) -> str:
            probe_order = rng.sample(bins, len(bins))
            fast_probes = ", ".join(probe_order[:_NEAR_BINS])
            fallback_probes = ", ".join([*probe_order[_NEAR_BINS:], bin_col])
            # The lambda keeps the rare branches out of generated code, which would grow too long.
            return f"coalesce({bin_col}, {fast_probes}, transform(array(0), unused -> coalesce({fallback_probes}))[0])"

        values = [densify_bin(bin_col) for bin_col in bins]
        bands = (
            f"xxhash64({', '.join(values[n :: self.bands])}) ^ {n}"
            for n in range(self.bands)
        )
        return F.expr(f"array({', '.join(bands)})")


class NumpyLineSimilarity(LineSimilarity):
    """A `LineSimilarity` that does per-character work in NumPy, which is several times faster."""

    def banded(self, lines: DataFrame) -> DataFrame:
        buckets_udf = F.arrow_udf(lambda batch: self._buckets_of(batch), "array<long>")
        return lines.withColumn("buckets", buckets_udf(F.make_valid_utf8("line"))).drop(
            "line"
        )

    def shingles(self, line: str) -> Column:
        shingles_udf = F.arrow_udf(
            lambda batch: pa.array(list(self._sets(batch))), "array<long>"
        )
        return shingles_udf(F.make_valid_utf8(line))

    def similar_pairs(self, pairs: DataFrame) -> DataFrame:
        def jaccard(left: np.ndarray, right: np.ndarray) -> float:
            combined = np.sort(np.concatenate([left, right]))
            intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
            return intersection_size / (len(combined) - intersection_size)

        @F.arrow_udf("double")
        def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                map(jaccard, self._sets(left), self._sets(right)), pa.float64()
            )

        lines = map(F.make_valid_utf8, ("one_line", "other_line"))
        return pairs.filter(similarity(*lines) >= self.threshold)

    def _sets(self, lines: pa.Array) -> Iterator[np.ndarray]:
        for chunk in iter_chunks(lines):
            hashes, counts = hash_char_ngrams(chunk, self.shingle_chars)
            yield from map(
                distinct, np.split(hashes.view(np.int64), np.cumsum(counts)[:-1])
            )

    def _buckets_of(self, lines: pa.Array) -> pa.Array:
        ngram_chunks = (
            hash_char_ngrams(chunk, self.shingle_chars) for chunk in iter_chunks(lines)
        )
        signatures = np.vstack(
            [
                compute_minhashes(*ngrams, self.bands * self.band_rows)
                for ngrams in ngram_chunks
            ]
        )
        buckets = signatures.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
        return pa.ListArray.from_arrays(np.arange(len(lines) + 1) * self.bands, buckets)
