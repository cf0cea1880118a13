"""Character shingle hashing for line deduplication, using Arrow UDFs instead of SQL expressions.

SQL takes several nanoseconds per shingle and permutation, while NumPy takes less than one. Both
use the same similarity criterion, and banding, verification and grouping still run in Spark.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm.arrays import (
    GOLDEN_RATIO_64,
    band_keys,
    code_points,
    distinct_per_segment,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from civiclake.llm.line_dedup import CharacterShingles, normalise_line
from civiclake.llm.linking import content_digest
from civiclake.llm.runtime import make_text_udf

# Small enough for the hashes to stay in the CPU cache between permutations.
_SLICE_BYTES = 96 << 10


class ArrowShingles(CharacterShingles):
    """Drop-in replacement for `CharacterShingles` when executors can run Python."""

    def sets(self, line: Column) -> Column:
        return make_text_udf(self._sets, "array<long>", _SLICE_BYTES)(
            normalise_line(line)
        )

    def with_repeats(self, line: Column) -> Column:
        return self.sets(line)

    def sketches(self, lines_df: DataFrame) -> DataFrame:
        bands_udf = make_text_udf(self._bands, "array<long>", _SLICE_BYTES)
        banded_df = lines_df.withColumn(
            "bands", bands_udf(normalise_line(F.col("content")))
        )
        first_values = [
            F.first(name).alias(name) for name in banded_df.drop("content").columns
        ]
        copy_count = F.count("*").alias("copies")
        return banded_df.groupBy(*content_digest(F.col("content"))).agg(
            *first_values, copy_count
        )

    def _hashes(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and the count per line. Short lines are padded with line feeds."""
        chars, lengths = code_points(pc.utf8_rpad(lines, self.width, "\n"))
        chars, num_windows = chars.astype(np.uint64), len(chars) - self.width + 1
        hashes = np.zeros(num_windows, np.uint64)
        for offset in range(self.width):
            hashes ^= chars[offset : offset + num_windows]
            hashes *= GOLDEN_RATIO_64
        counts = lengths - self.width + 1
        return (
            mix64(hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)]),
            counts,
        )

    def _sets(self, lines: pa.Array) -> pa.Array:
        hashes, sizes = distinct_per_segment(*self._hashes(lines))
        return to_list_array(hashes.view(np.int64), sizes)

    def _bands(self, lines: pa.Array) -> pa.Array:
        hashes, counts = self._hashes(lines)
        hashes, starts = hashes.astype(np.uint32), lengths_to_offsets(counts)[:-1]
        multipliers = (
            mix64(np.arange(1, self.bands * self.band_rows + 1, dtype=np.uint64)) | 1
        )
        minhashes = [
            np.minimum.reduceat(hashes * m, starts)
            for m in multipliers.astype(np.uint32)
        ]
        return band_keys(np.column_stack(minhashes), self.bands)
