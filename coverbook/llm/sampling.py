"""Draw training samples whose collection cost is independent of table size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# The cutoff is expected to keep twice the sample size plus this many rows, so the probability of
# keeping too few is below 1e-20 for any sample size.
_OVERSAMPLE_ROWS = 100

_LOWEST_LOT, _LOTS = -(1 << 63), 1 << 64


def sample_bottom_k(df: DataFrame, hash_col: str, k: int) -> DataFrame:
    """Return up to ``k`` distinct rows with the lowest values of ``hash_col``, a 64-bit hash.

    A plain sort and limit would send ``k`` rows from every partition to a single node. Hashes are
    uniform, so the row count gives a cutoff for filtering first. The sample may have fewer than
    ``k`` rows if more than half of the input rows are duplicates.
    """
    candidates = df.where(_is_below_cutoff(col(hash_col), k, df.count()))
    return candidates.distinct().orderBy(hash_col, *df.columns).limit(k)


def _is_below_cutoff(row_hash: Column, k: int, total_rows: int) -> Column:
    cutoff_offset = _LOTS * (2 * k + _OVERSAMPLE_ROWS) // max(total_rows, 1)
    return row_hash <= _LOWEST_LOT + min(cutoff_offset, _LOTS - 1)
