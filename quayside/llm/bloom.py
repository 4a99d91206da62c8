"""Bloom filters built and probed with SQL functions, used to prefilter rows before a shuffle.

A filter has no false negatives, and false positives are removed by an exact check afterwards. Its size
is capped, so it is always safe to broadcast: exceeding its capacity shuffles more rows but does not
change the results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.frames import aggregate
from quayside.session import checkpointed

# At this size the false positive rate is 0.5% with 130 million keys and 25% with 700 million.
MAX_FILTER_BYTES = 256 * 2**20

_CELLS_PER_KEY = 16
_PROBES = 3

# Blocked layout: all cells for a key fall in the same page, and each page is one Spark bitmap.
_CELL_BITS = 15
_PAGE_BYTES = 2**_CELL_BITS // 8
_MIN_PAGES = 64
_CELL_INDEX_EXPRS = [
    f"(shiftright(hash, {probe * _CELL_BITS}) & {2**_CELL_BITS - 1})"
    for probe in range(_PROBES)
]


def _page_index_sql(page_count: int) -> str:
    return f"int(shiftrightunsigned(hash, {_PROBES * _CELL_BITS}) & {page_count - 1}) AS page"


def _bitmap_to_words(bitmap: str) -> str:
    """Return SQL that converts a bitmap to 64-bit words, so a probe can read one without copying the whole binary."""
    return f"transform(regexp_extract_all(hex({bitmap}), '.{{16}}', 0), word -> bigint(conv(word, 16, -10)))"


def _is_bit_set(cell: str) -> str:
    """Return SQL that tests a cell's bit. Words are big-endian, so the byte order is reversed."""
    return f"getbit(words[int({cell} div 64)], int({cell} % 64) ^ 56) = 1"


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter on column ``key``, stored as bitmap pages. Probed DataFrames must use the same key type."""

    key: str
    page_count: int
    pages: DataFrame

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        hashed_df = df.selectExpr("struct(*) AS row", f"xxhash64({self.key}) AS hash")
        probed_df = hashed_df.selectExpr("*", _page_index_sql(self.page_count)).join(
            F.broadcast(self.pages), "page", "left"
        )
        might_contain = F.expr(
            f"coalesce({' AND '.join(map(_is_bit_set, _CELL_INDEX_EXPRS))}, false)"
        )
        return probed_df.filter(might_contain).select("row.*"), probed_df.filter(
            ~might_contain
        ).select("row.*")


def build_bloom_filter(
    df: DataFrame, key: str, *, at_least: int = 1, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a filter containing every value that occurs ``at_least`` times or more in column ``key``.

    This builds a counting Bloom filter and keeps only the cells that reach the threshold. Counts are
    partially aggregated within each task, so a heavily skewed key costs no more than any other.
    """
    desired_pages = max(_MIN_PAGES, 2 * df.count() * _CELLS_PER_KEY >> _CELL_BITS)
    page_count = 1 << (
        max(1, min(desired_pages, max_bytes // _PAGE_BYTES)).bit_length() - 1
    )
    hashed_df = df.selectExpr(f"xxhash64({key}) AS hash")
    hits_df = hashed_df.selectExpr(
        _page_index_sql(page_count),
        f"explode(array({', '.join(_CELL_INDEX_EXPRS)})) AS cell",
    )
    cells_df = hits_df.groupBy("page", "cell").count().filter(f"count >= {at_least}")
    # Pages are equally full, so assigning them round-robin by ID avoids the skew of hash partitioning.
    num_partitions = min(
        page_count, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    pages_df = aggregate(
        cells_df.repartitionById(num_partitions, "page"),
        ["page"],
        words=_bitmap_to_words("bitmap_construct_agg(cell)"),
    )
    return BloomFilter(key, page_count, checkpointed(pages_df))


def bloom_anti_join(df: DataFrame, exclude_df: DataFrame, key: str) -> DataFrame:
    """Anti-join against ``exclude_df``, which must be stored or checkpointed, shuffling only possible matches."""
    candidates_df, unmatched_df = build_bloom_filter(exclude_df, key).split(
        df.selectExpr(key, "struct(*) AS row")
    )
    false_positives_df = candidates_df.join(
        exclude_df.select(key).hint("merge"), key, "left_anti"
    )
    return unmatched_df.unionByName(false_positives_df).select("row.*")
