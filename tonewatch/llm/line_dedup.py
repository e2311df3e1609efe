"""Remove lines that already appear in an earlier document, such as menus, footers and boilerplate.

Only line hashes are sorted, and the keep/drop decisions are joined back as a small bitmap per
document. Everything uses built-in expressions, so no Python runs on the executors.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.llm.frames import unique_column_name, stored

MIN_CHARS = 10

_HASH_COLUMNS = ["hash_high", "hash_low"]
_WORD_BITS = 64
_KEEP_ALL_MASK = -1
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 2
_MAX_FREQUENT_LINES = 200_000


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a ``keep`` bitmap for each document with lines to drop.

    A line's deduplication key is the line with surrounding whitespace stripped and A-Z lowercased.
    Lines whose key has at least ``min_chars`` code points are kept only in the smallest ``doc_id``
    containing that key. Repeats within that document are all kept.

    ``keep`` maps ``line // 64`` to a 64-bit word in which bit ``line % 64`` is set if the line is
    kept. Words with every bit set are omitted. ``text_hash`` identifies the text the bitmap was
    built for.
    """
    line_hashes = stored(_hash_lines(docs, min_chars), "line-marks")
    # Salt hot lines by doc_id to avoid skew. Their first document is precomputed, so their rows
    # can be split across partitions at any document boundary.
    salted = line_hashes.join(
        F.broadcast(_find_hot_line_first_docs(line_hashes)), _HASH_COLUMNS, "left"
    ).withColumn("lane", F.when(F.col("owner").isNotNull(), F.col("doc_id")))
    running_window = (
        Window.partitionBy(*_HASH_COLUMNS, "lane")
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    duplicates = (
        salted.repartitionByRange(*_HASH_COLUMNS, "lane")
        .withColumn(
            "owner", F.coalesce("owner", F.first("doc_id").over(running_window))
        )
        .filter(F.col("doc_id") != F.col("owner"))
    )
    word_index = F.floor(F.col("position") / _WORD_BITS).alias("word")
    bit_mask = F.expr(f"shiftleft(1L, position % {_WORD_BITS})").alias("bit")
    return (
        duplicates.select("doc_id", "text_hash", word_index, bit_mask)
        .repartition("doc_id", "text_hash")
        .groupBy("doc_id", "text_hash", "word")
        .agg(F.bitwise_not(F.bit_or("bit")).alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each ``text`` to the lines its bitmap keeps, and add ``n_lines`` and ``n_dropped``."""
    id_col, hash_col, keep_col, lines_col = (
        unique_column_name(docs, name)
        for name in ("owner", "text_hash", "keep", "lines")
    )
    bitmaps = bitmaps.select("doc_id", "text_hash", "keep").toDF(
        id_col, hash_col, keep_col
    )
    join_condition = (F.col("doc_id") == F.col(id_col)) & (
        F.xxhash64("text") == F.col(hash_col)
    )
    n_dropped = F.aggregate(
        F.map_values(keep_col),
        F.lit(0),
        lambda acc, bits: acc + F.bit_count(F.bitwise_not(bits)),
    )
    filtered_text = F.array_join(
        _mask_dropped_lines(F.col(lines_col), F.col(keep_col)), "\n"
    )
    return (
        docs.join(bitmaps, join_condition, "left")
        .withColumn(lines_col, _split_lines())
        .withColumns(
            {
                "text": F.when(F.col(keep_col).isNull(), F.col("text")).otherwise(
                    filtered_text
                ),
                "n_lines": F.size(lines_col).cast("bigint"),
                "n_dropped": F.coalesce(n_dropped, F.lit(0)).cast("bigint"),
            }
        )
        .drop(id_col, hash_col, keep_col, lines_col)
    )


def deduplicate_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return all rows of ``docs`` with duplicate lines removed, per :func:`build_keep_bitmaps`.

    A null or empty text counts as one empty line and is left unchanged. A text whose lines are all
    dropped becomes empty. Rows with the same ``doc_id`` are not deduplicated against each other,
    and rows with a null id are excluded from deduplication. There is no limit on text length, and
    empty input produces empty output.
    """
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars))


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the location and 128-bit hash of every line long enough to be deduplicated."""
    location_cols = ["doc_id", "text_hash", "position"]
    return (
        docs.filter(F.col("doc_id").isNotNull())
        .select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        .select(
            "doc_id",
            "text_hash",
            F.posexplode(_split_lines()).alias("position", "line"),
        )
        .withColumn("line", _strip_whitespace(F.col("line")))
        .filter(F.length("line") >= min_chars)
        .select(*location_cols, _ascii_lower(F.col("line")).alias("key"))
        .select(
            *location_cols,
            *(F.xxhash64(F.lit(name), "key").alias(name) for name in _HASH_COLUMNS),
        )
    )


def _strip_whitespace(line: Column) -> Column:
    """Strip leading and trailing whitespace from ``line``.

    Trimming scans the whole line and is rarely needed, so the end bytes are checked first.
    """
    whitespace_bytes = [char.encode() for char in string.whitespace]
    has_leading, has_trailing = (
        F.substring(line.cast("binary"), pos, 1).isin(whitespace_bytes)
        for pos in (1, -1)
    )
    return F.when(
        has_leading | has_trailing, F.btrim(line, F.lit(string.whitespace))
    ).otherwise(line)


def _ascii_lower(line: Column) -> Column:
    """Lowercase only A-Z in ``line``, using the much faster ``lower`` for pure ASCII input."""
    translated = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        translated
    )


def _find_hot_line_first_docs(line_hashes: DataFrame) -> DataFrame:
    """Return the smallest ``doc_id`` for each line that is frequent enough to cause skew.

    Hot lines are detected from a random sample, which affects only partitioning, not results. Each
    must make up a minimum fraction of the sample, which bounds their number.
    """
    sample = line_hashes.sample(_SAMPLE_FRACTION, seed=0)
    min_count = max(_MIN_SAMPLE_HITS, sample.count() / _MAX_FREQUENT_LINES)
    hot_lines = (
        sample.groupBy(*_HASH_COLUMNS).count().filter(F.col("count") >= min_count)
    )
    occurrences = line_hashes.join(F.broadcast(hot_lines), _HASH_COLUMNS, "semi")
    return occurrences.groupBy(*_HASH_COLUMNS).agg(F.min("doc_id").alias("owner"))


def _mask_dropped_lines(lines: Column, bitmap: Column) -> Column:
    """Replace the elements of ``lines`` that ``bitmap`` drops with nulls."""
    words = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(lines) - 1) / _WORD_BITS)),
        lambda word_index: F.coalesce(
            F.try_element_at(bitmap, word_index), F.lit(_KEEP_ALL_MASK)
        ),
    )
    bit_positions = F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))
    flags = F.transform(
        words, lambda bits: F.transform(bit_positions, lambda pos: F.bit_get(bits, pos))
    )
    return F.zip_with(
        lines, F.flatten(flags), lambda line, flag: F.when(flag == 1, line)
    )
