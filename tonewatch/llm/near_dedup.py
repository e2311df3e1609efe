"""Group near-duplicate documents and keep one per group.

1. Compute a sketch of every text. Texts with identical shingle sets are collapsed into one.
2. Assign each sketch to one locality-sensitive hashing (LSH) bucket per band. Only texts that share
   a bucket are read again.
3. Compare those candidates in blocks of bounded size. Each task estimates similarity from the
   sketches, verifies matches on the full shingle sets, and returns merged components, not pairs.
4. Split oversized buckets into random blocks around their most central text first, which merges
   near-duplicates at linear cost. Only components that remain separate and could still match are
   compared across all block pairs, so bucket sizes never need to be capped.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.components import connected_components
from tonewatch.llm.frames import broadcast_if_small, filter_by_ids, stored
from tonewatch.llm.seating import (
    BlockPartitioner,
    assign_candidate_groups,
    prune_by_length,
)
from tonewatch.llm.set_sketch import REGISTER_BYTES, NUM_REGISTERS
from tonewatch.llm.shingles import ShingleSimilarity
from tonewatch.llm.tasks import with_batch_columns

BLOCK_BYTES = 2 * 2**20

# Fixed overhead added to each text's size, which bounds the number of short texts in a block.
_OVERHEAD_BYTES_PER_TEXT = 1024
# Compare all unmerged components in one pass if that shuffles each text at most this many times on
# average.
_MAX_SHUFFLE_FACTOR = 4
_SKETCH_FIELDS = {
    "n_shingles": "bigint",
    "fingerprint": "binary",
    "registers": "binary",
}
_MERGE_SCHEMA = "merged bigint, into bigint"


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the document's connected component of matches, and that
    document is the one kept. There are no false positives. The false negative rate is about two in
    a million for pairs at exactly 75 percent similarity, and a few in a billion at 80 percent.

    Texts that are null or have no words have no shingles and no matches; other texts are never
    truncated. A row with a null id has no matches and a null component, and is kept. Rows with the
    same id are treated as one document with the matches of all their texts. Empty input produces
    empty output.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches = stored(_with_sketches(docs, similarity).drop("text"), "sketches")
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )

    exact_duplicates = _copies(valid_sketches)
    unique_sketches = valid_sketches.join(
        broadcast_if_small(exact_duplicates), ["doc_id", "fingerprint"], "anti"
    )
    members = _filter_unresolved_buckets(
        _assign_lsh_buckets(unique_sketches, similarity.band_width)
    )
    candidates = filter_by_ids(
        docs, stored(members.select("doc_id").distinct(), "ids"), "semi"
    )
    edges = _SimilarPairSearch(candidates, similarity, block_bytes).links(members)
    roots = connected_components(
        edges.union(exact_duplicates.select("doc_id", "original"))
    )

    return sketches.join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicate_groups` keeps, unchanged."""
    duplicates = find_near_duplicate_groups(docs, similarity).filter(~F.col("kept"))
    return filter_by_ids(docs, stored(duplicates.select("doc_id"), "ids"), "anti")


def _with_sketches(docs: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    return with_batch_columns(docs, "text", similarity.sketch, _SKETCH_FIELDS)


def _find_multi_value_keys(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the keys with more than one distinct value, and their minimum value as ``least``."""
    value_ranges = df.groupBy(key_col).agg(
        F.min(value_col).alias("least"), F.max(value_col).alias("greatest")
    )
    return stored(
        value_ranges.filter("least < greatest").drop("greatest"), f"{key_col}s"
    )


def _copies(sketches: DataFrame) -> DataFrame:
    """Find documents with the same shingle set as a document with a smaller id.

    Returns ``fingerprint``, ``doc_id`` and ``original``, the smallest id with that set.
    """
    fingerprints = sketches.select("fingerprint", "doc_id")
    originals = _find_multi_value_keys(
        fingerprints, "fingerprint", "doc_id"
    ).withColumnRenamed("least", "original")
    matched = fingerprints.join(originals, "fingerprint")
    return stored(matched.filter(F.col("doc_id") != F.col("original")), "copies")


def _assign_lsh_buckets(sketches: DataFrame, band_width: int) -> DataFrame:
    """Assign each document to one ``bucket`` per band, starting as a singleton ``component``."""
    band_bytes = band_width * REGISTER_BYTES
    band_starts = F.lit(
        [1 + band * band_bytes for band in range(NUM_REGISTERS // band_width)]
    )
    bucket = F.xxhash64("start", F.substring("registers", F.col("start"), band_bytes))
    return sketches.withColumn("start", F.explode(band_starts)).select(
        bucket.alias("bucket"), "doc_id", F.col("doc_id").alias("component")
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that contain more than one component."""
    return stored(
        members.join(
            _find_multi_value_keys(members, "bucket", "component"), "bucket", "semi"
        ),
        "members",
    )


class _SimilarPairSearch:
    """Finds similar pairs among ``candidates``, the texts that share an LSH bucket.

    Sizes are measured in blocks.
    """

    def __init__(
        self, candidates: DataFrame, similarity: ShingleSimilarity, block_bytes: int
    ):
        size_in_blocks = F.least(
            (F.octet_length("text") + _OVERHEAD_BYTES_PER_TEXT) / block_bytes,
            F.lit(1.0),
        )
        texts = _with_sketches(candidates, similarity).filter(F.col("n_shingles") > 0)
        self._texts = stored(
            texts.drop("fingerprint").withColumn("size", size_in_blocks), "suspects"
        )
        self._resemblance = similarity

    def links(self, members: DataFrame) -> DataFrame:
        """Return enough edges (id pairs) to connect all documents that match within a bucket."""
        shuffle_budget = _MAX_SHUFFLE_FACTOR * (
            self._texts.agg(F.sum("size")).first()[0] or 0
        )
        members = members.withColumn("in_flux", F.lit(True))
        edge_dfs = []
        while (
            partitioner := BlockPartitioner(
                assign_candidate_groups(members), self._texts
            )
        ).cost_in_flux > shuffle_budget:
            roots = connected_components(
                self._link(partitioner.random_blocks(seed=len(edge_dfs)))
            )
            edge_dfs.append(roots)
            updates = {
                "component": F.coalesce("root", "component"),
                "in_flux": F.isnotnull("root"),
            }
            members = members.join(roots, F.col("component") == F.col("node"), "left")
            members = _filter_unresolved_buckets(
                members.withColumns(updates).drop(*roots.columns)
            )
        if partitioner.cost > shuffle_budget:
            pruned = BlockPartitioner(
                prune_by_length(partitioner.seats, self._reaches(members)), self._texts
            )
            partitioner = min(partitioner, pruned, key=lambda option: option.cost)
        return reduce(DataFrame.union, edge_dfs, self._link(partitioner.all_blocks()))

    def _link(self, assignments: DataFrame) -> DataFrame:
        assigned_texts = assignments.select("block", "doc_id", "component").join(
            self._texts, "doc_id"
        )
        blocks = assigned_texts.select(
            "block", "component", "text", "registers"
        ).groupBy("block")
        similarity = self._resemblance
        return blocks.applyInArrow(lambda block: similarity.link(block), _MERGE_SCHEMA)

    def _reaches(self, members: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``reach``, the maximum shingle count of a new match.

        The bound is derived from how many of a text's shingles occur in any other component.
        """
        texts = self._texts.join(
            members.select("doc_id", "component").distinct(), "doc_id"
        )
        shingle_sets = with_batch_columns(
            texts,
            "text",
            self._resemblance.shingle_hashes,
            {"shingles": "array<bigint>"},
        )
        shingle_sets = stored(
            shingle_sets.select("doc_id", "component", "n_shingles", "shingles"), "sets"
        )
        shingles = shingle_sets.withColumn("shingle", F.explode("shingles"))
        shared_shingles = shingles.join(
            _find_multi_value_keys(shingles, "shingle", "component"), "shingle", "semi"
        )
        threshold_pct = self._resemblance.percent
        max_match_size = F.expr(
            f"count * {100 + threshold_pct} div {threshold_pct} - n_shingles"
        ).alias("reach")
        shared_counts = shared_shingles.groupBy("doc_id", "n_shingles").count()
        return stored(
            shared_counts.select("doc_id", "n_shingles", max_match_size), "reaches"
        )
