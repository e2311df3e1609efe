"""Partition texts that share buckets into bounded-size blocks that cover every candidate pair.

A bucket's ``home`` is its largest component. Buckets with the same ``home`` form one candidate
group, so texts that share many bands are compared only once. A text has one assignment row per
group it belongs to. Hosts (``is_guest`` is false) need not be compared with one another. Guests
must be compared with the hosts and, if ``mingle`` is true, with each other.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.frames import stored

# Groups no larger than this fraction of a block are packed into shared blocks.
_SMALL_GROUP_THRESHOLD = 1 / 16
_GROUP_KEY = ["home", "mingle"]


def assign_candidate_groups(members: DataFrame) -> DataFrame:
    """Return group assignments for rows of ``bucket``, ``doc_id``, ``component`` and ``in_flux``.

    Components are weighted by row count. Among singleton components, the text in the most buckets
    is the most central, such as the original of many edited copies. The texts in the ``home``
    component are the hosts.
    """
    weights = stored(members.groupBy("component").count(), "weights")
    largest_component = F.min_by(
        "component", F.struct(-F.col("count"), "component")
    ).alias("home")
    bucket_homes = stored(
        members.join(weights, "component").groupBy("bucket").agg(largest_component),
        "homes",
    )
    grouped = members.join(bucket_homes, "bucket").groupBy(
        "home", "doc_id", "component", "in_flux"
    )
    role_columns = {
        "is_guest": F.col("component") != F.col("home"),
        "mingle": F.lit(True),
    }
    return stored(
        grouped.agg(F.count("*").alias("n_buckets")).withColumns(role_columns), "seats"
    )


def prune_by_length(assignments: DataFrame, length_bounds: DataFrame) -> DataFrame:
    """Prune assignments without losing links, using each text's ``n_shingles`` and ``reach``.

    ``reach`` is an upper bound on the size of a text's matches. Two texts that can each match only
    shorter texts need not be compared. Such texts become the hosts of a separate group, whose
    guests are the remaining texts within their ``reach``. This eliminates groups of texts that
    share only a common passage or too little of a template.
    """
    assignments = assignments.join(length_bounds, "doc_id")
    size = F.col("n_shingles")
    max_match_size = F.col("reach")
    shorter_only = max_match_size < size
    group_limits = assignments.groupBy("home").agg(
        F.max(F.when(shorter_only, max_match_size)).alias("farthest"),
        F.min(F.when(~shorter_only, size)).alias("shortest"),
    )
    can_match = F.when(shorter_only, max_match_size >= F.col("shortest")).otherwise(
        size <= F.col("farthest")
    )
    bipartite = (
        assignments.join(stored(group_limits, "limits"), "home")
        .filter(can_match)
        .select(assignments.columns)
    )
    role_columns = {"is_guest": ~shorter_only, "mingle": F.lit(False)}
    return assignments.filter(~shorter_only).union(bipartite.withColumns(role_columns))


class BlockPartitioner:
    """Map assignments to blocks, splitting hosts and guests into partitions of about one block.

    ``text_sizes`` holds each ``doc_id``'s ``size``, measured in blocks. ``cost`` is the total size
    of :meth:`all_blocks`. ``cost_in_flux`` is the portion due to guests that are still merging,
    and thus what another round of :meth:`random_blocks` may save.
    """

    def __init__(self, assignments: DataFrame, text_sizes: DataFrame):
        def sum_size_where(name: str, condition: str) -> Column:
            return F.zeroifnull(F.sum(F.when(F.expr(condition), F.col("size")))).alias(
                name
            )

        conditions = {
            "guests": "is_guest",
            "hosts": "NOT is_guest",
            "in_flux": "is_guest AND in_flux",
        }
        grouped = assignments.join(
            text_sizes.select("doc_id", "size"), "doc_id"
        ).groupBy(_GROUP_KEY)
        groups = grouped.agg(
            *(sum_size_where(*item) for item in conditions.items())
        ).filter("guests > 0")
        derived_columns = {
            "size": F.expr("guests + hosts"),
            "guest_parts": F.ceil("guests"),
            "host_parts": F.greatest(F.ceil("hosts"), F.lit(1)),
        }
        self.seats = assignments
        self._groups = stored(groups.withColumns(derived_columns), "groups")

        guest_replication = "host_parts + if(mingle, guest_parts - 1, 0)"
        shuffle_size = F.expr(f"guests * ({guest_replication}) + hosts * guest_parts")
        packed_size = F.when(F.col("size") <= _SMALL_GROUP_THRESHOLD, F.col("size"))
        sums = map(
            F.sum,
            (shuffle_size, shuffle_size * F.expr("in_flux / guests"), packed_size),
        )
        self.cost, self.cost_in_flux, packed_size = self._groups.agg(
            *map(F.zeroifnull, sums)
        ).first()
        self._n_packs = math.ceil(packed_size or 1)

    def random_blocks(self, seed: int) -> DataFrame:
        """Assign each text to one random ``block`` of its closest group.

        The ``home`` text is replicated to every block of its group.
        """
        closest_group = F.max_by(
            F.struct(*_GROUP_KEY), F.struct("n_buckets", "home")
        ).alias("group")
        assignments = (
            self.seats.groupBy("doc_id", "component")
            .agg(closest_group)
            .select("*", "group.*")
        )
        random_part = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil("size"))
        texts = assignments.join(self._groups, _GROUP_KEY).withColumn(
            "part", random_part
        )
        all_parts = F.explode(F.sequence(F.lit(0), F.ceil("size") - 1))
        home_texts = self._groups.withColumns(
            {"doc_id": F.col("home"), "component": F.col("home")}
        )
        combined = texts.unionByName(
            home_texts.withColumn("part", all_parts), allowMissingColumns=True
        )
        return combined.withColumn("block", self._block(F.col("part")))

    def all_blocks(self) -> DataFrame:
        """Assign a ``block`` to each pair of partitions in a group that must be compared."""
        is_guest = F.col("is_guest")
        doc_hash = F.xxhash64("doc_id")
        guest_parts = F.col("guest_parts")
        host_parts = F.col("host_parts")
        host_part = guest_parts + F.pmod(doc_hash, host_parts)
        own_part = F.when(is_guest, F.pmod(doc_hash, guest_parts)).otherwise(host_part)
        first_part = F.when(is_guest & ~F.col("mingle"), guest_parts).otherwise(0)
        last_part = (
            F.when(is_guest, guest_parts + host_parts).otherwise(guest_parts) - 1
        )
        return (
            self.seats.join(self._groups, _GROUP_KEY)
            .withColumn(
                "partner",
                F.explode(F.array_remove(F.sequence(first_part, last_part), own_part)),
            )
            .withColumn(
                "block",
                self._block(
                    F.least(own_part, "partner"), F.greatest(own_part, "partner")
                ),
            )
        )

    def _block(self, *parts: Column) -> Column:
        shared_block = F.pmod(F.xxhash64("home"), F.lit(self._n_packs))
        return F.when(F.col("size") <= _SMALL_GROUP_THRESHOLD, shared_block).otherwise(
            F.xxhash64(*_GROUP_KEY, *parts)
        )
