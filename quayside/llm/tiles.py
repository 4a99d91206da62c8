"""Split the pairwise comparisons in buckets of any size into bounded *tiles*, without materializing the pairs.

A bucket's members are hash-partitioned into *blocks*; a member's ``load`` is the fraction of a block it uses.
A tile pairs two blocks of a bucket, ``low`` and ``high``, or one block with itself. An *assignment* maps a
member to a tile and consists of the tile key, ``id``, ``block`` and the member's current ``component``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_columns
from quayside.functions.joins import skew_join, lookup_join
from quayside.llm.bloom import build_bloom_filter
from quayside.session import checkpointed

TILE_KEY = ["bucket", "low", "high"]

# Only the hub is replicated across its tiles, so they can be small and evenly distributed.
_HUB_TILES_PER_BLOCK = 8

# A member's assignments are split across tasks when they exceed this count.
_ASSIGNMENT_BATCH_SIZE = 1024


def find_shared_buckets(members_df: DataFrame) -> DataFrame:
    """Filter rows of ``bucket``, ``id`` and ``load`` to multi-member buckets and add each bucket's ``hub``.

    The hub is the member with the most collisions across all its buckets. Among modified copies of a text,
    this is the one closest to the original, which the others resemble more than they resemble each other.
    """
    bucket_sizes_df = checkpointed(
        aggregate(members_df, ["bucket"], others="count(*) - 1").filter("others > 0")
    )
    candidates_df, _ = build_bloom_filter(bucket_sizes_df, "bucket").split(members_df)
    shared_df = skew_join(candidates_df, bucket_sizes_df, ["bucket"], "inner")
    shared_df = checkpointed(
        with_columns(shared_df, others="sum(others) OVER (PARTITION BY id)")
    )
    hubs_df = checkpointed(
        aggregate(shared_df, ["bucket"], hub="min_by(id, (-others, id))")
    )
    return checkpointed(lookup_join(shared_df.drop("others"), hubs_df, ["bucket"]))


def assign_hub_tiles(members_df: DataFrame) -> DataFrame:
    """Assign tiles so that every member is compared once with each distinct hub of its buckets."""
    hub_pairs_df = checkpointed(
        members_df.filter("id != hub").select("hub", "id", "load").distinct()
    )
    hubs_df = checkpointed(
        aggregate(
            hub_pairs_df,
            ["hub"],
            tiles=f"least(count(*), ceil({_HUB_TILES_PER_BLOCK} * sum(load)))",
        )
    )
    member_assignments_df = lookup_join(hub_pairs_df, hubs_df, ["hub"]).selectExpr(
        "hub", "id", "pmod(xxhash64(id), tiles) AS high"
    )
    batches_df = hubs_df.selectExpr(
        "*", f"explode(sequence(0, tiles - 1, {_ASSIGNMENT_BATCH_SIZE})) AS start"
    )
    batch_tiles_expr = f"explode(sequence(start, least(start + {_ASSIGNMENT_BATCH_SIZE}, tiles) - 1)) AS high"
    hub_assignments_df = batches_df.repartition("hub", "start").selectExpr(
        "hub", "hub AS id", batch_tiles_expr
    )
    return member_assignments_df.unionByName(hub_assignments_df).selectExpr(
        "hub AS bucket",
        "-1L AS low",
        "high",
        "id",
        "IF(id = hub, -1, high) AS block",
        "id AS component",
    )


def plan_bucket_layouts(members_df: DataFrame) -> DataFrame:
    """Compute the block layout of each bucket that contains multiple groups (``party`` values).

    Members of the same group need not be compared. The ``largest`` group fills the last blocks and all
    other members fill the first ``straggler_blocks``, so the cost is the number of members outside the
    largest group times the bucket size. Buckets with identical members are deduplicated.
    """
    groups_df = aggregate(
        members_df,
        ["bucket", "party"],
        load="sum(load)",
        roll="bit_xor(xxhash64(id, party))",
    )
    layouts_df = aggregate(
        groups_df,
        ["bucket"],
        parties="count(*)",
        roll="bit_xor(roll)",
        largest="max_by(party, load)",
        straggler_blocks="ceil(sum(load) - max(load))",
        largest_blocks="ceil(max(load))",
    ).filter("parties > 1")
    return checkpointed(layouts_df.dropDuplicates(["roll"]).drop("parties", "roll"))


def assign_cross_group_tiles(members_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Assign tiles covering every pair of members from different groups, for the buckets in ``layouts_df``."""
    largest_block_expr = "straggler_blocks + pmod(hash, largest_blocks)"
    other_block_expr = "pmod(hash, straggler_blocks)"
    member_blocks_df = with_columns(
        lookup_join(members_df, layouts_df, ["bucket"], "inner"), hash="xxhash64(id)"
    )
    member_blocks_df = with_columns(
        member_blocks_df,
        block=f"IF(party <=> largest, {largest_block_expr}, {other_block_expr})",
    )
    max_paired_block_expr = (
        "straggler_blocks - 1 + IF(party <=> largest, 0, largest_blocks)"
    )
    return member_blocks_df.selectExpr(
        "*", f"explode(sequence(0, {max_paired_block_expr})) AS met"
    ).selectExpr(
        "bucket",
        "least(block, met) AS low",
        "greatest(block, met) AS high",
        "id",
        "block",
        "component",
    )


def find_hot_members(assignments_df: DataFrame) -> DataFrame:
    """Return the ``id`` and salt count (``lanes``) of each member with enough assignments to skew a join.

    The hub of a large group appears in all of its tiles. Using the square root of its assignment count
    balances the fan-out of the task that replicates its text per salt with that of each join task.
    """
    hot_counts_df = aggregate(assignments_df, ["id"], seats="count(*)").filter(
        f"seats > {_ASSIGNMENT_BATCH_SIZE}"
    )
    return checkpointed(hot_counts_df.selectExpr("id", "ceil(sqrt(seats)) AS lanes"))


def salted_join_members(
    assignments_df: DataFrame, members_df: DataFrame, hot_members_df: DataFrame
) -> DataFrame:
    """Join member columns onto tile assignments by ``id``, salting the join keys in ``hot_members_df``."""
    if hot_members_df.isEmpty():
        return assignments_df.join(members_df.hint("merge"), "id")
    salted_df = with_columns(
        lookup_join(assignments_df, hot_members_df, ["id"]),
        lane=f"pmod(xxhash64({', '.join(TILE_KEY)}), nvl(lanes, 1))",
    )
    replicated_df = lookup_join(members_df, hot_members_df, ["id"]).selectExpr(
        "*", "explode(sequence(0, nvl(lanes, 1) - 1)) AS lane"
    )
    return (
        salted_df.drop("lanes")
        .join(replicated_df.drop("lanes").hint("merge"), ["id", "lane"])
        .drop("lane")
    )
