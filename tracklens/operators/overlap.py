"""The owners that share the most members with each owner: an exact top-k set join.

Owners with common members are put into the same small block. First each block
is compared with itself, which gives every owner a number of shared members that
others have to reach. An inverted index of whole blocks then bounds what an owner
can share with anyone in another block, and only blocks that could still matter
are visited. Comparisons run inside a task and hand over the best ones, so pairs
are never listed, however many owners a member has. Blocks with very many members
are compared in slices of these, and the shared members of all slices are summed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 128
# Rows that a task compares at a time, about.
ROWS = 1 << 18
MEMBERS_AT_ONCE = 16_384


def shared_members(left: pd.DataFrame, right: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted owners of both sides, and how many members each pair of them shares."""
    rows, left_owners = pd.factorize(left["owner"], sort=True)
    columns, right_owners = pd.factorize(right["owner"], sort=True)
    codes, known = pd.factorize(pd.concat([left["member"], right["member"]]))
    mine, theirs = codes[: len(left)], codes[len(left) :]
    shared = np.zeros((len(left_owners), len(right_owners)))
    for start in range(0, len(known), MEMBERS_AT_ONCE):
        held = []
        for owners, members, count in ((rows, mine, len(left_owners)), (columns, theirs, len(right_owners))):
            here = (members >= start) & (members < start + MEMBERS_AT_ONCE)
            table = np.zeros((count, min(MEMBERS_AT_ONCE, len(known) - start)), np.float32)
            table[owners[here], members[here] - start] = 1
            held.append(table)
        shared += held[0] @ held[1].T
    return np.asarray(left_owners), np.asarray(right_owners), shared.astype(np.int64)


def _best(count: int) -> Callable[[pd.DataFrame, pd.DataFrame, bool], pd.DataFrame]:
    def best(left: pd.DataFrame, right: pd.DataFrame, whole: bool) -> pd.DataFrame:
        """The ``count`` best partners on the right for everyone on the left, equal ones by name; all partners in a slice."""
        if left.empty or right.empty:
            return pd.DataFrame({"owner": [], "other": [], "shared": []})
        mine, theirs, shared = shared_members(left, right)
        shared[mine[:, None] == theirs[None, :]] = 0
        order = np.argsort(-shared, axis=1, kind="stable")[:, : count if whole else None]
        row = np.repeat(np.arange(len(mine)), order.shape[1])
        column = order.ravel()
        table = pd.DataFrame({"owner": mine[row], "other": theirs[column], "shared": shared[row, column]})
        return table[table["shared"] > 0]

    return best


def top_partners(sets: DataFrame, group: str, count: int = 5, block: int = BLOCK, rows: int = ROWS) -> DataFrame:
    """For each owner of a group, the ``count`` others of the group that share the most members with it.

    ``sets`` has distinct rows (group, owner, member). Equal partners are taken by
    name. Returns group, owner, rank, other, shared and jaccard; partners that
    share nothing give no row. A task compares about ``rows`` rows at a time,
    however many members an owner has.
    """
    kind = sets.schema[group].dataType.simpleString()
    found_schema = f"{group} {kind}, owner string, other string, shared long"
    columns = [group, "owner", "other", "shared"]
    best = _best(count)
    part = F.pmod(F.xxhash64("member"), F.col("slices")).alias("slice")

    def first(found: DataFrame) -> DataFrame:
        order = Window.partitionBy(group, "owner").orderBy(F.desc("shared"), "other")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    # Owners are lined up by their smallest hashed member, which similar sets tend to have in common.
    line = Window.partitionBy(group).orderBy("least", "owner")
    owners = sets.groupBy(group, "owner").agg(F.min(F.xxhash64("member")).alias("least"), F.count("*").alias("size"))
    owners = owners.select(group, "owner", "size", F.floor((F.row_number().over(line) - 1) / block).alias("block"))
    placed = sets.join(owners.drop("size"), [group, "owner"])
    blocks = owners.groupBy(group, "block").agg(F.sum("size").alias("held"))

    def within(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return best(rows, rows, key[2] == 1).assign(**{group: key[0]})[columns]

    own = placed.join(blocks.select(group, "block", F.ceil(F.col("held") / rows).alias("slices")), [group, "block"])
    near = own.select("*", part).groupBy(group, "block", "slices", "slice").applyInPandas(within, found_schema)
    near = first(near.groupBy(group, "owner", "other").agg(F.sum("shared").alias("shared"))).select(*columns)
    reached = near.groupBy(group, "owner").agg(F.when(F.count("*") == count, F.min("shared")).alias("reached"))

    index = placed.select(group, F.col("block").alias("visited"), "member").distinct()
    bounds = placed.join(index, [group, "member"]).where("block != visited").groupBy(group, "owner", "block", "visited").count()
    visits = bounds.join(reached, [group, "owner"], "left").where(F.col("count") >= F.coalesce("reached", F.lit(1)))
    meetings = (
        visits.select(group, "block", "visited").distinct()
        .join(blocks, [group, "block"])
        .join(blocks.select(group, F.col("block").alias("visited"), F.col("held").alias("host_held")), [group, "visited"])
        .select(group, "block", "visited", F.ceil((F.col("held") + F.col("host_held")) / rows).alias("slices"))
    )
    visitors = placed.join(visits.select(group, "owner", "visited"), [group, "owner"]).join(meetings, [group, "block", "visited"])
    visitors = visitors.select(group, "block", "visited", "slices", part, "owner", "member")
    hosts = placed.withColumnRenamed("block", "visited").join(meetings, [group, "visited"])
    # Both sides come from one table, so one takes other names while they meet.
    hosts = hosts.select(group, "block", "visited", "slices", part, "owner", "member").toDF(
        "host_group", "visitor", "host", "host_slices", "host_slice", "host_owner", "host_member"
    )

    def between(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        right = right.rename(columns={"host_owner": "owner", "host_member": "member"})
        return best(left, right, key[3] == 1).assign(**{group: key[0]})[columns]

    meeting = visitors.groupBy(group, "block", "visited", "slices", "slice").cogroup(
        hosts.groupBy("host_group", "visitor", "host", "host_slices", "host_slice")
    )
    far = meeting.applyInPandas(between, found_schema).groupBy(group, "owner", "other").agg(F.sum("shared").alias("shared"))
    sizes = owners.select(group, "owner", "size")
    found = first(near.unionAll(far)).join(sizes, [group, "owner"])
    found = found.join(sizes.select(group, F.col("owner").alias("other"), F.col("size").alias("other_size")), [group, "other"])
    jaccard = F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared"))
    return found.select(group, "owner", "rank", "other", "shared", jaccard.alias("jaccard"))


def suggest_members(sets: DataFrame, group: str, count: int = 10, partners: int = 20) -> DataFrame:
    """Members that an owner lacks and that the owners most like it have.

    A member scores the summed similarity of the partners that hold it. Returns
    group, owner, rank, member, score and supporters (the number of those partners).
    """
    near = top_partners(sets, group, partners).select(group, "owner", F.col("other").alias("partner"), "jaccard")
    theirs = sets.select(group, F.col("owner").alias("partner"), "member")
    scored = (
        near.join(theirs, [group, "partner"])
        .groupBy(group, "owner", "member")
        .agg(F.sum("jaccard").alias("score"), F.count("*").alias("supporters"))
        .join(sets, [group, "owner", "member"], "left_anti")
    )
    order = Window.partitionBy(group, "owner").orderBy(F.desc("score"), F.desc("supporters"), "member")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select(group, "owner", "rank", "member", "score", "supporters")


