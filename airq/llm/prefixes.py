"""Prefix trie of conversations: what they share from their first turn on.

Each conversation is a row of turn ids, eight columns wide, and ROLLUP over those columns groups
it under all its prefixes at once. A longer conversation goes on in further rows, each keyed by the
trie node that the row before it reached, so its length has no limit and no row grows with it.

A node is named by its smallest member. That conversation has the smallest id below the node too,
down to its own end, so every conversation owns one stretch of nodes (or none). Totals over a
subtree are therefore sums over its members of what they own, which a second ROLLUP gives.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airq.llm.texts import map_rows, written

WIDTH = 8  # turns in a row
ID_BYTES = 20  # 16 of digest, 4 with the length of the text
TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]
ROWS = "conv_id long, start int, node binary, reach int, " + ", ".join(f"{t} binary" for t in TURNS)
CHUNK_BITS = 16  # ids that end at a node are joined in chunks of at most 65,536


def _digest(value: Column) -> Column:
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def turn_id(role: str, text: str) -> Column:
    """Equal for equal role and text, NULL counting as empty; ends with the text's length in bytes."""
    role, text = (F.coalesce(F.col(c).cast("binary"), F.lit(b"")) for c in (role, text))
    size = F.unhex(F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    return F.concat(_digest(F.concat(F.octet_length(role).cast("string").cast("binary"), F.lit(b":"), role, text)), size)


def _rows(batches):
    """Rows of ``WIDTH`` turns from turn ids in the order of their conversations. ``node`` is the
    one that a row starts from, at depth ``start``; ``reach`` is one more than the depth the row
    ends at if the conversation goes on."""
    out = {name: [] for name in ["conv_id", "start", "node", "reach", *TURNS]}
    current, held, start, node = None, [], 0, b""

    def put(more: int) -> None:
        values = [current, start, node, start + len(held) + more, *held, *[None] * (WIDTH - len(held))]
        for name, value in zip(out, values):
            out[name].append(value)

    for batch in batches:
        for conv, turn in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if conv != current:
                if current is not None:
                    put(0)
                current, held, start, node = conv, [], 0, b""
            if turn is None:
                continue
            if len(held) == WIDTH:
                put(1)
                held, start, node = [], start + WIDTH, sha256(node + b"".join(held)).digest()[:16]
            held.append(turn)
        yield out
        for values in out.values():
            values.clear()
    if current is not None:
        put(0)
        yield out


def _path() -> Column:
    """The node that a row starts from and its turns, as bytes."""
    return F.concat("node", *(F.coalesce(F.col(t), F.lit(b"")) for t in TURNS))


def _reached(path: Column, turns: Column) -> Column:
    return F.when(turns == 0, F.col("node")).otherwise(_digest(path))


def _nodes(rows: DataFrame, *totals: str) -> DataFrame:
    """key, parent, depth, last_bytes and ``totals`` of every node that ``rows`` pass."""
    held = " + ".join(f"INT({t} IS NOT NULL)" for t in TURNS)
    grouped = rows.sparkSession.sql(
        f"""SELECT start, node, {", ".join(TURNS)}, {held} AS turns, {", ".join(totals)}
            FROM {{rows}} GROUP BY start, node, ROLLUP ({", ".join(TURNS)})
            HAVING {held} = {WIDTH} - bit_count(grouping_id()) AND ({held} > 0 OR start = 0)""",
        rows=rows,
    )
    names = [total.split(" AS ")[1] for total in totals]
    path, turns = F.col("path"), F.col("turns")
    size = F.conv(F.hex(F.substring(path, -4, 4)), 16, 10).cast("long")
    above = F.expr(f"substring(path, 1, length(path) - {ID_BYTES})")
    return grouped.withColumn("path", _path()).select(
        _reached(path, turns).alias("key"),
        F.when(turns > 0, _reached(above, turns - 1)).alias("parent"),
        (F.col("start") + turns).cast("long").alias("depth"),
        F.when(turns > 0, size).otherwise(0).alias("last_bytes"),
        *names,
    )


def _hashed(batches):
    """One digest per key from its chunks of text in order, of which one at a time is held."""
    key, digest = None, None
    for batch in batches:
        out = {"key": [], "ends_sha256": []}
        for at, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if at != key:
                if key is not None:
                    out["key"].append(key)
                    out["ends_sha256"].append(digest.hexdigest())
                key, digest = at, sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield out
    if key is not None:
        yield {"key": [key], "ends_sha256": [digest.hexdigest()]}


def _ends(rows: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at each node. Chunks are joined wherever
    they lie, so the one task that hashes a node reads few rows, however many end there."""
    turns = sum(F.col(t).isNotNull().cast("int") for t in TURNS)
    ends = rows.where(F.col("reach") == F.col("start") + turns).select("conv_id", _reached(_path(), turns).alias("key"))
    chunks = ends.groupBy("key", F.shiftright("conv_id", CHUNK_BITS).alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    ordered = chunks.repartition("key").sortWithinPartitions("key", "chunk").select("key", "ids")
    return map_rows(ordered, _hashed, "key binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one at the root included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may add the conv_id of others that
    have no turns. Columns: conv_id, the smallest member (conversation that starts so); depth, the
    number of turns; parent_conv_id, NULL at the root; n_convs, members; n_children; n_leaves, nodes
    of the subtree without children; saved_tokens, what the subtree need not repeat: for each of
    its nodes the bytes of the last text for every member but one; ends_sha256, a digest of
    the ids of the members that end here, ascending and joined by commas.

    Turns are taken in the order of ``turn``, NULL first, and those with the same number in a fixed
    order that follows from their content; repeated rows are repeated turns. NULL role or text
    count as empty. Rows without conv_id belong to no conversation. No conversations, no nodes.
    """
    ids = turns.select("conv_id", "turn", turn_id("role", "text").alias("id"))
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id", F.lit(None), F.lit(None)).distinct())
    ordered = ids.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "id")
    rows = written(map_rows(ordered.select(F.col("conv_id").cast("long"), "id"), _rows, ROWS), "trie-rows")

    members = ["min(conv_id) AS conv_id", "count(*) AS n_convs"]
    spared = (F.col("n_convs") - 1) * F.col("last_bytes")
    owned = _nodes(rows, *members, "max(reach) AS reach").groupBy("conv_id").agg(
        F.sum(spared).alias("own_saved"), F.count_if(F.col("reach") == F.col("depth")).alias("own_leaves")
    )
    sums = ["sum(own_leaves) AS n_leaves", "sum(own_saved) AS members_saved"]
    nodes = written(_nodes(rows.join(owned, "conv_id", "left"), *members, *sums), "trie-nodes")

    # What a node's smallest member owns above the node isn't part of the subtree.
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    saved = F.col("members_saved") - F.coalesce(F.sum(spared).over(above), F.lit(0))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # Adaptive execution splits the many children of one parent in the last join.
    return (
        nodes.withColumn("saved_tokens", saved)
        .join(children, "key", "left").join(_ends(rows), "key", "left").join(parents, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"),
        )
    )
