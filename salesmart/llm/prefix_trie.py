"""A trie of conversations that start alike, built as a burst trie.

Each conversation is a string of turns. Spark tasks hold containers: the remaining turns of all
conversations below one trie head. At first there is one container below the root; every container
that is too large bursts into one per next turn, and its head becomes a node of the trie. The
containers that remain are each sorted and swept once, which gives all nodes below their heads.
Only heads reach the Spark driver; the size limit keeps their number in proportion to the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from salesmart.llm.rows import stored

ROOT = b""
LEVELS = 4  # depths that one pass over the conversations bursts
NODE = """node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long,
          n_leaves long, saved long"""


@F.pandas_udf(ArrayType(BinaryType()))
def _prefix_keys(turns: pd.Series) -> pd.Series:
    """For the turn ids of a conversation: a key of its first turn, of its first two turns, and so on."""
    found = []
    for ids in turns:
        key, keys = ROOT, []
        for one in ids:
            key = hashlib.md5(key + one).digest()
            keys.append(key)
        found.append(keys)
    return pd.Series(found, dtype=object)


def _paths(turns: DataFrame, members: DataFrame, id: str, turn: str, role: str, text: str, cost: Column) -> DataFrame:
    """One row per conversation: conv, keys and costs of its prefixes, and its last node."""
    said_by, said = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    turn_id = F.unhex(F.md5(F.concat(F.length(said_by), F.lit(":"), said_by, said)))
    rows = turns.select(F.col(id).cast("long").alias("conv"), F.struct(
        F.col(turn).alias("at"), turn_id.alias("id"), F.coalesce(cost, F.lit(0)).cast("long").alias("cost")).alias("turn"))
    rows = rows.unionByName(members.select(F.col(id).cast("long").alias("conv")), allowMissingColumns=True)
    whole = (rows.where("conv is not null").groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .select("conv", _prefix_keys(F.col("turns.id")).alias("keys"), F.col("turns.cost").alias("costs")))
    return whole.withColumn("node", F.when(F.size("keys") > 0, F.element_at("keys", -1)).otherwise(F.lit(ROOT)))


def _burst(rows: DataFrame, limit: int) -> dict[bytes, dict]:
    """Every head: a prefix that more than ``limit`` different conversations share; always the root."""
    spark = rows.sparkSession
    heads, depth, last = {ROOT: {"parent": None, "depth": 0, "cost": 0}}, 0, [ROOT]
    while last:
        inside = rows.where(F.size("keys") > depth)
        if depth:
            large = spark.createDataFrame([(bytearray(k),) for k in last], "head binary")
            inside = inside.join(F.broadcast(large), F.col("keys")[depth - 1] == F.col("head"), "left_semi")
        steps = F.transform(F.slice("keys", depth + 1, LEVELS), lambda key, i: F.struct(
            (i + depth + 1).alias("depth"), key.alias("key"), F.col("costs")[i + depth].alias("cost"),
            F.when(i + depth > 0, F.get("keys", i + depth - 1)).otherwise(F.lit(ROOT)).alias("parent")))
        found = (inside.select(F.explode(steps).alias("s")).groupBy("s").count().where(F.col("count") > limit)
                 .select("s.*").collect())
        heads |= {bytes(r["key"]): {"parent": bytes(r["parent"]), "depth": r["depth"], "cost": r["cost"]} for r in found}
        depth += LEVELS
        last = [bytes(r["key"]) for r in found if r["depth"] == depth]
    return heads


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of containers whose conversations arrive in order, one container at a time."""
    names = [column.split()[0] for column in NODE.split(",")]
    nodes, above, before, stack = [], [], [], []

    def finished() -> pd.DataFrame:
        for node, top in zip(reversed(nodes), reversed(above)):  # children come after their parents
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved"] += (node["n_convs"] - 1) * node["cost"]
            if top is not None:
                top["conv_id"] = min(top["conv_id"], node["conv_id"])
                top["n_children"] += 1
                for name in ("n_convs", "n_leaves", "saved"):
                    top[name] += node[name]
        for node, top in zip(nodes, above):
            node["parent_conv_id"] = top and top["conv_id"]
        return pd.DataFrame(nodes, columns=names).astype({"parent_conv_id": "Int64"})

    for batch in batches:
        for head, depth, keys, costs, n, conv in batch.itertuples(index=False):
            shared = next((i for i, (a, b) in enumerate(zip(before, keys)) if a != b), min(len(before), len(keys)))
            if not shared and nodes:
                yield finished()
                nodes, above = [], []
            del stack[shared:]
            for i in range(shared, len(keys)):
                top = stack[-1] if stack else None
                stack.append({"node": keys[i], "parent": top["node"] if top else head, "conv_id": conv, "depth": depth + i + 1,
                              "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved": 0, "cost": costs[i]})
                nodes.append(stack[-1])
                above.append(top)
            stack[-1]["n_convs"] += n
            stack[-1]["conv_id"] = min(stack[-1]["conv_id"], conv)
            before = keys
    if nodes:
        yield finished()


def _head_nodes(heads: dict[bytes, dict], below: list, ended: list) -> list[tuple]:
    """The heads as nodes, from sums over the containers right below each and conversations that end there."""
    for head in heads.values():
        head |= {"conv_id": None, "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved": 0}

    def add(head: dict, part: dict) -> None:
        head["conv_id"] = part["conv_id"] if head["conv_id"] is None else min(head["conv_id"], part["conv_id"])
        for name in ("n_convs", "n_children", "n_leaves", "saved"):
            head[name] += part.get(name, 0)

    for row in [*below, *ended]:
        add(heads[bytes(row["head"])], row.asDict())
    for head in sorted(heads.values(), key=lambda h: -h["depth"]):
        head["n_leaves"] = head["n_leaves"] or 1
        head["saved"] += (head["n_convs"] - 1) * head["cost"]
        if head["parent"] is not None:
            add(heads[head["parent"]], head | {"n_children": 1})
    return [(bytearray(key), None if h["parent"] is None else bytearray(h["parent"]), h["conv_id"], h["depth"],
             None if h["parent"] is None else heads[h["parent"]]["conv_id"], h["n_convs"], h["n_children"], h["n_leaves"],
             h["saved"]) for key, h in heads.items()]


def prefix_trie(turns: DataFrame, *, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                cost: Column | None = None, conversations: DataFrame | None = None,
                container_size: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The prefixes that conversations share: (nodes, ends).

    ``nodes`` has one row per different sequence of first turns, from the root without turns: node and
    parent (keys), depth, conv_id (its smallest member), parent_conv_id, n_convs (members), n_children,
    n_leaves (childless nodes in its subtree, itself included) and saved: over its subtree, what is saved
    when the members of each node share its last turn instead of repeating it. A turn costs ``cost``, by
    default the characters of its text. ``ends`` has conv_id and node of every conversation.

    Turns are equal if role and text are; a null role or text counts as empty. They are ordered by
    ``turn``, nulls first, and repeated positions by a digest of the turn. Conversations listed in
    ``conversations`` count even without turns; rows without a conversation id are left out. No
    conversations give no nodes. ``container_size`` is the number of different conversations that
    one container may hold; by default a quarter of an even share per shuffle partition.
    """
    spark = turns.sparkSession
    members = turns if conversations is None else conversations
    paths = stored(_paths(turns, members.where("false") if conversations is None else members, id, turn, role, text,
                          F.length(text) if cost is None else cost))
    ends = paths.select(F.col("conv").alias("conv_id"), "node")
    rows = stored(paths.groupBy("node").agg(F.count("*").alias("n"), F.min("conv").alias("conv"),
                                            F.first("keys").alias("keys"), F.first("costs").alias("costs")).drop("node"))
    total = rows.count()
    if not total:
        return spark.createDataFrame([], NODE), ends
    heads = _burst(rows, container_size or max(1, total // (4 * int(spark.conf.get("spark.sql.shuffle.partitions")))))
    shared = spark.sparkContext.broadcast(set(heads))

    @F.pandas_udf("int")
    def head_depth(keys: pd.Series) -> pd.Series:
        known = shared.value
        return pd.Series([next((i for i, k in enumerate(ks) if k not in known), len(ks)) for ks in keys], dtype="int32")

    rest = F.lit(1_000_000_000)
    dealt = rows.withColumn("depth", head_depth("keys")).select(
        F.when(F.col("depth") > 0, F.get("keys", F.col("depth") - 1)).otherwise(F.lit(ROOT)).alias("head"), "depth",
        F.slice("keys", F.col("depth") + 1, rest).alias("keys"), F.slice("costs", F.col("depth") + 1, rest).alias("costs"),
        "n", "conv")
    dealt = stored(dealt)
    contained = dealt.where(F.size("keys") > 0).repartition(F.col("keys")[0]).sortWithinPartitions("keys")
    swept = stored(contained.mapInPandas(_sweep, NODE))
    # Nodes without a parent in their container hang below a head.
    below = swept.where("parent_conv_id is null").groupBy(F.col("parent").alias("head")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.count("*").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")).collect()
    ended = dealt.where(F.size("keys") == 0).groupBy("head").agg(
        F.min("conv").alias("conv_id"), F.sum("n").alias("n_convs")).collect()
    top = spark.createDataFrame(_head_nodes(heads, below, ended), NODE)
    over = top.select(F.col("node").alias("head"), F.col("conv_id").alias("head_conv"))
    hung = swept.join(F.broadcast(over), F.col("parent") == F.col("head"), "left")
    hung = hung.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "head_conv")).select(top.columns)
    return hung.unionByName(top), ends
