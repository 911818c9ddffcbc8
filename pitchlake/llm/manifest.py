"""A Merkle manifest of a table of documents, and checks of copies against it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.llm.tables import sent_if_small, stored, with_running_totals

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Children of a node.
FAN_OUT = 8
# A climb ends at the root by itself, so neither its steps nor its rows need a limit.
CLIMB_LIMITS = {"spark.sql.cteRecursionLevelLimit": "-1", "spark.sql.cteRecursionRowLimit": "-1"}

# A leaf that has no siblings at all, as the only one of its group, stays as it is.
# Each step takes a folded digest from a node to its parent and adds the node's siblings as a row.
CLIMB = """
WITH RECURSIVE climb (leaf, step, node, folded, siblings) AS (
    SELECT number, 1, parent, if(parent = node, copy, sha2(concat(before, copy, after), 256)), unhex(concat(before, after))
    FROM {leaves}
    UNION ALL
    SELECT leaf, step + 1, n.parent, sha2(concat(before, folded, after), 256), unhex(concat(before, after))
    FROM climb JOIN {nodes} n ON climb.node = n.node
)
SELECT leaf, step, folded, siblings FROM climb
"""


@contextmanager
def _unlimited_climb(spark: SparkSession) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in CLIMB_LIMITS}
    for key, value in CLIMB_LIMITS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


def _with_siblings(level: DataFrame) -> DataFrame:
    """Add each node's place among its parent's children: digests ``before`` and ``after`` it, and ``parent``."""
    family = Window.partitionBy("tree", F.expr(f"place div {FAN_OUT}")).orderBy("place")

    def joined(first: int, last: int) -> Column:
        return F.array_join(F.collect_list("digest").over(family.rowsBetween(first, last)), "")

    return level.withColumns(
        {
            "before": joined(-FAN_OUT, -1),
            "after": joined(1, FAN_OUT),
            "parent": F.format_string("%s:%d:%d", "tree", F.col("height") + 1, F.expr(f"place div {FAN_OUT}")),
        }
    )


def _parents(level: DataFrame) -> DataFrame:
    """The nodes above a level that has its siblings."""
    return level.filter(f"place % {FAN_OUT} = 0").select(
        "tree",
        (F.col("height") + 1).alias("height"),
        F.expr(f"place div {FAN_OUT}").alias("place"),
        F.ceil(F.col("width") / FAN_OUT).alias("width"),
        F.col("parent").alias("node"),
        F.sha2(F.concat("digest", "after"), 256).alias("digest"),
    )


def _grown(level: DataFrame, label: str) -> tuple[list[DataFrame], DataFrame]:
    """All linked levels from ``level`` up, and the one node that remains of each tree."""
    linked, tops = [], level.filter("width = 1").select("tree", "node", "digest")
    widest = level.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        linked.append(stored(_with_siblings(level.filter("width > 1")), label))
        level = _parents(linked[-1])
        tops = tops.unionByName(level.filter("width = 1").select("tree", "node", "digest"))
        widest = -(-widest // FAN_OUT)
    return linked, tops


def check_copies(
    docs: DataFrame,
    copies: dict[str, str],
    fields: Sequence[str] = FIELDS,
    id_column: str = "doc_id",
    group_column: str = "lang",
) -> DataFrame:
    """Build the Merkle tree of ``docs`` and check a copy of every row against its root.

    ``copies`` maps a field to the column that holds it in the copy; other fields
    are taken to be the same. A leaf is the digest of a row's ``fields``. The leaves
    of a group ascend by id, and eight neighbours at a time become their parent
    until one node is left. The groups' nodes, in byte order of the group and null
    first, form a tree in the same way, and its last node is the root.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of
    the siblings from leaf to root), ``folded_root`` (the root that the copy leads
    to) and ``verified``. Levels are stored as rows that name their parent, and a
    recursive query takes every copy up to the root, one row a level. Only nodes
    above the leaves are joined, so each step moves short rows.

    Any value may be null. Rows that repeat an id follow one another by their
    digests. A table of one row has its leaf as root. An empty one gives no rows.
    Other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(
        docs[id_column].alias("doc_id"),
        # A first character keeps the null group apart from the empty one, and before it.
        F.coalesce(F.concat(F.lit("="), docs[group_column].cast("string")), F.lit("")).alias("kind"),
        leaf_digest([docs[name] for name in fields]).alias("digest"),
        leaf_digest([docs[copies.get(name, name)] for name in fields]).alias("copy"),
    )
    key = ["kind", "doc_id", "digest", "copy"]
    # Stored twice: texts are hashed once, and a second run could draw other ranges.
    ranged = stored(rows, "leaf-digests").repartitionByRange(*key).withColumn("part", F.spark_partition_id())
    ranged = stored(ranged.withColumn("one", F.lit(1)), "leaf-ranges")
    numbered = with_running_totals(ranged, "part", [F.col(c) for c in key], {"one": "number"})
    numbered = stored(numbered.select(*key, "number"), "leaves")

    kinds = numbered.groupBy("kind").agg(F.min("number").alias("first"), F.count("*").alias("width"))
    kinds = stored(kinds.withColumn("tree", F.col("first").cast("string")), "manifest-groups")
    leaves = numbered.join(sent_if_small(kinds), "kind").select(
        "tree",
        F.lit(0).alias("height"),
        (F.col("number") - F.col("first")).alias("place"),
        "width",
        F.format_string("%s:0:%d", "tree", F.col("number") - F.col("first")).alias("node"),
        "digest",
        "number",
        "copy",
    )
    levels, tops = _grown(leaves, "manifest-level")
    tops = stored(tops, "subroots")

    order = Window.orderBy(F.col("tree").cast("long"))  # one row per group, in the groups' order
    forest = tops.select(
        F.lit("top").alias("tree"),
        F.lit(0).alias("height"),
        (F.row_number().over(order) - 1).cast("long").alias("place"),
        F.count("*").over(Window.partitionBy()).alias("width"),
        "node",
        "digest",
    )
    upper, last = _grown(forest, "manifest-top")

    alone = leaves.filter("width = 1").withColumns({"before": F.lit(""), "after": F.lit(""), "parent": F.col("node")})
    started = levels[0].unionByName(alone) if levels else alone
    link = ["node", "parent", "before", "after"]
    inner = upper[0].select(*link) if upper else last.select("node", *[F.lit("").alias(c) for c in link[1:]]).limit(0)
    for level in levels[1:] + upper[1:]:
        inner = inner.unionByName(level.select(*link))
    inner = stored(inner, "manifest-nodes")
    with _unlimited_climb(spark):
        climbed = stored(spark.sql(CLIMB, leaves=started, nodes=inner), "climbs")

    proofs = climbed.groupBy("leaf").agg(
        F.max_by("folded", "step").alias("folded"),
        F.sort_array(F.collect_list(F.struct("step", "siblings"))).alias("steps"),
    )
    siblings = F.expr("lower(hex(aggregate(steps.siblings, X'', (all, some) -> concat(all, some))))")
    roots = tops.select("tree", F.col("digest").alias("subroot")).join(kinds.select("tree", "kind"), "tree")
    root = last.first()
    roots = stored(roots.withColumn("root", F.lit(root["digest"] if root else None).cast("string")), "roots")
    return (
        numbered.join(proofs, numbered["number"] == proofs["leaf"])
        .drop("leaf", "tree")
        .join(sent_if_small(roots), "kind")
        .select(
            "doc_id",
            F.col("digest").alias("leaf"),
            "subroot",
            "root",
            F.sha2(siblings, 256).alias("proof_sha256"),
            F.col("folded").alias("folded_root"),
            (F.col("folded") == F.col("root")).alias("verified"),
        )
    )
