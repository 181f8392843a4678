"""A manifest of a dataset: one hash tree over all rows, with a proof for each row.

Every row is a leaf. The leaves of a group (a language, say) form a tree, whose
top is the group's subroot, and the subroots form the tree of the dataset. Two
copies of a dataset are equal if their roots are; if not, equal subroots show
the groups that need no second look; and a row with its proof can be checked
against the root without any other row.

Nodes stay on the row of their first leaf. So the neighbours of a node at any
level lie a fixed number of rows away: lag and lead columns fetch them, masked
by the node's slot in its run and by the length of the run, and the row of a
run's first child hashes the parent. Windows cover blocks of neighbouring
leaves, and the tops of the blocks are the leaves of the next pass, so no task
ever holds a whole group.

Nulls have a digest of their own, different from that of an empty text. Rows
that are equal, or only share an id, are separate leaves, in the order of their
digests. An empty table has an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlearn.llm.batches import read_table
from eventlearn.llm.components import store
from eventlearn.llm.ordering import running_totals

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts, one after the other, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*fields: Column) -> Column:
    """The leaf of a row: every field with its length in bytes before it, or a dash for null."""
    texts = [field.cast("string") for field in fields]
    return digest(
        *(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)
    )


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to, given the siblings on its way."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof_digest(steps: Column) -> Column:
    """One digest of all siblings on the way to the root."""
    siblings = F.transform(steps, lambda step: F.concat(step["left"], step["right"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def climb(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Build the trees over blocks of fanout ** levels neighbouring nodes.

    `nodes` has a group, the place in it, the group's number of nodes (`total`)
    and a digest. Added are the number of the block, on its first row also its
    `top`, and the `steps` from each node to that top: per level the digests of
    the siblings to its left and right, joined.
    """
    block = Window.partitionBy("group", "block").orderBy("place")
    rows = nodes.withColumn("block", F.expr(f"place div {fanout**levels}")).withColumn("top", F.col("digest"))
    for level in range(levels):
        stride = fanout**level
        node, slot = F.expr(f"place div {stride}"), F.expr(f"place div {stride} % {fanout}")
        count = F.expr(f"(total + {stride - 1}) div {stride}")
        run_length = F.least(F.lit(fanout), count - node + slot)
        left = [F.when(slot >= i, F.lag("top", i * stride).over(block)) for i in range(fanout - 1, 0, -1)]
        right = [F.when(slot + i < run_length, F.lead("top", i * stride).over(block)) for i in range(1, fanout)]
        step = F.struct(F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))
        # Only the row of a node's first leaf has a step, and a group with one node left has none.
        rows = rows.withColumn(f"step_{level}", F.when((count > 1) & (F.col("place") % stride == 0), step))
        parent = digest(F.col("top"), F.col(f"step_{level}.right"))
        rows = rows.withColumn("top", F.when(slot == 0, F.when(count > 1, parent).otherwise(F.col("top"))))
    # The other leaves of a node take its step from that row.
    names = [f"step_{level}" for level in range(levels)]
    steps = F.array_compact(F.array(*(F.last(name, ignorenulls=True).over(block) for name in names)))
    return rows.withColumn("steps", steps).drop(*names)


def grow(nodes: DataFrame, fanout: int, levels: int) -> tuple[DataFrame, DataFrame]:
    """The nodes with their steps to the top of their group, and the top of every group."""
    size, climbed = fanout**levels, climb(nodes, fanout, levels)
    tops = store(
        climbed.where(F.col("place") % size == 0).select(
            "group",
            F.col("block").alias("place"),
            F.expr(f"(total + {size - 1}) div {size}").alias("total"),
            F.col("top").alias("digest"),
        ),
        "tops",
    )
    if tops.where("total > 1").isEmpty():
        return climbed, tops.select("group", "digest")
    above, group_tops = grow(tops, fanout, levels)
    further = store(above.select("group", F.col("place").alias("block"), F.col("steps").alias("further")), "steps")
    joined = climbed.join(further, ["group", "block"]).withColumn("steps", F.concat("steps", "further"))
    return joined.drop("further"), group_tops


def build_manifest(leaves: DataFrame, *, fanout: int = 2, levels: int = 10) -> DataFrame:
    """The leaves with the columns subroot, root and steps.

    `leaves` has the columns lang (the group), doc_id (the order in it) and
    leaf; all others are passed on. Windows hold fanout ** levels rows.
    """
    # Groups by name, null before all others.
    keyed = leaves.withColumn("group", F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))).withColumn("one", F.lit(1))
    placed = running_totals(store(keyed, "leaves"), "group", ["doc_id", "leaf"], "one")
    nodes = store(placed.drop("one", "row").withColumnRenamed("before", "place").withColumn("digest", F.col("leaf")), "nodes")
    rows, subroots = grow(nodes, fanout, levels)

    listed = subroots.select(F.lit("").alias("all"), F.col("group").alias("lang_group"), "digest", F.lit(1).alias("one"))
    ranked = running_totals(listed, "all", ["lang_group"], "one").select(
        F.col("all").alias("group"), "lang_group", F.col("before").alias("place"), "total", "digest"
    )
    langs, roots = grow(store(ranked, "subroots"), fanout, levels)
    ends = langs.join(roots.select("group", F.col("digest").alias("root")), "group").select(
        F.col("lang_group").alias("group"), F.col("digest").alias("subroot"), "root", F.col("steps").alias("last_steps")
    )
    whole = rows.join(store(ends, "roots"), "group").withColumn("steps", F.concat("steps", "last_steps"))
    return whole.select(*leaves.columns, "subroot", "root", "steps")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's leaf, roots and proof, and whether the document as found still leads to the root.

    To show that changes are found, about a seventh of the documents (by a
    checksum of the id) are checked with `n_chars` one too high.
    """
    docs = read_table(spark, tables_dir, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    found = [changed if name == "n_chars" else F.col(name) for name in FIELDS]
    leaves = docs.select("doc_id", "lang", row_digest(*map(F.col, FIELDS)).alias("leaf"), row_digest(*found).alias("found"))
    manifest = build_manifest(leaves).withColumn("folded_root", fold(F.col("found"), F.col("steps")))
    return manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("steps")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
