"""A Merkle manifest: one digest for a corpus, and for each document a proof that it belongs to it.

Every document is a leaf. The leaves of a group stand in the order of their ids, and
every 16 consecutive nodes are hashed into one until a single node is left. The
groups' nodes form another such tree, whose last node is the root.

A leaf's place in its group comes from bitmaps instead of a sort. Spark merges the
ids of each group into bitmaps of 32,768 ids, and a directory holds how many leaves
come before each bitmap. The place of an id is that count plus the bits set below
its own. Nodes then know their parent by division, so each pass gathers the digests
of up to 256 nodes in an array, keyed by their slot, and reduces two levels. The
way back down hands every node the digests beside its path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salarium.llm.tables import corpus_table
from salarium.plans import join_keys, range_buckets, running_totals, stage

FANOUT = 16
#: Nodes that one pass reduces to a single one: two levels.
SLOTS = FANOUT * FANOUT
#: Ids in a bitmap, and bitmaps whose counts are added up in one place, as powers of two.
BITMAP_BITS, DIRECTORY_BITS = 15, 24
PATH = "array<struct<before string, after string>>"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes in lower-case hexadecimal digits."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*fields: Column) -> Column:
    """The digest of a record: each field as its length in bytes, ``:`` and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _places(leaves: DataFrame) -> DataFrame:
    """Add ``place``, from 0 within ``tree`` by ``id``, to rows of ``tree, id, node, kept``.

    Rows without an id come first. Ids that repeat in a tree have no place of their own in
    a bitmap, so the rows of its bitmap are numbered by id and digest.
    """
    leaves = leaves.withColumn("chunk", F.shiftright("id", BITMAP_BITS))
    bit = F.col("id").bitwiseAND((1 << BITMAP_BITS) - 1)
    chunks = leaves.groupBy("tree", "chunk").agg(F.bitmap_construct_agg(bit).alias("bits"), F.count("node").alias("n"))
    chunks = chunks.withColumn("area", F.shiftright("chunk", DIRECTORY_BITS))

    def before(*keys: str) -> Column:
        order = Window.partitionBy(*keys).orderBy(F.col("area" if keys == ("tree",) else "chunk").asc_nulls_first())
        return F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    chunks = stage(chunks, "bitmaps")
    areas = chunks.groupBy("tree", "area").agg(F.sum("n").alias("n")).select(
        "tree", "area", before("tree").alias("earlier"), F.sum("n").over(Window.partitionBy("tree")).alias("total")
    )
    chunks = chunks.withColumn("before", before("tree", "area"))
    chunks = join_keys(chunks, areas, ["tree", "area"]).select(
        "tree",
        "chunk",
        "bits",
        "total",
        (F.col("before") + F.col("earlier")).alias("before"),
        (F.col("n") > F.bitmap_count("bits")).alias("crowded"),
    )
    found = join_keys(leaves, chunks, ["tree", "chunk"])
    whole_bytes = F.shiftright(bit, 3).cast("int")
    last = F.conv(F.hex(F.substring("bits", whole_bytes + 1, F.lit(1))), 16, 10).cast("int")
    rank = F.bitmap_count(F.substring("bits", F.lit(1), whole_bytes)) + F.bit_count(
        last.bitwiseAND(F.expr("shiftleft(1, cast(id & 7 AS int)) - 1"))
    )
    columns = ["tree", "node", "kept", "total"]
    clean = found.where("NOT crowded").select(*columns, (F.col("before") + rank).alias("place"))
    within = Window.partitionBy("tree", "chunk").orderBy(F.col("id").asc_nulls_first(), "node")
    crowded = found.where("crowded").select(*columns, (F.col("before") + F.row_number().over(within) - 1).alias("place"))
    return clean.union(crowded)


def _reduce(nodes: DataFrame) -> list[DataFrame]:
    """The passes of a tree from its leaves (``tree, place, total, node, kept``) to one node for each `tree`.

    A row of a pass holds the digests of up to 256 neighbours, those of their runs of
    16, and the one that they become.
    """
    largest = nodes.agg(F.max("total")).first()[0] or 1
    passes = []
    while True:
        slot = F.struct((F.col("place") % SLOTS).alias("slot"), "node", "kept")
        groups = nodes.groupBy("tree", F.expr(f"place div {SLOTS}").alias("parent"), "total").agg(
            F.sort_array(F.collect_list(slot)).alias("slots")
        )
        groups = groups.select("tree", "parent", "total", F.col("slots.node").alias("nodes"), F.col("slots.kept").alias("kept"))
        runs = F.transform(
            F.sequence(F.lit(0), F.expr(f"(size(nodes) - 1) div {FANOUT}")),
            lambda i: digest(F.array_join(F.slice("nodes", i * FANOUT + 1, FANOUT), "")),
        )
        groups = groups.withColumn("runs", runs)
        node = F.when(F.col("total") == 1, F.col("nodes")[0]).when(F.col("total") <= FANOUT, F.col("runs")[0])
        passes.append(stage(groups.withColumn("node", node.otherwise(digest(F.array_join("runs", "")))), "digests"))
        if largest <= SLOTS:
            return passes
        largest = -(-largest // SLOTS)
        nodes = passes[-1].select(
            "tree",
            F.col("parent").alias("place"),
            F.ceil(F.col("total") / SLOTS).cast("long").alias("total"),
            "node",
            F.lit(None).cast("boolean").alias("kept"),
        )


def _beside(digests: str, start: Column, own: Column) -> Column:
    """The digests before and after number `own` of the run that begins at `start`, each joined to one text."""
    return F.struct(
        F.array_join(F.slice(digests, start + 1, own), "").alias("before"),
        F.array_join(F.slice(digests, start + own + 2, F.lit(FANOUT - 1) - own), "").alias("after"),
    )


def _proofs(passes: list[DataFrame], top: DataFrame) -> DataFrame:
    """Every leaf with its ``path``: the digests beside it on each level, from its own upwards.

    `top` has ``tree`` and what its leaves inherit: the path above the tree's last node, and other columns.
    """
    inherited = [c for c in top.columns if c not in ("tree", "path")]
    above = top.withColumn("parent", F.lit(0).cast("long"))
    for groups in reversed(passes):
        rows = join_keys(groups, above, ["tree", "parent"])

        def leaf(node: Column, i: Column) -> Column:
            own = i % FANOUT
            run = F.when(F.col("total") > 1, F.array(_beside("nodes", i - own, own))).otherwise(F.array())
            over = F.array(_beside("runs", F.lit(0), F.floor(i / FANOUT).cast("int")))
            path = F.concat(run, F.when(F.col("total") > FANOUT, over).otherwise(F.array()), "path")
            return F.struct(i.alias("slot"), node.alias("node"), F.col("kept")[i].alias("kept"), path.alias("path"))

        rows = rows.select("tree", "parent", *inherited, F.explode(F.transform("nodes", leaf)).alias("leaf"))
        rows = rows.select("tree", (F.col("parent") * SLOTS + F.col("leaf.slot")).alias("parent"), *inherited, "leaf.*")
        above = rows.drop("slot", "node", "kept")
    return rows


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to along its path; the manifest's root only for the unchanged record."""
    return F.aggregate(path, leaf, lambda node, beside: digest(F.concat(beside["before"], node, beside["after"])))


def merkle_manifest(
    docs: DataFrame,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    group: str = "source",
    doc_id: str = "doc_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per row of `docs`: ``doc_id, leaf, path, subroot, root`` and the columns in `keep`.

    `leaf` is the digest of `fields`, `subroot` that of all documents of the `group`,
    and `root` that of all groups, in the order of their names' bytes, null first.
    `path` holds the digests beside each node from the leaf to the root, those before
    and those after it; `fold` recomputes the root from them. Rows that repeat an id in
    a group stand in the order of their digests, rows without an id before all others. An
    empty table gives no rows.
    """
    leaves = docs.select(
        F.col(group).alias("tree"),
        F.col(doc_id).cast("long").alias("id"),
        leaf_digest(*[F.col(f) for f in fields]).alias("node"),
        F.struct(F.col(doc_id).alias("doc_id"), *[F.col(k) for k in keep]).alias("kept"),
    )
    groups = _reduce(_places(stage(leaves, "leaves")))
    subroots = groups[-1].select(F.col("tree").alias("name"), "node")
    order = [F.col("name").asc_nulls_first()]
    ranked = running_totals(range_buckets(subroots, order, "bucket"), order, {"place": F.lit(1)}, "bucket")
    ranked = ranked.select(
        F.lit(0).alias("tree"), "place", F.struct("name").alias("kept"), "node"
    ).crossJoin(F.broadcast(subroots.agg(F.count("node").alias("total"))))
    over = _reduce(ranked)
    top = over[-1].select("tree", F.array().cast(PATH).alias("path"), F.col("node").alias("root"))
    top = _proofs(over, top).select("kept.*", "path", F.col("node").alias("subroot"), "root").withColumnRenamed("name", "tree")
    return _proofs(groups, top).select("kept.*", F.col("node").alias("leaf"), "path", "subroot", "root")


def manifest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proofs of all documents, checked against texts of which some have lost their capitals.

    The tampered documents, about a fifth, are those whose id has a CRC-32 divisible by five.
    """
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    fields = [F.col(f) for f in docs.columns]
    lowered = leaf_digest(*fields[:-1], F.translate("text", CAPITALS, SMALL))
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = merkle_manifest(docs.withColumn("forged", F.when(tampered, lowered)), docs.columns, keep=["forged"])
    beside = F.array_join(F.transform("path", lambda x: F.concat(x["before"], x["after"])), "")
    proved = found.select(
        "doc_id", "leaf", "subroot", "root", digest(beside).alias("proof_sha256"),
        fold(F.coalesce("forged", "leaf"), F.col("path")).alias("folded_root"),
    )
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
