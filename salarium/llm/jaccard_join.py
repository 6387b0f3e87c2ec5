"""Documents linked by the Jaccard similarity of their word shingles, without missing a link.

Signatures follow PartEnum. Sets that are similar enough differ in at most k
shingles, where k follows from their sizes. The space of shingle hashes is cut into
groups of two partitions, more than k partitions in all, and the subsets enumerated
of a group are its single partitions. So two similar sets agree on a whole partition,
and its content is a signature that both have. Sets are only compared within a band
of sizes, and each set gives signatures for its own band and the next.

From there:

1. Documents with equal sets count as one, however many copies there are.
2. Documents that share a signature are compared by a sketch, a bit string that
   differs in at most as many bits as the sets differ in shingles. It only ever
   rejects pairs that can't be linked.
3. The survivors form small groups, within which the sets themselves are compared.
   Only links that join two parts of a group are kept, never all pairs.

Groups of any size are cut into blocks, and every two blocks meet in one cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import ceil, exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.components import connected_components
from salarium.llm.shingles import mix, shingle_sets
from salarium.llm.tables import add_from_text, corpus_table, light_batches, small_batches, whole_groups
from salarium.plans import stage

#: The shortest sketch, in words of 64 bits.
SKETCH_WORDS = 16
#: Documents in a block of sketches, and word characters in a block of texts, on average.
BLOCK_DOCUMENTS = 2000
BLOCK_CHARACTERS = 8_000_000
#: Signature groups up to this size are recognised when several signatures give the same one.
SAME_GROUP_LIMIT = 100_000


def most_different(sizes: int | np.ndarray, percent: int) -> int | np.ndarray:
    """How many shingles two sets may differ in, given the sum of their sizes."""
    return (100 - percent) * sizes // (100 + percent)


@lru_cache(maxsize=4096)
def _band(size: int, percent: int) -> tuple[int, int]:
    """Number and largest size of the band that holds sets of a size."""
    number, low = 0, 1
    while low * 100 // percent < size:
        number, low = number + 1, low * 100 // percent + 1
    return number, low * 100 // percent


@lru_cache(maxsize=8192)
def _partitions(top: int, percent: int) -> tuple[int, int]:
    """Partitions for a band with sets up to `top`, and how many a set may leave empty.

    One more than the differences is enough for a shared partition. As many again
    as are usually empty make sure that a shared one has content.
    """
    least = max(1, top * percent * percent // 10_000)
    needed = most_different(2 * top, percent) + 1
    spare = 0
    for _ in range(5):
        total = needed + spare + (needed + spare) % 2
        usual = total * exp(-least / total)
        spare = ceil(usual + 3 * sqrt(usual))
    total = needed + spare + (needed + spare) % 2
    return total, total - needed


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of one set (distinct 64-bit hashes)."""
    out = []
    size = len(shingles)
    if not size:
        return np.empty(0, dtype=np.uint64)
    number, top = _band(size, percent)
    for band, top in ((number, top), (number + 1, (top + 1) * 100 // percent)):
        total, may_be_empty = _partitions(top, percent)
        cell = ((shingles >> np.uint64(33)) * np.uint64(total) >> np.uint64(31)).astype(np.int64)
        # Hashes are sorted, so a partition's shingles stand together.
        first = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        content = np.add.reduceat(mix(shingles ^ np.uint64(band)), first)
        used = cell[first]
        if total - len(used) > may_be_empty:  # rare: then empty partitions count too
            used, content = np.arange(total), np.bincount(used, minlength=total).astype(np.uint64)
            content[cell[first]] = np.add.reduceat(mix(shingles ^ np.uint64(band)), first)
        out.append(mix(content + np.uint64(band << 32) + used.astype(np.uint64)))
    return np.concatenate(out)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """A bit string in which each shingle flips one bit; with a bit for every shingle at least, and a power of two."""
    bits = max(64 * SKETCH_WORDS, 1 << (len(shingles) - 1).bit_length() if len(shingles) else 0)
    bit = (shingles & np.uint64(bits - 1)).astype(np.int64)
    odd = (np.bincount(bit, minlength=bits) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.uint64)


def _alike_length(group: np.ndarray, sketches: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows whose groups have equally long sketches, with these sketches: places and a matrix.

    The longer sketches of a group are folded to its shortest, which gives the shorter
    sketch of the same set.
    """
    if not len(group):
        return
    lengths = np.fromiter(map(len, sketches), dtype=np.int64, count=len(sketches))
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    shortest = np.repeat(np.minimum.reduceat(lengths, first), np.diff(np.r_[first, len(group)]))
    for length in np.unique(shortest).tolist():
        rows = np.flatnonzero(shortest == length)
        yield rows, np.stack([np.bitwise_xor.reduce(sketches[i].reshape(-1, length), axis=0) for i in rows.tolist()])


def links(
    group: np.ndarray,
    sizes: np.ndarray,
    sketches: np.ndarray,
    percent: int,
    confirm: Callable[[int, int], bool] | None = None,
) -> list[tuple[int, int]]:
    """Links between rows of the same group (sorted), as few as connect what is linked.

    Without `confirm`, a link is a pair that the sketches don't rule out.
    """
    parent = np.arange(len(group))
    found = []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    left = np.arange(len(group) - 1)
    step = 1
    while len(left := left[left + step < len(group)]):
        left = left[group[left] == group[left + step]]
        right = left + step
        low, high = np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
        near = (parent[left] != parent[right]) & (100 * low >= percent * high)
        a, b = left[near], right[near]
        apart = np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1, dtype=np.int64)
        passed = apart <= most_different(sizes[a] + sizes[b], percent)
        for x, y in zip(a[passed].tolist(), b[passed].tolist()):
            if (rx := root(x)) != (ry := root(y)) and (confirm is None or confirm(x, y)):
                parent[max(rx, ry)] = min(rx, ry)
                found.append((x, y))
        if passed.any():
            while not np.array_equal(parent, up := parent[parent]):
                parent[:] = up
        step += 1
    return found


def _features(docs: DataFrame, width: int) -> DataFrame:
    """The size of each document's set, two keys that tell sets apart, and its sketch."""

    def work(texts: list[str]) -> list[list]:
        out: list[list] = [[], [], [], []]
        for own in _sets(texts, width):
            out[0].append(len(own))
            out[1].append(_set_key(own))
            out[2].append(int(mix(own ^ np.uint64(_SECOND)).sum().view(np.int64)))
            out[3].append(sketch(own).tobytes())
        return out

    return add_from_text(docs, "text", "n_shingles long, key1 long, key2 long, sketch binary", work).drop("text")


def _set_key(shingles: np.ndarray) -> int:
    return int(mix(shingles).sum().view(np.int64))


def _signed(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows ``signature, key1`` of all sets in `docs`, made anew from the texts.

    They outweigh the texts, so they go straight to those that share them instead of
    being stored. A task gives a set's signatures once, however many copies it holds.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in light_batches(batches):
            for own in _sets([t or "" for t in batch.column(0).to_pylist()], width):
                if len(own) and (key := _set_key(own)) not in seen:
                    seen.add(key)
                    found = signatures(own, percent).view(np.int64)
                    columns = [pa.array(found), pa.array(np.full(len(found), key))]
                    yield pa.RecordBatch.from_arrays(columns, names=["signature", "key1"])

    return docs.select("text").mapInArrow(sign, "signature long, key1 long")


_SECOND = 0x5DEECE66D1234567


def _slices(texts: list[str], characters: int = 500_000) -> Iterator[list[str]]:
    """Texts in runs of about so many characters."""
    part, size = [], 0
    for t in texts:
        part.append(t)
        size += len(t)
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part


def _sets(texts: list[str], width: int) -> Iterator[np.ndarray]:
    """The shingle set of each text."""
    for part in _slices(texts):
        hashes, begins = shingle_sets(part, width)
        yield from (hashes[s:e] for s, e in zip(begins[:-1], begins[1:]))


def _in_cells(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Rows of each group dealt to cells, so that any two rows of a group meet in one.

    `blocks` has ``grp, blocks``; groups of one block have one cell.
    """
    dealt = members.join(blocks, "grp").withColumn("__own", F.expr("pmod(xxhash64(id), blocks)"))
    dealt = dealt.withColumn("__other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return dealt.withColumn(
        "cell", F.xxhash64("grp", F.least("__own", "__other"), F.greatest("__own", "__other"))
    ).drop("__own", "__other", "blocks")


def _near_by_sketch(signed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` that connect all sets which share a signature and may be linked."""

    def same_signature(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = None  # the signature whose group came in parts last
        for table in whole_groups(batches, SAME_GROUP_LIMIT):
            key, ids = table.column(0).to_numpy().view(np.uint64), table.column(1).to_numpy()
            first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            sent = np.diff(np.r_[first, len(key)])
            large = (sent >= SAME_GROUP_LIMIT) | (key[first] == cut if cut is not None else False)
            cut = key[-1] if large[-1] else None
            # Tasks with copies of a set have sent the same row.
            new = np.r_[True, (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])]
            key, ids = key[new], ids[new]
            first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            size = np.diff(np.r_[first, len(key)])
            # Signatures with the same members give the same group. Very large groups keep their signature.
            name = np.where(large, key[first], np.add.reduceat(mix(ids.view(np.uint64)), first))
            many = np.repeat((size > 1) | large, size)
            out = [np.repeat(name, size)[many].view(np.int64), ids[many]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], names=["grp", "key1"])

    dealt = signed.repartition("signature").sortWithinPartitions("signature", "key1")
    members = dealt.mapInArrow(same_signature, "grp long, key1 long").distinct()
    members = stage(members.join(sets.select("key1", "id"), "key1").drop("key1"), "signature-groups")
    blocks = members.groupBy("grp").agg(F.ceil(F.count("id") / BLOCK_DOCUMENTS).cast("long").alias("blocks"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(small_batches(batches)):
            cell, ids, sizes = (table.column(n).to_numpy() for n in ("cell", "id", "n_shingles"))
            own = [np.frombuffer(x, dtype=np.uint64) for x in table.column("sketch").to_pylist()]
            for rows, sketches in _alike_length(cell, own):
                found = links(cell[rows], sizes[rows], sketches, percent)
                a, b = rows[np.array(found, dtype=np.int64).reshape(-1, 2).T]
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    cells = _in_cells(members, blocks).join(sets.select("id", "n_shingles", "sketch"), "id")
    cells = cells.select("cell", "id", "n_shingles", "sketch").repartition("cell").sortWithinPartitions("cell")
    return cells.mapInArrow(compare, "a long, b long")


def _linked(texts: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` that connect exactly the linked sets within each group (``node, root``)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(small_batches(batches)):
            cell, ids = table.column("cell").to_numpy(), table.column("id").to_numpy()
            sets = list(_sets(table.column("text").to_pylist(), width))
            sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
            for rows, sketches in _alike_length(cell, [sketch(s) for s in sets]):

                def confirm(x: int, y: int) -> bool:
                    one, other = sets[rows[x]], sets[rows[y]]
                    both = len(np.intersect1d(one, other, assume_unique=True))
                    return 100 * both >= percent * (len(one) + len(other) - both)

                found = links(cell[rows], sizes[rows], sketches, percent, confirm)
                a, b = rows[np.array(found, dtype=np.int64).reshape(-1, 2).T]
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    members = texts.join(groups.select(F.col("node").alias("id"), F.col("root").alias("grp")), "id")
    size = groups.join(texts.select(F.col("id").alias("node"), F.length("text").alias("size")), "node")
    blocks = size.groupBy(F.col("root").alias("grp")).agg(
        F.greatest(F.ceil(F.sum("size") / BLOCK_CHARACTERS), F.lit(1)).cast("long").alias("blocks")
    )
    cells = _in_cells(members, blocks).select("cell", "id", "text")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def similar_documents(
    docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The component of each document: ``doc_id, n_shingles, component_id``, one row per row of `docs`.

    Two documents are linked when their sets of `width`-word shingles have a Jaccard
    similarity of at least `percent` / 100. `component_id` is the smallest id that a
    document reaches over links. Null, empty and wordless texts are linked with
    nothing. Rows with the same id are one document; those with a null id are linked
    with nothing and have a null component.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    features = stage(_features(docs, width), "shingle-features")
    keys = ["n_shingles", "key1", "key2"]
    worded = features.where("n_shingles > 0 AND id IS NOT NULL")
    # One document stands for all with the same set.
    same = stage(worded.groupBy(*keys).agg(F.min("id").alias("id")), "distinct-sets")
    sets = features.join(same, ["id", *keys], "left_semi").dropDuplicates(["id", *keys])
    near = connected_components(_near_by_sketch(_signed(docs, width, percent), sets, percent))
    texts = docs.join(near.select(F.col("node").alias("id")), "id", "left_semi")
    roots = connected_components(_linked(texts, near, width, percent))
    component = same.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        *keys, F.coalesce("root", "id").alias("component_id")
    )
    return (
        features.select("id", *keys)
        .join(component, keys, "left")
        .select(
            F.col("id").alias(doc_id),
            "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        )
    )


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`docs` (``doc_id, text`` and more) with one document of each component, the one with the smallest id.

    Rows that repeat an id count as copies of one document. Those without an id or
    without words stay.
    """
    found = similar_documents(docs, width, percent)
    dropped = found.where("component_id < doc_id").select("doc_id").distinct()
    repeated = stage(found.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1"), "repeated-ids")
    kept = docs.join(stage(dropped, "similar"), "doc_id", "left_anti").select(docs.columns)
    once = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return once.union(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))


def similarity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return similar_documents(corpus_table(spark, tables_dir, "documents"), width=3, percent=90)
