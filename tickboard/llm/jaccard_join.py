"""Exact Jaccard join of documents on their word shingles, as a metric-space join.

The Jaccard distance of shingle sets is a metric, so pivots can part a set of
documents into Voronoi regions: each document lives in the region of its nearest
pivot, and by the triangle inequality two linked documents meet in one region
when boundary documents, those at most twice the link distance farther from a
pivot than from their own, are copied into its region as well. Regions that are
still large are parted again by pivots of their own; small ones are joined in
one task. Documents within link distance of a pivot are linked to it at once, and
a region that holds nothing else is finished, however large.

Unrelated texts all lie at distances close to 1, where pivots tell nothing
apart. Sets with too many shingles that no other set has are therefore left out
first, which are most. The first parting then relates the rest in two exact ways,
and sets that are related in both, directly or through others, form the first regions. Linked
sets share one of their rarest shingles. And when shingles are dealt by hash into
one more block than two linked sets can have differing shingles, the sets are
equal in at least one block. Most documents are in no region. At high similarity blocks are
large, and few sets agree in one by chance, so there blocks of all sets are enough.

Equal sets are one node of the graph, so copies cost nothing beyond their row.

Defined results: documents without words have no shingles and are linked with
nothing; one with fewer words than a shingle has its whole sequence as its only
shingle; repeated rows are copies of each other. Shingles are compared as 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickboard.llm.components import components
from tickboard.llm.other_columns import keeping_other_columns
from tickboard.llm.rare_prefixes import SetsOfChunk, member_counts, rarest_members
from tickboard.llm.staging import broadcast_if_small, staged, staged_alone
from tickboard.llm.word_hashes import byte_table, hashed_words, mixed, ranges, shingles, sorted_within, text_chunks

WORDS = byte_table("spaced")

# What one task joins at once.
REGION_ROWS = 2000
REGION_SHINGLES = 1_000_000
# Shingles that are looked at together where sets need not meet; several numbers are held for each.
PART_SHINGLES = 200_000
# From this similarity on, blocks are large enough to relate few sets by themselves, and rarity isn't looked at.
BLOCKS_FROM = 90
# Regions of up to so many tasks are joined block by block; larger ones are parted by pivots.
MOST_BLOCKS = 4
MOST_PIVOTS = 16
# Parting is worth it if it copies sets to no more than so many regions on average, and the largest has at most so many of them.
MOST_COPIES = 2
LARGEST_SHARE = 0.7

# Set sizes are classed so that linked sets share a class or have neighbouring ones.
CLASS_BOUNDS = [1]
while CLASS_BOUNDS[-1] < 1 << 40:
    CLASS_BOUNDS.append(max(CLASS_BOUNDS[-1] + 1, CLASS_BOUNDS[-1] * 7 // 5))
CLASS_BOUNDS = np.array(CLASS_BOUNDS)


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text of a chunk, ascending, and where each text's begin."""
    found, at = shingles(*hashed_words(raw, offsets, WORDS), width)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = sorted_within(row, found)
    found, row = found[order], row[order]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[fresh], np.searchsorted(row[fresh], np.arange(len(at)))


def set_names(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of each set; equal sets have equal ones."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values), dtype=np.uint64)])
    return mixed(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(np.uint64)).view(np.int64)


def size_classes(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Sets that have members, each with its size class, and again with the class below if a set linked to it may be there."""
    own = np.searchsorted(CLASS_BOUNDS, sizes, side="right") - 1
    full = np.flatnonzero(sizes)
    reaching = full[(own[full] > 0) & (percent * sizes[full] <= 100 * (CLASS_BOUNDS[own[full]] - 1))]
    return np.concatenate([full, reaching]), np.concatenate([own[full], own[reaching] - 1])


def block_signatures(values: np.ndarray, at: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys, and the sets they belong to, such that sets linked at ``percent`` share at least one key.

    A set of a size class has a key for each block of its shingles. Two sets may also agree
    only in a block that is empty in both; sets with an empty block therefore have keys for
    their lowest shingles as well, of which linked sets share one.
    """
    sizes = np.diff(at)
    sets, classes = size_classes(sizes, percent)
    n_blocks = (100 - percent) * (CLASS_BOUNDS[classes + 1] - 1) // percent + 1
    first_block = np.cumsum(n_blocks) - n_blocks
    member, place = ranges(at[sets], sizes[sets])
    shingle = values[place]
    block = first_block[member] + ((shingle >> np.uint64(32)) % n_blocks[member].astype(np.uint64)).astype(np.int64)
    sums = np.zeros(int(n_blocks.sum()), np.uint64)
    np.add.at(sums, block, mixed(shingle))
    filled = np.bincount(block, minlength=len(sums)) > 0
    owner, number = ranges(np.zeros(len(sets), np.int64), n_blocks)
    keys = mixed(sums + mixed((classes[owner] << 40 | number).astype(np.uint64)))[filled]

    sparse = np.unique(owner[~filled])
    length = sizes[sets[sparse]] - -(-percent * sizes[sets[sparse]] // 100) + 1
    low, low_place = ranges(at[sets[sparse]], length)
    low_keys = mixed(values[low_place] ^ mixed(~classes[sparse][low].astype(np.uint64)))
    return np.concatenate([keys, low_keys]), np.concatenate([sets[owner[filled]], sets[sparse][low]])


def shared_keys(keys: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
    """Rows (signature, node). A key that many nodes have is sent on once, with links among those nodes."""
    order = np.lexsort((node, keys))
    keys, node = keys[order], node[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    lead = node[np.flatnonzero(first)][np.cumsum(first) - 1]
    pairs = np.unique(np.stack([lead, node], axis=1)[lead != node], axis=0)
    pair_keys = mixed(mixed(pairs[:, 0].view(np.uint64).copy()) + pairs[:, 1].view(np.uint64))
    signatures = np.concatenate([keys[first], pair_keys, pair_keys]).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(signatures), pa.array(np.concatenate([node[first], pairs[:, 0], pairs[:, 1]]))], names=["signature", "node"])


def prefix_rows(sets_of_chunk: SetsOfChunk, counts: np.ndarray, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (signature, node) of the sets in texts; linked sets share a signature, made of a rare member and a size class."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, raw, offsets in text_chunks(batch.column("text")):
                values, at = sets_of_chunk(raw, offsets)
                sets, classes = size_classes(np.diff(at), percent)
                members, entry = rarest_members(values, at, sets, counts, percent)
                yield shared_keys(members ^ mixed(classes.astype(np.uint64))[entry], set_names(values, at)[sets[entry]])

    return search


def block_rows(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (signature, node) of the shingle sets of texts; linked sets share a signature, made of a whole block of shingles."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, raw, offsets in text_chunks(batch.column("text")):
                values, at = shingle_sets(raw, offsets, width)
                keys, owner = block_signatures(values, at, percent)
                yield shared_keys(keys, set_names(values, at)[owner])

    return search


def joined_by_signature(signatures: DataFrame) -> DataFrame:
    """(related, region) for the nodes of ``signatures`` (signature, node) that share one with another node, directly or through others."""
    lowest = signatures.select("node", F.expr("min(node) over (partition by signature)").alias("low"))
    return components(lowest.select(F.col("node").alias("a"), F.col("low").alias("b")).where("a != b")).toDF("related", "region")


def set_rows(width: int, columns: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows with ``columns``, then the size and the shingles of each text."""
    names = [c.split()[0] for c in columns.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, offsets in text_chunks(batch.column("text")):
                values, at = shingle_sets(raw, offsets, width)
                own = [batch.column(c).slice(row, len(offsets) - 1) for c in names]
                sets = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(at) - 1, [None, pa.py_buffer((at * 8).astype(np.int64)), pa.py_buffer(values)]
                )
                yield pa.RecordBatch.from_arrays([*own, pa.array(np.diff(at)), sets.cast(pa.binary())], names=[*names, "size", "shingles"])

    return read


def linked(a_size: np.ndarray, b_size: np.ndarray, both: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes, with ``both`` common members, are at least ``percent`` similar."""
    return 100 * both >= percent * (a_size + b_size - both)


def group_leads(values: np.ndarray, at: np.ndarray, percent: int) -> np.ndarray:
    """For each set, one set of its component, the same for all of it, by links among the given sets alone."""
    n = len(at) - 1
    sizes = np.diff(at)
    _, code, times = np.unique(values, return_inverse=True, return_counts=True)
    # Shingles that no other set has count by the sizes only, and needn't be held.
    held = times[code] > 1
    row, code = np.repeat(np.arange(n, dtype=np.int32), sizes)[held], code[held].astype(np.int32)
    at = np.searchsorted(row, np.arange(n + 1))
    del held, times
    alive = np.ones(n, bool)
    while True:
        # A set with too many shingles that no other set has can't be linked.
        shared = np.bincount(code[alive[row]], minlength=code.max(initial=-1) + 1)[code] > 1
        common = np.bincount(row[shared & alive[row]], minlength=n)
        able = alive & (100 * common >= percent * sizes) & (common > 0)
        if (able == alive).all():
            break
        alive = able
    order = np.argsort(code, kind="stable")
    order = order[alive[row[order]]]
    begin = np.searchsorted(code[order], np.arange(code.max(initial=-1) + 2))
    lead, waiting = np.arange(n), alive.copy()
    for seed in np.flatnonzero(alive):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        reached = [seed]
        while reached and waiting.any():
            x = reached.pop()
            own = code[at[x] : at[x + 1]]
            _, place = ranges(begin[own], begin[own + 1] - begin[own])
            both = np.bincount(row[order[place]], minlength=n)
            near = np.flatnonzero(waiting & linked(sizes[x], sizes, both, percent))
            waiting[near] = False
            lead[near] = seed
            reached.extend(near)
    return lead


def sets_of(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes, concatenated shingles and where each node's begin, of rows (node, size, shingles)."""
    column = table["shingles"]
    parts = []
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        _, offsets, data = chunk.buffers()
        if len(chunk) and data is not None:
            at = np.frombuffer(offsets, np.int32)[chunk.offset : chunk.offset + len(chunk) + 1]
            parts.append(np.frombuffer(data, np.uint8)[at[0] : at[-1]].view(np.uint64))
    values = parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, np.uint64), *parts])
    return table["node"].to_numpy(), values, np.concatenate([[0], np.cumsum(table["size"].to_numpy())]).astype(np.int64)


def small_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (size, shingles, ...) in pieces of about ``PART_SHINGLES`` shingles."""
    for batch in batches:
        filled = np.cumsum(batch["size"].to_numpy()) // PART_SHINGLES
        starts = np.flatnonzero(np.diff(filled, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            yield batch.slice(start, end - start)


def agreeing_in_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """``sets`` (region, node, size, shingles, ...) in smaller regions: of sets that agree in a block with another of their region.

    Sets that agree with none are left out.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(batches):
            nodes, values, at = sets_of(part)
            keys, owner = block_signatures(values, at, percent)
            yield shared_keys(mixed(keys ^ part["region"].to_numpy().view(np.uint64)[owner]), nodes[owner])

    signatures = sets.select("region", "node", "size", "shingles").mapInArrow(search, "signature long, node long")
    regions = staged_alone(sets.sparkSession, lambda: joined_by_signature(signatures), "block-regions")
    return sets.drop("region").join(broadcast_if_small(regions), F.col("node") == F.col("related")).select(*sets.columns)


def _join_region(percent: int) -> Callable[[pa.Table], pa.Table]:
    def join(table: pa.Table) -> pa.Table:
        nodes, values, at = sets_of(table)
        lead = nodes[group_leads(values, at, percent)]
        return pa.table({"a": nodes[lead != nodes], "b": lead[lead != nodes]})

    return join


def _part_region(percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Gives each set the region of its nearest pivot and, if it is close to the boundary, those of earlier pivots."""

    def part(rows: pa.Table, pivots: pa.Table) -> pa.Table:
        nodes, values, at = sets_of(rows)
        pivots = pivots.rename_columns([c.removeprefix("pivot_") for c in pivots.column_names])
        pivot_nodes, pivot_values, pivot_at = sets_of(pivots.sort_by("node"))
        sizes = np.diff(at)
        both = np.zeros((len(nodes), len(pivot_nodes)), np.int64)
        for p in range(len(pivot_nodes)):
            own = pivot_values[pivot_at[p] : pivot_at[p + 1]]
            held = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
            both[:, p] = np.diff(np.concatenate([[0], np.cumsum(held)])[at])
        distance = 1 - both / (sizes[:, None] + np.diff(pivot_at) - both)
        home = distance.argmin(axis=1)
        window = distance.min(axis=1) + 2 * (1 - percent / 100) + 1e-9
        earlier = np.arange(len(pivot_nodes)) < home[:, None]
        copied = (distance <= window[:, None]) & earlier
        copied[np.arange(len(nodes)), home] = True
        near = linked(sizes[:, None], np.diff(pivot_at), both, percent)
        region = rows["region"].to_numpy().view(np.uint64)
        cells = mixed(mixed(region)[:, None] + pivot_nodes.view(np.uint64)).view(np.int64)
        common = np.bitwise_or.reduce(near[:, :63] * (1 << np.arange(len(pivot_nodes))[:63]), axis=1)

        def listed(chosen: np.ndarray, values: np.ndarray) -> pa.Array:
            begin = np.concatenate([[0], np.cumsum(chosen.sum(axis=1))]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(begin), pa.array(np.broadcast_to(values, chosen.shape)[chosen]))

        return rows.select(["region", "node", "size", "shingles"]).append_column("cells", listed(copied, cells)).append_column(
            "links", listed(near, pivot_nodes)
        ).append_column("near", pa.array(common))

    return part


def region_loads(sets: DataFrame) -> DataFrame:
    """Per region, its number of ``sets``, the ``first`` of them, and ``tasks``, how many tasks they would fill."""
    n = F.count(F.lit(1))
    tasks = F.ceil(F.greatest(n / REGION_ROWS, F.sum("size") / REGION_SHINGLES)).cast("int")
    return sets.groupBy(F.col("region").alias("region_of")).agg(n.alias("sets"), F.min("node").alias("first"), tasks.alias("tasks"))


def owned_keys(keys: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
    """Rows (key, owner). A key that several sets have is sent on as two rows, whatever their number."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    lone = np.diff(first, append=len(keys)) == 1
    several = keys[first[~lone]]
    owner = np.concatenate([owners[first[lone]], np.zeros(len(several), np.int64), np.ones(len(several), np.int64)])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([keys[first[lone]], several, several]).view(np.int64)), pa.array(owner)], names=["key", "owner"])


def lone_keys(owned: DataFrame) -> DataFrame:
    """(owner, lone): how many keys of ``owned`` (key, owner) only this owner has; without owners that have none."""
    # Keys are dealt out as they are: hardly any comes twice from one task.
    held = owned.repartition("key").groupBy("key").agg(F.min("owner").alias("owner"), F.max("owner").alias("last"))
    return held.where("owner = last").groupBy("owner").agg(F.count(F.lit(1)).alias("lone"))


def linkable(sets: DataFrame, percent: int) -> DataFrame:
    """``sets`` without some that can't be linked in their region, because too many of their shingles stand in no other set.

    Every other shingle, by its hash, is looked at; if too many of these are alone, so are too many of all.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(batches):
            nodes, values, at = sets_of(part)
            looked_at = values & np.uint64(1) == 0
            row = np.repeat(np.arange(len(nodes)), np.diff(at))[looked_at]
            yield owned_keys(mixed(values[looked_at] ^ mixed(part["region"].to_numpy().view(np.uint64))[row]), nodes[row])

    lone = lone_keys(sets.mapInArrow(members, "key long, owner long"))
    common = F.col("size") - F.coalesce("lone", F.lit(0))
    return sets.join(lone, F.col("node") == F.col("owner"), "left").where(100 * common >= percent * F.col("size")).select(*sets.columns)


def linkable_nodes(docs: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """The nodes of ``rows`` (node, n_shingles, ...), the sets of ``docs`` (text), without most of those that are linked with no other.

    Two sets can't be linked if one has too many shingles for itself. One and a half times as many
    as it may have are looked at, by their hash, so most sets that have nearly all for themselves go.
    """
    looked_at = np.uint64((1 << 16) * 3 * (100 - percent) // 200)

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, raw, offsets in text_chunks(batch.column("text")):
                values, at = shingle_sets(raw, offsets, width)
                # Equal sets are one owner.
                nodes, first = np.unique(set_names(values, at), return_index=True)
                row, place = ranges(at[first], np.diff(at)[first])
                chosen = values[place] & np.uint64(0xFFFF) < looked_at
                yield owned_keys(values[place[chosen]], nodes[row[chosen]])

    lone = lone_keys(docs.select("text").mapInArrow(members, "key long, owner long"))
    common = F.col("n_shingles") - F.coalesce("lone", F.lit(0))
    nodes = rows.where("n_shingles > 0").select("node", "n_shingles").distinct()
    return nodes.join(lone, F.col("node") == F.col("owner"), "left").where(100 * common >= percent * F.col("n_shingles")).select("node")


def block_pairs(sized: DataFrame) -> DataFrame:
    """``sized`` with a region of its own for every two blocks of a region's sets; a lone block stays one."""
    block = F.pmod(F.xxhash64("node"), F.col("tasks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("tasks").cast("long") - 1), lambda x: (x != block) | (F.col("tasks") == 1))
    met = sized.select("*", block.alias("block"), F.explode(others).alias("other"))
    region = F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other"))
    return met.withColumn("region", region).drop("block", "other", "sets", "first", "tasks")


def joined_blocks(sized: DataFrame, percent: int) -> DataFrame:
    """Links within the regions of ``sized``."""
    return block_pairs(sized).groupBy("region").applyInArrow(_join_region(percent), "a long, b long")


def with_loads(sets: DataFrame) -> DataFrame:
    loads = staged(region_loads(sets), "region-loads")
    return sets.join(loads, F.col("region") == F.col("region_of")).drop("region_of")


def region_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the components of every region of ``sets`` (region, node, size, shingles)."""
    names = sets.columns
    sized = with_loads(sets)
    links = joined_blocks(sized.where(F.col("tasks") <= MOST_BLOCKS), percent)
    large = sized.where(F.col("tasks") > MOST_BLOCKS).select(*names)
    if not large.isEmpty():
        large = staged(linkable(large, percent), "regions")
    while not large.isEmpty():
        sized = with_loads(large)
        links = links.unionAll(joined_blocks(sized.where(F.col("tasks") <= MOST_BLOCKS), percent))
        # Sets are dealt over as many tasks as they fill; each task gets all pivots of the region.
        sized = sized.where(F.col("tasks") > MOST_BLOCKS)
        deals = F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("deal")
        place = F.pmod(F.xxhash64(F.lit("pivot"), "region", "node"), F.lit(1 << 30)) / F.lit(1 << 30)
        chosen = sized.where((place * F.col("sets") < MOST_PIVOTS) | (F.col("node") == F.col("first"))).select("*", deals)
        pivots = chosen.toDF(*[f"pivot_{c}" for c in chosen.columns]).groupBy("pivot_region", "pivot_deal")
        dealt = sized.withColumn("deal", F.pmod(F.xxhash64("node"), F.col("tasks")).cast("int")).groupBy("region", "deal")
        parted = staged(
            dealt.cogroup(pivots).applyInArrow(
                _part_region(percent), "region long, node long, size long, shingles binary, cells array<long>, links array<long>, near long"
            ),
            "regions",
        )
        links = links.unionAll(parted.select(F.col("node").alias("a"), F.explode("links").alias("b")))
        # A region within link distance of one pivot is finished; one that pivots don't part is joined as it is.
        counted = parted.select("region", F.explode("cells").alias("cell")).groupBy("region", "cell").agg(F.count(F.lit(1)).alias("n"))
        spread = counted.groupBy("region").agg(F.max("n").alias("largest"), F.sum("n").alias("copies"))
        parts = (F.col("copies") <= MOST_COPIES * F.col("n")) & (F.col("largest") <= LARGEST_SHARE * F.col("n"))
        near = parted.groupBy("region").agg((F.bit_and("near") != 0).alias("finished"), F.count(F.lit(1)).alias("n"))
        ends = near.join(spread, "region").select(F.col("region").alias("parted_region"), "finished", parts.alias("parts"))
        open_sets = parted.join(ends.where("not finished"), F.col("region") == F.col("parted_region"))
        links = links.unionAll(joined_blocks(with_loads(open_sets.where("not parts").select(*names)), percent))
        cells = open_sets.where("parts").select(F.explode("cells").alias("region"), "node", "size", "shingles")
        large = staged(cells, "regions")
    return links


def row_key() -> Column:
    """A hash of a document's id and text; only repeated rows share it."""
    return F.xxhash64("doc_id", "text")


def one_text_each(docs: DataFrame, rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``nodes`` (node, ...), each with the ``text`` of one document; ``rows`` (row_key, node, ...) tells the nodes of ``docs``."""
    names = nodes.columns
    # One row stands for all copies of a set. Only texts of repeated rows are shuffled to find it.
    leads = rows.select("node", "row_key").join(nodes, "node").groupBy(*names, "row_key").agg(F.count(F.lit(1)).alias("n"))
    leads = leads.groupBy(*names).agg(F.min(F.struct("row_key", "n")).alias("lead")).select(*names, "lead.*")
    texts = docs.select(row_key().alias("key"), "text").join(broadcast_if_small(staged(leads, "leads")), F.col("key") == F.col("row_key"))
    return texts.where("n = 1").unionAll(texts.where("n > 1").dropDuplicates(["node"])).select(*names, "text")


def similar_documents(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, row_key, n_shingles and ``component``.

    Documents whose sets of ``width``-word shingles are at least ``percent`` similar are linked;
    linked documents, directly or through others, share ``component``. It is null for documents
    without words.
    """

    @F.arrow_udf("struct<size: long, node: long>")
    def named(texts: pa.Array) -> pa.Array:
        sets = [shingle_sets(raw, offsets, width) for _, raw, offsets in text_chunks(texts)]
        sizes = np.concatenate([np.zeros(0, np.int64), *[np.diff(at) for _, at in sets]])
        names = np.concatenate([np.zeros(0, np.int64), *[set_names(*s) for s in sets]])
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(names, mask=sizes == 0)], names=["size", "node"])

    rows = docs.select(F.col("doc_id"), row_key().alias("row_key"), named("text").alias("set"))
    rows = staged(rows.select("doc_id", "row_key", F.col("set.size").alias("n_shingles"), "set.node"), "shingle-sets")

    def sets_of_chunk(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return shingle_sets(raw, offsets, width)

    if percent >= BLOCKS_FROM:
        signatures = docs.select("text").mapInArrow(block_rows(width, percent), "signature long, node long")
        related = staged_alone(docs.sparkSession, lambda: joined_by_signature(signatures), "related-sets")
        texts = one_text_each(docs, rows, related.withColumnRenamed("related", "node"))
    else:
        texts = staged(one_text_each(docs, rows, linkable_nodes(docs, rows, width, percent)), "linkable-texts")
        signatures = texts.select("text").mapInArrow(prefix_rows(sets_of_chunk, member_counts(texts, sets_of_chunk), percent), "signature long, node long")
        related = staged_alone(docs.sparkSession, lambda: joined_by_signature(signatures), "related-sets")
        texts = texts.join(broadcast_if_small(related), F.col("node") == F.col("related")).select("node", "region", "text")
    sets = staged(texts.select("region", "node", "text").mapInArrow(set_rows(width, "region long, node long"), "region long, node long, size long, shingles binary"), "related-sets")
    if percent < BLOCKS_FROM:
        sets = agreeing_in_blocks(sets, percent)
    joined = components(region_links(sets, percent)).withColumnRenamed("node", "linked")
    return rows.join(joined, F.col("node") == F.col("linked"), "left").select(
        "doc_id", "row_key", "n_shingles", F.coalesce("component", "node").alias("component")
    )


@keeping_other_columns(("doc_id", "text"))
def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` (doc_id, text, ...) with one document of each component: the one with the smallest id."""
    found = staged_alone(docs.sparkSession, lambda: similar_documents(docs, width, percent), "similar-documents").where("component is not null")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    kept = found.groupBy(F.col("component").alias("kept_for")).agg(F.min(order)["row_key"].alias("kept_key"), F.count(F.lit(1)).alias("n")).where("n > 1")
    gone = found.join(kept, F.col("component") == F.col("kept_for")).groupBy(F.col("row_key").alias("gone_key")).agg(
        F.bool_or(F.col("row_key") == F.col("kept_key")).alias("kept"), F.count(F.lit(1)).alias("copies")
    )
    # Lone rows, and kept rows without an equal one, need no change.
    changed = staged(gone.where("not kept or copies > 1"), "removed-documents")
    kept_repeats = staged(changed.where("kept"), "repeated-rows")
    keyed = docs.withColumn("_key", row_key())
    whole = keyed.join(broadcast_if_small(changed), F.col("_key") == F.col("gone_key"), "left_anti")
    repeated = keyed.join(kept_repeats, F.col("_key") == F.col("gone_key"), "left_semi").dropDuplicates(["_key"])
    return whole.unionAll(repeated).drop("_key")
