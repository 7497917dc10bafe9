"""Exact similarity join of documents on word shingles, by a matrix of tokens and groups.

Documents with equal shingle sets are one node. Nodes that share a signature which similar sets
must share fall into one family, so that families partition the documents without separating any
that link; most nodes share none and are done. A family is kept as groups of bounded size, each
with the union of its members' shingles. A document's overlap with a group's union bounds its
similarity to every member; only groups that the bound lets through are opened and compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.llm.common import broadcast_within
from aerocast.llm.components import connected_components
from aerocast.llm.shingles import set_id, shingle_set, signatures
from aerocast.session import cut_lineage, temporary_tables

GROUP_SIZE = 512
COLUMNS_AT_ONCE = 4096
ROWS_AT_ONCE = 256
TEXT_AT_ONCE = 1 << 20
WIDTH, PERCENT = 5, 80


def _texts(column: pa.Array) -> Iterator[bytes | None]:
    return (bytes(x.as_buffer()) if x.is_valid else None for x in column)


def in_pieces(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces with about ``TEXT_AT_ONCE`` bytes in column ``text``.

    Shingles and signatures take more room than their text, so a whole batch of them would be large.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy()
        starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TEXT_AT_ONCE, prepend=-1))
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def numbered(docs: DataFrame) -> DataFrame:
    """A written table with each row of ``docs`` as ``doc`` and a unique number for it, ``row``.

    Ids may be null or repeat; the number tells such rows apart.
    """
    return cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")),
                       "numbered-documents")


def shingle_table(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row of ``docs`` (``row``, ``doc_id``, ``text``): ``row``, ``doc_id``, ``n_shingles`` and ``node`` (null without words)."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_id(s) if len(s) else None) for s in (shingle_set(text, width) for text in _texts(batch.column(2)))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([n for n, _ in sets], pa.int64()), pa.array([node for _, node in sets], pa.int64())],
                ["row", "doc_id", "n_shingles", "node"])

    return docs.select("row", "doc_id", "text").mapInArrow(build, "row long, doc_id long, n_shingles long, node long")


def signature_table(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``signature`` and ``node`` for each signature of each text; equal sets met by one task count once.

    There are hundreds a text, so they go straight on and are not written.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in in_pieces(batches, 0):
            marks, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for text in _texts(batch.column(0)):
                s = shingle_set(text, width)
                node = set_id(s) if len(s) else None
                if node is not None and node not in seen:
                    seen.add(node)
                    marks.append(signatures(s, percent))
                    nodes.append(np.full(len(marks[-1]), node, np.int64))
            yield pa.RecordBatch.from_arrays([_signed(np.concatenate(marks)), pa.array(np.concatenate(nodes))], ["signature", "node"])

    return docs.select("text").mapInArrow(build, "signature long, node long")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by signature and node: edges from a signature's first node to its others.

    The first and last signature of the task may go on in another one; they come with their first
    node and no second one.
    """
    before = head = None
    edges = np.zeros((0, 2), np.int64)

    def out(pairs: np.ndarray, signature: list | None = None) -> pa.RecordBatch:
        b = pa.array(pairs[:, 1]) if signature is None else pa.nulls(len(pairs), pa.int64())
        marks = pa.nulls(len(pairs), pa.int64()) if signature is None else pa.array(signature, pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), b, marks], ["a", "b", "signature"])

    for batch in batches:
        marks, nodes = (batch.column(i).to_numpy() for i in (0, 1))
        if not len(marks):
            continue
        new = np.r_[before is None or marks[0] != before, marks[1:] != marks[:-1]]
        if before is None:
            yield out(np.array([[nodes[0], 0]]), [marks[0]])
        first = np.flatnonzero(new)
        heads = np.r_[np.int64(head or 0), nodes[first]][np.cumsum(new)]
        other = heads != nodes
        edges = np.unique(np.r_[edges, np.c_[heads[other], nodes[other]]], axis=0)
        if len(edges) > 1 << 18:
            yield out(edges)
            edges = edges[:0]
        before, head = marks[-1], heads[-1]
    if before is not None:
        yield out(edges)
        yield out(np.array([[head, 0]]), [before])


def shared_signatures(rows: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect all nodes with a common signature."""
    rows = rows.repartitionByRange("signature", "node").sortWithinPartitions("signature", "node")
    found = cut_lineage(rows.mapInArrow(_shared, "a long, b long, signature long"), "shared-signatures")
    cut = found.filter("signature IS NOT NULL").select("a", "signature")  # two rows a task
    across = cut.join(cut.groupBy("signature").agg(F.min("a").alias("b")), "signature").select("a", "b")
    return found.filter("signature IS NULL").select("a", "b").unionByName(across)


def compare(shingles: list[np.ndarray], side: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the sets of two groups (``side`` 0 and 1), or within one if all are on side 0.

    Returns each set's number of links, and the smallest position that it reaches by links.
    """
    n, two = len(shingles), bool(side.any())
    counts, reach = np.zeros(n, np.int64), np.arange(n)
    sizes = np.array([len(s) for s in shingles])
    owner = np.repeat(np.arange(n), sizes)
    _, token = np.unique(np.concatenate(shingles), return_inverse=True)
    # The groups' token unions: how many sets of either side hold each token.
    held = [np.bincount(token[side[owner] == k], minlength=token.max() + 1) for k in (0, 1)]
    other = np.where(side[owner] == 0, held[1][token], held[0][token]) if two else held[0][token] - 1
    overlap = np.bincount(owner[other > 0], minlength=n)
    least = np.array([sizes[side == 1].min(), sizes[side == 0].min()])[side] if two else np.full(n, sizes.min())
    least = np.maximum(least, -(-sizes * percent // 100))
    # A link needs percent/(100+percent) of both sizes in common.
    left = np.flatnonzero(overlap * (100 + percent) >= percent * (sizes + least))
    if len(left) < 2 or two and len(set(side[left])) < 2:
        return counts, reach
    row = np.full(n, -1)
    row[left] = np.arange(len(left))
    inside = row[owner] >= 0
    owner, token = row[owner[inside]], token[inside]
    often = np.bincount(token)[token] > 1
    _, token = np.unique(token[often], return_inverse=True)
    owner = owner[often]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    common = np.zeros((len(left), len(left)), np.float32)
    for at in range(0, int(token[-1]) + 1 if len(token) else 0, COLUMNS_AT_ONCE):
        i, j = np.searchsorted(token, (at, at + COLUMNS_AT_ONCE))
        part = np.zeros((len(left), int(token[j - 1]) - at + 1), np.float32)
        part[owner[i:j], token[i:j] - at] = 1
        common += part @ part.T
    links, size = np.zeros(common.shape, bool), sizes[left]
    parts = [slice(at, at + ROWS_AT_ONCE) for at in range(0, len(left), ROWS_AT_ONCE)]
    for some in parts:
        both = common[some].astype(np.int64)
        links[some] = both * 100 >= percent * (size[some, None] + size - both)
    np.fill_diagonal(links, False)
    if two:
        links &= side[left][:, None] != side[left][None, :]
    counts[left] = links.sum(axis=1)
    label, before = np.arange(len(left)), None
    while before is None or (label != before).any():
        before = label
        label = np.minimum(label, np.concatenate([np.where(links[some], label, len(left)).min(axis=1) for some in parts]))
    reach[left] = left[label]
    return counts, reach


def _open_groups(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, sides, sets = None, [], [], []

        def result() -> pa.RecordBatch:
            counts, reach = compare(sets, np.array(sides), percent)
            ids = np.array(nodes, np.int64)
            linked = np.flatnonzero(counts)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(ids[reach[linked]]), pa.array(counts[linked])], ["a", "b", "n_links"])

        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(5)]
            for family, i, j, node, side, tokens in zip(*columns, batch.column(5)):
                if key != (family, i, j):
                    if len(sets) > 1:
                        yield result()
                    key, nodes, sides, sets = (family, i, j), [], [], []
                nodes.append(node)
                sides.append(side)
                sets.append(tokens.values.to_numpy().view(np.uint64))
        if len(sets) > 1:
            yield result()

    return run


def linkable(sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``sets`` whose shingles are common enough in their own family to link at all.

    The family is one group here, and its union holds the shingles of at least two members.
    """
    rows = sets.select("family", "node", F.explode("tokens").alias("token"))
    holders = F.count("*").over(Window.partitionBy("family", "token"))
    common = rows.withColumn("holders", holders).filter("holders > 1").groupBy("node").agg(F.count("*").alias("common"))
    # A link needs percent/(100+percent) of both sizes in common, and a partner of percent/100 of the size.
    size = F.size("tokens")
    enough = F.col("common") * (100 + percent) >= percent * (size + F.ceil(size * percent / 100))
    return sets.join(common, "node").filter(enough).drop("common")


def pairs_of_groups(sets: DataFrame, percent: int, group_size: int) -> DataFrame:
    """Each set once for every group it has to meet: ``family``, ``i``, ``j`` (the two groups), ``node``, ``side``, ``tokens``.

    Groups hold sets of similar size. Sets link only within a size level or to the next one.
    """
    level = F.floor(F.log(F.size("tokens").cast("double")) / math.log(100.01 / percent)).cast("long")
    sets = sets.withColumn("level", level)
    sizes = sets.groupBy("family", "level").agg(F.ceil(F.count("*") / group_size).alias("groups"))
    near = sizes.select("family", F.struct("level", "groups").alias("other"), F.explode(F.sequence(F.col("level") - 1, F.col("level") + 1)).alias("level"))
    near = cut_lineage(near.groupBy("family", "level").agg(F.collect_list("other").alias("others")), "groups-to-meet")  # at most three

    def number(of_level: Column, k: Column) -> Column:
        return of_level * (1 << 40) + k

    groups = F.filter("others", lambda x: x["level"] == F.col("level"))[0]["groups"]
    own = number(F.col("level"), F.pmod(F.xxhash64("node"), groups))
    met = F.flatten(F.transform("others", lambda x: F.transform(F.sequence(F.lit(0).cast("long"), x["groups"] - 1), lambda k: number(x["level"], k))))
    rows = sets.join(near, ["family", "level"]).select("family", "node", "tokens", own.alias("own"), F.explode(met).alias("met"))
    return rows.select("family", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j"), "node",
                       (F.col("own") > F.col("met")).cast("int").alias("side"), "tokens")


def link_nodes(docs: DataFrame, table: DataFrame, width: int, percent: int, group_size: int = GROUP_SIZE) -> DataFrame:
    """Links between nodes: ``a``, ``b`` (a node it reaches) and ``n_links`` found in one pair of groups."""
    families = cut_lineage(connected_components(shared_signatures(signature_table(docs, width, percent))), "families")
    members = table.select("row", "node").join(broadcast_within(families, F.lit(16)), "node").groupBy("component", "node").agg(F.min("row").alias("row"))
    members = cut_lineage(members.withColumnRenamed("component", "family"), "family-members")
    small = members.groupBy("family").agg((F.count("*") <= group_size).alias("small"))
    members = cut_lineage(members.join(small, "family"), "family-sizes")

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, 3):
            sets = [shingle_set(text, width) for text in _texts(batch.column(3))]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            flat = _signed(np.concatenate([np.zeros(0, np.uint64), *sets]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.ListArray.from_arrays(ends, flat)], ["family", "node", "small", "tokens"])

    # One text of each node; only these have their shingles sent on.
    chosen = docs.join(broadcast_within(members, F.lit(40)), "row").select("family", "node", "small", "text")
    sets = cut_lineage(chosen.mapInArrow(tokens, "family long, node long, small boolean, tokens array<long>"), "family-shingles")
    zero = F.lit(0).cast("long")
    pairs = sets.filter("small").select("family", zero.alias("i"), zero.alias("j"), "node", F.lit(0).alias("side"), "tokens")
    large = cut_lineage(linkable(sets.filter("NOT small"), percent), "linkable-sets")
    pairs = pairs.unionByName(pairs_of_groups(large, percent, group_size))
    pairs = pairs.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j")
    return cut_lineage(pairs.mapInArrow(_open_groups(percent), "a long, b long, n_links long"), "links")


def grouped_rows(rows: DataFrame, width: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Per row of a ``numbered`` table: ``row``, ``doc_id``, ``n_shingles``, ``node``, ``n_links`` and ``_group``.

    Rows of one ``_group`` are connected by links or have equal shingle sets; it is null without shingles.
    """
    docs = rows.select("row", F.col(f"doc.`{id_col}`").cast("long").alias("doc_id"), F.col(f"doc.`{text_col}`").alias("text"))
    table = cut_lineage(shingle_table(docs, width, percent), "shingle-sets")
    links = link_nodes(docs, table, width, percent)
    groups = connected_components(links).select("node", F.col("component").alias("_group"))
    per_node = links.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    found = cut_lineage(per_node.join(groups, "node", "full"), "linked-nodes")
    found = table.join(broadcast_within(found, F.lit(24)), "node", "left").withColumn("_group", F.coalesce("_group", "node"))
    return cut_lineage(found, "grouped-documents")


def similar_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Join documents whose shingle sets have a Jaccard similarity of at least ``percent``/100.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links lead
    to, its own included) and ``n_links`` (other shingle sets that its own links to; equal sets are
    one). Null, empty and wordless texts have no shingles and link with nothing. Ids are whole
    numbers; they may be null or repeat, as each row is judged by its own text.
    """
    with temporary_tables(docs.sparkSession) as keep:
        rows = grouped_rows(numbered(docs.select(id_col, text_col)), width, percent, id_col, text_col)
        smallest = rows.filter("_group IS NOT NULL").groupBy("_group").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("_n"))
        smallest = cut_lineage(smallest.filter("_n > 1").drop("_n"), "component-ids")
        return keep(rows.join(broadcast_within(smallest, F.lit(16)), "_group", "left").select(
            "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links")), "similar-documents")


def one_of_each_group(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each component alone, that of the smallest id; columns as they were.

    Null ids come last. Rows without shingles all stay.
    """
    rows = numbered(docs)
    with temporary_tables(docs.sparkSession) as keep:
        found = grouped_rows(rows, width, percent, id_col, text_col).filter("_group IS NOT NULL")
        order = F.struct(F.col("doc_id").isNull(), "doc_id", "node", "row")
        first = found.groupBy("_group").agg(F.min(order)["row"].alias("first"), F.count("*").alias("_n"))
        first = cut_lineage(first.filter("_n > 1").drop("_n"), "first-of-groups")
        dropped = keep(found.join(broadcast_within(first, F.lit(16)), "_group").filter("row != first").select("row"), "near-duplicates")
    return rows.join(broadcast_within(dropped, F.lit(16)), "row", "left_anti").select("doc.*")


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents with at least 90% of their three-word shingles in common."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, percent=90)
