"""Near duplicates: a similarity join on word shingles by T-occurrence search.

A text's set holds the hashes of its distinct five-word shingles.  Two texts link
when the Jaccard similarity of their sets is at least 3/4, so of x's n shingles at
most n/4 are missing in a partner.  The search follows DivideSkip: the lists of a
text's rarest n/4 + 1 shingles are the short ones; merging them finds every
possible partner.  The long lists, of its common shingles, are never read; there
a candidate's sorted set is probed by binary search.

How common shingles are is counted in two steps.  The first counts a fixed share
of all shingles (`COUNTED` in `PARTS`), which rules out most texts: those with more
than n/4 shingles of their own.  The second counts all shingles of the texts left.
Texts with equal sets are one node.  Lists with the same texts, such as those of one
shared passage, are one list.

Large groups of copies are joined before the lists are read, without comparing all
their pairs: sets with the same smallest shingle, in a few orders of all shingles, meet
in a stream, and each is compared with at most `LEADERS` of those before it.  Then every
pair that shares a short list and is not yet in one group is checked.

Most pairs are ruled out before their sets are read.  From the rarest shingle that
two similar sets share, either has 3/7 of their joint size left.  And sets whose
parity marks differ in d bits differ in at least d shingles, similar ones in a
seventh of their joint size at most.

Words are split at ASCII white space after lower-casing A-Z.  A text with fewer
than five words has one shingle, all of it; null and blank texts have none and
link with nothing.  Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.exact_copies import mark_known
from roadflow.llm.text import packed
from roadflow.operators.components import connected_components
from roadflow.session import checkpoint_root

SHINGLE = 5
COUNTED, PARTS = 2, 5
HASHES_PER_GROUP = 1_000_000
KNOWN_WORDS = 500_000
LEADERS = 32
ORDERS = np.array([0x9FB21C651E98DF25, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
MARKS = 1024
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: bytes, known: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a UTF-8 text."""
    words = text.lower().split()  # bytes: A-Z and ASCII white space only
    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE, len(codes))
    if not width:
        return codes
    out = np.full(len(codes) - width + 1, width, np.uint64)
    for k in range(width):
        out = (out ^ codes[k:len(codes) - width + 1 + k]) * MIX
        out ^= out >> np.uint64(31)
    return np.unique(out)


def _counted(own: np.ndarray) -> np.ndarray:
    """The counted share of a set; if that cannot hold the short lists, some of the others too, in order."""
    mask = own % PARTS < COUNTED
    first = own[mask]
    missing = len(own) // 4 + 1 - len(first)
    return np.concatenate((first, own[~mask][:missing])) if missing > 0 else first


def _with_sets(rows: DataFrame, whole: bool) -> DataFrame:
    """Columns row, size, node (hash of the set, null if empty), n_sent and sent: shingles, all or those to count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            sizes, nodes, sent = [], [], []
            for text in batch.column("text"):
                if len(known) > KNOWN_WORDS:
                    known.clear()
                own = shingles(text.as_py() or b"", known)
                sizes.append(len(own))
                nodes.append(xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63) if len(own) else None)
                sent.append(own if whole or not len(own) else _counted(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(map(len, sent), pa.int64()), pa.array([s.tobytes() for s in sent], pa.binary())],
                ["row", "size", "node", "n_sent", "sent"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, size long, node long, n_sent long, sent binary")


def _dealt(sets: DataFrame, groups: int) -> DataFrame:
    """The sent shingles of every set, packed by group of hashes: group, hashes, nodes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            h = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("sent")])
            o = np.repeat(batch.column("node").to_numpy(), batch.column("n_sent").to_numpy())
            group = ((h >> np.uint64(32)) % np.uint64(groups)).astype(np.int32)
            order = np.argsort(group, kind="stable")
            group, h, o = group[order], h[order], o[order]
            cuts = np.flatnonzero(np.diff(group)) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[np.concatenate(([0], cuts))]), pa.array([x.tobytes() for x in np.split(h, cuts)]),
                 pa.array([x.tobytes() for x in np.split(o, cuts)])], ["group", "hashes", "nodes"])

    return sets.select("node", "n_sent", "sent").mapInArrow(run, "group int, hashes binary, nodes binary")


def _repeated(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle, node and number of holders for the shingles that several sets of a group hold."""
    h = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("hashes")])
    o = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table.column("nodes")])
    order = np.lexsort((o, h))
    h, o = h[order], o[order]
    fresh = np.ones(len(h), bool)
    fresh[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
    h, o = h[fresh], o[fresh]
    starts = np.flatnonzero(np.concatenate(([True], h[1:] != h[:-1])))
    sizes = np.diff(np.append(starts, len(h)))
    held = np.repeat(sizes, sizes)
    many = held > 1
    return h[many].view(np.int64), o[many], held[many]


def _groups_of_hashes(sets: DataFrame) -> GroupedData:
    total = sets.agg(F.sum("n_sent")).first()[0] or 0
    return _dealt(sets, 1 + total // HASHES_PER_GROUP).groupBy("group")


def _possible(sets: DataFrame) -> DataFrame:
    """The nodes with few enough shingles that no other set holds."""
    def run(table: pa.Table) -> pa.Table:
        return pa.table({"node": _repeated(table)[1]})

    repeated = _groups_of_hashes(sets).applyInArrow(run, "node long").withColumn("many", F.lit(1).cast("long"))
    sizes = sets.select("node", F.lit(0).cast("long").alias("many"), "size", "n_sent")
    counts = repeated.unionByName(sizes, allowMissingColumns=True).groupBy("node").agg(
        F.sum("many").alias("many"), F.max("size").alias("size"), F.max("n_sent").alias("n_sent"))
    return counts.where("many > 0 and n_sent - many <= floor(size / 4)").select("node")


def _short_lists(sets: DataFrame) -> DataFrame:
    """(shingle, held_by, node, size, position): the short lists, without shingles that one set alone holds.  A position
    counts the set's rarer shingles."""
    def run(table: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("shingle", "node", "held_by"), _repeated(table))))

    repeated = _groups_of_hashes(sets).applyInArrow(run, "shingle long, node long, held_by long")
    entry = F.when(F.col("shingle").isNotNull(), F.struct("held_by", "shingle"))
    lists = repeated.unionByName(sets.select("node", "size"), allowMissingColumns=True).groupBy("node").agg(
        F.max("size").alias("size"), F.sort_array(F.collect_list(entry)).alias("many"))
    alone = F.col("size") - F.size("many")
    short = (F.floor(F.col("size") / 4) + 1 - alone).cast("int")
    return (lists.where(short > 0)
            .select("node", "size", alone.alias("alone"), F.posexplode(F.slice("many", F.lit(1), short)).alias("at", "entry"))
            .select("entry.shingle", "entry.held_by", "node", "size", (F.col("alone") + F.col("at")).alias("position")))


def _merged(lists: DataFrame) -> DataFrame:
    """The rarest of all lists with the same sets; lists of one set lead to no pairs and go."""
    holders = lists.groupBy("held_by", "shingle").agg(F.count("*").alias("n"), F.bit_xor("node").alias("a"),
                                                      F.bit_xor(F.xxhash64("node")).alias("b")).where("n > 1")
    kept = holders.groupBy("n", "a", "b").agg(F.min(F.struct("held_by", "shingle")).alias("first"))
    return lists.join(kept.select("first.shingle"), "shingle")


def parity_marks(own: np.ndarray) -> np.ndarray:
    """For each of `MARKS` classes of hashes, whether the set holds an odd number of them."""
    odd = np.bincount(((own >> np.uint64(20)) % np.uint64(MARKS)).astype(np.int64), minlength=MARKS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def reach_overlap(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sorted sets are similar enough; the smaller one's elements are probed in the larger."""
    if len(x) > len(y):
        x, y = y, x
    if 4 * len(x) < 3 * len(y):
        return False
    at = np.searchsorted(y, x)
    shared = int((y[np.minimum(at, len(y) - 1)] == x).sum())
    return 100 * shared >= 75 * (len(x) + len(y) - shared)


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (u, v) whose sets are similar enough, with their other columns, which are numbers.

    Sets are far larger than pairs, so a small filter leaves out most of those in no pair before they are shuffled.
    """
    columns, pairs = pairs.columns, pairs.checkpoint()
    nodes = pairs.select(F.col("u").alias("paired")).unionByName(pairs.select(F.col("v").alias("paired"))).distinct()
    sets = mark_known(sets.select("node", "sent"), F.xxhash64("node"), nodes, F.xxhash64("paired"), nodes.count()).where("maybe")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [reach_overlap(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64))
                    for x, y in zip(batch.column("x"), batch.column("y"))]
            yield batch.select(columns).filter(pa.array(good, pa.bool_()))

    x = sets.select(F.col("node").alias("u"), F.col("sent").alias("x"))
    y = sets.select(F.col("node").alias("v"), F.col("sent").alias("y"))
    return pairs.join(x, "u").join(y, "v").select(*columns, "x", "y").mapInArrow(run, ", ".join(f"{c} long" for c in columns))


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, int] | None]]]:
    """For each set of a stream ordered by key, node and component of a similar one before it with the same key.

    None if there is none, or if an earlier one is in the same component.  At most `LEADERS` sets of a key are held.
    """
    key, leaders = None, []
    for batch in batches:
        met = []
        for own_key, node, component, sent in zip(*[batch.column(c) for c in ("key", "node", "component", "sent")]):
            own_key, node, component = own_key.as_py(), node.as_py(), component.as_py()
            own, found = np.frombuffer(sent.as_buffer(), np.uint64), None
            if own_key != key:
                key, leaders = own_key, []
            for leader, group, other in leaders:
                if group == component:
                    break
                if reach_overlap(own, other):
                    found = leader, group
                    break
            else:
                if len(leaders) < LEADERS:
                    leaders.append((node, component, own.copy()))
            met.append(found)
        yield batch, met


def _by_key(sets: DataFrame) -> DataFrame:
    return sets.repartition("key").sortWithinPartitions("key", _rank("component"), "node")


def _first_groups(sets: DataFrame) -> DataFrame:
    """Columns node, size, n_sent, sent, component and marks; one row per node.  Sets join a similar one with the same
    smallest shingle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch, met in _meetings(batches):
            nodes = batch.column("node").to_pylist()
            fresh = [node != before for node, before in zip(nodes, [last, *nodes])]
            last = nodes[-1] if nodes else last
            marks = [parity_marks(np.frombuffer(x.as_buffer(), np.uint64)) for x in batch.column("sent")]
            components = [found[1] if found else node for found, node in zip(met, nodes)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("node", "size", "n_sent", "sent")], pa.array(components, pa.int64()),
                 pa.array(marks, pa.list_(pa.int64()))],
                ["node", "size", "n_sent", "sent", "component", "marks"]).filter(pa.array(fresh, pa.bool_()))

    keyed = sets.select("node", "size", "n_sent", "sent", F.col("node").alias("component"), F.substring("sent", 1, 8).alias("key"))
    return _by_key(keyed).mapInArrow(
        run, "node long, size long, n_sent long, sent binary, component long, marks array<long>")


def _links_between(held: DataFrame) -> DataFrame:
    """Links (u, v, own, other) between similar nodes of different components that share the smallest shingle of an order."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("sent")]
            for order in ORDERS:
                least = [int((own * order).min() >> np.uint64(1)) for own in sets]
                yield pa.RecordBatch.from_arrays([pa.array(least, pa.int64()), *batch.columns], ["key", *batch.schema.names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, met in _meetings(batches):
            linked = batch.select(["node", "component"]).filter(pa.array([found is not None for found in met], pa.bool_()))
            others = [found for found in met if found]
            yield pa.RecordBatch.from_arrays(
                [linked.column("node"), pa.array([v for v, _ in others], pa.int64()), linked.column("component"),
                 pa.array([group for _, group in others], pa.int64())], ["u", "v", "own", "other"])

    keyed = held.select("node", "component", "sent").mapInArrow(keys, "key long, node long, component long, sent binary")
    return _by_key(keyed).mapInArrow(run, "u long, v long, own long, other long")


def _wanted(texts: DataFrame, members: DataFrame) -> DataFrame:
    """`texts` whose id is a member, with the member's columns.  A small filter leaves out most others before the shuffle."""
    maybe = mark_known(texts, F.xxhash64("row.doc_id"), members, F.xxhash64("member"), members.count()).where("maybe")
    return maybe.drop("maybe").join(members.hint("merge"), F.col("row.doc_id").eqNullSafe(F.col("member")))


def _free_finished(spark: SparkSession) -> None:
    """Spark deletes a step's shuffle files once the JVM collects its plan; do that now for steps with stored results."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _members(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(doc_id, n_shingles, node) of every document, and (member, wanted): a document for each node that may have links."""
    counted = _with_sets(docs, whole=False).checkpoint()
    rows = counted.select("row.doc_id", F.col("size").alias("n_shingles"), "node").checkpoint()
    possible = _possible(counted.where("node is not null"))
    members = rows.join(possible, "node").groupBy("node").agg(F.min("doc_id").alias("member"))
    return rows, members.select("member", F.col("node").alias("wanted")).checkpoint()


def _node_groups(members: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, component) of every node that may link with another one."""
    spark = texts.sparkSession
    rows = _wanted(texts, members).select(F.struct("wanted").alias("row"), "text")
    held = _first_groups(_with_sets(rows, whole=True).where("node = row.wanted")).checkpoint()
    _free_finished(spark)
    lists = _merged(_short_lists(held).checkpoint()).checkpoint()
    _free_finished(spark)
    links = _links_between(held).checkpoint()
    groups = _connected(held.select("node", "component"), links.select("own", "other")).checkpoint()
    _free_finished(spark)

    placed = _open(lists, groups, held.select("node", "marks")).checkpoint()
    rest = (_possible_pairs(placed, placed, F.col("component_u") < F.col("component"))
            .select(F.col("node_u").alias("u"), F.col("node").alias("v"), F.col("component_u").alias("own"),
                    F.col("component").alias("other")).distinct())
    more = _linked(rest, held).select("own", "other").checkpoint()
    _free_finished(spark)
    return _joined(groups, links.select("u", "v"), more).checkpoint()


def _joined(groups: DataFrame, links: DataFrame, more: DataFrame) -> DataFrame:
    """`groups` after joining those that links between nodes, or `more` links between groups, connect.

    Most links lie within a group by now, so the graph of groups is far smaller than that of nodes.
    """
    def group_of(node: str, name: str) -> DataFrame:
        return groups.select(F.col("node").alias(node), F.col("component").alias(name))

    between = (links.select("u", "v").join(group_of("u", "own"), "u").join(group_of("v", "other"), "v")
               .select("own", "other").where("own != other").unionByName(more))
    return _connected(groups, between)


def _connected(groups: DataFrame, between: DataFrame) -> DataFrame:
    """`groups` after joining the components that links (own, other) connect."""
    joined = connected_components(groups.select(F.col("component").alias("node")).distinct(),
                                  between.select(F.col("own").alias("u"), F.col("other").alias("v")))
    return groups.join(joined.select(F.col("node").alias("component"), F.col("component").alias("whole")), "component").select(
        "node", F.col("whole").alias("component"))


def _open(lists: DataFrame, groups: DataFrame, marks: DataFrame) -> DataFrame:
    """The lists whose sets are not yet in one component, with components and marks."""
    placed = lists.join(groups, "node")
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b")
    return placed.join(mixed.select("shingle"), "shingle").join(marks, "node").select(
        "shingle", "node", "size", "position", "component", "marks")


def _possible_pairs(left: DataFrame, right: DataFrame, apart: Column) -> DataFrame:
    """Pairs of a list that neither places nor marks rule out; columns of `left` end in _u, `differ` counts marks."""
    left = left.select("shingle", *[F.col(c).alias(f"{c}_u") for c in left.columns if c != "shingle"])
    differ = sum(F.bit_count(F.col("marks")[i].bitwiseXOR(F.col("marks_u")[i])) for i in range(MARKS // 64))
    return (left.join(right, "shingle").where(apart)
            .where("7 * least(size - position, size_u - position_u) >= 3 * (size + size_u)")
            .where(7 * differ <= F.col("size") + F.col("size_u"))
            .select("node_u", "component_u", "node", "component", differ.alias("differ")))


def _rank(component: str) -> Column:
    return F.xxhash64(component, F.lit(0))


def _texts(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    return docs.select(F.struct(F.col(f"`{doc_id}`").alias("doc_id")).alias("row"),
                       F.encode(F.coalesce(F.col(f"`{text}`"), F.lit("")), "UTF-8").alias("text"))


def _grouped(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(doc_id, n_shingles, node, component) of every document, and (node, component) of the nodes that may have links."""
    checkpoint_root(texts.sparkSession)
    rows, members = _members(texts)
    _free_finished(texts.sparkSession)
    groups = _node_groups(members, texts)
    _free_finished(texts.sparkSession)
    return _with_component(rows, groups), groups


def _with_component(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add `component`: that of the node, else the node itself."""
    groups = groups.select(F.col("node").alias("linked"), F.col("component").alias("whole"))
    found = rows.join(groups, F.col("node") == F.col("linked"), "left")
    return found.select(*rows.columns, F.coalesce("whole", "node").alias("component"))


def similar_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest doc_id reachable by links)."""
    rows, _ = _grouped(_texts(docs, text, doc_id))
    firsts = rows.where("component is not null").groupBy(F.col("component").alias("c")).agg(F.min("doc_id").alias("first"))
    return rows.join(firsts, F.col("component") == F.col("c"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("first")).alias("component_id"))


def drop_similar(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of `docs`, with its own columns, without near duplicates: the smallest id of each group stays.
    Texts without words are no duplicates of anything and stay.

    Only rows with the id of a text in a group of several are compared again; all others are read and passed on.
    """
    rows, groups = _grouped(_texts(docs, text, doc_id))
    several = rows.groupBy(F.col("component").alias("c")).count().where("c is not null and count > 1")
    ids = rows.join(several, F.col("component") == F.col("c")).select(F.col("doc_id").alias("member")).distinct().checkpoint()
    whole = docs.select(F.struct(packed(docs, "own"), F.col(f"`{doc_id}`").alias("doc_id")).alias("row"),
                        F.encode(F.coalesce(F.col(f"`{text}`"), F.lit("")), "UTF-8").alias("text"))
    marked = mark_known(whole, F.xxhash64("row.doc_id"), ids, F.xxhash64("member"), ids.count())
    # The checkpoint fixes each row's number, which tells rows with the same id and text apart.
    held = _with_sets(marked.where("maybe").select("row", "text"), whole=False).select(
        "row", "node", F.monotonically_increasing_id().alias("place")).checkpoint()
    placed = _with_component(held.select("row.doc_id", "node", "place"), groups)
    firsts = placed.where("component is not null").groupBy("component").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "place")).alias("first"))
    stay = firsts.select("first.place").unionByName(placed.where("component is null").select("place"))
    return marked.where("not maybe").select("row.own.*").unionByName(held.join(stay, "place", "left_semi").select("row.own.*"))
