"""Link documents whose sets of word shingles are similar, and give each its group.

Two sets of similarity t or more can't differ in more than a small share of
their tokens. So if each document's rarest tokens are listed until an allowed
difference can't remove them all, both lists share a token. A frequent token
says little, though: here frequent tokens count in combinations of two or three.
Losing one token of a class takes away fewer combinations than tokens are
listed, so a document's list extends until the bound holds again.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.components import connected_components
from flowsieve.llm.hashing import LOWER, distinct_by_text, mix, shingle_hashes, text_slices
from flowsieve.llm.shared_hashes import Hasher, is_drawn, shared_hashes
from flowsieve.session import checkpoint

#: Tokens that up to so many documents hold are indexed in combinations of so many.
CLASSES = ((64, 1), (4096, 2), (math.inf, 3))
#: Sets below this size index single tokens only: they have too few for combinations.
SMALL_SET = 20
#: All remaining pairs are compared once there are at most so many for each row of the index.
PAIRS_PER_ENTRY = 16
#: One in so many shingles tells which documents can have a similar one at all.
DRAWN = 4
#: Tables of one or two numbers a row are sent to all tasks if they have no more rows than this, and else shuffled.
BROADCAST_ROWS = 2_000_000


def set_keys(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """One key for each text's set of hashes, given each once and by text."""
    total = np.zeros(len(owner) + 1, dtype=np.uint64)
    np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), out=total[1:])
    edge = np.searchsorted(owner, np.arange(n + 1))
    return (total[edge[1:]] - total[edge[:-1]]).view(np.int64)


def list_combinations(size: int, tokens: list[tuple[int, int]], percent: int) -> set[int]:
    """Index entries of a set of ``size`` tokens, of which ``tokens`` are shared: (documents that hold it, token), rarest first.

    Any two sets with a similarity of ``percent`` or more share an entry.
    Similar sets have similar sizes, so entries carry a level of the size; a set
    has entries at its own level and the next, where a larger partner may be.
    """
    lacking = size - -(-percent * size // 100)  # tokens that a partner may lack
    need = lacking + 1 - (size - len(tokens))  # those that nobody shares are lacking already
    entries: set[int] = set()
    if need <= 0:
        return entries
    step = -math.log(percent / 100 - 1e-3)
    own = int(math.log(size) / step)
    for level in (own, own + 1):
        usual = math.exp(level * step)
        groups = {k: max(1, int((1 - percent / 100) * usual / (k + 1))) for _, k in CLASSES}
        listed = defaultdict(list)
        left = need
        for count, token in tokens:
            k = next(k for most, k in CLASSES if count <= most) if usual >= SMALL_SET / (percent / 100) ** 2 else 1
            same = listed[k, token % groups[k]]
            entries.update(hash((level, *others, token)) for others in combinations(same, k - 1))
            same.append(token)
            left -= len(same) >= k
            if not left:
                break
    return entries


def _sent_if_small(table: DataFrame) -> DataFrame:
    """Compute the table, and have it broadcast in a join if it is small."""
    table = checkpoint(table)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _frequent(tokens: DataFrame) -> DataFrame:
    """Tokens (node, token) held by more documents than the first class allows, as ``frequent`` (count, token) of each node."""
    counts = tokens.groupBy("token").agg(F.count("*").alias("count")).where(F.col("count") > CLASSES[0][0])
    return tokens.join(_sent_if_small(counts), "token").groupBy("node").agg(F.collect_list(F.struct("count", "token")).alias("frequent"))


def _index(sets: DataFrame, percent: int) -> DataFrame:
    """Index entries (entry, node, weight) that several sets share; a node weighs more the more documents hold its tokens.

    Of entries that the same sets share, one stays.
    """

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, weights, found = [], [], []
            for node, size, tokens, frequent in zip(*(batch.column(c).to_pylist() for c in ("node", "size", "tokens", "frequent")), strict=True):
                counts = {f["token"]: f["count"] for f in frequent or ()}
                entries = list_combinations(size, sorted((counts.get(t, 0), t) for t in tokens), percent)
                found += entries
                nodes += [node] * len(entries)
                weights += [sum(counts.values()) // size] * len(entries)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (found, nodes, weights)], ["entry", "node", "weight"])

    frequent = _frequent(sets.select("node", F.explode("tokens").alias("token")))
    index = checkpoint(sets.join(frequent, "node", "left").select("node", "size", "tokens", "frequent").mapInArrow(combine, "entry long, node long, weight long"))
    members = index.groupBy("entry").agg(F.count("*").alias("count"), F.bit_xor(F.xxhash64("node")).alias("members")).where("count > 1")
    return index.join(members.groupBy("count", "members").agg(F.min("entry").alias("entry")).select("entry"), "entry", "left_semi")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with the size and tokens of both."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("size").alias(f"{name}_size"), F.col("tokens").alias(f"{name}_tokens"))
    return pairs.join(side("a"), "a").join(side("b"), "b")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that are similar."""
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    both = _with_sets(pairs, sets).select("a", "b", common.alias("common"), (F.col("a_size") + F.col("b_size")).alias("sizes"))
    return both.where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare sets b with the leader a of their index entry.

    Returns the pairs that are at least loosely similar: ``linked``, ``near`` (so
    similar that whatever links with b is in this table too), and ``listed``, the
    first tokens in which b differs from a, of which ``short`` count for all.

    Let b and another set c link, but b not with a. By the sizes of the differences
    from a, those of b and c then share more than about half of c's. So the two
    lists below share a token: the short one of c, and the long one of b. Random
    changes to copies of one text hardly ever agree so far, and give no pair.
    """
    tokens = lambda x, y: F.array_sort(F.array_except(f"{x}_tokens", f"{y}_tokens"))
    alone = (F.col("a_size") - F.size("a_tokens")).cast("long")  # tokens that only the leader has, so all others lack them
    lacked = F.when(alone > 0, F.sequence(F.lit(1).cast("long"), alone)).otherwise(F.array().cast("array<long>"))
    both = _with_sets(pairs, sets).select("a", "b", "a_size", "b_size", tokens("b", "a").alias("added"), tokens("a", "b").alias("missing"), (F.size("b_tokens") - F.size(F.array_except("b_tokens", "a_tokens"))).alias("common"), lacked.alias("lacked"))
    both = both.withColumns({"union": F.expr("a_size + b_size - common"), "apart": F.expr("a_size + b_size - 2 * common"), "differing": F.concat("added", "missing", "lacked")})
    both = both.where(F.expr(f"100 * common >= {3 * percent - 200} * union"))
    short = F.size("differing") - F.floor(F.expr(f"({100 + percent} * apart - {100 - percent} * (b_size - a_size)) / {2 * (100 + percent)}"))
    long = F.size("differing") + 1 - F.greatest(F.lit(1), F.ceil(F.expr(f"apart - {100 - percent} * b_size / {percent}")))
    linked = F.expr(f"100 * common >= {percent} * union")
    listed = F.greatest(F.lit(0), short, F.when(~linked, long)).cast("int")
    return both.select("a", "b", linked.alias("linked"), F.expr(f"100 * common >= {2 * percent - 100} * union").alias("near"), short.alias("short"), F.slice("differing", F.lit(1), listed).alias("listed"))


def _link_groups(index: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components (node, component) of the similar sets among those that share an index entry.

    A group of thousands of near copies would give millions of pairs, though a
    few links join it. So each entry's sets are compared with a leader, the one
    whose tokens are the most common. Sets near it leave the entry: what else
    they link with shows in how both differ from the leader. Once few pairs
    remain, those outside an entry's largest component are compared with all its sets.
    """
    joined = index.sparkSession.createDataFrame([], "node long, component long")
    before = math.inf
    while True:
        known = checkpoint(index.join(joined, "node", "left").select("entry", "node", "weight", F.coalesce("component", "node").alias("component")))
        parts = known.groupBy("entry", "component").agg(F.count("*").alias("part"))
        groups = parts.groupBy("entry").agg(F.sum("part").alias("size"), F.max("part").alias("largest"), F.max_by("component", "part").alias("main")).where("size > largest")
        groups = checkpoint(groups)
        entries, pairs = groups.agg(F.sum("size"), F.sum(F.col("size") * (F.col("size") - F.col("largest")))).first()
        if not entries:
            return joined
        # Where leaders join little, the documents left are alike but not similar, and only comparing them all tells.
        last = pairs <= PAIRS_PER_ENTRY * entries or 2 * pairs > before
        if last:
            outside = known.join(groups.select("entry", "main"), "entry").where("component <> main").select("entry", F.col("node").alias("other"), F.col("component").alias("apart"))
            candidates = outside.join(known, "entry").where("component <> apart").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
            links = _verified(candidates.distinct(), sets, percent)
        else:
            known = known.join(groups.select("entry"), "entry")
            leaders = known.groupBy("entry").agg(F.max(F.struct("weight", "node"))["node"].alias("a"))
            led = known.join(leaders, "entry").where("node <> a").withColumnRenamed("node", "b")
            compared = checkpoint(_compared(led.select("a", "b").distinct(), sets, percent))
            differing = compared.select("a", "b", "linked", "short", F.posexplode("listed").alias("place", "token"))
            unlinked = differing.where("not linked").select("a", "token", F.col("b").alias("other"))
            candidates = differing.where("place < short").join(unlinked, ["a", "token"]).where("b <> other").select(F.least("b", "other").alias("a"), F.greatest("b", "other").alias("b"))
            links = compared.where("linked").select("a", "b").unionByName(_verified(candidates.distinct(), sets, percent))
            index = led.join(compared.where("near").select("a", "b"), ["a", "b"], "left_anti").select("entry", F.col("b").alias("node"), "weight")
        joined = connected_components(links.unionByName(joined.select(F.col("node").alias("a"), F.col("component").alias("b"))))
        if last:
            return joined
        before = pairs


def _with_partner(slim: DataFrame, sized: DataFrame, hashes_of: Hasher, percent: int) -> DataFrame:
    """Texts that may be similar to another one, judged by one in ``DRAWN`` of their shingles.

    A similar partner lacks few shingles of a text, so it lacks no more of those drawn.
    """
    drawn = shared_hashes(slim, hashes_of, earlier=False, id="id", keyer=set_keys, one_in=DRAWN)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = [len(np.unique(np.frombuffer(b"".join(h), dtype=np.int64))) for h in batch.column("hashes").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(shared, pa.int64())], ["node", "shared"])

    shared = drawn.mapInArrow(count, "node long, shared long")
    nodes = sized.where("size > 0").groupBy("node").agg(F.max("size").alias("size"), F.max("drawn").alias("drawn"), F.min("content").alias("content"))
    lacking = F.col("drawn") - F.coalesce("shared", F.lit(0))
    chosen = nodes.join(shared, "node", "left").where(100 * lacking <= (100 - percent) * F.col("size")).select("content").distinct()
    return checkpoint(slim.join(_sent_if_small(chosen), F.xxhash64("text") == F.col("content"), "left_semi"))


def link_similar(docs: DataFrame, width: int = 4, percent: int = 85, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents by the similarity of their sets of ``width``-word shingles.

    Words are compared with A to Z lower-cased; a text with fewer words has its
    whole sequence as the one shingle. Two documents link when their shared
    shingles are at least ``percent`` of all shingles of both. Returns one row
    per row of ``docs``: the id, ``n_shingles`` and ``component_id``, the
    smallest id reachable by links, itself included.

    Null texts and texts without words link with nothing. Documents with equal
    sets are compared as one. Rows without id take part, and get the smallest id
    of their group, or null. Two different sets, or shingles, pass for the same
    with a probability of about 2**-62.
    """

    def hashes_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return distinct_by_text(*shingle_hashes([t.translate(LOWER) for t in texts], width, short_as_one=True))

    def size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            hashes, owner = hashes_of(texts)
            sizes, drawn = (pa.array(np.bincount(o, minlength=len(texts)), pa.int64()) for o in (owner, owner[is_drawn(hashes, DRAWN)]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("content"), pa.array(set_keys(hashes, owner, len(texts))), sizes, drawn], ["id", "content", "node", "size", "drawn"])

    slim = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    sized = checkpoint(slim.withColumn("content", F.xxhash64("text")).mapInArrow(size, "id long, content long, node long, size long, drawn long"))
    nodes = sized.where("size > 0").groupBy("node").agg(F.max("size").alias("size"), F.min("id").alias("least"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.unique(np.frombuffer(b"".join(h), dtype=np.int64)) for h in batch.column("hashes").to_pylist()]
            keep = [100 * len(t) >= percent * n for t, n in zip(tokens, batch.column("size").to_pylist(), strict=True)]
            kept = pa.array([t for t, k in zip(tokens, keep, strict=True) if k], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c).filter(pa.array(keep)) for c in ("node", "size")), kept], ["node", "size", "tokens"])

    shared = shared_hashes(_with_partner(slim, sized, hashes_of, percent), hashes_of, earlier=False, id="id", keyer=set_keys).withColumnRenamed("id", "node")
    sets = checkpoint(shared.join(nodes, "node").select("node", "size", "hashes").mapInArrow(unpack, "node long, size long, tokens array<long>"))
    joined = _link_groups(_index(sets, percent), sets, percent)

    labelled = nodes.join(joined, "node", "left").select("node", "least", F.coalesce("component", "node").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = labelled.join(smallest, "component").select("node", "component_id")
    alone = F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id"))
    return sized.join(groups, "node", "left").select(F.col("id").alias(id), F.col("size").alias("n_shingles"), alone.alias("component_id"))
