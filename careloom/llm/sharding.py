"""Sharding by balanced label propagation (after Ugander and Backstrom, 2013), in built-in functions.

Linked documents start in random shards. In each pass a document asks to move to the shard that holds most of its
neighbours, and the moves with the highest gains are granted up to a quota of bytes for each pair of shards.
Documents without links cut none wherever they go, so in the end they fill every shard up to the same size.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    md5,
    pmod,
    shiftright,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from careloom.llm.documents import id_and_text
from careloom.operators.core.ordered import SlicedWindow
from careloom.operators.core.relational import lookup
from careloom.sources.storage import stored

# What a document takes in a shard besides its text.
RECORD_BYTES = 16

# Running sums are taken in slices by this many leading bits of a hash, so no task sorts a whole shard.
_SLICE_BITS = 12
# Documents above this share of a shard are placed before the others, which then even out what they left.
_LARGE_FRACTION = 0.04
# Links are often few compared with documents, so the passes are sized by their own data.
_EDGES_PER_TASK = 250_000


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    links: DataFrame | None = None,
    passes: int = 12,
    slack: float = 0.03,
) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and a gapless ``slot`` in that shard for every row.

    ``links(a, b)`` joins documents by ID; by default equal texts are linked. Size is the text's UTF-8 bytes, none
    for null, plus ``RECORD_BYTES``. No shard ends more than one document above the mean size, so a group too
    large for a shard is split. Rows that share an ID share its links, and a row without an ID has none. While
    they move, linked documents may exceed their even share of a shard by ``slack``.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    doc_id, text = id_and_text(docs)
    content = text.cast("binary")
    described = docs.select(
        doc_id,
        (length(content).cast("long") + RECORD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        unhex(md5(content)).alias("digest"),
        xxhash64(doc_id, text).alias("lot"),
    )
    rows = stored(described)
    mean = (rows.agg(F.sum("size")).first()[0] or 0) / n_shards

    pairs = (
        _link_identical_texts(rows)
        if links is None
        else links.select(*(col(end).cast("long") for end in "ab"))
    )
    both_ways = (
        struct(col(one).alias("doc_id"), col(other).alias("neighbour"))
        for one, other in ("ab", "ba")
    )
    edges = stored(
        pairs.filter(col("a") != col("b")).select(inline(array(*both_ways))).distinct()
    )
    linked = (
        rows.join(edges.select("doc_id").distinct(), "doc_id")
        .groupBy("doc_id")
        .agg(F.sum("size").alias("size"))
    )
    labels = stored(
        linked.withColumn("shard", pmod(xxhash64("doc_id"), lit(n_shards)).cast("int"))
    )
    linked_mean = (labels.agg(F.sum("size")).first()[0] or 0) / n_shards

    labels = _propagate_labels(
        labels, edges, max(mean, linked_mean * (1 + slack)), passes
    )
    placed = _balance_shards(rows.drop("digest"), labels, n_shards, mean)
    slotted = _with_running_sum(placed, ["shard"], lit(1)).withColumn(
        "slot", col("running") - 1
    )
    return slotted.select("doc_id", "size", "text_crc32", "shard", "slot")


def _link_identical_texts(rows: DataFrame) -> DataFrame:
    """A star for each group of equal texts, which connects it with one link per member."""
    groups = rows.groupBy("digest").agg(
        F.min("doc_id").alias("a"), F.count("doc_id").alias("copies")
    )
    members = lookup(rows, groups.filter(col("copies") > 1), "digest", "inner")
    return members.select("a", col("doc_id").alias("b"))


def _propagate_labels(
    labels: DataFrame, edges: DataFrame, capacity: float, passes: int
) -> DataFrame:
    """Stops early once no link is cut, or a pass in each direction has not brought the cut down."""
    cuts = []
    tasks = 1 + edges.count() // _EDGES_PER_TASK
    edges = edges.coalesce(tasks)
    labels = labels.coalesce(tasks)
    for number in range(passes):
        wishes = stored(
            _propose_moves(labels, edges, follow_lower=number % 2 == 0).coalesce(tasks)
        )
        cuts.append(wishes.agg(F.sum("n_cut")).first()[0])
        if not cuts[-1] or (number >= 2 and cuts[-1] >= cuts[-3]):
            break
        granted = _accept_moves_within_quota(wishes, capacity).select(
            "doc_id", col("target").alias("granted")
        )
        moved = wishes.join(granted, "doc_id", "left")
        labels = stored(
            moved.select(
                "doc_id", "size", coalesce("granted", "shard").alias("shard")
            ).coalesce(tasks)
        )
    return labels


def _propose_moves(
    labels: DataFrame, edges: DataFrame, follow_lower: bool
) -> DataFrame:
    """Each document's cut links, the ``target`` it would move to, and the links it would ``gain`` there.

    Two neighbours that moved towards each other would only swap places, so a document follows only neighbours
    with lower IDs in one pass and only those with higher IDs in the next.
    """
    whereabouts = labels.select(
        col("doc_id").alias("neighbour"), col("shard").alias("target")
    )
    leads = (col("neighbour") < col("doc_id")) == follow_lower
    votes = lookup(edges, whereabouts, "neighbour", "inner").groupBy("doc_id", "target")
    tally = labels.join(
        votes.agg(F.count("*").alias("n_links"), F.max(leads).alias("leads")), "doc_id"
    )

    at_home = col("target") == col("shard")
    offer = struct("n_links", xxhash64("doc_id", "target").alias("tie"), "target")
    best = F.max(when(~at_home & col("leads"), offer))
    return tally.groupBy("doc_id", "size", "shard").agg(
        F.sum(when(~at_home, col("n_links")).otherwise(0)).alias("n_cut"),
        best["target"].alias("target"),
        (best["n_links"] - F.sum(when(at_home, col("n_links")).otherwise(0))).alias(
            "gain"
        ),
    )


def _accept_moves_within_quota(wishes: DataFrame, capacity: float) -> DataFrame:
    """The wishes that fit their quota, highest gain first.

    Two shards may always exchange equal amounts. What a shard is asked to take beyond that shares its free room.
    """
    movers = wishes.filter(col("gain") > 0)
    asked = movers.groupBy("shard", "target").agg(F.sum("size").alias("asked"))
    loads = wishes.groupBy(col("shard").alias("target")).agg(
        F.sum("size").alias("load")
    )

    both_ways = Window.partitionBy(
        least("shard", "target"), greatest("shard", "target")
    )
    exchanged = when(
        F.count("*").over(both_ways) == 2, F.min("asked").over(both_ways)
    ).otherwise(0)
    flows = asked.withColumn("surplus", col("asked") - exchanged).join(loads, "target")
    room = greatest(capacity - col("load"), lit(0.0))
    admitted = least(
        try_divide(room, F.sum("surplus").over(Window.partitionBy("target"))), lit(1.0)
    )
    quotas = flows.select(
        "shard",
        "target",
        (col("asked") - col("surplus") * (1 - admitted)).alias("quota"),
    )

    queue = movers.withColumn("lot", xxhash64("doc_id", "target"))
    queued = _with_running_sum(queue, ["shard", "target"], col("size"), -col("gain"))
    return lookup(queued, quotas, ["shard", "target"], "inner").filter(
        col("running") <= col("quota")
    )


def _balance_shards(
    rows: DataFrame, labels: DataFrame, n_shards: int, mean: float
) -> DataFrame:
    """Leave linked rows where they are, up to the mean size of a shard, and pour the others into the room left."""
    labelled = lookup(rows, labels.select("doc_id", "shard"), "doc_id", row_id="lot")
    stays = when(col("running") <= mean, col("shard"))
    settled = stored(
        _with_running_sum(labelled, ["shard"], col("size"))
        .withColumn("shard", stays)
        .drop("running")
    )
    placed = settled.filter(isnotnull("shard"))
    loose = settled.filter(isnull("shard"))
    is_large = col("size") > _LARGE_FRACTION * mean
    if not loose.filter(is_large).isEmpty():
        placed = _fill_smallest_shards(placed, loose.filter(is_large), n_shards)
    return _fill_smallest_shards(placed, loose.filter(~is_large), n_shards)


def _fill_smallest_shards(
    placed: DataFrame, loose: DataFrame, n_shards: int
) -> DataFrame:
    """All rows, with the ``loose`` ones filling the emptiest shards up to one level."""
    sizes = dict(
        placed.unionByName(loose).groupBy("shard").agg(F.sum("size")).collect()
    )
    loads = [sizes.get(shard, 0) for shard in range(n_shards)]
    level = min(
        (sizes.get(None, 0) + held) / count
        for count, held in enumerate(accumulate(sorted(loads)), 1)
    )
    borders = list(accumulate(max(level - load, 0.0) for load in loads[:-1]))
    middle = col("running") - col("size") / 2
    poured = _with_running_sum(loose, ["shard"], col("size")).withColumn(
        "shard", _search_sorted(borders, middle)
    )
    return stored(placed.unionByName(poured.drop("running")))


def _with_running_sum(
    rows: DataFrame, keys: Sequence[str], value: Column, *first_by: Column
) -> DataFrame:
    """Add ``running``, the sum of ``value`` up to each row of a key, in the order of ``first_by`` and ``lot``."""
    slice_of = struct(*first_by, shiftright("lot", 64 - _SLICE_BITS))
    return SlicedWindow.by_value(
        rows, keys, [*first_by, "lot", "doc_id"], slice_of
    ).scan({"running": value})


def _search_sorted(borders: Sequence[float], value: Column) -> Column:
    """How many of the ascending ``borders`` are at most ``value``, by binary search."""
    table = array(*map(lit, borders)).cast("array<double>")
    steps = lit([2**power for power in range(len(borders).bit_length(), -1, -1)])
    return aggregate(
        steps,
        lit(0),
        lambda rank, step: when(
            get(table, rank + step - 1) <= value, rank + step
        ).otherwise(rank),
    )
