"""Find documents that share most of their word shingles, exactly.

Documents with equal shingle sets form a class, and only classes are compared.

1. An index over all shingles, cut into ranges of hash values, tells which shingles occur
   in more than one class.  A class with too few of these can have no partner and leaves.
2. Large groups of near copies are tied together by comparing each class with a few of
   its likely partners, so that their members need no comparison with each other.
3. Classes of different groups are compared wherever they may still link.  Shingles are
   ordered from rare to common, and linked classes share one among the first few of each.
   Small sets are joined on pairs of their first shingles, which few other sets hold; sets
   whose pairs would cost more than the entries to scan are looked up in inverted lists.
   Bit sketches of both sets bound what they can share, so that a long list of texts that
   are merely related yields hardly more pairs than there are links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.components import connected_components
from keyedflow.llm.shingles import in_parts, mix, shingle_sets
from keyedflow.session import new_run_folder

_RANGE_SHINGLES = 2_000_000
_BYTES_PER_SHINGLE = 6
_HASH_BITS = 57
_SIGNATURES = 12
_SKETCH_WORDS = 16
# A row that is built and shuffled costs about as much as scanning so many entries of a list.
_ROW_COST = 50
# Up to so many first shingles travel with a set, so that a pair is found only once.
_CARRIED_KEYS = 32


def _saved(frame: DataFrame, label: str) -> DataFrame:
    folder = new_run_folder(frame.sparkSession, label)
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def classify(docs: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """Per document its key, the id of its shingle set (NULL if empty) and the set's size."""

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for part in in_parts(batch.column(1).to_pylist()) for s in shingle_sets(part, width)]
            ids = pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array([len(s) for s in sets], pa.int64())], names=["key", "set_id", "size"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(classes, f"key {kind}, set_id bigint, size bigint")


_LISTED = "at bigint, part bigint, owners binary, holders binary, entries binary"
_RETURNED = "part bigint, owners binary, entries binary"


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _listed(sets: dict[int, np.ndarray], ranges: int) -> pa.RecordBatch:
    """A part's shingles, one row for each range that holds any, and one row with the ids of its sets.

    Entries name their set by its place in the part; its whole id, which tells it from the sets of
    other parts, stands once in each range.
    """
    ids, shingles = np.array(list(sets), np.int64), np.concatenate(list(sets.values()))
    owners = np.repeat(np.arange(len(ids), dtype=np.uint16), [len(s) for s in sets.values()])
    at = (shingles >> np.uint64(32)) % np.uint64(ranges)
    order = np.argsort(at, kind="stable")
    owners, slots = owners[order], shingles[order].astype(np.uint32)
    found, first = np.unique(at[order], return_index=True)
    part = _set_id(ids)
    rows = [(part % ranges, part, None, None, ids.tobytes())]
    for number, i, j in zip(found, first, np.append(first[1:], len(order))):
        holders = ids[np.unique(owners[i:j])]
        rows.append((int(number), part, owners[i:j].tobytes(), holders.tobytes(), slots[i:j].tobytes()))
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
    return pa.RecordBatch.from_arrays(columns, names=["at", "part", "owners", "holders", "entries"])


def _repeated(table: pa.Table) -> pa.Table:
    """For one range, the shingles of more than one set, sent back to one part that holds the set."""
    named = pc.is_null(table.column("owners"))
    # Equal parts list the same sets in the same places, so one of them is enough.
    once = lambda rows: rows.take(np.unique(rows.column("part").to_numpy(), return_index=True)[1])
    names, lists = once(table.filter(named)), once(table.filter(pc.invert(named)))
    owners, slots = _joined(lists.column("owners"), np.uint16), _joined(lists.column("entries"), np.uint32)
    row = np.repeat(np.arange(len(lists)), pc.binary_length(lists.column("entries")).to_numpy() // 4)
    starts = np.ones(len(slots), bool)
    starts[1:] = (row[1:] != row[:-1]) | (owners[1:] != owners[:-1])
    # Equal ids get equal numbers, which take half their room.
    numbers = np.unique(_joined(lists.column("holders"), np.int64), return_inverse=True)[1].astype(np.uint32)
    sets = numbers[np.cumsum(starts) - 1]

    # Of the parts that hold copies of a set, every range picks the first.
    order = np.lexsort((row, sets, slots))
    row, owners, sets, slots = row[order], owners[order], sets[order], slots[order]
    new = np.ones(len(slots), bool)
    new[1:] = (slots[1:] != slots[:-1]) | (sets[1:] != sets[:-1])
    row, owners, slots = row[new], owners[new], slots[new]
    _, group, holders = np.unique(slots, return_inverse=True, return_counts=True)
    holders = holders[group]
    shared = holders > 1
    row, owners, slots, holders = row[shared], owners[shared], slots[shared], holders[shared]
    number = mix((slots.astype(np.uint64) << np.uint64(32)) | np.uint64(table.column("at")[0].as_py())) >> np.uint64(64 - _HASH_BITS)
    shingles = (np.log2(holders).astype(np.int64) << _HASH_BITS) | number.astype(np.int64)

    order = np.lexsort((owners, row))
    row, owners, shingles = row[order], owners[order], shingles[order]
    found, first = np.unique(row, return_index=True)
    cuts = list(zip(first, np.append(first[1:], len(row))))
    back = [lists.column("part").take(found), pa.array([owners[i:j].tobytes() for i, j in cuts], pa.binary()), pa.array([shingles[i:j].tobytes() for i, j in cuts], pa.binary())]
    return pa.concat_tables([names.select(["part", "owners", "entries"]), pa.table(back, names=["part", "owners", "entries"])])


def _gathered(table: pa.Table) -> pa.Table:
    """For one part, the shared shingles of each set that was sent back to it."""
    named = pc.is_null(table.column("owners"))
    ids, lists = _joined(table.filter(named).column("entries"), np.int64), table.filter(pc.invert(named))
    owners, shingles = _joined(lists.column("owners"), np.uint16), _joined(lists.column("entries"), np.int64)
    order = np.argsort(owners, kind="stable")
    found, first = np.unique(owners[order], return_index=True)
    shared = pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), pa.array(shingles[order]))
    return pa.table({"set_id": pa.array(ids[found], pa.int64()), "shingles": shared})


def shared_shingles(docs: DataFrame, width: int, text: str) -> DataFrame:
    """Per set, the shingles that at least one other set holds; sets without any are left out.

    A shingle is a long that orders by the number of sets holding it, in powers of two.
    Entries travel packed, first to their range of hash values and then back to the part of
    the documents that they came from, so the number of rows does not follow the number of
    shingles.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    ranges = max(8, -(-total // (_BYTES_PER_SHINGLE * _RANGE_SHINGLES)))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_parts(batch.column(0).to_pylist()):
                sets = {_set_id(s): s for s in shingle_sets(part, width) if len(s)}
                if sets:
                    yield _listed(sets, ranges)

    index = docs.select(F.col(text).alias("text")).mapInArrow(entries, _LISTED)
    back = index.groupBy("at").applyInArrow(_repeated, _RETURNED)
    return back.groupBy("part").applyInArrow(_gathered, "set_id bigint, shingles array<bigint>")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of sets that are alike enough."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"{name}_shingles"), F.col("size").alias(f"{name}_size"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return both.where(100 * shared >= percent * (F.col("a_size") + F.col("b_size") - shared)).select("a", "b")


def _sketched(sets: DataFrame) -> DataFrame:
    """``sets`` with ``sketch``: for each of 1024 slots, whether an odd number of shingles falls there.

    Two sets differ by at least as many shingles as their sketches differ by bits.
    """
    at = sets.columns.index("shingles")
    names = [*sets.columns, "sketch"]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(at)
            slots = mix(lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)) % np.uint64(64 * _SKETCH_WORDS)
            cuts = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
            odd = [np.packbits(np.bincount(slots[a:b].astype(np.int64), minlength=64 * _SKETCH_WORDS) & 1).view(np.int64) for a, b in zip(cuts, cuts[1:])]
            sketches = pa.ListArray.from_arrays(pa.array(np.arange(len(odd) + 1) * _SKETCH_WORDS, pa.int32()), pa.array(np.concatenate(odd or [np.zeros(0, np.int64)])))
            yield pa.RecordBatch.from_arrays([*batch.columns, sketches], names=names)

    return sets.mapInArrow(sketch, "set_id bigint, shingles array<bigint>, size bigint, sketch array<bigint>")


def _may_link(percent: int) -> Column:
    """Whether sizes and sketches of the sets a and b leave room for a link."""
    # What both must share at least, twice.
    needed = 2 * percent * (F.col("a_size") + F.col("b_size")) / (100 + percent)
    differing = sum((F.bit_count(F.get("a_sketch", F.lit(i)).bitwiseXOR(F.get("b_sketch", F.lit(i)))) for i in range(_SKETCH_WORDS)), F.lit(0))
    return (2 * F.least("a_shared", "b_shared") >= needed) & (F.col("a_shared") + F.col("b_shared") - differing >= needed)


def _least_hash(shingles: str, seed: int) -> Column:
    return F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, F.lit(seed))))


def _likely_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Each set with one representative for each of its minimum hashes, where they may link.

    For every other hash, the representative is the set whose shingles are held most widely: of
    edited copies, the one nearest to what they were copied from, and so the one that most of them
    link to.  For the rest it is any set, a different one each time: copies of copies may all be
    too far from the first text, but each is near many of the others.
    """
    signature = F.array(*[_least_hash("shingles", seed) for seed in range(_SIGNATURES)])
    spread = F.aggregate("shingles", F.lit(0).cast("long"), lambda total, x: total + F.shiftright(x, _HASH_BITS)) / F.col("size")
    traits = {"set_id": F.col("set_id"), "size": F.col("size"), "shared": F.size("shingles"), "sketch": F.col("sketch")}
    signed = sets.select(*[value.alias(f"a_{name}") for name, value in traits.items()], spread.alias("spread"), F.posexplode(signature).alias("seed", "least"))
    place = F.when(F.col("seed") % 2 == 0, F.col("spread")).otherwise(F.xxhash64("a_set_id", "seed").cast("double"))
    head = F.max_by(F.struct(*[F.col(f"a_{name}").alias(f"b_{name}") for name in traits]), F.struct(place, "a_set_id"))
    heads = signed.groupBy("seed", "least").agg(head.alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1").select("seed", "least", "head.*")
    pairs = signed.join(heads, ["seed", "least"]).where((F.col("a_set_id") != F.col("b_set_id")) & _may_link(percent))
    return pairs.select(F.col("a_set_id").alias("a"), F.col("b_set_id").alias("b")).distinct()


def _cross_pairs(entries: DataFrame, percent: int, word_of: Callable[[Column], Column]) -> DataFrame:
    """Pairs of sets of different groups that share a ``word`` and may be alike enough.

    Of all words that a pair shares, only ``word_of`` its common ``keys`` yields it, where both
    sets carry these.

    Lists held by one group alone go.  In the others, members of the largest group are
    not compared with each other, however many they are.
    """
    groups = entries.groupBy("word", "group").agg(F.count(F.lit(1)).alias("n"))
    main = groups.groupBy("word").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    listed = entries.join(main.select("word", "main"), "word")
    side = lambda name: [F.col(c).alias(f"{name}_{c}") for c in ("set_id", "size", "shared", "group", "main", "large", "sketch", "keys")]
    few = listed.where(F.col("group") != F.col("main")).select("word", *side("a"))
    every = listed.select("word", *side("b"))
    once = (F.col("b_group") == F.col("b_main")) | (F.col("a_set_id") < F.col("b_set_id"))
    wanted = F.col("a_large").isNull() | F.col("a_large") | F.col("b_large")
    first = F.coalesce(word_of(F.array_intersect("a_keys", "b_keys")) == F.col("word"), F.lit(True))
    pairs = few.join(every, "word").where((F.col("a_group") != F.col("b_group")) & once & wanted & _may_link(percent) & first)
    return pairs.select(F.least("a_set_id", "b_set_id").alias("a"), F.greatest("a_set_id", "b_set_id").alias("b")).distinct()


def _starts(sets: DataFrame, percent: int) -> DataFrame:
    """Each set's ``first`` rarest shingles, of which linked sets have one in common, and one more."""
    needed = F.ceil(F.col("size") * percent / 100)
    # Shingles held by no other set come first in the order, and are not listed.
    first = (F.size("shingles") - needed + 1).cast("int")
    start = F.slice(F.sort_array("shingles"), F.lit(1), first + 1)
    return sets.select("set_id", "size", "sketch", F.size("shingles").alias("shared"), needed.alias("needed"), first.alias("first"), start.alias("start"))


def _candidates(starts: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets of different groups that may be alike enough."""
    lists = starts.select(F.explode(F.slice("start", F.lit(1), F.col("first"))).alias("word")).groupBy("word").count()
    # A set of f first shingles costs f (f + 1) / 2 rows for pairs, or f scans of a list.
    scan = lists.agg(F.sum(F.col("count") * F.col("count")) / F.sum("count")).first()[0] or 1.0
    # Pairs find only partners that share two shingles at least.
    sized = starts.withColumn("large", (_ROW_COST * (F.col("first") + 1) > 2 * scan) | (F.col("needed") < 2))

    firsts = F.slice("start", F.lit(1), F.col("first"))
    # Every row of a set carries them, so long ones would grow with the square of the set.
    carried = lambda keys: F.when(F.size(keys) <= _CARRIED_KEYS, keys).alias("keys")
    scanned = sized.select("set_id", "size", "shared", "group", "sketch", "large", carried(firsts), F.explode(firsts).alias("word"))
    pairs = F.flatten(F.transform("start", lambda x, i: F.transform(F.slice("start", i + 2, F.size("start")), lambda y: F.xxhash64(x, y))))
    small = sized.where(~F.col("large"))
    enumerated = small.select("set_id", "size", "shared", "group", "sketch", F.lit(None).cast("boolean").alias("large"), carried(F.col("start")), F.explode(pairs).alias("word"))
    by_pair = _cross_pairs(enumerated, percent, lambda common: F.xxhash64(F.get(common, F.lit(0)), F.get(common, F.lit(1))))
    return by_pair.union(_cross_pairs(scanned, percent, lambda common: F.get(common, F.lit(0)))).distinct()


def link_similar(docs: DataFrame, percent: int = 75, width: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``.

    Documents link when their shared distinct ``width``-word shingles make up at least
    ``percent`` of all that either holds.  ``component_id`` is the smallest key reachable
    by links, the document's own included.

    NULL, empty and blank texts have no shingles and link with nothing; texts with fewer
    words than ``width`` are one shingle.  Repeated rows are returned once each.  A row
    without a key takes part, and gets the smallest key of its component, if any.  An
    empty table gives no rows.
    """
    classes = _saved(classify(docs, width, key, text), "shingle-sets")
    sizes = classes.where("set_id is not null").groupBy("set_id").agg(F.first("size").alias("size"), F.min("key").alias("least"))

    enough: Column = 100 * F.size("shingles") >= percent * F.col("size")
    sets = _saved(_sketched(shared_shingles(docs, width, text).join(sizes.select("set_id", "size"), "set_id").where(enough)), "shared-shingles")

    near = _saved(_links(_likely_pairs(sets, percent), sets, percent), "near-links")
    groups = connected_components(near)
    grouped = _starts(sets, percent).join(groups, F.col("set_id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "set_id"))
    links = near.union(_links(_candidates(_saved(grouped.drop("node", "component"), "grouped-sets"), percent), sets, percent))

    reached = connected_components(links)
    linked = reached.join(sizes, F.col("node") == F.col("set_id")).select("set_id", "component", "least")
    smallest = linked.groupBy("component").agg(F.min("least").alias("smallest"))
    found = sizes.join(linked.join(smallest, "component").select("set_id", "smallest"), "set_id", "left")
    component = found.select("set_id", F.coalesce("smallest", "least").alias("component_id"))
    joined = classes.join(component, "set_id", "left")
    return joined.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))
