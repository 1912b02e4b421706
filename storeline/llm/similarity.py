"""Exact Jaccard join of texts by their word shingles, in metric regions.

Jaccard distance is a metric, and for sets of given sizes a bound on it is a
bound on the size of their symmetric difference. That difference is what all
steps work with:

1. Equal shingle sets become one member.
2. Every set is split into more facets than its difference from a linked set
   can touch, so linked sets agree on a whole facet. The least member that
   agrees with a set on a facet is a pivot of it. A set joins the regions of
   its first pivots, as many as it takes to meet every set that it may be linked
   with, which replicates the sets on the boundary between regions. A set that
   agrees with others on too few facets to be linked with any joins none.
3. A region that fits in a task is joined there. In a larger one sets are described
   by their difference from what most of them have in common, which is short. Those
   linked to the member nearest to that centre are connected through it. Only the
   others are compared with all sets of the region, group by group.

No text is compared with all others and no link is missed. In a space where
unrelated texts all have distance 1, distances to a few global pivots would
put every text into every region; the facets replace them at the first level.

Defined results: a text without words (or null) has no shingles and is linked
with nothing; fewer words than a shingle make one shingle. Rows that repeat a
``doc_id`` count as copies of that document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.arrays import LOWERED, find_words, mix, text_slices, utf8, word_hashes
from storeline.llm.components import connected_components
from storeline.llm.store import written

REGION_ELEMENTS = 400_000
SLOT_BITS = 25
_SEED = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes."""
    data, offsets = utf8(texts)
    data = LOWERED[data]
    words = find_words(data, offsets)
    hashes, first = word_hashes(data, words), words.first
    count = max(len(hashes) - width + 1, 0)
    shingles = np.full(count, _SEED)
    for k in range(width):
        shingles = mix(shingles + hashes[k:k + count])
    sets = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= width:
            sets.append(np.unique(shingles[start:end - width + 1]))
        elif end > start:
            short = np.full(1, np.uint64(end - start))
            for k in range(start, end):
                short = mix(short + hashes[k:k + 1])
            sets.append(short)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def facet_keys(elements: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """One key for each facet of a set, and how many of them it must share to be linked.

    Sizes fall into classes whose bounds grow by 100 / percent. Linked sets are
    in the same class or in neighbouring ones, so a set is split once for each
    of the two pairs of classes that it can meet in; the last bit of a key tells
    which. Where linked sets differ in at most ``apart`` elements, they differ in
    no more facets. Some facets beyond that number make linked sets share several,
    which sets that only quote the same passage seldom do.
    """
    size, keys, needed = len(elements), [], [0, 0]
    size_class = math.floor(math.log(size * (1 + 1e-12)) / math.log(100 / percent)) if size else 0
    for level in (size_class - 1, size_class):
        # The smaller set is in class ``level``, the other one at most 100 / percent as large.
        both = math.ceil((100 / percent) ** (level + 1) * (1 + 100 / percent))
        apart = both * (100 - percent) // (100 + percent)
        if apart < 1 or size == 0:
            continue
        facets = apart + 1 + apart // 8
        facet = ((elements >> np.uint64(32)) * np.uint64(facets)) >> np.uint64(32)
        bounds = np.searchsorted(facet, np.arange(facets + 1, dtype=np.uint64))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(mix(elements), out=sums[1:])
        place = np.arange(facets, dtype=np.uint64) + np.uint64((level + 2) << 40)
        found = mix((sums[bounds[1:]] - sums[bounds[:-1]]) ^ mix(place))
        filled = bounds[1:] > bounds[:-1]
        # With enough filled facets one of them must agree, so the empty ones tell nothing.
        needed[level & 1] = max(1, int(filled.sum()) - apart)
        if filled.sum() > apart:
            found = found[filled]
        keys.append(found & ~np.uint64(1) | np.uint64(level & 1))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64), needed


def _set_id(elements: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(elements.tobytes(), digest_size=8).digest(), "little", signed=True)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _profiler(width: int, percent: int) -> Callable:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), width)
            needed = pa.array([facet_keys(s, percent)[1] for s in sets], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_id(s) for s in sets], pa.int64()), needed],
                ["doc_id", "n_shingles", "member", "needed"])
    return profile


def _facet_lister(width: int, percent: int) -> Callable:
    def facets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), width)
            keys = [facet_keys(s, percent)[0] for s in sets]
            members = np.repeat(np.array([_set_id(s) for s in sets], np.int64), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(members), pa.array(np.concatenate(keys).view(np.int64))],
                                             ["member", "facet"])
    return facets


def _shared_facets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by facet and member those whose facet has several members, with the least of these as pivot.

    One pass over the rows; of the last facet only its least and latest member are kept between batches.
    """
    facet = latest = least = np.zeros(0, np.int64)
    alone = False
    for batch in batches:
        facets = np.append(facet, batch.column("facet").to_numpy())
        members = np.append(latest, batch.column("member").to_numpy())
        new = np.ones(len(facets), bool)
        new[1:] = (facets[1:] != facets[:-1]) | (members[1:] != members[:-1])
        facets, members = facets[new], members[new]
        if len(facets) == 0:
            continue
        begins = np.append(True, facets[1:] != facets[:-1])
        pivots = members[np.maximum.accumulate(np.where(begins, np.arange(len(facets)), 0))]
        if len(facet):
            pivots[facets == facet[0]] = least[0]
        shared = ~begins
        shared[:-1] |= ~begins[1:]
        if len(facet) and not alone:
            shared[0] = False  # The batch before has listed it.
        known_alone = begins[-1] and (len(facets) > 1 or len(facet) == 0 or alone)
        facet, latest, least, alone = facets[-1:], members[-1:], pivots[-1:], bool(known_alone)
        yield pa.RecordBatch.from_arrays([pa.array(members[shared]), pa.array(facets[shared] & 1), pa.array(pivots[shared])],
                                         ["member", "side", "pivot"])


def _read_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Replace each ``text`` by its shingles, as the difference from an empty set."""
    for batch in text_slices(batches):
        sets = shingle_sets(batch.column("text"), width)
        yield pa.RecordBatch.from_arrays(
            [batch.column("region"), batch.column("member"), batch.column("size"), _lists(sets)],
            ["region", "member", "size", "difference"])


def close_pairs(sizes: np.ndarray, differences: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a region that are linked, directly or through others.

    ``differences`` describe each set by its difference from any common set.
    """
    count = len(sizes)
    near, total = 100 - percent, 100 + percent
    if count == 2:
        shared = len(np.intersect1d(*differences, assume_unique=True))
        apart = len(differences[0]) + len(differences[1]) - 2 * shared
        return [(0, 1)] if apart * total <= near * (sizes[0] + sizes[1]) else []
    owner = np.repeat(np.arange(count), [len(d) for d in differences])
    elements, element, frequency = np.unique(np.concatenate(differences), return_inverse=True, return_counts=True)
    # The pivot is the set nearest to what most sets have.
    pivot = int(np.argmax(np.bincount(owner, 2 * frequency[element] - count, count)))
    in_pivot = np.zeros(len(elements), bool)
    in_pivot[element[owner == pivot]] = True
    outside = ~in_pivot[element]
    missing = np.ones((count, int(in_pivot.sum())), bool)
    column = np.cumsum(in_pivot) - 1
    missing[owner[~outside], column[element[~outside]]] = False
    lacks_owner, lacks = np.nonzero(missing)
    owner = np.concatenate([owner[outside], lacks_owner])
    element = np.concatenate([element[outside], np.flatnonzero(in_pivot)[lacks]])
    apart = np.bincount(owner, minlength=count)
    in_ball = apart * total <= near * (sizes + sizes[pivot])
    links = [(pivot, i) for i in np.flatnonzero(in_ball).tolist() if i != pivot]
    by_element = np.argsort(element, kind="stable")
    postings = owner[by_element]
    begins = np.searchsorted(element[by_element], np.arange(len(elements) + 1))
    by_owner = np.argsort(owner, kind="stable")
    own, owned = element[by_owner], np.searchsorted(owner[by_owner], np.arange(count + 1))
    for i in np.flatnonzero(~in_ball).tolist():
        mine = own[owned[i]:owned[i + 1]]
        mine = mine[begins[mine + 1] - begins[mine] > 1]
        if len(mine) == 0:
            continue
        shared = np.bincount(np.concatenate([postings[begins[e]:begins[e + 1]] for e in mine.tolist()]),
                             minlength=count)
        linked = (apart[i] + apart - 2 * shared) * total <= near * (sizes[i] + sizes)
        links.extend((i, j) for j in np.flatnonzero(linked & (shared > 0)).tolist() if j > i or in_ball[j])
    return links


def _region_joiner(percent: int, width: int | None = None) -> Callable:
    """Joins whole regions; with ``width``, rows hold texts instead of differences."""
    def links_of(rows: list[tuple[int, int, np.ndarray]]) -> list[tuple[int, int]]:
        rows = list({member: (member, size, difference) for member, size, difference in rows}.values())
        if len(rows) < 2:
            return []
        pairs = close_pairs(np.array([r[1] for r in rows]), [r[2] for r in rows], percent)
        return [(rows[i][0], rows[j][0]) for i, j in pairs]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by region; a region may span batches."""
        region, rows = None, []
        for batch in _read_sets(batches, width) if width else batches:
            found = []
            lists = batch.column("difference")
            ends = lists.offsets.to_numpy()
            values = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
            for k, (key, member, size) in enumerate(zip(*(batch.column(c).to_pylist()
                                                          for c in ("region", "member", "size")))):
                if key != region:
                    found.extend(links_of(rows))
                    region, rows = key, []
                rows.append((member, size, values[ends[k]:ends[k + 1]]))
            rows = [(member, size, difference.copy()) for member, size, difference in rows]
            yield _link_batch(found)
        yield _link_batch(links_of(rows))
    return join


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _probably_listed(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose ``doc_id`` is among ``ids``, and a few others, found without moving any text.

    Every task holds one bit for each slot that ids are hashed to. The fuller the
    slots, the more texts pass in vain; the join that follows drops them.
    """
    slot = f"shiftrightunsigned(xxhash64(doc_id), {64 - SLOT_BITS})"
    rows = (ids.groupBy(F.expr(f"shiftright({slot}, 6)").alias("word"))
            .agg(F.expr(f"bit_or(shiftleft(1L, cast({slot} & 63 as int)))").alias("bits")).toPandas())
    words = np.zeros(1 << (SLOT_BITS - 6), np.int64)
    words[rows["word"]] = rows["bits"]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            yield batch.filter(pa.array((words[slots >> 6] >> (slots & 63)) & 1 == 1)).select(["doc_id", "text"])
    return texts.select("doc_id", "text", F.expr(slot).alias("slot")).mapInArrow(listed, texts.select("doc_id", "text").schema)


def _described_from_centre(sets: DataFrame) -> DataFrame:
    """Describe each set by its difference from the elements that most sets of its region have."""
    members = sets.groupBy("region").agg(F.count("*").alias("members"))
    common = (sets.select("region", F.explode("difference").alias("element")).groupBy("region", "element").agg(F.count("*").alias("n"))
              .join(members, "region").where("2 * n > members").groupBy("region").agg(F.collect_list("element").alias("common")))
    centre = F.coalesce("common", F.array().cast("array<long>"))
    return (sets.join(common, "region", "left")
            .select("region", "member", "size", F.concat(F.array_except("difference", centre), F.array_except(centre, "difference"))
                    .alias("difference")))


def links_in_large_regions(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all linked members of regions too large for a task.

    Sets meet in a region because they are much alike, so their differences from
    its centre are short. The member nearest to the centre is the pivot. Sets linked
    to it are connected already; only the others (``far``) are compared with every
    set. Both sides are dealt into groups, and each pair of groups fits in a task.
    """
    described = written(_described_from_centre(sets), "described-members")
    pivots = (described.groupBy("region").agg(F.min(F.struct(F.size("difference"), "member", "size", "difference")).alias("p"))
              .select("region", F.col("p.member").alias("pivot"), F.col("p.size").alias("pivot_size"),
                      F.col("p.difference").alias("pivot_difference")))
    apart = F.size("difference") + F.size("pivot_difference") - 2 * F.size(F.array_intersect("difference", "pivot_difference"))
    far = apart * (100 + percent) > (100 - percent) * (F.col("size") + F.col("pivot_size"))
    compared = written(described.join(pivots, "region").withColumn("far", far).drop("pivot_size", "pivot_difference"), "compared-members")
    to_pivots = compared.where("not far and member <> pivot").select(F.col("member").alias("a"), F.col("pivot").alias("b"))

    elements = F.size("difference").cast("long") + 1
    in_groups = lambda n: F.when(F.col("elements") <= REGION_ELEMENTS, 1).otherwise(F.ceil(2 * n / REGION_ELEMENTS)).cast("int")
    groups = (compared.groupBy("region").agg(F.sum(elements).alias("elements"), F.sum(F.when(F.col("far"), elements)).alias("far_elements"))
              .where("far_elements > 0")
              .select("region", in_groups(F.col("far_elements")).alias("far_groups"), in_groups(F.col("elements")).alias("groups")))
    group = F.pmod(F.xxhash64("member"), "groups").cast("int")
    far_group = F.pmod(F.xxhash64("member"), "far_groups").cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("far_groups") - 1), lambda g: F.struct(g.alias("far_group"), group.alias("group")))
    met_by_far = F.transform(F.sequence(F.lit(0), F.col("groups") - 1), lambda g: F.struct(far_group.alias("far_group"), g.alias("group")))
    parts = (compared.join(groups, "region")
             .withColumn("part", F.explode(F.when(F.col("far"), F.array_union(met, met_by_far)).otherwise(met)))
             .select(F.xxhash64("region", "part").alias("region"), "member", "size", "difference"))
    return to_pivots.unionByName(parts.repartition("region").sortWithinPartitions("region")
                                 .mapInArrow(_region_joiner(percent), "a long, b long"))


def similar_texts(documents: DataFrame, percent: int = 90, width: int = 3) -> DataFrame:
    """Per document its number of distinct shingles and the least ``doc_id`` it is connected to.

    Two documents are linked when their shingle sets have a Jaccard similarity
    of at least ``percent`` / 100.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = written(texts.mapInArrow(_profiler(width, percent),
                                        "doc_id long, n_shingles long, member long, needed array<int>"), "profiles")
    # Texts are read again here and below: they take less room than their shingles and facets.
    shared = (texts.mapInArrow(_facet_lister(width, percent), "member long, facet long")
              .repartition("facet").sortWithinPartitions("facet", "member")
              .mapInArrow(_shared_facets, "member long, side long, pivot long")
              .groupBy("member", "side").agg(F.sort_array(F.collect_list("pivot")).alias("pivots")))
    examples = profiles.groupBy("member").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"),
                                              F.first("needed").alias("needed"))
    # With all facets in one order (those of no one else first, then by pivot), the first facet that two linked
    # sets agree on comes early in both: fewer than ``needed`` others may follow it. Later ones open no region.
    early = F.size("pivots") - F.get("needed", F.col("side").cast("int")) + 1
    regions = written(shared.join(examples, "member").where(early > 0)
                      .select("member", "doc_id", "size", F.explode(F.array_distinct(F.slice("pivots", F.lit(1), early))).alias("region"))
                      .distinct(), "region-members")
    weights = regions.groupBy("region").agg(
        (F.sum("size") > REGION_ELEMENTS).alias("large"), F.count("*").alias("members")).where("members > 1")
    placed = written(regions.join(weights, "region"), "placed-members")
    members = _probably_listed(texts, placed).join(placed, "doc_id").select("region", "member", "size", "text", "large")
    links = (members.where("not large").drop("large").repartition("region").sortWithinPartitions("region")
             .mapInArrow(_region_joiner(percent, width), "a long, b long"))
    large = placed.where("large")
    if not large.isEmpty():
        sets = written(members.where("large").drop("large").mapInArrow(
            lambda batches: _read_sets(batches, width),
            "region long, member long, size long, difference array<long>"), "large-regions")
        links = links.unionByName(links_in_large_regions(sets, percent))
    roots = connected_components(links)
    placed = (profiles.select("doc_id", "n_shingles", "member").join(roots, F.col("member") == F.col("node"), "left")
              .select("doc_id", "n_shingles", F.coalesce("root", "member").alias("root")))
    least = placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    return (placed.join(least, "root", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")))


def keep_one_of_similar(documents: DataFrame, percent: int = 90, width: int = 3) -> DataFrame:
    """The documents that are the first of their component, with all their columns."""
    firsts = (similar_texts(documents, percent, width).where("component_id <=> doc_id")
              .select(F.col("doc_id").alias("first_id")))
    return documents.join(firsts, documents["doc_id"].eqNullSafe(firsts["first_id"]), "left_semi")
