"""Documents whose sets of word shingles are similar, found exactly by partition-and-enumerate signatures.

Two sets link when `100 * |A and B| >= percent * |A or B|`. Sets are put into bands of
nearly equal size. Linked sets of a band differ in at most k features, with k known from
the band. The feature domain (64-bit shingle hashes) is cut into more than k equal ranges;
a set's signatures are the hashes of its features in each range. As k differences touch at
most k ranges, linked sets agree on one range at least, and so share a signature.

Ranges without features would match by being empty. They are left out: if one of the two
sets has features in more than k ranges, then one range that agrees is not empty. Sets that
have fewer take another cut of the domain as well, and in the last one sign empty ranges too.

Sets that share a signature are compared with the smallest one there. Large families of near
copies are then still in many groups, and comparing all of them with each other would cost the
square of their number. So first all sets of a signature are measured against its hub, the set
that shares the most signatures with others. That joins what is near the hub; and the distances
to it tell, by the triangle inequality, which of the others can't be near each other either.
The few pairs that stay possible are compared directly, so that no link is lost.

Features that only one of the compared sets has are differences to every other set. They add to
both bounds, which is what makes them sharp: copies that differ in their own way are far apart.

Before texts are compared, profiles are: how many features fall into each of 256 bins. Two sets
differ in at least as many features as their profiles do, which rules most pairs out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stmtvault.llm.components import connected_components
from stmtvault.llm.repeats import BLOCK_ROWS, SCHEMA, Settler, repeated, unseen
from stmtvault.llm.scratch import saved
from stmtvault.llm.words import Words, chunks, expand, mix, span_hashes

CUTS = 4
BAND_GROWTH = 1.25
BINS = 256


def most_different(size: int, percent: int) -> int:
    """The largest symmetric difference of two linked sets that have at most `size` features each."""
    return 2 * size * (100 - percent) // (100 + percent)


def size_bands(largest: int, percent: int) -> np.ndarray:
    """The largest set size of every band, up to the band that holds `largest`; linked sets are at most one band apart."""
    top = 1
    while most_different(top + 1, percent) == 0:
        top += 1
    bands = [top]
    while bands[-1] < largest:
        bands.append(max(bands[-1] + 1, int(bands[-1] * BAND_GROWTH), bands[-1] * 100 // percent))
    return np.array(bands)


def ranges_per_band(bands: np.ndarray, percent: int) -> np.ndarray:
    """How many ranges the domain is cut into, so that nearly all sets of a band fill more than k of them.

    Worked out for the smallest sets that are signed in the band, with two standard deviations to spare.
    """
    k = np.array([most_different(int(top), percent) for top in bands])
    smallest = np.maximum(np.append(1, bands[:-1] + 1) * percent / 100, 1)
    ranges = k + 1.0
    for _ in range(20):
        load = smallest / ranges
        empty = ranges * np.exp(-load)
        ranges = k + 1 + empty + 2 * np.sqrt(empty * np.maximum(1 - (1 + load) * np.exp(-load), 0))
    return np.where(k == 0, 1, np.ceil(ranges)).astype(np.int64)


def shingle_sets(texts: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, shingle hash), sorted and distinct. A shorter text is one shingle, an empty one has none."""
    words = Words(texts, fold_case=True)
    hashes = words.hashes()
    text, _, shingle = words.windows(hashes, words_each)
    short = np.flatnonzero((words.counts > 0) & (words.counts < words_each))
    whole = span_hashes(hashes, words.first[short], words.first[short + 1])
    text, shingle = np.concatenate([text, short]), np.concatenate([shingle, whole])
    return _distinct(text, shingle)


def _distinct(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums modulo 2^64 of the runs that begin at `starts`."""
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)])
    return np.diff(total[np.concatenate([starts, [len(values)]])])


def set_hashes(text: np.ndarray, shingle: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and hash of each text's set."""
    sizes = np.bincount(text, minlength=n)
    result = np.zeros(n, dtype=np.uint64)
    full = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[full]
    if len(full):
        result[full] = _sums(mix(shingle), starts)
    return sizes, mix(result + sizes.astype(np.uint64))


def signatures(text: np.ndarray, shingle: np.ndarray, n: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, signature) of every set, given as sorted distinct (text, shingle) rows."""
    sizes = np.bincount(text, minlength=n)
    bands = size_bands(int(sizes.max(initial=1)) * 2, percent)
    k = np.array([most_different(int(top), percent) for top in bands])
    ranges = ranges_per_band(bands, percent)
    own = np.searchsorted(bands, sizes)
    found = []
    for above in (0, 1):
        band = own + above
        reaches = (sizes > 0) if not above else (sizes > 0) & (100 * sizes >= percent * (bands[own] + 1))
        pick = reaches
        for cut in range(CUTS):
            rows = pick[text]
            t, s = text[rows], shingle[rows]
            if not len(t):
                break
            if cut:
                t, s = _distinct(t, mix(s + np.uint64(cut)))
            part = ((s >> np.uint64(32)) * ranges[band[t]].astype(np.uint64)) >> np.uint64(32)
            new = np.ones(len(t), dtype=bool)
            new[1:] = (t[1:] != t[:-1]) | (part[1:] != part[:-1])
            start = np.flatnonzero(new)
            owner, part = t[start], part[start]
            found.append((owner, _signature(_sums(mix(s), start), band[owner], part, cut)))
            filled = np.bincount(owner, minlength=n)
            pick = pick & (filled <= k[band])
            if cut == CUTS - 1:
                found.append(_empty_ranges(np.flatnonzero(pick), owner, part, ranges, band, cut))
    return np.concatenate([x[0] for x in found]) if found else text, np.concatenate([x[1] for x in found]) if found else shingle


def _signature(total: np.ndarray, band: np.ndarray, part: np.ndarray, cut: int) -> np.ndarray:
    place = (band.astype(np.uint64) << np.uint64(40)) + (np.uint64(cut) << np.uint64(36)) + part.astype(np.uint64)
    return mix(total + mix(place + np.uint64(1)))


def _empty_ranges(texts, owner, part, ranges, band, cut):
    every = np.repeat(texts, ranges[band[texts]])
    at = expand(np.zeros(len(texts), dtype=np.int64), ranges[band[texts]])
    taken = np.isin(every * (1 << 32) + at, owner * (1 << 32) + part.astype(np.int64))
    every, at = every[~taken], at[~taken]
    return every, _signature(np.zeros(len(every), dtype=np.uint64), band[every], at, cut)


def _sets(words_each: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            text, shingle = shingle_sets(part.column("text"), words_each)
            sizes, node = set_hashes(text, shingle, part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(node.view(np.int64), mask=sizes == 0), pa.array(sizes)],
                names=["doc_id", "text_key", "node", "n_shingles"],
            )

    return run


def _first_matches(words_each: int, percent: int) -> Callable:
    """Rows (key, node, partner): signatures, with those that meet inside the task already matched; others have no partner yet."""

    def settled(parts):
        key, node = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((node, key))
        key, node = key[order], node[order]
        new = np.ones(len(key), dtype=bool)
        new[1:] = key[1:] != key[:-1]
        start = np.flatnonzero(new)
        partner = np.repeat(node[start], np.diff(np.concatenate([start, [len(key)]])))
        pair = np.unique(np.stack([node[~new], partner[~new]]), axis=1)
        pair_key = mix(pair[0].view(np.uint64) + mix(pair[1].view(np.uint64)))
        key, node, partner = np.concatenate([key[new], pair_key]), np.concatenate([node[new], pair[0]]), np.concatenate([node[new], pair[1]])
        # Rows of a node in a row: the compressed shuffle then stores much of the node once.
        order = np.argsort(node, kind="stable")
        key, node, partner = key[order], node[order], partner[order]
        for i in range(0, len(key), 100_000):
            at = slice(i, i + 100_000)
            partners = pa.array(partner[at], mask=partner[at] == node[at])
            yield pa.RecordBatch.from_arrays([pa.array(key[at].view(np.int64)), pa.array(node[at]), partners], names=["key", "node", "partner"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, parts, rows = set(), [], 0
        for part in chunks(batches):
            text, shingle = shingle_sets(part.column("text"), words_each)
            sizes, node = set_hashes(text, shingle, part.num_rows)
            node = node.view(np.int64)
            new = np.zeros(part.num_rows, dtype=bool)
            new[unseen(node, seen)] = True
            keep = new[text]
            owner, key = signatures(text[keep], shingle[keep], part.num_rows, percent)
            parts.append((key, node[owner]))
            rows += len(key)
            if rows >= BLOCK_ROWS:
                yield from settled(parts)
                parts, rows = [], 0
        if rows:
            yield from settled(parts)

    return run


def _shingle_rows(words_each: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settler = Settler()
        for part in chunks(batches):
            text, shingle = shingle_sets(part.column("text"), words_each)
            yield from settler.add(shingle, part.column("node").to_numpy()[text], np.zeros(len(text)))
        yield from settler.release()

    return run


def _linkable(sizes: DataFrame, texts: DataFrame, words_each: int, percent: int) -> DataFrame:
    """(node, own, excess) of the sets that can link with another one, judged by the features they share with any.

    `own` features are in no other set. Two sets with the symmetric difference d link when
    (100 + percent) * d <= (100 - percent) * (sum of their sizes); `excess` is what a set's own
    features and size bring into this, so linked sets have a sum of at most 0.
    """
    shared = repeated(texts.select("node", "text").mapInArrow(_shingle_rows(words_each), SCHEMA))
    shared = shared.groupBy(F.col("owner").alias("node")).agg(F.count(F.lit(1)).alias("shared"))
    own, size = F.col("n_shingles") - F.col("shared"), F.col("n_shingles")
    excess = (100 + percent) * own - (100 - percent) * size
    return sizes.join(shared, "node").where(100 * F.col("shared") >= percent * size).select("node", own.alias("own"), excess.alias("excess"))


def _all_signatures(words_each: int, percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            text, shingle = shingle_sets(part.column("text"), words_each)
            owner, key = signatures(text, shingle, part.num_rows, percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), *(part.column(c).take(pa.array(owner)) for c in ("node", "own", "excess"))],
                names=["key", "node", "own", "excess"],
            )

    return run


def _measured(words_each: int, percent: int) -> Callable:
    """Adds `different`, the number of features that one set has and the other hasn't, and `linked`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text_a"):
            one, other = shingle_sets(part.column("text_a"), words_each), shingle_sets(part.column("text_b"), words_each)
            row, value = np.concatenate([one[0], other[0]]), np.concatenate([one[1], other[1]])
            order = np.lexsort((value, row))
            row, value = row[order], value[order]
            same = (row[1:] == row[:-1]) & (value[1:] == value[:-1])
            shared = np.bincount(row[1:][same], minlength=part.num_rows)
            union = np.bincount(row, minlength=part.num_rows) - shared
            linked = (100 * shared >= percent * union) & (union > 0)
            yield pa.RecordBatch.from_arrays(
                [part.column("a"), part.column("b"), pa.array(union - shared), pa.array(linked)], names=["a", "b", "different", "linked"]
            )

    return run


def profiles(text: np.ndarray, shingle: np.ndarray, n: int) -> np.ndarray:
    """Features of each text per bin, modulo 256."""
    found = np.zeros(n * BINS, dtype=np.uint8)
    np.add.at(found, text * BINS + (shingle % np.uint64(BINS)).astype(np.int64), np.uint8(1))
    return found.reshape(n, BINS)


def least_different(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The least symmetric difference that sets with these profiles can have."""
    apart = one - other
    return np.minimum(apart, -apart).sum(axis=1, dtype=np.int64)


def _profiles(words_each: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            text, shingle = shingle_sets(part.column("text"), words_each)
            rows = pa.array([x.tobytes() for x in profiles(text, shingle, part.num_rows)], pa.binary())
            sizes = pa.array(np.bincount(text, minlength=part.num_rows))
            yield pa.RecordBatch.from_arrays([part.column("node"), sizes, rows], names=["node", "size", "profile"])

    return run


def _possible(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            if not part.num_rows:
                continue
            one, other = (np.frombuffer(b"".join(part.column(c).to_pylist()), dtype=np.uint8).reshape(-1, BINS) for c in ("profile_a", "profile_b"))
            sizes = part.column("size_a").to_numpy() + part.column("size_b").to_numpy()
            near = (100 + percent) * least_different(one, other) <= (100 - percent) * sizes
            yield part.select(["a", "b"]).filter(pa.array(near))

    return run


def _sides(table: DataFrame, *columns: str) -> list[DataFrame]:
    return [table.select(F.col("node").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in columns)) for x in "ab"]


def _compared(pairs: DataFrame, texts: DataFrame, words_each: int, percent: int) -> DataFrame:
    """(a, b, different, linked) of every pair, from the texts of their sets."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    a, b = _sides(texts.join(wanted, "node", "left_semi"), "text")
    both = pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_measured(words_each, percent), "a long, b long, different long, linked boolean")


def _verified(pairs: DataFrame, texts: DataFrame, bins: DataFrame, words_each: int, percent: int) -> DataFrame:
    """The pairs that link, of those that their profiles don't rule out."""
    a, b = _sides(bins, "size", "profile")
    near = saved(pairs.join(a, "a").join(b, "b").mapInArrow(_possible(percent), "a long, b long"), "near")
    return _compared(near, texts, words_each, percent).where("linked").select("a", "b")


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))


def similar_sets(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Per row of `docs`: doc_id, text_key, n_shingles and the group of sets it belongs to.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. `text_key` is
    `xxhash64(text)`. `group` is null for texts without words, which link with nothing.
    Equal sets have equal 64-bit hashes and are compared once.
    """
    keyed = _keyed(docs)
    sets = saved(keyed.mapInArrow(_sets(words_each), "doc_id long, text_key long, node long, n_shingles long"), "sets")

    signed = keyed.select("text").mapInArrow(_first_matches(words_each, percent), "key long, node long, partner long")
    matches = signed.withColumn("partner", F.min(F.coalesce("partner", "node")).over(Window.partitionBy("key"))).where("node <> partner")
    pairs = saved(_ordered(matches, "node", "partner"), "candidates")

    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))).distinct()
    first = sets.groupBy("node").agg(F.min(F.struct("text_key", "doc_id")).alias("first"), F.max("n_shingles").alias("n_shingles"))
    chosen = saved(nodes.join(first, "node").select("node", "n_shingles", "first.text_key", "first.doc_id"), "compared")
    one_each = (keyed.text_key == chosen.text_key) & keyed.doc_id.eqNullSafe(chosen.doc_id)
    texts = saved(keyed.join(chosen, one_each).select("node", "text").dropDuplicates(["node"]), "compared-texts")
    linkable = saved(_linkable(chosen.select("node", "n_shingles"), texts, words_each, percent), "linkable")
    bins = saved(texts.mapInArrow(_profiles(words_each), "node long, size long, profile binary"), "profiles")
    a, b = _sides(linkable, "excess")
    likely = pairs.join(a, "a").join(b, "b").where("excess_a + excess_b <= 0").select("a", "b")
    roots = saved(connected_components(_verified(likely, texts, bins, words_each, percent)), "roots")

    signed = texts.join(linkable, "node").select("node", "text", "own", "excess").mapInArrow(
        _all_signatures(words_each, percent), "key long, node long, own long, excess long"
    )
    apart = saved(_still_apart(signed, roots), "apart")
    measured = None
    while True:
        hubs = saved(_hubs(apart), "hubs")
        to_hubs = hubs.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
        new = to_hubs if measured is None else to_hubs.join(measured, ["a", "b"], "left_anti")
        found = saved(_compared(new, texts, words_each, percent), "measured")
        measured = found if measured is None else measured.union(found)
        across = hubs.where("root <> hub_root").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
        more = saved(measured.where("linked").join(across, ["a", "b"], "left_semi").select("a", "b"), "links")
        if more.isEmpty():
            break
        roots = _joined(roots, more)
        apart = saved(_still_apart(apart, roots), "apart")
    rest = _possible_pairs(hubs, measured, percent).join(pairs, ["a", "b"], "left_anti")
    more = saved(_verified(rest, texts, bins, words_each, percent), "links")
    roots = roots if more.isEmpty() else _joined(roots, more)
    return sets.join(roots, "node", "left").select("doc_id", "text_key", "n_shingles", F.coalesce("root", "node").alias("group"))


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The groups that result when `links` are added."""
    return saved(connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links)), "roots")


def _still_apart(signed: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows of the signatures that occur in several groups, with their group as `root`."""
    rooted = signed.select("key", "node", "own", "excess").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("excess").alias("least"))
    return rooted.join(mixed.where("low <> high and least <= 0").select("key"), "key", "left_semi")


def _hubs(apart: DataFrame) -> DataFrame:
    """`apart` with each signature's hub and the hub's group."""
    shared = apart.join(apart.groupBy("key").count(), "key").groupBy("node").agg(F.sum("count").alias("shared"))
    hub = apart.join(shared, "node").groupBy("key").agg(F.max(F.struct("shared", "node", "root")).alias("hub"))
    return apart.join(hub.select("key", F.col("hub.node").alias("hub"), F.col("hub.root").alias("hub_root")), "key")


def _with_partner(placed: DataFrame) -> DataFrame:
    """The rows for which far + near is at most 0 with the best partner in another group of their signature."""
    groups = placed.groupBy("key", "root").agg(F.min("near").alias("near"))
    best = groups.groupBy("key").agg(F.min(F.struct("near", "root")).alias("best"))
    second = groups.join(best, "key").where("root <> best.root").groupBy("key").agg(F.min("near").alias("second"))
    partner = F.when(F.col("root") == F.col("best.root"), F.col("second")).otherwise(F.col("best.near"))
    return placed.join(best.join(second, "key"), "key").where(F.col("far") + partner <= 0).select(*placed.columns)


def _possible_pairs(hubs: DataFrame, measured: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share a signature and can link, judged by their distances to its hub.

    Of the features that several sets have, two sets differ in at least as many as their numbers of
    differences to the hub are apart. With `far` and `near` as below, x and y can link only if both
    far(x) + near(y) and near(x) + far(y) are at most 0. A set that fails this with the best
    partner outside its group is left out before any pairs are made.
    """
    to_hub = measured.select(F.col("a").alias("node"), F.col("b").alias("hub"), "different")
    beside = (100 + percent) * F.coalesce(F.col("different") - F.col("own"), F.col("own"))  # the hub itself isn't measured
    placed = hubs.join(to_hub, ["node", "hub"], "left")
    placed = placed.select("key", "node", "root", (F.col("excess") + beside).alias("far"), (F.col("excess") - beside).alias("near"))
    # The first pass leaves out sets that are far from all; the second one those that only had these as partners.
    left = saved(_with_partner(_with_partner(placed)), "possible")
    other = left.select("key", *[F.col(c).alias(f"other_{c}") for c in ("node", "root", "far", "near")])
    can_link = "node > other_node and root <> other_root and far + other_near <= 0 and near + other_far <= 0"
    return left.join(other, "key").where(can_link).select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()


def _ordered(pairs: DataFrame, one: str, other: str) -> DataFrame:
    return pairs.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).distinct()


def similar_document_groups(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Per row of `docs`: doc_id, n_shingles, and component_id, the smallest doc_id reachable over links.

    A text without words has its own doc_id as component_id.
    """
    sets = saved(similar_sets(docs, words_each, percent), "groups")
    smallest = sets.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return sets.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id")
    )


def one_per_group(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one row of each group of similar texts: the one with the smallest doc_id.

    Texts without words all stay. All columns stay, whatever their names.
    """
    sets = saved(similar_sets(docs, words_each, percent), "groups")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    kept = sets.where("group is not null").groupBy("group").agg(F.min(place).alias("first")).select("first.doc_id", "first.text_key")
    kept = kept.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    rows = sets.where("group is not null").groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).count()
    repeats = rows.where("count > 1").drop("count")
    whole = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    empty = sets.where("group is null").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    if repeats.isEmpty():
        return whole.join(kept.union(empty), same, "left_semi").select("row.*")
    twice = kept.join(repeats, (kept._id.eqNullSafe(repeats._id)) & (kept._key == repeats._key), "left_semi")
    once = kept.join(repeats, (kept._id.eqNullSafe(repeats._id)) & (kept._key == repeats._key), "left_anti")
    one_each = whole.join(twice, same, "left_semi").dropDuplicates(["doc_id", "text_key"])
    return whole.join(once.union(empty), same, "left_semi").union(one_each).select("row.*")
