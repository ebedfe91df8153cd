"""Documents whose word shingles overlap, joined by a distributed T-occurrence search.

Two sets of shingles with Jaccard similarity of at least ``t`` share at least
``t * n`` shingles of either set of size ``n``. So if each set keeps its
``n - ceil(t * n) + 1`` rarest shingles, any two such sets share one of those. The search
follows DivideSkip: a document's rare shingles have short inverted lists, which are
merged (here by a shuffle on the shingle); its common shingles have long ones, which are
never merged but probed by binary search for the candidates that came out of the short
lists; and pairs that reach the required overlap are kept.

Equal sets count once from the start, however many documents have them. In a list of
many sets, each is first compared with its neighbours in size and with the smallest one.
What these links join into one component needs no more comparing. Of the rest, the closest
sets of different components come first, then all that is still apart, on small bitmaps
that rule out nearly all pairs without moving a set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.fingerprints import shingle_sets
from marquee.llm.store import stored
from marquee.llm.text import mix, read_documents, text_slices
from marquee.session import checked_broadcast

SHINGLE = 4
PERCENT = 85
NEIGHBOURS = 3
COMMON_IN_PARTITION = 4
COMMON_TOKENS = 1 << 20
COUNTER_BITS = 24
SKETCH_BITS = 11
FILTER_BITS = 26
POSTING = "token long, name long, n int"


def _sort_runs(values: np.ndarray, first: np.ndarray) -> None:
    """Sort each run of ``values`` in place."""
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        values[start:end].sort()


def distinct_sets(text: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, where each text's begin, and a
    64-bit name of each set that equal sets share (zero for an empty set)."""
    grams, first = shingle_sets(text, n, lower=True)
    _sort_runs(grams, first)
    new = np.ones(len(grams), dtype=bool)
    new[1:] = grams[1:] != grams[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    grams, first = grams[new], np.concatenate([[0], np.cumsum(new)])[first]
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(grams ^ np.uint64(0x5BD1E995)))])
    sizes = np.diff(first)
    names = mix((sums[first[1:]] - sums[first[:-1]]) * np.uint64(2) + mix(sizes.astype(np.uint64)))
    return grams, first, np.where(sizes > 0, names, np.uint64(0)).view(np.int64)


def _runs(first: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the items of the kept runs, and the run that each belongs to."""
    sizes = np.diff(first)[keep]
    run = np.repeat(np.arange(len(keep)), sizes)
    start = np.repeat(first[:-1][keep] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) if len(keep) else run
    return start + np.arange(len(run)), run


def _sketches(grams: np.ndarray, first: np.ndarray) -> list[bytes]:
    """A bitmap of each set's shingles, by the leading bits of their hashes."""
    cells = np.zeros((len(first) - 1, 1 << SKETCH_BITS), dtype=bool)
    cells[np.repeat(np.arange(len(cells)), np.diff(first)), grams >> np.uint64(64 - SKETCH_BITS)] = True
    return [row.tobytes() for row in np.packbits(cells, axis=1)]


def _wide_sketches(sizes: np.ndarray, grams: np.ndarray, first: np.ndarray) -> list[bytes | None]:
    """Bitmaps with a bit or more for each shingle, by the trailing bits of their hashes, of
    the sets that would fill most of a plain sketch."""
    wide: list[bytes | None] = [None] * len(sizes)
    for i in np.flatnonzero(sizes > 1 << (SKETCH_BITS - 1)).tolist():
        cells = np.zeros(1 << int(sizes[i] - 1).bit_length(), dtype=bool)
        cells[grams[first[i] : first[i + 1]] & np.uint64(len(cells) - 1)] = True
        wide[i] = np.packbits(cells).tobytes()
    return wide


def _most_similar_wide(n: int, wide: bytes, m: int, other: bytes) -> float:
    """``_most_similar`` for two wide sketches, the longer one folded to the length of the other."""
    bits = [np.frombuffer(x, dtype=np.uint64) for x in (wide, other)]
    width = min(map(len, bits))
    one, two = (np.bitwise_or.reduce(x.reshape(-1, width), axis=0) for x in bits)
    return float(_most_similar(np.int64(n), one, np.int64(m), two))


def _most_similar(n: np.ndarray, sketch: np.ndarray, m: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The highest per cent that sets of sizes ``n`` and ``m`` can share of all their
    shingles: every bit set in one sketch only stands for one that the other set lacks."""
    most = np.minimum(
        n - np.bitwise_count(sketch & ~other).sum(axis=-1, dtype=np.int64),
        m - np.bitwise_count(other & ~sketch).sum(axis=-1, dtype=np.int64),
    )
    return 100 * most / (n + m - most)


def _stacked(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), dtype=np.uint64).reshape(len(sketches), -1)


def _name_sets(n: int):
    """A row per document with its set's name, size and sketches, and a row per shingle that
    several sets of a partition share."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Two counters for each shingle: the lower one is rarely raised by other shingles.
        counters = np.zeros((2, 1 << COUNTER_BITS), dtype=np.uint8)
        for batch in batches:
            for part in text_slices(batch):
                grams, first, names = distinct_sets(part.column("text"), n)
                _, once = np.unique(names, return_index=True)
                tokens, counts = np.unique(grams[_runs(first, once)[0]], return_counts=True)
                upto = np.full(len(tokens), 255)
                for row, drop in zip(counters, (64 - COUNTER_BITS, 64 - 2 * COUNTER_BITS)):
                    cells = (tokens >> np.uint64(drop)) & np.uint64((1 << COUNTER_BITS) - 1)
                    row[cells] = raised = np.minimum(row[cells] + counts, 255)
                    upto = np.minimum(upto, raised)
                common = upto >= COMMON_IN_PARTITION
                tokens, counts = tokens[common].view(np.int64), counts[common]
                sizes, none = np.diff(first), pa.nulls(len(tokens), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.concat_arrays([part.column(c).cast(pa.int64()), pa.nulls(len(tokens), pa.int64())]) for c in ("doc_id", "text_key")),
                        pa.array(np.concatenate([names, tokens])),
                        pa.array(np.concatenate([sizes, counts])),
                        pa.concat_arrays([pa.array(_sketches(grams, first), pa.binary()), none]),
                        pa.concat_arrays([pa.array(_wide_sketches(sizes, grams, first), pa.binary()), none]),
                    ],
                    names=["doc_id", "text_key", "name", "n", "sketch", "wide"],
                )

    return name


def _common_shingles(named: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles and their counts, at most ``COMMON_TOKENS`` of them. They
    only decide which shingles are compared first, not which sets are linked."""
    counts = named.filter("sketch IS NULL").groupBy("name").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "name").limit(COMMON_TOKENS).toArrow()
    tokens = rows.column("name").to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], rows.column("n").to_numpy()[order]


def _rarest(n: int, percent: int, common: Broadcast):
    """A row per document and rare shingle: the inverted lists to merge."""

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, counts = common.value
        seen = np.empty(0, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch):
                grams, first, names = distinct_sets(part.column("text"), n)
                sizes = np.diff(first)
                _, once = np.unique(names, return_index=True)
                once = once[(names[once] != 0) & ~np.isin(names[once], seen)]
                seen = np.union1d(seen, names[once])
                places, run = _runs(first, once)
                grams = grams[places]
                weight = np.zeros(len(grams), dtype=np.int64)
                if len(tokens):
                    at = np.minimum(np.searchsorted(tokens, grams), len(tokens) - 1)
                    weight = np.where(tokens[at] == grams, counts[at], 0)
                # Shingles that are not common come first, in the order of their hashes.
                order = np.where(weight > 0, weight.astype(np.uint64) + np.uint64(1 << 63), grams >> np.uint64(1))
                start = np.concatenate([[0], np.cumsum(sizes[once])])
                few = sizes[once] - -(-sizes[once] * percent // 100) + 1
                kept = [
                    at + np.argsort(order[at:end], kind="stable")[:k]
                    for at, end, k in zip(start[:-1].tolist(), start[1:].tolist(), few.tolist())
                ]
                kept = np.concatenate([np.empty(0, dtype=np.int64), *kept])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(grams[kept].view(np.int64)),
                        pa.array(names[once][run[kept]]),
                        pa.array(sizes[once][run[kept]].astype(np.int32)),
                    ],
                    names=["token", "name", "n"],
                )

    return rare


def _inverted_lists(postings: DataFrame) -> DataFrame:
    """Tokens that two or more different sets hold: ``token``, ``name`` and size ``n`` of
    each set, and its ``place`` in the token's list by size."""
    by_size = Window.partitionBy("token").orderBy("n", "name")
    lists = postings.repartition("token").dropDuplicates()
    near = [F.lag(F.struct("name", "n"), k).over(by_size).alias(f"near_{k}") for k in range(1, NEIGHBOURS + 1)]
    lists = lists.select(
        "*",
        F.row_number().over(by_size).alias("place"),
        F.lead("name").over(by_size).isNull().alias("last"),
        F.first(F.struct("name", "n")).over(by_size).alias("near_0"),
        *near,
    )
    return stored(lists.filter("place > 1 OR NOT last").drop("last"), "lists")


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs of ``high`` and ``low`` names whose sketches allow the overlap."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            n, m = batch.column("n").to_numpy(), batch.column("m").to_numpy()
            fits = _most_similar(n, _stacked(batch.column("sketch")), m, _stacked(batch.column("other"))) >= percent
            wide, other = batch.column("wide"), batch.column("other_wide")
            for i in np.flatnonzero(fits & wide.is_valid().to_numpy(False) & other.is_valid().to_numpy(False)).tolist():
                fits[i] = _most_similar_wide(n[i], wide[i].as_py(), m[i], other[i].as_py()) >= percent
            yield batch.select(["high", "low"]).filter(pa.array(fits))

    both = pairs.join(sketches.withColumnRenamed("name", "high"), "high").join(sketches.toDF("low", "m", "other", "other_wide"), "low")
    return both.select("high", "low", "n", "sketch", "wide", "m", "other", "other_wide").mapInArrow(compare, "high long, low long")


def _close_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Neighbours in the inverted lists, as ``high`` and ``low`` names, whose sizes allow the overlap."""
    near = F.explode(F.array_compact(F.array(*[f"near_{k}" for k in range(NEIGHBOURS + 1)]))).alias("near")
    fits = F.least("n", "near.n") * 100 >= F.greatest("n", "near.n") * percent
    pairs = lists.select("name", "n", near).filter(fits & (F.col("name") != F.col("near.name")))
    return pairs.select(F.greatest("name", "near.name").alias("high"), F.least("name", "near.name").alias("low")).distinct()


def _pairs_apart(percent: int, closest: bool):
    """Pairs within inverted lists that are in different components and whose sketches
    allow the overlap; with ``closest``, only each component's most similar pair in a list.
    Rows come sorted by token and size; of a list, only the sketches of sets that are not
    yet too small for the current one are held."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token, held = None, None
        for batch in filter(len, batches):
            tokens = batch.column("token").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(tokens)) + 1).tolist(), len(tokens)]
            columns = [batch.column(c).to_numpy() for c in ("name", "n", "group")] + [_stacked(batch.column("sketch"))]
            found = [np.empty((0, 2), dtype=np.int64)]
            for start, end in zip(edges, edges[1:]):
                rows = [c[start:end] for c in columns]
                before = 0
                if tokens[start] == token:
                    before = len(held[0])
                    rows = [np.concatenate(both) for both in zip(held, rows)]
                name, n, group, sketch = rows
                smallest = np.searchsorted(100 * n, percent * n)
                best: dict[int, tuple[float, int, int]] = {}
                for i in range(before, len(n)):
                    lo = smallest[i]
                    other = lo + np.flatnonzero(group[lo:i] != group[i])
                    most = _most_similar(n[i], sketch[i], n[other], sketch[other])
                    if not closest:
                        other = other[most >= percent]
                        found.append(np.stack([name[other], np.full(len(other), name[i])], axis=1))
                    elif len(other) and most.max() >= percent:
                        at = most.argmax()
                        best[group[i]] = max(best.get(group[i], (0.0, 0, 0)), (most[at], name[i], name[other[at]]))
                found.extend(np.array([[one, other]]) for _, one, other in best.values())
                token, held = tokens[start], [c[smallest[-1] :] for c in rows]
            pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 1]), pa.array(pairs[:, 0])], names=["high", "low"])

    return compare


def _apart(lists: DataFrame, components: DataFrame, sketches: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Different ``high`` and ``low`` that ``_pairs_apart`` finds in lists of more sets than
    were compared as neighbours."""
    group = F.coalesce("component", "name").alias("group")
    placed = lists.join(components, lists["name"] == components["node"], "left").select("token", "name", "n", "place", group)
    apart = placed.groupBy("token").agg(F.min("group").alias("lo"), F.max("group").alias("hi"), F.max("place").alias("size"))
    apart = apart.filter((F.col("lo") < F.col("hi")) & (F.col("size") > NEIGHBOURS + 1)).select("token")
    placed = placed.join(apart, "token", "left_semi").join(sketches.select("name", "sketch"), "name")
    placed = placed.select("token", "name", "n", "group", "sketch").repartition("token").sortWithinPartitions("token", "n", "name")
    return placed.mapInArrow(_pairs_apart(percent, closest), "high long, low long").distinct()


def _linked(docs: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The candidate pairs that reach the required overlap, tested on their whole sets."""
    place = F.shiftrightunsigned("name", 64 - FILTER_BITS) + 1
    names = pairs.select(F.explode(F.array("high", "low")).alias("name"))
    bitmaps = names.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    # A bitmap of fixed size, whatever the number of pairs: sets outside it stay behind.
    wanted = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    for row in bitmaps.toLocalIterator():
        block = np.frombuffer(row["bits"], dtype=np.uint8)
        wanted[(row["bucket"] - 1) * len(block) :][: len(block)] = block
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch):
                grams, first, names = distinct_sets(part.column("text"), n)
                bit = names.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
                asked = (shared.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1
                _, once = np.unique(names, return_index=True)
                once = once[(asked[once] == 1) & ~np.isin(names[once], seen)]
                seen = np.union1d(seen, names[once])
                sets = [grams[first[i] : first[i + 1]].tobytes() for i in once]
                yield pa.RecordBatch.from_arrays([pa.array(names[once]), pa.array(sets, pa.binary())], names=["name", "shingles"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("one"), batch.column("other")):
                short, long = sorted((np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (one, other)), key=len)
                at = np.minimum(np.searchsorted(long, short), len(long) - 1)
                shared_count = int(np.count_nonzero(long[at] == short))
                keep.append(100 * shared_count >= percent * (len(short) + len(long) - shared_count))
            yield batch.select(["high", "low"]).filter(pa.array(keep, pa.bool_()))

    sets = docs.select("text").mapInArrow(whole_sets, "name long, shingles binary")
    sets = sets.repartition("name").dropDuplicates(["name"])
    both = pairs.join(sets.select(F.col("name").alias("high"), F.col("shingles").alias("one")), "high")
    both = both.join(sets.select(F.col("name").alias("low"), F.col("shingles").alias("other")), "low")
    return both.select("high", "low", "one", "other").mapInArrow(probe, "high long, low long")


def join_similar(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, its number of distinct shingles ``n_shingles``, and
    ``component_id``, the smallest id among the documents that links lead to.

    Two documents link when their shingles' intersection is at least ``percent`` per cent
    of their union. Letters A-Z count as lower case. A text with fewer words than a
    shingle is one shingle; a null text or one without words has none, links with nothing
    and is its own component. ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored. Repeated rows each get a row; a row without an id keeps a null component
    unless it links to a document that has one.
    """
    return lowest_ids(_members(docs, shingle, percent))


def _members(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Every document with its component, as ``groups_in_lists`` returns them."""
    docs = docs.select("doc_id", "text")
    named = name_sets(docs, shingle)
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(named))
    postings = docs.select("text").mapInArrow(_rarest(shingle, percent, common), POSTING)
    return groups_in_lists(docs, named, postings, shingle, percent)


def name_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """Each document's hash of its text ``text_key`` and its shingle set by ``name``, with its
    size ``n``, a ``sketch`` and, for a large set, a ``wide`` one; and, without a sketch, counts
    of the shingles that several sets share."""
    schema = "doc_id long, text_key long, name long, n long, sketch binary, wide binary"
    return stored(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(_name_sets(shingle), schema), "sets")


def groups_in_lists(docs: DataFrame, named: DataFrame, postings: DataFrame, shingle: int, percent: int) -> DataFrame:
    """A row per document, ``doc_id``, ``text_key`` and size ``n``, with the ``component`` of the
    sets that share a token of ``postings`` (columns ``token``, ``name`` and ``n``) and overlap
    by ``percent``. Every overlap is verified on the whole sets."""
    lists = _inverted_lists(postings)
    sketches = named.filter("sketch IS NOT NULL AND n > 0").select("name", "n", "sketch", "wide").dropDuplicates(["name"])
    pairs = stored(_possible(_close_pairs(lists, percent), sketches, percent), "pairs")
    components = connected_components(stored(_linked(docs, pairs, shingle, percent), "links"))

    # Lists that are still in several components: first compare the closest sets of those,
    # which joins most of them, then all that is still apart and not yet compared.
    for closest in (True, False):
        more = _apart(lists, components, sketches, percent, closest).join(pairs, ["high", "low"], "left_anti")
        more = stored(_possible(more, sketches, percent), "pairs")
        if more.isEmpty():
            continue
        pairs = pairs.union(more)
        found = stored(_linked(docs, more, shingle, percent), "links")
        if not found.isEmpty():
            # Components so far stand for their links, so only the new ones need contracting.
            components = connected_components(components.toDF("high", "low").union(found))

    members = named.filter("sketch IS NOT NULL").join(components, named["name"] == components["node"], "left")
    return members.select("doc_id", "text_key", "n", F.coalesce("component", "name").alias("component"))


def lowest_ids(members: DataFrame, *keep: str) -> DataFrame:
    """``members`` with the smallest id of each component, as ``join_similar`` returns them,
    and the columns to ``keep``."""
    lowest = members.filter("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(lowest, "component", "left").select(
        "doc_id", *keep, F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def same_document(docs: DataFrame, marks: DataFrame) -> Column:
    """Whether a row of ``docs`` has the id, null ones included, and the text of one of ``marks``."""
    known = docs["doc_id"].isNull() == marks["marked_id"].isNull()
    same_id = F.coalesce(docs["doc_id"], F.lit(0)) == F.coalesce(marks["marked_id"], F.lit(0))
    return (F.xxhash64(docs["text"]) == marks["marked_text"]) & same_id & known


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row of ``docs`` for each component, columns unchanged: that of the smallest id.

    Every row is judged by its own text, whatever other rows share its id. Rows without an
    id come after all others. Of rows equal in id and text one stays, and which one is not
    fixed if their other columns differ. Texts without words resemble nothing and all stay.
    """
    members = stored(_members(docs, shingle, percent).filter("n > 0"), "members")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = members.groupBy("component").agg(F.min(row).alias("first"), F.count("*").alias("size")).filter("size > 1")
    grouped = members.join(first, "component").withColumn("stays", row.eqNullSafe(F.col("first")))
    marks = grouped.groupBy(F.col("doc_id").alias("marked_id"), F.col("text_key").alias("marked_text"), "stays").count()
    marks = stored(marks.filter("NOT stays OR count > 1"), "marks")
    if marks.filter("stays").isEmpty():
        return docs.join(checked_broadcast(marks), same_document(docs, marks), "left_anti")
    again = marks.filter("stays")
    repeated = docs.join(checked_broadcast(again), same_document(docs, again), "left_semi")
    key = [F.col("doc_id").alias("marked_id"), F.xxhash64("text").alias("marked_text")]
    repeated = repeated.select("*", *key).dropDuplicates(["marked_id", "marked_text"]).select(docs.columns)
    return docs.join(checked_broadcast(marks), same_document(docs, marks), "left_anti").union(repeated)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the component of texts that nearly equal it."""
    return join_similar(read_documents(spark, data_dir))
