"""Near-duplicate documents: all pairs of shingle sets at or above a Jaccard similarity.

Equal sets are one class.  Between different sets, similarity t means that they
differ in at most d = (a + b)(1 - t) / (1 + t) shingles.  The shingles of a set are
dealt by hash into more than d parts, and each part is reduced to a sketch of 64
parity bits, the XOR of its hashes.  Differing sketch bits never outnumber
differing shingles, so a similar pair has at least one part with the same sketch
(pigeonhole), within bands of similar set size.  Most sets share more sketches than one
with every similar set.  So many of a set's most frequent sketches are left out: they
come from phrases that many texts hold and say little.

Sets that share a sketch are first compared with one leader, the set that meets most
others.  Where that leaves several components under a sketch, a few sets are compared
across components directly.  Many are first told apart by their differences from the
leader: two similar sets that are not both similar to it differ from it in common
shingles, enough of them for the first ones, in a fixed order, to meet.  So a large group
of texts that are alike, but not similar enough, does not cost the square of its size, and
no similar pair is lost.

Before two sets are brought together, their parities are: about one bit a shingle, where
again no more bits than shingles differ.  Most pairs that are not similar end there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.llm.bit_filter import contains, seen
from vitalflow.llm.components import connected_components
from vitalflow.llm.staging import Staging, read_table
from vitalflow.llm.textarrays import mix, slices, word_windows, words

U = np.uint64
FEW = 32    # sets under one sketch that are compared directly
BANDS = 2   # sizes of differences told apart, per largest difference of similar sets
SPARE = 40  # one more part for so many shingles, so that similar sets share more sketches than one


class Similarity:
    """Threshold as percent, with the size bands and numbers of parts that follow from it."""

    def __init__(self, percent: int):
        self.percent = percent
        self.edges = [1, 2]

    def band(self, size: int) -> int:
        """A set and any similar, larger one lie in the same band or the next."""
        while self.edges[-1] <= size:
            last = self.edges[-1]
            self.edges.append(max(last + 1, (last - 1) * 100 // self.percent + 1))
        return int(np.searchsorted(self.edges, size, "right")) - 1

    def needed(self, band: int) -> int:
        """Parts with shingles that sets of this band and the next are dealt into; none if only equal sets are similar."""
        while len(self.edges) < band + 3:
            self.band(self.edges[-1])
        most = self.edges[band + 2] - 1
        differ = 2 * most * (100 - self.percent) // (100 + self.percent)
        return differ + 1 + most // SPARE if differ else 0

    def parts(self, band: int) -> tuple[int, int]:
        """(parts, empty parts allowed) for sets of this band and the next."""
        needed, empty = self.needed(band), 0
        if not needed:
            return 0, 0
        for _ in range(8):  # half as many again as the smallest set of the band leaves empty on average
            parts = needed + empty
            empty = int(1.5 * parts * math.exp(-self.edges[band] / parts))
        return needed + empty, empty

    def spare(self, size: int) -> list[int]:
        """How many sketches, besides one, a set shares at least with every similar set: for even bands and for odd ones."""
        band, out = self.band(size), [0, 0]
        for k in (band - 1, band):
            if k >= 0 and (needed := self.needed(k)):
                largest = self.edges[k + 1 + (k == band)] - 1  # partner
                differ = min(size * (100 - self.percent) // self.percent, (size + largest) * (100 - self.percent) // (100 + self.percent))
                out[k & 1] = max(0, needed - differ - 1)
        return out


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct `size`-word shingles, as sorted hashes.

    Fewer words than `size` make one shingle; no words make none.
    """
    for first, end, data, offsets in slices(column):
        _, _, rows, hashes = words(data, offsets)
        shingles, at = word_windows(hashes, rows, size)
        bounds = np.searchsorted(rows[at], np.arange(end - first + 1))
        word_bounds = np.searchsorted(rows, np.arange(end - first + 1))
        for i in range(end - first):
            if bounds[i] < bounds[i + 1]:
                yield np.unique(shingles[bounds[i]:bounds[i + 1]])
            else:
                few = hashes[word_bounds[i]:word_bounds[i + 1]]
                yield word_windows(few, np.zeros(len(few), np.int64), len(few))[0] if len(few) else few


def set_key(shingles: np.ndarray) -> int:
    """64-bit name of a shingle set."""
    total = np.array([shingles.sum(dtype=np.uint64), len(shingles)], np.uint64)
    return int(mix(total[:1] ^ mix(total[1:] + U(77))).view(np.int64)[0])


def sketches(shingles: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Keys under which similar sets meet: one per part with shingles, for the set's band and the one before.

    The lowest bit tells the keys of the two bands apart.
    """
    out = []
    band = similarity.band(len(shingles))
    for k in (band - 1, band):
        parts, allowed = similarity.parts(k) if k >= 0 else (0, 0)
        deal, values = 0, shingles
        while parts:
            limits = (np.arange(1, parts, dtype=np.float64) * (2.0 ** 64 / parts)).astype(np.uint64)
            at = np.concatenate(([0], np.searchsorted(values, limits), [len(values)]))
            parity = np.concatenate((np.zeros(1, np.uint64), np.bitwise_xor.accumulate(mix(values + U(9)))))
            full = np.flatnonzero(at[1:] > at[:-1])
            part = (parity[at[1:]] ^ parity[at[:-1]])[full]
            out.append(mix(part + mix(U((k << 40) + (deal << 32)) + full.astype(np.uint64))) & ~U(1) | U(k & 1))
            if parts - len(full) <= allowed:
                break
            # Two sets could share nothing but empty parts: deal this set again by another hash.
            deal, values = deal + 1, np.sort(mix(shingles + U(deal + 1)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def parity(shingles: np.ndarray) -> bytes:
    """For each of 2**k groups of hashes, whether an odd number of them is in the set; 2**k grows with the set."""
    groups = max(8, 1 << len(shingles).bit_length())
    return np.packbits(np.bincount((shingles & U(groups - 1)).astype(np.int64), minlength=groups) & 1 > 0).tobytes()


def short_parity(shingles: np.ndarray) -> np.ndarray:
    """The same for 256 groups, as four integers that SQL can compare."""
    odd = np.bincount((shingles & U(255)).astype(np.int64), minlength=256) & 1 > 0
    return np.packbits(odd).view(np.int64)


def least_difference(a: bytes, b: bytes) -> int:
    """Number of shingles in which two sets differ at least, from their parities."""
    x, y = (np.frombuffer(p, np.uint8).reshape(-1, min(len(a), len(b))) for p in (a, b))
    return int(np.bitwise_count(np.bitwise_xor.reduce(x) ^ np.bitwise_xor.reduce(y)).sum(dtype=np.int64))


def _table(names, *columns):
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def _describe(batches, size, percent):
    similarity = Similarity(percent)
    for batch in batches:
        keys, counts, bits, short, spare = [], [], [], [], []
        for s in shingle_sets(batch.column(1), size):
            keys.append(set_key(s) if len(s) else None)
            counts.append(len(s))
            bits.append(parity(s))
            short.append(short_parity(s))
            spare.append(similarity.spare(len(s)) if len(s) else None)
        yield _table(["doc_id", "set_id", "n_shingles", "parity", "short", "spare"], batch.column(0), pa.array(keys, pa.int64()),
                     pa.array(counts, pa.int64()), pa.array(bits, pa.binary()), pa.array(short, pa.list_(pa.int64())),
                     pa.array(spare, pa.list_(pa.int64())))


def _sketch(batches, size, percent):
    similarity, done = Similarity(percent), set()
    for batch in batches:
        keys, sets, held = [], [], 0
        for s in shingle_sets(batch.column(0), size):
            name = set_key(s) if len(s) else None
            if name is None or name in done:
                continue  # copies of a set add nothing
            if len(done) >= 200_000:
                done.clear()
            done.add(name)
            keys.append(sketches(s, similarity).view(np.int64))
            sets.append(np.full(len(keys[-1]), name, np.int64))
            held += len(keys[-1])
            if held > 500_000:
                yield _table(["key", "set_id"], np.concatenate(keys), np.concatenate(sets))
                keys, sets, held = [], [], 0
        if keys:
            yield _table(["key", "set_id"], np.concatenate(keys), np.concatenate(sets))


def _members(batches, size, wanted):
    """Shingles of the documents whose ids pass the filter."""
    for batch in batches:
        ids = batch.column(0)
        pick = np.flatnonzero(contains(wanted.value, _id_hashes(ids)))
        for at in range(0, len(pick), 200):
            some = pa.array(pick[at:at + 200])
            sets = list(shingle_sets(batch.column(1).take(some), size))
            yield _table(["doc_id", "set_id", "shingles"], ids.take(some), pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                         pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())))


def _id_hashes(ids: pa.Array) -> np.ndarray:
    return mix(ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) + U(5))


def difference_keys(leader: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Keys under which sets similar to `other` meet it, unless both are similar to `leader`.

    Let x and y be the numbers of shingles in which two sets differ from the leader.  If
    the sets differ from each other in at most d, these differences share s = (x + y - d) / 2
    shingles or more, so one of the first x - s + 1 and one of the first y - s + 1 are the
    same.  Sharing none puts the leader between the sets, hence similar to both.  The lowest two
    bits say whether the partner's difference is of the same band (0), a larger (1) or a smaller one (2).
    """
    own = np.setdiff1d(other, leader, assume_unique=True)
    differ = np.concatenate((own, np.setdiff1d(leader, other, assume_unique=True)))  # rare shingles first
    n, most = len(differ), len(other) * (100 - percent) // percent
    width = max(1, len(leader) * (100 - percent) // percent // BANDS)
    band, out = n // width, []
    for partner in range(max(0, n - most) // width, (n + most) // width + 1):
        shared = max(1, (n + max(1, partner * width) - most + 1) // 2)
        pair = mix(np.array([(min(band, partner) << 32) + max(band, partner)], np.uint64))
        side = 0 if partner == band else 1 if partner > band else 2
        out.append(mix(differ[:max(0, n - shared + 1)] + pair) & ~U(3) | U(side))
    return np.concatenate(out)


def _close(batches, percent):
    """Pairs that can be similar by their parities, and all under crowded sketches."""
    for batch in batches:
        crowded, na, nb, left, right = (batch.column(k).to_pylist() for k in range(2, 7))
        keep = [c or (100 + percent) * least_difference(x, y) <= (100 - percent) * (m + n)
                for c, m, n, x, y in zip(crowded, na, nb, left, right)]
        yield batch.select(["a", "b", "crowded"]).filter(pa.array(keep, pa.bool_()))


def _compare(batches, percent):
    """Whether each pair is similar and, under a crowded sketch, the difference keys of b from a."""
    for batch in batches:
        left, right = batch.column(3), batch.column(4)
        similar, keys = [], []
        for i, crowded in enumerate(batch.column(2).to_pylist()):
            a, b = (x[i].values.to_numpy().view(np.uint64) for x in (left, right))
            both = np.sort(np.concatenate((a, b)))
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            similar.append(100 * common >= percent * (len(a) + len(b) - common))
            keys.append(difference_keys(a, b, percent).view(np.int64) if crowded else None)
        yield _table(["a", "b", "similar", "keys"], batch.column(0), batch.column(1), pa.array(similar, pa.bool_()),
                     pa.array(keys, pa.list_(pa.int64())))


def without_most_frequent(met: DataFrame, classes: DataFrame) -> DataFrame:
    """(key, set_id) without the spare keys of each set, which are those that most sets have.

    All sets rank keys in the same order, so of the keys that two similar sets share, the last one stays in both.
    """
    frequent = Window.partitionBy("set_id", F.col("key").bitwiseAND(1)).orderBy(F.desc("members"), "key")
    return (met.join(met.groupBy("key").agg(F.count("*").alias("members")), "key").join(classes.select("set_id", "spare"), "set_id")
            .withColumn("place", F.row_number().over(frequent)).where("place > spare[int(key & 1)]").select("key", "set_id"))


def leaders(shared: DataFrame) -> DataFrame:
    """(key, lead, crowded) for keys that several sets share.

    The leader is the set that meets most others.  Crowded keys take over the leader of
    a crowded key that one of their sets also has, so most sets of a group are compared with one leader only.
    """
    members = shared.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    meets = shared.join(members, "key").groupBy("set_id").agg(F.sum("members").alias("meets"))
    first = (shared.join(members, "key").join(meets, "set_id").groupBy("key")
             .agg(F.max(F.struct("meets", "set_id")).alias("most"), (F.count("*") > FEW).alias("crowded")))
    crowded = shared.join(first.where("crowded"), "key").select("key", "set_id", "most")
    for _ in range(2):
        known = crowded.groupBy("set_id").agg(F.max("most").alias("most"))
        crowded = crowded.select("key", "set_id").join(known, "set_id")
        best = crowded.groupBy("key").agg(F.max("most").alias("most"))
        crowded = crowded.select("key", "set_id").join(best, "key")
    return first.where("not crowded").union(best.select("key", "most", F.lit(True))).selectExpr("key", "most.set_id lead", "crowded")


def near_duplicates(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Words are split at ASCII white space and compared with A-Z lower-cased.  Two
    documents are linked when 100 * |common shingles| >= percent * |all shingles|;
    component_id is the smallest doc_id reachable by links.  A document without
    words (empty or null text) has no shingles and only itself.  Rows with the same
    doc_id each get a row; null ids are treated as one id that links nothing.
    """
    staging = Staging(docs.sparkSession, "jaccard")
    docs = docs.select("doc_id", "text")
    described = staging.write(docs.mapInArrow(
        lambda b: _describe(b, size, percent),
        "doc_id long, set_id long, n_shingles long, parity binary, short array<long>, spare array<long>"))
    classes = (described.where("set_id is not null and doc_id is not null")
               .groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.max("spare").alias("spare")))

    keys = docs.select("text").mapInArrow(lambda b: _sketch(b, size, percent), "key long, set_id long")
    met = staging.write(keys.selectExpr("key", "set_id", "min(set_id) over (partition by key) first",
                                        "max(set_id) over (partition by key) last")
                        .where("first < last").select("key", "set_id").distinct())
    telling = staging.write(without_most_frequent(met, classes))
    shared = staging.write(telling.join(leaders(telling), "key"))
    named = staging.write(
        shared.select("set_id").distinct().join(classes.drop("spare"), "set_id")
        .join(described.select(F.col("doc_id").alias("first_id"), "set_id", "parity", "short"), ["first_id", "set_id"]).dropDuplicates(["set_id"]))
    staging.drop(met, telling)

    def compare(pairs: DataFrame) -> DataFrame:
        close = staging.write(
            pairs.join(named.selectExpr("set_id a", "n na", "parity pa"), "a").join(named.selectExpr("set_id b", "n nb", "parity pb"), "b")
            .where(f"crowded or 100 * least(na, nb) >= {percent} * greatest(na, nb)")
            .select("a", "b", "crowded", "na", "nb", "pa", "pb")
            .mapInArrow(lambda x: _close(x, percent), "a long, b long, crowded boolean"))
        sets = staging.write(close.select(F.col("a").alias("set_id")).union(close.select("b")).distinct().join(named, "set_id").select("set_id", "first_id"))
        wanted = docs.sparkSession.sparkContext.broadcast(
            seen(sets.select("first_id"), lambda b: iter([_id_hashes(b.column(0))]), 24)[0])
        shingles = staging.write(docs.mapInArrow(lambda b: _members(b, size, wanted), "doc_id long, set_id long, shingles array<long>")
                                 .join(sets.select("set_id"), "set_id").dropDuplicates(["set_id"]).select("set_id", "shingles"))
        both = (close.join(shingles.select(F.col("set_id").alias("a"), F.col("shingles").alias("left")), "a")
                .join(shingles.select(F.col("set_id").alias("b"), F.col("shingles").alias("right")), "b"))
        compared = staging.write(both.select("a", "b", "crowded", "left", "right").mapInArrow(
            lambda x: _compare(x, percent), "a long, b long, similar boolean, keys array<long>"))
        staging.drop(close, sets, shingles)
        return compared

    led = compare(shared.where("lead != set_id").groupBy(F.col("lead").alias("a"), F.col("set_id").alias("b"))
                  .agg(F.max("crowded").alias("crowded")))
    found = led.where("similar").select("a", "b")
    parts = staging.write(connected_components(found, staging))
    split = (shared.join(parts, F.col("set_id") == F.col("node"), "left")
             .select("key", "set_id", "lead", "crowded", F.coalesce("component", "set_id").alias("part")))
    mixed = split.groupBy("key").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p < q").select("key")
    split = staging.write(split.join(mixed, "key").join(named.select("set_id", "n", "short"), "set_id"))
    differing = " + ".join(f"bit_count(short[{k}] ^ other[{k}])" for k in range(4))

    def across(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
        """Pairs from different components that can be similar by their short parities."""
        return (left.select(*on, F.col("set_id").alias("x"), F.col("part").alias("px"), "short", "n")
                .join(right.select(*on, F.col("set_id").alias("y"), F.col("part").alias("py"), F.col("short").alias("other"),
                                   F.col("n").alias("m")), list(on))
                .where(f"px != py and {100 + percent} * ({differing}) <= {100 - percent} * (n + m)")
                .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))

    few = split.where("not crowded")
    many = split.where("crowded").select(F.col("lead").alias("a"), F.col("set_id").alias("b"), "part", "short", "n").distinct()
    apart = staging.write(led.join(many, ["a", "b"]).select("a", F.col("b").alias("set_id"), "part", "short", "n", F.explode("keys").alias("k"))
                          .selectExpr("a", "set_id", "part", "short", "n", "shiftright(k, 2) as difference", "k & 3 as side"))
    pairs = across(few, few, "key").union(across(apart.where("side < 2"), apart.where("side != 1"), "a", "difference"))
    compared = compare(pairs.distinct().withColumn("crowded", F.lit(False)))
    more = compared.where("similar").select("a", "b")
    if not more.isEmpty():
        parts = staging.write(connected_components(found.union(more), staging))
    staging.drop(shared, named, led, split, apart, compared)

    labelled = classes.join(parts, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "first_id", F.coalesce("component", "set_id").alias("part"))
    smallest = labelled.groupBy("part").agg(F.min("first_id").alias("component_id"))
    named_sets = labelled.join(smallest, "part").select("set_id", "component_id")
    return (described.join(named_sets, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document of the corpus."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
