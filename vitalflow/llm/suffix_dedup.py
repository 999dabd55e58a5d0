"""Removes every byte of a string of 200 bytes that also starts anywhere else.

Start positions are sorted into buckets of equal text and the buckets are refined, as
in suffix sorting by bucket pointers: the identifier of a long string is made from the
identifiers of two shorter ones, at a position and at a later offset, and serves the
next refinement in turn.  Only strings still in a bucket of two or more go on:

1. 32-byte strings at anchors (the least identifier among the starts of a window, so
   equal windows have equal anchors) stand for all 169 windows around them.
2. A window reaches at least 84 bytes beyond its anchor to the left or to the right.
   Anchors go on only with those sides on which 84 more bytes occur again, so common
   phrases end here.
3. If the text around an anchor occurs again as a whole, all its windows repeat.
   Otherwise they are split into 13 blocks, and those blocks into single windows.

Identifiers are counted first, and those found again go into filters sized by their
number.  The filters keep single-member buckets out of the shuffle of found strings; what
they let through is counted exactly.  Each task first settles repeats among its own strings, so
a string of any frequency reaches the shuffle at most once per task and flush.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.bit_filter import contains, seen
from vitalflow.llm.staging import Staging, read_table
from vitalflow.llm.textarrays import BYTE_CODES, mix, slices

U = np.uint64
LENGTH = 200
SEED = 32                     # bytes of the first buckets
WINDOWS = LENGTH - SEED + 1   # 169 windows hold a seed
BLOCK = 13                    # 13 blocks of 13 windows
PAD = 2 * LENGTH
SLICE = 1 << 16
SIDE = (LENGTH - SEED) // 2   # 84 bytes beside a seed
MOST_BITS = 30                # logarithm of the largest filter's size, 128 MB
FLUSH = 1_000_000
WHOLE, BLOCK_CORE, BLOCK_ALL, WINDOW, LEFT, RIGHT = (U(k * 0x1000193) for k in range(1, 7))


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Identifier of a string from those of its two parts."""
    x = a * U(0x9FB21C651E98DF25) + b
    x ^= x >> U(32)
    x *= U(0xD6E8FEB86659FD93)
    return x


def sliding(pick, x: np.ndarray, size: int) -> np.ndarray:
    """`pick` (minimum or maximum) over each run of `size` values."""
    k = 1
    while 2 * k <= size:
        x, k = pick(x[:-k], x[k:]), 2 * k
    return pick(x[:len(x) - (size - k)], x[size - k:]) if size > k else x


class Strings:
    """Identifiers of all strings in a slice of texts, which lie apart by a mark longer than any string."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        n = len(offsets) - 1
        self.sizes = np.diff(offsets)
        self.starts = offsets[:-1] + PAD * np.arange(1, n + 1)
        codes = np.full(len(data) + PAD * (n + 1), U(0x1234567890ABCDEF))
        codes[np.arange(len(data)) + np.repeat(PAD * np.arange(1, n + 1), self.sizes)] = BYTE_CODES[data]
        k = 1
        while k < SEED:
            codes = pair(codes[:-k], codes[k:])
            k *= 2
        self.seeds = codes

    def at(self, places: np.ndarray, size: int) -> np.ndarray:
        """Identifiers of the strings of `size` bytes at `places`, from those of seeds at later offsets."""
        ids = self.seeds[places]
        for offset in (*range(SEED, size - SEED, SEED), size - SEED):
            ids = pair(ids, self.seeds[places + offset])
        return ids

    def anchors(self):
        """(places, seeds, least seed of each window; 0 where no window starts)."""
        seeds = self.seeds
        inside = np.zeros(len(seeds) + PAD, np.int8)
        long = self.sizes >= LENGTH
        inside[self.starts[long]] += 1
        inside[(self.starts + self.sizes - LENGTH + 1)[long]] -= 1
        least = sliding(np.minimum, seeds, WINDOWS)
        least = np.where(np.cumsum(inside, dtype=np.int8)[:len(least)] > 0, least, U(0))
        most = sliding(np.maximum, np.concatenate((np.zeros(WINDOWS - 1, np.uint64), least)), WINDOWS)
        n = min(len(most), len(seeds))
        places = np.flatnonzero((most[:n] == seeds[:n]) & (seeds[:n] > 0))
        return places, seeds[places], least


def _anchored(column: pa.Array) -> Iterator[tuple]:
    for first, _, data, offsets in slices(column, SLICE):
        strings = Strings(data, offsets)
        places, seeds, least = strings.anchors()
        whole = mix(strings.at(places - (WINDOWS - 1), LENGTH + WINDOWS - 1) + WHOLE)
        yield first, strings, places, seeds, whole, least


def _sides(strings, places):
    """Identifiers of the seeds at `places` with the bytes to their left, and with those to their right."""
    return mix(strings.at(places - SIDE, SIDE + SEED) + LEFT), mix(strings.at(places, SIDE + SEED) + RIGHT)


def filter_of(ids: DataFrame) -> np.ndarray:
    """Filter of a column of identifiers, with 16 bits or more for each as long as it stays within its largest size."""
    bits = min(max((16 * ids.count()).bit_length(), 20), MOST_BITS)
    return seen(ids, lambda b: iter([b.column(0).to_numpy().view(np.uint64)]), bits)[0]


def found_again(texts: DataFrame, ids_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], staging: Staging) -> np.ndarray:
    """Filter of the identifiers that `ids_of` finds more than once in all texts."""
    def scan(batches):
        for batch in batches:
            for ids in ids_of(batch):
                ids, n = np.unique(ids, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.array(n)], ["id", "n"])

    counted = texts.mapInArrow(scan, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    again = staging.write(counted.where("n > 1").select("id"))
    out = filter_of(again)
    staging.drop(again)
    return out


def _once_each(values: np.ndarray, maybe: np.ndarray, done: set) -> np.ndarray:
    """All values that are surely single, and the first of each other value in this task."""
    keep = ~maybe
    _, first = np.unique(values, return_index=True)
    for i in first[maybe[first]]:
        v = int(values[i])
        if v not in done:
            if len(done) >= FLUSH:
                done.clear()
            done.add(v)
            keep[i] = True
    return keep


def _blocks(strings, places, seeds, whole, least, repeats, done):
    """Blocks of the anchors to refine: (starts, identifier of the common part, of the whole block)."""
    left, right = (contains(repeats, side) for side in _sides(strings, places))
    pick = np.flatnonzero(left | right)
    pick = pick[_once_each(whole[pick], contains(repeats, whole[pick]), done)]
    window = np.arange(WINDOWS)
    starts = (places[pick] - (WINDOWS - 1))[:, None] + window
    own = least[np.minimum(starts, len(least) - 1)] == seeds[pick][:, None]
    own &= (left[pick][:, None] & (window <= SIDE)) | (right[pick][:, None] & (window >= SIDE))
    own = own.reshape(-1, BLOCK, BLOCK)
    who, block = np.nonzero(own.any(2))
    starts = starts[who, block * BLOCK]
    return (starts, mix(strings.at(starts + BLOCK - 1, LENGTH - BLOCK + 1) + BLOCK_CORE),
            mix(strings.at(starts, LENGTH + BLOCK - 1) + BLOCK_ALL))


NAMES = ["key", "string", "core", "start", "end"]
FOUND = "key long, string long, core long, start long, end long"


def _rows(n, **columns):
    """A batch of n found strings; columns that are not given are null."""
    return pa.RecordBatch.from_arrays([pa.array(columns[c].view(np.int64)) if c in columns else pa.nulls(n, pa.int64())
                                       for c in NAMES], NAMES)


class Found:
    """Strings found by one task, as (text key, identifier, common part, start, end)."""

    def __init__(self):
        self.held, self.size = [], 0

    def add(self, keys, strings, ids, cores, starts, length):
        starts, one = np.unique(starts, return_index=True)  # anchors can share a string
        row = np.searchsorted(strings.starts, np.minimum(starts + length - 1, strings.starts[-1] + strings.sizes[-1]), "right") - 1
        begin = starts - strings.starts[row]
        self.held.append((keys[row], ids[one], cores[one], np.maximum(begin, 0), np.minimum(begin + length, strings.sizes[row])))
        self.size += len(one)

    def settle(self) -> Iterator[pa.RecordBatch]:
        """Strings found twice here are repeats for certain; others go on, one row for each string."""
        if not self.size:
            return
        keys, ids, cores, starts, ends = (np.concatenate(x) for x in zip(*self.held))
        self.held, self.size = [], 0
        order = np.argsort(ids)
        same = ids[order][1:] == ids[order][:-1]
        again = np.concatenate((same, [False])) | np.concatenate(([False], same))
        # Covered runs of one text are joined before they leave the task.
        sure = order[again]
        sure = sure[np.lexsort((starts[sure], keys[sure]))]
        k, s, e = keys[sure], starts[sure], ends[sure]
        if len(k):
            at = np.flatnonzero(np.concatenate(([True], (k[1:] != k[:-1]) | (s[1:] > s[:-1] + LENGTH))))
            yield _rows(len(at), key=k[at], start=s[at], end=np.maximum.reduceat(e, at))
        single = order[~again]
        yield _rows(len(single), key=keys[single], string=ids[single], core=cores[single], start=starts[single], end=ends[single])
        # One row without a text tells other tasks that the string is here too.
        first = order[again & np.concatenate(([True], ~same))]
        yield _rows(len(first), string=ids[first])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(key, start, end): byte runs covered by repeated strings, possibly overlapping; docs has key and text."""
    sc, staging = docs.sparkSession.sparkContext, Staging(docs.sparkSession, "strings")
    texts = docs.select("text")

    def surroundings(batch):
        for _, strings, places, _, whole, _ in _anchored(batch.column(0)):
            yield np.concatenate((*_sides(strings, places), whole))

    repeats = sc.broadcast(found_again(texts, surroundings, staging))
    done = set()

    def blocks(batch):
        for _, strings, places, seeds, whole, least in _anchored(batch.column(0)):
            yield np.concatenate(_blocks(strings, places, seeds, whole, least, repeats.value, done)[1:])

    block_repeats = sc.broadcast(found_again(texts, blocks, staging))

    def large(batches):
        """Whole surroundings and blocks that may repeat; common parts of blocks that surely don't."""
        done, found = set(), Found()
        for batch in batches:
            keys, split = batch.column(0).to_numpy(), []
            for first, strings, places, seeds, whole, least in _anchored(batch.column(1)):
                twice = contains(repeats.value, whole)
                found.add(keys[first:], strings, whole[twice], np.zeros(twice.sum(), np.uint64), places[twice] - (WINDOWS - 1), LENGTH + WINDOWS - 1)
                starts, core, every = _blocks(strings, places, seeds, whole, least, repeats.value, done)
                maybe = contains(block_repeats.value, every)
                found.add(keys[first:], strings, every[maybe], core[maybe], starts[maybe], LENGTH + BLOCK - 1)
                split.append(core[~maybe & contains(block_repeats.value, core)])
                if found.size > FLUSH:
                    yield from found.settle()
            split = np.unique(np.concatenate(split)) if split else np.zeros(0, np.uint64)
            yield _rows(len(split), core=split)
        yield from found.settle()

    coarse = staging.write(docs.select("key", "text").mapInArrow(large, FOUND))
    settled = staging.write(settle(coarse))
    staging.drop(coarse)
    opened = sc.broadcast(filter_of(settled.where("core is not null").select("core")))

    def small(batches):
        """The single windows of those blocks."""
        done, block_done, found = set(), set(), Found()
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, strings, places, seeds, whole, least in _anchored(batch.column(1)):
                starts, core, every = _blocks(strings, places, seeds, whole, least, repeats.value, done)
                left = np.flatnonzero(contains(opened.value, core) & contains(block_repeats.value, core))
                left = left[_once_each(every[left], contains(block_repeats.value, every[left]), block_done)]
                windows = np.unique((starts[left][:, None] + np.arange(BLOCK)).reshape(-1))
                windows = windows[least[np.minimum(windows, len(least) - 1)] > 0]
                found.add(keys[first:], strings, mix(strings.at(windows, LENGTH) + WINDOW), np.zeros(len(windows), np.uint64), windows, LENGTH)
                if found.size > FLUSH:
                    yield from found.settle()
        yield from found.settle()

    fine = staging.write(docs.select("key", "text").mapInArrow(small, FOUND))
    return settled.where("key is not null").select("key", "start", "end").union(
        settle(fine).where("key is not null").select("key", "start", "end"))


def settle(found: DataFrame) -> DataFrame:
    """(key, start, end) of strings found more than once; only (core) of blocks to split.

    Those are blocks whose common part repeats, while for one text at least the whole block
    does not.  A row without a text stands for two others.
    """
    counted = found.where("string is not null").selectExpr("*", "sum(if(key is null, 2, 1)) over (partition by string) > 1 as again")
    return found.where("string is null").select("key", "start", "end", "core").union(
        counted.where("if(again, key is not null, core != 0)")
        .selectExpr("if(again, key, null)", "if(again, start, null)", "if(again, end, null)", "if(again, null, core)"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, runs = batch.column(1), batch.column(2)
        for at in range(0, len(batch), 500):
            kept, sizes, removed, spans = [], [], [], []
            for text, cut in zip(texts[at:at + 500], runs[at:at + 500]):
                data = (text.as_py() or "").encode()
                out, end, n = [], 0, 0
                for start, stop in sorted((r["start"], r["end"]) for r in cut.as_py() or ()):
                    if start > end or not n:
                        out.append(data[end:start])
                        n += 1
                    end = max(end, stop)
                out.append(data[end:])
                kept.append(b"".join(out))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                spans.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[at:at + 500], pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans))],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every row with doc_id and text.

    Texts are compared as UTF-8 bytes; null counts as empty.  Repeats are judged on
    the input and may lie in one text.  `kept` holds the remaining bytes, which may
    split a character; n_spans counts maximal removed runs.  Rows are told apart by id
    and text, so repeated rows lose what they share.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    runs = repeated_runs(docs).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    return docs.join(runs, "key", "left").select("doc_id", "text", "runs").mapInArrow(
        _cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def cut_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated strings take from every document, with a digest of what is left."""
    out = remove_repeats(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
