"""Phrases whose words occur together more often than their parts would by chance.

Texts are split into pieces at punctuation and line ends, pieces into words.  Every word
starts one window of up to five words, and a phrase occurs as often as it begins a window.
A window ends early where the next pair of words is too rare to lie in any frequent phrase.

Windows are counted in each shard, sorted, and summed: in sorted order a phrase's count is the
sum over one range.  Sorted phrases with their counts then build weighted automata, one
for each range, which share equal endings.  The parts of every candidate are looked
up by walking the automaton of their range.
"""

from __future__ import annotations

import bisect
import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.llm.bit_filter import contains, seen
from vitalflow.llm.staging import Staging, read_table
from vitalflow.llm.textarrays import LOWER, LOWER_CODES, mix, rows_of, slices, span_hashes, spans

U = np.uint64
LONGEST = 5              # words in a phrase
RANGE_PHRASES = 20_000   # phrases in one automaton
GROUP_LOOKUPS = 100_000  # lookups done together
MOST_LOG_BITS = 30       # a filter of 128 MB; a fuller one only lets more windows through

ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
IN_WORD = ~ENDS_PIECE
IN_WORD[[0x20, 0x09]] = False


class Words:
    """The words of some texts: where they are, their hashes within their language, and which are followed by another in the same piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        self.data = data
        self.starts, self.ends = spans(IN_WORD[data], offsets)
        self.rows = rows_of(self.starts, offsets)
        self.hashes = mix(span_hashes(LOWER_CODES[data], self.starts, self.ends) ^ languages[self.rows])
        piece = np.cumsum(ENDS_PIECE[data])[self.starts] + self.rows
        self.goes_on = np.append(piece[1:] == piece[:-1], False)[:len(piece)]

    def pairs(self) -> np.ndarray:
        """Hash of each word with the next one."""
        return mix(self.hashes * U(0x9FB21C651E98DF25) + np.append(self.hashes[1:], U(0))[:len(self.hashes)])

    def texts(self, first: np.ndarray, size: np.ndarray) -> pa.Array:
        """Lower-cased words from `first` on, `size` of them, joined by spaces."""
        length = self.ends - self.starts + 1
        at = np.cumsum(length) - length
        joined = np.append(LOWER[self.data], np.uint8(32))[np.arange(length.sum()) + np.repeat(self.starts - at, length)]
        joined[at + length - 1] = 32
        begin, end = at[first], (at + length - 1)[first + size - 1]
        bounds = np.concatenate(([0], np.cumsum(end - begin)))
        chosen = joined[np.arange(bounds[-1]) + np.repeat(begin - bounds[:-1], end - begin)]
        return pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(bounds.astype(np.int32).tobytes()), pa.py_buffer(chosen.tobytes())])


def _read(batches) -> Iterator[tuple[pa.Array, Words]]:
    """(languages, words) of some rows at a time."""
    for batch in batches:
        names = {x: xxhash.xxh3_64_intdigest(x) for x in batch.column(0).unique().to_pylist()}
        languages = np.array([names[x] for x in batch.column(0).to_pylist()], np.uint64)
        for first, end, data, offsets in slices(batch.column(1), 4 << 20):
            yield batch.column(0)[first:end], Words(data, offsets, languages[first:end])


def _frequent(docs: DataFrame, least: int, hashes_of) -> np.ndarray:
    """Filter that holds the hashes found at least `least` times over all texts."""
    def count(batches):
        for _, words in _read(batches):
            keys, n = np.unique(hashes_of(words), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])

    often = Staging(docs.sparkSession, "frequent").write(
        docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key"))
    bits = min(MOST_LOG_BITS, max(16, (16 * often.count()).bit_length()))
    return seen(often, lambda b: iter([b.column(0).to_numpy().view(np.uint64)]), bits)[0]


def windows(docs: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, n): windows of each shard with their counts; an empty phrase counts all words."""
    context = docs.sparkSession.sparkContext
    words_filter = context.broadcast(_frequent(docs, least, lambda w: w.hashes))

    def frequent_pairs(words: Words) -> np.ndarray:
        often = contains(words_filter.value, words.hashes)
        return words.pairs()[words.goes_on & often & np.append(often[1:], False)[:len(often)]]

    pairs_filter = context.broadcast(_frequent(docs, least, frequent_pairs))

    def count(batches):
        for languages, words in _read(batches):
            total = np.bincount(words.rows, minlength=len(languages))
            yield pa.RecordBatch.from_arrays([languages, pa.array([""] * len(languages)), pa.array(total.astype(np.int64))], ["lang", "phrase", "n"])
            often = contains(words_filter.value, words.hashes)
            follows = words.goes_on & contains(pairs_filter.value, words.pairs())
            size, key, going = often.astype(np.int64), words.hashes.copy(), often.copy()
            for k in range(1, LONGEST):
                going = going & np.append(follows[k - 1:], np.zeros(k - 1, bool))[:len(going)]
                at = np.flatnonzero(going)
                key[at] = mix(key[at] * U(0x9FB21C651E98DF25) + words.hashes[at + k])
                size[at] += 1
            at = np.flatnonzero(often)
            _, first, n = np.unique(key[at], return_index=True, return_counts=True)
            at = at[first]
            yield pa.RecordBatch.from_arrays([languages.take(pa.array(words.rows[at])), words.texts(at, size[at]), pa.array(n.astype(np.int64))],
                                             ["lang", "phrase", "n"])

    return docs.mapInArrow(count, "lang string, phrase string, n long")


def _in_order(df: DataFrame) -> DataFrame:
    """Sorted by language and word by word, over all tasks."""
    order = ["lang", F.split("phrase", " ")]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def _sum_ranges(batches):
    """Count of every phrase that begins a window: the sum over the sorted windows that it begins."""
    open_words: list[str] = []
    sums: list[int] = []
    lang = None
    for batch in batches:
        out = []

        def close(keep):
            while len(open_words) > keep:
                n = sums.pop()
                out.append((lang, " ".join(open_words), n))
                open_words.pop()
                if sums:
                    sums[-1] += n

        for new_lang, phrase, n in zip(*(c.to_pylist() for c in batch.columns)):
            words = phrase.split(" ")
            same = 0
            if new_lang == lang:
                while same < min(len(words), len(open_words)) and words[same] == open_words[same]:
                    same += 1
            close(same)
            lang = new_lang
            for word in words[same:]:
                open_words.append(word)
                sums.append(0)
            sums[-1] += n
        # What is still open may go on in the next batch or task: hand over its sum so far.
        close(0)
        yield _phrases(out)


def _phrases(rows: list[tuple]) -> pa.RecordBatch:
    lang, phrase, n = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(phrase, pa.string()), pa.array(n, pa.int64())], ["lang", "phrase", "n"])


class CountAutomaton:
    """Smallest acyclic automaton for some phrases, with their counts.

    It is built from phrases in order: a state is final as soon as the next phrase leaves it,
    and is then shared with any equal one.  The numbers along a phrase's path add
    up to its place in the order, where its count is.
    """

    def __init__(self, phrases: Iterable[tuple[str, int]]):
        self.counts: list[int] = []
        self.states: list[tuple[bool, int, dict[str, tuple[int, int]]]] = []  # ends here, phrases from here, word -> (skipped, next)
        known: dict[tuple, int] = {}
        words: list[str] = []
        open_states: list[tuple[list[bool], list[tuple[str, int]]]] = [([False], [])]

        def close(keep: int) -> int:
            state = 0
            while len(open_states) > keep:
                (ends,), edges = open_states.pop()
                key = ends, tuple(edges)
                if key not in known:
                    known[key], size, steps = len(self.states), int(ends), {}
                    for word, target in edges:
                        steps[word] = size, target
                        size += self.states[target][1]
                    self.states.append((ends, size, steps))
                state = known[key]
                if open_states:
                    open_states[-1][1].append((words.pop(), state))
            return state

        for phrase, n in phrases:
            new = phrase.split(" ")
            same = next((i for i, (a, b) in enumerate(zip(words, new)) if a != b), min(len(words), len(new)))
            close(same + 1)
            for word in new[same:]:
                words.append(word)
                open_states.append(([False], []))
            open_states[-1][0][0] = True
            self.counts.append(n)
        self.start = close(0)

    def packed(self) -> bytes:
        return pickle.dumps(vars(self))

    @classmethod
    def unpacked(cls, data: bytes) -> CountAutomaton:
        automaton = cls.__new__(cls)
        vars(automaton).update(pickle.loads(data))
        return automaton

    def count(self, phrase: str) -> int:
        """Count of a phrase, 0 if it is not held."""
        state, place = self.start, 0
        for word in phrase.split(" "):
            skipped, state = self.states[state][2].get(word, (0, -1))
            if state < 0:
                return 0
            place += skipped
        return self.counts[place] if self.states[state][0] else 0


def _build(batches):
    for batch in batches:
        langs, phrases, counts = (c.to_pylist() for c in batch.columns)
        at = 0
        while at < len(phrases):
            end = min(bisect.bisect_right(langs, langs[at]), at + RANGE_PHRASES)
            packed = CountAutomaton(zip(phrases[at:end], counts[at:end])).packed()
            yield pa.RecordBatch.from_pydict({"lang": [langs[at]], "first": [phrases[at]], "automaton": [packed]})
            at = end


def part_counts(counts: DataFrame, lookups: DataFrame, staging: Staging) -> DataFrame:
    """`lookups` (lang, part, ...) with `found`, the count of each part in `counts` (lang, phrase, n), 0 if absent."""
    automata = staging.write(_in_order(counts).mapInArrow(_build, "lang string, first string, automaton binary"))
    # One row for thousands of phrases.
    firsts = sorted((r.lang, r.first.split(" ")) for r in automata.select("lang", "first").collect())
    place = lookups.sparkSession.sparkContext.broadcast(firsts)

    @F.pandas_udf("int")
    def range_of(lang: pd.Series, part: pd.Series) -> pd.Series:
        return pd.Series([bisect.bisect_right(place.value, (a, b.split(" "))) for a, b in zip(lang, part)], dtype="int32")

    placed = staging.write(lookups.withColumn("range", range_of("lang", "part")))
    shares = placed.groupBy("range").agg(F.ceil(F.count("*") / GROUP_LOOKUPS).cast("int").alias("shares"))
    held = (automata.withColumn("range", range_of("lang", "first")).join(shares, "range")
            .select("range", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), "automaton"))
    dealt = placed.join(F.broadcast(shares), "range", "left").withColumn("share", F.pmod(F.xxhash64(*lookups.columns), F.col("shares")).cast("int"))
    schema = lookups.withColumn("found", F.lit(0).cast("long")).schema

    def walk(parts: pd.DataFrame, automaton: pd.DataFrame) -> pd.DataFrame:
        count = CountAutomaton.unpacked(automaton["automaton"].iloc[0]).count if len(automaton) else lambda part: 0
        return parts[lookups_columns].assign(found=[count(p) for p in parts["part"]])

    lookups_columns = lookups.columns
    return staging.write(dealt.groupBy("range", "share").cogroup(held.groupBy("range", "share")).applyInPandas(walk, schema))


def _words(phrase: str) -> Column:
    return F.split(phrase, " ")


def phrases(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language by how much more often they occur than their parts suggest.

    docs: text, lang.  Texts are split at `[.,;:!?\\x0A-\\x0D]` into pieces and those into
    words `[^\\x20\\x09]+`, with A-Z lower-cased.  A null text is empty, a null language `und`.
    Candidates have 2 to 5 words and occur `least` times or more.  Cutting one after its first
    k words gives the counts l and r of its parts and the score floor(1000 * a * n / (l * r)),
    where a is its own count and n that of all words; the lowest score counts, of equal ones that
    of the smallest k.  A candidate within a longer one that occurs as often is left out.

    Returns lang, rank, phrase, a, l, r, n and score, ordered by score, then a, both
    descending, then phrase.  Repeated rows count each time.  No texts give no rows.
    """
    staging = Staging(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    summed = windows(texts, least).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    counts = staging.write(_in_order(summed).mapInArrow(_sum_ranges, "lang string, phrase string, n long")
                           .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == "")))
    totals = counts.where("phrase = ''").select("lang", "n")
    counts = counts.where("phrase != ''")

    found = counts.withColumnRenamed("n", "a").withColumn("size", F.size(_words("phrase"))).where("size > 1")
    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    parts = cuts.select("lang", "phrase", "a", "size", "k", F.explode(F.array(
        F.struct(F.lit(True).alias("head"), F.array_join(F.slice(_words("phrase"), F.lit(1), F.col("k")), " ").alias("part")),
        F.struct(F.lit(False).alias("head"), F.array_join(F.slice(_words("phrase"), F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("part")),
    )).alias("side")).select("lang", "phrase", "a", "size", "k", "side.*")
    parts = part_counts(counts, parts, staging)

    # A longer phrase with the same count has one with one word more, which is a candidate too.
    within = parts.where("size > 2 and k = if(head, size - 1, 1) and a >= found").select("lang", F.col("part").alias("phrase")).distinct()
    product = "cast({} as decimal(19)) * cast({} as decimal(19))"
    score = F.expr(f"({product.format('1000 * a', 'n')}) div ({product.format('l', 'r')})")
    scored = (parts.groupBy("lang", "phrase", "a", "k").agg(F.max(F.when(F.col("head"), F.col("found"))).alias("l"), F.max(F.when(~F.col("head"), F.col("found"))).alias("r"))
              .join(F.broadcast(totals), "lang").withColumn("score", score)
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .join(within, ["lang", "phrase"], "left_anti"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language of the corpus."""
    return phrases(read_table(spark, data_dir, "documents"))
