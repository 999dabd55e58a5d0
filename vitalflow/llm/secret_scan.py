"""Finds secrets in texts: known patterns, and strings too random to be writing.

Patterns find assignments to secret-like names, cloud access keys and long hexadecimal
strings.  Any other long run of key characters is put through a battery of tests for
its inferred encoding (base 32, base 64 or hexadecimal):

- chi-squared: are the characters more evenly spread than those of ordinary words?
- runs: does the kind of character (capital, small letter, digit) change more often?
- serial correlation: a run in alphabetical or numerical order is no secret.

The first two give the probability that an ordinary string looks this random.  Longer
strings are told apart more surely, so strings are judged within bands of length, by
the Benjamini-Hochberg rule: at most the given share of those reported is false.
Everything is SQL; only findings, never texts, are stored between the two passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.staging import Staging, read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Shorter runs could not count, and skipping them cannot uncover another match.
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}", "random": "[A-Za-z0-9+/_=-]{20,}"}
NO_MATCH = "filter(array(struct('' as kind, 0 as start, 0 as end, '' as value)), x -> false)"
FALSE_SHARE = 0.01
STEPS = 400          # p-values are ranked in steps of a tenth of a power of ten
WORD_SPREAD = 0.065  # chance that two letters of ordinary writing are the same
CHANGES = 0.12       # chance that the kind of character changes within ordinary strings


def _quoted(pattern: str) -> str:
    return "r'" + pattern.replace("'", r"\x27") + "'"


def _found(kind: str) -> str:
    """SQL: array of (kind, start, end, value) of all matches; positions count code points."""
    pattern = _quoted(PATTERNS[kind])
    value = f"regexp_extract_all(text, {pattern}, {2 if kind == 'assign' else 0})"
    hits = f"zip_with(regexp_extract_all(text, {pattern}, 0), {value}, (h, v) -> struct(length(h) as size, v as value))"
    # Splitting by the same pattern gives the text before each match.
    steps = (f"zip_with(slice(split(text, {pattern}, -1), 1, size({value})), {hits}, "
             "(gap, h) -> struct(length(gap) as gap, h.size as size, h.value as value))")
    return f"""if(text rlike {pattern}, aggregate({steps},
        struct(0 as at, {NO_MATCH} as found),
        (s, m) -> struct(s.at + m.gap + m.size as at, array_append(s.found, struct(
            '{kind}' as kind, s.at + m.gap as start, s.at + m.gap + m.size as end, m.value as value)) as found),
        s -> s.found), {NO_MATCH})"""


# Upper tail of the normal distribution; half at 0, close to exact above.
TAIL = "if(z <= 0, 1.0D, exp(-0.717D * z - 0.416D * z * z))"


def _tested(strings: DataFrame) -> DataFrame:
    """Adds band and step (tenths of -log10 p; null when a test rules the string out) to rows with `value`."""
    s = strings.selectExpr(
        "*", "length(value) as n", "transform(split(value, ''), c -> ascii(c)) as codes",
        "case when value rlike '^([0-9a-f]+|[0-9A-F]+)$' then 16 when value rlike '^[A-Z2-7=]+$' then 32 else 64 end as letters")
    s = s.selectExpr(
        "*", "aggregate(array_distinct(codes), 0L, (t, c) -> t + cast(pow(size(filter(codes, x -> x = c)), 2) as bigint)) as squares",
        "transform(codes, c -> case when c between 48 and 57 then 0 when c between 65 and 90 then 1 when c between 97 and 122 then 2 else 3 end) as kinds",
        "aggregate(codes, 0D, (t, c) -> t + c) / n as mean")
    s = s.selectExpr(
        "*", "letters * squares / n - n as chi", f"letters - 1 + (n - 1) * (letters * {WORD_SPREAD} - 1) as usual",
        "size(filter(sequence(1, n - 1), i -> kinds[i] != kinds[i - 1])) as changes",
        "aggregate(codes, 0D, (t, c) -> t + pow(c - mean, 2)) as spread",
        "aggregate(sequence(1, n - 1), 0D, (t, i) -> t + (codes[i] - mean) * (codes[i - 1] - mean)) as lagged")
    s = s.selectExpr(
        "*", "(usual - chi) / sqrt(2 * (letters - 1) + 4 * greatest(usual - letters + 1, 0)) as even",
        f"(changes - (n - 1) * {CHANGES}) / sqrt((n - 1) * {CHANGES} * (1 - {CHANGES})) as mixed",
        "spread > 0 and abs(lagged / spread) * sqrt(n) < 3.3 and chi < letters - 1 + 6 * sqrt(2 * (letters - 1)) as unordered")
    s = s.selectExpr("*", "(even + mixed) / sqrt(2D) as z")
    return s.selectExpr("*", "cast(least(floor(log2(n / 20D) * 2), 12) as int) as band",
                        f"if(unordered, cast(least(floor(-10 * log10({TAIL})), {STEPS}) as int), 0) as step")


def _cuts(tested: DataFrame, false_share: float) -> dict[int, int]:
    """For each band of length the least step that keeps the share of false reports low; at most 13 bands."""
    counts: dict[int, dict[int, int]] = {}
    for band, step, n in tested.groupBy("band", "step").count().collect():
        counts.setdefault(band, {})[step] = n
    cuts = {}
    for band, steps in counts.items():
        total, above = sum(steps.values()), 0
        for step in sorted(steps, reverse=True):
            above += steps[step]
            if step > 0 and 10 ** (-step / 10) <= false_share * above / total:
                cuts[band] = step
    return cuts


def scan(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, n_random, base_spans, spans) for every row.

    Spans are arrays of (start, rank, kind, end) in order, in code points with the end
    exclusive; base_spans leaves out those found by randomness alone.  Matches of one
    kind never overlap, those of different kinds may; a random string that touches a
    pattern's match is not reported again.  A null or empty text has no spans.
    """
    staging = Staging(docs.sparkSession, "secrets")
    found = docs.selectExpr("doc_id", "coalesce(text, '') as text").selectExpr(
        "doc_id", f"filter({_found('assign')}, m -> length(m.value) >= 12) as assign",
        f"{_found('access')} as access", f"{_found('hex')} as hex", f"{_found('random')} as random")
    found = staging.write(found.withColumn("row_id", F.monotonically_increasing_id()))
    base = found.selectExpr("*", "concat(assign, access, hex) as base").selectExpr(
        "row_id", "filter(random, r -> not exists(base, b -> b.start < r.end and r.start < b.end)) as others")
    tested = staging.write(_tested(base.where("size(others) > 0").selectExpr("row_id", "inline(others)"))
                           .select("row_id", "start", "end", "band", "step"))
    cuts = _cuts(tested, false_share)
    passed = " or ".join(f"band = {b} and step >= {c}" for b, c in sorted(cuts.items())) or "false"
    random = tested.where(passed).groupBy("row_id").agg(
        F.expr("collect_list(struct(start, 3 as rank, 'random' as kind, end))").alias("more"))
    spans = ", ".join(f"transform({k}, m -> struct(m.start as start, {i} as rank, '{k}' as kind, m.end as end))"
                      for i, k in enumerate(KINDS[:3]))
    none = "filter(array(struct(0 as start, 0 as rank, '' as kind, 0 as end)), x -> false)"
    return (found.join(random, "row_id", "left")
            .selectExpr("doc_id", *[f"cast(size({k}) as bigint) as n_{k}" for k in KINDS[:3]],
                        "cast(coalesce(size(more), 0) as bigint) as n_random", f"array_sort(concat({spans})) as base_spans",
                        f"coalesce(more, {none}) as more")
            .selectExpr("doc_id", "n_assign", "n_access", "n_hex", "n_random", "base_spans",
                        "array_sort(concat(base_spans, more)) as spans"))


def corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, all spans as text, and a digest of those found by pattern."""
    def joined(spans):
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return scan(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_assign", "n_access", "n_hex", f"sha2({joined('base_spans')}, 256) as base_sha256",
        f"{joined('spans')} as spans", "n_random")
