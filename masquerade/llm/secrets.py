"""Find secrets in texts: credentials by their form, and random strings by their letters.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal strings.  Two Markov models add what has no such form.  One holds
how often a character follows another in random strings, the other the same for
ordinary identifiers.  A long run of identifier characters whose log-likelihood
ratio between the two passes a threshold is reported as ``random``.

Everything is built-in column expressions.  The two models are one table with a
cell for each pair of printable ASCII characters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed, each with its pattern and least length.
#: The least length of ``assign`` is that of the assigned value.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 6
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
    "random": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}",
}
BASE_KINDS = ("assign", "access", "hex")
#: Natural logarithm of how much likelier a run must be as a random string.
THRESHOLD = 14.0
MASK = "[SECRET]"
_PRINTABLE = 95  # from the space to the tilde
_SPANS = "array<struct<start: bigint, rank: int, end: bigint, kind: string>>"


def _pair_numbers(value: Column) -> Column:
    """The table cell of each pair of neighbouring characters of an ASCII string."""
    letters = F.split(value, "")
    last = F.greatest(F.lit(0), F.length(value) - 1)
    return F.zip_with(F.slice(letters, 1, last), F.slice(letters, 2, last),
                      lambda a, b: (F.ascii(a) - 32) * _PRINTABLE + F.ascii(b) - 32)


def fit_secret_model(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair, from labelled strings.

    ``samples`` has ``value`` and ``random`` (true for random strings, false for
    ordinary identifiers).  Values with other than printable ASCII characters,
    and nulls, are left out.  Every pair counts once more than it was seen.
    The driver receives one row for each pair of characters and label.
    """
    rows = samples.where(F.col("value").rlike(r"^[\x20-\x7E]{2,}$") & F.col("random").isNotNull())
    pairs = rows.select("random", F.explode(_pair_numbers(F.col("value"))).alias("pair"))
    seen = {True: [1.0] * _PRINTABLE ** 2, False: [1.0] * _PRINTABLE ** 2}
    for row in pairs.groupBy("random", "pair").count().collect():
        seen[row["random"]][row["pair"]] += row["count"]

    def log_share(counts: list[float], cell: int) -> float:
        first = cell // _PRINTABLE * _PRINTABLE
        return math.log(counts[cell] / sum(counts[first:first + _PRINTABLE]))

    return [log_share(seen[True], c) - log_share(seen[False], c) for c in range(_PRINTABLE ** 2)]


def _spans(rank: int, kind: str) -> Column:
    """Where the matches lie, from the matched strings and the strings between them."""
    found, between = F.col(f"_{kind}"), F.col(f"_{kind}_between")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, i: Column) -> Column:
        begin = state["at"] + F.length(F.element_at(between, i))
        end = begin + F.length(F.element_at(found, i))
        span = F.struct(begin.cast("bigint").alias("start"), F.lit(rank).alias("rank"),
                        end.cast("bigint").alias("end"), F.lit(kind).alias("kind"))
        if kind == "assign":
            keep = F.length(F.element_at(F.col("_assigned"), i)) >= ASSIGNED_LENGTH
        elif kind == "random":
            keep = F.element_at(F.col("_ratios"), i) > THRESHOLD
        else:
            keep = F.lit(True)
        spans = F.when(keep, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.cast("bigint").alias("at"), spans.alias("spans"))

    walked = F.aggregate(F.sequence(F.lit(1), F.size(found)), start, add, lambda s: s["spans"])
    return F.when(F.size(found) > 0, walked).otherwise(F.array().cast(_SPANS))


def find_secrets(docs: DataFrame, model: list[float]) -> DataFrame:
    """``docs`` with a column ``secrets``: spans of code points (start, end exclusive, kind).

    Spans are sorted by start, then kind.  Patterns may overlap one another; a
    ``random`` span is listed only where it overlaps none of them.  A null or
    empty text has no spans.  Other columns stay, but ``secrets`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    names = [c for c in docs.columns if c != "secrets"]
    whole = F.struct(*(F.col(f"`{c}`") for c in names)).alias("_row")
    steps = docs.select(whole, text.alias("_text"))
    matches = []
    for kind, pattern in PATTERNS.items():
        has = F.col("_text").rlike(pattern)
        matches += [
            F.when(has, F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))).alias(f"_{kind}"),
            F.when(has, F.split("_text", pattern, -1)).alias(f"_{kind}_between"),
        ]
    assigned = F.when(F.col("_text").rlike(ASSIGN), F.regexp_extract_all("_text", F.lit(ASSIGN), F.lit(2)))
    steps = steps.select("_row", *matches, assigned.alias("_assigned"))
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in model)), ",").cast("array<double>")
    ratio = F.transform("_random", lambda value: F.aggregate(
        _pair_numbers(value), F.lit(0.0), lambda total, pair: total + F.element_at(table, pair + 1)))
    steps = steps.select("*", ratio.alias("_ratios"))
    steps = steps.select("_row", F.concat(*(_spans(i, k) for i, k in enumerate(BASE_KINDS))).alias("_base"),
                         _spans(len(BASE_KINDS), "random").alias("_added"))
    added = F.filter("_added", lambda s: ~F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    spans = F.array_sort(F.concat(F.col("_base"), added))
    return steps.select(*(F.col("_row").getField(c).alias(c) for c in names), spans.alias("secrets"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by one mask.  Null stays null."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("done"))

    def replace(state: Column, span: Column) -> Column:
        before = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        done = F.when(span["start"] < state["at"], state["done"]).otherwise(F.concat(state["done"], before, F.lit(MASK)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), done.alias("done"))

    return F.when(F.size(spans) > 0, F.aggregate(
        spans, start, replace, lambda s: F.concat(s["done"], F.substr(text, s["at"] + 1)))).otherwise(text)


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Strings to fit on: values that the patterns find in ``docs``, and their ordinary long words."""
    long_words = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{8,}"), F.lit(0))
    plain = docs.select(F.explode(long_words).alias("value")).where(~F.col("value").rlike("[0-9a-f]{24,}|^AKIA"))
    found = F.concat(F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2)),
                     *(F.regexp_extract_all("text", F.lit(PATTERNS[k]), F.lit(0)) for k in ("access", "hex")))
    secret = docs.select(F.explode(found).alias("value")).where(F.length("value") >= 16)
    return secret.withColumn("random", F.lit(True)).unionByName(plain.withColumn("random", F.lit(False)))
