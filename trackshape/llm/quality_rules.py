"""Quality rules whose cutoffs are chosen under a proven limit on false rejections.

Each rule rejects a text when one measure exceeds a cutoff.  Whole sets of
cutoffs are tried for every language in one fixed order, from loose to strict.
For each set, labelled good texts that it would reject are counted, and the
exact binomial tail tells whether so few could come from a true rate above the
limit; the strictest set before the first that fails is used.  In a fixed order
only the first set that is too strict can do harm, so the allowed error is
divided by the number of languages alone.  Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FALSE_REJECTIONS = 0.02
ERROR = 0.05
#: Candidate cutoffs of each rule: a text with a larger value is rejected.
CUTOFFS = {
    "symbols_per_word": (0.02, 0.05, 0.1, 0.2, 0.4, 0.8),
    "capital_share": (0.1, 0.2, 0.3, 0.5, 0.7, 0.9),
    "repeated_line_share": (0.02, 0.05, 0.1, 0.2, 0.4, 0.8),
    "repeated_word_share": (0.05, 0.1, 0.15, 0.2, 0.3, 0.4),
    "mean_word_chars": (7.0, 8.0, 9.0, 10.0, 12.0, 15.0),
}
#: ``(rule, cutoff)`` in the order tried: each step tightens one rule and leaves the others as they are.
STEPS = [step for level in zip(*[[(rule, c) for c in sorted(cutoffs, reverse=True)] for rule, cutoffs in CUTOFFS.items()], strict=True) for step in level]
_WORD = r"[^\x20\x09-\x0D]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``n_lines`` and ``n_capitals``.

    Words are runs of characters other than ASCII spaces.  ``n_dup_lines``
    counts lines with a word that equal an earlier one; ``n_repeat_words``
    counts words in three-word windows that occur twice or more, the first
    included.  Null and empty texts measure 0 throughout.  Existing columns of
    the added names are replaced.
    """
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
    kept = [c for c in docs.columns if c != text]
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    without = lambda chars: F.length(whole) - F.length(F.translate(whole, chars, ""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(_WORD))
    split = docs.select(
        *kept,
        F.regexp_extract_all(whole, F.lit(_WORD), F.lit(0)).alias("_words"),
        lines.alias("_lines"),
        without("#*$%&|<>").alias("n_symbols"),
        without(_CAPITALS).alias("n_capitals"),
        (F.length(whole) - without(" \t\n\x0b\x0c\r")).alias("word_chars"),
    )
    size = F.size("_words")
    triples = F.arrays_zip(
        F.slice("_words", 1, F.greatest(size - 2, F.lit(0))).alias("a"),
        F.slice("_words", 2, F.greatest(size - 2, F.lit(0))).alias("b"),
        F.slice("_words", 3, F.greatest(size - 2, F.lit(0))).alias("c"),
    )
    windows = split.select(
        *kept,
        size.cast("bigint").alias("n_words"),
        *[F.col(c).cast("bigint").alias(c) for c in ("word_chars", "n_symbols", "n_capitals")],
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform(triples, lambda t: F.xxhash64(t)).alias("_windows"),
    )
    # Equal windows stand side by side once sorted; each such pair gives both places.
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = windows.withColumn("_sorted", F.when(repeats, placed)).drop("_windows")
    neighbours = F.zip_with("_sorted", F.slice("_sorted", 2, F.greatest(F.size("_sorted"), F.lit(0))), lambda x, y: F.when(x["h"] == y["h"], F.array(x["i"], y["i"])))
    places = ordered.withColumn("_places", F.sort_array(F.array_distinct(F.flatten(F.filter(neighbours, lambda p: p.isNotNull()))))).drop("_sorted")
    steps = F.zip_with("_places", F.slice("_places", 2, F.greatest(F.size("_places"), F.lit(0))), lambda i, j: F.least(F.coalesce(j - i, F.lit(3)), F.lit(3)))
    return places.withColumn("n_repeat_words", F.coalesce(F.aggregate(steps, F.lit(0), lambda x, y: x + y), F.lit(0)).cast("bigint")).drop("_places")


def base_failed() -> Column:
    """The fixed rules: fewer than 50 words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _values() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "capital_share": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "repeated_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / words,
        "mean_word_chars": F.col("word_chars") / words,
    }


def _log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, by Stirling's series from 15 on."""
    x = F.greatest(n, F.lit(15)).cast("double")
    series = x * F.log(x) - x + 0.5 * F.log(2 * math.pi * x) + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * F.pow(x, F.lit(5)))
    return F.when(n < 15, F.log(F.factorial(F.least(n, F.lit(15)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(rejected: Column, n: Column, rate: float) -> Column:
    """The probability of at most ``rejected`` out of ``n`` when each is rejected at ``rate``.

    Terms further than ten standard deviations and fifty below ``rejected``
    are too small to change the sum.
    """
    first = F.greatest(F.lit(0), rejected - 50 - F.ceil(10 * F.sqrt(n * rate))).cast("bigint")
    total = _log_factorial(n)

    def term(k: Column) -> Column:
        return F.exp(total - _log_factorial(k) - _log_factorial(n - k) + k * math.log(rate) + (n - k) * math.log1p(-rate))

    return F.aggregate(F.sequence(first, rejected.cast("bigint")), F.lit(0.0), lambda x, k: x + term(k))


def choose_cutoffs(measured: DataFrame, stratum: str, max_false: float = MAX_FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """``(stratum, cutoffs)`` from measures of texts labelled good: a map from rule to its cutoff.

    With probability ``1 - error`` no stratum loses more than ``max_false`` of
    its good texts that pass the fixed rules to all cutoffs together.  Rules not
    reached are missing from the map.  Strata where no set passes are missing
    from the result, as are those with too few good texts to prove the limit:
    four strata need about 220 each.
    """
    values = _values()
    # Sets only get stricter, so a text is rejected from its first step on.
    first = F.least(*[F.when(values[rule] > cutoff, F.lit(i)) for i, (rule, cutoff) in enumerate(STEPS)])
    counts = measured.filter(~base_failed()).groupBy(F.col(stratum).alias("stratum"), first.alias("first")).agg(F.count("*").alias("texts"))
    steps = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(STEPS) - 1))).alias("step"))
    rejected = F.coalesce(F.sum(F.when(F.col("first") <= F.col("step"), F.col("texts"))), F.lit(0))
    tests = steps.groupBy("stratum", "step").agg(rejected.alias("rejected"), F.sum("texts").alias("n"))
    strata = counts.select("stratum").distinct().agg(F.count("*").alias("strata"))
    few = F.col("rejected") < max_false * F.col("n")
    passed = tests.crossJoin(F.broadcast(strata)).filter(F.when(few, binomial_tail(F.col("rejected"), F.col("n"), max_false) <= error / F.col("strata")))
    # Rejections never fall along the order, so all steps before a passed one have passed too.
    sets = F.array(*[F.create_map(*[F.lit(x) for pair in dict(STEPS[: i + 1]).items() for x in pair]) for i in range(len(STEPS))])
    return passed.groupBy("stratum").agg(F.max("step").alias("step")).select("stratum", F.get(sets, F.col("step")).alias("cutoffs"))


def apply_rules(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add ``base_failed`` and ``kept``; texts of a stratum without cutoffs only have to pass the fixed rules."""
    over = [F.coalesce(value > F.element_at("cutoffs", F.lit(rule)), F.lit(False)) for rule, value in _values().items()]
    rejected = over[0]
    for one in over[1:]:
        rejected = rejected | one
    joined = measured.join(cutoffs, measured[stratum].eqNullSafe(cutoffs["stratum"]), "left").drop("stratum")
    return joined.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejected).drop("cutoffs")
