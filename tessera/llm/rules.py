"""Quality rules whose outcomes are kept as bits, so that policies can change without reading texts again.

:func:`measure` evaluates every rule once and stores each document's measurements and one bit per failed rule.
A policy names the rules that reject, and is applied to that ledger with a bit mask; :func:`ablation` says
what each rule of a policy rejects alone. All of it runs as built-in functions on the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of anything but white space, for Java's regular expressions.
SPACE = r"[\x20\x09-\x0D]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]



@dataclass(frozen=True)
class Policy:
    """A version of the rules that decide: a document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(rules()).index(name) for name in self.rules)


def rules() -> dict[str, Column]:
    """Condition under which a document fails, by rule; the place in the list is its bit, so only append."""
    words, per_word = F.col("n_words"), F.greatest(F.col("n_words"), F.lit(1))
    return {
        "too_short": words < 50,
        "repeated_windows": 100 * F.col("n_repeat_words") > 50 * words,
        "symbols": F.col("n_symbols") > 0.3 * words,
        "duplicate_lines": F.col("n_dup_lines") > 0.5 * F.col("n_lines"),
        "short_words": F.col("word_chars") / per_word < 2,
        "long_words": F.col("word_chars") / per_word > 25,
    }


#: The two rules that every version has.
BASE = Policy("base", ("too_short", "repeated_windows"))
DEFAULT = Policy("2", ("too_short", "repeated_windows", "symbols", "duplicate_lines", "short_words", "long_words"))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``."""
    return F.transform(F.array(value), body)[0]


def _repeated(words: Column) -> Column:
    """Number of words in windows of three that occur twice or more in the text, the first one included.

    Windows are compared by 64-bit hashes. Only if some are equal are they sorted with their places, which
    puts equal ones side by side.
    """

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(ordered: Column) -> Column:
            last = F.size(ordered) - 1
            twin = lambda w, i: ((i > 0) & (ordered[F.greatest(i - 1, F.lit(0))].h == w.h)) | ((i < last) & (ordered[F.least(i + 1, last)].h == w.h))
            return F.sort_array(F.transform(F.filter(ordered, twin), lambda w: w.i))

        def union(at: Column) -> Column:
            # A window adds three words, less those that the one before it has covered.
            added = F.transform(at, lambda s, j: F.when(j == 0, 3).otherwise(F.least(F.lit(3), s - at[F.greatest(j - 1, F.lit(0))])))
            return F.aggregate(added, F.lit(0).cast("bigint"), lambda total, n: total + n)

        some = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(some, _let(_let(placed, starts), union)).otherwise(F.lit(0).cast("bigint"))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    return F.when(F.size(words) > 3, _let(windows, covered)).otherwise(F.lit(0).cast("bigint"))


def measure(documents: DataFrame) -> DataFrame:
    """The ledger: every row and column of ``documents`` (with ``text``), the measurements, and ``failed``.

    Measurements of the whole text, as bigint: ``n_words`` (runs without white space), ``word_chars`` (their
    code points), ``n_symbols`` (any of ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those
    equal to an earlier one) and ``n_repeat_words`` (words in three-word windows found more than once).
    ``failed`` has the bit of every rule that the document fails. Input columns of these names are replaced.
    A null text is an empty one, which has nothing and fails for being too short.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    whole = lambda c: c.cast("bigint")
    one_pass = _let(words, lambda w: F.struct(whole(F.size(w)).alias("n_words"), _repeated(w).alias("n_repeat_words")))
    measured = F.struct(
        one_pass.alias("words"),
        whole(F.length(F.regexp_replace(text, SPACE, ""))).alias("word_chars"),
        whole(F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).alias("n_symbols"),
        _let(lines, lambda ls: F.struct(whole(F.size(ls)).alias("n"), whole(F.size(ls) - F.size(F.array_distinct(ls))).alias("dup"))).alias("lines"),
    )
    own = [*MEASURES, "n_lines", "failed"]
    rest = [F.col(f"`{c}`") for c in documents.columns if c not in own]
    found = documents.select(*rest, measured.alias("_m")).select(
        *rest, "_m.words.n_words", "_m.word_chars", "_m.n_symbols", F.col("_m.lines.n").alias("n_lines"), F.col("_m.lines.dup").alias("n_dup_lines"), "_m.words.n_repeat_words"
    )
    bits = [F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(rules().values())]
    return found.withColumn("failed", sum(bits[1:], bits[0]).cast("bigint"))


def is_rejected(policy: Policy) -> Column:
    """Whether a row of the ledger fails a rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) != 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    The latter would be kept if the rule were dropped. Rows: rule, n_failed, n_only.
    """
    within = F.col("failed").bitwiseAND(F.lit(policy.mask))
    patterns = ledger.groupBy(within.alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    bits = {name: 1 << i for i, name in enumerate(rules()) if name in policy.rules}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(bit).cast("bigint").alias("bit")) for name, bit in bits.items()]))
    total = lambda hit: F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0))
    counted = patterns.select("failed", "n", each.alias("r")).groupBy(F.col("r.rule").alias("rule"))
    return counted.agg(total(F.col("failed").bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"), total(F.col("failed") == F.col("r.bit")).alias("n_only"))
