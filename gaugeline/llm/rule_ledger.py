"""Quality rules kept as a ledger of failure bits and measurements.

Every rule is evaluated once for each document. What is stored is one bit for each failed rule
and the measurements behind them. A policy is a set of rules with a version; applying one, or
finding out what a rule costs, takes only bitwise work on the ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAPS = r"[ \\t-\\r]+"


@dataclass(frozen=True)
class Rule:
    """A document fails when ``fails``, an SQL condition on the measurements, is true."""

    bit: int
    name: str
    fails: str


# Bits are never reused, so ledgers written earlier stay readable.
RULES = (
    Rule(0, "few_words", "m.n_words < 50"),
    Rule(1, "repeated_words", "100 * m.n_repeat_words > 50 * m.n_words"),
    Rule(2, "symbols", "10 * m.n_symbols > 5 * m.n_words"),
    Rule(3, "repeated_lines", "m.n_dup_lines > 3 AND 10 * m.n_dup_lines > 5 * m.n_lines"),
    Rule(4, "word_length", "m.word_chars < 2 * m.n_words OR m.word_chars > 20 * m.n_words"),
)
BASE = ("few_words", "repeated_words")
POLICIES = {
    "base-1": BASE,
    "standard-1": tuple(r.name for r in RULES),
}


def mask(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    bits = {r.name: r.bit for r in RULES}
    return sum(1 << bits[n] for n in names)


def _bind(value: str, name: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is computed once for a row."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _found_again(places: str, words: str) -> str:
    """Those of the windows at ``places`` whose hash of ``words`` occurs twice or more.

    Each window becomes one number: its hash above, its place in the low ``b`` bits. Sorted, equal
    windows are neighbours.
    """
    numbers = f"sort_array(transform({places}, i -> shiftleft(shiftright(xxhash64({words}), b), b) | i))"
    again = ("transform(filter(s, (x, k) -> shiftright(x, b) = shiftright(s[greatest(k - 1, 0)], b) AND k > 0"
             " OR shiftright(x, b) = shiftright(s[least(k + 1, size(s) - 1)], b) AND k < size(s) - 1), x -> x & (shiftleft(1L, b) - 1))")
    return _bind(numbers, "s", again)


def _repeated_words() -> str:
    """Words inside three-word windows that occur twice or more, given the words ``w``.

    The longer a text, the fewer bits of a hash remain beside the place. So windows found again are
    looked up once more by a second hash, which parts those that only share the first. The places,
    sorted, tell how many words the windows cover together.
    """
    likely = _found_again("sequence(0, size(w) - 3)", "w[i], w[i + 1], w[i + 2]")
    places = f"array_sort({_found_again(likely, 'w[i + 2], w[i], w[i + 1]')})"
    covered = ("aggregate(transform(p, (x, k) -> IF(k < size(p) - 1, least(3, p[least(k + 1, size(p) - 1)] - x), 3)),"
               " 0L, (a, x) -> a + x)")
    return f"IF(size(w) < 3, 0L, {_bind('length(bin(size(w)))', 'b', _bind(places, 'p', covered))})"


def measurements(text: str) -> Column:
    """The measurements of a text column as a struct; a null text counts as empty.

    Words are runs of characters other than space and 0x09-0x0D. Lines are split at line feeds
    and count if they hold a word.
    """
    text = f"coalesce({text}, '')"
    trimmed = f"btrim({text}, ' \\t\\n\\u000b\\u000c\\r')"
    words = f"IF({trimmed} = '', CAST(array() AS array<string>), split({trimmed}, '{WORD_GAPS}'))"
    lines = f"filter(split({text}, '\\\\n'), x -> x RLIKE '[^ \\\\t-\\\\r]')"
    counted = _bind(lines, "l", "struct(size(l) AS n, size(l) - size(array_distinct(l)) AS again)")
    return F.expr(_bind(words, "w", _bind(counted, "l", f"""named_struct(
        'n_words', bigint(size(w)),
        'word_chars', aggregate(w, 0L, (a, x) -> a + length(x)),
        'n_symbols', bigint(regexp_count({text}, '[#*$%&|<>]')),
        'n_lines', bigint(l.n),
        'n_dup_lines', bigint(l.again),
        'n_repeat_words', {_repeated_words()})""")))


def failures() -> Column:
    """The failure bits of measurements ``m``."""
    return F.expr(" | ".join(f"IF({r.fails}, {1 << r.bit}L, 0L)" for r in RULES))


def _once(value: Column) -> Column:
    """The value by a step that the optimizer does not merge with later uses of it."""
    return F.explode(F.array(value))


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: ``id_col``, the measurements and ``failures``.

    Repeated rows and rows without an id each keep their own entry. A text without words fails
    ``few_words``.
    """
    measured = docs.select(F.col(id_col).alias("id"), _once(measurements(f"`{text_col}`")).alias("m"))
    return measured.select(F.col("id").alias(id_col), "m.*", failures().alias("failures"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of a policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])).cast("bigint")) == 0


def keep_passing(docs: DataFrame, policy: str, text_col: str = "text") -> DataFrame:
    """The documents that pass a policy, with their own columns."""
    fields = [docs[f"`{c}`"] for c in docs.columns]
    rows = docs.select(F.struct(*fields).alias("doc"), _once(measurements(f"`{text_col}`")).alias("m"))
    return rows.select("doc", failures().alias("failures")).where(passes(policy)).select("doc.*")


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects."""
    own = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])).cast("bigint"))
    # As many rows as there are combinations of rules, however many documents.
    combined = ledger.groupBy(own.alias("bits")).agg(F.count("*").alias("n"))
    rules = [F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("bigint").alias("bit"))
             for r in RULES if r.name in POLICIES[policy]]
    failed = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (combined.select("bits", "n", F.explode(F.array(*rules)).alias("r"))
            .groupBy("r.rule").agg(
                F.coalesce(F.sum(F.when(failed, F.col("n"))), F.lit(0)).alias("failed"),
                F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("only_by_this")))
