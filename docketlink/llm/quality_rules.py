"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a column expression over the text of the same row, so a
document is judged in the scan's own stage: nothing is shuffled and no Python
runs. Sorting the windows of a text keeps the search for repeated words at
``n log n`` for any length.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Room for the place of a word in its text: 2**26 words.
PLACE_BITS = 26
#: Frequent function words of English, German, French, Spanish, Portuguese, Italian, Dutch, Swedish, Polish and Turkish.
STOP_WORDS = (
    "the of and to in is that it was for on are as with by this be at from or an not have has "
    "der die das und ist nicht mit ein eine von zu den auf für sich im dem des auch es als "
    "le la les de des et est un une du dans que qui en pour pas sur par avec au "
    "el los las y del se con una no para por su al lo como más "
    "o os da em um uma não com do na que foi il di che è della per non sono het een van dat niet zijn met "
    "och att det som på är av för i w z się nie na że jest ve bir bu için ile da de"
).split()


class Rule(NamedTuple):
    """``low <= measure / base <= high``; a limit of None is open.

    The rule is waived where the measure ``unless`` exceeds half of ``word_chars``.
    """

    measure: str
    base: str | None
    low: float | None
    high: float | None
    unless: str | None = None


#: A document is kept when every rule holds. All stop words are in Latin letters, so text in
#: other scripts is not asked for them.
RULES = (
    Rule("word_chars", "n_words", 2.0, 14.0),
    Rule("n_symbols", "n_words", None, 0.3),
    Rule("n_shouts", "n_words", None, 0.3),
    Rule("n_stop_words", "n_words", 0.02, None, unless="n_other_letters"),
    Rule("n_dup_lines", "n_lines", None, 0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("[^ \\t-\\r]+"), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words that lie in a 3-word window which the same text holds twice or more.

    Each window becomes one number, hash bits above its place in the text, so a
    plain sort puts equal windows side by side; their words are then compared.
    """
    place = (1 << PLACE_BITS) - 1

    def covered(starts: Column) -> Column:
        after = F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1)))
        steps = F.zip_with(starts, after, lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(w: Column, keys: Column) -> Column:
        def same(x: Column, y: Column) -> Column:
            near = F.shiftright(x.bitwiseXOR(y), PLACE_BITS) == 0
            at, other = x.bitwiseAND(place).cast("int"), y.bitwiseAND(place).cast("int")
            equal = F.slice(w, at + 1, 3) == F.slice(w, other + 1, 3)
            return F.coalesce(F.when(near, equal), F.lit(False))

        twice = F.filter(keys, lambda x, i: same(x, F.get(keys, i + 1)) | same(x, F.get(keys, i - 1)))
        return _let(F.array_sort(F.transform(twice, lambda x: x.bitwiseAND(place))), covered)

    def windows(w: Column) -> Column:
        keys = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda x, i: F.shiftleft(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), PLACE_BITS).bitwiseOR(i.cast("long")),
        )
        return _let(F.sort_array(keys), lambda sorted_keys: repeated(w, sorted_keys))

    return _let(words, windows)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the column ``measures``, a struct of counts, to every row of ``docs``.

    A null or empty text has no words, and all its counts are 0. Words are runs
    of anything but ASCII blanks; lines count when they hold a word.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    count = lambda column: column.cast("long")
    found = lambda pattern: F.regexp_count(whole, F.lit(pattern))

    def of(words: Column, lines: Column) -> Column:
        return F.struct(
            count(F.size(words)).alias("n_words"),
            count(F.length(F.array_join(words, ""))).alias("word_chars"),
            count(found(f"[{SYMBOLS}]")).alias("n_symbols"),
            count(found("!")).alias("n_shouts"),
            count(found(r"[\p{L}\p{M}&&[^\p{IsLatin}]]")).alias("n_other_letters"),
            count(F.size(lines)).alias("n_lines"),
            count(F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            count(F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS)))).alias("n_stop_words"),
            _repeat_words(words).alias("n_repeat_words"),
        )

    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return docs.withColumn("measures", _let(_words(whole), lambda w: _let(lines, lambda ls: of(w, ls))))


def verdict(rules: tuple[Rule, ...] = RULES, measures: str = "measures") -> Column:
    """The rule table as one Boolean expression over the counts of ``measure``."""
    kept = F.lit(True)
    for rule in rules:
        value = F.col(f"{measures}.{rule.measure}").cast("double")
        if rule.base:
            value = value / F.greatest(F.col(f"{measures}.{rule.base}"), F.lit(1))
        holds = F.lit(True)
        if rule.low is not None:
            holds = holds & (value >= rule.low)
        if rule.high is not None:
            holds = holds & (value <= rule.high)
        if rule.unless:
            holds = holds | (F.col(f"{measures}.{rule.unless}") * 2 > F.col(f"{measures}.word_chars"))
        kept = kept & holds
    return kept


def base_failed(measures: str = "measures", min_words: int = 50, repeat_percent: int = 50) -> Column:
    """Too short to judge, or mostly made of repeated 3-word windows."""
    n, repeats = F.col(f"{measures}.n_words"), F.col(f"{measures}.n_repeat_words")
    return (n < min_words) | (repeats * 100 > n * repeat_percent)


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its counts, whether it failed the base rules, and the verdict."""
    m = lambda name: F.col(f"measures.{name}")
    return measure(docs).select(
        "doc_id",
        *(m(c).alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed().alias("base_failed"),
        (~base_failed() & verdict(rules)).alias("kept"),
        *(m(c).alias(c) for c in ("n_lines", "n_shouts", "n_stop_words")),
    )


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they are, whatever their names."""
    return measure(docs.select("text", F.struct("*").alias("row"))).where(~base_failed() & verdict(rules)).select("row.*")
