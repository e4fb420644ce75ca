"""Rules that reject junk text, run as a short-circuit cascade of built-in functions.

A document is rejected by the first rule that it breaks, and the later rules never see it. One pass
over a sample times every rule and records what it rejects. The cascade then takes, step by step,
the rule that rejects most of what is left per unit of time. The order only changes the cost: the
same documents are kept in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.corpus import sanitize_text
from tellerlake.llm.expressions import has_word, let, split_on_whitespace

SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class Text:
    """Measures of a non-null text, whose ``words`` lie between ASCII white space."""

    text: Column
    words: Column

    @classmethod
    def measure(cls, text: Column, how: Callable[[Text], Column]) -> Column:
        """Evaluate ``how``, splitting the text into words only once."""
        parts = let(
            text,
            lambda one: F.struct(
                one.alias("text"), split_on_whitespace(one).alias("words")
            ),
        )
        return let(parts, lambda split: how(cls(split["text"], split["words"])))

    def n_words(self) -> Column:
        """Count the words."""
        return F.size(self.words).cast("bigint")

    def n_chars(self, char_class: str) -> Column:
        """Count the code points in a character class."""
        others = F.regexp_replace(self.text, f"{char_class}+", "")
        return (F.length(self.text) - F.length(others)).cast("bigint")

    def word_chars(self) -> Column:
        """Count the code points in words."""
        return F.length(F.concat_ws("", self.words)).cast("bigint")

    def n_symbols(self) -> Column:
        """Count the characters that markup and tables leave behind."""
        return F.regexp_count(self.text, F.lit("[#*$%&|<>]")).cast("bigint")

    def lines(self) -> Column:
        """Return the lines that have a word."""
        return F.filter(F.split(self.text, "\n"), has_word)

    def n_dup_lines(self) -> Column:
        """Count the lines with a word that equal an earlier line."""
        return let(self.lines(), _n_repeated).cast("bigint")

    def line_share(self, count: Callable[[Column], Column]) -> Column:
        """Return a count over the array of lines as a share of all, or null without lines."""
        return let(
            self.lines(), lambda lines: F.try_divide(count(lines), F.size(lines))
        )

    def n_repeat_words(self, window: int = 3) -> Column:
        """Count the words inside windows that occur twice or more, first occurrences included."""

        def covered(hashes: Column) -> Column:
            # Each repeated window adds the words that the one before it hasn't covered.
            gains = F.aggregate(
                _find_duplicate_indexes(
                    hashes, lambda at: F.concat_ws(" ", *self._window(at, window))
                ),
                F.struct(F.lit(-window).alias("last"), F.lit(0).alias("words")),
                lambda so_far, at: F.struct(
                    at.alias("last"),
                    (
                        so_far["words"] + F.least(at - so_far["last"], F.lit(window))
                    ).alias("words"),
                ),
            )
            return F.when(_n_repeated(hashes) > 0, gains["words"]).otherwise(0)

        return let(self._window_hashes(window), covered).cast("bigint")

    def repeats_more_than(self, percent: int, window: int = 3) -> Column:
        """Test whether :meth:`n_repeat_words` exceeds a share of the words.

        A hash that was seen before accounts for the words of two windows at most. That bound
        clears ordinary prose, so only the remaining texts are counted exactly.
        """
        limit = percent * self.n_words()
        at_most = 2 * window * _n_repeated(self._window_hashes(window)).cast("bigint")
        return (100 * at_most > limit) & (100 * self.n_repeat_words(window) > limit)

    def _window(self, start: Column, length: int) -> list[Column]:
        return [self.words[start + n] for n in range(length)]

    def _window_hashes(self, length: int) -> Column:
        firsts = F.slice(
            self.words, 1, F.greatest(F.size(self.words) - length + 1, F.lit(0))
        )
        return F.transform(firsts, lambda _, at: F.hash(*self._window(at, length)))


def _n_repeated(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _find_duplicate_indexes(
    hashes: Column, text_at: Callable[[Column], Column]
) -> Column:
    """Return the sorted indexes of the texts that occur more than once, given their hashes.

    Numbers sort far faster than texts. So hashes, with the index in their low bits, pick out the
    suspects first, and only those are built and compared as texts.
    """

    def with_equal_neighbour(items: Column, key: Callable[[Column], Column]) -> Column:
        return let(
            F.sort_array(items),
            lambda ordered: F.filter(
                ordered,
                lambda item, at: (key(item) == key(F.get(ordered, at - 1)))
                | (key(item) == key(F.get(ordered, at + 1))),
            ),
        )

    tagged = F.transform(
        hashes, lambda one, at: F.shiftleft(one.cast("bigint"), 32) + at
    )
    suspects = F.transform(
        with_equal_neighbour(tagged, lambda tag: F.shiftright(tag, 32)),
        lambda tag: tag.bitwiseAND(2**31 - 1).cast("int"),
    )
    texts = F.transform(
        suspects, lambda at: F.struct(text_at(at).alias("value"), at.alias("at"))
    )
    return F.sort_array(with_equal_neighbour(texts, lambda one: one["value"])["at"])


def _make_line_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda lines: F.size(F.filter(lines, lambda line: line.rlike(pattern)))


@dataclass(frozen=True)
class Rule:
    """A reason to reject a text. A null verdict counts as no."""

    name: str
    rejects: Callable[[Text], Column]


_REPORTED_METRICS = (
    Text.n_words,
    Text.word_chars,
    Text.n_symbols,
    Text.n_dup_lines,
    Text.n_repeat_words,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

BASE_RULES = (
    Rule("too_short", lambda t: t.n_words() < MIN_WORDS),
    Rule("repeated_phrases", lambda t: t.repeats_more_than(MAX_REPEAT_PERCENT)),
)

# After the filters of Rae et al. (2021) and Raffel et al. (2020), without those tied to English.
STYLE_RULES = (
    Rule(
        "odd_word_length",
        lambda t: ~F.try_divide(t.word_chars(), t.n_words()).between(3, 12),
    ),
    Rule("many_symbols", lambda t: t.n_symbols() > 0.1 * t.n_words()),
    Rule("shouting", lambda t: t.n_chars(r"\p{Lu}") > 0.4 * t.word_chars()),
    Rule("few_letters", lambda t: t.n_chars("[!-@]") > 0.4 * t.word_chars()),
    Rule("repeated_lines", lambda t: t.line_share(_n_repeated) > 0.5),
    Rule(
        "bullet_list", lambda t: t.line_share(_make_line_counter(r"^\s*[-*•‣◦]")) > 0.9
    ),
    Rule(
        "cut_off_lines",
        lambda t: t.line_share(_make_line_counter(r"(?:\.\.\.|…)\s*$")) > 0.3,
    ),
    Rule("placeholder", lambda t: t.text.contains("orem ipsum dolor")),
)

RULES = BASE_RULES + STYLE_RULES


@dataclass(frozen=True)
class Cascade:
    """Rules in the order in which they are tried."""

    rules: Sequence[Rule]

    @classmethod
    def tuned(
        cls,
        documents: DataFrame,
        rules: Sequence[Rule] = RULES,
        sample_rows: int = SAMPLE_ROWS,
    ) -> Cascade:
        """Order the rules by their cost and selectivity on about ``sample_rows`` documents."""
        if len(rules) < 2:
            return cls(rules)
        share = min(1.0, sample_rows / max(documents.count(), 1))
        verdicts, costs = _profile_rules(
            documents.sample(fraction=share, seed=0), rules
        )
        return cls([rules[index] for index in optimize_rule_order(verdicts, costs)])

    def broken_rule(self, text: Text) -> Column:
        """Name the first rule that rejects a text, or null. Later rules aren't evaluated."""
        names = [F.when(rule.rejects(text), rule.name) for rule in self.rules]
        return F.coalesce(*names, F.lit(None).cast("string"))


def optimize_rule_order(
    verdicts: Mapping[tuple[bool, ...], int], costs: Sequence[float]
) -> list[int]:
    """Order rules greedily by rejections per cost, among the documents that earlier ones let by.

    Args:
        verdicts: How many documents got each combination of the rules' verdicts.
    """
    order: list[int] = []
    waiting = sorted(range(len(costs)), key=costs.__getitem__)
    while waiting:
        rejected = [
            sum(n for flags, n in verdicts.items() if flags[rule]) for rule in waiting
        ]
        gains = [count / max(costs[rule], 1) for rule, count in zip(waiting, rejected)]
        order.append(waiting.pop(gains.index(max(gains))))
        verdicts = {flags: n for flags, n in verdicts.items() if not flags[order[-1]]}
    return order


def _profile_rules(
    sample: DataFrame, rules: Sequence[Rule]
) -> tuple[dict[tuple, int], list[int]]:
    """Run every rule on every row. Return the counts of verdicts, and each rule's nanoseconds."""

    def clock() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast(
            "bigint"
        )

    def timed(rule: Rule, text: Text) -> Column:
        rejects = rule.rejects(text).eqNullSafe(True)
        return F.struct(
            clock().alias("began"), rejects.alias("rejects"), clock().alias("ended")
        )

    runs = Text.measure(
        sanitize_text(), lambda text: F.array(*(timed(rule, text) for rule in rules))
    )
    each = [F.col("runs")[index] for index in range(len(rules))]
    groups = (
        sample.select(runs.alias("runs"))
        .groupBy("runs.rejects")
        .agg(
            F.count("*"), F.array(*(F.sum(run["ended"] - run["began"]) for run in each))
        )
        .collect()
    )
    costs = [sum(nanos[index] for _, _, nanos in groups) for index in range(len(rules))]
    return {tuple(flags): count for flags, count, _ in groups}, costs


def evaluate_quality(
    documents: DataFrame, rules: Sequence[Rule] = STYLE_RULES
) -> DataFrame:
    """Measure every document, and put those that pass the base rules through a cascade.

    A null or empty text has no words, so it fails the base rules. Each row is judged alone,
    whether its id is null, repeated or unique.

    Texts of any length are read whole. Other columns are ignored; an empty table gives no rows.

    Returns:
        One row per input row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
        ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept``, and ``rejected_by``, the
        rule at which the cascade stopped. Of several broken rules, timing decides which that is.
    """
    cascade = Cascade.tuned(documents, rules)

    def verdict(text: Text, measured: Column) -> Column:
        repeats = measured["n_repeat_words"]
        words = measured["n_words"]
        failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
        broken = F.when(~failed, cascade.broken_rule(text))
        return F.struct(
            measured.alias("measured"), failed.alias("failed"), broken.alias("broken")
        )

    def report(text: Text) -> Column:
        measured = F.struct(
            *(measure(text).alias(measure.__name__) for measure in _REPORTED_METRICS)
        )
        return let(measured, lambda values: verdict(text, values))

    return documents.select(
        "doc_id", F.inline(F.array(Text.measure(sanitize_text(), report)))
    ).select(
        "doc_id",
        "measured.*",
        F.col("failed").alias("base_failed"),
        (~F.col("failed") & F.col("broken").isNull()).alias("kept"),
        F.col("broken").alias("rejected_by"),
    )


def drop_low_quality(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Keep the documents that break no rule, with all their columns. Nothing is shuffled."""
    cascade = Cascade.tuned(documents, rules)
    return documents.filter(Text.measure(sanitize_text(), cascade.broken_rule).isNull())
