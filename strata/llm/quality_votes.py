"""Document quality by weak supervision: rules vote or abstain, and expectation-maximisation weighs them.

No rule is trusted as it stands. Each one's accuracy is estimated from how it agrees with the others over
all documents, and a document is kept by its posterior probability of being good, not by passing every rule.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import renamed

_WORD = r"([^\x20\x09-\x0D]+)"
_SPACES = " \t\n\x0b\f\r"
_WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words covered by 8-word windows that occur twice or more in ``words``."""

    def covered(windows: Column) -> Column:
        ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _let(ranked, lambda r: F.filter(r, lambda x, i: (
            F.coalesce(F.get(r, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(r, i + 1)["h"] == x["h"], F.lit(False)))))
        starts = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        state = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, state, lambda s, i: F.struct(
            (s["n"] + i + _WINDOW - F.greatest(s["end"], i)).alias("n"), (i + _WINDOW).alias("end")), lambda s: s["n"])

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(hashes, lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - _WINDOW + 1), lambda i: F.xxhash64(F.slice(h, i, _WINDOW))))
    return F.when(F.size(words) >= _WINDOW, _let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))).otherwise(0)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with counts over the whole ``text`` (NULL: no words), all of them long; namesakes are replaced.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with
    a word that equal an earlier line), ``n_repeat_words`` (words in 8-word windows found more than once),
    ``n_upper``, ``n_letters`` and ``n_ends`` (ASCII letters, and sentence marks ``.!?``).
    """
    text = F.coalesce("text", F.lit(""))
    without = lambda characters: F.char_length(text) - F.char_length(F.translate(text, characters, ""))
    upper = "".join(map(chr, range(65, 91)))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.char_length(F.translate(line, _SPACES, "")) > 0)
    words = F.regexp_extract_all(text, F.lit(_WORD), 1)
    counts = _let(words, lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"),
                                            _repeated_words(w).cast("bigint").alias("n_repeat_words")))
    measured = {
        "n_words": F.col("quality_counts.n_words"), "n_repeat_words": F.col("quality_counts.n_repeat_words"),
        "word_chars": F.char_length(F.translate(text, _SPACES, "")).cast("bigint"),
        "n_symbols": without("#*$%&|<>").cast("bigint"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_upper": without(upper).cast("bigint"), "n_letters": without(upper + upper.lower()).cast("bigint"),
        "n_ends": without(".!?").cast("bigint"),
    }
    docs, columns = renamed(docs.drop(*measured), ["text"])
    return docs.withColumn("quality_counts", counts).withColumns(measured).select(*columns, *measured)


def base_failed() -> Column:
    """Too short to use, or mostly repetition."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def default_rules() -> dict[str, Column]:
    """Each rule gives 1 (good), 0 (bad) or NULL (abstains) from the measures."""

    def between(value: Column, good: float, bad: float) -> Column:
        return F.when(value <= good, 1).when(value >= bad, 0)

    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    mean_word = F.col("word_chars") / words
    return {
        "symbols_by_word": between(F.col("n_symbols") / words, 0.05, 0.3),
        "symbols_by_length": between(F.col("n_symbols") / chars, 0.01, 0.05),
        "letters": between(1 - F.col("n_letters") / chars, 0.15, 0.3),
        "repeated_lines": between(F.col("n_dup_lines") * 20 / words, 0.5, 2.0),
        "capitals": between(F.col("n_upper") / F.greatest("n_letters", F.lit(1)), 0.2, 0.6),
        "word_length": F.when(mean_word.between(3, 9), 1).when((mean_word < 2) | (mean_word > 14), 0),
        "sentences": F.when(F.col("n_ends").between(words / 60, words / 3), 1).when(F.col("n_ends") > words * 0.7, 0),
    }


@dataclass(frozen=True)
class VoteModel:
    """``prior`` of a good document, and per rule the log odds that each vote (0, 1) and abstaining (-1) add."""

    prior: float
    evidence: dict[str, dict[int, float]]

    def posterior(self, rules: dict[str, Column]) -> Column:
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for name, weights in self.evidence.items():
            vote = rules[name]
            odds += F.when(vote == 1, weights[1]).when(vote == 0, weights[0]).otherwise(weights[-1])
        return 1 / (1 + F.exp(-odds))


def fit_votes(measured: DataFrame, rules: dict[str, Column], rounds: int = 50, start: float = 0.8) -> VoteModel:
    """Estimate every rule's accuracy by expectation-maximisation over all rows of ``measured``.

    Rows are first counted by their pattern of votes, of which there are at most 3 to the number of rules
    (2,187 for the default ones), so the iterations run on that small table whatever the input's size.
    """
    names = list(rules)
    patterns = [(tuple(row[:-1]), row[-1]) for row in measured.select(
        *(F.coalesce(rule, F.lit(-1)).alias(name) for name, rule in rules.items())).groupBy(*names).count().collect()]
    total = sum(n for _, n in patterns)
    # Begin from the share of good votes, smoothed towards ``start``.
    good = {p: (p.count(1) + 2 * start) / (p.count(1) + 3 * p.count(0) + 2) for p, _ in patterns}
    prior, evidence = start, {name: {-1: 0.0, 0: 0.0, 1: 0.0} for name in names}
    for _ in range(rounds if total else 0):
        mass = sum(good[p] * n for p, n in patterns)
        prior = (mass + start) / (total + 1)
        for k, name in enumerate(names):
            for vote in (-1, 0, 1):
                yes = sum(good[p] * n for p, n in patterns if p[k] == vote)
                no = sum((1 - good[p]) * n for p, n in patterns if p[k] == vote)
                evidence[name][vote] = math.log((yes + 1) / (mass + 3)) - math.log((no + 1) / (total - mass + 3))
        for p, _ in patterns:
            odds = math.log(prior / (1 - prior)) + sum(evidence[name][vote] for name, vote in zip(names, p))
            good[p] = 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))
    return VoteModel(prior, evidence)


def judge(measured: DataFrame, rules: dict[str, Column] | None = None, threshold: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``quality`` (posterior probability of a good document) and ``kept`` to measured rows.

    Repeated rows get the same verdict. An empty table stays empty. Rows come from ``measure``; save them first,
    since they are read twice.
    """
    rules = rules or default_rules()
    model = fit_votes(measured.where(~base_failed()), rules)
    return (measured.withColumn("base_failed", base_failed()).withColumn("quality", model.posterior(rules))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))
