"""Rule-based quality filtering with a learned decision list.

Base rules drop very short and very repetitive texts.  A decision list learned
from labelled documents judges the rest: sequential covering grows one
conjunction of thresholds at a time on binned statistics, prunes it on held-back
rows, removes the rows it covers and starts over.  The result is an ordered
list of readable conditions that becomes one Spark ``CASE`` expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import log2
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelime.llm.tables import let, store, words_of

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
BINS = 32
MAX_RULES = 12
MAX_CONDITIONS = 3
#: A rule must be right for this share of the held-back rows that it covers.
MIN_PRECISION = 0.95
#: Shares that rules put thresholds on: statistic, and what it is divided by.  None
#: drifts with the length of a text, so that a long clean text is as safe as a short one.
RATIOS = {"word_length": ("word_chars", "n_words"), "symbols_per_word": ("n_symbols", "n_words"),
          "uppercase_share": ("n_upper", "word_chars"),
          "repeat_share": ("n_repeat_words", "n_words"), "dup_lines_per_word": ("n_dup_lines", "n_words")}


class Condition(NamedTuple):
    """``feature`` >= ``threshold`` if ``above``, else ``feature`` < ``threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.above else value < self.threshold


Rule = tuple[Condition, ...]


def _repeat_words(words: Column) -> Column:
    """Words inside windows of five words that occur at least twice in the array."""
    def covered(windows: Column) -> Column:
        # Equal windows stand side by side once sorted; each start then covers
        # five words, or fewer where the next repeated window begins earlier.
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(pairs, lambda p: F.sort_array(F.array_distinct(F.flatten(F.zip_with(
            F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p) - 1),
            lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)).otherwise(
                F.array().cast("array<int>")))))))
        gaps = let(starts, lambda s: F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.least(
            F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1),
                         lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over the whole text of every row of ``docs`` (doc_id, text); null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    found = let(words_of(text), lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        _repeat_words(w).alias("n_repeat_words")))
    return docs.select(
        "doc_id", found.alias("w"), F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_upper"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
    ).select("doc_id", *(F.col(c).cast("long").alias(c.split(".")[-1]) for c in (
        "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
        "n_upper")))


def with_ratios(stats: DataFrame) -> DataFrame:
    """Add the shares that rules test; a text without words has zeros."""
    return stats.withColumns({name: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
                              for name, (a, b) in RATIOS.items()})


def _histogram(rows: DataFrame) -> dict[tuple[str, int, bool], tuple[int, int]]:
    """(bad, good) rows by feature, bin and whether they are held back: a small, fixed number of cells."""
    cells = (rows.select("bad", "held", F.explode(F.array(*(
        F.struct(F.lit(f).alias("f"), F.col(f"bin_{f}").alias("bin")) for f in RATIOS))).alias("c"))
        .groupBy("c.f", "c.bin", "held").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")))
    return {(r.f, r.bin, r.held): (r.bad, r.n - r.bad) for r in cells.collect()}


def _candidates(cells: dict, cuts: dict[str, list[float]]) -> Iterator[tuple[Condition, tuple[int, int]]]:
    """Every threshold condition with its (bad, good) counts among the growing rows."""
    for f, edges in cuts.items():
        bins = [cells.get((f, b, False), (0, 0)) for b in range(len(edges) + 1)]
        for k, edge in enumerate(edges, 1):
            for above, part in ((True, bins[k:]), (False, bins[:k])):
                yield Condition(f, above, edge), (sum(b for b, _ in part), sum(g for _, g in part))


def _prune(held: DataFrame, grown: list[Condition]) -> Rule | None:
    """The part of a grown rule that is most precise on ``held``, or None if none is precise enough."""
    parts = [part for n in range(1, len(grown) + 1) for part in combinations(grown, n)]
    if not parts:
        return None
    holds = [reduce(and_, (c.column() for c in part)) for part in parts]
    counts = held.agg(*(F.struct(F.coalesce(F.sum(F.when(h, F.col("bad"))), F.lit(0)), F.count_if(h))
                        for h in holds)).first()
    precise = [((bad + 1) / (n + 2), bad, part) for (bad, n), part in zip(counts, parts, strict=True)
               if bad and bad >= MIN_PRECISION * n]
    return max(precise, key=lambda x: (x[0], x[1]))[2] if precise else None


def learn_rules(stats: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn conditions under which a document is bad, from ``labels`` (doc_id, quality 0 or 1).

    ``stats`` has the columns of :func:`with_ratios`.  Null labels are ignored.
    Without bad rows, or without a rule that is precise enough on the rows held
    back, the list ends there; it may be empty.
    """
    known = stats.join(labels.filter("quality IS NOT NULL").select("doc_id", "quality"), "doc_id")
    # Candidate thresholds: quantiles of the bad rows and of the good ones.
    steps = [i / BINS for i in range(BINS)]
    quantiles = [F.percentile_approx(F.when(F.col("quality") == q, F.col(f)), steps, 1000).alias(f"{f}_{q}")
                 for f in RATIOS for q in (0, 1)]
    edges = known.agg(*quantiles).first()
    cuts = {f: sorted({*(edges[f"{f}_0"] or []), *(edges[f"{f}_1"] or [])}) for f in RATIOS}
    # A value's bin is the number of thresholds that it reaches.
    bins = [sum(((F.col(f) >= e).cast("int") for e in cuts[f]), F.lit(0)).alias(f"bin_{f}") for f in RATIOS]
    rows = store(known.select((1 - F.col("quality")).cast("int").alias("bad"),
                              (F.pmod(F.xxhash64(*RATIOS), F.lit(3)) == 0).alias("held"), *RATIOS, *bins), "labelled")
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        left = reduce(and_, (~reduce(and_, (c.column() for c in r)) for r in rules), F.lit(True))
        grown: list[Condition] = []
        scope, share = left, None
        while len(grown) < MAX_CONDITIONS:
            cells = _histogram(rows.filter(scope))
            if share is None:
                one = [v for (f, _, held), v in cells.items() if f == "word_length" and not held]
                share = sum(bad for bad, _ in one) / max(1, sum(map(sum, one)))
            gain, best = max(((b * (log2(b / (b + g)) - log2(share)), c)
                              for c, (b, g) in _candidates(cells, cuts) if b), default=(0.0, None))
            if gain <= 1e-9:
                break
            grown.append(best)
            b, g = dict(_candidates(cells, cuts))[best]
            scope, share = scope & best.column(), b / (b + g)
        rule = _prune(rows.filter(left & F.col("held")), grown)
        if rule is None:
            break
        rules.append(rule)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: false at the first rule that holds, else true."""
    out = None
    for rule in rules:
        holds = reduce(and_, (c.column() for c in rule))
        out = F.when(holds, False) if out is None else out.when(holds, False)
    return F.lit(True) if out is None else out.otherwise(True)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per row of ``docs`` (doc_id, text) with its counts, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail the base rules.  Repeated rows
    are judged alike, further columns are ignored, and an empty table gives an
    empty result.  Without usable labels only the base rules apply.
    """
    stats = with_ratios(store(text_statistics(docs), "statistics"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    rules = learn_rules(stats.filter(~failed), labels)
    return (stats.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))
