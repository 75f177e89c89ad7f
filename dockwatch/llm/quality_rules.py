"""Readable quality rules, learned from labelled documents as a decision list.

Sequential covering: grow one conjunction of thresholds that picks out bad
documents, prune it on rows that it was not grown on, take away what it covers,
and go on until no rule is worth adding. Each step looks at a table of counts
per feature and bin, so the driver sees a few hundred numbers however many rows
are labelled. The result is an ordered Spark expression: the first rule that
holds decides.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.session import checkpoint_root

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Ratios that rules may use, by the counts of ``text_statistics``.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
}


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it for every element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of five words that occur twice or more."""
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def places(placed: Column) -> Column:
        """Sorted starts of the windows that stand next to an equal one once windows are sorted."""
        def beside(x: Column, k: Column) -> Column:
            equal = [F.coalesce(F.get(placed, k + step)["name"] == x["name"], F.lit(False)) for step in (-1, 1)]
            return F.when(equal[0] | equal[1], x["at"])

        return F.sort_array(F.array_compact(F.transform(placed, beside)))

    def covered(at: Column) -> Column:
        lengths = F.transform(at, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW))))
        return F.aggregate(lengths, F.lit(0), lambda total, x: total + x)

    def count(names: Column) -> Column:
        placed = F.sort_array(F.transform(names, lambda x, k: F.struct(x.alias("name"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(names)) == F.size(names), 0).otherwise(_bound(_bound(placed, places), covered))

    return _bound(windows, count)


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, counts): what the rules know of each whole text.

    Words are runs of anything but ASCII white space. ``word_chars`` counts
    characters in words, ``n_symbols`` those of ``#*$%&|<>``, ``n_lines`` lines with
    a word, ``n_dup_lines`` those equal to an earlier line of the text, and
    ``n_repeat_words`` words inside five-word windows that the text has twice
    or more. A null text has none of anything. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    without = lambda letters: F.length(text) - F.length(F.translate(text, letters, ""))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counted = docs.select(
        F.col("doc_id"), F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"), without(SYMBOLS).cast("long").alias("n_symbols"),
        without("!").cast("long").alias("n_exclamations"), F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        _bound(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
        _bound(words, lambda x: F.struct(F.size(x).alias("all"), _repeated_words(x).alias("repeated"))).alias("words"))
    return counted.select("doc_id", F.col("words.all").cast("long").alias("n_words"), "word_chars", "n_symbols",
                          F.expr("cast(lines.all - lines.distinct as long)").alias("n_dup_lines"), F.col("words.repeated").cast("long").alias("n_repeat_words"),
                          F.col("lines.all").cast("long").alias("n_lines"), "n_exclamations", "n_capitals")


@dataclass(frozen=True)
class Condition:
    """``feature > limit`` if above, else ``feature <= limit``."""

    feature: str
    above: bool
    limit: float

    def column(self) -> Column:
        return F.col(self.feature) > self.limit if self.above else F.col(self.feature) <= self.limit

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.limit:g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    """Whether all conditions of a rule hold."""
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: the number of the first rule that holds (from 1), or null."""
    out = F.when(F.lit(False), F.lit(0))
    for number, rule in enumerate(rules, 1):
        out = out.when(holds(rule), F.lit(number))
    return out


def _counts(rows: DataFrame) -> tuple[int, int]:
    """Bad and good rows."""
    r = rows.agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).first()
    return r["bad"], r["good"]


def _best_condition(rows: DataFrame, limits: dict[str, list[float]], bad: int, good: int) -> tuple[float, Condition | None]:
    """The condition with the greatest information gain over the rows."""
    binned = [F.struct(F.lit(name).alias("feature"), sum((F.col(name) > x).cast("int") for x in cuts).alias("bin")) for name, cuts in limits.items() if cuts]
    if not binned:
        return 0.0, None
    table = {(r["feature"], r["bin"]): (r["bad"], r["good"]) for r in rows.select("bad", F.explode(F.array(*binned)).alias("x")).groupBy("x.feature", "x.bin")
             .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()}
    start, best = log2(bad / (bad + good)), (0.0, None)
    for name, cuts in limits.items():
        low_bad = low_good = 0
        for k, limit in enumerate(cuts):
            more = table.get((name, k), (0, 0))
            low_bad, low_good = low_bad + more[0], low_good + more[1]
            for above, b, g in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                if b:
                    gain = b * (log2(b / (b + g)) - start)
                    if gain > best[0] + 1e-9:
                        best = gain, Condition(name, above, limit)
    return best


def learn_rules(labelled: DataFrame, features: list[str], precision: float = 0.95, max_rules: int = 8, max_conditions: int = 3, bins: int = 24, least: int = 5) -> list[Rule]:
    """Rules that pick out rows whose boolean column ``bad`` is true, best first.

    Grown on two thirds of the rows (by a hash of ``doc_id``) and pruned on the
    rest. A rule is kept if at least ``least`` bad pruning rows fall under it
    and at least ``precision`` of all that do are bad. Thresholds are ``bins``
    quantiles of each feature among bad rows and among good ones. Rows with a
    null label or feature are left out; without bad rows there are no rules.
    """
    checkpoint_root(labelled.sparkSession)
    rows = labelled.select("bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grow"), *[F.col(f).cast("double").alias(f) for f in features]).dropna().checkpoint()
    steps = [k / bins for k in range(bins + 1)]
    cuts = rows.groupBy("bad").agg(*[F.percentile_approx(f, steps, 10_000).alias(f) for f in features]).collect()
    limits = {f: sorted({x for r in cuts for x in r[f]})[:-1] for f in features}
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = rows.where(verdict(rules).isNull()) if rules else rows
        rule: Rule = ()
        bad, good = _counts(left.where("grow"))
        while bad and good and len(rule) < max_conditions:
            gain, condition = _best_condition(left.where("grow").where(holds(rule)), limits, bad, good)
            if condition is None:
                break
            rule += (condition,)
            bad, good = _counts(left.where("grow").where(holds(rule)))
        if not rule:
            break
        # Prune: of the rule and all its beginnings, the one with the best balance on rows it was not grown on.
        tried = [rule[:n] for n in range(1, len(rule) + 1)]
        found = left.where("not grow").agg(*[F.count_if(holds(r) & (F.col("bad") == is_bad)) for r in tried for is_bad in (True, False)]).first()
        scored = [((b - g) / max(b + g, 1), b, -len(r), g, r) for r, b, g in zip(tried, found[::2], found[1::2])]
        _, bad, _, good, rule = max(scored, key=lambda x: x[:3])
        if bad < least or bad < precision * (bad + good):
            break
        rules.append(rule)
    return rules
