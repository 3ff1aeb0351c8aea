"""Find credentials in texts: known forms, and strings that look random.

Long runs of identifier characters are judged by two character-level Markov
models, one of random strings and one of ordinary identifiers; a run is a secret
if the log-likelihood ratio of its transitions is above a threshold.  Everything
is a column expression, so a scan needs no shuffle and no Python worker.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
#: Kinds of known form in the order in which they are listed, each with its pattern.
KNOWN = {"assign": ASSIGNMENT, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
SHORTEST_VALUE = 8
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=."
_WIDTH = len(ALPHABET) + 1
SPAN = "struct<start: int, kind: int, stop: int, value: string>"
KINDS = [*KNOWN, "random"]


def matches(text: Column, kind: int, pattern: str, value_group: int = 0) -> Column:
    """All leftmost, non-overlapping matches as spans of code points (array of SPAN)."""
    regex = F.lit(pattern)
    found = F.arrays_zip(F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, regex, F.lit(value_group)).alias("value"),
                         F.split(text, pattern, -1).alias("gap"))

    def add(state: Column, part: Column) -> Column:
        start = state["stop"] + F.length(part["gap"])
        stop = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"),
                        part["value"].alias("value"))
        return F.struct(stop.alias("stop"), F.concat(state["spans"], F.array(span)).alias("spans"))

    # What follows the last match has a gap but no match.
    spans = F.aggregate(F.filter(found, lambda part: part["match"].isNotNull()),
                        F.struct(F.lit(0).alias("stop"), F.array().cast(f"array<{SPAN}>").alias("spans")),
                        add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def known_secrets(text: Column) -> Column:
    """Spans of the known forms; an assigned value needs ``SHORTEST_VALUE`` characters."""
    parts = [F.filter(matches(text, k, pattern, 2 * (kind == "assign")),
                      lambda s: F.length(s["value"]) >= SHORTEST_VALUE)
             for k, (kind, pattern) in enumerate(KNOWN.items())]
    return F.array_sort(F.concat(*parts))


def candidates(text: Column, known: Column) -> Column:
    """Long runs of identifier characters that overlap no known secret."""
    return F.filter(matches(text, len(KNOWN), CANDIDATE), lambda c: ~F.exists(
        known, lambda s: (s["start"] < c["stop"]) & (c["start"] < s["stop"])))


@dataclass
class RandomnessModel:
    """Log-likelihood ratios of character transitions, random against ordinary."""
    ratios: list[float]
    threshold: float = 0.0

    def score(self, value: Column) -> Column:
        ratios = F.array(*map(F.lit, self.ratios))
        codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.position(c, F.lit(ALPHABET)))

        # The state carries the character before, so a run is read once.
        def add(state: Column, code: Column) -> Column:
            ratio = F.coalesce(F.get(ratios, state["before"] * _WIDTH + code), F.lit(0.0))
            return F.struct((state["total"] + ratio).alias("total"), code.alias("before"))
        start = F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("int").alias("before"))
        return F.aggregate(codes, start, add, lambda state: state["total"])


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Samples (value, is_random) from the texts themselves.

    Values of known secrets are random; candidates of only letters or only digits
    are ordinary.  Candidates that mix them stay unlabelled.
    """
    known = docs.select("text", known_secrets(F.col("text")).alias("known"))
    both = known.select(F.explode(F.concat("known", candidates(F.col("text"), F.col("known")))).alias("s"))
    return (both.select(F.col("s.value").alias("value"), (F.col("s.kind") < len(KNOWN)).alias("is_random"))
            .where("is_random OR value RLIKE '^([A-Za-z_-]+|[0-9-]+)$'"))


def fit(samples: DataFrame, threshold: float = 0.0, smoothing: float = 0.5) -> RandomnessModel:
    """Count the transitions of all samples (value, is_random); at most one row for each pair
    of characters reaches the driver.  Without samples every ratio is 0."""
    steps = samples.where(F.length("value") > 1).select(
        "is_random", F.explode(F.transform(F.sequence(F.lit(1), F.length("value") - 1),
                                           lambda i: F.substring("value", i, 2))).alias("step"))
    counts: dict[bool, dict[int, dict[int, int]]] = {True: {}, False: {}}
    for row in steps.groupBy("is_random", "step").count().collect():
        a, b = (ALPHABET.find(c) + 1 for c in row.step)
        after = counts[row.is_random].setdefault(a, {})
        after[b] = after.get(b, 0) + row["count"]

    def log_probability(of: dict[int, dict[int, int]], overall: list[float], a: int, b: int) -> float:
        after = of.get(a, {})
        return math.log((after.get(b, 0) + smoothing * _WIDTH * overall[b]) / (sum(after.values()) + smoothing * _WIDTH))

    def character_shares(of: dict[int, dict[int, int]]) -> list[float]:
        # A rare transition is as likely as its second character, which tells apart
        # the models on characters that ordinary identifiers hardly use.
        seen = [smoothing + sum(after.get(b, 0) for after in of.values()) for b in range(_WIDTH)]
        return [n / sum(seen) for n in seen]
    models = [(counts[kind], character_shares(counts[kind])) for kind in (True, False)]
    return RandomnessModel([log_probability(*models[0], a, b) - log_probability(*models[1], a, b)
                            for a in range(_WIDTH) for b in range(_WIDTH)], threshold)


def find_secrets(docs: DataFrame, model: RandomnessModel, known: str = "known", secrets: str = "secrets") -> DataFrame:
    """Add the columns ``known`` and ``secrets`` (known and random ones), sorted arrays of SPAN.

    Null and empty texts have none.  All other columns of ``docs`` stay; columns
    of these two names are replaced.
    """
    spans = docs.withColumn(known, known_secrets(F.coalesce("text", F.lit(""))))
    random = F.filter(candidates(F.coalesce("text", F.lit("")), F.col(known)),
                      lambda c: model.score(c["value"]) > model.threshold)
    return spans.withColumn(secrets, F.array_sort(F.concat(known, random)))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """Replace every span; overlapping spans become one mark."""
    def add(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["stop"] + 1, F.greatest(s["start"] - state["stop"], F.lit(0)))
        new = (s["start"] >= state["stop"]) | (state["stop"] == 0)
        return F.struct(F.greatest(state["stop"], s["stop"]).alias("stop"),
                        F.concat(state["out"], F.when(new, F.concat(gap, F.lit(mark))).otherwise("")).alias("out"))
    redacted = F.aggregate(spans, F.struct(F.lit(0).alias("stop"), F.lit("").alias("out")), add,
                           lambda s: F.concat(s["out"], F.substring(text, s["stop"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def describe(spans: Column) -> Column:
    """Spans as kind:start:stop, joined with commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")
