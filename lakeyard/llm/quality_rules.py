"""Quality rules applied as a short-circuit cascade.

A document that fails one rule need not be held against the others. So each
rule's cost and rejection share are measured on a sample, and the rules run in
the order of rejections per second. The order changes the time, never the result.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeyard.llm.columns import bound
from lakeyard.session import materialize

SAMPLE_ROWS = 2_000  # on which the rules' cost and rejections are measured
SPACE = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Rule:
    """A named reason to reject a document; a null verdict does not reject."""

    name: str
    fails: Column


def text_measures(text: Column) -> Column:
    """Counts of one text as a struct; a null text counts as empty.

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``),
    n_lines (lines with a word), n_dup_lines (those equal to an earlier one) and
    n_repeat_words (words in 3-word windows that the text holds more than once).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    return bound(F.array_remove(F.split(text, SPACE), ""), lambda words: bound(lines, lambda whole: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size(whole).cast("long").alias("n_lines"),
        (F.size(whole) - F.size(F.array_distinct(whole))).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words"))))


def repeated_words(words: Column) -> Column:
    """How many words lie in 3-word windows that occur at least twice."""
    hashes = F.when(F.size(words) > 3, F.transform(
        F.slice(words, 1, F.size(words) - 2),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bound(placed, lambda p: F.transform(
            F.filter(p, lambda x, j: (x["h"] == F.get(p, j + 1)["h"]) | (x["h"] == F.get(p, j - 1)["h"])),
            lambda x: x["i"]))
        return bound(starts, lambda s: F.size(F.array_distinct(F.flatten(F.array(
            s, F.transform(s, lambda i: i + 1), F.transform(s, lambda i: i + 2))))))

    return bound(hashes, lambda h: F.when(h.isNull() | (F.size(F.array_distinct(h)) == F.size(h)), 0).otherwise(covered(h)))


def about(docs: DataFrame, rows: int) -> DataFrame:
    """A repeatable sample of about ``rows`` rows, all if there are fewer."""
    return docs.sample(min(1.0, rows / max(1, docs.count())), seed=1)


def by_rejections_per_cost(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """Order ``rules`` by how much they reject per second on ``sample``."""
    sample = materialize(sample, "rule-sample")
    worth = {}
    for rule in rules:
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.fails)).first()[0]
        worth[rule.name] = rejected / (time.perf_counter() - start)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def passes(rules: list[Rule]) -> Column:
    """Whether no rule rejects; rules after the first that does are not evaluated."""
    return reduce(lambda rest, rule: F.when(rule.fails, False).otherwise(rest), reversed(rules), F.lit(True))


# Letters of scripts that put no spaces between words, and of those whose words are
# a few letters long. SQL text, so backslashes are doubled.
UNSPACED = r"\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}\\p{IsThai}\\p{IsLao}\\p{IsKhmer}\\p{IsMyanmar}\\p{IsTibetan}ー"
COMPACT = UNSPACED + r"\\p{IsHangul}"

#: Rules over ``text`` and its measures ``m``. The bounds leave ordinary prose of
#: any language alone: words count as too long by their other letters only, and as
#: too short only where a compact letter, taken for three, does not make up for it.
TEXT_RULES = (
    ("symbols", "m.n_symbols > 0.1 * m.n_words"),
    ("long words", f"m.word_chars > 12 * m.n_words AND m.word_chars - regexp_count(text, '[{UNSPACED}]') > 12 * m.n_words"),
    ("short words", f"m.word_chars < 3 * m.n_words AND m.word_chars + 2 * regexp_count(text, '[{COMPACT}]') < 3 * m.n_words"),
    ("repeated lines", "m.n_dup_lines > 2 AND m.n_dup_lines > 0.3 * m.n_lines"),
    ("shouting", "regexp_count(text, '[A-Z]') > 0.3 * m.word_chars"),
    ("few letters", r"regexp_count(text, '[^\\p{L}\\p{M}\\s]') > 0.4 * m.word_chars"),
)
BASE_RULE = "m.n_words < 50 OR 100 * m.n_repeat_words > 50 * m.n_words"


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure every document and tell whether it passes the base rule (enough
    words, not mostly repetition) and the cascade of the others."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    measures = text_measures(F.col("text")).alias("m")
    measured = docs.select("*", measures)
    rules = by_rejections_per_cost(about(docs, SAMPLE_ROWS).select("*", measures), [Rule(name, F.expr(fails)) for name, fails in TEXT_RULES])
    return measured.withColumn("base_failed", F.expr(BASE_RULE)).select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        "base_failed", passes([Rule("base", F.col("base_failed")), *rules]).alias("kept"))
