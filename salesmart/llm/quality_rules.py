"""Heuristic quality rules whose thresholds follow each language and source.

Plain floors (too few words, too much repetition) reject a text outright. The other rules compare a
text's shares of symbols, capitals, repeated lines and repeated words with what is usual for its
language and source: quantile sketches of every share are gathered for each pair, merged into
sketches for the language and for the corpus where a pair has few texts, and give upper fences.
Everything is native Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.rows import let, stored, unwrap, wrap

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# What is counted, in what, and how much is added to the latter so that a short text is not judged
# by one capital, or by one sentence that stands in it twice.
SHARES = {
    "symbols": ("n_symbols", "word_chars", 50),
    "capitals": ("n_capitals", "word_chars", 100),
    "dup_lines": ("n_dup_lines", "n_lines", 10),
    "repeats": ("n_repeat_words", "n_words", 150),
}
QUARTILES = (0.25, 0.75)
FENCE = 3.0
# A fence is never closer to the upper quartile than this, so that sources of uniformly clean text
# do not reject a text for one symbol.
LEAST_GAP = 0.08
MIN_TEXTS = 100


def repeated_words(words: Column) -> Column:
    """Words in runs of WINDOW words that occur more than once in ``words``, the first run included.

    Runs are compared by 64-bit hashes. The work grows with n log n for n words.
    """

    def covered(runs: Column) -> Column:
        ranked = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            twice = F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]).eqNullSafe(True)
                             | (x["h"] == F.get(s, i + 1)["h"]).eqNullSafe(True))
            return F.array_sort(F.transform(twice, lambda x: x["i"]))

        # A run adds as many words as lie before the next repeated run, at most all of its own.
        return let(let(ranked, positions), lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    runs = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    repeated = let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(F.lit(0)))
    return F.when(F.size(words) > WINDOW, repeated).otherwise(F.lit(0)).cast("long")


def measures(text: Column) -> dict[str, Column]:
    """The counts that the rules use, for a text without nulls."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    words = let(F.array_remove(F.split(text, f"[{SPACE}]+"), ""), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), F.length(F.array_join(w, "")).cast("long").alias("characters"),
        repeated_words(w).alias("repeated")))
    return {
        "words": words,
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit("[A-Z]")).cast("long"),
        "lines": let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"),
                                               (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated"))),
    }


def _fences(measured: DataFrame) -> DataFrame:
    """Per lang and source: ``fences``, the largest usual value of each share."""
    by_source = stored(measured.where("not base_failed").groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(f"shares.{s}").alias(s) for s in SHARES], F.count("*").alias("n")))

    def merged(*keys: str) -> DataFrame:
        return by_source.groupBy(*keys).agg(*[F.kll_merge_agg_double(s).alias(f"{'_'.join(keys)}_{s}") for s in SHARES],
                                            F.sum("n").alias(f"{'_'.join(keys)}_n"))

    by_lang = merged("lang").withColumnRenamed("lang", "_lang")
    everything = merged()
    levels = (by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang"))).drop("_lang")
              .join(F.broadcast(everything)))

    def fence(share: str) -> Column:
        sketch = (F.when(F.col("n") >= MIN_TEXTS, F.col(share)).when(F.col("lang_n") >= MIN_TEXTS, F.col(f"lang_{share}"))
                  .otherwise(F.col(f"_{share}")))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in QUARTILES)
        return (high + F.greatest(FENCE * (high - low), F.lit(LEAST_GAP))).alias(share)

    return levels.select("lang", "source", F.struct(*[fence(s) for s in SHARES]).alias("fences"))


def judge(rows: DataFrame) -> DataFrame:
    """``rows`` (text, lang, source and any others) with measures, base_failed and kept."""
    text = F.coalesce("text", F.lit(""))
    counted = rows.select("*", *[c.alias(n) for n, c in measures(text).items()]).select(
        *rows.columns, F.col("words.n").alias("n_words"), F.col("words.characters").alias("word_chars"), "n_symbols",
        "n_capitals", F.col("lines.n").alias("n_lines"), F.col("lines.repeated").alias("n_dup_lines"),
        F.col("words.repeated").alias("n_repeat_words"))
    shares = F.struct(*[(F.col(count) / (F.col(of) + least)).alias(share) for share, (count, of, least) in SHARES.items()])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = stored(counted.withColumn("shares", shares).withColumn("base_failed", failed).drop("text"))
    fences = _fences(measured).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    usual = F.lit(True)
    for share in SHARES:
        usual = usual & (F.col(f"shares.{share}") <= F.col(f"fences.{share}"))
    return (measured.join(fences, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True)))
            .drop("_lang", "_source", "fences", "shares"))


def quality_report(docs: DataFrame, *, id: str = "doc_id", text: str = "text", lang: str = "lang",
                   source: str = "source") -> DataFrame:
    """Per row of ``docs``: id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept.

    A null text has no words and fails. Null languages and sources form groups of their own.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    judged = judge(docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"),
                               F.col(source).alias("source")))
    return judged.select(F.col("id").alias(id), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_capitals", "n_lines")


def keep_good(docs: DataFrame, *, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged."""
    return unwrap(judge(wrap(docs, text=F.col(text), lang=F.col(lang), source=F.col(source))).where("kept"))
