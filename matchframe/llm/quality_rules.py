"""Quality rules whose thresholds follow each language and source.

A fixed cutoff that suits prose rejects tables, and one that suits tables lets
noise pass.  Here the cutoffs come from the corpus: quantile sketches of every
measure are built per language and source, and merged into one per language.  A
document is rejected if a measure lies far above the bulk of its own kind.

Most texts have no symbols and no repeated lines at all.  So that the first one
isn't unusual yet, limits are taken from what every text would have with one more.
The mean word length of a few words says little, so it is judged as if ``SURE``
words of usual length followed.

Everything is Spark SQL; the texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from matchframe.llm.text import WORD
from matchframe.session import cut_lineage

WINDOW = 5  # words in a window that counts as repeated
REACH = 3.0  # quartile ranges above the upper quartile that are still usual
PRIOR = 10  # documents of its own that a source needs to outweigh its language
SURE = 50  # words from which on a text's word length says more than that of its kind

MEASURES = ("symbols_per_word", "word_length", "repeated_lines")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines")  # what they are computed from


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated(hashes: Column) -> Column:
    """How many words lie in windows that occur twice or more, given the words' hashes."""

    def windows(h: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.transform(at, lambda i: F.xxhash64(*(h[i + k] for k in range(WINDOW))))

    def covered(w: Column) -> Column:
        def places(s: Column) -> Column:
            same = lambda x, k: F.get(s, k)["hash"].eqNullSafe(x["hash"])
            twice = F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1))
            return F.sort_array(F.transform(twice, lambda x: x["at"]))

        pairs = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
        step = lambda a, p: F.struct(
            p.alias("last"), (a["total"] + F.least(p - a["last"], F.lit(WINDOW))).alias("total")
        )
        total = F.aggregate(_once(pairs, places), start, step, lambda a: a["total"])
        return F.when(F.size(F.array_distinct(w)) < F.size(w), total).otherwise(0)

    return _once(hashes, lambda h: F.when(F.size(h) > WINDOW, _once(windows(h), covered)).otherwise(0))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of every text: words, their characters, symbols, repeats.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier one), ``n_repeat_words`` (words in five-word windows
    that occur twice or more), ``n_lines`` (with a word), ``text_hash`` and
    ``base_failed`` (fewer than ten words, or over a fifth of them repeated).  Columns of these names are replaced.  A null text has
    no words.  Windows are compared by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    counts = _once(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated(F.transform(w, lambda x: F.xxhash64(x))).cast("long").alias("n_repeat_words"),
        ),
    )
    line_counts = _once(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))
    return (
        docs.withColumns(
            {
                "_counts": counts,
                "_lines": line_counts,
                "text_hash": F.xxhash64(text),
                "n_symbols": F.char_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"),
            }
        )
        .withColumns(
            {
                "n_words": F.col("_counts.n_words"),
                "word_chars": F.col("_counts.word_chars"),
                "n_dup_lines": (F.col("_lines.all") - F.col("_lines.distinct")).cast("long"),
                "n_repeat_words": F.col("_counts.n_repeat_words"),
                "n_lines": F.col("_lines.all").cast("long"),
            }
        )
        .drop("_counts", "_lines")
        .withColumn("base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words"))
    )


def _values(more: int = 0) -> dict[str, Column]:
    """The judged measures, if the text had so many ``more`` symbols and repeated lines."""
    return {
        "symbols_per_word": F.try_divide(F.col("n_symbols") + more, "n_words"),
        "word_length": F.try_divide("word_chars", "n_words"),
        "repeated_lines": F.try_divide(F.col("n_dup_lines") + more, "n_lines"),
    }


def thresholds(measured: DataFrame) -> DataFrame:
    """Per ``lang`` and ``source`` the largest usual value of each measure, ``usual_length`` of words, and ``docs``.

    A source's own limits and its language's are weighted by the source's size, so
    that a source with a few documents leans on its language.  Equal texts count
    once, so that one with many copies doesn't become the rule.
    """
    different = measured.where("NOT base_failed").select("lang", "source", "text_hash", *COUNTS).distinct()
    values = different.select("lang", "source", *(v.alias(k) for k, v in _values(more=1).items()))
    own = values.groupBy("lang", "source").agg(
        F.count("*").alias("docs"), *(F.kll_sketch_agg_double(k).alias(k) for k in MEASURES)
    )
    whole = own.groupBy(F.col("lang").alias("_lang")).agg(*(F.kll_merge_agg_double(k).alias(f"{k}_all") for k in MEASURES))

    def limit(sketch: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return high + REACH * (high - low)

    def blend(of, measure: str) -> Column:
        return (F.col("docs") * of(measure) + PRIOR * of(f"{measure}_all")) / (F.col("docs") + PRIOR)

    median = lambda sketch: F.kll_sketch_get_quantile_double(sketch, F.lit(0.5))
    joined = own.join(whole, F.col("lang").eqNullSafe(F.col("_lang")))
    limits = (blend(limit, k).alias(k) for k in MEASURES)
    return joined.select("lang", "source", "docs", *limits, blend(median, "word_length").alias("usual_length"))


def judge(measured: DataFrame) -> DataFrame:
    """``measured`` with ``kept``: it passed the base rules and all limits of its kind.

    ``measured`` is read twice, so it should be a written table.  A null language
    or source is a kind of its own.
    """
    limits = thresholds(measured).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.struct(*MEASURES, "usual_length").alias("_limits")
    )
    joined = measured.join(
        limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left"
    )
    usual = F.lit(True)
    followed = (F.col("word_chars") + SURE * F.col("_limits.usual_length")) / (F.col("n_words") + SURE)
    for name, value in (_values() | {"word_length": followed}).items():
        usual = usual & F.coalesce(value <= F.col(f"_limits.{name}"), F.lit(True))
    return joined.withColumn("kept", ~F.col("base_failed") & usual).drop("_lang", "_source", "_limits")


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its measures and ``kept``; the measures are written once.

    Repeated rows are judged alike and all returned; an empty table gives an empty one.
    A very long text is held by one task, with some 30 bytes more for each of its words.
    """
    return judge(cut_lineage(measure(docs), "measured"))
