"""Quality rules whose cutoffs are chosen with a guarantee.

A document is rejected when any measure of its text lies above the cutoff of its stratum. The cutoff
is chosen on labelled documents of that stratum: it is allowed only if an exact binomial test shows
that all measures together reject at most a given share of the good ones, and the error of all tests
together is bounded. Among the allowed cutoffs the most useful is taken. Everything is built from
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import WORD_BREAK, cut_lineage

#: Measures of a text that are higher in worse documents.
MEASURES = ("symbol_share", "shout_share", "digit_share", "line_repeat_share", "word_repeat_share")
#: Cutoffs tried, from lenient to strict.
CUTOFFS = (0.8, 0.6, 0.45, 0.35, 0.25, 0.18, 0.12, 0.08, 0.05, 0.03)
_WINDOW = 8


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Counts of each whole text, beside the ``id`` and ``stratum`` of its row.

    Words are runs of anything but ASCII white space; a NULL text has none. ``n_repeat_words``
    counts the words inside windows of eight words that the text holds twice or more, the first
    one included. ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    words = F.filter(F.split("text", WORD_BREAK), lambda w: w != "")
    count = lambda others: F.length(F.regexp_replace("text", others, "")).cast("long")
    found = docs.select("id", "stratum", text.alias("text")).select(
        "id", "stratum",
        F.transform(words, lambda w: F.xxhash64(w)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        count(WORD_BREAK).alias("word_chars"),
        count(r"[^#*$%&|<>]+").alias("n_symbols"),
        count(r"[^\p{Lu}!]+").alias("n_shouts"),
        count(r"[^0-9]+").alias("n_digits"),
    )
    starts = F.sequence(F.lit(0), F.size("words") - _WINDOW)
    window = lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(_WINDOW)))
    return found.select(
        "id", "stratum", "word_chars", "n_symbols", "n_shouts", "n_digits",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > _WINDOW, F.transform(starts, window)).alias("windows"),
    ).select(
        "*",
        F.when(
            F.size("windows") > F.size(F.array_distinct("windows")),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).alias("sorted"),
    ).select("*", _repeated_words().alias("n_repeat_words")).drop("windows", "sorted")


def _repeated_words() -> Column:
    """Words covered by windows that occur twice or more.

    In ``sorted``, equal windows are neighbours. The places of those with an equal neighbour are
    walked in the order of the text, adding what each window covers beyond the one before.
    """
    same = lambda x, j: F.get("sorted", j)["h"] == x["h"]
    repeated = F.filter("sorted", lambda x, j: F.coalesce(same(x, j + 1), F.lit(False)) | ((j > 0) & same(x, F.greatest(j - 1, F.lit(0)))))
    places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    step = lambda so_far, i: F.struct((i + _WINDOW).alias("end"), (so_far["n"] + i + _WINDOW - F.greatest(so_far["end"], i)).alias("n"))
    return F.coalesce(F.aggregate(places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), step, lambda x: x["n"]), F.lit(0)).cast("long")


def measures() -> dict[str, Column]:
    """The measures, from the counts of :func:`text_statistics`; 0 for an empty text."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    parts = ("n_symbols", "word_chars"), ("n_shouts", "word_chars"), ("n_digits", "word_chars"), ("n_dup_lines", "n_lines"), ("n_repeat_words", "n_words")
    return {name: share(*x) for name, x in zip(MEASURES, parts, strict=True)}


def _log_factorial(n: Column) -> Column:
    """ln(n!), by Stirling's series beyond 20, where its error is below 1e-9."""
    series = n * F.log(n) - n + F.log(n * 6.283185307179586) / 2 + 1 / (12 * n) - 1 / (360 * n * n * n)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) of a binomial variable with ``n`` trials of chance ``p``, for k below n * p.

    The terms fall from k downwards. They are added relative to the largest until they no longer
    count in double precision, 40 standard deviations below it.
    """
    k, n = k.cast("double"), n.cast("double")
    top = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p))
    last = F.greatest(F.lit(1.0), k - 40 * F.sqrt(n * p) - 40)
    zero = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(so_far: Column, i: Column) -> Column:
        term = so_far["term"] * i * (1 - p) / ((n - i + 1) * p)
        return F.struct(term.alias("term"), (so_far["sum"] + term).alias("sum"))

    places = F.when(k >= 1, F.sequence(k.cast("long"), last.cast("long"), F.lit(-1).cast("long"))).otherwise(F.array().cast("array<bigint>"))
    return F.exp(top) * F.aggregate(places, zero, add, lambda x: x["sum"])


def select_cutoffs(labelled: DataFrame, most_rejected: float = 0.05, error: float = 0.1, cost: float = 20) -> DataFrame:
    """Choose a cutoff for every stratum from its labelled documents.

    ``labelled`` has ``stratum``, ``good`` and ``worst``, the highest measure. The null hypothesis of a
    cutoff is that more than ``most_rejected`` of the stratum's good documents lie above it. Cutoffs are
    tested from lenient to strict, and the first that fails ends the sequence, so a stratum needs no
    correction within itself; ``error`` is divided by the number of strata (Bonferroni). With
    probability 1 - ``error`` no chosen cutoff rejects more than allowed, in any stratum.

    Of the allowed cutoffs, the one with the highest share of bad documents caught is taken, less
    ``cost`` times the share of good ones rejected; the most lenient of equals, and none if that
    is not above 0. Returns ``stratum`` and ``cutoff``. A stratum with too few labels to prove one has none.
    """
    over = [F.count_if(F.col("good") & (F.col("worst") > c)).alias(f"good{i}") for i, c in enumerate(CUTOFFS)]
    over += [F.count_if(~F.col("good") & (F.col("worst") > c)).alias(f"bad{i}") for i, c in enumerate(CUTOFFS)]
    counts = labelled.groupBy("stratum").agg(F.count_if("good").alias("n_good"), F.count_if(~F.col("good")).alias("n_bad"), *over)
    strata = counts.agg(F.count("*").alias("strata"))
    tried = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(c).alias("cutoff"), F.col(f"good{i}").alias("k"), F.col(f"bad{i}").alias("caught")) for i, c in enumerate(CUTOFFS)))
    tested = counts.crossJoin(strata).select("stratum", "n_good", "n_bad", "strata", F.inline(tried))
    passed = (F.col("k") < F.col("n_good") * most_rejected) & (binomial_tail(F.col("k"), F.col("n_good"), most_rejected) <= F.lit(error) / F.col("strata"))
    tested = tested.withColumn("failed", F.when(F.coalesce(passed, F.lit(False)), F.lit(None)).otherwise(F.col("i")))
    gain = F.try_divide("caught", "n_bad") - cost * F.try_divide("k", "n_good")
    each = F.sort_array(F.collect_list(F.struct(gain.alias("gain"), (-F.col("i")).alias("order"), "cutoff")), asc=False)
    chosen = tested.groupBy("stratum").agg(each.alias("each"), F.coalesce(F.min("failed"), F.lit(len(CUTOFFS))).alias("stop"))
    best = F.get(F.filter("each", lambda x: (-x["order"] < F.col("stop")) & (x["gain"] > 0)), F.lit(0))
    return chosen.select("stratum", best["cutoff"].alias("cutoff")).where("cutoff IS NOT NULL")


def apply_quality_rules(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang", good_column: str = "quality") -> DataFrame:
    """Judge every whole text by basic limits and by cutoffs chosen on the labelled documents.

    ``labels`` has the id and ``good_column`` (1: good, 0: bad, NULL: not labelled). A text fails
    the basic limits with fewer than 20 words, or when over 30% of its words are in repeated
    windows. ``kept`` is false then, and when a measure lies above the cutoff of the document's
    stratum. A stratum with too few labels to prove a cutoff has none: nothing more is rejected there,
    whatever holds elsewhere.

    Returns one row per input row: the id, the counts, ``base_failed``, ``kept`` and the
    measures. NULL strata form a stratum. Repeated rows are judged alike, other columns are
    ignored, and an empty table gives an empty result.
    """
    chosen = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias("stratum"), F.col(text_column))
    stats = cut_lineage(text_statistics(chosen, text_column).select("*", *(c.alias(m) for m, c in measures().items())))
    good = labels.select(F.col(id_column).alias("id"), (F.col(good_column) == 1).alias("good")).dropna()
    worst = F.greatest(*MEASURES)
    # One row per stratum.
    cutoffs = cut_lineage(select_cutoffs(stats.join(good, "id").select("stratum", "good", worst.alias("worst"))))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = stats.join(cutoffs, "stratum", "left").withColumn("base_failed", failed)
    return judged.select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(worst > F.col("cutoff"), F.lit(False))).alias("kept"), *MEASURES,
    )
