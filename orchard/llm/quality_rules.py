"""Quality rules: plain limits, and robust multivariate outliers.

Each text gets a few counts. Texts of one language and source should resemble
each other, so the counts, transformed to a vector, are compared with a minimum
covariance determinant estimate of their group: the mean and covariance of the
half of the texts that lie closest together, found by repeated concentration
steps. Texts far from it by Mahalanobis distance are rejected.

Everything is a DataFrame expression. A concentration step sums the vectors by
bins of distance before anything is shuffled, so large groups cost no more than
small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.sources.workspace import work_dir

STEPS = 4
CUTOFF = 16.266  # 99.9 % quantile of the chi-squared distribution with three degrees of freedom
SMALLEST_GROUP = 20
# Vector entries, each with the smallest standard deviation that is assumed: about
# what chance alone gives in a text of 120 words. With less, short texts would
# be outliers among long ones, whose averages vary less.
SPREADS = {"word_length": 0.05, "symbol_share": 0.02, "repeat_share": 0.1}
_MEDIAN_CHI2 = 2.366  # of the chi-squared distribution with three degrees of freedom
_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once for each row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(codes: Column) -> Column:
    """Number of words within three-word windows whose code occurs twice."""
    ordered = F.sort_array(F.transform(codes, lambda c, i: F.struct(c.alias("code"), i.alias("at"))))
    places = _let(ordered, lambda s: F.filter(s, lambda e, i: (e["code"] == F.get(s, i - 1)["code"]) | (e["code"] == F.get(s, i + 1)["code"])))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    return F.aggregate(
        F.sort_array(F.transform(places, lambda e: e["at"])), start,
        lambda acc, at: F.struct(at.alias("last"), (acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n")), lambda acc: acc["n"],
    )


def text_statistics(docs: DataFrame, *keep: str, text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words of every text; a null text has no words."""
    text = docs.select(*keep, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = text.select(
        *keep, F.array_remove(F.split("_text", _SPACE), "").alias("_words"), lines.alias("_lines"),
        (F.length("_text") - F.length(F.regexp_replace("_text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
    )
    window = lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))
    coded = split.select(
        *keep, F.size("_words").cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.slice(F.transform("_words", window), F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))).alias("_codes"),
    )
    repeated = F.when(F.size(F.array_distinct("_codes")) < F.size("_codes"), _repeated_words(F.col("_codes"))).otherwise(0)
    return coded.select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", repeated.cast("long").alias("n_repeat_words"))


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance of the vector ``names`` from the columns
    m_<name> under the covariances v_<name>_<name>, by Cholesky factors."""
    factor: dict[tuple[int, int], Column] = {}
    scaled: list[Column] = []
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            rest = F.col(f"v_{b}_{a}") - sum((factor[i, k] * factor[j, k] for k in range(j)), F.lit(0.0))
            factor[i, j] = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / factor[j, j]
        scaled.append((F.col(a) - F.col(f"m_{a}") - sum((factor[i, k] * scaled[k] for k in range(i)), F.lit(0.0))) / factor[i, i])
    return sum((y * y for y in scaled), F.lit(0.0))


def _written(estimates: DataFrame) -> DataFrame:
    """Estimates read back from storage. Their size is then known, so that Spark
    sends few of them to the vectors and does not sort all vectors by group."""
    path = work_dir(estimates.sparkSession, "estimates")
    estimates.write.parquet(path)
    return estimates.sparkSession.read.parquet(path)


def _concentrate(vectors: DataFrame, centre: DataFrame, keys: list[str], spreads: dict[str, float]) -> DataFrame:
    """Mean and covariance of the closer half of each group, and the distance
    within which that half lies, to the accuracy of a bin (a sixteenth of e)."""
    names = list(spreads)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = [F.sum(a).alias(f"s_{a}") for a in names] + [F.sum(F.col(a) * F.col(b)).alias(f"q_{a}_{b}") for a, b in pairs]
    near = vectors.join(centre.drop("group_rows", "half_distance"), keys).withColumn("bin", F.floor(16 * F.log(_distance(names) + 1e-6)))
    bins = near.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"), *sums)
    group = Window.partitionBy(*keys)
    below = F.sum("n").over(group.orderBy("bin")) - F.col("n")
    half = bins.withColumn("below", below).withColumn("total", F.sum("n").over(group)).filter("2 * below < total")
    total = half.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.max("total").alias("group_rows"), F.max("bin").alias("bin"),
        *[F.sum(c).alias(c) for c in [f"s_{a}" for a in names] + [f"q_{a}_{b}" for a, b in pairs]],
    )
    mean = {a: F.col(f"s_{a}") / F.col("n") for a in names}
    scatter = [(F.col(f"q_{a}_{b}") / F.col("n") - mean[a] * mean[b] + (spreads[a] ** 2 if a == b else 0.0)).alias(f"v_{a}_{b}") for a, b in pairs]
    return _written(total.select(*keys, "group_rows", F.exp((F.col("bin") + 1) / 16).alias("half_distance"), *[m.alias(f"m_{a}") for a, m in mean.items()], *scatter))


def robust_estimates(vectors: DataFrame, keys: list[str], spreads: dict[str, float] = SPREADS, steps: int = STEPS) -> DataFrame:
    """``keys`` and the column estimate of every group of at least 20 rows: its
    number of rows, mean, covariance, and the scale at which half of a normal
    sample lies within the median of its squared distances. ``keys`` must not
    be null."""
    names = list(spreads)
    middle = vectors.groupBy(*keys).agg(*[F.percentile_approx(a, F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias(a) for a in names])
    centre = _written(middle.select(
        *keys, *[F.col(a)[1].alias(f"m_{a}") for a in names],
        *[(((F.col(a)[2] - F.col(a)[0]) / 1.349) ** 2 + spreads[a] ** 2 if a == b else F.lit(0.0)).alias(f"v_{a}_{b}") for i, a in enumerate(names) for b in names[i:]],
    ))
    for _ in range(steps):
        centre = _concentrate(vectors, centre, keys, spreads)
    # The last half's own distances give the scale.
    last = _concentrate(vectors, centre, keys, spreads).select(*keys, F.greatest(F.col("half_distance") / _MEDIAN_CHI2, F.lit(1.0)).alias("scale"))
    found = centre.filter(F.col("group_rows") >= SMALLEST_GROUP).drop("half_distance").join(last, keys)
    return _written(found.select(*keys, F.struct(*[c for c in found.columns if c not in keys]).alias("estimate")))


def robust_distances(vectors: DataFrame) -> DataFrame:
    """``vectors`` with the column distance: squared Mahalanobis distance from
    the estimate of the row's language and source, or if that group is small, of
    its language, or if that is small too, of all rows; null if there are fewer
    than 20 rows in all."""
    keys = ["of_lang", "of_source"]
    judged, estimate = vectors.join(robust_estimates(vectors, keys), keys, "left"), F.col("estimate")
    if not vectors.groupBy(*keys).count().filter(F.col("count") < SMALLEST_GROUP).isEmpty():
        # No language is named "*": names start with "=".
        pools = robust_estimates(vectors.withColumn("pool", F.explode(F.array("of_lang", F.lit("*")))), ["pool"])
        by_lang = pools.select(F.col("pool").alias("of_lang"), F.col("estimate").alias("lang_estimate"))
        overall = pools.filter("pool = '*'").select("estimate").scalar()
        judged = judged.join(by_lang, "of_lang", "left")
        estimate = F.coalesce("estimate", "lang_estimate", overall)
    chosen = judged.select(*vectors.columns, estimate.alias("by")).select(*vectors.columns, "by.*")
    return chosen.select(*vectors.columns, (_distance(list(SPREADS)) / F.col("scale")).alias("distance"))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source", cutoff: float = CUTOFF) -> DataFrame:
    """Statistics and verdict of every text.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 50 words, or over half of them in
    repeated three-word windows), distance and kept, one row per input row.
    Outliers are sought among the texts that pass the limits, by language and
    source, where null is a value of its own. Groups of fewer than 20 texts are
    compared with their language, and small languages with all texts; fewer than
    20 texts in all have no outliers. Other columns are ignored.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    path = work_dir(spark, "text-statistics")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    text_statistics(named, "doc_id", "lang", "source").withColumn("base_failed", failed).write.parquet(path)
    stats = spark.read.parquet(path)
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    vectors = stats.filter("NOT base_failed").select(
        *[c for c in stats.columns if c not in ("lang", "source")],
        *[F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")).alias(f"of_{c}") for c in ("lang", "source")],
        F.log(F.col("word_chars") / F.col("n_words")).alias("word_length"),
        share("n_symbols", "word_chars").alias("symbol_share"), share("n_repeat_words", "n_words").alias("repeat_share"),
    )
    judged = robust_distances(vectors)
    out = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    verdict = F.coalesce(F.col("distance") <= cutoff, F.lit(True))
    rest = stats.filter("base_failed").select(*out, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return judged.select(*out, "distance", verdict.alias("kept")).unionByName(rest)
