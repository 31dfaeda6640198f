"""Sequences of community pages that often end in a visitor opening the case form."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.operators.graph import materialize
from crmlake.plans.inputs import deduped_hits

CASE_FORM = "Case Form"
_LONGEST = 2**31 - 1


def visit_paths(hits: DataFrame) -> DataFrame:
    """Distinct page paths, with how many visits took each and how many of those opened the case form.

    A path ends with the visit's first hit on the form. A page hit several
    times in a row counts once.
    """
    visit = ["fullVisitorId", "visitId"]
    form = F.col("hits_eventInfo_eventCategory").eqNullSafe(CASE_FORM)
    step = F.struct(F.col("hits_hitNumber").alias("n"), F.col("hits_page_pagePath").alias("page"))
    visits = hits.where("visitId is not null and hits_hitNumber is not null").groupBy(*visit).agg(
        F.sort_array(F.collect_list(step)).alias("steps"), F.min(F.when(form, F.col("hits_hitNumber"))).alias("form_at")
    )
    pages = F.expr("transform(filter(steps, s -> form_at is null or s.n <= form_at), s -> s.page)")
    once = F.expr("filter(pages, (page, i) -> i = 0 or not page <=> pages[i - 1])")
    return (
        visits.select(pages.alias("pages"), F.col("form_at").isNotNull().alias("opened"))
        .groupBy(once.alias("path"))
        .agg(F.count_if("opened").alias("case_visits"), F.count(F.lit(1)).alias("visits"))
    )


def page_paths_to_case(paths: DataFrame, min_percent: int = 1, min_visits: int = 5) -> DataFrame:
    """Every sequence of two or more pages that enough visits with a case contain, other pages between them allowed.

    Prefix-projected pattern growth finds them. Each is then looked for in the
    paths that have its first page, to count the visits without a case as well.
    """
    paths = materialize(paths)
    total = paths.agg(F.coalesce(F.sum("case_visits"), F.lit(0))).first()[0]
    least = max(min_visits, -(-total * min_percent // 100))
    with_case = paths.where("case_visits > 0 and size(path) > 1")
    sequences = with_case.select(F.explode(F.array_repeat("path", F.col("case_visits").cast("int"))).alias("path"))
    sequences = sequences.select(F.transform("path", lambda page: F.array(page)).alias("sequence"))
    candidates = with_case.agg(F.coalesce(F.sum("case_visits"), F.lit(0))).first()[0]
    if candidates < least:
        found = paths.sparkSession.createDataFrame([], "pattern array<string>")
    else:
        # Half a visit less, so that rounding can't ask for one visit more.
        growth = PrefixSpan(minSupport=(least - 0.5) / candidates, maxPatternLength=_LONGEST)
        found = growth.findFrequentSequentialPatterns(sequences).where("size(sequence) > 1").select(F.flatten("sequence").alias("pattern"))
    matched = F.expr("aggregate(path, 0, (i, page) -> if(i < size(pattern) and page = pattern[i], i + 1, i)) = size(pattern)")
    by_page = paths.select("*", F.explode(F.array_distinct("path")).alias("first"))
    return (
        by_page.join(found.withColumn("first", F.col("pattern")[0]), "first")
        .where(matched)
        .groupBy(F.array_join("pattern", " > ").alias("pages"))
        .agg(F.sum("case_visits").alias("case_visits"), F.sum("visits").alias("visits"))
        .withColumn("case_share", F.col("case_visits") / F.col("visits"))
    )


def run_page_paths_to_case(spark: SparkSession, source_dir: str) -> DataFrame:
    return page_paths_to_case(visit_paths(deduped_hits(spark, source_dir)))
