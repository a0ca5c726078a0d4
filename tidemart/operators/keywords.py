"""Keyword statistics: search phrases and product-family names as tokens.

Tokens come from one regular expression evaluated inside the JVM.  Cutting
Chinese runs with the word list is a set-based job: distinct runs are
expanded into candidate substrings, joined with the word list, and the
longest-match-first walk runs as a higher-order ``aggregate`` per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.timecols import WINDOW_MS, tumble, window_bounds
from tidemart.functions.tokens import is_han, tokens

KEYWORD_COLUMNS = ["keyword", "ct", "source", "stt", "edt"]
# Dashboard weight of each keyword source; any other source weighs 0.
SOURCE_WEIGHTS = {"SEARCH": 5, "ORDER": 2, "CART": 1}


def search_phrases(pages: DataFrame) -> DataFrame:
    """Search phrases: the item of ``good_list`` pages."""
    return pages.where((F.col("page_id") == "good_list") & F.col("item").isNotNull())


def phrase_tokens(pages: DataFrame) -> DataFrame:
    """One row per token occurrence of every search phrase: ``seq, pos, keyword``."""
    ph = search_phrases(pages)
    return ph.select("seq", F.posexplode(tokens(F.col("item"))).alias("pos", "keyword")) \
        .select("seq", F.col("pos").cast("int").alias("pos"), "keyword")


def segment_runs(runs: DataFrame, words: DataFrame) -> DataFrame:
    """Cut each distinct Han ``run`` into words, longest dictionary match first.

    At every position the longest word starting there is taken, else the
    single character.  Candidate substrings are at most as long as the
    longest word, so the expansion is linear in the run length.  Returns
    ``run, pieces array<string>``.
    """
    wl = words.select(F.col("word").alias("_w")).where(F.length("_w") > 0).distinct()
    longest = wl.agg(F.max(F.length("_w"))).first()[0] or 1
    pos = runs.select("run", F.length("run").alias("n")) \
        .select("run", "n", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i"))
    subs = pos.select("run", "i", F.explode(
        F.sequence(F.lit(1), F.least(F.lit(longest), F.col("n") - F.col("i") + 1))).alias("len"))
    subs = subs.withColumn("_w", F.substring("run", F.col("i"), F.col("len")))
    hits = subs.join(wl, "_w", "inner")
    best = hits.groupBy("run", "i").agg(F.max("len").alias("len"))
    per_run = best.groupBy("run").agg(F.map_from_entries(F.collect_list(F.struct("i", "len"))).alias("m"))
    empty = F.map_from_arrays(F.array().cast("array<int>"), F.array().cast("array<int>"))
    allruns = runs.join(per_run, "run", "left").withColumn("m", F.coalesce("m", empty))

    def step(acc, i):
        n = F.coalesce(F.element_at(F.col("m"), i), F.lit(1))
        take = F.struct((i + n).alias("nxt"),
                        F.array_append(acc["pieces"], F.substring(F.col("run"), i, n)).alias("pieces"))
        return F.when(i == acc["nxt"], take).otherwise(acc)

    start = F.struct(F.lit(1).alias("nxt"), F.array().cast("array<string>").alias("pieces"))
    walk = F.aggregate(F.sequence(F.lit(1), F.length("run")), start, step, lambda acc: acc["pieces"])
    return allruns.select("run", walk.alias("pieces"))


def phrase_tokens_dict(pages: DataFrame, words: DataFrame) -> DataFrame:
    """Tokens with Chinese runs cut by the word list; ``pos`` counts tokens after cutting."""
    tok = phrase_tokens(pages)
    han = tok.where(is_han(F.col("keyword")))
    runs = han.select(F.col("keyword").alias("run")).distinct()
    cut = segment_runs(runs, words)
    pieces = tok.join(cut, tok["keyword"] == cut["run"], "left").select(
        "seq", "pos", F.when(F.col("run").isNotNull(), F.col("pieces")).otherwise(F.array("keyword")).alias("p"))
    # Offsets of each token's pieces inside its phrase: a running sum per phrase.
    w = Window.partitionBy("seq").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    offs = pieces.withColumn("_off", F.coalesce(F.sum(F.size("p")).over(w), F.lit(0)))
    return offs.select("seq", "_off", F.posexplode("p").alias("_k", "keyword")) \
        .select("seq", (F.col("_off") + F.col("_k")).cast("int").alias("pos"), "keyword")


def search_keyword_stats(pages: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Search token occurrences per window and keyword, source 'SEARCH'."""
    return search_keyword_totals(search_tokens(pages), size_ms)


def search_tokens(pages: DataFrame) -> DataFrame:
    """One row per token of a search phrase: ``event_time, keyword, ct``."""
    found = search_phrases(pages).select("event_time", F.explode(tokens(F.col("item"))).alias("keyword"))
    return found.select("event_time", "keyword", F.lit(1).cast("long").alias("ct"))


def search_keyword_totals(found: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    agg = found.withColumn("win", tumble(F.col("event_time"), size_ms)).groupBy("win", "keyword").agg(F.sum("ct").alias("ct"))
    return agg.select("keyword", "ct", F.lit("SEARCH").alias("source"), *window_bounds())


def product_keyword_stats(product_stats: DataFrame) -> DataFrame:
    """Product-family name tokens crossed with clicks, carts and ordered units (> 0 only)."""
    rows = product_stats.where(F.col("spu_name").isNotNull())
    tok = rows.select("stt", "edt", "click_ct", "cart_ct", "order_sku_num",
                      F.explode(tokens(F.col("spu_name"))).alias("keyword"))
    un = tok.select("keyword", "stt", "edt", F.explode(F.array(
        F.struct(F.col("click_ct").alias("ct"), F.lit("CLICK").alias("source")),
        F.struct(F.col("cart_ct").alias("ct"), F.lit("CART").alias("source")),
        F.struct(F.col("order_sku_num").alias("ct"), F.lit("ORDER").alias("source")))).alias("e"))
    return un.where(F.col("e.ct") > 0).select("keyword", F.col("e.ct").cast("long").alias("ct"),
                                              F.col("e.source").alias("source"), "stt", "edt")


def keyword_stats(search: DataFrame, product: DataFrame) -> DataFrame:
    """Search and product keyword rows appended into one table, duplicates kept."""
    return search.select(*KEYWORD_COLUMNS).unionByName(product.select(*KEYWORD_COLUMNS))
