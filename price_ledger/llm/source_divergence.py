"""How far the sources of each language differ in the words they use.

Per language, a ``CountVectorizer`` counts the terms that enough of its documents hold.  The
count vectors are summed per source, and the sources compared by their smoothed shares of each
term in billionths.  All arithmetic is on whole numbers.

The vocabulary of a language passes through Spark's driver, as the vectorizer works.  It holds
no terms of fewer than ``min_docs`` documents.
"""

from __future__ import annotations

import string

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from price_ledger.llm.shared import new_folder, stage

#: Terms consist of ASCII letters and whatever is beyond ASCII; the rest of ASCII lies between them.
_BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isalpha())
#: Languages are stored in at most so many folders, so that counting one doesn't read the others' texts.
_FOLDERS = 64
MIN_DOCS = 10
TOP_TERMS = 10
_LARGEST_INT = 2**31 - 1
#: The empty term.  It stands at the end of every document, so that a language without common terms has a vocabulary too.
_MARK = ""


def _spaced(text: Column) -> Column:
    """The terms of ``text`` in lower case, with a space or more between them and at the end."""
    spaced = F.translate(
        text, string.ascii_uppercase + _BETWEEN, string.ascii_lowercase + " " * len(_BETWEEN)
    )
    return F.concat(F.replace(spaced, F.lit("  "), F.lit(" ")), F.lit(" "))


def term_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """lang, source, term and its count, for the terms that ``min_docs`` documents of a language hold.

    The vectorizer reads every text twice, so texts are brought into terms once and stored by language.
    """
    spark = docs.sparkSession
    path = new_folder(spark, "terms")
    folder = F.pmod(F.xxhash64("lang"), F.lit(_FOLDERS)).cast("int")
    by_lang = docs.select("lang", "source", _spaced(F.col("text")).alias("terms"), folder.alias("folder"))
    by_lang.write.partitionBy("folder").parquet(path)
    stored = spark.read.schema(by_lang.schema).parquet(path)
    langs = stored.groupBy("lang", "folder").count().where(F.col("count") >= min_docs).sort("lang").collect()
    out = spark.createDataFrame([], "lang string, source string, term string, n long")
    for lang, number, _ in langs:
        texts = stored.where((F.col("folder") == number) & (F.col("lang") == lang))
        texts = texts.select("source", F.split("terms", " ").alias("terms"))
        vectorizer = CountVectorizer(
            inputCol="terms", outputCol="counts", minDF=float(min_docs), vocabSize=_LARGEST_INT
        )
        model = vectorizer.fit(texts)
        words = spark.createDataFrame(list(enumerate(model.vocabulary)), "place int, term string")
        # Counts aren't negative, so this norm is their sum, and it is added up without rounding.
        sums = model.transform(texts).groupBy("source").agg(Summarizer.normL1(F.col("counts")).alias("sums"))
        counts = (
            sums.select("source", F.posexplode(vector_to_array("sums")).alias("place", "n"))
            .where("n > 0").join(words, "place").where(F.col("term") != _MARK)
        )
        out = out.unionByName(counts.select(F.lit(lang).alias("lang"), "source", "term", F.col("n").cast("long")))
    return out


def _share(n: str, total: str) -> str:
    """Share of a term in billionths, each kept term counted twice more than it occurs."""
    return f"1 + (1000000000BD * ({n} + 2)) div (cast({total} as decimal(20, 0)) + 2 * terms)"


def _gap(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})"


def _pairs(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """The summed gaps between each two sources of a language.

    Two sources differ in every kept term as they do in one that neither uses.  What the terms
    of the one change in that, and those that both use, is added.  The gap is the same both ways, so it
    is summed once for the two, under the lesser source.
    """
    a, b = groups.alias("a"), groups.alias("b")
    two = a.join(b, F.expr("a.lang = b.lang and a.source < b.source")).where("a.terms > 0")
    neither = two.selectExpr("a.lang", "a.source", "b.source as item", f"a.terms * ({_gap('a.none', 'b.none')}) as value")
    # Terms of one source and share are alike to a source that lacks them.
    alike = counts.groupBy("lang", "source", "p", "none").agg(F.count("*").alias("n")).alias("a")
    one = alike.join(b, F.expr("a.lang = b.lang and a.source <> b.source")).selectExpr(
        "a.lang", "least(a.source, b.source) as source", "greatest(a.source, b.source) as item",
        f"n * ({_gap('a.p', 'b.none')} - {_gap('a.none', 'b.none')}) as value",
    )
    both = counts.alias("a").join(
        counts.alias("b"), F.expr("a.lang = b.lang and a.term = b.term and a.source < b.source")
    ).selectExpr(
        "a.lang", "a.source", "b.source as item",
        f"{_gap('a.p', 'b.p')} - {_gap('a.p', 'b.none')} - {_gap('a.none', 'b.p')} + {_gap('a.none', 'b.none')} as value",
    )
    found = neither.unionByName(one).unionByName(both)
    without_terms = a.join(b, F.expr("a.lang = b.lang and a.source <> b.source")).where("a.terms = 0").selectExpr(
        "a.lang", "a.source", "b.source as item", "0L as value"
    )
    found = found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both_ways = F.inline(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return found.select("lang", both_ways, "value").unionByName(without_terms)


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank, from the largest value.

    Part ``pair``: how far the source is from each other source (item) of its language.  Part
    ``term``: the ``top_terms`` terms (items) that mark the source most against its language.
    Null texts, languages and sources count as empty ones.  Repeated rows count as often as they
    occur.  A source without any kept term is compared like the others; one that is alone in its
    language has no pairs.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = stage(term_counts(docs, min_docs), "term_counts")
    per_term = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    per_lang = per_term.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = (
        docs.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(per_lang, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
        .withColumn("none", F.expr(f"case when terms > 0 then {_share('0', 'total')} end"))
    )
    groups = stage(groups, "groups")
    shares = stage(counts.join(groups, ["lang", "source"]).withColumn("p", F.expr(_share("n", "total"))), "shares")
    marks = (
        shares.join(per_term, ["lang", "term"]).withColumn("q", F.expr(_share("lang_n", "lang_total")))
        .where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr(_gap("p", "q")).alias("value"))
    )
    from_largest = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(from_largest)
    parts = [("pair", _pairs(groups, shares).withColumn("rank", rank)),
             ("term", marks.withColumn("rank", rank).where(F.col("rank") <= top_terms))]
    pair, term = [d.select("lang", "source", F.lit(p).alias("part"), "item", "value", "rank") for p, d in parts]
    return pair.unionByName(term)
