"""Personal data in texts: identifiers of a known form, and others that stand where such ones usually stand.

Emails, IP addresses, card and phone numbers of the usual form are the seeds.  The words around a seed are a lexical pattern.
Patterns and the values that they surround make a graph, which is scored in turns: a pattern is as good as the
share of its distinct values that are known to be of one kind, and a value of looser form becomes known through a good pattern.
In the end, every loose value within a good pattern is a span too ("call me at 0171 555 2368", where "me at" mostly
precedes full phone numbers).  All steps are Spark expressions; only the matches and a few words around them are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from returnwise.session import cut_lineage

#: Kinds in the order in which spans are listed, their forms, and what a text must hold to have one.  A match starts where
#: the last one ended or no word goes on, which spares long texts without matches from being tried at every letter.
KINDS = ("email", "ip", "card", "phone")
FORMS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", "."),
    "card": (r"[0-9](?:[ -]?[0-9])++", None),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "+"),
}
#: Looser forms: anything around an at sign, and five digits or more in groups, with up to three letters before them.
LOOSE = {
    "@": (r"(?<![^\s(<\[,;:\"'])[^\s@(<\[,;:\"']++@[A-Za-z0-9][A-Za-z0-9.-]*", "@"),
    "#": (r"(?<![A-Za-z0-9.])[+(]?[A-Za-z]{0,3}[0-9](?:[ ().\/-]{0,2}[0-9]){4,}+(?![A-Za-z0-9])", None),
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

#: A pattern is good from this share of known values on; the share counts one more value than there are, so it takes several.
GOOD = 0.8
TURNS = 3
BEFORE, AFTER = 40, 20


def _pieces(text: Column, stream: int, form: str, needs: str | None) -> Column:
    """What stands before each match, with the match; the last piece has none."""
    may = F.contains(text, F.lit(needs)) if needs else text.rlike("[0-9]")
    return F.when(may, F.zip_with(F.split(text, form, -1), F.regexp_extract_all(text, F.lit(form), F.lit(0)), lambda gap, value: F.struct(
        F.lit(stream).alias("stream"), F.length(gap).alias("gap"), F.substring(gap, -BEFORE, BEFORE).alias("before"),
        F.substring(gap, 1, AFTER).alias("after"), value.alias("value"))))


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        value = F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + value - F.when(value > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def matches(docs: DataFrame) -> DataFrame:
    """The matches of each text: row and doc_id, kind (null: loose form), start, end, value and the words around.

    Loose forms that overlap a known one are left out.  Every row of ``docs`` also appears without a value.
    """
    streams = [(form, needs) for form, needs in (*FORMS.values(), *LOOSE.values())]
    found = F.flatten(F.array_compact(F.array(*[_pieces(F.col("text"), i, *s) for i, s in enumerate(streams)])))
    # The id comes before the matches are laid out, so that those of a text share it.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").select("row", "doc_id", F.posexplode_outer(found).alias("place", "m"))
    rows = rows.select("row", "doc_id", "place", "m.*")
    order = Window.partitionBy("row", "doc_id", "stream").orderBy("place")
    size, digits = F.length("value"), F.regexp_replace("value", "[^0-9]", "")
    placed = rows.select("row", "doc_id", "stream", "value", "before", F.lead("after").over(order).alias("after"),
                         F.sum(F.col("gap") + F.coalesce(size, F.lit(0))).over(order).alias("end"), F.length(digits).alias("n_digits"), digits.alias("digits"))
    kind = F.when(F.col("value").isNotNull(), F.coalesce(*[F.when(F.col("stream") == i, name) for i, name in enumerate(KINDS)]))
    right = (F.when(kind == "ip", F.col("value").rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
             .when(kind == "card", F.when(F.col("n_digits").between(13, 19), _luhn(F.col("digits"))).otherwise(False))
             .when(kind == "phone", F.col("n_digits").between(9, 15)).otherwise(True))
    listed = placed.select("row", "doc_id", kind.alias("kind"), (F.col("end") - size).alias("start"), "end", "value", "before", "after",
                           F.when(F.contains("value", F.lit("@")), "@").otherwise("#").alias("shape"),
                           F.coalesce(right, F.lit(True)).alias("right")).filter("right or value is null").drop("right")
    row = Window.partitionBy("row", "doc_id").orderBy("start", "end", "kind")
    reached = F.max(F.when(F.col("kind").isNotNull(), F.col("end"))).over(row.rowsBetween(Window.unboundedPreceding, -1))
    following = F.min(F.when(F.col("kind").isNotNull(), F.col("start"))).over(row.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(following, F.col("end")) >= F.col("end"))
    return listed.withColumn("free", free).filter("free or kind is not null or value is null").drop("free")


def _patterns() -> Column:
    """The two words before a value, and the words on both sides of it; a text's edge gives no pattern."""
    before = F.array_remove(F.split(F.lower("before"), r"\s+"), "")
    after = F.array_remove(F.split(F.lower("after"), r"\s+"), "")
    last, next_to_last = F.try_element_at(before, F.lit(-1)), F.try_element_at(before, F.lit(-2))
    return F.array_compact(F.array(F.concat("shape", F.lit(" "), next_to_last, F.lit(" "), last, F.lit(" _")),
                                   F.concat("shape", F.lit(" "), last, F.lit(" _ "), F.try_element_at(after, F.lit(1)))))


def good_patterns(found: DataFrame) -> DataFrame:
    """``pattern``, ``kind`` and ``score`` of the patterns whose values are mostly of one kind, after some turns."""
    edges = cut_lineage(found.filter("value is not null").select(F.lower("value").alias("value"), "kind", F.explode(_patterns()).alias("pattern"))
                        .groupBy("pattern", "value").agg(F.min("kind").alias("kind")))
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("size"), F.count("kind").alias("n_known"))
    # Only patterns with a seed can become good at once; the others wait for values that these make known.
    known = edges.filter("kind is not null").select("pattern", "value", "kind", F.lit(1.0).alias("trust"))
    seeds = known
    for turn in range(TURNS):
        sums = known.groupBy("pattern", "kind").agg(F.sum("trust").alias("trust"))
        good = sums.join(sizes, "pattern").select("pattern", "kind", (F.col("trust") / (F.col("size") + 1)).alias("score")).filter(F.col("score") >= GOOD)
        good = cut_lineage(good)
        if turn == TURNS - 1 or good.isEmpty():
            return good
        loose = edges.filter("kind is null").select("pattern", "value")
        learnt = loose.join(good, "pattern").groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best"))
        known = seeds.unionByName(loose.join(learnt, "value").select("pattern", "value", F.col("best.kind").alias("kind"), F.col("best.score").alias("trust")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id and ``spans``, an array of kind, start, end and seed.

    Places count code points from 0, the end is exclusive; spans are sorted by kind, then start.  ``seed`` marks the
    identifiers of known form; spans of one known form don't overlap, and learnt ones overlap no seed.  Null and empty
    texts have an empty array, and further columns are left out.
    """
    found = cut_lineage(matches(docs))
    good = good_patterns(found)
    # A loose value may stand in two good patterns.
    loose = found.filter("kind is null and value is not null").select("row", "doc_id", "start", "end", F.explode(_patterns()).alias("pattern"))
    learnt = loose.join(good, "pattern").groupBy("row", "doc_id", "start", "end").agg(F.max(F.struct("score", "kind"))["kind"].alias("kind"))
    both = found.filter("kind is not null or value is null").select("row", "doc_id", "start", "end", "kind", F.lit(True).alias("seed")).unionByName(
        learnt.select("row", "doc_id", "start", "end", "kind", F.lit(False).alias("seed")))
    span = F.struct(F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order"), F.col("start"), F.col("end"), F.col("kind"), F.col("seed"))
    spans = F.sort_array(F.collect_list(F.when(F.col("kind").isNotNull(), span)))
    named = F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["seed"].alias("seed")))
    return both.groupBy("row", "doc_id").agg(named.alias("spans")).drop("row")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """For each document how many identifiers of each known form it has, a digest of their places, and all spans as text."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["seed"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    seeds = F.filter("spans", lambda s: s["seed"])
    return find_personal_data(docs).select("doc_id", *map(number, KINDS), F.sha2(listed(seeds), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in all documents."""
    return personal_data_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
