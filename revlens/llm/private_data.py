"""Find personal data: identifiers of known form, and those that only their context gives away.

Mail and network addresses, card and telephone numbers in their full form are the seeds.  Where a text labels them
(``Tel: +49 30 ...``), the label becomes a pattern; labels and the values they stand before are a graph.  A
label is trusted for a kind if it stands before enough known values of that kind and hardly before anything that
can't be one.  Trusted labels make further values known (``Tel: 030 ...``), which vouch for further labels
(``Fax: 030 ...``), until nothing new is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import shared_dir
from revlens.sources.tables import table_path

# Full forms.  Possessive groups and lookbehinds find the same matches as plain ones, in linear time and bounded stack.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without these has no match, which is quicker to see.
HINTS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+", "labelled": "[:=#]"}
# What a value must look like to be taken for a kind because of its label.
LOOKS = {
    "email": r"^[^@]+(@|\(at\)).+\.[A-Za-z]{2,}$",
    "ip": r"^[0-9]+(\.[0-9]+){3}$",
    "card": r"^([^0-9A-Za-z]*[0-9]){12,19}$",
    "phone": r"^([^0-9A-Za-z]*[0-9]){6,15}$",
}
# Up to two words, a separator and a value, which goes on over blanks only to further digits.
LABEL = r"(?<![^\s\"'(])(?:([^\s:=#\"'()]++)[\x20\t]++)?([^\s:=#\"'()]++)[\x20\t]*+[:=#][\x20\t]*+[\"']?"
VALUE = r"([+(]?[A-Za-z0-9](?:[@._%+()/-]{0,3}[A-Za-z0-9]|[\x20]\(?[0-9])*+)"
LEAST_KNOWN = 3
LEAST_SHARE = 0.8

SPAN = "struct<start: int, rank: int, end: int, kind: string, learned: boolean>"


def passes(kind: str, match: Column) -> Column:
    """Whether a match of the kind's form is one: address parts to 255, digits to count, a card's check digit."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def totals_before(sizes: Column) -> Column:
    """The sum of all sizes before each one.  Sums run in blocks, as adding to an array copies it."""
    def running(xs: Column) -> Column:
        return F.aggregate(xs, F.array(F.lit(0)), lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x))

    side = F.greatest(F.ceil(F.sqrt(F.size(sizes))), F.lit(1)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), side - 1), lambda b: running(F.slice(sizes, b * side + 1, side)))

    def joined(blocks: Column) -> Column:
        before = running(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return F.transform(F.array(before), lambda before: F.flatten(F.transform(
            blocks, lambda b, i: F.transform(F.slice(b, 1, F.size(b) - 1), lambda x: x + F.get(before, i)))))[0]

    return F.transform(F.array(blocks), joined)[0]


def located(docs: DataFrame, forms: dict[str, str]) -> DataFrame:
    """Replace the text by an array of (start, end, match) for each form; places count characters."""
    others = [c for c in docs.columns if c != "text"]
    hinted = {name: F.col("text").rlike(HINTS[name]) for name in forms}
    found = [F.when(hinted[name], F.regexp_extract_all("text", F.lit(form), F.lit(0))).alias(name) for name, form in forms.items()]
    gaps = [F.when(hinted[name], F.transform(F.split("text", form, -1), F.length)).alias(f"{name} gaps") for name, form in forms.items()]
    docs = docs.select(*others, *found, *gaps)

    def spans(name: str) -> Column:
        matches, gaps = F.col(name), F.col(f"{name} gaps")
        # where each match starts: after all gaps and matches before it, and its own gap
        before = totals_before(F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda gap, match: gap + F.length(match)))
        starts = F.zip_with(before, F.slice(gaps, 1, F.size(matches)), lambda b, gap: b + gap)
        at = F.zip_with(starts, matches, lambda start, match: F.struct(start.alias("start"), (start + F.length(match)).alias("end"), match.alias("match")))
        return F.when(F.size(matches) > 0, at).otherwise(F.array().cast("array<struct<start: int, end: int, match: string>>")).alias(name)

    return docs.select(*others, *[spans(name) for name in forms])


def trusted_labels(spark: SparkSession, labelled: DataFrame) -> DataFrame:
    """Labels that tell a kind, as (label, kind), from rows (label, value, known) with the kind of seeds in ``known``.

    ``value`` is as written.  Each value counts once for a label, however many copies of a text hold it.
    """
    looks = [F.bool_or(F.col("value").rlike(form)).alias(kind) for kind, form in LOOKS.items()]
    plain = F.lower(F.regexp_replace("value", "[^A-Za-z0-9]", "")).alias("value")
    edges = labelled.groupBy("label", plain).agg(F.max("known").alias("seed"), *looks).checkpoint()
    known = edges.where("seed IS NOT NULL").groupBy("value").agg(F.max("seed").alias("known")).checkpoint()
    while True:
        graph = edges.join(known, "value", "left")
        votes = [F.struct(F.count_if(F.col("known") == kind).alias("yes"), F.lit(kind).alias("kind"),
                          F.count_if((F.col("known") != kind) | (F.col("known").isNull() & ~F.col(kind))).alias("no")) for kind in FORMS]
        labels = graph.groupBy("label").agg(F.greatest(*votes).alias("best")).select(
            "label", "best.kind", (F.col("best.yes") / F.greatest(F.col("best.yes") + F.col("best.no"), F.lit(1))).alias("share"), "best.yes")
        labels = labels.where((F.col("yes") >= LEAST_KNOWN) & (F.col("share") >= LEAST_SHARE)).checkpoint()
        new = (graph.where("known IS NULL").join(labels, "label")
               .where(F.coalesce(*[F.when(F.col("kind") == kind, F.col(kind)) for kind in FORMS]))
               .groupBy("value").agg(F.max_by("kind", F.struct("share", "kind")).alias("known")).checkpoint())
        if new.isEmpty():
            return labels.select("label", "kind")
        known = known.union(new)


def find_private_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) with their personal data: ``spans`` (start, rank, end, kind, learned), in order.

    Places count characters, ends are exclusive.  ``learned`` tells what a trusted label gave away; ``rank`` is the
    kind's place in ``FORMS``.  A null or empty text has no spans.  Repeated rows each give a result, other
    columns are ignored, no rows give none.  Texts are read once; only what was found in them is kept and joined.
    """
    shared_dir(spark)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = located(texts, FORMS | {"labelled": LABEL + VALUE})
    rank = {kind: i for i, kind in enumerate(FORMS)}

    def span(kind: str, start: Column, end: Column, learned: bool) -> Column:
        return F.struct(start.alias("start"), F.lit(rank[kind]).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), F.lit(learned).alias("learned"))

    def seeds_of(kind: str) -> Column:
        return F.transform(F.filter(kind, lambda m: passes(kind, m["match"])), lambda m: span(kind, m["start"], m["end"], False))

    found = found.select("doc_id", F.concat(*map(seeds_of, FORMS)).alias("seeds"), "labelled").checkpoint()
    # the stored rows keep their order, so their numbers stay the same whenever they are read
    found = found.withColumn("row", F.monotonically_increasing_id())

    def part(group: int) -> Column:
        return F.regexp_extract("m.match", LABEL + VALUE, group)

    pairs = found.select("row", F.explode("labelled").alias("m")).select("row", "m.end", part(1).alias("first"), part(2).alias("second"), part(3).alias("value"))
    known = F.coalesce(*[F.when(passes(kind, F.regexp_extract("value", f"^{form}", 0)) & F.col("value").rlike(f"^{form}"), F.lit(kind))
                         for kind, form in FORMS.items()])
    last = F.lower("second")
    labels = F.when(F.col("first") == "", F.array(last)).otherwise(F.array(last, F.concat_ws(" ", F.lower("first"), last)))
    pairs = pairs.select("row", "end", "value", known.alias("known"), F.explode(labels).alias("label"))

    trusted = trusted_labels(spark, pairs)
    looks = F.coalesce(*[F.when(F.col("kind") == kind, F.col("value").rlike(form)) for kind, form in LOOKS.items()])
    start = F.col("end") - F.length("value")
    spans = F.coalesce(*[F.when(F.col("kind") == kind, span(kind, start, F.col("end"), True)) for kind in FORMS])
    learned = pairs.where("known IS NULL").join(trusted, "label").where(looks).select("row", spans.alias("span"))
    learned = learned.groupBy("row").agg(F.collect_set("span").alias("more"))
    every = F.array_sort(F.concat("seeds", F.coalesce("more", F.array().cast(f"array<{SPAN}>"))))
    return found.join(learned, "row", "left").select("doc_id", every.alias("spans"))


def run_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of all documents: how many of each full form, their digest, and every span as kind:start:end."""
    found = find_private_data(spark, spark.read.parquet(table_path(root, "documents")))
    seeds = F.filter("spans", lambda s: ~s["learned"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: (s["kind"] == kind) & ~s["learned"])).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, FORMS), F.sha2(listed(seeds), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
