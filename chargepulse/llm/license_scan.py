"""Finding licence notices in documents by diagonal voting.

Notices are known as templates.  Every pair of neighbouring words in a document is
hashed and joined with the pairs of all templates.  A match votes for a diagonal:
the place in the document where the template would then start.  A notice quoted
word for word puts all its votes on one diagonal; a changed word costs a few, an
added or missing one moves the rest to a diagonal nearby.  So each diagonal is
merged with its neighbours, and the span is verified word by word: the beginning
of the template must stand on the one, its end on the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

APART = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that count only when they stand word for word.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening words of common notices, which may be changed a little.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under the creative commons attribution 4 0 international license": "cc-by-4.0",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}


#: Matching words of a span are the bits of a 64-bit integer.
LONGEST = 63

#: The most template words in place when those before a cut stand on this diagonal and
#: the others on a neighbour, less the words that were put in between.
IN_PLACE = """array_max(transform(near, e -> array_max(transform(sequence(0, size), cut ->
    bit_count(found & (shiftleft(1L, cut) - 1)) + bit_count(e.found & ~(shiftleft(1L, cut) - 1)) - greatest(e.start - start, 0)))))"""


def found_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, least: float = 0.75,
                   shift: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the licences it names.

    Words are runs of letters a-z, digits and characters beyond ASCII, in lower
    case.  ``n_base`` counts the places of ``phrases``, ``first_word`` and ``last_word``
    are the first and last of them (words from 0, null if none), ``base_labels``
    their labels.  ``labels`` adds those of ``notices`` of which at least the share
    ``least`` stands in the text.  A word of a notice counts if it stands in its place
    together with the word before or after it; any words may be changed, and up to
    ``shift`` added or missing at one point (each added word takes one off).  Where
    several notices start within ``shift`` words, such as two versions of a licence,
    only the best counts, or all that are equally good.  ``score`` is the best
    share found, 0 without a match.  Phrases and notices have 2 to 63 words.  Null texts
    are empty.  Repeated rows each get a row; other columns are not read.
    """
    templates = [(label, t.split(), True) for t, label in phrases.items()] + [(label, t.split(), False) for t, label in notices.items()]
    if not all(2 <= len(w) <= LONGEST for _, w, _ in templates):
        raise ValueError(f"phrases and notices must have 2 to {LONGEST} words")
    pairs = docs.sparkSession.createDataFrame(
        [(i, at, *w[at : at + 2]) for i, (_, w, _) in enumerate(templates) for at in range(len(w) - 1)],
        "template int, at int, a string, b string",
    ).select(F.xxhash64("a", "b").alias("hash"), "template", "at")

    def of_template(values):
        return F.get(F.array(*map(F.lit, values)), F.col("template"))

    words = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.array_remove(F.split(F.lower(F.coalesce(text_col, F.lit(""))), APART), "").alias("words"),
    )
    hashes = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1)))
    matches = (
        words.select("row", "id", F.size("words").cast("long").alias("n_words"), F.posexplode_outer(hashes).alias("pos", "hash"))
        .join(F.broadcast(pairs), "hash", "left")  # as many rows as the templates have words
        .filter("template IS NOT NULL OR pos IS NULL OR pos = 0")  # the first word stands for the document
        .select("row", "id", "n_words", "template", "at", (F.col("pos") - F.col("at")).alias("start"))
        .repartition("row")  # all later steps work within a document
    )
    diagonals = matches.groupBy("row", "id", "n_words", "template", "start").agg(F.expr("bit_or(shiftleft(3L, at))").alias("found"))
    nearby = Window.partitionBy("row", "template").orderBy("start").rangeBetween(-shift, shift)
    rivals = Window.partitionBy("row", "exact").orderBy("start").rangeBetween(-shift, shift)
    spans = (
        diagonals.withColumn("near", F.collect_list(F.struct("start", "found")).over(nearby))
        .withColumn("exact", of_template([exact for _, _, exact in templates]))
        .withColumn("size", of_template([len(w) for _, w, _ in templates]))
        .withColumn("label", of_template([label for label, _, _ in templates]))
        .withColumn("share", F.when(F.col("exact"), F.expr("bit_count(found)")).otherwise(F.expr(IN_PLACE)) / F.col("size"))
        .withColumn("best", F.max("share").over(rivals))
    )
    base = F.col("exact") & (F.col("share") == 1)
    any_label = base | (~F.col("exact") & (F.col("share") >= least) & (F.col("share") == F.col("best")))

    def labels(found):
        return F.array_join(F.sort_array(F.collect_set(F.when(found, F.col("label")))), ",")

    return (
        spans.groupBy("row", "id", "n_words")
        .agg(
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
            labels(base).alias("base_labels"),
            labels(any_label).alias("labels"),
            F.coalesce(F.max(F.when(any_label, F.col("share"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
        .withColumnRenamed("id", id_col)
    )
