"""Finding licence texts by the digest of their canonical form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.license_texts import known_texts
from scriptorium.llm.tables import row_key, stored

#: Spellings that count as the same word.
SPELLINGS = {"licence": "license", "licenced": "licensed", "licences": "licenses", "sub license": "sublicense",
             "non infringement": "noninfringement", "merchantibility": "merchantability", "https": "http",
             "version ": "v", "v ": "v"}


#: Lines that name a copyright's owner, not lines of a licence that happen to begin with the word or with an item (c).
COPYRIGHT_LINES = (r"(?m)^[^\w\n©]*(?:copyright\b(?! *$| (?:notice|holder|owner|and|are|disclaimer|doctrines|if|including|interest|law|license"
                   r"|on|or|permission|statement|treaty)|[,-])|\(c\)(?! +(?:you|under) )|©)[^\n]*$")


def canonical(text: Column) -> Column:
    """Lower case, no copyright lines, no punctuation, single spaces and one spelling per word."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINES, " ")
    text = F.concat(F.lit(" "), F.btrim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for spelling, word in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {spelling}" if spelling.endswith(" ") else f" {spelling} "),
                         F.lit(f" {word}" if spelling.endswith(" ") else f" {word} "))
    return F.btrim(text)


def scan_licenses(docs: DataFrame, known: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences whose known text is a document's entire text, or an entire line of it.

    ``known`` has columns ``license`` and ``text``, by default the texts of this library.  Returns one row per
    input row: ``doc_id, row_key, text_license`` (null if the whole text is no licence) and ``line_licenses``
    (sorted, empty if none).  Texts match when their canonical forms have equal SHA-256 digests.  Null and empty texts
    match nothing; repeated rows give one row each; other columns play no part.
    """
    spark = docs.sparkSession
    known = known if known is not None else spark.createDataFrame(known_texts(), "license string, text string")
    digests = (known.select("license", canonical(F.col("text")).alias("text")).filter("text <> ''")
               .groupBy(F.sha2("text", 256).alias("digest")).agg(F.min("license").alias("license")))
    text = F.col(f"`{text_column}`")
    rows = docs.select(F.col(f"`{id_column}`").alias("doc_id"), row_key(id_column, text_column).alias("row_key"), text.alias("text"))
    whole = F.struct(F.lit(True).alias("whole"), F.col("text").alias("part"))
    lines = F.transform(F.array_distinct(F.split("text", "\n")), lambda line: F.struct(F.lit(False).alias("whole"), line.alias("part")))
    parts = rows.filter("text is not null").select("row_key", F.explode(F.concat(F.array(whole), lines)).alias("part")).select("row_key", "part.*")
    found = (parts.withColumn("digest", F.sha2(canonical(F.col("part")), 256)).join(digests, "digest")
             .groupBy("row_key").agg(F.min(F.when(F.col("whole"), F.col("license"))).alias("text_license"),
                                     F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("line_licenses")))
    return (rows.select("doc_id", "row_key").join(stored(spark, found, "license_texts"), "row_key", "left")
            .select("doc_id", "row_key", "text_license", F.coalesce("line_licenses", F.array().cast("array<string>")).alias("line_licenses")))
