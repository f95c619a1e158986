"""Column expressions over text that stay inside the JVM.

Spark measures strings in Unicode code points: ``length`` counts them and ``levenshtein`` compares
them, so an accented letter or an astral character counts once.  Word-level edit distance has no
built-in, so each distinct word of a pair is recoded as one character and the ordinary character
distance is taken over the recoded strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximal runs of non-white-space code points; (?U) makes \S follow Unicode white space.
WORD_PATTERN = r"(?U)\S+"

# Recoded words use the code points below U+0100, from U+0100 up to the surrogates, or from U+10000 upwards, the first of
# these that has room for the distinct words of a pair; this many fit.
LINE_WORDS = 0xFF
FEW_WORDS = 0xD7FF - 0x100
MAX_WORDS_PER_PAIR = 0x10FFFF - 0x10000

# An edit distance is sought among distances up to these, then among all.
BANDS = tuple(1 << k for k in range(4, 17))

# Characters that take two UTF-16 units.
ASTRAL_PATTERN = r"[\x{10000}-\x{10FFFF}]"

# Arrow that joins the two sides of an error label, and the sign for a gap.
LABEL_ARROW = " → "
GAP_SIGN = "∅"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_points(c: str | Column) -> Column:
    """Number of Unicode code points."""
    return F.length(col_of(c))


def edit_distance(a: str | Column, b: str | Column) -> Column:
    """Unit-cost Levenshtein distance over code points.

    Texts are mostly alike, so the distance is first sought near the diagonal of the edit table, in bands that widen
    until it is found.  The last band is the whole table.  Spark's ``levenshtein`` walks over all of the text before the
    band for every character, so it only serves pairs with characters outside the Basic Multilingual Plane; the others
    go to the function of Apache Commons that reads characters by position.  Spark takes method calls for
    non-deterministic, so an aggregate needs the distance as a column of its input.
    """
    def within(pair: Column, band: Column) -> Column:
        by_position = F.java_method(F.lit("org.apache.commons.lang3.StringUtils"), F.lit("getLevenshteinDistance"),
                                    pair["a"], pair["b"], band)
        return F.when(pair["astral"], F.call_function("levenshtein", pair["a"], pair["b"], band)).otherwise(by_position.cast("int"))

    def distance(pair: Column) -> Column:
        bands = F.array(*map(F.lit, BANDS), F.greatest(F.length(pair["a"]), F.length(pair["b"])))
        found = F.aggregate(bands, F.lit(-1), lambda found, band: F.when(found < 0, within(pair, band)).otherwise(found))
        return F.when(pair["a"] == pair["b"], 0).when(pair["a"].isNotNull() & pair["b"].isNotNull(), found)

    # both texts are bound first, so they are computed once for all bands
    texts = F.array(F.struct(col_of(a).alias("a"), col_of(b).alias("b")))
    checked = F.transform(texts, lambda pair: F.struct(
        pair["a"].alias("a"), pair["b"].alias("b"), F.concat(pair["a"], pair["b"]).rlike(ASTRAL_PATTERN).alias("astral")))
    return F.transform(checked, distance)[0]


def words(c: str | Column) -> Column:
    """Array of words: maximal runs of non-white-space code points, no empty words."""
    return F.regexp_extract_all(F.coalesce(col_of(c), F.lit("")), F.lit(WORD_PATTERN), 0)


def _recode(word_array: Column, vocabulary: Column) -> Column:
    """Replace each word by the character that stands for its position in ``vocabulary``.

    The few words of a line have characters that ``char`` makes.  For a longer text the code points are written as one
    UTF-32 hex string and decoded at once.
    """
    line_codes = F.transform(word_array, lambda w: F.char(F.array_position(vocabulary, w)))
    first = F.when(F.size(vocabulary) <= FEW_WORDS, 0x100).otherwise(0x10000)
    hex_codes = F.transform(word_array, lambda w: F.lpad(F.hex(F.array_position(vocabulary, w) + first), 8, "0"))
    return F.when(F.size(vocabulary) <= LINE_WORDS, F.array_join(line_codes, "")) \
        .otherwise(F.decode(F.unhex(F.array_join(hex_codes, "")), "UTF-32"))


def with_word_edits(df: DataFrame, truth: str, hypothesis: str, name: str = "word_edits",
                    count: str | None = None) -> DataFrame:
    """Add ``name``, the Levenshtein distance between the word sequences of two text columns.  ``count``
    names a column for the number of words of the truth.

    The word arrays and the pair's vocabulary are bound as columns before the recoding lambdas
    use them, so each is computed once per row rather than once per word.  A pair with more
    distinct words than the recoding range raises an error instead of returning a wrong count.
    """
    staged = (df.withColumn("_wt", words(truth)).withColumn("_wh", words(hypothesis))
              .withColumn("_wv", F.array_distinct(F.concat("_wt", "_wh"))))
    vocabulary = F.col("_wv")
    distance = edit_distance(_recode(F.col("_wt"), vocabulary), _recode(F.col("_wh"), vocabulary))
    checked = (F.when(F.size(vocabulary) > MAX_WORDS_PER_PAIR,
                      F.raise_error(F.lit("too many distinct words in one pair")).cast("int"))
               .otherwise(distance))
    added = {name: checked} | ({count: F.size("_wt")} if count else {})
    return staged.withColumns(added).drop("_wt", "_wh", "_wv")


def error_label(gt_char: str | Column, pred_char: str | Column) -> Column:
    """'g → p', 'g → ∅' or '∅ → p' for an unequal aligned pair (null stands for a gap)."""
    return F.concat(F.coalesce(col_of(gt_char), F.lit(GAP_SIGN)), F.lit(LABEL_ARROW),
                    F.coalesce(col_of(pred_char), F.lit(GAP_SIGN)))


def error_kind(gt_char: str | Column, pred_char: str | Column) -> Column:
    g, p = col_of(gt_char), col_of(pred_char)
    return (F.when(g.isNull(), F.lit("insert"))
            .when(p.isNull(), F.lit("delete"))
            .otherwise(F.lit("replace")))


def characters(c: str | Column) -> Column:
    """Array of the code points of a text, one string each; empty and null texts give []."""
    s = col_of(c)
    return F.when(F.coalesce(F.length(s), F.lit(0)) == 0, F.array().cast("array<string>")) \
        .otherwise(F.split(s, ""))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double"))
