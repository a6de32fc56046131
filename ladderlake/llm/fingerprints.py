"""Document fingerprints by winnowing, in Spark SQL expressions only.

Every run of ``k`` words is hashed; of each ``window`` neighbouring hashes the smallest one
is kept, the rightmost where several are equal, with the word at which it begins.  So any
passage of k + window - 1 words that two texts share puts a common hash into both
fingerprints, and the places show where it stands.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 3
WINDOW = 4

_PLACES = 2**31 - 1


def winnow(df: DataFrame, text_col: str, out_col: str = "fingerprint", k: int = K, window: int = WINDOW) -> DataFrame:
    """Add ``out_col``: array of (hash, word) in text order, ``word`` counting from 0.

    Words are parted by ASCII white space.  A text of fewer than k words has one hash of
    all of them; one with fewer hashes than ``window`` has a single window.  Null texts and
    texts without words have an empty fingerprint.
    """
    # plain replacements and a plain separator are several times as fast as one regular expression
    text = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\v\f\r", F.coalesce(F.col(text_col), F.lit("")))
    words = F.filter(F.split(text, " "), lambda w: w != "")
    # A hash and its place in one number: the least is the smallest hash, and of equal ones the last.
    gram = lambda h, i: F.shiftleft(F.hash(h, *(F.get("_words", i + j) for j in range(1, k))).cast("long"), 31).bitwiseOR(_PLACES - i)
    least = lambda g, i: F.least(g, *(F.get("_grams", i + j) for j in range(1, window)))
    full = lambda c, n: F.slice(c, 1, F.greatest(F.size(c) - (n - 1), F.lit(1)))
    return (df.withColumn("_words", F.transform(words, lambda w: F.hash(w)))
            .withColumn("_grams", F.transform(full("_words", k), gram))
            .withColumn(out_col, F.transform(F.array_distinct(F.transform(full("_grams", window), least)), lambda g: F.struct(
                F.shiftright(g, 31).cast("int").alias("hash"),
                (_PLACES - g.bitwiseAND(_PLACES)).cast("int").alias("word"))))
            .drop("_words", "_grams"))


def hashes(fingerprint: str | Column) -> Column:
    """The distinct hashes of a fingerprint, for ``likeness``."""
    return F.array_distinct(F.transform(fingerprint, lambda g: g["hash"]))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Common hashes over all hashes of two fingerprints (see ``hashes``), 0 to 1; two empty ones are alike."""
    common, total = F.size(F.array_intersect(a, b)), F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(common / (total - common))
