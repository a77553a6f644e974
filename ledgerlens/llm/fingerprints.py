"""Document fingerprints that stay comparable between very unequal texts.

A text's fingerprint holds the hashes of its word shingles that lie below a
fixed fraction of all hashes.  What is kept of a passage doesn't depend on
the text around it, so the share of one fingerprint that another holds
estimates how much of the first text the second contains, however long
either is, and fingerprints of parts merge into that of the whole.  A short
text may have few hashes below the fraction; its smallest ones are kept as well.
Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
# One of so many shingle hashes is kept; a power of two ...
SCALE = 8
# ... and so many of the smallest, however few lie below that.
LEAST = 16

_LARGEST = (1 << 63) - 1


def _limit(scale: int) -> int:
    """Hashes are read as numbers from 0 to 2**63 - 1; those kept are below this."""
    return (1 << 63) // scale


def with_sketch(frame: DataFrame, text: str, name: str, scale: int = SCALE, least: int = LEAST) -> DataFrame:
    """Add column ``name``: the ascending hashes kept of the column ``text``.

    Words are what ASCII white space separates, in lower case.  A text of fewer than five words is one
    shingle; a null or empty one has none.
    """
    own = F.col(f"`{name}`")
    # Each step is a projection of its own: arrays that the next one reads twice are built once.
    # An absent neighbour is null, which leaves the hash as it is.
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(f"`{text}`"), F.lit(""))), r"[ \t-\r]+"), "")
    frame = frame.withColumn(name, F.transform(words, lambda word: F.xxhash64(word)))
    pairs = F.zip_with(own, F.slice(own, 2, F.greatest(F.size(own), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    frame = frame.withColumn(name, F.struct(own.alias("words"), pairs.alias("pairs")))
    fours = F.zip_with(own["pairs"], F.slice(own["pairs"], 3, F.greatest(F.size(own["pairs"]), F.lit(1))),
                       lambda a, b: F.xxhash64(a, b))
    fives = F.zip_with(fours, F.slice(own["words"], SHINGLE_WORDS, F.greatest(F.size(own["words"]), F.lit(1))),
                       lambda a, b: F.shiftrightunsigned(F.xxhash64(a, b), 1))
    count = F.size(own["words"])
    frame = frame.withColumn(name, F.slice(fives, 1, F.greatest(count - (SHINGLE_WORDS - 1), F.least(count, F.lit(1)))))
    low = F.array_distinct(F.filter(own, lambda shingle: shingle < _limit(scale)))
    frame = frame.withColumn(name, F.struct(own.alias("all"), low.alias("low")))
    return frame.withColumn(name, F.when(F.size(own["low"]) >= least, F.sort_array(own["low"])).otherwise(
        F.slice(F.sort_array(F.array_distinct(own["all"])), 1, least)))


def merged(sketches: Column, scale: int = SCALE, least: int = LEAST) -> Column:
    """The sketch of several texts together, from an array of their sketches.

    Shingles across the borders of texts are in none of them.
    """
    every = F.sort_array(F.array_distinct(F.flatten(sketches)))
    low = F.filter(every, lambda shingle: shingle < _limit(scale))
    return F.when(F.size(low) >= least, low).otherwise(F.slice(every, 1, least))


def containment(part: Column, whole: Column, scale: int = SCALE, least: int = LEAST) -> Column:
    """Estimated share of a text's shingles that another text has, from their sketches.

    Only hashes up to the point to which both sketches are complete count.  A text without
    words is contained in another such text alone; where no hash of a text can be compared, the share is 0.
    """

    def complete_to(sketch: Column) -> Column:
        last = F.coalesce(F.get(sketch, F.size(sketch) - 1), F.lit(0))
        return F.when(F.size(sketch) < least, F.lit(_LARGEST)).otherwise(F.greatest(last, F.lit(_limit(scale) - 1)))

    upto = F.least(complete_to(part), complete_to(whole))
    # Sketches are in order, so what can be compared is a prefix.
    own = F.size(F.filter(part, lambda shingle: shingle <= upto))
    common = F.size(F.filter(F.array_intersect(part, whole), lambda shingle: shingle <= upto))
    return (F.when(F.size(part) == 0, (F.size(whole) == 0).cast("double"))
            .when(own == 0, F.lit(0.0)).otherwise(common / own))


def as_text(sketch: Column) -> Column:
    """A sketch as text, 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(sketch, lambda shingle: F.lpad(F.hex(shingle), 16, "0")), ""))


def fingerprint_documents(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``id_column``, ``n_chars`` (code points) and ``sketch`` for every row, repeated ones included."""
    read = documents.select(F.col(f"`{id_column}`"), F.col(f"`{text}`").cast("string").alias("own text"))
    return with_sketch(read, "own text", "sketch").select(
        F.col(f"`{id_column}`"), F.coalesce(F.length("own text"), F.lit(0)).cast("long").alias("n_chars"), "sketch")


def compare_versions(versions: DataFrame, id_column: str = "doc_id", text: str = "text", edited: str = "edited_text",
                     following: str = "next_text") -> DataFrame:
    """Fingerprint texts and their edited versions, and tell how much of a text its
    edited version and the text that follows it contain.

    Returns the id, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``, a row for each row.  A null text is an empty one.
    """
    read = versions.select(F.col(f"`{id_column}`"), *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name) for c, name in
                                                      ((text, "own text"), (edited, "edited text"), (following, "next text"))])
    for version in ("own", "edited", "next"):
        read = with_sketch(read, f"{version} text", f"{version} sketch")
    own, changed = F.col("own sketch"), F.col("edited sketch")
    return read.select(
        F.col(f"`{id_column}`"), F.length("own text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited text").cast("binary"), 256).alias("edited_sha256"),
        as_text(own).alias("fingerprint"), as_text(changed).alias("edited_fingerprint"),
        containment(own, changed).alias("near_edited"), containment(own, F.col("next sketch")).alias("near_next"))
