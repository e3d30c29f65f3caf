"""Remove lines that repeat an earlier line of the corpus, up to one word.

Equal lines are found by their hash, whatever their length; blank lines stay. For
near-equal ones every line of enough words emits its
deletion neighbourhood: the hash of the line itself and of each variant with one
word left out. Lines that share a variant differ in at most one word that is
missing, added, replaced or moved; that is verified word by word, and the earliest
line stays. A single edit leaves the first or the second half of a line intact, so
only lines that share a half with another line emit variants, and only of the other
half. All steps are DataFrame operations.

A line's fingerprint is the XOR of the hashes of its neighbouring word pairs, so that
of a variant follows from it in constant time, whatever the line's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchwatch.plans.workspace import checkpoint_reliably, run_dir

#: Shorter lines, such as headings and single words, go only if equal to an earlier one.
MIN_WORDS = 5

_POSITION = ["id", "print", "line"]


def _words(line: Column) -> Column:
    return F.split(F.trim(line), " ")


def _keyed(documents: DataFrame) -> DataFrame:
    """Text with a key that tells rows apart: id (null ones last) and hash of the text."""
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("id"),
                            F.xxhash64("text").alias("print"), F.split("text", "\n").alias("lines"))


def _half_lengths(n: Column) -> list[Column]:
    """Lengths of the halves at the front (two) and at the back (two) of a line of ``n`` words."""
    return [F.floor(x / 2).cast("int") for x in (n, n - 1, n + 1, n)]


def _halves(words: Column) -> Column:
    """Hashes of a line's halves; lines one word apart have the intact half in common."""
    n = F.size(words)
    lengths = _half_lengths(n)
    piece = [F.slice(words, 1, k) if i < 2 else F.slice(words, n - k + 1, k) for i, k in enumerate(lengths)]
    keys = [F.xxhash64(F.lit(i // 2), k, p) for i, (k, p) in enumerate(zip(lengths, piece))]
    # Of equal lengths, the second is left out.
    return F.array(keys[0], F.when(n % 2 == 0, keys[1]), keys[2], F.when(n % 2 == 1, keys[3]))


def _variants(words: Column, side: Column, length: Column) -> Column:
    """Fingerprints of the line and of its variants with one word outside the intact half left out."""
    n = F.size(words)
    begin, end = F.when(side == 0, length + 1).otherwise(1), F.when(side == 0, n).otherwise(n - length)
    # An array of one binds a value to a name, so that it isn't computed again for each word.
    bound = lambda value, body: F.transform(F.array(value), body)[0]

    def with_pairs(padded: Column) -> Column:
        pairs = F.zip_with(F.slice(padded, 1, n + 1), F.slice(padded, 2, n + 1), lambda x, y: F.xxhash64(x, y))
        return bound(pairs, lambda pair: bound(
            F.aggregate(pair, F.lit(0).cast("long"), lambda sum_, x: sum_.bitwiseXOR(x)),
            lambda whole: F.concat(F.array(F.xxhash64(n, whole)), F.transform(F.sequence(begin, end), lambda i: F.xxhash64(
                n - 1, whole.bitwiseXOR(F.get(pair, i - 1)).bitwiseXOR(F.get(pair, i)).bitwiseXOR(
                    F.xxhash64(F.get(padded, i - 1), F.get(padded, i + 1))))))))

    return bound(F.concat(F.array(F.lit("")), words, F.array(F.lit(""))), with_pairs)


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether two lines differ in at most one word, missing, added, replaced or moved."""
    def common(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda v, w: ~v.eqNullSafe(w)), True)
        return F.when(differs == 0, F.least(F.size(x), F.size(y))).otherwise(differs - 1).cast("int")

    head, tail = common(a, b), common(F.reverse(a), F.reverse(b))
    rest = F.greatest(F.size(a) - head - tail - 1, F.lit(0))
    moved = lambda x, y: F.slice(x, head + 2, rest) == F.slice(y, head + 1, rest)
    return (head + tail >= F.greatest(F.size(a), F.size(b)) - 1) | (
        (F.size(a) == F.size(b)) & (moved(a, b) | moved(b, a)))


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Position (``id``, ``print``, ``line``) of each line to remove, and whether it is ``equal`` or only near."""
    keyed = _keyed(documents)
    position = F.struct(*_POSITION)
    lines = keyed.select("id", "print", F.posexplode("lines").alias("line", "text")).withColumn(
        "words", _words(F.col("text"))).where(F.col("text").rlike(r"(?U)\S"))
    hashed = lines.select(position.alias("at"), F.xxhash64(F.trim("text")).alias("hash"), "words")
    halves = F.when(F.size("words") >= min_words, _halves(F.col("words")))
    first = hashed.select("at", "hash", halves.alias("halves"), F.size("words").alias("words")).groupBy("hash").agg(
        F.min("at").alias("first"), F.any_value("halves").alias("halves"), F.any_value("words").alias("words"),
        F.count("*").alias("n"))
    equal = hashed.select("at", "hash").join(first.where("n > 1").select("hash", "first"), "hash").where(
        F.col("at") != F.col("first")).select("at.*", F.lit(True).alias("equal"), F.lit(None).cast(
            "struct<id:long,print:long,line:int>").alias("partner"))

    halves = first.select("first", "words", F.posexplode("halves").alias("which", "key")).where("key is not null")
    shared = halves.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    found = halves.join(shared, "key").select(
        "first.*", "key", F.floor(F.col("which") / 2).cast("int").alias("side"),
        F.get(F.array(*_half_lengths(F.col("words"))), F.col("which")).alias("length"))
    # Few lines are left here. They are written once, with their words, for the steps below.
    near = checkpoint_reliably(found.groupBy(*_POSITION[:2]).agg(
        F.collect_list(F.struct("line", "key", "side", "length")).alias("found")).join(keyed, _POSITION[:2]).select(
        "id", "print", F.explode("found").alias("of"), "lines").select(
        position_of("of.line"), "of.key", "of.side", "of.length", _words(F.get("lines", F.col("of.line"))).alias("words")))
    variants = near.select("at", F.explode(_variants(F.col("words"), F.col("side"), F.col("length"))).alias("v"), "key")
    table = f"{run_dir(documents.sparkSession, 'lines')}/variants"
    variants.select("at", F.xxhash64("key", "v").alias("variant")).write.parquet(table)
    variants = documents.sparkSession.read.parquet(table)
    earliest = variants.groupBy("variant").agg(F.min("at").alias("partner"), F.count("*").alias("n")).where("n > 1")
    pairs = variants.join(earliest, "variant").where(F.col("at") != F.col("partner")).select("at", "partner").distinct()
    texts = near.select("at", "words").dropDuplicates(["at"])
    close = pairs.join(texts, "at").join(texts.select(F.col("at").alias("partner"), F.col("words").alias("others")), "partner").where(
        _one_word_apart(F.col("words"), F.col("others"))).groupBy("at").agg(F.min("partner").alias("partner"))
    # A line equal to a removed one is removed already; its first occurrence is what is judged here.
    return equal.unionByName(close.select("at.*", F.lit(False).alias("equal"), "partner"))


def position_of(line: str) -> Column:
    return F.struct("id", "print", F.col(line).alias("line")).alias("at")


def drop_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All rows and columns of ``documents``, with repeated lines taken out of ``text``.

    Adds ``n_lines``, ``n_equal`` and ``n_near`` in a struct ``line_counts`` (an
    existing column of that name is replaced). Lines are ordered by ``doc_id``, then
    position; null ids come last. Null texts stay null, and rows that repeat both id
    and text are one document: each keeps the lines that the first one keeps.
    """
    removed = repeated_lines(documents, min_words).groupBy("id", "print").agg(
        F.array_sort(F.collect_set("line")).alias("gone"), F.count_if("equal").alias("n_equal"),
        F.count_if(~F.col("equal")).alias("n_near"))
    names = documents.columns
    whole = documents.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), F.coalesce(
        F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("id"), F.xxhash64("text").alias("print"))
    both = whole.join(removed, ["id", "print"], "left").withColumn("lines", F.split("row.text", "\n"))
    edges = F.concat(F.array(F.lit(-1)), "gone", F.array(F.size("lines")))
    kept = F.flatten(F.transform(F.sequence(F.lit(1), F.size("gone") + 1), lambda j: F.slice(
        "lines", F.get(edges, j - 1) + 2, F.get(edges, j) - F.get(edges, j - 1) - 1)))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return both.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in names if c != "line_counts"),
                       F.struct(F.greatest(F.coalesce(F.size("lines"), F.lit(0)), F.lit(0)).alias("n_lines"),
                                count("n_equal"), count("n_near")).alias("line_counts"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has."""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "line_counts.*", "text")
