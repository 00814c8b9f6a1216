"""Document fingerprints that tell which paragraphs two versions differ in.

A text is cut into paragraphs, each named by a 64-bit digest.  An invertible
Bloom lookup sketch adds every digest to a few of its cells, which keep a count
and an exclusive or.  Subtracting the sketches of two texts leaves only the
paragraphs that one of them lacks.  A cell with a single one gives its digest
back, which is then taken out of its other cells, and so on until all are empty.
All of it runs as built-in column expressions and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.sources.tables import read_table
from folio.sources.workdir import run_dir, stored

#: A paragraph ends at a line break, or at the end of a sentence once it has 40 characters.
PARAGRAPH = r"[^\n]{40,}?[.!?](?=\s)|[^\n]+"
#: A sketch has this many equal ranges of cells, and each digest one cell in every range.
RANGES = 3
#: Cells per range: of a fingerprint, then of the larger sketches tried when one is too small.
#: They share no divisor, so digests that have all cells of one sketch in common are parted by the next.
SIZES = (6, 25, 97, 389)
#: Rounds of peeling before a sketch counts as too small.
ROUNDS = 6


def digests(text: Column) -> Column:
    """The distinct digests of the paragraphs of ``text``."""
    parts = F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(F.trim(p))))


def _place(digest: Column, range_: Column, size: int) -> Column:
    """The cell of ``digest`` in a range, from 20 bits of its own."""
    return F.call_function("shiftrightunsigned", digest, range_ * 20).bitwiseAND(F.lit(0xFFFFF)) % size


def _check(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 48).cast("int")


def _cell(n: Column, digest: Column, check: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), digest.cast("long").alias("digest"), check.cast("int").alias("check"))


def _less(cell: Column, n: Column, digest: Column, check: Column) -> Column:
    """``cell`` without what the other three hold; counts are kept from -128 to 127."""
    left = (cell["n"] - n + 128).bitwiseAND(F.lit(255)) - 128
    return _cell(left, cell["digest"].bitwiseXOR(digest), cell["check"].bitwiseXOR(check))


def sketch(keys: Column, size: int = SIZES[0]) -> Column:
    """The cells of ``keys`` (:func:`digests`), an array for each range."""

    def cell(range_: Column, place: Column) -> Column:
        own = F.filter(keys, lambda k: _place(k, range_, size) == place)
        return F.aggregate(own, _cell(*[F.lit(0)] * 3), lambda c, k: _less(c, F.lit(-1), k, _check(k)))

    places = F.sequence(F.lit(0), F.lit(size - 1))
    return F.transform(F.sequence(F.lit(0), F.lit(RANGES - 1)), lambda r: F.transform(places, lambda at: cell(r, at)))


def fingerprint(keys: Column) -> Column:
    """The smallest :func:`sketch` of ``keys`` as text: 11 bytes a cell, in base 64."""

    def written(c: Column) -> Column:
        parts = zip((c["n"].bitwiseAND(F.lit(255)), c["digest"], c["check"]), (2, 16, 4))
        return F.concat(*[F.lpad(F.hex(x), digits, "0") for x, digits in parts])

    cells = F.unhex(F.array_join(F.transform(F.flatten(sketch(keys)), written), ""))
    return F.translate(F.base64(cells), "\r\n", "")  # it comes in lines


def from_fingerprint(text: Column) -> Column:
    """The sketch that :func:`fingerprint` wrote."""
    digits = F.hex(F.unbase64(text))

    def cell(range_: Column, place: Column) -> Column:
        at = (range_ * SIZES[0] + place) * 22 + 1
        parts = [F.conv(F.substring(digits, at + start, F.lit(n)), 16, -10) for start, n in ((0, 2), (2, 16), (18, 4))]
        return _cell(*[x.cast("long") for x in parts])

    places = F.sequence(F.lit(0), F.lit(SIZES[0] - 1))
    return F.transform(F.sequence(F.lit(0), F.lit(RANGES - 1)), lambda r: F.transform(places, lambda at: cell(r, at)))


def peeled(a: Column, b: Column, size: int = SIZES[0]) -> Column:
    """The digests ``only_a`` and ``only_b`` that one of two sketches has and the
    other lacks; NULL if they are too many for sketches of this ``size``."""
    ranges = F.zip_with(a, b, lambda x, y: F.zip_with(x, y, lambda c, d: _less(c, d["n"], d["digest"], d["check"])))
    none = F.array().cast("array<struct<n:int,digest:bigint>>")

    def taken_out(cells: Column, single: Column) -> Column:
        def cell(c: Column, range_: Column, place: Column) -> Column:
            own = F.filter(single, lambda d: _place(d["digest"], range_, size) == place)
            return F.aggregate(own, c, lambda c, d: _less(c, d["n"], d["digest"], _check(d["digest"])))

        return F.transform(cells, lambda row, r: F.transform(row, lambda c, at: cell(c, r, at)))

    def peel(state: Column, _: Column) -> Column:
        alone = F.filter(F.flatten(state["cells"]), lambda c: (F.abs(c["n"]) == 1) & (_check(c["digest"]) == c["check"]))
        single = F.array_distinct(F.transform(alone, lambda c: F.struct(c["n"].alias("n"), c["digest"].alias("digest"))))
        # an array of one names the digests, so that they are found once a round
        after = F.transform(
            F.array(single),
            lambda s: F.when(F.size(s) == 0, state).otherwise(
                F.struct(taken_out(state["cells"], s).alias("cells"), F.concat(state["found"], s).alias("found"))
            ),
        )
        return after[0]

    def result(state: Column) -> Column:
        over = F.exists(F.flatten(state["cells"]), lambda c: (c["n"] != 0) | (c["digest"] != 0) | (c["check"] != 0))
        sides = [F.transform(F.filter(state["found"], lambda d: d["n"] == n), lambda d: d["digest"]) for n in (1, -1)]
        # a cell that only seemed to hold one digest is mended by finding the same digest again
        twice = F.size(F.array_distinct(F.transform(state["found"], lambda d: d["digest"]))) < F.size(state["found"])
        return F.when(~over & ~twice, F.struct(sides[0].alias("only_a"), sides[1].alias("only_b")))

    start = F.struct(ranges.alias("cells"), none.alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, peel, result)


def differences(pairs: DataFrame, keys: list[str], per_sketch: int = 6) -> DataFrame:
    """The digests that only one side of each row of ``pairs`` (unique ``keys`` and
    the digest arrays ``a`` and ``b``) has: one row per digest, with ``in_a``.

    Sketches as small as a fingerprint are subtracted and peeled first.  Where
    they don't suffice, both sides are dealt by digest into parts of about
    ``per_sketch``, and each part has sketches of its own, again larger ones if it
    must.  So the work grows with the number of digests, however long a text is.
    If ``pairs`` are partitioned by one of the keys, no row moves.
    """

    def marked(digests: Column, in_a: bool, part: Callable[[Column], Column]) -> Column:
        return F.transform(digests, lambda k: F.struct(part(k).cast("long").alias("part"), k.alias("digest"), F.lit(in_a).alias("in_a")))

    few = pairs.withColumn("few", peeled(sketch(F.col("a")), sketch(F.col("b"))))
    parts = F.ceil((F.size("a") + F.size("b")) / per_sketch)
    done = [marked(F.col(f"few.only_{c}"), c == "a", lambda k: F.lit(-1)) for c in "ab"]
    dealt = [marked(F.col(c), c == "a", lambda k: F.pmod(F.xxhash64(k), parts)) for c in "ab"]
    rows = few.select(*keys, F.inline(F.when(F.col("few").isNotNull(), F.concat(*done)).otherwise(F.concat(*dealt))))
    sides = [F.collect_list(F.when(F.col("in_a") == (c == "a"), F.col("digest"))).alias(c) for c in "ab"]
    rows = rows.groupBy(*keys, "part").agg(*sides)
    tries = [peeled(sketch(F.col("a"), size), sketch(F.col("b"), size), size) for size in SIZES]
    known = F.struct(F.col("a").alias("only_a"), F.col("b").alias("only_b"))
    failed = F.raise_error(F.lit("digests can't be told apart")).cast("struct<only_a:array<bigint>,only_b:array<bigint>>")
    found = rows.select(*keys, F.when(F.col("part") == -1, known).otherwise(F.coalesce(*tries, failed)).alias("found"))
    both = [F.transform(f"found.only_{c}", lambda k: F.struct(k.alias("digest"), F.lit(c == "a").alias("in_a"))) for c in "ab"]
    return found.select(*keys, F.inline(F.concat(*both)))


def likeness(a: Column, b: Column, differ: Column) -> Column:
    """Shared digests over all digests of two texts with ``a`` and ``b`` of
    them; 1 if neither has any."""
    return F.when(a + b == 0, 1.0).otherwise((a + b - differ) / (a + b + differ))


def followers(df: DataFrame, id_col: str, work: str) -> DataFrame:
    """(``id_col``, ``next_id``, ``n_chars``): the next larger id of each row,
    for the largest the smallest.  Ids are sorted in ranges, and only the first
    id of each range is looked at across ranges."""
    ranges = stored(
        df.select(id_col, F.length("text").alias("n_chars")).repartitionByRange(id_col).withColumn("part", F.spark_partition_id()),
        work + "/ranges",
    )
    firsts = ranges.groupBy("part").agg(F.min(id_col).alias("first"))
    order = Window.orderBy("part")
    after = firsts.select("part", F.coalesce(F.lead("first").over(order), F.min("first").over(Window.partitionBy())).alias("after"))
    following = F.lead(id_col).over(Window.partitionBy("part").orderBy(id_col))
    joined = ranges.withColumn("_next", following).join(F.broadcast(after), "part")  # a row per range
    return joined.select(id_col, F.coalesce("_next", "after").alias("next_id"), "n_chars")


def edited_versions(df: DataFrame, work: str, id_col: str = "doc_id") -> DataFrame:
    """Every row's id and text with ``edited``, in which the last half of the
    characters is replaced by the first as many of the next row's text, and
    the ``next_digests`` of that text.  Ids must be unique and not NULL."""
    order = stored(followers(df, id_col, work), work + "/order")
    before = order.select(F.col("next_id").alias(id_col), F.col(id_col).alias("_for"), F.floor(F.col("n_chars") / 2).alias("half"))
    heads = df.join(before, id_col).select(
        F.col("_for").alias(id_col), F.expr("left(text, int(half))").alias("head"), digests(F.col("text")).alias("next_digests")
    )
    n = F.length("text")
    kept = F.expr("left(text, int(length(text) - floor(length(text) / 2)))")
    return df.join(heads, id_col).select(id_col, "text", n.cast("long").alias("n_chars"), F.concat(kept, "head").alias("edited"), "next_digests")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, with
    their likeness and that to the next document, to judge how well versions
    can be told from other texts.  NULL counts as an empty text, which has no
    paragraphs; a lone document is its own next one."""
    work = run_dir(spark, "document_fingerprints")
    texts = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    versions = edited_versions(texts, work)
    made = stored(
        versions.select(
            "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
            digests(F.col("text")).alias("own"), digests(F.col("edited")).alias("changed"), "next_digests",
        ).withColumns({"fingerprint": fingerprint(F.col("own")), "edited_fingerprint": fingerprint(F.col("changed"))}),
        work + "/versions",
    )
    sides = {"edited": "changed", "next": "next_digests"}
    both = F.array(*[F.struct(F.lit(n).alias("with"), F.col("own").alias("a"), F.col(c).alias("b")) for n, c in enumerate(sides.values())])
    # sketches take up more memory than their digests: smaller partitions keep them off the disk
    parts = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = made.select("doc_id", "own", *sides.values()).repartition(parts, "doc_id")
    pairs = dealt.select("doc_id", F.explode(both).alias("p"))
    differ = differences(pairs.select("doc_id", "p.*"), ["doc_id", "with"])
    near = differ.groupBy("doc_id").agg(*[F.count_if(F.col("with") == n).alias(k) for n, k in enumerate(sides)])
    return made.join(near, "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        *[likeness(F.size("own"), F.size(c), F.coalesce(k, F.lit(0))).alias(f"near_{k}") for k, c in sides.items()],
    )
