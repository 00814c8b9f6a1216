"""Credentials in texts, told from examples by who else has them.

Patterns find candidates in every text.  Their hashes are then counted over
the whole corpus by distinct repositories and owners: a value that many owners
have, or very many repositories of one, is a copied example; one that stays with
few looks live.  All of it runs
as built-in column expressions and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.spans import of, written
from folio.sources.tables import read_table
from folio.sources.workdir import run_dir, stored

_NAMED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Kind: (pattern, group with the value, least length of the value); in the order in which spans with one start are listed.
PATTERNS = {
    "assign": (_NAMED, 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "random": (r"(?<![A-Za-z0-9_-])(?=[a-z_-]*[A-Z0-9])(?=[A-Z0-9_-]*[a-z])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{24,}", 0, 24),
}
#: Kinds that are reported whoever has them; the others only if they look live.
ALWAYS = ("assign", "access", "hex")

_SPANS = "array<struct<start:int,end:int,order:int,value:bigint>>"


def matches(text: Column, kind: str) -> Column:
    """All matches of one kind as (start, end, order of the kind, hash of the
    value), positions in code points.  Splitting at the pattern gives what
    stands between the matches, so that lengths add up to positions."""
    pattern, group, least = PATTERNS[kind]
    order = list(PATTERNS).index(kind)
    whole, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), values.alias("value"))

    def step(done: Column, p: Column) -> Column:
        start = done["at"] + F.length(p["gap"])
        end = start + F.coalesce(F.length(p["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(order).alias("order"), F.xxhash64(p["value"]).alias("value"))
        new = F.when(F.length(p["value"]) >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), new.alias("spans"))

    none = F.array().cast(_SPANS)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def find_secrets(
    df: DataFrame, work: str, text_col: str = "text", keep: list[str] | None = None,
    repository_col: str = "doc_id", owner_col: str = "source", max_owners: int = 2, max_repositories: int = 50,
) -> DataFrame:
    """Columns ``keep`` (all but the text by default) with ``secrets``: structs
    (start, end, kind, owners, repositories, live) sorted by start, then kind.

    A value is ``live`` if at most ``max_owners`` owners and ``max_repositories``
    repositories have it.  Kinds in :data:`ALWAYS` are reported in any case; other
    random-looking strings only if they are live.  NULL repositories
    or owners count as one each.  NULL and empty texts have no secrets; repeated
    rows are each searched; an empty table gives an empty result.  ``work`` is a
    new folder for the tables between.
    """
    keep = [c for c in df.columns if c != text_col] if keep is None else keep
    keep = [c for c in keep if c != "secrets"]
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    by = [F.col(f"`{c}`").cast("string").alias(n) for n, c in (("owner", owner_col), ("repository", repository_col))]
    rows = stored(
        df.select(
            F.struct(F.lit(None).cast("int").alias("_"), *[F.col(f"`{c}`") for c in keep]).alias("kept"),
            F.struct(*by).alias("by"),
            F.concat(*[matches(text, kind) for kind in PATTERNS]).alias("found"),
            F.monotonically_increasing_id().alias("row"),
        ),
        work + "/candidates",
    )
    uses = rows.select("row", "by.*", F.explode("found").alias("s")).withColumn("value", F.col("s.value"))
    by_owner = uses.select("value", "owner", "repository").distinct().groupBy("value", "owner").count()
    spread = by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    live = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    spread = stored(spread.withColumn("live", live), work + "/spread")
    kinds = F.array(*map(F.lit, PATTERNS))
    reported = uses.join(spread, "value").where((F.col("s.order") < len(ALWAYS)) | F.col("live")).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("s.start", "s.order", "s.end", "owners", "repositories", "live"))).alias("all")
    )
    secrets = F.transform(
        F.coalesce("all", F.array()),
        lambda s: F.struct(s["start"], s["end"], kinds[s["order"]].alias("kind"), s["owners"], s["repositories"], s["live"]),
    )
    return rows.join(reported, "row", "left").select(*[F.col("kept")[c].alias(c) for c in keep], secrets.alias("secrets"))


def masked(df: DataFrame, work: str, text_col: str = "text", mask: str = "[secret]", **options) -> DataFrame:
    """``df`` with every reported secret in its texts replaced by ``mask``;
    all rows, columns and other texts stay as they are."""
    # the row travels as one column, so that none of its names can clash with those of the search
    repository, owner = options.pop("repository_col", "doc_id"), options.pop("owner_col", "source")
    rows = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("whole"),
        *[F.col(f"`{c}`").alias(n) for n, c in (("text", text_col), ("doc_id", repository), ("source", owner))],
    )
    found = find_secrets(rows, work, "text", ["whole"], **options).withColumn("text", F.col("whole")[text_col])

    def step(done: Column, s: Column) -> Column:
        gap = F.substring("text", done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        new = F.when(s["start"] >= done["at"], F.concat(done["text"], gap, F.lit(mask))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), new.alias("text"))

    rest = F.aggregate(
        "secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
        lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.length("text"))),
    )
    text = F.when(F.size("secrets") > 0, rest).otherwise(F.col("text")).alias(text_col)
    return found.select(*[text if c == text_col else F.col("whole")[c].alias(c) for c in df.columns])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document.  Each source is
    an owner and each document a repository."""
    found = find_secrets(read_table(spark, tables_dir, "documents"), run_dir(spark, "document_secrets"), keep=["doc_id"])

    return found.select(
        "doc_id",
        *[F.size(of("secrets", k)).cast("long").alias(f"n_{k}") for k in ALWAYS],
        F.sha2(written(of("secrets", *ALWAYS)), 256).alias("base_sha256"),
        written("secrets").alias("spans"),
    )
