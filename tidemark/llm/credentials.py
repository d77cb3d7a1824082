"""Credentials in texts, told apart by how many owners share them.

Patterns find candidates.  A string that many owners hold is an example that
was copied around; one that a single owner holds looks live.  The hash of each
candidate is counted over the whole corpus by distinct repositories and owners.
Assignments, access keys and hex strings are always reported.  Other long
strings of mixed letters and digits (``opaque``) are reported only if a single
owner holds them.

Everything is built from DataFrame functions: a pattern's matches are marked in
the text, the text is split at the marks, and running sums of the lengths of
the parts give the positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus
from tidemark.session import shared_dir

CUT, INNER, OTHER = "\x01", "\x02", "\x03"
ASSIGN = (
    r"((?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?)"
    r"([A-Za-z0-9+/_.=-]+)"
)
#: Kinds in order: name, pattern of what comes before the secret and of the secret, least length of the secret.
KINDS = [
    ("assign", ASSIGN, 6),
    ("access", r"()(AKIA[A-Z0-9]{16,}+)", 20),
    ("hex", r"()([0-9a-f]{24,}+)", 24),
    ("opaque", r"()((?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+)", 32),
]
OPAQUE = 3


def _parts(text: Column, pattern: str) -> Column:
    """The text cut around every match; each second part is a match, with a mark before its secret."""
    return F.split(F.regexp_replace(text, F.lit(pattern), F.lit(f"{CUT}$1{INNER}$2{CUT}")), CUT)


def find_credentials(docs: DataFrame, owner: Column, repository: Column) -> tuple[DataFrame, DataFrame]:
    """All rows of ``docs`` as ``row, doc_id``, and the credentials found in them.

    Credentials have ``row, kind`` (number in ``KINDS``), ``start, end`` (code
    points, end exclusive), ``secret`` (a hash), ``n_repositories, n_owners``.
    A missing text has none; a missing owner counts as one owner.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    marked = text.contains(CUT) | text.contains(INNER)
    text = F.when(marked, F.translate(text, CUT + INNER, OTHER + OTHER)).otherwise(text)
    kinds = [F.struct(F.lit(n).alias("kind"), _parts(F.col("text"), pattern).alias("parts")) for n, (_, pattern, _) in enumerate(KINDS)]
    value = F.substring_index("part", INNER, -1)
    match = F.col("k") % 2 == 1
    long_enough = F.char_length(value) >= F.element_at(F.array(*[F.lit(n) for _, _, n in KINDS]), F.col("kind") + 1)
    mixed = value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
    parts = (
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
            F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
            text.alias("text"),
        )
        .select("row", "doc_id", "owner", "repository", F.explode(F.array(*kinds)).alias("of"))
        .where((F.col("of.kind") == 0) | (F.size("of.parts") > 1))  # one part of each row stays
        .select("row", "doc_id", "owner", "repository", "of.kind", F.posexplode("of.parts").alias("k", "part"))
        .select(
            "row",
            "doc_id",
            "owner",
            "repository",
            "kind",
            "k",
            (F.char_length("part") - F.when(match, 1).otherwise(0)).cast("long").alias("length"),
            F.when(match & long_enough & ((F.col("kind") != OPAQUE) | mixed), F.xxhash64(value)).alias("secret"),
        )
        .checkpoint()
    )
    rows = parts.where("kind = 0 AND k = 0").select("row", "doc_id")
    before = Window.partitionBy("row", "kind").orderBy("k")
    found = (
        parts.withColumn("end", F.sum("length").over(before))
        .where("secret IS NOT NULL")
        .select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end", "secret")
    )
    holders = parts.where("secret IS NOT NULL").select("secret", "owner", "repository").distinct()
    by_owner = holders.groupBy("secret", "owner").agg(F.count("*").alias("n"))
    spread = by_owner.groupBy("secret").agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners"))
    return rows, found.join(spread, "secret")


def _count(which: Column) -> Column:
    return F.count(F.when(which, 1))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: x["span"]), ",")


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of every stored document, with counts of live-looking and of shared ones.

    The source of a document is its owner, the source's documents in one language a repository.
    """
    docs = read_corpus(spark, folder)
    rows, found = find_credentials(docs, F.col("source"), F.concat_ws("/", "source", "lang"))
    name = F.element_at(F.array(*[F.lit(n) for n, _, _ in KINDS]), F.col("kind") + 1)
    reported = found.where((F.col("kind") != OPAQUE) | (F.col("n_owners") == 1))
    span = F.struct("start", "kind", F.concat_ws(":", name, "start", "end").alias("span"))
    of_row = reported.groupBy("row").agg(
        *[_count(F.col("kind") == n).alias(f"n_{KINDS[n][0]}") for n in range(OPAQUE)],
        F.array_sort(F.collect_list(span)).alias("all"),
        _count(F.col("n_owners") == 1).alias("n_live"),
        _count(F.col("n_owners") > 1).alias("n_shared"),
    )
    base = F.filter("all", lambda x: x["kind"] < OPAQUE)
    none = F.lit(0).cast("long")
    return rows.join(of_row, "row", "left").select(
        "doc_id",
        *[F.coalesce(f"n_{KINDS[n][0]}", none).alias(f"n_{KINDS[n][0]}") for n in range(OPAQUE)],
        F.sha2(F.coalesce(_joined(base), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(_joined(F.col("all")), F.lit("")).alias("spans"),
        F.coalesce("n_live", none).alias("n_live"),
        F.coalesce("n_shared", none).alias("n_shared"),
    )
