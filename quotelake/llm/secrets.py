"""Secret scan with corpus-wide ownership frequency.

Patterns find candidates in every text.  A value that turns up with many
owners was copied from some tutorial or test file; one that a single owner
holds looks live.  Counting distinct repositories and owners of every value's
hash over the whole corpus tells the two apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import dealt, read, saved
from quotelake.llm.spans import matches, placed

#: Pattern of each kind and the group that holds the value, with its least length.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANK = {kind: i for i, kind in enumerate([*KINDS, "live"])}


def candidates(text: Column, kind: str) -> Column:
    """Candidates of one kind in a text: ``array<struct<start, rank, end, value>>``."""
    pattern, group, least = KINDS[kind]
    spots = placed(text, matches(text, pattern), pattern)
    rows = F.transform(spots, lambda x: F.struct(
        x["start"].alias("start"), F.lit(RANK[kind]).alias("rank"), x["end"].alias("end"),
        (F.regexp_extract(x["match"], pattern, group) if group else x["match"]).alias("value")))
    return F.filter(rows, lambda x: F.length(x["value"]) >= least)


def scan_secrets(documents: DataFrame, owner: str = "source", repository: str = "doc_id",
                 many_owners: int = 3) -> DataFrame:
    """Find secrets and tell live-looking ones from widely copied examples.

    ``documents`` has ``doc_id``, ``text`` and the columns named by ``owner`` and
    ``repository``.  Returns one row per input row: ``doc_id`` and ``secrets``, an
    ``array<struct<start, rank, end, value, owners, repositories, live>>`` in the
    order of the text.  A value is live unless at least ``many_owners`` owners
    and as many repositories hold it.  A null owner or repository is not
    counted, a null text is empty, and repeated rows each get their result.
    """
    text = F.coalesce("text", F.lit(""))
    per_kind = documents.select("doc_id", F.col(owner).cast("string").alias("owner"),
                                F.col(repository).cast("string").alias("repository"),
                                *[candidates(text, kind).alias(kind) for kind in KINDS])
    found = saved(per_kind.select("doc_id", "owner", "repository", F.expr("uuid()").alias("row"),
                                  F.array_sort(F.concat(*KINDS)).alias("found")), "secrets")
    each = found.select("row", "owner", "repository", F.inline("found")).withColumn("digest", F.sha2("value", 256))

    def holders(column: str) -> DataFrame:
        return (each.where(F.col(column).isNotNull()).select("digest", column).distinct()
                .groupBy("digest").agg(F.count("*").alias(f"n_{column}")))

    known = holders("owner").join(holders("repository"), "digest", "full")
    judged = (each.drop("owner", "repository").join(dealt(known), "digest", "left")
              .withColumn("owners", F.coalesce("n_owner", F.lit(0)))
              .withColumn("repositories", F.coalesce("n_repository", F.lit(0)))
              .withColumn("live", (F.col("owners") < many_owners) | (F.col("repositories") < many_owners)))
    fields = F.struct("start", "rank", "end", "value", "owners", "repositories", "live")
    by_row = judged.groupBy("row").agg(F.array_sort(F.collect_list(fields)).alias("secrets"))
    return (found.select("doc_id", "row").join(by_row, "row", "left")
            .select("doc_id", F.coalesce("secrets", F.array().cast(by_row.schema["secrets"].dataType)).alias("secrets")))


def of_kind(kind: str) -> Callable[[Column], Column]:
    """Tells the spans of one kind."""
    return lambda span: span["rank"] == RANK[kind]


def listed(spans: Column) -> Column:
    """``kind:start:end`` of spans with ``rank``, ``start`` and ``end``, comma-joined."""
    names = F.array(*map(F.lit, RANK))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", names[x["rank"]], x["start"].cast("string"), x["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column, mask: str = "<secret>") -> Column:
    """The text with the values of ``spans``, sorted by start, replaced by ``mask``."""
    def step(done: Column, x: Column) -> Column:
        start = F.greatest(done["at"], x["end"] - F.length(x["value"]))
        more = F.concat(done["out"], F.substring(text, done["at"] + 1, start - done["at"]), F.lit(mask))
        return F.when(x["end"] <= done["at"], done).otherwise(F.struct(x["end"].alias("at"), more.alias("out")))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda x: F.concat(x["out"], F.substring(text, x["at"] + 1, F.length(text))))


def redact_secrets(documents: DataFrame) -> DataFrame:
    """The documents with their live-looking secrets masked, columns unchanged.

    Documents without a candidate are passed through.  The others are matched
    by a digest of their text, so equal texts are scanned and masked alike and
    a missing or repeated ``doc_id`` does no harm.
    """
    suspect = F.coalesce(F.col("text").rlike("|".join(pattern for pattern, _, _ in KINDS.values())), F.lit(False))
    digest = F.sha2("text", 256)
    some = documents.where(suspect)
    found = scan_secrets(some.select(digest.alias("doc_id"), "text", "source", F.col("doc_id").alias("document")),
                         repository="document")
    live = (found.select("doc_id", F.filter("secrets", lambda x: x["live"]).alias("live"))
            .groupBy("doc_id").agg(F.first("live").alias("live")))
    joined = (some.select(F.struct("*").alias("document"), digest.alias("digest"))
              .join(dealt(live), F.col("digest") == F.col("doc_id"), "left"))
    masked = joined.select(F.col("document").withField("text", redacted(F.col("document.text"), F.col("live"))).alias("document"))
    return documents.where(~suspect).union(masked.select("document.*"))


def run_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per kind, spans, and an extra ``live``
    span over each candidate that only few owners hold."""
    found = scan_secrets(read(spark, folder, "documents"))
    live = F.transform(F.filter("secrets", lambda x: x["live"]), lambda x: x.withField("rank", F.lit(RANK["live"])))
    count = [F.size(F.filter("secrets", of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *count, F.sha2(listed(F.col("secrets")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("secrets", live))).alias("spans"))
