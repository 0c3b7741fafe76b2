"""Credentials in texts, and who owns them.

Patterns find values assigned to a secret's name, access key ids and long
hexadecimal strings, and bare tokens that may be a credential without its name.
Each value's hash is counted over the corpus by distinct documents and owners
(sources). A value that many owners show is a widely copied example; one that a
single owner shows looks live. A bare token is reported when it is the value that
an assignment gives elsewhere. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from houselift.llm.tables import stored, table

#: kinds in the order in which they are listed at one place: pattern of a match
ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "reuse": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}",
}
LEAST_VALUE = 8
EXAMPLE_OWNERS = 3


def _matches(text: Column, order: int, pattern: str) -> Column:
    """The matches of a pattern, each with the text since the match before it, which gives the places."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = (lambda m: F.regexp_extract(m, pattern, 2)) if pattern == ASSIGNMENT else (lambda m: m)
    parts = F.arrays_zip(found.alias("match"), F.slice(F.split(text, pattern), 1, F.size(found)).alias("gap"))
    return F.when(text.rlike(pattern), F.transform(parts, lambda x, i: F.struct(
        F.lit(order).alias("kind"), i.alias("nth"), (F.length(x["gap"]) + F.length(x["match"])).cast("bigint").alias("step"),
        F.length(x["match"]).cast("bigint").alias("size"), F.length(value(x["match"])).alias("value_size"),
        F.xxhash64(value(x["match"])).alias("value"))))


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """One row for each row of `docs`: doc_id, the number of findings of each kind, and the findings.

    A finding has kind, start and end (code points, end exclusive), the number of
    distinct repositories and owners that hold its value, and `live`: fewer than
    `example_owners` owners hold it. A null text counts as empty; a null owner is
    one owner. Repeated rows are reported one by one but count as one repository.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    empty = F.array().cast("array<struct<kind:int,nth:int,step:bigint,size:bigint,value_size:int,value:bigint>>")
    matches = [F.coalesce(_matches(F.col("text"), k, p), empty) for k, p in enumerate(KINDS.values())]
    found = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                               F.xxhash64(repository).alias("repository"), text.alias("text"))
                   .select("row", "doc_id", "owner", "repository", F.concat(*matches).alias("found")))

    earlier = Window.partitionBy("row", "kind").orderBy("nth")
    each = found.where(F.size("found") > 0).select("row", "owner", "repository", F.inline("found"))
    placed = (each.withColumn("end", F.sum("step").over(earlier)).withColumn("start", F.col("end") - F.col("size"))
              .where((F.col("kind") != 0) | (F.col("value_size") >= LEAST_VALUE)))
    ownership = (placed.groupBy("value", "owner", "repository").agg((F.min("kind") == 0).alias("assigned"))
                 .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"), F.max("assigned").alias("assigned"))
                 .groupBy("value").agg(F.sum("n").alias("n_repositories"), F.count(F.lit(1)).alias("n_owners"), F.max("assigned").alias("assigned")))
    known = (placed.select("row", "kind", "start", "end", "value").join(ownership, "value")
             .where((F.col("kind") != len(KINDS) - 1) | F.col("assigned")))
    # a bare token that a named finding already covers adds nothing
    last = len(KINDS) - 1
    named = F.col("kind") != last
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    known = (known.withColumn("named_until", F.max(F.when(named, F.col("end"))).over(before))
             .withColumn("named_from", F.min(F.when(named, F.col("start"))).over(after))
             .where(named | (F.coalesce(F.col("named_until") <= F.col("start"), F.lit(True)) & F.coalesce(F.col("named_from") >= F.col("end"), F.lit(True)))))
    names = F.array(*map(F.lit, KINDS))
    spans = known.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "start", "kind", "end", "n_repositories", "n_owners", (F.col("n_owners") < example_owners).alias("live")))).alias("found"))
    listed = F.coalesce("found", F.array().cast(spans.schema["found"].dataType))
    out = found.select("row", "doc_id").join(spans, "row", "left")
    return out.select("doc_id", *[count_of(listed, k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
                      F.transform(listed, lambda x: F.struct(F.get(names, x["kind"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
                                                             x["n_repositories"].alias("n_repositories"), x["n_owners"].alias("n_owners"), x["live"].alias("live"))).alias("findings"))


def count_of(findings: Column, kind: int) -> Column:
    return F.size(F.filter(findings, lambda x: x["kind"] == kind)).cast("bigint")


def spelled(findings: Column) -> Column:
    """kind:start:end of each finding, comma-joined."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials of every document, the digest of the named kinds, and how many look live or copied."""
    found = find_secrets(table(spark, data_dir, "documents"))
    named = F.filter("findings", lambda x: x["kind"] != "reuse")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(spelled(named), 256).alias("base_sha256"), spelled(F.col("findings")).alias("spans"),
                        F.size(F.filter("findings", lambda x: x["live"])).cast("bigint").alias("n_live"),
                        F.size(F.filter("findings", lambda x: ~x["live"])).cast("bigint").alias("n_copied"))
