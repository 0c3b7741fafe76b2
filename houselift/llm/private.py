"""Personal data in texts: identifiers by pattern, and terms that give an identifier away.

Email addresses, IP addresses, card and phone numbers are found by pattern. Terms are the
words beside them that are written like a name or a code: with a capital letter, a digit, or in
a script without small letters. The documents that hold an identifier and a term are counted over
the corpus: a term whose presence gives away most of the information in an identifier (their pointwise
mutual information over the identifier's own information) discloses it. Such terms are
generalised wherever they occur, or removed where they give away nearly everything.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from houselift.llm.tables import stored, table, text_fingerprint, unused
from houselift.llm.words import LETTERS, Texts, blocks, mix

#: kinds in the order in which they are listed at one place
KINDS = ("email", "ip", "card", "phone", "term")
UNSEEN = 0.5  # documents in which an identifier is taken to occur without the term, besides those counted
GENERALISE, REMOVE = 0.65, 0.9  # an identifier of one document is disclosed only by what no other document holds
SLICE = 4_000_000  # terms that are sought in one pass over the texts: 32 MB
SPAN = "struct<kind: int, start: bigint, end: bigint>"

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LUHN = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each looks back from its @ no further than the one before, so time is linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            yield start, m.end()
            done = m.end()
        else:
            done = at + 1
        at = text.find("@", done)


def _is_card(digits: str) -> bool:
    if not 14 <= len(digits) <= 19:
        return False
    return (sum(map(int, digits[-1::-2])) + sum(_LUHN[int(d)] for d in digits[-2::-2])) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """start, kind and end (code points, end exclusive) of each identifier of a text, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if m.end() - m.start() >= 14 and _is_card(m[0].replace(" ", "").replace("-", ""))]
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def _words(text: str, found: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the identifiers, and hash, start and end of each word outside them."""
    t = Texts(pa.array([text]), LETTERS)
    words, starts, ends = t.word_hashes(folded=True), t.characters(t.starts), t.characters(t.ends)
    free = np.ones(len(words), bool)
    entities = []
    for start, _, end in found:
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(starts, end)
        free[a:b] = False
        entities.append(np.bitwise_xor.reduce(mix(words[a:b] + np.arange(b - a, dtype=np.uint64))))
    return np.array(entities, np.uint64), words[free], starts[free], ends[free]


OCCURRENCE = "array<struct<term: bigint, start: bigint, end: bigint>>"


def _identified(docs: DataFrame) -> DataFrame:
    """The identifiers of each row; for rows that have any, also the different identifiers as hashes, and each place of a term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            spans, entities, terms = [], [], []
            for text in batch.column("text").to_pylist():
                found = identifiers(text) if text else []
                spans.append([{"kind": k, "start": a, "end": b} for a, k, b in found])
                held, places = np.zeros(0, np.uint64), []
                if found:
                    held, words, starts, ends = _words(text, found)
                    named = np.array([not (w.isalpha() and w.islower()) for w in map(text.__getitem__, map(slice, starts.tolist(), ends.tolist()))], bool)
                    chosen = np.isin(words, words[named])
                    places = [{"term": t, "start": a, "end": b} for t, a, b in zip(*(x[chosen].astype(np.int64).tolist() for x in (words.view(np.int64), starts, ends)))]
                entities.append(np.unique(held).view(np.int64))
                terms.append(places)
            columns = [batch.column(c) for c in ("row", "doc_id", "fingerprint")]
            kinds = [pa.list_(pa.struct([(c, pa.int32() if c == "kind" else pa.int64()) for c in names])) for names in (("kind", "start", "end"), ("term", "start", "end"))]
            yield pa.record_batch([*columns, pa.array(spans, kinds[0]), pa.array(entities, pa.list_(pa.int64())), pa.array(terms, kinds[1])],
                                  ["row", "doc_id", "fingerprint", "spans", "entities", "terms"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), text_fingerprint(docs).alias("fingerprint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, f"row bigint, doc_id bigint, fingerprint bigint, spans array<{SPAN}>, entities array<bigint>, terms {OCCURRENCE}")


def _document_counts(docs: DataFrame) -> DataFrame:
    """term and n, the number of documents that hold it; a term has a row for each task's share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def out() -> pa.RecordBatch:
            return pa.record_batch({"term": terms.view(np.int64), "n": counts})

        for batch in blocks(batches):
            t = Texts(batch.column("text"), LETTERS)
            words = t.word_hashes(folded=True)
            _, first = np.unique(mix(words + t.row_of_word().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
            merged, which = np.unique(np.concatenate([terms, words[first]]), return_inverse=True)
            counts = np.bincount(which, np.concatenate([counts, np.ones(len(first))]), len(merged)).astype(np.int64)
            terms = merged
            if len(terms) > 3_000_000:
                yield out()
                terms, counts = terms[:0], counts[:0]
        yield out()

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "term bigint, n bigint")


def disclosing_terms(found: DataFrame, docs: DataFrame) -> DataFrame:
    """term, disclosure and elsewhere: the largest share (0 to 1) of an identifier's information that the term gives.

    The share counts as far as the identifier's documents hold the term; UNSEEN keeps a
    term that met a rare identifier once from counting as certain. Copies of a document
    with identifiers count once. A term is `elsewhere` too if documents without its identifiers may hold it.
    Without identifiers there are no terms.
    """
    holding = found.where(F.size("entities") > 0)
    texts = stored(holding.select("fingerprint", "entities", F.array_distinct("terms.term").alias("terms")).dropDuplicates(["fingerprint"]))
    n = F.lit(float(max(found.count() - holding.count() + texts.count(), 2)))
    terms = texts.select("fingerprint", F.explode("terms").alias("term"))
    known = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_known"))
    # documents that hold a term: all, less the further copies of those with identifiers
    repeated = holding.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    surplus = texts.join(repeated, "fingerprint").select(F.explode("terms").alias("term"), (1 - F.col("copies")).alias("n"))
    # identifiers that the same documents hold are alike to every term
    held = stored(texts.select("fingerprint", F.explode("entities").alias("entity")))
    alike = stored(held.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"), F.bit_xor(F.xxhash64("fingerprint")).alias("alike")))
    present = held.join(alike, "entity").select("fingerprint", "alike", "n_entity").distinct()
    information = F.log(F.greatest(n / F.col("n_entity"), F.lit(1.0001)))
    enough = F.log(n / F.col("n_term")) >= GENERALISE * information - 1e-9
    # a term too common to disclose even the most frequent identifier is left out before it meets any
    most = alike.agg(F.coalesce(F.max("n_entity"), F.lit(1)).alias("n_entity")).first()[0]
    frequency = stored(_document_counts(docs).join(known.select("term"), "term", "left_semi").unionByName(surplus)
                       .groupBy("term").agg(F.sum("n").alias("n_term")).withColumn("n_entity", F.lit(most)).where(enough).drop("n_entity"))
    met = (terms.join(frequency, "term").join(present, "fingerprint").where(enough)
           .groupBy("alike", "n_entity", "term", "n_term").agg(F.count(F.lit(1)).alias("n_both")))
    share = F.least(F.log(F.col("n_both") * n / (F.col("n_entity") * F.greatest("n_term", "n_both"))) / information, F.lit(1.0))
    return (met.withColumn("disclosure", share * F.col("n_both") / (F.col("n_entity") + UNSEEN)).where(F.col("disclosure") >= GENERALISE)
            .groupBy("term").agg(F.max("disclosure").alias("disclosure"), F.max("n_term").alias("n_term"))
            .join(known, "term").select("term", "disclosure", (F.col("n_term") > F.col("n_known")).alias("elsewhere")))


def _occurrences(docs: DataFrame, terms: DataFrame, most: int = SLICE) -> DataFrame | None:
    """fingerprint, term, start and end of each place outside identifiers where one of the terms stands.

    The terms are sought in slices of about `most`, each in a pass of its own over the texts, so what a task
    holds doesn't grow with them. None without terms.
    """
    def seek(sought: np.ndarray) -> DataFrame:
        def among(words: np.ndarray) -> np.ndarray:
            return sought[np.minimum(np.searchsorted(sought, words), len(sought) - 1)] == words

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches):
                t = Texts(batch.column("text"), LETTERS)
                for row in np.unique(t.row_of_word()[among(t.word_hashes(folded=True))]).tolist():
                    text = batch.column("text")[row].as_py()
                    _, words, starts, ends = _words(text, identifiers(text))
                    hit = among(words)
                    yield pa.record_batch({"fingerprint": pa.array(np.full(hit.sum(), batch.column("fingerprint")[row].as_py(), np.int64)),
                                           "term": words[hit].view(np.int64), "start": starts[hit].astype(np.int64), "end": ends[hit].astype(np.int64)})

        return docs.select(text_fingerprint(docs).alias("fingerprint"), F.col("text").cast("string")).mapInArrow(run, "fingerprint bigint, term bigint, start bigint, end bigint")

    slices = -(-terms.count() // most)
    parts = [terms.where(F.pmod("term", F.lit(slices)) == k).select("term").toArrow().column(0).to_numpy().view(np.uint64) for k in range(slices)]
    return reduce(DataFrame.unionByName, [seek(np.sort(p)) for p in parts if len(p)]) if slices else None


def find_private(docs: DataFrame) -> DataFrame:
    """One row for each row of `docs`: doc_id, fingerprint and findings (kind, start, end, disclosure).

    Identifiers have disclosure 1. Places are code points, the end exclusive. A null
    or empty text has no findings; repeated rows are reported one by one. An empty table gives no rows.
    """
    found = stored(_identified(docs))
    disclosing = stored(disclosing_terms(found, docs))
    places = found.where(F.size("terms") > 0).dropDuplicates(["fingerprint"]).select("fingerprint", F.inline("terms"))
    others = _occurrences(docs, disclosing.where("elsewhere"))
    marked = stored((places if others is None else places.unionByName(others)).join(disclosing, "term")
                    .groupBy("fingerprint", "start", "end").agg(F.max("disclosure").alias("disclosure"))
                    .groupBy("fingerprint").agg(F.collect_list(F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end", "disclosure")).alias("more")))
    base = F.transform("spans", lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"), F.lit(1.0).alias("disclosure")))
    return (found.select("doc_id", "fingerprint", base.alias("base")).join(marked, "fingerprint", "left")
            .select("doc_id", "fingerprint", F.array_sort(F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more"))).alias("findings")))


def _replaced(text: str | None, findings: list | None) -> str | None:
    if not text or not findings:
        return text
    out, at = [], 0
    for x in sorted(findings, key=lambda x: (x["start"], -x["end"])):
        if x["start"] < at:
            at = max(at, x["end"])
            continue
        out.append(text[at:x["start"]])
        if x["kind"] != KINDS.index("term"):
            out.append(f"<{KINDS[x['kind']]}>")
        elif x["disclosure"] < REMOVE:
            out.append("<number>" if text[x["start"]:x["end"]].isdigit() else "<word>")
        at = x["end"]
    return "".join(out) + text[at:]


def sanitised(docs: DataFrame) -> DataFrame:
    """The documents with identifiers replaced by their kind, and disclosing terms generalised or removed.

    All rows and columns stay, repeated rows too. Null and empty texts, and texts without findings, are unchanged.
    """
    own, name, text_print, found = unused(docs, "own", "id", "print", "findings")
    findings = find_private(docs).where(F.size("findings") > 0).dropDuplicates(["doc_id", "fingerprint"]).toDF(name, text_print, found)
    joined = docs.withColumn(own, text_fingerprint(docs)).join(findings, F.col("doc_id").eqNullSafe(F.col(name)) & (F.col(own) == F.col(text_print)), "left")
    return joined.withColumn("text", F.udf(_replaced, "string")("text", found)).select(*docs.columns)


def spelled(findings: Column) -> Column:
    """kind:start:end of each finding, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def count_of(findings: Column, kind: int) -> Column:
    return F.size(F.filter(findings, lambda x: x["kind"] == kind)).cast("bigint")


def document_private(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers and disclosing terms of every document, and the digest of the identifiers."""
    found = find_private(table(spark, data_dir, "documents"))
    n = [count_of(F.col("findings"), k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    base = F.filter("findings", lambda x: x["kind"] < KINDS.index("term"))
    return found.select("doc_id", *n[:-1], F.sha2(spelled(base), 256).alias("base_sha256"), spelled(F.col("findings")).alias("spans"), n[-1],
                        F.size("findings").cast("bigint").alias("n_private"))
