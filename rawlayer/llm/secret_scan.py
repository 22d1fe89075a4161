"""Credentials in documents, found by regular expressions through a trigram index.

Every match of a rule such as ``AKIA[A-Z0-9]{14,}`` holds the trigrams ``aki``
and ``kia``.  The trigrams that a pattern can't match without are derived from
the pattern itself, as a Boolean query.  An inverted index lists the documents
of each such trigram; intersecting and joining its postings leaves the few
documents whose whole texts the pattern then reads.  A pattern without such
trigrams, like ``[0-9a-f]{16,}``, reads every document.

All work on documents is done by built-in functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawlayer.llm.keys import keyed, real_id
from rawlayer.session import new_work_dir

MOST_STRINGS = 64  # a query is cut short, never wrong, beyond so many alternatives


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern`` finds it, in the syntax that Python and Java
    share, and its ``group`` must have ``least`` characters.  Matches are taken
    from the left and don't overlap; one that is too short is dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


GENERAL_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Formats that issuers of credentials have published.
ISSUER_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_login", r"://[A-Za-z0-9._~-]+:[^\s/@]+@"),
)
RULES = GENERAL_RULES + ISSUER_RULES

# A query is a set of clauses: a match holds all trigrams of at least one of them.
Query = frozenset[frozenset[str]]
ANY: Query = frozenset([frozenset()])


def _least(clauses) -> Query:
    """Without clauses that ask for more than another one does."""
    return frozenset(c for c in clauses if not any(other < c for other in clauses))


def _both(a: Query, b: Query) -> Query:
    if len(a) * len(b) > MOST_STRINGS:
        return min(a, b, key=len)
    return _least({x | y for x, y in product(a, b)})


def _holding(strings: set[str]) -> Query:
    return _least({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings})


def _exact(kind: str, value) -> set[str] | None:
    """All strings that a part of a pattern matches, in lower case, if they are few."""
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "AT":
        return {""}
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind == "SUBPATTERN":
        return _exact_all(value[-1])
    if kind == "BRANCH":
        found = [_exact_all(x) for x in value[1]]
        return None if None in found else set().union(*found)
    if kind.endswith("_REPEAT") and value[1] <= 4:
        once = _exact_all(value[2])
        if once is not None and len(once) ** value[1] <= MOST_STRINGS:
            return {"".join(p) for n in range(value[0], value[1] + 1) for p in product(once, repeat=n)}
    return None


def _exact_all(parts) -> set[str] | None:
    strings = {""}
    for kind, value in parts:
        more = _exact(str(kind), value)
        if more is None or len(strings) * len(more) > MOST_STRINGS:
            return None
        strings = {a + b for a, b in product(strings, more)}
    return strings


def _inner(kind: str, value) -> Query:
    """What a part that matches too many strings to list still asks for."""
    if kind == "SUBPATTERN":
        return _query(value[-1])
    if kind == "BRANCH":
        return _least(frozenset().union(*map(_query, value[1])))
    if kind.endswith("_REPEAT") and value[0] > 0:
        return _query(value[2])
    return ANY


def _query(parts) -> Query:
    found, strings = ANY, {""}
    for kind, value in parts:
        more = _exact(str(kind), value)
        if more is not None and len(strings) * len(more) <= MOST_STRINGS:
            strings = {a + b for a, b in product(strings, more)}
            continue
        found = _both(found, _holding(strings))
        strings = more or {""}
        if more is None:
            found = _both(found, _inner(str(kind), value))
    return _both(found, _holding(strings))


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of a pattern holds: all of at
    least one clause.  One empty clause: no trigram is certain."""
    return _query(re._parser.parse(pattern))


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index, (trigram, id, tag): the documents, keyed as in
    :func:`rawlayer.llm.keys.keyed`, that hold each trigram in any case."""
    folded = docs.select("id", "tag", F.lower("text").alias("text"))
    held = F.array(*[F.when(F.contains("text", F.lit(t)), t) for t in trigrams])
    return folded.select(F.explode(F.array_compact(held)).alias("trigram"), "id", "tag")


def candidates(postings: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """(id, tag, kinds): the rules whose queries a document's trigrams fulfil.

    Each clause numbers its trigrams by bits, so that the postings of a clause
    intersect where all its bits come together."""
    asked = [F.struct(F.lit(t).alias("trigram"), F.lit(kind).alias("kind"), F.lit(n).alias("clause"),
                      F.lit(1 << bit).cast("long").alias("bit"), F.lit((1 << len(clause)) - 1).cast("long").alias("all"))
             for kind, query in queries.items() for n, clause in enumerate(sorted(map(sorted, query)))
             for bit, t in enumerate(clause)]
    # As many rows as the rules have trigrams.
    clauses = F.broadcast(postings.sparkSession.range(1).select(F.inline(F.array(*asked))))
    met = (postings.join(clauses, "trigram").groupBy("id", "tag", "kind", "clause", "all")
           .agg(F.bit_or("bit").alias("bits")).where("bits = all"))
    return met.groupBy("id", "tag").agg(F.collect_set("kind").alias("kinds"))


def _places(text: Column, rule: Rule, order: int) -> Column:
    """``array<struct<start,order,end,kind>>`` of a rule's matches in code points.

    What lies between the matches and the matches themselves add up to places."""
    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.length(part["secret"]) >= rule.least
        return F.struct(end.alias("at"), F.when(kept, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(F.regexp_like(text, pattern), found).otherwise(none)


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """All secrets of every document.

    Returns one row per input row: the id and ``secrets``, an array of ``kind``,
    ``start`` and ``end`` (code points, end exclusive) by start, then in the
    order of the rules.  Secrets of different kinds may overlap.

    A null or empty text has none.  Rows without an id and repeated rows are
    scanned like others.  Other columns are ignored.
    """
    texts = keyed(docs, id_col, text_col)
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    queries = {kind: query for kind, query in queries.items() if frozenset() not in query}
    if queries:
        wanted = sorted(set().union(*(clause for query in queries.values() for clause in query)))
        folder = new_work_dir(docs.sparkSession, "secret_candidates")
        # Written, so that its true size decides how it is joined.
        candidates(trigram_postings(texts, wanted), queries).write.parquet(folder)
        texts = texts.join(docs.sparkSession.read.parquet(folder), ["id", "tag"], "left")
    else:
        texts = texts.withColumn("kinds", F.array().cast("array<string>"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    found = []
    for order, rule in enumerate(rules):
        places = _places(F.col("text"), rule, order)
        if rule.kind in queries:
            places = F.when(F.array_contains("kinds", rule.kind), places).otherwise(none)
        found.append(places)
    spans = F.transform(F.sort_array(F.concat(*found)), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return texts.select(real_id(F.col("id")).alias(id_col), spans.alias("secrets"))
