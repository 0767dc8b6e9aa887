"""Personal data in texts: fixed patterns first, then contexts learned from what they find.

Fixed patterns give e-mail addresses, IP addresses, card and phone numbers.
These seed a search for identifiers of other forms: words beside a seed make
context patterns; a pattern earns trust by the share of its instances that
are known, and an instance by its patterns.  After a few rounds over the graph
of patterns and instances, number-like tokens in trusted contexts are added,
singly or as a group such as an account number written in blocks of digits.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackshape.llm.lineage import saved

KINDS = ("email", "ip", "card", "phone")
MIN_SUPPORT = 5
MIN_TRUST = 0.9
#: The longest account numbers have 34 characters; a longer row of numbers is a table, not one identifier.
MAX_GROUP_DIGITS = 34
ROUNDS = 3
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs from the start of a number keep the search linear in long texts.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER_LIKE = re.compile(r"(?<!\S)[^\s]*[0-9][^\s]*")
_HINT = re.compile(r"[0-9@]")
_MENTION = pa.struct(
    [("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("instance", pa.string()), ("contexts", pa.list_(pa.string()))]
)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the fixed patterns, by kind and place; kinds are places in ``KINDS``."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.fullmatch(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            found.append((0, start, done))
        at = text.find("@", done)
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups())]
    for kind, pattern, least, most in ((2, _CARD, 16, 19), (3, _PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                found.append((kind, *m.span()))
    return found


def _contexts(text: str, start: int, end: int) -> list[str]:
    before = text[max(0, start - 60) : start].lower().split()[-2:]
    after = text[end : end + 60].lower().split()[:2]
    left, right = [""] * (2 - len(before)) + before, after + [""] * (2 - len(after))
    return [f"{left[0]} {left[1]} _", f"{left[1]} _ {right[0]}", f"_ {right[0]} {right[1]}"]


def _candidates(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of six or more characters with at least four digits: number-like tokens outside ``taken``, and groups of neighbouring ones."""
    tokens, at = [], 0
    for m in _NUMBER_LIKE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            tokens.append((*m.span(), sum("0" <= c <= "9" for c in m[0])))
    found = [(start, end) for start, end, digits in tokens if end - start >= 6 and digits >= 4]
    first = 0
    for i in range(1, len(tokens) + 1):
        if i == len(tokens) or tokens[i][0] != tokens[i - 1][1] + 1 or text[tokens[i - 1][1]] != " ":
            start, end = tokens[first][0], tokens[i - 1][1]
            if i - first > 1 and end - start >= 6 and 4 <= sum(t[2] for t in tokens[first:i]) <= MAX_GROUP_DIGITS:
                found.append((start, end))
            first = i
    return found


_MENTIONS = "array<struct<kind:int,start:bigint,end:bigint,instance:string,contexts:array<string>>>"


def _mentions(texts: pa.Array) -> pa.Array:
    """Spans of the fixed patterns, then other candidates (kind null)."""
    rows = []
    for value in texts:
        text = value.as_py() or ""
        if not _HINT.search(text):
            rows.append([])
            continue
        spans = base_spans(text)
        free = [(None, s, e) for s, e in _candidates(text, sorted((s, e) for _, s, e in spans))]
        rows.append([{"kind": k, "start": s, "end": e, "instance": text[s:e], "contexts": _contexts(text, s, e)} for k, s, e in spans + free])
    return pa.array(rows, pa.list_(_MENTION))


def _learned(mentions: DataFrame) -> DataFrame:
    """``(instance, kind)`` of the unseen instances that trusted contexts name.

    ``mentions`` has ``instance``, ``kind`` (null where no fixed pattern
    matched) and ``context``.  Each context's trust in a kind is the weight of
    its instances of that kind over their number plus one; contexts with fewer
    than ``MIN_SUPPORT`` known instances have none.
    """
    edges = saved(mentions.select("instance", "context").distinct())
    seeds = saved(mentions.dropna(subset=["kind"]).select("instance", "kind").distinct().withColumn("weight", F.lit(1.0)))
    sizes = edges.groupBy("context").agg(F.count("*").alias("size"))
    unknown = edges.join(seeds, "instance", "left_anti")
    known = seeds
    for _ in range(ROUNDS):
        trust = (
            edges.join(known, "instance")
            .groupBy("context", "kind")
            .agg(F.sum("weight").alias("weight"))
            .filter(F.col("weight") >= MIN_SUPPORT)
            .join(sizes, "context")
            .select("context", "kind", (F.col("weight") / (F.col("size") + 1)).alias("trust"))
        )
        # An instance is as sure as the joint evidence of its contexts.
        scored = unknown.join(trust, "context").groupBy("instance", "kind").agg((1 - F.exp(F.sum(F.log1p(-F.col("trust"))))).alias("weight"))
        known = saved(seeds.union(scored.select("instance", "kind", "weight")))
    best = known.join(seeds, "instance", "left_anti").filter(F.col("weight") >= MIN_TRUST)
    return best.groupBy("instance").agg(F.max(F.struct("weight", "kind"))["kind"].alias("kind"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, base, spans)`` for each row of ``docs(doc_id, text)``.

    ``base`` holds the fixed patterns' ``(kind, start, end)`` and ``spans``
    these and the learned ones, by kind and place; places count code points,
    ends are exclusive.  Learned spans may overlap each other.  ``text_hash`` tells rows of one id apart.  Null and
    empty texts have no spans.  Other columns are ignored.
    """
    found = saved(docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), F.arrow_udf(_mentions, _MENTIONS)("text").alias("mentions")))
    mentions = found.select("doc_id", "text_hash", F.inline("mentions"))
    learned = _learned(mentions.select("instance", "kind", F.explode("contexts").alias("context")))
    more = (
        mentions.filter("kind is null")
        .drop("kind")
        .join(learned, "instance")
        .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
        .agg(F.collect_set(F.struct("kind", "start", "end")).alias("more"))
    )
    base = F.transform(F.filter("mentions", lambda m: m["kind"].isNotNull()), lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return found.join(more, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left").select(
        "doc_id", "text_hash", base.alias("base"), F.when(F.col("more").isNull(), base).otherwise(F.sort_array(F.concat(base, "more"))).alias("spans")
    )


def listed(spans: Column | str) -> Column:
    """Spans as ``kind:start:end`` text, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _redacted(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for value, found in zip(texts, spans, strict=True):
        text, parts, done = value.as_py(), [], 0
        for s in sorted(found.as_py() or [], key=lambda s: (s["start"], -s["end"])) if text else []:
            if s["start"] >= done:
                parts += [text[done : s["start"]], f"[{KINDS[s['kind']].upper()}]"]
            done = max(done, s["end"])
        out.append("".join([*parts, text[done:]]) if parts else text)
    return pa.array(out, pa.string())


def redact(text: Column | str, spans: Column | str) -> Column:
    """Text with every span replaced by its kind in brackets; overlapping spans become one.  Null stays null."""
    return F.arrow_udf(_redacted, "string")(text, spans)
