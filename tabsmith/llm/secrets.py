"""Secrets in texts, with the parts of a credential linked to each other.

Patterns that are telling by themselves (an assignment to a name like
``password``, an access key id, a long hexadecimal string) are always reported.
Weak candidates, which most texts hold for innocent reasons, count only as a
part of a credential: a random-looking key or an account name near an access id
or secret, an address near a secret. Nearness is an interval join on the gap
between spans: windows over the spans of one text carry the furthest end before
and the nearest beginning after each of them, so no pairs are made.

Everything is Spark SQL. Texts stay in the task that reads them; only lengths
and places of spans are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kinds in order of rank, each with a cheap test that every matching text passes, and its pattern.
PATTERNS = {
    "assign": (
        r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]",
        r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    ),
    "access": (r"AKIA", r"AKIA[A-Z0-9]+"),
    "hex": (r"[0-9a-f]{32}", r"[0-9a-f]{32,}"),
    "key": (r"[A-Za-z0-9+/]{40}", r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])"),
    "account": (r"(?i)(?:user|login|account)", r"(?i)\b(?:user(?:name|_?id)?|login|account(?:_?id)?)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9_.@-]{3,}"),
    "endpoint": (r"://", r"[a-z][a-z0-9+]{1,15}://[A-Za-z0-9._~:@/?&=%-]+"),
}
KINDS = list(PATTERNS)
#: Fewest characters: of an assigned value, and of an access key id.
SHORTEST_VALUE, SHORTEST_ACCESS = 8, 16
#: Most characters between the end of one span and the beginning of the next that may belong together.
SCOPE = 300

# Two noncharacters enclose every match; in the text itself a control character, which no pattern matches either, stands for them.
_OPEN, _CLOSE = "￾", "￿"


def _cut_at_matches(text: Column, kind: int) -> Column:
    """The text's parts between and inside matches, in turn; of each the length, and whether it is a span to report."""
    test, pattern = PATTERNS[KINDS[kind]]
    parts = F.split(F.regexp_replace(F.translate(text, _OPEN + _CLOSE, "\x01\x01"), pattern, f"{_OPEN}$0{_CLOSE}"), f"[{_OPEN}{_CLOSE}]")
    long_enough = {
        "assign": lambda part: F.char_length(F.regexp_extract(part, pattern, 1)) >= SHORTEST_VALUE,
        "access": lambda part: F.char_length(part) >= SHORTEST_ACCESS,
    }.get(KINDS[kind], lambda part: F.lit(True))
    described = F.transform(
        parts,
        lambda part, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("place"), F.char_length(part).alias("length"), ((i % 2 == 1) & long_enough(part)).alias("found")
        ),
    )
    return F.when(text.rlike(test), described)


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id`` and ``spans`` for every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` is an array of ``start``, ``rank`` (place in :data:`KINDS`), ``kind``
    and ``end`` in order of start and rank; places count characters and ``end`` is
    exclusive. Matches of one kind don't overlap, those of different kinds may. A
    text that is null or empty has no spans. Repeated rows stay; other columns are
    ignored.
    """
    text = F.col("text").cast("string")
    empty = F.array().cast("array<struct<kind:int,place:int,length:int,found:boolean>>")
    parts = F.flatten(F.array(*(F.coalesce(_cut_at_matches(text, kind), empty) for kind in range(len(KINDS)))))
    numbered = docs.select("doc_id", "text").withColumn("_row", F.monotonically_increasing_id())
    rows = numbered.select("doc_id", "_row", F.explode_outer(parts).alias("part")).select("doc_id", "_row", "part.*")

    ends = F.sum("length").over(Window.partitionBy("_row", "kind").orderBy("place"))
    # The part before the first match is never a span; it stays so that every text has a row.
    spans = rows.withColumn("end", ends).where("found or place = 0 or kind is null").withColumn("start", F.col("end") - F.col("length"))
    spans = spans.withColumn("kind", F.when(F.col("found"), F.col("kind")))
    in_text = Window.partitionBy("_row")
    before, after = (in_text.orderBy(o).rangeBetween(Window.unboundedPreceding, 0) for o in (F.asc("start"), F.desc("start")))

    def beside(*kinds: str) -> Column:
        """Whether a span of these kinds overlaps this one, or lies no more than ``scope`` characters from it."""
        wanted = F.col("kind").isin([KINDS.index(k) for k in kinds])
        last_end, next_start = F.max(F.when(wanted, F.col("end"))).over(before), F.min(F.when(wanted, F.col("start"))).over(after)
        return F.coalesce(last_end >= F.col("start") - scope, F.lit(False)) | F.coalesce(next_start <= F.col("end") + scope, F.lit(False))

    linked = (
        F.when(F.col("kind") == KINDS.index("key"), beside("access", "account"))
        .when(F.col("kind") == KINDS.index("account"), beside("assign", "access", "hex"))
        .when(F.col("kind") == KINDS.index("endpoint"), beside("assign", "access", "hex"))
        .otherwise(F.lit(True))
    )
    names = F.array(*map(F.lit, KINDS))
    span = F.struct(F.col("start"), F.col("kind").alias("rank"), F.get(names, F.col("kind")).alias("kind"), F.col("end"))
    reported = spans.withColumn("linked", linked).withColumn("span", F.when(F.col("kind").isNotNull() & F.col("linked"), span))
    return reported.groupBy("_row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list("span")).alias("spans")).drop("_row")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
