"""Find leaked credentials with a trigram inverted index.

From each rule's regular expression follow sets of three-letter sequences of
which a matching text must hold at least one set in full. The index lists, for
every sequence that some rule needs, the texts that hold it; intersecting these
lists leaves few candidates, and only they are searched with the expression.
Rules that need no such sequence search every text. Everything runs as Spark
expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARSER = re._parser


@dataclass(frozen=True)
class Rule:
    """``kind`` of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


ASSIGNED = Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", 18)
HEX = Rule("hex", r"[0-9a-f]+", 16)
#: Most common first; the order settles ties between matches that start together.
RULES = (
    ASSIGNED,
    ACCESS_KEY,
    HEX,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)
#: A class of more characters than this counts as any character.
_FEW = 6


def _literals(parsed, texts: list[str]) -> list[str]:
    """Every way to match, as text with a line break for each part that isn't fixed."""
    for op, arg in parsed:
        name = str(op)
        if name == "LITERAL":
            parts = [chr(arg)]
        elif name == "SUBPATTERN":
            parts = _literals(arg[-1], [""])
        elif name == "BRANCH":
            parts = [p for branch in arg[1] for p in _literals(branch, [""])]
        elif name == "IN" and len(arg) <= _FEW and all(str(o) == "LITERAL" for o, _ in arg):
            parts = [chr(c) for _, c in arg]
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and arg[:2] == (0, 1):
            parts = ["", *_literals(arg[2], [""])]
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and arg[0] > 0:
            parts = [p + "\n" for p in _literals(arg[2], [""])]
        else:
            parts = ["\n"]
        texts = [t + p for t in texts for p in parts]
    return texts


def trigram_query(pattern: str) -> list[list[str]]:
    """Sets of lower-case trigrams, one of which every match holds in full; [] if a match may hold none."""
    found = set()
    for text in _literals(_PARSER.parse(pattern), [""]):
        found.add(frozenset(part[i : i + 3].lower() for part in text.split("\n") for i in range(len(part) - 2)))
    if frozenset() in found:
        return []
    return sorted(sorted(s) for s in found if not any(other < s for other in found))


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Inverted index: ``trigram`` and ``key`` of each text of ``docs`` (key, text) that holds it, ignoring case."""
    lower = F.transform(F.array(F.lower("text")), lambda t: F.filter(F.array(*map(F.lit, trigrams)), lambda g: F.contains(t, g)))
    return docs.select("key", F.explode(lower[0]).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, list[list[str]]]) -> DataFrame:
    """``key`` and ``kinds``: for each text, the rules whose trigram query it fulfils."""
    held = index.groupBy("key").agg(F.collect_set("trigram").alias("held"))  # no more than the rules' trigrams

    def fulfils(sets: list[list[str]]) -> Column:
        return reduce(Column.__or__, [F.size(F.array_except(F.array(*map(F.lit, s)), "held")) == 0 for s in sets])

    kinds = F.array_compact(F.array(*[F.when(fulfils(sets), kind) for kind, sets in queries.items()]))
    return held.select("key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def matches(text: Column, rule: Rule, place: int) -> Column:
    """The rule's matches, leftmost first and without overlap, as array of (start, place, end, kind) in code points."""
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")

    def step(s: Column, m: Column) -> Column:
        start = s["at"] + F.length(m["gap"])
        end = start + F.coalesce(F.length(m["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(F.length(m["value"]) >= rule.least, F.concat(s["spans"], F.array(span))).otherwise(s["spans"]).alias("spans"))

    return F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``id`` and ``spans`` (start, place of the rule, end, kind; in that order) of every text.

    Null and empty texts have no spans. Repeated rows each get a row.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    keyed = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"), F.xxhash64(f"`{id_col}`", text).alias("key"))
    queries = {r.kind: query for r in rules if (query := trigram_query(r.pattern))}
    index = trigram_index(keyed, sorted({t for query in queries.values() for s in query for t in s}))
    joined = keyed.join(candidates(index, queries), "key", "left")
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    spans = []
    for place, rule in enumerate(rules):
        # A class repeated without bounds is quick to rule out by its least length.
        likely = F.array_contains("kinds", rule.kind) if rule.kind in queries else F.col("text").rlike(re.sub(r"\+$", f"{{{rule.least}}}", rule.pattern))
        spans.append(F.when(likely, matches(F.col("text"), rule, place)).otherwise(none))
    return joined.select("id", F.array_sort(F.concat(*spans)).alias("spans"))


def written(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
