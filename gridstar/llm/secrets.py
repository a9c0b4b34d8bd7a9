"""Secrets in texts: rules looked up in a trigram index, then confirmed by their patterns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from re import _parser as regex_tree  # the standard library's own reading of a pattern

from pyspark.sql import Column
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.llm.shared import apart_from_others
from gridstar.llm.shared import mark_likely
from gridstar.sinks.store import stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  Matches whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# A private key runs from its BEGIN line to its END line.  Without one, it ends with its last line of base64; lines
# may also be parted by written-out line breaks, as in JSON.  No repeat gives back what it took, so that Java's matcher
# needs no stack for long keys.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?>"
    r"(?:(?!-----(?:BEGIN|END) )[\s\S])*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    r"|(?:(?:\s|\\[nr])*+(?:Proc-Type|DEK-Info):\x20?[^\s\\]++)*+"
    r"""(?:(?:[\s"'>,]|\\[nr])*+[A-Za-z0-9+/=]{32,}+"""
    r"""|(?:\s|\\[nr])*+[A-Za-z0-9+/=]++(?![\x20\t]*+[^\x20\t\r\n\\"']))*+)"""
)

RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("hosting_token", r"(ghp|gho|ghs)_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[0-9]+-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def required_trigrams(pattern: str) -> list[set[str]]:
    """Sets of lower-cased trigrams, one of which every match holds whole; an empty set if a match may lack any.

    Literal characters run on through groups and alternatives.  Whatever else
    a pattern has ends a run.
    """

    def runs(nodes) -> list[tuple[str, ...]]:
        found = [("",)]
        for kind, value in nodes:
            name = str(kind)
            if name == "LITERAL":
                options = [(chr(value).lower(),)]
            elif name == "SUBPATTERN":
                options = runs(value[-1])
            elif name == "BRANCH":
                options = [r for branch in value[1] for r in runs(branch)]
            elif name == "MAX_REPEAT" and value[0] > 0:
                options = [("", *r, "") for r in runs(value[2])]
            else:
                options = [("", "")]
            found = [(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in product(found, options)]
        return found

    queries = [{r[i : i + 3] for r in option for i in range(len(r) - 2)} for option in runs(regex_tree.parse(pattern))]
    return [set()] if any(not q for q in queries) else queries


def trigram_postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Inverted index over the trigrams that some rule asks for: ``trigram``, ``_row_key``."""
    text = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select("_row_key", F.explode(held).alias("trigram"))


def candidates(postings: DataFrame, queries: dict[str, list[set[str]]]) -> DataFrame:
    """Rows that meet a rule's trigram query: ``_row_key`` and the ``_rules`` to confirm.

    A row's postings meet in one aggregate, which tells for every alternative
    of a rule whether none of its trigrams is missing.
    """
    held = F.collect_set("trigram")  # never more than the trigrams of the rules
    found = postings.groupBy("_row_key").agg(held.alias("held"))
    met = [
        F.when(
            F.exists(F.array(*[F.array(*map(F.lit, sorted(q))) for q in query]), lambda q: F.size(F.array_except(q, "held")) == 0), F.lit(kind)
        )
        for kind, query in queries.items()
    ]
    return found.select("_row_key", F.array_compact(F.array(*met)).alias("_rules")).where(F.size("_rules") > 0)


def spans(rule: Rule, position: int) -> Column:
    """Matches of a rule in ``text`` as structs of start, rule's position, end and kind, in code points.

    The pieces between the matches and the matches themselves take turns, so
    their lengths add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all("text", pattern, F.lit(0))
    tested = F.regexp_extract_all("text", pattern, F.lit(rule.group))
    pieces = F.zip_with(F.split("text", rule.pattern, -1), F.arrays_zip(whole.alias("whole"), tested.alias("tested")), lambda gap, m: F.struct(gap.alias("gap"), m.alias("m")))
    none = F.array().cast("array<struct<start:int,position:int,end:int,kind:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["m"]["whole"]), F.lit(0))
        hit = F.struct(begin.alias("start"), F.lit(position).alias("position"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(F.length(piece["m"]["tested"]) >= rule.least, F.array(hit)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(state["found"], kept).alias("found"))

    return F.when(F.regexp_like("text", pattern), F.aggregate(pieces, start, step, lambda state: state["found"])).otherwise(none)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with a column ``secrets``: structs of ``start``, ``end`` (exclusive) and ``kind``, in code points.

    ``docs`` needs ``doc_id`` and ``text``; all its columns and rows stay, but
    a column that is called ``secrets`` already is replaced.
    Within a kind, matches are the leftmost ones that don't overlap.  Null and
    empty texts have none.  Rules with mandatory trigrams are confirmed only in
    texts whose postings meet the rule's query; the others search every text.
    Only texts that may have such a rule to confirm are shuffled.
    """
    return apart_from_others(docs.drop("secrets"), ["doc_id", "text"], lambda renamed: _find(renamed, rules))


def _find(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    queries = {rule.kind: required_trigrams(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query[0]}
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    postings = trigram_postings(keyed, sorted({t for query in indexed.values() for q in query for t in q}))
    confirm = stored(candidates(postings, indexed), "secret-candidates")
    marked = mark_likely(keyed, confirm, "_row_key")
    joined = marked.where("_likely").join(confirm, "_row_key", "left").unionByName(marked.where("not _likely"), allowMissingColumns=True)
    found = [
        F.when(F.array_contains("_rules", rule.kind), spans(rule, i)) if rule.kind in indexed else spans(rule, i)
        for i, rule in enumerate(rules)
    ]
    none = F.array().cast("array<struct<start:int,position:int,end:int,kind:string>>")
    every = F.array_sort(F.flatten(F.array(*[F.coalesce(f, none) for f in found])))
    return joined.select(
        *docs.columns, F.transform(every, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))).alias("secrets")
    )


def mask_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping secrets by one."""
    found = find_secrets(docs.select("doc_id", *[c for c in docs.columns if c not in ("doc_id", "secrets")]), rules)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        piece = F.concat(F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"]), F.lit(mask))
        parts = F.when(s["start"] >= state["at"], F.concat(state["parts"], F.array(piece))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), parts.alias("parts"))

    rest = F.aggregate("secrets", start, step, lambda s: F.concat(F.concat_ws("", s["parts"]), F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, rest).otherwise(F.col("text"))).select(*[c for c in docs.columns if c != "secrets"])
