"""Secret scanning with a trigram index that decides which rules each text must be checked for.

Every rule is a regular expression. From its parse tree follows which trigrams any match must
contain, as alternatives of sets. Postings of those trigrams are intersected to the texts that can
match, and only these are checked with the expression itself. A rule without mandatory trigrams is
checked on every text. Everything on the data is native Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.rows import ROW, let, unwrap, wrap

MASK = "[secret]"
SPAN = "struct<start:int,rank:int,kind:string,end:int,value:int>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group``, which ends the match, is long enough.

    Shorter ones still count as matched, so no other match begins inside them.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0


# A run of one character class that is long enough is the same run with or without its least length
# in the pattern, so access and hex need no check afterwards.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Public formats of service credentials.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{15,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + FORMAT_RULES


def trigram_sets(pattern: str) -> list[frozenset[str]] | None:
    """Lower-case trigrams of any match of ``pattern``: it has all of one of the sets.

    None when some match may have no trigram in common with the others.
    """

    def cut(paths: set) -> set:
        return {("", found) for _, found in paths}

    def walk(tree, paths: set) -> set:
        for kind, value in tree:
            if kind is op.LITERAL:
                grown = {((tail + chr(value).lower())[-3:], found) for tail, found in paths}
                paths = {(tail, found | {tail} if len(tail) == 3 else found) for tail, found in grown}
            elif kind is op.IN and len(value) <= 8 and all(k is op.LITERAL for k, _ in value):
                paths = {path for letter in value for path in walk([letter], paths)}
            elif kind is op.SUBPATTERN:
                paths = walk(value[-1], paths)
            elif kind is op.BRANCH:
                paths = {path for branch in value[1] for path in walk(branch, paths)}
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0]:
                paths = cut(walk(value[2], paths))
            elif kind is not op.AT:
                paths = cut(paths)
        return paths

    sets = {found for _, found in walk(_parser.parse(pattern), {("", frozenset())})}
    return None if frozenset() in sets else sorted(sets, key=sorted)


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame | None:
    """(doc, kinds): the rules with mandatory trigrams that each text of ``texts`` (doc, text) can match.

    The index holds postings for trigrams of the rules only, whose number the rules bound.
    """
    clauses = [(n, rule.kind, sorted(s)) for rule in rules for n, s in enumerate(trigram_sets(rule.pattern) or [])]
    if not clauses:
        return None
    wanted = sorted({t for _, _, s in clauses for t in s})
    present = let(F.lower("text"), lambda low: F.filter(F.array(*map(F.lit, wanted)), lambda t: F.contains(low, t)))
    postings = texts.select("doc", F.explode(present).alias("trigram"))
    needs = F.array(*[F.struct(F.lit(n).alias("clause"), F.lit(kind).alias("kind"), F.lit(len(s)).alias("size"),
                               F.array(*map(F.lit, s)).alias("trigrams")) for n, kind, s in clauses])
    clause_rows = (texts.sparkSession.range(1).select(F.explode(needs).alias("c"))
                   .select("c.clause", "c.kind", "c.size", F.explode("c.trigrams").alias("trigram")))
    full = (postings.join(F.broadcast(clause_rows), "trigram").groupBy("doc", "kind", "clause", "size")
            .agg(F.count_distinct("trigram").alias("n")).where("n = size"))
    return full.groupBy("doc").agg(F.collect_set("kind").alias("kinds"))


def _pieces(text: Column, rule: Rule) -> Column:
    """The text between matches, the matches, and the values in them."""
    return F.struct(F.split(text, rule.pattern, -1).alias("between"),
                    F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("whole"),
                    F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("values"))


def _spans(rule: Rule, order: int, pieces: Column) -> Column:
    """Spans of a rule's secrets and where their values start, from the lengths of what lies before each match."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, i: Column) -> Column:
        begin = done["at"] + F.length(F.get(pieces["between"], i))
        end = begin + F.length(F.get(pieces["whole"], i))
        value = F.length(F.get(pieces["values"], i))
        own = F.array(F.struct(begin.alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"),
                               (end - value).alias("value")))
        long_enough = value >= rule.shortest
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(done["spans"], own.cast(f"array<{SPAN}>")))
                        .otherwise(done["spans"]).alias("spans"))

    matches = F.transform(pieces["whole"], lambda _, i: i)
    return F.aggregate(matches, start, step, lambda done: done["spans"])


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with the values in ``spans`` replaced, overlapping ones by one mask; what names a secret stays."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        before = F.array(F.substring(text, done["at"] + 1, span["value"] - done["at"]))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["value"] >= done["at"], F.concat(done["parts"], before)).otherwise(done["parts"]).alias("parts"))

    def join(done: Column) -> Column:
        rest = F.substring(text, done["at"] + 1, F.length(text))
        return F.array_join(F.concat(done["parts"], F.array(rest)), MASK)

    by_value = F.array_sort(F.transform(spans, lambda s: F.struct(s["value"].alias("value"), s["end"].alias("end"))))
    return F.when(F.size(spans) > 0, F.aggregate(by_value, start, step, join)).otherwise(text)


def _with_kinds(rows: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``rows`` (id, text, ...) with ``kinds``, the indexed rules that each must be checked for.

    Rows with the same id share their candidates, which costs time but changes no result.
    """
    keyed = rows.withColumn("doc", F.xxhash64("id"))
    found = candidates(keyed.select("doc", "text"), rules)
    return keyed.withColumn("kinds", F.array()) if found is None else keyed.join(found, "doc", "left")


def _checked(rule: Rule, text: Column) -> Column:
    """Whether ``text`` may hold the rule's secrets: by the index, or by looking where there is none."""
    if trigram_sets(rule.pattern) is None:
        return text.rlike(rule.pattern)
    return F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))


def _found(rules: tuple[Rule, ...]) -> Column:
    """Spans of all rules' secrets in the column ``text``, by start, then in the order of the rules."""
    return F.array_sort(F.concat(*[
        F.when(_checked(rule, F.col("text")), let(_pieces(F.col("text"), rule), partial(_spans, rule, n)))
        .otherwise(F.array().cast(f"array<{SPAN}>"))
        for n, rule in enumerate(rules)]))


def find_secrets(docs: DataFrame, *, id: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row of ``docs``: id, n_assign, n_access, n_hex, base_sha256, spans.

    Matches of a rule do not overlap; those of different rules may. ``spans`` lists kind:start:end
    (code points, end exclusive) by start, then in the order of the rules, joined by commas;
    base_sha256 hashes the same list of the base rules. Null texts are empty. Repeated rows stay;
    an empty table gives an empty result.
    """
    rows = _with_kinds(docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")), rules)
    base = [r.kind for r in BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return rows.select("id", _found(rules).alias("found")).select(
        F.col("id").alias(id), *map(of, base),
        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def mask_secrets(docs: DataFrame, *, id: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the values of secrets in ``text`` replaced by MASK; other rows stay as they are.

    All rules search the original text, so what ``find_secrets`` reports is masked whole.
    """
    rows = _with_kinds(wrap(docs, id=F.col(id), text=F.col(text)), rules)
    masked = let(_found(rules), partial(_masked, F.col("text")))
    return unwrap(rows.select(F.col(ROW).withField(text, masked).alias(ROW)))
