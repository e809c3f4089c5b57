"""Secret scanning with a ledger of the texts that were scanned before.

Every version of a file is addressed by the SHA-256 of its content. The ledger holds
one row per content and rule version with the spans found, also when there are none.
A run scans only pairs that the ledger lacks, each content once however many paths
and versions hold it, and joins the findings back to all paths.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketframe.llm.line_dedup import free_name
from docketframe.operators.skew import checked_join
from docketframe.session import materialize, only_last_table

SPANS = "array<struct<start:int,kind:string,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose non-overlapping matches count when ``group`` has ``at_least`` characters.

    Raise ``version`` with every change, so that known texts are scanned again.
    """

    kind: str
    pattern: str
    group: int
    at_least: int
    version: int = 1


KEY_BEGIN = r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
#: All up to the END line, unless another BEGIN or END comes first. Possessive, as Java would need a deep stack to step back.
TO_KEY_END = r"(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
#: Without an END line: header lines, then key characters. In JSON and settings files, line ends are written as escapes.
KEY_HEADERS = r"(?:(?:\s|\\+[nrt])*+[A-Z][A-Za-z-]*+:[^\r\n\\]*+)*+"
KEY_CHARACTERS = r"(?:[A-Za-z0-9+/=\s]++|\\+(?:[nrt/]|u00[0-9A-Fa-f]{2}))*+"

RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        at_least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}", group=0, at_least=16),
    Rule("hex", r"[0-9a-f]{32,}", group=0, at_least=32),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", group=0, at_least=32),
    Rule("private_key", f"{KEY_BEGIN}(?:{TO_KEY_END}|{KEY_HEADERS}{KEY_CHARACTERS})", group=0, at_least=32, version=2),
)


def find_spans(text: Column, rule: Rule) -> Column:
    """Spans of the rule's matches in code points, end exclusive.

    The texts between matches come from splitting at the same pattern; summing the
    lengths of what lies before a match gives its place.
    """
    hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(hits, F.length).alias("hit"),
        F.transform(values, F.length).alias("value"),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["hit"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rule.kind).alias("kind"), end.alias("end")))
        found = F.when(part["value"] >= rule.at_least, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    none = F.array().cast(SPANS)
    state = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(rule.pattern), state).otherwise(none)


def scan_versions(
    versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES
) -> tuple[DataFrame, DataFrame]:
    """Findings of every version, and the ledger rows to add.

    ``versions`` holds ``text`` and any columns that name the version; null texts
    count as empty and repeated rows each get their findings. The first result is
    ``versions`` without ``text`` plus ``blob`` (the content's SHA-256) and ``secrets``
    (spans of all rules by start, then rule order). The second has ``blob``, ``kind``,
    ``version`` and ``spans``; append it to the ledger and pass that to the next run.
    """
    known_text = versions.withColumn("text", F.coalesce("text", F.lit("")))
    addressed = known_text.withColumn("blob", F.sha2("text", 256))
    blobs = addressed.select("blob", "text")
    if ledger is None:
        due = blobs.dropDuplicates(["blob"]).withColumn("due", F.array(*[F.lit(r.kind) for r in rules]))
    else:
        current = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.version)])
        seen = ledger.where(F.col("version") == current[F.col("kind")]).groupBy("blob")
        seen = materialize(seen.agg(F.collect_set("kind").alias("seen")), "seen")
        fresh = blobs.join(seen.where(F.size("seen") == len(rules)), "blob", "left_anti").dropDuplicates(["blob"])
        missing = F.array_except(F.array(*[F.lit(r.kind) for r in rules]), F.coalesce("seen", F.array().cast("array<string>")))
        due = fresh.join(seen, "blob", "left").withColumn("due", missing)
    scanned = [
        F.struct(
            F.lit(r.kind).alias("kind"),
            F.lit(r.version).alias("version"),
            F.when(F.array_contains("due", r.kind), find_spans(F.col("text"), r)).alias("spans"),
        )
        for r in rules
    ]
    added = due.select("blob", F.filter(F.array(*scanned), lambda s: s["spans"].isNotNull()).alias("scans"))
    added = materialize(added.select("blob", F.inline("scans")), "ledger")
    # A batch appended twice counts once.
    every = added if ledger is None else ledger.select(added.columns).dropDuplicates(["blob", "kind", "version"]).union(added)
    order = F.array(*[F.lit(r.kind) for r in rules])
    current_rule = reduce(
        lambda a, b: a | b, [(F.col("kind") == r.kind) & (F.col("version") == r.version) for r in rules]
    )
    found = every.where(current_rule & (F.size("spans") > 0)).groupBy("blob")
    found = found.agg(F.flatten(F.collect_list("spans")).alias("secrets"))
    ranked = F.transform(
        "secrets", lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("rank"), s["kind"], s["end"])
    )
    in_order = F.transform(F.array_sort(ranked), lambda s: F.struct(s["start"], s["kind"], s["end"]))
    found = materialize(found.select("blob", in_order.alias("secrets")), "found")
    findings = addressed.drop("text").join(found, "blob", "left")
    return findings.withColumn("secrets", F.coalesce("secrets", F.array().cast(SPANS))), added


def mask_spans(text: Column, spans: Column) -> Column:
    """``text`` with each stretch covered by ordered ``spans`` replaced by its first kind in brackets."""

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        fresh = F.concat(state["out"], gap, F.lit("["), span["kind"], F.lit("]"))
        out = F.when(span["start"] >= state["at"], fresh).otherwise(state["out"])
        return F.struct(out.alias("out"), F.greatest(state["at"], span["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    rest = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def mask_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by its kind in brackets.

    All rows and columns stay; a text without secrets, null included, is unchanged.
    """
    blob, secrets = free_name(documents, "blob"), free_name(documents, "secrets")
    with only_last_table(documents.sparkSession):
        findings, _ = scan_versions(documents.select("text"))
        found = findings.where(F.size("secrets") > 0).dropDuplicates(["blob"])
        del findings, _
        found = materialize(found.toDF(blob, secrets), "secrets")
    joined = checked_join(documents.withColumn(blob, F.sha2("text", 256)), found, [blob], "left")
    masked = F.when(F.col(secrets).isNull(), F.col("text")).otherwise(mask_spans(F.col("text"), F.col(secrets)))
    return joined.withColumn("text", masked).select(documents.columns)
