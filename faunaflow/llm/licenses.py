"""License detection with prioritized signature rules, using only DataFrame functions.

Texts are tokenized by lowercasing A-Z and splitting on non-alphanumeric ASCII characters. A keyword
prefilter selects the few rules whose regexes are evaluated. Each match is a detection over a word
span. A detection is suppressed if it overlaps one of higher priority or is contained in one of
equal priority. Only detections are shuffled, never texts.
"""

import json
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from importlib.resources import files
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DOCUMENT_KEYS = ["doc_id", "text_hash"]
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Rule:
    """A regex over normalized words, applied to texts that contain any of the ``keywords``.

    ``priority`` is also the confidence in percent. A rule without a label only suppresses others.
    The label of a ``base`` rule is reported even if its detection is suppressed.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    base: bool = False


BASE_RULES = (
    Rule("gpl", ("gnu",), "gnu general public license", 70, base=True),
    Rule("apache", ("apache",), "apache license", 70, base=True),
    Rule("cc-by", ("cc",), "cc by", 70, base=True),
    Rule("mit", ("mit",), "mit license", 70, base=True),
)


def parse_rules(rules_text: str) -> list[Rule]:
    """Parse rules in the format documented in ``license_rules.txt``."""
    rules, priority = [], 0
    for line in rules_text.splitlines():
        if header := re.match(r"\[(\d+)]", line):
            priority = int(header[1])
        elif line.strip() and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            rules.append(
                Rule(
                    label.strip("-") or None, (*keywords.split(","),), pattern, priority
                )
            )
    return rules


def load_default_rules() -> list[Rule]:
    rules_text = (files(__package__) / "license_rules.txt").read_text("utf-8")
    return [*BASE_RULES, *parse_rules(rules_text)]


def scan_licenses(
    documents: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Return (doc_id, n_words, labels, score, detections) per distinct ``doc_id`` and ``text``.

    ``detections`` lists every match as (start_word, end_word, rule, label, base, suppressed), with
    zero-based, end-exclusive word offsets. ``labels`` holds the sorted, distinct labels of
    unsuppressed and base-rule detections. ``score`` (0 to 1) is the highest confidence among
    labelled, unsuppressed detections. Null text is treated as empty, duplicate rows count once,
    extra columns are ignored, and empty input returns an empty result.
    """
    rules = load_default_rules() if rules is None else rules
    matches = _with_suppression(
        _match_rules(documents, rules), {rule.priority for rule in rules}
    )
    detection = F.struct(
        "start_word", "end_word", "rule", "label", "base", "suppressed"
    )
    return (
        matches.groupBy(*DOCUMENT_KEYS, "n_words")
        .agg(
            F.expr(
                "sort_array(collect_set(if(base OR NOT suppressed, label, NULL))) AS labels"
            ),
            F.expr("max(if(label IS NULL OR suppressed, 0, priority)) / 100 AS score"),
            F.sort_array(
                F.collect_list(F.when(F.col("rule").isNotNull(), detection))
            ).alias("detections"),
        )
        .drop("text_hash")
    )


def _match_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per match with its rule's properties. A null ``rule`` marks a non-match."""
    rule_ids_by_keyword = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords:
            rule_ids_by_keyword[keyword].append(rule_id)
    keyword_map = _nested_literal(rule_ids_by_keyword, "map<string, array<int>>")
    patterns = _nested_literal(
        [f" (?:{rule.pattern})(?= )" for rule in rules], "array<string>"
    )
    properties = _nested_literal(
        [
            {"label": rule.label, "priority": rule.priority, "base": rule.base}
            for rule in rules
        ],
        "array<struct<label: string, priority: int, base: boolean>>",
    )

    # Normalize to one space before each word plus a trailing one, so space counts give word counts.
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    normalized = F.regexp_replace(
        F.concat(F.lit(" "), lowercased, F.lit(" ")), SEPARATOR_PATTERN, " "
    )
    keywords = F.array_intersect(F.split("words", " "), F.map_keys(keyword_map))
    candidates = F.array_distinct(
        F.flatten(F.transform(keywords, lambda word: keyword_map[word]))
    )
    pattern = patterns[F.col("rule")]
    spans = F.zip_with(
        F.slice(F.split("words", pattern), 1, F.size("matches")),
        "matches",
        lambda gap, match: F.struct(
            _count_spaces(gap).alias("skipped"), _count_spaces(match).alias("taken")
        ),
    )
    matches = (
        documents.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), normalized.alias("words")
        )
        .withColumn("n_words", _count_spaces(F.col("words")) - 1)
        .withColumn("rule", F.explode_outer(candidates))
        .withColumn("matches", F.regexp_extract_all("words", pattern, 0))
        .select(
            "*",
            F.posexplode_outer(F.when(F.size("matches") > 0, spans)).alias(
                "nth", "step"
            ),
        )
        .selectExpr(
            *DOCUMENT_KEYS,
            "n_words",
            "if(nth IS NULL, NULL, rule) AS rule",
            "nth",
            "step.*",
        )
        .distinct()
        .repartition(*DOCUMENT_KEYS)
    )
    match_window = Window.partitionBy(*DOCUMENT_KEYS, "rule").orderBy("nth")
    end_word = F.sum(F.expr("skipped + taken")).over(match_window)
    return (
        matches.withColumns({"end_word": end_word, "own": properties[F.col("rule")]})
        .withColumn("start_word", F.expr("end_word - taken"))
        .select(*DOCUMENT_KEYS, "n_words", "rule", "start_word", "end_word", "own.*")
    )


def _with_suppression(detections: DataFrame, priorities: set[int]) -> DataFrame:
    """Add the ``suppressed`` flag using two window passes per text to avoid pairwise comparison."""
    priority = F.col("priority")
    start = F.col("start_word")
    end = F.col("end_word")
    preceding = Window.partitionBy(*DOCUMENT_KEYS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier = preceding.orderBy(start, end.desc(), "rule")
    later = preceding.orderBy(start.desc(), end, F.desc("rule"))

    def max_over(value: Column, window: WindowSpec, margin: int) -> Column:
        """Return the max ``value`` among window rows whose priority is at least ``margin`` higher."""
        max_per_level = (
            F.when(
                priority == level,
                F.max(F.when(priority >= level + margin, value)).over(window),
            )
            for level in sorted(priorities)
        )
        return F.coalesce(*max_per_level, F.lit(-(2**62)))

    contained = max_over(end, earlier, margin=0) >= end
    overlapped = (max_over(end, earlier, margin=1) > start) | (
        max_over(-start, later, margin=1) > -end
    )
    return detections.withColumn("suppressed", contained | overlapped)


def _count_spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))).cast(
        "long"
    )


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from JSON. Constant folding ensures it is parsed only once."""
    return F.from_json(F.lit(json.dumps(value)), schema)
