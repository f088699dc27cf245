"""Allow and block rules that match URLs by domain and path prefix, from a few rules to a full blocklist.

The longest matching rule wins. Ties go to a blocking rule, then to the lexicographically smallest rule.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.corpus import stored
from trendlens.operators.joins import look_up

ALLOW, BLOCK = "allow", "block"
_RULES_SCHEMA = "verdict string, host string, path string"
# Up to this many rules are inlined as one expression to avoid a shuffle. Larger sets are joined as a table.
_MAX_INLINE_RULES = 64


class Rule(NamedTuple):
    """A verdict for URLs on a lower-case host or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


Rules = Sequence[Rule] | DataFrame


def apply_rules(urls: DataFrame, rules: Rules) -> DataFrame:
    """Add the best matching ``rule`` and its ``verdict`` to rows with ``host`` and ``path``; null if none matches.

    A DataFrame of rules has the columns of :class:`Rule` and may be of any size. Null paths in it are treated
    as empty, rules are deduplicated, and rules with a null host or an unknown verdict are ignored.
    """
    if isinstance(rules, DataFrame):
        matched = look_up(
            urls, _match_rule_table(urls, rules), ["host", "path"], "left"
        )
    elif len(rules) > _MAX_INLINE_RULES:
        return apply_rules(
            urls, urls.sparkSession.createDataFrame(rules, _RULES_SCHEMA)
        )
    else:
        matched = urls.withColumn("fit", _match_inline_rules(rules))
    return matched.select(*urls.columns, "fit.rule", "fit.verdict")


def _rule_sort_key(verdict: Column, host: Column, path: Column) -> Column:
    """Build a struct that sorts the highest-precedence rule first."""
    rule = F.concat(host, path)
    sort_fields = (-F.length(rule)).alias("shortness"), (verdict != BLOCK).alias(
        "is_lenient"
    )
    return F.struct(*sort_fields, rule.alias("rule"), verdict.alias("verdict"))


def _match_inline_rules(rules: Sequence[Rule]) -> Column:
    host = F.col("host")
    path = F.col("path")
    null_string = F.lit(None).cast("string")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            _rule_sort_key(*map(F.lit, rule)),
        )
        for rule in rules
    ]
    return (
        F.array_min(F.array(*matches))
        if matches
        else _rule_sort_key(null_string, null_string, null_string)
    )


def _match_rule_table(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best match (``fit``) for each distinct ``host`` and ``path`` that has one, using only equi-joins.

    Each host is joined to the path prefix lengths of the rules on its parent domains. Each URL then
    looks up only prefixes of those lengths, which avoids a cross join of a domain's pages and rules.
    """
    rules = rules.where(F.col("verdict").isin(ALLOW, BLOCK) & F.col("host").isNotNull())
    domain = F.col("host").alias("domain")
    prefix = F.coalesce("path", F.lit("")).alias("prefix")
    rules = rules.select("verdict", domain, prefix)
    rules = stored(
        rules.groupBy("domain", "prefix").agg(
            F.min(_rule_sort_key(*map(F.col, rules.columns))).alias("fit")
        )
    )
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    max_labels = rules.agg(F.max(_label_count("domain"))).first()[0] or 1

    label_counts = F.explode(
        F.sequence(F.lit(1), F.least(_label_count("host"), F.lit(max_labels)))
    ).alias("labels")
    domains = urls.select("host").distinct().select("host", label_counts)
    domains = look_up(
        domains.withColumn("domain", F.expr("substring_index(host, '.', -labels)")),
        prefix_lengths,
        ["domain"],
    )
    domains_by_host = domains.groupBy("host").agg(
        F.collect_list(F.struct("domain", "lengths")).alias("domains")
    )

    candidates = (
        look_up(urls.select("host", "path"), domains_by_host, ["host"])
        .select("host", "path", F.inline("domains"))
        .select("host", "path", "domain", F.explode("lengths").alias("length"))
        .where(F.col("length") <= F.length("path"))
        .withColumn("prefix", F.left("path", F.col("length")))
    )
    return stored(
        look_up(candidates, rules, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(F.min("fit").alias("fit"))
    )


def _label_count(host_col: str) -> Column:
    return F.regexp_count(host_col, F.lit(r"\.")) + 1
