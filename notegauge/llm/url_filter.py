"""URL allowlists and blocklists, backed by memory-mapped arrays of sorted digests.

Pages are classified map-side, without a shuffle, so skew towards one host adds no cost. The first
lookup finds which of a URL's domains have rules, and the lengths of those rules' paths. The second
looks up only the path prefixes of those lengths, however many rules the domain has.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    get,
    least,
    lit,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
)

from notegauge.llm.columns import to_valid_utf8, row_as_struct
from notegauge.llm.digest_array import SEGMENT_BYTES, DigestArray
from notegauge.llm.workers import ship_library
from notegauge.sources.scratch import materialize_with_metric

VERDICTS = ("allow", "block")

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Neither a host nor a path can contain this character, so it is a safe delimiter for lookup keys.
_SEPARATOR = "#"


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _lower_ascii(regexp_extract(to_valid_utf8(url), _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return regexp_extract(to_valid_utf8(url), _HOST_AND_PATH, 2)


def _count_host_labels(host: Column | str) -> Column:
    return size(split(host, r"\."))


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each element of the flattened lists."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


@dataclass(frozen=True)
class UrlRules:
    """An index of URL rules distributed to the executors. Build it once and reuse it."""

    path_lengths: DigestArray
    verdicts: DigestArray
    most_labels: int

    @classmethod
    def build(cls, rules: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> UrlRules:
        """Index rules with columns ``host``, ``path`` and ``verdict`` ('allow' or 'block').

        A null path is treated as empty and matches every path. Rules without a host or verdict are
        ignored. If a rule is listed with both verdicts, 'block' takes precedence.
        """
        rules, stats = materialize_with_metric(
            rules.filter((col("host") != "") & col("verdict").isNotNull())
            .groupBy(
                _lower_ascii(col("host")).alias("host"),
                to_valid_utf8("path").alias("path"),
            )
            .agg(collect_set("verdict").alias("verdicts")),
            struct(
                F.max(_count_host_labels("host")).alias("labels"),
                F.max(get(array_except("verdicts", lit(list(VERDICTS))), 0)).alias(
                    "unknown"
                ),
            ),
        )
        if stats.unknown is not None:
            raise ValueError(
                f"a verdict must be one of {VERDICTS}, not {stats.unknown!r}"
            )
        path_lengths = rules.groupBy(col("host").alias("key")).agg(
            collect_set(F.length("path")).alias("value")
        )
        verdicts = rules.select(
            concat_ws(_SEPARATOR, "host", "path").alias("key"),
            array_max("verdicts").alias("value"),
        )
        arrays = [
            DigestArray.build(entries, segment_bytes)
            for entries in (path_lengths, verdicts)
        ]
        return cls(*arrays, most_labels=stats.labels or 1)

    def fitting(self, domains: pa.ListArray, paths: pa.Array) -> pa.ListArray:
        """Return all matching rules for each URL, given its domains and its path."""
        domain_hits, lengths = self.path_lengths.lookup(domains.flatten())
        domain_idx = domain_hits[_list_parent_indices(lengths)]
        url_idx = _list_parent_indices(domains)[domain_idx]
        hosts = domains.flatten().take(domain_idx).cast(pa.string())
        full_paths = paths.to_pylist()
        candidates = zip(url_idx.tolist(), lengths.flatten().to_pylist())
        prefixes = pa.array(
            [full_paths[i][:length] for i, length in candidates], pa.string()
        )
        rule_hits, verdicts = self.verdicts.lookup(
            pc.binary_join_element_wise(hosts, prefixes, _SEPARATOR)
        )
        rules = pa.StructArray.from_arrays(
            [hosts.take(rule_hits), prefixes.take(rule_hits), verdicts],
            ["host", "path", "verdict"],
        )
        order = np.argsort(url_idx[rule_hits])
        offsets = np.searchsorted(url_idx[rule_hits][order], np.arange(len(paths) + 1))
        return pa.ListArray.from_arrays(offsets, rules.take(order))


def apply_url_rules(
    pages: DataFrame, rules: UrlRules, default: str = "allow"
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule wins, with ties broken by the longer host. A port or user is part of the host.
    If no rule matches, ``rule`` is null and the verdict is ``default``. That includes URLs that are
    null or lack ``://``, whose host and path are empty. Rows are evaluated independently, including
    duplicates, and the four output columns replace existing columns of the same name.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    ship_library(pages.sparkSession)

    @arrow_udf("array<struct<host: string, path: string, verdict: string>>")
    def match_rules(domains: pa.Array, paths: pa.Array) -> pa.Array:
        return rules.fitting(domains, paths)

    def with_sort_key(rule: Column) -> Column:
        name = concat(rule["host"], rule["path"])
        return struct(
            F.length(name),
            F.length(rule["host"]),
            name.alias("rule"),
            rule["verdict"].alias("verdict"),
        )

    depths = sequence(lit(1), least(_count_host_labels("host"), lit(rules.most_labels)))
    domains = transform(
        depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    return (
        pages.select(
            row_as_struct(pages, "host", "path", "rule", "verdict").alias("row"),
            extract_host("url").alias("host"),
            extract_path("url").alias("path"),
        )
        .withColumn("fitting", match_rules.asNondeterministic()(domains, col("path")))
        .withColumn("best", array_max(transform("fitting", with_sort_key)))
        .select(
            "row.*",
            "host",
            "path",
            "best.rule",
            coalesce("best.verdict", lit(default)).alias("verdict"),
        )
    )
