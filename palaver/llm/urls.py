"""Allow and block rules for URLs, looked up in a trie.

A rule names a host, and with it all subdomains, and the start of a path. The
trie's edges are the host's labels from the last to the first, then the path's
segments, so one walk finds every rule that fits. The longest one decides.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.sources.tables import read_table

# (verdict, host, path start)
Rule = tuple[str, str, str]

RULES: tuple[Rule, ...] = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# A trie of up to this many rules (about 50 MB) is sent to every task. Longer
# lists are joined as a table.
TRIE_RULES = 100_000

JUDGE_URLS_SQL = r"""
with p as (
  select page_id, coalesce(nullif(regexp_extract(url, '^(?s:.*?)://([^/?#]*)([^?#]*)', 0), ''), '') as hit,
         translate(regexp_extract(url, '^(?s:.*?)://([^/?#]*)([^?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
         regexp_extract(url, '^(?s:.*?)://([^/?#]*)([^?#]*)', 2) as path
  from pages
), r(verdict, rule_host, rule_path) as (
  values ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), f as (
  select page_id, first(rule_host || rule_path order by length(rule_host) desc, length(rule_path) desc) as rule,
         first(verdict order by length(rule_host) desc, length(rule_path) desc) as verdict
  from p join r on ('.' || host) like ('%.' || rule_host) and starts_with(path, rule_path)
  group by page_id
)
select page_id, coalesce(host, '') as host, coalesce(path, '') as path, rule, coalesce(verdict, 'allow') as verdict
from p left join f using (page_id)
"""


class RuleTrie:
    """Rules under their host labels and path segments."""

    def __init__(self, rules: Sequence[Rule]):
        self.root: dict = {}
        for verdict, host, path in rules:
            *segments, start = path.split("/")
            node = self.root
            for edge in [*reversed(host.split(".")), *("/" + s for s in segments)]:
                node = node.setdefault(edge, {})
            # a path's last piece needs only be the start of the URL's segment; a host label may be empty, but not None
            node.setdefault(None, []).append((start, host + path, verdict))

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits and its verdict: the longer host, then the longer path."""
        best: tuple = (-1, -1, None, None)
        segments = path.split("/")
        node, depth = self.root, 0
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            depth += 1
            inner = node
            for i, segment in enumerate(segments):
                for start, rule, verdict in inner.get(None, ()):
                    if segment.startswith(start):
                        best = max(best, (depth, len(rule), rule, verdict), key=lambda x: x[:2])
                inner = inner.get("/" + segment)
                if inner is None:
                    break
        return best[2], best[3]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lowered."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, the rule that decides, and the verdict.

    Of the rules that fit, the one with the longest host and then the longest path
    decides. Without one, ``rule`` is null and the verdict is ``default``. A null
    URL, or one without ``://``, has an empty host and path. Repeated rows are
    judged each on its own; an empty table gives no rows.
    """
    found = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    hits = _by_trie(found, rules) if len(rules) <= TRIE_RULES else _by_join(found, rules)
    return hits.select("page_id", "host", "path", "hit.rule", F.coalesce("hit.verdict", F.lit(default)).alias("verdict"))


def _by_trie(found: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    trie = found.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def look_up(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        hits = [trie.value.find(host, path) for host, path in zip(hosts, paths, strict=True)]
        return pd.DataFrame(hits, columns=["rule", "verdict"], dtype=object)

    return found.withColumn("hit", look_up("host", "path"))


def _by_join(found: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The same decision from a join on every parent domain of a host."""
    table = found.sparkSession.createDataFrame(rules, "verdict string, rule_host string, rule_path string")
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    urls = found.select("host", "path").distinct()
    fits = (
        urls.withColumn("rule_host", F.explode(parents))
        .join(table, "rule_host")
        .where(F.expr("startswith(path, rule_path)"))
        .groupBy("host", "path")
        .agg(
            F.max_by(
                F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"),
                F.struct(F.length("rule_host"), F.length("rule_path")),
            ).alias("hit")
        )
    )
    return found.join(fits, ["host", "path"], "left")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's pages judged by RULES."""
    return judge_urls(read_table(spark, folder, "pages"))
