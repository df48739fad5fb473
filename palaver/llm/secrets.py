"""Secrets in texts: plain matches, and weaker parts of a credential that stand together.

Passwords and tokens that are named as such, access key identifiers and long
hexadecimal strings count wherever they stand. A user name, a short password, a
random-looking string or a server address means little alone. These weak parts are
reported only where the parts that complete them stand within a few hundred
characters: an identifier needs a secret, a secret an identifier, an address both.

Texts are searched once. What is kept of them are kinds and positions, never the
secrets themselves.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palaver.sources.tables import read_table, stored

# Parts of one credential start at most this many characters apart.
SCOPE = 300

ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""


class Kind(NamedTuple):
    """What to look for. ``shortest`` bounds the length of the match, or of its value where there is a ``lead``."""

    name: str
    role: str
    pattern: str
    shortest: int = 1
    lead: str | None = None
    base: bool = False


NAMED_SECRET = rf"(?i)(password|passwd|secret|token|api_?key){ASSIGNMENT}([A-Za-z0-9+/_.=-]+)"
NAMED_LEAD = rf"^[A-Za-z_]+{ASSIGNMENT}"

# In the order in which spans with the same start are listed.
KINDS = (
    Kind("assign", "secret", NAMED_SECRET, 8, NAMED_LEAD, True),
    Kind("access", "identifier", "AKIA[A-Z0-9]+", 16, None, True),
    Kind("hex", "secret", "(?<![0-9a-f])[0-9a-f]{32,}", 32, None, True),
    Kind("login", "identifier", rf"(?i)\b(?:user(?:name|_?id)?|login|account|client_?id|key_?id){ASSIGNMENT}[A-Za-z0-9+/_.@=-]+"),
    Kind("short", "secret", NAMED_SECRET, 4, NAMED_LEAD),
    Kind(
        "random",
        "secret",
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}",
    ),
    Kind(
        "address",
        "endpoint",
        rf"(?i)\b(?:https?|ftps?|sftp|ssh|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s\"'<>]+"
        rf"|\b(?:host(?:name)?|server|endpoint){ASSIGNMENT}[A-Za-z0-9_.:-]+",
    ),
)
BASE_KINDS = [kind.name for kind in KINDS if kind.base]


def _matches(text: Column, number: int) -> Column:
    """All leftmost matches of a kind: (number, characters since the last match, length, length of the value)."""
    kind = KINDS[number]
    value = lambda match: F.regexp_replace(match, "(?i)" + kind.lead, "") if kind.lead else match
    found = F.zip_with(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        F.split(text, kind.pattern, -1),
        lambda match, gap: F.struct(
            F.lit(number).alias("number"), F.length(gap).alias("gap"), F.length(match).alias("length"), F.length(value(match)).alias("value")
        ),
    )
    # the text after the last match has no match to go with
    found = F.filter(found, lambda hit: hit["length"].isNotNull())
    return F.when(text.rlike(kind.pattern), found).otherwise(F.array().cast("array<struct<number:int,gap:int,length:int,value:int>>"))


def _placed(hits: DataFrame) -> DataFrame:
    """One row per match: row, number, start, end, role, base, in characters from the start of the text."""
    each = hits.select("row", F.posexplode("hits").alias("nth", "hit")).select("row", "nth", "hit.*").repartition("row")
    so_far = Window.partitionBy("row", "number").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    about = F.array(*[F.struct(F.lit(k.shortest).alias("shortest"), F.lit(k.role).alias("role"), F.lit(k.base).alias("base")) for k in KINDS])
    placed = each.withColumns({"end": end, "about": about[F.col("number")]}).where("value >= about.shortest")
    placed = placed.select("row", "number", (F.col("end") - F.col("length")).alias("start"), "end", "about.role", "about.base")
    # a weak part inside a plain match, or at its start, says nothing new
    before = Window.partitionBy("row").orderBy("start", "number").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max(F.when(F.col("base"), F.col("end"))).over(before) > F.col("start"), F.lit(False))
    return placed.withColumn("covered", covered).where("base or not covered").drop("covered")


def _completed(placed: DataFrame, scope: int) -> DataFrame:
    """The weak parts whose missing parts stand within ``scope`` characters.

    Stretches of ``scope`` characters are joined with themselves and their neighbours.
    Of the parts of one role in a stretch only the first and last matter, so
    a text full of candidates gives no pairs of all with all.
    """
    stretch = F.floor(F.col("start") / scope)
    ends = placed.groupBy("row", "role", stretch.alias("stretch")).agg(F.min("start").alias("first"), F.max("start").alias("last"))
    near = ends.select("row", F.col("role").alias("other"), "first", "last", F.explode(F.array(*[F.col("stretch") + i for i in (-1, 0, 1)])).alias("stretch"))
    pairs = placed.where("not base").withColumn("stretch", stretch).join(near, ["row", "stretch"])
    within = (F.col("first") <= F.col("start") + scope) & (F.col("last") >= F.col("start") - scope)
    met = pairs.where(within).groupBy("row", "number", "start", "end", "role")
    met = met.agg(F.bool_or(F.col("other") == "secret").alias("secret"), F.bool_or(F.col("other") == "identifier").alias("identifier"))
    complete = F.when(F.col("role") == "identifier", F.col("secret")).when(F.col("role") == "secret", F.col("identifier"))
    return met.where(complete.otherwise(F.col("secret") & F.col("identifier"))).select("row", "number", "start", "end")


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The secrets of every document.

    Columns: doc_id and spans, an array of (start, kind_no, end, kind) in order of
    start, in characters, end exclusive; kind_no is the place in KINDS. Each row
    gives one row, repeated ones too. A null or empty text has no spans, and an
    empty table gives no rows. Other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hits = F.concat(*[_matches(text, number) for number in range(len(KINDS))])
    hits = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", hits.alias("hits")), "secret-hits")
    placed = _placed(hits.where(F.size("hits") > 0))
    kept = placed.where("base").select("row", "number", "start", "end").unionByName(_completed(placed, scope))
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    span = F.struct("start", F.col("number").alias("kind_no"), "end", names[F.col("number")].alias("kind"))
    spans = kept.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    return hits.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the folder's documents, as counts and positions."""
    found = find_secrets(read_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
