"""From export lines to the typed ``messages`` table.

An export is a sequence of lines. A line that opens with a date and a comma
starts a message (a *header*); every other line continues the message before
it. Every chat of a corpus is parsed in one distributed plan that never
collects message data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palaver.config import (
    DAY_FIRST_DATE_FORMAT,
    NOTIFICATION_LABEL,
    SEQUENCE_BLOCK,
    UNAVAILABLE,
)
from palaver.functions.ordered import block_of, running_sum
from palaver.functions.text import (
    drop_leading_bom,
    is_bracketed_header,
    is_header_line,
    parse_export_date,
    strip_controls,
)
from palaver.sources.tables import stored

MESSAGE_COLUMNS = [
    "chat_id",
    "msg_no",
    "date_raw",
    "time_raw",
    "sender",
    "text",
    "kind",
    "msg_date",
]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_header`` to each line; drop one leading byte-order mark.

    Columns: chat_id, line_no, line, is_header.
    """
    line = drop_leading_bom(F.col("line"))
    return lines.select(
        "chat_id", "line_no", line.alias("line"), is_header_line(line).alias("is_header")
    )


def header_fields(
    line: Column, notification_label: str = NOTIFICATION_LABEL, time_end: str = "-"
) -> dict[str, Column]:
    """Split a header line into date, time, sender, body and kind.

    The date ends at the first comma and the clock time at the first dash
    after it. The sender runs from that dash to the next colon and the body
    follows it. A header with no body text after the sender part is a system
    notification; one with nothing after the dash is malformed. In the bracketed
    layout the date follows ``[`` and ``time_end`` is ``]``.
    """
    end = rf"\{time_end}"
    rest = F.regexp_extract(line, r"(?s)^[^,]*,(.*)\z", 1)
    date_part = F.regexp_extract(line, r"^\[?([^,]*),", 1)
    time_part = strip_controls(F.regexp_extract(rest, rf"(?s)^([^{end}]*)", 1))
    g3 = F.regexp_extract(rest, rf"(?s)^[^{end}]*{end}([^:]*)", 1)
    g4 = F.regexp_extract(rest, rf"(?s)^[^{end}]*{end}[^:]*:(.*)\z", 1)
    g3t = strip_controls(g3)
    empty = rest == ""
    unav = F.lit(UNAVAILABLE)
    kind = (
        F.when(empty, "malformed")
        .when(g4 != "", "message")
        .when(g3 != "", "notification")
        .otherwise("malformed")
    )
    sender = (
        F.when(empty, unav)
        .when(g4 != "", g3t)
        .when(g3 != "", F.lit(notification_label))
        .otherwise(unav)
    )
    body = (
        F.when(empty, unav)
        .when(g4 != "", strip_controls(g4))
        .when(g3t != "", g3t)
        .otherwise(unav)
    )
    return {
        "date_raw": F.when(empty, unav).otherwise(date_part),
        "time_raw": F.when(empty, unav).otherwise(time_part),
        "sender": sender,
        "body": body,
        "kind": kind,
    }


def parse_headers(lines: DataFrame, notification_label: str = NOTIFICATION_LABEL) -> DataFrame:
    """One row per header line with its fields.

    Columns: chat_id, line_no, date_raw, time_raw, sender, body, kind.
    """
    heads = classify_lines(lines).where("is_header")
    f = header_fields(F.col("line"), notification_label)
    return heads.select("chat_id", "line_no", *[f[c].alias(c) for c in f])


def number_messages(classified: DataFrame, block_size: int = SEQUENCE_BLOCK) -> DataFrame:
    """Add ``msg_no``: the number of header lines up to and including each line.

    Lines before a chat's first header get 0. Chats are numbered in blocks of
    ``block_size`` line numbers, so a huge chat is spread over many tasks.
    """
    return running_sum(
        classified,
        ["chat_id"],
        ["line_no"],
        F.col("is_header").cast("int"),
        "msg_no",
        block_of("line_no", block_size),
    )


def _message_parts(classified: DataFrame, block_size: int, catalog: DataFrame | None = None) -> DataFrame:
    """Lines grouped into message parts without a second shuffle of lines.

    Lines are numbered inside (chat, block) windows and offset by a small
    per-block table, which also tells whether the next block opens with a
    continuation line. Grouping by (chat, block, msg_no) keeps the window's
    partitioning, so a message wholly inside a block is assembled where its
    lines already are. Only a message that runs into the next block, and the
    headless fragments it leaves there, are regrouped by (chat, msg_no).
    ``catalog`` (chat_id, file) joins the per-block table, so lines and messages
    are never joined on the chat alone, which would gather a huge chat in one task.
    Columns: chat_id, msg_no, header, cont (array of (line_no, line)), file.
    """
    blk = "__blk"
    d = classified.withColumn(blk, block_of("line_no", block_size)).withColumn(
        "__h", F.col("is_header").cast("long")
    )
    w = Window.partitionBy("chat_id", blk).orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("__local", F.sum("__h").over(w))
    blocks = d.groupBy("chat_id", blk).agg(
        F.sum("__h").alias("__tot"), F.min_by("is_header", "line_no").alias("__first_header")
    )
    wb = Window.partitionBy("chat_id").orderBy(blk)
    blocks = blocks.select(
        "chat_id",
        blk,
        F.coalesce(F.sum("__tot").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"),
        "__tot",
        F.coalesce(~F.lead("__first_header").over(wb), F.lit(False)).alias("__runs_on"),
    )
    if catalog is None:
        blocks = blocks.withColumn("file", F.lit(None).cast("struct<day_first: boolean>"))
    else:
        blocks = blocks.join(catalog, "chat_id", "left")
    numbered = (
        d.join(blocks, ["chat_id", blk], "inner")
        .withColumn("msg_no", F.col("__local") + F.col("__off"))
        .where(F.col("msg_no") > 0)
    )
    parts = numbered.groupBy("chat_id", blk, "msg_no").agg(
        F.max(F.when(F.col("is_header"), F.col("line"))).alias("header"),
        F.collect_list(F.when(~F.col("is_header"), F.struct("line_no", "line"))).alias("cont"),
        F.max(F.col("__off") + F.col("__tot")).alias("__last"),
        F.max("__runs_on").alias("__runs_on"),
        F.first("file").alias("file"),
    )
    crosses = F.col("header").isNull() | ((F.col("msg_no") == F.col("__last")) & F.col("__runs_on"))
    whole = parts.where(~crosses).select("chat_id", "msg_no", "header", "cont", "file")
    joined = (
        parts.where(crosses)
        .groupBy("chat_id", "msg_no")
        .agg(F.max("header").alias("header"), F.flatten(F.collect_list("cont")).alias("cont"), F.first("file").alias("file"))
        .where(F.col("header").isNotNull())
    )
    return whole.unionByName(joined)


def assemble_messages(
    lines: DataFrame,
    files: DataFrame | None = None,
    *,
    notification_label: str = NOTIFICATION_LABEL,
    block_size: int = SEQUENCE_BLOCK,
    file_columns: Sequence[str] = (),
) -> DataFrame:
    """Build ``messages`` from export lines.

    Continuation lines are appended, unchanged and in line order, to the body
    of the header before them, each after a line feed. Lines before a chat's
    first header are dropped. ``msg_date`` reads ``date_raw`` in the chat's
    catalog date order (``files.date_format``; month first when unknown).
    ``file_columns`` of the catalog are added to every message; they are null
    for files without a catalog row.
    """
    catalog = None
    if files is not None:
        day_first = (F.col("date_format") == DAY_FIRST_DATE_FORMAT).alias("day_first")
        catalog = files.select("chat_id", F.struct(day_first, *file_columns).alias("file"))
    return _put_together(classify_lines(lines), catalog, notification_label, block_size, file_columns)


def assemble_mixed_messages(
    lines: DataFrame,
    files: DataFrame,
    *,
    notification_label: str = NOTIFICATION_LABEL,
    block_size: int = SEQUENCE_BLOCK,
) -> DataFrame:
    """Build ``messages`` from exports with dashed or with bracketed headers.

    A file with more bracketed headers (``[date, time] sender: text``) than dashed
    ones is bracketed; both kinds then start a message. In other files a bracketed
    line is ordinary text. Adds ``layout`` to the columns of assemble_messages.
    """
    both = classify_lines(lines).withColumns(
        {"bracketed": is_bracketed_header(F.col("line")), "part": block_of("line_no", block_size)}
    )
    lead = F.count_if("bracketed") - F.count_if("is_header")
    # one row per block, so that no step gathers the lines of a huge file
    parts = stored(both.groupBy("chat_id", "part").agg(lead.alias("lead")), "header-counts")
    more = F.sum("lead").over(Window.partitionBy("chat_id")) > 0
    parts = parts.select("chat_id", "part", F.when(more, "bracketed").otherwise("dashed").alias("layout"))
    starts = F.col("is_header") | (F.col("bracketed") & (F.col("layout") == "bracketed"))
    classified = both.join(parts, ["chat_id", "part"]).select("chat_id", "line_no", "line", starts.alias("is_header"))
    day_first = (F.col("date_format") == DAY_FIRST_DATE_FORMAT).alias("day_first")
    layouts = parts.select("chat_id", "layout").distinct()
    catalog = layouts.join(files.select("chat_id", day_first), "chat_id", "left").select("chat_id", F.struct("day_first", "layout").alias("file"))
    return _put_together(classified, catalog, notification_label, block_size, ["layout"])


def _put_together(
    classified: DataFrame, catalog: DataFrame | None, notification_label: str, block_size: int, file_columns: Sequence[str]
) -> DataFrame:
    grouped = _message_parts(classified, block_size, catalog).withColumn("cont", F.array_sort("cont"))
    f = header_fields(F.col("header"), notification_label)
    if "layout" in file_columns:
        other = header_fields(F.col("header"), notification_label, "]")
        f = {c: F.when(F.col("header").startswith("["), other[c]).otherwise(f[c]) for c in f}
    text = F.when(F.size("cont") == 0, f["body"]).otherwise(
        F.concat(f["body"], F.lit("\n"), F.array_join(F.col("cont.line"), "\n"))
    )
    msgs = grouped.select(
        "chat_id",
        "msg_no",
        f["date_raw"].alias("date_raw"),
        f["time_raw"].alias("time_raw"),
        f["sender"].alias("sender"),
        text.alias("text"),
        f["kind"].alias("kind"),
        "file",
    )
    day_first = F.coalesce(F.col("file.day_first"), F.lit(False))
    return msgs.withColumn("msg_date", parse_export_date(F.col("date_raw"), day_first)).select(
        *MESSAGE_COLUMNS, *[F.col(f"file.{c}").alias(c) for c in file_columns]
    )


def messages_from(messages: DataFrame, sender: str) -> DataFrame:
    """Messages of one sender, compared exactly (case, spaces, marks)."""
    return messages.where(F.col("sender") == F.lit(sender))


def _sql_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\x{{0}}-\\x{{20}}]+|[\\x{{0}}-\\x{{20}}]+$', '', 'g')"


def _sql_lines(label: str) -> str:
    """DuckDB SQL: every line after a chat's first header, with its msg_no and,
    on header lines, the parsed fields."""
    lab = label.replace("'", "''")
    return f"""
    cl AS (
      SELECT chat_id, line_no, regexp_replace(line, '^\\x{{FEFF}}', '') AS line
      FROM export_lines
    ), hd AS (
      SELECT *, regexp_matches(line, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{1,2}},') AS is_header
      FROM cl
    ), nb AS (
      SELECT *, sum(CASE WHEN is_header THEN 1 ELSE 0 END) OVER (
        PARTITION BY chat_id ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS msg_no
      FROM hd
    ), hf AS (
      SELECT chat_id, msg_no, line_no, is_header, line,
             regexp_extract(line, '^([^,]*),', 1) AS d0,
             regexp_extract(line, '(?s)^[^,]*,(.*)$', 1) AS r
      FROM nb WHERE msg_no > 0
    ), hg AS (
      SELECT *, regexp_extract(r, '(?s)^[^-]*-([^:]*)', 1) AS g3,
                regexp_extract(r, '(?s)^[^-]*-[^:]*:(.*)$', 1) AS g4,
                {_sql_trim("regexp_extract(r, '(?s)^([^-]*)', 1)")} AS t0
      FROM hf
    ), pieces AS (
      SELECT chat_id, msg_no, line_no, is_header, line,
        CASE WHEN NOT is_header THEN NULL WHEN r = '' THEN 'unavailable' ELSE d0 END AS date_raw,
        CASE WHEN NOT is_header THEN NULL WHEN r = '' THEN 'unavailable' ELSE t0 END AS time_raw,
        CASE WHEN NOT is_header THEN NULL WHEN r = '' THEN 'unavailable'
             WHEN g4 <> '' THEN {_sql_trim("g3")}
             WHEN g3 <> '' THEN '{lab}' ELSE 'unavailable' END AS sender,
        CASE WHEN NOT is_header THEN line WHEN r = '' THEN 'unavailable'
             WHEN g4 <> '' THEN {_sql_trim("g4")}
             WHEN {_sql_trim("g3")} <> '' THEN {_sql_trim("g3")}
             ELSE 'unavailable' END AS piece,
        CASE WHEN NOT is_header THEN NULL WHEN r = '' THEN 'malformed'
             WHEN g4 <> '' THEN 'message' WHEN g3 <> '' THEN 'notification'
             ELSE 'malformed' END AS kind
      FROM hg
    )"""


def messages_sql(label: str = NOTIFICATION_LABEL) -> str:
    """DuckDB SQL for the messages table over views export_lines and export_files.

    Ends with a CTE named ``m``; append a SELECT that reads from it.
    """
    return f"""WITH {_sql_lines(label)},
    msgs AS (
      SELECT chat_id, msg_no, max(date_raw) AS date_raw, max(time_raw) AS time_raw,
             max(sender) AS sender, string_agg(piece, chr(10) ORDER BY line_no) AS text,
             max(kind) AS kind
      FROM pieces GROUP BY chat_id, msg_no
    ), md AS (
      SELECT g.*, coalesce(f.date_format = 'd/M/yy', false) AS day_first,
             string_split(g.date_raw, '/') AS dp
      FROM msgs g LEFT JOIN export_files f ON g.chat_id = f.chat_id
    ), m AS (
      SELECT chat_id, CAST(msg_no AS BIGINT) AS msg_no, date_raw, time_raw, sender, text, kind,
        CASE WHEN regexp_full_match(date_raw, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{1,2}}') THEN
          CAST(try_strptime('20' || lpad(dp[3], 2, '0') || '-'
            || lpad(CASE WHEN day_first THEN dp[2] ELSE dp[1] END, 2, '0') || '-'
            || lpad(CASE WHEN day_first THEN dp[1] ELSE dp[2] END, 2, '0'), '%Y-%m-%d') AS DATE)
        END AS msg_date
      FROM md
    )
    """


ASSEMBLE_MESSAGES_SQL = messages_sql() + "SELECT * FROM m"

CLASSIFY_LINES_SQL = """
SELECT chat_id, line_no, regexp_replace(line, '^\\x{FEFF}', '') AS line,
       regexp_matches(regexp_replace(line, '^\\x{FEFF}', ''),
                      '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,2},') AS is_header
FROM export_lines
"""

PARSE_HEADERS_SQL = (
    "WITH "
    + _sql_lines(NOTIFICATION_LABEL).replace("FROM nb WHERE msg_no > 0", "FROM nb WHERE is_header")
    + """
SELECT chat_id, line_no, date_raw, time_raw, sender, piece AS body, kind
FROM pieces"""
)


def on_messages(select_sql: str, ctes: str = "") -> str:
    """DuckDB SQL: ``select_sql`` over the messages CTE ``m`` (plus ``ctes``,
    each starting with a comma)."""
    return messages_sql() + ctes + "\n" + select_sql


def top_sql(keys: list[str], item: str, k: int, source: str = "m", where: str = "") -> str:
    """DuckDB SQL for a top-k ranking with the n-descending, item-ascending tie-break."""
    ks = ", ".join(keys)
    return f"""SELECT {ks}, {item}, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT {ks}, {item}, count(*) AS n,
         row_number() OVER (PARTITION BY {ks} ORDER BY count(*) DESC, {item}) AS rank
  FROM {source} {where} GROUP BY {ks}, {item}) WHERE rank <= {k}"""


MESSAGES_FROM_SQL = on_messages("SELECT * FROM m WHERE sender = 'Swap Desk Bot'")
