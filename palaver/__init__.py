"""palaver: chat-export analytics on Spark.

Turns uploaded chat exports (one row per text line) into a typed ``messages``
table and computes, for every chat and every participant at once, who writes
most, how much media is shared, the busiest dates and times, the most repeated
messages, words, long words, flagged words and smileys, and the longest streaks
of activity and silence. Every job is a lazy DataFrame plan built from native
Spark expressions, so one job covers any number of chats.
"""

__all__ = ["config"]
