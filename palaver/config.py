"""Labels, limits and character sets shared by the jobs."""

# Sender given to system lines ("Ann left", "Ann created group ..."): the
# messaging app's name followed by " Notification".
NOTIFICATION_LABEL = "Whatsapp Notification"

# Stand-in for a field that a header line does not carry.
UNAVAILABLE = "unavailable"

# Text the phone writes in place of an attachment.
MEDIA_PLACEHOLDER = "<Media omitted>"

# Pieces of a split text that are not words: the empty piece between two
# spaces and the two halves of the media placeholder.
STOP_TOKENS = ("", "<Media", "omitted>")

# The 18 smileys whose use is counted.
SMILEYS = "😊😌😞😀😝😜😘😍😋😂😁😉😐😭😳😬😄😇"

# Date order of an export when its catalog entry does not say.
DEFAULT_DATE_FORMAT = "M/d/yy"
DAY_FIRST_DATE_FORMAT = "d/M/yy"

# Number of ranked items kept per statistic: (whole chat, one sender).
LIMITS = {
    "senders": (50, 1),
    "dates": (5, 3),
    "times": (5, 3),
    "texts": (5, 3),
    "words": (5, 3),
    "long_words": (10, 4),
    "flagged_words": (10, 5),
    "smileys": (10, 5),
}

# Tokens must be longer than this many UTF-16 code units to be long words.
LONG_WORD_MIN_UNITS = 5

# Rows per block when a per-chat sequence is numbered in pieces (see
# palaver.functions.ordered); keeps one huge chat from landing in one task.
SEQUENCE_BLOCK = 1 << 17
