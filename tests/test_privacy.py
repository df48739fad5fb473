"""Copies of chats that do not show who wrote them."""

import hashlib
import tempfile

from helpers import files_df, lines_df
from palaver.plans import pipeline

# Made-up lines. The first name is part of the second; others hold pattern characters.
CHATS = {
    "Ann.txt": [
        "1/1/16, 9:00 AM - Ann: Ann Lee met Ann, Anna and ann",
        "1/1/16, 9:01 AM - Ann Lee: 7Ann Ann7 éAnn \U00020000Ann (Ann)Ann Ann",
        "and Ann again",
        "1/1/16, 9:02 AM - B. (x|y) $1\\E: Person 1 saw B. (x|y) $1\\E and Bo",
        "1/1/16, 9:03 AM - Ann added Cy",
        "1/1/16, 9:04 AM - Ann: Cy: Ann",
        "1/1/16, Ann",
    ],
    "b": ["[1/1/16, 9:00] Bo: Ann and Bo😂", "[1/1/16, 9:01] Bo left"],
    "c": ["1/1/16, 9:00 AM - Cy left"],
}


def test_names_are_replaced(spark):
    out = tempfile.mkdtemp(prefix="pseudonyms-")
    lines, files = lines_df(spark, CHATS), files_df(spark, [])
    digest = {c: hashlib.sha256(f"pepper{c}".encode()).hexdigest() for c in CHATS}
    for _ in range(2):
        got = pipeline.pseudonymise_exports(spark, lines, files, out, "pepper")
        assert {(r.chat_id, r.msg_no): (r.sender, r.text) for r in got.collect()} == {
            (digest["Ann.txt"], 1): ("Person 1", "Person 2 met Person 1, Anna and ann"),
            (digest["Ann.txt"], 2): ("Person 2", "7Ann Ann7 éAnn \U00020000Ann (Person 1)Person 1 Person 1\nand Person 1 again"),
            (digest["Ann.txt"], 3): ("Person 3", "Person 1 saw Person 3 and Bo"),
            (digest["Ann.txt"], 4): ("Whatsapp Notification", "unavailable"),
            (digest["Ann.txt"], 5): ("Person 1", "Cy: Person 1"),
            (digest["Ann.txt"], 6): ("unavailable", "unavailable"),
            (digest["b"], 1): ("Person 1", "Ann and Person 1😂"),
            (digest["b"], 2): ("Whatsapp Notification", "unavailable"),
            (digest["c"], 1): ("Whatsapp Notification", "unavailable"),
        }
        names = spark.read.parquet(f"{out}/names").collect()
        assert len(names) == 4 and ("b", "Bo", "Person 1") in {tuple(r) for r in names}
