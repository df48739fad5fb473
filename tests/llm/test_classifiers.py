"""Language, toxicity and licences: held-out accuracy and odd rows."""

import textwrap

import pytest
from pyspark.sql import functions as F

from palaver.llm import language, licenses, toxicity
from palaver.sources.tables import read_table


def test_language_of_held_out_documents(spark, sf001):
    found = language.document_languages(spark, sf001)
    docs = read_table(spark, sf001, "documents").select("doc_id", "lang")
    held = found.where("held_out").join(docs, "doc_id")
    assert found.count() == docs.count()
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_mixed_and_odd_texts(documents):
    english, german = "the house and the garden were there with them ", "der Hund und die Katze sind nicht auf dem Dach "
    model = language.train(documents((1, english * 30, "en"), (2, german * 30, "de"), (3, None, "fr"), (4, "x", None)))
    assert model.languages == ["de", "en"]
    odd = documents((1, german), (2, english * 20 + german * 9), (3, None), (4, ""), (5, "12 !?"), (6, english * 4000), (7, "ß"))
    got = {r.doc_id: r for r in language.identify(odd, model).collect()}
    assert got[1].lang_pred == "de" and got[6].languages == ["en"]
    assert got[2].languages == ["en", "de"]
    assert [got[i].lang_pred for i in (3, 4, 5)] == ["und"] * 3 and got[3].score == 0
    assert all(0 <= r.score <= 1 for r in got.values())
    untrained = language.train(odd.where("false"))
    assert {r.lang_pred for r in language.identify(odd, untrained).collect()} == {"und"}


# Made-up insults and ordinary text, for the test only.
PLAIN = "we walked along the river and talked about the weather while birds sang over the old bridge near town "


@pytest.fixture(scope="module")
def model():
    words = PLAIN.split()
    plain = lambda i: " ".join(words[(i * 7 + j * (i % 5 + 1)) % len(words)] for j in range(120))
    rude = lambda i: " ".join(w + (" you filthy blockhead" if j % 15 == i % 15 else "") for j, w in enumerate(plain(i).split()))
    return toxicity.fit([(rude(i), 1) if i % 4 == 1 or i % 4 == 2 else (plain(i), 0) for i in range(240)])


def test_toxic_documents_are_found_and_others_stay(documents, model):
    docs = documents((1, PLAIN * 3), (2, PLAIN + "you filthy blockhead " * 3 + PLAIN), (3, None), (4, ""), (5, PLAIN * 2000), (6, "Filthy BLOCKHEAD, filthy blockhead!"))
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, model).collect()}
    assert got == {1: 0, 2: 1, 3: 0, 4: 0, 5: 0, 6: 1}
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]


def test_without_labels_nothing_is_toxic(documents):
    assert toxicity.fit([("a", 0), ("b", 0)]) is None
    assert toxicity.score_toxicity(documents((1, "x")), None).first().score == 0
    assert toxicity.drop_toxic(documents((1, "x"), (2, None)), None).count() == 2


def test_toxic_words_late_in_long_documents_are_learned(spark, documents):
    # Made-up insults, for the test only.
    texts = [PLAIN * 200 + ("you filthy blockhead " * 40 if i % 2 else PLAIN) for i in range(80)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int")
    model = toxicity.train(documents(*enumerate(texts)), labels)
    assert b"blockhead" in model.toxic and b"blockhead" not in model.ordinary
    got = toxicity.score_toxicity(documents((1, texts[0]), (2, texts[1])), model).collect()
    assert {r.doc_id: r.predicted for r in got} == {1: 0, 2: 1}


def test_every_toxic_word_enters_the_dictionary():
    # Made-up insults, for the test only.
    insults = [f"blockhead{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(500)]
    rude = lambda i: PLAIN + " ".join(insults[i % 50 * 10 : i % 50 * 10 + 10])
    model = toxicity.fit([(rude(i // 4), 1) if i % 4 < 2 else (PLAIN * 20, 0) for i in range(400)])
    assert set(insults) <= set(model.toxic.decode().split())
    assert abs(len(model.toxic) - len(model.ordinary)) <= 1


def test_licence_notices(documents):
    docs = documents(
        (1, "Some text.\nLicensed under the Apache License, Version 2.0.\r\nmore"),
        (2, "This text is licensed under the Apache License, Version 3.0."),
        (3, "LICENSED UNDER CC BY 4.0"), (4, "Licensed under CC BY-NC 4.0."),
        (5, "I lost my driving licence under the bed."), (6, None), (7, ""), (8, "words " * 20_000 + "\nReleased under the MIT license"),
        (9, "This book is licensed under the GNU General Public License, version 3."),
    )
    got = {(r.doc_id, r.block): (r.license, r.missing, r.added) for r in licenses.find_licenses(docs).collect()}
    assert got == {
        (1, 1): ("Apache-2.0", [], []), (3, 0): ("CC-BY-4.0", [], []), (4, 0): ("CC-BY-NC-4.0", [], []),
        (8, 1): ("MIT", [], []), (9, 0): ("GPL-3.0-only", ["work"], ["book"]),
    }


def test_licence_notices_amid_other_text(documents):
    # Made-up text around the notices, for the test only.
    docs = documents(
        (1, f"{PLAIN}. Released under the MIT License. {PLAIN}"),
        (2, f"{PLAIN}. Licensed under the Apache License, Version 2.0. Pictures are licensed under CC BY-NC 4.0."),
        (3, f"{PLAIN}. Licensed under the Apache License, Version 3.0. {PLAIN}"),
    )
    got = sorted((r.doc_id, r.license, r.missing, r.added, r.text) for r in licenses.find_licenses(docs).collect())
    assert got == [
        (1, "MIT", [], [], "Released under the MIT License."),
        (2, "Apache-2.0", [], [], "Licensed under the Apache License, Version 2.0."),
        (2, "CC-BY-NC-4.0", [], [], "licensed under CC BY-NC 4.0."),
    ]


def test_licence_notices_over_several_lines(documents):
    grant = (
        "# Permission is\n# hereby granted, free of charge, to any person obtaining a copy\n# of this software and"
        " associated documentation files, to deal in the\n# Software without restriction."
    )
    work = "Title\r\nThis work is licensed under the GNU General\r\nPublic License, version 3.\r\nmore"
    found = licenses.find_licenses(documents((1, work), (2, grant))).collect()
    got = sorted((r.doc_id, r.block, r.license, r.missing, r.added) for r in found)
    assert got == [(1, 1, "GPL-3.0-only", [], []), (2, 0, "MIT", [], [])]


def test_common_licences_are_told_apart():
    matcher = licenses.LicenseMatcher()
    for name, notices in licenses.TEMPLATES.items():
        for notice in notices:
            text = f"{PLAIN}.\n" + textwrap.fill(notice, 80, initial_indent=" * ", subsequent_indent=" * ") + f"\n{PLAIN}"
            assert [(found, missing, added) for _, _, found, _, missing, added in matcher.find(text)] == [(name, [], [])], notice


GNU_HEADER = "is free software; you can redistribute it and/or modify it under the terms of the GNU"
LATER = "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."


@pytest.mark.parametrize(
    ("text", "names"),
    [
        (f"This program {GNU_HEADER} General Public License {LATER.format(3)}", ["GPL-3.0-or-later"]),
        (f"This library {GNU_HEADER} Lesser General Public License {LATER.format(2.1)}", ["LGPL-2.1-or-later"]),
        (f"This library {GNU_HEADER} General Public License version 2 as published by the FSF.", ["GPL-2.0-only"]),
        ("Text is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
        ("Licensed under the GNU Affero General Public License v3.0 or later.", ["AGPL-3.0-or-later"]),
        ("Released under the License.", []),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 1.0 License.", []),
    ],
)
def test_usual_licence_headers(text, names):
    assert [found for _, _, found, *_ in licenses.LicenseMatcher().find(text)] == names
