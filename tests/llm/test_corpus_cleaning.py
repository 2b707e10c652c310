"""Decontamination, licences and personal data on made-up texts."""

import re

from tillroll.llm import decontamination, license_texts, licenses, personal_data

QUESTION = "A baker sells bread to Anna for 12 dollars and to Boris for 7 dollars each week, so how much does the baker earn from them"


def test_reparameterised_questions_are_found_if_their_values_are_consistent(spark):
    other = QUESTION.replace("Anna", "Carla").replace("Boris", "Dmitri").replace("12", "30").replace("7", "4.5")
    docs = [(1, f"some words before. {QUESTION}? and after"), (2, other), (3, "a baker sells bread"), (4, None), (5, ""), (1, QUESTION)]
    items = spark.createDataFrame([(9, QUESTION), (8, None), (7, "too short")], "item_id long, text string")
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int")
    found = decontamination.contaminated(table, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 9), (2, 9)]
    assert decontamination.contaminated(table.limit(0), items).isEmpty()


def test_mixed_up_values_are_another_question(spark):
    item = "First Anna paid 5 coins, then Anna paid 5 coins, later Anna paid 5 coins, and at last Anna paid 5 coins to us"
    mixed = "First Carla paid 1 coins, then Dmitri paid 2 coins, later Egon paid 3 coins, and at last Fritz paid 4 coins to us"
    docs = spark.createDataFrame([(1, item), (2, mixed)], "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [r.doc_id for r in found.collect()] == [1]


def test_each_occurrence_is_judged_by_itself(spark):
    other = QUESTION.replace("Anna", "Carla").replace("Boris", "Dmitri").replace("12", "30").replace("7", "4")
    clauses = "In a class Tom has 3 apples, Anna has 5 apples, Boris has 7 apples and Carla has 9 apples, so how many apples do they have in all?"
    longer = clauses.replace("Boris has", "Boris now has")
    docs = spark.createDataFrame([(1, f"{other}. {QUESTION}"), (2, clauses), (3, f"{other}. {longer}")], "doc_id long, text string")
    items = spark.createDataFrame([(1, QUESTION), (2, clauses)], "item_id long, text string")
    found = decontamination.contaminated(docs, items, containment=0.7).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2), (3, 1), (3, 2)]


def test_names_are_found_wherever_they_stand(spark):
    item = "Tom has 3 red apples. Anna has 5 more apples than he. Boris has 7 green pears, so how many do all of them have?"
    other = item.replace("Tom", "Egon").replace("Anna", "Carla").replace("Boris", "Dmitri").replace("3", "4")
    broken = QUESTION.replace("Anna", "\nAnna").replace("Boris", "  (Boris)")
    docs = [(1, other), (2, f"we read: {item.lower()}"), (3, QUESTION.lower()), (4, broken), (5, QUESTION.upper()), (6, broken.replace("Anna", "Carla"))]
    items = spark.createDataFrame([(1, item), (2, QUESTION)], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 1), (3, 2), (4, 2), (5, 2), (6, 2)]


def test_licence_notices_match_brute_force(spark):
    notices = license_texts.notices(5)
    docs = [(i, f"Some text.\n{text.upper()}. More text") for i, (_, text) in enumerate(notices)]
    usual = [
        ("Licensed under the MIT License", "MIT"), ("It is distributed under the MIT license.", "MIT"), ("Licensed under the Apache License 2.0", "Apache-2.0"),
        ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"), ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ]
    docs += [(1000 + i, text) for i, (text, _) in enumerate(usual)]
    # A grant with one word changed is still found.
    docs += [(2000, dict(license_texts.TEXTS)["MIT"].replace("merge", "blend")), (2001, None), (2002, ""), (2003, "the license under which we work is not the MIT one"), (0, docs[0][1])]
    found = {(r.doc_id, r.license): r.found for r in licenses.scan_licenses(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([*notices, ("none", "too short")], "license string, text string")
    ).collect()}

    def shingles(text: str | None) -> set[tuple[str, ...]]:
        words = re.findall(r"[a-z0-9-]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    expected = {}
    for doc_id, text in docs:
        for license, notice in notices:
            share = len(shingles(text) & shingles(notice)) / len(shingles(notice))
            if share >= 0.8:
                expected[doc_id, license] = max(share, expected.get((doc_id, license), 0))
    assert found == expected
    assert {(i, license) for i, (license, _) in enumerate(notices)} <= set(found)
    assert {(1000 + i, license) for i, (_, license) in enumerate(usual)} == {k for k in found if 1000 <= k[0] < 2000}
    assert {license for doc_id, license in found if doc_id >= 2000} == {"MIT"}


def test_patterns_agree_with_plain_regular_expressions():
    # Invented addresses and numbers.
    text = "a@b.c_d@e.fr x@@y.z +1 (017) 555-7713, 1.2.3.4.5.6.7.8 999.1.1.1 10.0.0.255, 4111 1111 1111 1111, é@x.org 4111111111111112"
    emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found = personal_data.base_spans(text)
    assert [s[1:] for s in found if s[0] == "email"] == emails
    assert [text[a:b] for k, a, b in found if k == "ip"] == ["1.2.3.4", "5.6.7.8", "10.0.0.255"]
    assert [text[a:b] for k, a, b in found if k == "card"] == ["4111 1111 1111 1111"]
    assert [text[a:b] for k, a, b in found if k == "phone"] == ["+1 (017) 555-7713"]


def test_words_that_give_an_entity_away_are_redacted(spark):
    # Invented people: only Zorblatt stands beside the one address.
    rows = [(i, f"note {i} from Zorblatt at z@mail.org about item{i} today") for i in range(6)]
    rows += [(100 + i, f"note {i} from someone about weather{i} today") for i in range(200)]
    docs = spark.createDataFrame([(*r, "x") for r in rows + [(7, None), (8, "Zorblatt left"), (8, "Zorblatt left")]], "doc_id long, text string, spans string")
    terms = personal_data.revealing_terms(docs)
    assert {r.term for r in terms.collect()} == {"zorblatt", "at"}
    clean = {r.doc_id: r.text for r in personal_data.find_personal(docs, terms, redact=True).collect()}
    assert clean[0] == "note 0 from [NAME] [WORD] [EMAIL] about item0 today"
    assert (clean[7], clean[8], clean[100]) == (None, "[NAME] left", rows[6][1])
    assert personal_data.revealing_terms(docs.limit(0)).isEmpty()


def test_words_far_from_an_entity_count_and_copies_do_not(spark):
    # Invented people: the tea taster is named far from the address. The near copies differ in one word beside their number.
    rows = [(i, f"Quibbleton {' '.join(f'tea{i}x{k}' for k in range(60))}, report {i} sent to q@mail.org") for i in range(4)]
    rows += [(20 + i, f"{' '.join(f'common{k}' for k in range(100))} other{i} +49 170 5550 123 always the same") for i in range(8)]
    rows += [(100 + i, f"report {i} of tea sent to nobody") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.term for r in personal_data.revealing_terms(docs).collect()} == {"quibbleton"}


def test_words_are_counted_before_they_are_matched(spark, capsys):
    # Invented address and name.
    rows = [(i, f"note {i} from Zorblatt at z@mail.org today") for i in range(6)] + [(100 + i, f"note {i} about weather today") for i in range(200)]
    personal_data.revealing_terms(spark.createDataFrame(rows, "doc_id long, text string")).explain()
    plan = capsys.readouterr().out
    assert "Generate explode" in plan and "LeftSemi" not in plan


def test_very_long_address_parts():
    assert personal_data.base_spans("0" * 5000 + "1.2.3.4 and " + "1" * 5000 + ".2.3.4") == [("ip", 0, 5007)]
