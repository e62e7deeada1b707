"""Surrogates of invented personal data: formats, distinctness, coreference."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tessera.llm import surrogates

# All entities are made up for the test.
ENTITIES = {
    "jo.smith42@mail.example.org": r"[a-z]{2}\.[a-z]{5}\d\d@[0-9a-f]{8}\.example\.com",
    "+44 (020) 555-7713": r"\+44 \(\d{3}\) \d{3}-\d{4}",
    "(212) 555-0199": r"\(\d{3}\) \d{3}-\d{4}",
    "4463 7244 8786 3232": r"\d{4} \d{4} \d{4} \d{4}",
    "253.10.218.129": r"2[45]\d\.\d{1,3}\.\d{1,3}\.\d{1,3}",
    "123-45-6789": r"\d{3}-\d\d-\d{4}",
    "DE89 3704 0044 0532 0130 00": r"DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d",
    "04dbebab91ab85687d33eeaaf9ac699e1188f962": r"[0-9a-f]{40}",
    "Mrs. Anna Smith": r"Mrs\. [A-Z][a-z]+na [A-Z][a-z]+na",
    "Herr Müller": r"Herr [A-Z][a-z]+n",
    "г-жа Иванова": r"г-жа [А-Я][а-я]+на",
}
CLEAN = ["In 2020-2021 version 1.2.3.4.5 of 12 things cost 3.50, or 1,000 @ 5", "Mr. and Mrs. went home", "a" * 100_000, "", "9" * 70_000]


def replaced(spark, documents, texts, key="k"):
    out = surrogates.replace_entities(spark, documents(list(enumerate(texts))), key, count_col="n")
    return {r.doc_id: r for r in out.collect()}


def test_formats_coreference_and_clean_texts(spark, documents):
    texts = [f"see {e}, or {e}; done" for e in ENTITIES] + [f"again {e}" for e in ENTITIES] + CLEAN + [None]
    out = replaced(spark, documents, texts)
    for i, (entity, form) in enumerate(ENTITIES.items()):
        found = re.fullmatch(r"see (.*), or (.*); done", out[i].text)
        assert found and found[1] == found[2] != entity and re.fullmatch(form, found[1]), (entity, out[i].text)
        assert out[i].n == 2 and out[i + len(ENTITIES)].text == f"again {found[1]}"
    for i, text in enumerate([*CLEAN, None], 2 * len(ENTITIES)):
        assert out[i].text == text and out[i].n == 0
    assert replaced(spark, documents, texts[:1], "other key")[0].text != out[0].text


def test_entities_of_a_small_format_stay_distinct(spark, documents):
    emails = [f"{a}{b}@x.example.com" for a in "abcdefghij" for b in range(10)]
    ssn = [f"{i:03}-{i % 90 + 10}-{i:04}" for i in range(400)]
    texts = [" and ".join(emails[i::10]) for i in range(10)] + ssn + ssn[:5]
    out = replaced(spark, documents, texts)
    new = [w for i in range(10) for w in out[i].text.split(" and ")] + [out[i].text for i in range(10, 410)]
    assert len(set(new)) == 500 and not set(new) & {*emails, *ssn}


def test_whole_names_and_their_mentions_without_a_title(spark, documents):
    # All people are made up for the test.
    names = {"Mrs. Anna Maria Smith": "Mrs. Wna Wna Wna", "Mr. John F. Kennedy": "Mr. Wn I. Wn", "Mr. J. Smith": "Mr. I. Wn", "Mr. J.R. O'Hara-Jones": "Mr. I.I. Wn-Wn",
             "Herr Dr. Karl von der Heide": "Herr Dr. Wn von der Wn", "Monsieur d'Aubray": "Monsieur d'Wn", "Mr. Kim Yong-su": "Mr. Wn Wn"}
    out = replaced(spark, documents, [f"{n}'s hat. The end" for n in names])
    for i, form in enumerate(names.values()):
        form = re.escape(form).replace("W", "[A-Z][a-z]{7}").replace("I", "[A-Z]")
        assert re.fullmatch(form + "'s hat\\. The end", out[i].text), out[i].text
    text = "Kennedy came. Mr. John F. Kennedy The Elder met Mrs. Lee. John F. Kennedy, F. Kennedy and KENNEDY's Lee-made smithy; Johnson and john stay"
    new = replaced(spark, documents, [text])[0].text
    john, f, kennedy, lee = re.search(r"Mr\. (\w+) (\w)\. (\w+) The Elder met Mrs\. (\w+)\.", new).groups()
    assert new == (f"{kennedy} came. Mr. {john} {f}. {kennedy} The Elder met Mrs. {lee}. {john} {f}. {kennedy}, {f}. {kennedy} and "
                   f"{kennedy}'s {lee}-made smithy; Johnson and john stay")


def test_a_surname_keeps_its_surrogate_beside_every_initial(spark, documents):
    # All people are made up for the test.
    initials = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    out = replaced(spark, documents, ["Mr. Smith", *[f"Mr. {c}. Smith" for c in initials], "Mr. SMITH", "Mrs. E. Smith"])
    surname = out[0].text.removeprefix("Mr. ")
    new = [re.fullmatch(r"Mr\. ([A-Z])\. (\w+)", out[i].text).groups() for i in range(1, 27)]
    assert {n for _, n in new} == {surname} and out[27].text == f"Mr. {surname}"
    assert {i for i, _ in new} == {*initials} and all(i != c for (i, _), c in zip(new, initials, strict=True))
    assert re.fullmatch(rf"Mrs\. {new[4][0]}\. {surname}a", out[28].text)


def test_surnames_that_draw_one_surrogate_stay_distinct(spark, documents, monkeypatch):
    # With two syllables to choose from, 16 words are left for 40 made-up surnames.
    monkeypatch.setattr(surrogates, "SYLLABLES", {"latin": ["ba", "do"], "cyrillic": ["ба", "до"]})
    monkeypatch.setattr(surrogates, "DRAWS", 3)
    names = ["Badobadon", *[f"Gr{a}{b}m" for a in "aeiou" for b in "bcdfghkl"]]
    out = replaced(spark, documents, [f"Mr. {n}" for n in names] + [f"Mr. K. {n} and {n}" for n in names])
    new = [out[i].text.removeprefix("Mr. ") for i in range(len(names))]
    assert len(set(new)) == len(names) and not {*new} & {*names}
    for i, n in enumerate(new, len(names)):
        assert re.fullmatch(rf"Mr\. [A-Z]\. {n} and {n}", out[i].text)


def test_quoted_secrets_of_any_length_and_spelling(spark, documents):
    # All secrets are made up for the test.
    secrets = ["eyJhbGci." + "aB3-_" * 100 + ".c2ln", "Tr0ub4dor&3", "jo@mail.example.org/x9", "x7" * 50_000]
    names = ["token='{}'", 'API_KEY="{}"', '{{"token": "{}"}}', "Password : '{}'", "'api-key':'{}'"]
    out = replaced(spark, documents, [n.format(s) for s in secrets for n in names])
    for i, (secret, name) in enumerate((s, n) for s in secrets for n in names):
        before, after = name.format("\0").split("\0")
        new = out[i].text.removeprefix(before).removesuffix(after)
        assert out[i].n == 1 and before + new + after == out[i].text and len(new) == len(secret), out[i].text[:200]
        assert sum(a == b for a, b in zip(new, secret, strict=True) if a.isalnum()) < len(secret) / 4 + 3


def test_used_up_formats_get_longer_surrogates(spark, documents, monkeypatch):
    monkeypatch.setattr(surrogates, "DRAWS", 3)
    numbers = [f"+1 {i:03}" for i in range(1000)]  # every value of the format
    out = replaced(spark, documents, [*numbers, 'password="********"'])
    new = {out[i].text for i in range(1000)}
    assert len(new) == 1000 and not new & {*numbers} and all(re.fullmatch(r"\+1 \d{11,}", n) for n in new)
    assert out[1000].text == 'password="********"' and out[1000].n == 0


def test_longer_surrogates_of_every_kind(spark):
    rows = spark.createDataFrame([(e,) for e in ENTITIES], "e string")
    draws = [surrogates.surrogate(F.col("e"), "k", F.lit(surrogates.DRAWS + i)).alias(f"d{i}") for i in (-1, 0, 1)]
    for row in rows.select("e", *draws).collect():
        assert len({*row}) == 4 and len(row["d-1"]) < len(row.d0) <= len(row.d1), row


def test_shared_surrogates_are_drawn_again(spark, documents, monkeypatch):
    # Every first drawing gives the same surrogate, the second an entity's own text.
    def drawn(entity, key, draw):
        return F.when(draw == 0, "same").when(draw == 1, "1.1.1.1").otherwise(F.concat(F.lit("new "), entity))
    monkeypatch.setattr(surrogates, "surrogate", drawn)
    out = replaced(spark, documents, ["1.1.1.1 2.2.2.2", "3.3.3.3", "2.2.2.2", "none"])
    assert [out[i].text for i in range(4)] == ["same new 2.2.2.2", "new 3.3.3.3", "new 2.2.2.2", "none"]


def test_no_rows_and_other_columns(spark, documents):
    df = documents([(1, "1.1.1.1"), (1, "1.1.1.1")]).withColumn("n", F.lit("old"))
    out = surrogates.replace_entities(spark, df, "k")
    assert out.columns == df.columns and out.count() == 2
    assert surrogates.replace_entities(spark, df.limit(0), "k").count() == 0
