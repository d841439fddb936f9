import re

from corpora import odd_rows, table
from ledgerlake.llm import surrogates
from ledgerlake.llm.queries import documents_with_surrogates
from ledgerlake.llm.surrogates import with_surrogates

# All personal data here is made up for the test.
PRIVATE = ["ann.lee@mail.example.com", "+1 (202) 555-0143", "192.0.2.17", "4111 1111 1111 1111", "4111111111111112",
           "0123456789abcdef0123456789abcdef", "Mrs. Anna Lindt", "г-н Петров"]


def test_entities_get_one_surrogate_of_their_format(spark):
    rows = odd_rows() + [(100 + k, f"see {e}, and {e} again.\n{PRIVATE[k - 1]}", "en", "a") for k, e in enumerate(PRIVATE)]
    found = with_surrogates(table(spark, rows), "key").collect()
    assert len(found) == len(rows)
    texts = {r.doc_id: r for r in found if (r.doc_id or 0) >= 100}
    seen = {}
    for k, entity in enumerate(PRIVATE):
        text = texts[100 + k].text
        first, second, third = re.fullmatch(r"see (.*), and (.*) again\.\n(.*)", text).groups()
        assert first == second != entity and texts[100 + k].n_replaced == 3
        assert seen.setdefault(entity, first) == first and seen.setdefault(PRIVATE[k - 1], third) == third
        assert not any(e in text for e in PRIVATE)
        if entity[0].isdigit() and "." not in entity or entity[0] == "+":
            shape = lambda s: re.sub(r"[0-9a-f]", "9", s)
            assert shape(first) == shape(entity)
    assert len(set(seen.values())) == len(PRIVATE)
    assert seen["ann.lee@mail.example.com"].endswith(".com") and seen["+1 (202) 555-0143"].startswith("+1 (")
    assert re.fullmatch(r"Mrs\. [A-Z][a-z]+(" + "|".join(surrogates.NAME_ENDINGS["female", "latin"]) + r") [A-Z][a-z]+", seen["Mrs. Anna Lindt"])
    assert re.fullmatch(r"г-н [А-Я][а-я]+", seen["г-н Петров"])
    clean = {(r.doc_id, r.text) for r in found if (r.doc_id or 0) < 100}
    assert clean == {(r[0], r[1]) for r in odd_rows()}


def test_phone_numbers_of_each_language(spark):
    # Made up for the test, as above.
    phones = ["+33 1 42 68 53 00", "+33 (0)1 42 68 53 00", "01 42 68 53 00", "01.42.68.53.00", "0142685300", "+34 912 345 678", "912 345 678", "91 234 56 78",
              "+49 30 12345678", "030 12345678", "0171/1234567", "(089) 123456", "+44 20 7946 0958", "020 7946 0958", "0044 20 7946 0958",
              "(743) 555-3824", "743-555-3824", "+17435553824", "+1 (743) 555-3824", "+7 495 123-45-67", "8 (495) 123-45-67"]
    others = ["01.02.2024 10", "2024-01-15 12", "1,234,567", "3.0123456789", "12 345", "1990-2024"]
    rows = [(k, f"a {p}, b", "en", "a") for k, p in enumerate(phones + others)] + [(99, "+1 (743) 555-3824 192.0.2.17 4111111111111111 b", "en", "a")]
    found = {r.doc_id: r for r in with_surrogates(table(spark, rows), "key").collect()}
    shape = lambda s: re.sub(r"\d", "9", s)
    for k, phone in enumerate(phones):
        assert found[k].n_replaced == 1 and phone not in found[k].text and shape(found[k].text) == shape(rows[k][1]), (phone, found[k].text)
    assert [found[len(phones) + k].text for k in range(len(others))] == [f"a {o}, b" for o in others]
    assert found[99].n_replaced == 3


def test_a_person_keeps_one_name(spark):
    # Made up for the test, as above.
    rows = [(1, "Mr John Smith met Mrs. Smith. John Smith left; Smith's hat and John stayed. Smithers too.", "en", "a"),
            (2, "Mr. Smith and Herr Smith", "en", "b"), (3, "John Smith", "en", "b"), (4, "г-н Иван Петров, Петров", "en", "b")]
    found = {r.doc_id: r for r in with_surrogates(table(spark, rows), "key").collect()}
    given, surname = re.match(r"Mr ([\w-]+) (\w+) ", found[1].text).groups()
    assert {given, surname}.isdisjoint({"John", "Smith"})
    assert found[1].text == (f"Mr {given} {surname} met Mrs. {surname}. {given} {surname} left; {surname}'s hat and {given} stayed. Smithers too.")
    assert found[1].n_replaced == 5 and found[2].text == f"Mr. {surname} and Herr {surname}" and found[3].text == f"{given} {surname}"
    assert re.fullmatch(r"г-н [А-Я][а-я]+ ([А-Я][а-я]+), \1", found[4].text) and "Петров" not in found[4].text


def test_names_ids_accounts_and_addresses_without_a_title(spark):
    # Made up for the test, as above; the text around each entity stays.
    private = ["Contact [Jane Porter] today", "My name is [Xanthe Quill].", "Je m'appelle [Hélène].", "mit [Jürgen Vogel] in Berlin", "llame a [Lucía Romero]", "пишет [Ольга Петрова],",
               "IBAN [DE89 3704 0044 0532 0130 00].", "to [GB82WEST12345698765432]", "CPF [123.456.789-09]", "SSN [123-45-6789]", "DNI [12345678Z]", "n° [1 85 05 78 006 084 91]",
               "СНИЛС [112-233-445 95]", "at [2001:db8::8a2e:370:7334],", "at [fe80::1]", "[2001:0db8:85a3:0000:0000:8a2e:0370:7334]"]
    clean = ["New York City in May", "std::vector and a::b at 12:30:45", "Contact Customer Service", "version 1.2.3-4, part AB12 3456", "pages 123-456", "The Green Party"]
    rows = [(k, t.replace("[", "").replace("]", ""), "en", "a") for k, t in enumerate(private + clean)]
    found = {r.doc_id: r for r in with_surrogates(table(spark, rows), "key").collect()}
    for k, text in enumerate(private):
        before, entity, after = re.fullmatch(r"(.*)\[(.*)\](.*)", text).groups()
        new = found[k].text
        assert found[k].n_replaced == 1 and new.startswith(before) and new.endswith(after), (text, new)
        assert not set(re.findall(r"\w{3,}", entity)) & set(re.findall(r"\w{3,}", new[len(before) : len(new) - len(after)])), (text, new)
        if "IBAN" in text or text.startswith("to "):
            account = new[len(before) : len(new) - len(after)].replace(" ", "")
            assert account[:2] == entity[:2] and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    assert [found[len(private) + k].text for k in range(len(clean))] == clean


def test_many_people_get_single_names(spark):
    syllables = ["ba", "de", "fi", "go", "ka", "lu", "me", "no"]
    people = [f"Mr {a.capitalize()}{b}{c} Stone" for a in syllables for b in syllables for c in syllables]  # made up
    found = [r.text for r in with_surrogates(table(spark, [(k, p, "en", "a") for k, p in enumerate(people)]), "key").collect()]
    assert len(set(found)) == len(people) and all(re.fullmatch(r"Mr [A-Z][a-z]{4,14} [A-Z][a-z]+", t) for t in found)


def test_a_missing_key_is_drawn_anew(spark, workdir):
    table(spark, [(1, f"see {PRIVATE[5]}", "en", "a")]).write.parquet(f"{workdir}/documents.parquet")
    first, second = (documents_with_surrogates(spark, workdir).first().text for _ in range(2))
    assert first != second and PRIVATE[5] not in first + second


def test_colliding_surrogates_are_told_apart(spark, monkeypatch):
    real = surrogates.surrogate

    def crowded(entity, attempt, key):  # the first attempts of all entities give the same address
        return surrogates.F.when(attempt < 2, "9.9.9.9").otherwise(real(entity, attempt, key))

    monkeypatch.setattr(surrogates, "surrogate", crowded)
    rows = [(k, f"host 10.0.0.{k}", "en", "a") for k in range(20)]
    found = [r.text for r in with_surrogates(table(spark, rows), "key").collect()]
    assert len(set(found)) == 20


def test_empty_table(spark):
    assert with_surrogates(table(spark, []), "key").count() == 0
