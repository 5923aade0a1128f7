"""Personal data on made-up people and numbers: what is found, what stays, and in what form."""

import re

from lakesmith.llm.personal_data import replace_personal_data

# made up for the tests: text and the parts that must not remain
FOUND = [
    ("Ask Dr. Anna Schmidt today", ["Anna", "Schmidt"]), ("Prof. Lee agreed", ["Lee"]), ("Prof. Dr. Weber agreed", ["Weber"]),
    ("My name is John Smith, hello", ["John", "Smith"]), ("Signor Rossi paid", ["Rossi"]), ("Sra. Lopez paid", ["Lopez"]),
    ("Mrs. Maria del Carmen left", ["Maria", "Carmen"]), ("Herr van Dyke", ["Dyke"]), ("Меня зовут Анна Петрова", ["Анна", "Петрова"]),
    ("SSN 219-09-9999 on file", ["219-09-9999"]), ("pay DE89 3704 0044 0532 0130 00 now", ["3704 0044"]), ("pay GB82WEST12345698765432", ["WEST1234"]),
    ("from 2001:db8:85a3::8a2e:370:7334 again", ["2001:db8"]), ("card 3782 822463 10005.", ["822463"]), ("call 212 555 7964", ["555 7964"]),
    ("write to x@a.b.c.d.e.f.g.h.i.j.k.example.org", ["@a.b"]),
]
STAY = ["At 12:30:45 on 2024-05-17", "std::vector a::b", "Sales of 1 234 567 and 3.14", "My name is unknown", "Doctor who? Missing Drinks", "Professional Mission", "version 1.2.3", ""]


def account_is_valid(number):
    moved = number[4:] + number[:4]
    return int("".join(str(int(x, 36)) for x in moved)) % 97 == 1


def test_entities_go_and_other_text_stays(spark):
    texts = [x for x, _ in FOUND] + STAY
    # columns named like the operator's own
    table = spark.createDataFrame([(i, x, "a", "b", "c") for i, x in enumerate(texts)], "doc_id long, text string, _map string, _text string, row string")
    found = {x.doc_id: x for x in replace_personal_data(table, "key").collect()}
    for i, (text, gone) in enumerate(FOUND):
        new = found[i].text
        assert found[i].n_replaced == 1 and not [x for x in gone if x in new], (text, new)
        assert re.sub(r"\w", "", new.split("@")[0]) == re.sub(r"\w", "", text.split("@")[0]), (text, new)
    assert [found[i + len(FOUND)].text for i in range(len(STAY))] == STAY
    assert found[0][2:5] == ("a", "b", "c")
    accounts = [re.search("[A-Z]{2}[0-9]{2}[A-Z0-9 ]+[0-9]", found[i].text)[0].replace(" ", "") for i in (10, 11)]
    assert all(map(account_is_valid, accounts)) and accounts[0][:2] == "DE" and len(accounts[0]) == 22
