"""The secret scan on made-up credentials in common source and configuration syntax."""

import random
import string
import time

import pytest

from lakesmith.llm.secret_scan import find_secrets, redact_text

# made up for the tests
VALUE = "k9Qz81mmPq"
HIDDEN = [
    'password: str = "#"', 'const apiKey: string = "#"', 'var pwd string = "#"', 'pwd: Optional[str] = "#"', 'API_KEY = b"#"', "password = f'#'",
    'client_secret = """#"""', 'password = ("#")', 'db_pass = os.getenv("DB_PASS", "#")', 'pwd = process.env.PWD || "#"', "<password>#</password>",
    "- name: DB_PASS\n  value: #", '<add key="DbPass" value="#"/>', "--db-pass=#", "$db_pwd = '#';", 'config["db_pwd"] = "#"', 'x = "#"\ndb_pwd = x',
]


@pytest.mark.parametrize("line", HIDDEN)
def test_secret_is_hidden_and_syntax_stays(line):
    clean = redact_text(line.replace("#", VALUE))
    assert VALUE not in clean and clean.count("[SECRET]") >= 1
    assert clean.endswith(line.rpartition("#")[2])


@pytest.mark.parametrize("value", ['ab\\"cd9Qz81', "correct horse battery staple", "k9Qz81!mm@Pq", VALUE * 500])
def test_literals_are_hidden_whole(value):
    assert redact_text(f'db_password = "{value}"') == 'db_password = "[SECRET]"'
    if " " not in value and '"' not in value:
        assert redact_text(f"db_pass={value}\n") == "db_pass=[SECRET]\n"


@pytest.mark.parametrize("text", [
    "The secret: a word. Password was lost; tokens rose.", "The key: we never left (really). Access: by road, from 9am.",
    'pw = getpass("Enter password: ")', 'pwd = os.getenv("DB_PASSWORD")', 'api_pass = "changeme-123"', "It was the key = 5 of them. pass: 12:30",
])
def test_prose_prompts_and_placeholders_stay(text):
    assert redact_text(text) == text


def runs(text, start, allowed):
    end = start
    while end < len(text) and text[end] in allowed:
        end += 1
    return end


def spans_by_hand(text):
    """The fixed patterns' spans, read one character at a time."""
    found, lower = [], text.lower()
    at = 0
    while at < len(text):
        names = [x for x in ("password", "passwd", "secret", "token", "api_key", "apikey") if lower.startswith(x, at)]
        end = at
        if names:
            i = at + len(names[0])
            i += text[i : i + 1] in ("'", '"')
            i = runs(text, i, " ")
            if text[i : i + 1] in (":", "="):
                i = runs(text, i + 1, " ")
                i += text[i : i + 1] in ("'", '"')
                end = runs(text, i, string.ascii_letters + string.digits + "+/_.=-")
                if end - i >= 6:
                    found.append((at, 0, end))
                end = end if end > i else at
        at = max(end, at + 1)
    for kind, head, allowed, least in ((1, "AKIA", string.ascii_uppercase + string.digits, 20), (2, "", "0123456789abcdef", 24)):
        at = 0
        while at < len(text):
            end = runs(text, at + len(head), allowed) if text.startswith(head, at) else at
            if end - at >= least:
                found.append((at, kind, end))
            at = max(end if end > at + len(head) else at, at + 1)
    return sorted(found)


def test_fixed_patterns_equal_a_scan_by_hand():
    pick = random.Random(3)
    pieces = ["password", "Secret", "TOKEN", "api_key", "apikey", "passwd", " ", "  ", ":", "=", '"', "'", "AKIA", "AB12" * 4, "0a1b2c" * 4, "ff", "é", "x-y", "\n", "g"]
    kinds = ("assign", "access", "hex")
    for _ in range(3000):
        text = "".join(pick.choices(pieces, k=pick.randint(0, 25)))
        assert [(x["start"], kinds.index(x["kind"]), x["end"]) for x in find_secrets(text) if x["kind"] in kinds] == spans_by_hand(text)


@pytest.mark.parametrize("unit", ["a=", 'x="', "pwd=f(a", "password=abc1234567\n", "a=${b:-", "pwd=a1+"])
def test_time_grows_with_length(unit):
    took = []
    for size in (50_000, 400_000):
        text, start = (unit * size)[:size], time.perf_counter()
        find_secrets(text)
        took.append(time.perf_counter() - start)
    assert took[1] < 24 * took[0] + 0.5
