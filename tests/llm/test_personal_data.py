"""Personal data: the patterns as written, disguises, and positions. All identifiers are made up for the tests."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from corvid.llm.personal_data import find_identifiers, find_personal_data, luhn, masked, personal_spans


def as_written(text: str) -> list:
    """The same identifiers by the plain patterns."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m[0])) <= 15]
    return found


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="ab@@..-+ 0123459(é", max_size=60))
def test_same_finds_as_the_plain_patterns(text):
    assert find_identifiers(text) == as_written(text)


def test_long_runs_take_linear_time():
    for unit in ("a", "1", "1.", "@", "a@", "+1", "1 ", "one ", " at ", "a.", "dot ", "1 dot ", "1 (", "one-", "a at b.", "1 . "):
        personal_spans(unit * 60_000)


def test_disguises_and_their_source_positions():
    cases = {
        "write to jane.doe (at) mail (dot) example (dot) org today": ["jane.doe (at) mail (dot) example (dot) org"],
        "write to jane at example dot org, please": ["jane at example dot org"],
        "jane[at]example.org": ["jane[at]example.org"],
        "mail ｊаnе@example.org now": ["ｊаnе@example.org"],
        "call plus one five five five two three six seven eight nine nine, ok": ["plus one five five five two three six seven eight nine nine"],
        "server one nine two dot one six eight dot one dot seven.": ["one nine two dot one six eight dot one dot seven"],
        "plain bob@example.com and 4111 1111 1111 1111": ["bob@example.com", "4111 1111 1111 1111"],
        "write to jane.doe at example.com": ["jane.doe at example.com"],
        "write to jane at example.com, or look at example.com": ["jane at example.com"],
        "She was at home.Then she left . We looked at example.org": [],
        "host 192[.]168[.]1[.]7 is up": ["192[.]168[.]1[.]7"],
        "host 192 dot 168 dot 1 dot 7 is up": ["192 dot 168 dot 1 dot 7"],
        "host 192 dot one six eight [dot] 1 . 7 is up": ["192 dot one six eight [dot] 1 . 7"],
        "call +1 415 555 two six 71 now": ["+1 415 555 two six 71"],
        "call plus 1 (415) 555 two six 71 now": ["plus 1 (415) 555 two six 71"],
        "card 4111 1111 one 111 11 one 1, two of 3": ["4111 1111 one 111 11 one 1"],
        "in 2019 one of 20 took 3 or 4, five six at 7 dot 8": [],
        "look at the dot on one or two pages; she is at home.": [],
        "at that time, one two three were at it": [],
    }
    for text, want in cases.items():
        base, every = personal_spans(text)
        assert [text[s:e] for _, s, e in every] == want, text
        assert set(base) <= set(every)
    text = "a bob@example.com b 10.0.0.1"
    assert masked(text, personal_spans(text)[1]) == "a <email> b <ip>"


def test_columns_and_odd_rows(spark):
    rows = [(1, None, "x", 5), (2, "", None, 6), (None, "bob@example.com", "y", 7), (2, "é 10.0.0.1", "z", 8)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, spans string, n_ip int")
    result = find_personal_data(docs).collect()
    assert [(r.doc_id, r.n_email, r.n_ip, r.spans) for r in result] == [(1, 0, 0, ""), (2, 0, 0, ""), (None, 1, 0, "email:0:15"), (2, 0, 1, "ip:2:10")]
    assert [r.masked for r in find_personal_data(docs, keep_text=True).collect()] == [None, "", "<email>", "é <ip>"]
    assert find_personal_data(docs.limit(0)).collect() == []
