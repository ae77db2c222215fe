"""Personal data in texts, also when disguised, with exact positions in the source.

Transducers rewrite a text and keep, for every character that they write, the source
span it came from: look-alike letters and full-width forms become ASCII, "name (at)
site dot org" becomes an address, "five five five" becomes digits. The same patterns
then search the text and its rewritten form, and what they find is mapped back.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from corvid.llm.storage import extended
from corvid.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# No match can begin inside a run of digits: it would have begun with the run.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Letters of other alphabets that look like these ASCII letters.
LOOKALIKES = str.maketrans(
    "аеорсухіјѕԁһԛԝАВЕКМНОРСТУХІЈЅΑΒΕΖΗΙΚΜΝΟΡΤΥΧαονρ",
    "aeopcyxijsdhqwABEKMHOPCTYXIJSABEZHIKMNOPTYXaovp",
)
#: Full-width forms of the ASCII characters from ! to ~.
LOOKALIKES |= {0xFEE0 + code: code for code in range(0x21, 0x7F)}
_LOOKALIKE = re.compile("[" + "".join(map(chr, LOOKALIKES)) + "]")

DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + ")"
_NUMBER_DOT = r"(?:[\x20-]+dot[\x20-]+|\x20?[(\[{<]\x20?(?:dot|\.)\x20?[)\]}>]\x20?|\x20\.\x20)"
#: Numbers in digits or words, one after another, with all that may stand between the parts of an identifier.
_NUMBERS = re.compile(rf"(?<![^\W_])(?:plus[\x20-]+)?(?:[0-9]++|{_DIGIT})(?:(?:{_NUMBER_DOT}|[\x20().-]+)(?:[0-9]++|{_DIGIT}))+(?![^\W_])", re.IGNORECASE)
_NUMBER_PART = re.compile(rf"(?P<dot>{_NUMBER_DOT})|(?P<plus>plus[\x20-]+)|(?P<word>{_DIGIT})|(?P<gap>(?<=[a-z])[\x20-]+(?=[a-z]))", re.IGNORECASE)
_AT = r"(?:\x20?[(\[{<]\x20?at\x20?[)\]}>]\x20?|\x20at\x20|\x20?@\x20?)"
_DOT = r"(?:\x20?[(\[{<]\x20?(?:dot|\.)\x20?[)\]}>]\x20?|\x20dot\x20|\.)"
_DISGUISED = re.compile(rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9_%+-]{{1,64}}(?:{_DOT}[A-Za-z0-9_%+-]{{1,64}}){{0,4}}({_AT})[A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{1,63}}){{0,5}}{_DOT}[A-Za-z]{{2,24}}(?![A-Za-z0-9-])", re.IGNORECASE)
#: Last labels that a bare " dot " may stand before; others could be ordinary words.
SPOKEN_DOMAINS = {"com", "org", "net", "edu", "gov", "mil", "info", "biz", "io", "ai", "app", "dev", "eu", "uk", "de", "fr", "ch", "nl", "pl", "cz", "ca", "au", "jp", "cn", "ru", "br", "mx"}
_SPOKEN_END = re.compile(r"\x20dot\x20([A-Za-z]+)\Z", re.IGNORECASE)
_DOT_OR_AT = re.compile(rf"({_AT})|{_DOT}", re.IGNORECASE)
#: Stands in every disguised address.
_AT_DOMAIN = re.compile(rf"{_AT}[A-Za-z0-9-]{{1,63}}{_DOT}", re.IGNORECASE)
#: Ordinary words before "at": "look at example.com" names a site, not an address.
NOT_NAMES = set(
    "a an and are as available be been bought but found get go he her here him hosted i is it learn live located look looked looking looks me more not "
    "off on online or order out page published read register see she shop sign site sold start store that them there these they this those up us visit was "
    "we website were work working works you".split()
)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, leftmost first, in time linear in the text: each ``@`` is looked at once."""
    end, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            width = 64
            while True:
                before = _LOCAL.match(text[max(end, at - width) : at][::-1]).end()
                if before < width or at - width <= end:
                    break
                width *= 4
            if before:
                yield at - before, domain.end()
                end = domain.end()
        at = text.find("@", max(end, at + 1))


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_identifiers(text: str) -> list[Span]:
    """(kind, start, end) of addresses, IPs, card numbers and phone numbers as they stand in ``text``."""
    spans = [("email", *span) for span in emails(text)] if "@" in text else []
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


class Rewritten:
    """A text in pieces (written, start, end): what was written for each span of the source."""

    def __init__(self, text: str) -> None:
        self.source = text
        self.pieces: list[tuple[str, int, int]] = []
        self.changed = 0

    def change(self, start: int, end: int, written: str) -> None:
        if start > self.changed:
            self.pieces.append((self.source[self.changed : start], self.changed, start))
        self.pieces.append((written, start, end))
        self.changed = end

    def finish(self) -> tuple[str, list[tuple[int, int, int, int]]]:
        """The written text, and (written start, written end, source start, source end) of every piece."""
        if self.changed < len(self.source):
            self.pieces.append((self.source[self.changed :], self.changed, len(self.source)))
        places, at = [], 0
        for written, start, end in self.pieces:
            places.append((at, at + len(written), start, end))
            at += len(written)
        return "".join(p[0] for p in self.pieces), places


def source_span(places: list[tuple[int, int, int, int]], start: int, end: int) -> tuple[int, int, bool]:
    """The source span of a written span, and whether anything in it was rewritten."""
    own = places[bisect_right(places, start, key=lambda p: p[1]) : bisect_left(places, end, key=lambda p: p[0])]
    first, last = own[0], own[-1]
    same = lambda p: p[1] - p[0] == p[3] - p[2]
    begin = first[2] + (start - first[0] if same(first) else 0)
    stop = last[3] - (last[1] - end if same(last) else 0)
    return begin, stop, len(own) > 1 or not same(first)


def find_disguised(text: str) -> list[Span]:
    """(kind, start, end) in ``text`` of identifiers that show only after rewriting it."""
    plain = text.translate(LOOKALIKES) if not text.isascii() and _LOOKALIKE.search(text) else text
    spans = find_identifiers(plain) if plain is not text else []
    changes = [change for m in _NUMBERS.finditer(plain) for change in _written_digits(m)]
    if _AT_DOMAIN.search(plain):
        for m in _DISGUISED.finditer(plain):
            if not _is_address(m):
                continue
            changes += [(m.start() + x.start(), m.start() + x.end(), "@" if x[1] else ".") for x in _DOT_OR_AT.finditer(m[0])]
    if changes:
        rewritten = Rewritten(plain)
        for start, end, written in sorted(changes):
            if start >= rewritten.changed:
                rewritten.change(start, end, written)
        written_text, places = rewritten.finish()
        for kind, start, end in find_identifiers(written_text):
            begin, stop, changed = source_span(places, start, end)
            if changed:
                spans.append((kind, begin, stop))
    return spans


def _written_digits(numbers: re.Match) -> list[tuple[int, int, str]]:
    """The changes that write ``numbers`` in digits, if they could be an identifier: four digits or more, not all plain."""
    parts = list(_NUMBER_PART.finditer(numbers[0]))
    if not parts or sum(p.lastgroup == "word" for p in parts) + sum(map(str.isdigit, numbers[0])) < 4:
        return []
    written = {"dot": ".", "plus": "+", "gap": ""}
    return [(numbers.start() + p.start(), numbers.start() + p.end(), written.get(p.lastgroup, DIGIT_WORDS.get(p[0].lower()))) for p in parts]


def _is_address(found: re.Match) -> bool:
    """Whether a disguised address is one by its own words: a bare " at " or " dot " can also stand in a sentence."""
    if (spoken := _SPOKEN_END.search(found[0])) and spoken[1].lower() not in SPOKEN_DOMAINS:
        return False
    if found[1].lower() != " at ":
        return True
    name, last = found[0][: found.start(1) - found.start()], re.split("[^A-Za-z]", found[0])[-1]
    if name.isalpha():
        return name.lower() not in NOT_NAMES and last.lower() in SPOKEN_DOMAINS
    # A capital after the dot begins the next sentence: "at home.Then".
    return last.islower() or last.isupper()


def personal_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The identifiers as they stand, and all of them with the disguised ones, by kind and start."""
    order = lambda span: (KINDS.index(span[0]), *span[1:])
    base = sorted(find_identifiers(text), key=order)
    every = list(base)
    taken = {kind: [span[1:] for span in base if span[0] == kind] for kind in KINDS}
    for kind, start, end in sorted(find_disguised(text), key=order):
        # Spans of a kind never overlap, so only the last one that begins before the end can reach in.
        at = bisect_left(taken[kind], (end,))
        if not at or taken[kind][at - 1][1] <= start:
            insort(taken[kind], (start, end))
            every.append((kind, start, end))
    return base, sorted(every, key=order)


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Personal data of every document: (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans).

    ``spans`` lists all finds as kind:start:end, joined by commas, in code points with
    the end exclusive; ``base_sha256`` is the SHA-256 of the same list without the
    disguised finds; the counts take in both. Null and empty texts hold none. With
    ``keep_text`` all columns of ``docs`` come first, and ``masked`` holds the text
    with the finds replaced (null if it is null).
    """
    own = docs.select(*(c for c in docs.columns if c not in RESULTS)) if keep_text else docs.select("doc_id", "text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch)):
            texts = part.column("text").to_pylist()
            found = [personal_spans(t or "") for t in texts]
            columns = {f"n_{kind}": pa.array([sum(s[0] == kind for s in every) for _, every in found], pa.int64()) for kind in KINDS}
            columns["base_sha256"] = pa.array([hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in found], pa.string())
            columns["spans"] = pa.array([_listed(every) for _, every in found], pa.string())
            if keep_text:
                columns["masked"] = pa.array([None if t is None else masked(t, every) for t, (_, every) in zip(texts, found)], pa.string())
            kept = part if keep_text else part.select(["doc_id"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns.values()], names=[*kept.schema.names, *columns])

    added = [f"{name} {'bigint' if name.startswith('n_') else 'string'}" for name in RESULTS[: None if keep_text else -1]]
    return own.mapInArrow(find, extended(own.schema if keep_text else own.select("doc_id").schema, ", ".join(added)))


RESULTS = [*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "masked"]
