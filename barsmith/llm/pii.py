"""Personal data in texts, found from anchors.

One Aho-Corasick automaton finds every anchor of a text in a single pass: at
signs, digits, plus signs, URL schemes and the words that introduce accounts and
secrets.  From each anchor a local parser expands to the boundaries of the
datum and validates it; text without anchors is never looked at again.

Kinds, in the order in which spans are listed:

- ``email``, ``ip`` (four parts up to 255), ``card`` (16 to 19 digits with a
  valid Luhn sum) and ``phone`` (a plus sign and 8 to 15 digits);
- ``login``: user name and password of a URL;
- ``account``: an IBAN, or the number after a word such as "account";
- ``secret``: an access key id, or the value assigned to a name that ends in a word such
  as "token".  It must hold a digit, but for one in quotes or behind an equals sign after "password".

A span is the leftmost possible one of its kind, and spans of one kind do not
overlap.  A candidate that fails its validation is dropped as a whole.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from barsmith.llm.batches import map_rows

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "login", "account", "secret")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]++")
ADDRESS = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://([^\s/?#@:]++:[^\s/?#@]++)@")
ACCOUNT = re.compile(r"(?:[ ]?(?:number|no\.?|nr\.?|id))?[ ]?[:=#]?[ ]?([0-9][0-9-]{5,32}[0-9])(?![0-9A-Za-z])", re.I)
IBAN = re.compile(r"[ ]?[:=]?[ ]?([A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]){11,30})(?![0-9A-Za-z])")
ASSIGNED = re.compile(r"[ ]?[:=][ ]?[\"']?")
SECRET = re.compile(r"[^\s\"']{8,}+")
LETTERS = re.compile(r"[A-Za-z!@#$%^&*_-]+[.,;)]*")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}-[0-9]{2}-[0-9]{4}")
ACCESS_KEY = re.compile(r"[A-Z0-9]{16}(?![A-Za-z0-9])")

#: Letters and digits of an IBAN, by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

#: Words that introduce a value, by the parser that reads on behind them.
CUES = {
    "account": ("account", "acct", "konto", "cuenta", "compte"),
    "iban": ("iban",),
    "password": ("password", "passwd"),
    "secret": ("secret", "token", "api_key", "api-key", "apikey"),
    "key": ("akia", "asia"),
}


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    for mark, name in (("@", "at"), ("+", "plus"), ("://", "scheme")):
        automaton.add_word(mark, (name, len(mark)))
    for name, words in CUES.items():
        for word in words:
            automaton.add_word(word, (name, len(word)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the check digit fits: every second digit from the right counts twice."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def iban_valid(text: str) -> bool:
    """Whether an IBAN's letters and digits, country moved behind, leave 1 modulo 97."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def iban_end(text: str) -> int:
    """Where the IBAN ends that a row of groups begins with, or 0.

    Words of capitals or digits may follow it.  Of the groups that end with a
    fitting checksum, the one at the country's length ends it, or else the last.
    """
    ends = {}
    for match in re.finditer(r" |\Z", text):
        plain = match.start() - text.count(" ", 0, match.start())
        if plain >= 15 and iban_valid(text[:match.start()]):
            ends[plain] = match.start()
    return ends.get(IBAN_LENGTHS.get(text[:2])) or max(ends.values(), default=0)


def _byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, by kind in the order of KINDS and then by start."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    resume = dict.fromkeys(KINDS, 0)  # where a kind's next candidate may start
    read = 0  # end of the last value read as a secret; words inside it do not read it again

    def add(kind: str, start: int, end: int, valid: bool = True) -> None:
        if valid and start >= resume[kind]:
            found[kind].append((start, end))
        resume[kind] = max(resume[kind], end)

    folded = text.encode().lower().decode()  # A to Z only, so that places stay
    for last, (name, length) in _anchors().iter(folded):
        start, after = last - length + 1, last + 1
        if name == "digit":
            if start >= resume["ip"]:
                if match := ADDRESS.match(text, start):
                    add("ip", start, match.end(), all(map(_byte, match[0].split("."))))
                else:
                    resume["ip"] = DIGITS.match(text, start).end()
            if start >= resume["card"]:
                if match := CARD.match(text, start):
                    digits = match[0].replace(" ", "").replace("-", "")
                    add("card", start, match.end(), 16 <= len(digits) <= 19 and luhn(digits))
                else:
                    resume["card"] = after
        elif name == "at":
            left = start
            while left > resume["email"] and text[left - 1] in LOCAL:
                left -= 1
            if left < start and (match := DOMAIN.match(text, after)):
                add("email", left, match.end())
        elif name == "plus":
            if start >= resume["phone"] and (match := PHONE.match(text, start)):
                add("phone", start, match.end(), 8 <= sum(c.isdigit() for c in match[0]) <= 15)
        elif name == "scheme":
            if match := LOGIN.match(text, start):
                add("login", *match.span(1))
        elif name in ("secret", "password"):  # also at the end of a name, such as accessToken
            if (lead := ASSIGNED.match(text, after)) and lead.end() >= read and (match := SECRET.match(text, lead.end())):
                read = match.end()
                plain = name == "password" and lead[0][-1] in "=\"'" and LETTERS.fullmatch(match[0])
                if plain or any(c.isdigit() for c in match[0]):
                    add("secret", *match.span())
        elif start and text[start - 1].isalnum():
            continue  # other cues start a word
        elif name == "account":
            if (match := ACCOUNT.match(text, after)) and not DATE.fullmatch(match[1]):
                add("account", *match.span(1))
        elif name == "iban":
            if (match := IBAN.match(text, after)) and (end := iban_end(match[1])):
                add("account", match.start(1), match.start(1) + end)
        elif text[start:after].isupper() and (match := ACCESS_KEY.match(text, after)):
            add("secret", start, match.end())
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def joined(spans: list[tuple[str, int, int]]) -> str:
    """``kind:start:end``, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def redact_text(text: str) -> str:
    """Put the kind in brackets in place of each span; of overlapping spans the first and longest names it."""
    parts, done = [], 0
    for start, end, kind in sorted(((s, e, k) for k, s, e in find_spans(text)), key=lambda x: (x[0], -x[1])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:] if parts else text


def report(docs: DataFrame) -> DataFrame:
    """Per document: counts of email, ip, card and phone, their spans' SHA-256, and all spans.

    Places count code points, ends exclude.  A null text is empty.
    """
    names = ["doc_id", *(f"n_{kind}" for kind in BASE), "base_sha256", "spans"]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in batch.column("text").to_pylist():
            spans = find_spans(text or "")
            base = [s for s in spans if s[0] in BASE]
            rows.append((*(sum(s[0] == kind for s in base) for kind in BASE),
                         hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)))
        counts, texts = [pa.int64()] * 4, [pa.string()] * 2
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows), counts + texts)], names)

    return map_rows(docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text"), "text",
                    "doc_id long, " + ", ".join(f"n_{k} long" for k in BASE) + ", base_sha256 string, spans string", run)


def redact(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced; ``n_chars``, where there is one, follows the new text.

    All columns stay.  A null text stays null.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t and redact_text(t) for t in batch.column("text").to_pylist()]
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
        if "n_chars" in batch.schema.names:
            place = batch.schema.get_field_index("n_chars")
            lengths = pa.array([None if t is None else len(t) for t in texts], batch.schema.field(place).type)
            batch = batch.set_column(place, "n_chars", lengths)
        return batch

    return map_rows(docs, "text", docs.schema, run)
