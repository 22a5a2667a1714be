"""Personal data in texts, found by anchors and expanded by local parsers.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits,
URL schemes that carry credentials, and words that announce an identifier.
At each anchor a deterministic parser expands to both sides and validates what
it found.  Positions are code points, ends exclusive; spans of one kind never
overlap, and text without an anchor costs no more than the automaton's pass.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitscope.llm.shared import portions

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("login_url", "iban", "ssn")
KINDS = BASE_KINDS + ADDED_KINDS

SCHEMES = ("http://", "https://", "ftp://", "postgres://", "mysql://", "mongodb://", "redis://", "amqp://")
IDENTIFIER_CUES = {"IBAN": "iban", "iban": "iban", "SSN": "ssn", "ssn": "ssn", "ocial Security": "ssn", "ocial security": "ssn"}

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
DOTTED_QUAD = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CREDENTIALS = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?")
CUE_GAP = re.compile(r"(?: number|(?! no[0-9]{2} ?[0-9]{4}) no\.?)?[ :#=]{0,3}", re.IGNORECASE)  # accounts in Norway begin with NO
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
IBAN_LENGTHS = {country: int(length) for country, length in re.findall("([A-Z]{2})([0-9]{2})", (
    "AD24AE23AL28AT20AZ28BA20BE16BG22BH22BI27BR29BY28CH21CR22CY28CZ24DE22DJ27DK18DO28EE20EG29ES24FI18FK18FO18FR27GB22GE22GI23GL18GR27"
    "GT28HN28HR21HU28IE22IL23IQ23IS26IT27JO30KW30KZ20LB28LC32LI21LT20LU20LV21LY25MC27MD24ME22MK19MN20MR27MT31MU30NI28NL18NO15OM23PK24"
    "PL28PS29PT25QA29RO24RS22RU33SA24SC31SD18SE24SI19SK24SM27SO23ST25SV28TL23TN24TR26UA29VA22VG24XK20YE30"))}
SSN = re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9])")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_iban_check(account: str) -> bool:
    compact = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def build_anchors() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for char in "@+0123456789":
        anchors.add_word(char, ("digit" if char.isdigit() else char, 1))
    for scheme in SCHEMES:
        anchors.add_word(scheme, ("scheme", len(scheme)))
    for cue, kind in IDENTIFIER_CUES.items():
        anchors.add_word(cue, (kind, len(cue)))
    anchors.make_automaton()
    return anchors


def _email(text: str, at: int, taken: int) -> tuple[int, int] | None:
    """The address around the at-sign at ``at``, starting no earlier than ``taken``."""
    begin = at
    while begin > taken:  # widen the look-back until the local part ends inside it
        back = max(taken, begin - 64)
        run = LOCAL_PART.search(text, back, begin)
        if run is None:
            break
        begin = run.start()
        if begin > back:
            break
    domain = DOMAIN.match(text, at + 1) if begin < at else None
    return (begin, domain.end()) if domain else None


def _iban(text: str, at: int) -> tuple[int, int] | None:
    """The account number at ``at``, without codes or amounts that follow it.

    Its country sets its length; for an unlisted country it is the longest run of groups that passes the check.
    """
    if not (longest := IBAN.match(text, at)):
        return None
    for group in reversed(list(re.finditer("[A-Z0-9]+", longest[0]))):
        account = longest[0][: group.end()]
        length = len(account.replace(" ", ""))
        if length >= 15 and length == IBAN_LENGTHS.get(account[:2], length) and passes_iban_check(account):
            return at, at + len(account)
    return None


def find_personal_data(text: str, anchors: ahocorasick.Automaton) -> dict[str, list[tuple[int, int]]]:
    """Spans of each kind of ``KINDS`` in ``text``, in order."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    email_end = run_end = ip_end = card_end = 0
    for last, (anchor, length) in anchors.iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at < run_end:
                continue
            run_end = DIGITS.match(text, at).end()
            if at >= ip_end and text.startswith(".", run_end) and (m := DOTTED_QUAD.match(text, at)):
                ip_end = m.end()
                if all(int(part.lstrip("0")[:4] or 0) <= 255 for part in m[0].split(".")):
                    found["ip"].append(m.span())
            if at >= card_end and (m := DIGIT_GROUPS.match(text, at)):
                card_end = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    found["card"].append(m.span())
        elif anchor == "@":
            if span := _email(text, at, email_end):
                email_end = span[1]
                found["email"].append(span)
        elif anchor == "+":
            m = INTERNATIONAL_NUMBER.match(text, at)
            if m and 8 <= sum(map(str.isdigit, m[0])) <= 15:
                found["phone"].append(m.span())
        elif anchor == "scheme":
            if m := CREDENTIALS.match(text, last + 1):
                _append(found["login_url"], (at, m.end()))
        else:
            value = CUE_GAP.match(text, last + 1).end()
            if anchor == "iban":
                span = _iban(text, value)
            else:
                span = m.span() if (m := SSN.match(text, value)) else None
            if span:
                _append(found[anchor], span)
    return found


def _append(spans: list[tuple[int, int]], span: tuple[int, int]) -> None:
    if not spans or spans[-1][1] <= span[0]:
        spans.append(span)


def _listed(found: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{begin}:{end}" for kind in kinds for begin, end in found[kind])


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of each row's whole text; a NULL text has none.

    ``doc_id``, the number of e-mail addresses, IP addresses, payment cards and
    phone numbers, ``base_sha256`` (a digest of those four kinds' spans, to
    compare runs by) and ``spans``: every span as ``kind:start:end``, by kind and
    start, including URLs with a password, IBANs and social security numbers.
    """

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        anchors = build_anchors()
        for batch in batches:
            rows = []
            for run in portions(batch):
                for text in run:
                    found = find_personal_data(text, anchors)
                    rows.append((*(len(found[kind]) for kind in BASE_KINDS),
                                 hashlib.sha256(_listed(found, BASE_KINDS).encode()).hexdigest(), _listed(found, KINDS)))
            yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")
