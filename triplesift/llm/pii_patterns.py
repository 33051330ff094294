"""Java regular expressions and word lists for detecting PII and secrets."""

from __future__ import annotations

from typing import NamedTuple


class PiiPattern(NamedTuple):
    """One format of an entity ``kind``: a ``value`` to replace, after a ``lead`` prefix to keep."""

    kind: str
    value: str
    lead: str = ""


def build_alternation(words: str) -> str:
    """Build a regex that matches any of the whitespace-separated words."""
    return f"(?:{'|'.join(words.split())})"


# Street name suffixes, which are preserved in surrogates.
STREET_SUFFIXES = "Street St Road Rd Avenue Ave Lane Drive Boulevard Blvd Terrace"

_CASED_LETTERS = r"\p{Lu}\p{Ll}"
NAME = rf"\p{{Lu}}(?:['’]\p{{Lu}})?\p{{Ll}}[{_CASED_LETTERS}]*+"
_END_BOUNDARY = rf"(?![{_CASED_LETTERS}\d])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = r"\p{XDigit}{1,4}"
_SECRET_LABEL = r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|(?:api|access|secret|private)[_-]?key)"

# If several patterns match at the same position, the first takes precedence.
PII_PATTERNS = (
    PiiPattern(
        "email",
        rf"[{_CASED_LETTERS}\d][{_CASED_LETTERS}\d._%+-]{{0,63}}+@"
        rf"(?:[{_CASED_LETTERS}\d-]{{1,63}}+\.){{1,8}}[{_CASED_LETTERS}]{{2,24}}+",
    ),
    PiiPattern(
        "secret",
        rf"[^\s\"',;]{{5,}}[{_CASED_LETTERS}\d]",
        lead=rf"{_SECRET_LABEL}[\"']? {{0,3}}(?:= {{0,3}}[\"']?|: {{0,3}}(?:[\"']|(?=\S{{0,99}}\d)))",
    ),
    PiiPattern("secret", rf"[A-Z\d]{{16}}{_END_BOUNDARY}", lead="AKIA|ASIA"),
    PiiPattern(
        "secret",
        r"[\w.-]{19,}[A-Za-z\d]",
        lead="gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_|sk-|AIza|eyJ|Bearer ",
    ),
    PiiPattern(
        "secret", r"[A-Za-z\d+/\s]{39,}[A-Za-z\d]", lead=r"PRIVATE KEY-----\s{1,2}"
    ),
    PiiPattern(
        "iban",
        rf"[A-Z]{{2}}\d\d(?: ?[A-Z\d]{{4}}){{3,7}}(?: ?\d{{1,3}})?{_END_BOUNDARY}",
    ),
    PiiPattern(
        "card",
        rf"(?<!\d[.,])(?:\d{{16}}|(?:[3-6]\d|2[2-7])\d\d(?:[ -]\d{{4}}){{3}}"
        rf"|3[47]\d\d[ -]?\d{{6}}[ -]?\d{{5}}){_END_BOUNDARY}",
    ),
    PiiPattern("ssn", rf"\d{{3}}-\d\d-\d{{4}}{_END_BOUNDARY}"),
    PiiPattern("ipv4", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}{_END_BOUNDARY}(?!\.\d)"),
    PiiPattern(
        "ipv6",
        rf"{_HEX}:{_HEX}(?:(?::{_HEX}){{6}}|(?::{_HEX}){{0,4}}:(?::{_HEX}){{1,5}}){_END_BOUNDARY}",
    ),
    PiiPattern("mac", rf"\p{{XDigit}}{{2}}(?::\p{{XDigit}}{{2}}){{5}}{_END_BOUNDARY}"),
    PiiPattern(
        "street",
        rf"\d{{1,5}}+(?: {NAME}){{1,3}} {build_alternation(STREET_SUFFIXES)}{_END_BOUNDARY}",
    ),
    PiiPattern(
        "phone",
        rf"(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[.-]\d{{4}}{_END_BOUNDARY}",
        lead=r"(?:\+\d{1,3}[ .-])?",
    ),
    PiiPattern(
        "phone",
        rf"\(?\d(?:[ ()-]{{0,2}}\d){{7,12}}{_END_BOUNDARY}",
        lead=r"\+\d{1,3}[ -]|\+\d",
    ),
)

# Entity kinds whose values are compared by digits only, or case-insensitively.
NUMERIC_KINDS = ("card", "ssn", "phone")
CASE_INSENSITIVE_KINDS = ("email", "ipv6", "mac", "name")

# Common given names, grouped by script and gender. A name's surrogate comes from the same group.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Isabel Jane "
        "Jennifer Julia Laura Linda Lucía Maria María Marie Mary Olivia Priya Sarah Sophie Susan"
    ),
    ("Latin", "male"): (
        "Ahmed Antonio Bob Carlos Daniel David François George Hans Jacques James Javier John "
        "José Juan Klaus Lukas Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas"
    ),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
}
# Honorifics. Capitalised words that follow one are treated as a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Herrn Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra Srta"
# Gendered family name suffixes, which are preserved in surrogates.
GENDERED_ENDINGS = (
    "ова ева ина ская ов ев ин ский ová ova eva ov ev ska ski dóttir sson ου ος ης"
)

# Each character is replaced from the first alphabet whose pattern matches its lowercase form.
ALPHABETS = (
    (r"\p{Nd}", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхш"),
    ("[αεηιουωάέήίόύώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsArabic}", "بتجحدرسعفقكلمن"),
    (r"\p{IsHebrew}", "בגדהזחטלמנסרשת"),
    (r"\p{IsHan}", "山川田中木林森石井本大小高安文明"),
    (r"\p{IsHiragana}", "あいうえおかきくけこさしすせそ"),
    (r"\p{IsKatakana}", "アイウエオカキクケコサシスセソ"),
    (r"\p{IsHangul}", "가나다라마바사아자차카타파하"),
    (r"\p{L}", "bcdfghjklmnpqrstvwxz"),
)

GIVEN_NAME = build_alternation(" ".join(GIVEN_NAMES.values()))

_START_BOUNDARY = rf"(?<![{_CASED_LETTERS}\d])"
_ANY_PII_PATTERN = "|".join(
    f"(?:{pattern.lead})(?:{pattern.value})" for pattern in PII_PATTERNS
)
# Optimization only: no entity starts within a lowercase word that is followed by plain text.
_SKIP_PLAIN_WORDS = r"(?<![a-z])(?!\p{Ll}*+[,.]?+\s[^\s=:])"
ENTITY = f"{_SKIP_PLAIN_WORDS}{_START_BOUNDARY}(?:{_ANY_PII_PATTERN})"
ENTITY_OR_NAME = f"{_SKIP_PLAIN_WORDS}{_START_BOUNDARY}(?:{_ANY_PII_PATTERN}|{NAME})"
# Group 1 captures the name: up to three words that follow a title or start with a given name.
PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}}){_START_BOUNDARY}"
    rf"(?:(?:{build_alternation(TITLES)}\.? ){{1,3}}+|(?={GIVEN_NAME} {NAME}))"
    rf"({NAME}(?:[ -]{NAME}){{0,2}})"
)
