"""Spark expressions for parsing and formatting RDF 1.1 N-Triples lines.

Each line is matched once against a single regular expression, and only lines that contain a
backslash are decoded. Possessive quantifiers let literals of any length match without recursion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The terminals of the W3C N-Triples grammar as Java regular expressions. A numeric escape must
# encode a Unicode scalar value: no surrogates and nothing above U+10FFFF.
_HEX = "[0-9A-Fa-f]"
_BMP_CODE_POINT = rf"(?![Dd][89A-Fa-f]){_HEX}{{4}}"
_SUPPLEMENTARY_CODE_POINT = rf"(?:000[1-9A-Fa-f]|0010){_HEX}{{4}}"
_NUMERIC_ESCAPE = rf"\\(?:u|U0000){_BMP_CODE_POINT}|\\U{_SUPPLEMENTARY_CODE_POINT}"
_QUOTED_STRING = rf'"(?:[^"\\\n\r]++|\\[tbnrf"\'\\]|{_NUMERIC_ESCAPE})*+"'
_LANGUAGE_TAG = "@[A-Za-z]++(?:-[A-Za-z0-9]++)*+"
_LABEL_START = (
    r"A-Za-z0-9_:\xC0-\xD6\xD8-\xF6\xF8-\x{2FF}\x{370}-\x{37D}\x{37F}-\x{1FFF}\x{200C}-\x{200D}"
    r"\x{2070}-\x{218F}\x{2C00}-\x{2FEF}\x{3001}-\x{D7FF}\x{F900}-\x{FDCF}\x{FDF0}-\x{FFFD}"
    r"\x{10000}-\x{EFFFF}"
)
_LABEL_REST = _LABEL_START + r"\-\xB7\x{300}-\x{36F}\x{203F}-\x{2040}"
_BLANK_NODE = rf"_:[{_LABEL_START}](?:[.{_LABEL_REST}]*[{_LABEL_REST}])?"
_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*+:"
# Java matches a list of single characters with one table lookup, twice as fast as a range.
_CONTROL_AND_SPACE_CHARS = "".join(rf"\x{code:02X}" for code in range(ord(" ") + 1))
_IRI_CHARACTER = rf'[^{_CONTROL_AND_SPACE_CHARS}<>"{{}}|^`\\]'
_DECODED_IRI = rf"<{_SCHEME}{_IRI_CHARACTER}*+>"
# The scheme itself may be escaped, so accept IRIs with escapes here and revalidate after decoding.
_RAW_IRI = rf"<(?={_SCHEME}|[^>\\]*+\\)(?:{_IRI_CHARACTER}++|{_NUMERIC_ESCAPE})*+>"

# The only characters that stay escaped in a canonical literal. The backslash must come first.
_CANONICAL_ESCAPES = (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"))
_STRING_DATATYPE_SUFFIX = "/XMLSchema#string>"


def _build_triple_pattern(iri: str, separator: str) -> str:
    literal = rf"{_QUOTED_STRING}(?:{_LANGUAGE_TAG}|\^\^{iri})?"
    return f"({iri}|{_BLANK_NODE}){separator}({iri}){separator}({iri}|{literal}|{_BLANK_NODE})"


_SPACE = r"[ \t]*+"
_STATEMENT = (
    rf"{_SPACE}{_build_triple_pattern(_RAW_IRI, _SPACE)}{_SPACE}\.{_SPACE}(?:#.*+)?"
)
_DECODED_TERMS = _build_triple_pattern(_DECODED_IRI, r"\n")


def is_blank_or_comment(line: Column) -> Column:
    """Return whether the line is blank or a comment, and can be skipped without error."""
    return line.rlike(rf"\A{_SPACE}(?:#|\z)")


def extract_raw_terms(line: Column) -> Column:
    """Extract a statement's three raw terms, joined by newlines. Other lines yield empty terms."""
    return F.regexp_replace(line, rf"(?s)\A(?:{_STATEMENT}|.*+)\z", "$1\n$2\n$3")


def canonicalize_terms(raw_terms: Column) -> Column:
    """Normalize escapes in the output of :func:`extract_raw_terms` and split it into an array.

    Returns null if the line is not a statement, or if an IRI is invalid after decoding.
    """
    tokens = F.regexp_extract_all(raw_terms, F.lit(r"\\u.{4}|\\U.{8}|\\.|[^\\]++"), 0)
    decoded = F.array_join(F.transform(tokens, _canonicalize_token), "")
    validated = F.get(
        F.regexp_extract_all(decoded, F.lit(rf"\A{_DECODED_TERMS}\z"), 0), 0
    )
    terms = F.when(raw_terms.contains("\\"), validated).when(
        ~raw_terms.startswith("\n"), raw_terms
    )
    return F.split(terms, "\n")


def strip_string_datatype(term: Column) -> Column:
    """Remove an explicit ``xsd:string`` datatype, which is implicit for plain literals."""
    plain_literal = F.regexp_replace(term, r'"\^\^<[^">]*+>\z', '"')
    return F.when(term.endswith(_STRING_DATATYPE_SUFFIX), plain_literal).otherwise(term)


def format_statement(s: str = "s", p: str = "p", o: str = "o") -> Column:
    """Format three canonical terms as an N-Triples line."""
    return F.concat_ws(" ", s, p, o, F.lit("."))


def _canonicalize_token(piece: Column) -> Column:
    """Convert an escape sequence to its canonical form, leaving plain text unchanged."""
    # Prepend a byte order mark so the decoder does not strip an escaped U+FEFF.
    code_point = F.concat(F.lit("0000FEFF"), F.lpad(F.substring(piece, 3, 8), 8, "0"))
    decoded_numeric = F.decode(F.unhex(code_point), "UTF-32")
    decoded_named = F.translate(F.substring(piece, 2, 1), "tbnrf", "\t\b\n\r\f")
    character = F.when(F.length(piece) > 2, decoded_numeric).otherwise(decoded_named)
    for unescaped, escaped in _CANONICAL_ESCAPES:
        character = F.replace(character, F.lit(unescaped), F.lit(escaped))
    return F.when(piece.startswith("\\"), character).otherwise(piece)
