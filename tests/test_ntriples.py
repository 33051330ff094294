"""Tests for reading and writing N-Triples. The malformed lines here are synthetic test data."""

from __future__ import annotations

import gzip

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tests.support import assert_rows_equal, create_df, sorted_rows
from triplesift.jobs.load import load_files, validate_lines
from triplesift.sources import ntriples

A, P, B = "<urn:a>", "<urn:p>", "<urn:b>"
XSD = "http://www.w3.org/2001/XMLSchema"
LINES_SCHEMA = "file_name string, line_no long, line_text string"


def short_unicode_escape(code_point: int) -> str:
    return "\\u" + f"{code_point:04x}"


def long_unicode_escape(code_point: int) -> str:
    return "\\U" + f"{code_point:08X}"


STATEMENTS = {
    f"{A} {P} {B} .": (A, P, B),
    f"{A}{P}{B}.": (A, P, B),
    f" \t{A}\t{P}  {B}\t. \t": (A, P, B),
    f'{A} {P} {B} .# "quoted" . {chr(0x2028)} comment': (A, P, B),
    f"_:b1 {P} _:b2.": ("_:b1", P, "_:b2"),
    f"_:1.a-b{P}_:é.x.#note": ("_:1.a-b", P, "_:é.x"),
    f"<{short_unicode_escape(0x75)}rn:a> {P} <urn:{long_unicode_escape(0x1F600)}#.> .": (
        A,
        P,
        "<urn:😀#.>",
    ),
    f"{A} {P} <{XSD}#string> .": (A, P, f"<{XSD}#string>"),
}

LITERALS = {
    '""': '""',
    '"chat"@fr-CA': '"chat"@fr-CA',
    f'"01"^^<{XSD}#integer>': f'"01"^^<{XSD}#integer>',
    f'"x"^^<{XSD}#string>': '"x"',
    f'"x"^^<{XSD}#strin{short_unicode_escape(0x67)}>': '"x"',
    rf'"\"^^<y"^^<{XSD}#string>': r'"\"^^<y"',
    f'"^^<y"^^<{XSD}#string>': '"^^<y"',
    r'"say \"hi\" . # kept\n"': r'"say \"hi\" . # kept\n"',
    r'"\t\b\f\'\r"': '"\t\b\f\'\\r"',
    f'"caf{short_unicode_escape(0xE9)} caf{long_unicode_escape(0xE9)}"': '"café café"',
    f'"{short_unicode_escape(0x22)}{short_unicode_escape(0x5C)}n{short_unicode_escape(0x0A)}{short_unicode_escape(0x0D)}"': r'"\"\\n\n\r"',
    f'"\\{long_unicode_escape(0xE9)}"': f'"\\{long_unicode_escape(0xE9)}"',
    f'"{short_unicode_escape(0xFEFF)}{short_unicode_escape(0)}{long_unicode_escape(0x10FFFF)}"': f'"{chr(0xFEFF)}{chr(0)}{chr(0x10FFFF)}"',
    f'"$1 {chr(0x2028)}{chr(0x85)}"': f'"$1 {chr(0x2028)}{chr(0x85)}"',
}

SKIPPED_LINES = ["", " \t", "# comment", f"\t#{A} {P} {B} ."]

MALFORMED = [
    f"{A} {P} {B}",
    f"{A} {P} .",
    f'"x" {P} {B} .',
    f"{A} _:p {B} .",
    f'{A} {P} "open .',
    f"{A} {P} 42 .",
    f"{A} {P} {B} {B} .",
    f"{A} {P} {B} . {A} {P} {B} .",
    f"{A} {P} <relative> .",
    f"{A} {P} <{short_unicode_escape(0x72)}elative> .",
    f"{A} {P} <urn:a b> .",
    f"{A} {P} <urn:a{short_unicode_escape(0x20)}b> .",
    f"{A} {P} <urn:a{short_unicode_escape(0x3E)}> .",
    f"{A} {P} <urn:a{short_unicode_escape(0x0A)}> .",
    f"{A} {P} <urn:`> .",
    rf"{A} {P} <urn:\t> .",
    rf'{A} {P} "\x41" .',
    f'{A} {P} "{short_unicode_escape(0xD83D)}{short_unicode_escape(0xDE00)}" .',
    f'{A} {P} "{long_unicode_escape(0xD800)}" .',
    f'{A} {P} "{long_unicode_escape(0x110000)}" .',
    f'{A} {P} "{short_unicode_escape(0xE9)[:-1]}" .',
    f'{A} {P} "x"@ .',
    f'{A} {P} "x"@en^^{B} .',
    f'{A} {P} "x"^^</XMLSchema#string> .',
    f"{A} {P} _:b.. ",
    f"_:-b {P} {B} .",
    f"{A} {P} {B} .{chr(0x2028)}",
    chr(0xA0),
]


def parse(spark, lines):
    parsed = ntriples.parse_lines(
        create_df(spark, [(line,) for line in lines], "line_text string")
    )
    return {line: (kind, *terms) for line, kind, *terms in sorted_rows(parsed)}


def test_parser_ignores_whitespace_and_comments(spark):
    expected = {line: ("statement", *terms) for line, terms in STATEMENTS.items()}
    assert parse(spark, STATEMENTS) == expected


def test_literals_are_canonicalized(spark):
    expected = {
        f"{A} {P} {raw} .": ("statement", A, P, term) for raw, term in LITERALS.items()
    }
    assert parse(spark, expected) == expected


def test_skipped_and_malformed_lines_have_null_terms(spark):
    expected = {line: ("skipped", None, None, None) for line in SKIPPED_LINES}
    expected |= {line: ("malformed", None, None, None) for line in MALFORMED}
    assert parse(spark, expected) == expected


def test_long_literal_is_not_truncated(spark):
    line = (
        f'{A} {P} "' + ("word " + short_unicode_escape(0xE9) + '\\"') * 50_000 + '" .'
    )
    assert parse(spark, [line])[line][3] == '"' + 'word é\\"' * 50_000 + '"'


def canonical_literal(text: str) -> str:
    return '"' + text.translate({92: "\\\\", 34: '\\"', 10: "\\n", 13: "\\r"}) + '"'


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(texts=st.lists(st.text(), min_size=25, max_size=50))
def test_escaped_and_canonical_literals_parse_identically(spark, texts):
    expected = {}
    for text in texts:
        escaped = (
            '"'
            + "".join(long_unicode_escape(ord(character)) for character in text)
            + '"'
        )
        for literal in (canonical_literal(text), escaped):
            expected[f"{A} {P} {literal} ."] = (
                "statement",
                A,
                P,
                canonical_literal(text),
            )
    assert parse(spark, expected) == expected


def test_write_read_round_trip_preserves_triples(spark, tmp_path):
    triples = [
        *STATEMENTS.values(),
        *((A, P, literal) for literal in LITERALS.values()),
    ]
    export_dir = str(tmp_path / "export")
    ntriples.write_ntriples(create_df(spark, triples), export_dir)
    assert_rows_equal(ntriples.read_ntriples(spark, export_dir), triples)
    assert_rows_equal(ntriples.read_export(spark, export_dir), triples)


@pytest.fixture
def dump(tmp_path):
    dump_dir = tmp_path / "dump"
    (dump_dir / "nested").mkdir(parents=True)
    (dump_dir / "one.nt").write_bytes(f"{A} {P} {B} .\r\n  broken \r\n# note".encode())
    (dump_dir / "nested" / "two.nt.gz").write_bytes(
        gzip.compress(f"{A} {P} {B} .\n".encode())
    )
    return str(dump_dir)


def test_strict_read_error_includes_malformed_line(spark, dump):
    with pytest.raises(SparkRuntimeException, match=r"one\.nt:   broken"):
        ntriples.read_ntriples(spark, dump).count()


def test_lenient_load_quarantines_malformed_lines_unchanged(spark, dump, tmp_path):
    assert_rows_equal(load_files(spark, dump, str(tmp_path / "out")), [(A, P, B)] * 2)
    ((file_name, line),) = sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "malformed"))
    )
    assert file_name.endswith("one.nt")
    assert line == "  broken "


def test_invalid_utf8_is_malformed(spark, tmp_path):
    (tmp_path / "latin.nt").write_bytes(f'{A} {P} "café" .\n'.encode("latin-1"))
    assert ntriples.read_ntriples(spark, str(tmp_path), strict=False).isEmpty()
    with ntriples.parsed_dump(spark, str(tmp_path)) as (_, malformed):
        assert malformed.count() == 1


def test_dump_is_scanned_once_for_both_outputs(spark, tmp_path):
    (tmp_path / "one.nt").write_text(f"{A} {P} {B} .\nbroken\n# comment\n")
    with ntriples.parsed_dump(spark, str(tmp_path)) as (triples, malformed):
        (tmp_path / "one.nt").write_text("")
        assert_rows_equal(triples, [(A, P, B)])
        assert_rows_equal(malformed.select("line_text"), [("broken",)])


def test_resumed_load_rejects_changed_files_or_options(spark, tmp_path):
    source_dir = tmp_path / "source"
    output_dir = str(tmp_path / "out")
    source_dir.mkdir()
    (source_dir / "one.nt").write_text(f"{A} {P} {B} .\nbroken\n")
    for _ in range(2):
        assert load_files(spark, str(source_dir), output_dir).count() == 1
    with pytest.raises(ValueError, match="strict"):
        load_files(spark, str(source_dir), output_dir, strict=True)
    (source_dir / "two.nt").write_text(f"{B} {P} {A} .\n")
    with pytest.raises(ValueError, match="with files"):
        load_files(spark, str(source_dir), output_dir)


@pytest.mark.parametrize("partitions", [1, 2])
def test_staging_preserves_byte_order_mark_at_start_of_part_file(
    spark, tmp_path, partitions
):
    bom_line = f"\ufeff{B} {P} {A} ."
    lines = create_df(
        spark, [("x", 1, f"{A} {P} {B} ."), ("x", 2, bom_line)], LINES_SCHEMA
    )
    ntriples.write_dump(
        lines.repartitionByRange(partitions, "line_no"), str(tmp_path / "dump")
    )
    with ntriples.parsed_dump(spark, str(tmp_path / "dump")) as (triples, malformed):
        assert_rows_equal(triples, [(A, P, B)])
        assert_rows_equal(malformed.select("line_text"), [(bom_line,)])


def test_validation_reports_counts_and_quarantines_malformed_lines(spark, tmp_path):
    valid_line = f"{A} {P} {B} ."
    lines = [
        ("x", 1, valid_line),
        ("x", 3, "bad"),
        ("x", 2, ""),
        ("x", 4, "worse"),
        ("X", 1, valid_line),
    ]
    quarantine_dir = str(tmp_path / "quarantine")
    report = validate_lines(create_df(spark, lines, LINES_SCHEMA), quarantine_dir)
    assert_rows_equal(report, [("x", 4, 1, 1, 2, 3), ("X", 1, 1, 0, 0, None)])
    assert_rows_equal(
        spark.read.parquet(quarantine_dir), [("x", 3, "bad"), ("x", 4, "worse")]
    )


def test_lines_are_numbered_across_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 700)
    configure("spark.sql.files.openCostInBytes", 1)
    line_counts = {"long.nt": 1000, "short.nt": 30, "tiny.nt": 1}
    for name, count in line_counts.items():
        (tmp_path / name).write_text("".join(f"{n + 1}\n" for n in range(count)))
    lines = ntriples.read_numbered_lines(spark, str(tmp_path)).drop("file_name")
    assert_rows_equal(
        lines,
        [(n + 1, str(n + 1)) for count in line_counts.values() for n in range(count)],
    )


def test_parsing_regex_appears_once_in_plan(spark, dump, capsys):
    ntriples.read_ntriples(spark, dump, strict=False).explain()
    assert capsys.readouterr().out.count("regexp_replace(value") == 1
