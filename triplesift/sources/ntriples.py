"""Read, validate and write N-Triples files.

Terms are canonicalized on read so that they can be compared as strings: escapes are decoded, only
backslash, quote, line feed and carriage return stay escaped in a literal, and an explicit string
datatype is dropped. Blank-node labels are scoped globally rather than per file.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from triplesift.functions import ntriples as grammar
from triplesift.functions.terms import SPO
from triplesift.plans.lineage import checkpoint, materialize, release_scratch_tables
from triplesift.plans.skew import lookup

STATEMENT = "statement"
SKIPPED = "skipped"
MALFORMED = "malformed"


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Recursively read all files under ``path`` as ``(file_name, line_text)`` rows."""
    text_df = reader.option("recursiveFileLookup", True).text(path)
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line_text"),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_name, line_no, line_text)`` rows, numbered from 1 within each file.

    This avoids sorting the lines. A task reads each split sequentially, so a line's number is its
    position in the split plus the line count of the file's preceding splits.
    """
    text_df = spark.read.option("recursiveFileLookup", True).text(path)
    split_keys = ["file_name", "offset"]
    indexed = text_df.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "value",
        F.monotonically_increasing_id(),
    )
    lines = checkpoint(indexed.toDF(*split_keys, "line_text", "tag"))
    split_stats = lines.groupBy(*split_keys).agg(
        F.count("*").alias("size"), F.max("tag").alias("last_tag")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("offset"))
    line_offsets = materialize(
        split_stats.select(
            *split_keys, (last_line_no - F.col("last_tag")).alias("shift")
        )
    )
    line_no = (F.col("tag") + F.col("shift")).alias("line_no")
    return lookup(lines, line_offsets, *split_keys).select(
        "file_name", line_no, "line_text"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding its ``kind`` and, for statements, ``s``, ``p`` and ``o``."""
    line, terms = F.col("line_text"), F.col("_terms")
    raw_terms = F.when(F.is_valid_utf8(line), grammar.extract_raw_terms(line))
    # Catalyst inlines an expression into each filter on its result, but never through a generator.
    # Exploding a single-element array therefore ensures each line is matched only once.
    canonical_terms = F.explode(F.array(grammar.canonicalize_terms(F.col("_written"))))
    kind = (
        F.when(terms.isNotNull(), STATEMENT)
        .when(grammar.is_blank_or_comment(line), SKIPPED)
        .otherwise(MALFORMED)
    )
    parsed = lines.withColumn("_written", raw_terms).withColumn(
        "_terms", canonical_terms
    )
    return parsed.select(
        *lines.columns,
        kind.alias("kind"),
        terms[0].alias("s"),
        terms[1].alias("p"),
        grammar.strip_string_datatype(terms[2]).alias("o"),
    )


def filter_statements(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that contain a valid triple."""
    return parsed.filter(F.col("kind") == STATEMENT).drop("kind", "line_text")


def filter_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their original text."""
    return parsed.filter(F.col("kind") == MALFORMED).drop("kind", *SPO)


def clear_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Set ``line_text`` to null on all but malformed lines to reduce storage size."""
    return parsed.withColumn(
        "line_text", F.when(F.col("kind") == MALFORMED, F.col("line_text"))
    )


def build_line_report(parsed: DataFrame) -> DataFrame:
    """Return each file's line counts by kind and the ``line_no`` of its first malformed line."""
    kind = F.col("kind")
    return parsed.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(kind == STATEMENT).alias("n_statements"),
        F.count_if(kind == SKIPPED).alias("n_skipped"),
        F.count_if(kind == MALFORMED).alias("n_malformed"),
        F.min(F.when(kind == MALFORMED, F.col("line_no"))).alias("first_malformed"),
    )


def read_ntriples(spark: SparkSession, path: str, *, strict: bool = True) -> DataFrame:
    """Read one ``(s, p, o)`` row per statement under ``path``, including duplicates.

    Malformed lines fail the job that reads them, or are skipped if ``strict`` is false.
    """
    return _parse_files(spark, path, strict, STATEMENT).select(*SPO)


@contextmanager
def parsed_dump(
    spark: SparkSession, path: str, *, strict: bool = False
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the ``(s, p, o)`` statements and malformed lines under ``path`` from a single scan.

    Both DataFrames are backed by a scratch table that is released when the context exits.
    """
    parsed = materialize(
        clear_valid_line_text(_parse_files(spark, path, strict, STATEMENT, MALFORMED))
    )
    try:
        yield filter_statements(parsed).select(*SPO), filter_malformed_lines(parsed)
    finally:
        release_scratch_tables(parsed)


def file_versions(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_name, file_version)``, hashing each file's path, length and mtime."""
    file_listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    version = F.xxhash64("path", "length", "modificationTime")
    return file_listing.select("_metadata.file_path", version).toDF(
        "file_name", "file_version"
    )


def listing_digest(spark: SparkSession, path: str) -> str:
    """Return a digest of the :func:`file_versions` under ``path``."""
    digest = F.concat_ws("-", F.count("*"), F.hex(F.bit_xor("file_version")))
    return file_versions(spark, path).agg(digest).first()[0]


def write_ntriples(
    triples: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write one N-Triples line per row to a new folder of UTF-8 files."""
    triples.select(grammar.format_statement()).write.text(path, compression=compression)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_ntriples` output. Lines are already canonical, so they are only split."""
    terms = F.split(F.left("value", F.length("value") - len(" .")), " ", len(SPO))
    lines = spark.read.text(path)
    return lines.select(*(terms[index].alias(name) for index, name in enumerate(SPO)))


def write_dump(
    lines: DataFrame, path: str, by: Sequence[str] = (), compression: str | None = None
) -> None:
    """Write ``(file_name, line_no, line_text)`` rows as text, partitioned by ``file_name``.

    Each task writes its own part files, so a very large file does not become a bottleneck. ``by``
    lists additional partition columns that precede ``file_name``.
    """
    partition_cols = [*by, "file_name"]
    line = F.col("line_text")
    # Readers strip a byte order mark at the start of a part file. Prepend a newline to preserve it.
    bom_safe_line = F.when(
        line.startswith("\ufeff"), F.concat(F.lit("\n"), line)
    ).otherwise(line)
    sorted_lines = lines.sortWithinPartitions(*partition_cols, "line_no")
    text_df = sorted_lines.select(*partition_cols, bom_safe_line.alias("line_text"))
    text_df.write.partitionBy(*partition_cols).text(path, compression=compression)


def _parse_files(
    spark: SparkSession, path: str, strict: bool, *kinds: str
) -> DataFrame:
    condition = F.col("kind").isin(*kinds)
    if strict:
        message = F.format_string(
            "malformed N-Triples line in %s: %s", "file_name", "line_text"
        )
        condition = F.when(
            F.col("kind") == MALFORMED, F.raise_error(message)
        ).otherwise(condition)
    return parse_lines(read_lines(spark.read, path)).filter(condition)
