"""Pseudonymize PII and secrets with keyed surrogates, using only DataFrame functions.

Surrogates are format-preserving. Digits stay digits, letters keep their script, case and vowel or
consonant class, and punctuation is unchanged. Card and account numbers have valid check digits,
network addresses stay valid, given names keep their gender, and family names their gendered suffix.

Each surrogate is derived from a secret key, the normalized entity and an attempt number, so all
spellings of an entity get consistent surrogates across documents. The corpus's distinct entities
are then checked for collisions: if a surrogate equals a real entity or another entity's surrogate,
it is regenerated with the next attempt number. Only these rare retries are joined back to the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplesift.llm import pii_patterns as patterns
from triplesift.llm.frames import stashed_column, restore_columns, stash_columns
from triplesift.plans.lineage import (
    materialize,
    save_with_metrics,
    release_scratch_tables,
)
from triplesift.plans.skew import lookup

# After this many consecutive collisions, a surrogate may be longer than the original format.
ATTEMPTS_PER_FORMAT = 4
MAX_ATTEMPTS = 64

_ALPHANUMERIC = r"[\p{L}\p{Nd}]"


def replace_pii(docs: DataFrame, key: str, *, report: bool = True) -> DataFrame:
    """Replace PII in ``text``. If ``report``, add ``n_replaced`` and ``surrogates`` with their kinds.

    Detects the entities defined in ``pii_patterns``: email, street and network addresses; phone,
    card, account and social security numbers; passwords and keys. A name is detected by a title or
    a known given name, and then replaced throughout that document. Distinct entities never share a
    surrogate, and no surrogate equals a real entity in the corpus, except that known given names
    are permuted among themselves. Anyone with ``key`` or the job's query plans can test guesses of
    the original values.

    Null and empty texts are returned unchanged, with no replacements. No other column is read, and
    the result does not depend on row order or duplicate rows.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    secret = hashlib.sha256(key.encode()).hexdigest()
    stashed = stash_columns(docs, text_hash=F.xxhash64("text"))
    stashed = lookup(
        stashed, _find_retry_attempts(docs, secret), "text_hash", how="left"
    )
    stashed = stashed.withColumn(
        "done", _rewrite_text(stashed_column(docs, "text"), F.col("attempts"), secret)
    )
    surrogates = F.coalesce("done.surrogates", F.array())
    report_cols = (
        {"n_replaced": F.size(surrogates), "surrogates": surrogates} if report else {}
    )
    return restore_columns(stashed, docs, text="done.text", **report_cols)


def _find_retry_attempts(docs: DataFrame, secret: str) -> DataFrame:
    """Return ``(text_hash, attempts)`` for texts with an entity whose first surrogate collided."""
    text = F.col("text")
    kind = F.col("kind")
    value = F.col("value")

    def extract_distinct_mentions(names: Column) -> Column:
        return _parse_mentions(F.array_distinct(_extract_matches(text, names)), names)

    doc_mentions = _let(_extract_names(text), extract_distinct_mentions)
    mentions = docs.select(
        F.xxhash64(text).alias("text_hash"), F.inline(doc_mentions)
    ).dropna()
    entity = _entity_digest(kind, value, secret).alias("entity")
    mentions = materialize(
        mentions.filter(~_is_given_name(kind, value)).select("*", entity)
    )

    pending = mentions.groupBy("entity", "kind").agg(F.min(value).alias("value"))
    reserved = mentions.select(F.col("entity").alias("claim")).distinct()
    attempt_dfs = []
    surrogate = _generate_surrogate(
        kind, value, F.col("entity"), F.col("attempt"), secret
    )
    is_first = F.row_number().over(Window.partitionBy("claim").orderBy("entity")) == 1
    is_accepted = (
        is_first & F.isnull("taken") & ~_is_given_name(kind, F.col("surrogate"))
    )
    for attempt in range(MAX_ATTEMPTS):
        candidates = pending.withColumn("attempt", F.lit(attempt)).withColumn(
            "surrogate", surrogate
        )
        candidates = candidates.withColumn(
            "claim", _entity_digest(kind, F.col("surrogate"), secret)
        )
        candidates = candidates.join(
            reserved.withColumn("taken", F.lit(True)), "claim", "left"
        )
        num_collisions = F.count_if(~F.col("won"))
        candidates, counts = save_with_metrics(
            materialize, candidates.withColumn("won", is_accepted), lost=num_collisions
        )
        attempt_dfs.append(candidates)
        if not counts["lost"]:
            break
        pending = candidates.filter(~F.col("won")).select("entity", "kind", "value")
        reserved = reserved.union(candidates.filter("won").select("claim"))
    else:
        raise RuntimeError(f"{counts['lost']} entities found no free surrogate")

    retried = reduce(DataFrame.union, attempt_dfs).filter(
        F.col("won") & (F.col("attempt") > 0)
    )
    retried = materialize(retried.select("entity", "attempt"))
    retried_mentions = lookup(
        mentions.select("text_hash", "entity").distinct(), retried, "entity"
    )
    attempts = F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias(
        "attempts"
    )
    attempts_by_text = materialize(retried_mentions.groupBy("text_hash").agg(attempts))
    release_scratch_tables(mentions, retried, *attempt_dfs)
    return attempts_by_text


def _rewrite_text(text: Column, attempts: Column, secret: str) -> Column:
    """Return a struct of the rewritten ``text`` and its ``surrogates``."""

    def replace_mention(mention: Column) -> Column:
        kind, value = mention["kind"], mention["value"]

        def build_surrogate(entity: Column) -> Column:
            attempt = F.coalesce(F.try_element_at(attempts, entity), F.lit(0))
            return _generate_surrogate(kind, value, entity, attempt, secret)

        surrogate = F.when(
            kind.isNotNull(), _let(_entity_digest(kind, value, secret), build_surrogate)
        )
        replacement = F.concat_ws("", mention["lead"], surrogate)
        return F.struct(kind.alias("kind"), replacement.alias("surrogate"))

    def assemble_text(names: Column, replacements: Column) -> Column:
        segments = _search_entities(names, lambda pattern: F.split(text, pattern))
        rewritten = F.when(
            F.size(replacements) > 0, _interleave(segments, replacements["surrogate"])
        ).otherwise(text)
        surrogates = F.filter(replacements, lambda x: x["kind"].isNotNull())
        return F.struct(rewritten.alias("text"), surrogates.alias("surrogates"))

    def rewrite_with_names(names: Column) -> Column:
        replaced = F.transform(
            _parse_mentions(_extract_matches(text, names), names), replace_mention
        )
        return _let(replaced, lambda replacements: assemble_text(names, replacements))

    return _let(_extract_names(text), rewrite_with_names)


def _extract_names(text: Column) -> Column:
    """Return the distinct words that appear in person names in the text."""
    full_names = F.regexp_extract_all(text, F.lit(patterns.PERSON), 1)
    return F.array_distinct(
        F.flatten(F.transform(full_names, lambda name: F.split(name, "[ -]")))
    )


def _extract_matches(text: Column, names: Column) -> Column:
    return _search_entities(
        names, lambda pattern: F.regexp_extract_all(text, F.lit(pattern), 0)
    )


def _parse_mentions(matches: Column, names: Column) -> Column:
    """Parse each match into ``(kind, lead, value)``.

    A capitalised word that is not a name gets a null kind and is preserved in ``lead``.
    """

    def build_mention(kind: str | None, lead: Column, value: Column) -> Column:
        kind_col = F.lit(kind).cast("string")
        return F.struct(
            kind_col.alias("kind"), lead.alias("lead"), value.alias("value")
        )

    def classify(match: Column) -> Column:
        mention = F.when(
            F.array_contains(names, match), build_mention("name", F.lit(""), match)
        )
        for pattern in patterns.PII_PATTERNS:
            anchored_regex = rf"\A({pattern.lead})({pattern.value})\z"
            groups = (
                F.regexp_extract(match, anchored_regex, group) for group in (1, 2)
            )
            mention = mention.when(
                match.rlike(anchored_regex), build_mention(pattern.kind, *groups)
            )
        return mention.otherwise(build_mention(None, match, F.lit("")))

    return F.transform(matches, classify)


def _search_entities(names: Column, search: Callable[[str], Column]) -> Column:
    with_names = F.when(F.size(names) > 0, search(patterns.ENTITY_OR_NAME))
    return with_names.otherwise(search(patterns.ENTITY))


def _entity_digest(kind: Column, value: Column, secret: str) -> Column:
    """Return a keyed hash of the normalized value, shared by all spellings of an entity."""
    normalized = (
        F.when(
            kind.isin(*patterns.NUMERIC_KINDS, "iban"),
            F.regexp_replace(value, r"\W", ""),
        )
        .when(kind.isin(*patterns.CASE_INSENSITIVE_KINDS), F.lower(value))
        .otherwise(value)
    )
    return F.sha2(F.concat_ws("\0", F.lit(secret), kind, normalized), 256)


def _is_given_name(kind: Column, value: Column) -> Column:
    return (kind == "name") & value.rlike(rf"\A{patterns.GIVEN_NAME}\z")


def _generate_surrogate(
    kind: Column, value: Column, entity: Column, attempt: Column, secret: str
) -> Column:
    """Generate the surrogate for ``value`` at the given attempt number."""
    extra_length = F.floor(attempt / ATTEMPTS_PER_FORMAT).cast("int")

    def random_index(position: Column, num_choices: Column) -> Column:
        return F.pmod(F.xxhash64(entity, attempt, position), num_choices).cast("int")

    def scramble_stem(suffix: Column) -> Column:
        stem = F.left(value, F.length(value) - F.length(suffix))
        stem = F.concat(stem, F.repeat(F.right(stem, F.lit(1)), extra_length))
        return F.concat(
            _let(stem, lambda padded: _scramble(padded, random_index)), suffix
        )

    def fix_check_digits(scrambled: Column) -> Column:
        same_issuer = F.overlay(scrambled, F.left(value, F.lit(1)), 1)
        country = F.left(value, F.lit(2))
        account = F.substr(scrambled, F.lit(5))
        return (
            F.when(kind == "card", _with_check_digit(same_issuer))
            .when(kind == "iban", _build_iban(country, account))
            .otherwise(scrambled)
        )

    def replace_octet(octet: Column, position: Column) -> Column:
        low = F.when((extra_length > 0) | (F.length(octet) == 1), 1).when(
            F.length(octet) == 2, 10
        )
        high = F.when((extra_length > 0) | (F.length(octet) == 3), 254).when(
            F.length(octet) == 2, 99
        )
        low, high = low.otherwise(100), high.otherwise(9)
        return (low + random_index(position, high - low + 1)).cast("string")

    gendered_suffix_regex = (
        rf"(?<=...){patterns.build_alternation(patterns.GENDERED_ENDINGS)}\z"
    )
    suffix = (
        F.when(kind == "email", F.regexp_extract(value, r"\.[^.]+\z", 0))
        .when(kind == "name", F.regexp_extract(value, gendered_suffix_regex, 0))
        .when(kind == "street", F.regexp_extract(value, r" \S+\z", 0))
        .otherwise("")
    )
    return F.coalesce(
        F.when(kind == "name", F.try_element_at(_build_given_name_map(secret), value)),
        F.when(
            kind == "ipv4",
            F.array_join(F.transform(F.split(value, r"\."), replace_octet), "."),
        ),
        _let(_let(suffix, scramble_stem), fix_check_digits),
    )


def _scramble(
    value: Column, random_index: Callable[[Column, Column], Column]
) -> Column:
    """Replace each letter and digit with a pseudorandom one of its class, ignoring separators."""

    def replace_chars(is_hex: Column) -> Column:
        def replace_char(char: Column, position: Column) -> Column:
            lower = F.lower(char)
            alphabet = F.when(is_hex & (lower >= "a"), "abcdef")
            for pattern, characters in patterns.ALPHABETS:
                alphabet = alphabet.when(lower.rlike(pattern), characters)

            def pick_char(characters: Column) -> Column:
                new_char = F.substr(
                    characters,
                    1 + random_index(position, F.length(characters)),
                    F.lit(1),
                )
                return F.when(char == lower, new_char).otherwise(F.upper(new_char))

            return _let(alphabet, pick_char)

        return F.transform(
            F.regexp_extract_all(value, F.lit(_ALPHANUMERIC), 0), replace_char
        )

    is_hex = value.rlike(r"\A(?=.*[\d:])[\p{XDigit}: -]+\z")
    return _interleave(F.split(value, _ALPHANUMERIC), _let(is_hex, replace_chars))


def _with_check_digit(number: Column) -> Column:
    """Replace the last digit of ``number`` with a valid Luhn check digit."""

    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (2 - position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    payload = F.left(number, F.length(number) - 1)
    digits = F.regexp_extract_all(F.reverse(payload), F.lit(r"\d"), 0)
    total = F.aggregate(
        F.transform(digits, luhn_term), F.lit(0), lambda acc, x: acc + x
    )
    return F.concat(payload, F.pmod(-total, 10).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN from a country code and account number, with valid mod-97 check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    chars = F.regexp_extract_all(
        F.concat(account, country, F.lit("00")), F.lit(r"\w"), 0
    )
    check_digits = 98 - F.aggregate(chars, F.lit(0), update_remainder)
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _build_given_name_map(secret: str) -> Column:
    """Map each given name to the next in its group, in a cyclic order derived from the secret."""
    pairs = []
    for group in patterns.GIVEN_NAMES.values():
        names = sorted(
            group.split(), key=lambda x: hashlib.sha256((secret + x).encode()).digest()
        )
        pairs += [f"{names[i - 1]}:{name}" for i, name in enumerate(names)]
    return F.str_to_map(F.lit(",".join(pairs)))


def _interleave(outer: Column, inner: Column) -> Column:
    return F.array_join(
        F.zip_with(outer, inner, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(F.array(value), func)[0]
