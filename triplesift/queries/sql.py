"""DuckDB fragments used to build the reference SQL for each query.

Each fragment is one or more common table expressions (CTEs). They reimplement the logic as simply
as possible and share no code with the Spark implementation.
"""

from __future__ import annotations


def build_statement(*parts: str) -> str:
    """Combine CTEs and a final ``SELECT`` into one statement."""
    *ctes, select = (part.strip() for part in parts)
    return "WITH RECURSIVE\n" + ",\n".join(ctes) + "\n" + select


def above_mean_condition(table: str) -> str:
    """Return a SQL condition that checks whether ``score`` exceeds the mean score of ``table``."""
    mean = f"(SELECT avg(score) FROM {table})"
    return f"score - {mean} > 1e-9 * abs({mean})"


_UNICODE_ESCAPE = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
_IRI = r"<(?:[^<>\\]|" + _UNICODE_ESCAPE + ")*>"
_BLANK_NODE = r"_:[\pL0-9_:](?:[\pL\pM0-9_:.\-]*[\pL\pM0-9_:\-])?"
_STRING_LITERAL = r'"((?:[^"\\]|\\[tbnrf"\x27\\]|' + _UNICODE_ESCAPE + ')*)"'
_LINE = (
    rf"^[ \t]*({_IRI}|{_BLANK_NODE})[ \t]*({_IRI})[ \t]*"
    rf"(?:({_IRI}|{_BLANK_NODE})|{_STRING_LITERAL}(?:(@[A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^({_IRI}))?)"
    r"[ \t]*\.[ \t]*(?:#.*)?$"
)

# Parses dump_lines into the CTEs lines(file_name, line_no, kind, s, p, o) and statements.
STATEMENTS = rf"""
matched AS (
  SELECT *, regexp_extract(line_text, '{_LINE}', ['s', 'p', 'node', 'text', 'tag', 'type']) AS m
  FROM dump_lines),
pieces AS (
  SELECT *, list_transform([m.s, m.p, m.node, m.type, m.text], lambda part: list_transform(
    regexp_extract_all(part, '{_UNICODE_ESCAPE}|\\.|[^\\]+'),
    lambda piece: CASE
      WHEN piece[1] <> '\' THEN piece
      WHEN length(piece) = 2
        THEN translate(piece[2], 'tbnrf', chr(9) || chr(8) || chr(10) || chr(13) || chr(12))
      WHEN ('0x' || piece[3:])::BIGINT < 55296
        OR ('0x' || piece[3:])::BIGINT BETWEEN 57344 AND 1114111
        THEN chr(('0x' || piece[3:])::INTEGER) END)) AS parts
  FROM matched),
decoded AS (
  SELECT *, list_transform(parts, lambda part: coalesce(array_to_string(part, ''), '')) AS d
  FROM pieces),
lines AS MATERIALIZED (
  SELECT file_name, line_no, d[1] AS s, d[2] AS p,
    CASE WHEN d[3] <> '' THEN d[3] ELSE '"'
      || replace(replace(replace(replace(d[5], '\', '\\'), '"', '\"'),
           chr(10), '\n'), chr(13), '\r')
      || '"' || m.tag || if(d[4] = '' OR ends_with(d[4], '/XMLSchema#string>'), '', '^^' || d[4])
    END AS o,
    CASE
      WHEN regexp_matches(line_text, '^[ \t]*(#|$)') THEN 'skipped'
      WHEN m.s = '' OR list_count(flatten(parts)) < len(flatten(parts)) THEN 'malformed'
      WHEN len(list_filter(d[1:4], lambda term: term[1] = '<' AND NOT regexp_full_match(
        term, '<[A-Za-z][A-Za-z0-9+.\-]*:[^\x00-\x20<>"{{}}|^`\\]*>'))) > 0 THEN 'malformed'
      ELSE 'statement' END AS kind
  FROM decoded),
statements AS (SELECT * FROM lines WHERE kind = 'statement')
"""

TERM_KIND = """
CASE WHEN term[1] = '<' THEN 'iri' WHEN term[:2] = '_:' THEN 'blank' ELSE 'literal' END
"""

OCCURRENCES = "occurrences AS (SELECT *, unnest([s, p, o]) AS term FROM triples)"

# Defines both sorted dictionaries and incidence(triple_id, entity_id, positions, copies, degree).
DICTIONARIES = f"""
{OCCURRENCES},
triple_ids AS (
  SELECT row_number() OVER (ORDER BY s, p, o) - 1 AS triple_id, s, p, o, count(*) AS copies
  FROM triples GROUP BY s, p, o),
entity_ids AS (
  SELECT row_number() OVER (ORDER BY term) - 1 AS entity_id, term, count(*) AS degree
  FROM occurrences GROUP BY term),
incidence AS (
  SELECT triple_id, entity_id, count(*)::INTEGER AS positions, copies, degree
  FROM (SELECT *, unnest([s, p, o]) AS term FROM triple_ids) JOIN entity_ids USING (term)
  GROUP BY ALL)
"""

MATRICES = """
cells AS (
  SELECT matrix_name, i, j, sum(val) AS val FROM matrix_cells WHERE val IS NOT NULL GROUP BY ALL),
a AS (SELECT i, j, val FROM cells WHERE matrix_name = 'a'),
b AS (SELECT i, j, val FROM cells WHERE matrix_name = 'b')
"""

VECTORS = """
vectors AS (
  SELECT vector_no, i, sum(val) AS val FROM vector_cells WHERE val IS NOT NULL GROUP BY ALL)
"""

SCORED_TRIPLES = """
scored_triples AS (SELECT * FROM stored_triples JOIN stored_triple_scores USING (triple_id))
"""

SCORED_ENTITIES = """
scored_entities AS (SELECT * FROM stored_entities JOIN stored_entity_scores USING (entity_id))
"""

ABOVE_MEAN_TRIPLES = f"""
{SCORED_TRIPLES},
high_triples AS (SELECT * FROM scored_triples WHERE {above_mean_condition("stored_triple_scores")})
"""

ABOVE_MEAN_TERMS = f"""
{SCORED_ENTITIES},
high_terms AS (SELECT term FROM scored_entities WHERE {above_mean_condition("stored_entity_scores")})
"""

# edits holds the deduplicated valid changes; last_edits holds the latest change for each triple.
EDITS = """
edits AS (
  SELECT DISTINCT * FROM triple_changes
  WHERE op IN ('add', 'delete') AND changed_at IS NOT NULL
    AND s IS NOT NULL AND p IS NOT NULL AND o IS NOT NULL),
last_edits AS (
  SELECT *, count(*) OVER (PARTITION BY s, p, o) AS n_changes FROM edits
  QUALIFY row_number() OVER (PARTITION BY s, p, o ORDER BY changed_at DESC, change_id DESC) = 1)
"""

EDITED_GRAPH = f"""
{EDITS},
edited AS (
  SELECT s, p, o, NULL::BIGINT AS change_id FROM triples ANTI JOIN last_edits USING (s, p, o)
  UNION ALL SELECT s, p, o, change_id FROM last_edits WHERE op = 'add')
"""


def transition_weights_sql(triples_table: str) -> str:
    """Build a ``SELECT`` of transition weights ``(s, p, o, term, w, f)`` for a table of triples."""
    return f"""
SELECT s, p, o, term, count(*) / 3 AS w,
  copies * count(*) / sum(copies * count(*)) OVER (PARTITION BY term) AS f
FROM (SELECT *, unnest([s, p, o]) AS term
      FROM (SELECT s, p, o, count(*) AS copies FROM {triples_table} GROUP BY ALL))
GROUP BY s, p, o, term, copies
"""


def walk_ctes(
    triples_table: str,
    name: str = "walk",
    *,
    lane: str = "0",
    damping: str = "0.85",
    start: str = "n_triples / (n * (n_triples + n))",
    jump: str = "1 / n",
    tolerance: float = 0.001,
    max_steps: int = 1000,
) -> str:
    """Build CTEs for a damped random walk over a table of triples, partitioned by ``lane``.

    Defines ``<name>_steps`` with per-iteration scores and distances, ``<name>_terms`` with the
    final term scores, and ``<name>_triples`` with each triple's weighted sum of those scores.
    """
    return f"""
{name}_counted AS MATERIALIZED (
  SELECT *, row_number() OVER () AS triple_no
  FROM (SELECT {lane} AS lane, s, p, o, count(*) AS copies FROM {triples_table} GROUP BY ALL)),
{name}_links AS MATERIALIZED (
  SELECT lane, triple_no, term, copies / sum(copies) OVER (PARTITION BY lane, term) AS share
  FROM (SELECT lane, triple_no, copies, unnest([s, p, o]) AS term FROM {name}_counted)),
{name}_nodes AS MATERIALIZED (
  SELECT lane, term, n, n_triples
  FROM (SELECT DISTINCT lane, term FROM {name}_links)
  JOIN (SELECT lane, count(DISTINCT term)::DOUBLE AS n, count(DISTINCT triple_no) AS n_triples
        FROM {name}_links GROUP BY lane) USING (lane)),
{name}_steps(step, lane, term, jump, score, distance) AS (
  SELECT 0, lane, term, ({jump})::DOUBLE, ({start})::DOUBLE, 'inf'::DOUBLE FROM {name}_nodes AS node
  UNION ALL
  SELECT step + 1, lane, term, jump, stepped,
    sqrt(sum((stepped - score) ** 2) OVER (PARTITION BY lane))
  FROM (
    SELECT step, lane, term, jump, score,
      ({damping})::DOUBLE * sum(intake) / 3 + (1 - ({damping})::DOUBLE) * jump AS stepped
    FROM (SELECT *, sum(score * share) OVER (PARTITION BY triple_no) AS intake
          FROM {name}_steps JOIN {name}_links USING (lane, term)
          WHERE distance > {tolerance} AND step < {max_steps})
    GROUP BY step, lane, term, jump, score)),
{name}_terms AS MATERIALIZED (
  SELECT lane, term, score, step AS iterations FROM {name}_steps
  QUALIFY step = max(step) OVER (PARTITION BY lane)),
{name}_triples AS (
  SELECT s, p, o, score FROM {name}_counted JOIN (
    SELECT triple_no, sum(score * share) AS score
    FROM {name}_terms JOIN {name}_links USING (lane, term) GROUP BY triple_no) USING (triple_no))
"""


def components_ctes(edges_table: str) -> str:
    """Build CTEs defining ``components(term, component, component_size)`` from ``(a, b)`` edges."""
    return f"""
both_ways AS MATERIALIZED (SELECT a, b FROM {edges_table} UNION SELECT b, a FROM {edges_table}),
smallest(term, component) USING KEY (term) AS (
  SELECT DISTINCT a, a FROM both_ways
  UNION ALL
  SELECT b, min(smallest.component)
  FROM smallest JOIN both_ways ON a = smallest.term
  JOIN recurring.smallest AS known ON known.term = b
  WHERE smallest.component < known.component GROUP BY b),
components AS (SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM smallest)
"""
