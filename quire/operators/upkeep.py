"""Keep books and catalog current: shared puzzles, outdated entries and catalog refreshes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import tokens
from quire.operators.enrich import first_move_piece_ctes, resume_enrichment
from quire.sources.documents import DOCUMENT_CTES_SQL
from quire.sources.dump import PUZZLE_COLUMNS

COMPARED = ["fen", "moves", "rating", "nb_plays", "popularity", "opening_tags", "side_to_move", "first_move_piece"]
DERIVED = ["side_to_move", "first_move_piece", "display_fen"]
REFRESHED = ["puzzle_id", "status", *PUZZLE_COLUMNS[1:], *DERIVED]


def document_overlap(entries: DataFrame) -> DataFrame:
    """One row per two documents that share puzzles, with the share of each that the other repeats."""
    held = entries.filter("puzzle_id != ''").select("doc_id", "puzzle_id").distinct()
    size = held.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    a, b = (held.select("puzzle_id", F.col("doc_id").alias(name)) for name in ("doc_a", "doc_b"))
    shared = (a.join(b, "puzzle_id").filter("doc_a < doc_b")
              .groupBy("doc_a", "doc_b").agg(F.count(F.lit(1)).alias("shared")))
    for side in ("a", "b"):
        shared = shared.join(size.select(F.col("doc_id").alias(f"doc_{side}"), F.col("n").alias(f"n_{side}")), f"doc_{side}")
    return shared.select("doc_a", "doc_b", "shared", *[
        (F.lit(100.0) * F.col("shared") / F.col(f"n_{side}")).alias(f"pct_{side}") for side in ("a", "b")])


def stale_entries(entries: DataFrame, current: DataFrame) -> DataFrame:
    """One row per document entry and field whose value the current catalog does not hold.

    ``current`` has one row per puzzle with its side and first piece.  An
    entry whose puzzle is gone gives one row for its id.
    """
    side = (F.when(F.col("side_to_move") == "white", "w").when(F.col("side_to_move") == "black", "b")
            .otherwise(F.col("side_to_move")))
    printed = entries.withColumn("moves", F.array_join("moves", " ")).withColumn("side_to_move", side)
    now = current.withColumn("moves", F.array_join(tokens("moves"), " "))
    text = F.struct(*[F.col(c).cast("string").alias(c) for c in COMPARED])
    both = (printed.select("doc_id", "chapter_num", "chapter_pos", "puzzle_id", text.alias("told"))
            .join(now.select("puzzle_id", text.alias("now")), "puzzle_id", "left"))

    def row(field: str, told: Column, held: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), told.alias("in_document"), held.alias("in_catalog"))

    differing = F.array(*[F.when(~F.col(f"told.{c}").eqNullSafe(F.col(f"now.{c}")),
                                 row(c, F.col(f"told.{c}"), F.col(f"now.{c}"))) for c in COMPARED])
    gone = F.array(row("puzzle_id", F.col("puzzle_id"), F.lit(None).cast("string")))
    found = F.when(F.col("now").isNull(), gone).otherwise(F.filter(differing, lambda d: d.isNotNull()))
    return both.select("doc_id", "chapter_num", "chapter_pos", F.inline(found))


def refresh(stored: DataFrame, current: DataFrame) -> DataFrame:
    """The stored catalog brought up to the current one, with what happened to each puzzle and its tags.

    Enrichment stays where position and moves are unchanged; what is missing
    or belonged to other moves is derived.  Puzzles that are gone keep only
    their id.
    """
    values = PUZZLE_COLUMNS[1:]
    old = stored.select("puzzle_id", F.struct(*values, *DERIVED).alias("old"))
    equal = F.lit(True)
    for c in values:
        equal = equal & F.col(c).eqNullSafe(F.col(f"old.{c}"))
    status = F.when(F.col("old").isNull(), "new").when(equal, "same").otherwise("changed")
    usable = F.col("fen").eqNullSafe(F.col("old.fen")) & F.col("moves").eqNullSafe(F.col("old.moves"))
    known = current.select("puzzle_id", *values, "tags").join(old, "puzzle_id", "left").select(
        "puzzle_id", status.alias("status"), *values, "tags",
        *[F.when(usable, F.col(f"old.{c}")).alias(c) for c in DERIVED])
    gone = stored.select("puzzle_id").join(current.select("puzzle_id"), "puzzle_id", "left_anti")
    return (resume_enrichment(known).select(*REFRESHED, "tags")
            .unionByName(gone.withColumn("status", F.lit("removed")), allowMissingColumns=True))


# DuckDB SQL stating what the document jobs return.
DOCUMENT_OVERLAP_SQL = f"""WITH {DOCUMENT_CTES_SQL},
held AS (SELECT DISTINCT doc_id, coalesce(p.puzzle_id, p.id, '') AS puzzle_id FROM entries
         WHERE coalesce(p.puzzle_id, p.id, '') <> ''),
size AS (SELECT doc_id, count(*) AS n FROM held GROUP BY doc_id),
pairs AS (SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, count(*) AS shared
          FROM held a JOIN held b ON a.puzzle_id = b.puzzle_id AND a.doc_id < b.doc_id GROUP BY ALL)
SELECT doc_a, doc_b, shared, 100.0::DOUBLE * shared / a.n AS pct_a, 100.0::DOUBLE * shared / b.n AS pct_b
FROM pairs JOIN size a ON a.doc_id = doc_a JOIN size b ON b.doc_id = doc_b"""


def _stale_entries_sql() -> str:
    words = r"regexp_extract_all({}, '[^ \t\n\v\f\r]+')"
    told = {c: f"CAST(e.p.{c} AS VARCHAR)" for c in COMPARED} | {
        "moves": "array_to_string(e.p.moves, ' ')",
        "side_to_move": "CASE e.p.side_to_move WHEN 'white' THEN 'w' WHEN 'black' THEN 'b' ELSE e.p.side_to_move END"}
    fen = words.format("c.fen")
    now = {c: f"CAST(c.{c} AS VARCHAR)" for c in COMPARED} | {
        "moves": f"array_to_string({words.format('c.moves')}, ' ')",
        "side_to_move": f"CASE WHEN len({fen}) < 2 THEN NULL WHEN {fen}[2] = 'w' THEN 'b' ELSE 'w' END",
        "first_move_piece": "s.first_move_piece"}
    fields = "\nUNION ALL ".join(
        f"SELECT doc_id, chapter_num, chapter_pos, '{c}' AS field, told_{c} AS in_document, now_{c} AS in_catalog "
        f"FROM compared WHERE known AND told_{c} IS DISTINCT FROM now_{c}" for c in COMPARED)
    columns = ", ".join(f"{told[c]} AS told_{c}, {now[c]} AS now_{c}" for c in COMPARED)
    return f"""{first_move_piece_ctes()}, {DOCUMENT_CTES_SQL},
compared AS (
  SELECT e.doc_id, e.chapter_num, e.chapter_pos, coalesce(e.p.puzzle_id, e.p.id, '') AS told_id,
         c.puzzle_id IS NOT NULL AS known, {columns}
  FROM entries e LEFT JOIN catalog c ON c.puzzle_id = coalesce(e.p.puzzle_id, e.p.id, '')
  LEFT JOIN pieces s ON s.puzzle_id = c.puzzle_id
)
{fields}
UNION ALL SELECT doc_id, chapter_num, chapter_pos, 'puzzle_id', told_id, NULL FROM compared WHERE NOT known"""


STALE_ENTRIES_SQL = _stale_entries_sql()
