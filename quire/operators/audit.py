"""Audits of book documents against their requests and their rendered files.

Every audit returns all offending rows keyed by document, render or
chapter, so many books are checked in one job.  Checks that compare a
document with its own request or its own file run on the joined row with
array functions; only the cell-by-cell comparisons shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.sources.configs import SET_SCHEMA, parse_requests
from quire.sources.documents import _puzzles, render_order
from quire.sources.rendered import ILLEGAL_MARKER, cell_arrays

# Most request text, in bytes, broadcast to the documents; beyond it both sides shuffle on book_id.
BROADCAST_REQUEST_BYTES = 64 * 1024 * 1024
VERDICT_CHECKS = ["duplicate_ids", "declared_total", "book_quota", "chapter_quota", "piece_quota",
                  "render_count", "sequence", "render_order", "id_gaps", "illegal_moves",
                  "render_duplicates"]


def _sets(ch):
    return F.coalesce(ch["sets"], F.array().cast(f"array<{SET_SCHEMA}>"))


def _set_count_sum(ch):
    return F.aggregate(_sets(ch), F.lit(0).cast("bigint"), lambda acc, s: acc + F.coalesce(s["count"], F.lit(0)))


def documents_with_requests(docs: DataFrame, book_configs: DataFrame, how: str = "inner") -> DataFrame:
    """Documents joined to their request (by book_id); requests are broadcast when their text is small."""
    chapters_type = f"array<struct<title: string, sort: string, sets: array<{SET_SCHEMA}>>>"
    req = parse_requests(book_configs).select(
        "book_id", F.coalesce(F.col("req.chapters"), F.array().cast(chapters_type)).alias("req_chapters"))
    size = book_configs.agg(F.sum(F.length("config_text")).alias("n")).first()["n"] or 0
    if size <= BROADCAST_REQUEST_BYTES:
        req = F.broadcast(req)
    return docs.join(req, "book_id", how)


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, n: acc + n)


def _requested() -> Column:
    return _total(F.transform("req_chapters", _set_count_sum))


def _delivered() -> Column:
    return _total(F.transform("doc.chapters", lambda ch: F.size(_puzzles(ch))))


def _declared(actual: Column) -> Column:
    """The total that a document states; the actual one when it states none or 0."""
    return F.coalesce(F.nullif(F.col("doc.total_puzzle_count"), F.lit(0)), actual)


def book_quota(joined: DataFrame) -> DataFrame:
    out = joined.select("doc_id", "book_id", _requested().alias("requested"), _delivered().alias("delivered"),
                        F.size("req_chapters").cast("bigint").alias("config_chapters"),
                        F.size("doc.chapters").cast("bigint").alias("doc_chapters"))
    return out.withColumn("passed", (F.col("requested") == F.col("delivered"))
                          & (F.col("config_chapters") == F.col("doc_chapters")))


def _paired_chapters(joined: DataFrame) -> DataFrame:
    """Chapters of documents whose chapter count equals their request's, paired by position."""
    same = joined.filter(F.size("req_chapters") == F.size("doc.chapters"))
    pairs = F.transform("req_chapters", lambda rc, i: F.struct(
        (i + 1).cast("bigint").alias("chapter_num"), rc.alias("rc"),
        F.get(F.col("doc.chapters"), i).alias("dc")))
    return same.select("doc_id", F.inline(pairs))


def chapter_quota(joined: DataFrame) -> DataFrame:
    pairs = _paired_chapters(joined)
    out = pairs.select("doc_id", "chapter_num", _set_count_sum(F.col("rc")).alias("requested"),
                       F.size(_puzzles(F.col("dc"))).cast("bigint").alias("delivered"))
    return out.withColumn("passed", F.col("requested") == F.col("delivered"))


def set_shortfall(joined: DataFrame) -> DataFrame:
    pairs = _paired_chapters(joined).filter(
        _set_count_sum(F.col("rc")) != F.size(_puzzles(F.col("dc"))))
    sets = pairs.select("doc_id", "chapter_num", F.col("dc.set_deliveries").alias("deliveries"),
                        F.posexplode(_sets(F.col("rc"))).alias("set_index", "s"))
    delivered = F.get(F.filter("deliveries", lambda d: d["set_index"] == F.col("set_index")), 0)["count_delivered"]
    out = sets.select(
        "doc_id", "chapter_num", F.col("set_index").cast("bigint").alias("set_index"),
        F.col("s.count").alias("requested"), delivered.alias("delivered"),
        F.col("s.side_to_move").alias("side"), F.get(F.col("s.rating"), 0).alias("rating_lo"),
        F.get(F.col("s.rating"), 1).alias("rating_hi"), F.col("s.first_move_piece").alias("piece"))
    return out.filter(~F.col("requested").eqNullSafe(F.col("delivered")))


def piece_quota(joined: DataFrame) -> DataFrame:
    pairs = _paired_chapters(joined)
    pieces = F.transform(_puzzles(F.col("dc")), lambda p: F.upper(p["first_move_piece"]))
    sets = pairs.select("doc_id", "chapter_num", pieces.alias("pieces"), F.explode(_sets(F.col("rc"))).alias("s"))
    named = sets.filter(F.col("s.first_move_piece").isNotNull()).select(
        "doc_id", "chapter_num", F.upper("s.first_move_piece").alias("piece"),
        F.coalesce(F.col("s.count"), F.lit(0)).alias("count"), "pieces")
    grouped = named.groupBy("doc_id", "chapter_num", "piece").agg(
        F.sum("count").cast("bigint").alias("requested"),
        F.first(F.size(F.filter("pieces", lambda x: x == F.col("piece")))).cast("bigint").alias("actual"))
    return grouped.withColumn("passed", F.col("requested") == F.col("actual"))


def declared_total(docs: DataFrame, rendered: DataFrame) -> DataFrame:
    totals = docs.select("doc_id", "doc", _delivered().alias("actual"))
    totals = totals.select("doc_id", "actual", _declared(F.col("actual")).alias("declared"))
    cells = cell_arrays(rendered).select("doc_id", F.size("ids").cast("bigint").alias("cells"))
    per_doc = (totals.join(cells, "doc_id", "left")
               .groupBy("doc_id", "declared", "actual")
               .agg(F.min("cells").alias("rendered_min"), F.max("cells").alias("rendered_max"),
                    F.bool_and(F.col("cells") == F.col("declared")).alias("render_matches")))
    return per_doc.select("doc_id", "declared", "actual",
                          (F.col("declared") == F.col("actual")).alias("total_matches"),
                          "rendered_min", "rendered_max", "render_matches")


def duplicate_ids(manifest_rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Every occurrence after the first of a puzzle id (documents) or display id (renders)."""
    doc_dups = (manifest_rows
                .withColumn("_n", F.row_number().over(Window.partitionBy("doc_id", "puzzle_id").orderBy("puzzle_num")))
                .filter(F.col("_n") > 1)
                .select(F.lit("document").alias("source"), F.col("doc_id").alias("object_id"),
                        F.col("puzzle_id").alias("value"), F.col("puzzle_num").alias("pos")))
    render_dups = (cells
                   .withColumn("_n", F.row_number().over(Window.partitionBy("render_id", "display_id").orderBy("pos")))
                   .filter(F.col("_n") > 1)
                   .select(F.lit("render").alias("source"), F.col("render_id").alias("object_id"),
                           F.col("display_id").alias("value"), "pos"))
    return doc_dups.unionByName(render_dups)


def sequence(cells: DataFrame) -> DataFrame:
    """Cells whose printed number is not exactly their position in the file."""
    return (cells.filter(~F.col("display_id").eqNullSafe(F.col("pos").cast("string")))
            .select("render_id", "pos", "display_id"))


def render_order_mismatches(rendered: DataFrame, numbering: DataFrame, cells: DataFrame) -> DataFrame:
    """Positions where a file's cell differs from its document's, or exists on one side only."""
    expected = (rendered.select("render_id", "doc_id")
                .join(numbering.select("doc_id", F.col("display_id").alias("pos"),
                                       F.col("position").alias("expected_fen")), "doc_id")
                .select("render_id", "pos", "expected_fen", F.lit(True).alias("_expected")))
    got = cells.select("render_id", "pos", F.col("fen").alias("rendered_fen"), F.lit(True).alias("_rendered"))
    both = expected.join(got, ["render_id", "pos"], "full_outer")
    one_side = F.col("_expected").isNull() | F.col("_rendered").isNull()
    return (both.filter(one_side | ~F.col("expected_fen").eqNullSafe(F.col("rendered_fen")))
            .select("render_id", "pos", "expected_fen", "rendered_fen"))


def _with_gaps(arrays: DataFrame) -> DataFrame:
    """Add ``gaps``: numbers from 1 to ``n`` that ``ids`` lacks, and numbers in it beyond them."""
    numbers = F.filter(F.transform(F.filter("ids", lambda x: x.rlike(r"^[0-9]+$")),
                                   lambda x: x.try_cast("bigint")), lambda x: x.isNotNull())
    expected = F.when(F.col("n") > 0, F.sequence(F.lit(1).cast("bigint"), F.col("n"))) \
        .otherwise(F.array().cast("array<bigint>"))
    missing = F.transform(F.array_except(expected, F.col("nums")),
                          lambda x: F.struct(x.alias("display_id"), F.lit("missing").alias("kind")))
    extra = F.transform(F.array_distinct(F.filter("nums", lambda x: (x < 1) | (x > F.col("n")))),
                        lambda x: F.struct(x.alias("display_id"), F.lit("extra").alias("kind")))
    return arrays.withColumn("nums", numbers).withColumn("gaps", F.concat(missing, extra)).drop("nums")


def display_id_gaps(rendered: DataFrame, docs: DataFrame) -> DataFrame:
    sizes = docs.select("doc_id", F.size(render_order(docs)).cast("bigint").alias("n"))
    arrays = cell_arrays(rendered).join(sizes, "doc_id", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return _with_gaps(arrays).select("render_id", F.inline("gaps"))


def _count(flags: Column) -> Column:
    return F.size(F.filter(flags, lambda x: x))


def _repeats(ids: str) -> Column:
    return F.size(ids) - F.size(F.array_distinct(ids))


def _wrong_pieces(requested: Column, delivered: Column) -> Column:
    """How many of the pieces that a chapter's sets name were not delivered in the requested number."""
    named = F.filter(_sets(requested), lambda s: s["first_move_piece"].isNotNull())

    def is_wrong(piece: Column) -> Column:
        asked = F.filter(named, lambda s: F.upper(s["first_move_piece"]) == piece)
        found = F.filter(_puzzles(delivered), lambda p: F.upper(p["first_move_piece"]) == piece)
        return _total(F.transform(asked, lambda s: F.coalesce(s["count"], F.lit(0)))) != F.size(found)
    return F.size(F.filter(F.array_distinct(F.transform(named, lambda s: F.upper(s["first_move_piece"]))), is_wrong))


def _own_failures(docs: DataFrame, book_configs: DataFrame) -> DataFrame:
    """Failures that a document shows by itself or against its request, counted on its own row."""
    joined = documents_with_requests(docs, book_configs, "left").select(
        "doc_id", "book_id", "doc", "req_chapters", _delivered().alias("delivered"), _requested().alias("requested"),
        F.transform(render_order(docs, split_sides=False), lambda e: e["puzzle_id"]).alias("ids"))
    paired = F.size("req_chapters") == F.size("doc.chapters")

    def over_pairs(count) -> Column:
        return F.when(paired, _total(F.zip_with("req_chapters", "doc.chapters", count)))
    failures = {
        "duplicate_ids": _repeats("ids"),
        "declared_total": (_declared(F.col("delivered")) != F.col("delivered")).cast("int"),
        "book_quota": F.when(F.col("req_chapters").isNotNull(),
                             (~paired | (F.col("requested") != F.col("delivered"))).cast("int")),
        "chapter_quota": over_pairs(lambda rc, dc: (_set_count_sum(rc) != F.size(_puzzles(dc))).cast("int")),
        "piece_quota": over_pairs(_wrong_pieces),
    }
    return joined.select("doc_id", "book_id", *[n.alias(name) for name, n in failures.items()])


def _render_failures(docs: DataFrame, rendered: DataFrame) -> DataFrame:
    """Per document, the number of its rendered files and the failures found in them."""
    positions = F.transform(render_order(docs), lambda e: F.coalesce(F.nullif(e["display_fen"], F.lit("")), e["fen"]))
    expected = docs.select("doc_id", positions.alias("positions"), _declared(_delivered()).alias("declared"))
    illegal = _count(F.transform(F.split("tex_text", "\n"), lambda line: line.contains(ILLEGAL_MARKER)))
    files = (cell_arrays(rendered, illegal.alias("illegal")).join(expected, "doc_id")
             .withColumn("n", F.size("positions").cast("bigint")))
    shared = F.least(F.size("positions"), F.size("fens"))
    differ = F.zip_with(F.slice("positions", F.lit(1), shared), F.slice("fens", F.lit(1), shared),
                        lambda want, got: ~want.eqNullSafe(got))
    failures = {
        "sequence": _count(F.transform("ids", lambda x, i: x != (i + 1).cast("string"))),
        "render_order": _count(differ) + F.abs(F.size("positions") - F.size("fens")),
        "id_gaps": F.size("gaps"),
        "illegal_moves": F.col("illegal"),
        "render_duplicates": _repeats("ids"),
    }
    return _with_gaps(files).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_renders"), F.max((F.size("ids") != F.col("declared")).cast("int")).alias("render_count"),
        *[F.sum(n).alias(name) for name, n in failures.items()])


def document_checks(docs: DataFrame, rendered: DataFrame, book_configs: DataFrame) -> DataFrame:
    """One row per document: its number of rendered files and the failures of every check.

    Failures are counted with array functions on the row of a document or a
    file, so each text is parsed once for each side and no cell is shuffled.
    """
    both = _own_failures(docs, book_configs).join(_render_failures(docs, rendered), "doc_id", "left")
    return both.select("doc_id", "book_id", *[
        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["n_renders", *VERDICT_CHECKS]])


def verdict(checks: DataFrame) -> DataFrame:
    """One row per (document, check) with the number of failures."""
    rows = F.array(*[F.struct(F.lit(c).alias("check"), (F.col(c) == 0).alias("passed"), F.col(c).alias("failures"))
                     for c in VERDICT_CHECKS])
    return checks.select("doc_id", F.inline(rows))


def inspect(checks: DataFrame) -> DataFrame:
    """One verdict per document from its checks (the render count is reported, not counted)."""
    failed = sum((F.col(c) for c in VERDICT_CHECKS if c != "render_count"), F.lit(0).cast("bigint"))
    return (checks.select("doc_id", "book_id", "n_renders", failed.alias("n_failed"))
            .withColumn("passed", F.col("n_failed") == 0))


# DuckDB SQL stating what the audits return, over the document CTEs plus the
# parsed requests, the manifest and the rendered cells.
_REQUEST_JSON = ('{"chapters":[{"title":"VARCHAR","sets":[{"count":"BIGINT","side_to_move":"VARCHAR",'
                 '"first_move_piece":"VARCHAR","rating":["BIGINT"]}]}]}')


def _audit_sql(body: str, ctes: str = "") -> str:
    from quire.sources.documents import DOCUMENT_CTES_SQL, MANIFEST_CTES_SQL
    from quire.sources.rendered import SCAN_RENDERED_CELLS_SQL
    return f"""WITH {DOCUMENT_CTES_SQL},{MANIFEST_CTES_SQL},
requests AS (SELECT book_id, from_json(config_text, '{_REQUEST_JSON}') AS r FROM book_configs),
req_chapters AS (
  SELECT book_id, i AS chapter_num, r.chapters[i] AS rc
  FROM (SELECT *, unnest(range(1, len(r.chapters) + 1)) AS i FROM requests)
),
req_sums AS (
  SELECT book_id, sum(coalesce(list_sum(list_transform(rc.sets, lambda s: coalesce(s.count, 0))), 0)) AS requested
  FROM req_chapters GROUP BY book_id
),
quota AS (
  SELECT d.doc_id, d.book_id, CAST(coalesce(rs.requested, 0) AS BIGINT) AS requested,
         CAST(coalesce(list_sum(list_transform(d.d.chapters, lambda c: coalesce(len(c.puzzles), 0))), 0) AS BIGINT)
           AS delivered,
         coalesce(len(q.r.chapters), 0) AS config_chapters,
         coalesce(len(d.d.chapters), 0) AS doc_chapters
  FROM docs d JOIN requests q ON d.book_id = q.book_id LEFT JOIN req_sums rs ON rs.book_id = d.book_id
),
paired AS (
  SELECT c.doc_id, c.chapter_num, c.ch AS dc, q.rc
  FROM chapters c JOIN quota a ON c.doc_id = a.doc_id AND a.config_chapters = a.doc_chapters
  JOIN req_chapters q ON q.book_id = a.book_id AND q.chapter_num = c.chapter_num
),
chapter_quota AS (
  SELECT doc_id, chapter_num,
         CAST(coalesce(list_sum(list_transform(rc.sets, lambda s: coalesce(s.count, 0))), 0) AS BIGINT) AS requested,
         coalesce(len(dc.puzzles), 0) AS delivered
  FROM paired
),
cells AS ({SCAN_RENDERED_CELLS_SQL}),
numbering AS (
  SELECT doc_id, display_id, coalesce(nullif(p.display_fen, ''), p.fen) AS position FROM printed
){"," + ctes if ctes else ""}
{body}"""


AUDIT_BOOK_QUOTA_SQL = _audit_sql("""
SELECT doc_id, book_id, requested, delivered, config_chapters, doc_chapters,
       requested = delivered AND config_chapters = doc_chapters AS passed
FROM quota""")

AUDIT_CHAPTER_QUOTA_SQL = _audit_sql("""
SELECT doc_id, chapter_num, requested, delivered, requested = delivered AS passed FROM chapter_quota""")

AUDIT_SET_SHORTFALL_SQL = _audit_sql("""
SELECT * FROM judged WHERE requested IS DISTINCT FROM delivered""", """
failing AS (
  SELECT p.* FROM paired p JOIN chapter_quota q ON p.doc_id = q.doc_id AND p.chapter_num = q.chapter_num
  WHERE q.requested <> q.delivered
),
sets AS (
  SELECT doc_id, chapter_num, dc, j - 1 AS set_index, rc.sets[j] AS s
  FROM (SELECT *, unnest(range(1, len(rc.sets) + 1)) AS j FROM failing)
),
judged AS (
  SELECT doc_id, chapter_num, set_index, s.count AS requested,
         list_filter(coalesce(dc.set_deliveries, []), lambda x: x.set_index = set_index)[1].count_delivered
           AS delivered,
         s.side_to_move AS side, s.rating[1] AS rating_lo, s.rating[2] AS rating_hi, s.first_move_piece AS piece
  FROM sets
)""")

AUDIT_PIECE_QUOTA_SQL = _audit_sql("""
SELECT n.doc_id, n.chapter_num, n.piece, n.requested,
       len(list_filter(coalesce(p.dc.puzzles, []), lambda x: upper(x.first_move_piece) = n.piece)) AS actual,
       n.requested = len(list_filter(coalesce(p.dc.puzzles, []), lambda x: upper(x.first_move_piece) = n.piece))
         AS passed
FROM named n JOIN paired p ON n.doc_id = p.doc_id AND n.chapter_num = p.chapter_num""", """
named AS (
  SELECT doc_id, chapter_num, upper(s.first_move_piece) AS piece,
         CAST(sum(coalesce(s.count, 0)) AS BIGINT) AS requested
  FROM (SELECT doc_id, chapter_num, unnest(rc.sets) AS s FROM paired)
  WHERE s.first_move_piece IS NOT NULL
  GROUP BY ALL
)""")

AUDIT_DECLARED_TOTAL_SQL = _audit_sql("""
SELECT a.doc_id, a.declared, a.actual, a.declared = a.actual AS total_matches,
       min(r.n_cells) AS rendered_min, max(r.n_cells) AS rendered_max,
       CASE WHEN count(r.render_id) > 0 THEN bool_and(r.n_cells = a.declared) END AS render_matches
FROM actual a LEFT JOIN per_render r ON r.doc_id = a.doc_id
GROUP BY a.doc_id, a.declared, a.actual""", """
actual AS (
  SELECT doc_id, CAST(n AS BIGINT) AS actual,
         CAST(CASE WHEN d.total_puzzle_count IS NOT NULL AND d.total_puzzle_count <> 0
                   THEN d.total_puzzle_count ELSE n END AS BIGINT) AS declared
  FROM (SELECT doc_id, d,
               coalesce(list_sum(list_transform(d.chapters, lambda c: coalesce(len(c.puzzles), 0))), 0) AS n
        FROM docs)
),
per_render AS (
  SELECT b.render_id, b.doc_id, count(c.pos) AS n_cells
  FROM rendered_books b LEFT JOIN cells c ON c.render_id = b.render_id
  GROUP BY b.render_id, b.doc_id
)""")

AUDIT_DUPLICATE_IDS_SQL = _audit_sql("""
SELECT 'document' AS source, doc_id AS object_id, puzzle_id AS value, puzzle_num AS pos
FROM (SELECT *, row_number() OVER (PARTITION BY doc_id, puzzle_id ORDER BY puzzle_num) AS k FROM manifest)
WHERE k > 1
UNION ALL
SELECT 'render', render_id, display_id, pos
FROM (SELECT *, row_number() OVER (PARTITION BY render_id, display_id ORDER BY pos) AS k FROM cells)
WHERE k > 1""")

AUDIT_RENDER_ORDER_SQL = _audit_sql("""
SELECT coalesce(e.render_id, c.render_id) AS render_id, coalesce(e.pos, c.pos) AS pos,
       e.expected_fen, c.fen AS rendered_fen
FROM expected e FULL OUTER JOIN cells c ON e.render_id = c.render_id AND e.pos = c.pos
WHERE e.pos IS NULL OR c.pos IS NULL OR e.expected_fen IS DISTINCT FROM c.fen""", """
expected AS (
  SELECT b.render_id, n.display_id AS pos, n.position AS expected_fen
  FROM rendered_books b JOIN numbering n ON n.doc_id = b.doc_id
)""")

DISPLAY_ID_GAPS_SQL = _audit_sql("""
SELECT render_id, k AS display_id, 'missing' AS kind
FROM (SELECT render_id, unnest(range(1, n + 1)) AS k FROM sizes)
WHERE (render_id, k) NOT IN (SELECT render_id, number FROM numbers)
UNION ALL
SELECT DISTINCT m.render_id, m.number, 'extra'
FROM numbers m JOIN sizes s ON s.render_id = m.render_id
WHERE m.number < 1 OR m.number > s.n""", """
sizes AS (
  SELECT b.render_id, count(n.display_id) AS n
  FROM rendered_books b LEFT JOIN numbering n ON n.doc_id = b.doc_id
  GROUP BY b.render_id
),
numbers AS (
  SELECT render_id, TRY_CAST(display_id AS BIGINT) AS number FROM cells
  WHERE regexp_full_match(display_id, '[0-9]+') AND TRY_CAST(display_id AS BIGINT) IS NOT NULL
)""")


def _verdict_sql() -> str:
    from quire.sources.rendered import AUDIT_ILLEGAL_MOVES_SQL, AUDIT_SEQUENCE_SQL
    checks = ", ".join(f"('{c}')" for c in VERDICT_CHECKS)
    return f"""WITH
bq AS ({AUDIT_BOOK_QUOTA_SQL}),
cq AS ({AUDIT_CHAPTER_QUOTA_SQL}),
pq AS ({AUDIT_PIECE_QUOTA_SQL}),
dt AS ({AUDIT_DECLARED_TOTAL_SQL}),
dup AS ({AUDIT_DUPLICATE_IDS_SQL}),
seq AS ({AUDIT_SEQUENCE_SQL}),
ro AS ({AUDIT_RENDER_ORDER_SQL}),
gaps AS ({DISPLAY_ID_GAPS_SQL}),
ill AS ({AUDIT_ILLEGAL_MOVES_SQL}),
renders AS (SELECT render_id, doc_id FROM rendered_books),
failures AS (
  SELECT object_id AS doc_id, 'duplicate_ids' AS check_name FROM dup WHERE source = 'document'
  UNION ALL SELECT doc_id, 'declared_total' FROM dt WHERE NOT total_matches
  UNION ALL SELECT doc_id, 'book_quota' FROM bq WHERE NOT passed
  UNION ALL SELECT doc_id, 'chapter_quota' FROM cq WHERE NOT passed
  UNION ALL SELECT doc_id, 'piece_quota' FROM pq WHERE NOT passed
  UNION ALL SELECT doc_id, 'render_count' FROM dt WHERE render_matches = false
  UNION ALL SELECT r.doc_id, 'sequence' FROM seq JOIN renders r USING (render_id)
  UNION ALL SELECT r.doc_id, 'render_order' FROM ro JOIN renders r USING (render_id)
  UNION ALL SELECT r.doc_id, 'id_gaps' FROM gaps JOIN renders r USING (render_id)
  UNION ALL SELECT r.doc_id, 'illegal_moves' FROM ill JOIN renders r USING (render_id)
  UNION ALL SELECT r.doc_id, 'render_duplicates' FROM dup JOIN renders r ON dup.object_id = r.render_id
    WHERE dup.source = 'render'
),
grid AS (SELECT doc_id, check_name FROM book_documents, (VALUES {checks}) AS v(check_name)),
verdict AS (
  SELECT g.doc_id, g.check_name AS "check", count(f.doc_id) = 0 AS passed, count(f.doc_id) AS failures
  FROM grid g LEFT JOIN failures f ON f.doc_id = g.doc_id AND f.check_name = g.check_name
  GROUP BY g.doc_id, g.check_name
)"""


AUDIT_VERDICT_SQL = _verdict_sql() + "\nSELECT * FROM verdict"

INSPECT_BOOK_SQL = _verdict_sql() + """
SELECT d.doc_id, d.book_id,
       (SELECT count(*) FROM rendered_books b WHERE b.doc_id = d.doc_id) AS n_renders,
       CAST(coalesce((SELECT sum(failures) FROM verdict v
                      WHERE v.doc_id = d.doc_id AND v."check" <> 'render_count'), 0) AS BIGINT) AS n_failed,
       coalesce((SELECT sum(failures) FROM verdict v WHERE v.doc_id = d.doc_id AND v."check" <> 'render_count'), 0)
         = 0 AS passed
FROM book_documents d"""
