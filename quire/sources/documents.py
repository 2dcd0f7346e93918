"""Book documents: parse the JSON and flatten it in print order, without shuffles.

A document is one row, so every order inside it (chapters, side sections,
entries) is computed with array functions on that row -- ``transform`` with
indices, ``flatten`` and ``posexplode`` -- and never needs a window or a
shuffle.  Older documents name a chapter's title ``label`` and some puzzle
ids ``id``; both are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PUZZLE_SCHEMA = ("struct<puzzle_id: string, id: string, fen: string, moves: array<string>, "
                 "move_count: bigint, rating: bigint, rating_deviation: bigint, popularity: bigint, "
                 "nb_plays: bigint, game_url: string, opening_tags: string, side_to_move: string, "
                 "first_move_piece: string, display_fen: string>")
DELIVERY_SCHEMA = "struct<set_index: bigint, count_requested: bigint, count_delivered: bigint>"
CHAPTER_SCHEMA = (f"struct<title: string, label: string, puzzle_count: bigint, "
                  f"white_to_move_count: bigint, black_to_move_count: bigint, "
                  f"puzzles: array<{PUZZLE_SCHEMA}>, set_deliveries: array<{DELIVERY_SCHEMA}>, "
                  f"groups: struct<white_to_move: array<{PUZZLE_SCHEMA}>, "
                  f"black_to_move: array<{PUZZLE_SCHEMA}>>>")
DOCUMENT_SCHEMA = ("title string, subtitle string, author string, publisher string, toc boolean, "
                   "chapter_title_pages boolean, total_puzzle_count bigint, "
                   f"chapters array<{CHAPTER_SCHEMA}>")
ENTRY_COLUMNS = ["puzzle_id", "fen", "moves", "rating", "nb_plays", "popularity", "opening_tags",
                 "side_to_move", "first_move_piece", "display_fen"]


def _empty_puzzles() -> Column:
    return F.array().cast(f"array<{PUZZLE_SCHEMA}>")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(book_id, doc_text)`` from the files that ``write_documents`` left under ``path``."""
    return spark.read.schema("doc_text string, book_id long").text(path).select("book_id", "doc_text")


def parse_documents(book_documents: DataFrame) -> DataFrame:
    """``doc_id``, ``book_id`` and the parsed document ``doc`` (chapters never null)."""
    doc = F.from_json("doc_text", DOCUMENT_SCHEMA)
    parsed = book_documents.select("doc_id", "book_id", doc.alias("doc"))
    chapters = F.coalesce(F.col("doc.chapters"), F.array().cast(f"array<{CHAPTER_SCHEMA}>"))
    return parsed.withColumn("doc", F.col("doc").withField("chapters", chapters))


def _puzzles(ch: Column) -> Column:
    return F.coalesce(ch["puzzles"], _empty_puzzles())


def chapter_title(ch: Column) -> Column:
    return F.coalesce(ch["title"], ch["label"])


def entry_id(p: Column) -> Column:
    return F.coalesce(p["puzzle_id"], p["id"], F.lit(""))


def _entry_struct(p: Column, **extra: Column) -> Column:
    fields = [v.alias(k) for k, v in extra.items()]
    fields.append(entry_id(p).alias("puzzle_id"))
    fields += [p[c].alias(c) for c in ENTRY_COLUMNS if c != "puzzle_id"]
    return F.struct(*fields)


def book_entries(docs: DataFrame) -> DataFrame:
    """One row per entry of each chapter's ``puzzles`` list, in list order."""
    chapters = docs.select("doc_id", "book_id", F.posexplode("doc.chapters").alias("ci", "ch"))
    entries = chapters.select("doc_id", "book_id", "ci", chapter_title(F.col("ch")).alias("chapter_title"),
                              F.posexplode(_puzzles(F.col("ch"))).alias("pi", "p"))
    return entries.select(
        "doc_id", "book_id",
        (F.col("ci") + 1).cast("bigint").alias("chapter_num"),
        (F.col("pi") + 1).cast("bigint").alias("chapter_pos"),
        "chapter_title",
        entry_id(F.col("p")).alias("puzzle_id"),
        *[F.col(f"p.{c}").alias(c) for c in ENTRY_COLUMNS if c != "puzzle_id"])


def _sections(ch: Column, split_sides: bool) -> Column:
    """The chapter's two side sections (white first) as arrays of entries.

    With ``groups`` present its two lists are used.  Without it the puzzles
    list is split by ``side_to_move`` (other sides dropped) when
    ``split_sides`` is set, else kept whole in list order as one section.
    """
    groups = ch["groups"]
    white = F.coalesce(groups["white_to_move"], _empty_puzzles())
    black = F.coalesce(groups["black_to_move"], _empty_puzzles())
    puzzles = _puzzles(ch)
    if split_sides:
        fallback = F.array(F.filter(puzzles, lambda p: p["side_to_move"] == "w"),
                           F.filter(puzzles, lambda p: p["side_to_move"] == "b"))
    else:
        fallback = F.array(puzzles, _empty_puzzles())
    return F.when(groups.isNotNull(), F.array(white, black)).otherwise(fallback)


def render_order(docs: DataFrame, split_sides: bool = True) -> Column:
    """All entries of a document in print order, as one array of structs.

    Each element carries chapter_num, chapter_title, section (0 white, 1
    black), section_pos, section_size and the entry's columns.
    """
    def per_chapter(ch, ci):
        def per_section(sec, si):
            return F.transform(sec, lambda p, pi: _entry_struct(
                p, chapter_num=(ci + 1).cast("bigint"), chapter_title=chapter_title(ch),
                section=si.cast("bigint"), section_pos=(pi + 1).cast("bigint"),
                section_size=F.size(sec).cast("bigint")))
        return F.flatten(F.transform(_sections(ch, split_sides), per_section))
    return F.flatten(F.transform("doc.chapters", per_chapter))


def printed_entries(docs: DataFrame, split_sides: bool = True) -> DataFrame:
    """One row per printed entry with ``display_id`` 1..N through the document."""
    ordered = docs.select("doc_id", "book_id", F.size("doc.chapters").alias("n_chapters"),
                          render_order(docs, split_sides).alias("entries"))
    return (ordered.select("doc_id", "book_id", "n_chapters", F.size("entries").alias("n_entries"),
                           F.element_at("entries", -1).alias("last"),
                           F.posexplode("entries").alias("pos", "e"))
            .select("doc_id", "book_id", "n_chapters", "n_entries", "last",
                    (F.col("pos") + 1).cast("bigint").alias("display_id"), "e.*"))


def display_numbering(docs: DataFrame) -> DataFrame:
    entries = printed_entries(docs)
    return entries.select(
        "doc_id", "display_id", "chapter_num", "section", "section_pos", "puzzle_id",
        F.coalesce(F.nullif(F.col("display_fen"), F.lit("")), F.col("fen")).alias("position"))


def paginate(docs: DataFrame, page_size: int = 4) -> DataFrame:
    """Pages of ``page_size`` restarting in each side section, with fill and last-page flag."""
    entries = printed_entries(docs)
    page = F.floor((F.col("section_pos") - 1) / page_size).cast("bigint")
    last_page = F.floor((F.col("last.section_pos") - 1) / page_size)
    is_last = ((F.col("last.chapter_num") == F.col("n_chapters"))
               & (F.col("chapter_num") == F.col("last.chapter_num"))
               & (F.col("section") == F.col("last.section"))
               & (page == last_page))
    return entries.select(
        "doc_id", "display_id", "chapter_num", "section", page.alias("page_idx"),
        ((F.col("section_pos") - 1) % page_size).cast("bigint").alias("slot"),
        F.least(F.lit(page_size), F.col("section_size") - page * page_size).cast("bigint").alias("page_fill"),
        F.coalesce(is_last, F.lit(False)).alias("is_last"))


def draft_limits(docs: DataFrame, chapters: int, pages: int, page_size: int = 4) -> DataFrame:
    """Keep the first ``chapters`` chapters and ``pages`` pages per side section, renumbered."""
    max_chapter, max_pos = max(chapters, 0), max(pages, 0) * page_size
    kept = F.filter(render_order(docs), lambda e: (e["chapter_num"] <= max_chapter)
                    & (e["section_pos"] <= max_pos))
    rows = docs.select("doc_id", kept.alias("kept"))
    return (rows.select("doc_id", F.size("kept").cast("bigint").alias("draft_total"),
                        F.posexplode("kept").alias("pos", "e"))
            .select("doc_id", (F.col("pos") + 1).cast("bigint").alias("draft_id"),
                    "e.chapter_num", "e.section", "e.section_pos", "e.puzzle_id", "draft_total"))


def manifest(docs: DataFrame) -> DataFrame:
    """One row per entry in render order: groups (white, black) when present, else list order."""
    entries = printed_entries(docs, split_sides=False)
    return entries.select(
        "doc_id", "chapter_num", "chapter_title", F.col("display_id").alias("puzzle_num"),
        "puzzle_id", "side_to_move", "first_move_piece", "rating", "nb_plays", "popularity",
        "opening_tags")


def write_manifests(manifest_rows: DataFrame, out_dir: str) -> str:
    """One tab-separated file with a header per document, under ``doc_id=<id>/``.

    A document is bounded (it was one row), so its rows are hashed to one
    task and sorted there: each document's file comes out whole and in
    render order.  Empty fields stand for nulls.  Published atomically.
    """
    from quire.sources.sinks import publish
    rows = (manifest_rows.repartition("doc_id")
            .sortWithinPartitions("doc_id", "puzzle_num"))
    return publish(rows, out_dir, fmt="csv", partition_by=["doc_id"],
                   sep="\t", header=True, emptyValue="", nullValue="")


# DuckDB SQL stating what the document queries return (tables registered as
# views by name).  A document is parsed against a fixed JSON structure; lists
# are walked by position with ``range`` so list order becomes explicit numbers.
_PUZZLE_JSON = ('{"puzzle_id":"VARCHAR","id":"VARCHAR","fen":"VARCHAR","moves":["VARCHAR"],'
                '"move_count":"BIGINT","rating":"BIGINT","rating_deviation":"BIGINT",'
                '"popularity":"BIGINT","nb_plays":"BIGINT","game_url":"VARCHAR",'
                '"opening_tags":"VARCHAR","side_to_move":"VARCHAR","first_move_piece":"VARCHAR",'
                '"display_fen":"VARCHAR"}')
_DOCUMENT_JSON = ('{"total_puzzle_count":"BIGINT","chapters":[{"title":"VARCHAR","label":"VARCHAR",'
                  f'"puzzles":[{_PUZZLE_JSON}],'
                  '"set_deliveries":[{"set_index":"BIGINT","count_requested":"BIGINT","count_delivered":"BIGINT"}],'
                  f'"groups":{{"white_to_move":[{_PUZZLE_JSON}],"black_to_move":[{_PUZZLE_JSON}]}}}}]}}')

DOCUMENT_CTES_SQL = f"""
docs AS (
  SELECT doc_id, book_id, from_json(doc_text, '{_DOCUMENT_JSON}') AS d FROM book_documents
),
chapters AS (
  SELECT doc_id, book_id, i AS chapter_num, len(d.chapters) AS n_chapters, d.chapters[i] AS ch
  FROM (SELECT *, unnest(range(1, len(d.chapters) + 1)) AS i FROM docs)
),
entries AS (
  SELECT doc_id, chapter_num, j AS chapter_pos, coalesce(ch.title, ch.label) AS chapter_title,
         ch.puzzles[j] AS p
  FROM (SELECT *, unnest(range(1, len(ch.puzzles) + 1)) AS j FROM chapters)
),
sections AS (
  SELECT doc_id, chapter_num, n_chapters, CAST(0 AS BIGINT) AS section, coalesce(ch.title, ch.label) AS chapter_title,
         CASE WHEN ch.groups IS NOT NULL THEN coalesce(ch.groups.white_to_move, [])
              ELSE list_filter(coalesce(ch.puzzles, []), lambda x: x.side_to_move = 'w') END AS items
  FROM chapters
  UNION ALL
  SELECT doc_id, chapter_num, n_chapters, 1, coalesce(ch.title, ch.label),
         CASE WHEN ch.groups IS NOT NULL THEN coalesce(ch.groups.black_to_move, [])
              ELSE list_filter(coalesce(ch.puzzles, []), lambda x: x.side_to_move = 'b') END
  FROM chapters
),
printed AS (
  SELECT doc_id, chapter_num, n_chapters, section, k AS section_pos, chapter_title, items[k] AS p,
         row_number() OVER (PARTITION BY doc_id ORDER BY chapter_num, section, k) AS display_id
  FROM (SELECT *, unnest(range(1, len(items) + 1)) AS k FROM sections)
)"""

READ_BOOK_JSON_SQL = f"""WITH {DOCUMENT_CTES_SQL}
SELECT doc_id, chapter_num, chapter_pos, chapter_title, coalesce(p.puzzle_id, p.id, '') AS puzzle_id,
       p.fen, p.moves, p.rating, p.nb_plays, p.popularity, p.opening_tags, p.side_to_move,
       p.first_move_piece, p.display_fen
FROM entries"""

DISPLAY_NUMBERING_SQL = f"""WITH {DOCUMENT_CTES_SQL}
SELECT doc_id, display_id, chapter_num, section, section_pos, coalesce(p.puzzle_id, p.id) AS puzzle_id,
       coalesce(nullif(p.display_fen, ''), p.fen) AS position
FROM printed"""

PAGINATE_SQL = f"""WITH {DOCUMENT_CTES_SQL},
paged AS (
  SELECT *, (section_pos - 1) // 4 AS page_idx, (section_pos - 1) % 4 AS slot FROM printed
),
final_page AS (
  SELECT doc_id, arg_max(chapter_num, display_id) AS f_chapter, arg_max(section, display_id) AS f_section,
         arg_max(page_idx, display_id) AS f_page, max(n_chapters) AS n_chapters
  FROM paged GROUP BY doc_id
)
SELECT p.doc_id, display_id, chapter_num, section, page_idx, slot,
       count(*) OVER (PARTITION BY p.doc_id, chapter_num, section, page_idx) AS page_fill,
       coalesce(chapter_num = f.n_chapters AND chapter_num = f_chapter AND section = f_section
                AND page_idx = f_page, false) AS is_last
FROM paged p JOIN final_page f ON p.doc_id = f.doc_id"""

DRAFT_LIMITS_SQL = f"""WITH {DOCUMENT_CTES_SQL},
kept AS (SELECT * FROM printed WHERE chapter_num <= 2 AND section_pos <= 4 * 1)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY chapter_num, section, section_pos) AS draft_id,
       chapter_num, section, section_pos, coalesce(p.puzzle_id, p.id) AS puzzle_id,
       count(*) OVER (PARTITION BY doc_id) AS draft_total
FROM kept"""

MANIFEST_CTES_SQL = """
ordered AS (
  SELECT doc_id, chapter_num, coalesce(ch.title, ch.label) AS chapter_title,
         CASE WHEN ch.groups IS NOT NULL
              THEN list_concat(coalesce(ch.groups.white_to_move, []), coalesce(ch.groups.black_to_move, []))
              ELSE coalesce(ch.puzzles, []) END AS items
  FROM chapters
),
listed AS (
  SELECT doc_id, chapter_num, chapter_title, k, items[k] AS p
  FROM (SELECT *, unnest(range(1, len(items) + 1)) AS k FROM ordered)
),
manifest AS (
  SELECT doc_id, chapter_num, chapter_title,
         row_number() OVER (PARTITION BY doc_id ORDER BY chapter_num, k) AS puzzle_num,
         coalesce(p.puzzle_id, p.id, '') AS puzzle_id, p.side_to_move, p.first_move_piece, p.rating,
         p.nb_plays, p.popularity, p.opening_tags
  FROM listed
)"""

MANIFEST_SQL = f"""WITH {DOCUMENT_CTES_SQL},{MANIFEST_CTES_SQL}
SELECT * FROM manifest"""

CHAPTER_SUMMARY_SQL = f"""WITH {DOCUMENT_CTES_SQL}
SELECT c.doc_id, c.chapter_num, coalesce(c.ch.title, c.ch.label) AS chapter_title,
       count(e.chapter_pos) AS puzzle_count,
       count(e.chapter_pos) FILTER (WHERE e.p.side_to_move IN ('w', 'white')) AS white_count,
       count(e.chapter_pos) - count(e.chapter_pos) FILTER (WHERE e.p.side_to_move IN ('w', 'white'))
         AS black_count,
       min(e.p.rating) AS min_rating, max(e.p.rating) AS max_rating,
       CAST(floor(sum(e.p.rating) / count(e.p.rating)) AS BIGINT) AS mean_rating_floor
FROM chapters c LEFT JOIN entries e ON c.doc_id = e.doc_id AND c.chapter_num = e.chapter_num
GROUP BY c.doc_id, c.chapter_num, coalesce(c.ch.title, c.ch.label)"""
