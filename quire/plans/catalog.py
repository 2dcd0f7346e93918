"""Catalog jobs over the raw export: load, enrich, denormalize, report, validate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import enrich as E
from quire.operators import lookalike as L
from quire.operators import replay as R
from quire.operators import reports
from quire.operators import themes as TH
from quire.operators import upkeep as U
from quire.session import materialize, work_folder
from quire.sources import dump as D
from quire.sources import feed
from quire.sources.tables import read_table


def raw_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's lines; one that is read in fewer pieces than there are cores is spread over them."""
    dump = read_table(spark, data_dir, "puzzle_dump").select(*D.RAW_COLUMNS)
    cores = spark.sparkContext.defaultParallelism
    return dump.repartition(cores) if dump.rdd.getNumPartitions() < cores else dump


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Puzzles a strict load accepts, with their distinct tag array."""
    return D.catalog(raw_dump(spark, data_dir))


def enriched_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.enrich(catalog(spark, data_dir))


def ingest_puzzle_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line as a typed puzzle row (the strict writer refuses duplicates)."""
    return D.typed_lines(raw_dump(spark, data_dir)).select(*D.PUZZLE_COLUMNS)


def audit_feed_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.feed_problems(raw_dump(spark, data_dir))


def parse_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.parse_numeric_fields(raw_dump(spark, data_dir))


def explode_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    return TH.explode_themes(catalog(spark, data_dir))


def attach_theme_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return TH.attach_theme_list(catalog(spark, data_dir))


def count_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return TH.count_moves(catalog(spark, data_dir))


def require_all_themes(spark: SparkSession, data_dir: str,
                       tags: tuple[str, ...] = ("mate", "mateIn2")) -> DataFrame:
    return TH.require_all_themes(catalog(spark, data_dir), list(tags))


def catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TH.catalog_counts(catalog(spark, data_dir))


def solver_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(spark, data_dir).select("puzzle_id", E.solver_side("fen").alias("side_to_move"))


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.with_positions(catalog(spark, data_dir).select("puzzle_id", "fen", "moves"))


def first_move_piece(spark: SparkSession, data_dir: str) -> DataFrame:
    """The solver's first piece from column expressions (no Python stage)."""
    from quire.functions.board import with_first_move_piece
    cat = catalog(spark, data_dir).select("puzzle_id", "fen", "moves")
    return with_first_move_piece(cat).select("puzzle_id", "first_move_piece")


def display_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return _positions(spark, data_dir).select("puzzle_id", "display_fen", "display_error")


def enrich_puzzles(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_catalog(spark, data_dir).select(
        "puzzle_id", "side_to_move", "first_move_piece", "display_fen", "display_error", "themes")


def enrichment_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.enrichment_progress(enriched_catalog(spark, data_dir))


def build_theme_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return TH.theme_rows(enriched_catalog(spark, data_dir))


def _replayed(spark: SparkSession, data_dir: str, *carried: str) -> DataFrame:
    cat = catalog(spark, data_dir).select("puzzle_id", "fen", "moves", *carried)
    positioned = E.with_positions(cat).withColumn("side_to_move", E.solver_side("fen"))
    return R.replay_puzzles(positioned)


def solver_line(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = catalog(spark, data_dir).select("puzzle_id", "fen", "moves")
    return R.solver_line(E.with_positions(cat)).select("puzzle_id", "line", "line_length", "start_fen")


def replay_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replayed(spark, data_dir).select("puzzle_id", "san", "illegal_move", "error")


def solution_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.solution_text(_replayed(spark, data_dir)).select("puzzle_id", "text_plain", "text_figurine")


def corpus_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.line_check_by_tag(_replayed(spark, data_dir, "move_count", "tags")).select(
        "theme", "puzzles", "illegal", "errors", "short_lines", "pct_ok")


def _mate_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    # The reports read only the rating and move count of each tag row.
    rows = catalog(spark, data_dir).select(F.explode("tags").alias("theme"), "rating", "move_count")
    return reports.theme_aggregates(rows)


def theme_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.theme_summary(_mate_aggregates(spark, data_dir))


def high_rating_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.high_rating_sparsity(_mate_aggregates(spark, data_dir))


def long_easy_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.long_easy_themes(_mate_aggregates(spark, data_dir))


def short_hard_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.short_hard_themes(_mate_aggregates(spark, data_dir))


def theme_rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.theme_rating_bands(_mate_aggregates(spark, data_dir))


def analyze_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.analyze_corpus(_mate_aggregates(spark, data_dir))


def resume_snapshot(spark: SparkSession, snapshot_dir: str, out_dir: str) -> str:
    """Finish a stopped enrichment: read a catalog snapshot, derive pending rows, publish a new one.

    The new snapshot goes to ``out_dir`` through a staging folder and one
    rename, never over the snapshot being read, so a stop at any point leaves
    either no new snapshot or a whole one; running again resumes from the
    same input.  Rows already enriched are passed through untouched.
    """
    from quire.sources.sinks import publish
    if snapshot_dir.rstrip("/") == out_dir.rstrip("/"):
        raise ValueError("a snapshot is never written over the one being read")
    return publish(E.resume_enrichment(spark.read.parquet(snapshot_dir)), out_dir)


def refresh_tables(spark: SparkSession, stored: DataFrame, data_dir: str, out_dir: str) -> DataFrame:
    """Bring a stored catalog up to the export in ``data_dir`` and publish it with its theme rows.

    ``out_dir`` gets ``puzzles`` and ``theme_rows``, which replace earlier ones
    together.  Returns what happened to every puzzle, removed ones included.
    """
    from quire.sources.sinks import publish_tables
    found = materialize(U.refresh(stored, catalog(spark, data_dir)))
    kept = found.filter("status != 'removed'")
    publish_tables({"puzzles": kept.drop("status", "tags"), "theme_rows": TH.theme_rows(kept, keep_tags=True)},
                   out_dir, replace=True)
    return found.select(*U.REFRESHED)


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the partly enriched ``catalog_snapshot`` into new tables in the session's shared folder."""
    return refresh_tables(spark, read_table(spark, data_dir, "catalog_snapshot"), data_dir,
                          work_folder(spark, "refreshed-catalog"))


def follow_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export as a stream to its end and give every puzzle's newest usable line."""
    files = f"{data_dir.rstrip('/')}/puzzle_dump.parquet"
    schema = ", ".join(f"{c} string" for c in D.RAW_COLUMNS)
    taken_in = work_folder(spark, "followed-exports")
    # Spark follows folders and patterns; the pattern also finds an export of one file.
    feed.follow(spark.readStream.schema(schema).parquet(f"{files[:-1]}[t]"), taken_in, f"{taken_in}-progress")
    return feed.newest_lines(spark, taken_in)


def lookalike_diagrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different puzzles that a book would print as almost the same diagram."""
    shown = E.with_positions(catalog(spark, data_dir).select("puzzle_id", "fen", "moves", "nb_plays"))
    return L.lookalikes(shown)


def write_enriched(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Enrich the whole catalog, publish it as a new snapshot and report its progress.

    The snapshot goes to ``out_dir`` through a staging folder and one rename,
    never over the export it was read from; the progress rows are computed
    from the written snapshot.
    """
    from quire.sources.sinks import publish
    publish(enriched_catalog(spark, data_dir), out_dir)
    return E.enrichment_progress(spark.read.parquet(out_dir))


def write_theme_table(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Publish the theme-row table laid out for theme lookups and report its counts.

    The report (puzzles, tag rows, distinct themes, theme rows) is read back
    from the written table, so it describes exactly what was published.
    """
    from quire.sources.dump import write_theme_rows
    write_theme_rows(enriched_catalog(spark, data_dir), out_dir, keep_tags=False)
    written = spark.read.parquet(out_dir)
    return written.agg(
        F.count_distinct("puzzle_id").alias("puzzles"),
        F.count(F.lit(1)).alias("tag_rows"),
        F.count_distinct("theme").alias("distinct_themes"),
        F.count(F.lit(1)).alias("theme_rows"))
