"""DuckDB SQL, kept beside each query's code, collected by query name."""

from __future__ import annotations

from quire.operators import audit, enrich, reports, select, themes, upkeep
from quire.sources import configs, documents, dump


def oracle_queries() -> dict[str, str]:
    return {
        "parse_numeric_fields": dump.PARSE_NUMERIC_FIELDS_SQL,
        "ingest_puzzle_csv": dump.INGEST_PUZZLE_CSV_SQL,
        "audit_feed_constraints": dump.FEED_PROBLEMS_SQL,
        "explode_themes": themes.EXPLODE_THEMES_SQL,
        "attach_theme_list": themes.ATTACH_THEME_LIST_SQL,
        "count_moves": themes.COUNT_MOVES_SQL,
        "require_all_themes": themes.REQUIRE_MATE_AND_MATE_IN_TWO_SQL,
        "catalog_counts": themes.CATALOG_COUNTS_SQL,
        "solver_side": themes.SOLVER_SIDE_SQL,
        "theme_summary": reports.THEME_SUMMARY_SQL,
        "high_rating_sparsity": reports.HIGH_RATING_SPARSITY_SQL,
        "long_easy_themes": reports.LONG_EASY_THEMES_SQL,
        "short_hard_themes": reports.SHORT_HARD_THEMES_SQL,
        "theme_rating_bands": reports.THEME_RATING_BANDS_SQL,
        "read_book_json": documents.READ_BOOK_JSON_SQL,
        "document_overlap": upkeep.DOCUMENT_OVERLAP_SQL,
        "stale_entries": upkeep.STALE_ENTRIES_SQL,
        "display_numbering": documents.DISPLAY_NUMBERING_SQL,
        "paginate": documents.PAGINATE_SQL,
        "draft_limits": documents.DRAFT_LIMITS_SQL,
        "export_manifest": documents.MANIFEST_SQL,
        "chapter_summary": documents.CHAPTER_SUMMARY_SQL,
        "audit_book_quota": audit.AUDIT_BOOK_QUOTA_SQL,
        "audit_chapter_quota": audit.AUDIT_CHAPTER_QUOTA_SQL,
        "audit_set_shortfall": audit.AUDIT_SET_SHORTFALL_SQL,
        "audit_piece_quota": audit.AUDIT_PIECE_QUOTA_SQL,
        "audit_declared_total": audit.AUDIT_DECLARED_TOTAL_SQL,
        "audit_duplicate_ids": audit.AUDIT_DUPLICATE_IDS_SQL,
        "audit_render_order": audit.AUDIT_RENDER_ORDER_SQL,
        "display_id_gaps": audit.DISPLAY_ID_GAPS_SQL,
        "audit_verdict": audit.AUDIT_VERDICT_SQL,
        "inspect_book": audit.INSPECT_BOOK_SQL,
        "resolve_specs": configs.RESOLVE_SPECS_SQL,
        "first_move_piece": enrich.FIRST_MOVE_PIECE_SQL,
        "select_book": select.SELECT_BOOK_SQL,
        "match_specs": select.MATCH_SPECS_SQL,
        "top_k_per_set": select.TOP_K_PER_SET_SQL,
        "first_claim_dedup": select.FIRST_CLAIM_DEDUP_SQL,
        "chapter_sort": select.CHAPTER_SORT_SQL,
        "set_deliveries": select.SET_DELIVERIES_SQL,
        "book_totals": select.BOOK_TOTALS_SQL,
        "side_sections": select.SIDE_SECTIONS_SQL,
        "search_puzzles": select.SEARCH_PUZZLES_SQL,
        "set_pool_depth": select.SET_POOL_DEPTH_SQL,
    }
