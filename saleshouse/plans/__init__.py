"""Table-level jobs: silver cleansing, the gold star schema, reports, analyses, data-quality checks,
stored loads and incremental merges."""
