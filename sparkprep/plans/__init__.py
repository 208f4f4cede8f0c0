"""Jobs built from the operators: enrichment, cleansing, reports, extraction and loading."""
