"""Building training corpora: deduplication, scoring, mixing, tokenising, packing and archives."""
