"""Jobs for preparing text corpora: deduplication, filtering, scoring, sharding and packing."""
