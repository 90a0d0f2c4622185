"""Preparing text corpora for language-model training: mixing, packing, deduplication, filtering,
extraction, personal data, vector search and n-gram scoring, each as Spark jobs over whole tables."""
