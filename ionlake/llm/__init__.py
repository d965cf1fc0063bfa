"""Preparing text corpora for language-model training: extraction, language and quality
decisions, duplicate removal, source mixing, tokenisation and sharding, as Spark jobs."""
