"""Preparing text corpora for language-model training: sharding, quality
rules, language models, language identification, tokenisation, licence and
secret scans, vector search, near-duplicate joins and source mixing."""
