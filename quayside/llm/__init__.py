"""Operators for preparing language-model training data: filters for quality and toxicity, text
extraction, near-duplicate detection, benchmark decontamination, source mixing, tokenization and token storage,
language-model scoring, conversation repair, vector search and clustering. Each module holds one operator and, where it
has one, the query that applies it to a folder of tables."""
