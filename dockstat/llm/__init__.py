"""Preparation of text corpora for language-model training: quality and
language scoring, duplicate removal, secret scans, tokenization, packing and
vector search, each as a Spark job over a table of documents."""
