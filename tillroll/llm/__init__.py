"""Preparation of training text for language models: extraction, filtering,
de-duplication, decontamination, redaction and packing of documents."""
