"""Operators for preparing language-model training data: search, filtering, removal of copies,
mixing, tokenisation and sharding. Each module is one operator; ``queries`` applies them to tables."""
