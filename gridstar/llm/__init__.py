"""Operators that prepare text, vectors and crawled pages for language-model training."""
