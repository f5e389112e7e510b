"""Operators that prepare text for training language models, each as Spark jobs over a documents table."""
