"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames and parameters and returns DataFrames; ``queries`` applies them
to the tables of one folder, and ``corpus_pipeline`` at the repository top chains them.
"""
