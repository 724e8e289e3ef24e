"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names, and works on whole tables and
whole texts. ``gridpanel.llm.jobs`` runs them over the tables of a folder.
"""
