"""Composite jobs and the report queries built from the operators.

Jobs take explicit input and output paths. Report queries take a data folder
holding the Parquet tables (``submissions``, ``feed_lines``, ``score_runs``,
``post_labels``, ``lexicon``, ``modifiers``) and return a DataFrame; those that
write outputs put them under the session's shared work folder and return what
was written, read back.
"""
