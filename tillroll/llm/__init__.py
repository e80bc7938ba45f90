"""Jobs that turn raw documents into training data for language models.

Nothing else in tillroll imports this subpackage. Each module holds one job and
takes DataFrames; ``queries`` applies the jobs to a folder of tables.
"""
